"""Text helpers with the exact splitting rules of the log applications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(value: Column) -> Column:
    """Decode bytes as UTF-8 text; null for null or invalid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def tokenize_words(line: Column) -> Column:
    """Split on the space character only, dropping trailing empty tokens.

    Leading and inner empty tokens stay as ``""``; an empty line gives
    ``[""]`` and a line made only of spaces gives ``[]``. Tabs, newlines and
    punctuation stay inside tokens. Spark's ``rtrim`` removes only U+0020.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line.isNull(), F.lit(None))
        .when((trimmed == "") & (line != ""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split on a literal separator, dropping trailing empty pieces.

    A line made only of separators gives ``[""]`` (one empty field), which
    callers treat like a line with a single field.
    """
    quoted = "\\Q" + sep + "\\E"
    return F.split(F.regexp_replace(line, f"(?:{quoted})+\\z", ""), quoted, -1)


def pad_start(text: Column, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width`` characters; longer texts are never truncated."""
    return F.lpad(text, F.greatest(F.lit(width), F.length(text)), fill)


def concat_or_null_word(*parts: Column, sep: str = " ") -> Column:
    """Join texts with ``sep``, writing a missing part as the word ``null``."""
    filled = [F.coalesce(p.cast("string"), F.lit("null")) for p in parts]
    return F.concat_ws(sep, *filled)
