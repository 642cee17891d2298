"""Lenient JSON field readers over Spark variants.

A variant tells a JSON ``null`` (a variant null) from a missing member (an
SQL null), which the lenient readers below need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMERIC_KINDS = (*_INTEGER_KINDS, "FLOAT", "DOUBLE")


# Text whose first non-white-space character opens a JSON object.
_OBJECT_START = r"^[ \t\r\n]*\{"


def looks_like_object(text: Column) -> Column:
    return text.rlike(_OBJECT_START)


def parse_json_object(text: Column) -> Column:
    """Parse text as JSON; null unless the text is one JSON object."""
    return F.when(looks_like_object(text), F.try_parse_json(text))


def member(obj: Column, name: str) -> Column:
    """A member of a JSON object as a variant; SQL null when absent."""
    escaped = name.replace("'", "\\'")
    return F.variant_get(obj, f"$['{escaped}']", "variant")


def json_kind(v: Column) -> Column:
    """The variant's type name: OBJECT<..>, ARRAY<..>, STRING, BIGINT, VOID (null), ..."""
    return F.schema_of_variant(v)




def is_json_string(v: Column) -> Column:
    return json_kind(v) == "STRING"


def is_json_number(v: Column) -> Column:
    kind = json_kind(v)
    return kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")


def is_json_boolean(v: Column) -> Column:
    return json_kind(v) == "BOOLEAN"


def json_string(v: Column) -> Column:
    """The characters of a JSON string; null for any other kind."""
    return F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))


# A JSON number token, as the JSON grammar defines it.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


# A string, a bracket, or anything between them.
_JSON_PIECE = r'"(?:[^"\\]++|\\.)*+"|[{}\[\]]|[^"{}\[\]]++'


def _own_members(text: Column) -> Column:
    """The text of a JSON object without the insides of nested objects and arrays."""
    start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("kept"))

    def add(state: Column, piece: Column) -> Column:
        depth = state["depth"] + F.when(piece.isin("{", "["), 1).when(piece.isin("}", "]"), -1).otherwise(0)
        kept = F.when((state["depth"] <= 1) & (depth <= 1), F.concat(state["kept"], F.array(piece))).otherwise(state["kept"])
        return F.struct(depth.alias("depth"), kept.alias("kept"))

    return F.aggregate(F.regexp_extract_all(text, F.lit(_JSON_PIECE), 0), start, add, lambda state: F.array_join(state["kept"], ""))


def raw_number(text: Column, name: str, v: Column) -> Column:
    """The text of member ``name``'s number ``v`` exactly as written in
    ``text`` (``1e3`` stays ``1e3``); empty when not found. Spark's JSON
    readers re-render numbers (``1e3`` becomes ``1000.0``), so the token is
    taken from the source text: the ``"name": <number>`` token of the object
    itself. Nested members are set aside where there are several such tokens."""
    pattern = '"' + name.replace('"', '\\"') + r'"[ \t\r\n]*:[ \t\r\n]*(' + _NUMBER + ")"
    value = F.try_variant_get(v, "$", "double")
    tokens = lambda source: F.regexp_extract_all(source, F.lit(pattern), 1)
    candidates = F.when(F.size(tokens(text)) > 1, tokens(_own_members(text))).otherwise(tokens(text))
    same = F.filter(candidates, lambda c: c.try_cast("double") == value)
    return F.when(is_json_number(v), F.coalesce(F.get(same, 0), F.lit(""))).otherwise(F.lit(""))


def written_as_integer(token: Column) -> Column:
    """True for a number token without fraction or exponent."""
    return token.rlike("^-?[0-9]+$")


def scalar_text(v: Column, raw: Column | None = None) -> Column:
    """A scalar's text: a string's characters, ``true``/``false``, and a
    number as written when its ``raw`` token is known."""
    as_string = F.try_variant_get(v, "$", "string")
    if raw is None:
        return as_string
    return F.when(is_json_number(v) & (raw != ""), raw).otherwise(as_string)


def json_as_text(v: Column, raw: Column | None = None) -> Column:
    """Lenient text: a string's characters, ``"null"`` for JSON null, ``""``
    for arrays and objects, the JSON text of numbers and booleans; SQL null
    when the member is absent. ``raw`` is the number token (see
    :func:`raw_number`), to keep a number's text as written."""
    kind = json_kind(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        .otherwise(scalar_text(v, raw))
    )


# Sign, digits before and after the point, and exponent of a decimal number.
_DECIMAL = r"^\s*([+-]?)(?=[0-9.]*[0-9])([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]{1,9}))?\s*$"


def _whole_part(text: Column) -> Column:
    """A decimal number without its fraction, in any spelling; null if it isn't
    one or doesn't fit 64 bits. The point moves by the exponent and what stands
    behind it is cut off, as text: a cast to fewer places would round, as from
    0.9999999999 to 1."""
    part = lambda i: F.regexp_extract(text, _DECIMAL, i)
    whole = F.regexp_replace(part(2), "^0+", "")
    digits = F.concat(whole, part(3))
    point = F.length(whole) + F.coalesce(F.nullif(part(4), F.lit("")).try_cast("int"), F.lit(0))
    leading = F.length(digits) - F.length(F.regexp_replace(digits, "^0+", ""))
    fits = point - leading <= 19
    cut = F.when(point > 0, F.rpad(F.substring(digits, F.lit(1), point), F.least(point, leading + 20), "0")).otherwise("0")
    zero = F.length(digits) == leading
    return F.when(~text.rlike(_DECIMAL), None).when(zero, 0).when(fits, F.concat(part(1), cut).try_cast("bigint"))


# A number of up to 18 digits without exponent.
_PLAIN = r"^\s*([+-]?[0-9]{1,18})(?:\.[0-9]*)?\s*$"


def json_as_long(v: Column) -> Column:
    """Lenient 64-bit integer: numbers and numeric strings truncated toward
    zero, ``true`` is 1, everything else 0; SQL null when absent.

    Integers are taken as they are and plain decimals cut at the point. Only
    other spellings go through :func:`_whole_part`, inside a lambda: written out
    here, its long expression would slow every row down."""
    kind = json_kind(v)
    text = F.try_variant_get(v, "$", "string")
    spelled = F.get(F.transform(F.array(text), _whole_part), 0)
    whole = F.coalesce(F.regexp_extract(text, _PLAIN, 1).try_cast("bigint"), spelled)
    value = (
        F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(v, "$", "bigint"))
        .when(kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL"), F.coalesce(whole, F.try_variant_get(v, "$", "double").try_cast("bigint")))
        .when(kind == "STRING", whole)
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)))
    )
    return F.when(v.isNotNull(), F.coalesce(value.cast("bigint"), F.lit(0).cast("bigint")))
