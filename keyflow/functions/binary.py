"""Conversions between columns and log payload bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_to_bytes(text: Column) -> Column:
    """UTF-8 bytes of a string."""
    return F.encode(text, "UTF-8")


def long_to_bytes(n: Column) -> Column:
    """8-byte big-endian two's complement of a 64-bit integer."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def bytes_to_long(b: Column) -> Column:
    """Read 8 big-endian two's-complement bytes as a 64-bit integer."""
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint"))


def int_to_bytes(n: Column) -> Column:
    """4-byte big-endian two's complement of a 32-bit integer."""
    return F.unhex(F.lpad(F.hex(n.cast("int")), 8, "0"))


def bytes_to_int(b: Column) -> Column:
    """Read 4 big-endian two's-complement bytes as a 32-bit integer."""
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    return F.when(
        F.octet_length(b) == 4,
        F.when(unsigned >= 2**31, unsigned - 2**32).otherwise(unsigned).cast("int"),
    )


BASE64_STRICT = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def base64_strict_decode(text: Column) -> Column:
    """Decode standard, padded base64; null for anything else."""
    return F.when(text.rlike(BASE64_STRICT), F.unbase64(text))


def base64_encode(b: Column) -> Column:
    """Standard base64 on one line (Spark's encoder may wrap long output)."""
    return F.regexp_replace(F.base64(b), "[\r\n]", "")
