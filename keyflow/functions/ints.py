"""Fixed-width integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 2**32
_TWO_31 = 2**31


def wrap_int32(n: Column) -> Column:
    """Reduce an integer of any width to 32-bit two's complement (wrap-around)."""
    r = F.pmod(n.cast("decimal(38,0)"), F.lit(_TWO_32)).cast("bigint")
    return F.when(r >= _TWO_31, r - _TWO_32).otherwise(r).cast("int")


def mod_int32_unsigned(n: Column) -> Column:
    """The value modulo 2^32 as a non-negative 64-bit number.

    Summing these never overflows 64 bits for fewer than 2^31 terms, and
    wrapping the sum gives the same answer as wrapping after every step.
    """
    return F.pmod(n.cast("bigint"), F.lit(_TWO_32))


def wide(n: Column) -> Column:
    """A 64-bit number in a type whose sums don't overflow; :func:`narrow` turns totals back."""
    return n.cast("decimal(38,0)")


def narrow(total: Column) -> Column:
    """A total as a 64-bit number, null where it doesn't fit. Only the exact
    total counts, not what came up on the way, so the order of terms is free."""
    return total.try_cast("bigint")
