"""ISO-8601 instants: strict parsing and zone-independent formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflow.functions.text import pad_start

# yyyy-MM-ddTHH:mm:ss, an optional fraction of 1 to 9 digits, then a zone (Z).
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X"

_MS_PER_DAY = 86_400_000


def epoch() -> Column:
    """1970-01-01T00:00:00Z as a timestamp."""
    return F.timestamp_seconds(F.lit(0))


def parse_instant(text: Column) -> Column:
    """Strict ISO-8601 instant; null for anything that does not parse."""
    return F.try_to_timestamp(text, F.lit(ISO_INSTANT_PATTERN))


def instant_text(date: Column, time: Column, width: int = 8) -> Column:
    """``date + "T" + time left-padded with 0 to width + "Z"``."""
    return F.concat(date, F.lit("T"), pad_start(time, width, "0"), F.lit("Z"))


def truncate_millis(ts: Column) -> Column:
    """Drop the microseconds below the millisecond (toward the past)."""
    return F.timestamp_millis(F.unix_millis(ts))




def format_instant(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ``, or ``...ss.SSSZ`` when milliseconds aren't 0.

    Computed from epoch milliseconds, so the session time zone is irrelevant.
    """
    ms = F.unix_millis(ts)
    days = F.floor(ms / _MS_PER_DAY)
    in_day = ms - days * _MS_PER_DAY
    secs = F.floor(in_day / 1000)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    frac = (in_day % 1000).cast("int")
    base = F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit("T"),
        two(F.floor(secs / 3600)),
        F.lit(":"),
        two(F.floor(secs / 60) % 60),
        F.lit(":"),
        two(secs % 60),
    )
    return F.when(
        ms.isNotNull(),
        F.concat(
            base,
            F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 3, "0"))).otherwise(F.lit("")),
            F.lit("Z"),
        ),
    )
