"""Zone-free time arithmetic on TIMESTAMP_NTZ columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), _col(ts))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch, rounded down (fractions dropped)."""
    us = epoch_micros(ts)
    return F.floor(us / F.lit(1_000_000)).cast("bigint")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Second boundaries crossed from start to end: truncate both, subtract.

    11:00:00.9 to 11:02:01.1 gives 121. NULL if either side is NULL.
    """
    return epoch_seconds(end) - epoch_seconds(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact length from start to end in seconds as a double (fractions kept)."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / F.lit(1e6)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Zone-less timestamp from whole seconds since the epoch."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(EPOCH))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def iso_text(ts: Column | str) -> Column:
    """ISO-8601 text of a timestamp; six fraction digits only when non-zero."""
    t = _col(ts)
    whole = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.when(F.pmod(epoch_micros(t), F.lit(1_000_000)) == 0, whole).otherwise(frac)
