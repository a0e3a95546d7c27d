"""Time expressions computed from integer microseconds.

Working on ``unix_micros`` keeps every result independent of the session
time zone: labels, dates and hour buckets are UTC by construction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamtally.functions.common import as_col

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def floor_div(us: Column, unit: int) -> Column:
    """Exact floor division of integer microseconds by ``unit``.

    Dividing an exact multiple keeps the double quotient exact, so the cast
    back to BIGINT loses nothing.
    """
    return ((us - F.pmod(us, F.lit(unit))) / F.lit(unit)).cast("long")


def clock_label(ts) -> Column:
    """``[MM][SS.t]``: minute of the hour, second and truncated tenth, in UTC."""
    us = F.unix_micros(as_col(ts))
    minute = F.pmod(floor_div(us, 60 * MICROS_PER_SECOND), F.lit(60))
    second = F.pmod(floor_div(us, MICROS_PER_SECOND), F.lit(60))
    tenth = F.pmod(floor_div(us, 100_000), F.lit(10))
    return F.concat(
        F.lit("["), _two_digits(minute), F.lit("]["), _two_digits(second), F.lit("."), tenth.cast("string"), F.lit("]")
    )


def truncate_micros(ts, unit_micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``unit_micros`` holding ``ts``."""
    us = F.unix_micros(as_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_micros)))


def hour_start(ts) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return truncate_micros(ts, MICROS_PER_HOUR)


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts``."""
    us = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(floor_div(us, MICROS_PER_DAY).cast("int"))


def tenths_between(later, earlier) -> Column:
    """Whole tenths of a second from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(as_col(later)) - F.unix_micros(as_col(earlier))
    return F.when(diff >= 0, floor_div(diff, 100_000)).otherwise(-floor_div(-diff, 100_000))


def tenths_to_decimal(tenths) -> Column:
    """Tenths of a second as ``DECIMAL(18,1)`` seconds."""
    return (as_col(tenths).cast("decimal(18,0)") / F.lit(10)).cast("decimal(18,1)")


def seconds_text(seconds_decimal) -> Column:
    """Render ``DECIMAL(18,1)`` seconds as ``7.5``, ``0.0``, ``125.3``."""
    return as_col(seconds_decimal).cast("string")


def add_seconds(ts, seconds_decimal) -> Column:
    """``ts`` plus decimal seconds, exact to the microsecond."""
    us = F.unix_micros(as_col(ts)) + (as_col(seconds_decimal) * F.lit(MICROS_PER_SECOND)).cast("long")
    return F.timestamp_micros(us)
