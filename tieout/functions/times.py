"""Arithmetic on TIMESTAMP_NTZ columns. All functions are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    extract,
    floor,
    greatest,
    least,
    lit,
    make_dt_interval,
    timestamp_micros,
    trunc,
    unix_date,
)

from tieout.functions.columns import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Exceeds the supported date range, but is small enough to add to any date without overflow.
_UNLIMITED_DAYS = 4_000_000


def timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the exact absolute interval between two timestamps."""
    return F.abs(as_column(a) - as_column(b))


def day_gap(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the absolute difference between two timestamps in whole 24-hour periods, e.g. 2 for 71 hours."""
    return extract(lit("DAY"), distance(a, b)).cast("bigint")


def lag_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed, fractional number of hours from ``start`` to ``end``."""
    return _diff_micros(start, end) / MICROS_PER_HOUR


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return _diff_micros(expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp)


def to_watermark_timestamp(timestamp: ColumnOrName) -> Column:
    """Interpret the timestamp as UTC and clamp it to after the Unix epoch, as watermarks require."""
    return timestamp_micros(greatest(epoch_micros(timestamp), lit(1_000_000)))


def add_days(timestamp: ColumnOrName, days: Column | int) -> Column:
    return as_column(timestamp) + make_dt_interval(lit(days))


def cast_to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(cast_to_date(timestamp), "month")


def time_bucket(timestamp: ColumnOrName, days: Column | int) -> Column:
    """Return the timestamp's bucket index, using epoch-aligned buckets of ``days`` days."""
    return floor(unix_date(cast_to_date(timestamp)) / days)


def reach(window_days: Column | int) -> Column | int:
    """Return the exclusive upper bound, in days, on the gap between two timestamps within a date window."""
    if isinstance(window_days, Column):
        return least(window_days, lit(_UNLIMITED_DAYS)) + 1
    return min(window_days, _UNLIMITED_DAYS) + 1


def _diff_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    return call_function(
        "div", as_column(end) - as_column(start), expr("INTERVAL 1 MICROSECOND")
    )
