"""Column expressions for amounts, cents and percentages."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bround,
    explode,
    floor,
    greatest,
    lit,
    rint,
    when,
)

from tieout.functions.columns import ColumnOrName, as_column


def finite_or_null(amount: ColumnOrName) -> Column:
    """Replace NaN and infinite amounts with null. Relies on Spark ordering NaN above infinity."""
    amount = as_column(amount)
    return when(F.abs(amount) < math.inf, amount)


def cents(amount: ColumnOrName) -> Column:
    """Convert the amount to cents, rounding half to even (0.125 becomes 12). Non-finite amounts return null."""
    return rint(as_column(amount) * 100).try_cast("bigint")


def round_amount(amount: ColumnOrName) -> Column:
    """Round the amount to two decimal places, using the same rule as :func:`cents`."""
    return rint(as_column(amount) * 100) / 100


def to_decimal_amount(amount: ColumnOrName) -> Column:
    """Cast the amount to ``decimal(18,4)``, rounding half away from zero. Returns null on overflow."""
    return as_column(amount).try_cast("decimal(18,4)")


def explode_range_buckets(
    value: ColumnOrName, margin: float, reaching: Column | bool = True
) -> Column:
    """Explode into range-join buckets so that values at most ``margin`` apart share a join key.

    Rows where ``reaching`` is true get up to two keys; all other rows get one.
    """
    value = as_column(value)
    bucket_width = 2 * margin + 1
    buckets = array_distinct(
        array(
            floor((value - margin) / bucket_width),
            floor((value + margin) / bucket_width),
        )
    )
    return explode(
        when(lit(reaching), buckets).otherwise(array(floor(value / bucket_width)))
    )


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, which is clamped to at least 1."""
    return as_column(numerator) * 100.0 / greatest(denominator, lit(1))


def rounded_percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return bround(percentage(numerator, denominator), 2)
