"""Exception label counts for many-to-many ids with too many pairs to enumerate.

Each label depends on a single field, so it is enough to count, for each payment, the postings with
the same id that share its currency, fall within its date window, or fall within its amount
tolerance. The last two counts are computed as differences of prefix sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tieout.feeds import Tolerance
from tieout.functions.checks import is_within_amount_tolerance
from tieout.functions.money import to_decimal_amount
from tieout.functions.times import MICROS_PER_DAY, epoch_micros, reach
from tieout.operators.id_match import HAS_PAYMENT, HAS_POSTING
from tieout.operators.running import OrderedScan, RunningAggregate
from tieout.operators.skew import join_lookup
from tieout.sources.storage import stage

# Enough iterations to converge to two adjacent doubles for typical amounts, even near zero.
_BISECTION_STEPS = 128

# Number of pair rows per payment for each exception label.
_LABEL_COUNT_EXPRS = {
    "duplicate_processor": "_postings",
    "duplicate_ledger": "_postings",
    "currency_mismatch": "_postings - same_currency",
    "invalid_date": "_postings - IF(settled_at IS NULL, 0, dated)",
    "date_out_of_window": "IF(settled_at IS NULL, 0, dated - in_window)",
    "invalid_amount": "_postings - IF(amount_p IS NULL, 0, priced)",
    "amount_out_of_tolerance": "IF(amount_p IS NULL, 0, priced - in_tolerance)",
}


def count_labels(
    groups: DataFrame, tolerance: Tolerance, exact_amounts: bool = False
) -> DataFrame:
    """Compute ``pair_rows`` per payment and ``exception_type`` for id groups with duplicates in both feeds."""
    payments = groups.filter(HAS_PAYMENT)
    postings = groups.filter(HAS_POSTING).withColumn("txn_id", col("external_id"))

    settled_micros = epoch_micros("settled_at")
    max_gap_micros = reach(tolerance.days) * MICROS_PER_DAY - 1
    date_range = (
        epoch_micros("posting_date"),
        settled_micros - max_gap_micros,
        settled_micros + max_gap_micros,
    )
    if exact_amounts:
        payment_amount = to_decimal_amount("amount_p")
        amount_tolerance = to_decimal_amount(lit(tolerance.amount))
        amount_range = (
            to_decimal_amount("amount_l"),
            payment_amount - amount_tolerance,
            payment_amount + amount_tolerance,
        )
    else:
        amount_range = (
            col("amount_l"),
            _find_tolerance_bound(tolerance.amount, -1),
            _find_tolerance_bound(tolerance.amount, 1),
        )

    non_null_counts = postings.groupBy("txn_id").agg(
        count("posting_date").alias("dated"), count("amount_l").alias("priced")
    )
    by_currency = postings.groupBy("txn_id", col("currency_l").alias("currency_p"))
    with_counts = join_lookup(payments, non_null_counts, ["txn_id"])
    for field, counts in {
        "currency_p": by_currency.agg(count("currency_l").alias("same_currency")),
        "settled_at": _count_between(
            payments, postings, "settled_at", *date_range, name="in_window"
        ),
        "amount_p": _count_between(
            payments, postings, "amount_p", *amount_range, name="in_tolerance"
        ),
    }.items():
        with_counts = join_lookup(with_counts, counts, ["txn_id", field]).fillna(
            0, counts.columns[-1]
        )
    stack_args = ", ".join(
        f"'{label}', {count_expr}" for label, count_expr in _LABEL_COUNT_EXPRS.items()
    )
    unpivoted = with_counts.selectExpr(
        "*",
        f"stack({len(_LABEL_COUNT_EXPRS)}, {stack_args}) AS (exception_type, pair_rows)",
    )
    return unpivoted.filter("pair_rows > 0").withColumns(
        {"_merge": lit("both"), "is_sole": lit(False)}
    )


def _count_between(
    payments: DataFrame,
    postings: DataFrame,
    field: str,
    value: Column,
    low: Column,
    high: Column,
    name: str,
) -> DataFrame:
    """Count postings with ``value`` in ``[low, high]`` for each id and distinct payment ``field`` value."""
    bounds = (
        struct(bound.alias("position"), lit(sign).alias("sign"))
        for bound, sign in ((low, -1), (high, 1))
    )
    ranges = (
        payments.select("txn_id", field).distinct().select("*", inline(array(*bounds)))
    )
    points = (
        postings.groupBy("txn_id", value.alias("position"))
        .count()
        .withColumn("sign", lit(0))
    )
    events = stage(
        ranges.unionByName(points, allowMissingColumns=True).dropna(
            subset=["position"]
        ),
        "ranges",
    )
    running_counts = OrderedScan(events, ["txn_id"], ["position", "sign"]).running(
        events, passed=RunningAggregate("sum", "count")
    )
    return (
        running_counts.filter("sign != 0")
        .groupBy("txn_id", field)
        .agg(expr("sum(sign * passed)").alias(name))
    )


def _find_tolerance_bound(tolerance: float, direction: int) -> Column:
    """Use bisection to find the furthest double from ``amount_p`` that is still within tolerance.

    Adding the tolerance directly could miss the bound because of floating-point rounding.
    """

    def bisect(bounds: Column, _: Column) -> Column:
        midpoint = (bounds[0] + bounds[1]) / 2
        in_tolerance = is_within_amount_tolerance("amount_p", midpoint, tolerance)
        return when(in_tolerance, array(midpoint, bounds[1])).otherwise(
            array(bounds[0], midpoint)
        )

    initial_bounds = array(
        "amount_p", col("amount_p") + direction * (2 * tolerance + 1)
    )
    return aggregate(sequence(lit(1), lit(_BISECTION_STEPS)), initial_bounds, bisect)[0]
