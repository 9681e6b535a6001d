"""Reports for root cause analysis and prioritization of reconciliation exceptions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    sequence,
)

from tieout.feeds import DEFAULT_TOLERANCE, Tolerance
from tieout.functions.columns import null_as_false, total
from tieout.functions.money import cents
from tieout.functions.times import cast_to_date
from tieout.operators.running import OrderedScan, RunningAggregate
from tieout.operators.skew import join_lookup
from tieout.operators.summary import count_distinct_payments
from tieout.reconciliation import reconcile, reconcile_breaks
from tieout.sources.storage import stage
from tieout.sources.tables import read_narrow_feeds


def merchant_scorecard(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Rank merchants by their number of distinct unreconciled payments."""
    categories = {
        "matched_by_id": "match_flag AND _merge = 'both'",
        "matched_by_heuristic": "match_flag AND _merge != 'both'",
        "duplicated": "dup_flag_p OR dup_flag_l IS TRUE",
        "unposted": "external_id IS NULL",
    }
    # All rows of an id fall into the same categories, so distinct id counts are additive across groups.
    merchants = (
        _compute_payment_outcomes(spark, data_dir, tolerance, "merchant")
        .groupBy(
            "merchant",
            *(expr(condition).alias(name) for name, condition in categories.items()),
        )
        .agg(count_distinct_payments().alias("ids"))
        .groupBy("merchant")
        .agg(
            total("ids").alias("payments"),
            *(total("ids", col(name)).alias(name) for name in categories),
        )
        .selectExpr(
            "*",
            "(matched_by_id + matched_by_heuristic) / payments AS match_rate",
            "payments - matched_by_id - matched_by_heuristic AS failed",
        )
    )
    merchants = stage(merchants, "merchants")
    worse_merchant_count = RunningAggregate(
        "sum", "count", inclusive=False, backwards=True
    )
    ranks = OrderedScan(merchants, [], ["failed"]).running(
        merchants.groupBy("failed").count(), worse=worse_merchant_count
    )
    ranks = ranks.selectExpr("failed", "coalesce(worse, 0) + 1 AS exception_rank")
    return join_lookup(merchants, ranks, ["failed"]).drop("failed")


def exception_worklist(
    spark: SparkSession,
    data_dir: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    per_list: int = 20,
) -> DataFrame:
    """Return the top ``per_list`` items by absolute amount for each exception type and currency."""
    labelled_records = reconcile_breaks(
        *read_narrow_feeds(spark, data_dir), tolerance
    ).labelled_records
    rankable_records = labelled_records.withColumn(
        "cents", F.abs(cents("amount"))
    ).dropna(subset=["item_id", "cents", "currency"])
    rank_window = Window.partitionBy("exception_type", "currency").orderBy(
        desc("value_cents"), "item_id"
    )
    return (
        rankable_records.groupBy("exception_type", "currency", "item_id")
        .agg(
            F.max("cents").alias("value_cents"),
            total("pair_rows").alias("exception_rows"),
        )
        .withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= per_list)
        .select(
            "exception_type",
            "currency",
            "item_rank",
            "item_id",
            "value_cents",
            "exception_rows",
        )
    )


def match_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    baseline_days: int = 7,
    max_drop: float = 0.10,
) -> DataFrame:
    """Compare the daily match rate with a trailing baseline and flag drops greater than ``max_drop``."""
    daily_counts = (
        _compute_payment_outcomes(spark, data_dir, tolerance)
        .filter("settled_at IS NOT NULL")
        .groupBy(cast_to_date("settled_at").alias("day"))
        .agg(
            count_distinct_payments().alias("ids"),
            count_if("match_flag").alias("matches"),
        )
    )
    # Explode each day's counts onto the later days whose baseline includes it, to avoid a global sort.
    return (
        daily_counts.withColumn("ahead", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add("day", "ahead").alias("settled_day"))
        .agg(
            expr("sum(ids) FILTER (WHERE ahead = 0) AS payments"),
            expr("sum(matches) FILTER (WHERE ahead = 0) AS matched"),
            expr(
                "sum(matches) FILTER (WHERE ahead > 0) / sum(ids) FILTER (WHERE ahead > 0) AS baseline_rate"
            ),
        )
        .filter("payments IS NOT NULL")
        .selectExpr(
            "settled_day",
            "payments",
            "matched",
            "matched / payments AS match_rate",
            "baseline_rate",
        )
        .withColumn(
            "alert", null_as_false(expr("baseline_rate - match_rate") > max_drop)
        )
    )


def exception_hotspots(
    spark: SparkSession,
    data_dir: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    min_exceptions: int = 10,
    min_lift: int = 2,
) -> DataFrame:
    """Find segments with high exception rates, grouping by one or two of merchant, currency, user and day."""
    dimensions = ["merchant", "currency", "user_id", "settled_day"]
    payments = _compute_payment_outcomes(
        spark, data_dir, tolerance, "merchant", reuse=True
    ).withColumns(
        {
            "currency": col("currency_p"),
            "user_id": col("user_id_p"),
            "settled_day": cast_to_date("settled_at"),
        }
    )
    count_exprs = [
        count_distinct_payments().alias("payments"),
        (count_distinct_payments() - count_if("match_flag")).alias("exceptions"),
    ]
    total_payments, total_exceptions = payments.agg(*count_exprs).first()

    # Prune users with too few exceptions to be in a hotspot, since nearly all segments include a user.
    candidate_users = (
        payments.filter("NOT match_flag")
        .groupBy("user_id")
        .count()
        .filter(col("count") >= min_exceptions)
    )
    payments = join_lookup(
        payments, stage(candidate_users, "notable-users"), ["user_id"]
    )
    payments = payments.withColumn("user_id", expr("IF(count IS NULL, NULL, user_id)"))

    def build_segment(grouping_set: tuple[str, ...]) -> Column:
        not_null_condition = " AND ".join(
            f"{name} IS NOT NULL" for name in grouping_set
        )
        fields = ", ".join(
            f"IF({name in grouping_set}, {name}, NULL) AS {name}" for name in dimensions
        )
        return expr(f"struct({not_null_condition} AS usable, {fields})")

    segments = [
        build_segment(grouping_set)
        for size in (1, 2)
        for grouping_set in combinations(dimensions, size)
    ]
    # Use decimal literals because the products can overflow 64-bit integers.
    lift_condition = (
        f"exceptions * {total_payments}BD >= {min_lift * total_exceptions}BD * payments"
    )
    return (
        payments.select("txn_id", "dup_flag_p", "match_flag", inline(array(*segments)))
        .filter("usable")
        .groupBy(*dimensions)
        .agg(*count_exprs)
        .filter(f"exceptions >= {max(min_exceptions, 1)} AND {lift_condition}")
        .withColumn(
            "lift",
            expr("exceptions / payments") / (total_exceptions / max(total_payments, 1)),
        )
    )


def _compute_payment_outcomes(
    spark: SparkSession,
    data_dir: str,
    tolerance: Tolerance,
    *extra_columns: str,
    reuse: bool = False,
) -> DataFrame:
    run = reconcile(
        *read_narrow_feeds(spark, data_dir, *extra_columns), tolerance, reuse=reuse
    )
    return run.outcomes.filter("txn_id IS NOT NULL")
