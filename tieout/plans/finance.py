"""Financial reconciliation reports. Amounts are summed in integer cents and never across currencies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from tieout.feeds import DEFAULT_TOLERANCE, Tolerance
from tieout.functions.columns import total
from tieout.functions.money import cents
from tieout.functions.times import (
    cast_to_date,
    day_gap,
    truncate_to_month,
    timestamp_literal,
)
from tieout.operators.sequences import compute_running_balances
from tieout.operators.skew import join_lookup
from tieout.reconciliation import reconcile, reconcile_breaks
from tieout.sources.tables import read_narrow_feeds, read_records

QUARTER_END = datetime(2026, 4, 1)


def balance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the full difference between the processor and ledger totals by cause, per currency."""
    causes = {
        "no_id_cents": "record_id IS NULL",
        "processor_only_cents": "postings = 0",
        "ledger_only_cents": "payments = 0",
        "amount_drift_cents": "payments = 1 AND postings = 1",
        "repeated_id_cents": "true",
    }
    first_cause = coalesce(
        *(when(expr(condition), cause) for cause, condition in causes.items())
    )
    return (
        read_records(spark, data_dir)
        .filter("cents IS NOT NULL")
        .groupBy("currency", "record_id")
        .agg(
            expr("count_if(is_payment) AS payments"),
            expr("count_if(NOT is_payment) AS postings"),
            expr("sum(IF(is_payment, cents, 0)) AS paid"),
            expr("sum(IF(is_payment, 0, cents)) AS posted"),
        )
        .withColumn("cause", first_cause)
        .groupBy("currency")
        .agg(
            total("paid").alias("processor_cents"),
            *(
                total(expr("posted - paid"), col("cause") == cause).alias(cause)
                for cause in causes
            ),
            total("posted").alias("ledger_cents"),
        )
    )


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts and totals for both feeds per currency, with their cumulative difference."""
    cumulative_window = Window.partitionBy("currency").orderBy(
        asc_nulls_last("business_day")
    )
    cumulative_diff = when(
        col("business_day").isNotNull(),
        F.sum("difference_cents").over(cumulative_window),
    )
    return (
        read_records(spark, data_dir)
        .groupBy("currency", cast_to_date("event_at").alias("business_day"))
        .agg(
            expr("count_if(is_payment) AS payments"),
            expr("count_if(NOT is_payment) AS postings"),
            total("cents", col("is_payment")).alias("processor_cents"),
            total("cents", ~col("is_payment")).alias("ledger_cents"),
        )
        .withColumn("difference_cents", expr("ledger_cents - processor_cents"))
        .withColumn("cumulative_difference_cents", cumulative_diff)
    )


def user_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's running balance of settled but unposted amounts, to show when the feeds diverged."""
    return compute_running_balances(read_records(spark, data_dir))


def month_end_cutoff(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Run the period-close cut-off test: total the amounts settled in one month but posted in another."""
    settled_month = truncate_to_month("settled_at")
    posted_month = truncate_to_month("posting_date")
    return (
        reconcile(
            *read_narrow_feeds(spark, data_dir),
            tolerance,
            skip=settled_month == posted_month,
        )
        .unduplicated.withColumns(
            {"settled_month": settled_month, "posted_month": posted_month}
        )
        .filter("settled_month != posted_month")
        .groupBy("settled_month", "posted_month", col("currency_p").alias("currency"))
        .agg(
            count("*").alias("pairs"),
            count_if("match_flag").alias("matched_pairs"),
            total(cents("amount_p")).alias("cents"),
        )
    )


def out_of_balance_causes(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Aggregate the differences in pairs with mismatched amounts by likely cause and currency."""
    cause = f"""CASE WHEN abs(posted - paid) <= {tolerance.cents} THEN 'rounding'
                     WHEN posted = -paid THEN 'sign_flipped'
                     WHEN posted = try_multiply(paid, 100) OR paid = try_multiply(posted, 100) THEN 'decimal_shift'
                     WHEN abs(posted) < abs(paid) THEN 'under_posted'
                     ELSE 'over_posted' END AS cause"""
    return (
        reconcile_breaks(*read_narrow_feeds(spark, data_dir), tolerance)
        .unduplicated.filter(
            expr("currency_p = currency_l")
            & (expr("abs(amount_p - amount_l)") > tolerance.amount)
        )
        .withColumns({"paid": cents("amount_p"), "posted": cents("amount_l")})
        .groupBy(col("currency_p").alias("currency"), expr(cause))
        .agg(
            count("*").alias("pairs"),
            expr("sum(posted - paid) AS net_cents"),
            expr("sum(abs(posted - paid)) AS gross_cents"),
            expr("max(abs(posted - paid)) AS largest_cents"),
        )
    )


def open_item_aging(
    spark: SparkSession,
    data_dir: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    cutoff: datetime = QUARTER_END,
) -> DataFrame:
    """Count and total the unmatched payments and postings as of ``cutoff``, by age bucket."""
    cutoff_ts = timestamp_literal(cutoff)
    as_of_feeds = (
        df.filter(col("received_at") < cutoff_ts)
        for df in read_narrow_feeds(spark, data_dir, "received_at")
    )
    run = reconcile(*as_of_feeds, tolerance, reuse=True, skip=lit(True))
    matched_posting_ids = run.picks.select("external_id").distinct()
    payments = run.leftovers.filter(
        "_merge = 'left_only' AND external_id IS NULL"
    ).selectExpr(
        "'processor' AS feed",
        "currency_p AS currency",
        "amount_p AS amount",
        "settled_at AS event_at",
    )
    postings = join_lookup(
        run.leftovers.filter("_merge = 'right_only'"),
        matched_posting_ids,
        ["external_id"],
        "left_anti",
    )
    age_days = day_gap("event_at", cutoff_ts)
    age_bucket = (
        when(col("event_at").isNull(), "undated")
        .when(col("event_at") > cutoff_ts, "future")
        .when(age_days <= 2, "0-2")
        .when(age_days <= 7, "3-7")
        .when(age_days <= 30, "8-30")
        .otherwise("31+")
    )
    return (
        payments.union(
            postings.selectExpr("'ledger'", "currency_l", "amount_l", "posting_date")
        )
        .groupBy("feed", "currency", age_bucket.alias("age_bucket"))
        .agg(
            count("*").alias("items"),
            total(cents("amount")).alias("net_cents"),
            total(F.abs(cents("amount"))).alias("gross_cents"),
        )
    )


def account_rollup(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Roll up reconciled and unreconciled ledger balances by currency, account and month, with subtotals."""
    run = reconcile(*read_narrow_feeds(spark, data_dir, "account"), tolerance)
    posting_columns = ["currency_l", "account", "posting_date", "amount_l"]
    matched_posting_ids = (
        run.leftovers.filter("match_flag")
        .selectExpr("external_id", "true AS reconciled")
        .distinct()
    )
    ledger_only = run.leftovers.filter("_merge = 'right_only'")
    postings = (
        run.singles.selectExpr(*posting_columns, "match_flag AS reconciled")
        .union(
            join_lookup(ledger_only, matched_posting_ids, ["external_id"]).selectExpr(
                *posting_columns, "reconciled IS TRUE"
            )
        )
        .union(
            run.groups.filter(
                "_kind = 'repeated' AND external_id IS NOT NULL"
            ).selectExpr(*posting_columns, "false")
        )
    )
    group_columns = ["currency", "account", "posted_month"]
    monthly_totals = postings.groupBy(
        col("currency_l").alias("currency"),
        "account",
        truncate_to_month("posting_date").alias("posted_month"),
        "reconciled",
    ).agg(count("*").alias("rows"), F.sum(cents("amount_l")).alias("cents"))
    rolled_up = monthly_totals.groupingSets(
        [group_columns, group_columns[:2], group_columns[:1]], *group_columns
    ).agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'account' ELSE 'currency' END AS detail_level"
        ),
        total("rows").alias("postings"),
        total("rows", col("reconciled")).alias("reconciled_postings"),
        total("cents", col("reconciled")).alias("reconciled_cents"),
        total("cents", ~col("reconciled")).alias("unreconciled_cents"),
    )
    return rolled_up.select(
        "detail_level", *(name for name in rolled_up.columns if name != "detail_level")
    )
