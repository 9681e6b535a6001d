"""Transformations for normalized payment and posting streams with a ``received_at`` column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    window,
    window_time,
    xxhash64,
)

from tieout.feeds import PROCESSOR, Tolerance
from tieout.functions.checks import build_pair_checks
from tieout.functions.columns import alias_columns, total
from tieout.functions.money import cents
from tieout.functions.times import (
    MICROS_PER_HOUR,
    to_watermark_timestamp,
    cast_to_date,
    epoch_micros,
)
from tieout.operators.id_match import union_records
from tieout.operators.id_status import compute_id_statuses
from tieout.operators.skew import HotKeys, content_hash

# Default limit on how far out of order rows can be read before the joins treat them as late data.
WATERMARK_DELAY = "2 hours"

_CLOCK_SLACK_HOURS = 3
_SALTS_PER_HOT_ID = 32


@dataclass(frozen=True)
class HotIds:
    """Skewed ids, such as placeholders, that are salted to spread their join state across partitions.

    They determine state partitioning, so they must not change for the lifetime of a checkpoint.
    """

    payments: HotKeys = HotKeys(("txn_id",))
    postings: HotKeys = HotKeys(("external_id",))


NO_HOT_IDS = HotIds()


def first_deliveries(payments: DataFrame) -> DataFrame:
    """Deduplicate payments, emitting each record in the first micro-batch that contains it. Use update mode.

    Duplicates can arrive arbitrarily late, so state is never evicted. This uses an aggregation rather than
    ``dropDuplicates`` because partial aggregation collapses large numbers of duplicates before the shuffle.
    """
    # In a stream, current_timestamp() is the micro-batch timestamp, which is preserved on replay.
    # Adding 0.0 normalizes negative zero in the state key.
    timestamped = payments.withColumns(
        {"batch_at": current_timestamp(), "amount": col("amount") + 0.0}
    )
    deduplicated = timestamped.groupBy(PROCESSOR.columns).agg(
        expr("min(batch_at) = max(batch_at) AS is_new")
    )
    return deduplicated.filter("is_new").drop("is_new")


def join_streams_by_id(
    payments: DataFrame,
    postings: DataFrame,
    tolerance: Tolerance,
    within_hours: int,
    hot: HotIds = NO_HOT_IDS,
    disorder: str = WATERMARK_DELAY,
) -> DataFrame:
    """Join payments and postings on id if they arrive at most ``within_hours`` apart, and check each pair.

    Rows are evicted from state once they are too old to match. Rows later than the watermark delay
    ``disorder`` cannot match; ``sinks.append_with_late_rows`` captures them.
    """
    left = payments.selectExpr(
        "txn_id",
        "amount AS amount_p",
        "currency AS currency_p",
        "settled_at",
        "received_at AS received_p",
    )
    right = postings.selectExpr(
        "external_id",
        "entry_id",
        "amount AS amount_l",
        "currency AS currency_l",
        "posting_date",
        "received_at AS received_l",
    )
    left = _with_watermark(left, "_p", disorder)
    right = _with_watermark(right, "_l", disorder)
    time_condition = f"abs(received_l - received_p) <= INTERVAL {within_hours} HOURS"
    pairs = _join_on_arrival(
        left, right, time_condition, within_hours, within_hours, hot, "inner"
    )
    paired_at = greatest("received_p", "received_l").alias("paired_at")
    return pairs.select(
        "txn_id",
        "entry_id",
        paired_at,
        *alias_columns(build_pair_checks(tolerance.amount, tolerance.days)),
    )


def overdue_payments(
    payments: DataFrame,
    postings: DataFrame,
    deadline_hours: int,
    lookback_hours: int,
    hot: HotIds = NO_HOT_IDS,
    disorder: str = WATERMARK_DELAY,
    period_hours: int = 24,
) -> DataFrame:
    """Return payments with no posting received between ``lookback_hours`` before their arrival and their deadline.

    Postings are pre-aggregated before any shuffle to the first and last arrival per id and period, so a
    payment joins to one row per period regardless of posting volume. On streams, an alert is emitted once
    both feeds have advanced one period past its deadline. Batch DataFrames are also supported.
    """
    # Cap the period at a payment's window length, so any overlapping arrival range has an endpoint in the window.
    period_hours = min(period_hours, deadline_hours + lookback_hours)
    if period_hours < 1:
        raise ValueError(
            "the period and a payment's window must each be an hour or longer"
        )
    left = payments.filter("txn_id IS NOT NULL").selectExpr(
        "txn_id", "user_id", "merchant", "received_at AS received_p"
    )
    right = postings.filter("external_id IS NOT NULL").selectExpr(
        "external_id", "received_at AS received_l"
    )
    period = floor(epoch_micros("received_l") / (period_hours * MICROS_PER_HOUR))
    arrivals = (
        _with_watermark(right, "_l", disorder)
        .groupBy("external_id", window("clock_l", f"{period_hours} hours"), period)
        .agg(F.min("received_l").alias("first_l"), F.max("received_l").alias("last_l"))
        .select(
            "external_id", "first_l", "last_l", window_time("window").alias("clock_l")
        )
    )
    overlaps = (
        f"first_l - received_p <= INTERVAL {deadline_hours} HOURS "
        f"AND received_p - last_l <= INTERVAL {lookback_hours} HOURS"
    )
    left = _with_watermark(left, "_p", disorder)
    hot_payment_ids = HotIds(payments=hot.payments)
    joined = _join_on_arrival(
        left,
        arrivals,
        overlaps,
        lookback_hours,
        deadline_hours + period_hours,
        hot_payment_ids,
        "left",
    )
    return joined.filter("external_id IS NULL").selectExpr(
        "txn_id",
        "user_id",
        "merchant",
        "received_p AS received_at",
        f"received_p + INTERVAL {deadline_hours} HOURS AS deadline",
    )


def control_totals(postings: DataFrame, late_hours: int) -> DataFrame:
    """Aggregate ledger totals by day, account and currency. There is no watermark, so any day can be restated."""
    return postings.groupBy(
        cast_to_date("posting_date").alias("posting_day"), "account", "currency"
    ).agg(
        count("*").alias("postings"),
        total(cents("amount")).alias("cents"),
        expr(
            f"count_if(received_at - posting_date >= INTERVAL {late_hours} HOURS) AS late_postings"
        ),
        F.max("received_at").alias("last_received_at"),
    )


def compute_live_statuses(
    payments: DataFrame, postings: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Compute the current status of each id. Matched ids stay in state because a late duplicate reopens them."""
    statuses = compute_id_statuses(
        union_records(payments, postings, "received_at"),
        tolerance,
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return statuses.select(
        "record_id",
        "status",
        "payments",
        "postings",
        "first_received_at",
        "last_received_at",
    )


def _with_watermark(rows: DataFrame, suffix: str, disorder: str) -> DataFrame:
    time_col = f"clock{suffix}"
    return rows.withColumn(
        time_col, to_watermark_timestamp(f"received{suffix}")
    ).withWatermark(time_col, disorder)


def _join_on_arrival(
    payments: DataFrame,
    postings: DataFrame,
    in_time: str,
    hours_before: int,
    hours_after: int,
    hot: HotIds,
    how: str,
) -> DataFrame:
    # The watermark columns only control state eviction, so their bounds are padded for daylight saving in the
    # session time zone. The in_time condition on the timezone-naive timestamps determines which rows match.
    conditions = [
        "txn_id = external_id",
        f"({in_time}) IS TRUE",
        f"clock_l >= clock_p - INTERVAL {hours_before + _CLOCK_SLACK_HOURS} HOURS",
        f"clock_l <= clock_p + INTERVAL {hours_after + _CLOCK_SLACK_HOURS} HOURS",
    ]
    # For hot ids, assign one salt per row on the skewed side and replicate the other side across all salts.
    if hot.payments:
        payments = payments.withColumn(
            "payment_lane", _assign_salt(payments, hot.payments.test("txn_id"))
        )
        postings = postings.withColumn(
            "visited_payments", _explode_salts(hot.payments.test("external_id"))
        )
        conditions.append("payment_lane = visited_payments")
    if hot.postings:
        postings = postings.withColumn(
            "posting_lane", _assign_salt(postings, hot.postings.test("external_id"))
        )
        payments = payments.withColumn(
            "visited_postings", _explode_salts(hot.postings.test("txn_id"))
        )
        conditions.append("posting_lane = visited_postings")
    return payments.join(postings, expr(" AND ".join(conditions)), how)


def _assign_salt(rows: DataFrame, is_hot: Column) -> Column:
    """Derive a salt for hot rows from their content and source partition, so it is stable across task retries."""
    salt = xxhash64(content_hash(rows), spark_partition_id())
    return when(is_hot, pmod(salt, lit(_SALTS_PER_HOT_ID))).otherwise(0).cast("int")


def _explode_salts(is_hot: Column) -> Column:
    return explode(sequence(lit(0), when(is_hot, _SALTS_PER_HOT_ID - 1).otherwise(0)))
