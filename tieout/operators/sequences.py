"""Checks over records ordered by serial number, time or cumulative amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from tieout.functions.ids import parse_serial_number
from tieout.functions.money import cents
from tieout.operators.running import OrderedScan, RunningAggregate
from tieout.operators.skew import join_lookup


def find_sequence_gaps(records: DataFrame) -> DataFrame:
    """Find gaps in the payment serial numbers of unioned records, and count the missing ids that were posted."""
    serials = records.select(
        "is_payment", parse_serial_number("record_id").alias("serial")
    ).filter("serial IS NOT NULL")
    distinct_serials = serials.groupBy("serial").agg(
        F.max("is_payment").alias("delivered")
    )
    last_delivered = RunningAggregate(
        "max", expr("IF(delivered, serial, NULL)"), inclusive=False
    )
    return (
        OrderedScan(serials, [], ["serial"])
        .running(distinct_serials, previous=last_delivered)
        .filter("previous IS NOT NULL AND (NOT delivered OR serial > previous + 1)")
        .groupBy(expr("previous + 1 AS gap_start"))
        .agg(
            expr("min(IF(delivered, serial, NULL)) - 1 AS gap_end"),
            expr("count_if(NOT delivered) AS posted_ids"),
        )
        .filter("gap_end IS NOT NULL")
        .selectExpr(
            "gap_start",
            "gap_end",
            "gap_end - gap_start + 1 AS missing_ids",
            "posted_ids",
        )
    )


def find_double_charges(payments: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Find runs of identical charges with different ids, each at most ``max_gap_seconds`` after the previous one."""
    keys = ["user_id", "merchant", "currency", "cents"]
    order_by = ["created_at", "txn_id"]
    charges = (
        payments.withColumn("cents", cents("amount"))
        .select(*keys, *order_by)
        .dropna()
        .filter("cents > 0")
    )
    scan = OrderedScan(charges, keys, order_by)
    with_previous = scan.running(
        scan.without_hot_copies(charges),
        previous=RunningAggregate("max", "created_at", inclusive=False),
    )
    continues_run = (
        f"created_at - previous <= make_dt_interval(0, 0, 0, {max_gap_seconds})"
    )
    return (
        scan.running(
            with_previous,
            first_at=RunningAggregate(
                "max", expr(f"IF({continues_run}, NULL, created_at)")
            ),
        )
        .groupBy(*keys, "first_at")
        .agg(
            F.max("created_at").alias("last_at"),
            count_distinct("txn_id").alias("charges"),
            F.min("txn_id").alias("first_txn_id"),
        )
        .filter("charges > 1")
        .withColumn("excess_cents", expr("cents * (charges - 1)"))
    )


def match_reversals(postings: DataFrame) -> DataFrame:
    """Match each distinct negative posting to the positive posting it reverses, if any, in FIFO order."""
    columns = [
        "entry_id",
        "external_id",
        "user_id",
        "currency",
        "cents",
        "posting_date",
    ]
    keys = ["external_id", "user_id", "currency", "size"]
    order_by = ["posting_date", "entry_id"]
    entries = postings.withColumn("cents", cents("amount")).select(
        *columns, F.abs("cents").alias("size")
    )
    entries = entries.dropna().filter("cents != 0")
    # Few postings are negative, so filter out the groups without one before sorting.
    reversal_keys = entries.filter("cents < 0").select(keys).distinct()
    ranked = OrderedScan(entries, keys, order_by).running(
        join_lookup(entries, reversal_keys, keys, "left_semi").distinct(),
        negatives=RunningAggregate("sum", expr("int(cents < 0)")),
        positives=RunningAggregate("sum", expr("int(cents > 0)")),
    )
    return (
        ranked.groupBy(*keys, expr("IF(cents < 0, negatives, positives)"))
        .agg(
            *(
                expr(f"max(IF(cents < 0, {name}, NULL)) AS {name}")
                for name in ("cents", *order_by)
            ),
            *(
                expr(f"max(IF(cents > 0, {name}, NULL)) AS offset_{name}")
                for name in order_by
            ),
        )
        .select(*columns, "offset_entry_id", "offset_posting_date")
        .filter("cents IS NOT NULL")
    )


def compute_running_balances(records: DataFrame) -> DataFrame:
    """Compute each user's running balance of settled but unposted cents from unioned records, and when it opened."""
    keys = ["user_id", "currency"]
    signed_amounts = records.selectExpr(
        *keys, "event_at", "IF(is_payment, cents, -cents) AS cents"
    ).dropna()
    changes = signed_amounts.groupBy(*keys, "event_at").agg(
        F.sum("cents").alias("change_cents")
    )
    scan = OrderedScan(signed_amounts, keys, ["event_at"])
    balances = scan.running(
        changes, balance_cents=RunningAggregate("sum", "change_cents")
    )
    last_opened_at = RunningAggregate(
        "max", expr("IF(balance_cents = change_cents, event_at, NULL)")
    )
    return scan.running(balances, opened=last_opened_at).selectExpr(
        *keys,
        "event_at",
        "change_cents",
        "balance_cents",
        "IF(balance_cents = 0, NULL, opened) AS open_since",
    )


def monetary_unit_sample(
    payments: DataFrame, interval_cents: int, start_cents: int
) -> DataFrame:
    """Return the payments that contain a selection point, accumulating absolute amounts per currency in id order."""
    if not 0 < start_cents <= interval_cents:
        raise ValueError("the first selection point must lie within the first interval")
    amounts = payments.select(
        "currency", "txn_id", F.abs(cents("amount")).alias("cents")
    ).dropna()
    population = amounts.groupBy("currency", "txn_id").agg(
        F.max("cents").alias("cents")
    )

    def count_points_sql(total_sql: str) -> str:
        return f"(({total_sql} + {interval_cents - start_cents}) DIV {interval_cents})"

    return (
        OrderedScan(amounts, ["currency"], ["txn_id"])
        .running(population, cumulative_cents=RunningAggregate("sum", "cents"))
        .withColumn(
            "hits",
            expr(
                f"{count_points_sql('cumulative_cents')} - {count_points_sql('cumulative_cents - cents')}"
            ),
        )
        .filter("hits > 0")
        .select("currency", "txn_id", "cents", "cumulative_cents", "hits")
    )
