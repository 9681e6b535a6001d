"""Second-pass heuristic matching for postings recorded under a different id.

A residual payment and posting are *candidates* when they share the *blocking keys* (user, currency
and cents) and fall within the date window. Identical recurring payments make the number of candidate
pairs per block quadratic, so only :func:`heuristic_candidates` enumerates them all. The other
operators use a sweep line over event time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
    when,
)

from tieout.functions.times import add_days, day_gap, time_bucket, reach
from tieout.operators.running import OrderedScan, RunningAggregate
from tieout.operators.skew import join_lookup, grid_join, with_group_aggregates
from tieout.sources.storage import stage

BLOCKING_KEYS = ("user_id", "currency", "cents")

# Columns copied from the selected candidate to the payment row, in candidate sort order.
CANDIDATE_COLUMNS = (
    "external_id",
    "posting_date",
    "amount_l",
    "user_id_l",
    "currency_l",
)

# Tie-break order for sweep events with the same timestamp. Both window bounds are exclusive.
CLOSES, STANDS, OPENS = 0, 1, 2


def filter_matchable(records: DataFrame) -> DataFrame:
    """Drop residuals with a null blocking key or event time."""
    return records.dropna(subset=[*BLOCKING_KEYS, "event_at"])


def build_sweep_events(
    records: DataFrame, is_interval: Column, days: Column | int
) -> DataFrame:
    """Expand records into sweep-line events with a type (``mark``) and timestamp (``marked_at``).

    Records matching ``is_interval`` emit open and close events for their date window. Every other
    record emits one point event and is a candidate for exactly the records whose windows contain it.
    """
    event_types = when(is_interval, expr(f"array({OPENS}, {CLOSES})")).otherwise(
        expr(f"array({STANDS})")
    )
    event_time = add_days("event_at", (STANDS - col("mark")) * reach(days))
    return records.withColumn("mark", explode(event_types)).withColumn(
        "marked_at", event_time
    )


def select_first_candidate(records: DataFrame, days: int) -> DataFrame:
    """Select the first candidate per residual ``txn_id``, ordered by id, date and amount rather than proximity.

    Output columns: ``txn_id``, the ``CANDIDATE_COLUMNS`` and ``posting_repeats``.
    """
    return select_first_candidate_by_window(
        records.withColumn("date_window", lit(days))
    )


def select_first_candidate_by_window(
    records: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Select candidates as in :func:`select_first_candidate`, among records with the same ``date_window``.

    One candidate is selected for each combination of ``txn_id`` and the ``per`` columns.

    Time buckets are exactly as wide as a posting's full window, so each window opens in one bucket
    and closes in the next. A payment's candidates are the postings that open before it or close after
    it within its bucket, so a forward and a backward running minimum find the first candidate.
    """
    days = col("date_window")
    events = build_sweep_events(
        filter_matchable(records).filter(days >= 0), ~col("is_payment"), days
    )
    events = events.withColumn("period", time_bucket("marked_at", reach(days) * 2))
    posting = """named_struct('external_id', record_id, 'posting_date', event_at, 'amount_l', amount,
                              'user_id_l', user_id, 'currency_l', currency, 'posting_repeats', is_repeated)"""
    scan = OrderedScan(
        events,
        [*BLOCKING_KEYS, "date_window", "period"],
        ["marked_at", "mark", "record_id"],
    )
    running_minimums = scan.running(
        scan.without_hot_copies(events),
        opened=RunningAggregate("min", expr(f"IF(mark = {OPENS}, {posting}, NULL)")),
        closing=RunningAggregate(
            "min", expr(f"IF(mark = {CLOSES}, {posting}, NULL)"), backwards=True
        ),
    )
    return (
        running_minimums.filter("is_payment AND coalesce(opened, closing) IS NOT NULL")
        .groupBy(col("record_id").alias("txn_id"), *per)
        .agg(expr("min(least(opened, closing)) AS pick"))
        .select("txn_id", *per, "pick.*")
    )


def heuristic_backfill(pairs: DataFrame, picks: DataFrame) -> DataFrame:
    """Backfill all rows of each payment from its selected candidate, preserving the row count.

    The posting keeps its own row and can match multiple payments. Backfilled rows remain ``left_only``,
    with no ``entry_id`` or ledger duplicate flag.
    """
    candidate_lookup = picks.select("txn_id", struct(*CANDIDATE_COLUMNS).alias("_pick"))
    needs_backfill = expr("_merge = 'left_only' AND txn_id IS NOT NULL")
    backfilled = join_lookup(pairs.filter(needs_backfill), candidate_lookup, ["txn_id"])
    backfilled = backfilled.withColumns(
        {name: col(f"_pick.{name}") for name in CANDIDATE_COLUMNS}
    ).drop("_pick")
    return backfilled.unionByName(pairs.filter(~needs_backfill))


def consuming_backfill(pairs: DataFrame, picks: DataFrame) -> DataFrame:
    """Backfill as in :func:`heuristic_backfill`, assigning each posting to the lowest ``txn_id`` that selected it.

    The posting's own row is dropped unless its id is duplicated in the ledger. Other payments that
    selected it do not fall back to another candidate.
    """
    assignments = (
        picks.groupBy("external_id")
        .agg(expr("min_by(struct(*), txn_id) AS pick"))
        .select("pick.*")
    )
    consumed_keys = assignments.selectExpr(
        "external_id", "false AS dup_flag_l", "'right_only' AS _merge"
    )
    remaining_pairs = join_lookup(
        pairs.filter("_merge != 'left_only'"),
        consumed_keys,
        consumed_keys.columns,
        "left_anti",
    )
    return heuristic_backfill(
        pairs.filter("_merge = 'left_only'"), assignments
    ).unionByName(remaining_pairs)


def claimants(picks: DataFrame) -> DataFrame:
    """Count the ``txn_id`` values that selected each ``external_id``."""
    return picks.groupBy("external_id").agg(count("*").alias("claimants"))


def join_within_window(records: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Join payments to postings on ``keys`` within the date window.

    The output includes the keys, ``day_gap``, and the two records as ``payment`` and ``posting`` structs.
    Only records in the same or adjacent time buckets are compared, and skewed buckets are spread
    across tasks with a grid join.
    """
    width = reach(days) * 2
    start_bucket = time_bucket(add_days("event_at", -reach(days)), width)
    buckets = when(col("is_payment"), array(time_bucket("event_at", width))).otherwise(
        array(start_bucket, start_bucket + 1)
    )
    payload = struct(
        *(name for name in records.columns if name not in (*keys, "is_payment"))
    )
    bucketed = records.select(
        *keys, "is_payment", payload.alias("item"), explode(buckets).alias("period")
    )
    pairs = join_sides(bucketed, [*keys, "period"]).drop("period")
    return pairs.withColumn(
        "day_gap", day_gap("payment.event_at", "posting.event_at")
    ).filter(col("day_gap") <= days)


def join_sides(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join payments to postings on ``keys``, returning their ``item`` values as ``payment`` and ``posting``.

    The ``payments`` and ``postings`` columns hold each side's row count for the join key.
    """
    counts = {
        "payments": expr("count_if(is_payment)"),
        "postings": expr("count_if(NOT is_payment)"),
    }
    joinable = stage(
        with_group_aggregates(records, keys, counts).filter(
            "payments > 0 AND postings > 0"
        ),
        "shared-keys",
    )
    payments = joinable.filter("is_payment").selectExpr(
        *keys, *counts, "item AS payment"
    )
    postings = joinable.filter("NOT is_payment").selectExpr(
        *keys, *counts, "item AS posting"
    )
    return grid_join(payments, postings, keys, *counts)


def heuristic_candidates(records: DataFrame, days: int) -> DataFrame:
    """Return one row per candidate pair of residuals. The input must include ``entry_id``."""
    records = filter_matchable(records).select(
        *BLOCKING_KEYS, "is_payment", "record_id", "entry_id", "event_at"
    )
    return join_within_window(records, BLOCKING_KEYS, days).selectExpr(
        "payment.record_id AS txn_id",
        "posting.entry_id",
        "posting.record_id AS external_id",
        *BLOCKING_KEYS,
        "payment.event_at AS settled_at",
        "posting.event_at AS posting_date",
        "day_gap",
    )


def keep_period_endpoints(
    records: DataFrame, keys: Sequence[str], days: int
) -> DataFrame:
    """Keep the first and last event time per key and time bucket; their windows cover those of the dropped rows."""
    return (
        records.groupBy(*keys, time_bucket("event_at", reach(days)))
        .agg(expr("array_distinct(array(min(event_at), max(event_at))) AS times"))
        .select(*keys, explode("times").alias("event_at"))
    )


def build_anchor_edges(records: DataFrame, days: int) -> DataFrame:
    """Link each record to at most three candidates (``anchor_id``), preserving the candidate graph's connectivity.

    With time buckets of width ``reach(days)``, a record's anchors are the other feed's earliest records
    in the same and next buckets, and its latest in the previous bucket. If a bucket contains any
    candidate for the record, its anchor is also a candidate.
    """
    bucketed = records.withColumn("period", time_bucket("event_at", reach(days)))
    sort_key = struct("event_at", "record_id")
    anchors = (
        bucketed.groupBy(*BLOCKING_KEYS, "is_payment", col("period").alias("own"))
        .agg(F.min(sort_key).alias("earliest"), F.max(sort_key).alias("latest"))
        .selectExpr(
            *BLOCKING_KEYS,
            "NOT is_payment AS is_payment",
            "stack(3, own - 1, earliest, own, earliest, own + 1, latest) AS (period, anchor)",
        )
    )
    return (
        bucketed.join(anchors, [*BLOCKING_KEYS, "is_payment", "period"])
        .filter(day_gap("event_at", "anchor.event_at") <= days)
        .selectExpr("is_payment", "record_id", "anchor.record_id AS anchor_id")
    )


def count_candidates(records: DataFrame, days: int) -> DataFrame:
    """Count distinct candidate posting ids for each residual ``txn_id`` that has at least one."""
    endpoints = stage(
        keep_period_endpoints(
            filter_matchable(records), [*BLOCKING_KEYS, "is_payment", "record_id"], days
        ),
        "thinned",
    )
    postings = endpoints.filter("NOT is_payment")
    payments = endpoints.filter("is_payment")
    duplicate_ids = (
        payments.groupBy("record_id").count().filter("count > 1").select("record_id")
    )

    # Multiple rows of a payment id can match the same posting id, so these need a join and a distinct count.
    duplicate_payments = join_lookup(
        payments, duplicate_ids, ["record_id"], "left_semi"
    )
    join_counts = (
        join_within_window(
            duplicate_payments.unionByName(postings), BLOCKING_KEYS, days
        )
        .groupBy(col("payment.record_id").alias("txn_id"))
        .agg(count_distinct("posting.record_id").alias("candidate_ids"))
    )
    sweep_counts = _count_ids_in_window(
        endpoints,
        join_lookup(payments, duplicate_ids, ["record_id"], "left_anti"),
        days,
    )
    return sweep_counts.unionByName(join_counts)


def _count_ids_in_window(
    records: DataFrame, payments: DataFrame, days: int
) -> DataFrame:
    """Count distinct posting ids in each payment's date window using a running sum of +1/-1 deltas."""

    def build_bucketed_events(df: DataFrame) -> DataFrame:
        events = build_sweep_events(df, ~col("is_payment"), days)
        return events.withColumn("period", time_bucket("marked_at", reach(days) * 2))

    # Within a bucket, an id is active until its last close event and again from its first open event.
    # If the two intervals overlap, it is active for the whole bucket.
    keys = [*BLOCKING_KEYS, "period"]
    order_by = ["marked_at", "mark", "record_id"]
    deltas = (
        build_bucketed_events(records.filter("NOT is_payment"))
        .groupBy(*keys, "record_id")
        .agg(
            expr(f"max(IF(mark = {CLOSES}, marked_at, NULL)) AS closes"),
            expr(f"min(IF(mark = {OPENS}, marked_at, NULL)) AS opens"),
        )
        .selectExpr(
            *keys,
            "record_id",
            f"""stack(3,
                      NULL, {OPENS}, IF(closes IS NULL, 0, 1),
                      closes, {CLOSES}, IF(closes IS NULL OR opens < closes, 0, -1),
                      opens, {OPENS}, IF(opens IS NULL OR opens < closes, 0, 1)
                ) AS (marked_at, mark, change)""",
        )
        .filter("change != 0")
    )
    payment_events = build_bucketed_events(payments).selectExpr(
        *keys, *order_by, "0 AS change"
    )
    events = stage(deltas.unionByName(payment_events), "id-marks")
    running_counts = OrderedScan(events, keys, order_by).running(
        events, candidate_ids=RunningAggregate("sum", "change")
    )
    return running_counts.filter(f"mark = {STANDS} AND candidate_ids > 0").selectExpr(
        "record_id AS txn_id", "candidate_ids"
    )
