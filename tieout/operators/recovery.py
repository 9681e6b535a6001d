"""Additional matching for residuals: reformatted ids, typos, near amounts, split postings and batched postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    sequence,
    struct,
    when,
)

from tieout.feeds import Tolerance
from tieout.functions.checks import is_within_amount_tolerance
from tieout.functions.columns import null_as_false
from tieout.functions.ids import edit_signatures, id_number, classify_single_edit
from tieout.functions.money import explode_range_buckets, cents
from tieout.functions.times import cast_to_date, day_gap, distance
from tieout.operators.heuristic import (
    BLOCKING_KEYS,
    filter_matchable,
    keep_period_endpoints,
    join_sides,
    join_within_window,
)
from tieout.operators.id_match import HAS_POSTING, residuals, union_records
from tieout.operators.running import OrderedScan, RunningAggregate
from tieout.operators.skew import join_lookup
from tieout.sources.storage import run_concurrently, stage


def match_canonical_ids(residuals_df: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Match residual payment and posting ids that have the same numeric part.

    ``confirmed``: some row pair passes the currency, amount and date checks. ``unambiguous``: no other id has the number.
    """
    numbered = stage(
        residuals_df.withColumn("id_number", id_number("record_id")), "numbered"
    ).filter("id_number IS NOT NULL")
    ids = numbered.selectExpr("id_number", "is_payment", "record_id AS item").distinct()
    pairs, confirmed_pairs = run_concurrently(
        residuals_df.sparkSession,
        lambda: join_sides(ids, ["id_number"]),
        lambda: _find_confirmed_id_pairs(numbered, tolerance),
    )
    return pairs.join(confirmed_pairs, ["payment", "posting"], "left").selectExpr(
        "payment AS txn_id",
        "posting AS external_id",
        "id_number",
        "agrees IS TRUE AS confirmed",
        "payments = 1 AND postings = 1 AS unambiguous",
    )


def _find_confirmed_id_pairs(numbered: DataFrame, tolerance: Tolerance) -> DataFrame:
    keys = ["id_number", "currency"]
    valid_records = numbered.dropna(subset=["currency", "amount", "event_at"])
    endpoints = keep_period_endpoints(
        valid_records, [*keys, "is_payment", "record_id", "amount"], tolerance.days
    )
    # Widen the tolerance by one cent so that rounding at a bucket boundary cannot drop a pair.
    amount_bucket = explode_range_buckets(
        "amount", tolerance.amount + 0.01, ~col("is_payment")
    )
    return (
        join_within_window(
            endpoints.withColumn("band", amount_bucket), [*keys, "band"], tolerance.days
        )
        .filter(
            is_within_amount_tolerance(
                "payment.amount", "posting.amount", tolerance.amount
            )
        )
        .selectExpr(
            "payment.record_id AS payment",
            "posting.record_id AS posting",
            "true AS agrees",
        )
        .distinct()
    )


def match_mistyped_ids(groups: DataFrame, window_days: int) -> DataFrame:
    """Match residual payments to candidate postings, already paired or not, whose ids are one edit away.

    ``belongs_to_other`` is true when the mistyped id is also the id of another payment.
    """
    payments = filter_matchable(residuals(groups)).filter("is_payment")
    postings = groups.filter(
        f"{HAS_POSTING} AND external_id IS NOT NULL AND posting_date IS NOT NULL"
    ).selectExpr(
        "false AS is_payment",
        "external_id AS record_id",
        "user_id_l AS user_id",
        "currency_l AS currency",
        "amount_l AS amount",
        "posting_date AS event_at",
        "_payments > 0 AS belongs_to_other",
    )
    blocks = payments.select(*BLOCKING_KEYS).distinct()
    candidate_postings = join_lookup(
        postings.withColumn("cents", cents("amount")),
        blocks,
        BLOCKING_KEYS,
        "left_semi",
    )
    records = payments.unionByName(candidate_postings, allowMissingColumns=True)
    endpoints = stage(
        keep_period_endpoints(
            records,
            [*BLOCKING_KEYS, "is_payment", "record_id", "belongs_to_other"],
            window_days,
        ),
        "thinned",
    )
    with_signatures = endpoints.withColumn(
        "signature", explode(edit_signatures("record_id"))
    )
    return (
        join_within_window(with_signatures, [*BLOCKING_KEYS, "signature"], window_days)
        .selectExpr(
            "payment.record_id AS txn_id",
            "posting.record_id AS external_id",
            "posting.belongs_to_other",
        )
        .distinct()
        .select(
            "txn_id",
            "external_id",
            classify_single_edit("txn_id", "external_id").alias("edit"),
            "belongs_to_other",
        )
        .filter("edit IS NOT NULL")
    )


def match_nearest(residuals_df: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Match each residual ``txn_id`` to the nearest residual posting by amount, then time, within both tolerances.

    Each payment is replicated to every posted amount within the tolerance, then compared only with the
    immediately preceding and following postings of that amount.
    """
    residuals_df = stage(
        filter_matchable(residuals_df).select(
            *BLOCKING_KEYS, "is_payment", "record_id", "event_at"
        ),
        "residuals",
    )
    order_by = ["event_at", "is_payment", "record_id"]
    postings = residuals_df.filter("NOT is_payment")
    amounts = postings.select(*BLOCKING_KEYS).distinct()
    amounts = amounts.withColumn(
        "band", explode_range_buckets("cents", tolerance.cents)
    )
    payment_probes = (
        residuals_df.filter("is_payment")
        .withColumnRenamed("cents", "paid")
        .withColumn(
            "band", explode_range_buckets("paid", tolerance.cents, reaching=False)
        )
        .join(amounts, ["user_id", "currency", "band"])
        .selectExpr(*BLOCKING_KEYS, *order_by, "cents - paid AS cents_diff")
        .filter(F.abs("cents_diff") <= tolerance.cents)
    )
    deduped_postings = postings.groupBy(*BLOCKING_KEYS, "event_at", "is_payment").agg(
        F.min("record_id").alias("record_id")
    )
    posting = expr("IF(is_payment, NULL, struct(event_at, record_id))")
    events = stage(
        payment_probes.unionByName(deduped_postings, allowMissingColumns=True), "visits"
    )
    scan = OrderedScan(events, BLOCKING_KEYS, order_by)
    with_neighbours = scan.running(
        scan.without_hot_copies(events),
        before=RunningAggregate("max", posting),
        after=RunningAggregate("min", posting, backwards=True),
    )
    sort_key = struct(
        F.abs("cents_diff"),
        distance("event_at", "near.event_at"),
        col("near.record_id").alias("external_id"),
        col("near.event_at").alias("posting_date"),
        "cents_diff",
        "day_gap",
    )
    return (
        with_neighbours.filter("is_payment")
        .withColumn("near", explode(array("before", "after")))
        .withColumn("day_gap", day_gap("event_at", "near.event_at"))
        .filter(col("day_gap") <= tolerance.days)
        .groupBy(col("record_id").alias("txn_id"))
        .agg(F.min(sort_key).alias("best"))
        .select(
            "txn_id",
            "best.external_id",
            "best.posting_date",
            "best.cents_diff",
            "best.day_gap",
        )
    )


def match_split_postings(
    payments: DataFrame, postings: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Find ids with one payment and multiple postings, and check whether the postings sum to the payment.

    Exact duplicates should be removed from both feeds first.
    """
    agg_exprs = (
        "count_if(is_payment) AS payments",
        "max(IF(is_payment, struct(cents, currency, event_at), NULL)) AS payment",
        "count_if(NOT is_payment) AS pieces",
        "IF(every(is_payment OR cents IS NOT NULL), sum(IF(is_payment, 0, cents)), NULL) AS posted_cents",
        "every(currency IS NOT NULL) AND min(currency) = max(currency) AS one_currency",
        "every(event_at IS NOT NULL) AS dated",
        "min(event_at) AS earliest",
        "max(event_at) AS latest",
    )
    max_day_gap = greatest(
        day_gap("payment.event_at", "earliest"), day_gap("payment.event_at", "latest")
    )
    total_matches = F.abs(expr("posted_cents - payment.cents")) <= tolerance.cents
    return (
        union_records(payments, postings)
        .filter("record_id IS NOT NULL")
        .groupBy(col("record_id").alias("txn_id"))
        .agg(*map(expr, agg_exprs))
        .filter("payments = 1 AND pieces > 1")
        .withColumn("max_day_gap", when(col("dated"), max_day_gap))
        .withColumn(
            "balanced",
            null_as_false(
                col("one_currency")
                & total_matches
                & (col("max_day_gap") <= tolerance.days)
            ),
        )
        .selectExpr(
            "txn_id",
            "pieces",
            "payment.cents AS payment_cents",
            "posted_cents",
            "max_day_gap",
            "balanced",
        )
    )


def match_batched_postings(residuals_df: DataFrame, window_days: int) -> DataFrame:
    """Batch residual payments by user, merchant, currency and day, and match each total to a residual posting.

    The posting may be dated up to ``window_days`` calendar days away. The input must have a ``merchant`` column.
    """
    residuals_df = stage(
        filter_matchable(residuals_df).withColumn(
            "settled_day", cast_to_date("event_at")
        ),
        "residuals",
    )
    batch_keys = ["user_id", "merchant", "currency", "settled_day"]
    batches = (
        residuals_df.filter("is_payment AND merchant IS NOT NULL")
        .groupBy(*batch_keys, "record_id")
        .agg(F.min("cents").alias("cents"))
        .groupBy(*batch_keys)
        .agg(count("*").alias("payments"), F.sum("cents").alias("cents"))
        .filter("payments > 1")
    )
    window_dates = explode(
        sequence(
            date_sub("settled_day", window_days), date_add("settled_day", window_days)
        )
    )
    candidate_postings = (
        join_lookup(
            residuals_df.filter("NOT is_payment"),
            batches.select(*BLOCKING_KEYS).distinct(),
            BLOCKING_KEYS,
            "left_semi",
        )
        .withColumn("settled_day", window_dates)
        .groupBy(*BLOCKING_KEYS, "settled_day")
        .agg(
            F.min("record_id").alias("external_id"),
            count_distinct("record_id").alias("fitting_ids"),
        )
    )
    matches = batches.join(candidate_postings, [*BLOCKING_KEYS, "settled_day"])
    return matches.selectExpr(
        *batch_keys, "payments", "cents AS batch_cents", "external_id", "fitting_ids"
    )
