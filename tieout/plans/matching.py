"""Diagnostics for the id and heuristic matching passes, and additional passes over unmatched records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tieout.feeds import DEFAULT_TOLERANCE, FEEDS, Tolerance
from tieout.functions.checks import build_pair_checks
from tieout.functions.columns import alias_columns
from tieout.functions.times import day_gap
from tieout.operators import clearing, clusters, heuristic, recovery, subset_sums
from tieout.operators.closest_first import closest_first
from tieout.operators.heuristic import BLOCKING_KEYS
from tieout.operators.id_match import (
    exact_id_join,
    group_by_id,
    residuals,
    union_records,
    materialize_id_groups,
)
from tieout.operators.maximum_matching import MaximumMatching
from tieout.operators.normalize import deduplicate_feed
from tieout.operators.skew import HotKeys, join_lookup
from tieout.sources.storage import (
    resolve_output_folder,
    replace_table,
    run_concurrently,
    scratch_scope,
    stage,
)
from tieout.sources.tables import read_feed, read_narrow_feeds


def id_pair_checks(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Join the feeds on id only and report the currency, date and amount checks separately."""
    return exact_id_join(*read_narrow_feeds(spark, data_dir, "entry_id")).select(
        "txn_id",
        "entry_id",
        "external_id",
        "_merge",
        day_gap("settled_at", "posting_date").alias("day_gap"),
        expr("amount_l - amount_p AS amount_diff"),
        *alias_columns(build_pair_checks(tolerance.amount, tolerance.days)),
    )


def id_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residuals: payments and postings whose id is missing from the other feed."""
    feed_expr = "IF(is_payment, 'processor', 'ledger') AS feed"
    columns = ["record_id", "user_id", "amount", "cents", "currency", "event_at"]
    return _load_residuals(spark, data_dir).selectExpr(feed_expr, *columns)


def heuristic_candidates(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return all candidate pairs of residual payments and postings, based on user, currency, cents and date."""
    return heuristic.heuristic_candidates(
        stage(_load_residuals(spark, data_dir, "entry_id"), "residuals"), tolerance.days
    )


def heuristic_picks(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return each residual payment's heuristic match, with counts of candidate postings and competing payments."""
    residual_records = stage(_load_residuals(spark, data_dir), "residuals")
    matches, candidate_counts = run_concurrently(
        spark,
        lambda: stage(
            heuristic.select_first_candidate(residual_records, tolerance.days), "picks"
        ),
        lambda: heuristic.count_candidates(residual_records, tolerance.days),
    )
    matches_with_counts = join_lookup(
        matches.join(candidate_counts, "txn_id"),
        heuristic.claimants(matches),
        ["external_id"],
    )
    return matches_with_counts.select(
        "txn_id",
        "external_id",
        "posting_date",
        "amount_l",
        "candidate_ids",
        "claimants",
    )


def match_canonical_ids(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Match residuals whose ledger id differs from the payment id by a prefix, case, padding or memo text."""
    return recovery.match_canonical_ids(_load_residuals(spark, data_dir), tolerance)


def match_mistyped_ids(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Match postings with a mistyped id, including typos that collide with another payment's id."""
    return recovery.match_mistyped_ids(
        materialize_id_groups(*read_narrow_feeds(spark, data_dir)), tolerance.days
    )


def match_nearest_within_tolerance(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Match each residual payment to its nearest residual posting within the amount and date tolerances."""
    return recovery.match_nearest(_load_residuals(spark, data_dir), tolerance)


def match_split_postings(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Distinguish payments split across multiple postings from true duplicate postings."""
    payments, postings = (
        deduplicate_feed(read_feed(spark, data_dir, feed), feed) for feed in FEEDS
    )
    return recovery.match_split_postings(payments, postings, tolerance)


def match_batched_postings(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Match residual postings to the sum of a user's payments for one day and merchant."""
    return recovery.match_batched_postings(
        _load_residuals(spark, data_dir, "merchant"), tolerance.days
    )


def one_to_one_matching(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Match residuals one-to-one, closest in time first, using the next candidate if a posting is already matched."""
    residual_records = _load_unique_residuals(spark, data_dir, "entry_id")
    payments = residual_records.filter("is_payment").selectExpr(
        "record_id AS txn_id", "event_at AS settled_at"
    )
    postings = residual_records.filter("NOT is_payment").selectExpr(
        "record_id AS external_id", "entry_id", "event_at"
    )
    pairs = (
        closest_first(residual_records, tolerance.days)
        .join(payments, "txn_id")
        .join(postings, "external_id")
    )
    return pairs.select(
        "txn_id",
        "external_id",
        "entry_id",
        day_gap("settled_at", "event_at").alias("day_gap"),
    )


def maximum_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Write a maximum bipartite matching of the residuals and return its size per user, currency and cents."""
    matching = MaximumMatching(_load_unique_residuals(spark, data_dir), tolerance.days)
    pairs = replace_table(
        matching.pairs(),
        f"{resolve_output_folder(spark, output_dir, 'matching')}/maximum_matching",
    )
    return matching.contenders().join(
        pairs.groupBy(*BLOCKING_KEYS).agg(count("*").alias("max_pairs")),
        list(BLOCKING_KEYS),
    )


def break_clusters(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Cluster residuals linked by shared candidates, so each cluster can be investigated as one case."""
    return clusters.cluster_breaks(_load_residuals(spark, data_dir), tolerance.days)


def match_subset_sums(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Match records left after both passes many-to-many, using subsets of a user's payments and postings whose sums agree.

    Duplicate payment ids are excluded because they are exceptions regardless of their sum.
    """
    residual_records = stage(
        _load_residuals(spark, data_dir, "merchant", "entry_id"), "residuals"
    )
    matches = stage(
        heuristic.select_first_candidate(residual_records, tolerance.days), "picks"
    )
    matched_postings = matches.selectExpr(
        "external_id AS record_id",
        "user_id_l AS user_id",
        "amount_l AS amount",
        "posting_date AS event_at",
    ).distinct()
    payments = residual_records.filter("is_payment AND NOT is_repeated").join(
        matches, expr("record_id = txn_id"), "left_anti"
    )
    postings = join_lookup(
        residual_records.filter("NOT is_payment"),
        matched_postings,
        matched_postings.columns,
        "left_anti",
    )
    return subset_sums.match_subset_sums(payments.unionByName(postings), tolerance)


def clear_in_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Apply the matching rules in order, matching each record at most once and leaving the rest open for investigation.

    Overwrites the ``cleared`` and ``open`` tables and returns their union.
    """
    folder = resolve_output_folder(spark, output_dir, "clearing")
    feeds = [read_feed(spark, data_dir, feed) for feed in FEEDS]
    raw_records = union_records(
        *feeds, "merchant", "entry_id", "created_at", "account", "status"
    )
    hot_keys = HotKeys.find(raw_records, ["record_id"])
    # Duplicates of hot ids are combined map-side, before any shuffle. For all other ids, deduplication and clearing
    # share a single shuffle.
    hot_records = (
        deduplicate_feed(df.filter(hot_keys.test(feed.id_column)), feed)
        for df, feed in zip(feeds, FEEDS)
    )
    hot_records = union_records(*hot_records, "merchant", "entry_id").drop("amount")
    non_hot_records = (
        raw_records.filter(~hot_keys.test())
        .repartition("record_id")
        .distinct()
        .select(hot_records.columns)
    )
    columns = [
        "IF(is_payment, 'processor', 'ledger') AS feed",
        "record_id",
        "entry_id",
        *BLOCKING_KEYS,
        "event_at",
    ]
    with scratch_scope(spark):
        records = clearing.clear_in_stages(non_hot_records, tolerance, hot_records)
        records = records.selectExpr(*columns, "stage", "match_id")
        cleared_records, open_records = run_concurrently(
            spark,
            lambda: replace_table(
                records.filter("stage != 'open'"), f"{folder}/cleared"
            ),
            lambda: replace_table(records.filter("stage = 'open'"), f"{folder}/open"),
        )
    return cleared_records.union(open_records)


def _load_residuals(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return residuals(
        group_by_id(*read_narrow_feeds(spark, data_dir, *extra_columns)), *extra_columns
    )


def _load_unique_residuals(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return stage(
        heuristic.filter_matchable(
            _load_residuals(spark, data_dir, *extra_columns)
        ).filter("NOT is_repeated"),
        "residuals",
    )
