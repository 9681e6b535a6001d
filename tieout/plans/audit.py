"""Audit evidence: reproducible samples, suspect matches and row count reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from tieout.feeds import DEFAULT_TOLERANCE, FEEDS, LEDGER, PROCESSOR, Feed, Tolerance
from tieout.functions.draws import Seed, hash_uniform
from tieout.functions.money import rounded_percentage
from tieout.operators import sequences
from tieout.operators.faults import sample_rows
from tieout.operators.skew import join_lookup
from tieout.operators.summary import pair_rows
from tieout.reconciliation import reconcile, reconcile_breaks
from tieout.sources.storage import stage
from tieout.sources.tables import read_feed, read_narrow_feeds


def sample_payments(
    spark: SparkSession,
    data_dir: str,
    key: str = "txn_id",
    fraction: float = 0.02,
    seed: Seed = 7,
) -> DataFrame:
    """Return a seeded sample of payments that an auditor can reproduce on any system."""
    return sample_rows(
        read_feed(spark, data_dir, PROCESSOR).select(PROCESSOR.columns),
        key,
        fraction,
        seed,
    )


def monetary_unit_sample(
    spark: SparkSession,
    data_dir: str,
    interval_cents: int = 1_000_000,
    start_cents: int = 500_000,
) -> DataFrame:
    """Sample payments in proportion to their value, with one hit per interval of the cumulative amount."""
    return sequences.monetary_unit_sample(
        read_feed(spark, data_dir, PROCESSOR), interval_cents, start_cents
    )


def audit_sample_by_reason(
    spark: SparkSession,
    data_dir: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    per_type: int = 25,
    seed: Seed = 42,
) -> DataFrame:
    """Return a reproducible stratified sample of up to ``per_type`` items per exception type, to cover rare types."""
    labelled = reconcile_breaks(
        *read_narrow_feeds(spark, data_dir), tolerance
    ).labelled_records
    items = stage(
        labelled.select("exception_type", "item_id").dropna().distinct(), "items"
    )
    populations = items.groupBy("exception_type").agg(count("*").alias("population"))
    # Spark also applies the row_number limit before the shuffle, so a large type is never sorted in a single task.
    sample_window = Window.partitionBy("exception_type").orderBy(
        hash_uniform(seed, "item_id"), "item_id"
    )
    sample = items.withColumn("sample_rank", row_number().over(sample_window)).filter(
        col("sample_rank") <= per_type
    )
    return sample.join(populations, "exception_type").select(
        "exception_type", "sample_rank", "item_id", "population"
    )


def suspect_matches(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return matches that need review, since ``match_flag`` ignores users, statuses and reused postings."""
    user_mismatch = "(user_id_p != user_id_l) IS TRUE"
    not_settled = r"(status_p RLIKE r'(?i)\A(failed|pending)\z') IS TRUE"
    not_suspect = expr(f"NOT ({user_mismatch} OR {not_settled})")
    run = reconcile(
        *read_narrow_feeds(spark, data_dir, "status"),
        tolerance,
        reuse=True,
        skip=not_suspect,
    )
    posting_reuse = run.picks.groupBy("external_id").agg(
        (count("*") > 1).alias("shared"), F.max("posting_repeats").alias("repeats")
    )
    heuristic_matches = join_lookup(
        run.leftovers.filter("match_flag"), posting_reuse, ["external_id"]
    )
    return (
        run.singles.filter("match_flag")
        .unionByName(heuristic_matches, allowMissingColumns=True)
        .selectExpr(
            "txn_id",
            "external_id",
            "IF(_merge = 'both', 1, 2) AS match_pass",
            f"{user_mismatch} AS other_user",
            f"{not_settled} AS not_settled",
            "shared IS TRUE AS shared_posting",
            "repeats IS TRUE AS duplicate_posting",
        )
        .filter("other_user OR not_settled OR shared_posting OR duplicate_posting")
    )


def row_count_bridge(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return source row counts and match rates, with a breakdown of how the standard summary's counts differ."""
    run = reconcile(*read_narrow_feeds(spark, data_dir), tolerance)

    def count_source_rows(feed: Feed) -> list[Column]:
        is_present = f"dup_flag{feed.suffix} IS NOT NULL"
        return [
            expr(f"count_if({is_present}) AS source_rows"),
            expr(
                f"count_if({is_present} AND {feed.id_column} IS NULL) AS null_id_rows"
            ),
            expr(f"count_if({is_present} AND _kind != 'leftover') AS paired_records"),
        ]

    def count_reported_rows(feed: Feed) -> list[Column]:
        conditions = {
            "paired_rows": "_merge = 'both'",
            "backfilled_rows": f"{feed is LEDGER} AND _merge = 'left_only' AND external_id IS NOT NULL",
            "reported_rows": f"{feed.id_column} IS NOT NULL",
            "matched_rows": "match_flag",
        }
        return [
            pair_rows(run.outcomes, condition).alias(name)
            for name, condition in conditions.items()
        ]

    source_counts, reported_counts = (
        df.agg(
            array(
                *(
                    struct(lit(feed.name).alias("feed"), *count_fn(feed))
                    for feed in FEEDS
                )
            ).alias("feeds")
        )
        for df, count_fn in (
            (run.groups, count_source_rows),
            (run.outcomes, count_reported_rows),
        )
    )
    joined = source_counts.select(inline("feeds")).join(
        reported_counts.select(inline("feeds")), "feed"
    )
    return joined.select(
        "feed",
        "source_rows",
        "null_id_rows",
        expr("paired_rows - paired_records AS fanout_rows"),
        "backfilled_rows",
        "reported_rows",
        "matched_rows",
        rounded_percentage("matched_rows", "source_rows").alias(
            "source_match_rate_pct"
        ),
    )
