"""Approximate metrics from sketches and samples, for monitoring between full runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from tieout.feeds import DEFAULT_TOLERANCE, FEEDS, LEDGER, PROCESSOR, Feed, Tolerance
from tieout.functions.columns import total
from tieout.functions.draws import Seed, hash_bucket
from tieout.functions.times import (
    MICROS_PER_HOUR,
    epoch_micros,
    lag_hours,
    truncate_to_month,
)
from tieout.operators.id_match import get_one_to_one_pairs, materialize_id_groups
from tieout.operators.id_status import compute_id_statuses
from tieout.operators.normalize import add_feed_suffix
from tieout.operators.quantiles import approx_quantiles, downsample_by_rank
from tieout.operators.skew import grid_join
from tieout.reconciliation import reconcile_breaks
from tieout.sources.storage import (
    resolve_output_folder,
    replace_table,
    run_concurrently,
    stage,
)
from tieout.sources.tables import (
    read_feed,
    read_narrow_feeds,
    read_records,
    union_feeds,
)

# Sketch sizes and their expected errors.
_HLL_BITS = 15  # standard error is 0.6% of the distinct count
_THETA_BITS = 17  # standard error is 0.3% of the distinct count
_TRACKED_KEYS = 10_000  # count error is at most 0.035% of the row count

# Frequency sketches are merged in this many tasks rather than in one.
_SKETCH_SHARDS = 256

_KEY_COLUMNS = {
    PROCESSOR: ("txn_id", "user_id", "merchant"),
    LEDGER: ("external_id", "user_id"),
}


def approx_exception_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Estimate distinct users per exception type, by month and overall, from stored mergeable HLL sketches."""
    labelled_records = reconcile_breaks(
        *read_narrow_feeds(spark, data_dir), tolerance
    ).labelled_records
    sketches = (
        labelled_records.dropna(subset=["user_id", "event_at"])
        .groupBy("exception_type", truncate_to_month("event_at").alias("event_month"))
        .agg(
            total("pair_rows").alias("exception_rows"),
            hll_sketch_agg(xxhash64("user_id"), _HLL_BITS).alias("users"),
        )
    )
    stored_sketches = replace_table(
        sketches,
        f"{resolve_output_folder(spark, output_dir, 'sketches')}/exception_users",
    )
    group_columns = ["exception_type", "event_month"]
    return stored_sketches.groupingSets(
        [group_columns, group_columns[:1]], *group_columns
    ).agg(
        total("exception_rows").alias("exception_rows"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 settlement-to-posting lag in hours, per merchant and overall.

    Includes every payment-posting pair of a duplicate id. Downsampling adds under 0.1% rank error per side
    and the sketch adds at most 0.15%, so the total rank error is within 0.35% at any data size.
    """
    groups = materialize_id_groups(*read_narrow_feeds(spark, data_dir, "merchant"))
    count_columns = {PROCESSOR: "_payments", LEDGER: "_postings"}

    def downsample_timestamps(feed: Feed, *extra_columns: str) -> DataFrame:
        keys = [*extra_columns, *count_columns.values()]
        records = groups.filter("_kind = 'repeated'").select(
            col(feed.id_column).alias("id"),
            *keys,
            epoch_micros(feed.time_column).alias("value"),
        )
        return add_feed_suffix(
            downsample_by_rank(records.dropna(), ["id", *keys]),
            feed.suffix,
            ["value", "weight"],
        )

    duplicate_pairs = grid_join(
        downsample_timestamps(PROCESSOR, "merchant"),
        downsample_timestamps(LEDGER),
        ["id"],
        *count_columns.values(),
    )
    lags = duplicate_pairs.selectExpr(
        "merchant",
        f"(value_l - value_p) / {MICROS_PER_HOUR} AS value",
        "weight_p * weight_l AS weight",
    ).union(
        get_one_to_one_pairs(groups).select(
            "merchant", lag_hours("settled_at", "posting_date"), lit(1)
        )
    )
    quantiles = approx_quantiles(
        lags.dropna(),
        "merchant",
        {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99},
    )
    return quantiles.withColumnRenamed("observations", "pairs")


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Estimate each feed's hot keys (ids, users and merchants) in one scan, without shuffling its rows."""

    def sketch_top_keys(feed: Feed) -> DataFrame:
        columns = _KEY_COLUMNS[feed]
        top_k_entries = ", ".join(
            f"'{name}', approx_top_k({name}, {_TRACKED_KEYS}, {_TRACKED_KEYS})"
            for name in columns
        )
        sharded = read_feed(spark, data_dir, feed).select(*columns, _shard_id())
        return sharded.groupBy("shard").agg(
            count("*").alias("rows"), expr(f"map({top_k_entries}) AS frequent")
        )

    shards = stage(union_feeds(map(sketch_top_keys, FEEDS)), "frequent-keys")
    return (
        shards.selectExpr("feed", "explode(frequent) AS (column_name, items)")
        .selectExpr("feed", "column_name", "inline(items) AS (key_value, rows)")
        .filter("key_value IS NOT NULL")
        .groupBy("feed", "column_name", "key_value")
        .agg(total("rows").alias("approx_rows"))
        .join(shards.groupBy("feed").agg(total("rows").alias("feed_rows")), "feed")
        .filter(col("approx_rows") >= col("feed_rows") * min_share)
    )


def approx_id_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate id overlap between the feeds from stored theta sketches, as an early warning of a missing delivery."""
    folder = f"{resolve_output_folder(spark, output_dir, 'sketches')}/id_sketches"

    def store_sketch(feed: Feed) -> DataFrame:
        # Hash ids first because the sketch ignores the empty string, which is a valid id.
        ids = read_feed(spark, data_dir, feed).select(feed.id_column).dropna()
        sharded = ids.select(xxhash64(feed.id_column).alias("id"), _shard_id())
        shards = sharded.groupBy("shard").agg(
            theta_sketch_agg("id", _THETA_BITS).alias("ids")
        )
        return replace_table(
            shards.agg(theta_union_agg("ids", _THETA_BITS).alias("ids")),
            f"{folder}/{feed.name}",
        )

    stored_sketches = union_feeds(
        run_concurrently(spark, *(partial(store_sketch, feed) for feed in FEEDS))
    )
    sketches = stored_sketches.agg(
        *(
            F.max(when(col("feed") == feed.name, col("ids"))).alias(feed.name)
            for feed in FEEDS
        )
    )
    sketch_exprs = {
        "processor_ids": col("processor"),
        "ledger_ids": col("ledger"),
        "all_ids": theta_union("processor", "ledger", _THETA_BITS),
        "shared_ids": theta_intersection("processor", "ledger"),
        "processor_only_ids": theta_difference("processor", "ledger"),
        "ledger_only_ids": theta_difference("ledger", "processor"),
    }
    return sketches.select(
        *(
            theta_sketch_estimate(sketch).alias(name)
            for name, sketch in sketch_exprs.items()
        )
    )


def estimate_match_rate(
    spark: SparkSession,
    data_dir: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    fraction: float = 0.05,
    seed: Seed = 0,
) -> DataFrame:
    """Estimate the share of payment ids that reconcile by id, and its standard error, from a sample of ids.

    Hash-based sampling selects the same ids in both feeds, so each sampled id is evaluated on all of its rows.
    """
    sample = read_records(spark, data_dir).filter(
        hash_bucket(2**32, seed, "record_id") < fraction * 2**32
    )
    return (
        compute_id_statuses(sample, tolerance)
        .filter("payments > 0")
        .agg(
            count("*").alias("sampled_ids"),
            expr("count_if(status = 'matched') AS matched_ids"),
        )
        .withColumn("match_rate", try_divide("matched_ids", "sampled_ids"))
        .withColumn(
            "standard_error",
            expr("sqrt(try_divide(match_rate * (1 - match_rate), sampled_ids))"),
        )
    )


def _shard_id() -> Column:
    return (spark_partition_id() % _SKETCH_SHARDS).alias("shard")
