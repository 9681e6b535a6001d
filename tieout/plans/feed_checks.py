"""Data quality checks on the input feeds that do not require a reconciliation run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, length, when

from tieout.feeds import FEEDS, LEDGER, PROCESSOR, Feed
from tieout.functions.columns import total
from tieout.operators import sequences
from tieout.sources.tables import (
    create_literal_df,
    read_feed,
    read_records,
    union_feeds,
)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, distinct values and empty or untrimmed strings in each feed column."""
    return union_feeds(
        _profile_columns(read_feed(spark, data_dir, feed), feed) for feed in FEEDS
    )


def _profile_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Profile all columns in one scan, unpivoting into one value column per data type to avoid casting to string."""
    value_columns = {"string": "text", "double": "number", "timestamp_ntz": "moment"}
    stack_args = ", ".join(
        ", ".join(
            [
                f"'{name}'",
                *(
                    name if dtype == value_type else "NULL"
                    for value_type in value_columns
                ),
            ]
        )
        for name, dtype in feed.types.items()
    )
    has_value = expr("text IS NOT NULL OR number IS NOT NULL OR moment IS NOT NULL")
    is_string = col("column_name").isin(
        [name for name, dtype in feed.types.items() if dtype == "string"]
    )
    return (
        df.selectExpr(
            f"stack({len(feed.types)}, {stack_args}) AS (column_name, {', '.join(value_columns.values())})"
        )
        .groupBy("column_name", *value_columns.values())
        .count()
        .unionByName(
            create_literal_df(df.sparkSession, "column_name", feed.columns),
            allowMissingColumns=True,
        )
        .groupBy("column_name")
        .agg(
            total("count").alias("total_rows"),
            total("count", ~has_value).alias("missing_rows"),
            count_if(has_value).alias("distinct_values"),
            when(
                is_string, total("count", expr("text = '' OR text != trim(text)"))
            ).alias("untidy_rows"),
            F.max(length("text")).alias("max_length"),
        )
    )


def txn_id_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the processor's id sequence and report whether the missing ids appear in the ledger."""
    return sequences.find_sequence_gaps(read_records(spark, data_dir))


def join_fanout_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fan-out that duplicate ids will cause in the pair table, without running the join."""
    return (
        read_records(spark, data_dir)
        .filter("record_id IS NOT NULL")
        .groupBy("record_id")
        .agg(
            expr("count_if(is_payment) AS processor_copies"),
            expr("count_if(NOT is_payment) AS ledger_copies"),
        )
        .groupBy("processor_copies", "ledger_copies")
        .agg(
            count("*").alias("ids"),
            expr(
                "count(*) * greatest(processor_copies, 1) * greatest(ledger_copies, 1) AS pair_rows"
            ),
            F.min("record_id").alias("example_id"),
        )
    )


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in each feed, distinguishing exact duplicates from conflicting records."""

    def find_duplicates(feed: Feed) -> DataFrame:
        return (
            read_feed(spark, data_dir, feed)
            .groupBy(feed.columns)
            .agg(
                count("*").alias("copies"),
                F.min("received_at").alias("first"),
                F.max("received_at").alias("last"),
            )
            .groupBy(col(feed.id_column).alias("record_id"))
            .agg(
                F.sum("copies").alias("copies"),
                count("*").alias("versions"),
                (count("*") > 1).alias("conflicting"),
                F.min("first").alias("first_received_at"),
                F.max("last").alias("last_received_at"),
            )
            .filter("copies > 1")
        )

    return union_feeds(map(find_duplicates, FEEDS))


def double_charges(
    spark: SparkSession, data_dir: str, within_seconds: int = 600
) -> DataFrame:
    """Find charges with the same user, merchant and amount but different ids, at most ``within_seconds`` apart."""
    return sequences.find_double_charges(
        read_feed(spark, data_dir, PROCESSOR), within_seconds
    )


def offset_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative postings to the postings they reverse, so reversals are not mistaken for duplicates."""
    return sequences.match_reversals(read_feed(spark, data_dir, LEDGER))
