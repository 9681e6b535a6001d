"""Readers for the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tieout.feeds import FEEDS, LEDGER, PROCESSOR, Feed
from tieout.operators.id_match import union_records
from tieout.operators.normalize import normalize_feed

_FEED_TABLES = {PROCESSOR: "processor_transactions", LEDGER: "ledger_postings"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read, validate and normalize a feed, keeping all stored columns."""
    return normalize_feed(read_table(spark, data_dir, _FEED_TABLES[feed]), feed)


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read payments and postings with all stored columns."""
    return read_feed(spark, data_dir, PROCESSOR), read_feed(spark, data_dir, LEDGER)


def read_narrow_feeds(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Read payments and postings with only the columns required for matching, plus any ``extra_columns`` each has."""
    payments, postings = (
        df.select(
            *feed.required,
            *(name for name in extra_columns if name in (*feed.columns, "received_at")),
        )
        for feed, df in zip(FEEDS, read_feeds(spark, data_dir))
    )
    return payments, postings


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both feeds and union their records, including ``received_at``."""
    return union_records(*read_feeds(spark, data_dir), "received_at")


def read_delivered_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the unparsed lines of a feed's CSV files as ``file_name``, ``line_no`` and ``line_text``."""
    return read_table(spark, data_dir, f"{feed.name}_csv_lines")


def union_feeds(tables: Iterable[DataFrame]) -> DataFrame:
    """Union a processor and a ledger DataFrame, in that order, adding ``feed`` as the first column."""
    processor, ledger = (
        df.select(lit(feed.name).alias("feed"), "*") for feed, df in zip(FEEDS, tables)
    )
    return processor.unionByName(ledger)


def create_literal_df(
    spark: SparkSession, name: str, values: Sequence[object]
) -> DataFrame:
    """Create a single-column DataFrame of literals, for reports that need a row even when there is no data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(name)
    )
