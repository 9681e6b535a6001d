"""Reports over the stored JSON summaries of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, row_number, struct, when

from tieout.functions.columns import null_as_false
from tieout.functions.money import percentage
from tieout.operators.summary import SUMMARY_METRICS
from tieout.sources.storage import resolve_output_folder, replace_table
from tieout.sources.summaries import explode_breakdown, parse_summaries
from tieout.sources.tables import read_table


def report_run_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's five summary metrics to a report table. Malformed summaries produce nulls."""
    report = _read_run_summaries(spark, data_dir).select(
        "run_id", "book", "readable", *SUMMARY_METRICS, "has_breakdown"
    )
    return replace_table(
        report, f"{resolve_output_folder(spark, output_dir, 'report')}/run_kpis"
    )


def report_exception_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's exception counts by type for the report chart."""
    return explode_breakdown(_read_run_summaries(spark, data_dir), "run_id")


def run_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's day-over-day match rates, using the latest valid run of each day."""
    has_metrics = expr("total_processor_rows IS NOT NULL AND matched_rows IS NOT NULL")
    match_rate = percentage("matched_rows", "total_processor_rows").alias("rate_pct")
    book_window = Window.partitionBy("book").orderBy("run_day")
    last_streak_reset = F.max(
        when(~null_as_false(expr("rate_pct < previous_rate_pct")), col("place"))
    ).over(book_window)
    return (
        _read_run_summaries(spark, data_dir)
        .withColumn(
            "run", when(has_metrics, struct("finished_at", "run_id", match_rate))
        )
        .groupBy("book", col("finished_at").cast("date").alias("run_day"))
        .agg(count("run").alias("runs"), F.max("run").alias("last"))
        .filter("runs > 0")
        .select(
            "book",
            "run_day",
            "runs",
            "last.run_id",
            "last.rate_pct",
            lag("run_day").over(book_window).alias("previous_day"),
            lag("last.rate_pct").over(book_window).alias("previous_rate_pct"),
            row_number().over(book_window).cast("bigint").alias("place"),
        )
        .withColumn("falling_streak", col("place") - last_streak_reset)
        .drop("place")
    )


def _read_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_summaries(read_table(spark, data_dir, "run_summaries"))
