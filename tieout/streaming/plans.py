"""Streaming jobs that replay the feeds stored in a data folder. Each returns its final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from tieout.feeds import DEFAULT_TOLERANCE, FEEDS, LEDGER, PROCESSOR, Tolerance
from tieout.functions.columns import total
from tieout.functions.draws import hash_bucket
from tieout.functions.money import cents
from tieout.functions.times import MICROS_PER_HOUR, epoch_micros, timestamp_literal
from tieout.operators.skew import HotKeys
from tieout.sources.storage import resolve_output_folder
from tieout.sources.tables import read_delivered_lines, read_feed, read_narrow_feeds
from tieout.sources.upsert_table import UpsertTable
from tieout.streaming import operators
from tieout.streaming.operators import HotIds
from tieout.streaming.replay import Replay
from tieout.streaming.sinks import (
    JoinBatch,
    StreamOptions,
    append_stream,
    append_with_parquet_state,
    append_with_late_rows,
    ingest_lines,
    read_appended,
    upsert_stream,
)

NUM_DELIVERIES = 3

_IMMEDIATE_TRIGGER = "0 seconds"


def stream_ingest_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Ingest processor CSV files into a table as they arrive, and return totals per file and currency."""
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/ingested_payments"
    replay = Replay(
        [read_delivered_lines(spark, data_dir, PROCESSOR)], folder, deliveries
    )
    replay.by(
        hash_bucket(deliveries, "delivery", "file_name"),
        lambda lines: ingest_lines(lines, PROCESSOR, folder),
    )
    return (
        read_appended(spark, folder)
        .groupBy("file_name", "currency")
        .agg(
            count("*").alias("records"),
            total(cents("amount")).alias("cents"),
            F.min("settled_at").alias("first_settled_at"),
            F.max("settled_at").alias("last_settled_at"),
        )
    )


def stream_drop_resent_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Deduplicate payment records, regardless of how often or how late they are resent."""
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/first_deliveries"
    replay = Replay([read_feed(spark, data_dir, PROCESSOR)], folder, deliveries)
    replay.in_arrival_order(
        lambda payments: append_stream(
            operators.first_deliveries(payments), folder, mode="update"
        )
    )
    return read_appended(spark, folder)


def stream_id_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    within_hours: int = 168,
    disorder: str = operators.WATERMARK_DELAY,
) -> DataFrame:
    """Match payments and postings by id as they arrive, and check each pair immediately."""
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/id_pairs"
    replay = Replay(
        read_narrow_feeds(spark, data_dir, "entry_id", "received_at"),
        folder,
        deliveries,
    )
    hot_ids = _load_or_detect_hot_ids(replay)
    options = _bounded_state_options(replay, _IMMEDIATE_TRIGGER)

    def find_new_pairs(batch: JoinBatch) -> DataFrame:
        (payments, postings), (buffered_payments, buffered_postings) = (
            batch.new,
            batch.held,
        )
        join_inputs = (payments, postings.union(buffered_postings)), (
            buffered_payments,
            postings,
        )
        return DataFrame.union(
            *(
                operators.join_streams_by_id(*sides, tolerance, within_hours, hot_ids)
                for sides in join_inputs
            )
        )

    def start_query(*feeds: DataFrame) -> StreamingQuery:
        if replay.joins_in_bulk:
            return append_with_parquet_state(
                find_new_pairs, feeds, folder, within_hours, disorder, options
            )
        pairs = operators.join_streams_by_id(
            *feeds, tolerance, within_hours, hot_ids, disorder
        )
        return append_with_late_rows(pairs, feeds, folder, options)

    replay.continuously(
        start_query, within_hours, rebalance=bool(hot_ids.payments or hot_ids.postings)
    )
    return read_appended(spark, folder)


def stream_overdue_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
    deadline_hours: int = 72,
    lookback_hours: int = 720,
    disorder: str = operators.WATERMARK_DELAY,
) -> DataFrame:
    """Emit an alert for each payment whose posting has not arrived by its deadline.

    At the end of the input, all deadlines are treated as expired. Alerts are emitted in arrival order,
    so a final batch evaluates only the payments received after the last alerted payment.
    """
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/overdue_payments"
    payments = read_feed(spark, data_dir, PROCESSOR).select(
        "txn_id", "user_id", "merchant", "received_at"
    )
    postings = read_feed(spark, data_dir, LEDGER).select("external_id", "received_at")
    replay = Replay([payments, postings], folder, deliveries)
    hot_ids = _load_or_detect_hot_ids(replay)
    options = _bounded_state_options(replay, _IMMEDIATE_TRIGGER)

    def find_new_alerts(batch: JoinBatch) -> DataFrame:
        candidate_payments, candidate_postings = map(
            DataFrame.union, batch.held, batch.new
        )
        deadline = epoch_micros("received_at") + deadline_hours * MICROS_PER_HOUR
        due_payments = candidate_payments.filter(
            (deadline >= batch.since) & (deadline < batch.until)
        )
        return operators.overdue_payments(
            due_payments, candidate_postings, deadline_hours, lookback_hours, hot_ids
        )

    def start_query(*feeds: DataFrame) -> StreamingQuery:
        if replay.joins_in_bulk:
            return append_with_parquet_state(
                find_new_alerts,
                feeds,
                folder,
                deadline_hours + lookback_hours,
                disorder,
                options,
            )
        alerts = operators.overdue_payments(
            *feeds, deadline_hours, lookback_hours, hot_ids, disorder
        )
        return append_with_late_rows(alerts, feeds, folder, options)

    replay.continuously(
        start_query,
        (deadline_hours + lookback_hours) // 2,
        rebalance=bool(hot_ids.payments),
    )
    streamed_alerts = spark.read.parquet(f"{folder}/rows").filter(
        "string(batch) != 'closing'"
    )
    (last_alert_received_at,) = streamed_alerts.agg(F.max("received_at")).first()
    if last_alert_received_at is not None:
        processed_until = timestamp_literal(last_alert_received_at)
        payments = payments.filter(col("received_at") > processed_until)
        postings = postings.filter(
            col("received_at")
            > processed_until - expr(f"INTERVAL {lookback_hours} HOURS")
        )
    final_alerts = operators.overdue_payments(
        payments, postings, deadline_hours, lookback_hours, hot_ids
    )
    final_alerts.write.parquet(f"{folder}/rows/batch=closing", mode="overwrite")
    return read_appended(spark, folder)


def stream_control_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
    late_hours: int = 72,
) -> DataFrame:
    """Maintain daily ledger totals per account and currency, restating earlier days when late postings arrive."""
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/control_totals"
    table = UpsertTable(spark, folder, ["posting_day", "account", "currency"])
    postings = read_feed(spark, data_dir, LEDGER).select(
        "posting_date", "account", "currency", "amount", "received_at"
    )
    replay = Replay([postings], folder, deliveries)
    options = _bounded_state_options(replay)
    replay.in_arrival_order(
        lambda stream: upsert_stream(
            operators.control_totals(stream, late_hours), table, options
        )
    )
    return table.read()


def stream_id_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Maintain a table of open items and exceptions by id, which later records can close or reopen."""
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/open_ids"
    table = UpsertTable(spark, folder, ["record_id"], deleted="status = 'matched'")
    replay = Replay(
        read_narrow_feeds(spark, data_dir, "received_at"), folder, deliveries
    )
    replay.in_arrival_order(
        lambda *feeds: upsert_stream(
            operators.compute_live_statuses(*feeds, tolerance), table
        )
    )
    return table.read()


def _bounded_state_options(
    replay: Replay, trigger_interval: str | None = None
) -> StreamOptions:
    return StreamOptions(trigger_interval, state_on_disk=replay.outgrows_memory)


def _load_or_detect_hot_ids(replay: Replay) -> HotIds:
    """Detect hot ids in the historical data once, and persist them alongside the checkpoint for reuse."""

    def detect_hot_ids() -> dict[str, tuple[int, ...]]:
        ids_by_feed = {
            feed.name: df.select(feed.id_column).dropna()
            for feed, df in zip(FEEDS, replay.tables)
        }
        return {
            name: HotKeys.find(df, df.columns).hashes
            for name, df in ids_by_feed.items()
        }

    hashes = replay.log.once("hot-ids", detect_hot_ids)
    return HotIds(
        *(HotKeys((feed.id_column,), tuple(hashes[feed.name])) for feed in FEEDS)
    )
