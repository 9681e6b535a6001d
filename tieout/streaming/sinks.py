"""Idempotent streaming sinks that neither lose nor duplicate rows on restart."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tieout.feeds import FEEDS, Feed
from tieout.functions.times import MICROS_PER_HOUR, to_watermark_timestamp, epoch_micros
from tieout.session import preferring, get_shuffle_partitions
from tieout.sources.csv_files import number_lines, with_file_metadata
from tieout.sources.deliveries import Delivery
from tieout.sources.run_log import RunMetadata, RunLog
from tieout.sources.storage import (
    qualify_path,
    read_file,
    replace_table,
    run_concurrently,
    scratch_scope,
)
from tieout.sources.upsert_table import UpsertTable

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, Spark's default checkpoint manager spawns several processes per rename to check for symlinks.
# A plain rename is also atomic there, and Hadoop already writes a checksum alongside each checkpoint file.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state store options for a streaming query.

    :param every: trigger interval, such as ``1 minute``. If unset, the query processes the available data and stops.
    :param state_on_disk: keep state in RocksDB, unless the session configures another state store provider.
    """

    every: str | None = None
    state_on_disk: bool = True


AVAILABLE_NOW = StreamOptions()

# Sentinel in epoch microseconds, earlier than any arrival time.
_MIN_TIMESTAMP = -(2**62)


@dataclass(frozen=True)
class JoinBatch:
    """Join inputs for one micro-batch: ``new`` payments and postings, and those buffered earlier (``held``).

    The batch advances the watermark from ``since`` to ``until``, both in epoch microseconds.
    """

    new: Sequence[DataFrame]
    held: Sequence[DataFrame]
    since: int
    until: int


def append_stream(
    df: DataFrame,
    folder: str,
    options: StreamOptions = AVAILABLE_NOW,
    mode: str = "append",
) -> StreamingQuery:
    """Append each micro-batch to the table in ``folder``. See :func:`read_appended`."""
    return _start(df, mode, partial(_write_batch, f"{folder}/rows"), folder, options)


def append_with_late_rows(
    joined_df: DataFrame,
    feed_streams: Sequence[DataFrame],
    folder: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Like :func:`append_stream`, for a join of the payment and posting streams in ``feed_streams``.

    Input rows that arrive behind the join's watermark, which the join may have dropped, are written to a
    separate table. See :func:`read_late_rows`.
    """
    inputs = (
        stream.select(
            struct("*").alias(feed.name),
            unix_micros(to_watermark_timestamp("received_at")).alias("clock"),
        )
        for feed, stream in zip(FEEDS, feed_streams)
    )
    results_df = joined_df.select(struct("*").alias("result"))
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), inputs, results_df
    )
    return _start(
        combined_df,
        "append",
        partial(_write_results_and_late_rows_batch, folder),
        folder,
        options,
    )


def append_with_parquet_state(
    join: Callable[[JoinBatch], DataFrame],
    feed_streams: Sequence[DataFrame],
    folder: str,
    retention_hours: int,
    disorder: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Like :func:`append_with_late_rows`, but keep the join state in Parquet tables to suit large batches.

    A state store is read and written row by row, and is fully scanned for expired rows in every batch. Here each
    batch is written once and joined in bulk. Rows more than ``retention_hours`` behind the watermark expire:
    a directory under ``held`` that contains only expired rows is never read again.
    """
    inputs = (
        stream.select(struct("*").alias(feed.name), "received_at")
        for feed, stream in zip(FEEDS, feed_streams)
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), inputs
    )
    batch_writer = partial(
        _join_with_buffered_rows,
        combined_df.sparkSession,
        join,
        folder,
        retention_hours * MICROS_PER_HOUR,
        disorder,
    )
    return _start(combined_df, "append", batch_writer, folder, options)


def read_late_rows(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return (
        spark.read.parquet(f"{folder}/late")
        .filter(isnotnull(feed.name))
        .select(f"{feed.name}.*")
    )


def read_appended(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/rows").drop("batch")


def upsert_stream(
    df: DataFrame, table: UpsertTable, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into the table after each micro-batch."""
    return _start(
        df,
        "update",
        lambda batch, number: table.merge_batch(number, batch),
        table.path,
        options,
    )


def ingest_lines(
    lines: DataFrame, feed: Feed, folder: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Parse a stream of numbered lines and append the typed records. Each micro-batch must contain whole files."""
    return _start(
        lines, "append", partial(_ingest_batch, feed, folder), folder, options
    )


def ingest_files(
    spark: SparkSession,
    landing_path: str,
    feed: Feed,
    folder: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Parse each CSV file that arrives in ``landing_path`` and append the typed records."""

    def ingest(batch: DataFrame, number: int) -> None:
        with scratch_scope(batch.sparkSession):
            _ingest_batch(feed, folder, number_lines(batch), number)

    return _start(
        with_file_metadata(spark.readStream.text(landing_path)),
        "append",
        ingest,
        folder,
        options,
    )


def _ingest_batch(feed: Feed, folder: str, lines: DataFrame, number: int) -> None:
    with scratch_scope(lines.sparkSession):
        delivery = Delivery(lines, feed)
        run_concurrently(
            lines.sparkSession,
            lambda: _write_batch(f"{folder}/rows", delivery.records, number),
            lambda: _write_batch(f"{folder}/quarantine", delivery.quarantine, number),
        )


def _write_results_and_late_rows_batch(
    folder: str, batch: DataFrame, number: int
) -> None:
    is_late = col("clock") <= 1000 * _get_previous_watermark_ms(
        batch.sparkSession, folder, number
    )
    output_df = batch.filter(isnotnull("result") | is_late).persist()
    try:
        _write_batch(
            f"{folder}/rows",
            output_df.filter("result IS NOT NULL").select("result.*"),
            number,
        )
        late_df = output_df.filter(is_late).drop("result", "clock")
        if number == 0 or not late_df.isEmpty():
            _write_batch(f"{folder}/late", late_df, number)
    finally:
        output_df.unpersist()


def _join_with_buffered_rows(
    spark: SparkSession,
    join: Callable[[JoinBatch], DataFrame],
    folder: str,
    hold_micros: int,
    disorder: str,
    batch: DataFrame,
    number: int,
) -> None:
    run_log = RunLog(spark, f"{folder}/held_log")
    arrival_micros = epoch_micros("received_at")
    prev_metadata = (
        run_log.facts(str(number - 1))
        if number
        else {"marks": [_MIN_TIMESTAMP] * len(FEEDS), "last_arrivals": {}}
    )
    prev_watermark = min(prev_metadata["marks"])
    retained_batches = {
        batch_id: max_arrival
        for batch_id, max_arrival in prev_metadata["last_arrivals"].items()
        if max_arrival >= prev_watermark - hold_micros
    }

    def buffer_batch() -> RunMetadata:
        stored_df = replace_table(batch, f"{folder}/held/{number}")
        row_watermark = epoch_micros(expr(f"received_at - INTERVAL '{disorder}'"))
        watermark_exprs = (
            F.max(when(isnotnull(feed.name), row_watermark)) for feed in FEEDS
        )
        watermark_exprs = (
            greatest(new, lit(old))
            for new, old in zip(watermark_exprs, prev_metadata["marks"])
        )
        late_count, max_arrival, *watermarks = stored_df.agg(
            count_if(arrival_micros < prev_watermark),
            F.max(arrival_micros),
            *watermark_exprs,
        ).first()
        return {
            "late": late_count,
            "marks": watermarks,
            "last_arrivals": (
                retained_batches
                if max_arrival is None
                else {**retained_batches, str(number): max_arrival}
            ),
        }

    def read_batches(*batch_ids: str | int) -> DataFrame:
        return spark.read.schema(batch.schema).parquet(
            *(f"{folder}/held/{batch_id}" for batch_id in batch_ids)
        )

    def split_by_feed(df: DataFrame) -> list[DataFrame]:
        return [
            df.filter(isnotnull(feed.name)).select(f"{feed.name}.*") for feed in FEEDS
        ]

    metadata = run_log.once(str(number), buffer_batch)
    new_df = read_batches(number)
    buffered_df = (
        read_batches(*retained_batches).filter(
            arrival_micros >= prev_watermark - hold_micros
        )
        if retained_batches
        else new_df.limit(0)
    )
    _write_batch(
        f"{folder}/rows",
        join(
            JoinBatch(
                split_by_feed(new_df),
                split_by_feed(buffered_df),
                prev_watermark,
                min(metadata["marks"]),
            )
        ),
        number,
    )
    if number == 0 or metadata["late"]:
        _write_batch(
            f"{folder}/late",
            new_df.filter(arrival_micros < prev_watermark).drop("received_at"),
            number,
        )


def _get_previous_watermark_ms(spark: SparkSession, folder: str, number: int) -> int:
    """Return the previous batch's checkpointed watermark, which determines which rows in this batch are late."""
    if number == 0:
        return 0
    _, metadata, *_ = read_file(
        spark, f"{folder}/checkpoint/offsets/{number - 1}"
    ).splitlines()
    return json.loads(metadata)["batchWatermarkMs"]


def _write_batch(table: str, batch: DataFrame, number: int) -> None:
    """Overwrite the batch's own partition, so replaying it after a restart is idempotent."""
    batch.write.parquet(f"{table}/batch={number}", mode="overwrite")


def _start(
    df: DataFrame,
    mode: str,
    batch_writer: Callable[[DataFrame, int], None],
    folder: str,
    options: StreamOptions,
) -> StreamingQuery:
    spark = df.sparkSession
    settings = {"spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))}
    if (
        options.state_on_disk
        and spark.conf.get(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER) == _ROCKSDB_PROVIDER
    ):
        settings |= _ROCKSDB_STATE_CONF
    if qualify_path(spark, folder).startswith("file:"):
        settings |= _MOUNTED_CHECKPOINT_CONF
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(mode).foreachBatch(batch_writer).trigger(**trigger)
    )
    with preferring(spark, settings):
        return writer.option("checkpointLocation", f"{folder}/checkpoint").start()
