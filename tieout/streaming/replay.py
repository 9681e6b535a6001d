"""Replay historical data through a streaming job to backfill its state and output tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.times import MICROS_PER_HOUR, epoch_micros
from tieout.session import STATE_ROWS_KEY, limit, preferring, get_shuffle_partitions
from tieout.sources.run_log import RunMetadata, RunLog
from tieout.sources.storage import exists, list_names, rename_folder, run_concurrently

_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


class Replay:
    """Copies tables unchanged to a landing folder in several deliveries, which the job processes in turn.

    The job either keeps running or restarts from its checkpoint for each delivery, like a scheduled job.
    An interrupted replay resumes from the first delivery that has not landed.
    """

    def __init__(
        self, tables: Sequence[DataFrame], folder: str, deliveries: int
    ) -> None:
        if deliveries < 1:
            raise ValueError("a replay needs at least one delivery")
        self.tables = tables
        self.folder = folder
        self.deliveries = deliveries
        self.spark = tables[0].sparkSession
        self.log = RunLog(self.spark, f"{folder}/replay_log")

    @property
    def outgrows_memory(self) -> bool:
        """Whether the input has too many rows to guarantee that a window of state fits in memory."""
        return self._history["rows"] > limit(
            self.spark, STATE_ROWS_KEY
        ) * get_shuffle_partitions(self.spark)

    @property
    def joins_in_bulk(self) -> bool:
        """Whether to buffer join state in tables instead of the state store. The choice is fixed per checkpoint."""

        def choose_join_strategy() -> RunMetadata:
            is_large = self._history["rows"] > limit(self.spark, STATE_ROWS_KEY)
            return {
                "in_bulk": is_large
                and not exists(self.spark, f"{self.folder}/checkpoint/state")
            }

        return self.log.once("join", choose_join_strategy)["in_bulk"]

    def in_arrival_order(
        self, start_query: Callable[..., StreamingQuery], rebalance: bool = False
    ) -> None:
        """Replay rows in equal intervals of ``received_at``. ``start_query`` takes one stream per table."""
        min_micros = self._history["first"]
        max_micros = self._history["last"]
        interval_micros = (max_micros - min_micros) // self.deliveries + 1
        self.by(
            call_function(
                "div", epoch_micros("received_at") - min_micros, lit(interval_micros)
            ),
            start_query,
            rebalance,
        )

    def by(
        self,
        delivery_col: Column,
        start_query: Callable[..., StreamingQuery],
        rebalance: bool = False,
    ) -> None:
        """Replay rows grouped by the zero-based delivery id in ``delivery_col``.

        ``rebalance`` evens out file sizes so that large numbers of duplicates are not read by a single task.
        """
        for delivery_id in range(self.deliveries):
            self.log.once(
                f"delivery-{delivery_id}",
                partial(
                    self._land, delivery_col == delivery_id, delivery_id, rebalance
                ),
            )
            streams = (
                self.spark.readStream.schema(table.schema).parquet(
                    self._landing(index, "*")
                )
                for index, table in enumerate(self.tables)
            )
            # The next batch evicts expired state, so only the last delivery needs a no-data micro-batch.
            is_last = delivery_id == self.deliveries - 1
            with preferring(self.spark, {_NO_DATA_BATCHES_KEY: str(is_last).lower()}):
                query = start_query(*streams)
            query.awaitTermination()

    def continuously(
        self,
        start_query: Callable[..., StreamingQuery],
        max_hours: int,
        rebalance: bool = False,
    ) -> None:
        """Replay intervals of at most ``max_hours`` through a running query, which must have a trigger interval.

        Each interval is one micro-batch, which also evicts expired state from the previous one. Join state
        is therefore bounded by the join window plus one interval, regardless of the length of the history.
        """
        min_micros = self._history["first"]
        max_micros = self._history["last"]
        interval_micros = min(
            (max_micros - min_micros) // self.deliveries + 1,
            max(max_hours, 1) * MICROS_PER_HOUR,
        )
        delivery_col = call_function(
            "div", epoch_micros("received_at") - min_micros, lit(interval_micros)
        ).alias("stretch")
        names = [f"table_{index}" for index in range(len(self.tables))]
        struct_dfs = (
            table.select(struct("*").alias(name), delivery_col)
            for name, table in zip(names, self.tables)
        )
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
        )
        if rebalance:
            combined_df = combined_df.repartition(get_shuffle_partitions(self.spark))
        staging_dir = f"{self.folder}/waiting"
        landing_dir = f"{self.folder}/landing"
        self.log.once(
            "cut",
            lambda: combined_df.write.parquet(
                staging_dir, mode="overwrite", partitionBy="stretch"
            ),
        )
        # An empty initial delivery forces a batch to run, so the output tables are created even for empty input.
        empty_df = combined_df.drop("stretch").limit(0)
        self.log.once(
            "opened",
            lambda: empty_df.write.parquet(f"{landing_dir}/opening", mode="overwrite"),
        )

        def process_deliveries(
            delivery_ids: Sequence[int], no_data_batches: bool
        ) -> None:
            source = self.spark.readStream.schema(empty_df.schema).parquet(
                f"{landing_dir}/*"
            )
            with preferring(
                self.spark, {_NO_DATA_BATCHES_KEY: str(no_data_batches).lower()}
            ):
                query = start_query(
                    *(
                        source.filter(isnotnull(name)).select(f"{name}.*")
                        for name in names
                    )
                )
            try:
                query.processAllAvailable()
                for delivery_id in delivery_ids:
                    rename_folder(
                        self.spark,
                        f"{staging_dir}/stretch={delivery_id}",
                        f"{landing_dir}/{delivery_id}",
                    )
                    query.processAllAvailable()
            finally:
                query.stop()

        # Only the last delivery needs a no-data micro-batch to evict state, since no other batch follows it.
        pending_ids = sorted(
            int(name.removeprefix("stretch="))
            for name in list_names(self.spark, staging_dir)
        )
        process_deliveries(pending_ids[:-1], no_data_batches=False)
        process_deliveries(pending_ids[-1:], no_data_batches=True)

    def _land(self, predicate: Column, delivery_id: int, rebalance: bool) -> None:
        def write_delivery(index: int, table: DataFrame) -> None:
            df = table.filter(predicate)
            if rebalance:
                df = df.repartition(get_shuffle_partitions(self.spark))
            df.write.parquet(self._landing(index, delivery_id), mode="overwrite")

        run_concurrently(
            self.spark,
            *(
                partial(write_delivery, index, table)
                for index, table in enumerate(self.tables)
            ),
        )

    @cached_property
    def _history(self) -> RunMetadata:
        def compute_stats() -> RunMetadata:
            arrivals = reduce(
                DataFrame.union, (table.select("received_at") for table in self.tables)
            )
            bounds = (
                epoch_micros(agg_func("received_at")) for agg_func in (F.min, F.max)
            )
            row_count, min_micros, max_micros = arrivals.agg(
                count("*"), *bounds
            ).first()
            return {
                "rows": row_count,
                "first": min_micros or 0,
                "last": max_micros or 0,
            }

        return self.log.once("history", compute_stats)

    def _landing(self, table_index: int, delivery_id: int | str) -> str:
        return f"{self.folder}/landing/{table_index}/{delivery_id}"
