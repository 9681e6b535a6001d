"""Merge-on-read upserts on plain Parquet: merges write only their changes, and reads take the latest per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from tieout.operators.skew import join_lookup
from tieout.sources.run_log import RunMetadata, RunLog
from tieout.sources.storage import replace_table

_BUCKET_COLUMN = "cluster_bucket"

# Maximum size, in 64-bit words, of the Bloom filter broadcast for a lookup. Each key sets one bit.
_BLOOM_FILTER_WORDS = 2**19


class UpsertTable:
    """A versioned table stored in numbered folders, where each version replaces all earlier rows for its keys.

    A version becomes visible only when committed to the log, so an interrupted merge is safe to
    retry. Every ``fold_every`` versions, the table is compacted into a full snapshot to keep reads
    cheap, and earlier folders are no longer read. Only one writer at a time is supported.
    A row matching the SQL predicate ``deleted`` is a tombstone that deletes its key.

    ``cluster`` is a SQL expression over the key. If set, each version is hash-partitioned on it into at most
    ``buckets`` folders, which enables partition pruning for lookups. The bucket count is stored per version,
    so it can be increased as the table grows. With ``rebalance``, each version is shuffled to produce few
    files per bucket; otherwise each task writes its rows without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        deleted: str = "false",
        fold_every: int = 24,
        cluster: str | None = None,
        buckets: int = 32,
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.deleted = deleted
        self.fold_every = fold_every
        self.cluster = cluster
        self.buckets = buckets if cluster else None
        self.rebalance = rebalance
        self._log = RunLog(spark, f"{path}/log")

    def next_version(self) -> int:
        return max(self._versions(), default=-1) + 1

    def merge(self, version: int, build_changes: Callable[[], DataFrame]) -> None:
        """Upsert rows as ``version``. If that version is already committed, ``build_changes`` is not called."""

        def write_version() -> RunMetadata:
            changes = build_changes()
            live_versions = self._live_versions()
            written_df = self._write(changes, "changes", version)
            should_compact = len(live_versions) >= self.fold_every
            if should_compact:
                self._write(
                    self._newest([*self._layers(), written_df]), "folded", version
                )
            base = live_versions[0] if live_versions and not should_compact else version
            return {
                "base": base,
                "folded": should_compact,
                "schema": changes.schema.jsonValue(),
                "buckets": self.buckets,
            }

        self._log.once(_format_version(version), write_version)

    def merge_batch(self, batch_id: int, batch_df: DataFrame) -> None:
        """Merge a micro-batch. An already committed batch is still evaluated so that Spark saves its state."""
        if batch_id < self.next_version():
            batch_df.write.save(format="noop", mode="overwrite")
        else:
            self.merge(batch_id, lambda: batch_df)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot at version ``as_of``."""
        return self._newest(self._layers(as_of))

    def lookup(self, keys: DataFrame, as_of: int | None = None) -> DataFrame:
        """Like :meth:`read`, but filtered to the distinct values in ``keys``, which has some or all key columns."""
        layers = (_apply_bloom_filter(df, keys) for df in self._layers(as_of, keys))
        return self._newest(
            [join_lookup(df, keys, keys.columns, "left_semi") for df in layers]
        )

    def known(self, keys: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the ``keys`` found in any live version. Only key columns are read, so this is cheap for many keys."""
        stored_keys = reduce(
            DataFrame.union, (df.select(keys.columns) for df in self._layers(as_of))
        )
        return join_lookup(keys, stored_keys, keys.columns, "left_semi")

    def changes(self, version: int) -> DataFrame:
        """Return the rows merged in ``version``."""
        return self._stored("changes", version)

    def _write(self, df: DataFrame, kind: str, version: int) -> DataFrame:
        if not self.cluster:
            return replace_table(df, self._folder(kind, version))
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket(self.buckets))
        if self.rebalance:
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
        return replace_table(
            bucketed_df, self._folder(kind, version), _BUCKET_COLUMN
        ).drop(_BUCKET_COLUMN)

    def _bucket(self, buckets: int) -> Column:
        return expr(f"pmod(xxhash64({self.cluster}), {buckets})")

    def _layers(
        self, as_of: int | None = None, keys: DataFrame | None = None
    ) -> list[DataFrame]:
        """Return one DataFrame per live version, oldest first, pruning partitions by ``keys`` if given."""
        live_versions = self._live_versions(as_of)
        if not live_versions:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        kinds = dict.fromkeys(live_versions, "changes")
        if self._log.facts(_format_version(live_versions[0]))["folded"]:
            kinds[live_versions[0]] = "folded"
        return [self._stored(kind, version, keys) for version, kind in kinds.items()]

    def _stored(
        self, kind: str, version: int, keys: DataFrame | None = None
    ) -> DataFrame:
        metadata = self._log.facts(_format_version(version))
        folder = self._folder(kind, version)
        schema = StructType.fromJson(metadata["schema"])
        if not metadata.get("buckets"):
            return self.spark.read.schema(schema).parquet(folder)
        df = self.spark.read.schema(schema.add(_BUCKET_COLUMN, LongType())).parquet(
            folder
        )
        if keys is not None and self.cluster:
            # A scalar subquery always prunes partitions, whereas a join prunes only if the keys are broadcast.
            key_buckets = keys.agg(
                collect_set(self._bucket(metadata["buckets"]))
            ).scalar()
            df = df.filter(array_contains(key_buckets, col(_BUCKET_COLUMN)))
        return df.drop(_BUCKET_COLUMN)

    def _newest(self, layers: list[DataFrame]) -> DataFrame:
        """Return the latest rows per key, excluding tombstones.

        Only the keys in the deltas are aggregated, so small changes to a large base stay cheap.
        """
        if len(layers) == 1:
            return layers[0].filter(f"NOT ({self.deleted})")
        base, *deltas = (
            df.withColumn("_layer", lit(index)) for index, df in enumerate(layers)
        )
        changes = reduce(DataFrame.unionByName, deltas)
        latest = changes.groupBy(*self.keys).agg(F.max("_layer").alias("_newest"))
        current = join_lookup(base.unionByName(changes), latest, self.keys).filter(
            "_layer = coalesce(_newest, 0)"
        )
        return current.filter(f"NOT ({self.deleted})").drop("_layer", "_newest")

    def _versions(self) -> list[int]:
        return [int(step) for step in self._log.steps()]

    def _live_versions(self, as_of: int | None = None) -> list[int]:
        versions = [
            version for version in self._versions() if as_of is None or version <= as_of
        ]
        if not versions:
            return []
        return versions[
            versions.index(self._log.facts(_format_version(versions[-1]))["base"]) :
        ]

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/{_format_version(version)}"


def _apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``df`` by ``keys`` without shuffling it, even if there are too many keys to broadcast.

    All matching rows are retained, along with a few false positives.
    """
    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType) for name in keys.columns)
    )
    word = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS))
    bit = pmod(key_hash, lit(64)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    bloom_filter = keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bloom_filter),
        (word == col("_word")) & (bit_get("_bits", bit) == 1),
        "left_semi",
    )


def _format_version(version: int) -> str:
    return f"{version:010d}"
