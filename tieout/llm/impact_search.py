"""Exact top-k inner-product search with an impact-ordered index (Anh and Moffat, 2006).

Vectors are hash-partitioned into shards of bounded size. Within a shard, each dimension's postings are
grouped into segments of equal quantised impact, in descending order. A query accumulates segments over
several passes, largest contribution first. After each pass, it bounds the remaining error from unread
segments and quantisation. The scan terminates early once that bound proves that most rows cannot beat
the exact scores of the current top k, and all remaining candidates are rescored exactly.

An empty index or query set returns no rows, a query with fewer than k candidates returns all of them, and
extra columns are ignored regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tieout.llm.arrays import to_list_array, ranges
from tieout.llm.tasks import map_batches, materialize, prepare_workers

ROWS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 512

# Impacts are quantised to this many levels on either side of zero.
_QUANTISATION_LEVELS = 127

# Each pass reads the segments that contribute at least this fraction of the query's largest contribution.
_IMPACT_THRESHOLDS = (1 / 32, 1 / 64, 1 / 128, 0.0)

# Rescoring this fraction of a shard is cheaper than another pass.
_RESCORE_FRACTION = 1 / 8

_MAX_TASKS = 100_000
_INT64_INFO = np.iinfo(np.int64)
_SHARD_SCHEMA = """
    shard long, row_ids array<long>, vec_ids array<long>, vectors binary,
    step double, postings binary, impacts binary, segment_ends binary
"""


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise each ``embedding`` as ``floor(scale * x)``, returning ``vec_id``, ``vector`` and a unique ``row_id``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
        "vector"
    )
    quantised = embeddings.filter(is_finite).select(col("vec_id").cast("long"), vector)
    return materialize(
        quantised.withColumn("row_id", monotonically_increasing_id()), "vectors"
    )


def build_index(vectors: DataFrame, shard_rows: int = ROWS_PER_SHARD) -> DataFrame:
    """Index the output of ``quantise``. The result has one row per shard and can be saved as a table."""
    prepare_workers(vectors.sparkSession)
    shards = vectors.withColumn(
        "shard", _assign_bucket(-(-vectors.count() // shard_rows))
    ).groupBy("shard")
    return materialize(
        shards.applyInArrow(_index_shard, _SHARD_SCHEMA),
        "impact-index",
        maxRecordsPerFile=1,
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = QUERIES_PER_BLOCK
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries use the output schema of ``quantise`` and never match the indexed row with the same ``row_id``;
    give external queries distinct negative row ids. Other rows with the same ``vec_id`` remain
    candidates. Ties are broken by ascending ``vec_id``, nulls last. Shorter vectors are treated as
    zero-padded, and scores are clamped to the int64 range.
    """
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = -(-queries.count() // block_queries)
    query_blocks = queries.groupBy(_assign_bucket(num_blocks).alias("block")).agg(
        collect_list(struct("row_id", "vec_id", "vector")).alias("queries")
    )
    # Use about one task per (shard, query block) pair: each is far more expensive than its data size suggests.
    num_tasks = min(max(num_shards * num_blocks, 1), _MAX_TASKS)

    def replicate_rows(rows: DataFrame, bucket_col: str, num_buckets: int) -> DataFrame:
        bucket_ids = explode(
            sequence(lit(0).cast("long"), lit(max(num_buckets, 1) - 1))
        )
        return rows.withColumn(bucket_col, bucket_ids).repartition(
            num_tasks, "shard", "block"
        )

    cells = replicate_rows(index, "block", num_blocks).join(
        replicate_rows(query_blocks, "shard", num_shards), ["shard", "block"]
    )
    matches = map_batches(
        cells,
        partial(_search_cells, k=k),
        "query_row long, query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), asc_nulls_last("vec_id"))
    )
    return (
        matches.withColumn("rank", rank)
        .filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


class Shard:
    """A searchable shard deserialised from one index row. Vectors are stored in tie-break order."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.row_ids = row["row_ids"].values.to_numpy()
        self.vec_ids = row["vec_ids"].values
        self._step = row["step"].as_py()
        self._segment_ends = np.frombuffer(row["segment_ends"].as_py(), "<i4").reshape(
            -1, _QUANTISATION_LEVELS + 2
        )
        shape = (len(self._segment_ends), len(self.row_ids))
        self._vectors = np.frombuffer(row["vectors"].as_py(), "<i8").reshape(
            shape[::-1]
        )
        self._postings = (
            np.frombuffer(row["postings"].as_py(), "<i4").reshape(shape).astype(np.intp)
        )
        self._impacts = np.frombuffer(row["impacts"].as_py(), np.int8).reshape(shape)
        self.postings_read = 0

    def top(
        self, vector: np.ndarray, query_row_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact scores of the top ``k`` rows, excluding the query's own row."""
        query = np.zeros(self._vectors.shape[1], np.int64)
        query[: len(vector)] = vector[: len(query)]
        candidates = self._possible_members(query, self.row_ids != query_row_id, k)
        scores = self._rescore(query, candidates)
        top_k = np.argsort(~scores, kind="stable")[:k]
        return candidates[top_k], scores[top_k]

    def _possible_members(
        self, query: np.ndarray, eligible: np.ndarray, k: int
    ) -> np.ndarray:
        candidates = np.flatnonzero(eligible)
        dimensions = np.flatnonzero(query)
        if len(candidates) <= k or not len(dimensions):
            return candidates[:k]
        weights = query[dimensions] * self._step
        abs_weights, cursors = np.abs(weights), np.zeros(len(dimensions), np.int64)
        scores = np.where(eligible, 0.0, -np.inf)
        for fraction in _IMPACT_THRESHOLDS:
            levels = np.clip(
                np.ceil(
                    fraction * _QUANTISATION_LEVELS * abs_weights.max() / abs_weights
                ),
                1,
                _QUANTISATION_LEVELS + 1,
            ).astype(int)
            ends = self._segment_ends[dimensions, levels]
            for dimension, weight, start, end in zip(
                *(arr.tolist() for arr in (dimensions, weights, cursors, ends))
            ):
                np.add.at(
                    scores,
                    self._postings[dimension, start:end],
                    self._impacts[dimension, start:end] * weight,
                )
            self.postings_read += int((ends - cursors).sum())
            cursors = ends
            # Unread impacts are below their dimension's level, and quantisation error is at most half a step.
            error_bound = abs_weights @ (levels - 0.5) * (1 + 1e-6)
            top_k = np.argpartition(scores, -k)[-k:]
            threshold = self._rescore(query, top_k).min()
            candidates = np.flatnonzero(
                scores >= threshold - error_bound
                if threshold > _INT64_INFO.min
                else eligible
            )
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(scores)):
                break
        return candidates

    def _rescore(self, query: np.ndarray, indices: np.ndarray) -> np.ndarray:
        if (
            np.abs(query.astype(float)).sum() * self._step * _QUANTISATION_LEVELS
            < 2.0**62
        ):
            return self._vectors[indices] @ query
        exact_scores = self._vectors[indices].astype(object) @ query.astype(object)
        return np.clip(exact_scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _assign_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("row_id"), lit(max(num_buckets, 1)))


def _index_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vector_lists = rows["vector"].combine_chunks()
    lengths = vector_lists.value_lengths().to_numpy()
    vectors = np.zeros((len(rows), lengths.max()), "<i8")
    vectors.ravel()[
        ranges(np.arange(len(rows)) * vectors.shape[1], lengths)
    ] = vector_lists.flatten().to_numpy()

    step = max(np.abs(vectors.astype(float)).max(initial=0) / _QUANTISATION_LEVELS, 1.0)
    impacts = np.rint(vectors.T / step).astype(np.int8)
    postings = np.argsort(-np.abs(impacts), axis=1, kind="stable")
    impacts = np.take_along_axis(impacts, postings, axis=1)
    # For each dimension and level, count the postings whose absolute impact is at least that level.
    segment_ends = [
        np.searchsorted(
            -np.abs(row), -np.arange(_QUANTISATION_LEVELS + 2), side="right"
        )
        for row in impacts
    ]
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "row_ids": to_list_array(rows["row_id"].combine_chunks(), [0, len(rows)]),
            "vec_ids": to_list_array(rows["vec_id"].combine_chunks(), [0, len(rows)]),
            "vectors": [vectors.tobytes()],
            "step": [step],
            "postings": [postings.astype("<i4").tobytes()],
            "impacts": [impacts.tobytes()],
            "segment_ends": [np.array(segment_ends, "<i4").tobytes()],
        }
    )


def _search_cells(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[list]:
    for batch in batches:
        for cell in batch.to_struct_array():
            shard, queries = Shard(cell), cell["queries"].values
            indices, scores = zip(
                *(
                    shard.top(query["vector"], query["row_id"], k)
                    for query in queries.to_pylist()
                )
            )
            query_rows = queries.take(
                np.repeat(
                    np.arange(len(queries)), [len(matches) for matches in indices]
                )
            )
            matched_ids = shard.vec_ids.take(np.concatenate(indices))
            yield [
                query_rows.field("row_id"),
                query_rows.field("vec_id"),
                matched_ids,
                np.concatenate(scores),
            ]
