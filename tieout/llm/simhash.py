"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Distinct fingerprints are indexed and probed according to a ``pigeonhole`` plan, and every candidate is
verified by exact Hamming distance. Skewed buckets are salted into a grid of tiles. Tasks reduce their
edges to spanning stars, so a large cluster of near-duplicates is never materialized as all pairs.

Null texts are treated as empty, and texts are never truncated. Identical rows count as duplicates, empty
input returns no rows, and other columns do not affect matching regardless of their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    concat_ws,
    count,
    isnull,
    md5,
    row_number,
    struct,
)
from xxhash import xxh64_intdigest

from tieout.llm.components import connected_components, spanning_stars
from tieout.llm.pigeonhole import FINGERPRINT_BITS, ProbePlan, unpack_bits
from tieout.llm.tasks import map_batches, map_texts, materialize
from tieout.operators.skew import join_lookup
from tieout.sources.storage import drop_staged

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 512

_SEED = 42

# Each fingerprint fans out to dozens or hundreds of probes, so tasks cannot be sized by input bytes.
_FINGERPRINTS_PER_TASK = 100_000

# A long text is split into words about a megabyte at a time.
_CHUNK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and the ``component_id`` of its cluster.

    A cluster is a connected component of fingerprints linked within ``max_distance``, identified by its smallest
    ``doc_id`` (null if it has none). Texts without words have fingerprint 0 and are matched like any other.
    ``tile_size`` affects performance only.
    """
    fingerprints_df = _compute_fingerprints(docs_df, ("doc_id",), shingle_words)
    return join_lookup(
        fingerprints_df,
        _assign_component_ids(fingerprints_df, max_distance, tile_size),
        ["fingerprint"],
    ).drop("component")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` in each cluster, unchanged. Only one row is kept on ties."""
    row_key = md5(concat_ws(" ", isnull("doc_id"), "doc_id", "text")).alias("row_key")
    keyed_df = docs_df.select(struct("*").alias("row"), "doc_id", "text", row_key)
    fingerprints_df = _compute_fingerprints(
        keyed_df, ("doc_id", "row_key"), shingle_words
    )
    members_df = join_lookup(
        fingerprints_df,
        _assign_component_ids(fingerprints_df, max_distance, tile_size),
        ["fingerprint"],
    )
    canonical_df = (
        members_df.filter("doc_id <=> component_id")
        .groupBy("component")
        .agg(F.min("row_key").alias("row_key"))
    )
    row_num = row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    deduped_df = keyed_df.select("row", "row_key", row_num.alias("copy")).filter(
        "copy = 1"
    )
    return deduped_df.join(
        materialize(canonical_df.select("row_key"), "keepers"), "row_key", "left_semi"
    ).select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in over half the XXH64 hashes of the word shingles.

    Only A-Z are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    bit_counts, num_shingles, words = np.zeros(FINGERPRINT_BITS, np.int64), 0, []
    for chunk_match in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + chunk_match[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    if words and not num_shingles:
        bit_counts = unpack_bits(
            np.array([xxh64_intdigest(b" ".join(words), _SEED)], np.uint64)
        )[0]
        num_shingles = 1
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def close_links(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) between distinct fingerprints.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    """
    plan = fingerprints_df.sparkSession.sparkContext.broadcast(
        ProbePlan.learn(fingerprints_df, max_distance)
    )
    # With a single partition Spark would index, probe and verify in one task, with a Python worker for each step.
    num_partitions = max(2, plan.value.population // _FINGERPRINTS_PER_TASK + 1)
    fingerprints_df = fingerprints_df.repartition(num_partitions, "fingerprint")
    schema = "bucket long, fingerprint long"
    index_df = map_batches(
        fingerprints_df, lambda batches: plan.value.entries(batches), schema
    )
    probes_df = map_batches(
        fingerprints_df, lambda batches: plan.value.probes(batches), schema
    )

    grid_sizes_df = index_df.groupBy("bucket").agg(
        ceil(count("*") / tile_size).alias("side")
    )
    skewed_buckets_df = materialize(grid_sizes_df.filter("side > 1"), "crowded-buckets")

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        sized_df = join_lookup(df, skewed_buckets_df, ["bucket"]).fillna(1, "side")
        tile_exprs = (
            f"pmod(xxhash64(fingerprint), side) AS {salt_col}",
            f"explode(sequence(0, side - 1)) AS {replica_col}",
        )
        return sized_df.selectExpr("bucket", "fingerprint", *tile_exprs)

    join_keys = ["bucket", "across", "down"]
    tiles_df = (
        assign_tiles(index_df, "across", "down")
        .groupBy(join_keys)
        .agg(collect_list("fingerprint").alias("candidates"))
    )
    candidates_df = (
        assign_tiles(probes_df, "down", "across")
        .join(tiles_df.hint("merge"), join_keys)
        .select("fingerprint", "candidates")
    )
    return map_batches(
        candidates_df,
        partial(_verify_candidates, max_distance=max_distance),
        "node long, neighbour long",
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    def find_matching_pairs(batch: pa.RecordBatch) -> np.ndarray:
        candidate_lists = batch.column("candidates")
        probes = np.repeat(
            batch.column("fingerprint").to_numpy(),
            candidate_lists.value_lengths().to_numpy(),
        )
        candidates = candidate_lists.flatten().to_numpy()
        # Every matching pair is found in both directions, so keep only one.
        is_match = (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
        ) & (probes < candidates)
        return np.stack([probes[is_match], candidates[is_match]])

    return spanning_stars(map(find_matching_pairs, batches))


def _compute_fingerprints(
    docs_df: DataFrame, keep: tuple[str, ...], shingle_words: int
) -> DataFrame:
    def fingerprint_texts(texts: pa.StringArray) -> list:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return materialize(
        map_texts(docs_df, fingerprint_texts, "fingerprint long", keep), "fingerprints"
    )


def _assign_component_ids(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return the ``component`` and ``component_id`` of each distinct fingerprint."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct",
    )
    # Verifying and contracting edges in one task would start a second long-lived Python worker on every core.
    edges_df = materialize(
        close_links(distinct_df.select("fingerprint"), max_distance, tile_size),
        "close-links",
    )
    labels_df = connected_components(edges_df)
    members_df = distinct_df.join(
        labels_df.toDF("fingerprint", "label"), "fingerprint", "left"
    )
    members_df = members_df.selectExpr(
        "fingerprint", "first_id", "coalesce(label, fingerprint) AS component"
    )
    members_df = materialize(members_df, "members")
    drop_staged(distinct_df, edges_df)
    component_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(members_df.drop("first_id"), component_ids_df, ["component"])
