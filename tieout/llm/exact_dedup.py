"""Skew-resistant exact deduplication that avoids shuffling all copies of a frequent text to one task.

A Misra-Gries sketch finds candidate heavy-hitter digests, and an exact count verifies them and selects
the row to keep for each. These rows are broadcast, so their duplicates are resolved map-side.
Only the remaining digests are shuffled. The implementation uses only built-in Spark functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Each
group keeps the row with the smallest ``doc_id``, with nulls sorted last. On a tie, only one row is kept.

Null text is treated as empty, texts are never truncated, and empty input produces empty output.
Other columns do not affect deduplication, regardless of name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftright,
    struct,
)

from tieout.llm.tasks import materialize

SKETCH_SIZE = 4096

# Number of tasks that merge the per-partition sketches before the final merge.
_MERGE_TASKS = 64

# Match only whitespace runs that are not already a single space, which avoids most replacements.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the whitespace-normalized text. Null is treated as empty."""
    return sha2(
        regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


def find_exact_duplicates(docs: DataFrame, counters: int = SKETCH_SIZE) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    ``counters`` sets the sketch size, which bounds the broadcast size. It does not affect the result.
    """
    digests = _compute_digests(docs)
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    infrequent = joined.filter("winner IS NULL").withColumns(
        {
            "winner": F.min(_dedup_sort_key()).over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    resolved = joined.filter("winner IS NOT NULL").unionByName(infrequent)
    return resolved.selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "row_id = winner.row_id AS kept",
        "digest AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = SKETCH_SIZE) -> DataFrame:
    """Return one unmodified row per distinct text. Duplicates of frequent texts are filtered out before the shuffle."""
    heavy_hitters = broadcast(find_heavy_hitters(_compute_digests(docs), counters))
    hashed_docs = docs.select(
        struct("*").alias("row"), text_digest(col("text")).alias("digest")
    )
    prefiltered = hashed_docs.join(heavy_hitters, "digest", "left").filter(
        "winner IS NULL OR winner.doc_id <=> row.doc_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(asc_nulls_last("row.doc_id"))
    )
    return (
        prefiltered.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the row to keep (``winner``) and exact ``group_size`` for up to ``counters`` duplicated digests.

    Spark's ``approx_top_k`` functions maintain a mergeable Misra-Gries sketch (Anderson et al., 2017).
    It undercounts by at most a small multiple of rows / counters, so larger groups are never missed.
    """
    candidates = (
        digests.groupBy(shiftright("row_id", 33) % _MERGE_TASKS)
        .agg(expr(f"approx_top_k_accumulate(digest, {counters:d}) AS summary"))
        # Group by a constant so that empty partitions emit nothing. Spark cannot serialize a merge of zero sketches.
        .groupBy(lit("all"))
        .agg(expr(f"approx_top_k_combine(summary, {counters:d}) AS summary"))
        .selectExpr(
            f"explode(approx_top_k_estimate(summary, {counters:d}).item) AS digest"
        )
    )
    candidate_groups = digests.join(
        broadcast(candidates), "digest", "left_semi"
    ).groupBy("digest")
    heavy_hitters = candidate_groups.agg(
        F.min(_dedup_sort_key()).alias("winner"), count("*").alias("group_size")
    ).filter("group_size > 1")
    return materialize(heavy_hitters, "winners")


def _compute_digests(docs: DataFrame) -> DataFrame:
    digest = text_digest(col("text")).alias("digest")
    return materialize(
        docs.select("doc_id", digest, monotonically_increasing_id().alias("row_id")),
        "digests",
    )


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_id")
