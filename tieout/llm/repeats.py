"""Exact substring deduplication using a sparse suffix array built by distributed prefix doubling.

A *window* is any ``min_length`` consecutive bytes of one text. Ranking a suffix for every byte would shuffle
the corpus dozens of times, so each window selects a content-defined *anchor* among its leading bytes.
Identical windows select the same offset, and only the suffixes at anchors are ranked:

1. Spark sorts and ranks the suffixes by a hash of their leading bytes, which also covers the first doubling.
2. Each later round pairs a suffix's rank with that of an anchor about one ranked prefix length ahead,
   then sorts and reranks the pairs. A suffix is pruned once it is unique, and iteration stops when the
   next round would read past the end of a window. All windows of a pruned suffix are unique.
3. Each remaining window is identified by its anchor's rank plus a few bytes of *margin* on either side.
   If anchors match on rank and on all margins, all their windows are duplicates. Individual windows are
   compared only at passage boundaries, by rank and margin hash.

There are no false negatives. A false positive requires a 64-bit hash collision between otherwise matching windows.

Word-based windows follow the same steps, with a hash of each word in place of a byte.

Null texts are treated as empty. Texts shorter than a window are unchanged, and longer ones are never truncated.
Ids and other columns do not affect matching, so ids may be null or duplicated. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tieout.llm.anchors import (
    ANCHOR_SCHEMA,
    WINDOW_SCHEMA,
    AnchorPlan,
    WordAnchorPlan,
    to_symbol_indices,
)
from tieout.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
)
from tieout.llm.tasks import map_batches, materialize, iter_text_chunks
from tieout.operators.skew import join_lookup
from tieout.sources.storage import drop_staged

MIN_LENGTH = 400

# A position packs the task's partition id, the index of a block of whole texts in that task, and a byte offset in that block.
_TASK_BITS, _BLOCK_BITS, _BYTE_BITS = 20, 12, 31
_BYTE_MASK = (1 << _BYTE_BITS) - 1

# Ranks in each range partition start at its partition id shifted left by this many bits.
_RANK_BITS = 40

_SPANS_TYPE = "array<struct<start: long, end: long>>"


def find_repeats(
    docs_df: DataFrame,
    min_length: int = MIN_LENGTH,
    min_words: int | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and the ``kept`` bytes of its UTF-8 text.

    A byte is removed if it falls in a ``min_length``-byte window that also occurs at another position, so no copy
    is retained. A span is a maximal removed range [``start``, ``end``). Duplicate rows count as repeats of each other.

    If ``min_words`` is set, repeated sequences of that many words are also removed, regardless of their
    byte length or the ASCII whitespace between the words.

    If ``passage_words`` is set, an extra ``passages`` column lists the spans covered by repeats of that many words.
    These are for reporting only and do not affect what is removed.
    """
    deduped_df = _cut_repeats(
        docs_df.select(struct("doc_id").alias("row"), "text"),
        min_length,
        min_words,
        passage_words,
    )
    return deduped_df.select("row.doc_id", *deduped_df.columns[1:])


def remove_repeats(
    docs_df: DataFrame, min_length: int = MIN_LENGTH, min_words: int | None = None
) -> DataFrame:
    """Return all rows with the spans found by ``find_repeats`` removed from their texts.

    A multi-byte character that partly overlaps a span is removed entirely. Null texts remain null.
    """
    row_without_text = struct("*").withField("text", when(isnotnull("text"), ""))
    deduped_df = _cut_repeats(
        docs_df.select(row_without_text.alias("row"), "text"),
        min_length,
        min_words,
        whole_characters=True,
    )
    text = concat("row.text", col("kept").cast("string"))
    return deduped_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


@dataclass(frozen=True)
class SuffixRanking:
    """Suffixes whose ranks may be tied, and the staged table that backs them."""

    suffixes: DataFrame
    table: DataFrame


def rank_suffixes(corpus_df: DataFrame, plan: AnchorPlan) -> SuffixRanking:
    """Rank anchor suffixes by prefix doubling. The corpus must have ``position`` and ``text`` columns."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk, texts in iter_text_chunks(batches):
            yield from plan.find_anchors(
                *plan.symbols(texts), chunk.column("position").to_numpy()
            )

    ranking = rerank(
        map_batches(
            corpus_df.select("position", "text"), extract_anchors, ANCHOR_SCHEMA
        ),
        ["rank"],
    )
    for hop in plan.hops[1:]:
        partners_df = ranking.suffixes.selectExpr(
            "position AS partner", "rank AS partner_rank"
        )
        suffixes_df = ranking.suffixes.withColumn("hop", plan.column(hop)).withColumn(
            "partner", expr("position + hop")
        )
        # A suffix whose partner was pruned is also unique, so the inner join can safely drop it.
        next_ranking = rerank(
            suffixes_df.join(partners_df, "partner").drop("partner"),
            ["rank", "partner_rank", "hop"],
        )
        drop_staged(ranking.table)
        ranking = next_ranking
    return ranking


def rerank(suffixes_df: DataFrame, keys: Sequence[str]) -> SuffixRanking:
    """Sort by ``keys``, assign the same new ``rank`` to equal keys, and prune suffixes found to be unique.

    Range partitioning includes the position, so a hot key is spread across several tasks. Each task
    also emits its first and last keys (``seam``), which are used to give such a key a single rank.
    """
    sorted_df = suffixes_df.repartitionByRange(*keys, "position").sortWithinPartitions(
        *keys
    )
    local_ranks_df = map_batches(
        sorted_df,
        partial(_assign_run_ranks, keys=keys),
        f"{ANCHOR_SCHEMA}, seam string",
    )
    staged_df = materialize(local_ranks_df, "ranks")
    joined_rank = F.min("rank").over(Window.partitionBy("seam")).alias("joined_rank")
    boundaries_df = staged_df.filter("seam IS NOT NULL").select("rank", joined_rank)
    ranked_df = staged_df.filter("position IS NOT NULL").join(
        broadcast(boundaries_df), "rank", "left"
    )
    return SuffixRanking(
        ranked_df.selectExpr(
            "position", "coalesce(joined_rank, rank) AS rank", "shape", "margins"
        ),
        staged_df,
    )


def _assign_run_ranks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[list]:
    rank = TaskContext.get().partitionId() << _RANK_BITS
    boundary_keys, last_key = {}, None
    for batch in batches:
        key_values = np.column_stack([batch.column(key).to_numpy() for key in keys])
        is_new_key = np.concatenate(
            [
                [key_values[0].tolist() != last_key],
                (key_values[1:] != key_values[:-1]).any(axis=1),
            ]
        )
        ranks = rank + np.cumsum(is_new_key)
        if last_key is None:
            boundary_keys[rank + 1] = str(key_values[0].tolist())
        rank = int(ranks[-1])
        last_key = key_values[-1].tolist()
        # Always keep the first and last rows, since they may match rows in adjacent batches.
        keep_mask = np.ones(len(key_values), bool)
        keep_mask[1:-1] = ~(is_new_key[1:-1] & is_new_key[2:])
        filtered = batch.filter(keep_mask)
        yield [
            filtered.column("position"),
            ranks[keep_mask],
            filtered.column("shape"),
            filtered.column("margins"),
            pa.nulls(len(filtered)),
        ]
    if boundary_keys:
        boundary_keys[rank] = str(last_key)
        nulls = pa.nulls(len(boundary_keys))
        yield [nulls, list(boundary_keys), nulls, nulls, list(boundary_keys.values())]


def _cut_repeats(
    docs_df: DataFrame,
    min_length: int,
    min_words: int | None,
    passage_words: int | None = None,
    whole_characters: bool = False,
) -> DataFrame:
    report_plans = [] if passage_words is None else [WordAnchorPlan(passage_words)]
    removal_plans = (
        [AnchorPlan(min_length)]
        if min_words is None
        else [WordAnchorPlan(min_words), AnchorPlan(min_length)]
    )
    plans = [*report_plans, *removal_plans]
    corpus_schema = StructType([*docs_df.schema, *StructType.fromDDL("position long")])
    corpus_df = materialize(
        map_batches(
            docs_df.coalesce(1 << _TASK_BITS), _assign_positions, corpus_schema
        ),
        "corpus",
    )
    marker_dfs = (
        _mark_windows(corpus_df, plan).withColumn("plan", lit(plan_id))
        for plan_id, plan in enumerate(plans)
    )
    markers_df = reduce(DataFrame.unionByName, marker_dfs)
    added_schema = StructType.fromDDL(
        f"n_bytes long, spans {_SPANS_TYPE}, kept binary"
        + f", passages {_SPANS_TYPE}" * len(report_plans)
    )

    def deduplicate_block(block: pa.Table, markers: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        plan_ids = markers["plan"].to_numpy()
        texts = _get_block_texts(block)
        ranges_by_plan = [
            _find_repeated_ranges(texts, markers.filter(plan_ids == plan_id), plan)
            for plan_id, plan in enumerate(plans)
        ]
        columns = {
            "row": block["row"],
            **_remove_block_spans(
                texts, np.hstack(ranges_by_plan[len(report_plans) :]), whole_characters
            ),
        }
        if report_plans:
            columns["passages"] = _merge_ranges(
                ranges_by_plan[0], to_bytes_and_offsets(texts)[1]
            )[2]
        return pa.table(columns)

    return _cogroup_by_block(
        corpus_df,
        markers_df,
        deduplicate_block,
        StructType([corpus_df.schema["row"], *added_schema]),
    )


def _assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for chunk_idx, (chunk, texts) in enumerate(iter_text_chunks(batches)):
        if chunk_idx >> _BLOCK_BITS:
            raise ValueError(
                "a partition holds gigabytes of text; read the corpus in more partitions"
            )
        block_id = TaskContext.get().partitionId() << _BLOCK_BITS | chunk_idx
        yield [
            *chunk.columns,
            (block_id << _BYTE_BITS) + to_bytes_and_offsets(texts)[1][:-1],
        ]


def _cogroup_by_block(
    corpus_df: DataFrame,
    annotations: DataFrame,
    func: Callable,
    schema: StructType | str,
) -> DataFrame:
    """Cogroup texts and position annotations by block (a few megabytes, or one longer text) and apply ``func``."""
    block_id = shiftright("position", _BYTE_BITS)
    texts, annotations = (
        df.withColumn("block", block_id).groupBy("block")
        for df in (corpus_df, annotations)
    )
    return texts.cogroup(annotations).applyInArrow(func, schema)


def _mark_windows(corpus_df: DataFrame, plan: AnchorPlan) -> DataFrame:
    """Return markers, each covering a run of ``windows`` starting at ``position``.

    A marked window is a duplicate unless another marker flags it as ``unique``.
    """
    suffixes_df = rank_suffixes(corpus_df, plan).suffixes.filter(
        plan.column("windows") > 0
    )
    first_window = (col("position") - plan.column("before")).alias("position")
    candidates_df = suffixes_df.select(
        first_window,
        plan.column("windows").alias("windows"),
        lit(False).alias("unique"),
    )
    return candidates_df.unionByName(
        _find_unique_windows(corpus_df, suffixes_df, plan).withColumn(
            "unique", lit(True)
        )
    )


def _find_unique_windows(
    corpus_df: DataFrame, suffixes_df: DataFrame, plan: AnchorPlan
) -> DataFrame:
    """Return runs (``position``, ``windows``) of windows that occur only once although their anchor's rank is tied."""
    variants_df = suffixes_df.groupBy("rank", "margins", "shape").agg(
        F.min("position").alias("position"), (count("*") > 1).alias("repeats")
    )
    ambiguous_df = join_lookup(
        variants_df,
        variants_df.filter("NOT repeats").select("rank").distinct(),
        ["rank"],
        "left_semi",
    )

    def extract_margins(block: pa.Table, anchors: pa.Table) -> pa.Table:
        texts = _get_block_texts(block.sort_by("position"))
        symbols, offsets = plan.symbols(texts)
        symbol_indices = to_symbol_indices(
            anchors["position"].to_numpy() & _BYTE_MASK,
            to_bytes_and_offsets(texts)[1],
            offsets,
        )
        excerpts = plan.margin_bytes(
            symbols, symbol_indices, anchors["shape"].to_numpy()
        )
        return anchors.select(["position", "rank", "shape", "repeats"]).append_column(
            "excerpt", excerpts
        )

    schema = "position long, rank long, shape long, repeats boolean, excerpt binary"
    margins_df = materialize(
        _cogroup_by_block(
            corpus_df.select("position", "text"), ambiguous_df, extract_margins, schema
        ),
        "margins",
    )
    sorted_df = margins_df.repartitionByRange("rank", "position").sortWithinPartitions(
        "rank"
    )
    windows_df = materialize(
        map_batches(sorted_df, plan.compare_windows, WINDOW_SCHEMA), "windows"
    )
    drop_staged(margins_df)
    unresolved_groups = windows_df.filter("rank IS NOT NULL").groupBy("rank", "margins")
    resolved_df = unresolved_groups.agg(
        F.min("position").alias("position"), count("*").alias("windows")
    ).filter("windows = 1")
    unique_df = windows_df.filter("rank IS NULL").unionByName(
        resolved_df.filter("position IS NOT NULL")
    )
    return unique_df.select("position", "windows")


def _find_repeated_ranges(
    texts: pa.StringArray, markers: pa.Table, plan: AnchorPlan
) -> np.ndarray:
    """Return the start and end byte offsets of each run of repeated windows in a block."""
    size = len(to_bytes_and_offsets(texts)[0])
    starts = markers["position"].to_numpy() & _BYTE_MASK
    is_unique = markers["unique"].to_numpy()
    ends = starts + markers["windows"].to_numpy()
    is_repeated = _build_coverage_mask(
        starts[~is_unique], ends[~is_unique], size
    ) & ~_build_coverage_mask(starts[is_unique], ends[is_unique], size)
    boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    return plan.byte_ranges(
        texts, boundaries[0::2], boundaries[1::2] + plan.min_length - 1
    )


def _merge_ranges(
    byte_ranges: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Merge overlapping or adjacent ranges in each text. Return block-relative starts and ends, and per-text spans."""
    # Sorting starts and ends independently preserves coverage and eliminates nested ranges.
    starts, ends = np.sort(byte_ranges)
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    text_indices = text_indices[is_boundary[:-1]]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - offsets[text_indices]], ["start", "end"]
    )
    return (
        starts,
        ends,
        to_list_array(spans, np.searchsorted(text_indices, np.arange(len(offsets)))),
    )


def _remove_block_spans(
    texts: pa.StringArray, byte_ranges: np.ndarray, whole_characters: bool
) -> dict[str, np.ndarray | pa.Array]:
    data, offsets = to_bytes_and_offsets(texts)
    starts, ends, spans = _merge_ranges(byte_ranges, offsets)
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    keep_mask = ~_build_coverage_mask(starts, ends, len(data))
    output_lengths = [
        np.count_nonzero(text_mask) for text_mask in np.split(keep_mask, offsets[1:-1])
    ]
    return {
        "n_bytes": np.diff(offsets),
        "spans": spans,
        "kept": to_binary_array(data[keep_mask], lengths_to_offsets(output_lengths)),
    }


def _build_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a boolean mask of the positions covered by at least one range."""
    deltas = np.zeros(length + 1, np.int8)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int8) > 0


def _get_block_texts(block: pa.Table) -> pa.StringArray:
    return block["text"].combine_chunks().cast(pa.string()).fill_null("")
