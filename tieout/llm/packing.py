"""Pack documents into training sequences using best-fit bin packing in bulk-synchronous rounds.

Each round range-sorts the pending pieces together with the gaps (free space in open sequences) by
descending size. Assignment then works like bracket matching: a piece goes to the nearest preceding free
gap, which is the smallest that fits it. Pieces competing for a gap are ranked by nesting level, and each
is assigned the gap at its own level. Gap sizes are then updated, and unmatched pieces are retried next round.

Only size histograms and the totals of sorted ranges are collected to the driver.

Texts are never truncated. Duplicate rows and rows with a null id are packed like any other, empty input
returns no rows, and extra document columns are ignored. Ties in size are broken by input order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    first,
    isnull,
    lag,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tieout.llm.arrays import to_binary_array, lengths_to_offsets, ranges
from tieout.llm.tasks import map_batches, materialize, iter_text_chunks
from tieout.llm.words import library_encoder, broadcast_tokenizer
from tieout.sources.storage import drop_staged

MAX_SEQUENCE_LENGTH = 4096

# Row kinds, encoded as their effect on the free-gap count during the sweep. Placed pieces are excluded.
_GAP, _PIECE, _PLACED = 1, -1, 0


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers). A null or empty text produces one piece containing only ``eos_id``.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk, texts in iter_text_chunks(batches):
            encoded = library_encoder(tokenizer_broadcast.value).encode_texts(texts)
            offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(
                encoded.values.to_numpy(), offsets[1:], eos_id
            ).astype("<u4")
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
            piece_indices = ranges(0, piece_counts)
            lengths = np.minimum(
                capacity, token_counts[doc_indices] - piece_indices * capacity
            )
            id_bytes = to_binary_array(
                token_ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
            )
            yield [
                chunk.column("doc_id").take(doc_indices),
                piece_indices,
                piece_indices * capacity,
                lengths,
                id_bytes,
            ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(docs.select("doc_id", "text"), tokenize_partition, schema)


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add or replace each row's ``sequence_id`` and its ``offset`` in that sequence. Other columns pass through.

    Every row is placed, including duplicates. Raises ``ValueError`` unless each ``length`` is 1 to ``capacity``.
    """
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    rows = materialize(rows.withColumn("id", monotonically_increasing_id()), "pieces")
    state = rows.selectExpr(
        f"{_PIECE} AS kind",
        "id",
        "bigint(row.length) AS size",
        "bigint(NULL) AS sequence_id",
        "0L AS offset",
    )
    round_states, num_opened = [], 0
    while True:
        piece_counts, gap_counts = _compute_size_histograms(state, capacity)
        if not piece_counts.any():
            break
        num_new = _min_additional_sequences(piece_counts, gap_counts)
        new_gaps = rows.sparkSession.range(num_opened, num_opened + num_new).selectExpr(
            f"{_GAP}", "id", f"{capacity:d}L"
        )
        num_opened += num_new
        unplaced = (
            state.filter(f"kind != {_PLACED}")
            .select("kind", "id", "size")
            .union(new_gaps)
        )
        sorted_df = _range_sort(
            unplaced,
            int(np.flatnonzero(piece_counts)[0]),
            int(np.flatnonzero(piece_counts)[-1]),
        )
        state = materialize(
            _update_gaps(_match_pieces_to_gaps(sorted_df), capacity), "packing-round"
        )
        drop_staged(sorted_df)
        round_states.append(state)
    placements = reduce(DataFrame.union, round_states or [state]).filter(
        f"kind = {_PLACED}"
    )
    return rows.join(placements, "id").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ordered ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, next) -> concat(before, next)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _compute_size_histograms(
    state: DataFrame, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the pending pieces and the gaps by size."""
    valid_size = when(col("size").between(1, capacity), col("size"))
    counts = {kind: np.zeros(capacity + 1, np.int64) for kind in (_PIECE, _GAP)}
    for kind, size, count in (
        state.filter(f"kind != {_PLACED}").groupBy("kind", valid_size).count().collect()
    ):
        if size is None:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        counts[kind][size] = count
    return counts[_PIECE], counts[_GAP]


def _min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, from the volume and count of pieces at or above each size.

    The bound is at least 1 when the largest piece fits no gap, so every round places at least one piece.
    """
    capacity = len(piece_counts) - 1
    excess = (piece_counts - gap_counts) * np.arange(capacity + 1)
    cum_pieces, cum_gaps, cum_excess = (
        np.cumsum(values[::-1])[::-1] for values in (piece_counts, gap_counts, excess)
    )
    count_bounds = (
        -((cum_gaps[size::size].sum() - cum_pieces[size]) // (capacity // size))
        for size in np.flatnonzero(piece_counts)
    )
    return int(max(0, -(-cum_excess.max() // capacity), *count_bounds))


def _range_sort(unplaced: DataFrame, min_size: int, max_size: int) -> DataFrame:
    """Materialize pieces and gaps in sweep order, numbered by ``position``. Frequent sizes span several partitions.

    Each gap is replicated as many times as the largest piece fits in it, so small pieces do not need a round each.
    """
    slots = expr(
        f"explode(sequence(1L, IF(kind = {_GAP}, greatest(1, size DIV {max_size}), 1))) AS slot"
    )
    sort_keys = [desc("size"), desc("kind"), "id", "slot"]
    candidates = unplaced.filter(f"size >= {min_size}").select("*", slots)
    sorted_df = (
        candidates.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("slot")
    )
    numbered = sorted_df.withColumns(
        {"part": spark_partition_id(), "position": monotonically_increasing_id()}
    )
    return materialize(numbered, "packing-order")


def _match_pieces_to_gaps(sorted_df: DataFrame) -> DataFrame:
    """Add the ``sequence_id`` of each piece's matched gap, or null if unmatched. Gap rows use their own id.

    A nesting level is entered and exited at most once per size, so each has at most ``2 * capacity`` rows.
    """
    runs = sorted_df.groupBy("part", "size", "kind").agg(
        F.min("position").alias("first"), F.sum("kind").alias("change")
    )
    runs = runs.toArrow().sort_by("first")
    runs = runs.append_column(
        "free_before", pa.array(lengths_to_offsets(runs["change"].to_numpy())[:-1])
    )
    joined = sorted_df.join(
        broadcast(sorted_df.sparkSession.createDataFrame(runs)),
        ["part", "size", "kind"],
    )
    level = expr(f"free_before + kind * (position - first) + IF(kind = {_GAP}, 1, 0)")
    prev_gap_id = lag("id").over(Window.partitionBy(level).orderBy("position"))
    sequence_id = when(col("kind") == _GAP, col("id")).otherwise(prev_gap_id)
    return joined.select("kind", "id", "size", sequence_id.alias("sequence_id"))


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Return the next round's state: placed pieces with offsets, pending pieces, and one row per remaining gap."""
    unmatched_id = when(isnull("sequence_id"), col("id"))
    window = Window.partitionBy("sequence_id", unmatched_id).orderBy(
        desc("kind"), desc("size"), "id"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    used_size = F.sum(expr(f"IF(kind = {_PIECE}, size, 0)"))
    gap_usage = matched.withColumns(
        {
            "place": row_number().over(window),
            "gap": first("size").over(running_window),
            "taken_so_far": used_size.over(running_window),
            "taken": used_size.over(full_window),
        }
    )
    return gap_usage.filter(
        f"kind = {_PIECE} OR (place = 1 AND gap > taken)"
    ).selectExpr(
        f"IF(kind = {_PIECE} AND sequence_id IS NOT NULL, {_PLACED}, kind) AS kind",
        "id",
        f"IF(kind = {_GAP}, gap - taken, size) AS size",
        "sequence_id",
        f"{capacity:d} - gap + taken_so_far - size AS offset",
    )
