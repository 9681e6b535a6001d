"""Content-defined sampling of the suffixes that ``repeats`` ranks (minimizers; Roberts et al., 2004).

An anchor's rank depends only on content inside every window that selects the anchor. Identical
windows therefore always get equal ranks, regardless of the surrounding text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import shiftright

from tieout.llm.arrays import (
    SubstringHasher,
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    ranges,
    find_run_starts,
    mix64,
    slice_by_weight,
)

ANCHOR_SCHEMA = "position long, rank long, shape long, margins long"
WINDOW_SCHEMA = "rank long, margins long, position long, windows long"

# Width of each bit field in an anchor's ``shape``. The fields are bit-packed to reduce shuffle size.
_FIELD_BITS = 10
_FIELD_MASK = (1 << _FIELD_BITS) - 1

# Hash bytes in chunks that fit in the CPU cache, regardless of text length.
_CHUNK_SIZE = 120_000


class AnchorPlan:
    """Anchor selection and layout for windows of ``min_length`` bytes.

    Each window selects its minimizer: of its first ``spacing`` positions, the one whose n-gram has the
    smallest hash. An anchor's shape has these bit fields:

    - ``before``: distance back to the start of the first window that selects the anchor;
    - ``windows``: number of windows that select it, which is zero near the end of a text;
    - ``depth``: number of bytes covered by its final rank;
    - one of ``hops`` per prefix-doubling round: distance forward to its partner anchor.
    """

    _SYMBOL = np.dtype(np.uint8)
    _SPACINGS_PER_WINDOW = 6

    def __init__(self, min_length: int):
        if min_length < 1:
            raise ValueError("min_length must be at least 1")
        self.min_length = min_length
        ranked_length = min(min_length, _FIELD_MASK)
        self.spacing = -(-ranked_length // self._SPACINGS_PER_WINDOW)
        # Cap the hop in each round so that no rank covers bytes past the end of any window.
        self._max_hops = []
        depth = self.spacing
        max_depth = ranked_length - self.spacing + 1
        while (hop := min(depth, max_depth - depth)) >= self.spacing - 1 and hop > 0:
            self._max_hops.append(hop)
            depth += hop
        self.hops = [f"hop_{i}" for i in range(len(self._max_hops))]
        fields = ["before", "windows", "depth", *self.hops]
        self._shifts = {name: i * _FIELD_BITS for i, name in enumerate(fields)}

    def column(self, name: str) -> Column:
        return shiftright("shape", self._shifts[name]).bitwiseAND(_FIELD_MASK)

    def symbols(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols of the texts and each text's offset into them."""
        return to_bytes_and_offsets(texts)

    def byte_ranges(
        self, texts: pa.StringArray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Convert position ranges to start and end byte offsets in the concatenated texts."""
        return np.stack([starts, ends])

    def find_anchors(
        self, data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> Iterator[list]:
        """Yield ``ANCHOR_SCHEMA`` columns for concatenated texts that start at the given corpus positions."""
        padding = 3 * self.min_length
        padded = np.pad(data, padding)
        for start in range(0, len(data), _CHUNK_SIZE):
            size = min(_CHUNK_SIZE, len(data) - start)
            hasher = SubstringHasher(padded[start : start + size + 2 * padding])
            minimizers = self._pick(hasher, size + 2 * padding)
            run_starts = find_run_starts(minimizers)
            anchors = minimizers[run_starts]
            fields = self._follow_hops(minimizers, anchors)

            bounds = offsets + (padding - start)
            text_indices = np.clip(
                np.searchsorted(bounds, anchors, side="right") - 1,
                0,
                len(positions) - 1,
            )
            text_starts = bounds[text_indices]
            window_ends = bounds[text_indices + 1] - self.min_length + 1
            is_valid = (
                (anchors >= padding)
                & (anchors < padding + size)
                & (window_ends > text_starts)
            )
            first_starts = np.maximum(run_starts, text_starts)[is_valid]
            window_counts = np.maximum(
                np.minimum(np.append(run_starts[1:], len(minimizers)), window_ends)[
                    is_valid
                ]
                - first_starts,
                0,
            )
            anchors = anchors[is_valid]
            fields = {name: field[is_valid] for name, field in fields.items()}
            fields |= {"before": anchors - first_starts, "windows": window_counts}

            head_hashes = hasher.between(first_starts, anchors)
            tail_hashes = hasher.between(
                anchors + fields["depth"],
                first_starts + window_counts - 1 + self.min_length,
            )
            # The first partner's bytes are available locally, so hash the pair together to avoid a join.
            partners = anchors + fields[self.hops[0]] if self.hops else anchors
            yield [
                positions[text_indices[is_valid]] + anchors - text_starts[is_valid],
                hasher.between(anchors, partners + self.spacing).view(np.int64),
                sum(field << self._shifts[name] for name, field in fields.items()),
                np.where(
                    window_counts > 0,
                    (mix64(head_hashes) + tail_hashes).view(np.int64),
                    0,
                ),
            ]

    def margin_bytes(
        self, data: np.ndarray, anchors: np.ndarray, shapes: np.ndarray
    ) -> pa.ChunkedArray:
        """Return the bytes spanned by each anchor's windows, excluding those covered by its rank."""
        before, windows, depth = (
            self._field(shapes, name) for name in ("before", "windows", "depth")
        )
        starts = np.column_stack([anchors - before, anchors + depth])
        lengths = np.column_stack(
            [before, windows - 1 + self.min_length - depth - before]
        )
        sizes = lengths.sum(1) * self._SYMBOL.itemsize
        chunks = (
            to_binary_array(
                data[ranges(starts[chunk].ravel(), lengths[chunk].ravel())],
                lengths_to_offsets(sizes[chunk]),
            )
            for chunk in slice_by_weight(sizes, _CHUNK_SIZE)
        )
        return pa.chunked_array(chunks, pa.binary())

    def compare_windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Compare the windows of rank-sorted anchors using their excerpts. Yields ``WINDOW_SCHEMA`` columns.

        Unique windows are run-length encoded, with a null rank. The first and last ranks of a chunk may span other
        chunks, so their distinct windows are emitted individually, with a null position for known duplicates.
        """
        for batch in batches:
            for chunk in slice_by_weight(
                np.diff(to_bytes_and_offsets(batch.column("excerpt"))[1]),
                8 * _CHUNK_SIZE,
            ):
                rank, margins, position, is_repeated = self._list_windows(batch[chunk])
                _, first_indices, counts = np.unique(
                    mix64(rank) + margins, return_index=True, return_counts=True
                )
                is_unique = (counts == 1) & ~is_repeated[first_indices]
                is_boundary = (rank[first_indices] == rank[0]) | (
                    rank[first_indices] == rank[-1]
                )
                boundary_indices = first_indices[is_boundary]
                boundary_positions = pa.array(
                    position[boundary_indices], mask=~is_unique[is_boundary]
                )
                yield [
                    rank[boundary_indices],
                    margins[boundary_indices].view(np.int64),
                    boundary_positions,
                    np.ones(len(boundary_indices), int),
                ]

                unique_positions = position[
                    np.sort(first_indices[is_unique & ~is_boundary])
                ]
                run_starts = find_run_starts(
                    unique_positions - np.arange(len(unique_positions))
                )
                yield [
                    pa.nulls(len(run_starts)),
                    pa.nulls(len(run_starts)),
                    unique_positions[run_starts],
                    np.diff(run_starts, append=len(unique_positions)),
                ]

    def _list_windows(self, anchors: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return each window's rank, margin hash and position, and whether its entire anchor is duplicated."""
        data, offsets = to_bytes_and_offsets(anchors.column("excerpt"))
        data = data.view(self._SYMBOL)
        offsets = offsets // self._SYMBOL.itemsize
        window_counts = self._field(anchors.column("shape").to_numpy(), "windows")
        position, rank, shape, is_repeated = (
            np.repeat(
                anchors.column(name).to_numpy(zero_copy_only=False), window_counts
            )
            for name in ("position", "rank", "shape", "repeats")
        )
        starts = ranges(offsets[:-1], window_counts)
        anchor_offsets = self._field(shape, "before") - ranges(0, window_counts)
        margins = SubstringHasher(data).between(
            starts, starts + self.min_length - self._field(shape, "depth")
        )
        return (
            rank,
            mix64(margins) ^ anchor_offsets.view(np.uint64),
            position - anchor_offsets,
            is_repeated,
        )

    def _field(self, shapes: np.ndarray, name: str) -> np.ndarray:
        return shapes >> self._shifts[name] & _FIELD_MASK

    def _pick(self, hasher: SubstringHasher, length: int) -> np.ndarray:
        """Return the minimizer position for each window start: the smallest hash, leftmost on ties."""
        ngram_size = min(8, self.spacing)
        num_ngrams = length - ngram_size + 1
        position_mask = np.uint64(0xFFFFFFFF)
        minima = (
            hasher.between(
                slice(0, num_ngrams), slice(ngram_size, ngram_size + num_ngrams)
            )
            & ~position_mask
        )
        minima |= np.arange(num_ngrams, dtype=np.uint64)
        width = 1
        while width < self.spacing:
            step = min(width, self.spacing - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        return (minima & position_mask).view(np.int64)

    def _follow_hops(
        self, minimizers: np.ndarray, anchors: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute each anchor's hops and final depth. Partners are selected from the last positions its rank covers."""
        fields = {}
        depth = np.full(len(anchors), self.spacing)
        for name, max_hop in zip(self.hops, self._max_hops):
            partners = minimizers.take(
                anchors + np.minimum(depth, max_hop) - self.spacing + 1, mode="clip"
            )
            fields[name] = partners - anchors
            depth = np.maximum(
                depth, fields[name] + depth[np.searchsorted(anchors, partners)]
            )
        return fields | {"depth": depth}


class WordAnchorPlan(AnchorPlan):
    """Anchor selection and layout for windows of ``min_length`` words, using word hashes instead of bytes as symbols.

    Words are delimited by ASCII whitespace. A word's position is its text's position plus its index in that text.
    """

    _SYMBOL = np.dtype(np.uint64)
    # A sequence of a third of a window's words rarely repeats by chance, so sparse anchors and one doubling round suffice.
    _SPACINGS_PER_WINDOW = 3

    def symbols(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_bytes_and_offsets(texts)
        starts, ends = _find_word_ranges(data, offsets)
        word_hashes = np.zeros(len(starts), self._SYMBOL)
        for chunk in slice_by_weight(np.diff(starts, append=len(data)), _CHUNK_SIZE):
            chunk_start = starts[chunk][0]
            chunk_end = ends[chunk][-1]
            word_hashes[chunk] = SubstringHasher(data[chunk_start:chunk_end]).between(
                starts[chunk] - chunk_start, ends[chunk] - chunk_start
            )
        return word_hashes, np.searchsorted(starts, offsets)

    def byte_ranges(
        self, texts: pa.StringArray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        data, offsets = to_bytes_and_offsets(texts)
        word_starts, word_ends = _find_word_ranges(data, offsets)
        start_indices = to_symbol_indices(
            starts, offsets, np.searchsorted(word_starts, offsets)
        )
        return np.stack(
            [word_starts[start_indices], word_ends[start_indices + (ends - starts) - 1]]
        )


def to_symbol_indices(
    positions: np.ndarray, byte_offsets: np.ndarray, symbol_offsets: np.ndarray
) -> np.ndarray:
    """Convert positions in a block of texts to indices into the block's concatenated symbols."""
    text_indices = np.searchsorted(byte_offsets, positions, side="right") - 1
    return symbol_offsets[text_indices] + positions - byte_offsets[text_indices]


def _find_word_ranges(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )
