"""Incremental token counting that applies edits without re-encoding entire documents.

Each document stores a segment tree whose leaves are short runs of pre-tokens and whose nodes hold
subtree character and token counts. An edit locates the leaves covering its range plus one character
of context on each side, re-encodes only those leaves, and updates their ancestors' sums.

Texts are never truncated. Rows are processed independently, so duplicate rows and null ids are preserved.
Empty input returns no rows, and other columns are ignored regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from tieout.llm.arrays import lengths_to_offsets, ranges
from tieout.llm.tasks import map_batches, map_texts, iter_text_chunks
from tieout.llm.words import (
    CachedWordEncoder,
    library_encoder,
    broadcast_tokenizer,
    split_words,
)

WORDS_PER_LEAF = 16

_CHARS, _TOKENS = 0, 1

# Maximum number of new leaves merged into one existing leaf per update. Beyond that, the tree is rebuilt.
_MAX_LOAD_FACTOR = 2


def count_tokens(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``n_tokens`` and the ``token_tree`` required by ``apply_edits``.

    A null or empty text has no tokens. Store the result to edit the corpus later.
    """
    tokenizer_bc = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def build_trees(texts: pa.StringArray) -> list:
        trees = [
            TokenTree.of_leaves(leaves)
            for leaves in measure_leaves(texts, library_encoder(tokenizer_bc.value))
        ]
        return [[tree.n_tokens for tree in trees], [tree.to_bytes() for tree in trees]]

    return map_texts(
        docs_df,
        build_trees,
        "n_tokens long, token_tree binary",
        keep=("doc_id", "text"),
    )


def attach_edits(counts_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Add the ``edits`` column from a DataFrame of ``doc_id``, ``start``, ``length`` and ``replacement``.

    Rows that share an id all receive that id's edits. Rows with a null id receive none.
    """
    edits_by_doc_df = edits_df.groupBy("doc_id").agg(
        collect_set(struct("start", "length", "replacement")).alias("edits")
    )
    return counts_df.drop("edits").join(edits_by_doc_df, "doc_id", "left")


def apply_edits(counts_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply each row's ``edits``. The input must come from ``count_tokens`` or this function, with the same tokenizer.

    An edit replaces ``length`` characters at ``start``, a zero-based offset into the input text.
    Ranges are clipped to the text and to the end of any edit that starts earlier. Identical edits are deduplicated
    and edits with a null start are ignored. A null length defaults to 0 and a null replacement to an empty string.

    Returns the ``count_tokens`` columns for the edited texts, plus ``token_change`` and ``chars_encoded``.
    """
    tokenizer_bc = broadcast_tokenizer(counts_df.sparkSession, tokenizer_path)

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk, texts in iter_text_chunks(batches):
            columns = (texts, chunk.column("token_tree"), chunk.column("edits"))
            revisions = [
                Revision(*row)
                for row in zip(*(column.to_pylist() for column in columns))
            ]
            region_texts = pa.array(
                [text for revision in revisions for text in revision.region_texts],
                pa.string(),
            )
            leaves = measure_leaves(region_texts, library_encoder(tokenizer_bc.value))
            yield [
                chunk.column("doc_id"),
                *zip(*(revision.finish(leaves) for revision in revisions)),
            ]

    schema = "doc_id long, text string, n_tokens long, token_tree binary, token_change long, chars_encoded long"
    return map_batches(
        counts_df.select("doc_id", "text", "token_tree", "edits"),
        edit_partition,
        schema,
    )


def measure_leaves(
    texts: pa.StringArray, encoder: CachedWordEncoder
) -> Iterator[np.ndarray]:
    """For each text, yield the character and token counts of each run of ``WORDS_PER_LEAF`` words."""
    words, word_offsets = split_words(texts)
    leaf_counts = -(-np.diff(word_offsets) // WORDS_PER_LEAF)
    leaf_offsets = np.append(
        np.repeat(word_offsets[:-1], leaf_counts)
        + WORDS_PER_LEAF * ranges(0, leaf_counts),
        len(words),
    )
    word_sizes = (pc.utf8_length(words), encoder.encode_words(words).value_lengths())
    leaves = np.column_stack(
        [
            np.diff(lengths_to_offsets(sizes.to_numpy())[leaf_offsets])
            for sizes in word_sizes
        ]
    )
    return (
        leaves[start:end]
        for start, end in pairwise(lengths_to_offsets(leaf_counts).tolist())
    )


class TokenTree:
    """Array-backed segment tree in which node ``n`` sums nodes ``2n`` and ``2n + 1``. Leaves can be empty."""

    def __init__(self, sums: np.ndarray):
        self._sums = sums
        self._width = len(sums) // 2

    @classmethod
    def of_leaves(cls, leaves: np.ndarray) -> TokenTree:
        tree = cls(np.zeros((2 << max(len(leaves) - 1, 0).bit_length(), 2), "<i4"))
        tree._write(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenTree:
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._sums.tobytes()

    @property
    def n_tokens(self) -> int:
        return self._sums.item(1, _TOKENS)

    def locate(self, char_offset: int) -> tuple[int, int, int]:
        """Return the index and character range of the leaf containing ``char_offset``, or of the nearest leaf."""
        char_offset = min(max(char_offset, 0), self._sums.item(1, _CHARS) - 1)
        node, start = 1, 0
        while node < self._width:
            node *= 2
            if char_offset >= (end := start + self._sums.item(node, _CHARS)):
                node, start = node + 1, end
        return node - self._width, start, start + self._sums.item(node, _CHARS)

    def replaced(self, regions: Sequence[tuple[int, int, np.ndarray]]) -> TokenTree:
        """Return the tree with each region's leaves [``start``, ``end``) replaced. Regions must be in ascending order.

        The tree is updated in place if the new leaves fit their regions. Otherwise a new tree is built from all leaves.
        """
        if all(self._fit(start, end, leaves) for start, end, leaves in regions):
            for start, end, leaves in regions:
                packed_leaves = np.zeros((end - start, 2), self._sums.dtype)
                np.add.at(
                    packed_leaves,
                    np.minimum(np.arange(len(leaves)), end - start - 1),
                    leaves,
                )
                self._write(start, packed_leaves)
            return self
        old_leaves = self._sums[self._width :]
        parts = []
        prev_end = 0
        for start, end, leaves in regions:
            parts += [old_leaves[prev_end:start], leaves]
            prev_end = end
        leaves = np.concatenate([*parts, old_leaves[prev_end:]])
        return TokenTree.of_leaves(leaves[leaves[:, _CHARS] > 0])

    @staticmethod
    def _fit(start: int, end: int, leaves: np.ndarray) -> bool:
        return len(leaves) < end - start + _MAX_LOAD_FACTOR

    def _write(self, first_leaf: int, leaves: np.ndarray) -> None:
        sums, start = self._sums, self._width + first_leaf
        end = start + len(leaves)
        sums[start:end] = leaves
        while start > 1:
            start, end = start // 2, (end + 1) // 2
            np.add(
                sums[2 * start : 2 * end : 2],
                sums[2 * start + 1 : 2 * end : 2],
                out=sums[start:end],
            )


class Revision:
    """One document's edits, grouped into leaf-aligned regions whose text needs re-encoding."""

    def __init__(
        self, text: str, serialized_tree: bytes, edits: Sequence[dict | None] | None
    ):
        self._tree = TokenTree.from_bytes(serialized_tree)
        # Each region is [leaf_start, leaf_end, char_start, char_end], with character offsets into the edited text.
        self._regions: list[list[int]] = []
        parts, prev_end, length_delta = [], 0, 0
        for start, end, replacement in _normalise_edits(edits, len(text)):
            first_leaf, region_start, _ = self._tree.locate(start - 1)
            last_leaf, _, region_end = self._tree.locate(end)
            if not self._regions or first_leaf >= self._regions[-1][1]:
                self._regions.append([first_leaf, 0, region_start + length_delta, 0])
            length_delta += len(replacement) - (end - start)
            self._regions[-1][1], self._regions[-1][3] = (
                last_leaf + 1,
                region_end + length_delta,
            )
            parts += [text[prev_end:start], replacement]
            prev_end = end
        self._text = "".join([*parts, text[prev_end:]])
        self.region_texts = [
            self._text[start:end] for _, _, start, end in self._regions
        ]

    def finish(self, leaves: Iterator[np.ndarray]) -> tuple[str, int, bytes, int, int]:
        """Consume each region's new leaves from the iterator and return the document's updated row."""
        old_token_count = self._tree.n_tokens
        tree = self._tree.replaced(
            [(start, end, next(leaves)) for start, end, _, _ in self._regions]
        )
        return (
            self._text,
            tree.n_tokens,
            tree.to_bytes(),
            tree.n_tokens - old_token_count,
            sum(map(len, self.region_texts)),
        )


def _normalise_edits(
    edits: Sequence[dict | None] | None, text_length: int
) -> Iterator[tuple[int, int, str]]:
    valid_edits = (edit for edit in edits or () if edit and edit["start"] is not None)
    end = 0
    for start, length, replacement in sorted(
        {(e["start"], e["length"] or 0, e["replacement"] or "") for e in valid_edits}
    ):
        clipped_start = min(max(start, end), text_length)
        end = min(max(start + length, clipped_start), text_length)
        yield clipped_start, end, replacement
