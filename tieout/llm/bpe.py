"""Byte-level BPE as a deterministic finite automaton (Berglund, Martens and van der Merwe, 2024).

The automaton's arcs are labelled with tokens, and it accepts exactly the token sequences that BPE
produces. Each word therefore maps to a unique path: encoding follows it, and decoding emits its labels.

Texts are never truncated. Rows are processed independently, so duplicate rows and null ids are preserved,
empty input produces empty output, and other columns are ignored regardless of name.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from tieout.llm.arrays import to_binary_array, to_bytes_and_offsets, lengths_to_offsets
from tieout.llm.tasks import map_texts, prepare_workers
from tieout.llm.words import CachedWordEncoder, broadcast_tokenizer

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(0x100)) - set(_PRINTABLE))
_TO_LATIN_1 = {0x100 + i: byte for i, byte in enumerate(_UNPRINTABLE)}


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row and return ``doc_id`` and ``token_ids``. Null or empty text produces no ids.

    The ids match those of the ``tokenizers`` library. No special tokens are added, but any that appear
    in the text are mapped to their ids. Raises ``ValueError`` unless the file defines plain byte-level BPE.
    """
    definition = _validate_and_broadcast_tokenizer(docs, tokenizer_path)
    return map_texts(
        docs,
        lambda texts: [_build_encoder(definition.value).encode_texts(texts)],
        "token_ids array<int>",
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, adding or replacing the ``text`` column.

    Special tokens are included in the output. Null lists, null ids and unknown ids decode to the empty
    string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    prepare_workers(df.sparkSession)
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode_tokens(token_ids: pa.Array) -> pa.Array:
        return _decode_paths(token_ids, _build_arc_labels(definition.value))

    return df.withColumn("text", decode_tokens("token_ids"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the result of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    definition = _validate_and_broadcast_tokenizer(docs, tokenizer_path)

    def encode_and_decode(texts: pa.StringArray) -> list[pa.Array]:
        token_ids = _build_encoder(definition.value).encode_texts(texts)
        return [
            token_ids,
            _decode_paths(token_ids, _build_arc_labels(definition.value)),
        ]

    return map_texts(docs, encode_and_decode, "token_ids array<int>, text string")


class TokenAutomaton:
    """A token automaton built from a vocabulary and its merge rules in priority order.

    Construction starts from a single state with a self-loop for each alphabet symbol. The gadget for a merge
    ``(left, right)`` adds an arc for the merged token parallel to each path ``left right``, then redirects the
    ``left`` arcs to a copy of their target state without the ``right`` arc. All arcs of a token share one target.

    A merged token inherits the arcs of its left part, so the transition table's columns are ordered with
    each token directly before its descendants, the tokens that extend it through later merges. Each gadget then
    removes one column range from one row, and a row is stored as the sorted endpoints of its missing ranges.
    """

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        alphabet = [token for token in vocabulary if len(token) == 1]
        self._columns, range_ends = _order_token_columns(alphabet, merges)
        self._start = array("H" if len(self._columns) < 1 << 16 else "I")
        self._targets = dict.fromkeys(alphabet, self._start)
        for (left, right), range_end in zip(merges, range_ends):
            self._add_gadget(left, right, range_end)

        # Index every token prefix so that scanning a word can stop as soon as no token can match.
        self._arcs: dict[str, tuple] = {
            token[:end]: () for token in self._targets for end in range(1, len(token))
        }
        for token, target in self._targets.items():
            self._arcs[token] = (self._columns[token], target, vocabulary[token])

    def encode(self, word: str) -> list[int]:
        """Return the token ids for a word. Runs in linear time because no position is visited twice."""
        token_ids: list[int] = []
        stack = []
        state, start, length = self._start, 0, len(word)
        while start < length:
            for end in range(start + 1, length + 1):
                arc = self._arcs.get(word[start:end])
                if arc is None:
                    break
                if arc and not bisect_right(state, arc[0]) & 1:
                    stack.append((len(token_ids), end, arc))
            depth, start, (_, state, token_id) = stack.pop()
            token_ids[depth:] = (token_id,)
        return token_ids

    def accepts(self, tokens: Sequence[str]) -> bool:
        """Return whether the tokens are exactly the BPE tokenization of their concatenation."""
        state = self._start
        for token in tokens:
            if (
                token not in self._targets
                or bisect_right(state, self._columns[token]) & 1
            ):
                return False
            state = self._targets[token]
        return True

    def _add_gadget(self, left: str, right: str, range_end: int) -> None:
        if not self.accepts((left, right)):
            return
        self._targets[left + right] = self._targets[right]
        row = self._targets[left]
        range_start = self._columns[right]
        start_index = bisect_left(row, range_start)
        end_index = bisect_right(row, range_end)
        new_endpoints = [
            endpoint
            for endpoint, index in ((range_start, start_index), (range_end, end_index))
            if index % 2 == 0
        ]
        self._targets[left] = (
            row[:start_index] + array(row.typecode, new_endpoints) + row[end_index:]
        )


def _order_token_columns(
    alphabet: Sequence[str], merges: Sequence[Sequence[str]]
) -> tuple[dict[str, int], list[int]]:
    """Return each token's column and, per merge, the end of the column range of its right token and later descendants."""
    subtree_sizes = dict.fromkeys(alphabet, 1)
    for left, right in merges:
        if (
            left not in subtree_sizes
            or right not in subtree_sizes
            or left + right in subtree_sizes
        ):
            raise ValueError(
                f"the merge of {left!r} and {right!r} must make a new token from earlier ones"
            )
        subtree_sizes[left + right] = 1
    for left, right in reversed(merges):
        subtree_sizes[left] += subtree_sizes[left + right]

    bounds = lengths_to_offsets([subtree_sizes[symbol] for symbol in alphabet]).tolist()
    columns = dict(zip(alphabet, bounds))
    subtree_ends = dict(zip(alphabet, bounds[1:]))
    range_ends = []
    for left, right in merges:
        range_ends.append(subtree_ends[right])
        subtree_ends[left + right] = subtree_ends[left]
        subtree_ends[left] = columns[left + right] = (
            subtree_ends[left] - subtree_sizes[left + right]
        )
    return columns, range_ends


def _validate_and_broadcast_tokenizer(
    docs: DataFrame, tokenizer_path: str
) -> Broadcast[str]:
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _parse_tokenizer(definition.value)
    return definition


def _decode_paths(token_ids: pa.ListArray, labels: pa.BinaryArray) -> pa.StringArray:
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    data, label_offsets = to_bytes_and_offsets(
        labels.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < len(labels)), flat_ids, len(labels) - 1
            )
        )
    )
    texts = to_binary_array(
        data,
        label_offsets[
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ],
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def _parse_tokenizer(
    definition: str,
) -> tuple[dict[str, int], list[list[str]], dict[str, int]]:
    """Validate the tokenizer JSON and return its vocabulary, merges and special tokens."""
    tokenizer = json.loads(definition)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or any(unsupported_options)
        or set(ByteLevel.alphabet()) - model["vocab"].keys()
    ):
        raise ValueError("only plain byte-level BPE can be compiled")
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return (
        model["vocab"],
        merges,
        {token["content"]: token["id"] for token in added_tokens},
    )


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> CachedWordEncoder:
    vocabulary, merges, special_ids = _parse_tokenizer(definition)
    automaton = TokenAutomaton(vocabulary, merges)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_ids, key=len, reverse=True))) or '(?!)'})"
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def encode_word(word: str) -> list[int]:
        token_ids = []
        for part in special_pattern.split(word):
            if part in special_ids:
                token_ids.append(special_ids[part])
            else:
                for pre_token, _ in pre_tokenize(part):
                    token_ids += automaton.encode(pre_token)
        return token_ids

    return CachedWordEncoder(lambda words: [encode_word(word) for word in words])


@lru_cache(maxsize=1)
def _build_arc_labels(definition: str) -> pa.BinaryArray:
    """Build the lookup table from token id to bytes, with a trailing empty entry for null and unknown ids."""
    vocabulary, _, special_ids = _parse_tokenizer(definition)
    labels = {
        token_id: token.translate(_TO_LATIN_1).encode("latin-1")
        for token, token_id in vocabulary.items()
    }
    labels |= {token_id: token.encode() for token, token_id in special_ids.items()}
    return pa.array(
        [labels.get(token_id, b"") for token_id in range(max(labels) + 2)], pa.binary()
    )
