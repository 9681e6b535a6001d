"""Tokenize texts word by word, so that each distinct word is encoded only once.

A word boundary lies between a visible character and the ASCII whitespace after it. Supported tokenizers have
no pre-tokens that cross such a boundary, so a text's token ids are exactly those of its words, concatenated.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tieout.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
)
from tieout.llm.memory import cached_while_used, release_memory

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 4096

# Covers every kind of word boundary, to check that a tokenizer encodes words independently.
_VALIDATION_TEXT = "It's one,  two.\n\nThree!\n 45 6\t(seven)\r\n été  of the "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a ``tokenizers`` JSON file, which only needs to exist on the driver.

    Raises ``ValueError`` if the tokenizer produces tokens that cross word boundaries.
    """
    definition = Path(path).read_text(encoding="utf-8")
    _validate_word_boundaries(definition)
    release_memory(spark)
    return spark.sparkContext.broadcast(definition)


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of words, including their leading whitespace, and each text's offset into it."""
    data, offsets = to_bytes_and_offsets(texts)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] & (data[:-1] > 0x20)) + 1
    # All non-ASCII whitespace starts with UTF-8 lead byte C2, E1, E2 or E3.
    second_last = data.take(boundaries - 2, mode="clip")
    third_last = data.take(boundaries - 3, mode="clip")
    after_visible = (second_last != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[boundaries[after_visible]] = is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return to_binary_array(data, starts).view(pa.string()), np.searchsorted(
        starts, offsets
    )


class CachedWordEncoder:
    """A word encoder backed by a size-bounded cache with least-frequently-used (LFU) eviction."""

    def __init__(
        self, encode_new_words: Callable[[list[str]], Sequence[Sequence[int]]]
    ):
        self._encode_new_words = encode_new_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int32)

    def encode_texts(self, texts: pa.StringArray) -> pa.ListArray:
        words, text_offsets = split_words(texts)
        ids = self.encode_words(words)
        return to_list_array(
            ids.flatten(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[text_offsets],
        )

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        self._make_room()
        encoded = words.dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dictionary_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(encoded.dictionary.take(misses))
        return self._ids.take(cache_indices[encoded.indices.to_numpy()])

    def _learn(self, words: pa.StringArray) -> None:
        batches = (
            words.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    pa.array(self._encode_new_words(batch), _TOKEN_IDS_TYPE)
                    for batch in batches
                ),
            ]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._uses = np.concatenate([self._uses, np.ones(len(words), np.int32)])

    def _make_room(self) -> None:
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            top_indices = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._words, self._ids, self._uses = (
                self._words.take(top_indices),
                self._ids.take(top_indices),
                self._uses[top_indices],
            )


@cached_while_used
def library_encoder(definition: str) -> CachedWordEncoder:
    """Return the per-process encoder for a tokenizer, delegating cache misses to the ``tokenizers`` library."""
    # Avoid oversubscription: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = load_tokenizer(definition)
    return CachedWordEncoder(
        lambda words: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]
    )


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def _validate_word_boundaries(definition: str) -> None:
    tokenizer = load_tokenizer(definition)
    words, _ = split_words(pa.array([_VALIDATION_TEXT]))
    per_word_ids = [
        token
        for word in words.to_pylist()
        for token in tokenizer.encode(word, add_special_tokens=False).ids
    ]
    if per_word_ids != tokenizer.encode(_VALIDATION_TEXT, add_special_tokens=False).ids:
        raise ValueError(
            "this tokenizer does not start a new pre-token at the white space after a word"
        )
