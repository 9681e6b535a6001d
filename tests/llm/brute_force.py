"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
import xxhash


def simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def groups(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def near_duplicate_components(fingerprints: Iterable[int], max_distance: int) -> dict:
    distinct = set(fingerprints)
    return groups(
        distinct,
        (
            (a, b)
            for a, b in combinations(distinct, 2)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def repeated_spans(
    texts: Sequence[str | None], min_length: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [
            hash(text[start : start + min_length])
            for start in range(len(text) - min_length + 1)
        ]
        for text in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for doc_windows in windows:
        spans = []
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start,
                    start + min_length,
                )
            )
        result.append(spans)
    return result


def repeated_spans_with_words(
    texts: Sequence[str | None], min_length: int, min_words: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    words = [list(re.finditer(rb"[^\x20\x09-\x0D]+", text)) for text in encoded]
    windows = [
        [
            (first.start(), last.end())
            for first, last in zip(doc_words, doc_words[min_words - 1 :])
        ]
        for doc_words in words
    ]
    counts = Counter(
        tuple(text[start:end].split())
        for text, doc_windows in zip(encoded, windows)
        for start, end in doc_windows
    )
    result = []
    for text, doc_windows, spans in zip(
        encoded, windows, repeated_spans(texts, min_length)
    ):
        mask = bytearray(len(text))
        for start, end in spans + [
            (start, end)
            for start, end in doc_windows
            if counts[tuple(text[start:end].split())] > 1
        ]:
            mask[start:end] = b"x" * (end - start)
        result.append([match.span() for match in re.finditer(b"x+", mask)])
    return result


def repeated_word_spans(
    texts: Sequence[str | None], min_words: int
) -> list[list[tuple[int, int]]]:
    """Find word-based repeats only, by using a byte window longer than any text."""
    return repeated_spans_with_words(
        texts, 1 + max(len((text or "").encode()) for text in texts), min_words
    )


def remove_spans(text: str | None, spans: Sequence[tuple[int, int]]) -> list[bytes]:
    boundaries = [0, *(offset for span in spans for offset in span), None]
    return [
        (text or "").encode()[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)
