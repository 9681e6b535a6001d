"""Brute-force reference implementations of the matching algorithms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable


def greedy_match(candidates: Iterable[tuple]) -> set[tuple]:
    """Accept ``(distance, txn_id, external_id)`` candidates in sorted order if neither id is already matched."""
    matched_txn_ids = set()
    matched_external_ids = set()
    matches = set()
    for _, txn_id, external_id in sorted(candidates):
        if txn_id not in matched_txn_ids and external_id not in matched_external_ids:
            matched_txn_ids.add(txn_id)
            matched_external_ids.add(external_id)
            matches.add((txn_id, external_id))
    return matches


def largest_matching_size(edges: Iterable[tuple]) -> int:
    """Return the size of a maximum bipartite matching, using augmenting paths."""
    adjacency = defaultdict(list)
    for left, right in edges:
        adjacency[left].append(right)
    right_to_left = {}

    def try_augment(left, visited: set) -> bool:
        for right in adjacency[left]:
            if right not in visited:
                visited.add(right)
                if right not in right_to_left or try_augment(
                    right_to_left[right], visited
                ):
                    right_to_left[right] = left
                    return True
        return False

    return sum(try_augment(left, set()) for left in list(adjacency))


def components(edges: Iterable[tuple]) -> list[set]:
    result: list[set] = []
    for edge in edges:
        overlapping = [
            component for component in result if component.intersection(edge)
        ]
        result = [component for component in result if component not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return result
