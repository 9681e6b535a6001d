"""Solvers that run inside a task: pairing is inherently sequential, and triple search tries too many sums to shuffle.

Spark partitions, bounds and sorts their input. This module imports nothing from the library and is
pickled by value with the task, so executors do not need the package installed.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 10_000

# An amount's role in a triple: the target (LONE), or either, the first or the second member of the offsetting pair.
LONE, EITHER, FIRST, SECOND = range(4)


def map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    solver: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_ddl: str,
    tasks: int | None = None,
) -> DataFrame:
    """Stream each group's sorted ``value_columns`` through ``solver``; return the keys and ``output_ddl`` columns.

    Unlike ``applyInPandas``, this has no per-group overhead, which matters when most groups have two rows.
    ``tasks`` fixes the number of partitions, for inputs that are small but compute-intensive.
    """
    repartition_args = [tasks, *keys] if tasks else keys
    sorted_df = (
        rows.select(*keys, *value_columns)
        .repartition(*repartition_args)
        .sortWithinPartitions(*keys, *value_columns)
    )
    num_keys = len(keys)
    schema = StructType(
        [
            *sorted_df.schema.toNullable().fields[:num_keys],
            *StructType.fromDDL(output_ddl).fields,
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        results = (
            (*key, *result)
            for key, group in groupby(records, key=lambda row: row[:num_keys])
            for result in solver(row[num_keys:] for row in group)
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return sorted_df.mapInArrow(solve_partition, schema)


class _TimestampQueues:
    """One side's records in a queue per timestamp, with fast lookup of the nearest non-empty queues."""

    def __init__(self) -> None:
        self.times: list[int] = []
        self.items: list[deque] = []
        self._skips: dict[int, dict[int, int]] = {-1: {}, 1: {}}

    def add(self, timestamp: int, record: tuple) -> None:
        if not self.times or self.times[-1] != timestamp:
            self.times.append(timestamp)
            self.items.append(deque())
        self.items[-1].append(record)

    def best_for(self, timestamp: int, reach: int) -> int | None:
        """Return the index of the nearest non-empty queue closer than ``reach``. Ties go to the smaller first id."""
        insertion_idx = bisect_left(self.times, timestamp)
        neighbours = (
            self._occupied(insertion_idx - 1, -1),
            self._occupied(insertion_idx, 1),
        )
        candidates = [
            (abs(self.times[idx] - timestamp), self.items[idx][0][0], idx)
            for idx in neighbours
            if 0 <= idx < len(self.times)
        ]
        return min(candidates)[2] if candidates and min(candidates)[0] < reach else None

    def _occupied(self, idx: int, step: int) -> int:
        skips, visited = self._skips[step], []
        while 0 <= idx < len(self.items) and not self.items[idx]:
            visited.append(idx)
            idx = skips.get(idx, idx + step)
        skips.update(dict.fromkeys(visited, idx))
        return idx


def pair_closest(rows: Iterable[tuple], reach: int) -> Iterator[tuple]:
    """Pair sorted ``(timestamp, id, is_payment, is_foreign)`` rows closest first, yielding ``(txn_id, external_id)``.

    Mutual nearest neighbours are paired regardless of other records, so it is enough to follow a
    nearest-neighbour chain until it reaches such a pair. A foreign record is a placeholder for rows in
    another task: it is never paired, and records blocked on it stay unmatched.
    """
    sides = {True: _TimestampQueues(), False: _TimestampQueues()}
    for timestamp, record_id, is_payment, is_foreign in rows:
        sides[is_payment].add(timestamp, (record_id, is_foreign))

    blocked: set[tuple[bool, int]] = set()
    for start, queue in enumerate(sides[True].items):
        chain: list[tuple[bool, int]] = []
        while queue and (True, start) not in blocked:
            chain = chain or [(True, start)]
            side, idx = chain[-1]
            nearest = (
                not side,
                sides[not side].best_for(sides[side].times[idx], reach),
            )
            if nearest[1] is None or nearest in blocked or sides[side].items[idx][0][1]:
                blocked.update(chain)
            elif chain[-2:-1] == [nearest]:
                idx_by_side = dict([chain.pop(), chain.pop()])
                yield tuple(
                    sides[side].items[idx_by_side[side]].popleft()[0]
                    for side in (True, False)
                )
            else:
                chain.append(nearest)


class _SortedAmounts:
    """Columnar arrays of ``(net, digest, period, earliest, latest)`` rows sorted by ``net``. Digests are hex strings."""

    def __init__(self, rows: Sequence[Sequence]) -> None:
        nets, self.names, self.periods, earliest, latest = zip(*rows)
        self.nets, self.earliest, self.latest = map(np.array, (nets, earliest, latest))
        self.lots = np.array([int(digest[:7], 16) for digest in self.names])

    def sums_near(
        self, other: _SortedAmounts, target: int, margin: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``self`` and ``other`` for each unique pair whose sum is within ``margin`` of ``target``."""
        complements = target - self.nets
        starts = np.searchsorted(other.nets, complements - margin)
        if other is self:
            starts = np.maximum(starts, np.arange(len(starts)))
        counts = np.maximum(
            np.searchsorted(other.nets, complements + margin, "right") - starts, 0
        )
        self_indices = np.repeat(np.arange(len(counts)), counts)
        return (
            self_indices,
            np.arange(len(self_indices))
            + (starts + counts - np.cumsum(counts))[self_indices],
        )


def closest_triples(
    rows: Iterable[tuple], margin: int, reach: int, day: int, keep: int
) -> Iterator[tuple]:
    """Find pairs that offset each ``LONE`` amount in sorted ``(role, net, digest, period, earliest, latest)`` rows.

    Yields the three digests, the pair's periods, the difference, and whether the target has more than ``keep`` pairs.
    If so, only the closest by difference and whole days are kept. Ties are broken by hash so that competing targets
    do not all select the same pairs. Self-pairs do not count towards ``keep``, as the amount might occur only once.
    """
    amounts_by_role: list[list] = [[], [], [], []]
    for role, *amount in rows:
        amounts_by_role[role].append(amount)
    if amounts_by_role[EITHER]:
        first = second = _SortedAmounts(amounts_by_role[EITHER])
    elif amounts_by_role[FIRST] and amounts_by_role[SECOND]:
        first = _SortedAmounts(amounts_by_role[FIRST])
        second = _SortedAmounts(amounts_by_role[SECOND])
    else:
        return
    for net, digest, _, earliest, latest in amounts_by_role[LONE]:
        for tolerance in (0, margin):
            a, b = first.sums_near(second, -net, tolerance)
            span_end = np.maximum(
                np.maximum(first.earliest[a], second.earliest[b]), earliest
            )
            span = span_end - np.minimum(
                np.minimum(first.latest[a], second.latest[b]), latest
            )
            is_self_pair = (a == b) & (first is second)
            selected = np.flatnonzero((span < reach) & ~is_self_pair)
            if has_more := len(selected) > keep:
                break
        difference = np.abs(net + first.nets[a] + second.nets[b])
        if has_more:
            tiebreakers = (
                ((first.lots[a] + second.lots[b]) ^ int(digest[:7], 16))
                * 2_654_435_761
                % 2**32
            )
            order = np.lexsort(
                (
                    tiebreakers[selected],
                    np.maximum(span[selected], 0) // day,
                    difference[selected],
                )
            )
            selected = selected[order[:keep]]
        for idx in (*selected, *np.flatnonzero((span < reach) & is_self_pair)):
            digests = (first.names[a[idx]], second.names[b[idx]])
            periods = (first.periods[a[idx]], second.periods[b[idx]])
            yield digest, *digests, *periods, int(difference[idx]), has_more
