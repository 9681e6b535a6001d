"""Hamming distance search over 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into ``m`` partitions and assign each a threshold of -1 or more. If the thresholds sum
to ``max_distance - m + 1``, two fingerprints within ``max_distance`` are within the threshold on
at least one partition. Any such allocation is exact, so each fingerprint uses its lowest-cost allocation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import slice_by_weight
from tieout.llm.tasks import map_batches

FINGERPRINT_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100

# Maximum bits per partition slice. Candidate counts are estimated from exact per-slice histograms.
_SLICE_BITS = 16

_PROBES_PER_BATCH = 500_000


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions and, per slice, the fraction of fingerprints at each Hamming distance from each value."""

    bits: np.ndarray
    shares: Sequence[np.ndarray]

    def share_within(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate selectivity for each fingerprint and each threshold from 0 up, assuming independent slices."""
        slice_dists = (
            dist[gather_bits(fingerprints, bits)]
            for bits, dist in zip(_split_into_slices(self.bits), self.shares)
        )
        return reduce(_convolve_rows, slice_dists).cumsum(axis=1)


@dataclass(frozen=True)
class ProbePlan:
    """State a task needs to index and probe. Its size depends on ``max_distance``, not on the corpus size."""

    partitions: Sequence[BitPartition]
    population: int
    max_distance: int

    @classmethod
    def learn(cls, fingerprints_df: DataFrame, max_distance: int) -> ProbePlan:
        """Build a plan from statistics over all rows of a DataFrame of distinct ``fingerprint`` values."""
        population, correlation = _compute_bit_correlation(fingerprints_df)
        groups = group_correlated_bits(
            correlation, _choose_partition_count(population, max_distance)
        )
        histograms = iter(
            _compute_slice_histograms(
                fingerprints_df,
                [bits for group in groups for bits in _split_into_slices(group)],
            )
        )
        partitions = [
            BitPartition(
                group,
                [
                    _compute_distance_distribution(next(histograms), max_distance)
                    for _ in _split_into_slices(group)
                ],
            )
            for group in groups
        ]
        return cls(partitions, population, max_distance)

    def allocate(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the thresholds that minimise each fingerprint's estimated cost, one row per partition."""
        # Dynamic programming: a partition uses threshold + 1 budget units. min_cost[u] is the lowest cost so far for u units.
        budget = self.max_distance + 1
        indices = np.arange(len(fingerprints))
        min_cost = np.full((budget + 1, len(fingerprints)), np.inf)
        min_cost[0] = 0
        choices = []
        for partition in self.partitions:
            probe_counts = [
                float(_hamming_ball_size(len(partition.bits), threshold))
                for threshold in range(budget)
            ]
            cost = self.population * partition.share_within(
                fingerprints
            ) + _PROBE_COST * np.array(probe_counts)
            total_costs = np.full((budget + 1, *min_cost.shape), np.inf)
            total_costs[0] = min_cost
            for units in range(1, budget + 1):
                total_costs[units, units:] = min_cost[:-units] + cost[:, units - 1]
            choices.append(total_costs.argmin(axis=0))
            min_cost = total_costs.min(axis=0)
        remaining = np.full(len(fingerprints), budget)
        thresholds = []
        for choice in reversed(choices):
            units = choice[remaining, indices]
            thresholds.append(units - 1)
            remaining = remaining - units
        return np.array(thresholds[::-1])

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Yield index entries that pair each fingerprint with its exact-match bucket in every partition."""
        for batch in batches:
            fingerprints = batch.column("fingerprint").to_numpy()
            for partition_idx in range(len(self.partitions)):
                yield self._buckets(partition_idx, fingerprints, 0)

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Yield probes that pair each fingerprint with every bucket within its thresholds."""
        for batch in batches:
            fingerprints = batch.column("fingerprint").to_numpy()
            for partition_idx, thresholds in enumerate(self.allocate(fingerprints)):
                for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                    selected = fingerprints[thresholds == threshold]
                    probe_counts = np.full(
                        len(selected),
                        _hamming_ball_size(
                            len(self.partitions[partition_idx].bits), threshold
                        ),
                    )
                    for batch_slice in slice_by_weight(probe_counts, _PROBES_PER_BATCH):
                        yield self._buckets(
                            partition_idx, selected[batch_slice], threshold
                        )

    def _buckets(
        self, partition_idx: int, fingerprints: np.ndarray, threshold: int
    ) -> list[np.ndarray]:
        bits = self.partitions[partition_idx].bits
        flip_masks = _generate_flip_masks(len(bits), threshold)
        signatures = gather_bits(fingerprints, bits)[:, None] ^ flip_masks
        return [
            signatures.ravel() * FINGERPRINT_BITS + partition_idx,
            np.repeat(fingerprints, len(flip_masks)),
        ]


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def gather_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return sum(
        (fingerprints >> source_bit & 1) << target_bit
        for target_bit, source_bit in enumerate(bits.tolist())
    )


def group_correlated_bits(
    correlation: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    """Build evenly sized partitions, greedily adding the unassigned bit most correlated with each one's current bits.

    This confines skew to a few partitions, whose hot buckets the threshold allocation can then avoid.
    """
    abs_corr = np.abs(correlation) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(unassigned, num_partitions)):
        group = [
            unassigned.pop(
                int(abs_corr[np.ix_(unassigned, unassigned)].sum(axis=1).argmax())
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    int(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
                )
            )
        groups.append(np.array(group))
    return groups


def _choose_partition_count(population: int, max_distance: int) -> int:
    """Return the partition count with the lowest estimated cost.

    Wider partitions need more probes but produce fewer false positives, so a larger corpus gets fewer partitions.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        num_probes = sum(
            _hamming_ball_size(width, len(units) - 1)
            for units in np.array_split(range(max_distance + 1), num_partitions)
        )
        return num_probes * (_PROBE_COST + population / 2**width)

    return min(range(2, max(2, max_distance) + 1), key=estimate_cost)


def _compute_bit_correlation(fingerprints_df: DataFrame) -> tuple[int, np.ndarray]:
    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            bits = unpack_bits(batch.column("fingerprint").to_numpy()).astype(float)
            yield [
                np.arange(FINGERPRINT_BITS * FINGERPRINT_BITS + 1),
                np.append(bits.T @ bits, len(bits)),
            ]

    totals = _sum_cells(
        map_batches(fingerprints_df, count_bit_pairs, "cell long, count long"),
        FINGERPRINT_BITS * FINGERPRINT_BITS + 1,
    )
    population = int(totals[-1])
    joint_probs = totals[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(
        population, 1
    )
    means = joint_probs.diagonal()
    # Like a duplicated bit, a constant bit adds no information, so treat it as fully correlated.
    std_products = np.sqrt(np.outer(means * (1 - means), means * (1 - means)))
    return population, np.divide(
        joint_probs - np.outer(means, means),
        std_products,
        np.ones_like(std_products),
        where=std_products > 0,
    )


def _compute_slice_histograms(
    fingerprints_df: DataFrame, slices: Sequence[np.ndarray]
) -> list[np.ndarray]:
    counts_df = map_batches(
        fingerprints_df,
        partial(_count_slice_values, slices=slices),
        "cell long, count long",
    )
    totals = _sum_cells(counts_df, len(slices) << _SLICE_BITS).reshape(len(slices), -1)
    return [counts[: 1 << len(bits)] for bits, counts in zip(slices, totals)]


def _count_slice_values(
    batches: Iterator[pa.RecordBatch], slices: Sequence[np.ndarray]
) -> Iterator[tuple]:
    for batch in batches:
        fingerprints = batch.column("fingerprint").to_numpy()
        for slice_idx, bits in enumerate(slices):
            yield np.unique(
                gather_bits(fingerprints, bits) + (slice_idx << _SLICE_BITS),
                return_counts=True,
            )


def _sum_cells(counts_df: DataFrame, num_cells: int) -> np.ndarray:
    totals = counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["count"].to_numpy(), num_cells)


def _compute_distance_distribution(
    histogram: np.ndarray, max_distance: int
) -> np.ndarray:
    values = np.arange(len(histogram))
    distribution = np.zeros((len(histogram), max_distance + 1), np.float32)
    distribution[:, 0] = histogram / max(histogram.sum(), 1)
    for bit in range(len(histogram).bit_length() - 1):
        distribution[:, 1:] += distribution[values ^ 1 << bit, :-1]
    return distribution


def _convolve_rows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            (left[:, : end + 1] * right[:, end::-1]).sum(axis=1)
            for end in range(left.shape[1])
        ]
    )


def _split_into_slices(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // _SLICE_BITS))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))


@cache
def _generate_flip_masks(width: int, radius: int) -> np.ndarray:
    bit_combinations = (
        bits
        for distance in range(radius + 1)
        for bits in combinations(range(width), distance)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])
