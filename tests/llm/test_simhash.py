import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    corpus,
    generate_text,
    read_table_rows,
    build_corpus_rows,
)
from tests.support import to_multiset
from tieout.llm import jobs, pigeonhole
from tieout.llm.components import connected_components
from tieout.llm.simhash import close_links, drop_near_duplicates, find_near_duplicates


def expected_rows(docs):
    hashes = [brute_force.simhash(text) for _, text in docs]
    components = brute_force.near_duplicate_components(hashes, 4)
    hashes_with_id = [
        (doc_id, value)
        for (doc_id, _), value in zip(docs, hashes)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_hash in hashes_with_id
                    if other_hash in components[value]
                ),
                default=None,
            ),
        )
        for (doc_id, _), value in zip(docs, hashes)
    ]


@pytest.fixture(scope="module")
def fingerprints():
    """Generate near-duplicate chains, a dense cluster, and many unrelated fingerprints that share their top 32 bits."""
    rng = random.Random(0)

    def flip_bits(value, distance):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), distance))

    values = [rng.getrandbits(64) for _ in range(100)] + [
        rng.getrandbits(32) for _ in range(500)
    ]
    for _ in range(600):
        values.append(flip_bits(rng.choice(values), rng.randint(1, 7)))
    values += [flip_bits(values[0], rng.randint(1, 3)) for _ in range(500)]
    return np.unique(np.array(values, np.uint64)).view(np.int64).tolist()


def create_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )


@pytest.mark.parametrize(("distance", "tile_size"), [(2, 512), (4, 64), (6, 512)])
def test_close_links_yield_same_components_as_brute_force(
    scattered_spark, fingerprints, distance, tile_size
):
    edges = close_links(
        create_fingerprints_df(scattered_spark, fingerprints), distance, tile_size
    ).collect()
    assert brute_force.groups(
        fingerprints, edges
    ) == brute_force.near_duplicate_components(fingerprints, distance)
    assert len(edges) < 4 * len(fingerprints)


def test_thresholds_minimize_cost_under_pigeonhole_constraint(spark, fingerprints):
    learned_plan = pigeonhole.ProbePlan.learn(
        create_fingerprints_df(spark, fingerprints), 4
    )
    plan = pigeonhole.ProbePlan(learned_plan.partitions, 10**7, 4)
    values = np.array(fingerprints[::40])

    def estimate_cost(value, thresholds):
        return sum(
            plan.population
            * float(partition.share_within(np.array([value]))[0, threshold])
            + pigeonhole._PROBE_COST
            * pigeonhole._hamming_ball_size(len(partition.bits), threshold)
            for partition, threshold in zip(plan.partitions, thresholds)
            if threshold >= 0
        )

    feasible = [
        allocation
        for allocation in product(range(-1, 5), repeat=len(plan.partitions))
        if sum(allocation) == 5 - len(allocation)
    ]
    chosen = [tuple(column) for column in plan.allocate(values).T.tolist()]
    assert set(chosen) <= set(feasible) and any(
        -1 in allocation for allocation in chosen
    )
    for value, thresholds in zip(values, chosen):
        assert estimate_cost(value, thresholds) == pytest.approx(
            min(estimate_cost(value, allocation) for allocation in feasible)
        )


def test_correlated_bits_share_a_partition():
    same_group = np.equal.outer(np.arange(64) % 4, np.arange(64) % 4)
    assert [
        set(group % 4)
        for group in pigeonhole.group_correlated_bits(same_group * -0.5, 4)
    ] == [{0}, {1}, {2}, {3}]


def test_connected_components_merges_chain_across_partitions(spark):
    edges = [*pairwise(range(200)), (-1, -2)]
    random.Random(0).shuffle(edges)
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, neighbour long")
        ).collect()
    )
    assert (
        sorted(Counter(labels.values()).values()) == [2, 200]
        and labels[-1] == labels[-2]
    )


def test_near_duplicate_groups_match_brute_force_on_medium_dataset(spark, data):
    expected = expected_rows(
        read_table_rows(data["medium"], "documents", "doc_id", "text")
    )
    expected_hex = Counter(
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    )
    assert (
        to_multiset(jobs.near_duplicate_groups(spark, data["medium"])) == expected_hex
    )


def test_find_near_duplicates_handles_edge_cases(spark):
    actual = find_near_duplicates(corpus(spark, EDGE_CASE_DOCS)).collect()
    assert Counter(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == Counter(expected_rows(EDGE_CASE_DOCS))


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    extra_docs = [
        (20, generate_text(9, 2000)),
        (21, generate_text(9, 2000) + " more"),
        (None, generate_text(10, 50)),
    ]
    expected = [
        EDGE_CASE_DOCS[index] for index in (0, 3, 4, 5, 8, 10, 11, 12, 13)
    ] + extra_docs[::2]
    assert to_multiset(
        drop_near_duplicates(corpus(spark, EDGE_CASE_DOCS + extra_docs))
    ) == Counter(build_corpus_rows(expected))


def test_empty_input_returns_no_rows(spark):
    assert not find_near_duplicates(corpus(spark, [])).collect()
