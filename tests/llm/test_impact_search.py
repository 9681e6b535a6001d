import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import support
from tests.llm.corpora import read_table_rows
from tests.support import to_multiset
from tieout.llm import jobs
from tieout.llm.impact_search import Shard, build_index, quantise, search

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, row_id int, score int"


def brute_force_top_k(rows, k, is_query):
    quantised = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    expected = Counter()
    for i, (query_id, query) in enumerate(quantised):
        if is_query(query_id):
            candidates = quantised[:i] + quantised[i + 1 :]
            scores = [
                (
                    vec_id,
                    max(-(2**63), min(2**63 - 1, sum(map(int.__mul__, query, vector)))),
                )
                for vec_id, vector in candidates
            ]
            scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
            expected.update(
                (query_id, rank, *hit) for rank, hit in enumerate(scores[:k], 1)
            )
    return expected


def create_vectors_df(spark, rows):
    return quantise(
        spark.createDataFrame([(*row, 0, 0) for row in rows], EMBEDDING_SCHEMA), 256
    )


def test_sample_embedding_search_matches_brute_force_and_duckdb(spark, data):
    expected = brute_force_top_k(
        read_table_rows(data["medium"], "embeddings", "vec_id", "embedding"),
        5,
        lambda vec_id: vec_id % 50 == 0,
    )
    actual = jobs.nearest_embeddings(spark, data["medium"]).toArrow()
    assert to_multiset(actual) == expected
    embeddings = pq.read_table(f"{data['medium']}/embeddings.parquet")
    support.assert_same_table(
        actual,
        support.query_duckdb(
            data["medium"], jobs.NEAREST_EMBEDDINGS_SQL, embeddings=embeddings
        ),
    )


@pytest.mark.parametrize("count", [0, 3, 400])
def test_edge_case_vectors_and_ties_across_shards_and_blocks(spark, count):
    random_vectors = np.random.default_rng(0).normal(size=(count, 6)).tolist()
    rows = [
        (vec_id, random_vectors[0] if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(random_vectors)
    ]
    if count > 3:
        edge_cases = [
            None,
            [],
            [0.0] * 6,
            [1.0],
            [1.0, None],
            [math.nan],
            [-math.inf],
            [1e9] * 9,
            [2e9, -1.0],
            [-3e9],
        ]
        rows += [
            *enumerate(edge_cases, -20),
            (1, random_vectors[1]),
            (None, random_vectors[0]),
            (None, random_vectors[2]),
        ]
    vectors_df = create_vectors_df(spark, rows)
    result_df = search(
        build_index(vectors_df, shard_rows=70), vectors_df, 4, block_queries=150
    )
    assert to_multiset(result_df) == brute_force_top_k(rows, 4, lambda vec_id: True)


def test_search_terminates_early_with_exact_top_k(spark):
    dense = np.random.default_rng(1).normal(size=(3000, 32)) / 8
    shard = Shard(
        build_index(create_vectors_df(spark, enumerate(dense.tolist())))
        .toArrow()
        .to_struct_array()[0]
    )
    quantised = np.floor(256 * dense).astype(int)
    for query in quantised[:20]:
        assert shard.top(query, -1, 5)[1].tolist() == sorted(quantised @ query)[:-6:-1]
    assert shard.postings_read < 0.75 * 20 * dense.size
