from collections import Counter

import pyarrow.parquet as pq

from tests.llm.corpora import EDGE_CASE_DOCS, corpus, build_corpus_rows
from tests.support import (
    assert_same_table,
    to_multiset,
    get_physical_plan,
    query_duckdb,
)
from tieout.llm import jobs
from tieout.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)

SKEWED_DOCS = [
    (100 + n, "the  same" if n % 3 == 1 else f"text {n // 4}") for n in range(600)
]


def test_sample_document_duplicate_groups_match_duckdb(spark, data):
    documents = pq.read_table(f"{data['medium']}/documents.parquet")
    expected = query_duckdb(
        data["medium"], jobs.EXACT_DUPLICATE_GROUPS_SQL, documents=documents
    )
    assert_same_table(
        jobs.exact_duplicate_groups(spark, data["medium"]).toArrow(), expected
    )


def test_groups_skewed_and_edge_case_docs_without_python_udfs(scattered_spark, data):
    docs = corpus(
        scattered_spark, EDGE_CASE_DOCS + SKEWED_DOCS + [(101, "the same")] * 50
    )
    groups_df = find_exact_duplicates(docs, counters=8)
    assert_same_table(
        groups_df.toArrow(),
        query_duckdb(
            data["empty"], jobs.EXACT_DUPLICATE_GROUPS_SQL, documents=docs.toArrow()
        ),
    )
    assert "Python" not in get_physical_plan(
        groups_df
    ) and "Arrow" not in get_physical_plan(groups_df)


def test_finds_heavy_hitter_with_exact_count(spark):
    digests_df = spark.range(1, 9001, numPartitions=4).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'hot', string(id)) AS digest",
        "monotonically_increasing_id() AS row_id",
    )
    assert to_multiset(
        find_heavy_hitters(digests_df, 16).select(
            "digest", "winner.doc_id", "group_size"
        )
    ) == {("hot", 3, 3000): 1}


def test_deduplication_keeps_one_complete_row_per_group(spark):
    deduped_df = drop_exact_duplicates(
        corpus(spark, EDGE_CASE_DOCS + [(20, "copy")] * 40 + [(21, "copy")] * 40),
        counters=8,
    )
    expected = [EDGE_CASE_DOCS[i] for i in (0, 2, 3, 4, 5, 8, 10, 11, 12, 13)] + [
        (20, "copy")
    ]
    assert to_multiset(deduped_df) == Counter(build_corpus_rows(expected))


def test_empty_input(spark):
    assert not find_exact_duplicates(corpus(spark, [])).collect()
