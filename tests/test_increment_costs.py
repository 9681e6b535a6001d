"""Tests that incremental batches shuffle full records only for matching."""

import re

from tests.support import to_multiset, feeds, payment, posting, recorded_plans
from tieout.incremental import IncrementalReconciliation
from tieout.sources.upsert_table import UpsertTable


def test_lookup_does_not_shuffle_unrequested_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = UpsertTable(session, str(tmp_path), ["id"])
    table.merge_batch(0, session.range(100_000).selectExpr("id", "-id AS value"))
    result_df = table.lookup(
        table.known(
            session.range(0, 200_000, 10_000).selectExpr("int(id) AS id")
        ).localCheckpoint()
    )
    assert to_multiset(result_df) == {
        (key, -key): 1 for key in range(0, 100_000, 10_000)
    }
    executed_plan = session._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    assert (
        max(
            map(
                float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", executed_plan)
            )
        )
        < 100
    )


def test_groups_and_pairs_are_not_reshuffled_on_write(spark, tmp_path):
    session = spark.newSession()
    with recorded_plans(session) as plans:
        IncrementalReconciliation(session, str(tmp_path)).apply(
            "first", *feeds(session, [payment()], [posting()])
        )
    (open_items_plan,) = (plan for plan in plans if "REBALANCE" in plan)
    assert "withdrawn" in open_items_plan
