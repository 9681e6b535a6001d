"""Skew-aware operators distribute hot keys across tasks and match the results of the standard operators."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from tests.support import to_multiset, get_physical_plan, runs
from tieout.operators.running import OrderedScan, RunningAggregate
from tieout.operators.skew import (
    HotKeys,
    join_lookup,
    grid_join,
    add_salt,
    with_group_aggregates,
)
from tieout.plans import audit, investigation
from tieout.session import GROUP_ROWS_KEY

NUM_ROWS = 6_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that plans as if the data were large: no broadcast joins or partition coalescing."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_KEY, "400")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return a DataFrame in which 75% of the rows have a null key."""
    df = cluster.range(NUM_ROWS, numPartitions=6)
    return df.selectExpr(
        "id", "IF(id % 4 = 0, id % 500, NULL) AS key", "id % 7 - 3 AS value"
    )


def max_partition_fraction(df) -> float:
    partition_sizes = to_multiset(
        df.select(spark_partition_id(), struct("*")).toArrow().select([0])
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_detects_only_hot_keys(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert to_multiset(skewed.filter(hot_keys.test()).select("key").distinct()) == {
        (None,): 1
    }
    assert not HotKeys.find(skewed, ["id"])


def test_group_aggregates(skewed):
    result_df = with_group_aggregates(skewed, ["key"], {"total": F.sum("value")})
    assert to_multiset(result_df) == to_multiset(
        skewed.withColumn("total", F.sum("value").over(Window.partitionBy("key")))
    )
    assert max_partition_fraction(result_df) < 0.25


def test_exact_duplicates_are_distributed_across_partitions(skewed):
    duplicates_df = skewed.select("key").repartition(2, lit(0))
    assert (
        max_partition_fraction(
            with_group_aggregates(duplicates_df, ["key"], {"rows": count("*")})
        )
        < 0.25
    )


def test_salting_is_independent_of_row_order(skewed):
    sorted_dfs = (
        skewed.sortWithinPartitions(order).select("key", "value").checkpoint()
        for order in ("id", desc("id"))
    )
    first, second = (
        to_multiset(add_salt(df, col("key").isNull())) for df in sorted_dfs
    )
    assert first == second


def test_running_aggregates(skewed):
    result_df = OrderedScan(skewed, ["key"], ["id"]).running(
        skewed,
        total=RunningAggregate("sum", "value"),
        before=RunningAggregate("max", "id", inclusive=False),
        after=RunningAggregate("min", "id", inclusive=False, backwards=True),
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select(
        "id",
        F.sum("value").over(window),
        lag("id").over(window),
        lead("id").over(window),
    )
    assert to_multiset(
        result_df.select("id", "total", "before", "after")
    ) == to_multiset(expected_df)
    assert max_partition_fraction(result_df) < 0.25


def test_grid_join(cluster):
    def make_join_input(column_name: str, num_rows: int):
        return cluster.range(num_rows).selectExpr(
            "id DIV 1000 AS key", f"id AS {column_name}", "150 AS lefts", "90 AS rights"
        )

    joined_df = grid_join(
        make_join_input("a", 150), make_join_input("b", 90), ["key"], "lefts", "rights"
    )
    assert to_multiset(joined_df.select("a", "b")) == {
        (a, b): 1 for a in range(150) for b in range(90)
    }
    assert max_partition_fraction(joined_df) < 0.25


def test_aqe_splits_skewed_join_with_aggregate(skewed):
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == NUM_ROWS
    assert "skew=true" in get_physical_plan(joined_df)


@runs([audit.audit_sample_by_reason, investigation.exception_worklist], "odd")
def test_top_k_limit_is_applied_before_shuffle(outcome):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_physical_plan(outcome.frame).splitlines()
    )
