"""Weighted quantiles per group, where each row represents ``weight`` observations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, length, lit, sequence

from tieout.operators.running import OrderedScan, RunningAggregate

# Number of evenly spaced ranks sampled from each sketch. At this accuracy, the rank error is at most 0.15%.
_SKETCH_POINTS = 400
_SKETCH_ACCURACY = 4_000

_RANK_BINS = 1_000


def exact_percentile(df: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Return each group's nearest-rank percentile (rank ``ceil(percent * n / 100)``) using a cumulative histogram."""
    histogram = df.groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))
    cumulative = OrderedScan(df, keys, ["value"]).running(
        histogram,
        up_to=RunningAggregate("sum", "weight"),
        onward=RunningAggregate("sum", "weight", backwards=True),
    )
    upper_tail = cumulative.filter(
        f"100 * up_to >= {percent} * (up_to + onward - weight)"
    )
    return upper_tail.groupBy(*keys).agg(F.min("value").alias("value"))


def approx_quantiles(
    df: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate named quantiles of ``value`` per non-null key, plus overall quantiles under a null key.

    Spark's quantile sketch does not support weights, so each weight is decomposed into powers of two
    with one sketch per power. The sketches are merged by sampling a fixed number of points from each.
    The ``observations`` count is exact.
    """
    bit_positions = explode(sequence(lit(0), length(F.bin("weight")) - 1))
    sketches = (
        df.withColumn("bit", bit_positions)
        .filter("getbit(weight, bit) = 1")
        .groupingSets([[key, "bit"], ["bit"]], key, "bit")
        .agg(count("*").alias("rows"), _sketch_points())
    )
    window = Window.partitionBy(key)
    points = (
        sketches.selectExpr(
            key, "shiftleft(rows, bit) AS weight", "explode(points) AS value"
        )
        .groupBy(key, "value")
        .agg(F.sum(col("weight").cast("decimal(28)")).alias("weight"))
        .withColumns(
            {
                "up_to": F.sum("weight").over(window.orderBy("value")),
                "all": F.sum("weight").over(window),
            }
        )
    )
    return points.groupBy(key).agg(
        expr(f"sum(weight) DIV {_SKETCH_POINTS} AS observations"),
        *(
            expr(f"min(IF(up_to >= {rank}D * `all`, value, NULL)) AS {name}")
            for name, rank in quantiles.items()
        ),
    )


def downsample_by_rank(df: DataFrame, keys: list[str]) -> DataFrame:
    """Downsample each group to at most ``_RANK_BINS`` values whose weights sum exactly to its row count.

    Values are binned by exact rank and replaced with the bin maximum, so the rank error at any value
    is less than ``1 / _RANK_BINS`` of the group, regardless of its size.
    """
    histogram = df.groupBy(*keys, "value").agg(count("*").alias("weight"))
    cumulative = OrderedScan(df, keys, ["value"]).running(
        histogram,
        up_to=RunningAggregate("sum", "weight"),
        onward=RunningAggregate("sum", "weight", backwards=True),
    )
    binned = cumulative.groupBy(
        *keys,
        expr(f"(up_to - weight) * {_RANK_BINS} DIV (up_to + onward - weight) AS bin"),
    )
    return binned.agg(
        F.max("value").alias("value"), F.sum("weight").alias("weight")
    ).drop("bin")


def _sketch_points() -> Column:
    ranks = ", ".join(
        f"{(point + 0.5) / _SKETCH_POINTS}D" for point in range(_SKETCH_POINTS)
    )
    return expr(
        f"percentile_approx(value, array({ranks}), {_SKETCH_ACCURACY}) AS points"
    )
