"""Maximum bipartite matching without enumerating candidate pairs.

All date windows have the same length, so a greedy algorithm is optimal: each posting, in time order,
is assigned the earliest unmatched payment in its window. With payments indexed in time order,
posting ``i`` can match indices ``first(i)`` to ``last(i)``, and the highest index used is

    used(i) = min(last(i), max(first(i), used(i - 1) + 1))

Subtracting ``i`` turns each step into a clamp. Clamps are closed under composition, so a block of any
size can be solved with a recursive prefix scan over fixed-size slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    min_by,
    struct,
)

from tieout.operators.heuristic import (
    BLOCKING_KEYS,
    CLOSES,
    OPENS,
    STANDS,
    build_sweep_events,
)
from tieout.operators.running import OrderedScan, RunningAggregate
from tieout.operators.skew import join_lookup
from tieout.sources.storage import stage

_SLICE_ROWS = 32


class MaximumMatching:
    """Maximum one-to-one matching of matchable residuals with unique ids."""

    def __init__(self, records: DataFrame, days: int) -> None:
        blocks = records.groupBy(*BLOCKING_KEYS).agg(
            expr("any(is_payment) AND any(NOT is_payment) AS two_sided")
        )
        records = stage(
            join_lookup(
                records, blocks.filter("two_sided"), BLOCKING_KEYS, "left_semi"
            ),
            "two-sided",
        )
        events = build_sweep_events(records, col("is_payment"), days)
        event_types = {"opened": OPENS, "closed": CLOSES, "posted": STANDS}
        running_counts = OrderedScan(
            events, BLOCKING_KEYS, ["marked_at", "mark", "record_id"]
        ).running(
            events,
            **{
                name: RunningAggregate("sum", expr(f"int(mark = {event_type})"))
                for name, event_type in event_types.items()
            },
        )
        running_counts = stage(
            running_counts.select(
                *BLOCKING_KEYS, "is_payment", "record_id", *event_types
            ),
            "swept",
        )
        self._payments = (
            running_counts.filter("is_payment")
            .groupBy(*BLOCKING_KEYS, col("record_id").alias("txn_id"))
            .agg(
                F.min("opened").alias("number"),
                expr("max(posted) > min(posted) AS has_candidate"),
            )
        )
        self._postings = running_counts.filter("NOT is_payment").selectExpr(
            *BLOCKING_KEYS,
            "record_id AS external_id",
            "posted AS place",
            "opened > closed AS has_candidate",
            "closed + 1 - posted AS low",
            "opened - posted AS high",
        )

    def pairs(self) -> DataFrame:
        """Return the blocking keys, ``txn_id`` and ``external_id`` of each matched pair."""
        # A posting with no available payment repeats the previous posting's payment index.
        assignments = (
            compose_clamps(self._postings)
            .filter("has_candidate")
            .groupBy(*BLOCKING_KEYS, expr("place + low").alias("number"))
            .agg(min_by("external_id", "place").alias("external_id"))
        )
        return self._payments.join(assignments, [*BLOCKING_KEYS, "number"]).select(
            *BLOCKING_KEYS, "txn_id", "external_id"
        )

    def contenders(self) -> DataFrame:
        """Count the ``payments`` and ``postings`` that have a candidate in each block, omitting blocks with none."""
        candidates = self._payments.unionByName(
            self._postings, allowMissingColumns=True
        ).filter("has_candidate")
        return candidates.groupBy(*BLOCKING_KEYS).agg(
            count("txn_id").alias("payments"), count("place").alias("postings")
        )


def compose_clamps(clamps: DataFrame) -> DataFrame:
    """Replace ``low`` and ``high`` with the cumulative composition of the block's clamps, ordered by ``place``."""
    sliced = clamps.withColumn("slice", expr(f"(place - 1) DIV {_SLICE_ROWS}"))
    prefix_steps = collect_list(struct("low", "high")).over(
        Window.partitionBy(*BLOCKING_KEYS, "slice").orderBy("place")
    )
    local_bounds = {
        bound: aggregate(
            "steps",
            col("steps")[0][bound],
            lambda acc, step: least(step.high, greatest(step.low, acc)),
        )
        for bound in ("low", "high")
    }
    local_scan = stage(
        sliced.withColumn("steps", prefix_steps)
        .withColumns(local_bounds)
        .drop("steps"),
        "clamps",
    )
    full_slices = local_scan.filter(f"place % {_SLICE_ROWS} = 0").selectExpr(
        *BLOCKING_KEYS, "slice + 1 AS place", "low", "high"
    )
    if full_slices.isEmpty():
        return local_scan.drop("slice")
    slice_prefixes = compose_clamps(full_slices).selectExpr(
        *BLOCKING_KEYS, "place AS slice", "struct(low, high) AS entering"
    )
    merged_bounds = {
        bound: expr(f"least(high, greatest(low, coalesce(entering.{bound}, {bound})))")
        for bound in ("low", "high")
    }
    return (
        local_scan.join(slice_prefixes, [*BLOCKING_KEYS, "slice"], "left")
        .withColumns(merged_bounds)
        .select(clamps.columns)
    )
