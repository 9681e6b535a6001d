"""Greedy one-to-one matching by smallest time difference.

The result is equivalent to sorting all candidate pairs by time difference, payment id and posting id, then
accepting each pair whose ids are both still unmatched. The candidate pairs are never materialized.

Blocks are independent. A block with a single item on either side needs only a min aggregation, and any other
block that fits in one task is solved there. Larger blocks are reduced by two alternating distributed steps
until they fit. Both steps accept only mutual best matches, so every path gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tieout.functions.times import MICROS_PER_DAY, epoch_micros, reach
from tieout.operators.heuristic import BLOCKING_KEYS, build_anchor_edges
from tieout.operators.running import OrderedScan, RunningAggregate
from tieout.operators.skew import join_lookup, with_group_aggregates
from tieout.operators.solvers import map_sorted_groups, pair_closest
from tieout.session import SOLVER_ROWS_KEY, limit
from tieout.sources.storage import drop_staged, scratch_scope, stage

# A queue is a block's items with the same side and timestamp. They share candidates and are matched in id order.
_QUEUE_KEYS = (*BLOCKING_KEYS, "micros", "is_payment")


def closest_first(items: DataFrame, days: int) -> DataFrame:
    """Return matched ``txn_id`` and ``external_id`` pairs. Expects matchable residuals with unique ids."""
    task_rows = limit(items.sparkSession, SOLVER_ROWS_KEY)
    reach_micros = reach(days) * MICROS_PER_DAY
    items = items.select(
        *BLOCKING_KEYS,
        "is_payment",
        "record_id",
        "event_at",
        epoch_micros("event_at").alias("micros"),
    )
    counts = {
        "payments": expr("count_if(is_payment)"),
        "postings": expr("count_if(NOT is_payment)"),
    }
    two_sided = stage(
        with_group_aggregates(items, BLOCKING_KEYS, counts).filter(least(*counts) > 0),
        "two-sided",
    )
    solvable = []
    matches = [
        _match_singleton_blocks(two_sided.filter(least(*counts) == 1), reach_micros)
    ]
    items = two_sided.filter(least(*counts) > 1).drop(*counts)

    steps = cycle(
        [
            _match_mutual_nearest_queues,
            partial(_match_within_time_ranges, task_rows=task_rows),
        ]
    )
    while not (oversized := _find_oversized_blocks(items, task_rows)).isEmpty():
        solvable.append(
            stage(join_lookup(items, oversized, BLOCKING_KEYS, "left_anti"), "solvable")
        )
        oversized_block_items = _filter_with_candidates(
            join_lookup(items, oversized, BLOCKING_KEYS, "left_semi"), days
        )
        with scratch_scope(items.sparkSession) as outer_scope:
            ranked = OrderedScan(items, _QUEUE_KEYS, ["record_id"]).ranked(
                oversized_block_items, "place"
            )
            queued = stage(ranked.drop("_slice"), "queued")
            matches.append(
                outer_scope.run(stage, next(steps)(queued, reach_micros), "accepted")
            )
            matched_ids = matches[-1].selectExpr(
                "stack(2, true, txn_id, false, external_id) AS (is_payment, record_id)"
            )
            unmatched = outer_scope.run(
                stage,
                queued.join(matched_ids, matched_ids.columns, "left_anti").select(
                    items.columns
                ),
                "free",
            )
        drop_staged(items)
        items = unmatched
    whole_blocks = reduce(DataFrame.unionByName, solvable, items).withColumn(
        "is_foreign", lit(False)
    )
    return reduce(
        DataFrame.unionByName,
        matches,
        _run_solver(whole_blocks, BLOCKING_KEYS, reach_micros),
    )


def _match_singleton_blocks(items: DataFrame, reach_micros: int) -> DataFrame:
    """Return the closest pair within the date window for each block with a single payment or a single posting."""
    payments = items.filter("is_payment").selectExpr(
        *BLOCKING_KEYS, "record_id AS txn_id", "micros AS paid_at"
    )
    postings = items.filter("NOT is_payment").selectExpr(
        *BLOCKING_KEYS, "record_id AS external_id", "micros"
    )
    pairs = payments.join(postings, list(BLOCKING_KEYS)).withColumn(
        "away", expr("abs(micros - paid_at)")
    )
    candidates_by_block = pairs.filter(col("away") < reach_micros).groupBy(
        *BLOCKING_KEYS
    )
    closest = candidates_by_block.agg(
        expr("min(struct(away, txn_id, external_id)) AS pair")
    )
    return closest.select("pair.txn_id", "pair.external_id")


def _find_oversized_blocks(items: DataFrame, task_rows: int) -> DataFrame:
    return (
        items.groupBy(*BLOCKING_KEYS)
        .count()
        .filter(col("count") > task_rows)
        .select(*BLOCKING_KEYS)
    )


def _filter_with_candidates(items: DataFrame, days: int) -> DataFrame:
    return items.join(
        build_anchor_edges(items, days), ["is_payment", "record_id"], "left_semi"
    )


def _run_solver(items: DataFrame, keys: Sequence[str], reach_micros: int) -> DataFrame:
    value_cols = ["micros", "record_id", "is_payment", "is_foreign"]
    solver = partial(pair_closest, reach=reach_micros)
    return map_sorted_groups(
        items, keys, value_cols, solver, "txn_id string, external_id string"
    ).drop(*keys)


def _match_mutual_nearest_queues(queued: DataFrame, reach_micros: int) -> DataFrame:
    """Match items by position between queues that are mutual nearest neighbours. This drains long queues.

    If another queue is equally close, matching stops once that queue's first id would win the tie-break.
    """

    def queue_head(side: str) -> Column:
        return expr(f"min(IF({side}, struct(micros, record_id), NULL))")

    def nearest_candidate(direction: str) -> Column:
        neighbour = expr(f"IF(is_payment, posting_{direction}, payment_{direction})")
        distance = F.abs(neighbour.micros - col("micros"))
        candidate = struct(
            distance.alias("away"),
            neighbour.record_id.alias("id"),
            neighbour.micros.alias("at"),
        )
        return when(distance < reach_micros, candidate)

    heads_by_time = queued.groupBy(*BLOCKING_KEYS, "micros").agg(
        queue_head("is_payment").alias("payment"),
        queue_head("NOT is_payment").alias("posting"),
    )
    neighbours = OrderedScan(queued, BLOCKING_KEYS, ["micros"]).running(
        heads_by_time,
        payment_before=RunningAggregate("max", "payment"),
        posting_before=RunningAggregate("max", "posting"),
        payment_after=RunningAggregate("min", "payment", backwards=True),
        posting_after=RunningAggregate("min", "posting", backwards=True),
    )
    before = nearest_candidate("before")
    after = nearest_candidate("after")
    best_candidates = (
        neighbours.withColumn("is_payment", explode(lit([True, False])))
        .select(
            *_QUEUE_KEYS,
            least(before, after).alias("best"),
            greatest(before, after).alias("other"),
        )
        .selectExpr(
            *_QUEUE_KEYS,
            "IF(is_payment, micros, best.at) AS paid_at",
            "IF(is_payment, best.at, micros) AS posted_at",
            "IF(other.away = best.away AND other.at != best.at, other.id, NULL) AS rival",
        )
    )
    candidates = stage(join_lookup(queued, best_candidates, _QUEUE_KEYS), "facing")
    join_keys = [*BLOCKING_KEYS, "paid_at", "posted_at", "place"]
    payments = candidates.filter("is_payment").selectExpr(
        *join_keys, "record_id AS txn_id", "rival AS rival_posting"
    )
    postings = candidates.filter("NOT is_payment").selectExpr(
        *join_keys, "record_id AS external_id", "rival AS rival_payment"
    )
    wins_tie_break = (
        "(rival_posting < external_id OR rival_payment < txn_id) IS NOT TRUE"
    )
    return (
        payments.join(postings, join_keys)
        .filter(wins_tie_break)
        .select("txn_id", "external_id")
    )


def _get_queue_heads(queued: DataFrame, task_rows: int) -> DataFrame:
    """Return the same leading fraction of each queue (at least one item), plus the next item flagged ``is_foreign``.

    Matches between evenly spaced queues depend on each other, so the fraction is sized to fit all of a block's
    queue heads in one task.
    """
    queue_sizes = queued.groupBy(*_QUEUE_KEYS).agg(count("*").alias("queue_rows"))
    block_sizes = queue_sizes.groupBy(*BLOCKING_KEYS).agg(
        F.sum("queue_rows").alias("block_rows")
    )
    head_size = f"ceil({0.75 * task_rows}D * queue_rows / block_rows) AS front"
    sized = join_lookup(
        queued,
        join_lookup(queue_sizes, block_sizes, BLOCKING_KEYS).selectExpr(
            *_QUEUE_KEYS, head_size
        ),
        _QUEUE_KEYS,
    )
    return sized.filter("place <= front + 1").selectExpr(
        *_QUEUE_KEYS, "record_id", "place > front AS is_foreign"
    )


def _match_within_time_ranges(
    queued: DataFrame, reach_micros: int, task_rows: int
) -> DataFrame:
    """Solve task-sized time ranges in parallel. This resolves long chains of dependent matches.

    A range contains only the head of each queue. The rest of the queue, and each side's nearest items
    outside the range, are represented in the solver input by ``is_foreign`` rows.
    """
    heads = stage(_get_queue_heads(queued, task_rows), "fronts")
    ranked = OrderedScan(heads, BLOCKING_KEYS, ["micros", "record_id"]).ranked(
        heads, "rank"
    )
    time_ranges = stage(
        ranked.selectExpr(
            *_QUEUE_KEYS,
            "record_id",
            "is_foreign",
            f"(rank - 1) DIV {task_rows} AS stretch",
        ),
        "stretches",
    )

    # The nearest preceding item is the latest one, so negate its timestamp to use min() in both directions.
    window = Window.partitionBy(*BLOCKING_KEYS).orderBy("stretch")
    frames_by_sign = {
        -1: window.rowsBetween(Window.unboundedPreceding, -1),
        1: window.orderBy(desc("stretch")).rowsBetween(Window.unboundedPreceding, -1),
    }
    nearest = []
    for sign, frame in frames_by_sign.items():
        for side in ("is_payment", "NOT is_payment"):
            item_expr = (
                f"struct({sign} * micros AS away, record_id, micros, is_payment)"
            )
            nearest.append(
                F.min(expr(f"min(IF({side}, {item_expr}, NULL))")).over(frame)
            )
    boundary_items = (
        time_ranges.groupBy(*BLOCKING_KEYS, "stretch")
        .agg(array(*nearest).alias("nearest"))
        .selectExpr(
            *BLOCKING_KEYS,
            "stretch",
            "true AS is_foreign",
            "inline(array_compact(nearest))",
        )
        .drop("away")
    )
    return _run_solver(
        time_ranges.unionByName(boundary_items),
        [*BLOCKING_KEYS, "stretch"],
        reach_micros,
    )
