"""Many-to-many matching: find sets of one user's payments and postings whose sums agree.

A matched set has both sides, one currency, sums within the amount tolerance, and all timestamps within the
date window of each other. Each item belongs to at most one set. Four rules apply to every user, in this order:

``number``   items whose ids contain the same number, such as the re-keyed parts of a split payment;
``bundle``   a day's payments at one merchant against a day's postings under one id, matched to the cent;
``trio``     one item against any two of the other side, consecutive or not, repeated until no matches remain;
``run``      any number of the user's unmatched items that are consecutive in time.

With enough items almost any sum can occur by coincidence, so each set reports that probability as ``chance``.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    when,
)

from tieout.feeds import Tolerance
from tieout.functions.ids import id_number
from tieout.functions.money import explode_range_buckets
from tieout.functions.times import (
    MICROS_PER_DAY,
    cast_to_date,
    day_gap,
    epoch_micros,
    time_bucket,
    reach,
)
from tieout.operators import solvers
from tieout.operators.closest_first import closest_first
from tieout.operators.heuristic import BLOCKING_KEYS, filter_matchable
from tieout.operators.running import OrderedScan, RunningAggregate
from tieout.operators.skew import join_lookup, with_group_aggregates
from tieout.session import GROUP_ROWS_KEY, limit, preferring, get_shuffle_partitions
from tieout.sources.storage import drop_staged, scratch_scope, stage

_OWNER_KEYS = ("user_id", "currency")
_ITEM_COLUMNS = (*BLOCKING_KEYS, "is_payment", "record_id", "entry_id", "event_at")

# Approximate number of candidate sums each rule tests per item, given the user's item count in that time bucket.
_CANDIDATE_COUNT_EXPR = "CASE outcome WHEN 'number' THEN 1 WHEN 'trio' THEN nearby * nearby / 2 ELSE nearby END"

# In microseconds; further from the epoch than any real timestamp.
_TIME_SENTINEL = 2**62

# In cents; an effectively unlimited tolerance that can be added to an amount without overflow.
_AMOUNT_SENTINEL = 2**61

# Maximum triples returned per bucket in one search. Later searches find the rest if their items are still unmatched.
_SHORTLIST_SIZE = 4

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def match_subset_sums(items: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return each distinct matchable residual with its ``outcome`` (a rule name or ``open``) and matched set, if any.

    The residuals must include ``merchant`` and ``entry_id``. ``set_id`` is the set's smallest ``txn_id``.
    ``chance`` roughly estimates the probability that unrelated amounts would match as closely under that rule.
    """
    derived_columns = {
        "item": _digest(*_ITEM_COLUMNS),
        "number": id_number("record_id"),
        "bundle": _digest(
            *_OWNER_KEYS,
            "is_payment",
            expr("IF(is_payment, merchant, record_id)"),
            cast_to_date("event_at"),
        ),
        "net": expr("IF(is_payment, -cents, cents)"),
        "stretch": time_bucket("event_at", reach(tolerance.days)),
    }
    remaining = stage(
        filter_matchable(items)
        .select(*_ITEM_COLUMNS, "merchant")
        .distinct()
        .withColumns(derived_columns),
        "items",
    )
    item_counts = remaining.groupBy(*_OWNER_KEYS, "stretch").agg(
        F.count("*").cast("double").alias("nearby")
    )
    rules = {
        "number": _match_by_id_number,
        "bundle": _match_bundles,
        "trio": _match_trios,
        "run": _match_zero_sum_runs,
    }
    matched_dfs = []
    for outcome, find_sets in rules.items():
        matches = find_sets(remaining, tolerance)
        labeled = stage(
            join_lookup(
                remaining,
                matches,
                [name for name in matches.columns if name != "set_key"],
            ),
            outcome,
        )
        matched_dfs.append(
            labeled.filter("set_key IS NOT NULL").withColumn("outcome", lit(outcome))
        )
        remaining = labeled.filter("set_key IS NULL").drop("set_key")

    members = reduce(DataFrame.union, matched_dfs)
    set_stats = (
        join_lookup(members, item_counts, [*_OWNER_KEYS, "stretch"])
        .groupBy("set_key")
        .agg(
            expr("min(IF(is_payment, record_id, NULL)) AS set_id"),
            expr("count_if(is_payment) AS set_payments"),
            expr("count_if(NOT is_payment) AS set_postings"),
            F.sum("net").alias("difference_cents"),
            expr(
                f"-expm1(-max({_CANDIDATE_COUNT_EXPR}) * (2 * abs(sum(net)) + 1) / (max(abs(cents)) + 1D)) AS chance"
            ),
        )
    )
    unmatched = remaining.withColumn("outcome", lit("open"))
    result = join_lookup(members, set_stats, ["set_key"]).unionByName(
        unmatched, allowMissingColumns=True
    )
    feed_expr = "IF(is_payment, 'processor', 'ledger') AS feed"
    return result.selectExpr(
        feed_expr,
        "record_id",
        "entry_id",
        *BLOCKING_KEYS,
        "event_at",
        "outcome",
        *set_stats.columns[1:],
    )


def _is_balanced(tolerance: Tolerance) -> Column:
    """Return an aggregate expression that checks whether a group's items form a valid matched set."""
    sums_match = expr(
        f"any(is_payment) AND any(NOT is_payment) AND abs(sum(net)) <= {tolerance.cents}"
    )
    return (
        sums_match & (day_gap(F.min("event_at"), F.max("event_at")) <= tolerance.days)
    ).alias("balances")


def _match_by_id_number(items: DataFrame, tolerance: Tolerance) -> DataFrame:
    keys = [*_OWNER_KEYS, "number"]
    groups = (
        items.filter("number IS NOT NULL").groupBy(*keys).agg(_is_balanced(tolerance))
    )
    return groups.filter("balances").select(*keys, _digest(*keys).alias("set_key"))


def _match_bundles(items: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Match bundles with equal sums one-to-one and assign each pair a shared ``set_key``."""
    bundles = items.groupBy(
        *_OWNER_KEYS, "is_payment", col("bundle").alias("record_id")
    ).agg(
        F.sum("cents").alias("cents"),
        F.min("event_at").alias("event_at"),
        F.max("event_at").alias("last_at"),
    )
    bundles = stage(bundles, "bundles")
    return (
        closest_first(bundles, tolerance.days)
        .selectExpr(
            "txn_id AS set_key", "explode(array(txn_id, external_id)) AS record_id"
        )
        .join(bundles, "record_id")
        .groupBy("set_key")
        .agg(
            collect_list("record_id").alias("both"),
            day_gap(F.min("event_at"), F.max("last_at")).alias("span"),
        )
        .filter(col("span") <= tolerance.days)
        .select("set_key", explode("both").alias("bundle"))
    )


def _match_trios(items: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Match trios greedily, by amount difference and then time span, until none remain.

    A *bucket* (the ``pile`` column) groups equal amounts by user, side and time bucket; a *triple* is three buckets
    that balance. Sums are tested on buckets, so search cost depends on the number of distinct amounts and repeats
    add only linear work. A high-volume user's triple count is cubic in those amounts, so it is never materialized
    in full: each search shortlists the closest per bucket, matches them, and repeats for users with more candidates.
    """
    items = items.withColumns(
        {
            "pile": _digest(*BLOCKING_KEYS, "is_payment", "stretch"),
            "micros": epoch_micros("event_at"),
        }
    )
    items = items.select(
        *_OWNER_KEYS, "is_payment", "net", "stretch", "pile", "micros", "item"
    )
    matched_dfs = []
    while True:
        with scratch_scope(items.sparkSession) as outer_scope, preferring(
            items.sparkSession, _SHUFFLE_CLEANUP_CONF
        ):
            triples = stage(_find_bucket_triples(items, tolerance), "shortlists")
            trios = _allocate_trios(
                triples,
                items.selectExpr("unhex(pile) AS pile", "micros", "item"),
                tolerance,
            )
            matched_dfs.append(outer_scope.run(stage, trios, "trios"))
            pending_owners = triples.filter("has_more").select(*_OWNER_KEYS)
            if pending_owners.isEmpty():
                break
            remaining = join_lookup(
                items, pending_owners.distinct(), _OWNER_KEYS, "left_semi"
            ).join(matched_dfs[-1], "item", "left_anti")
            remaining = outer_scope.run(stage, remaining, "unfinished")
        drop_staged(items)
        items = remaining
    drop_staged(items)
    return reduce(DataFrame.union, matched_dfs)


def _allocate_trios(
    triples: DataFrame, unmatched: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Allocate bucket items to triples until no trio can be formed. At least every other step matches a trio."""
    by_time = OrderedScan(unmatched, ["pile"], ["micros", "item"])
    matched_dfs = [unmatched.selectExpr("item AS set_key", "item").limit(0)]
    staged_dfs = []
    for step in count():
        ranked = by_time.running(
            unmatched,
            place=RunningAggregate("sum", lit(1)),
            place_from_end=RunningAggregate("sum", lit(1), backwards=True),
            previous=RunningAggregate("max", "micros", inclusive=False),
        )
        ranked = stage(ranked.drop("_slice"), "piled")
        triples = stage(_filter_feasible_triples(triples, ranked, tolerance), "triples")
        drop_staged(*staged_dfs)
        staged_dfs = [ranked, triples]
        if triples.isEmpty():
            break
        with scratch_scope(unmatched.sparkSession) as outer_scope:
            slots = stage(_allocate_slots(triples, step), "seats")
            matched_dfs.append(
                outer_scope.run(
                    stage, _assign_items_to_slots(slots, ranked, tolerance), "trios"
                )
            )
        active_buckets = triples.selectExpr("explode(members.pile) AS pile").distinct()
        unmatched = join_lookup(
            ranked.select(unmatched.columns), active_buckets, ["pile"], "left_semi"
        )
        unmatched = unmatched.join(matched_dfs[-1], "item", "left_anti")
    drop_staged(*staged_dfs)
    return reduce(DataFrame.union, matched_dfs)


def _find_bucket_triples(items: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return the shortlisted triples, with their distinct buckets as ``members``.

    ``has_more`` is true if the anchor bucket (``lone``, the single-item side) has candidates beyond the shortlist.
    Each member contributes ``uses`` items to a trio. Its ``edge`` is 1 if the triple extends into the next time
    bucket, -1 if it extends into the previous one, and 0 otherwise.
    """
    buckets = items.groupBy(
        *_OWNER_KEYS, "is_payment", "pile", "net", col("stretch").alias("own_stretch")
    )
    buckets = buckets.agg(
        F.min("micros").alias("earliest"), F.max("micros").alias("latest")
    )
    limits = {
        "margin": int(min(tolerance.cents, _AMOUNT_SENTINEL)),
        "reach": reach(tolerance.days) * MICROS_PER_DAY,
    }
    candidates = solvers.map_sorted_groups(
        _build_search_grid(stage(buckets, "piles")),
        [*_OWNER_KEYS, "lone_payment", "stretch", "share", "first_part", "second_part"],
        ["place", "net", "pile", "own_stretch", "earliest", "latest"],
        partial(
            solvers.closest_triples, **limits, day=MICROS_PER_DAY, keep=_SHORTLIST_SIZE
        ),
        "lone string, a string, b string, a_stretch bigint, b_stretch bigint, difference bigint, has_more boolean",
        tasks=get_shuffle_partitions(items.sparkSession),
    )
    bucket_ids = [*map(col, ("lone", "a", "b"))]
    time_buckets = [*map(col, ("stretch", "a_stretch", "b_stretch"))]
    members = (
        struct(
            unhex(bucket_id).alias("pile"),
            sum((bucket_id == other_id).cast("int") for other_id in bucket_ids).alias(
                "uses"
            ),
            (
                least(*time_buckets) + greatest(*time_buckets) - 2 * member_time_bucket
            ).alias("edge"),
        )
        for bucket_id, member_time_bucket in zip(bucket_ids, time_buckets)
    )
    triple_id = expr(
        "unhex(md5(IF(lone_payment, lone || least(a, b), least(a, b) || lone) || greatest(a, b)))"
    )
    candidates = candidates.withColumns(
        {"triple": triple_id, "members": array_distinct(array(*members))}
    )
    return candidates.select(
        *_OWNER_KEYS, "has_more", "triple", "difference", "members"
    )


def _build_search_grid(buckets: DataFrame) -> DataFrame:
    """Distribute buckets into bounded cells so each is compared with every nearby opposite-side pair exactly once.

    Within a time bucket, anchors are hash-partitioned by ``share`` and their counterparts by ``part``.
    A cell combines one anchor partition with two counterpart partitions.
    """
    counterparts_per_partition = limit(buckets.sparkSession, GROUP_ROWS_KEY)
    anchors_per_partition = max(counterparts_per_partition // 40, _SHORTLIST_SIZE)
    replicas_expr = (
        "stack(4, true, 0, false, -1, false, 0, false, 1) AS (is_lone, away)"
    )
    replicated = buckets.selectExpr("*", replicas_expr).withColumns(
        {
            "lone_payment": expr("is_payment = is_lone"),
            "stretch": expr("own_stretch + away"),
        }
    )
    count_exprs = {
        "lones": expr("count_if(is_lone)"),
        "partners": expr("count_if(NOT is_lone)"),
    }
    with_counts = with_group_aggregates(
        replicated, [*_OWNER_KEYS, "lone_payment", "stretch"], count_exprs
    ).filter(least(*count_exprs) > 0)

    def hash_or_replicate(
        hash_condition: str, count_column: str, partition_size: int
    ) -> Column:
        num_partitions = f"ceil({count_column} / {partition_size})"
        return expr(
            f"explode(IF({hash_condition}, array(pmod(xxhash64(pile), {num_partitions})), sequence(0, {num_partitions} - 1)))"
        )

    role_expr = f"""CASE WHEN is_lone THEN {solvers.LONE} WHEN part = other_part THEN {solvers.EITHER}
                     WHEN part < other_part THEN {solvers.FIRST} ELSE {solvers.SECOND} END AS place"""
    return (
        with_counts.withColumn(
            "share", hash_or_replicate("is_lone", "lones", anchors_per_partition)
        )
        .withColumn(
            "part",
            hash_or_replicate("NOT is_lone", "partners", counterparts_per_partition),
        )
        .withColumn(
            "other_part",
            hash_or_replicate("false", "partners", counterparts_per_partition),
        )
        .filter("NOT is_lone OR part <= other_part")
        .selectExpr(
            "*",
            role_expr,
            "least(part, other_part) AS first_part",
            "greatest(part, other_part) AS second_part",
        )
    )


def _filter_feasible_triples(
    triples: DataFrame, ranked: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Return exactly the triples that can still form a trio, with their maximum trio count as ``wanted``.

    Items in one time bucket always fit the date window. Across two, feasibility depends on the latest items
    of the first and the earliest items of the second.
    """
    bucket_bounds = (
        ranked.withColumn("uses", explode(lit([1, 2])))
        .filter("uses IN (place, place_from_end)")
        .groupBy("pile", "uses")
        .agg(
            expr("max(place + place_from_end - 1) AS held"),
            expr("max(IF(place = uses, micros, NULL)) AS earliest"),
            expr("max(IF(place_from_end = uses, micros, NULL)) AS latest"),
        )
    )
    members = triples.selectExpr("triple", "difference", "inline(members)").drop("held")
    return (
        join_lookup(members, bucket_bounds, ["pile", "uses"], "inner")
        .groupBy("triple", "difference")
        .agg(
            expr("collect_list(struct(pile, uses, edge, held)) AS members"),
            expr("IF(sum(uses) = 3, min(held DIV uses), 0) AS wanted"),
            expr("min(latest) AS starts"),
            expr("max(earliest) AS ends"),
        )
        .filter((col("wanted") > 0) & _within_window(expr("ends - starts"), tolerance))
    )


def _allocate_slots(triples: DataFrame, step: int) -> DataFrame:
    """Allocate bucket capacity to the closest triples first, returning three slots per trio with target times in ``aims``.

    Trios spanning two time buckets target the items nearest the shared boundary. Even steps order them by time,
    which fits the most into the date window. Odd steps put the closest match nearest the boundary, where it is
    guaranteed to fit.
    """
    # Coarsen the span comparison each step; otherwise a chain of slightly closer competing triples would match only one trio per step.
    span_expr = f"shiftright(greatest(ends - starts, 0), {min(4 * step, 63)}) AS span"
    requests = triples.selectExpr(
        "triple", "difference", span_expr, "wanted", "starts", "ends", "inline(members)"
    )
    by_priority = OrderedScan(requests, ["pile"], ["difference", "span", "triple"])
    allocations = (
        by_priority.running(
            requests, claimed=RunningAggregate("sum", expr("wanted * uses"))
        )
        .withColumn("ahead", expr("claimed - wanted * uses"))
        .filter("ahead + uses <= held")
        .groupBy("triple", "starts", "ends")
        .agg(
            expr("collect_list(struct(pile, uses, edge, held, ahead)) AS members"),
            expr(
                "IF(sum(uses) = 3, min(least(wanted, (held - ahead) DIV uses)), NULL) AS granted"
            ),
        )
    )
    boundary_time_expr = (
        f"edge * ({_TIME_SENTINEL} - ahead - trio)"
        if step % 2
        else "IF(edge < 0, starts, ends)"
    )
    target_time_expr = (
        f"IF(edge = 0, (starts + ends) DIV 2, {boundary_time_expr}) AS aims"
    )
    return (
        allocations.selectExpr("*", "inline(members)")
        .withColumn("trio", expr("explode(sequence(1, granted))"))
        .selectExpr(
            "pile",
            "held",
            "triple",
            "trio",
            target_time_expr,
            "explode(sequence(1, uses)) AS seat",
        )
    )


def _assign_items_to_slots(
    slots: DataFrame, ranked: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Assign a distinct item to each slot and keep the trios within the date window.

    Each slot gets the item nearest its target time, offset as needed to leave items for earlier and later slots.
    """
    midpoints = ranked.selectExpr("pile", "(previous + micros) DIV 2 AS aims", "place")
    timeline = slots.unionByName(midpoints, allowMissingColumns=True)
    by_target_time = OrderedScan(timeline, ["pile"], ["aims", "triple", "trio", "seat"])
    is_slot = expr("int(seat IS NOT NULL)")
    ranked_slots = by_target_time.running(
        timeline,
        nearest=RunningAggregate("max", "place"),
        seats_so_far=RunningAggregate("sum", is_slot),
        seats_to_come=RunningAggregate("sum", is_slot, backwards=True),
    ).filter("seat IS NOT NULL")
    return (
        by_target_time.running(
            ranked_slots,
            skipped=RunningAggregate("max", expr("nearest - seats_so_far")),
        )
        .withColumn(
            "place", expr("least(seats_so_far + skipped, held + 1 - seats_to_come)")
        )
        .join(ranked, ["pile", "place"])
        .groupBy("triple", "trio")
        .agg(
            expr("sort_array(collect_list(item)) AS members"),
            expr("max(micros) - min(micros) AS span"),
        )
        .filter(_within_window(col("span"), tolerance))
        .select(_digest("members").alias("set_key"), explode("members").alias("item"))
    )


def _within_window(span_micros: Column, tolerance: Tolerance) -> Column:
    return span_micros < reach(tolerance.days) * MICROS_PER_DAY


def _match_zero_sum_runs(items: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Match runs of consecutive items over which the user's running sum returns to an earlier value, within tolerance.

    For each item, take the shortest run ending at it. A run is matched unless it overlaps one that ends earlier.
    """
    order_columns = ["event_at", "item"]
    by_time = OrderedScan(items, _OWNER_KEYS, order_columns)
    sort_key = struct(*order_columns)
    running_sums = by_time.running(
        items,
        level=RunningAggregate("sum", "net"),
        last_payment=RunningAggregate("max", when(col("is_payment"), sort_key)),
        last_posting=RunningAggregate("max", when(~col("is_payment"), sort_key)),
    )
    other_side = expr("IF(is_payment, last_posting, last_payment) AS other_side")
    running_sums = stage(
        running_sums.select(*_OWNER_KEYS, *order_columns, "net", "level", other_side),
        "running-sums",
    )

    # To include both sides, a run must start no later than the most recent item from the other side.
    run_starts = running_sums.selectExpr(
        *_OWNER_KEYS, "level - net AS level", *order_columns
    )
    start_sums = (
        run_starts.select(*_OWNER_KEYS, "level")
        .distinct()
        .withColumn("band", explode_range_buckets("level", tolerance.cents))
    )
    run_ends = (
        running_sums.filter("other_side IS NOT NULL")
        .select(
            *_OWNER_KEYS,
            col("level").alias("reached"),
            "other_side.*",
            sort_key.alias("last"),
        )
        .withColumn(
            "band", explode_range_buckets("reached", tolerance.cents, reaching=False)
        )
        .join(start_sums, [*_OWNER_KEYS, "band"])
        .filter(expr("abs(reached - level)") <= tolerance.cents)
    )
    endpoints = stage(
        run_starts.unionByName(
            run_ends.drop("band", "reached"), allowMissingColumns=True
        ),
        "run-marks",
    )
    by_running_sum = OrderedScan(
        endpoints, [*_OWNER_KEYS, "level"], [*order_columns, "last"]
    )
    runs = by_running_sum.running(
        endpoints, first=RunningAggregate("max", when(isnull("last"), sort_key))
    )
    runs = runs.filter(day_gap("first.event_at", "last.event_at") <= tolerance.days)
    runs = runs.groupBy(col("last.item").alias("item")).agg(
        F.max("first").alias("first")
    )

    with_run_start = stage(
        running_sums.select(*_OWNER_KEYS, *order_columns).join(runs, "item", "left"),
        "runs",
    )
    with_previous_end = by_time.running(
        with_run_start,
        earlier_end=RunningAggregate(
            "max", when(isnotnull("first"), sort_key), inclusive=False
        ),
    )
    is_disjoint_run = expr(
        "first IS NOT NULL AND (earlier_end IS NULL OR earlier_end < first)"
    )
    labeled = by_time.running(
        with_previous_end,
        run=RunningAggregate(
            "min", when(is_disjoint_run, col("first")), backwards=True
        ),
    )
    return labeled.filter(col("run") <= sort_key).select(
        "item", _digest("run").alias("set_key")
    )


def _digest(*columns: Column | str) -> Column:
    return md5(
        to_json(struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    )
