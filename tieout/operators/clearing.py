"""Clear records with a sequence of matching rules, each applied to the records that are still open.

A group of records *balances* if it includes both feeds, has a single currency, has every payment within the
date window of every posting, and its payment and posting totals agree within the tolerance. Nulls never balance.

``id``          all records with the same id;
``id_number``   all records whose ids contain the same number;
``single``      one payment and one posting for the same user, if neither balances with any other record;
``batch``       as ``single``, but for one posting and multiple payments with the same user, day and merchant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from tieout.feeds import Tolerance
from tieout.functions.ids import id_number
from tieout.functions.money import explode_range_buckets
from tieout.functions.times import cast_to_date, day_gap, time_bucket, reach
from tieout.operators.heuristic import BLOCKING_KEYS, filter_matchable
from tieout.operators.skew import join_lookup, with_group_aggregates
from tieout.sources.storage import drop_staged, stage

_BATCH_KEYS = ("user_id", "merchant", "currency", "day")
_FIRST_PAYMENT_ID = "min(IF(is_payment, record_id, NULL)) AS match_id"


def clear_in_stages(
    records: DataFrame, tolerance: Tolerance, hot_id_records: DataFrame | None = None
) -> DataFrame:
    """Add ``stage`` (the clearing rule, or ``open``) and ``match_id`` (the smallest ``txn_id`` in the match).

    ``records`` is the union of both feeds. It must include ``merchant`` and should have no exact duplicates.
    If all records with hot ids are passed separately as ``hot_id_records``, the rest are scanned only once
    and need no shuffle if already partitioned by id.
    """
    maybe_skewed = stage(
        records if hot_id_records is None else hot_id_records, "records"
    )
    by_id = _with_balanced_groups(maybe_skewed, tolerance, "record_id", "id")
    if hot_id_records is not None:
        by_id = by_id.unionByName(
            _with_balanced_groups(
                records, tolerance, "record_id", "id", may_be_hot=False
            )
        )
    by_id = stage(by_id, "id", compression="zstd")
    drop_staged(maybe_skewed)
    with_id_number = _filter_uncleared(by_id).withColumn(
        "number", id_number("record_id")
    )
    by_number = _with_balanced_groups(
        with_id_number, tolerance, "number", "id_number"
    ).drop("number")
    results = [
        by_id,
        stage(by_number.withColumn("item", monotonically_increasing_id()), "id_number"),
    ]

    # Each rule has the derived columns it needs and a function that returns a ``match_id`` per cleared item.
    rules = {
        "single": ({}, _match_unambiguous_records),
        "batch": (
            {"day": when(col("is_payment"), cast_to_date("event_at"))},
            _match_unambiguous_batches,
        ),
    }
    for rule_name, (derived_cols, match_fn) in rules.items():
        remaining = _filter_uncleared(results[-1])
        matches = match_fn(remaining.withColumns(derived_cols), tolerance)
        results.append(
            stage(
                join_lookup(
                    remaining, matches.withColumn("stage", lit(rule_name)), ["item"]
                ),
                rule_name,
            )
        )
    cleared = reduce(
        DataFrame.unionByName,
        (df.filter("stage IS NOT NULL").drop("item") for df in results),
    )
    still_open = (
        _filter_uncleared(results[-1]).drop("item").withColumn("stage", lit("open"))
    )
    return cleared.unionByName(still_open, allowMissingColumns=True)


def _filter_uncleared(df: DataFrame) -> DataFrame:
    return df.filter("stage IS NULL").drop("stage", "match_id")


def _with_balanced_groups(
    records: DataFrame,
    tolerance: Tolerance,
    key: str,
    rule_name: str,
    may_be_hot: bool = True,
) -> DataFrame:
    """Set ``match_id`` and ``stage`` on the records of each ``key`` group that balances, using one shuffle."""
    paid_at, posted_at = (
        when(col("is_payment") == side, col("event_at")) for side in (True, False)
    )
    aggregates = {
        "_complete": expr(
            f"min({key} IS NOT NULL AND currency IS NOT NULL AND cents IS NOT NULL)"
        ),
        "_dated": expr("min(event_at IS NOT NULL)"),
        "_least_currency": F.min("currency"),
        "_greatest_currency": F.max("currency"),
        "_net": expr(
            f"sum(CASE WHEN {key} IS NULL THEN 0 WHEN is_payment THEN -cents ELSE cents END)"
        ),
        "_first_paid": F.min(paid_at),
        "_last_paid": F.max(paid_at),
        "_first_posted": F.min(posted_at),
        "_last_posted": F.max(posted_at),
        "_first_id": expr("min(IF(is_payment, record_id, NULL))"),
    }
    is_balanced = (
        expr(
            f"_complete AND _dated AND _least_currency = _greatest_currency AND abs(_net) <= {tolerance.cents}"
        )
        & (day_gap("_first_paid", "_last_posted") <= tolerance.days)
        & (day_gap("_last_paid", "_first_posted") <= tolerance.days)
    )
    match_cols = {
        "match_id": when(is_balanced, col("_first_id")),
        "stage": when(is_balanced, rule_name),
    }
    if may_be_hot:
        aggregated = with_group_aggregates(records, [key], aggregates)
    else:
        window = Window.partitionBy("_part", key)
        aggregated = records.withColumn("_part", xxhash64(key))
        aggregated = aggregated.withColumns(
            {column: agg.over(window) for column, agg in aggregates.items()}
        )
    return aggregated.withColumns(match_cols).drop("_part", *aggregates)


def _match_unambiguous_records(records: DataFrame, tolerance: Tolerance) -> DataFrame:
    return _match_unambiguous_units(
        _to_match_units(filter_matchable(records)), tolerance
    )


def _match_unambiguous_batches(records: DataFrame, tolerance: Tolerance) -> DataFrame:
    agg_exprs = (
        "min(item) AS item",
        "sum(cents) AS cents",
        "min(event_at) AS first",
        "max(event_at) AS last",
    )
    usable_expr = "count(*) > 1 AND count(cents) = count(*) AS usable"
    batches = records.dropna(subset=_BATCH_KEYS).groupBy(*_BATCH_KEYS, "is_payment")
    batches = stage(
        batches.agg(*map(expr, (*agg_exprs, _FIRST_PAYMENT_ID, usable_expr))).filter(
            "usable"
        ),
        "batches",
    )
    postings = _to_match_units(filter_matchable(records).filter("NOT is_payment"))
    matches = _match_unambiguous_units(
        postings.unionByName(batches.select(postings.columns)), tolerance
    )
    units = join_lookup(
        records, batches.selectExpr(*_BATCH_KEYS, "item AS unit"), _BATCH_KEYS
    )
    members = units.selectExpr("item", "coalesce(unit, item) AS unit")
    return join_lookup(
        members, matches.withColumnRenamed("item", "unit"), ["unit"], "inner"
    ).drop("unit")


def _to_match_units(records: DataFrame) -> DataFrame:
    time_bounds = ("event_at AS first", "event_at AS last")
    return records.selectExpr(
        *BLOCKING_KEYS,
        "is_payment",
        "item",
        *time_bounds,
        "IF(is_payment, record_id, NULL) AS match_id",
    )


def _match_unambiguous_units(units: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return ``item`` and ``match_id`` for pairs of units that balance only with each other.

    Each unit (a record or a batch) must fall within one day. Its date window covers either one end of a time
    bucket or all of it, so only the two earliest and two latest units per amount and bucket are joined. That
    is enough to tell whether it has zero, one or multiple candidates in the bucket.
    """
    bucketed = units.withColumn("period", time_bucket("first", reach(tolerance.days)))
    window = Window.partitionBy(*BLOCKING_KEYS, "is_payment", "period")
    ranks = (
        row_number().over(window.orderBy(order, "item"))
        for order in (asc("last"), desc("first"))
    )
    candidate_expr = "struct(item, cents, first, last, period) AS other"
    candidates = (
        bucketed.withColumn("place", least(*ranks))
        .filter("place <= 2")
        .selectExpr(
            "user_id", "currency", "NOT is_payment AS is_payment", candidate_expr
        )
        .withColumn("periods", explode_range_buckets("other.period", 1))
        .withColumn("band", explode_range_buckets("other.cents", tolerance.cents))
    )
    max_day_gap = greatest(
        day_gap("first", "other.last"), day_gap("last", "other.first")
    )
    return (
        bucketed.withColumn(
            "band", explode_range_buckets("cents", tolerance.cents, reaching=False)
        )
        .withColumn("periods", explode_range_buckets("period", 1, reaching=False))
        .join(candidates, ["user_id", "currency", "is_payment", "periods", "band"])
        .filter(
            (expr("abs(cents - other.cents)") <= tolerance.cents)
            & (max_day_gap <= tolerance.days)
        )
        .groupBy("item", "match_id")
        .agg(count("*").alias("partners"), F.min("other.item").alias("partner"))
        .filter("partners = 1")
        .groupBy(sort_array(array("item", "partner")).alias("pair"))
        .agg(count("*").alias("agreeing"), F.min("match_id").alias("match_id"))
        .filter("agreeing = 2")
        .select(explode("pair").alias("item"), "match_id")
    )
