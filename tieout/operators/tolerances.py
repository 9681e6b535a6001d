"""Reconcile under multiple tolerance settings using a single id-matching pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tieout.feeds import Tolerance
from tieout.functions.checks import currencies_match, passes_pair_checks
from tieout.functions.columns import alias_columns, total
from tieout.functions.times import day_gap
from tieout.operators import id_match
from tieout.operators.heuristic import (
    select_first_candidate_by_window,
    heuristic_backfill,
)
from tieout.operators.skew import join_lookup
from tieout.operators.summary import with_additional_matches
from tieout.operators.verdict import with_match_flag

SETTING_COLUMNS = ("amount_tolerance", "date_window")

# Settings are collected to the driver and become literals in the query plan.
MAX_SETTINGS = 10_000


def tolerance_sweep(
    payments: DataFrame, postings: DataFrame, settings: DataFrame
) -> DataFrame:
    """Add the five summary metrics to each row of ``settings``, which must contain ``SETTING_COLUMNS``.

    Each pair is counted once, under the strictest thresholds it satisfies, and pairs that satisfy all settings are
    not materialized. The second pass runs once per distinct date window, since that affects candidate selection.
    """
    distinct_settings = _collect_distinct_settings(settings)
    amount_tolerances, date_windows = (
        sorted({setting[index] for setting in distinct_settings}) for index in (0, 1)
    )
    passes_all = passes_pair_checks(
        min(amount_tolerances, default=0), min(date_windows, default=0)
    )
    groups = id_match.materialize_id_groups(payments, postings, skip=passes_all)

    settings_array = array(
        *(struct(lit(amount), lit(days)) for amount, days in distinct_settings)
    )
    within_tolerance = expr(
        "needs_amount <= amount_tolerance AND needs_window <= date_window"
    )
    counts = (
        _count_by_min_tolerance(groups, amount_tolerances, date_windows)
        .select(
            "*",
            inline(
                settings_array.cast(
                    "array<struct<amount_tolerance: double, date_window: int>>"
                )
            ),
        )
        .filter("picked_in IS NULL OR picked_in = date_window")
        .groupBy(*SETTING_COLUMNS)
        .agg(
            total("processor_rows").alias("total_processor_rows"),
            total("ledger_rows").alias("total_ledger_rows"),
            total("pairs", within_tolerance).alias("matched_rows"),
            (total("pair_rows") - total("pairs", within_tolerance)).alias(
                "exceptions_rows"
            ),
        )
    )
    metrics = join_lookup(settings, counts, SETTING_COLUMNS).fillna(
        0, counts.columns[len(SETTING_COLUMNS) :]
    )
    return with_additional_matches(
        metrics, id_match.count_skipped_pairs(payments, groups)
    )


def _count_by_min_tolerance(
    groups: DataFrame, amount_tolerances: Sequence[float], date_windows: Sequence[int]
) -> DataFrame:
    """Count rows by the minimum tolerances they need to match, and by the date window in which they are backfilled."""
    is_comparable = (col("_kind") == "single") & currencies_match(
        "currency_p", "currency_l"
    )
    id_pairs = groups.select(
        when(is_comparable, expr("abs(amount_p - amount_l)")).alias("difference"),
        day_gap("settled_at", "posting_date").alias("gap"),
        *alias_columns(id_match.pair_row_counts()),
    )
    items = id_match.residuals(groups)
    items_by_window = items.distinct().withColumn(
        "date_window", explode(lit(date_windows).cast("array<int>"))
    )
    backfilled_pairs = (
        items.filter("is_payment")
        .join(
            select_first_candidate_by_window(items_by_window, per=["date_window"]),
            expr("record_id = txn_id"),
        )
        .selectExpr(
            "date_window AS picked_in",
            "IF(is_repeated, NULL, abs(amount - amount_l)) AS difference",
            "date_window AS gap",
            "1 AS ledger_rows",
        )
    )
    return (
        id_pairs.unionByName(backfilled_pairs, allowMissingColumns=True)
        .groupBy(
            "picked_in",
            _smallest_upper_bound("difference", amount_tolerances).alias(
                "needs_amount"
            ),
            _smallest_upper_bound("gap", date_windows).alias("needs_window"),
        )
        .agg(
            count("*").alias("pairs"),
            *(
                F.sum(name).alias(name)
                for name in ("pair_rows", "processor_rows", "ledger_rows")
            ),
        )
    )


def reconcile_by_terms(
    groups: DataFrame, terms: DataFrame, profiles: DataFrame, fallback: Tolerance
) -> DataFrame:
    """Return pairs with ``match_flag`` evaluated under each merchant's tolerance profile (``profile_name``)."""
    merchant_settings = terms.join(profiles, "profile_name").select(
        "merchant", "profile_name", *SETTING_COLUMNS
    )
    defaults = dict(zip(SETTING_COLUMNS, (fallback.amount, fallback.days)))

    def with_terms(df: DataFrame) -> DataFrame:
        settings = {
            name: coalesce(name, lit(default)) for name, default in defaults.items()
        }
        return join_lookup(df, merchant_settings, ["merchant"]).withColumns(settings)

    # Each payment is matched within its own date window, so replicate postings across all windows.
    date_windows = sorted(
        {fallback.days, *(days for _, days in _collect_distinct_settings(profiles))}
    )
    applicable_windows = when(col("is_payment"), array("date_window")).otherwise(
        lit(date_windows)
    )
    items = with_terms(id_match.residuals(groups, "merchant")).withColumn(
        "date_window", explode(applicable_windows)
    )
    residual_pairs = heuristic_backfill(
        id_match.get_unmatched_pairs(groups), select_first_candidate_by_window(items)
    )
    pairs = (
        id_match.get_one_to_one_pairs(groups)
        .unionByName(id_match.get_duplicate_id_pairs(groups))
        .unionByName(residual_pairs)
    )
    return with_match_flag(with_terms(pairs), *map(col, SETTING_COLUMNS)).drop(
        *SETTING_COLUMNS
    )


def _collect_distinct_settings(settings: DataFrame) -> list[tuple[float, int]]:
    distinct_settings = (
        settings.select(*SETTING_COLUMNS).distinct().take(MAX_SETTINGS + 1)
    )
    if len(distinct_settings) > MAX_SETTINGS:
        raise ValueError(
            f"one run compares at most {MAX_SETTINGS} tolerance settings; split them over several"
        )
    return [tuple(setting) for setting in distinct_settings]


def _smallest_upper_bound(column_name: str, thresholds: Sequence[float]) -> Column:
    """Return the first of the ascending thresholds that is at least the column's value, or null if there is none."""
    return coalesce(
        *(when(col(column_name) <= threshold, threshold) for threshold in thresholds),
        lit(None).cast("double"),
    )
