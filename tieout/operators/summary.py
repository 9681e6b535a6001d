"""Summary metrics over pair rows with match flags. Rows are weighted by the ``pair_rows`` column, if present."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from tieout.functions.columns import total
from tieout.functions.money import rounded_percentage
from tieout.operators.verdict import explode_exception_types

# Run summary metrics and their types, in output order.
SUMMARY_METRICS = {
    "total_processor_rows": "bigint",
    "total_ledger_rows": "bigint",
    "matched_rows": "bigint",
    "match_rate_pct": "double",
    "exceptions_rows": "bigint",
}


def pair_rows(pairs: DataFrame, condition: str = "true") -> Column:
    """Return an aggregate expression that counts the pair rows satisfying a SQL condition."""
    return total(
        col("pair_rows") if "pair_rows" in pairs.columns else lit(1), expr(condition)
    )


def count_distinct_payments() -> Column:
    """Return an aggregate expression that counts distinct ``txn_id`` values, assuming one row per payment.

    Only duplicate ids need a distinct count, so all others are partially aggregated before the shuffle.
    """
    return expr(
        "count_if(NOT dup_flag_p) + count(DISTINCT IF(dup_flag_p, txn_id, NULL))"
    )


def summarize_reconciliation(pairs: DataFrame) -> DataFrame:
    """Return one row with the five summary metrics. The totals count pair rows, so duplicate ids inflate them."""
    counts = pairs.agg(
        pair_rows(pairs, "txn_id IS NOT NULL").alias("total_processor_rows"),
        pair_rows(pairs, "external_id IS NOT NULL").alias("total_ledger_rows"),
        pair_rows(pairs, "match_flag").alias("matched_rows"),
        pair_rows(pairs, "NOT match_flag").alias("exceptions_rows"),
    )
    return with_match_rate(counts)


def with_match_rate(counts: DataFrame) -> DataFrame:
    """Add ``match_rate_pct`` to the four counts and move the five metric columns to the end."""
    other_columns = [name for name in counts.columns if name not in SUMMARY_METRICS]
    rate = rounded_percentage("matched_rows", "total_processor_rows")
    return counts.withColumn("match_rate_pct", rate).select(
        *other_columns, *SUMMARY_METRICS
    )


def with_additional_matches(summary: DataFrame, match_count: Column) -> DataFrame:
    """Add ``match_count`` matched pair rows to the summary and recompute the match rate."""
    updated_counts = {
        name: expr(f"{name} + _more")
        for name in ("total_processor_rows", "total_ledger_rows", "matched_rows")
    }
    return with_match_rate(
        summary.withColumn("_more", match_count)
        .withColumns(updated_counts)
        .drop("_more")
    )


def exceptions_by_type(labelled: DataFrame) -> DataFrame:
    """Count the labelled rows for each ``exception_type``, and those for which it is the only reason."""
    return labelled.groupBy("exception_type").agg(
        pair_rows(labelled).alias("count"),
        pair_rows(labelled, "is_sole").alias("sole_reason_rows"),
    )


def with_breakdown(summary: DataFrame, pairs_with_reasons: DataFrame) -> DataFrame:
    """Add ``exceptions_by_type`` to a summary, as a map from label to count."""
    entries = sort_array(collect_list(struct("exception_type", "count")))
    breakdown = exceptions_by_type(explode_exception_types(pairs_with_reasons)).agg(
        map_from_entries(entries)
    )
    return summary.withColumn("exceptions_by_type", breakdown.scalar())
