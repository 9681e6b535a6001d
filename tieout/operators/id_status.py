"""Reconciliation status per id, based only on that id's records (no heuristic pass).

An id is ``duplicate`` if it occurs more than once in either feed, and ``awaiting_posting`` or
``awaiting_payment`` if it has only one record. Otherwise the currency, amount and date checks
determine whether it is ``matched`` or ``mismatch``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, when

from tieout.feeds import Tolerance
from tieout.functions.checks import passes_pair_checks
from tieout.functions.columns import alias_columns

# Aggregates used to derive the status. The max() values matter only when a feed has exactly one record.
_STATUS_AGGREGATES = {
    "payments": "count(IF(is_payment, 1, NULL))",
    "postings": "count(IF(is_payment, NULL, 1))",
    "currency_p": "max(IF(is_payment, currency, NULL))",
    "currency_l": "max(IF(is_payment, NULL, currency))",
    "amount_p": "max(IF(is_payment, amount, NULL))",
    "amount_l": "max(IF(is_payment, NULL, amount))",
    "settled_at": "max(IF(is_payment, event_at, NULL))",
    "posting_date": "max(IF(is_payment, NULL, event_at))",
}


def compute_id_statuses(
    records: DataFrame, tolerance: Tolerance, *aggregates: Column
) -> DataFrame:
    """Compute record counts, ``status`` and any extra aggregates per id from unioned batch or streaming records."""
    status_aggs = {name: F.expr(expr) for name, expr in _STATUS_AGGREGATES.items()}
    id_summary = (
        records.filter("record_id IS NOT NULL")
        .groupBy("record_id")
        .agg(*alias_columns(status_aggs), *aggregates)
    )
    return id_summary.withColumn("status", _status(tolerance)).drop(
        *(status_aggs.keys() - {"payments", "postings"})
    )


def build_status_history(records: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Build an SCD Type 2 status history per id from unioned records, ordered by ``received_at``.

    An id is permanently ``duplicate`` by its third record. Spark drops later records before the
    shuffle, so even a hot key contributes at most three rows per task.
    """
    arrival_window = Window.partitionBy("record_id").orderBy("received_at")
    return (
        records.filter("record_id IS NOT NULL")
        .withColumn("arrival", row_number().over(arrival_window))
        .filter("arrival <= 3")
        .withColumns(
            {
                name: F.expr(expr).over(arrival_window)
                for name, expr in _STATUS_AGGREGATES.items()
            }
        )
        .withColumn("status", _status(tolerance))
        .withColumn("previous", lag("status").over(arrival_window))
        .filter("status IS DISTINCT FROM previous")
        .select(
            "record_id",
            row_number().over(arrival_window).alias("version"),
            "status",
            col("received_at").alias("valid_from"),
            lead("received_at").over(arrival_window).alias("valid_to"),
        )
    )


def _status(tolerance: Tolerance) -> Column:
    return (
        when(F.expr("payments > 1 OR postings > 1"), "duplicate")
        .when(F.expr("postings = 0"), "awaiting_posting")
        .when(F.expr("payments = 0"), "awaiting_payment")
        .when(passes_pair_checks(tolerance.amount, tolerance.days), "matched")
        .otherwise("mismatch")
    )
