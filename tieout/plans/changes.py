"""Jobs for ledger corrections, incremental reconciliation and per-id status history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, coalesce, col, expr, lit

from tieout.feeds import DEFAULT_TOLERANCE, LEDGER, Tolerance
from tieout.functions.times import truncate_to_month
from tieout.incremental import IncrementalReconciliation
from tieout.operators.corrections import StoredLedger, build_corrected_ledger
from tieout.operators.id_status import build_status_history
from tieout.reconciliation import reconcile_breaks
from tieout.sources.storage import (
    resolve_output_folder,
    replace_table,
    run_concurrently,
    stage,
)
from tieout.sources.tables import (
    read_feed,
    read_feeds,
    read_narrow_feeds,
    read_records,
    read_table,
)


def apply_ledger_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the corrections into the stored ledger (last write wins) and return the updated ledger."""
    ledger = StoredLedger(spark, resolve_output_folder(spark, output_dir, "ledger"))
    ledger.create(read_feed(spark, data_dir, LEDGER))
    ledger.merge(read_table(spark, data_dir, "ledger_corrections"))
    return ledger.read()


def rerun_after_corrections(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the payments whose match state or paired posting changes after applying the ledger corrections."""
    payments, postings = read_narrow_feeds(spark, data_dir, "entry_id")
    corrections = read_table(spark, data_dir, "ledger_corrections")
    ledgers = {
        "before": postings,
        "after": stage(build_corrected_ledger(postings, corrections), "corrected"),
    }

    def get_payment_states(version: str) -> DataFrame:
        """Return payment states for a ledger version. Id matches, the vast majority, are implied by a missing row."""
        outcomes = reconcile_breaks(
            payments, ledgers[version].drop("entry_id"), tolerance
        ).outcomes
        state_expr = "CASE WHEN match_flag THEN 'matched' WHEN external_id IS NULL THEN 'unposted' ELSE 'exception' END"
        return (
            outcomes.filter("txn_id IS NOT NULL")
            .selectExpr(
                "txn_id", f"struct({state_expr} AS state, external_id) AS {version}"
            )
            .distinct()
        )

    before, after = run_concurrently(
        spark, *(partial(get_payment_states, version) for version in ledgers)
    )
    matched_by_id = expr("struct('matched' AS state, txn_id AS external_id)")
    return (
        before.join(after, "txn_id", "full")
        .withColumns({version: coalesce(version, matched_by_id) for version in ledgers})
        .filter("before != after")
        .selectExpr(
            "txn_id",
            "before.state AS state_before",
            "after.state AS state_after",
            "before.external_id AS external_id_before",
            "after.external_id AS external_id_after",
        )
    )


def reconcile_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Merge the feeds into a stored pair table one arrival month at a time, and return the summary after each month.

    Months already in ``output_dir`` are not merged again, and the run fails if their rows have changed.
    """
    feeds = read_feeds(spark, data_dir)
    store = IncrementalReconciliation(
        spark, resolve_output_folder(spark, output_dir, "incremental"), tolerance
    )
    months = (
        read_records(spark, data_dir)
        .select(truncate_to_month("received_at"))
        .distinct()
    )
    for (month,) in sorted(months.collect()):
        start, end = (
            day.cast("timestamp_ntz") for day in (lit(month), add_months(lit(month), 1))
        )
        received_in_month = (col("received_at") >= start) & (col("received_at") < end)
        store.apply(month.isoformat(), *(df.filter(received_in_month) for df in feeds))
    history = store.history()
    return history.select(
        col("increment").cast("date").alias("received_month"), *history.columns[1:]
    )


def id_status_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Write the audit trail of each id: when it was open, matched or broken as its records arrived."""
    history = build_status_history(read_records(spark, data_dir), tolerance)
    return replace_table(
        history,
        f"{resolve_output_folder(spark, output_dir, 'history')}/id_status_history",
    )
