"""Test the reconciliation control using fault injection. The source feeds are never modified."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, when

from tieout.feeds import DEFAULT_TOLERANCE, FEEDS, LEDGER, PROCESSOR, Tolerance
from tieout.operators import faults
from tieout.operators.faults import DEFAULT_FAULTS, FaultPlan
from tieout.reconciliation import reconcile
from tieout.sources.csv_files import read_csv, sink_sorted_feed
from tieout.sources.storage import (
    resolve_output_folder,
    replace_table,
    run_concurrently,
)
from tieout.sources.tables import create_literal_df, read_feed


def write_control_feeds(
    payments: DataFrame, output_dir: str, plan: FaultPlan = DEFAULT_FAULTS
) -> list[DataFrame]:
    """Overwrite the two test feeds as CSV files sorted by id, then read them back."""
    spark = payments.sparkSession
    test_payments = faults.inject_payment_faults(payments, plan)
    test_feeds = {
        PROCESSOR: test_payments,
        LEDGER: faults.generate_faulty_postings(test_payments, plan),
    }
    paths = {feed: f"{output_dir}/test_{feed.name}" for feed in FEEDS}
    run_concurrently(
        spark,
        *(
            partial(sink_sorted_feed, test_feeds[feed], feed.id_column, paths[feed])
            for feed in FEEDS
        ),
    )
    return [read_csv(spark, paths[feed], feed.ddl) for feed in FEEDS]


def plant_processor_faults(
    spark: SparkSession, data_dir: str, plan: FaultPlan = DEFAULT_FAULTS
) -> DataFrame:
    """Return the payment feed with injected duplicates and never-posted markers."""
    return faults.inject_payment_faults(read_feed(spark, data_dir, PROCESSOR), plan)


def derive_postings(
    spark: SparkSession, data_dir: str, plan: FaultPlan = DEFAULT_FAULTS
) -> DataFrame:
    """Derive the expected ledger from the payment feed, as the fault-free baseline for a control test."""
    return faults.derive_postings(
        read_feed(spark, data_dir, PROCESSOR), plan.ledger_seed
    )


def inject_ledger_drift(
    spark: SparkSession, data_dir: str, plan: FaultPlan = DEFAULT_FAULTS
) -> DataFrame:
    """Return the ledger with injected id changes, amount drift and late dates, and a record of each fault."""
    return faults.inject_drift(
        read_feed(spark, data_dir, LEDGER).select(LEDGER.columns), plan
    )


def make_control_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plan: FaultPlan = DEFAULT_FAULTS,
) -> DataFrame:
    """Write both test feeds with injected faults, then read back and return the postings."""
    payments = read_feed(spark, data_dir, PROCESSOR)
    return write_control_feeds(
        payments, resolve_output_folder(spark, output_dir, "control"), plan
    )[1]


def control_fault_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plan: FaultPlan = DEFAULT_FAULTS,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Reconcile the written test feeds without fault labels, and count unmatched ids per injected fault type.

    Only ids that would match without fault injection are scored: those with a single, complete payment.
    """
    output_dir = resolve_output_folder(spark, output_dir, "control")
    payments = read_feed(spark, data_dir, PROCESSOR)
    fault_conditions = faults.planted_faults(plan)
    fault_labels = concat_ws(
        ";", *(when(condition, label) for label, condition in fault_conditions.items())
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in PROCESSOR.required)
    injected_faults = (
        payments.filter("txn_id IS NOT NULL")
        .groupBy("txn_id")
        .agg(
            expr(f"count(*) = 1 AND every({is_complete}) AS scored"),
            F.max("status").alias("status"),
        )
        .select("txn_id", "scored", fault_labels.alias("faults"))
    )

    def reconcile_test_feeds() -> DataFrame:
        test_feeds = write_control_feeds(payments, output_dir, plan)
        run = reconcile(
            *(df.select(feed.required) for df, feed in zip(test_feeds, FEEDS)),
            tolerance,
        )
        return run.matched.select("txn_id", "match_flag")

    matched, injected_faults = run_concurrently(
        spark,
        reconcile_test_feeds,
        partial(replace_table, injected_faults, f"{output_dir}/planted_faults"),
    )
    fault_type = expr(
        "CASE WHEN faults = '' THEN 'none' WHEN contains(faults, ';') THEN 'several' ELSE faults END"
    )
    scores = (
        injected_faults.filter("scored")
        .join(matched, "txn_id", "left")
        .groupBy(fault_type.alias("fault"))
        .agg(count("*").alias("ids"), expr("count_if(match_flag IS NULL) AS flagged"))
    )
    return (
        create_literal_df(spark, "fault", [*fault_conditions, "several", "none"])
        .join(scores, "fault", "left")
        .fillna(0)
    )
