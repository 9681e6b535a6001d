"""Individual reconciliation steps over the full feeds, for tracing how a result was produced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tieout.feeds import DEFAULT_TOLERANCE, LEDGER, PROCESSOR, Feed, Tolerance
from tieout.functions.checks import (
    is_within_amount_tolerance,
    currencies_match,
    is_within_date_window,
)
from tieout.functions.money import round_amount
from tieout.functions.times import day_gap
from tieout.operators import faults, id_match
from tieout.operators.faults import DEFAULT_FAULTS, FaultPlan
from tieout.operators.heuristic import CANDIDATE_COLUMNS
from tieout.operators.normalize import (
    normalize_amount,
    normalize_dates,
    add_feed_suffix,
)
from tieout.operators.verdict import with_match_flag
from tieout.plans.csv_run import union_results
from tieout.reconciliation import reconcile, reconcile_breaks, summarize
from tieout.sources.csv_files import read_sorted_feed, sink_result_csv, sink_sorted_feed
from tieout.sources.deliveries import Delivery
from tieout.sources.storage import resolve_output_folder
from tieout.sources.tables import (
    read_delivered_lines,
    read_feed,
    read_feeds,
    read_narrow_feeds,
)


def typed_payment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw payments' date columns, detected by name, as timestamps. Other columns remain strings."""
    return normalize_dates(_read_text_records(spark, data_dir, PROCESSOR))


def typed_posting_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw postings' amounts as numbers. Other columns remain strings."""
    return normalize_amount(_read_text_records(spark, data_dir, LEDGER))


def tagged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with shared column names suffixed as in the pair table."""
    return add_feed_suffix(
        read_feed(spark, data_dir, PROCESSOR).select(PROCESSOR.columns),
        PROCESSOR.suffix,
        LEDGER.columns,
    )


def flagged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with a flag on every row that has a duplicate ID."""
    payments = read_feed(spark, data_dir, PROCESSOR).select(PROCESSOR.columns)
    return id_match.flag_duplicates(payments, "txn_id", "dup_flag_p")


def rounded_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's original amount and the rounded amount used for second-pass matching."""
    return read_feed(spark, data_dir, PROCESSOR).select(
        "txn_id", "amount", round_amount("amount").alias("rounded")
    )


def id_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair table after the first pass, without match flags."""
    return id_match.exact_id_join(*read_feeds(spark, data_dir))


def id_pair_verdicts(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the pair table with match flags, skipping the second pass."""
    return with_match_flag(id_pairs(spark, data_dir), tolerance.amount, tolerance.days)


def day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both dates of each ID-joined pair and their difference in whole days."""
    date_columns = ("settled_at", "posting_date")
    return _load_joined_pairs(
        spark, data_dir, *date_columns, day_gap(*date_columns).alias("day_gap")
    )


def currency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both currencies of each ID-joined pair and whether they match."""
    currency_columns = ("currency_p", "currency_l")
    return _load_joined_pairs(
        spark,
        data_dir,
        *currency_columns,
        currencies_match(*currency_columns).alias("currency_ok"),
    )


def date_checks(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return both dates of each ID-joined pair and whether they are within the date window."""
    date_columns = ("settled_at", "posting_date")
    return _load_joined_pairs(
        spark,
        data_dir,
        *date_columns,
        is_within_date_window(*date_columns, tolerance.days).alias("date_ok"),
    )


def amount_checks(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return both amounts of each ID-joined pair and whether they are within tolerance."""
    amount_columns = ("amount_p", "amount_l")
    return _load_joined_pairs(
        spark,
        data_dir,
        *amount_columns,
        is_within_amount_tolerance(*amount_columns, tolerance.amount).alias(
            "amount_ok"
        ),
    )


def residual_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched payments that enter the second pass."""
    return id_match.get_processor_residuals(_load_unmatched_pairs(spark, data_dir))


def residual_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched postings that enter the second pass."""
    return id_match.get_ledger_residuals(_load_unmatched_pairs(spark, data_dir))


def second_pass_picks(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the posting values that the second pass backfills into each payment with a candidate."""
    return reconcile_breaks(
        *read_narrow_feeds(spark, data_dir), tolerance
    ).picks.select("txn_id", *CANDIDATE_COLUMNS)


def backfilled_pairs(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the pair table after both passes, without match flags."""
    return reconcile(*read_feeds(spark, data_dir), tolerance).pairs.drop("match_flag")


def explained_pairs(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the full pair table with exception reasons, which are empty for matched rows."""
    run = reconcile(*read_feeds(spark, data_dir), tolerance)
    return run.explain(run.pairs)


def matched_pairs(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the pair rows that pass all match checks."""
    return reconcile(*read_feeds(spark, data_dir), tolerance).matched


def exception_pairs(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the pair rows that fail at least one match check."""
    return reconcile_breaks(*read_feeds(spark, data_dir), tolerance).exceptions


def unmatched_payments(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the exceptions that have no ledger ID."""
    return reconcile_breaks(*read_feeds(spark, data_dir), tolerance).unmatched_processor


def unmatched_postings(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the exceptions that have no payment ID."""
    return reconcile_breaks(*read_feeds(spark, data_dir), tolerance).unmatched_ledger


def run_summary(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the five summary metrics without writing them."""
    return summarize(*read_narrow_feeds(spark, data_dir), tolerance)


def result_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Reconcile the stored feeds, write the four results to CSV directories and return all written rows."""
    results = reconcile(*read_feeds(spark, data_dir), tolerance, reuse=True).results
    return union_results(
        sink_result_csv(results, resolve_output_folder(spark, output_dir, "results"))
    )


def export_sorted_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export payments as CSV files sorted by ``txn_id`` and read them back."""
    path = f"{resolve_output_folder(spark, output_dir, 'export')}/processor_export"
    sink_sorted_feed(
        read_feed(spark, data_dir, PROCESSOR).select(PROCESSOR.columns),
        PROCESSOR.id_column,
        path,
    )
    return read_sorted_feed(spark, path, PROCESSOR.ddl)


def marked_payments(
    spark: SparkSession, data_dir: str, plan: FaultPlan = DEFAULT_FAULTS
) -> DataFrame:
    """Return payments with missing-posting markers as the only injected fault."""
    payments = read_feed(spark, data_dir, PROCESSOR).select(PROCESSOR.columns)
    return faults.mark_missing(
        payments, plan.missing_posting_rate, plan.missing_posting_seed
    )


def copied_postings(
    spark: SparkSession, data_dir: str, plan: FaultPlan = DEFAULT_FAULTS
) -> DataFrame:
    """Return postings with exact duplicates as the only injected fault."""
    postings = read_feed(spark, data_dir, LEDGER).select(LEDGER.columns)
    return faults.inject_duplicates(
        postings, "entry_id", plan.duplicate_posting_rate, plan.duplicate_posting_seed
    )


def _read_text_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return Delivery(read_delivered_lines(spark, data_dir, feed), feed).text_records


def _load_joined_pairs(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    pairs = id_match.exact_id_join(*read_narrow_feeds(spark, data_dir))
    return pairs.filter("_merge = 'both'").select("txn_id", *columns)


def _load_unmatched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return id_match.get_unmatched_pairs(
        id_match.group_by_id(*read_narrow_feeds(spark, data_dir))
    )
