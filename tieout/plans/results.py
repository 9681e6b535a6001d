"""Standard reconciliation jobs over stored feeds: pair table, summary, audit tables and variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.feeds import DEFAULT_TOLERANCE, FEEDS, Tolerance
from tieout.functions.money import to_decimal_amount
from tieout.operators import summary
from tieout.operators.id_match import materialize_id_groups
from tieout.operators.normalize import deduplicate_feed
from tieout.operators.tolerances import reconcile_by_terms
from tieout.operators.verdict import is_match
from tieout.reconciliation import reconcile, reconcile_breaks, summarize
from tieout.sources import audit_tables
from tieout.sources.storage import resolve_output_folder, scratch_scope, stage
from tieout.sources.summaries import read_summary_json, sink_summary_json
from tieout.sources.tables import read_feed, read_feeds, read_narrow_feeds, read_table


def reconcile_feeds(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the pair table with match flags, from which all results are derived."""
    return reconcile(*read_feeds(spark, data_dir), tolerance).pairs


def explained_exceptions(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return every exception with all of its failure reasons."""
    run = reconcile_breaks(*read_feeds(spark, data_dir), tolerance)
    return run.explain(run.exceptions)


def exceptions_by_type(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Count exceptions by individual failure reason."""
    run = reconcile_breaks(*read_narrow_feeds(spark, data_dir), tolerance)
    return summary.exceptions_by_type(run.labelled_records)


def write_run_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Write the five summary metrics as a JSON document and read them back."""
    path = f"{resolve_output_folder(spark, output_dir, 'summary')}/summary"
    with scratch_scope(spark):
        sink_summary_json(
            summarize(*read_narrow_feeds(spark, data_dir), tolerance), path
        )
    return read_summary_json(spark, path).select(*summary.SUMMARY_METRICS)


def publish_audit_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    database: str = "tieout_audit",
) -> DataFrame:
    """Overwrite the four result tables in the audit database and return their row counts."""
    with scratch_scope(spark):
        run = reconcile(*read_feeds(spark, data_dir), tolerance, reuse=True)
        audit_tables.sink_audit_tables(
            run.explained_results, database, output_dir and f"{output_dir}/audit"
        )
    return audit_tables.count_audit_rows(spark, database)


def top_exception_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    database: str = "tieout_exceptions",
    k: int = 5,
) -> DataFrame:
    """Save exceptions and their reasons as a SQL table, and return the ``k`` most frequent reason combinations."""
    with scratch_scope(spark):
        exceptions = explained_exceptions(spark, data_dir, tolerance)
        audit_tables.sink_audit_tables(
            {"exceptions": exceptions}, database, output_dir and f"{output_dir}/reasons"
        )
    return audit_tables.top_exception_reasons(spark, database, k)


def reconcile_exact_amounts(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compare amounts as decimals so a difference equal to the tolerance passes, and flag changed match results."""
    pairs = reconcile(
        *read_narrow_feeds(spark, data_dir, "entry_id"), tolerance, exact_amounts=True
    ).pairs
    return pairs.select(
        "txn_id",
        "entry_id",
        "external_id",
        (to_decimal_amount("amount_l") - to_decimal_amount("amount_p")).alias(
            "amount_diff"
        ),
        "match_flag",
        (col("match_flag") != is_match(tolerance.amount, tolerance.days)).alias(
            "verdict_changed"
        ),
    )


def reconcile_consume_ledger(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the pair table with each second-pass posting assigned to one payment and its unmatched row dropped."""
    return reconcile(*read_feeds(spark, data_dir), tolerance, consume_ledger=True).pairs


def reconcile_deduplicated(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the pair table after deduplicating redelivered records, so only true duplicates are flagged."""
    deduplicated_feeds = (
        stage(deduplicate_feed(read_feed(spark, data_dir, feed), feed), "distinct")
        for feed in FEEDS
    )
    return reconcile(*deduplicated_feeds, tolerance).pairs


def reconcile_merchant_terms(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Reconcile each payment using its merchant's tolerance profile, falling back to ``tolerance``."""
    groups = materialize_id_groups(
        *read_narrow_feeds(spark, data_dir, "merchant", "entry_id")
    )
    terms, profiles = (
        read_table(spark, data_dir, name)
        for name in ("merchant_terms", "tolerance_profiles")
    )
    pairs = reconcile_by_terms(groups, terms, profiles, tolerance)
    return pairs.select(
        "txn_id",
        "entry_id",
        "external_id",
        "merchant",
        "profile_name",
        "_merge",
        "match_flag",
    )
