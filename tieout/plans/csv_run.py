"""End-to-end pipeline from delivered CSV files to result files, audit tables, summary and report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tieout.feeds import DEFAULT_TOLERANCE, FEEDS, Feed, Tolerance
from tieout.functions.columns import quoted
from tieout.operators.id_match import get_feed_columns
from tieout.operators.summary import summarize_reconciliation, with_breakdown
from tieout.operators.verdict import RESULT_FILTERS, exception_reasons, exceptions
from tieout.plans.files import NAMED_DATE_FORMATS
from tieout.reconciliation import reconcile
from tieout.sources.audit_tables import has_audit_tables, sink_audit_tables
from tieout.sources.csv_files import sink_result_csv
from tieout.sources.deliveries import Delivery, quarantine_counts, records_path
from tieout.sources.run_log import RunMetadata, RunLog
from tieout.sources.storage import (
    resolve_output_folder,
    replace_table,
    run_concurrently,
    scratch_scope,
)
from tieout.sources.summaries import (
    build_report_rows,
    read_summary_json,
    sink_summary_json,
)
from tieout.sources.tables import read_delivered_lines


class UnfinishedRunError(RuntimeError):
    """Raised when a run's report is requested before all of its stages have completed."""


def reconcile_deliveries(
    processor_lines: DataFrame,
    ledger_lines: DataFrame,
    output_dir: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    database: str | None = None,
    *,
    date_formats: Sequence[str] = (),
    carry_extras: bool = False,
    require_usable: bool = False,
) -> dict[str, DataFrame]:
    """Load and reconcile two CSV feeds, overwriting any previous output in ``output_dir``.

    Writes the quarantine, the four results as CSV and the JSON summary, and overwrites the audit tables
    if ``database`` is set. Returns the four results, read back from storage.

    :param date_formats: fallback patterns for parsing non-ISO dates.
    :param carry_extras: pass extra source columns through to all results as strings.
    :param require_usable: raise ``MissingColumnsError``, before anything is overwritten, if a feed has files
        and all of them are rejected.
    """
    spark = processor_lines.sparkSession

    def open_delivery(lines: DataFrame, feed: Feed) -> Delivery:
        delivery = Delivery(lines, feed, date_formats, carry_extras)
        if require_usable:
            delivery.require_usable()
        return delivery

    with scratch_scope(spark):
        open_tasks = (
            partial(open_delivery, lines, feed)
            for lines, feed in zip((processor_lines, ledger_lines), FEEDS)
        )
        deliveries = run_concurrently(spark, *open_tasks)
        feeds = run_concurrently(
            spark, *(partial(delivery.take_in, output_dir) for delivery in deliveries)
        )
        run = reconcile(*feeds, tolerance, reuse=True)
        write_tasks = [
            partial(sink_result_csv, run.results, output_dir),
            partial(sink_summary_json, run.summary, f"{output_dir}/summary"),
        ]
        if database:
            write_tasks.append(
                partial(
                    sink_audit_tables,
                    run.explained_results,
                    database,
                    f"{output_dir}/audit",
                )
            )
        return run_concurrently(spark, *write_tasks)[0]


@dataclass(frozen=True, eq=False)
class ResumableRun:
    """A staged reconciliation pipeline that skips completed stages when restarted on the same folder.

    Stages are idempotent: each reads the stored output of earlier stages and overwrites its own, so an
    interrupted stage can be rerun. ``log/`` holds the parameters, the input row counts and the completed stages.
    A folder belongs to one run: ``source`` identifies its input, and resuming with different parameters fails.
    The audit tables are written to ``audit_dir`` if set, otherwise to the warehouse.
    """

    processor_lines: DataFrame
    ledger_lines: DataFrame
    source: str
    output_dir: str
    database: str
    tolerance: Tolerance = DEFAULT_TOLERANCE
    audit_dir: str | None = None

    def finish(self) -> DataFrame:
        """Run the remaining stages and return the report."""
        log = RunLog(self._spark, f"{self.output_dir}/log")
        log.insist(
            "parameters",
            {
                "source": self.source,
                "database": self.database,
                **asdict(self.tolerance),
            },
        )
        for stage in (
            self.load,
            self.match,
            self.write_results,
            self.publish_tables,
            self.summarize,
            self.report,
        ):
            with scratch_scope(self._spark):
                log.once(stage.__name__, stage)
        # A catalog without a metastore does not persist tables across application restarts.
        if not has_audit_tables(self._spark, self.database):
            self.publish_tables()
        return read_report(self._spark, self.output_dir)

    def load(self) -> RunMetadata:
        payments, postings = _load_feeds(
            self.processor_lines, self.ledger_lines, self.output_dir
        )
        quarantine = self._stored("quarantine")
        counts = run_concurrently(
            self._spark, payments.count, postings.count, quarantine.count
        )
        return dict(zip(("processor_rows", "ledger_rows", "quarantined_lines"), counts))

    def match(self) -> None:
        feeds = (
            self._spark.read.parquet(records_path(self.output_dir, feed)).select(
                feed.columns
            )
            for feed in FEEDS
        )
        replace_table(
            reconcile(*feeds, self.tolerance).pairs, f"{self.output_dir}/pairs"
        )

    def write_results(self) -> None:
        pairs = self._stored("pairs")
        sink_result_csv(
            {name: filter_fn(pairs) for name, filter_fn in RESULT_FILTERS.items()},
            self.output_dir,
        )

    def publish_tables(self) -> None:
        pairs = self._stored("pairs")
        tables = {
            name: filter_fn(pairs) for name, filter_fn in RESULT_FILTERS.items()
        } | {"exceptions": self._explained(pairs)}
        sink_audit_tables(tables, self.database, self.audit_dir)

    def summarize(self) -> None:
        pairs = self._stored("pairs")
        sink_summary_json(
            with_breakdown(summarize_reconciliation(pairs), self._explained(pairs)),
            f"{self.output_dir}/summary",
        )

    def report(self) -> None:
        summary = read_summary_json(self._spark, f"{self.output_dir}/summary")
        replace_table(build_report_rows(summary), f"{self.output_dir}/report")

    @property
    def _spark(self) -> SparkSession:
        return self.processor_lines.sparkSession

    def _stored(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self.output_dir}/{name}")

    def _explained(self, pairs: DataFrame) -> DataFrame:
        return exception_reasons(
            exceptions(pairs), self.tolerance.amount, self.tolerance.days
        )


def read_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the report of a :class:`ResumableRun`, raising :class:`UnfinishedRunError` if the run is incomplete."""
    if RunLog(spark, f"{output_dir}/log").facts("report") is None:
        raise UnfinishedRunError(f"the run in {output_dir} has not finished")
    return spark.read.parquet(f"{output_dir}/report")


def union_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union all results, adding a ``result`` column that identifies each row's source."""
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias("result"), "*") for name, df in results.items()),
    )


def reconcile_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    database: str | None = None,
) -> DataFrame:
    """Reconcile the delivered CSV files, write four result folders and a summary, and return every written row."""
    lines = (read_delivered_lines(spark, data_dir, feed) for feed in FEEDS)
    return union_results(
        reconcile_deliveries(
            *lines, resolve_output_folder(spark, output_dir, "run"), tolerance, database
        )
    )


def reconcile_sender_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    date_formats: Sequence[str] = NAMED_DATE_FORMATS,
    extra_columns: Sequence[str] = ("mandate_id", "memo"),
) -> DataFrame:
    """Reconcile files with sender-specific date formats and columns, failing if a feed is unusable.

    Writes all extra source columns and a ``quarantine_counts`` table. Returns the pair table read back
    from storage, with each feed's ``extra_columns`` appended (null if the feed lacks the column).
    """
    folder = resolve_output_folder(spark, output_dir, "run")
    lines = (read_delivered_lines(spark, data_dir, feed) for feed in FEEDS)
    options = {
        "date_formats": date_formats,
        "carry_extras": True,
        "require_usable": True,
    }
    results = reconcile_deliveries(*lines, folder, tolerance, **options)
    replace_table(
        quarantine_counts(spark.read.parquet(f"{folder}/quarantine")),
        f"{folder}/quarantine_counts",
    )

    pairs = results["matched"].union(results["exceptions"])
    standard_columns = []
    extra_exprs = []
    for feed in FEEDS:
        feed_columns = get_feed_columns(pairs, feed)
        standard_columns += [*feed_columns[: len(feed.columns)], feed_columns[-1]]
        for name in extra_columns:
            candidates = (
                col(quoted(variant))
                for variant in (name + feed.suffix, name)
                if variant in feed_columns
            )
            extra_exprs.append(
                next(candidates, lit(None).cast("string")).alias(name + feed.suffix)
            )
    return pairs.select(*standard_columns, "_merge", "match_flag", *extra_exprs)


def reconcile_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    database: str = "tieout_deliveries",
) -> DataFrame:
    """Run or resume the full pipeline on the delivered CSV files and return its report."""
    lines = (read_delivered_lines(spark, data_dir, feed) for feed in FEEDS)
    folder = resolve_output_folder(spark, output_dir, "run")
    audit_dir = output_dir and f"{output_dir}/audit"
    return ResumableRun(
        *lines, data_dir, folder, database, tolerance, audit_dir
    ).finish()


def _load_feeds(
    processor_lines: DataFrame, ledger_lines: DataFrame, output_dir: str
) -> list[DataFrame]:
    def load_feed(lines: DataFrame, feed: Feed) -> DataFrame:
        return Delivery(lines, feed).load(output_dir).select(feed.columns)

    load_tasks = (
        partial(load_feed, lines, feed)
        for lines, feed in zip((processor_lines, ledger_lines), FEEDS)
    )
    return run_concurrently(processor_lines.sparkSession, *load_tasks)
