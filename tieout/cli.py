"""Command-line interface. See ``python -m tieout --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import tieout
from tieout.feeds import DEFAULT_TOLERANCE, PROCESSOR, MissingColumnsError, Tolerance
from tieout.operators.faults import DEFAULT_FAULTS, FaultPlan
from tieout.operators.summary import SUMMARY_METRICS
from tieout.plans.control_tests import write_control_feeds
from tieout.plans.csv_run import reconcile_deliveries
from tieout.session import build_session
from tieout.sources.csv_files import read_lines, read_multiline_records
from tieout.sources.deliveries import Delivery, quarantine_counts
from tieout.sources.storage import replace_table
from tieout.sources.summaries import build_report_rows, read_summary_json
from tieout.sources.tables import union_feeds

_MAX_DISPLAY_ROWS = 30


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the runnable jobs by name: the public functions in the job modules that accept ``data_dir``."""
    packages = (
        importlib.import_module(f"tieout.{name}")
        for name in ("plans", "models", "streaming")
    )
    modules = (
        info.name
        for package in packages
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        if {"plans", "models"} & set(module.split("."))
        for name, function in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        if function.__module__ == module
        and name[0] != "_"
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.command(spark or build_session(), options).show(
            _MAX_DISPLAY_ROWS, truncate=60
        )
    except MissingColumnsError as error:
        raise SystemExit(str(error)) from error


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    reader = read_multiline_records if options.multiline else read_lines
    raw_feeds = reader(spark, options.processor), reader(spark, options.ledger)
    read_options = {
        "date_formats": options.date_format,
        "carry_extras": options.extra_columns,
        "require_usable": True,
    }
    reconcile_deliveries(
        *raw_feeds,
        options.output,
        _build_tolerance(options),
        options.database,
        **read_options,
    )
    quarantine_counts(spark.read.parquet(f"{options.output}/quarantine")).orderBy(
        "feed", "reason"
    ).show()
    return read_summary_json(spark, f"{options.output}/summary").select(
        *SUMMARY_METRICS
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return build_report_rows(read_summary_json(spark, options.summary))


def _control_feeds(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    delivery = Delivery(read_lines(spark, options.processor), PROCESSOR)
    delivery.require_usable()
    payments = delivery.load(options.output)
    control_feeds = write_control_feeds(
        payments, options.output, FaultPlan(ledger_seed=options.seed)
    )
    return union_feeds(df.selectExpr("count(*) AS records") for df in control_feeds)


def _job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = find_jobs()[options.name]
    job_params = inspect.signature(job).parameters
    job_kwargs = {"output_dir": options.output, "tolerance": _build_tolerance(options)}
    if "tolerance" not in job_params and job_kwargs["tolerance"] != DEFAULT_TOLERANCE:
        raise SystemExit(f"{options.name} takes no tolerances")
    result_df = job(
        spark,
        options.data,
        **{name: value for name, value in job_kwargs.items() if name in job_params},
    )
    return (
        replace_table(result_df, f"{options.output}/result")
        if options.output
        else result_df
    )


def _build_tolerance(options: argparse.Namespace) -> Tolerance:
    return Tolerance(options.amount_tolerance, options.date_window)


def _build_parser() -> argparse.ArgumentParser:
    tolerance_parser = argparse.ArgumentParser(add_help=False)
    tolerance_parser.add_argument(
        "--amount-tolerance",
        type=float,
        default=DEFAULT_TOLERANCE.amount,
        help="in major units",
    )
    tolerance_parser.add_argument(
        "--date-window",
        type=int,
        default=DEFAULT_TOLERANCE.days,
        help="in whole 24-hour periods",
    )

    parser = argparse.ArgumentParser(prog="tieout", description=tieout.__doc__)
    subparsers = parser.add_subparsers(required=True)

    reconcile_parser = subparsers.add_parser(
        "reconcile", parents=[tolerance_parser], help="reconcile two CSV feeds"
    )
    reconcile_parser.add_argument(
        "processor", help="a CSV file of payments, or a folder of them"
    )
    reconcile_parser.add_argument(
        "ledger", help="a CSV file of postings, or a folder of them"
    )
    reconcile_parser.add_argument(
        "output", help="the folder for results, summary and quarantine"
    )
    reconcile_parser.add_argument(
        "--database", help="also replace the audit tables in this catalog database"
    )
    reconcile_parser.add_argument(
        "--extra-columns",
        action="store_true",
        help="carry all other columns into the results",
    )
    reconcile_parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="such as MM/dd/yyyy; repeatable",
    )
    reconcile_parser.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )
    reconcile_parser.set_defaults(command=_reconcile)

    report_parser = subparsers.add_parser(
        "report", help="show the report of a written summary"
    )
    report_parser.add_argument(
        "summary", help="a JSON summary, or the folder that holds it"
    )
    report_parser.set_defaults(command=_report)

    control_parser = subparsers.add_parser(
        "control-feeds",
        help="turn a CSV payment feed into test feeds with planted faults",
    )
    control_parser.add_argument(
        "processor", help="a CSV file of payments, or a folder of them"
    )
    control_parser.add_argument("output", help="the folder for the two test feeds")
    control_parser.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_FAULTS.ledger_seed,
        help="for lags, accounts and drift",
    )
    control_parser.set_defaults(command=_control_feeds)

    job_parser = subparsers.add_parser(
        "job",
        parents=[tolerance_parser],
        help="run any job on a folder of Parquet tables",
    )
    job_parser.add_argument(
        "name", choices=sorted(find_jobs()), metavar="name", help="one of: %(choices)s"
    )
    job_parser.add_argument("data", help="the data folder")
    job_parser.add_argument(
        "--output",
        help="keep what the job stores here, and its returned rows under result/",
    )
    job_parser.set_defaults(command=_job)
    return parser
