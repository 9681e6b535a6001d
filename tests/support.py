"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tieout import LEDGER, PROCESSOR
from tieout.expected_sql import build_statement

START = datetime(2026, 2, 10)

_RECORDING_CONF_KEY = "spark.tieout.test.recording"
_recorded_plans: dict[str, list[str]] = {}

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
}
_CSV_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "processor_transactions": f"{PROCESSOR.ddl}, received_at timestamp_ntz",
    "ledger_postings": f"{LEDGER.ddl}, received_at timestamp_ntz",
    "processor_csv_lines": _CSV_LINES_SCHEMA,
    "ledger_csv_lines": _CSV_LINES_SCHEMA,
    "ledger_corrections": f"change_id bigint, changed_at timestamp_ntz, change_type string, {LEDGER.ddl}",
    "match_reviews": "review_id bigint, txn_id string, entry_id string, opened_at timestamp_ntz, same_payment boolean",
    "run_summaries": "run_id bigint, book string, finished_at timestamp_ntz, summary_json string",
    "tolerance_profiles": "profile_name string, amount_tolerance double, date_window int",
    "merchant_terms": "merchant string, profile_name string",
}


@dataclass(frozen=True)
class Outcome:
    """A job's output for one dataset, plus the recorded physical plans for the edge-case ("odd") dataset."""

    job: Callable
    dataset: str
    data_dir: str
    output_dir: str
    frame: DataFrame
    table: pa.Table
    plans: list[str]

    @property
    def rows(self) -> list[dict]:
        return self.table.to_pylist()

    def sql(self, query: str, *cte_names: str) -> pa.Table:
        """Query the job's input tables and ``result`` in DuckDB, with the named ``expected_sql`` statements as CTEs."""
        ctes = ", ".join(f"{name} AS ({build_statement(name)})" for name in cte_names)
        return query_duckdb(
            self.data_dir,
            f"WITH {ctes} {query}" if cte_names else query,
            result=self.table,
        )


def runs(jobs, *datasets: str):
    """Parametrize the ``outcome`` fixture over every combination of the given jobs and datasets."""
    cases = [
        (job, dataset)
        for job in (jobs if isinstance(jobs, list) else [jobs])
        for dataset in datasets
    ]
    return pytest.mark.parametrize(
        "outcome",
        cases,
        indirect=True,
        ids=lambda case: f"{case[0].__name__}-{case[1]}",
    )


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "simple"
    )


@contextmanager
def recorded_plans(session: SparkSession) -> Iterator[list[str]]:
    """Record physical plans for the session's writes and actions in a ``with`` block, in any thread or micro-batch."""
    recording_id = uuid.uuid4().hex
    session.conf.set(_RECORDING_CONF_KEY, recording_id)
    try:
        yield _recorded_plans.setdefault(recording_id, [])
    finally:
        session.conf.unset(_RECORDING_CONF_KEY)


def install_plan_recorder(monkeypatch: pytest.MonkeyPatch) -> None:
    def with_plan_recording(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            if recording_id := df.sparkSession.conf.get(_RECORDING_CONF_KEY, None):
                _recorded_plans[recording_id].append(get_physical_plan(df))
            return action(df)

        return wrapper

    for action in ("collect", "toArrow", "count", "isEmpty"):
        monkeypatch.setattr(
            ClassicDataFrame,
            action,
            with_plan_recording(getattr(ClassicDataFrame, action)),
        )
    for writer in ("write", "writeStream"):
        monkeypatch.setattr(
            ClassicDataFrame,
            writer,
            property(with_plan_recording(getattr(ClassicDataFrame, writer).fget)),
        )


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(days=days, **timedelta_kwargs)


def payment(txn_id="T1", amount=100.0, settled_at=START, **changes) -> dict:
    defaults = {
        "user_id": "U1",
        "merchant": "Shop",
        "currency": "USD",
        "created_at": START,
        "status": "settled",
    }
    return {
        "txn_id": txn_id,
        "amount": amount,
        "settled_at": settled_at,
        "received_at": START,
        **defaults,
        **changes,
    }


def posting(external_id="T1", amount=100.0, posting_date=START, **changes) -> dict:
    defaults = {
        "entry_id": f"L-{external_id}",
        "user_id": "U1",
        "currency": "USD",
        "account": "Cash",
        "status": "posted",
    }
    fields = {
        "external_id": external_id,
        "amount": amount,
        "posting_date": posting_date,
        "received_at": START,
    }
    return {**fields, **defaults, **changes}


def build_line_rows(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def create_arrow_table(rows: list[dict], ddl: str) -> pa.Table:
    fields = (field.split() for field in TABLE_SCHEMAS.get(ddl, ddl).split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    )


def frame(spark, rows: list[dict], ddl: str):
    """Create a DataFrame from ``rows``. ``ddl`` is a DDL schema string or a table name in ``TABLE_SCHEMAS``."""
    return spark.createDataFrame(
        create_arrow_table(rows, ddl), TABLE_SCHEMAS.get(ddl, ddl)
    )


def feeds(spark, payments: list[dict], postings: list[dict]):
    return frame(spark, payments, "processor_transactions"), frame(
        spark, postings, "ledger_postings"
    )


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet and return the path. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, []), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and any extra Arrow tables."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def to_multiset(table) -> Counter:
    """Return the rows of a DataFrame or an Arrow table as a multiset of tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and order, and the same rows in any order."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns differ: {schemas}"
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows: {unexpected[:3]}\n{len(missing)} missing rows: {missing[:3]}"
