"""Test that stream joins over long histories keep state in Parquet tables and match the state store's results."""

import pytest

from tests.support import (
    TABLE_SCHEMAS,
    assert_same_table,
    at,
    to_multiset,
    frame,
    payment,
    posting,
    query_duckdb,
    write_data_folder,
)
from tieout import PROCESSOR
from tieout.expected_sql import get_expected_sql
from tieout.streaming import plans
from tieout.streaming.sinks import (
    append_with_parquet_state,
    read_appended,
    read_late_rows,
)


@pytest.fixture
def history(tmp_path) -> str:
    """Write three weeks of payments whose postings arrive on and just outside the join window boundaries."""
    cases = [
        (day, lag)
        for day in (0, 6, 13, 20)
        for lag in (-721, -720, -169, -168, 0, 72, 73, 168, 169)
    ]
    payments = [
        payment(f"T{n}", received_at=at(day)) for n, (day, _) in enumerate(cases)
    ]
    postings = [
        posting(f"T{n}", received_at=at(day, hours=lag))
        for n, (day, lag) in enumerate(cases)
    ]
    payments = [*payments, *payments[::4], payment(None)]
    postings = [*postings, *postings[::5], posting(None)]
    return write_data_folder(
        tmp_path / "data", processor_transactions=payments, ledger_postings=postings
    )


@pytest.mark.parametrize("job", [plans.stream_id_match, plans.stream_overdue_payments])
def test_long_history_runs_without_state_store_and_resumes_from_checkpoint(
    hot_spark, history, tmp_path, job
):
    expected = query_duckdb(history, get_expected_sql(job))
    output_dir = tmp_path / "out"
    assert_same_table(job(hot_spark, history, str(output_dir)).toArrow(), expected)
    (query_dir,) = output_dir.iterdir()
    assert not list(query_dir.glob("checkpoint/state/*"))
    last_commit = max(
        query_dir.glob("checkpoint/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    assert_same_table(job(hot_spark, history, str(output_dir)).toArrow(), expected)
    assert last_commit.exists()


def test_evicts_expired_state_and_reports_late_rows(spark, tmp_path):
    tables = ("processor_transactions", "ledger_postings")
    output_dir = str(tmp_path / "seen")
    for days in ([10], [20], [1, 21]):
        for table, build_record in zip(tables, (payment, posting)):
            df = frame(
                spark,
                [build_record(f"T{day}", received_at=at(day)) for day in days],
                table,
            )
            df.write.parquet(str(tmp_path / table), mode="append")
        streams = [
            spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(str(tmp_path / table))
            for table in tables
        ]
        append_with_parquet_state(
            lambda batch: batch.held[0], streams, output_dir, 48, "3 days"
        ).awaitTermination()
    assert to_multiset(read_appended(spark, output_dir).select("txn_id")) == {
        ("T10",): 1,
        ("T20",): 1,
    }
    assert to_multiset(
        read_late_rows(spark, output_dir, PROCESSOR).select("txn_id")
    ) == {("T1",): 1}
