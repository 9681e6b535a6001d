"""Streaming jobs run in micro-batches, keep their state bounded, and replay batches idempotently."""

from pathlib import Path

import pytest

from tests.odd_rows import PROCESSOR_HEADER
from tests.support import (
    TABLE_SCHEMAS,
    assert_same_table,
    at,
    to_multiset,
    frame,
    payment,
    posting,
    runs,
    write_data_folder,
)
from tieout import LEDGER, PROCESSOR, Tolerance
from tieout.expected_sql import get_expected_sql
from tieout.streaming import operators, plans
from tieout.streaming.sinks import (
    StreamOptions,
    append_with_late_rows,
    ingest_files,
    read_appended,
    read_late_rows,
)

STREAMING_JOBS = [
    plans.stream_ingest_csv,
    plans.stream_drop_resent_payments,
    plans.stream_id_match,
    plans.stream_overdue_payments,
    plans.stream_control_totals,
    plans.stream_id_status,
]


def list_commit_files(outcome) -> list[Path]:
    return sorted(
        Path(outcome.output_dir).glob("*/checkpoint/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )


@runs(STREAMING_JOBS, "odd")
def test_replaying_uncommitted_batch_does_not_duplicate_rows(outcome):
    assert len(list_commit_files(outcome)) >= plans.NUM_DELIVERIES
    last_commit = list_commit_files(outcome)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    resumed_df = outcome.job(
        outcome.frame.sparkSession, outcome.data_dir, outcome.output_dir
    )
    assert last_commit.exists()
    assert_same_table(resumed_df.toArrow(), outcome.sql(get_expected_sql(outcome.job)))


@runs(plans.stream_overdue_payments, "odd")
def test_alerts_are_emitted_during_stream_and_in_closing_batch(outcome, spark):
    alerts = spark.read.parquet(f"{outcome.output_dir}/overdue_payments/rows")
    assert (
        0
        < alerts.filter("batch != 'closing'").count()
        < alerts.count()
        == len(outcome.rows)
    )


@runs(plans.stream_id_match, "odd")
def test_state_file_on_mounted_storage_has_exactly_one_checksum(outcome):
    state_files = list(Path(outcome.output_dir).glob("*/checkpoint/state/**/*.delta"))
    assert state_files
    for state_file in state_files:
        assert state_file.with_name(f".{state_file.name}.crc").exists()
        assert not state_file.with_name(f"{state_file.name}.crc").exists()


def test_payment_joins_one_row_per_day_despite_duplicate_posting_ids(
    spark, monkeypatch
):
    def make_events(*columns):
        received_at_expr = (
            "TIMESTAMP_NTZ '2026-02-10' + id * INTERVAL 1 MINUTE AS received_at"
        )
        return spark.range(2000).selectExpr(*columns, received_at_expr)

    def spy_on_join(payments, *args):
        joins_by_session[payments.sparkSession] = original_join(payments, *args)
        return joins_by_session[payments.sparkSession]

    joins_by_session = {}
    original_join = operators._join_on_arrival
    monkeypatch.setattr(operators, "_join_on_arrival", spy_on_join)
    payments = make_events("'T1' AS txn_id", "'U1' AS user_id", "'Shop' AS merchant")
    assert operators.overdue_payments(
        payments, make_events("'T1' AS external_id"), 72, 720
    ).isEmpty()
    assert joins_by_session[spark].count() == 2000 * 2


def test_expired_rows_are_evicted_from_join_state_each_batch(spark, tmp_path):
    payments = [payment(f"T{day}", received_at=at(day)) for day in range(15)]
    postings = [posting(f"T{day}", received_at=at(day)) for day in range(15)]
    data_dir = write_data_folder(
        tmp_path / "data", processor_transactions=payments, ledger_postings=postings
    )
    assert (
        plans.stream_id_match(spark, data_dir, str(tmp_path), within_hours=48).count()
        == 15
    )
    checkpoint = tmp_path / "id_pairs/checkpoint"
    state_sizes = []
    for batch_id in range(len(list(checkpoint.glob("commits/[0-9]*")))):
        state_sizes.append(
            spark.read.load(
                str(checkpoint), format="statestore", joinSide="left", batchId=batch_id
            ).count()
        )
    assert len(state_sizes) >= 8 and max(state_sizes) <= 5 and state_sizes[-1] <= 3


def test_rows_behind_the_watermark_are_reported(spark, tmp_path):
    tables = ("processor_transactions", "ledger_postings")
    output_dir = str(tmp_path / "pairs")
    for days in ([10], [11], [1, 9, 12]):
        for table, make_record in zip(tables, (payment, posting)):
            batch_df = frame(
                spark,
                [make_record(f"T{day}", received_at=at(day)) for day in days],
                table,
            )
            batch_df.write.parquet(str(tmp_path / table), mode="append")
        streams = [
            spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(str(tmp_path / table))
            for table in tables
        ]
        pairs = operators.join_streams_by_id(
            *streams, Tolerance(), 168, disorder="3 days"
        )
        append_with_late_rows(
            pairs, streams, output_dir, StreamOptions(state_on_disk=False)
        ).awaitTermination()
    assert sorted(row.txn_id for row in read_appended(spark, output_dir).collect()) == [
        "T10",
        "T11",
        "T12",
        "T9",
    ]
    for feed in (PROCESSOR, LEDGER):
        assert to_multiset(
            read_late_rows(spark, output_dir, feed).select(feed.id_column)
        ) == {("T1",): 1}


@pytest.mark.parametrize("deliveries", [0, -1])
def test_replay_rejects_non_positive_delivery_count(spark, data, deliveries):
    with pytest.raises(ValueError):
        plans.stream_control_totals(spark, data["empty"], deliveries=deliveries)


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    table_path = str(tmp_path / "table")
    landing_dir.mkdir()
    file_batches = [
        {"a.csv": f'{PROCESSOR_HEADER}\nT1,U1,Shop,1.5,USD,,2026-04-17,ok\n"broken\n'},
        {
            "b.csv": "amount,txn_id,user_id,currency,settled_at\n\n2.5,T2\n",
            "c.csv": "txn_id\nT3\n",
        },
        {},
    ]
    for files in file_batches:
        for name, text in files.items():
            (landing_dir / name).write_text(text)
        ingest_files(spark, str(landing_dir), PROCESSOR, table_path).awaitTermination()
    records = read_appended(spark, table_path).select("line_no", "txn_id", "amount")
    assert to_multiset(records) == {(2, "T1", 1.5): 1, (3, "T2", 2.5): 1}
    reasons = to_multiset(
        spark.read.parquet(f"{table_path}/quarantine").select("reason")
    )
    assert reasons == {
        ("broken_quoting",): 1,
        ("rejected_header",): 1,
        ("rejected",): 1,
    }
