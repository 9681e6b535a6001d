"""Stateful jobs produce the same result after a crash, a retry, or out-of-order delivery."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_table,
    at,
    to_multiset,
    feeds,
    frame,
    payment,
    posting,
    query_duckdb,
    runs,
    write_data_folder,
)
from tieout import LEDGER, PROCESSOR, reconcile
from tieout.expected_sql import get_expected_sql, build_statement
from tieout.incremental import IncrementalReconciliation
from tieout.operators.corrections import StoredLedger
from tieout.plans import changes
from tieout.sources import storage
from tieout.sources.audit_tables import count_audit_rows
from tieout.sources.run_log import ConflictingRunError
from tieout.sources.tables import read_feeds, read_table
from tieout.sources.upsert_table import UpsertTable


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture
def stop_before_logging(monkeypatch):
    """Crash once per registered path, after the step has run but before its log entry is written."""
    crash_paths = set()
    create_file = storage.create_file

    def create_file_or_crash(spark, path, text=""):
        if path in crash_paths:
            crash_paths.remove(path)
            raise SimulatedCrash
        create_file(spark, path, text)

    monkeypatch.setattr(storage, "create_file", create_file_or_crash)
    return crash_paths


def test_increments_recover_from_crash_and_are_idempotent(
    spark, tmp_path, stop_before_logging
):
    first = [payment("T1"), payment("T2", 2.0), payment("T3", 3.0)], [
        posting("T1"),
        posting("X9", 2.0),
    ]
    second = [payment("T1")], [posting("T3", 3.0), posting("X1", 2.0, at(1))]
    store = IncrementalReconciliation(spark, str(tmp_path))
    store.apply("first", *feeds(spark, *first))
    pairs_before_crash = to_multiset(store.pairs())

    stop_before_logging.add(f"{tmp_path}/finished/second.json")
    with pytest.raises(SimulatedCrash):
        store.apply("second", *feeds(spark, *second))
    assert to_multiset(store.pairs()) == pairs_before_crash
    with pytest.raises(ConflictingRunError):
        store.apply("third", *feeds(spark, [], []))

    store = IncrementalReconciliation(spark, str(tmp_path))
    for name, increment in [("first", first), ("second", second), ("second", second)]:
        store.apply(name, *feeds(spark, *increment))
    assert to_multiset(store.pairs()) == to_multiset(
        reconcile(*feeds(spark, first[0] + second[0], first[1] + second[1])).pairs
    )
    assert store.history().count() == 2


def test_rejects_late_row_in_processed_month(spark, tmp_path):
    def run_job(name, postings):
        data_dir = write_data_folder(
            tmp_path / name,
            processor_transactions=[payment()],
            ledger_postings=postings,
        )
        return changes.reconcile_incrementally(spark, data_dir, str(tmp_path / "store"))

    run_job("before", [])
    with pytest.raises(ConflictingRunError):
        run_job("after", [posting()])


def test_small_increment_writes_only_affected_rows_and_preserves_extra_columns(
    spark, tmp_path
):
    def make_records(feed, prefix, start, end):
        exprs = (
            f"concat('{prefix}', 500000 + id)",
            "concat('U', id)",
            "1D",
            "'USD'",
            "TIMESTAMP_NTZ '2026-02-10'",
        )
        columns = [*feed.required, "memo", f"own{feed.suffix}"]
        return spark.range(start, end).selectExpr(*exprs, "id", "-id").toDF(*columns)

    payments = make_records(PROCESSOR, "T", 0, 100_000)
    postings = make_records(LEDGER, "T", 0, 5).union(make_records(LEDGER, "X", 5, 10))
    store = IncrementalReconciliation(spark, str(tmp_path))
    store.apply("first", payments, postings.limit(0))
    assert store.apply("second", payments.limit(0), postings)["matched_rows"] == 10
    for table in ("id_groups", "open_items", "pairs"):
        assert pq.read_table(tmp_path / table / "changes/0000000001").num_rows <= 15
    assert_same_table(
        store.pairs().toArrow(), reconcile(payments, postings).pairs.toArrow()
    )


@pytest.mark.parametrize("key, version", [(5, 2), (305, 3)])
def test_lookup_prunes_files_by_key(spark, tmp_path, key, version):
    table = UpsertTable(spark, str(tmp_path), ["id"], fold_every=2, cluster="id DIV 10")
    for batch_id in range(4):
        table.merge_batch(batch_id, spark.range(100 * batch_id, 100 * batch_id + 100))
    version_files = tmp_path.glob(f"*/{version:010d}/*/*.parquet")
    (matching_file,) = (
        file for file in version_files if key in pq.read_table(file)["id"].to_pylist()
    )
    # Deliberately corrupt every other file so that the lookup fails if it opens one.
    for file in set(tmp_path.rglob("*.parquet")) - {matching_file}:
        file.write_bytes(b"damaged")
    assert to_multiset(table.lookup(spark.range(key, key + 1))) == {(key,): 1}


def test_lookup_needs_no_index_and_evaluates_keys_lazily(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], cluster="id DIV 10")
    table.merge_batch(0, spark.range(1000))
    assert {folder.name for folder in tmp_path.iterdir()} == {"changes", "log"}
    assert table.lookup(
        spark.range(1).filter("assert_true(id < 0) IS NULL")
    ).columns == ["id"]


def test_lookup_reads_versions_with_different_or_no_bucketing(spark, tmp_path):
    layouts = [{}, {"cluster": "id DIV 10", "buckets": 3}, {"cluster": "id DIV 10"}]
    for version, layout in enumerate(layouts):
        table = UpsertTable(spark, str(tmp_path), ["id"], **layout)
        table.merge_batch(
            version,
            spark.range(100 * version, 300).selectExpr("id", f"{version} AS version"),
        )
    assert to_multiset(table.lookup(spark.range(5, 300, 100))) == {
        (5, 0): 1,
        (105, 1): 1,
        (205, 2): 1,
    }


@runs(changes.reconcile_incrementally, "odd")
def test_incremental_pairs_match_full_reconciliation(outcome, spark):
    stored_pairs = IncrementalReconciliation(spark, outcome.output_dir).pairs()
    assert_same_table(
        stored_pairs.toArrow(), outcome.sql(build_statement("reconcile_feeds"))
    )


def test_corrections_are_order_independent_and_idempotent(
    spark, data, tmp_path, stop_before_logging
):
    corrections = read_table(spark, data["odd"], "ledger_corrections")
    latest_corrections = corrections.filter("day(changed_at) = 12")
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.create(read_feeds(spark, data["odd"])[1])
    stop_before_logging.add(f"{tmp_path}/ledger/log/0000000001.json")
    with pytest.raises(SimulatedCrash):
        ledger.merge(latest_corrections)
    assert ledger.read().filter("change_id IS NOT NULL").isEmpty()

    for batch_df in (
        latest_corrections,
        corrections.exceptAll(latest_corrections),
        latest_corrections,
    ):
        ledger.merge(batch_df)
    assert_same_table(
        ledger.read().toArrow(),
        query_duckdb(data["odd"], get_expected_sql(changes.apply_ledger_corrections)),
    )
    quarantined_ids = ledger.quarantine.read().select("change_id")
    invalid_ids = corrections.filter(
        "entry_id IS NULL OR change_type = 'UPSERT'"
    ).select("change_id")
    assert to_multiset(quarantined_ids) == to_multiset(invalid_ids.distinct())


def test_upsert_table_compaction_preserves_contents(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), ["key"], deleted="value < 0", fold_every=2
    )
    versions = [
        [("a", 1), ("a", 2), (None, 3), ("b", 4)],
        [(None, 5)],
        [("b", -1), ("c", 6)],
        [("a", 7)],
    ]
    for version, rows in enumerate(versions):
        batch = [{"key": key, "value": value} for key, value in rows]
        table.merge_batch(version, frame(spark, batch, "key string, value int"))
    assert to_multiset(table.read()) == {("a", 7): 1, (None, 5): 1, ("c", 6): 1}
    assert to_multiset(table.read(as_of=1)) == {
        ("a", 1): 1,
        ("a", 2): 1,
        (None, 5): 1,
        ("b", 4): 1,
    }
    assert {int(Path(file).parent.name) for file in table.read().inputFiles()} == {2, 3}
