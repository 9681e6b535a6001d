"""Tests for derived ledgers, drift injection and fault detection controls."""

import hashlib
import math
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import assert_same_table, to_multiset, runs
from tieout import LEDGER, PROCESSOR, reconcile
from tieout.operators.faults import (
    FaultPlan,
    inject_payment_faults,
    generate_faulty_postings,
    sample_rows,
)
from tieout.plans import control_tests
from tieout.sources.csv_files import read_csv
from tieout.sources.tables import read_feed


def is_sampled(seed: str, key: str | None, fraction: float) -> bool:
    return (
        key is not None
        and int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32
        < fraction
    )


def assert_uniform_distribution(values: list, categories: set) -> None:
    counts = Counter(values)
    probability = 1 / len(categories)
    assert set(counts) == categories
    stddev = math.sqrt(len(values) * probability * (1 - probability))
    assert all(
        abs(count - len(values) * probability) <= 5 * stddev
        for count in counts.values()
    )


@runs(control_tests.derive_postings, "odd", "medium")
def test_derives_one_posting_per_payment(outcome):
    copied_columns = "user_id, amount, currency, settled_at"
    source_sql = "stored_payments WHERE status IS DISTINCT FROM 'missing_test_only'"
    assert_same_table(
        outcome.sql(f"SELECT external_id, {copied_columns}, status FROM result"),
        outcome.sql(
            f"SELECT txn_id AS external_id, {copied_columns}, 'posted' AS status FROM {source_sql}",
            "stored_payments",
        ),
    )
    rows = outcome.rows
    assert all(
        row["entry_id"][0] == "L" and row["entry_id"][1:].isdigit() for row in rows
    )
    assert all(row["posting_date"] is None for row in rows if row["settled_at"] is None)
    lags = [
        row["posting_date"] - row["settled_at"] for row in rows if row["settled_at"]
    ]
    assert_uniform_distribution(lags, {timedelta(0), timedelta(1)})
    assert_uniform_distribution(
        [row["account"] for row in rows], {"Cash", "Clearing", "Fees"}
    )


@runs(control_tests.inject_ledger_drift, "odd", "medium")
def test_drift_modifies_only_flagged_fields(outcome):
    restored_rows, amount_deltas, delays = [], [], []
    for row in outcome.rows:
        for drift_type, rate in {"id": 0.03, "amount": 0.02, "date": 0.03}.items():
            assert row[f"{drift_type}_drift"] == is_sampled(
                f"42-{drift_type}", row["entry_id"], rate
            )
        if row["id_drift"] and row["external_id"] is not None:
            assert row["external_id"].startswith("EXT")
            row["external_id"] = row["external_id"][3:]
        if row["amount_drift"] and row["amount"] is not None:
            delta_by_amount = {
                round((row["original_amount"] + delta) * 100) / 100: delta
                for delta in (-0.03, 0.03, 0.05)
            }
            amount_deltas.append(delta_by_amount[row["amount"]])
            row["amount"] = row["original_amount"]
        if row["date_drift"] and row["posting_date"] is not None:
            delays.append(row["posting_date"] - row["original_posting_date"])
            row["posting_date"] = row["original_posting_date"]
        restored_rows.append(tuple(row[name] for name in LEDGER.columns))
    assert Counter(restored_rows) == to_multiset(
        outcome.sql("FROM stored_postings", "stored_postings").select(LEDGER.columns)
    )
    if outcome.dataset == "medium":
        assert_uniform_distribution(amount_deltas, {-0.03, 0.03, 0.05})
        assert_uniform_distribution(delays, {timedelta(3), timedelta(4), timedelta(5)})


@runs(control_tests.make_control_feeds, "odd", "small", "empty")
def test_control_postings_are_derived_from_control_payments(outcome):
    expected = Counter()
    for row in outcome.sql(
        "FROM plant_processor_faults", "plant_processor_faults"
    ).to_pylist():
        txn_id = row["txn_id"]
        if row["status"] != "missing_test_only":
            external_id = (
                f"EXT{txn_id}" if is_sampled("42-id", txn_id, 0.03) else txn_id
            )
            expected[
                external_id, row["user_id"], row["currency"], "posted"
            ] += 1 + is_sampled("9", txn_id, 0.01)
    assert (
        to_multiset(
            outcome.table.select(["external_id", "user_id", "currency", "status"])
        )
        == expected
    )


@runs(control_tests.control_fault_detection, "odd", "small", "empty")
def test_detection_counts_match_written_feeds(outcome, spark):
    written_feeds = (
        read_csv(spark, f"{outcome.output_dir}/test_{feed.name}", feed.ddl)
        for feed in (PROCESSOR, LEDGER)
    )
    matched_ids = to_multiset(reconcile(*written_feeds).matched.select("txn_id"))
    eligible_payments_sql = """SELECT txn_id, status FROM (FROM stored_payments QUALIFY count(*) OVER (PARTITION BY txn_id) = 1)
                WHERE COLUMNS(['txn_id', 'user_id', 'currency', 'settled_at', 'amount']) IS NOT NULL"""
    payment_faults = {"duplicate_payment": ("7", 0.02), "missing_posting": ("8", 0.02)}
    posting_faults = {
        "id_drift": ("42-id", 0.03),
        "amount_drift": ("42-amount", 0.02),
        "date_drift": ("42-date", 0.03),
        "duplicate_posting": ("9", 0.01),
    }
    id_counts, flagged_counts = Counter(), Counter()
    for txn_id, status in to_multiset(
        outcome.sql(eligible_payments_sql, "stored_payments")
    ):
        is_missing = status == "missing_test_only" or is_sampled("8", txn_id, 0.02)
        candidate_faults = payment_faults | (
            {"missing_posting": ("8", 1.0)} if is_missing else posting_faults
        )
        faults = [
            fault
            for fault, (seed, rate) in candidate_faults.items()
            if is_sampled(seed, txn_id, rate)
        ] or ["none"]
        fault = faults[0] if len(faults) == 1 else "several"
        id_counts[fault] += 1
        flagged_counts[fault] += (txn_id,) not in matched_ids
    fault_types = [*payment_faults, *posting_faults, "several", "none"]
    assert to_multiset(outcome.table) == Counter(
        (fault, id_counts[fault], flagged_counts[fault]) for fault in fault_types
    )
    assert flagged_counts["none"] == 0
    assert all(
        flagged_counts[fault] == id_counts[fault]
        for fault in ("date_drift", "duplicate_payment", "duplicate_posting")
    )


def test_faults_do_not_depend_on_row_order(spark, data):
    plan = FaultPlan(amount_drift_rate=0.5, date_drift_rate=0.5, ledger_seed=1)
    payments = read_feed(spark, data["odd"], PROCESSOR)
    baseline_df, repartitioned_df = (
        generate_faulty_postings(inject_payment_faults(df, plan), plan)
        for df in (payments, payments.repartition(5))
    )
    assert to_multiset(baseline_df) == to_multiset(repartitioned_df)


def test_smaller_sample_is_subset_of_larger_sample(spark, data):
    payments = read_feed(spark, data["odd"], PROCESSOR)
    assert to_multiset(sample_rows(payments, "txn_id", 0.1, 3)) < to_multiset(
        sample_rows(payments, "txn_id", 0.3, 3)
    )
    with pytest.raises(ValueError):
        sample_rows(payments, "txn_id", 1.5, 3)
