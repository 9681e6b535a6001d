"""Test that each estimate is within its stated error bound of the exact value."""

import math
from collections import defaultdict

import pytest

from tests.support import at, to_multiset, payment, posting, runs, write_data_folder
from tieout.operators.quantiles import approx_quantiles
from tieout.plans import estimates

DATASETS = ("odd", "medium", "empty")


def assert_near_rank(estimate: float, sorted_values: list[float], rank: float) -> None:
    count = len(sorted_values)
    low = math.floor((rank - 0.005) * count)
    high = math.ceil((rank + 0.005) * count)
    assert (
        sorted_values[max(low, 1) - 1]
        <= estimate
        <= sorted_values[min(high, count) - 1]
    )


@runs(estimates.approx_exception_users, *DATASETS)
def test_distinct_users_per_exception_type(outcome):
    exact_sql = """SELECT exception_type, month, count(*) AS n, count(DISTINCT user_id) AS users
               FROM (SELECT *, date_trunc('month', event_at)::DATE AS month FROM typed_exceptions)
               WHERE user_id IS NOT NULL AND month IS NOT NULL GROUP BY exception_type, ROLLUP (month)"""
    expected = {
        row[:3]: row[3]
        for row in to_multiset(outcome.sql(exact_sql, "typed_exceptions"))
    }
    estimated = {row[:3]: row[3] for row in to_multiset(outcome.table)}
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)


@runs(estimates.approx_lag_quantiles, *DATASETS)
def test_lag_quantiles(outcome):
    exact_sql = """SELECT merchant, (epoch_us(posting_date) - epoch_us(settled_at)) / 3600000000 AS lag
               FROM processor_transactions JOIN ledger_postings ON txn_id = external_id
               WHERE merchant IS NOT NULL AND lag IS NOT NULL ORDER BY lag"""
    lags = defaultdict(list)
    for row in outcome.sql(exact_sql).to_pylist():
        lags[row["merchant"]].append(row["lag"])
        lags[None].append(row["lag"])
    assert to_multiset(outcome.table.select(["merchant", "pairs"])) == {
        (name, len(values)): 1 for name, values in lags.items()
    }
    for row in outcome.rows:
        for percentile in (50, 90, 99):
            assert_near_rank(
                row[f"p{percentile}_hours"], lags[row["merchant"]], percentile / 100
            )


@pytest.mark.parametrize(
    "paid, booked", [(400, 400), (401, 401), (900, 700), (150, 3_500)]
)
def test_lag_quantiles_with_hot_key_in_both_feeds(spark, tmp_path, paid, booked):
    settled_hours = [hour**2 % 997 for hour in range(paid)]
    posted_hours = [hour**3 % 2003 for hour in range(booked)]
    payments = [
        payment(settled_at=at(hours=hour), merchant="AB"[hour % 9 == 0])
        for hour in settled_hours
    ]
    postings = [posting(posting_date=at(hours=hour)) for hour in posted_hours]
    data_dir = write_data_folder(
        tmp_path, processor_transactions=payments, ledger_postings=postings
    )
    rows = estimates.approx_lag_quantiles(spark, data_dir).collect()
    assert {row.merchant for row in rows} == {"A", "B", None}
    for row in rows:
        starts = [
            hour
            for hour in settled_hours
            if row.merchant in (None, "AB"[hour % 9 == 0])
        ]
        lags = sorted(end - start for start in starts for end in posted_hours)
        assert row.pairs == len(lags)
        for percentile in (50, 90, 99):
            assert_near_rank(row[f"p{percentile}_hours"], lags, percentile / 100)


def test_weights_count_as_repeated_observations(spark):
    weight_expr = "IF(id > 50000, 1 + id % 13, 1) AS weight"
    df = spark.range(60_000).selectExpr(
        "'a' AS key", "double(id) AS value", weight_expr
    )
    observations = [
        value
        for value in range(60_000)
        for _ in range(1 + value % 13 if value > 50_000 else 1)
    ]
    for row in approx_quantiles(df, "key", {"low": 0.1, "high": 0.9}).collect():
        assert row.observations == len(observations)
        assert_near_rank(row.low, observations, 0.1)
        assert_near_rank(row.high, observations, 0.9)


@runs(estimates.approx_hot_keys, *DATASETS)
def test_hot_keys(outcome):
    records = outcome.sql("FROM records", "records").to_pylist()
    reported = {row[:3]: row[3:] for row in to_multiset(outcome.table)}
    for feed, id_column in {"processor": "txn_id", "ledger": "external_id"}.items():
        rows = [row for row in records if row["feed"] == feed]
        counts = defaultdict(int)
        for row in rows:
            keys = {
                id_column: row["record_id"],
                "user_id": row["user_id"],
                "merchant": row["merchant"],
            }
            for name, value in keys.items():
                counts[feed, name, value] += value is not None
        for key, count in counts.items():
            if key in reported:
                estimate, feed_rows = reported.pop(key)
                assert feed_rows == len(rows)
                assert (
                    count >= 0.001 * feed_rows
                    and abs(estimate - count) <= 0.0005 * feed_rows
                )
            else:
                assert count < 0.002 * len(rows)
    assert not reported


@runs(estimates.approx_id_overlap, *DATASETS)
def test_id_overlap(outcome):
    records = to_multiset(
        outcome.sql(
            "SELECT feed, record_id FROM records WHERE record_id IS NOT NULL", "records"
        )
    )
    processor_ids, ledger_ids = (
        {record_id for feed, record_id in records if feed == name}
        for name in ("processor", "ledger")
    )
    (estimated,) = to_multiset(outcome.table)
    assert estimated[:3] == pytest.approx(
        [len(processor_ids), len(ledger_ids), len(processor_ids | ledger_ids)], rel=0.02
    )
    overlap_counts = [
        len(processor_ids & ledger_ids),
        len(processor_ids - ledger_ids),
        len(ledger_ids - processor_ids),
    ]
    assert estimated[3:] == pytest.approx(
        overlap_counts, abs=0.02 * len(processor_ids | ledger_ids)
    )


@runs(estimates.estimate_match_rate, "odd", "medium")
def test_sampled_match_rate(outcome):
    exact_sql = """SELECT count(*), avg((status = 'matched')::INT) FROM (
                 FROM id_states QUALIFY received_at = max(received_at) OVER (PARTITION BY record_id))
               WHERE payments > 0"""
    ((n_ids, rate),) = to_multiset(outcome.sql(exact_sql, "id_states"))
    ((n_sampled, n_matched, estimate, standard_error),) = to_multiset(outcome.table)
    assert abs(n_sampled - 0.05 * n_ids) <= 5 * math.sqrt(n_ids * 0.05 * 0.95)
    assert (
        estimate
        == n_matched / n_sampled
        == pytest.approx(rate, abs=4 * math.sqrt(rate * (1 - rate) / n_sampled))
    )
    assert standard_error == pytest.approx(
        math.sqrt(estimate * (1 - estimate) / n_sampled)
    )


@runs(estimates.estimate_match_rate, "empty")
def test_empty_sample_returns_null_match_rate(outcome):
    assert to_multiset(outcome.table) == {(0, 0, None, None): 1}
