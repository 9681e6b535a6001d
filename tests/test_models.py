"""Tests for the ML jobs, using holdout metrics and reference calculations."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    at,
    to_multiset,
    feeds,
    frame,
    payment,
    posting,
    runs,
    write_data_folder,
)
from tieout import reconcile
from tieout.functions.columns import alias_columns
from tieout.models import break_patterns, pair_matching, payment_forecasts
from tieout.models.training import (
    HOLDOUT_START,
    fit_classifier,
    fit_regressor,
    with_probability,
    with_prediction,
)
from tieout.plans.steps import tagged_payments

RATE_COLUMNS = ["unposted_rate", "rekeyed_rate", "late_rate", "drift_rate"]


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@runs(pair_matching.learn_pair_matcher, "odd", "medium", "empty")
def test_every_holdout_review_is_scored(outcome):
    expected = outcome.sql(
        "SELECT review_id, txn_id, entry_id FROM match_reviews WHERE opened_at >= '2026-03-01'"
    )
    assert_same_table(outcome.table.select(range(3)), expected)
    assert all(
        0 <= row["score"] <= 1 and row["predicted_same"] == (row["score"] >= 0.5)
        for row in outcome.rows
    )


@runs(pair_matching.learn_pair_matcher, "medium")
def test_pair_scores_meet_holdout_auc_threshold(outcome):
    labeled = outcome.sql(
        "FROM result JOIN match_reviews USING (review_id) WHERE same_payment IS NOT NULL"
    ).to_pandas()
    assert roc_auc(labeled.score, labeled.same_payment) >= 0.90


@runs(pair_matching.learn_pair_matcher, "odd")
def test_holdout_labels_do_not_leak_into_scores(outcome, spark, tmp_path):
    tables = generate_edge_case_tables()
    for review in tables["match_reviews"]:
        if review["opened_at"] >= HOLDOUT_START:
            review["same_payment"] = not review["same_payment"]
    assert to_multiset(
        pair_matching.learn_pair_matcher(spark, write_data_folder(tmp_path, **tables))
    ) == to_multiset(outcome.table)


def test_predictions_fall_back_to_defaults_without_usable_training_data(
    spark, tmp_path
):
    review = {"txn_id": "T1", "entry_id": "L1", "same_payment": True}
    data_dir = write_data_folder(
        tmp_path,
        processor_transactions=[payment(settled_at=at(30), created_at=at(30))],
        ledger_postings=[posting(posting_date=at(31))],
        match_reviews=[
            {**review, "review_id": review_id, "opened_at": at(30 * review_id)}
            for review_id in range(2)
        ],
    )
    assert to_multiset(pair_matching.learn_pair_matcher(spark, data_dir)) == {
        (1, "T1", "L1", 0.5, True): 1
    }
    assert to_multiset(payment_forecasts.predict_exception_risk(spark, data_dir)) == {
        ("T1", False, 0.5): 1
    }
    assert to_multiset(payment_forecasts.predict_posting_lag(spark, data_dir)) == {
        ("T1", 24.0, 0.0): 1
    }


@runs(pair_matching.learn_match_weights, "odd", "medium", "empty")
def test_match_weights_equal_row_wise_em_reference(outcome):
    pairs = outcome.sql("FROM compared_pairs", "compared_pairs").to_pylist()
    fields = list(pairs[0]) if pairs else []
    prior, m, u = 0.5, dict.fromkeys(fields, 0.9), dict.fromkeys(fields, 0.1)

    def likelihood(pair: dict, probabilities: dict) -> float:
        return math.prod(
            probabilities[field] if pair[field] else 1 - probabilities[field]
            for field in fields
        )

    def refit(weights: list[float]) -> dict:
        agreement_counts = {
            field: sum(w for w, pair in zip(weights, pairs) if pair[field])
            for field in fields
        }
        return {
            field: (1 + agreement_counts[field]) / (2 + sum(weights))
            for field in fields
        }

    for _ in range(20 if pairs else 0):
        posterior = [
            1 / (1 + (1 - prior) * likelihood(pair, u) / (prior * likelihood(pair, m)))
            for pair in pairs
        ]
        prior, m, u = (
            sum(posterior) / len(pairs),
            refit(posterior),
            refit([1 - w for w in posterior]),
        )
    expected = {
        field: pytest.approx(
            (m[field], u[field], prior, math.log2(m[field] / u[field]))
        )
        for field in fields
    }
    assert {row[0]: row[1:] for row in to_multiset(outcome.table)} == expected


@runs(payment_forecasts.predict_exception_risk, "odd", "medium", "empty")
def test_every_holdout_payment_has_a_risk_score(outcome):
    expected_sql = """SELECT txn_id, NOT bool_or(match_flag) AS is_exception FROM reconcile_feeds
                  WHERE txn_id IS NOT NULL AND NOT dup_flag_p AND created_at >= '2026-03-01' GROUP BY ALL"""
    assert_same_table(
        outcome.table.drop_columns("risk"), outcome.sql(expected_sql, "reconcile_feeds")
    )
    assert all(0 <= row["risk"] <= 1 for row in outcome.rows)


@runs(payment_forecasts.predict_exception_risk, "medium")
def test_risk_scores_meet_holdout_auc_and_calibration_thresholds(outcome):
    scored = outcome.table.to_pandas()
    assert roc_auc(scored.risk, scored.is_exception) >= 0.60
    assert abs(scored.risk.mean() - scored.is_exception.mean()) <= 0.03


@runs(payment_forecasts.predict_exception_risk, "odd")
def test_saved_model_reproduces_risk_scores_from_payments_only(outcome, spark):
    model = PipelineModel.load(f"{outcome.output_dir}/exception_risk_model")
    payments = tagged_payments(spark, outcome.data_dir).select(
        "txn_id", *alias_columns(payment_forecasts.risk_features())
    )
    rescored = to_multiset(
        with_probability(payments, model, "risk").select("txn_id", "risk")
    )
    assert to_multiset(outcome.table.select(["txn_id", "risk"])) <= rescored


@runs(payment_forecasts.predict_posting_lag, "odd", "medium", "empty")
def test_every_holdout_pair_has_a_lag_prediction(outcome):
    holdout_sql = (
        "SELECT txn_id, lag_hours FROM posting_lags WHERE settled_at >= '2026-03-01'"
    )
    expected = outcome.sql(holdout_sql, "posting_lags")
    assert_same_table(outcome.table.drop_columns("predicted_hours"), expected)
    assert all(math.isfinite(row["predicted_hours"]) for row in outcome.rows)


@runs(payment_forecasts.predict_posting_lag, "medium")
def test_lag_predictions_outperform_mean_baseline_on_holdout(outcome):
    train_mean_sql = (
        "SELECT avg(lag_hours) FROM posting_lags WHERE settled_at < '2026-03-01'"
    )
    ((mean,),) = to_multiset(outcome.sql(train_mean_sql, "posting_lags"))
    scored = outcome.table.to_pandas()
    assert ((scored.lag_hours - scored.predicted_hours) ** 2).mean() <= 0.85 * (
        (scored.lag_hours - mean) ** 2
    ).mean()


@runs(break_patterns.cluster_merchant_faults, "odd", "small", "medium", "empty")
def test_merchant_clusters_have_low_within_cluster_variance(outcome):
    expected = outcome.sql("FROM merchant_fault_shares", "merchant_fault_shares")
    assert_same_table(outcome.table.drop_columns("cluster"), expected)
    merchants = outcome.table.to_pandas()
    within_cluster_sse = (
        np.square(
            merchants[RATE_COLUMNS]
            - merchants.groupby("cluster")[RATE_COLUMNS].transform("mean")
        )
        .to_numpy()
        .sum()
    )
    assert set(merchants.cluster) <= set(range(5))
    assert (
        within_cluster_sse
        <= 0.55
        * np.square(merchants[RATE_COLUMNS] - merchants[RATE_COLUMNS].mean())
        .to_numpy()
        .sum()
    )


@runs(break_patterns.rank_unusual_exceptions, "odd", "hot", "empty")
def test_anomaly_ranking_covers_all_exceptions_in_score_order(outcome):
    ranked = sorted(outcome.rows, key=lambda row: row["unusual_rank"])
    assert [row["unusual_rank"] for row in ranked] == list(range(1, len(ranked) + 1))
    assert all(
        first["surprise_bits"] >= second["surprise_bits"] > 0
        for first, second in zip(ranked, ranked[1:])
    )
    exceptions = outcome.sql(
        "FROM explained_exceptions", "explained_exceptions"
    ).to_pylist()
    expected = [
        (row["external_id" if row["_merge"] == "right_only" else "txn_id"], row)
        for row in exceptions
    ]
    actual_counts = Counter(
        row["item_id"] for row in ranked for _ in range(row["exception_rows"])
    )
    assert actual_counts == Counter(item_id for item_id, _ in expected)
    assert extract_labels((row["item_id"], row) for row in ranked) == extract_labels(
        expected
    )


def extract_labels(items) -> set[tuple]:
    return {
        (key, row["merchant"], label)
        for key, row in items
        for label in row["exception_reasons"].split(";")
    }


def test_exception_reasons_do_not_depend_on_duplicate_count(spark, tmp_path):
    group_sizes = (2, 200, 201)
    payments = [payment(f"T{size}") for size in group_sizes for _ in range(size)]
    postings = [posting(row["txn_id"], 90.0, at(9), currency="EUR") for row in payments]
    data_dir = write_data_folder(
        tmp_path, processor_transactions=payments, ledger_postings=postings
    )
    ranked_df = break_patterns.rank_unusual_exceptions(spark, data_dir).select(
        "exception_reasons", "exception_rows"
    )
    reasons = "duplicate_processor;duplicate_ledger;currency_mismatch;date_out_of_window;amount_out_of_tolerance"
    assert to_multiset(ranked_df) == {(reasons, size * size): 1 for size in group_sizes}


def test_days_late_distinguishes_null_from_early_dates(spark):
    rows = [
        {"settled_at": at(), "posting_date": posting_date}
        for posting_date in (None, at(-9), at(1))
    ]
    dates_df = frame(
        spark, rows, "settled_at timestamp_ntz, posting_date timestamp_ntz"
    )
    assert set(
        to_multiset(dates_df.select(pair_matching.pair_features()["days_late"]))
    ) == {("unknown",), ("-4",), ("1",)}


def test_anomaly_score_is_relative_to_each_merchant(spark):
    merchant_faults = {"Slow": {"posting_date": at(5)}, "Short": {"amount": 97.0}}
    payments = [
        payment(f"{name}{index}", merchant=name, user_id=f"U{index}")
        for name in merchant_faults
        for index in range(40)
    ]
    postings = [
        posting(row["txn_id"], **merchant_faults[row["merchant"]]) for row in payments
    ]
    payments.append(payment("ODD", merchant="Slow"))
    postings.append(posting("ODD", **merchant_faults["Short"]))
    ranked_df = break_patterns.rank_by_anomaly_score(
        reconcile(*feeds(spark, payments, postings)).weighted_exceptions
    )
    assert ranked_df.orderBy("unusual_rank").first().item_id == "ODD"


def test_models_score_in_session_with_observed_metrics(spark, tmp_path):
    df = (
        spark.newSession()
        .range(40)
        .selectExpr("string(id % 2) AS kind", "id % 2 = 1 AS odd", "id % 2 AS rest")
    )
    df.observe(Observation(), count("*")).collect()
    classifier = fit_classifier(df, ["kind"], "odd", str(tmp_path / "classifier"), 64)
    regressor = fit_regressor(
        df, ["kind"], "rest", str(tmp_path / "regressor"), 64, prior_rows=1
    )
    for scored_df in (
        with_probability(df, classifier, "score"),
        with_prediction(df, regressor, "score"),
    ):
        assert to_multiset(scored_df.selectExpr("odd", "score > 0.5")) == {
            (True, True): 20,
            (False, False): 20,
        }
