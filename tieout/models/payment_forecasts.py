"""Predict exception risk and posting lag using only a payment's own columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tieout.feeds import DEFAULT_TOLERANCE, Tolerance
from tieout.functions.columns import alias_columns
from tieout.functions.times import day_gap, lag_hours, timestamp_literal
from tieout.models.training import (
    HOLDOUT_START,
    fit_classifier,
    fit_regressor,
    with_probability,
    with_prediction,
)
from tieout.operators.id_match import group_by_id, get_one_to_one_pairs
from tieout.reconciliation import reconcile
from tieout.sources.storage import resolve_output_folder, stage
from tieout.sources.tables import read_narrow_feeds

# Number of hash buckets for merchants and the other categorical features.
NUM_FEATURES = 2**15

# Longer lags are reconciliation breaks rather than normal delays, and would dominate the squared error.
_TYPICAL_LAG_DAYS = 30


def risk_features() -> dict[str, Column]:
    """Return the risk model's feature expressions, built from the payment columns of a pair row."""
    return {
        "merchant_name": expr("coalesce(merchant, '')"),
        "currency_code": expr("coalesce(currency_p, '')"),
        "state": expr("coalesce(lower(trim(status_p)), '')"),
        "incomplete": expr(
            "settled_at IS NULL OR amount_p IS NULL OR currency_p IS NULL"
        ),
        "untidy_currency": expr("(currency_p != upper(trim(currency_p))) IS TRUE"),
        "refund": expr("(amount_p < 0) IS TRUE"),
    }


def lag_features() -> dict[str, Column]:
    """Return the lag model's feature expressions, built from the payment columns of a pair row."""
    return {
        "merchant_name": expr("coalesce(merchant, '')"),
        "currency_code": expr("coalesce(currency_p, '')"),
        "weekday": expr("string(weekday(date(settled_at)))"),
        "hour": expr("string(hour(settled_at))"),
        "merchant_weekend": expr(
            "concat_ws(':', merchant, string(weekday(date(settled_at)) IN (4, 5)))"
        ),
    }


def predict_exception_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train and save a model of each payment's exception probability, then score the holdout set."""
    features = risk_features()
    payments = (
        reconcile(
            *read_narrow_feeds(spark, data_dir, "merchant", "created_at", "status"),
            tolerance,
        )
        .outcomes.filter(
            "txn_id IS NOT NULL AND NOT dup_flag_p AND created_at IS NOT NULL"
        )
        .select(
            "txn_id",
            "created_at",
            expr("NOT match_flag AS is_exception"),
            *alias_columns(features),
        )
    )
    train_df, holdout_df = _split(payments, "created_at", holdout_start)
    path = f"{resolve_output_folder(spark, output_dir, 'model')}/exception_risk_model"
    model = fit_classifier(train_df, list(features), "is_exception", path, NUM_FEATURES)
    return with_probability(holdout_df, model, "risk").select(
        "txn_id", "is_exception", "risk"
    )


def predict_posting_lag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train and save a model of the settlement-to-posting lag in hours, then score the holdout set."""
    features = lag_features()
    pairs = (
        get_one_to_one_pairs(
            group_by_id(*read_narrow_feeds(spark, data_dir, "merchant"))
        )
        .filter(day_gap("settled_at", "posting_date") <= _TYPICAL_LAG_DAYS)
        .select(
            "txn_id",
            "settled_at",
            lag_hours("settled_at", "posting_date").alias("lag_hours"),
            *alias_columns(features),
        )
    )
    train_df, holdout_df = _split(pairs, "settled_at", holdout_start)
    path = f"{resolve_output_folder(spark, output_dir, 'model')}/posting_lag_model"
    model = fit_regressor(
        train_df, list(features), "lag_hours", path, NUM_FEATURES, prior_rows=8
    )
    return with_prediction(holdout_df, model, "predicted_hours").select(
        "txn_id", "lag_hours", "predicted_hours"
    )


def _split(
    df: DataFrame, time_col: str, holdout_start: datetime
) -> tuple[DataFrame, DataFrame]:
    df = stage(df, "examples")
    is_train = col(time_col) < timestamp_literal(holdout_start)
    return df.filter(is_train), df.filter(~is_train)
