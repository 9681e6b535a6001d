"""Record linkage models that predict whether a candidate payment-posting pair is a true match."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    regexp_extract,
    struct,
    upper,
    when,
)

from tieout.feeds import DEFAULT_TOLERANCE, LEDGER, PROCESSOR, Feed, Tolerance
from tieout.functions.checks import currencies_match, is_within_date_window
from tieout.functions.columns import null_as_false, alias_columns
from tieout.functions.ids import id_number, parse_serial_number
from tieout.functions.money import cents
from tieout.functions.times import lag_hours, timestamp_literal
from tieout.models.training import HOLDOUT_START, fit_classifier, with_probability
from tieout.operators.normalize import add_feed_suffix
from tieout.operators.skew import join_lookup
from tieout.sources.storage import resolve_output_folder, stage
from tieout.sources.tables import read_narrow_feeds, read_table

# Number of feature hashing buckets for the few dozen categorical values that describe a pair.
_NUM_PAIR_FEATURES = 2**12

_WEIGHTS_SCHEMA = (
    "comparison string, m_probability double, u_probability double, match_share double"
)


def with_pair_records(
    pairs: DataFrame, payments: DataFrame, postings: DataFrame
) -> DataFrame:
    """Join payment and posting records onto (``txn_id``, ``entry_id``) rows, using the pair column names.

    ``rows_p`` and ``rows_l`` count the records with each id. Duplicate ids keep the maximum record in struct order.
    """

    def build_lookup(df: DataFrame, feed: Feed, key: str) -> DataFrame:
        referenced = join_lookup(
            add_feed_suffix(df, feed.suffix, ["user_id"]),
            pairs.select(key).distinct(),
            [key],
            "left_semi",
        )
        record = struct(*(name for name in referenced.columns if name != key))
        deduplicated = referenced.groupBy(key).agg(
            F.max(record).alias("record"), count("*").alias(f"rows{feed.suffix}")
        )
        return deduplicated.select(key, "record.*", f"rows{feed.suffix}")

    with_payments = join_lookup(
        pairs, build_lookup(payments, PROCESSOR, "txn_id"), ["txn_id"]
    )
    return join_lookup(
        with_payments, build_lookup(postings, LEDGER, "entry_id"), ["entry_id"]
    )


def field_comparisons(days: int) -> dict[str, Column]:
    """Return a boolean agreement column for each compared field of a pair. Nulls never match."""
    return {
        "user": null_as_false(expr("user_id_p = user_id_l")),
        "currency": currencies_match("currency_p", "currency_l"),
        "cents": null_as_false(cents("amount_p") == cents("amount_l")),
        "date": is_within_date_window("settled_at", "posting_date", days),
        "id_number": null_as_false(id_number("txn_id") == id_number("external_id")),
    }


def pair_features(tolerance: Tolerance = DEFAULT_TOLERANCE) -> dict[str, Column]:
    """Return the pair matcher's feature columns, which compare users, currencies, ids, amounts and dates."""
    comparisons = field_comparisons(tolerance.days)
    diff_cents = F.abs(cents("amount_p") - cents("amount_l"))
    amount_category = (
        when(diff_cents.isNull(), "unknown")
        .when(diff_cents == 0, "equal")
        .when(diff_cents <= tolerance.cents, "within_tolerance")
        .when(expr("amount_l = -amount_p"), "opposite")
        .when(
            expr("round(try_divide(amount_l, amount_p), 4) IN (100, 0.01)"), "shifted"
        )
        .when(expr("try_divide(amount_l, amount_p) BETWEEN 0.9 AND 1"), "less_a_fee")
        .otherwise("unrelated")
    )
    id_category = (
        when(col("external_id").isNull(), "unknown")
        .when(comparisons["id_number"], "same_number")
        .when(levenshtein("txn_id", "external_id", 2) >= 0, "mistyped")
        .when(parse_serial_number("external_id").isNotNull(), "other_payment")
        .when(id_number("external_id").isNull(), "stand_in")
        .otherwise(upper(regexp_extract("external_id", "^[A-Za-z]*", 0)))
    )
    days_late = floor(lag_hours("settled_at", "posting_date") / 24)
    clipped_days_late = least(greatest(days_late, lit(-4)), lit(7)).cast("string")
    return {
        "same_user": comparisons["user"],
        "same_currency": comparisons["currency"],
        "amounts": amount_category,
        "ids": id_category,
        "days_late": when(days_late.isNull(), "unknown").otherwise(clipped_days_late),
        "user_and_amount": comparisons["user"] & comparisons["cents"],
    }


def learn_pair_matcher(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train on analyst-labelled reviews opened before ``holdout_start``, save the model, and score the holdout."""
    features = pair_features()
    reviews = with_pair_records(
        read_table(spark, data_dir, "match_reviews"),
        *read_narrow_feeds(spark, data_dir, "entry_id"),
    )
    key_cols = ["review_id", "txn_id", "entry_id"]
    reviews = stage(
        reviews.select(
            *key_cols, "opened_at", "same_payment", *alias_columns(features)
        ),
        "examples",
    )
    before_holdout = col("opened_at") < timestamp_literal(holdout_start)
    train_df = reviews.filter(before_holdout & col("same_payment").isNotNull())
    path = f"{resolve_output_folder(spark, output_dir, 'model')}/pair_matcher_model"
    model = fit_classifier(
        train_df, list(features), "same_payment", path, _NUM_PAIR_FEATURES
    )
    scored = with_probability(reviews.filter(~before_holdout), model, "score")
    return scored.selectExpr(*key_cols, "score", "score >= 0.5 AS predicted_same")


def learn_match_weights(
    spark: SparkSession,
    data_dir: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    iterations: int = 20,
) -> DataFrame:
    """Estimate each field's agreement weight without labels (Fellegi and Sunter, 1969).

    Spark counts the pairs for each of the 32 agreement patterns. The fit needs only those counts.
    """
    comparisons = field_comparisons(tolerance.days)
    pairs = (
        read_table(spark, data_dir, "match_reviews")
        .select("txn_id", "entry_id")
        .distinct()
    )
    candidates = with_pair_records(
        pairs, *read_narrow_feeds(spark, data_dir, "entry_id")
    ).filter("rows_p = 1 AND rows_l = 1")
    patterns = np.array(
        candidates.groupBy(*alias_columns(comparisons))
        .count()
        .orderBy(*comparisons)
        .take(2 ** len(comparisons)),
        dtype=float,
    )
    rows = []
    if len(patterns):
        m, u, match_share = _fit_fellegi_sunter(
            patterns[:, :-1], patterns[:, -1], iterations
        )
        rows = [
            (name, *probs, match_share)
            for name, *probs in zip(comparisons, m.tolist(), u.tolist())
        ]
    weights = spark.createDataFrame(rows, _WEIGHTS_SCHEMA)
    return weights.withColumn(
        "agreement_weight", expr("log2(m_probability / u_probability)")
    )


def _fit_fellegi_sunter(
    patterns: np.ndarray, counts: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit agreement probabilities for matches (m) and non-matches (u) by EM, with add-one smoothing."""
    probs = np.repeat([[0.9], [0.1]], patterns.shape[1], axis=1)
    priors = np.array([0.5, 0.5])
    for _ in range(iterations):
        likelihood = priors[:, None] * np.where(
            patterns, probs[:, None], 1 - probs[:, None]
        ).prod(axis=2)
        expected_counts = counts * likelihood / likelihood.sum(axis=0)
        class_totals = expected_counts.sum(axis=1)
        priors = class_totals / counts.sum()
        probs = (1 + expected_counts @ patterns) / (2 + class_totals[:, None])
    return probs[0], probs[1], float(priors[0])
