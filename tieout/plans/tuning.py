"""Jobs for tuning match tolerances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tieout.functions.columns import total
from tieout.functions.money import cents
from tieout.functions.times import day_gap
from tieout.operators import tolerances
from tieout.operators.id_match import group_by_id, get_one_to_one_pairs
from tieout.operators.quantiles import exact_percentile
from tieout.operators.rule_scores import score_rules
from tieout.operators.skew import join_lookup
from tieout.sources.storage import stage
from tieout.sources.tables import create_literal_df, read_narrow_feeds, read_table


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run summary for each stored tolerance profile."""
    profiles = read_table(spark, data_dir, "tolerance_profiles").select(
        "profile_name", *tolerances.SETTING_COLUMNS
    )
    return tolerances.tolerance_sweep(*read_narrow_feeds(spark, data_dir), profiles)


def tolerance_grid(
    spark: SparkSession, data_dir: str, max_cents: int = 10, max_days: int = 7
) -> DataFrame:
    """Return the match rate for every combination of amount tolerance and date window up to the given maximums."""
    grid = create_literal_df(spark, "tolerance_cents", range(max_cents + 1)).selectExpr(
        "*",
        "tolerance_cents / 100 AS amount_tolerance",
        f"explode(sequence(0, {max_days})) AS date_window",
    )
    sweep_results = tolerances.tolerance_sweep(
        *read_narrow_feeds(spark, data_dir), grid
    )
    return sweep_results.select(
        "tolerance_cents", "date_window", "matched_rows", "match_rate_pct"
    )


def score_matching_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false positives and false negatives per rule and profile, using analyst reviews as ground truth."""
    reviews, profiles = (
        read_table(spark, data_dir, name)
        for name in ("match_reviews", "tolerance_profiles")
    )
    return score_rules(
        reviews, *read_narrow_feeds(spark, data_dir, "entry_id"), profiles
    )


def recommend_merchant_tolerances(
    spark: SparkSession, data_dir: str, percentile: int = 95
) -> DataFrame:
    """Recommend per-merchant amount and date tolerances, each at the given percentile of ID-joined pair differences."""
    tolerance_columns = ["tolerance_cents", "date_window"]
    diff_counts = (
        get_one_to_one_pairs(
            group_by_id(*read_narrow_feeds(spark, data_dir, "merchant"))
        )
        .filter("currency_p = currency_l")
        .groupBy(
            "merchant",
            F.abs(cents("amount_l") - cents("amount_p")).alias("cents_apart"),
            day_gap("settled_at", "posting_date").alias("days_apart"),
        )
        .agg(count("*").alias("weight"))
    )
    diff_counts = stage(diff_counts, "differences").dropna()
    unpivot_expr = "stack(2, 'tolerance_cents', cents_apart, 'date_window', days_apart) AS (measure, value)"
    thresholds = exact_percentile(
        diff_counts.selectExpr("merchant", "weight", unpivot_expr),
        ["merchant", "measure"],
        percentile,
    )
    recommendations = (
        thresholds.groupBy("merchant")
        .pivot("measure", tolerance_columns)
        .agg(F.max("value"))
    )
    is_covered = expr("cents_apart <= tolerance_cents AND days_apart <= date_window")
    return (
        join_lookup(diff_counts, recommendations, ["merchant"])
        .groupBy("merchant", *tolerance_columns)
        .agg(
            total("weight").alias("pairs"),
            total("weight", is_covered).alias("covered_pairs"),
        )
        .select("merchant", "pairs", *tolerance_columns, "covered_pairs")
    )
