"""Analyse reconciliation breaks: cluster merchants by break profile and detect anomalous breaks."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    log2,
    map_from_entries,
    md5,
    signum,
    struct,
    to_json,
    when,
)

from tieout.feeds import DEFAULT_TOLERANCE, Tolerance
from tieout.functions.columns import alias_columns
from tieout.functions.money import cents
from tieout.functions.times import lag_hours
from tieout.operators.id_match import HAS_POSTING, get_duplicate_id_payments
from tieout.operators.running import OrderedScan
from tieout.operators.skew import join_lookup
from tieout.operators.verdict import exception_labels, with_primary_record
from tieout.reconciliation import Reconciliation, reconcile, reconcile_breaks
from tieout.sources.storage import stage
from tieout.sources.tables import read_narrow_feeds

# Categorical features of a break. Each has a few dozen possible values.
_FEATURES = ("reasons", "size", "amount_gap", "delay")
_FREQUENCY_KEYS = {
    "breaks": "0L",
    **{feature: f"xxhash64('{feature}', {feature})" for feature in _FEATURES},
}

# Smoothing pseudo-count: the number of breaks at which a merchant's or user's history weighs as much as the prior.
_PRIOR_BREAKS = 10

_COMPARED_COLUMNS = {"amount_l": "amount_p", "posting_date": "settled_at"}


def cluster_merchant_faults(
    spark: SparkSession,
    data_dir: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    clusters: int = 5,
    min_payments: int = 30,
) -> DataFrame:
    """Cluster merchants by their rate of each break type, so that one fix can address a whole cluster."""
    labels = exception_labels(tolerance.amount, tolerance.days)
    faults = {
        "unposted_rate": labels["missing_in_ledger"],
        "rekeyed_rate": expr("_merge = 'left_only' AND external_id IS NOT NULL"),
        "late_rate": labels["date_out_of_window"],
        "drift_rate": labels["amount_out_of_tolerance"],
    }
    merchants = (
        reconcile(*read_narrow_feeds(spark, data_dir, "merchant"), tolerance)
        .unduplicated.filter("txn_id IS NOT NULL AND merchant IS NOT NULL")
        .groupBy("merchant")
        .agg(
            count("*").alias("payments"),
            *(avg(fault.cast("int")).alias(name) for name, fault in faults.items()),
        )
        .filter(col("payments") >= min_payments)
    )
    merchants = stage(merchants.sortWithinPartitions("merchant"), "merchants")
    if merchants.isEmpty():
        return merchants.withColumn("cluster", lit(0))
    features_df = merchants.withColumn("features", array_to_vector(array(*faults)))
    # The row solver also handles having fewer distinct points than clusters.
    model = KMeans(k=clusters, seed=0, solver="row", predictionCol="cluster").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def rank_unusual_exceptions(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Rank exceptions by how anomalous they are for their merchant and user.

    A payment with a duplicate id is ranked once against all postings for that id, using the union of their exception
    reasons and the largest amount and time differences. This avoids a Cartesian product of payments and postings.
    """
    groups = reconcile_breaks(
        *read_narrow_feeds(spark, data_dir, "merchant"), tolerance
    ).groups
    exceptions = Reconciliation(
        groups.filter("_kind != 'repeated'"), tolerance
    ).weighted_exceptions.drop("match_flag")
    return rank_by_anomaly_score(
        exceptions.unionByName(
            _get_duplicate_id_exceptions(groups, tolerance).select(exceptions.columns)
        )
    )


def _get_duplicate_id_exceptions(groups: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return one weighted exception per duplicate-id payment, using the min and max values of that id's postings."""
    postings = groups.filter(f"_kind = 'repeated' AND {HAS_POSTING}").groupBy(
        col("external_id").alias("txn_id")
    )
    has_single_currency = expr(
        "count(currency_l) = count(*) AND min(currency_l) = max(currency_l)"
    )
    posting_stats = postings.agg(
        *(
            struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(
                f"{name}_range"
            )
            for name in _COMPARED_COLUMNS
        ),
        when(has_single_currency, F.min("currency_l")).alias("agreed"),
        expr("any(posting_date IS NULL) AS invalid_date"),
        expr("any(amount_l IS NULL) AS invalid_amount"),
    )
    furthest_values = {
        name: expr(
            f"IF({payment_col} - {name}_range.low > {name}_range.high - {payment_col}, {name}_range.low, {name}_range.high)"
        )
        for name, payment_col in _COMPARED_COLUMNS.items()
    }
    labels = exception_labels(tolerance.amount, tolerance.days)
    labels |= {
        name: labels[name] | col(name) for name in ("invalid_date", "invalid_amount")
    }
    return (
        join_lookup(get_duplicate_id_payments(groups), posting_stats, ["txn_id"])
        .withColumns({**furthest_values, "currency_l": col("agreed")})
        .withColumn(
            "exception_reasons",
            concat_ws(
                ";", *(when(condition, name) for name, condition in labels.items())
            ),
        )
    )


def rank_by_anomaly_score(exceptions: DataFrame) -> DataFrame:
    """Rank weighted exceptions by anomaly score, with one row per item and combination of break features.

    The probability of each feature value is estimated from all other breaks, then updated with the
    merchant's breaks and finally the user's. ``surprise_bits`` is the total surprisal of the four
    values, and ``unusual_trait`` names the feature that contributes most.
    """
    features = {
        "reasons": col("exception_reasons"),
        "size": _magnitude_bucket(cents("amount")),
        "amount_gap": _magnitude_bucket(cents("amount_l") - cents("amount_p")),
        "delay": _magnitude_bucket(
            F.round(lag_hours("settled_at", "posting_date") / 24)
        ),
    }
    key_cols = ["item_id", "merchant", "user_id", "currency"]
    breaks = with_primary_record(exceptions).groupBy(
        *key_cols, *alias_columns(features)
    )
    breaks = stage(
        breaks.agg(
            F.max("amount").alias("amount"), F.sum("pair_rows").alias("exception_rows")
        ),
        "breaks",
    )

    enriched = breaks
    for group_col in ("merchant", "user_id"):
        enriched = join_lookup(
            enriched,
            _count_feature_values(breaks.dropna(subset=[group_col]), [group_col]),
            [group_col],
        )
        enriched = _with_leave_one_out_counts(enriched, f"by_{group_col}")
    enriched = _with_leave_one_out_counts(
        enriched.withColumn("habits", _count_feature_values(breaks, []).scalar()),
        "overall",
    )
    enriched = enriched.withColumns(
        {f"{feature}_bits": _surprisal(feature) for feature in _FEATURES}
    )
    bits = {feature: col(f"{feature}_bits") for feature in _FEATURES}
    top_feature = greatest(
        *(
            struct(bits[feature].alias("bits"), lit(feature).alias("trait"))
            for feature in _FEATURES
        )
    )
    scored = enriched.select(
        *breaks.columns,
        top_feature.trait.alias("unusual_trait"),
        (-F.round(reduce(operator.add, bits.values()), 6)).alias("ordinariness"),
        md5(to_json(struct(*key_cols, *_FEATURES))).alias("tiebreak"),
    )
    scored = stage(scored, "scored")
    ranked = OrderedScan(scored, [], ["ordinariness", "tiebreak"]).ranked(
        scored, "unusual_rank"
    )
    return ranked.selectExpr(
        "unusual_rank",
        *key_cols,
        "amount",
        "reasons AS exception_reasons",
        "exception_rows",
        "abs(ordinariness) AS surprise_bits",
        "unusual_trait",
    )


def _magnitude_bucket(value: Column) -> Column:
    """Bucket an integer by its sign and base-4 order of magnitude, returned as a string."""
    bucket = signum(value).cast("int") * ceil(log2(F.abs(value) + 1.0) / 2)
    return coalesce(bucket.cast("string"), lit("unknown"))


def _count_feature_values(breaks: DataFrame, group_cols: list[str]) -> DataFrame:
    """Build a map per group holding its total break count and the count of each feature value."""
    values = array(*map(expr, _FREQUENCY_KEYS.values()))
    counts = (
        breaks.select(*group_cols, explode(values).alias("value"))
        .groupBy(*group_cols, "value")
        .count()
    )
    return counts.groupBy(*group_cols).agg(
        map_from_entries(collect_list(struct("value", "count"))).alias("habits")
    )


def _with_leave_one_out_counts(breaks: DataFrame, output_col: str) -> DataFrame:
    """Replace ``habits`` with counts of the row's feature values, excluding the row so it cannot bias its own score."""
    counts = ", ".join(
        f"coalesce(habits[{key}] - 1, 0) AS {field}"
        for field, key in _FREQUENCY_KEYS.items()
    )
    return breaks.withColumn(output_col, expr(f"struct({counts})")).drop("habits")


def _surprisal(feature: str) -> Column:
    probability = f"(overall.{feature} + 0.5D) / (overall.breaks + 1)"
    for level in ("by_merchant", "by_user_id"):
        probability = f"({level}.{feature} + {_PRIOR_BREAKS} * {probability}) / ({level}.breaks + {_PRIOR_BREAKS})"
    return expr(f"-log2({probability})")
