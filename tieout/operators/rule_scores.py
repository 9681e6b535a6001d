"""Evaluate the matching rules against analysts' decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tieout.functions.ids import id_number
from tieout.functions.times import day_gap
from tieout.operators.heuristic import join_sides
from tieout.operators.id_match import union_records
from tieout.operators.skew import join_lookup
from tieout.sources.storage import stage

_AMOUNT_WITHIN_TOLERANCE = "abs(payment.amount - posting.amount) <= amount_tolerance"

# Match predicate for each rule, applied in addition to the currency and date window checks.
RULES = {
    "second_pass": "payment.user_id = posting.user_id AND payment.cents = posting.cents",
    "user_tolerance": f"payment.user_id = posting.user_id AND {_AMOUNT_WITHIN_TOLERANCE}",
    "id_number": f"payment.number = posting.number AND {_AMOUNT_WITHIN_TOLERANCE}",
}


def score_rules(
    reviews: DataFrame, payments: DataFrame, postings: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each rule under each tolerance profile.

    A case is a reviewed ``(txn_id, entry_id)`` pair, with its latest decision as ground truth. A rule accepts
    it if any payment and posting with those ids pass. Profiles are parameters, so the full set is sent to every task.
    """
    case_columns = ["txn_id", "entry_id", "truth"]
    latest_decision = max_by("same_payment", struct("opened_at", "review_id")).alias(
        "truth"
    )
    cases = stage(
        reviews.dropna(subset=["same_payment"])
        .groupBy("txn_id", "entry_id")
        .agg(latest_decision),
        "cases",
    )

    record_struct = struct(
        "user_id", "amount", "cents", "event_at", id_number("record_id").alias("number")
    ).alias("item")
    join_key = expr("IF(is_payment, record_id, entry_id)")
    records = union_records(payments, postings, "entry_id").withColumn("key", join_key)
    unpivoted_cases = cases.selectExpr(
        "*", "stack(2, true, txn_id, false, entry_id) AS (is_payment, key)"
    )
    case_records = unpivoted_cases.join(
        records.drop("entry_id"), ["is_payment", "key"]
    ).select(*case_columns, "currency", "is_payment", record_struct)
    pairs = join_sides(
        stage(case_records.distinct(), "evidence"), [*case_columns, "currency"]
    )

    settings = profiles.agg(
        collect_list(struct("profile_name", "amount_tolerance", "date_window"))
    ).scalar()
    passed_rules = array_compact(
        array(*(when(expr(predicate), name) for name, predicate in RULES.items()))
    )
    accepted_counts = (
        pairs.withColumn("settings", settings)
        .select(*pairs.columns, inline("settings"))
        .filter(day_gap("payment.event_at", "posting.event_at") <= col("date_window"))
        .select(*case_columns, "profile_name", explode(passed_rules).alias("rule"))
        .distinct()
        .groupBy("profile_name", "rule")
        .agg(
            expr("count_if(truth) AS true_accepts"),
            expr("count_if(NOT truth) AS false_accepts"),
        )
    )
    num_positives, num_negatives = cases.selectExpr(
        "count_if(truth)", "count_if(NOT truth)"
    ).first()
    profile_rules = profiles.select(
        "profile_name", explode(lit(list(RULES))).alias("rule")
    )
    counts = join_lookup(profile_rules, accepted_counts, profile_rules.columns).fillna(
        0, ["true_accepts", "false_accepts"]
    )
    return counts.selectExpr(
        "*",
        f"{num_positives} - true_accepts AS missed",
        f"{num_negatives} - false_accepts AS true_rejects",
        "try_divide(true_accepts, true_accepts + false_accepts) AS precision_rate",
        f"try_divide(true_accepts, {num_positives}) AS recall_rate",
    )
