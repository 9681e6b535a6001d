"""Inject known faults into copies of real feeds to test that reconciliation detects them.

Rows are sampled by hashing the seed and id. Sampling needs no shuffle, does not depend on row order,
and selects either all or none of an id's rows. Null ids are never sampled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, explode, lit, sequence, when

from tieout.feeds import LEDGER, PROCESSOR
from tieout.functions.draws import Seed, is_sampled, hash_bucket, hash_choice
from tieout.functions.money import round_amount
from tieout.functions.times import add_days

# Values used to derive postings and inject faults.
MISSING_STATUS = "missing_test_only"
ACCOUNTS = ("Cash", "Clearing", "Fees")
POSTING_LAG_DAYS = (0, 1)
REKEYED_PREFIX = "EXT"
AMOUNT_DRIFTS = (-0.03, 0.03, 0.05)
DATE_DRIFT_DAYS = (3, 4, 5)


@dataclass(frozen=True)
class FaultPlan:
    """Injection rates and sampling seeds for each fault type."""

    duplicate_payment_rate: float = 0.02
    missing_posting_rate: float = 0.02
    id_drift_rate: float = 0.03
    amount_drift_rate: float = 0.02
    date_drift_rate: float = 0.03
    duplicate_posting_rate: float = 0.01
    duplicate_payment_seed: int = 7
    missing_posting_seed: int = 8
    duplicate_posting_seed: int = 9
    ledger_seed: int = 42


DEFAULT_FAULTS = FaultPlan()


def sample_rows(df: DataFrame, key: str, fraction: float, seed: Seed) -> DataFrame:
    """Return all rows for about ``fraction`` of the keys. Adding rows never changes which existing rows are sampled."""
    return df.filter(is_sampled(seed, key, fraction))


def inject_duplicates(
    df: DataFrame, key: str, fraction: float, seed: Seed
) -> DataFrame:
    """Add one exact duplicate of each sampled row, in a single scan."""
    copy_indices = sequence(lit(0), is_sampled(seed, key, fraction).cast("int"))
    return df.withColumn("_copy", explode(copy_indices)).drop("_copy")


def mark_missing(payments: DataFrame, fraction: float, seed: Seed) -> DataFrame:
    """Set ``MISSING_STATUS`` on sampled payments so that no posting is derived for them."""
    status = when(is_sampled(seed, "txn_id", fraction), MISSING_STATUS).otherwise(
        col("status")
    )
    return payments.withColumn("status", status)


def derive_postings(payments: DataFrame, seed: Seed) -> DataFrame:
    """Return the expected posting for each payment not marked missing, keeping the payment's ``settled_at``."""
    key_cols = ("txn_id", "user_id", "settled_at")
    entry_number = hash_bucket(9 * 10**14, f"{seed}-entry", *key_cols) + 10**14
    return payments.filter(~col("status").eqNullSafe(MISSING_STATUS)).select(
        concat(lit("L"), entry_number.cast("string")).alias("entry_id"),
        col("txn_id").alias("external_id"),
        "user_id",
        "amount",
        "currency",
        add_days(
            "settled_at", hash_choice(POSTING_LAG_DAYS, f"{seed}-lag", *key_cols)
        ).alias("posting_date"),
        hash_choice(ACCOUNTS, f"{seed}-account", *key_cols).alias("account"),
        lit("posted").alias("status"),
        "settled_at",
    )


def inject_drift(
    postings: DataFrame, plan: FaultPlan = DEFAULT_FAULTS, key: str = "entry_id"
) -> DataFrame:
    """Inject id, amount and date drift independently, flagging each fault and keeping the original amount and date."""

    def replace_if_flagged(column: str, flag_col: str, value: Column) -> Column:
        return when(col(flag_col), value).otherwise(col(column))

    amount_delta = hash_choice(AMOUNT_DRIFTS, f"{plan.ledger_seed}-amount-size", key)
    days_late = hash_choice(DATE_DRIFT_DAYS, f"{plan.ledger_seed}-date-size", key)
    original_cols = {
        "original_amount": col("amount"),
        "original_posting_date": col("posting_date"),
    }
    drifted_cols = {
        "external_id": replace_if_flagged(
            "external_id", "id_drift", concat(lit(REKEYED_PREFIX), "external_id")
        ),
        "amount": replace_if_flagged(
            "amount", "amount_drift", round_amount(col("amount") + amount_delta)
        ),
        "posting_date": replace_if_flagged(
            "posting_date", "date_drift", add_days("posting_date", days_late)
        ),
    }
    return postings.withColumns(
        {**original_cols, **_drift_flags(plan, key)}
    ).withColumns(drifted_cols)


def inject_payment_faults(
    payments: DataFrame, plan: FaultPlan = DEFAULT_FAULTS
) -> DataFrame:
    """Inject duplicates and missing-posting markers into the payments."""
    marked = mark_missing(
        payments.select(PROCESSOR.columns),
        plan.missing_posting_rate,
        plan.missing_posting_seed,
    )
    return inject_duplicates(
        marked, "txn_id", plan.duplicate_payment_rate, plan.duplicate_payment_seed
    )


def generate_faulty_postings(
    test_payments: DataFrame, plan: FaultPlan = DEFAULT_FAULTS
) -> DataFrame:
    """Generate postings from :func:`inject_payment_faults` output, with drift and duplicates sampled by payment id."""
    postings = derive_postings(test_payments, plan.ledger_seed).withColumn(
        "txn_id", col("external_id")
    )
    with_drift = inject_drift(postings, plan, key="txn_id")
    with_duplicates = inject_duplicates(
        with_drift, "txn_id", plan.duplicate_posting_rate, plan.duplicate_posting_seed
    )
    return with_duplicates.select(LEDGER.columns)


def planted_faults(plan: FaultPlan = DEFAULT_FAULTS) -> dict[str, Column]:
    """Return a boolean column per fault type that is true if the plan injects it for the row's ``txn_id``.

    A payment whose ``status`` is already ``MISSING_STATUS`` also counts as having a missing posting.
    """
    is_marked = col("status").eqNullSafe(MISSING_STATUS)
    is_missing = is_marked | is_sampled(
        plan.missing_posting_seed, "txn_id", plan.missing_posting_rate
    )
    posting_faults = {
        **_drift_flags(plan, "txn_id"),
        "duplicate_posting": is_sampled(
            plan.duplicate_posting_seed, "txn_id", plan.duplicate_posting_rate
        ),
    }
    return {
        "duplicate_payment": is_sampled(
            plan.duplicate_payment_seed, "txn_id", plan.duplicate_payment_rate
        ),
        "missing_posting": is_missing,
        **{
            fault: is_injected & ~is_missing
            for fault, is_injected in posting_faults.items()
        },
    }


def _drift_flags(plan: FaultPlan, key: str) -> dict[str, Column]:
    rates = {
        "id": plan.id_drift_rate,
        "amount": plan.amount_drift_rate,
        "date": plan.date_drift_rate,
    }
    return {
        f"{kind}_drift": is_sampled(f"{plan.ledger_seed}-{kind}", key, rate)
        for kind, rate in rates.items()
    }
