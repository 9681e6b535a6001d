"""Flag matching pair rows, label exceptions with their reasons, and split the rows into the four result sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, explode, expr, split, when

from tieout.functions.checks import passes_pair_checks, build_pair_checks

_HAS_BOTH_IDS = "txn_id IS NOT NULL AND external_id IS NOT NULL"
NO_DUPLICATE = "dup_flag_p IS NOT TRUE AND dup_flag_l IS NOT TRUE"

# Maps each field of a pair row's primary record to its (payment, posting) source columns.
PRIMARY_RECORD_COLUMNS = {
    "item_id": ("txn_id", "external_id"),
    "user_id": ("user_id_p", "user_id_l"),
    "amount": ("amount_p", "amount_l"),
    "currency": ("currency_p", "currency_l"),
    "event_at": ("settled_at", "posting_date"),
}


def is_match(
    tolerance: Column | float, days: Column | int, exact: bool = False
) -> Column:
    """Check that a pair has both ids, no duplicates, and passes the currency, date and amount checks. Never null."""
    return expr(f"{_HAS_BOTH_IDS} AND {NO_DUPLICATE}") & passes_pair_checks(
        tolerance, days, exact
    )


def with_match_flag(
    pairs: DataFrame, tolerance: Column | float, days: Column | int, exact: bool = False
) -> DataFrame:
    """Add ``match_flag``, which ignores users, statuses, merchants and accounts."""
    return pairs.withColumn("match_flag", is_match(tolerance, days, exact))


def exception_labels(
    tolerance: Column | float, days: Column | int, exact: bool = False
) -> dict[str, Column]:
    """Map each exception label to its condition on a pair row, in reporting order."""
    currency_ok, date_ok, amount_ok = build_pair_checks(tolerance, days, exact).values()
    has_both_ids = expr(_HAS_BOTH_IDS)
    has_both_dates = expr("settled_at IS NOT NULL AND posting_date IS NOT NULL")
    has_both_amounts = expr("amount_p IS NOT NULL AND amount_l IS NOT NULL")
    return {
        "missing_in_ledger": expr("external_id IS NULL"),
        "missing_in_processor": expr("txn_id IS NULL"),
        "duplicate_processor": expr("dup_flag_p IS TRUE"),
        "duplicate_ledger": expr("dup_flag_l IS TRUE"),
        "currency_mismatch": has_both_ids & ~currency_ok,
        "invalid_date": has_both_ids & ~has_both_dates,
        "date_out_of_window": has_both_ids & has_both_dates & ~date_ok,
        "invalid_amount": has_both_ids & ~has_both_amounts,
        "amount_out_of_tolerance": has_both_ids & has_both_amounts & ~amount_ok,
    }


def exception_reasons(
    pairs: DataFrame, tolerance: Column | float, days: Column | int, exact: bool = False
) -> DataFrame:
    """Add ``exception_reasons``: all applicable labels joined by ``;``. It is empty if and only if the row matches."""
    labels = (
        when(condition, label)
        for label, condition in exception_labels(tolerance, days, exact).items()
    )
    return pairs.withColumn("exception_reasons", concat_ws(";", *labels))


def explode_exception_types(pairs_with_reasons: DataFrame) -> DataFrame:
    """Explode each exception into one row per ``exception_type``, with ``is_sole`` set if it has only one label."""
    exploded = pairs_with_reasons.withColumn(
        "exception_type", explode(split("exception_reasons", ";"))
    )
    return exploded.filter("exception_type != ''").withColumn(
        "is_sole", expr("exception_type = exception_reasons")
    )


def with_primary_record(pairs: DataFrame) -> DataFrame:
    """Add the columns of each row's primary record: its payment, or its posting if it has no payment."""
    return pairs.withColumns(
        {
            name: expr(f"IF(_merge = 'right_only', {posting_column}, {payment_column})")
            for name, (payment_column, posting_column) in PRIMARY_RECORD_COLUMNS.items()
        }
    )


def matched(pairs: DataFrame) -> DataFrame:
    return pairs.filter("match_flag")


def exceptions(pairs: DataFrame) -> DataFrame:
    return pairs.filter("NOT match_flag")


def unmatched_processor(pairs: DataFrame) -> DataFrame:
    """Return exceptions that have no ledger id after both passes."""
    return exceptions(pairs).filter("external_id IS NULL")


def unmatched_ledger(pairs: DataFrame) -> DataFrame:
    """Return exceptions that have no payment id, including postings used by the second pass."""
    return exceptions(pairs).filter("txn_id IS NULL")


# Filters for the published result sets, keyed by output folder and table name.
RESULT_FILTERS = {
    "matched": matched,
    "exceptions": exceptions,
    "unmatched_processor": unmatched_processor,
    "unmatched_ledger": unmatched_ledger,
}
