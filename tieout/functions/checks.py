"""Currency, date and amount checks for payment-posting pairs. Each returns false, never null, on null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tieout.functions.columns import ColumnOrName, as_column, null_as_false
from tieout.functions.money import to_decimal_amount
from tieout.functions.times import day_gap


def currencies_match(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Check that the currencies are equal (case-sensitive). No currency conversion is applied."""
    return null_as_false(as_column(a) == as_column(b))


def is_within_date_window(
    a: ColumnOrName, b: ColumnOrName, days: Column | int
) -> Column:
    """Check that the timestamps are at most ``days`` whole 24-hour periods apart. Early postings also pass."""
    return null_as_false(day_gap(a, b) <= days)


def is_within_amount_tolerance(
    a: ColumnOrName, b: ColumnOrName, tolerance: Column | float, exact: bool = False
) -> Column:
    """Check that the amounts differ by at most ``tolerance``.

    With doubles, 458.08 - 458.03 is slightly above 0.05 and fails. Set ``exact`` to compare decimals instead.
    """
    if exact:
        return null_as_false(
            F.abs(to_decimal_amount(a) - to_decimal_amount(b))
            <= to_decimal_amount(lit(tolerance))
        )
    return null_as_false(F.abs(as_column(a) - as_column(b)) <= tolerance)


def build_pair_checks(
    tolerance: Column | float, days: Column | int, exact: bool = False
) -> dict[str, Column]:
    """Return the currency, date and amount checks for a pair row, keyed by name."""
    return {
        "currency_ok": currencies_match("currency_p", "currency_l"),
        "date_ok": is_within_date_window("settled_at", "posting_date", days),
        "amount_ok": is_within_amount_tolerance(
            "amount_p", "amount_l", tolerance, exact
        ),
    }


def passes_pair_checks(
    tolerance: Column | float, days: Column | int, exact: bool = False
) -> Column:
    """Return true where a pair row passes all three checks."""
    currency_ok, date_ok, amount_ok = build_pair_checks(tolerance, days, exact).values()
    return currency_ok & amount_ok & date_ok
