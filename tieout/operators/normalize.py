"""Normalize feed column types and names for matching."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from tieout.feeds import Feed
from tieout.functions.columns import quoted
from tieout.functions.money import finite_or_null
from tieout.functions.parsing import parse_amount, parse_formatted_time, parse_iso_time

# A column is treated as a date column if its lowercase name contains one of these keywords.
DATE_COLUMN_KEYWORDS = ("date", "created", "settled", "posting")


def normalize_dates(
    df: DataFrame, formats: Sequence[str] = (), columns: Iterable[str] | None = None
) -> DataFrame:
    """Convert date columns to ``timestamp_ntz``; unparseable values become null.

    Strings are parsed as ISO first, then with each of ``formats``. If ``columns`` is omitted, date
    columns are inferred by name, which can produce false positives such as ``mandate_id``.
    """
    dtypes = dict(df.dtypes)
    if columns is None:
        columns = [
            name
            for name in dtypes
            if any(keyword in name.lower() for keyword in DATE_COLUMN_KEYWORDS)
        ]

    def parse_date_column(name: str) -> Column:
        text = col(quoted(name)).cast("string")
        return coalesce(
            parse_iso_time(text),
            *(parse_formatted_time(text, pattern) for pattern in formats),
        )

    parsed_columns = {
        name: parse_date_column(name)
        for name in columns
        if dtypes[name] != "timestamp_ntz"
    }
    return df.withColumns(parsed_columns) if parsed_columns else df


def normalize_amount(df: DataFrame) -> DataFrame:
    """Convert the ``amount`` column, if present, to a finite double or null."""
    dtype = dict(df.dtypes).get("amount")
    if dtype is None:
        return df
    amount = (
        parse_amount("amount")
        if dtype == "string"
        else finite_or_null(col("amount").cast("double"))
    )
    return df.withColumn("amount", amount)


def normalize_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Validate that required columns are present and cast known columns to their expected types."""
    dtypes = dict(df.dtypes)
    feed.check_columns(dtypes)
    for name, dtype in feed.types.items():
        if dtype == "string" and dtypes.get(name, dtype) != dtype:
            df = df.withColumn(name, col(name).cast(dtype))
    return normalize_dates(
        normalize_amount(df),
        columns=[name for name in feed.date_columns if name in dtypes],
    )


def add_feed_suffix(
    df: DataFrame, suffix: str, other_columns: Iterable[str]
) -> DataFrame:
    """Append ``suffix`` to ``amount``, ``currency`` and any column name shared with the other feed."""
    columns_to_suffix = {
        "amount",
        "currency",
        *(name.lower() for name in other_columns),
    }
    return df.toDF(
        *(
            name + suffix if name.lower() in columns_to_suffix else name
            for name in df.columns
        )
    )


def deduplicate_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct records of a normalized feed, dropping duplicate deliveries."""
    return df.select(feed.columns).distinct()
