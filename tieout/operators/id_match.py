"""First-pass matching of payments to postings by id.

Duplicate ids fan out in a pair table: two payments and two postings produce four rows. This pass
therefore starts by building *id groups*, a table that contains every input record exactly once and
is never larger than the feeds. Each row has the pair columns, the record counts for its id
(``_payments``, ``_postings``) and a ``_kind``:

``single``    the id has one payment and one posting, stored in the same row;
``repeated``  the id is in both feeds and is duplicated in at least one; one row per record;
``leftover``  the id is null or is in only one feed; one row per record.

The cross product for duplicate ids is computed only by jobs that return it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, first, lit

from tieout.feeds import LEDGER, PROCESSOR, Feed
from tieout.functions.columns import null_as_false, quoted
from tieout.functions.money import cents
from tieout.operators.normalize import add_feed_suffix
from tieout.operators.skew import grid_join, with_group_aggregates
from tieout.sources.storage import stage

# A feed's duplicate flag is null if and only if the row has no record from that feed.
HAS_PAYMENT = "dup_flag_p IS NOT NULL"
HAS_POSTING = "dup_flag_l IS NOT NULL"

_INTERNAL_COLUMNS = ("_payments", "_postings", "_kind")

# Dictionary encoding makes these low-cardinality string columns smaller and faster to write.
_DICTIONARY_ENCODING_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "true"
    for name in (
        "merchant",
        "account",
        "currency_p",
        "currency_l",
        "status_p",
        "status_l",
    )
}


def flag_duplicates(df: DataFrame, key: str, flag_column: str) -> DataFrame:
    """Flag every row with a duplicate key, including the first occurrence. Null keys compare equal."""
    return with_group_aggregates(df, [key], {flag_column: count("*")}).withColumn(
        flag_column, col(flag_column) > 1
    )


def group_by_id(payments: DataFrame, postings: DataFrame) -> DataFrame:
    """Build id groups from two normalized feeds in a single shuffle."""
    records = _as_struct(payments, PROCESSOR, postings, "payment").unionByName(
        _as_struct(postings, LEDGER, payments, "posting"), allowMissingColumns=True
    )
    with_counts = with_group_aggregates(
        records,
        ["_id"],
        {"_payments": count("payment"), "_postings": count("posting")},
        small_groups_only={"_partner": first("posting", ignorenulls=True)},
    )
    kind = """CASE WHEN _id IS NULL OR _payments = 0 OR _postings = 0 THEN 'leftover'
                   WHEN _payments = 1 AND _postings = 1 THEN 'single'
                   ELSE 'repeated' END"""
    return (
        with_counts.withColumn("_kind", expr(kind))
        .filter("payment IS NOT NULL OR _kind != 'single'")
        .withColumn("posting", expr("IF(_kind = 'single', _partner, posting)"))
        .selectExpr(
            "payment.*",
            "IF(payment IS NULL, NULL, _payments > 1) AS dup_flag_p",
            "posting.*",
            "IF(posting IS NULL, NULL, _postings > 1) AS dup_flag_l",
            *_INTERNAL_COLUMNS,
        )
    )


def materialize_id_groups(
    payments: DataFrame, postings: DataFrame, skip: Column | None = None
) -> DataFrame:
    """Materialize id groups partitioned by ``_kind`` so later passes benefit from partition pruning.

    One-to-one pairs matching ``skip`` are excluded. They make up most of the data and affect no other rows.
    """
    groups = group_by_id(payments, postings)
    if skip is not None:
        groups = groups.filter(expr("_kind != 'single'") | ~null_as_false(skip))
    return stage(
        groups, "id-groups", partition_by="_kind", **_DICTIONARY_ENCODING_OPTIONS
    )


def pair_row_counts() -> dict[str, Column]:
    """Return expressions counting first-pass pair rows per id-group row: in total and with an id from each feed."""
    count_expr = f"CASE WHEN _kind != 'repeated' THEN 1 WHEN {HAS_PAYMENT} THEN _postings ELSE 0 END"
    return {
        "pair_rows": expr(count_expr),
        "processor_rows": expr(f"IF(txn_id IS NULL, 0, {count_expr})"),
        "ledger_rows": expr(
            f"IF(external_id IS NULL AND _kind = 'leftover', 0, {count_expr})"
        ),
    }


def count_skipped_pairs(payments: DataFrame, groups: DataFrame) -> Column:
    """Count the one-to-one pairs excluded from the materialized id groups for these payments."""
    return (
        payments.selectExpr("count(*)").scalar()
        - groups.selectExpr(f"count_if({HAS_PAYMENT})").scalar()
    )


def get_one_to_one_pairs(groups: DataFrame) -> DataFrame:
    """Return pair rows for ids with exactly one record in each feed."""
    return (
        groups.filter("_kind = 'single'")
        .drop(*_INTERNAL_COLUMNS)
        .withColumn("_merge", lit("both"))
    )


def get_unmatched_pairs(groups: DataFrame) -> DataFrame:
    """Return pair rows for records with no id match in the other feed."""
    merge_indicator = expr(f"IF({HAS_PAYMENT}, 'left_only', 'right_only')")
    return (
        groups.filter("_kind = 'leftover'")
        .drop(*_INTERNAL_COLUMNS)
        .withColumn("_merge", merge_indicator)
    )


def get_duplicate_id_pairs(groups: DataFrame, weighted: bool = False) -> DataFrame:
    """Return one pair row per payment-posting combination for duplicate ids.

    If ``weighted`` is true, exact duplicates are collapsed before the join, and ``pair_rows`` holds
    the number of pair rows that each output row represents.
    """
    duplicate_groups = groups.filter("_kind = 'repeated'")

    def select_feed_records(feed: Feed, feed_filter: str) -> DataFrame:
        columns = [
            *map(quoted, get_feed_columns(groups, feed)),
            "_payments",
            "_postings",
        ]
        df = duplicate_groups.filter(feed_filter).select(columns)
        if weighted:
            df = df.groupBy(columns).agg(count("*").alias(f"_copies{feed.suffix}"))
        return df.withColumn("_id", col(feed.id_column))

    pairs = grid_join(
        select_feed_records(PROCESSOR, HAS_PAYMENT),
        select_feed_records(LEDGER, HAS_POSTING),
        ["_id"],
        "_payments",
        "_postings",
    )
    pairs = pairs.drop("_id", *_INTERNAL_COLUMNS).withColumn("_merge", lit("both"))
    if weighted:
        return pairs.withColumn("pair_rows", expr("_copies_p * _copies_l")).drop(
            "_copies_p", "_copies_l"
        )
    return pairs


def get_duplicate_id_payments(groups: DataFrame) -> DataFrame:
    """Return one row per payment in a ``repeated`` id group, with its pair count in ``pair_rows``.

    Only the posting columns that are constant per id are populated: ``external_id`` and ``dup_flag_l``.
    """
    pair_columns = {
        "external_id": col("txn_id"),
        "dup_flag_l": expr("_postings > 1"),
        "_merge": lit("both"),
        "pair_rows": col("_postings"),
    }
    return (
        groups.filter(f"_kind = 'repeated' AND {HAS_PAYMENT}")
        .withColumns(pair_columns)
        .drop(*_INTERNAL_COLUMNS)
    )


def exact_id_join(payments: DataFrame, postings: DataFrame) -> DataFrame:
    """Full outer join on ``txn_id = external_id``, adding duplicate flags and ``_merge``. Null ids never match."""
    groups = materialize_id_groups(payments, postings)
    return (
        get_one_to_one_pairs(groups)
        .unionByName(get_duplicate_id_pairs(groups))
        .unionByName(get_unmatched_pairs(groups))
    )


def get_processor_residuals(pairs: DataFrame) -> DataFrame:
    """Return payments from a first-pass pair table whose non-null id is missing from the ledger."""
    unmatched = pairs.filter("_merge = 'left_only' AND txn_id IS NOT NULL")
    return unmatched.select(
        "txn_id", "user_id_p", "amount_p", "currency_p", "settled_at"
    )


def get_ledger_residuals(pairs: DataFrame) -> DataFrame:
    """Return postings from a first-pass pair table whose non-null id is missing from the processor feed."""
    unmatched = pairs.filter("_merge = 'right_only' AND external_id IS NOT NULL")
    return unmatched.select(
        "external_id", "user_id_l", "amount_l", "currency_l", "posting_date"
    )


def residuals(groups: DataFrame, *extra_columns: str) -> DataFrame:
    """Return records whose non-null id is missing from the other feed, as input for all later passes.

    Output columns: ``is_payment``, ``record_id``, ``user_id``, ``currency``, ``amount``, ``cents``,
    ``event_at``, ``is_repeated`` and any ``extra_columns`` from the id groups.
    """
    return (
        groups.filter(
            "_kind = 'leftover' AND coalesce(txn_id, external_id) IS NOT NULL"
        )
        .selectExpr(
            f"{HAS_PAYMENT} AS is_payment",
            "coalesce(txn_id, external_id) AS record_id",
            "coalesce(user_id_p, user_id_l) AS user_id",
            "coalesce(currency_p, currency_l) AS currency",
            "coalesce(amount_p, amount_l) AS amount",
            "coalesce(settled_at, posting_date) AS event_at",
            "coalesce(dup_flag_p, dup_flag_l) AS is_repeated",
            *extra_columns,
        )
        .withColumn("cents", cents("amount"))
    )


def union_records(
    payments: DataFrame, postings: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union both normalized feeds without matching, using the column names of :func:`residuals`."""

    def to_common_schema(df: DataFrame, feed: Feed) -> DataFrame:
        return df.selectExpr(
            f"{feed is PROCESSOR} AS is_payment",
            f"{feed.id_column} AS record_id",
            "user_id",
            "currency",
            "amount",
            f"{feed.time_column} AS event_at",
            *(name for name in extra_columns if name in df.columns),
        )

    records = to_common_schema(payments, PROCESSOR).unionByName(
        to_common_schema(postings, LEDGER), allowMissingColumns=True
    )
    return records.withColumn("cents", cents("amount"))


def extract_feed_records(
    groups: DataFrame, feed: Feed, columns: list[str]
) -> DataFrame:
    """Extract one feed's records from the id groups and restore their original column names."""
    feed_filter = HAS_PAYMENT if feed is PROCESSOR else HAS_POSTING
    feed_columns = get_feed_columns(groups, feed)[:-1]
    return groups.filter(feed_filter).select(*map(quoted, feed_columns)).toDF(*columns)


def get_feed_columns(groups: DataFrame, feed: Feed) -> list[str]:
    """Return the id-group columns that belong to a feed, with its duplicate flag last."""
    columns = groups.columns
    processor_end = columns.index("dup_flag_p") + 1
    ledger_end = columns.index("dup_flag_l") + 1
    return (
        columns[:processor_end]
        if feed is PROCESSOR
        else columns[processor_end:ledger_end]
    )


def _as_struct(
    df: DataFrame, feed: Feed, other_df: DataFrame, struct_name: str
) -> DataFrame:
    other_columns = set(other_df.columns) - {feed.id_column, feed.time_column}
    suffixed = add_feed_suffix(df.drop("received_at"), feed.suffix, other_columns)
    return suffixed.selectExpr(
        f"{feed.id_column} AS _id", f"struct(*) AS {struct_name}"
    )
