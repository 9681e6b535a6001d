"""Column expressions for parsing and fuzzy matching record IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    exists,
    length,
    levenshtein,
    lit,
    ltrim,
    nullif,
    overlay,
    regexp_extract_all,
    reverse,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from tieout.functions.columns import ColumnOrName, as_column


def parse_serial_number(record_id: ColumnOrName) -> Column:
    """Parse the number from an ID of 1 to 18 digits with an optional ``T`` prefix. Other IDs return null."""
    return when(
        as_column(record_id).rlike(r"\AT?[0-9]{1,18}\z"),
        ltrim(record_id, lit("T")).try_cast("bigint"),
    )


def id_number(record_id: ColumnOrName) -> Column:
    """Return the longest digit sequence in an ID (the first, on ties) without leading zeros, or null.

    The result is robust to prefixes, padding, case changes and surrounding memo text.
    """
    longest_digits = aggregate(
        regexp_extract_all(record_id, lit("[0-9]+"), 0),
        lit(""),
        lambda acc, digits: when(length(digits) > length(acc), digits).otherwise(acc),
    )
    return nullif(ltrim(longest_digits, lit("0")), lit(""))


def edit_signatures(record_id: ColumnOrName) -> Column:
    """Return the hashes of the ID and of each of its single-character deletions.

    Two IDs that are one edit apart always share a signature, so an equi-join finds them.
    """
    text = as_column(record_id)
    positions = sequence(lit(1), length(text) + 1)
    return array_distinct(
        transform(positions, lambda pos: xxhash64(overlay(text, lit(""), pos, 1)))
    )


def classify_single_edit(source: ColumnOrName, target: ColumnOrName) -> Column:
    """Return the single edit that turns ``source`` into ``target`` (replace, insert, delete or swap), or null."""
    source, target = as_column(source), as_column(target)
    length_diff = length(target) - length(source)
    edit_distance = levenshtein(source, target, 2)

    def is_transposition_at(pos: Column) -> Column:
        return overlay(source, reverse(substring(source, pos, 2)), pos, 2) == target

    return when(
        edit_distance == 1,
        when(length_diff > 0, "insert")
        .when(length_diff < 0, "delete")
        .otherwise("replace"),
    ).when(
        (edit_distance == 2)
        & (length_diff == 0)
        & exists(sequence(lit(1), length(source)), is_transposition_at),
        "swap",
    )
