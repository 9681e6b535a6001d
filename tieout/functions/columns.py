"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that Spark reads it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def null_as_false(condition: ColumnOrName) -> Column:
    """Treat a null condition as false, so that the result and its negation cover every row."""
    return as_column(condition).eqNullSafe(True)


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``, returning 0 instead of null if there are no values."""
    value = as_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))
