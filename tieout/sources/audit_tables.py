"""Write run results as SQL tables in the session catalog and run audit queries against them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.columns import quoted
from tieout.operators.verdict import RESULT_FILTERS
from tieout.sources.storage import qualify_path, run_concurrently


def sink_audit_tables(
    results: Mapping[str, DataFrame], database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, and overwrite one table under ``location`` per named result.

    ``location`` defaults to the database's warehouse directory, so the tables outlive the application.
    """
    spark = next(iter(results.values())).sparkSession
    if location is None:
        database_exists = spark.catalog.databaseExists(quoted(database))
        default_location = (
            f"{spark.conf.get('spark.sql.warehouse.dir')}/{database.lower()}.db"
        )
        location = (
            unquote(spark.catalog.getDatabase(quoted(database)).locationUri)
            if database_exists
            else default_location
        )
    # The catalog would resolve a relative path against the warehouse directory.
    location = qualify_path(spark, location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :location",
        args={"location": location},
    )

    def overwrite_table(name: str, df: DataFrame) -> None:
        table = f"{quoted(database)}.{name}"
        df.write.saveAsTable(
            table, format="parquet", mode="overwrite", path=f"{location}/{name}"
        )

    run_concurrently(
        spark, *(partial(overwrite_table, name, df) for name, df in results.items())
    )


def has_audit_tables(spark: SparkSession, database: str) -> bool:
    return all(
        spark.catalog.tableExists(f"{quoted(database)}.{name}")
        for name in RESULT_FILTERS
    )


def count_audit_rows(spark: SparkSession, database: str) -> DataFrame:
    """Return a single row with the row count of each audit table."""
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {quoted(database)}.{name}) AS {name}"
        for name in RESULT_FILTERS
    )
    return spark.sql(f"SELECT {count_subqueries}")


def top_exception_reasons(spark: SparkSession, database: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent reason combinations in the exceptions table, breaking ties lexicographically."""
    return spark.sql(
        f"""SELECT exception_reasons, count(*) AS n FROM {quoted(database)}.exceptions
            GROUP BY ALL ORDER BY n DESC, exception_reasons LIMIT {k:d}"""
    )
