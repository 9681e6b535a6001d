"""Read, write and parse run summaries as JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_values,
    schema_of_variant,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tieout.functions.columns import null_as_false, alias_columns
from tieout.operators.summary import SUMMARY_METRICS

# Patterns matching the Spark variant types accepted for each metric data type.
_ACCEPTED_TYPE_PATTERNS = {"bigint": "^BIGINT", "double": "^(BIGINT|DECIMAL|DOUBLE)"}


def sink_summary_json(summary: DataFrame, path: str) -> None:
    """Overwrite the folder at ``path`` with a single file containing the one-row summary as a JSON object."""
    summary.repartition(1).write.json(path, mode="overwrite")


def write_summary_archive(documents: DataFrame, path: str) -> None:
    """Overwrite the folder at ``path`` with an archive of (``path``, ``summary_json``) records.

    With one file per run, creating, listing and opening files costs far more than parsing. The archive packs many
    documents into each JSON Lines file as strings, so a malformed one is preserved and cannot corrupt the others.
    """
    documents.selectExpr("string(path) AS path", "summary_json").write.json(
        path, mode="overwrite"
    )


def read_summary_json(
    spark: SparkSession, paths: str | list[str], archived: bool = False
) -> DataFrame:
    """Read one row per summary, with its ``path`` and the columns from :func:`parse_summaries`.

    Each file is a single summary or, if ``archived`` is set, a part file from :func:`write_summary_archive`.
    """
    if archived:
        return parse_summaries(
            spark.read.json(
                paths, "path string, summary_json string", recursiveFileLookup=True
            )
        )
    files = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    return parse_summaries(
        files.selectExpr("_metadata.file_path AS path", "value AS summary_json")
    )


def parse_summaries(runs: DataFrame) -> DataFrame:
    """Replace ``summary_json`` with ``readable``, the five metrics, ``exceptions_by_type`` and ``has_breakdown``.

    Metrics are extracted, never recomputed. A missing or wrongly typed metric becomes null without
    affecting the others. ``readable`` is false unless the text is exactly one JSON object.
    """
    # The parser ignores trailing content after a complete value. To detect it, wrap the text in an array
    # with its own hash as a sentinel, which is the second element only if there is no trailing content.
    sentinel = xxhash64("summary_json")
    wrapped = try_parse_json(
        concat(lit("["), "summary_json", lit(","), sentinel.cast("string"), lit("]"))
    )
    fields = when(
        try_variant_get("_sealed", "$[1]", "bigint") == sentinel,
        try_variant_get("_sealed", "$[0]", "map<string, variant>"),
    )
    metrics = {
        name: _parse_variant_number(col("_fields")[name], dtype)
        for name, dtype in SUMMARY_METRICS.items()
    }
    by_type = try_variant_get(
        col("_fields")["exceptions_by_type"], "$", "map<string, variant>"
    )
    total_exceptions = aggregate(
        map_values("exceptions_by_type"),
        lit(0).cast("decimal(38)"),
        lambda acc, count: acc + coalesce(count, lit(0)),
    )
    return (
        runs.withColumn("_sealed", wrapped)
        .withColumn("_fields", fields)
        .select(
            *(name for name in runs.columns if name != "summary_json"),
            col("_fields").isNotNull().alias("readable"),
            *alias_columns(metrics),
            transform_values(
                by_type, lambda _, count: _parse_variant_number(count, "bigint")
            ).alias("exceptions_by_type"),
        )
        .withColumn("has_breakdown", null_as_false(total_exceptions > 0))
    )


def explode_breakdown(summaries: DataFrame, *keep: str) -> DataFrame:
    """Explode parsed summaries into one row per exception type, skipping those without a positive total count."""
    entries = explode(when(col("has_breakdown"), col("exceptions_by_type")))
    return summaries.select(*keep, entries.alias("exception_type", "count"))


def build_report_rows(summary: DataFrame) -> DataFrame:
    """Unpivot a parsed summary into report rows with ``section``, ``figure`` and ``value`` columns."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in SUMMARY_METRICS)
    metrics = summary.selectExpr(
        "'summary' AS section",
        f"stack({len(SUMMARY_METRICS)}, {stack_args}) AS (figure, value)",
    )
    return metrics.union(
        explode_breakdown(summary).selectExpr(
            "'breakdown'", "exception_type", "double(count)"
        )
    )


def _parse_variant_number(value: Column, dtype: str) -> Column:
    return when(
        schema_of_variant(value).rlike(_ACCEPTED_TYPE_PATTERNS[dtype]),
        try_variant_get(value, "$", dtype),
    )
