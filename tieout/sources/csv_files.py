"""CSV I/O: lossless round trips, sorted exports and raw lines with line numbers."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tieout.functions.columns import quoted
from tieout.functions.parsing import NULL_TOKENS, replace_null_tokens
from tieout.operators.skew import HotKeys, join_lookup, add_salt
from tieout.session import GROUP_ROWS_KEY, limit, get_shuffle_partitions
from tieout.sources.storage import run_concurrently, scratch_scope, stage

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Spark pads part file numbers to five digits, so only this many sort correctly by name.
_MAX_SORTED_FILES = 100_000

# Fields may contain line breaks, so each file is read back by a single task. This bounds that task's input.
ROWS_PER_FILE = 100_000

# Enable Parquet dictionary encoding for file names, which are often longer than the rest of the row.
FILE_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "true" for name in ("_file", "file_name")
}

# Small enough for a window operator to buffer a block without an external sorter.
_BLOCK_LINES = 4_000


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    file_rows: int | None = ROWS_PER_FILE,
) -> None:
    """Overwrite ``path`` with RFC 4180 files with headers, writing nulls as empty fields and empty strings as ``""``.

    ``file_rows`` is the maximum number of records per file, or None for no limit.
    """
    writer = rows.write.options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer = writer.option("maxRecordsPerFile", file_rows or 0)
    writer.partitionBy([partition_by] if partition_by else []).csv(
        path, mode="overwrite"
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back exactly what :func:`write_csv` wrote."""
    # Spark also reads a quoted empty string as null, unless nullValue is a sentinel that never occurs in the data.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex)
        .csv(path)
    )


def scan_feed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    splittable: bool = False,
) -> DataFrame:
    """Read all columns from well-formed CSV files that share the same header.

    Columns are strings unless a schema is given, so IDs keep their leading zeros. For files with
    differing schemas or malformed lines, use :func:`read_lines` and ``Delivery``.

    Quoted fields may contain line breaks, so each file is read by a single task. If there are no
    multiline fields, set ``splittable`` to read large files in parallel.
    """
    df = spark.read.csv(
        path,
        schema=schema,
        header=True,
        escape='"',
        enforceSchema=False,
        multiLine=not splittable,
    )
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {
            name: replace_null_tokens(quoted(name), null_tokens)
            for name in string_columns
        }
    )


def sink_result_csv(
    results: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite one CSV directory per named result and read the results back."""
    spark = next(iter(results.values())).sparkSession
    run_concurrently(
        spark,
        *(
            partial(write_csv, df, f"{output_dir}/{name}")
            for name, df in results.items()
        ),
    )
    return {
        name: read_csv(spark, f"{output_dir}/{name}", df.schema)
        for name, df in results.items()
    }


def sink_sorted_feed(rows: DataFrame, key: str, path: str) -> None:
    """Write CSV files that are globally sorted by ``key`` (ascending, nulls last) when read in file name order.

    Hot keys are salted to break ties, so their rows can span multiple files.
    """
    sort_columns = [asc_nulls_last(key)]
    if hot_keys := HotKeys.find(rows, [key]):
        rows = add_salt(rows, hot_keys.test())
        sort_columns.append(col("_salt"))
    num_files = min(get_shuffle_partitions(rows.sparkSession), _MAX_SORTED_FILES)
    write_csv(
        rows.repartitionByRange(num_files, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("_salt"),
        path,
        file_rows=None,
    )


def read_sorted_feed(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`sink_sorted_feed`, adding each record's 1-based ``position`` in file order."""
    df = read_csv(spark, path, schema)
    parent_dir = regexp_replace("_file", "[^/]*$", "")
    return _add_row_numbers(with_file_metadata(df), "position", parent_dir).select(
        "position", *map(quoted, df.columns)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, ``line_no`` and ``line_text`` rows. Large files are read in parallel."""
    return number_lines(with_file_metadata(spark.read.text(path)))


def read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, but keep quoted line breaks within a record and number it by its first line.

    A line starts a record if it is preceded by an even number of quotes, so large files are still read in
    parallel. This requires valid quoting: an unbalanced quote merges all lines up to the next one into a
    single malformed record.

    Lines are shuffled once, in small blocks and without the file name. Only fragments of records
    that cross a block boundary are shuffled again.
    """
    with scratch_scope(spark) as outer_scope:
        lines = with_file_metadata(
            spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        )
        lines = stage(
            lines.withColumn("_row", monotonically_increasing_id()),
            "lines",
            **FILE_DICTIONARY_OPTIONS,
        )
        fragments = outer_scope.run(
            stage, _build_record_fragments(lines), "pieces", **FILE_DICTIONARY_OPTIONS
        )
    is_complete = expr("starts AND ends")
    start_line_no = F.max(expr("IF(starts, line_no, NULL)")).over(
        Window.partitionBy("file_name").orderBy("line_no")
    )
    reassembled = (
        fragments.filter(~is_complete)
        .withColumn("start", start_line_no)
        .groupBy("file_name", "start")
        .agg(*_concat_lines_aggs())
    )
    records = (
        fragments.filter(is_complete)
        .drop("starts", "ends")
        .unionByName(stage(reassembled.drop("start"), "records"))
    )
    return records.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))


def _build_record_fragments(lines: DataFrame) -> DataFrame:
    """Return one fragment per record and block, flagging whether it ``starts`` and ``ends`` the record."""
    block_keys = ["source", "block"]
    lines_per_block = min(_BLOCK_LINES, limit(lines.sparkSession, GROUP_ROWS_KEY))
    quote_count = octet_length("line_text") - octet_length(
        replace("line_text", lit('"'))
    )
    lines = lines.withColumnsRenamed(
        {"value": "line_text", "_file": "file_name"}
    ).withColumns(
        {
            "source": xxhash64("file_name", "_split"),
            "block": expr(f"_row DIV {lines_per_block}"),
        }
    )
    file_window = Window.partitionBy("file_name").orderBy("_split", "block")
    block_offsets = lines.groupBy("file_name", "_split", *block_keys).agg(
        (F.sum(count("*")).over(file_window) - F.max("_row")).alias("offset"),
        (F.sum(F.sum(quote_count)).over(file_window) - F.sum(quote_count)).alias(
            "carried"
        ),
    )
    block_offsets = stage(block_offsets, "blocks", **FILE_DICTIONARY_OPTIONS)
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lines.select(*block_keys, "_row", "line_text")
        .join(block_offsets.select(*block_keys, "offset", "carried"), block_keys)
        .withColumns(
            {
                "line_no": expr("_row + offset"),
                "seen": col("carried") + F.sum(quote_count).over(block_window),
            }
        )
        .withColumn(
            "start",
            F.max(when((col("seen") - quote_count) % 2 == 0, col("line_no"))).over(
                block_window
            ),
        )
        .groupBy(*block_keys, "start")
        .agg(*_concat_lines_aggs(), expr("max(seen) % 2 = 0 AS ends"))
        .join(
            block_offsets.select(*block_keys, "file_name").hint("shuffle_hash"),
            block_keys,
        )
        .selectExpr(
            "file_name", "line_no", "line_text", "start IS NOT NULL AS starts", "ends"
        )
    )


def _concat_lines_aggs() -> tuple[Column, Column]:
    """Return aggregate expressions for a group's first ``line_no`` and its ``line_text`` concatenated in order."""
    text = array_join(
        sort_array(collect_list(struct("line_no", "line_text"))).line_text, "\n"
    )
    return F.min("line_no").alias("line_no"), text.alias("line_text")


def with_file_metadata(rows: DataFrame) -> DataFrame:
    """Add the source file path and split offset to rows from a batch or streaming file source."""
    return rows.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.file_block_start AS _split"
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to a text source. Expects the unshuffled output of :func:`with_file_metadata`."""
    return _add_row_numbers(lines, "line_no", col("_file")).selectExpr(
        "_file AS file_name", "line_no", "value AS line_text"
    )


def _add_row_numbers(
    rows: DataFrame, output_column: str, partition_key: Column
) -> DataFrame:
    """Number rows in file order without sorting: each row's position in its split plus the rows in earlier splits."""
    rows = stage(
        rows.withColumn("_row", monotonically_increasing_id()), "rows-in-order"
    )
    cumulative_window = Window.partitionBy(partition_key).orderBy("_file", "_split")
    offsets = (
        rows.groupBy("_file", "_split")
        .agg(F.max("_row").alias("_last"), count("*").alias("_rows"))
        .select(
            "_file",
            "_split",
            (F.sum("_rows").over(cumulative_window) - col("_last")).alias("_offset"),
        )
    )
    return join_lookup(rows, stage(offsets, "offsets"), ["_file", "_split"]).withColumn(
        output_column, expr("_row + _offset")
    )
