"""Helpers for running vectorized code on size-limited batches in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.llm.arrays import slice_by_weight
from tieout.llm.memory import release_memory, release_task_memory
from tieout.session import preferring
from tieout.sources.storage import create_application_folder, create_file, stage

# Approximate bytes of text per chunk. A longer document is never split.
CHUNK_BYTES = 2 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepared_contexts_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, and cap the Arrow batch size unless already set."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, CHUNK_BYTES)
    with _prepared_contexts_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = f"{create_application_folder(spark, 'code')}/tieout-tasks.zip"
        create_file(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _prepared_contexts.add(spark.sparkContext)


def materialize(df: DataFrame, label: str, **options: str | int) -> DataFrame:
    """Stage a DataFrame in shared storage with zstd, then free the shuffle files and memory used to compute it."""
    with preferring(df.sparkSession, {_SHUFFLE_CLEANUP_CONF_KEY: "true"}):
        staged_df = stage(df, label, compression="zstd", **options)
    release_memory(df.sparkSession)
    return staged_df


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield lists of columns, which are cast to ``schema``."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(batch for batch in batches if batch.num_rows)
        yield from (
            pa.record_batch(list(columns), schema=arrow_schema) for columns in results
        )
        release_task_memory()

    return df.mapInArrow(process_partition, schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Split batches on document boundaries and yield ``(chunk, texts)``, with nulls in ``texts`` as empty strings."""
    for batch in batches:
        texts = batch.column("text").cast(pa.string()).fill_null("")
        for chunk_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), CHUNK_BYTES
        ):
            yield batch[chunk_slice], texts[chunk_slice]


def map_texts(
    docs_df: DataFrame,
    func: Callable[[pa.StringArray], Sequence],
    added_ddl: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns followed by those ``func`` computes from the texts, as declared in ``added_ddl``."""
    source_df = docs_df.select(*dict.fromkeys([*keep, "text"]))
    schema = StructType(
        [*source_df.schema.fields[: len(keep)], *StructType.fromDDL(added_ddl)]
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk, texts in iter_text_chunks(batches):
            yield [*chunk.columns[: len(keep)], *func(texts)]

    return map_batches(source_df, process_partition, schema)
