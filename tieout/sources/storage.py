"""Shared storage for intermediate tables and small control files, on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tieout.session import preferring

T = TypeVar("T")

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tieout-")
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.deleteOnExit(path)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_application_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in shared storage that is deleted when the application exits."""
    folder = _make_folder(spark, get_shared_root(spark), label)
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.deleteOnExit(path)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in shared storage that is deleted on scope exit, or on application exit if unscoped."""
    scope = _current_scope.get()
    return (
        _make_folder(spark, scope, label)
        if scope
        else create_application_folder(spark, label)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Context]:
    """Delete all data staged in a ``with`` block on exit, which invalidates the DataFrames that read it.

    Data staged through the yielded context's ``run`` method is outside the scope and is retained.
    """
    folder = create_scratch_folder(spark, "scope")
    outer_context = copy_context()
    token = _current_scope.set(folder)
    try:
        yield outer_context
    finally:
        _current_scope.reset(token)
        _remove_scratch(spark, folder)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch folder."""
    return output_dir.rstrip("/") if output_dir else create_scratch_folder(spark, label)


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    rows.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(
    rows: DataFrame, label: str, partition_by: str | None = None, **options: str | int
) -> DataFrame:
    """Materialize a DataFrame as Parquet for reuse and truncate its lineage.

    Unlike a cache, the table survives executor loss, and each reader prunes its own columns.
    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, label)
    # The write dominates the cost, so disable dictionary encoding and use concurrent writers to avoid a sort.
    with preferring(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"} if partition_by else {}
    ):
        writer = rows.write.option("parquet.enable.dictionary", False).options(
            **options
        )
        writer.parquet(f"{folder}/rows", partitionBy=partition_by)
    staged_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _staged_folders[staged_df] = folder
    return staged_df


def drop_staged(*tables: DataFrame) -> None:
    """Delete tables returned by ``stage``, which must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if folder := _staged_folders.pop(table, None):
            _remove_scratch(table.sparkSession, folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def qualify_path(spark: SparkSession, location: str) -> str:
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder so that all its files appear at ``target`` at once. The target must not exist."""
    (file_system, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(target)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def create_file(spark: SparkSession, location: str, content: str | bytes = "") -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    folder, _, name = location.rpartition("/")
    file_system, path = _get_fs_and_path(spark, location)
    _, temp_path = _get_fs_and_path(spark, f"{folder}/_{name}.draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


def read_file(spark: SparkSession, location: str) -> str:
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _make_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = f"{parent}/tieout-{label}-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    return folder


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
