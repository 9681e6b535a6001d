"""Limit the memory footprint of the driver and the Python workers across many consecutive jobs.

Native allocators retain freed memory: from training examples in Python, and from compiling each job's code
in the JVM. Heap limits do not cover this memory, and over many jobs it adds up to hundreds of megabytes.
Spark reuses Python workers, so memory retained by one job counts against the executor in all later jobs.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from contextlib import suppress
from functools import lru_cache, partial, wraps
from typing import TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaGateway
from py4j.protocol import Py4JError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

T = TypeVar("T")

# Maps each populated cache in this process to the id of the Spark stage that last used it.
_last_stages: dict[Callable, int | None] = {}


def release_memory(spark: SparkSession) -> None:
    """Release freed memory in this process and the session's JVM to the OS, where the platform supports it."""
    _trim_process_heap()
    with suppress(Py4JError, PySparkException):
        _build_jvm_trim_command(spark.sparkContext._gateway)()


def cached_while_used(load: Callable[[str], T]) -> Callable[[str], T]:
    """Cache the latest result of ``load`` until this process finishes a task in a stage that has not used it."""
    cached_load = lru_cache(maxsize=1)(load)

    @wraps(load)
    def wrapper(key: str) -> T:
        _last_stages[cached_load] = _get_current_stage_id()
        return cached_load(key)

    return wrapper


def release_task_memory() -> None:
    """At the end of a task, clear caches last used by other stages and release freed worker memory to the OS."""
    for cached_load, stage_id in list(_last_stages.items()):
        if stage_id != _get_current_stage_id():
            cached_load.cache_clear()
            del _last_stages[cached_load]
    _trim_process_heap()


def _get_current_stage_id() -> int | None:
    context = TaskContext.get()
    return context.stageId() if context else None


def _trim_process_heap() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


@lru_cache(maxsize=1)
def _build_jvm_trim_command(gateway: JavaGateway) -> Callable[[], str]:
    """Build the JMX call equivalent to ``jcmd System.trim_native_heap``. Not all JVMs support it."""
    jvm = gateway.jvm
    param_types = gateway.new_array(jvm.Class, 4)
    arguments = gateway.new_array(jvm.Object, 4)
    class_names = (
        "javax.management.ObjectName",
        "java.lang.String",
        "[Ljava.lang.Object;",
        "[Ljava.lang.String;",
    )
    for i, class_name in enumerate(class_names):
        param_types[i] = jvm.Class.forName(class_name)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Py4J cannot access the implementation class, so look up the method on its public interface.
    invoke = jvm.Class.forName("javax.management.MBeanServer").getMethod(
        "invoke", param_types
    )
    return partial(
        invoke.invoke,
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
        arguments,
    )
