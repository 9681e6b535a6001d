"""Spark session defaults and the size limits that the library reads from the session config."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark import SparkConf
from pyspark.sql import SparkSession

GROUP_ROWS_KEY = "spark.tieout.groupRows"
SOLVER_ROWS_KEY = "spark.tieout.solverRows"
STATE_ROWS_KEY = "spark.tieout.stateRows"

# These limits only select the execution strategy. They never affect results.
_LIMIT_DEFAULTS = {
    GROUP_ROWS_KEY: 20_000,  # Hot key threshold: keys with more rows are split across tasks
    SOLVER_ROWS_KEY: 500_000,  # Max size of a matching problem solved in memory by one task
    STATE_ROWS_KEY: 1_000_000,  # Max in-memory streaming state rows per partition; longer histories use a bulk join
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults. The library also works with any other session."""
    conf = SparkConf().setAppName("tieout")
    conf.setAll(list({**_SESSION_DEFAULTS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def limit(spark: SparkSession, key: str) -> int:
    """Return the configured value of a ``spark.tieout.*`` limit, or its default."""
    return int(spark.conf.get(key, str(_LIMIT_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles AQE cannot resize: the configured value or the default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session.

    Contexts may overlap across threads; each setting is reference-counted and unset when the last one exits.
    """
    with _conf_ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            for key in managed_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)
