"""Seeded hash-based sampling. Results depend only on row content, so they are stable across retries and repartitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, get, lit, md5, pmod, substring, xxhash64

from tieout.functions.columns import ColumnOrName, as_column, null_as_false

Seed = int | str


def hash_uniform(seed: Seed, key: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of the MD5 of ``seed:key``, or null for a null key.

    MD5 is used because an auditor can recompute it on any system.
    """
    return conv(substring(_seeded_md5(seed, key), 1, 8), 16, 10).cast("bigint") / 2**32


def is_sampled(seed: Seed, key: ColumnOrName, fraction: float) -> Column:
    """Return true where :func:`hash_uniform` is below ``fraction``. A larger fraction samples a superset."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies between 0 and 1, got {fraction}")
    if fraction * 2**32 > 2**32 - 1:
        return as_column(key).isNotNull()
    # Zero-padded hex strings sort in numeric order, so no conversion to an integer is needed.
    return null_as_false(_seeded_md5(seed, key) < f"{math.ceil(fraction * 2**32):08x}")


def hash_bucket(num_buckets: int, seed: Seed, *keys: ColumnOrName) -> Column:
    """Return a uniform integer in [0, num_buckets). Much cheaper than :func:`hash_uniform`, but Spark-specific."""
    return pmod(xxhash64(lit(str(seed)), *keys), lit(num_buckets))


def hash_choice(options: Sequence[object], seed: Seed, *keys: ColumnOrName) -> Column:
    """Select one of ``options`` uniformly by hashing the keys."""
    return get(lit(list(options)), hash_bucket(len(options), seed, *keys).cast("int"))


def _seeded_md5(seed: Seed, key: ColumnOrName) -> Column:
    return md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))
