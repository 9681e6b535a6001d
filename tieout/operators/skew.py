"""Skew-aware windows and joins that stay parallel when one key holds a large share of the rows.

Hot keys are common in payment data: null ids, placeholder ids, the guest account, the home currency.
They are detected by sampling, which affects only the query plan, never the result.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tieout.functions.columns import alias_columns, quoted
from tieout.session import GROUP_ROWS_KEY, limit, get_shuffle_partitions

# Keys beyond the 10,000 most frequent get no skew handling: each holds under 0.01% of the rows.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLE_HITS = 40

# Maximum number of salt buckets per side for one key in a many-to-many grid join.
_MAX_GRID_SIDE = 256


@dataclass(frozen=True)
class HotKeys:
    """Key values that have too many rows for one task, stored as 64-bit hashes."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    estimated_rows: int = 0

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str]) -> HotKeys:
        """Detect hot keys by running one small Spark job over a sample of the key columns."""
        max_group_rows = limit(df.sparkSession, GROUP_ROWS_KEY)
        fraction = min(1.0, _SAMPLE_HITS / max_group_rows)
        top_keys = (
            df.sample(fraction, seed=0)
            .groupBy(expr(_hash_sql(columns)))
            .count()
            .filter(f"count >= {max_group_rows * fraction}")
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        sampled_rows = sum(count for _, count in top_keys)
        return cls(
            tuple(columns),
            tuple(key_hash for key_hash, _ in top_keys),
            round(sampled_rows / fraction),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def test(self, *columns: str) -> Column:
        """Return a predicate that is true for rows with a hot key. ``columns`` overrides the key column names."""
        if not self:
            return lit(False)
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return expr(f"{_hash_sql(columns or self.columns)} IN ({hash_literals})")


def content_hash(df: DataFrame) -> Column:
    return xxhash64(
        *(
            quoted(name)
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )


def add_salt(df: DataFrame, condition: Column) -> DataFrame:
    """Add ``_salt``: a hash that differs even between duplicate rows, or null where ``condition`` is not met.

    Each partition is sorted by content hash before its rows are numbered, so a retried task assigns
    the same salts as the failed attempt regardless of input order.
    """
    sorted_df = df.withColumn(
        "_salt", when(condition, content_hash(df))
    ).sortWithinPartitions("_salt")
    return sorted_df.withColumn(
        "_salt",
        expr("IF(_salt IS NULL, NULL, xxhash64(monotonically_increasing_id()))"),
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, using null-safe equality.

    The null-safe join shuffles both sides itself rather than inheriting the partitioning of an
    adjacent aggregate. Adaptive query execution (AQE) needs this plan shape to split a hot key.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()),
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    small_groups_only: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row with a single shuffle.

    Ordinary groups use a window. Hot groups are aggregated map-side, get their aggregates by broadcast
    (at most ``MAX_HOT_KEYS`` rows) and are salted across all tasks. The aggregates in
    ``small_groups_only`` are not computed for hot groups, where their values are undefined.
    """
    all_aggregates = {**aggregates, **(small_groups_only or {})}
    hot_keys = HotKeys.find(df, keys)
    # The window sorts on a hash first, which is much faster than comparing ids with a common prefix.
    window = Window.partitionBy("_part", *keys)
    window_columns = {
        name: aggregate.over(window) for name, aggregate in all_aggregates.items()
    }
    key_hash = expr(_hash_sql(keys))
    if not hot_keys:
        return (
            df.withColumn("_part", key_hash).withColumns(window_columns).drop("_part")
        )

    hot_aggregates = (
        df.filter(hot_keys.test())
        .groupBy(*keys)
        .agg(struct(*alias_columns(aggregates)).alias("_hot"))
    )
    salted_df = (
        add_salt(df, hot_keys.test())
        .withColumn("_part", coalesce("_salt", key_hash))
        .drop("_salt")
    )
    return (
        join_lookup(
            salted_df.withColumns(window_columns), broadcast(hot_aggregates), keys
        )
        .withColumns({name: coalesce(f"_hot.{name}", name) for name in aggregates})
        .drop("_hot", "_part")
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_count_col: str,
    right_count_col: str,
) -> DataFrame:
    """Run an inner equi-join that distributes many-to-many keys over a grid of tasks.

    ``left_count_col`` and ``right_count_col`` name columns, on both inputs, that hold the key's row count on
    each side. Each left row is salted to one grid row and replicated to every grid column, and vice versa for
    right rows, so each pair is produced exactly once. Falls back to a plain join when no key is large.
    """
    spark = left.sparkSession
    max_group_rows = limit(spark, GROUP_ROWS_KEY)
    if right.filter(
        f"double({left_count_col}) * {right_count_col} > {max_group_rows}"
    ).isEmpty():
        return left.join(right.drop(left_count_col, right_count_col), list(keys))

    rows_per_cell = max(1, max_group_rows // 20)
    height, width = (
        least(ceil(col(count_col) / rows_per_cell), lit(_MAX_GRID_SIDE))
        for count_col in (left_count_col, right_count_col)
    )
    join_keys = [*keys, "_grid_row", "_grid_column"]

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        num_salts: Column,
        replica_col: str,
        num_replicas: Column,
    ) -> DataFrame:
        return (
            add_salt(
                df.filter(f"{left_count_col} > 0 AND {right_count_col} > 0"),
                num_salts > 1,
            )
            .withColumn(salt_col, pmod(coalesce("_salt", lit(0)), num_salts))
            .drop("_salt")
            .withColumn(replica_col, explode(sequence(lit(0), num_replicas - 1)))
            # Use a fixed partition count, because small inputs can produce a large join output.
            .repartition(get_shuffle_partitions(spark), *join_keys)
        )

    left = salt_and_replicate(left, "_grid_row", height, "_grid_column", width)
    right = salt_and_replicate(right, "_grid_column", width, "_grid_row", height).drop(
        left_count_col, right_count_col
    )
    return left.join(right.hint("merge"), join_keys).drop("_grid_row", "_grid_column")


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *map(quoted, columns)])})"
