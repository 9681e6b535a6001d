"""Running aggregates over ordered groups of any size.

An ordinary group is one window partition. A hot group is range-partitioned into slices at sampled
boundaries; each slice runs its own window and is then combined with the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from tieout.functions.columns import ColumnOrName, alias_columns
from tieout.operators.skew import HotKeys, join_lookup
from tieout.session import GROUP_ROWS_KEY, limit
from tieout.sources.storage import stage

# Allows fewer than 2^16 boundaries in total, which limits the size of both tables that a scan broadcasts.
_MAX_SEARCH_STEPS = 16

# Sampled boundaries give uneven slices, so the average slice is kept well below the group row limit.
_MAX_BOUNDARIES_PER_GROUP = 8

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINERS = {"sum": lambda a, b: coalesce(a + b, a, b), "min": least, "max": greatest}


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A cumulative sum, minimum or maximum from the start of the group to the current row. Nulls are ignored."""

    kind: Literal["sum", "min", "max"]
    value: ColumnOrName
    inclusive: bool = True
    backwards: bool = False

    def frame(
        self, keys: Sequence[str], order_by: Sequence[str], inclusive: bool
    ) -> WindowSpec:
        window = Window.partitionBy(*keys).orderBy(
            *(desc(name) if self.backwards else name for name in order_by)
        )
        return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


class OrderedScan:
    """A skew-aware scan partitioned by ``keys`` and sorted by ``order_by``, planned from a sample of ``rows``.

    Results are correct for any boundaries, so ``rows`` may be a cheaper table than the one scanned later,
    such as its input, provided that it has at least as many rows for every key and sort position. Rows with
    equal sort keys share a slice: aggregate them first, or end ``order_by`` with an id as a tiebreaker.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self.order = list(order_by)
        self._layout = self._layout_of(rows)
        self._hot = HotKeys.find(rows, keys)
        self._cuts, self._search_steps = (
            self._sample_cuts(rows) if self._hot else (None, 0)
        )

    def without_hot_copies(self, rows: DataFrame) -> DataFrame:
        """Deduplicate if there are hot keys, to avoid oversized slices. Only for scans that duplicates cannot affect."""
        return rows.distinct() if self._hot else rows

    def running(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add the named running aggregates. A second call on the result reuses its shuffle."""
        if self._layout_of(rows) != self._layout:
            raise TypeError(
                f"the scan was prepared for {self._layout}, but the rows have {self._layout_of(rows)}"
            )
        if not self._hot:
            return rows.withColumns(self._windowed(self.keys, columns))
        if "_slice" not in rows.columns:
            rows = self._sliced(rows)
        partition_keys = [*self.keys, "_slice"]
        partial_df = rows.withColumns(self._windowed(partition_keys, columns))
        combined = {
            name: _COMBINERS[spec.kind](col(f"_carry.{name}"), col(name))
            for name, spec in columns.items()
        }
        return (
            join_lookup(
                partial_df, broadcast(self._carries(rows, columns)), partition_keys
            )
            .withColumns(combined)
            .drop("_carry")
        )

    def ranked(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running(rows, **{output_column: RunningAggregate("sum", lit(1))})

    def _layout_of(self, rows: DataFrame) -> dict[str, str]:
        return {
            name: dtype
            for name, dtype in rows.dtypes
            if name in (*self.keys, *self.order)
        }

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before the row in a hot group, otherwise 0."""
        if self.keys:
            with_boundaries = join_lookup(rows, broadcast(self._cuts), self.keys)
        else:
            with_boundaries = rows.withColumn("_cuts", self._cuts.scalar())
        with_boundaries = with_boundaries.withColumns(
            {"_place": struct(*self.order), "_passed": lit(0)}
        )
        # Unroll the binary search so it stays in codegen, where the boundaries are not copied for each row.
        for step in (2**power for power in reversed(range(self._search_steps))):
            increment_sql = (
                f"IF(try_element_at(_cuts, _passed | {step}) <= _place, {step}, 0)"
            )
            with_boundaries = with_boundaries.withColumn(
                "_passed", expr(f"_passed | {increment_sql}")
            )
        # The explode stops the optimizer from inlining the steps, which would double the expression size at each step.
        return with_boundaries.withColumn("_slice", explode(array("_passed"))).drop(
            "_cuts", "_place", "_passed"
        )

    def _windowed(
        self, partition_keys: Sequence[str], columns: dict[str, RunningAggregate]
    ) -> dict[str, Column]:
        return {
            name: _AGGREGATES[spec.kind](spec.value).over(
                spec.frame(partition_keys, self.order, spec.inclusive)
            )
            for name, spec in columns.items()
        }

    def _carries(
        self, rows: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice of a hot group, aggregate all slices that precede it in the scan direction."""
        slice_totals = (
            rows.filter(self._hot.test())
            .groupBy(*self.keys, "_slice")
            .agg(
                *alias_columns(
                    {
                        name: _AGGREGATES[spec.kind](spec.value)
                        for name, spec in columns.items()
                    }
                )
            )
        )
        prefix_aggregates = {
            name: _AGGREGATES[spec.kind](name).over(
                spec.frame(self.keys, ["_slice"], inclusive=False)
            )
            for name, spec in columns.items()
        }
        return slice_totals.select(
            *self.keys,
            "_slice",
            struct(*alias_columns(prefix_aggregates)).alias("_carry"),
        )

    def _sample_cuts(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Return the sorted slice boundaries of each hot group and the number of binary search steps needed."""
        target_fraction = _MAX_BOUNDARIES_PER_GROUP / limit(
            rows.sparkSession, GROUP_ROWS_KEY
        )
        fraction = min(
            0.5,
            target_fraction,
            2 ** (_MAX_SEARCH_STEPS - 1) / self._hot.estimated_rows,
        )
        search_steps = int(1.5 * fraction * self._hot.estimated_rows + 1).bit_length()
        boundaries = (
            rows.filter(self._hot.test())
            .select(*self.keys, struct(*self.order).alias("_cut"))
            .sample(fraction, seed=1)
            .limit(2**search_steps - 1)
            .groupBy(*self.keys)
            .agg(sort_array(collect_set("_cut")).alias("_cuts"))
        )
        # Materialize the sample so that every stage and every retry uses the same boundaries.
        return stage(boundaries, "cuts"), search_steps
