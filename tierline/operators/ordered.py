"""Skew-tolerant window functions over each key's ordered rows.

Non-skewed keys use a regular window. Hot keys are range-partitioned into slices of consecutive
rows. Each slice is windowed separately, and one summary row per slice supplies the values needed
from preceding and following slices.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tierline.functions.values import differs
from tierline.operators.ranking import last_per_key
from tierline.operators.skew import SALTS_PER_TASK, find_hot_keys
from tierline.scratch import materialize
from tierline.session import get_shuffle_partitions

_SLICE = "_slice"
_SLICE_KEY = "_slice_key"
_COUNTS = "_counts"


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be evaluated per slice and combined across slices.

    ``over`` evaluates ``value`` over a window, ``summarize`` aggregates a slice to one value (given
    the rows' sort keys), and ``combine`` merges the within-slice and cross-slice results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous(*columns: str) -> WindowScan:
    """Return a scan for the previous row's columns as a struct; null for a key's first row."""
    return WindowScan(struct(*columns), lambda v, w: lag(v).over(w), max_by, coalesce)


def next_row(*columns: str) -> WindowScan:
    """Return a scan for the next row's columns as a struct; null for a key's last row."""
    return WindowScan(struct(*columns), lambda v, w: lead(v).over(w), min_by, coalesce)


def max_before(value: Column) -> WindowScan:
    """Return a scan for the maximum non-null value in the key's preceding rows."""
    return WindowScan(
        value, lambda v, w: F.max(v).over(_earlier(w)), lambda v, _: F.max(v), greatest
    )


def count_before(condition: Column | None = None) -> WindowScan:
    """Return a scan that counts the key's preceding rows, optionally filtered by ``condition``."""
    return WindowScan(
        lit(1) if condition is None else condition.cast("int"),
        lambda v, w: coalesce(F.sum(v).over(_earlier(w)), lit(0)),
        lambda v, _: F.sum(v),
        operator.add,
    )


def count_all(condition: Column) -> WindowScan:
    """Return a scan that counts all of the key's rows that match ``condition``."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowScan(
        condition.cast("int"),
        lambda v, w: F.sum(v).over(w.rowsBetween(*unbounded_frame)),
        lambda v, _: F.sum(v),
        lambda _, total_count: total_count,
    )


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. ``sliced`` holds hot keys, if any, and ``ordinary`` the rest.

    For non-skewed keys, a chain of scans and filters needs only one shuffle and one sort.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        tiebreak: Sequence[str] = (),
    ) -> "OrderedRows":
        """Order the rows within each key.

        Rows with the same ``order`` values are deduplicated, keeping the last by ``tiebreak``.
        """
        hot_keys, sliced = find_hot_keys(df, keys), None
        if hot_keys:
            max_slices = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
            sliced = (
                last_per_key(df.where(hot_keys.is_hot()), [*keys, *order], tiebreak)
                .repartitionByRange(
                    min(max_slices, sum(hot_keys.salts.values())), *keys, *order
                )
                .withColumn(_SLICE, spark_partition_id())
            )
            df = df.where(~hot_keys.is_hot())
        sort_key = struct(*order)
        window = Window.partitionBy(*keys).orderBy(*order, *tiebreak)
        is_last_for_sort_key = differs(lead(sort_key).over(window), sort_key)
        ordinary = (
            df.withColumn(_COUNTS, is_last_for_sort_key).where(_COUNTS).drop(_COUNTS)
        )
        return cls(keys, order, ordinary, sliced)

    def scan(self, **scans: WindowScan) -> "OrderedRows":
        """Add one column per scan."""
        return replace(
            self,
            ordinary=self._scanned(self.ordinary, self.keys, scans),
            sliced=None if self.sliced is None else self._scanned_in_slices(scans),
        )

    def where(self, condition: Column) -> "OrderedRows":
        """Filter the rows. Subsequent scans see only the matching rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE))

    def _scanned(
        self, df: DataFrame, keys: Sequence[str], scans: dict[str, WindowScan]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return df.withColumns(
            {name: s.over(s.value, window) for name, s in scans.items()}
        )

    def _scanned_in_slices(self, scans: dict[str, WindowScan]) -> DataFrame:
        # Range partition bounds are sampled, so materialize to give both uses the same slices.
        materialized = materialize(self.sliced)
        slice_keys = [*self.keys, _SLICE]
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_columns = {name: f"_carried_{name}" for name in scans}
        summaries = (
            materialized.groupBy(*slice_keys)
            .agg(
                *(
                    s.summarize(s.value, struct(*self.order)).alias(n)
                    for n, s in scans.items()
                )
            )
            .select(
                struct(*slice_keys).alias(_SLICE_KEY),
                *(
                    s.over(col(n), cross_slice_window).alias(carry_columns[n])
                    for n, s in scans.items()
                ),
            )
        )
        return (
            self._scanned(materialized, slice_keys, scans)
            .join(materialize(summaries), struct(*slice_keys) == col(_SLICE_KEY))
            .withColumns(
                {n: s.combine(col(n), col(carry_columns[n])) for n, s in scans.items()}
            )
            .drop(_SLICE_KEY, *carry_columns.values())
        )
