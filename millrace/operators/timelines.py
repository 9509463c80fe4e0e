"""Skew-aware ordered windows that never process a hot key in a single task.

A window partitioned by key sorts all of a key's rows in one task. This module uses a fixed-size
sample to detect hot keys and splits each into contiguous ranges called *slices*. Their windows run
per slice, and the results are combined with a table of per-slice aggregates that covers the rest
of the key. All other (cold) keys use one shuffle and a regular window.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millrace.functions.conditions import is_distinct_from
from millrace.operators.joins import lookup_join
from millrace.operators.latest import greatest_per_key

# A key is hot if it would fill half a shuffle partition. A key of that size is expected to yield
# _SAMPLES_PER_HOT_KEY samples, and a slice boundary is placed every _SAMPLES_PER_SLICE samples.
_SAMPLES_PER_HOT_KEY = 24
_SAMPLES_PER_SLICE = 4
MIN_HOT_ROWS = 500
# Caps the size of the sample, boundary list and broadcast aggregates, regardless of input size.
MAX_HOT_KEYS = 8192

SLICE_COL = "_slice"


class Scan(NamedTuple):
    """A window computation that derives a value for each row from other rows with the same key."""

    value: Column
    # Evaluates the scan over an ordered window.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregates a slice to a single value, given the value and ordering columns.
    summary: Callable[[Column, Column], Column]
    # Merges the result from the row's own slice with the result from the other slices.
    combine: Callable[[Column, Column], Column]


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null value in the key's preceding rows."""
    return Scan(
        value,
        lambda values, window: last(values, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        lambda values, order: max_by(values, when(isnotnull(values), order)),
        coalesce,
    )


def next_value(value: Column) -> Scan:
    """Build a scan for the value in the key's next row. ``value`` must never be null."""
    return Scan(
        value, lambda values, window: lead(values).over(window), min_by, coalesce
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum value in the key's preceding rows."""
    return Scan(
        value,
        lambda values, window: F.max(values).over(_preceding_rows_window(window)),
        lambda values, _: F.max(values),
        greatest,
    )


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum over the key's preceding rows, or 0 if there are none."""
    return Scan(
        value,
        lambda values, window: coalesce(
            F.sum(values).over(_preceding_rows_window(window)), lit(0)
        ),
        lambda values, _: F.sum(values),
        lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
    )


class DedupSpec(NamedTuple):
    """Deduplicate rows by key and ``column``, keeping the row with the highest ``preference``."""

    column: str
    preference: Column


@dataclass(frozen=True)
class Timelines:
    """Rows ordered per key, supporting multiple scans without reshuffling the rows."""

    keys: Sequence[str]
    order: Sequence[str]
    cold: DataFrame
    # Hot-key rows with their slice numbers, or None if there are no hot keys.
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int,
        dedup: DedupSpec | None = None,
    ) -> Timelines:
        """Build timelines by splitting the input into cold keys and sliced hot keys.

        Args:
            order: Columns that order the rows within a key. Must have no ties after deduplication.
            row_count: Approximate number of input rows. Must not be an underestimate.
        """
        cold, hot = df, None
        if boundaries := _find_slice_boundaries(df, keys, order, row_count):
            cold = df.filter(~boundaries.is_hot)
            hot = df.filter(boundaries.is_hot)
            if dedup:
                # Slicing cannot split a large group of duplicates, so reduce them before shuffling.
                hot = greatest_per_key(hot, [*keys, dedup.column], dedup.preference)
            hot = hot.withColumn(SLICE_COL, boundaries.slice_number)
        if dedup:
            dedup_window = Window.partitionBy(*keys).orderBy(
                dedup.column, dedup.preference.desc()
            )
            dedup_key = struct(dedup.column)
            cold = cold.withColumn(
                "_is_kept",
                is_distinct_from(dedup_key, lag(dedup_key).over(dedup_window)),
            )
            cold = cold.filter("_is_kept").drop("_is_kept")
        return cls(keys, order, cold, hot)

    @property
    def rows(self) -> DataFrame:
        return self.per_key(lambda df: df)

    def per_key(self, func: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``func`` to the cold and hot rows separately and union the results.

        ``func`` must process keys independently and aggregate before any step that needs a whole
        key in one task. Cold rows are already partitioned by key, so they need no extra shuffle.
        """
        cold = func(self.cold)
        return (
            cold
            if self.hot is None
            else cold.unionByName(func(self.hot.drop(SLICE_COL)))
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timelines:
        """Apply a transformation that filters rows or adds columns."""
        return replace(
            self, cold=func(self.cold), hot=None if self.hot is None else func(self.hot)
        )

    def scan(self, **scans: Scan) -> Timelines:
        """Add a column for each scan."""
        cold = self.cold.withColumns(self._within(self.keys, scans))
        return replace(
            self, cold=cold, hot=None if self.hot is None else self._scan_slices(scans)
        )

    def _within(
        self, partition_cols: Sequence[str], scans: Mapping[str, Scan]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return {name: scan.over(scan.value, window) for name, scan in scans.items()}

    def _scan_slices(self, scans: Mapping[str, Scan]) -> DataFrame:
        partition_cols = [*self.keys, SLICE_COL]
        order = struct(*self.order)
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(SLICE_COL)
        summary_cols = (
            scan.summary(scan.value, order).alias(name) for name, scan in scans.items()
        )
        cross_slice_cols = (
            scan.over(col(name), cross_slice_window).alias(name)
            for name, scan in scans.items()
        )
        summaries = self.hot.groupBy(*partition_cols).agg(*summary_cols)
        summaries = summaries.select(
            *partition_cols, struct(*cross_slice_cols).alias("_others")
        )

        # Set the partition count explicitly. Rows with the same key compress so well that AQE
        # would otherwise coalesce the slices back together.
        repartitioned = self.hot.repartition(
            _get_shuffle_partitions(self.hot), *partition_cols
        )
        local_results = repartitioned.withColumns(self._within(partition_cols, scans))
        combined_cols = {
            n: scan.combine(col(n), col(f"_others.{n}")) for n, scan in scans.items()
        }
        joined = lookup_join(
            local_results, broadcast(summaries), partition_cols, "left"
        )
        return joined.withColumns(combined_cols).drop("_others")


class _SliceBoundaries(NamedTuple):
    is_hot: Column
    slice_number: Column


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], row_count: int
) -> _SliceBoundaries | None:
    """Sample the input to choose slice boundaries for hot keys. Return None if no key is hot.

    The boundaries affect only how evenly the slices are sized, never the results.
    """
    hot_key_threshold = max(
        MIN_HOT_ROWS, row_count / min(2 * _get_shuffle_partitions(df), MAX_HOT_KEYS)
    )
    if row_count <= hot_key_threshold:
        return None

    sort_key = struct(xxhash64(*keys).alias("_key"), *order)
    sample = df.sample(_SAMPLES_PER_HOT_KEY / hot_key_threshold, seed=0)
    sample = sample.agg(sort_array(collect_list(sort_key)).alias("positions"))
    candidates_expr = (
        f"to_json(filter(positions, (position, i) -> i % {_SAMPLES_PER_SLICE} = 0))"
    )
    candidates = json.loads(sample.selectExpr(candidates_expr).first()[0])
    slice_counts = Counter(candidate["_key"] for candidate in candidates)
    hot_keys = {
        key
        for key, n in slice_counts.items()
        if n * _SAMPLES_PER_SLICE >= _SAMPLES_PER_HOT_KEY
    }
    boundaries = [
        candidate for candidate in candidates if candidate["_key"] in hot_keys
    ]
    if not boundaries:
        return None

    boundary_array = from_json(
        lit(json.dumps(boundaries)), sample.schema["positions"].dataType
    )
    is_hot = expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(map(str, sorted(hot_keys)))})"
    )
    return _SliceBoundaries(
        is_hot, _bisect_right(sort_key, boundary_array, len(boundaries))
    )


def _bisect_right(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""
    strides = lit([1 << bit for bit in reversed(range(length.bit_length()))])

    def search(target: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            next_count = count + stride
            return when(
                get(sorted_array, next_count - 1) <= target, next_count
            ).otherwise(count)

        return aggregate(strides, lit(0), advance)

    # Wrap the value in a single-element array so it is evaluated once rather than at every step.
    return F.transform(array(value), search)[0]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
