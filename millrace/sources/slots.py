"""Cluster rows by key hash so that Spark's data skipping can look up keys without a full scan.

A row's slot is a hash of its first key column. Files are sorted by slot, so Parquet statistics let
readers skip most pages. When the row count is known, the data is also partitioned by slot range,
and only the matching partitions are read.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    expr,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from millrace.folders import Folder
from millrace.session import get_table_codec

SLOT_COL = "_slot"

_BUCKET_COL = "first_slot"
_SLOT_BITS = 16
_ROWS_PER_PAGE = 2000
# Above this many slots, predicate pushdown skips few pages.
_MAX_PUSHDOWN_SLOTS = 100


def write_clustered_by_slot(
    df: DataFrame, path: str, keys: Sequence[str], row_count: int = 0
) -> None:
    """Write rows sorted by slot. Partition count and size both scale with ``sqrt(row_count)``."""
    df = with_slot(df, keys)
    bucket_bits = min((math.isqrt(row_count) // 32).bit_length(), _SLOT_BITS)
    partition_cols = [_BUCKET_COL] if bucket_bits else []
    if partition_cols:
        bucket_width = 1 << (_SLOT_BITS - bucket_bits)
        df = df.withColumn(_BUCKET_COL, expr(f"{SLOT_COL} & {-bucket_width}")).hint(
            "rebalance", _BUCKET_COL
        )
    write_with_small_pages(
        df.sortWithinPartitions(*partition_cols, SLOT_COL), path, partition_cols
    )


def write_with_small_pages(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write sorted rows with small Parquet pages to make page skipping effective."""
    writer = df.write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
    codec = get_table_codec(df.sparkSession)
    writer.parquet(path, partitionBy=partition_by or None, compression=codec)


def with_slot(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the slot column, recording the key columns in its metadata for readers."""
    return df.select(
        "*", _hash_slot(col(keys[0])).alias(SLOT_COL, metadata={"keys": list(keys)})
    )


class KeyPruningFilter(NamedTuple):
    """The slots for a set of keys, and a pruning predicate that all of their rows satisfy."""

    slots: list[int]
    condition: Column
    totals: tuple

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_field: StructField,
        row_filter: Column | None = None,
        totals: Sequence[Column] = (),
    ) -> KeyPruningFilter:
        """Build a pruning filter for the keys of the rows that match ``row_filter``.

        Any ``totals`` are aggregated over all rows in the same pass.
        """

        def when_selected(value: Column) -> Column:
            return value if row_filter is None else when(row_filter, value)

        # Cast to the stored type, because equal values of different types hash differently.
        key = col(key_field.name).cast(key_field.dataType)
        bounds = (
            [F.min(when_selected(key)), F.max(when_selected(key))]
            if _is_round_trip_safe(key_field)
            else []
        )
        key_aggs = (
            collect_set(when_selected(_hash_slot(key))),
            bool_or(when_selected(key.isNull())),
            *bounds,
        )
        stats = df.agg(*totals, *key_aggs).first()
        slots, has_null, *bounds = stats[len(totals) :]
        condition = lit(True)
        if len(slots) <= _MAX_PUSHDOWN_SLOTS:
            condition = expr(
                " OR ".join(f"{SLOT_COL} = {slot}" for slot in slots) or "false"
            )
        if bounds and not has_null:
            condition &= col(key_field.name).between(*bounds)
        return cls(slots, condition, stats[: len(totals)])

    def paths_in(self, folder: Folder) -> list[str]:
        """Return the partition paths that may contain the slots, or the root if none are pruned."""
        names = folder.names()
        bucket_starts = sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(_BUCKET_COL)
        )
        if not bucket_starts:
            return [folder.path]
        matched_starts = {
            bucket_starts[bisect_right(bucket_starts, slot) - 1]
            for slot in self.slots or bucket_starts[:1]
        }
        if len(matched_starts) == len(bucket_starts):
            return [folder.path]
        return [
            f"{folder.path}/{_BUCKET_COL}={start}" for start in sorted(matched_starts)
        ]


def _hash_slot(key: Column) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - _SLOT_BITS).cast("int")


def _is_round_trip_safe(field: StructField) -> bool:
    """Return whether the field's values round-trip through Python unchanged."""
    return isinstance(field.dataType, (StringType, IntegralType))
