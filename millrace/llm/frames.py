"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from millrace.folders import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def materialise(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint directory and clean up upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous)


def limit_arrow_batches(rows: DataFrame) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it.

    Each batch is buffered off-heap several times in transit, and text columns make it large.
    """
    conf = rows.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        conf.set(_ARROW_BATCH_BYTES, "4m")


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_range_bucket(hash_col: Column, min_buckets: int) -> Column:
    """Map a 64-bit hash to one of at least ``min_buckets`` equal-width, ascending ranges."""
    return shiftright(hash_col, 64 - min_buckets.bit_length())


def sum_preceding(
    value: Column | str, keys: Sequence[str], *order_by: Column | str
) -> Column:
    """Sum ``value`` over the preceding rows of each window partition; 0 for the first row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def unwrap_struct(rows: DataFrame, struct_col: str, **extra: Column) -> DataFrame:
    """Select the fields of ``struct_col``, then ``extra`` columns, replacing same-named fields."""
    fields = rows.schema[struct_col].dataType.names
    columns = [
        col(struct_col)[name].alias(name)
        for name in fields
        if name.lower() not in extra
    ]
    return rows.select(
        *columns, *(column.alias(name) for name, column in extra.items())
    )
