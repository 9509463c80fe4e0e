"""Exact column statistics for profiling a feed before defining its data-quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType


def profile_columns(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute row, null and distinct counts and the min/max length or value per group and column.

    Pre-aggregating by value gives all exact distinct counts in one scan and one large shuffle.
    """

    def build_entry(name: str) -> Column:
        data_type = df.schema[name].dataType
        number = col(name) if isinstance(data_type, NumericType) else lit(None)
        # Also keep integers and decimals as strings, since casting to double can lose precision.
        text = (
            lit(None) if isinstance(data_type, (FloatType, DoubleType)) else col(name)
        )
        return struct(
            lit(name).alias("column_name"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    unpivoted = df.select(*group_cols, inline(array(*map(build_entry, columns))))
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(
        count("*").alias("occurrences")
    )
    is_null = isnull("text") & isnull("number")
    length = when(isnull("number"), F.length("text"))
    finite_value = when(F.abs("number") < float("inf"), col("number"))
    return value_counts.groupBy(*group_cols, "column_name").agg(
        F.sum("occurrences").alias("total_rows"),
        F.sum(when(is_null, col("occurrences")).otherwise(0)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )
