"""Approximate aggregations that use fixed-size sketches to avoid shuffling raw values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
)

from millrace.operators.filters import drop_null_keys
from millrace.operators.reshape import explode_non_null

# A HyperLogLog sketch with m registers has a relative standard deviation of 1.04 / sqrt(m).
_HLL_ERROR_FACTOR = 1.04
_HLL_MIN_BITS, _HLL_MAX_BITS = 4, 21

# Pre-merge frequent-item sketches in this many groups so that no single task merges all of them.
_MERGE_GROUPS = 256


def distinct_sketch(column: str, rsd: float) -> Column:
    """Build a mergeable HLL sketch of non-null values with relative standard error <= ``rsd``."""
    bits = math.ceil(2 * math.log2(_HLL_ERROR_FACTOR / rsd))
    if bits > _HLL_MAX_BITS:
        raise ValueError(f"no sketch reaches a relative standard deviation of {rsd}")
    # Hash first, because the sketch ignores empty strings and supports only a few input types.
    hashed = when(isnotnull(column), xxhash64(column))
    return hll_sketch_agg(hashed, max(bits, _HLL_MIN_BITS))


def estimate_distinct(column: str, rsd: float) -> Column:
    """Estimate a group's distinct count, ignoring nulls. Sketches stay small for small groups."""
    return hll_sketch_estimate(distinct_sketch(column, rsd))


def build_daily_sketches(
    df: DataFrame, date_col: str, column: str, rsd: float
) -> DataFrame:
    """Compute the ``row_count`` and an HLL ``sketch`` of a column per date, excluding nulls."""
    grouped = drop_null_keys(df, [date_col, column]).groupBy(date_col)
    return grouped.agg(
        count("*").alias("row_count"), distinct_sketch(column, rsd).alias("sketch")
    )


def roll_up_sketches(
    daily_sketches: DataFrame, date_col: str, grains: Sequence[str]
) -> DataFrame:
    """Roll up :func:`build_daily_sketches` to ``row_count`` and distinct ``estimate`` by period."""

    def build_period(grain: str) -> Column:
        start = col(date_col) if grain == "day" else trunc(date_col, grain)
        return struct(lit(grain).alias("grain"), start.alias("period_start"))

    periods = explode_non_null(
        daily_sketches, ["row_count", "sketch"], map(build_period, grains)
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
    )


def quantile_summary(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute a column's exact ``row_count`` and ``maximum`` and approximate quantiles by group."""
    estimates = percentile_approx(
        column, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    grouped = drop_null_keys(df, [column]).groupBy(*group_cols)
    return grouped.agg(
        count("*").alias("row_count"),
        F.max(column).alias("maximum"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float, tolerance: float
) -> DataFrame:
    """Find each column's heavy hitters (values in at least ``share`` of the rows) in one pass.

    Values with a frequency below ``share - tolerance`` are never returned. The error in
    ``estimated_rows`` is less than ``tolerance`` times the total row count.
    """
    threshold = share - tolerance / 2
    # A sketch that tracks k items has a maximum error of 3.5 / k times the row count.
    max_items_tracked = math.ceil(3.5 / (tolerance / 2))
    unpivoted = df.unpivot(
        [], [col(n).cast("string") for n in columns], "column_name", "value"
    )
    partials = unpivoted.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
    partials = partials.groupBy("column_name", "merge_group").agg(
        count("*").alias("row_count"),
        expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias("sketch"),
    )
    merged = partials.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    max_candidates = math.ceil(1 / (share - tolerance))
    candidates = merged.selectExpr(
        "*",
        f"inline(approx_top_k_estimate(sketch, {min(max_candidates, max_items_tracked)}))",
    )
    return candidates.filter(
        isnotnull("item") & (col("count") >= col("row_count") * threshold)
    ).selectExpr("column_name", "item AS key_value", "count AS estimated_rows")
