"""Derive changes from full snapshots of a table that has no change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from millrace.feed import CREATE, DELETE, UPDATE, Feed


def latest_extract(extracts: DataFrame, date_col: str) -> DataFrame:
    """Return the distinct rows of the latest extract."""
    return extracts.filter(
        col(date_col) == extracts.agg(F.max(date_col)).scalar()
    ).distinct()


def diff_snapshots(
    new: DataFrame, feed: Feed, old: DataFrame | None = None
) -> DataFrame:
    """Return the changes from ``old`` to ``new``, or a create for every row if ``old`` is None.

    A key duplicated in ``old`` always emits a change, so that applying it deduplicates the key.
    """
    if old is None:
        return new.withColumn(feed.op, lit(CREATE))
    sides = [
        df.select(*feed.fields, lit(is_newer).alias("_is_newer"))
        for df, is_newer in ((old, False), (new, True))
    ]
    has_duplicates = expr("count_if(NOT _is_newer) > 1")
    return _diff_sides(sides[0].union(sides[1]), feed.keys, feed, has_duplicates)


def diff_successive_extracts(
    extracts: DataFrame, feed: Feed, date_col: str
) -> DataFrame:
    """Diff each dated extract against the previous one, all in a single shuffle."""
    # One row per extract date keeps both the unpartitioned window and the broadcast small.
    dates = extracts.select(date_col).distinct()
    dates = dates.withColumn("_next", lead(date_col).over(Window.orderBy(date_col)))
    # Each row is the newer side of its own date's comparison and the older side of the next.
    side_tags = array(
        struct(col(date_col), lit(True).alias("_is_newer")),
        struct(col("_next").alias(date_col), lit(False).alias("_is_newer")),
    )
    sides = extracts.join(broadcast(dates), date_col).select(
        *feed.fields, inline(side_tags)
    )
    return _diff_sides(
        sides.filter(isnotnull(date_col)), [date_col, *feed.keys], feed, lit(False)
    )


def _diff_sides(
    sides: DataFrame, group_cols: Sequence[str], feed: Feed, is_forced: Column
) -> DataFrame:
    """Emit one change per group if its maximum old and new rows differ or ``is_forced`` is true."""
    values = struct(*feed.values)
    is_newer = col("_is_newer")
    old_values = when(~is_newer, values)
    new_values = when(is_newer, values)
    comparison = sides.groupBy(*group_cols).agg(
        is_forced.alias("_is_forced"),
        F.max(old_values).alias("old"),
        F.max(new_values).alias("new"),
    )
    op = when(isnull("old"), CREATE).when(isnull("new"), DELETE).otherwise(UPDATE)
    return (
        comparison.filter("new IS DISTINCT FROM old OR _is_forced")
        .withColumn("shown", coalesce("new", "old"))
        .select(*group_cols, "shown.*", op.alias(feed.op))
    )
