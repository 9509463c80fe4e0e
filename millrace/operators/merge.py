"""Merge a batch of changes into a table using joins and aggregations.

Full outer joins are avoided because they are the one join type Spark cannot optimize for skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from millrace.feed import ALL_OPS, Feed
from millrace.operators.filters import (
    drop_null_keys,
    filter_ops,
    filter_sequenced_changes,
)
from millrace.operators.joins import anti_join, lookup_join
from millrace.operators.latest import current_rows

# Column that records the merge action for each output row: 'kept', 'updated' or 'inserted'.
ACTION = "action"


class DuplicateKeyError(ValueError):
    """Raised when a batch has duplicate keys, which would make the merge nondeterministic."""


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` if any non-null key is duplicated."""
    counts = drop_null_keys(df, keys).groupBy(*keys).agg(count("*").alias("_rows"))
    [duplicate_key] = counts.filter("_rows > 1").agg(F.min(struct(*keys))).first()
    if duplicate_key is not None:
        raise DuplicateKeyError(
            f"the batch has several rows for {duplicate_key.asDict()}"
        )


def merge_changes(target: DataFrame, batch: DataFrame, feed: Feed) -> DataFrame:
    """Merge a batch with at most one change per key, recording each row's outcome in ``action``.

    A create or update overwrites all matching target rows, or is inserted if there are none.
    A delete removes all matching rows. Other ops are ignored, and null keys never match.
    """
    require_unique_keys(batch, feed.keys)
    changes = filter_ops(batch, feed, ALL_OPS)
    return _merge(
        target, changes, feed.keys, clears=feed.is_delete(), writes=~feed.is_delete()
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target`` and add an ``action`` column. No rows are deleted."""
    require_unique_keys(source, keys)
    return _merge(target, source, keys, clears=lit(False), writes=lit(True))


def apply_ordered_changes(
    target: DataFrame, changes: DataFrame, feed: Feed
) -> DataFrame:
    """Apply a change log to a target table that predates every change in it.

    All rows for a changed key are replaced by its latest change, or removed if that is a delete.
    """
    unchanged = anti_join(target, filter_sequenced_changes(changes, feed), feed.keys)
    return unchanged.unionByName(current_rows(changes, feed).select(*target.columns))


def _merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    clears: Column,
    writes: Column,
) -> DataFrame:
    """Merge one source row per key: delete its matches if ``clears``, then upsert if ``writes``."""
    row = struct(*target.columns)
    merge_cols = row.alias("_new"), clears.alias("_clears"), writes.alias("_writes")
    source = source.select(*keys, *merge_cols)

    joined = lookup_join(target, drop_null_keys(source, keys), keys, "left")
    retained = joined.filter("_clears IS NOT TRUE").select(
        coalesce("_new", row).alias("_new"),
        when(isnull("_new"), "kept").otherwise("updated").alias(ACTION),
    )

    target_keys = drop_null_keys(target, keys).select(*keys).distinct()
    upserts = source.filter("_writes")
    unmatched = lookup_join(upserts, target_keys, keys, "left_anti", ~col("_clears"))
    inserted = unmatched.select("_new", lit("inserted").alias(ACTION))
    return retained.union(inserted).select("_new.*", ACTION)
