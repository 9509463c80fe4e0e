"""Row filters applied before merges and aggregations. All are pushed down to the Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnotnull

from millrace.feed import ALL_OPS, UPSERT_OPS, Feed
from millrace.functions.conditions import all_of


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Empty strings are valid keys."""
    return df.filter(all_of(isnotnull(key) for key in keys))


def filter_positive(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep rows whose measures are all positive. Excludes NaN, which Spark sorts highest."""
    return df.filter(all_of((col(name) > 0) & ~isnan(name) for name in measures))


def filter_ops(df: DataFrame, feed: Feed, ops: Sequence[str] = UPSERT_OPS) -> DataFrame:
    """Keep rows whose op is in ``ops`` (creates and updates by default)."""
    return df.filter(col(feed.op).isin(*ops)) if feed.op else df


def filter_keyed_changes(log: DataFrame, feed: Feed) -> DataFrame:
    """Keep rows with a non-null key and a known op, which can be applied in arrival order."""
    return drop_null_keys(filter_ops(log, feed, ALL_OPS), feed.keys)


def is_sequenced(feed: Feed) -> Column:
    """Check whether a row can be ordered: it has a key, a known op and a sequence if required."""
    sequence_cols = [feed.sequence] if feed.requires_sequence else []
    required_cols = [*feed.keys, *sequence_cols, *([feed.op] if feed.op else [])]
    is_complete = all_of(isnotnull(name) for name in required_cols)
    return is_complete & col(feed.op).isin(*ALL_OPS) if feed.op else is_complete


def filter_sequenced_changes(log: DataFrame, feed: Feed) -> DataFrame:
    return log.filter(is_sequenced(feed))
