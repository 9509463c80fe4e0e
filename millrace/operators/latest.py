"""Deduplication operators that select one row per key.

These use aggregations rather than window functions to handle skew. With partial aggregation, even
a key that accounts for a third of the table shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from millrace.feed import Feed
from millrace.operators.filters import filter_keyed_changes, filter_sequenced_changes
from millrace.operators.stamps import INGESTED_AT_COL


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], by: Column | str, **aggregates: Column
) -> DataFrame:
    """Return each key's row with the maximum ``by``, plus ``aggregates`` over all its rows."""
    return _select_row_per_key(rows, keys, max_by, by, aggregates)


def least_per_key(
    rows: DataFrame, keys: Sequence[str], by: Column | str, **aggregates: Column
) -> DataFrame:
    """Return each key's row with the minimum ``by``, plus ``aggregates`` over all its rows."""
    return _select_row_per_key(rows, keys, min_by, by, aggregates)


def deduplicate_changes(changes: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate sequenced changes, keeping one row per key and sequence."""
    dedup_keys = [*feed.keys, feed.sequence]
    return greatest_per_key(
        filter_sequenced_changes(changes, feed), dedup_keys, feed.precedence()
    )


def latest_changes(changes: DataFrame, feed: Feed, **aggregates: Column) -> DataFrame:
    """Return the change with the highest sequence for each key, including deletes."""
    return resolve_by_precedence(
        filter_sequenced_changes(changes, feed), feed, feed.precedence(), **aggregates
    )


def resolve_by_precedence(
    rows: DataFrame, feed: Feed, precedence: Column, **aggregates: Column
) -> DataFrame:
    """Return the row with the highest precedence for each key.

    If the feed allows unsequenced changes, one that arrived after that row replaces it and
    inherits its sequence, so that an older change cannot overwrite it later.
    """
    if feed.requires_sequence or not feed.arrival:
        return greatest_per_key(rows, feed.keys, precedence, **aggregates)
    value_cols = [
        name for name in rows.columns if name not in (*feed.keys, feed.sequence)
    ]
    last_unsequenced = max_by(
        struct(*rows.columns), when(isnull(feed.sequence), precedence)
    )
    latest = greatest_per_key(
        rows, feed.keys, precedence, **aggregates, _last=last_unsequenced
    )
    arrival = col(f"_last.{feed.arrival}")
    is_later = coalesce(arrival > col(feed.arrival), isnotnull(arrival))
    resolved_cols = {
        n: when(is_later, col(f"_last.{n}")).otherwise(col(n)) for n in value_cols
    }
    return latest.withColumns(resolved_cols).drop("_last")


def current_rows(changes: DataFrame, feed: Feed) -> DataFrame:
    """Build the current snapshot from a change log, regardless of arrival order."""
    return latest_changes(changes, feed).filter(~feed.is_delete())


def current_rows_by_arrival(
    changes: DataFrame, feed: Feed, order_by: Sequence[str]
) -> DataFrame:
    """Build the current snapshot from a change log, using ``order_by`` as the arrival order."""
    latest = greatest_per_key(
        filter_keyed_changes(changes, feed), feed.keys, struct(*order_by)
    )
    return latest.filter(~feed.is_delete())


def rows_as_of(changes: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Build a point-in-time snapshot from the changes ingested strictly before ``as_of``."""
    return current_rows(changes.filter(col(INGESTED_AT_COL) < lit(as_of)), feed)


def compact_log(changes: DataFrame, feed: Feed, cutoff: datetime) -> DataFrame:
    """Compact changes ingested before ``cutoff`` to the latest per key, leaving the rest as is.

    Deletes are retained as tombstones, since they must still supersede late-arriving changes.
    """
    is_before_cutoff = col(INGESTED_AT_COL) < lit(cutoff)
    return latest_changes(changes.filter(is_before_cutoff), feed).unionByName(
        changes.filter(~is_before_cutoff)
    )


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    selector: Callable[[Column, Column | str], Column],
    by: Column | str,
    aggregates: dict[str, Column],
) -> DataFrame:
    columns = rows.columns
    row = selector(struct(*(name for name in columns if name not in keys)), by).alias(
        "_row"
    )
    selected = rows.groupBy(*keys).agg(
        row, *(agg.alias(name) for name, agg in aggregates.items())
    )
    return selected.select(
        *(name if name in keys else f"_row.{name}" for name in columns), *aggregates
    )
