"""Derive per-key history from a change log: versions, before/after images and audit trails."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from millrace.feed import Feed
from millrace.functions.conditions import is_distinct_from
from millrace.functions.text import FLOATING_TYPES, format_money
from millrace.operators.filters import filter_sequenced_changes
from millrace.operators.reshape import explode_non_null
from millrace.operators.timelines import (
    DedupSpec,
    Timelines,
    last_before,
    next_value,
    sum_before,
)

VALID_FROM = "valid_from_seq"
VALID_TO = "valid_to_seq"
ENDED_BY = "ended_by"


def change_timelines(
    changes: DataFrame, feed: Feed, row_count: int, order_col: str | None = None
) -> Timelines:
    """Build deduplicated per-key timelines, ordered by ``order_col`` (the sequence by default)."""
    dedup_spec = DedupSpec(feed.sequence, feed.precedence())
    return Timelines.of(
        changes, feed.keys, [order_col or feed.sequence], row_count, dedup_spec
    )


def log_timelines(
    log: DataFrame, feed: Feed, extra_cols: Sequence[str] = ()
) -> Timelines:
    """Build :func:`change_timelines` for a full log, with the feed's columns and ``extra_cols``."""
    changes = filter_sequenced_changes(log, feed).select(*feed.columns, *extra_cols)
    # Count the unfiltered log: unlike a filtered count, this only reads Parquet footers.
    return change_timelines(changes, feed, log.count())


def row_state(feed: Feed) -> Column:
    """Return the row's values after a change as a struct, or null for a delete."""
    return when(~feed.is_delete(), struct(*feed.values))


def transitions(
    log: DataFrame, feed: Feed, extra_cols: Sequence[str] = ()
) -> Timelines:
    """Return each deduplicated change with its key's ``old`` and ``new`` :func:`row_state`."""
    # Wrap the state in a struct so the null state after a delete isn't skipped.
    previous = last_before(struct(row_state(feed).alias("state")))
    timelines = log_timelines(log, feed, extra_cols).scan(_previous=previous)
    states = {"old": col("_previous.state"), "new": row_state(feed)}
    return timelines.transform(lambda df: df.withColumns(states))


def change_images(log: DataFrame, feed: Feed) -> DataFrame:
    """Return the effective before and after images of each change, labelled by ``change_type``."""
    before_type = (
        when(isnull("new"), "delete").otherwise("update_before").alias("change_type")
    )
    after_type = (
        when(isnull("old"), "insert").otherwise("update_after").alias("change_type")
    )
    images = [
        when(isnotnull("old"), struct(col("old").alias("state"), before_type)),
        when(isnotnull("new"), struct(col("new").alias("state"), after_type)),
    ]
    exploded = explode_non_null(
        transitions(log, feed).rows, [*feed.keys, feed.sequence], images
    )
    return exploded.select(*feed.keys, "state.*", feed.sequence, "change_type")


def field_changes(log: DataFrame, feed: Feed) -> DataFrame:
    """Return ``field_name``, ``old_value`` and ``new_value`` for each field an update changed."""

    def diff_field(name: str) -> Column:
        old = col(f"old.{name}")
        new = col(f"new.{name}")
        entry = struct(
            lit(name).alias("field_name"),
            _as_text(old, feed.fields[name]).alias("old_value"),
            _as_text(new, feed.fields[name]).alias("new_value"),
        )
        return when(is_distinct_from(old, new), entry)

    updates = transitions(log, feed).rows.filter("old IS NOT NULL AND new IS NOT NULL")
    return explode_non_null(
        updates, [*feed.keys, feed.sequence], map(diff_field, feed.values)
    )


def merge_unchanged_versions(log: DataFrame, feed: Feed) -> DataFrame:
    """Build numbered SCD Type 2 versions, collapsing consecutive changes with identical values."""
    state_changes = transitions(log, feed).transform(
        lambda df: df.filter("old IS DISTINCT FROM new")
    )
    intervals = state_changes.scan(
        _earlier_versions=sum_before(isnotnull("new").cast("int")),
        _until=next_value(col(feed.sequence)),
    )
    return intervals.rows.filter("new IS NOT NULL").select(
        *feed.fields,
        (col("_earlier_versions") + 1).cast("int").alias("version"),
        col(feed.sequence).alias(VALID_FROM),
        col("_until").alias(VALID_TO),
        isnull("_until").alias("is_current"),
    )


def with_validity(changes: DataFrame, feed: Feed, row_count: int) -> DataFrame:
    """Deduplicate changes and add the sequence and op of the key's next change, if any."""
    next_change = next_value(struct(feed.sequence, feed.op))
    intervals = change_timelines(changes, feed, row_count).scan(_next=next_change).rows
    validity_cols = {
        VALID_TO: col(f"_next.{feed.sequence}"),
        ENDED_BY: col(f"_next.{feed.op}"),
    }
    return (
        intervals.select(*changes.columns, "_next")
        .withColumns(validity_cols)
        .drop("_next")
    )


def _as_text(value: Column, sql_type: str) -> Column:
    return format_money(value) if sql_type in FLOATING_TYPES else value.cast("string")
