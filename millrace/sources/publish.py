"""Publish tables and flattened changes to a landing folder as JSON change events."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, monotonically_increasing_id

from millrace.feed import ALL_OPS, Feed
from millrace.operators.envelope import event_body
from millrace.operators.extracts import diff_snapshots
from millrace.operators.filters import filter_ops
from millrace.sources.landing import write_landing
from millrace.sources.tables import append_part

_MIN_LONG = -(2**63)


def publish_table(
    snapshot_df: DataFrame, sequence_col: str, landing_path: str, feed: Feed
) -> None:
    """Publish an initial snapshot as one create event per row, sequenced by ``sequence_col``.

    The events get negative arrival numbers so that they sort before any change.
    """
    creates_df = diff_snapshots(snapshot_df, feed).withColumn(
        feed.sequence, col(sequence_col)
    )
    file_no = (monotonically_increasing_id() + _MIN_LONG).alias("file_no")
    write_landing(
        creates_df.select(file_no, event_body(creates_df, feed).alias("body")),
        landing_path,
    )


def publish_changes(
    changes_df: DataFrame, landing_path: str, quarantine_path: str, feed: Feed
) -> None:
    """Publish one event per change, quarantining rows with a null or unsupported op.

    Existing arrival numbers are preserved, so consumers apply the changes in their original order.
    """
    unsupported_df = changes_df.filter(isnull(feed.op) | ~col(feed.op).isin(*ALL_OPS))
    append_part(unsupported_df, quarantine_path, f"export-{uuid.uuid4().hex}")
    file_no_cols = (
        [col(feed.arrival).alias("file_no")]
        if feed.arrival in changes_df.columns
        else []
    )
    supported_df = filter_ops(changes_df, feed, ALL_OPS)
    write_landing(
        supported_df.select(*file_no_cols, event_body(changes_df, feed).alias("body")),
        landing_path,
    )
