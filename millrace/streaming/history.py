"""Maintain an SCD Type 2 history table from the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from millrace.feed import Feed
from millrace.functions.conditions import is_distinct_from
from millrace.operators.filters import filter_sequenced_changes
from millrace.operators.history import ENDED_BY, VALID_FROM, VALID_TO, with_validity
from millrace.operators.joins import lookup_join
from millrace.sources.files import ReadLimits
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.marks import IdempotencyKey
from millrace.streaming.batches import (
    DEFAULT_TRIGGER,
    Reporter,
    cached,
    for_each_batch,
    log_batch,
)
from millrace.streaming.bronze import stream_bronze


def read_history(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Return one row per create or update, with its validity interval and the op that closed it."""
    versions_df = _history_table(spark, path, feed).read().filter(~feed.is_delete())
    return versions_df.select(
        *feed.fields, col(feed.sequence).alias(VALID_FROM), VALID_TO, ENDED_BY
    )


def start_history(
    spark: SparkSession,
    bronze: str,
    path: str,
    checkpoint: str,
    feed: Feed,
    *,
    intake: ReadLimits = ReadLimits(),
    trigger: str = DEFAULT_TRIGGER,
    report: Reporter = log_batch,
) -> StreamingQuery:
    """Insert each change into its key's history, closing the version whose interval contains it.

    Versions that ended before the key's earliest change in the batch are skipped. The rest are
    rewritten only if the end of their validity interval or their closing op changes.
    """
    table = _history_table(spark, path, feed).ensure()
    bronze_source = stream_bronze(spark, bronze, feed, intake)
    change_source = bronze_source.transform(
        lambda df: filter_sequenced_changes(df, feed).select(*feed.columns)
    )
    version_end = struct(VALID_TO, ENDED_BY)

    def merge_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        min_sequence_df = batch_df.groupBy(*feed.keys).agg(
            F.min(feed.sequence).alias("_oldest")
        )
        is_affected = isnull(VALID_TO) | (col(VALID_TO) >= col("_oldest"))
        existing_df = table.rows_for(batch_df, feed.keys)
        existing_df = lookup_join(
            existing_df, min_sequence_df, feed.keys, "left_semi", is_affected
        )
        existing_df = existing_df.select(
            *feed.columns, version_end.alias("_stored_ending")
        )
        with cached(existing_df.unionByName(batch_df, allowMissingColumns=True)) as (
            affected_df,
            row_count,
        ):
            versions_df = with_validity(affected_df, feed, row_count)
            table.upsert(
                versions_df.filter(
                    is_distinct_from(version_end, col("_stored_ending"))
                ),
                idempotency_key,
            )

    return for_each_batch(
        change_source, merge_batch, checkpoint, "history", trigger, report
    )


def _history_table(spark: SparkSession, path: str, feed: Feed) -> KeyedTable:
    """Return the history table, which retains deletes to close versions and detect redeliveries."""
    schema = feed.schema(**{VALID_TO: feed.columns[feed.sequence], ENDED_BY: "string"})
    return KeyedTable(spark, path, [*feed.keys, feed.sequence], schema)
