"""A silver table with soft deletes: deleted rows are flagged and retain their last known values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from millrace.feed import Feed
from millrace.operators.filters import filter_sequenced_changes
from millrace.operators.joins import lookup_join
from millrace.sources.files import ReadLimits
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.marks import IdempotencyKey
from millrace.streaming.batches import (
    DEFAULT_TRIGGER,
    Reporter,
    for_each_batch,
    log_batch,
)
from millrace.streaming.bronze import stream_bronze

IS_DELETED_COL = "is_deleted"

# Precedence of a key's latest change, and of the create or update that supplied its values.
_RANK, _VALUES_RANK = "_rank", "_values_rank"


def read_soft_deleted(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Return the latest values, highest sequence and ``is_deleted`` flag for every key ever seen."""
    df = KeyedTable(spark, path, feed.keys).read()
    return df.select(*feed.fields, f"{_RANK}.{feed.sequence}", IS_DELETED_COL)


def start_soft_delete_merge(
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
    """Set each key's delete flag from its latest change and values from its latest create or update.

    A late update sequenced before a delete still changes the values, unless it is a corrupted
    redelivery of a delete. Deletes are tracked in an auxiliary table to distinguish the two cases.
    """
    bronze_df = stream_bronze(spark, bronze, feed, intake)
    changes_df = bronze_df.transform(
        lambda df: filter_sequenced_changes(df, feed).select(*feed.columns)
    )
    empty_df = spark.createDataFrame([], feed.schema())
    change_keys = [*feed.keys, feed.sequence]
    delivery_keys = [*feed.keys, feed.sequence, feed.arrival]
    table = KeyedTable(
        spark, path, feed.keys, _to_soft_delete_rows(empty_df, feed).schema
    ).ensure()
    deletes_table = KeyedTable(
        spark, f"{path}/deletes", delivery_keys, empty_df.select(delivery_keys).schema
    )
    deletes_table.ensure()

    def merge_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        new_deletes_df = batch_df.filter(feed.is_delete()).select(delivery_keys)
        first_deletes_df = (
            deletes_table.rows_for(batch_df, change_keys)
            .union(new_deletes_df)
            .groupBy(change_keys)
            .agg(F.min(feed.arrival).alias("_first"))
        )
        is_redelivery = col("_first") < col(feed.arrival)
        valid_df = lookup_join(
            batch_df, first_deletes_df, change_keys, "left_anti", is_redelivery
        )
        table.merge(
            batch_df,
            lambda old_df: _reduce_by_key(
                old_df.union(_to_soft_delete_rows(valid_df, feed)), feed
            ),
            idempotency_key,
        )
        deletes_table.upsert(new_deletes_df, idempotency_key)

    return for_each_batch(
        changes_df, merge_batch, checkpoint, "soft deletes", trigger, report
    )


def _to_soft_delete_rows(changes_df: DataFrame, feed: Feed) -> DataFrame:
    return changes_df.select(
        *feed.fields,
        feed.is_delete().alias(IS_DELETED_COL),
        feed.precedence().alias(_RANK),
        when(~feed.is_delete(), feed.precedence()).alias(_VALUES_RANK),
    )


def _reduce_by_key(df: DataFrame, feed: Feed) -> DataFrame:
    latest_df = df.groupBy(*feed.keys).agg(
        max_by(struct(*feed.values), _VALUES_RANK).alias("_values"),
        max_by(IS_DELETED_COL, _RANK).alias(IS_DELETED_COL),
        F.max(_RANK).alias(_RANK),
        F.max(_VALUES_RANK).alias(_VALUES_RANK),
    )
    return latest_df.select("*", "_values.*")
