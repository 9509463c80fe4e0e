"""Alerts for rows that are deleted soon after they were created."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.feed import CREATE, DELETE, Feed
from millrace.folders import Folder
from millrace.functions.times import to_microseconds, period_number
from millrace.operators.filters import filter_ops, filter_sequenced_changes
from millrace.operators.joins import lookup_join
from millrace.operators.stamps import BRONZE_AUDIT_COLUMNS, INGESTED_AT_COL
from millrace.sources.files import ReadLimits
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.marks import IdempotencyKey
from millrace.sources.tables import append_part
from millrace.streaming.batches import (
    DEFAULT_TRIGGER,
    Reporter,
    cached,
    log_batch,
    start_micro_batch_query,
)
from millrace.streaming.bronze import stream_bronze
from millrace.streaming.dedup import make_first_seen_handler

_CREATES_PER_SALT = 200


def start_quick_deletes(
    spark: SparkSession,
    bronze: str,
    path: str,
    checkpoint: str,
    feed: Feed,
    detail_cols: Sequence[str],
    *,
    within: timedelta = timedelta(hours=1),
    intake: ReadLimits = ReadLimits(),
    trigger: str = DEFAULT_TRIGGER,
    report: Reporter = log_batch,
) -> StreamingQuery:
    """Append an alert for each create and later delete of a key ingested at most ``within`` apart.

    Each alert has the key, ``create_seq``, ``delete_seq`` and the create's ``detail_cols``. It is
    written in the micro-batch that completes the pair, regardless of which event arrives first.
    """
    feed = feed.narrowed(*detail_cols)
    period = period_number(INGESTED_AT_COL, math.ceil(within.total_seconds()))
    # The period is the leading key column, so each batch reads only the time ranges it needs.
    join_keys = ["_period", *feed.keys]
    schema = feed.schema(**BRONZE_AUDIT_COLUMNS, _period="bigint")
    state_table = KeyedTable(
        spark, f"{checkpoint}/events", [*join_keys, feed.sequence], schema
    ).ensure()
    Folder.at(spark, path).create()

    def write_alerts(changes_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        events_df = filter_ops(changes_df, feed, [CREATE, DELETE]).withColumn(
            "_period", period
        )
        # Spark doesn't reuse shuffles downstream of a cached batch, so cache anything used twice.
        with cached(
            state_table.rows_for(_explode_adjacent_periods(events_df), join_keys)
        ) as (history_df, _):
            combined_df = history_df.withColumn("_is_new", lit(False))
            combined_df = combined_df.unionByName(
                events_df.withColumn("_is_new", lit(True))
            )
            with cached(_find_candidate_events(combined_df, feed)) as (
                candidates_df,
                _,
            ):
                # Write alerts before updating the state table, or a retry would duplicate pairs.
                append_part(
                    _join_new_pairs(candidates_df, feed, within), path, idempotency_key
                )
        state_table.upsert(events_df, idempotency_key)

    source_df = stream_bronze(spark, bronze, feed, intake)
    source_df = source_df.transform(lambda df: filter_sequenced_changes(df, feed))
    batch_handler = make_first_seen_handler(
        spark, checkpoint, feed, [*feed.keys, feed.sequence], write_alerts
    )
    return start_micro_batch_query(
        source_df, batch_handler, checkpoint, "quick deletes", trigger, report
    )


def _find_candidate_events(events_df: DataFrame, feed: Feed) -> DataFrame:
    """Return events whose key and period have both a create and a delete, with a ``_salts`` count.

    Each delete is also replicated to its two adjacent periods.
    """
    join_keys = ["_period", *feed.keys]
    is_delete = col("_is_delete")
    required_cols = *join_keys, feed.sequence, *feed.values, INGESTED_AT_COL, "_is_new"
    events_df = events_df.select(*required_cols, feed.is_delete().alias("_is_delete"))
    events_df = _explode_adjacent_periods(events_df, reach=is_delete.cast("int"))
    salt_counts_df = events_df.groupBy(join_keys).agg(
        ceil(count_if(~is_delete) / _CREATES_PER_SALT).alias("_salts"),
        bool_or(is_delete).alias("_has_delete"),
    )
    salt_counts_df = salt_counts_df.filter("_salts > 0 AND _has_delete").drop(
        "_has_delete"
    )
    return lookup_join(events_df, salt_counts_df, join_keys)


def _join_new_pairs(
    candidates_df: DataFrame, feed: Feed, within: timedelta
) -> DataFrame:
    """Join creates to deletes on key and period, limiting hot-key matches to nearby events.

    To handle remaining skew, creates are salted and deletes are replicated to every salt. Pairs far
    outnumber events, so the partition count is set explicitly instead of derived from input size.
    """
    join_keys = ["_period", *feed.keys]
    creates_df = candidates_df.filter("NOT _is_delete").withColumnRenamed(
        feed.sequence, "create_seq"
    )
    deletes_df = candidates_df.filter("_is_delete").select(
        *join_keys,
        "_salts",
        col(feed.sequence).alias("delete_seq"),
        col(INGESTED_AT_COL).alias("_deleted_at"),
        col("_is_new").alias("_delete_is_new"),
    )
    num_partitions = int(
        candidates_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def repartition_with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        df = df.withColumn("_salt", expr(salt_expr))
        return df.drop("_salts").repartition(num_partitions, *join_keys, "_salt")

    creates_df = repartition_with_salt(creates_df, "pmod(xxhash64(create_seq), _salts)")
    deletes_df = repartition_with_salt(deletes_df, "explode(sequence(0L, _salts - 1))")
    gap_micros = F.abs(unix_micros(INGESTED_AT_COL) - unix_micros("_deleted_at"))
    return (
        creates_df.join(deletes_df, [*join_keys, "_salt"])
        .filter("delete_seq > create_seq AND (_is_new OR _delete_is_new)")
        .filter(gap_micros <= to_microseconds(within))
        .select(*feed.keys, "create_seq", "delete_seq", *feed.values)
    )


def _explode_adjacent_periods(
    events_df: DataFrame, reach: Column | int = 1
) -> DataFrame:
    period = col("_period")
    return events_df.withColumn(
        "_period", explode(sequence(period - reach, period + reach))
    )
