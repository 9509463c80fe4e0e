"""Deduplicate across micro-batches, keeping state in a keyed table under the checkpoint.

``dropDuplicates`` keeps an arbitrary row among duplicates in the same batch, and a watermark drops
late rows. Instead, each batch is aggregated to its first occurrences, which also reduces hot keys
before the shuffle, and those rows are looked up in the state table. State is written last, so a
replayed batch produces the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.feed import Feed
from millrace.folders import Folder
from millrace.functions.conditions import all_of
from millrace.functions.times import to_microseconds
from millrace.operators.joins import anti_join, lookup_join
from millrace.operators.latest import least_per_key
from millrace.operators.stamps import BRONZE_AUDIT_COLUMNS, INGESTED_AT_COL
from millrace.sources.files import ReadLimits
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.marks import IdempotencyKey
from millrace.sources.tables import append_part
from millrace.streaming.batches import (
    DEFAULT_TRIGGER,
    BatchOutcome,
    Reporter,
    append_and_count,
    cached,
    log_batch,
    start_micro_batch_query,
)
from millrace.streaming.bronze import stream_bronze

_LAST_SEEN_COL = "_last_seen"


def make_first_seen_handler(
    spark: SparkSession,
    checkpoint: str,
    feed: Feed,
    dedup_keys: Sequence[str],
    process_batch: Callable[[DataFrame, IdempotencyKey], object],
) -> Callable[[DataFrame, IdempotencyKey], BatchOutcome]:
    """Build a handler that passes each key's first-seen row to ``process_batch``, nulls included."""
    state_table = _memory(spark, checkpoint, feed, dedup_keys)

    def handle_batch(
        batch_df: DataFrame, idempotency_key: IdempotencyKey
    ) -> BatchOutcome:
        if state_table.has(idempotency_key):
            return BatchOutcome(0, batch_df.count())
        observation = Observation()
        observed_df = batch_df.observe(observation, count("*").alias("rows"))
        deduped_df = least_per_key(observed_df, dedup_keys, feed.arrival)
        with cached(
            anti_join(deduped_df, state_table.rows_for(batch_df), dedup_keys)
        ) as (new_df, new_count):
            if not new_count:
                # Spark may drop the observation when it optimizes away an empty plan.
                return BatchOutcome(0, batch_df.count())
            process_batch(new_df, idempotency_key)
            state_table.upsert(new_df, idempotency_key)
        return BatchOutcome(new_count, observation.get["rows"] - new_count)

    return handle_batch


def start_first_seen_filter(
    spark: SparkSession,
    bronze: str,
    path: str,
    checkpoint: str,
    feed: Feed,
    dedup_keys: Sequence[str],
    *,
    intake: ReadLimits = ReadLimits(),
    trigger: str = DEFAULT_TRIGGER,
    report: Reporter = log_batch,
) -> StreamingQuery:
    """Deduplicate bronze on ``dedup_keys``, appending each first-seen row to another table."""
    Folder.at(spark, path).create()

    def append_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        append_part(batch_df, path, idempotency_key)

    handler = make_first_seen_handler(spark, checkpoint, feed, dedup_keys, append_batch)
    source = stream_bronze(spark, bronze, feed, intake)
    return start_micro_batch_query(
        source, handler, checkpoint, "first seen", trigger, report
    )


def start_redelivery_filter(
    spark: SparkSession,
    bronze: str,
    path: str,
    checkpoint: str,
    feed: Feed,
    *,
    dedup_window: timedelta = timedelta(hours=24),
    intake: ReadLimits = ReadLimits(),
    trigger: str = DEFAULT_TRIGGER,
    report: Reporter = log_batch,
) -> StreamingQuery:
    """Append bronze to another table, dropping changes redelivered within ``dedup_window``.

    The state table holds one last-seen timestamp per change, which expires when a batch contains a
    row ingested more than ``dedup_window`` later. An out-of-order row is checked against the
    retained state, so it is kept unless it is a known duplicate.
    """
    Folder.at(spark, path).create()
    dedup_keys = [*feed.keys, feed.sequence]
    window_micros = to_microseconds(dedup_window)
    state_table = _memory(
        spark, checkpoint, feed, dedup_keys, **{_LAST_SEEN_COL: "bigint"}
    )
    ingested_micros = unix_micros(INGESTED_AT_COL)
    can_deduplicate = all_of(isnotnull(name) for name in (*dedup_keys, INGESTED_AT_COL))

    def handle_batch(
        batch_df: DataFrame, idempotency_key: IdempotencyKey
    ) -> BatchOutcome:
        input_count, max_ingested_micros = batch_df.agg(
            count("*"), F.max(ingested_micros)
        ).first()
        if not input_count or state_table.has(idempotency_key):
            return BatchOutcome(0, input_count)
        eligible_df = batch_df.filter(can_deduplicate)
        candidates_df = _deduplicate_per_period(
            eligible_df, dedup_keys, feed.arrival, window_micros
        )
        with cached(
            lookup_join(
                candidates_df, state_table.rows_for(eligible_df), dedup_keys, "left"
            )
        ) as (joined_df, _):
            min_gap = least(
                ingested_micros - col("_previous"),
                F.abs(ingested_micros - col(_LAST_SEEN_COL)),
            )
            deduped_df = joined_df.filter(
                isnull(min_gap) | (min_gap > window_micros)
            ).select(batch_df.columns)
            output_count = append_and_count(
                deduped_df.union(batch_df.filter(~can_deduplicate)),
                path,
                idempotency_key,
            )

            is_expired = lit(max_ingested_micros) - col(_LAST_SEEN_COL) > window_micros
            last_seen = F.max(greatest("_last", _LAST_SEEN_COL)).alias(_LAST_SEEN_COL)
            state_updates_df = (
                joined_df.groupBy(dedup_keys).agg(last_seen).filter(~is_expired)
            )
            state_table.replace(
                state_table.read().filter(is_expired), state_updates_df, idempotency_key
            )
        return BatchOutcome(output_count, input_count - output_count)

    source = stream_bronze(spark, bronze, feed, intake)
    return start_micro_batch_query(
        source, handle_batch, checkpoint, "redeliveries", trigger, report
    )


def _deduplicate_per_period(
    df: DataFrame, dedup_keys: list[str], arrival_col: str, window_micros: int
) -> DataFrame:
    """Keep each change's first occurrence per tumbling window, as the rest must be duplicates.

    ``_last`` is the change's latest ingestion time in the window, and ``_previous`` is the same for
    the previous window that contains it.
    """
    ingested_micros = unix_micros(INGESTED_AT_COL)
    windowed_df = df.withColumn(
        "_period", ingested_micros - pmod(ingested_micros, window_micros)
    )
    sort_key = struct(INGESTED_AT_COL, arrival_col)
    deduped_df = least_per_key(
        windowed_df, [*dedup_keys, "_period"], sort_key, _last=F.max(ingested_micros)
    )
    previous_last_seen = lag("_last").over(
        Window.partitionBy(dedup_keys).orderBy("_period")
    )
    return deduped_df.withColumn("_previous", previous_last_seen)


def _memory(
    spark: SparkSession,
    checkpoint: str,
    feed: Feed,
    dedup_keys: Sequence[str],
    **extra_cols: str,
) -> KeyedTable:
    column_types = feed.columns | BRONZE_AUDIT_COLUMNS | extra_cols
    schema = ", ".join(
        f"{name} {column_types[name]}" for name in (*dedup_keys, *extra_cols)
    )
    return KeyedTable(spark, f"{checkpoint}/seen", dedup_keys, schema).ensure()
