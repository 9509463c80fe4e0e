"""Bronze to silver: merge a CDC stream into a current-state table.

Each micro-batch looks up only its own keys and writes only those that change. The append-only
merge skips the lookup entirely. The table is the only state.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.feed import Feed
from millrace.operators.extracts import diff_snapshots
from millrace.operators.filters import is_sequenced
from millrace.operators.stamps import (
    BRONZE_AUDIT_COLUMNS,
    SILVER_AUDIT_COLUMNS,
    stamp_processed,
)
from millrace.sources.files import ReadLimits
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.marks import IdempotencyKey
from millrace.sources.merges import (
    SEEN_OPS_COL,
    append_in_order,
    is_tombstone,
    merge_first_seen,
    merge_in_order,
)
from millrace.sources.tables import append_part
from millrace.streaming.batches import (
    DEFAULT_TRIGGER,
    BatchOutcome,
    Reporter,
    log_batch,
    start_micro_batch_query,
)
from millrace.streaming.bronze import stream_bronze
from millrace.streaming.quarantine import QuarantineTable

log = logging.getLogger(__name__)

# Source layer for rows loaded from an extract. Also names the idempotency key that stores its cutoff.
EXTRACT = "extract"


def silver_table(spark: SparkSession, path: str, feed: Feed) -> KeyedTable:
    """Return the silver table with its declared schema: flattened change and audit columns."""
    schema = feed.schema(
        **BRONZE_AUDIT_COLUMNS, **SILVER_AUDIT_COLUMNS, **{SEEN_OPS_COL: "string"}
    )
    return KeyedTable(spark, path, feed.keys, schema)


def read_silver(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read the current rows, excluding the tombstones that merges retain for deleted keys."""
    return (
        silver_table(spark, path, feed)
        .read()
        .filter(~is_tombstone(feed))
        .drop(SEEN_OPS_COL)
    )


def bootstrap_from_extract(
    extract_df: DataFrame, position_col: str, silver: str, feed: Feed
) -> None:
    """Create the silver table from a full extract if it does not already exist.

    The maximum of ``position_col`` is the cutoff: the extract includes all changes up to it. The
    cutoff is committed together with the rows, and the ordered merge starts after it.
    """
    table = silver_table(extract_df.sparkSession, silver, feed)
    if not table.exists():
        cutoff, row_count = extract_df.agg(F.max(position_col), count("*")).first()
        creates_df = diff_snapshots(extract_df, feed).withColumn(
            feed.sequence, lit(cutoff).cast("long")
        )
        idempotency_key = None if cutoff is None else IdempotencyKey(EXTRACT, cutoff)
        table.overwrite(
            stamp_processed(creates_df, EXTRACT), idempotency_key, row_count
        )


def start_merge(
    spark: SparkSession,
    bronze: str,
    silver: str,
    checkpoint: str,
    feed: Feed,
    *,
    first_seen: bool,
    append: bool = False,
    before_merge: Callable[[DataFrame], None] | None = None,
    quarantine: QuarantineTable | None = None,
    applied_log: str | None = None,
    after_merge: Callable[[], None] | None = None,
    intake: ReadLimits = ReadLimits(),
    trigger: str = DEFAULT_TRIGGER,
    report: Reporter = log_batch,
) -> StreamingQuery:
    """Merge bronze into silver, creating the table or adopting existing plain Parquet as needed.

    Args:
        first_seen: Apply only the first create, update and delete of each key, in arrival order.
            This needs no sequence numbers, but a second update is dropped as a duplicate.
            Otherwise the highest-sequence change per key wins, regardless of late, duplicate or
            out-of-order delivery, and stored rows without a sequence rank below any change.
        append: Write each batch's latest changes without reading silver, deferring deduplication
            to readers and compaction (merge-on-read). Downstream aggregates are fully recomputed
            after every batch, since they can't tell which rows were replaced.
        before_merge: Called with each batch before the merge. If it raises, as a
            :class:`StreamingQualityGate` can, the stream stops with the batch uncommitted and
            reprocesses it on restart.
        quarantine: Receives the rows that fail its checks, which are excluded from the merge.
        applied_log: Path of an append-only table that records the applied changes.
        after_merge: Called after each batch is in silver, including replays of committed batches.
    """
    if append and (first_seen or applied_log or not feed.requires_sequence):
        raise ValueError(
            "only an ordered merge of sequenced changes without a log can append"
        )
    table = silver_table(spark, silver, feed).ensure()
    source_df = stream_bronze(spark, bronze, feed, intake).transform(stamp_processed)
    is_eligible, has_key = is_sequenced(feed), is_sequenced(
        replace(feed, requires_sequence=False)
    )
    is_missing_sequence = has_key & ~is_eligible
    if (cutoff := table.position(EXTRACT)) is not None:
        is_eligible &= isnull(feed.sequence) | (col(feed.sequence) > cutoff)
    count_exprs = count("*"), count_if(is_eligible), count_if(is_missing_sequence)

    def merge_batch(
        batch_df: DataFrame, idempotency_key: IdempotencyKey
    ) -> BatchOutcome:
        batch_df, quarantined_count = (
            quarantine.screen(batch_df, idempotency_key)
            if quarantine
            else (batch_df, 0)
        )
        if append:
            probe = None
            counts = batch_df.agg(*count_exprs).first()
        else:
            probe, counts = table.probe(
                batch_df, has_key if first_seen else is_eligible, count_exprs
            )
        received_count, applied_count, unsequenced_count = counts
        if not received_count:
            return BatchOutcome(0, 0, quarantined_count)
        if before_merge:
            before_merge(batch_df)
        on_applied = (
            partial(append_part, path=applied_log, name=idempotency_key)
            if applied_log
            else None
        )
        if unsequenced_count and not first_seen:
            log.warning(
                "%d changes are skipped for lack of %s",
                unsequenced_count,
                feed.sequence,
            )
        if first_seen:
            applied_count = merge_first_seen(
                table, batch_df, feed, idempotency_key, on_applied, probe
            )
        elif append:
            append_in_order(table, batch_df.filter(is_eligible), feed, idempotency_key)
        else:
            merge_in_order(
                table,
                batch_df.filter(is_eligible),
                feed,
                idempotency_key,
                on_applied,
                probe,
            )
        if after_merge:
            after_merge()
        return BatchOutcome(
            applied_count, received_count - applied_count, quarantined_count
        )

    return start_micro_batch_query(
        source_df, merge_batch, checkpoint, "silver", trigger, report
    )


start_ordered_merge = partial(start_merge, first_seen=False)
start_appending_merge = partial(start_merge, first_seen=False, append=True)
start_first_seen_merge = partial(start_merge, first_seen=True)
