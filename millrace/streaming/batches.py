"""Helpers for running ``foreachBatch`` queries and stopping streams gracefully."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from millrace.folders import Folder
from millrace.sources.files import StreamSource
from millrace.sources.marks import IdempotencyKey
from millrace.sources.tables import append_part

log = logging.getLogger(__name__)

# A trigger is a processing-time interval, or AVAILABLE_NOW to process all available data and stop.
AVAILABLE_NOW = "available now"
DEFAULT_TRIGGER = "10 seconds"

_MIN_ROWS_PER_TASK = 10_000
_POLL_SECONDS = 0.05


class BatchOutcome(NamedTuple):
    """Counts of the rows that a micro-batch applied, skipped and quarantined."""

    applied: int
    skipped: int = 0
    quarantined: int = 0


class BatchReport(NamedTuple):
    """Row counts for a non-empty micro-batch, where ``rows`` is the number applied."""

    stream: str
    batch_id: int
    rows: int
    skipped: int = 0
    quarantined: int = 0


Reporter = Callable[[BatchReport], None]


def log_batch(report: BatchReport) -> None:
    log.info("%s: batch %d applied %d rows, skipped %d and quarantined %d", *report)


@contextmanager
def cached(df: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Cache the DataFrame and yield it with its row count. Spark recomputes lost partitions.

    Caching preserves every shuffle partition regardless of size, so small ones are coalesced.
    """
    try:
        row_count = df.persist().count()
        yield df.coalesce(row_count // _MIN_ROWS_PER_TASK + 1), row_count
    finally:
        df.unpersist()


def start_micro_batch_query(
    source: StreamSource,
    handler: Callable[[DataFrame, IdempotencyKey], BatchOutcome],
    checkpoint: str,
    name: str,
    trigger: str,
    report: Reporter,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on every micro-batch and reports non-empty batches."""
    spark_context = source.stream.sparkSession.sparkContext

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint. A new checkpoint restarts batch IDs at 0 but
        # gets a new query ID, so its batches aren't mistaken for replays.
        idempotency_key = IdempotencyKey(
            spark_context.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        if any(
            outcome := handler(source.rows_of(batch_df, checkpoint), idempotency_key)
        ):
            report(BatchReport(name, batch_id, *outcome))

    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    return (
        source.stream.writeStream.foreachBatch(on_batch)
        .outputMode("update")
        .queryName(f"{name} at {checkpoint}")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .start()
    )


def for_each_batch(
    source: StreamSource,
    process_batch: Callable[[DataFrame, IdempotencyKey], object],
    checkpoint: str,
    name: str,
    trigger: str = DEFAULT_TRIGGER,
    report: Reporter = log_batch,
    *,
    cache: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each non-empty micro-batch.

    A failed batch is replayed with the same idempotency key, so ``process_batch`` must pass the key
    to every write. ``cache`` computes the batch only once, which stateful streams require; for a
    plain table, re-reading the files is cheaper.
    """

    def handle_batch(
        batch_df: DataFrame, idempotency_key: IdempotencyKey
    ) -> BatchOutcome:
        with (
            cached(batch_df) if cache else nullcontext((batch_df, batch_df.count()))
        ) as (df, row_count):
            if row_count:
                process_batch(df, idempotency_key)
        return BatchOutcome(row_count)

    return start_micro_batch_query(
        source, handle_batch, checkpoint, name, trigger, report
    )


def start_append_sink(
    source: StreamSource,
    path: str,
    checkpoint: str,
    name: str,
    trigger: str = DEFAULT_TRIGGER,
    report: Reporter = log_batch,
) -> StreamingQuery:
    """Start appending each micro-batch to a table exactly once, in one pass and without caching."""
    Folder.at(source.stream.sparkSession, path).create()

    def handle_batch(
        batch_df: DataFrame, idempotency_key: IdempotencyKey
    ) -> BatchOutcome:
        return BatchOutcome(append_and_count(batch_df, path, idempotency_key))

    return start_micro_batch_query(
        source, handle_batch, checkpoint, name, trigger, report
    )


def append_and_count(df: DataFrame, path: str, idempotency_key: IdempotencyKey) -> int:
    """Append the rows idempotently and count them in the same pass."""
    observation = Observation()
    if append_part(
        df.observe(observation, count("*").alias("rows")), path, idempotency_key
    ):
        return observation.get["rows"]
    return df.count()


def wait_until_idle(queries: Sequence[StreamingQuery]) -> None:
    """Block until chained queries, listed upstream first, have processed all available data."""
    for query in queries:
        query.processAllAvailable()


def wait_for_first_trigger(query: StreamingQuery) -> None:
    """Block until the query's first trigger has processed any data available at startup."""

    def is_done() -> bool:
        return query.status["message"].startswith("Waiting") or bool(query.lastProgress)

    wait_until([query], is_done)


def has_completed(query: StreamingQuery, batch_id: int) -> bool:
    """Return whether the query has completed the given micro-batch."""
    # An idle query also reports progress, using the ID of the next batch.
    return any(p.batchId >= batch_id and p.numInputRows for p in query.recentProgress)


def wait_until(queries: Sequence[StreamingQuery], is_done: Callable[[], bool]) -> None:
    """Poll until ``is_done`` returns true or a query terminates, and raise if that query failed."""
    while not is_done() and not any(
        query.awaitTermination(_POLL_SECONDS) for query in queries
    ):
        pass


def stop_streams(queries: Sequence[StreamingQuery], grace_seconds: float = 60) -> None:
    """Stop the streams in order, giving each time to finish its batch, and raise if any failed.

    Pass ``spark.streams.active`` to stop all of a session's streams.
    """
    for query in queries:
        deadline = time.monotonic() + grace_seconds
        while _is_processing_batch(query) and time.monotonic() < deadline:
            time.sleep(_POLL_SECONDS)
        query.stop()
        log.info("stopped %s", query.name)
    for query in queries:
        if error := query.exception():
            raise error


def _is_processing_batch(query: StreamingQuery) -> bool:
    status = query.status
    return query.isActive and status["isTriggerActive"] and status["isDataAvailable"]
