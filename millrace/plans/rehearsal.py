"""Harness that replays a stored table through a streaming job until all rows are processed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.folders import create_scratch_dir
from millrace.sources.replay import equal_width_buckets, replay_landing, replay_table
from millrace.streaming.batches import AVAILABLE_NOW, stop_streams

# Short trigger interval for replaying archived data, which needs no delay between batches.
BACKLOG_TRIGGER = "50 milliseconds"

# Starts a streaming query when called with a ``trigger``.
StreamingJob = Callable[..., StreamingQuery]


@dataclass(frozen=True)
class ReplayHarness:
    """Runs a streaming job with its own source, target and checkpoint directories.

    The table is replayed into the source one micro-batch at a time. The job stops after the first
    batch and is restarted from its checkpoint to process the rest.
    """

    spark: SparkSession
    root: str

    @classmethod
    def new(cls, spark: SparkSession, name: str) -> ReplayHarness:
        return cls(spark, create_scratch_dir(spark, name))

    @property
    def source(self) -> str:
        return f"{self.root}/source"

    @property
    def target(self) -> str:
        return f"{self.root}/target"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def job(
        self, start_stream: StreamingJob, *args: object, **options: object
    ) -> StreamingJob:
        """Bind a function that takes ``(spark, source, target, checkpoint, ...)`` to this harness."""
        paths = self.source, self.target, self.checkpoint
        return partial(start_stream, self.spark, *paths, *args, **options)

    def feed_table(
        self, df: DataFrame, job: StreamingJob, batch_key: Column | None = None
    ) -> None:
        """Replay ``df`` through the job, batched by ``batch_key`` or else in ``file_no`` order."""
        batch_key = (
            equal_width_buckets(df, "file_no") if batch_key is None else batch_key
        )
        _process_replay_batches(job, replay_table(df, batch_key, self.source))

    def feed_landing(self, files: DataFrame, job: StreamingJob) -> None:
        """Replay the archived landing files through the job in ``file_no`` order."""
        _process_replay_batches(
            job,
            replay_landing(files, equal_width_buckets(files, "file_no"), self.source),
        )


def _process_replay_batches(job: StreamingJob, batches: Iterator[None]) -> None:
    next(batches)
    job(trigger=AVAILABLE_NOW).awaitTermination()
    resumed_query = job(trigger=BACKLOG_TRIGGER)
    try:
        for _ in batches:
            resumed_query.processAllAvailable()
    finally:
        stop_streams([resumed_query])
