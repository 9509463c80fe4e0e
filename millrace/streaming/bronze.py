"""Landing to bronze: flatten JSON events into an append-only change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.feed import Feed
from millrace.folders import Folder, materialize
from millrace.functions.text import is_blank
from millrace.operators.envelope import (
    FieldReader,
    either_image,
    flatten_envelope,
    parse_envelopes,
    rejection_reason,
)
from millrace.operators.images import undeclared_fields
from millrace.operators.quality import Check, enforce_quality_gate, validate_suite
from millrace.operators.stamps import BRONZE_AUDIT_COLUMNS, with_ingested_at
from millrace.sources.files import ReadLimits, StreamSource
from millrace.sources.landing import find_empty_files, stream_landing
from millrace.sources.marks import IdempotencyKey
from millrace.sources.tables import stream_table_parts, read_table
from millrace.streaming.batches import (
    DEFAULT_TRIGGER,
    BatchOutcome,
    Reporter,
    append_and_count,
    start_append_sink,
    cached,
    log_batch,
    start_micro_batch_query,
)

DEAD_LETTER_SCHEMA = "file_no bigint, reason string, body string"
EXTRA_FIELDS_COL = "extra_fields"


def read_bronze(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    return read_table(spark, path, feed.schema(**BRONZE_AUDIT_COLUMNS))


def stream_bronze(
    spark: SparkSession, path: str, feed: Feed, intake: ReadLimits = ReadLimits()
) -> StreamSource:
    return stream_table_parts(spark, path, feed.schema(**BRONZE_AUDIT_COLUMNS), intake)


def validate_bronze(
    spark: SparkSession, path: str, checks: Sequence[Check]
) -> DataFrame:
    """Run data quality checks on all committed rows using the stored schema, and return the report.

    Raises :class:`QualityError` with the report attached if any check fails.
    """
    return enforce_quality_gate(
        materialize(validate_suite(read_table(spark, path), checks))
    )


def start_bronze_ingest(
    spark: SparkSession,
    landing: str,
    bronze: str,
    checkpoint: str,
    feed: Feed,
    *,
    read: FieldReader = either_image,
    strict: bool = False,
    track_extra_fields: bool = False,
    intake: ReadLimits = ReadLimits(),
    trigger: str = DEFAULT_TRIGGER,
    report: Reporter = log_batch,
) -> StreamingQuery:
    """Append one bronze row per non-blank landing event, exactly once and without a shuffle.

    To ingest new source columns, restart with a :meth:`~millrace.Feed.widened` feed. Existing parts
    aren't rewritten and return null for the new columns.

    Args:
        read: Selects the row image (before or after) that each field is read from.
        strict: Fail on a value that can't be cast to its declared type, instead of storing null.
        track_extra_fields: Add an ``extra_fields`` column listing fields the feed doesn't declare.
    """
    extra_cols: list[Column] = (
        [undeclared_fields(feed).alias(EXTRA_FIELDS_COL)] if track_extra_fields else []
    )

    def flatten_events(files_df: DataFrame) -> DataFrame:
        events_df = parse_envelopes(files_df.filter(~is_blank(col("body"))))
        return with_ingested_at(
            flatten_envelope(events_df, feed, read=read, strict=strict, keep=extra_cols)
        )

    source = stream_landing(spark, landing, intake).transform(flatten_events)
    return start_append_sink(source, bronze, checkpoint, "bronze", trigger, report)


def start_screened_ingest(
    spark: SparkSession,
    landing: str,
    bronze: str,
    dead_letter_path: str,
    checkpoint: str,
    feed: Feed,
    *,
    intake: ReadLimits = ReadLimits(),
    trigger: str = DEFAULT_TRIGGER,
    report: Reporter = log_batch,
) -> StreamingQuery:
    """Append valid events to bronze, and rejected files to a dead-letter table with a reason."""

    def validate_events(files_df: DataFrame) -> DataFrame:
        return parse_envelopes(files_df).withColumn("reason", rejection_reason(feed))

    def route_batch(
        batch_df: DataFrame, idempotency_key: IdempotencyKey
    ) -> BatchOutcome:
        with cached(batch_df) as (validated_df, _):
            empty_files_df = validate_events(
                find_empty_files(validated_df, checkpoint, idempotency_key.position)
            )
            all_files_df = validated_df.unionByName(
                empty_files_df, allowMissingColumns=True
            )
            rejected_df = all_files_df.filter("reason IS NOT NULL").select(
                "file_no", "reason", "body"
            )
            rejected_count = append_and_count(
                rejected_df, dead_letter_path, idempotency_key
            )
            changes_df = with_ingested_at(
                flatten_envelope(validated_df.filter("reason IS NULL"), feed)
            )
            return BatchOutcome(
                append_and_count(changes_df, bronze, idempotency_key),
                quarantined=rejected_count,
            )

    for path in (bronze, dead_letter_path):
        Folder.at(spark, path).create()
    source = stream_landing(spark, landing, intake).transform(validate_events)
    return start_micro_batch_query(
        source, route_batch, checkpoint, "bronze", trigger, report
    )
