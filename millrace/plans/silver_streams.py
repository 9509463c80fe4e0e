"""Streaming jobs that maintain current-state and history tables in the silver layer."""

from __future__ import annotations

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millrace.feed import Feed
from millrace.functions.times import DAY_SECONDS, period_number
from millrace.operators.extracts import latest_extract
from millrace.operators.quality import StreamingQualityGate
from millrace.operators.stamps import INGESTED_AT_COL, SILVER_AUDIT_COLUMNS, SOURCE_COL
from millrace.plans import sql_parts as sql
from millrace.plans.inputs import load
from millrace.plans.rehearsal import ReplayHarness
from millrace.retail import BRONZE_CHECKS, SALES_FEED
from millrace.sources.replay import equal_width_buckets
from millrace.streaming.history import read_history, start_history
from millrace.streaming.silver import (
    EXTRACT,
    bootstrap_from_extract,
    read_silver,
    silver_table,
    start_appending_merge,
    start_first_seen_merge,
)
from millrace.streaming.soft_deletes import read_soft_deleted, start_soft_delete_merge

log = logging.getLogger(__name__)

USER_EVENTS = Feed(
    fields={
        "user_id": "bigint",
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "event_type": "string",
        "value": "double",
        "props": "string",
    },
    keys=("user_id",),
    sequence="ts",
    arrival=None,
    op=None,
)


def silver_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into the existing silver table, applying the first change per sale and op."""
    harness = ReplayHarness.new(spark, "first-seen-merge")
    silver_table(spark, harness.target, SALES_FEED).overwrite(
        load(spark, data_dir, "silver_sales")
    )
    harness.feed_table(
        load(spark, data_dir, "bronze_changes"),
        harness.job(start_first_seen_merge, SALES_FEED),
    )
    silver_df = read_silver(spark, harness.target, SALES_FEED)
    return silver_df.select(
        *SALES_FEED.fields, "cdc_op", INGESTED_AT_COL, *SILVER_AUDIT_COLUMNS
    )


SILVER_MERGE_STREAM_SQL = f"""
    WITH counted AS {sql.first_per_op_sql("bronze_changes")},
    undeleted AS (
        SELECT sale_id FROM silver_sales
        ANTI JOIN (SELECT sale_id FROM counted WHERE cdc_op = 'd') USING (sale_id))
    SELECT {sql.SALE_COLUMNS_SQL}, cdc_op, _ingested_at, 'bronze' AS _source
    FROM {sql.latest_by_arrival_sql("counted")} LEFT JOIN undeleted USING (sale_id) WHERE cdc_op <> 'd'
    UNION ALL
    SELECT {sql.SALE_COLUMNS_SQL}, cdc_op, _ingested_at, _source
    FROM silver_sales ANTI JOIN counted USING (sale_id)"""


def silver_ordered_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the existing silver table, handling late, duplicate and out-of-order changes."""
    harness = ReplayHarness.new(spark, "ordered-merge")
    silver_table(spark, harness.target, SALES_FEED).overwrite(
        load(spark, data_dir, "silver_sales")
    )
    harness.feed_table(
        load(spark, data_dir, "bronze_changes"),
        harness.job(start_appending_merge, SALES_FEED),
    )
    return read_silver(spark, harness.target, SALES_FEED).select(
        *SALES_FEED.fields, "cdc_op", "seq"
    )


SILVER_ORDERED_STREAM_SQL = f"SELECT * FROM {sql.apply_changes_sql('silver_sales')}"


def latest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest event, using the ordered merge with a timestamp sequence column."""
    harness = ReplayHarness.new(spark, "latest-events")
    events_df = load(spark, data_dir, "events")
    job = harness.job(start_appending_merge, USER_EVENTS)
    harness.feed_table(events_df, job, equal_width_buckets(events_df, "event_id"))
    return read_silver(spark, harness.target, USER_EVENTS).select(*USER_EVENTS.fields)


LATEST_EVENT_PER_USER_SQL = """
    SELECT user_id, event_id, ts, event_type, value, props FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts DESC, event_id DESC, event_type DESC, value DESC, props DESC) = 1"""


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily bronze batches until one fails its quality checks, then return silver."""
    harness = ReplayHarness.new(spark, "gated-merge")
    quality_gate = StreamingQualityGate(BRONZE_CHECKS)
    job = harness.job(start_appending_merge, SALES_FEED, before_merge=quality_gate)
    ingest_day = period_number(INGESTED_AT_COL, DAY_SECONDS)
    try:
        harness.feed_table(load(spark, data_dir, "bronze_changes"), job, ingest_day)
    except StreamingQueryException:
        if quality_gate.refusal is None:
            raise
        log.warning("silver stays at its last good batch: %s", quality_gate.refusal)
    return read_silver(spark, harness.target, SALES_FEED).select(
        *SALES_FEED.fields, "cdc_op", "seq"
    )


STREAM_QUALITY_GATE_SQL = f"""
    WITH applied AS (
        SELECT * FROM bronze_changes
        WHERE {sql.INGEST_DATE} < ALL (
            SELECT {sql.INGEST_DATE} FROM bronze_changes WHERE {sql.FAILS_ANY_CHECK}))
    SELECT {sql.SALE_COLUMNS_SQL}, cdc_op, seq FROM {sql.current_sales_sql("applied")}"""


def silver_soft_delete_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge with soft deletes: deleted sales are flagged and keep their last known values."""
    harness = ReplayHarness.new(spark, "soft-deletes")
    harness.feed_table(
        load(spark, data_dir, "bronze_changes"),
        harness.job(start_soft_delete_merge, SALES_FEED),
    )
    return read_soft_deleted(spark, harness.target, SALES_FEED)


SILVER_SOFT_DELETE_STREAM_SQL = f"""
    WITH upserts AS (SELECT * FROM {sql.DEDUPLICATED_CHANGES} WHERE cdc_op <> 'd')
    SELECT {sql.SALE_COLUMNS_SQL}, seq, is_deleted
    FROM (SELECT sale_id, seq, cdc_op = 'd' AS is_deleted FROM {sql.latest_changes_sql("bronze_changes")})
    LEFT JOIN (SELECT {sql.SALE_COLUMNS_SQL} FROM {sql.latest_changes_sql("upserts")}) USING (sale_id)"""


def extract_bootstrap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap silver from the latest extract, then apply only subsequent changes."""
    harness = ReplayHarness.new(spark, "bootstrap")
    extract_df = latest_extract(
        load(spark, data_dir, "source_extracts"), "extract_date"
    )
    bootstrap_from_extract(extract_df, "as_of_seq", harness.target, SALES_FEED)
    harness.feed_table(
        load(spark, data_dir, "bronze_changes"),
        harness.job(start_appending_merge, SALES_FEED),
    )
    origin = (
        when(col(SOURCE_COL) == EXTRACT, "extract").otherwise("log").alias("origin")
    )
    return read_silver(spark, harness.target, SALES_FEED).select(
        *SALES_FEED.fields, "seq", origin
    )


EXTRACT_BOOTSTRAP_STREAM_SQL = f"""
    WITH loaded AS {sql.LATEST_EXTRACT},
    later AS (SELECT * FROM {sql.DEDUPLICATED_CHANGES} WHERE seq > ALL (SELECT DISTINCT as_of_seq FROM loaded))
    SELECT {sql.SALE_COLUMNS_SQL}, seq, 'log' AS origin FROM {sql.current_sales_sql("later")}
    UNION ALL
    SELECT {sql.SALE_COLUMNS_SQL}, (SELECT max(as_of_seq) FROM loaded), 'extract'
    FROM loaded ANTI JOIN later USING (sale_id)"""


def sale_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 history of each sale, inserting late changes in sequence order."""
    harness = ReplayHarness.new(spark, "history")
    harness.feed_table(
        load(spark, data_dir, "bronze_changes"), harness.job(start_history, SALES_FEED)
    )
    return read_history(spark, harness.target, SALES_FEED)


SALE_HISTORY_STREAM_SQL = f"""
    SELECT {sql.SALE_COLUMNS_SQL}, seq AS valid_from_seq,
           lead(seq) OVER sale AS valid_to_seq, lead(cdc_op) OVER sale AS ended_by
    FROM {sql.DEDUPLICATED_CHANGES}
    WINDOW sale AS (PARTITION BY sale_id ORDER BY seq)
    QUALIFY cdc_op <> 'd'"""
