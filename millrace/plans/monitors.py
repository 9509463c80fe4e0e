"""Streaming jobs that monitor the change log: deduplication, hourly sales, quick cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from millrace.operators.stamps import INGESTED_AT_COL
from millrace.plans import sql_parts as sql
from millrace.plans.inputs import load
from millrace.plans.rehearsal import ReplayHarness
from millrace.retail import SALES_FEED
from millrace.sources.replay import equal_width_buckets
from millrace.sources.tables import read_table
from millrace.streaming.bronze import read_bronze
from millrace.streaming.dedup import start_first_seen_filter, start_redelivery_filter
from millrace.streaming.hourly import read_hourly_sales, start_hourly_sales
from millrace.streaming.quick_deletes import start_quick_deletes

_CANCELLATION_SCHEMA = "sale_id string, create_seq bigint, delete_seq bigint, customer_id string, product_id string"


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by sale and op, keeping the first row seen across all batches and restarts."""
    harness = ReplayHarness.new(spark, "first-seen")
    job = harness.job(start_first_seen_filter, SALES_FEED, ["sale_id", "cdc_op"])
    harness.feed_table(load(spark, data_dir, "bronze_changes"), job)
    return read_bronze(spark, harness.target, SALES_FEED)


STREAM_DEDUP_SQL = """
    SELECT * FROM bronze_changes
    QUALIFY row_number() OVER (PARTITION BY sale_id, cdc_op ORDER BY file_no) = 1"""


def stream_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redelivered changes from the stream, retaining deduplication state for only one day."""
    harness = ReplayHarness.new(spark, "redeliveries")
    changes = load(spark, data_dir, "bronze_changes")
    job = harness.job(start_redelivery_filter, SALES_FEED)
    harness.feed_table(
        changes, job, equal_width_buckets(changes, unix_micros(INGESTED_AT_COL))
    )
    return read_bronze(spark, harness.target, SALES_FEED)


STREAM_REDELIVERY_DEDUP_SQL = """
    SELECT * FROM bronze_changes
    WINDOW copies AS (PARTITION BY sale_id, seq ORDER BY _ingested_at, file_no)
    QUALIFY sale_id IS NULL OR seq IS NULL
        OR coalesce(_ingested_at > lag(_ingested_at) OVER copies + INTERVAL 24 HOURS, true)"""


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new sales into hourly event-time windows, counting late arrivals separately."""
    harness = ReplayHarness.new(spark, "hourly-sales")
    job = harness.job(start_hourly_sales, SALES_FEED, "event_ts")
    harness.feed_table(load(spark, data_dir, "bronze_changes"), job)
    return read_hourly_sales(spark, harness.target)


STREAM_HOURLY_SALES_SQL = f"""
    WITH creates AS (
        SELECT *, date_trunc('hour', {sql.EVENT_TIME}) AT TIME ZONE 'UTC' AS hour_start,
               _ingested_at > hour_start + INTERVAL 3 HOURS AS is_late
        FROM bronze_changes WHERE cdc_op = 'c' AND sale_id IS NOT NULL AND hour_start IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY file_no) = 1)
    SELECT hour_start, count(*) FILTER (NOT is_late) AS total_orders,
           CAST(sum({sql.AMOUNT}) FILTER (NOT is_late) AS DOUBLE) AS total_revenue,
           count(*) FILTER (is_late) AS late_orders
    FROM creates GROUP BY hour_start"""


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales in the stream that are deleted within an hour of being created."""
    harness = ReplayHarness.new(spark, "quick-cancellations")
    job = harness.job(start_quick_deletes, SALES_FEED, ["customer_id", "product_id"])
    harness.feed_table(load(spark, data_dir, "bronze_changes"), job)
    return read_table(spark, harness.target, _CANCELLATION_SCHEMA)


STREAM_QUICK_CANCELLATIONS_SQL = f"""
    WITH changes AS {sql.DEDUPLICATED_CHANGES}
    SELECT sale_id, c.seq AS create_seq, d.seq AS delete_seq, c.customer_id, c.product_id
    FROM changes AS c JOIN changes AS d USING (sale_id)
    WHERE c.cdc_op = 'c' AND d.cdc_op = 'd' AND d.seq > c.seq
      AND abs(epoch_us(d._ingested_at) - epoch_us(c._ingested_at)) <= 3600000000"""
