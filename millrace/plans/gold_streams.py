"""Streaming jobs that incrementally maintain gold sales metrics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from millrace.functions.times import parse_event_date
from millrace.operators.stamps import AGGREGATED_AT_COL, PROCESSED_AT_COL
from millrace.plans import sql_parts as sql
from millrace.plans.inputs import load_active_sales, load
from millrace.plans.rehearsal import ReplayHarness
from millrace.retail import SALES_FEED
from millrace.sources.replay import equal_width_buckets
from millrace.streaming.gold import (
    IncrementalAggregates,
    read_gold,
    start_running_totals,
)
from millrace.streaming.silver import silver_table


def gold_customer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver as an append-only stream into approximate order counts and exact revenue."""
    harness = ReplayHarness.new(spark, "running-totals")
    sales = load(spark, data_dir, "silver_sales")
    job = harness.job(start_running_totals, SALES_FEED, ["customer_id"])
    harness.feed_table(
        sales, job, equal_width_buckets(sales, unix_micros(PROCESSED_AT_COL))
    )
    return read_gold(spark, harness.target, ["customer_id"])


# Order counts are approximate, so the reference query covers only revenue.
GOLD_CUSTOMER_STREAM_SQL = f"""
    SELECT customer_id, {sql.REVENUE} AS total_revenue FROM {sql.ACTIVE_SALES} GROUP BY customer_id"""


def gold_maintained_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep customer totals in sync with silver as sales are updated, deleted or reassigned."""
    harness = ReplayHarness.new(spark, "customer-totals")
    silver_table(spark, harness.target, SALES_FEED).overwrite(
        load_active_sales(spark, data_dir)
    )
    return _run_silver_and_gold(harness, data_dir, {"customer_id": col("customer_id")})


GOLD_MAINTAINED_STREAM_SQL = sql.metrics(sql.apply_changes_sql(sql.ACTIVE_SALES))


def gold_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals, correcting past days affected by late-arriving changes."""
    harness = ReplayHarness.new(spark, "daily-totals")
    return _run_silver_and_gold(
        harness, data_dir, {"sale_date": parse_event_date("event_ts")}
    )


GOLD_DAILY_STREAM_SQL = sql.metrics(
    sql.current_sales_sql("bronze_changes"), f"{sql.SALE_DATE} AS sale_date"
)


def _run_silver_and_gold(
    harness: ReplayHarness, data_dir: str, by: Mapping[str, Column]
) -> DataFrame:
    """Stream bronze into the harness's silver table, updating gold after each micro-batch."""
    gold_path = f"{harness.root}/gold"
    aggregates = IncrementalAggregates(
        harness.spark, harness.target, gold_path, SALES_FEED, by
    )
    job = partial(aggregates.start_with_silver, harness.source, harness.checkpoint)
    harness.feed_table(load(harness.spark, data_dir, "bronze_changes"), job)
    return read_gold(harness.spark, gold_path, list(by)).drop(AGGREGATED_AT_COL)
