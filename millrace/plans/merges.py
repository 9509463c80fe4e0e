"""Batch jobs that filter changes and apply them to keyed tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from millrace.feed import Feed
from millrace.folders import create_scratch_dir
from millrace.operators import filters, merge
from millrace.operators.latest import (
    current_rows,
    greatest_per_key,
    latest_changes,
    rows_as_of,
)
from millrace.operators.metrics import compute_sales_metrics
from millrace.operators.stamps import (
    AGGREGATED_AT_COL,
    INGESTED_AT_COL,
    SILVER_AUDIT_COLUMNS,
    with_aggregated_at,
    stamp_processed,
)
from millrace.plans import sql_parts as sql
from millrace.plans.inputs import load_active_sales, load
from millrace.retail import SALES_FEED
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.merges import merge_into, upsert_into

AUDIT_MOMENT = datetime(2026, 6, 1, tzinfo=timezone.utc)

ORDER_LINES = Feed(
    fields={
        "l_orderkey": "bigint",
        "l_linenumber": "int",
        "l_shipdate": "timestamp_ntz",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_quantity": "double",
        "l_extendedprice": "double",
    },
    keys=("l_orderkey", "l_linenumber"),
    sequence="l_shipdate",
    arrival=None,
    op=None,
)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop changes with a null key before they are merged."""
    return filters.drop_null_keys(
        load(spark, data_dir, "bronze_changes"), SALES_FEED.keys
    )


DROP_NULL_KEYS_SQL = "SELECT * FROM bronze_changes WHERE sale_id IS NOT NULL"


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the changes whose quantity and price are both positive."""
    return filters.filter_positive(
        load(spark, data_dir, "bronze_changes"), ["quantity", "price"]
    )


FILTER_POSITIVE_SQL = """
    SELECT * FROM bronze_changes WHERE quantity > 0 AND price > 0 AND NOT isnan(price)"""


def filter_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the silver rows eligible for gold: those written by a create or an update."""
    return filters.filter_ops(load(spark, data_dir, "silver_sales"), SALES_FEED)


FILTER_OPS_SQL = f"SELECT * FROM {sql.ACTIVE_SALES}"


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each sale's latest change by arrival order into silver, writing only affected sales."""
    changes = filters.drop_null_keys(
        load(spark, data_dir, "bronze_changes"), SALES_FEED.keys
    )
    batch = stamp_processed(
        greatest_per_key(changes, SALES_FEED.keys, SALES_FEED.arrival)
    )
    silver = _copy_to_keyed_table(spark, data_dir, "silver_sales", SALES_FEED.keys)
    merge_into(silver, batch, SALES_FEED)
    return silver.read().drop(*SILVER_AUDIT_COLUMNS)


MERGE_CHANGES_SQL = f"""
    WITH batch AS (
        SELECT {sql.SALE_COLUMNS_SQL}, cdc_op, _ingested_at FROM {sql.latest_by_arrival_sql("bronze_changes")}
        WHERE cdc_op IN ('c', 'u', 'd'))
    SELECT batch.*, if(stored.sale_id IS NULL, 'inserted', 'updated') AS action
    FROM batch LEFT JOIN silver_sales AS stored ON batch.sale_id = stored.sale_id
    WHERE batch.cdc_op <> 'd'
    UNION ALL
    SELECT {sql.SALE_COLUMNS_SQL}, cdc_op, _ingested_at, 'kept'
    FROM silver_sales ANTI JOIN batch USING (sale_id)"""


def upsert_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed customer metrics into the existing gold table without deleting rows."""
    keys = ["customer_id"]
    recomputed_metrics = with_aggregated_at(
        compute_sales_metrics(load_active_sales(spark, data_dir), keys)
    )
    gold = _copy_to_keyed_table(spark, data_dir, "gold_customers", keys)
    upsert_into(gold, recomputed_metrics)
    return gold.read().drop(AGGREGATED_AT_COL)


UPSERT_CUSTOMER_METRICS_SQL = f"""
    WITH fresh AS ({sql.metrics(sql.ACTIVE_SALES)})
    SELECT fresh.*, if(stored.customer_id IS NULL, 'inserted', 'updated') AS action
    FROM fresh LEFT JOIN gold_customers AS stored ON fresh.customer_id = stored.customer_id
    UNION ALL
    SELECT customer_id, total_orders, total_revenue, avg_order_value, 'kept'
    FROM gold_customers ANTI JOIN fresh USING (customer_id)"""


def apply_ordered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive current sales from the change log using each sale's latest change."""
    sales = current_rows(
        load(spark, data_dir, "bronze_changes").select(*SALES_FEED.columns), SALES_FEED
    )
    return sales.select(*SALES_FEED.fields, "cdc_op", "seq")


APPLY_ORDERED_CHANGES_SQL = f"SELECT {sql.SALE_COLUMNS_SQL}, cdc_op, seq FROM {sql.current_sales_sql('bronze_changes')}"


def sales_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_MOMENT
) -> DataFrame:
    """Reconstruct a point-in-time snapshot of sales by ingestion time, for an audit or rollback."""
    sales = rows_as_of(load(spark, data_dir, "bronze_changes"), SALES_FEED, as_of)
    return sales.select(*SALES_FEED.fields, "cdc_op", "seq", INGESTED_AT_COL)


SALES_AS_OF_SQL = f"""
    WITH known AS (SELECT * FROM bronze_changes WHERE _ingested_at < TIMESTAMPTZ '{AUDIT_MOMENT}')
    SELECT {sql.SALE_COLUMNS_SQL}, cdc_op, seq, _ingested_at FROM {sql.current_sales_sql("known")}"""


def composite_key_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version and the version count for each order key and line number."""
    order_lines = load(spark, data_dir, "lineitem").select(*ORDER_LINES.fields)
    return latest_changes(order_lines, ORDER_LINES, versions=count("*"))


COMPOSITE_KEY_UPSERT_SQL = f"""
    SELECT {", ".join(ORDER_LINES.fields)},
           count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS versions
    FROM lineitem
    WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_shipdate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY l_shipdate DESC, l_partkey DESC, l_suppkey DESC, l_quantity DESC,
                 l_extendedprice DESC) = 1"""


def _copy_to_keyed_table(
    spark: SparkSession, data_dir: str, name: str, keys: Sequence[str]
) -> KeyedTable:
    """Copy an input table to a keyed merge target, since jobs must not modify their inputs."""
    df = load(spark, data_dir, name).withColumn(merge.ACTION, lit("kept"))
    return KeyedTable(spark, create_scratch_dir(spark, name), keys).overwrite(df)
