"""Sketch-based approximate metrics for monitoring change logs too large to count exactly.

The SQL queries compute the exact values that the estimates are checked against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, unix_seconds

from millrace.feed import CREATE
from millrace.folders import create_scratch_dir
from millrace.functions.times import parse_event_timestamp, utc_date
from millrace.operators import sketches
from millrace.operators.filters import filter_ops
from millrace.operators.metrics import compute_sales_metrics
from millrace.operators.stamps import INGESTED_AT_COL
from millrace.plans import sql_parts as sql
from millrace.plans.inputs import load_active_sales, load
from millrace.retail import SALES_FEED, with_sale_date
from millrace.sources.tables import write_table

LAG_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}
KEY_COLUMNS = ("sale_id", "customer_id", "product_id")


def approx_customer_metrics(
    spark: SparkSession, data_dir: str, rsd: float = 0.05
) -> DataFrame:
    """Compute gold metrics in one batch, approximating order counts to avoid shuffling sale IDs."""
    return compute_sales_metrics(
        load_active_sales(spark, data_dir), ["customer_id"], rsd
    )


def approx_product_reach(
    spark: SparkSession, data_dir: str, rsd: float = 0.02
) -> DataFrame:
    """Estimate each product's distinct orders and customers over the whole change log."""
    changes = filter_ops(load(spark, data_dir, "bronze_changes"), SALES_FEED)
    return changes.groupBy("product_id").agg(
        count("*").alias("change_rows"),
        sketches.estimate_distinct("sale_id", rsd).alias("orders"),
        sketches.estimate_distinct("customer_id", rsd).alias("customers"),
    )


EXACT_PRODUCT_REACH_SQL = """
    SELECT product_id, count(*) AS change_rows, count(DISTINCT sale_id) AS orders,
           count(DISTINCT customer_id) AS customers
    FROM bronze_changes WHERE cdc_op IN ('c', 'u') GROUP BY product_id"""


def approx_active_customers(
    spark: SparkSession, data_dir: str, rsd: float = 0.02
) -> DataFrame:
    """Store daily sketches and roll them up into daily, weekly and monthly active customers."""
    sales = with_sale_date(load_active_sales(spark, data_dir))
    daily_sketches = sketches.build_daily_sketches(
        sales, "sale_date", "customer_id", rsd
    )
    stored_sketches = write_table(
        daily_sketches,
        f"{create_scratch_dir(spark, 'active-customers')}/daily_sketches",
    )
    rollups = sketches.roll_up_sketches(
        stored_sketches, "sale_date", ["day", "week", "month"]
    )
    return rollups.withColumnsRenamed(
        {"row_count": "sale_rows", "estimate": "customers"}
    )


EXACT_ACTIVE_CUSTOMERS_SQL = f"""
    SELECT grain, CAST(date_trunc(grain, sale_date) AS DATE) AS period_start,
           count(*) AS sale_rows, count(DISTINCT customer_id) AS customers
    FROM (SELECT customer_id, {sql.SALE_DATE} AS sale_date,
                 unnest(['day', 'week', 'month']) AS grain
          FROM {sql.ACTIVE_SALES})
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2"""


def approx_ingest_lag_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate daily percentiles of the lag, in seconds, from sale time to bronze ingestion."""
    creates = filter_ops(load(spark, data_dir, "bronze_changes"), SALES_FEED, [CREATE])
    lag_seconds = unix_seconds(INGESTED_AT_COL) - unix_seconds(
        parse_event_timestamp("event_ts")
    )
    lags = creates.select(
        utc_date(INGESTED_AT_COL).alias("ingest_date"), lag_seconds.alias("lag")
    )
    daily_quantiles = sketches.quantile_summary(
        lags, ["ingest_date"], "lag", LAG_QUANTILES, rank_error
    )
    return daily_quantiles.withColumnsRenamed(
        {"row_count": "creates", "maximum": "max_lag"}
    )


EXACT_INGEST_LAGS_SQL = f"""
    SELECT {sql.INGEST_DATE} AS ingest_date, list(seconds ORDER BY seconds) AS lags
    FROM (SELECT *, epoch_us(_ingested_at) - epoch_us({sql.EVENT_TIME}) AS micros,
                 micros // 1000000 - if(micros % 1000000 < 0, 1, 0) AS seconds
          FROM bronze_changes WHERE cdc_op = 'c')
    WHERE seconds IS NOT NULL GROUP BY 1"""


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01, tolerance: float = 0.005
) -> DataFrame:
    """Find the most frequent sale, customer and product IDs (heavy hitters) in the change log."""
    change_log = load(spark, data_dir, "bronze_changes")
    return sketches.find_frequent_values(change_log, KEY_COLUMNS, share, tolerance)


EXACT_KEY_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS key_value, count(*) AS key_rows
    FROM bronze_changes WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in KEY_COLUMNS
)
