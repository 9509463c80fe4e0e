"""Reporting jobs that compute exact sales metrics from silver and the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from millrace.folders import create_scratch_dir
from millrace.functions.times import parse_event_date
from millrace.operators import metrics, reports
from millrace.operators.latest import current_rows
from millrace.operators.stamps import AGGREGATED_AT_COL, with_aggregated_at
from millrace.plans import sql_parts as sql
from millrace.plans.inputs import load_active_sales, load
from millrace.retail import SALES_FEED, with_sale_date
from millrace.sources.keyed_table import KeyedTable

_DISTINCT_COUNTS = {"total_orders": "sale_id", "customers": "customer_id"}

_MEASURES = f"""count(DISTINCT sale_id) AS total_orders, count(DISTINCT customer_id) AS customers,
                {sql.REVENUE} AS total_revenue"""


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order count, revenue and average order value per customer from silver."""
    return metrics.compute_sales_metrics(
        load_active_sales(spark, data_dir), ["customer_id"]
    )


CUSTOMER_METRICS_SQL = sql.metrics(sql.ACTIVE_SALES)


def group_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity and price per customer across all silver rows."""
    silver = load(spark, data_dir, "silver_sales")
    return metrics.sum_by_group(silver, ["customer_id"], ["quantity", "price"])


GROUP_SUMS_SQL = f"""
    SELECT customer_id, CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(sum({sql.DECIMAL_PRICE}) AS DOUBLE) AS total_price
    FROM silver_sales GROUP BY customer_id"""


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily gold table. Sales without a valid timestamp are grouped under a null date."""
    daily_metrics = metrics.compute_sales_metrics(
        with_sale_date(load_active_sales(spark, data_dir)), ["sale_date"]
    )
    gold = KeyedTable(spark, create_scratch_dir(spark, "daily"), ["sale_date"])
    return (
        gold.overwrite(with_aggregated_at(daily_metrics)).read().drop(AGGREGATED_AT_COL)
    )


DAILY_SALES_SQL = sql.metrics(sql.ACTIVE_SALES, f"{sql.SALE_DATE} AS sale_date")


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month and product, with subtotals for each dimension and a grand total."""
    month = trunc(parse_event_date("event_ts"), "month")
    sales = load_active_sales(spark, data_dir).withColumn("sale_month", month)
    dimensions = {"month": "sale_month", "product": "product_id"}
    return reports.compute_subtotals(sales, dimensions, _DISTINCT_COUNTS)


SALES_ROLLUP_SQL = f"""
    SELECT ['month_product', 'month', 'product', 'total'][grouping(sale_month, product_id) + 1]
               AS grain,
           sale_month, product_id, {_MEASURES}
    FROM (SELECT *, CAST(date_trunc('month', {sql.SALE_DATE}) AS DATE) AS sale_month
          FROM {sql.ACTIVE_SALES})
    GROUP BY CUBE (sale_month, product_id) HAVING count(*) > 0"""


def top_customers(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Rank the top customers by revenue, with their share of total revenue."""
    return reports.top_n_by_revenue(
        load_active_sales(spark, data_dir), "customer_id", limit
    )


TOP_CUSTOMERS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER)
               AS revenue_rank,
           customer_id, total_orders, total_revenue,
           total_revenue / (SELECT nullif({sql.REVENUE}, 0) FROM {sql.ACTIVE_SALES}) AS revenue_share
    FROM ({sql.metrics(sql.ACTIVE_SALES)})
    WHERE customer_id IS NOT NULL AND total_revenue IS NOT NULL QUALIFY revenue_rank <= 100"""


def top_products_per_day(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Rank each day's top products by revenue after applying all changes."""
    feed = SALES_FEED.narrowed("product_id", "event_ts", "quantity", "price")
    sales = current_rows(
        load(spark, data_dir, "bronze_changes").select(*feed.columns), feed
    )
    return reports.top_n_per_group(
        with_sale_date(sales), "sale_date", "product_id", limit
    )


TOP_PRODUCTS_PER_DAY_SQL = f"""
    SELECT sale_date,
           CAST(row_number() OVER (PARTITION BY sale_date ORDER BY total_revenue DESC, product_id)
                AS INTEGER) AS revenue_rank,
           product_id, total_orders, total_revenue
    FROM (SELECT {sql.SALE_DATE} AS sale_date, product_id, {_MEASURES}
          FROM {sql.current_sales_sql("bronze_changes")} GROUP BY 1, 2)
    WHERE sale_date IS NOT NULL AND product_id IS NOT NULL AND total_revenue IS NOT NULL
    QUALIFY revenue_rank <= 10"""


def rolling_product_sales(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compute exact orders, distinct customers and revenue per product over a trailing window."""
    sales = with_sale_date(load_active_sales(spark, data_dir))
    return reports.compute_rolling_totals(
        sales, "product_id", "sale_date", _DISTINCT_COUNTS, days
    )


ROLLING_PRODUCT_SALES_SQL = f"""
    WITH dated AS (SELECT *, {sql.SALE_DATE} AS sold_on FROM {sql.ACTIVE_SALES})
    SELECT product_id, sale_date, {_MEASURES}
    FROM (SELECT DISTINCT product_id, sold_on AS sale_date FROM dated) JOIN dated USING (product_id)
    WHERE sold_on BETWEEN sale_date - 6 AND sale_date
    GROUP BY product_id, sale_date"""
