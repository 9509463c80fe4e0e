"""Machine learning jobs: customer segmentation, cancellation risk and demand forecasting."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from millrace.learning.cancellations import (
    CANCELLED,
    label_creates,
    score_cancellations,
)
from millrace.learning.demand import forecast_orders
from millrace.learning.segments import fit_segments
from millrace.operators.filters import drop_null_keys
from millrace.operators.metrics import compute_sales_metrics
from millrace.operators.stamps import INGESTED_AT_COL
from millrace.plans import sql_parts as sql
from millrace.plans.inputs import load_active_sales, load
from millrace.retail import SALES_FEED, with_sale_date

TRAIN_BEFORE = datetime(2026, 6, 10, tzinfo=timezone.utc)
FORECAST_START = date(2026, 4, 17)
FORECAST_DAYS = 14


def customer_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster customers into segments by order count and revenue."""
    sales = drop_null_keys(load_active_sales(spark, data_dir), ["customer_id"])
    return fit_segments(
        compute_sales_metrics(sales, ["customer_id"]).drop("avg_order_value"),
        num_segments,
    )


# The SQL queries in this module return every column except the model's prediction.
CUSTOMER_SEGMENTS_SQL = f"""
    SELECT customer_id, total_orders, total_revenue FROM ({sql.metrics(sql.ACTIVE_SALES)})
    WHERE customer_id IS NOT NULL"""


def cancellation_risk(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Score each new sale's cancellation risk, training on sales ingested before the cutoff."""
    is_training = col(INGESTED_AT_COL) < lit(train_before)
    labeled_creates = label_creates(load(spark, data_dir, "bronze_changes"), SALES_FEED)
    data_split = when(is_training, "train").otherwise("test").alias("data_split")
    return score_cancellations(labeled_creates, is_training).select(
        "sale_id", data_split, CANCELLED, "risk"
    )


CANCELLATION_RISK_SQL = f"""
    WITH changes AS {sql.DEDUPLICATED_CHANGES}
    SELECT sale_id, if(_ingested_at < TIMESTAMPTZ '{TRAIN_BEFORE}', 'train', 'test') AS data_split,
           EXISTS (SELECT 1 FROM changes AS d
                   WHERE d.sale_id = c.sale_id AND d.cdc_op = 'd' AND d.seq > c.seq) AS cancelled
    FROM changes AS c WHERE cdc_op = 'c'
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY seq) = 1"""


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast each product's daily orders from its history, and return forecasts with actuals."""
    sales = with_sale_date(load_active_sales(spark, data_dir))
    return forecast_orders(sales, "product_id", "sale_date", start, days)


PRODUCT_DEMAND_FORECAST_SQL = f"""
    WITH daily AS (
        SELECT product_id, {sql.SALE_DATE} AS sale_date, count(DISTINCT sale_id) AS orders
        FROM {sql.ACTIVE_SALES} WHERE product_id IS NOT NULL AND sale_id IS NOT NULL GROUP BY 1, 2),
    horizon AS (
        SELECT product_id,
               DATE '{FORECAST_START}' + CAST(unnest(range({FORECAST_DAYS})) AS INT) AS sale_date
        FROM (SELECT DISTINCT product_id FROM daily WHERE sale_date < '{FORECAST_START}'))
    SELECT product_id, sale_date, coalesce(orders, 0) AS actual_orders
    FROM horizon LEFT JOIN daily USING (product_id, sale_date)"""
