"""Table maintenance jobs: compaction, repair and backfill. Input tables are never modified."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from millrace.folders import create_scratch_dir
from millrace.operators.clustering import cluster_by, with_file_index
from millrace.operators.filters import drop_null_keys
from millrace.operators.latest import compact_log, greatest_per_key
from millrace.operators.merge import apply_ordered_changes
from millrace.operators.metrics import compute_sales_metrics
from millrace.operators.stamps import INGESTED_AT_COL, SILVER_AUDIT_COLUMNS
from millrace.plans import sql_parts as sql
from millrace.plans.inputs import load_active_sales, load
from millrace.retail import SALES_FEED, with_sale_date
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.tables import write_table

COMPACT_BEFORE = datetime(2026, 6, 15, tzinfo=timezone.utc)
BACKFILL_FIRST = date(2026, 4, 1)
BACKFILL_LAST = date(2026, 5, 7)

# Deduplication keeps each sale's greatest row by these columns, so op 'u' ranks above 'c'.
_REPAIR_ORDER = (
    INGESTED_AT_COL,
    "cdc_op",
    "event_ts",
    "customer_id",
    "product_id",
    "quantity",
    "price",
)


def compact_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver into files clustered by customer, and return each row with its file index."""
    silver = load(spark, data_dir, "silver_sales")
    clustered = cluster_by(silver, ["customer_id"], silver.count())
    return with_file_index(
        write_table(clustered, f"{create_scratch_dir(spark, 'compaction')}/silver")
    )


COMPACT_CLUSTERED_SQL = "SELECT * FROM silver_sales"


def change_log_compaction(
    spark: SparkSession, data_dir: str, before: datetime = COMPACT_BEFORE
) -> DataFrame:
    """Compact changes older than ``before`` to one row per sale, preserving the replay result."""
    compacted = compact_log(load(spark, data_dir, "bronze_changes"), SALES_FEED, before)
    return write_table(compacted, f"{create_scratch_dir(spark, 'compaction')}/bronze")


CHANGE_LOG_COMPACTION_SQL = f"""
    WITH older AS (SELECT * FROM bronze_changes WHERE _ingested_at < TIMESTAMPTZ '{COMPACT_BEFORE}')
    SELECT * FROM {sql.latest_changes_sql("older")}
    UNION ALL
    SELECT * FROM bronze_changes WHERE _ingested_at >= TIMESTAMPTZ '{COMPACT_BEFORE}'"""


def silver_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver to one row per sale, recording the original row count in ``copies``."""
    sales = drop_null_keys(load_active_sales(spark, data_dir), SALES_FEED.keys)
    deduplicated = greatest_per_key(
        sales, SALES_FEED.keys, struct(*_REPAIR_ORDER), copies=count("*")
    )
    silver = KeyedTable(
        spark, create_scratch_dir(spark, "silver"), SALES_FEED.keys
    ).overwrite(deduplicated)
    return silver.read().drop(*SILVER_AUDIT_COLUMNS)


SILVER_DUPLICATE_REPAIR_SQL = f"""
    SELECT {sql.SALE_COLUMNS_SQL}, cdc_op, _ingested_at, count(*) OVER (PARTITION BY sale_id) AS copies
    FROM {sql.ACTIVE_SALES} WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_id
        ORDER BY _ingested_at DESC, cdc_op DESC, event_ts DESC, customer_id DESC, product_id DESC,
                 quantity DESC, price DESC) = 1"""


def daily_range_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
) -> DataFrame:
    """Build the daily table from silver, then backfill a date range with bronze changes applied."""
    sales = load_active_sales(spark, data_dir)
    daily_table = KeyedTable(spark, create_scratch_dir(spark, "daily"), ["sale_date"])
    daily_table.overwrite(
        compute_sales_metrics(with_sale_date(sales), daily_table.keys)
    )

    feed = SALES_FEED.narrowed("event_ts", "quantity", "price")
    changes = load(spark, data_dir, "bronze_changes").select(*feed.columns)
    corrected_sales = apply_ordered_changes(sales.select(*feed.fields), changes, feed)
    recomputed_metrics = compute_sales_metrics(
        with_sale_date(corrected_sales), daily_table.keys
    )
    daily_table.replace_where(col("sale_date").between(first, last), recomputed_metrics)
    return daily_table.read().drop("avg_order_value")


DAILY_RANGE_BACKFILL_SQL = f"""
    SELECT sale_date, count(DISTINCT sale_id) AS total_orders, {sql.REVENUE} AS total_revenue
    FROM (SELECT {sql.SALE_COLUMNS_SQL}, {sql.SALE_DATE} AS sale_date, false AS is_corrected
          FROM {sql.ACTIVE_SALES}
          UNION ALL
          SELECT {sql.SALE_COLUMNS_SQL}, {sql.SALE_DATE}, true FROM {sql.apply_changes_sql(sql.ACTIVE_SALES)})
    WHERE is_corrected = coalesce(sale_date BETWEEN '{BACKFILL_FIRST}' AND '{BACKFILL_LAST}', false)
    GROUP BY sale_date"""
