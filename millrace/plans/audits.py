"""Audit jobs that reconcile the medallion layers with each other and with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import audits, images
from millrace.operators.extracts import latest_extract, diff_snapshots
from millrace.operators.filters import drop_null_keys
from millrace.plans import sql_parts as sql
from millrace.plans.inputs import load_landed_events, load_active_sales, load
from millrace.retail import SALES_FEED


def lifecycle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid state transitions for each sale, which indicate lost events."""
    change_log = load(spark, data_dir, "bronze_changes")
    silver = load(spark, data_dir, "silver_sales")
    return audits.find_lifecycle_anomalies(change_log, silver, SALES_FEED)


LIFECYCLE_ANOMALIES_SQL = f"""
    WITH steps AS (
        SELECT sale_id, seq, lag(seq) OVER sale AS previous_seq,
               CASE cdc_op WHEN 'c' THEN 'create' WHEN 'u' THEN 'update' ELSE 'delete' END AS verb,
               CASE WHEN lag(cdc_op) OVER sale = 'd' THEN 'deleted'
                    WHEN lag(cdc_op) OVER sale IS NOT NULL THEN 'live'
                    WHEN sale_id IN (SELECT sale_id FROM {sql.ACTIVE_SALES}) THEN 'live'
                    ELSE 'unknown' END AS state
        FROM {sql.DEDUPLICATED_CHANGES} WINDOW sale AS (PARTITION BY sale_id ORDER BY seq))
    SELECT sale_id, seq, verb || '_of_' || state AS anomaly, previous_seq
    FROM steps WHERE (verb = 'create') = (state = 'live')"""


def before_image_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost changes by comparing each before image with the sale's previous after image."""
    return images.before_image_mismatches(
        load_landed_events(spark, data_dir), SALES_FEED
    )


_CONTRADICTED_FIELDS = sql.matching_names_sql(
    {
        name: sql.cast_field_sql(name, f"(later.before_image ->> '{name}')")
        + " <> "
        + sql.cast_field_sql(name, f"(earlier.after_image ->> '{name}')")
        for name in SALES_FEED.values
    }
)

BEFORE_IMAGE_MISMATCHES_SQL = f"""
    WITH sequenced AS (SELECT * FROM {sql.ENVELOPES} WHERE seq IS NOT NULL),
    later AS (
        SELECT *, before_image ->> 'sale_id' AS sale_id FROM sequenced WHERE op IN ('u', 'd')),
    earlier AS (
        SELECT *, after_image ->> 'sale_id' AS sale_id FROM sequenced WHERE op IN ('c', 'u'))
    SELECT later.file_no, later.sale_id, later.seq, earlier.seq AS previous_seq,
           {_CONTRADICTED_FIELDS} AS differing_fields
    FROM later JOIN earlier ON later.sale_id = earlier.sale_id AND earlier.seq < later.seq
    QUALIFY differing_fields <> '' AND row_number() OVER (
        PARTITION BY later.file_no ORDER BY earlier.seq DESC, earlier.file_no) = 1"""


def first_seen_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales the first-seen merge gets wrong, before migrating to the ordered merge."""
    return audits.find_first_seen_losses(
        load(spark, data_dir, "bronze_changes"), SALES_FEED
    )


_WINNER = f"sale_id, file_no, CASE WHEN cdc_op <> 'd' THEN struct_pack({sql.VALUE_COLUMNS_SQL}) END AS state"

FIRST_SEEN_LOSS_AUDIT_SQL = f"""
    SELECT sale_id,
           CASE WHEN seen.state IS NULL THEN 'lost' WHEN ordered.state IS NULL THEN 'ghost'
                ELSE 'stale' END AS status,
           seen.file_no AS first_seen_file_no, ordered.file_no AS ordered_file_no
    FROM (SELECT {_WINNER} FROM {sql.latest_by_arrival_sql(sql.first_per_op_sql("bronze_changes"))}) AS seen
    LEFT JOIN (SELECT {_WINNER} FROM {sql.latest_changes_sql("bronze_changes")}) AS ordered USING (sale_id)
    WHERE seen.state IS DISTINCT FROM ordered.state"""


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes that were delivered more than once with different payloads."""
    return audits.find_conflicting_duplicates(
        load(spark, data_dir, "bronze_changes"), SALES_FEED
    )


_DISAGREEING_FIELDS = sql.matching_names_sql(
    {name: f"count(DISTINCT [{name}]) > 1" for name in (*SALES_FEED.values, "cdc_op")}
)

CONFLICTING_REDELIVERIES_SQL = f"""
    SELECT sale_id, seq, count(*) AS copies, min(file_no) AS first_file_no,
           {_DISAGREEING_FIELDS} AS differing_fields
    FROM bronze_changes WHERE {sql.IS_SEQUENCED}
    GROUP BY sale_id, seq HAVING differing_fields <> ''"""


def source_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver with the latest full source extract by sale ID."""
    extract = latest_extract(load(spark, data_dir, "source_extracts"), "extract_date")
    differences = audits.reconcile(
        extract, load_active_sales(spark, data_dir), SALES_FEED
    )
    return differences.withColumnRenamed("stored_rows", "silver_rows")


_DIFFERING_FIELDS = sql.matching_names_sql(
    {
        name: f"source.{name} IS DISTINCT FROM stored.{name}"
        for name in SALES_FEED.values
    }
)

SOURCE_SILVER_RECONCILIATION_SQL = f"""
    WITH stored AS (
        SELECT *, count(*) OVER (PARTITION BY sale_id) AS copies
        FROM {sql.ACTIVE_SALES} WHERE sale_id IS NOT NULL)
    SELECT DISTINCT sale_id,
           CASE WHEN copies IS NULL THEN 'missing' WHEN extract_date IS NULL THEN 'extra'
                WHEN copies > 1 THEN 'repeated'
                WHEN {_DIFFERING_FIELDS} <> '' THEN 'different' END AS status,
           coalesce(copies, 0) AS silver_rows,
           CASE WHEN status = 'different' THEN {_DIFFERING_FIELDS} END AS differing_fields
    FROM {sql.LATEST_EXTRACT} AS source FULL JOIN stored USING (sale_id) WHERE status IS NOT NULL"""


def silver_resync_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a single batch of changes that resynchronizes silver with the source.

    Apply it with :func:`millrace.sources.merges.overwrite_keys`, which leaves one row per sale.
    """
    extract = latest_extract(load(spark, data_dir, "source_extracts"), "extract_date")
    return diff_snapshots(
        extract,
        SALES_FEED,
        drop_null_keys(load_active_sales(spark, data_dir), SALES_FEED.keys),
    )


SILVER_RESYNC_CHANGES_SQL = f"""
    WITH stored AS (
        SELECT *, count(*) OVER (PARTITION BY sale_id) AS copies
        FROM {sql.ACTIVE_SALES} WHERE sale_id IS NOT NULL),
    source AS (SELECT {sql.SALE_COLUMNS_SQL} FROM {sql.LATEST_EXTRACT})
    SELECT DISTINCT source.*, if(stored.sale_id IS NULL, 'c', 'u') AS cdc_op
    FROM source LEFT JOIN stored ON source.sale_id = stored.sale_id
    WHERE stored.sale_id IS NULL OR copies > 1 OR {_DIFFERING_FIELDS} <> ''
    UNION ALL
    SELECT {sql.SALE_COLUMNS_SQL}, 'd' FROM stored ANTI JOIN source USING (sale_id)
    QUALIFY row_number() OVER (
        PARTITION BY sale_id ORDER BY {", ".join(f"{name} DESC" for name in SALES_FEED.values)}) = 1"""


def gold_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored gold table against totals recomputed from silver."""
    gold = load(spark, data_dir, "gold_customers")
    return audits.totals_drift(
        gold, load_active_sales(spark, data_dir), ["customer_id"]
    )


GOLD_DRIFT_AUDIT_SQL = f"""
    WITH stored AS (
        SELECT customer_id, count(*) AS copies,
               if(copies = 1, max(total_orders), NULL) AS stored_orders,
               if(copies = 1, max(total_revenue), NULL) AS stored_revenue
        FROM gold_customers GROUP BY customer_id)
    SELECT coalesce(stored.customer_id, fresh.customer_id) AS customer_id,
           CASE WHEN copies IS NULL THEN 'missing' WHEN fresh.total_orders IS NULL THEN 'orphaned'
                WHEN copies > 1 THEN 'repeated'
                WHEN stored_orders <> fresh.total_orders
                  OR round(stored_revenue, 2) IS DISTINCT FROM total_revenue THEN 'drifted'
                ELSE 'ok' END AS status,
           coalesce(copies, 0) AS gold_rows, stored_orders, stored_revenue,
           coalesce(fresh.total_orders, 0) AS total_orders, total_revenue
    FROM stored FULL JOIN ({sql.metrics(sql.ACTIVE_SALES)}) AS fresh
        ON stored.customer_id IS NOT DISTINCT FROM fresh.customer_id"""
