"""Batch jobs that flatten, inspect and apply landed JSON change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.feed import ALL_OPS
from millrace.operators import envelope, images
from millrace.operators.filters import filter_ops
from millrace.operators.latest import current_rows, current_rows_by_arrival
from millrace.plans import sql_parts as sql
from millrace.plans.inputs import load_landed_events, load
from millrace.retail import SALES_FEED


def flatten_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed events in one batch, coalescing each field's after and before values."""
    return envelope.flatten_envelope(
        load_landed_events(spark, data_dir).filter("is_event"), SALES_FEED
    )


FLATTEN_ENVELOPE_SQL = f"""
    SELECT file_no, seq, {sql.SALE_COLUMNS_SQL}, cdc_op FROM {sql.FLAT_EVENTS} WHERE is_event"""


def flatten_whole_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event's after image (before image for deletes), so updates can set nulls."""
    events = load_landed_events(spark, data_dir)
    changes = envelope.flatten_envelope(events, SALES_FEED, read=envelope.own_image)
    return filter_ops(changes, SALES_FEED, ALL_OPS)


_IMAGE_FIELDS = ", ".join(
    sql.cast_field_sql(n, f"(image ->> '{n}')") + f" AS {n}" for n in SALES_FEED.fields
)

FLATTEN_WHOLE_IMAGE_SQL = f"""
    SELECT file_no, seq, {_IMAGE_FIELDS}, op AS cdc_op
    FROM (SELECT *, if(op = 'd', before_image, after_image) AS image FROM {sql.ENVELOPES})
    WHERE op IN ('c', 'u', 'd')"""


def strict_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quantities and prices that permissive ingestion would silently cast to null."""
    return envelope.cast_failures(load_landed_events(spark, data_dir), SALES_FEED)


STRICT_CAST_FAILURES_SQL = " UNION ALL ".join(
    f"""
    SELECT file_no, '{name}' AS field_name, {sql.coalesce_images_sql(name)} AS raw_value FROM {sql.ENVELOPES}
    WHERE raw_value IS NOT NULL AND {sql.cast_field_sql(name, "raw_value")} IS NULL"""
    for name in ("quantity", "price")
)


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the feed to detect schema drift."""
    return images.schema_drift(load(spark, data_dir, "landing_files"), SALES_FEED)


LANDING_SCHEMA_DRIFT_SQL = f"""
    WITH images AS (
        SELECT file_no, landed_at, unnest([before_image, after_image]) AS image
        FROM {sql.ENVELOPES}),
    fields AS (
        SELECT file_no, landed_at, unnest(json_keys(image)) AS field_name,
               lower(unnest(json_type(image, '$.*'))) AS found
        FROM images)
    SELECT field_name,
           CASE WHEN found = 'varchar' THEN 'string'
                WHEN found IN ('bigint', 'ubigint', 'double') THEN 'number'
                ELSE found END AS json_type,
           count(DISTINCT file_no) AS files,
           min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
           field_name IN {tuple(SALES_FEED.fields)} AS declared
    FROM fields GROUP BY 1, 2"""


def partial_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build current sales by merging partial updates, including explicit nulls."""
    return images.merge_partial_updates(load_landed_events(spark, data_dir), SALES_FEED)


_LAST_WRITTEN = ", ".join(
    f"""last({sql.cast_field_sql(name, f"(after_image ->> '{name}')")} ORDER BY seq)
        FILTER (json_exists(after_image, '{name}')) AS {name}"""
    for name in SALES_FEED.values
)

PARTIAL_UPDATE_MERGE_SQL = f"""
    WITH changes AS (
        SELECT * FROM {sql.FLAT_EVENTS} WHERE {sql.IS_SEQUENCED}
        QUALIFY row_number() OVER (PARTITION BY sale_id, seq ORDER BY file_no) = 1),
    since_last_reset AS (
        SELECT * FROM changes
        QUALIFY seq >= coalesce(max(seq) FILTER (op <> 'u') OVER (PARTITION BY sale_id), seq))
    SELECT sale_id, {_LAST_WRITTEN}, max(seq) AS seq
    FROM since_last_reset WHERE op <> 'd' GROUP BY sale_id"""


def apply_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build current sales, applying ``sale_id`` updates as delete plus create to avoid orphans."""
    sales = current_rows(
        images.split_key_changes(load_landed_events(spark, data_dir), SALES_FEED),
        SALES_FEED,
    )
    previous_sale_id = col("previous_key.sale_id").alias("previous_sale_id")
    return sales.select(*SALES_FEED.fields, "cdc_op", "seq", previous_sale_id)


APPLY_KEY_CHANGES_SQL = f"""
    WITH marked AS (
        SELECT *, CASE WHEN op = 'u' AND (before_image ->> 'sale_id') <> (after_image ->> 'sale_id')
                       THEN before_image ->> 'sale_id' END AS previous_sale_id
        FROM {sql.FLAT_EVENTS}),
    split AS (
        SELECT * REPLACE (if(previous_sale_id IS NULL, op, 'c') AS cdc_op) FROM marked
        UNION ALL
        SELECT * REPLACE (previous_sale_id AS sale_id, 'd' AS cdc_op) FROM marked)
    SELECT {sql.SALE_COLUMNS_SQL}, cdc_op, seq, previous_sale_id FROM {sql.current_sales_sql("split")}"""


def apply_changes_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build current sales by applying changes in arrival order, ignoring sequence numbers."""
    changes = envelope.flatten_envelope(
        load_landed_events(spark, data_dir), SALES_FEED, keep=["landed_at"]
    )
    changes = changes.select(*SALES_FEED.fields, "cdc_op", "file_no", "landed_at")
    return current_rows_by_arrival(changes, SALES_FEED, ["landed_at", "file_no"])


APPLY_CHANGES_BY_ARRIVAL_SQL = f"""
    SELECT {sql.SALE_COLUMNS_SQL}, cdc_op, file_no, landed_at FROM {sql.FLAT_EVENTS} WHERE {sql.HAS_KEY_AND_VALID_OP}
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY landed_at DESC, file_no DESC) = 1
        AND cdc_op <> 'd'"""
