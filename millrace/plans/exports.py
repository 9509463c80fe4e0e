"""Jobs that generate change events from a full table, flattened changes or source extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from millrace.folders import create_scratch_dir
from millrace.operators.envelope import flatten_envelope, own_image, parse_envelopes
from millrace.operators.extracts import latest_extract, diff_successive_extracts
from millrace.plans import sql_parts as sql
from millrace.plans.inputs import load
from millrace.retail import SALES_FEED
from millrace.sources.landing import read_landing
from millrace.sources.publish import publish_changes, publish_table


def landing_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a feed by publishing the latest extract as create events, then read them back."""
    landing = create_scratch_dir(spark, "initial-load")
    extract = latest_extract(load(spark, data_dir, "source_extracts"), "extract_date")
    publish_table(extract, "as_of_seq", landing, SALES_FEED)
    return _read_landed_events(spark, landing).select(
        *SALES_FEED.fields, "op", "seq", "image", "body"
    )


# Both export queries omit ``body`` because its JSON whitespace and key order are unspecified.
LANDING_INITIAL_LOAD_SQL = f"""
    SELECT {sql.SALE_COLUMNS_SQL}, 'c' AS op, as_of_seq AS seq, 'after' AS image FROM {sql.LATEST_EXTRACT}"""


def landing_change_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze as JSON envelopes for a downstream consumer, then read them back."""
    root = create_scratch_dir(spark, "change-export")
    landing = f"{root}/landing"
    publish_changes(
        load(spark, data_dir, "bronze_changes"),
        landing,
        f"{root}/set_aside",
        SALES_FEED,
    )
    return _read_landed_events(spark, landing).select(
        "op", "seq", "image", *SALES_FEED.fields, "body"
    )


LANDING_CHANGE_EXPORT_SQL = f"""
    SELECT cdc_op AS op, seq, if(cdc_op = 'd', 'before', 'after') AS image, {sql.SALE_COLUMNS_SQL}
    FROM bronze_changes WHERE cdc_op IN ('c', 'u', 'd')"""


def extract_diff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the creates, updates and deletes between successive full extracts."""
    return diff_successive_extracts(
        load(spark, data_dir, "source_extracts"), SALES_FEED, "extract_date"
    )


EXTRACT_DIFF_CHANGES_SQL = f"""
    WITH newer AS (
        SELECT DISTINCT extract_date, sale_id, struct_pack({sql.VALUE_COLUMNS_SQL}) AS new_values
        FROM source_extracts),
    dates AS (
        SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_date
        FROM (SELECT DISTINCT extract_date FROM source_extracts)),
    older AS (
        SELECT next_date AS extract_date, sale_id, new_values AS old_values
        FROM newer JOIN dates USING (extract_date) WHERE next_date IS NOT NULL)
    SELECT extract_date, sale_id, unnest(coalesce(new_values, old_values)),
           CASE WHEN old_values IS NULL THEN 'c' WHEN new_values IS NULL THEN 'd' ELSE 'u' END
               AS cdc_op
    FROM newer FULL JOIN older USING (extract_date, sale_id)
    WHERE old_values IS DISTINCT FROM new_values"""


def _read_landed_events(spark: SparkSession, landing: str) -> DataFrame:
    """Read and flatten landed events, with ``op``, ``body`` and the populated ``image`` name."""
    image_name = when(isnotnull("after"), "after").when(isnotnull("before"), "before")
    events = parse_envelopes(read_landing(spark, landing))
    passthrough_cols = ["op", image_name.alias("image"), "body"]
    return flatten_envelope(events, SALES_FEED, read=own_image, keep=passthrough_cols)
