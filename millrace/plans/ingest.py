"""Streaming jobs that ingest files from the landing directory into bronze."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from millrace.plans import sql_parts as sql
from millrace.plans.inputs import load
from millrace.plans.rehearsal import ReplayHarness
from millrace.retail import SALES_FEED
from millrace.sources.tables import append_part, part_name, read_table
from millrace.streaming.bronze import (
    DEAD_LETTER_SCHEMA,
    EXTRA_FIELDS_COL,
    read_bronze,
    start_bronze_ingest,
    start_screened_ingest,
)

NEW_FIELDS = {"channel": "string", "discount": "double"}
WIDER_SALES = SALES_FEED.widened(**NEW_FIELDS)


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each landed file exactly once into a new bronze change log and return the log."""
    harness = ReplayHarness.new(spark, "bronze-ingest")
    harness.feed_landing(
        load(spark, data_dir, "landing_files"),
        harness.job(start_bronze_ingest, SALES_FEED),
    )
    return read_bronze(spark, harness.target, SALES_FEED)


BRONZE_INGEST_STREAM_SQL = (
    f"SELECT file_no, seq, {sql.SALE_COLUMNS_SQL}, cdc_op FROM {sql.FLAT_EVENTS}"
)


def landing_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only valid events and return the dead-letter records with their rejection reasons."""
    harness = ReplayHarness.new(spark, "dead-letters")
    dead_letter_path = f"{harness.root}/dead_letters"
    paths = harness.source, harness.target, dead_letter_path, harness.checkpoint
    job = partial(start_screened_ingest, spark, *paths, SALES_FEED)
    harness.feed_landing(load(spark, data_dir, "landing_files"), job)
    return read_table(spark, dead_letter_path, DEAD_LETTER_SCHEMA)


_HAS_BAD_NUMBER = " OR ".join(
    f"{sql.coalesce_images_sql(name)} IS NOT NULL AND {sql.cast_field_sql(name, sql.coalesce_images_sql(name))} IS NULL"
    for name in ("quantity", "price")
)

LANDING_DEAD_LETTERS_SQL = rf"""
    SELECT file_no,
           CASE WHEN NOT regexp_matches(body, '\S') THEN 'blank'
                WHEN NOT is_event THEN 'malformed'
                WHEN op IS NULL OR op NOT IN ('c', 'u', 'd') THEN 'bad_op'
                WHEN if(op = 'd', before_image, after_image) IS NULL THEN 'no_image'
                WHEN {sql.coalesce_images_sql("sale_id")} IS NULL THEN 'no_key'
                WHEN seq IS NULL THEN 'no_seq'
                WHEN {_HAS_BAD_NUMBER} THEN 'bad_number' END AS reason,
           body
    FROM {sql.ENVELOPES} WHERE reason IS NOT NULL"""


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to bronze with two new fields in the schema, without rewriting existing data."""
    harness = ReplayHarness.new(spark, "schema-evolution")
    append_part(load(spark, data_dir, "bronze_changes"), harness.target, "stored")
    job = harness.job(start_bronze_ingest, WIDER_SALES, track_extra_fields=True)
    harness.feed_landing(load(spark, data_dir, "landing_files"), job)

    bronze = read_table(
        spark, harness.target, WIDER_SALES.schema(**{EXTRA_FIELDS_COL: "string"})
    )
    origin = when(part_name() == "stored", "stored").otherwise("landed").alias("origin")
    return bronze.select(
        origin, "file_no", "sale_id", "cdc_op", *NEW_FIELDS, EXTRA_FIELDS_COL
    )


BRONZE_SCHEMA_EVOLUTION_SQL = f"""
    SELECT 'landed' AS origin, file_no, sale_id, cdc_op, {sql.coalesce_images_sql("channel")} AS channel,
           {sql.cast_field_sql("discount", sql.coalesce_images_sql("discount"))} AS discount,
           (SELECT string_agg(DISTINCT name, ',' ORDER BY name)
            FROM unnest(list_concat(json_keys(before_image), json_keys(after_image))) AS names(name)
            WHERE name NOT IN {tuple(WIDER_SALES.fields)}) AS extra_fields
    FROM {sql.FLAT_EVENTS}
    UNION ALL
    SELECT 'stored', file_no, sale_id, cdc_op, NULL, NULL, NULL FROM bronze_changes"""
