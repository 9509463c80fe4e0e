"""Loaders for job input tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.envelope import parse_envelopes
from millrace.operators.filters import filter_ops
from millrace.operators.stamps import BRONZE_AUDIT_COLUMNS
from millrace.retail import SALES_FEED
from millrace.sources.landing import LANDED_SCHEMA

_SALE_FIELDS = ", ".join(
    f"{name} {sql_type}" for name, sql_type in SALES_FEED.fields.items()
)

# Explicit schemas avoid the extra Spark job needed for schema inference.
_SCHEMAS = {
    "landing_files": LANDED_SCHEMA,
    "bronze_changes": SALES_FEED.schema(**BRONZE_AUDIT_COLUMNS),
    "silver_sales": (
        f"{_SALE_FIELDS}, cdc_op string,"
        " _ingested_at timestamp, _processed_at timestamp, _source string"
    ),
    "source_extracts": f"{_SALE_FIELDS}, extract_date date, as_of_seq bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Load a table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema, or infer the schema if none is declared."""
    if name not in _SCHEMAS:
        return load_with_inferred_schema(spark, data_dir, name)
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_active_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver rows whose CDC operation is a create or an update."""
    return filter_ops(load(spark, data_dir, "silver_sales"), SALES_FEED)


def load_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_envelopes(load(spark, data_dir, "landing_files"))
