"""Audit columns that record when a row reached each layer.

Each function accepts an optional ``now`` timestamp column to make reruns reproducible. In a
streaming query, it defaults to the micro-batch timestamp, which is preserved on replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, lit

INGESTED_AT_COL = "_ingested_at"
PROCESSED_AT_COL = "_processed_at"
SOURCE_COL = "_source"
AGGREGATED_AT_COL = "_aggregated_at"

BRONZE_AUDIT_COLUMNS = {INGESTED_AT_COL: "timestamp"}
SILVER_AUDIT_COLUMNS = {PROCESSED_AT_COL: "timestamp", SOURCE_COL: "string"}


def with_ingested_at(rows: DataFrame, now: Column | None = None) -> DataFrame:
    return rows.withColumn(INGESTED_AT_COL, _resolve_timestamp(now))


def stamp_processed(
    rows: DataFrame, source: str = "bronze", now: Column | None = None
) -> DataFrame:
    return rows.withColumns(
        {PROCESSED_AT_COL: _resolve_timestamp(now), SOURCE_COL: lit(source)}
    )


def with_aggregated_at(rows: DataFrame, now: Column | None = None) -> DataFrame:
    return rows.withColumn(AGGREGATED_AT_COL, _resolve_timestamp(now))


def _resolve_timestamp(now: Column | None) -> Column:
    return current_timestamp() if now is None else now
