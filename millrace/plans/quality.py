"""Jobs that measure data quality and keep invalid rows out of downstream layers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millrace.feed import ALL_OPS
from millrace.folders import create_scratch_dir
from millrace.functions.times import utc_date
from millrace.operators.latest import current_rows, latest_changes
from millrace.operators.metrics import compute_sales_metrics
from millrace.operators.profile import profile_columns
from millrace.operators.quality import QualityError, failure_trend, quarantine_split
from millrace.operators.rules import validate_rules
from millrace.operators.stamps import (
    AGGREGATED_AT_COL,
    INGESTED_AT_COL,
    SOURCE_COL,
    with_aggregated_at,
    stamp_processed,
)
from millrace.plans import sql_parts as sql
from millrace.plans.inputs import load, load_with_inferred_schema, table_path
from millrace.retail import BRONZE_CHECKS, SALES_FEED, normalization_exprs
from millrace.sources.tables import write_table
from millrace.streaming.bronze import validate_bronze
from millrace.streaming.quarantine import QUARANTINE, QuarantineTable
from millrace.streaming.silver import read_silver, silver_table

log = logging.getLogger(__name__)

RULED_TABLES = ("bronze_changes", "silver_sales", "gold_customers")


def bronze_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve bronze quality checks and return the report, even if validation fails."""
    try:
        return validate_bronze(
            spark, table_path(data_dir, "bronze_changes"), BRONZE_CHECKS
        )
    except QualityError as error:
        log.warning("bronze may not go on to silver: %s", error)
        return error.report


_SUITE = [
    *(
        ("exists", name, "false")
        for name in ("sale_id", "customer_id", "product_id", "event_ts")
    ),
    *(
        (kind, name.removesuffix(f"_{kind}"), failure_sql)
        for kind in ("not_null", "in_set", "regex", "between")
        for name, failure_sql in sql.CHECK_FAILURES.items()
        if name.endswith(kind)
    ),
]
_SUITE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{kind}' AS check_kind, '{column}' AS column_name, count(*) AS total_rows,
               count(*) FILTER ({failure_sql}) AS unexpected FROM bronze_changes"""
    for kind, column, failure_sql in _SUITE
)

BRONZE_VALIDATION_GATE_SQL = f"""
    SELECT *, unexpected = 0 AS success, max(unexpected) OVER () = 0 AS suite_success
    FROM ({_SUITE_COUNTS})"""


def rule_driven_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bronze, silver and gold against the rules declared in ``check_rules``."""
    tables = {
        name: load_with_inferred_schema(spark, data_dir, name) for name in RULED_TABLES
    }
    return validate_rules(load(spark, data_dir, "check_rules"), tables)


def bronze_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid bronze rows to separate tables, and return the quarantined rows."""
    root = create_scratch_dir(spark, "quarantine")
    valid_df, invalid_df = quarantine_split(
        load(spark, data_dir, "bronze_changes"), BRONZE_CHECKS
    )
    write_table(valid_df, f"{root}/clean")
    return write_table(invalid_df, f"{root}/quarantine")


BRONZE_QUARANTINE_SPLIT_SQL = f"""
    SELECT *, {sql.matching_names_sql(sql.CHECK_FAILURES)} AS failed_checks
    FROM bronze_changes WHERE {sql.FAILS_ANY_CHECK}"""


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from valid changes, then normalize quarantined ones and merge those that pass."""
    root = create_scratch_dir(spark, "repair")
    quarantine = QuarantineTable(spark, f"{root}/quarantine", SALES_FEED, BRONZE_CHECKS)
    valid_df, _ = quarantine.screen(load(spark, data_dir, "bronze_changes"))
    silver = silver_table(spark, f"{root}/silver", SALES_FEED)
    silver.overwrite(stamp_processed(latest_changes(valid_df, SALES_FEED)))
    quarantine.replay(normalization_exprs(), silver)
    return read_silver(spark, f"{root}/silver", SALES_FEED).select(
        *SALES_FEED.fields,
        "cdc_op",
        "seq",
        (col(SOURCE_COL) == QUARANTINE).alias("repaired"),
    )


_LOWER = "'abcdefghijklmnopqrstuvwxyz'"
_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"

QUARANTINE_REPAIR_REPLAY_SQL = f"""
    WITH mended AS (
        SELECT * REPLACE (translate(trim(cdc_op, ' '), {_UPPER}, {_LOWER}) AS cdc_op,
                          translate(trim(customer_id, ' '), {_LOWER}, {_UPPER}) AS customer_id,
                          translate(trim(product_id, ' '), {_LOWER}, {_UPPER}) AS product_id)
        FROM (SELECT *, {sql.FAILS_ANY_CHECK} AS repaired FROM bronze_changes))
    SELECT {sql.SALE_COLUMNS_SQL}, cdc_op, seq, repaired
    FROM {sql.current_sales_sql(f"(SELECT * FROM mended WHERE NOT {sql.FAILS_ANY_CHECK})")}"""


def validated_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid changes, apply the valid ones in order and aggregate by customer."""
    root = create_scratch_dir(spark, "validated")
    valid_df, invalid_df = quarantine_split(
        load(spark, data_dir, "bronze_changes"), BRONZE_CHECKS
    )
    write_table(invalid_df, f"{root}/quarantine")
    silver = write_table(
        stamp_processed(current_rows(valid_df, SALES_FEED)), f"{root}/silver"
    )
    gold = write_table(
        with_aggregated_at(compute_sales_metrics(silver, ["customer_id"])),
        f"{root}/gold",
    )
    return gold.drop(AGGREGATED_AT_COL)


VALIDATED_CUSTOMER_METRICS_SQL = sql.metrics(
    sql.current_sales_sql(
        f"(SELECT * FROM bronze_changes WHERE NOT {sql.FAILS_ANY_CHECK})"
    )
)


def quality_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each checked column's daily failure rate with that of the preceding seven days."""
    bronze = load(spark, data_dir, "bronze_changes")
    bronze_with_date = bronze.withColumn("ingest_date", utc_date(INGESTED_AT_COL))
    return failure_trend(bronze_with_date, BRONZE_CHECKS, "ingest_date")


_DAILY_FAILURES = " UNION ALL ".join(
    f"""SELECT {sql.INGEST_DATE} AS ingest_date, '{column}' AS column_name, count(*) AS total_rows,
               count(*) FILTER ({" OR ".join(failure_sql for _, c, failure_sql in _SUITE if c == column)})
                   AS unexpected
        FROM bronze_changes GROUP BY 1"""
    for column in (*SALES_FEED.fields, "cdc_op")
)

QUALITY_DAILY_TREND_SQL = f"""
    SELECT *, unexpected / total_rows AS failure_rate,
           sum(unexpected) OVER week_before / sum(total_rows) OVER week_before AS baseline_rate
    FROM ({_DAILY_FAILURES})
    WINDOW week_before AS (
        PARTITION BY column_name ORDER BY ingest_date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bronze's sale columns by op, grouping unknown ops as 'other'."""
    op_group = when(col("cdc_op").isin(*ALL_OPS), col("cdc_op")).otherwise("other")
    bronze = load(spark, data_dir, "bronze_changes").withColumn("op_group", op_group)
    return profile_columns(bronze, ["op_group"], list(SALES_FEED.fields))


def _min_max_sql(name: str) -> str:
    is_string = SALES_FEED.fields[name] == "string"
    length_sql = f"CAST({f'length({name})' if is_string else 'NULL'} AS INTEGER)"
    value_sql = f"CAST({'NULL' if is_string else f'if(isfinite({name}), {name}, NULL)'} AS DOUBLE)"
    return f"""min({length_sql}) AS min_length, max({length_sql}) AS max_length,
               min({value_sql}) AS min_value, max({value_sql}) AS max_value"""


BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT if(cdc_op IN ('c', 'u', 'd'), cdc_op, 'other') AS op_group, '{name}' AS column_name,
           count(*) AS total_rows, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count, {_min_max_sql(name)}
    FROM bronze_changes GROUP BY 1""" for name in SALES_FEED.fields)
