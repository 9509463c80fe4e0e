"""Batch jobs that reconstruct each sale's history from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import daily, history
from millrace.plans import sql_parts as sql
from millrace.plans.inputs import load
from millrace.retail import SALES_FEED

_STATE = f"CASE WHEN cdc_op <> 'd' THEN struct_pack({sql.VALUE_COLUMNS_SQL}) END"

_TRANSITIONS = f"""(
    SELECT *, lag(new_state) OVER (PARTITION BY sale_id ORDER BY seq) AS old_state
    FROM (SELECT sale_id, seq, _ingested_at, {_STATE} AS new_state FROM {sql.DEDUPLICATED_CHANGES}))"""


def sale_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sale's SCD Type 2 history with validity ranges, collapsing no-op changes."""
    return history.merge_unchanged_versions(
        load(spark, data_dir, "bronze_changes"), SALES_FEED
    )


SALE_HISTORY_VERSIONS_SQL = f"""
    WITH spans AS (
        SELECT *, lead(seq) OVER (PARTITION BY sale_id ORDER BY seq) AS valid_to_seq
        FROM {_TRANSITIONS} WHERE old_state IS DISTINCT FROM new_state)
    SELECT sale_id, new_state.*,
           CAST(row_number() OVER (PARTITION BY sale_id ORDER BY seq) AS INTEGER) AS version,
           seq AS valid_from_seq, valid_to_seq, valid_to_seq IS NULL AS is_current
    FROM spans WHERE new_state IS NOT NULL"""


def change_feed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change data feed of effective inserts, deletes and update before/after images."""
    return history.change_images(load(spark, data_dir, "bronze_changes"), SALES_FEED)


CHANGE_FEED_IMAGES_SQL = f"""
    SELECT sale_id, new_state.*, seq, if(old_state IS NULL, 'insert', 'update_after') AS change_type
    FROM {_TRANSITIONS} WHERE new_state IS NOT NULL
    UNION ALL
    SELECT sale_id, old_state.*, seq, if(new_state IS NULL, 'delete', 'update_before')
    FROM {_TRANSITIONS} WHERE old_state IS NOT NULL"""


def field_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field-level changes to each sale, with old and new values."""
    return history.field_changes(load(spark, data_dir, "bronze_changes"), SALES_FEED)


def _format_value_sql(state_col: str, name: str) -> str:
    string_expr = f"CAST({state_col}.{name} AS VARCHAR)"
    if name != "price":
        return string_expr
    return f"""coalesce(CAST(try_cast({string_expr} AS DECIMAL(27, 2)) AS VARCHAR),
                        regexp_replace(replace({string_expr}, 'inf', 'Infinity'), '-?nan', 'NaN'))"""


FIELD_CHANGE_AUDIT_SQL = f"WITH transitions AS {_TRANSITIONS}" + " UNION ALL ".join(
    f"""
    SELECT sale_id, seq, '{name}' AS field_name,
           {_format_value_sql("old_state", name)} AS old_value, {_format_value_sql("new_state", name)} AS new_value
    FROM transitions
    WHERE old_state IS NOT NULL AND new_state IS NOT NULL
      AND old_state.{name} IS DISTINCT FROM new_state.{name}"""
    for name in SALES_FEED.values
)


def net_changes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each day's changes to at most one per sale, for consumers that load once a day."""
    return daily.net_changes(load(spark, data_dir, "bronze_changes"), SALES_FEED)


NET_CHANGES_PER_DAY_SQL = f"""
    WITH dated AS (
        SELECT sale_id, seq, {sql.INGEST_DATE} AS ingest_date, {_STATE} AS state
        FROM {sql.DEDUPLICATED_CHANGES}),
    day_ends AS (
        SELECT DISTINCT sale_id, ingest_date,
               max(seq) OVER (PARTITION BY sale_id ORDER BY ingest_date) AS seq
        FROM dated),
    states AS (
        SELECT sale_id, day_ends.ingest_date, state,
               lag(state) OVER (PARTITION BY sale_id ORDER BY day_ends.ingest_date) AS old_state
        FROM day_ends JOIN dated USING (sale_id, seq))
    SELECT ingest_date, sale_id, unnest(coalesce(state, old_state)),
           CASE WHEN old_state IS NULL THEN 'c' WHEN state IS NULL THEN 'd' ELSE 'u' END AS net_op
    FROM states WHERE state IS DISTINCT FROM old_state"""


def merge_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per day the changes that inserted, updated or deleted a sale, and why others didn't."""
    outcomes = daily.merge_outcomes(load(spark, data_dir, "bronze_changes"), SALES_FEED)
    return outcomes.withColumnRenamed("live_rows", "live_sales")


_OUTCOME_COUNTS = ", ".join(
    f"count(*) FILTER (outcome = '{outcome}') AS {outcome}"
    for outcome in (
        "invalid",
        "redelivered",
        "stale",
        "inserted",
        "updated",
        "deleted",
        "ignored",
    )
)

MERGE_DAILY_METRICS_SQL = f"""
    WITH applied AS (
        SELECT * FROM {sql.DEDUPLICATED_CHANGES}
        QUALIFY seq = max(seq) OVER (PARTITION BY sale_id ORDER BY file_no)),
    effects AS (
        SELECT file_no,
               CASE WHEN lag(cdc_op) OVER (PARTITION BY sale_id ORDER BY file_no) <> 'd'
                    THEN if(cdc_op = 'd', 'deleted', 'updated')
                    ELSE if(cdc_op = 'd', 'ignored', 'inserted') END AS effect
        FROM applied),
    outcomes AS (
        SELECT {sql.INGEST_DATE} AS ingest_date,
               CASE WHEN NOT coalesce({sql.IS_SEQUENCED}, false) THEN 'invalid'
                    WHEN file_no NOT IN (SELECT file_no FROM {sql.DEDUPLICATED_CHANGES}) THEN 'redelivered'
                    ELSE coalesce(effect, 'stale') END AS outcome
        FROM bronze_changes LEFT JOIN effects USING (file_no))
    SELECT *, CAST(sum(inserted - deleted) OVER (ORDER BY ingest_date) AS BIGINT) AS live_sales
    FROM (SELECT ingest_date, {_OUTCOME_COUNTS} FROM outcomes GROUP BY ingest_date)"""


def customer_revenue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signed daily order and revenue deltas, with running balances per customer."""
    return daily.revenue_ledger(
        load(spark, data_dir, "bronze_changes"), SALES_FEED, "customer_id"
    )


CUSTOMER_REVENUE_LEDGER_SQL = f"""
    WITH entries AS (
        SELECT new_state.*, _ingested_at, 1 AS sign FROM {_TRANSITIONS} WHERE new_state IS NOT NULL
        UNION ALL
        SELECT old_state.*, _ingested_at, -1 FROM {_TRANSITIONS} WHERE old_state IS NOT NULL),
    days AS (
        SELECT customer_id, {sql.INGEST_DATE} AS ingest_date, sum(sign) AS orders,
               coalesce(sum(if(sign > 0, {sql.AMOUNT}, -({sql.AMOUNT}))), 0) AS revenue
        FROM entries GROUP BY 1, 2)
    SELECT customer_id, ingest_date,
           CAST(orders AS BIGINT) AS orders_delta, CAST(revenue AS DOUBLE) AS revenue_delta,
           CAST(sum(orders) OVER so_far AS BIGINT) AS orders_balance,
           CAST(sum(revenue) OVER so_far AS DOUBLE) AS revenue_balance
    FROM days WINDOW so_far AS (PARTITION BY customer_id ORDER BY ingest_date)"""


def daily_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sales totals reported at end of day with the totals after all corrections."""
    return daily.revenue_restatements(
        load(spark, data_dir, "bronze_changes"), SALES_FEED, "event_ts"
    )


DAILY_REVENUE_RESTATEMENTS_SQL = f"""
    WITH versions AS (
        SELECT *, {sql.SALE_DATE} AS sale_date, {sql.INGEST_DATE} AS known_on,
               min({sql.INGEST_DATE}) OVER (
                   PARTITION BY sale_id ORDER BY seq
                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS superseded_on
        FROM {sql.DEDUPLICATED_CHANGES}),
    judged AS (
        SELECT *, superseded_on IS NULL AS is_final,
               known_on <= sale_date AND coalesce(superseded_on > sale_date, true) AS is_closing
        FROM versions WHERE cdc_op <> 'd' AND sale_date IS NOT NULL)
    SELECT sale_date, count(*) FILTER (is_closing) AS closing_orders,
           CAST(coalesce(sum({sql.AMOUNT}) FILTER (is_closing), 0) AS DOUBLE) AS closing_revenue,
           count(*) FILTER (is_final) AS final_orders,
           CAST(coalesce(sum({sql.AMOUNT}) FILTER (is_final), 0) AS DOUBLE) AS final_revenue
    FROM judged WHERE is_closing OR is_final GROUP BY sale_date"""
