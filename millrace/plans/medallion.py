"""End-to-end medallion pipeline jobs, from landed JSON to customer totals."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    unix_date,
)

from millrace.feed import CREATE, DELETE, UPDATE
from millrace.folders import materialize, create_scratch_dir
from millrace.operators.extracts import diff_successive_extracts
from millrace.operators.joins import lookup_join
from millrace.operators.stamps import AGGREGATED_AT_COL
from millrace.plans import sql_parts as sql
from millrace.plans.exports import EXTRACT_DIFF_CHANGES_SQL
from millrace.plans.inputs import load
from millrace.plans.rehearsal import BACKLOG_TRIGGER
from millrace.retail import BRONZE_CHECKS, SALES_FEED, daily_grouping
from millrace.sources.publish import publish_changes
from millrace.sources.replay import equal_width_buckets, replay_landing
from millrace.sources.tables import write_table
from millrace.streaming.batches import (
    BatchReport,
    has_completed,
    log_batch,
    wait_until,
    wait_until_idle,
)
from millrace.streaming.gold import is_level_with
from millrace.streaming.medallion import MedallionPipeline, Triggers

BY_CUSTOMER = ("customer_id",)
STOP_AT = datetime(2026, 7, 8, tzinfo=timezone.utc)

_BACKLOG_TRIGGERS = Triggers.all(BACKLOG_TRIGGER)
_REPORT = pa.schema(
    {
        "layer": pa.string(),
        **dict.fromkeys(["batch_id", "batch_rows", "skipped_rows"], pa.int64()),
    }
)


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three streams concurrently with first-seen deduplication, and return gold."""
    pipeline = _create_pipeline(spark, first_seen=True)
    _run_with_landing_replay(pipeline, data_dir)
    return pipeline.gold().drop(AGGREGATED_AT_COL)


MEDALLION_END_TO_END_SQL = sql.metrics(
    f"(SELECT * FROM {sql.latest_by_arrival_sql(sql.first_per_op_sql(sql.FLAT_EVENTS))} WHERE cdc_op <> 'd')"
)


def medallion_stop_and_resume(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Stop all streams at ``stop_at``, land the remaining files, and resume from the checkpoints.

    Returns bronze row counts and gold totals per customer to verify no data was lost or duplicated.
    """
    files = load(spark, data_dir, "landing_files")
    pipeline = _create_pipeline(spark, require_sequence=True)
    for _ in replay_landing(
        files, col("landed_at") >= lit(stop_at), pipeline.landing_path
    ):
        with pipeline.running(_BACKLOG_TRIGGERS) as streams:
            wait_until_idle(streams)
    # A final restart finds no new files, so it writes nothing.
    pipeline.run_once()

    bronze_counts = (
        pipeline.bronze().groupBy(*BY_CUSTOMER).agg(count("*").alias("bronze_rows"))
    )
    customers = lookup_join(bronze_counts, pipeline.gold(), BY_CUSTOMER, "left")
    total_orders = coalesce("total_orders", lit(0)).alias("total_orders")
    return customers.select(*BY_CUSTOMER, "bronze_rows", total_orders, "total_revenue")


MEDALLION_STOP_AND_RESUME_SQL = f"""
    SELECT ingested.customer_id, bronze_rows, coalesce(total_orders, 0) AS total_orders,
           total_revenue
    FROM (SELECT customer_id, count(*) AS bronze_rows FROM {sql.FLAT_EVENTS} GROUP BY 1) AS ingested
    LEFT JOIN ({sql.metrics(sql.current_sales_sql(sql.FLAT_EVENTS))}) AS gold
        ON ingested.customer_id IS NOT DISTINCT FROM gold.customer_id"""


def medallion_continuous_run(
    spark: SparkSession, data_dir: str, triggers: Triggers = Triggers()
) -> DataFrame:
    """Run the streams on processing-time triggers as files land, and return a report per batch.

    The streams are stopped once the last file has reached gold. ``table_rows`` is each layer's
    final row count.
    """
    reports: dict[tuple[str, int], BatchReport] = {}

    def record_batch(report: BatchReport) -> None:
        log_batch(report)
        reports[report.stream, report.batch_id] = report

    def count_input_rows(layer: str) -> int:
        return sum(
            r.rows + r.skipped for r in list(reports.values()) if r.stream == layer
        )

    files = load(spark, data_dir, "landing_files")
    pipeline = _create_pipeline(spark, require_sequence=True, report=record_batch)
    landing_batches = replay_landing(
        files, equal_width_buckets(files, "file_no"), pipeline.landing_path
    )
    next(landing_batches)
    with pipeline.running(triggers) as streams:
        for batch_id, _ in enumerate(landing_batches, start=1):
            wait_until(streams, partial(has_completed, streams[0], batch_id))
        wait_until(
            streams, lambda: count_input_rows("silver") == count_input_rows("bronze")
        )
        wait_until(
            streams,
            partial(
                is_level_with, spark, pipeline.path("gold"), pipeline.path("silver")
            ),
        )

    layers = {
        "bronze": pipeline.bronze(),
        "silver": pipeline.silver(),
        "gold": pipeline.gold(),
    }
    row_counts = (
        table.agg(lit(layer).alias("layer"), count("*").alias("table_rows"))
        for layer, table in layers.items()
    )
    report_rows = [dict(zip(_REPORT.names, report)) for report in reports.values()]
    reports_df = spark.createDataFrame(pa.Table.from_pylist(report_rows, _REPORT))
    return reports_df.join(reduce(DataFrame.union, row_counts), "layer")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze, silver and gold from the landing directory in one run, and return gold."""
    pipeline = _create_pipeline(spark, require_sequence=True)
    for _ in replay_landing(
        load(spark, data_dir, "landing_files"), lit(0), pipeline.landing_path
    ):
        pipeline.full_refresh()
    return pipeline.gold().drop(AGGREGATED_AT_COL)


FULL_REFRESH_SQL = sql.metrics(sql.current_sales_sql(sql.FLAT_EVENTS))


def source_to_gold_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each extract's changes as events without sequence numbers, and replicate to gold.

    Returns bronze change counts and gold totals per customer.
    """
    pipeline = _create_pipeline(spark)
    extracts = load(spark, data_dir, "source_extracts")
    changes = materialize(
        diff_successive_extracts(extracts, SALES_FEED, "extract_date")
    )
    # Safe to collect: there is only one row per extract date.
    extract_days = sorted(
        changes.select(unix_date("extract_date")).distinct().collect()
    )
    with pipeline.running(_BACKLOG_TRIGGERS) as streams:
        for [day] in extract_days:
            daily_changes = changes.filter(
                col("extract_date") == date_from_unix_date(lit(day))
            )
            publish_changes(
                daily_changes,
                pipeline.landing_path,
                f"{pipeline.base}/set_aside",
                SALES_FEED,
            )
            wait_until_idle(streams)

    ops = {"creates": CREATE, "updates": UPDATE, "deletes": DELETE}
    count_exprs = (
        count_if(col(SALES_FEED.op) == op).alias(name) for name, op in ops.items()
    )
    bronze_counts = pipeline.bronze().groupBy(*BY_CUSTOMER).agg(*count_exprs)
    customers = lookup_join(
        bronze_counts, pipeline.gold().drop(AGGREGATED_AT_COL), BY_CUSTOMER, "left"
    )
    return customers.fillna({"total_orders": 0})


SOURCE_TO_GOLD_REPLICATION_SQL = f"""
    SELECT ingested.*, coalesce(total_orders, 0) AS total_orders, total_revenue, avg_order_value
    FROM (SELECT customer_id, count(*) FILTER (cdc_op = 'c') AS creates,
                 count(*) FILTER (cdc_op = 'u') AS updates,
                 count(*) FILTER (cdc_op = 'd') AS deletes
          FROM ({EXTRACT_DIFF_CHANGES_SQL}) GROUP BY 1) AS ingested
    LEFT JOIN ({sql.metrics(sql.LATEST_EXTRACT)}) AS gold
        ON ingested.customer_id IS NOT DISTINCT FROM gold.customer_id"""


def medallion_checked_running_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, quality checks with quarantine, the first-seen merge and running totals.

    Returns gold, which never retracts a sale, with each customer's ``live_sales`` count in silver.
    """
    pipeline = _create_pipeline(
        spark,
        first_seen=True,
        checks=BRONZE_CHECKS,
        quarantining=True,
        running_gold=True,
    )
    _run_with_landing_replay(pipeline, data_dir)
    silver_counts = (
        pipeline.silver().groupBy(*BY_CUSTOMER).agg(count("*").alias("live_sales"))
    )
    customers = lookup_join(
        pipeline.gold().drop(AGGREGATED_AT_COL), silver_counts, BY_CUSTOMER, "left"
    )
    return customers.fillna({"live_sales": 0})


# Order counts are approximate, so this query omits them and the average order value.
MEDALLION_CHECKED_RUNNING_GOLD_SQL = f"""
    SELECT customer_id, {sql.REVENUE} AS total_revenue, count(*) FILTER (is_last) AS live_sales
    FROM (SELECT *, file_no = max(file_no) OVER (PARTITION BY sale_id) AS is_last
          FROM {sql.first_per_op_sql(f"(SELECT * FROM {sql.FLAT_EVENTS} WHERE NOT {sql.FAILS_ANY_CHECK})")})
    WHERE cdc_op <> 'd' GROUP BY customer_id"""


def medallion_daily_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap from copies of plain bronze and silver, process the backlog, and update daily gold."""
    root = create_scratch_dir(spark, "takeover")
    existing_paths = {
        "bronze": f"{root}/bronze_changes",
        "silver": f"{root}/silver_sales",
    }
    for path in existing_paths.values():
        write_table(load(spark, data_dir, path.rpartition("/")[2]), path)
    pipeline = MedallionPipeline(
        spark,
        root,
        SALES_FEED,
        daily_grouping(),
        first_seen=True,
        existing=existing_paths,
    )
    # Process the backlog first, then restart from the checkpoints to ingest the landed files.
    pipeline.run_once()
    _run_with_landing_replay(pipeline, data_dir)
    return pipeline.gold().drop(AGGREGATED_AT_COL)


MEDALLION_DAILY_CATCH_UP_SQL = f"""
    WITH log AS (
        SELECT * EXCLUDE (file_no), row_number() OVER (ORDER BY is_landed, file_no) AS file_no
        FROM (SELECT false AS is_landed, file_no, {sql.SALE_COLUMNS_SQL}, cdc_op FROM bronze_changes
              UNION ALL
              SELECT true, file_no, {sql.SALE_COLUMNS_SQL}, cdc_op FROM {sql.FLAT_EVENTS})),
    counted AS {sql.first_per_op_sql("log")},
    undeleted AS (
        SELECT sale_id FROM silver_sales
        ANTI JOIN (SELECT sale_id FROM counted WHERE cdc_op = 'd') USING (sale_id)),
    sales AS (
        SELECT {sql.SALE_COLUMNS_SQL} FROM {sql.latest_by_arrival_sql("counted")} LEFT JOIN undeleted USING (sale_id)
        WHERE cdc_op <> 'd'
        UNION ALL
        SELECT {sql.SALE_COLUMNS_SQL} FROM {sql.ACTIVE_SALES} ANTI JOIN counted USING (sale_id))
    {sql.metrics("sales", f"{sql.SALE_DATE} AS sale_date")}"""


def _create_pipeline(spark: SparkSession, **options: object) -> MedallionPipeline:
    """Create a pipeline in a new scratch directory, with gold aggregated by customer."""
    return MedallionPipeline(
        spark,
        create_scratch_dir(spark, "medallion"),
        SALES_FEED,
        BY_CUSTOMER,
        **options,
    )


def _run_with_landing_replay(pipeline: MedallionPipeline, data_dir: str) -> None:
    """Run the pipeline while replaying the archived files into its landing directory in batches."""
    files = load(pipeline.spark, data_dir, "landing_files")
    with pipeline.running(_BACKLOG_TRIGGERS) as streams:
        for _ in replay_landing(
            files, equal_width_buckets(files, "file_no"), pipeline.landing_path
        ):
            wait_until_idle(streams)
