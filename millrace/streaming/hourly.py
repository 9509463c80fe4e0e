"""Hourly aggregation of new sales by event time, maintained from the CDC stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from millrace.feed import CREATE, Feed
from millrace.functions import money
from millrace.functions.times import parse_event_timestamp, to_microseconds, utc_hour
from millrace.operators.filters import drop_null_keys, filter_ops
from millrace.operators.metrics import (
    EXACT_REVENUE_COL,
    SALE_MEASURE_COLUMNS,
    MeasureColumns,
    total_revenue,
)
from millrace.operators.stamps import INGESTED_AT_COL
from millrace.sources.files import ReadLimits
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.marks import IdempotencyKey
from millrace.streaming.batches import (
    DEFAULT_TRIGGER,
    Reporter,
    log_batch,
    start_micro_batch_query,
)
from millrace.streaming.bronze import stream_bronze
from millrace.streaming.dedup import make_first_seen_handler


def read_hourly_sales(spark: SparkSession, path: str) -> DataFrame:
    hourly_df = _hourly_table(spark, path).read()
    return hourly_df.select(
        "hour_start", "total_orders", total_revenue(), "late_orders"
    )


def start_hourly_sales(
    spark: SparkSession,
    bronze: str,
    path: str,
    checkpoint: str,
    feed: Feed,
    event_time_col: str,
    *,
    grace: timedelta = timedelta(hours=2),
    measures: MeasureColumns = SALE_MEASURE_COLUMNS,
    intake: ReadLimits = ReadLimits(),
    trigger: str = DEFAULT_TRIGGER,
    report: Reporter = log_batch,
) -> StreamingQuery:
    """Aggregate each sale's first create event by event-time hour, counting late sales separately.

    A sale is late if it was ingested more than ``grace`` after its hour ended. Lateness is computed
    per row because a single future-dated row would advance a watermark past all other rows.
    """
    table = _hourly_table(spark, path).ensure()
    hour_start = utc_hour(parse_event_timestamp(event_time_col))
    deadline_micros = unix_micros(hour_start) + to_microseconds(
        timedelta(hours=1) + grace
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("total_orders", "late_orders")]
    agg_exprs.append(money.total(col(EXACT_REVENUE_COL)).alias(EXACT_REVENUE_COL))

    def prepare_create_events(df: DataFrame) -> DataFrame:
        creates_df = filter_ops(df, feed, [CREATE]).select(
            *feed.keys,
            feed.arrival,
            hour_start.alias("hour_start"),
            (unix_micros(INGESTED_AT_COL) > deadline_micros).alias("is_late"),
            measures.amount().alias("amount"),
        )
        return drop_null_keys(creates_df, [*feed.keys, "hour_start"])

    def merge_hourly_totals(
        sales_df: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        new_df = sales_df.selectExpr(
            "hour_start",
            "if(is_late, 0L, 1L) AS total_orders",
            f"if(is_late, NULL, amount) AS {EXACT_REVENUE_COL}",
            "if(is_late, 1L, 0L) AS late_orders",
        )
        table.merge(
            new_df,
            lambda old_df: old_df.union(new_df).groupBy("hour_start").agg(*agg_exprs),
            idempotency_key,
        )

    source_df = stream_bronze(spark, bronze, feed, intake).transform(
        prepare_create_events
    )
    batch_handler = make_first_seen_handler(
        spark, checkpoint, feed, feed.keys, merge_hourly_totals
    )
    return start_micro_batch_query(
        source_df, batch_handler, checkpoint, "hourly sales", trigger, report
    )


def _hourly_table(spark: SparkSession, path: str) -> KeyedTable:
    totals_ddl = f"total_orders bigint, {EXACT_REVENUE_COL} {money.MONEY_TYPE}, late_orders bigint"
    return KeyedTable(
        spark, path, ["hour_start"], f"hour_start timestamp, {totals_ddl}"
    )
