"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.stamps import BRONZE_AUDIT_COLUMNS
from millrace.retail import SALES_FEED

NOON = datetime(2026, 5, 1, 12, tzinfo=timezone.utc)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r)) for r in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def change(
    op: str | None, sale_id: str | None, seq: int | None, **overrides: object
) -> dict:
    """Build a bronze row from valid defaults and the given column overrides."""
    defaults = {
        "customer_id": "C1",
        "product_id": "P1",
        "event_ts": "2026-05-01 11:00:00",
    }
    defaults |= {"quantity": 1, "price": 10.0}
    return {"cdc_op": op, "sale_id": sale_id, "seq": seq} | defaults | overrides


def bronze(
    spark: SparkSession, changes: Iterable[dict], first_file_no: int = 0
) -> DataFrame:
    """Build a bronze change log with ingestion times one second apart unless overridden."""
    rows = (
        {"file_no": file_no, "_ingested_at": NOON + timedelta(seconds=file_no)} | row
        for file_no, row in enumerate(changes, first_file_no)
    )
    return create_df(spark, SALES_FEED.schema(**BRONZE_AUDIT_COLUMNS), rows)


def to_row_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, converting NaN to a string so it compares equal."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = (table.column(name).to_pylist() for name in columns or table.column_names)
    return to_multiset(zip(*values))


def to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(tuple(map(_normalize_nan, row)) for row in rows)


def assert_rows_equal(df: DataFrame, *expected: tuple) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert to_row_multiset(df) == Counter(expected)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_rows_scanned(collected_df: DataFrame) -> int:
    """Return the number of rows output by the file scans of an already collected DataFrame."""
    return _sum_metric(collected_df, "FileSourceScanExec", "numOutputRows")


def get_shuffle_bytes_written(collected_df: DataFrame) -> int:
    """Return the total shuffle bytes written for an already collected DataFrame."""
    return _sum_metric(collected_df, "ShuffleExchangeExec", "shuffleBytesWritten")


def _sum_metric(collected_df: DataFrame, operator: str, metric: str) -> int:
    total = 0
    stack = [collected_df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        stack += [children.apply(index) for index in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_type == operator:
            total += node.longMetric(metric).value()
    return total


@contextmanager
def files_read(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, populated on exit, of the locations of the block's non-empty Parquet scans."""
    as_list = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_execution_id = get_last_execution_id()
    locations = []
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield locations
    for execution_id in range(previous_execution_id + 1, get_last_execution_id() + 1):
        metric_entries = (
            status_store.executionMetrics(execution_id).mkString("|").split("|")
        )
        metric_values = dict(entry.split(" -> ") for entry in metric_entries if entry)
        scan_locations = {
            str(metric.accumulatorId()): node.desc()
            .partition("Location: ")[2]
            .partition("]")[0]
            for node in as_list(status_store.planGraph(execution_id).allNodes())
            if node.name().startswith("Scan parquet")
            for metric in as_list(node.metrics())
            if metric.name() == "number of output rows"
        }
        locations += [
            location
            for metric_id, location in scan_locations.items()
            if metric_values.get(metric_id, "0") != "0"
        ]


def remove_last_commit(checkpoint_path: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the last batch's writes."""
    commits_dir = Path(checkpoint_path, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks to simulate losing the only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_nan(value: object) -> object:
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
