"""Check that job output exactly matches the reference SQL run in DuckDB and the reference models."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from millrace.plans.catalog import all_jobs
from tests.awkward_tables import SCHEMAS
from tests.models import MODELS
from tests.support import to_row_multiset, to_multiset, run_sql

JOBS = all_jobs()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}

# Columns that SQL can't reproduce: processing times, estimates, ML output and unspecified layouts.
NONDETERMINISTIC_COLUMNS = {
    "bronze_ingest_stream": {"_ingested_at"},
    "cancellation_risk": {"risk"},
    "compact_clustered": {"file_index"},
    "customer_segments": {"segment"},
    "gold_customer_stream": {"total_orders", "avg_order_value", "_aggregated_at"},
    "landing_change_export": {"body"},
    "landing_initial_load": {"body"},
    "medallion_checked_running_gold": {"total_orders", "avg_order_value"},
    "product_demand_forecast": {"forecast_orders"},
    "silver_merge_stream": {"_processed_at"},
}

SLOW_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


@cache
def plain_tables(data_dir):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


@pytest.fixture(scope="module")
def checked_writes():
    """Fail Parquet writes that use a slow operator, as a result's plan covers only the final read."""
    original_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        assert not any(operator in plan for operator in SLOW_OPERATORS), plan
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


@pytest.fixture(scope="module")
def results(spark, request, checked_writes):
    """Run the selected jobs concurrently, since one job on small tables leaves most cores idle."""

    def run_job(name, data_dir):
        result_df = JOBS[name](spark, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            run_job, name, request.getfixturevalue(f"{tables}_dir")
        )
        for name, tables in dict.fromkeys(
            (case["name"], case["tables"]) for case in cases
        )
    }
    pool.shutdown(cancel_futures=True)
    assert not spark.streams.active


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(results, request, name, tables):
    actual, plan = results[name, tables].result()
    expected = run_sql(request.getfixturevalue(f"{tables}_dir"), SQL_STATEMENTS[name])

    excluded_columns = NONDETERMINISTIC_COLUMNS.get(name, set())
    assert (
        actual.drop_columns(list(excluded_columns)).column_names
        == expected.column_names
    )
    assert to_row_multiset(actual, *expected.column_names) == to_row_multiset(expected)
    assert (actual.num_rows > 0) or tables != "awkward"
    for column in excluded_columns - {"avg_order_value"}:
        assert actual.column(column).null_count == 0
    assert not any(operator in plan for operator in SLOW_OPERATORS)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", MODELS)
def test_job_matches_reference_model(results, request, name, tables):
    actual, _ = results[name, tables].result()
    expected = MODELS[name](plain_tables(request.getfixturevalue(f"{tables}_dir")))
    assert to_row_multiset(actual) == to_multiset(expected)
