"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from millrace.operators.sketches import (
    distinct_sketch,
    estimate_distinct,
    find_frequent_values,
)
from millrace.plans import estimates
from millrace.plans.gold_streams import gold_customer_stream
from millrace.plans.inputs import load
from millrace.plans.reports import CUSTOMER_METRICS_SQL
from tests.support import assert_rows_equal, to_row_multiset, create_df, run_sql


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_estimates_within_tolerance(actual, exact, keys, column, rsd):
    """Assert that all but 1% of groups are within three standard deviations, and large ones within five."""
    approx_counts, exact_counts = (
        {row[:-1]: row[-1] for row in to_row_multiset(t, *keys, column)}
        for t in (actual, exact)
    )
    assert approx_counts.keys() == exact_counts.keys()
    errors = [
        (abs(approx_counts[key] - count), count) for key, count in exact_counts.items()
    ]
    assert sum(error > max(2, 3 * rsd * n) for error, n in errors) <= math.ceil(
        len(errors) / 100
    )
    assert all(error <= 5 * rsd * n for error, n in errors if n > 100 or n == 0)


@pytest.mark.parametrize(
    "job", [estimates.approx_customer_metrics, gold_customer_stream]
)
def test_orders_per_customer(spark, data_dir, job):
    actual = job(spark, data_dir).toArrow()
    exact = run_sql(data_dir, CUSTOMER_METRICS_SQL)
    assert_estimates_within_tolerance(
        actual, exact, ["customer_id", "total_revenue"], "total_orders", 0.05
    )
    for orders, revenue, average in to_row_multiset(
        actual, "total_orders", "total_revenue", "avg_order_value"
    ):
        if orders and revenue is not None:
            assert average == pytest.approx(revenue / orders, abs=0.0051)
        else:
            assert average is None


def test_product_reach(spark, data_dir):
    actual = estimates.approx_product_reach(spark, data_dir).toArrow()
    exact = run_sql(data_dir, estimates.EXACT_PRODUCT_REACH_SQL)
    for column in ("orders", "customers"):
        assert_estimates_within_tolerance(
            actual, exact, ["product_id", "change_rows"], column, 0.02
        )


def test_active_customers(spark, data_dir):
    actual = estimates.approx_active_customers(spark, data_dir)
    exact = run_sql(data_dir, estimates.EXACT_ACTIVE_CUSTOMERS_SQL)
    assert_estimates_within_tolerance(
        actual, exact, ["grain", "period_start", "sale_rows"], "customers", 0.02
    )


def test_ingest_lag_quantiles(spark, data_dir):
    exact = run_sql(data_dir, estimates.EXACT_INGEST_LAGS_SQL).to_pydict()
    lags_by_date = dict(zip(exact["ingest_date"], exact["lags"]))
    daily_rows = estimates.approx_ingest_lag_quantiles(spark, data_dir).collect()
    assert sorted(row.ingest_date for row in daily_rows) == sorted(lags_by_date)
    for row in daily_rows:
        lags = lags_by_date[row.ingest_date]
        assert (row.creates, row.max_lag) == (len(lags), lags[-1])
        for name, quantile in estimates.LAG_QUANTILES.items():
            min_rank = bisect_left(lags, row[name]) + 1
            max_rank = bisect_right(lags, row[name])
            tolerance = len(lags) / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(lags) <= max_rank + tolerance
            )


def test_hot_keys(spark, data_dir):
    row_count = load(spark, data_dir, "bronze_changes").count()
    exact_counts = {
        (c, key): n
        for c, key, n in to_row_multiset(
            run_sql(data_dir, estimates.EXACT_KEY_COUNTS_SQL)
        )
    }
    approx_counts = {
        (c, key): n
        for c, key, n in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= row_count / 100
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert (
            exact_counts[key] >= row_count / 200
            and abs(estimate - exact_counts[key]) <= row_count / 200
        )


def test_frequent_values_handle_many_partitions_and_empty_or_unicode_strings(spark):
    value_expr = """CASE id % 100 WHEN 0 THEN '' WHEN 1 THEN 'é😀' WHEN 2 THEN NULL
                             ELSE if(id % 250 = 3, 'lukewarm', CAST(id AS string)) END AS value"""
    df = spark.range(0, 300_000, numPartitions=40).selectExpr(value_expr)
    frequent_df = find_frequent_values(df, ["value"], share=0.01, tolerance=0.005)
    assert_rows_equal(frequent_df.select("key_value"), ("",), ("é😀",))


def test_distinct_estimate_counts_empty_strings_and_ignores_nulls(spark):
    df = create_df(spark, "key int, value string", [(1, ""), (2, None)])
    assert_rows_equal(
        df.groupBy("key").agg(estimate_distinct("value", 0.05)), (1, 1), (2, 0)
    )


def test_distinct_sketch_rejects_unsupported_precision(spark):
    with pytest.raises(ValueError):
        distinct_sketch("value", 1e-6)
