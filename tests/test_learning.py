"""Evaluate the ML jobs on held-out data and on inputs too small to train on."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from millrace.learning.cancellations import score_cancellations
from millrace.learning.demand import forecast_orders
from millrace.learning.segments import _refine_centroids, fit_segments
from millrace.plans import predictions
from tests.support import assert_rows_equal, to_row_multiset, bronze, change, create_df

TOTALS_SCHEMA = "total_orders bigint, total_revenue double"


def test_segments_converge_with_low_inertia(spark, large_sample_dir):
    customers = predictions.customer_segments(spark, large_sample_dir).toPandas()
    features = np.log1p(
        customers[["total_orders", "total_revenue"]].fillna(0).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(features)), customers.segment]

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.total_revenue.is_monotonic_increasing
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.97
    assert assigned_sq_distances.sum() <= 0.35 * (features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_segment_count_is_min_of_k_and_distinct_points(spark, distinct):
    rows = [(1, None), (1, -5.0)] * 100 + [
        (1, 10.0**power) for power in range(1, distinct)
    ]
    segments = to_row_multiset(
        fit_segments(create_df(spark, TOTALS_SCHEMA, rows), 5), "segment"
    )
    assert sorted(segments) == [(segment_id,) for segment_id in range(min(distinct, 5))]


def test_empty_cluster_is_reseeded_and_centroids_converge(spark):
    points_df = create_df(
        spark, "point array<double>, weight int", [([x], 1) for x in (0, 1, 10, 11, 30)]
    )
    assert sorted(_refine_centroids(points_df, [(0.0,), (1.0,), (999.0,)])) == [
        (0.5,),
        (10.5,),
        (30.0,),
    ]


def area_under_roc(scores):
    positives = scores.cancelled.sum()
    negatives = (~scores.cancelled).sum()
    rank_sum = scores.risk.rank()[scores.cancelled].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_cancellation_risk_meets_auc_threshold_on_test_split(spark, large_sample_dir):
    scores = predictions.cancellation_risk(spark, large_sample_dir).toPandas()
    train, test = (scores[scores.data_split == split] for split in ("train", "test"))
    assert scores.risk.between(0, 1).all()
    assert train.risk.mean() == pytest.approx(train.cancelled.mean(), abs=0.01)
    assert area_under_roc(test) >= 0.7


def test_held_out_labels_do_not_leak_into_risk_scores(spark):
    creates_df = bronze(
        spark, [change("c", f"s{n}", 1, price=1.0 + n % 10) for n in range(200)]
    )
    is_training = col("file_no") < 150

    def get_risk_scores(held_out_label):
        cancelled = when(is_training, col("price") > 7).otherwise(held_out_label)
        scored_df = score_cancellations(
            creates_df.withColumn("cancelled", cancelled), is_training
        )
        return [row.risk for row in scored_df.orderBy("file_no").collect()]

    baseline_scores = get_risk_scores(True)
    assert baseline_scores == pytest.approx(get_risk_scores(False))
    assert baseline_scores[199] > baseline_scores[190]


@pytest.mark.parametrize("training_rows", [0, 3])
def test_risk_is_constant_for_empty_or_single_class_training_set(spark, training_rows):
    creates_df = bronze(
        spark, [change("c", f"s{n}", 1, price=float(n)) for n in range(6)]
    )
    creates_df = creates_df.withColumn("cancelled", col("file_no") >= 3)
    [[risk]] = to_row_multiset(
        score_cancellations(creates_df, col("file_no") < training_rows), "risk"
    )
    assert 0 < risk < 1


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    prior_week_start = predictions.FORECAST_START - timedelta(7)
    forecast = predictions.product_demand_forecast(spark, large_sample_dir).collect()
    prior_week_df = predictions.product_demand_forecast(
        spark, large_sample_dir, prior_week_start, 7
    )
    prior_orders = {
        (r.product_id, r.sale_date.weekday()): r.actual_orders
        for r in prior_week_df.collect()
    }

    actual, predicted = np.array(
        [(r.actual_orders, r.forecast_orders) for r in forecast]
    ).T
    baseline = np.array(
        [prior_orders.get((r.product_id, r.sale_date.weekday()), 0) for r in forecast]
    )
    assert (predicted >= 0).all() and predicted.sum() == pytest.approx(
        actual.sum(), rel=0.1
    )
    assert ((predicted - actual) ** 2).sum() < 0.7 * ((baseline - actual) ** 2).sum()


def test_forecast_learns_weekly_seasonality_without_leakage(spark):
    start = date(2026, 4, 17)
    history = [
        (f"s{n}", "P1", start - timedelta(days_ago))
        for days_ago in range(7, 90, 7)
        for n in "abcd"
    ]
    future = [
        (f"s{n}", product_id, start + timedelta(1))
        for n in range(50)
        for product_id in ("P1", "P2")
    ]
    sales_df = create_df(
        spark, "sale_id string, product_id string, day date", history + future
    )
    forecast_df = forecast_orders(sales_df, "product_id", "day", start, 2).drop("day")
    assert_rows_equal(forecast_df, ("P1", 0, 4.0), ("P1", 50, 0.0))


def test_forecast_has_no_lookback_limit(spark):
    start = date(2026, 4, 17)

    def forecast_first_day(orders_by_weeks_ago):
        history = [
            (f"s{n}", "P1", start - timedelta(weeks=weeks_ago))
            for weeks_ago, order_count in orders_by_weeks_ago.items()
            for n in range(order_count)
        ]
        sales_df = create_df(
            spark, "sale_id string, product_id string, day date", history
        )
        return (
            forecast_orders(sales_df, "product_id", "day", start, 1)
            .first()
            .forecast_orders
        )

    recent_orders = dict.fromkeys(range(1, 13), 20)
    assert forecast_first_day({13: 20, 14: 20}) == 20
    assert forecast_first_day(recent_orders | dict.fromkeys(range(13, 20), 16)) > 20.2
    assert forecast_first_day(recent_orders | {2900: 1}) == pytest.approx(20)
