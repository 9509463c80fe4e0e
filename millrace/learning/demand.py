"""Top-down forecasting of daily demand per product.

Most products have sales too sparse to estimate weekly seasonality or a trend. Both are fitted on
the total across products, and the forecast total is allocated by each product's recent share.
The full history is used, with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_add,
    datediff,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from millrace.folders import materialize
from millrace.operators.filters import drop_null_keys
from millrace.operators.metrics import SALE_MEASURE_COLUMNS

_DAYS_PER_WEEK = 7
_TREND_HALF_LIFE_WEEKS = 6
_SHARE_HALF_LIFE_DAYS = 56
# Ridge penalty in squared weeks: the weighted sum of squares at which the slope is halved.
_SLOPE_SHRINKAGE = 8.0
# Fraction of the slope retained for each week past the end of the history.
_DAMPING = 0.95
# A week whose residual is this fraction of the level gets half weight.
_OUTLIER_SHARE = 0.25
_IRLS_ITERATIONS = 5
# Pseudocount added to each product's weighted orders, so inactivity doesn't forecast exactly zero.
_PRIOR_ORDERS = 0.5


def forecast_orders(
    sales_df: DataFrame,
    item_col: str,
    date_col: str,
    start_date: date,
    horizon_days: int,
) -> DataFrame:
    """Return ``forecast_orders``, fitted on sales before ``start_date``, and ``actual_orders``.

    The result has one row per day of the horizon for each item ordered before ``start_date``.
    """
    valid_df = drop_null_keys(
        sales_df, [item_col, date_col, SALE_MEASURE_COLUMNS.order]
    )
    valid_df = valid_df.withColumn(
        "offset", datediff(date_col, lit(start_date))
    ).filter(col("offset") < horizon_days)
    order_count = count_distinct(SALE_MEASURE_COLUMNS.order).alias("orders")
    daily_df = materialize(valid_df.groupBy(item_col, "offset").agg(order_count))
    # Safe to collect: there is at most one row per calendar day.
    history = daily_df.filter("offset < 0").groupBy("offset").sum("orders").collect()
    totals = (
        _forecast_totals(*np.array(history).T, horizon_days)
        if history
        else [0.0] * horizon_days
    )

    offset = col("offset")
    recency_weight = F.pow(2.0, offset / _SHARE_HALF_LIFE_DAYS)
    items_df = daily_df.groupBy(item_col).agg(
        (F.sum(when(offset < 0, col("orders") * recency_weight)) + _PRIOR_ORDERS).alias(
            "weight"
        ),
        collect_list(when(offset >= 0, struct("offset", "orders"))).alias("actuals"),
    )
    items_df = items_df.filter("weight IS NOT NULL")
    share = col("weight") / items_df.agg(F.sum("weight")).scalar()
    return items_df.select(
        "*", posexplode(lit(totals)).alias("offset", "total")
    ).select(
        item_col,
        date_add(lit(start_date), "offset").alias(date_col),
        coalesce(map_from_entries("actuals")[offset], lit(0)).alias("actual_orders"),
        (share * col("total")).alias("forecast_orders"),
    )


def _forecast_totals(
    offsets: np.ndarray, orders: np.ndarray, horizon_days: int
) -> list[float]:
    """Extrapolate a damped trend from the weeks with orders and apply day-of-week seasonality."""
    weeks, week_indices = np.unique(offsets // _DAYS_PER_WEEK, return_inverse=True)
    ages = weeks[-1] - weeks
    recency_weights = 0.5 ** (ages / _TREND_HALF_LIFE_WEEKS)
    level, slope = _fit_robust_trend(
        -ages, np.bincount(week_indices, orders), recency_weights
    )
    weekday_weights = np.bincount(
        offsets % _DAYS_PER_WEEK, orders * recency_weights[week_indices], _DAYS_PER_WEEK
    )

    days_ahead = np.arange(horizon_days)
    damped_steps = (
        _DAMPING
        * (1 - _DAMPING ** (days_ahead // _DAYS_PER_WEEK - weeks[-1]))
        / (1 - _DAMPING)
    )
    weekly_totals = np.maximum(level + slope * damped_steps, 0.0)
    return (
        (
            weekly_totals
            * weekday_weights[days_ahead % _DAYS_PER_WEEK]
            / weekday_weights.sum()
        )
        .round(9)
        .tolist()
    )


def _fit_robust_trend(
    x: np.ndarray, y: np.ndarray, recency_weights: np.ndarray
) -> tuple[float, float]:
    """Fit a linear trend and return its intercept and regularised slope.

    Iteratively reweighted least squares limits the effect of outliers like promotions or outages.
    """
    weights = recency_weights
    for _ in range(_IRLS_ITERATIONS):
        mean_x = np.average(x, weights=weights)
        mean_y = np.average(y, weights=weights)
        penalised_sum_squares = weights @ (x - mean_x) ** 2 + _SLOPE_SHRINKAGE
        slope = weights @ ((x - mean_x) * (y - mean_y)) / penalised_sum_squares
        scaled_residuals = (y - mean_y - slope * (x - mean_x)) / (
            _OUTLIER_SHARE * mean_y
        )
        weights = recency_weights / (1 + scaled_residuals**2)
    return mean_y - slope * mean_x, slope
