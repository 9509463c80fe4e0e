"""Additive sales aggregates that can be updated incrementally without a full recompute.

Alongside the reported metrics, each aggregate stores the exact revenue, a row count (to detect
empty groups) and a row count per revenue component (to detect when it becomes null again).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from millrace.functions import money
from millrace.operators.metrics import (
    EXACT_REVENUE_COL,
    MeasureColumns,
    avg_order_value,
    total_revenue,
)

_ROW_COUNT_COL = "_rows"
_REVENUE_COUNT_COLUMNS = {"exact": "_exact_rows", "excess": "_excess_rows"}
_COUNT_COLUMNS = ("total_orders", _ROW_COUNT_COL, *_REVENUE_COUNT_COLUMNS.values())


def compute_aggregates(
    sales: DataFrame, group_cols: Sequence[str], measures: MeasureColumns
) -> DataFrame:
    """Compute each group's sales metrics and the state needed to update them incrementally."""
    return _with_metrics(
        _compute_additive_totals(sales, group_cols, measures), group_cols
    )


def compute_aggregate_deltas(
    changes: DataFrame,
    group_cols: Sequence[str],
    measures: MeasureColumns,
    step_col: str,
    is_added_col: str,
) -> DataFrame:
    """Compute net deltas per group, adding rows flagged by ``is_added_col`` and retracting others.

    Each step in ``step_col`` must retract all rows of any order it affects. Orders are then added
    to and removed from their groups as a whole, which makes the exact distinct count additive.
    """
    sign = when(col(is_added_col), 1).otherwise(-1)
    revenue = col(EXACT_REVENUE_COL)
    totals = _compute_additive_totals(
        changes, [*group_cols, step_col, is_added_col], measures
    )
    return totals.groupBy(*group_cols).agg(
        *(F.sum(col(name) * sign).alias(name) for name in _COUNT_COLUMNS),
        money.total(money.negate_if(~col(is_added_col), revenue)).alias(
            EXACT_REVENUE_COL
        ),
    )


def apply_aggregate_deltas(
    aggregates: DataFrame, deltas: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Apply deltas from :func:`compute_aggregate_deltas`, dropping groups that become empty."""
    revenue = col(EXACT_REVENUE_COL)
    components = (
        when(F.sum(count_col) > 0, F.sum(revenue[component])).alias(component)
        for component, count_col in _REVENUE_COUNT_COLUMNS.items()
    )
    merged = (
        aggregates.select(*group_cols, *_COUNT_COLUMNS, revenue)
        .union(deltas)
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            struct(*components).alias(EXACT_REVENUE_COL),
        )
    )
    return _with_metrics(merged.filter(col(_ROW_COUNT_COL) > 0), group_cols)


def _compute_additive_totals(
    sales: DataFrame, group_cols: Sequence[str], measures: MeasureColumns
) -> DataFrame:
    amount = measures.amount()
    return sales.groupBy(*group_cols).agg(
        measures.distinct_orders(),
        money.total(amount).alias(EXACT_REVENUE_COL),
        count("*").alias(_ROW_COUNT_COL),
        *(
            count(amount[component]).alias(count_col)
            for component, count_col in _REVENUE_COUNT_COLUMNS.items()
        ),
    )


def _with_metrics(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    orders_col, *state_cols = (*_COUNT_COLUMNS, EXACT_REVENUE_COL)
    return totals.select(
        *group_cols, orders_col, total_revenue(), avg_order_value(), *state_cols
    )
