"""Order count, revenue and average order value per group."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count_distinct

from millrace.functions import money
from millrace.functions.text import FLOATING_TYPES

METRICS = ("total_orders", "total_revenue", "avg_order_value")

# Revenue in the exact money representation, before conversion to a double for reporting.
EXACT_REVENUE_COL = "_revenue"


class MeasureColumns(NamedTuple):
    """Names of the columns used to compute order counts and revenue."""

    order: str
    quantity: str
    price: str

    def amount(self) -> Column:
        return money.amount(self.quantity, self.price)

    def distinct_orders(self, rsd: float | None = None) -> Column:
        """Count distinct orders exactly, or approximately with relative standard deviation ``rsd``.

        Streaming aggregations must use the approximate count to keep their state small.
        """
        is_exact = rsd is None
        order_count = (
            count_distinct(self.order)
            if is_exact
            else approx_count_distinct(self.order, rsd)
        )
        return order_count.alias("total_orders")

    def revenue(self) -> Column:
        """Sum a group's amounts exactly."""
        return money.total(self.amount()).alias(EXACT_REVENUE_COL)


SALE_MEASURE_COLUMNS = MeasureColumns(
    order="sale_id", quantity="quantity", price="price"
)


def total_revenue() -> Column:
    """Convert the exact revenue to a double for reporting; null if no row had an amount."""
    return money.to_double(col(EXACT_REVENUE_COL)).alias("total_revenue")


def avg_order_value() -> Column:
    average = money.average_as_double(col(EXACT_REVENUE_COL), col("total_orders"))
    return average.alias("avg_order_value")


def compute_sales_metrics(
    sales: DataFrame,
    group_cols: Sequence[str],
    rsd: float | None = None,
    measures: MeasureColumns = SALE_MEASURE_COLUMNS,
) -> DataFrame:
    """Compute order count, revenue and average order value per group. Streams require ``rsd``."""
    totals = sales.groupBy(*group_cols).agg(
        measures.distinct_orders(rsd), measures.revenue()
    )
    return totals.select(
        *group_cols, "total_orders", total_revenue(), avg_order_value()
    )


def sum_by_group(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``total_<column>`` per group, summing floating-point values in exact whole cents."""
    dtypes = dict(df.dtypes)

    def sum_column(name: str) -> Column:
        if dtypes[name] in FLOATING_TYPES:
            return money.to_double(money.total(money.as_money(col(name))))
        return F.sum(name)

    return df.groupBy(*group_cols).agg(
        *(sum_column(name).alias(f"total_{name}") for name in columns)
    )
