"""Exploratory reports over current sales: subtotals, rankings and rolling windows."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    date_from_unix_date,
    desc,
    flatten,
    get,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    stack,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from millrace.folders import materialize
from millrace.functions import money
from millrace.operators.filters import drop_null_keys
from millrace.operators.metrics import (
    EXACT_REVENUE_COL,
    SALE_MEASURE_COLUMNS,
    total_revenue,
)
from millrace.operators.reshape import explode_non_null

RANK_COL = "revenue_rank"


def compute_subtotals(
    sales: DataFrame, dimensions: Mapping[str, str], distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Compute a cube of exact distinct counts and revenue over all combinations of dimensions.

    Sales rows are not replicated per grouping set. Revenue is pre-aggregated at the finest grain,
    and each counted value is first reduced to the set of cube cells it occurs in, which is bounded
    by the output size.

    Args:
        dimensions: Maps each dimension label to its column. A row's ``grain`` concatenates the
            labels it is grouped by, or is 'total' for the grand total.
        distinct_cols: Maps each output count name to the column whose distinct values it counts.
    """

    def expand_to_cube_cells(cell: Column) -> Column:
        """Return the finest-grain cell and every subtotal cell it rolls up to."""
        cells = []
        for mask in product([True, False], repeat=len(dimensions)):
            grain = (
                "_".join(label for label, included in zip(dimensions, mask) if included)
                or "total"
            )
            fields = (
                when(lit(included), cell[c]).alias(c)
                for c, included in zip(dimensions.values(), mask)
            )
            cells.append(struct(lit(grain).alias("grain"), *fields))
        return array(*cells)

    base_cell = struct(*dimensions.values())
    partials = sales.groupBy(base_cell.alias("_cell")).agg(
        SALE_MEASURE_COLUMNS.revenue()
    )
    partials = partials.select(
        inline(expand_to_cube_cells(col("_cell"))), EXACT_REVENUE_COL
    )
    for name, column in distinct_cols.items():
        cells = array_distinct(
            flatten(transform(collect_set(base_cell), expand_to_cube_cells))
        )
        cells_by_value = (
            drop_null_keys(sales, [column]).groupBy(column).agg(cells.alias("_cells"))
        )
        indicators = cells_by_value.select(inline("_cells"), lit(1).alias(name))
        partials = partials.unionByName(indicators, allowMissingColumns=True)
    revenue = money.to_double(money.total(col(EXACT_REVENUE_COL))).alias(
        "total_revenue"
    )
    counts = (count(name).alias(name) for name in distinct_cols)
    return partials.groupBy("grain", *dimensions.values()).agg(*counts, revenue)


def top_n_by_revenue(sales: DataFrame, item_col: str, limit: int) -> DataFrame:
    """Return the top non-null items by revenue, each with its share of overall revenue."""
    totals = sales.groupBy(item_col).agg(
        SALE_MEASURE_COLUMNS.distinct_orders(), SALE_MEASURE_COLUMNS.revenue()
    )
    totals = materialize(totals.select("*", total_revenue()))
    top_items = (
        drop_null_keys(totals, [item_col, "total_revenue"])
        .orderBy(*_revenue_sort_order(item_col))
        .limit(limit)
    )
    grand_total = totals.agg(
        money.to_double(money.total(col(EXACT_REVENUE_COL)))
    ).scalar()
    return top_items.select(
        row_number()
        .over(Window.orderBy(*_revenue_sort_order(item_col)))
        .alias(RANK_COL),
        item_col,
        "total_orders",
        "total_revenue",
        try_divide("total_revenue", grand_total).alias("revenue_share"),
    )


def top_n_per_group(
    sales: DataFrame, group_col: str, item_col: str, limit: int
) -> DataFrame:
    """Return each group's top items by revenue, excluding nulls. Expects one row per order."""
    totals = drop_null_keys(sales, [group_col, item_col]).groupBy(group_col, item_col)
    totals = totals.agg(
        count("*").alias("total_orders"), SALE_MEASURE_COLUMNS.revenue()
    )
    totals = drop_null_keys(totals.select("*", total_revenue()), ["total_revenue"])
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(*_revenue_sort_order(item_col))
    )
    # Spark pushes the rank limit down to each task, so few rows per group are shuffled.
    top_items = totals.withColumn(RANK_COL, rank).filter(col(RANK_COL) <= limit)
    return top_items.select(
        group_col, RANK_COL, item_col, "total_orders", "total_revenue"
    )


def compute_rolling_totals(
    sales: DataFrame,
    item_col: str,
    date_col: str,
    distinct_cols: Mapping[str, str],
    window_days: int,
) -> DataFrame:
    """Compute exact rolling distinct counts and revenue for each item and date with sales.

    The window covers the last ``window_days`` days. Distinct counts are not additive across days,
    so instead of replicating each sale into all its windows, a value contributes +1 on the day it
    enters the window and -1 on the day it leaves. All arrays and windows hold one entry per day,
    so their size is bounded by the date range.
    """
    sales = drop_null_keys(sales, [item_col, date_col]).withColumn(
        "day", unix_date(date_col)
    )
    daily_revenue = sales.groupBy(item_col, "day").agg(
        SALE_MEASURE_COLUMNS.revenue(), lit(True).alias("sold")
    )
    timeline = daily_revenue.join(
        _compute_rolling_count_deltas(sales, item_col, distinct_cols, window_days),
        [item_col, "day"],
        "full",
    )

    running_window = Window.partitionBy(item_col).orderBy("day")
    rolling_totals = timeline.withColumns(
        {
            **{
                name: coalesce(F.sum(name).over(running_window), lit(0))
                for name in distinct_cols
            },
            EXACT_REVENUE_COL: money.total(
                col(EXACT_REVENUE_COL), running_window.rangeBetween(1 - window_days, 0)
            ),
        }
    )
    return rolling_totals.filter("sold").select(
        item_col,
        date_from_unix_date("day").alias(date_col),
        *distinct_cols,
        total_revenue(),
    )


def _revenue_sort_order(item_col: str) -> list[Column]:
    """Order by descending revenue, using the exact value to break ties between equal doubles."""
    return [desc("total_revenue"), desc(f"{EXACT_REVENUE_COL}.exact"), col(item_col)]


def _compute_rolling_count_deltas(
    sales: DataFrame, item_col: str, distinct_cols: Mapping[str, str], window_days: int
) -> DataFrame:
    """Compute the change in each rolling distinct count per item and day."""

    def build_occurrence(name: str, column: str) -> Column:
        entry = struct(
            lit(name).alias("counted"), col(column).cast("string").alias("value")
        )
        return when(isnotnull(column), entry)

    occurrences = explode_non_null(
        sales, [item_col, "day"], starmap(build_occurrence, distinct_cols.items())
    )
    days_by_value = occurrences.groupBy(item_col, "counted", "value")
    days_by_value = days_by_value.agg(sort_array(collect_set("day")).alias("seen"))
    # Each interval ends when its occurrence leaves the window or the value occurs again.
    intervals = days_by_value.select(
        item_col, "counted", "seen", posexplode("seen").alias("index", "since")
    )
    end_day = least(col("since") + window_days, get("seen", col("index") + 1))
    deltas = intervals.select(
        item_col,
        "counted",
        stack(lit(2), "since", lit(1), end_day, lit(-1)).alias("day", "move"),
    )
    return deltas.groupBy(item_col, "day").agg(
        *(
            F.sum(when(col("counted") == name, col("move"))).alias(name)
            for name in distinct_cols
        )
    )
