from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lead, lit

from millrace.operators.history import transitions
from millrace.operators.timelines import (
    SLICE_COL,
    Timelines,
    max_before,
    last_before,
    next_value,
    sum_before,
)
from millrace.plans.inputs import load
from millrace.retail import SALES_FEED
from tests.support import to_row_multiset, get_executed_plan

NUM_ROWS = 30_000


def make_keyed_df(spark, key_expr):
    """Build an unordered DataFrame with a column that is null for thousands of consecutive rows."""
    return spark.range(NUM_ROWS).selectExpr(
        f"{key_expr} AS key",
        "CAST(id % 2 AS string) AS subkey",
        "timestamp_micros(id * 7919 % 30011) AS moment",
        "hash(id) AS value",
        "if(id % 4001 = 0, id, NULL) AS rare",
    )


@pytest.mark.parametrize(
    "key", ["0", "if(id % 3 = 0, -1, id % 500)", "id % 2", "id % 500"]
)
def test_scans_match_window_functions_regardless_of_key_skew(spark, key):
    df = make_keyed_df(spark, key)
    keys = ["key", "subkey"]
    result = Timelines.of(df, keys, ["moment"], NUM_ROWS).scan(
        last=last_before(col("rare")),
        next=next_value(col("value")),
        greatest=max_before(col("value")),
        total=sum_before(col("rare")),
    )
    window = Window.partitionBy(keys).orderBy("moment")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        last("rare", ignorenulls=True).over(preceding_window).alias("last"),
        lead("value").over(window).alias("next"),
        F.max("value").over(preceding_window).alias("greatest"),
        coalesce(F.sum("rare").over(preceding_window), lit(0)).alias("total"),
    )
    assert (result.hot is None) == (key == "id % 500")
    assert to_row_multiset(result.rows, *expected_df.columns) == to_row_multiset(
        expected_df
    )


def test_hot_key_slices_are_smaller_than_half_a_shuffle_partition(spark):
    timelines = Timelines.of(
        make_keyed_df(spark, "if(id % 3 = 0, -1, id)"), ["key"], ["moment"], NUM_ROWS
    )
    assert to_row_multiset(timelines.hot, "key") == {(-1,): NUM_ROWS / 3}
    assert max(to_row_multiset(timelines.hot, SLICE_COL).values()) < NUM_ROWS / 16


def test_hot_key_changes_are_deduplicated_before_shuffle(spark):
    changes_df = spark.range(NUM_ROWS).selectExpr(
        "id AS file_no",
        "id % 2 AS seq",
        "'a' AS sale_id",
        "id AS quantity",
        "'u' AS cdc_op",
    )
    result = transitions(changes_df, SALES_FEED.narrowed("quantity"))
    assert result.cold.isEmpty()
    assert to_row_multiset(
        result.rows.selectExpr("old.quantity AS a", "new.quantity")
    ).keys() == {
        (None, 0),
        (0, 1),
    }


def test_skewed_log_is_sliced_and_uniform_log_needs_one_shuffle(
    spark, awkward_dir, sample_dir
):
    assert (
        transitions(load(spark, awkward_dir, "bronze_changes"), SALES_FEED).hot
        is not None
    )
    uniform_result = transitions(load(spark, sample_dir, "bronze_changes"), SALES_FEED)
    assert get_executed_plan(uniform_result.rows).count("Exchange") == 1
