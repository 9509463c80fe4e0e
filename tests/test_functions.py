from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from millrace import Feed
from millrace.functions.money import amount, average
from millrace.functions.text import try_cast_text, format_money
from millrace.functions.times import (
    parse_event_date,
    parse_event_timestamp,
    utc_date,
    utc_hour,
)
from millrace.operators.metrics import sum_by_group, compute_sales_metrics
from tests.support import assert_rows_equal, to_row_multiset, create_df

NAN, INFINITY = float("nan"), float("inf")


def evaluate_expression(spark, sql_type, expression, values):
    df = create_df(spark, f"value {sql_type}", [(value,) for value in values])
    return df.select(expression.alias("result")).toArrow().column("result").to_pylist()


def test_int_cast_accepts_only_in_range_integer_strings(spark):
    cases = {
        "7": 7,
        " +7 ": 7,
        "-007": -7,
        "2147483648": None,
        "2.5": None,
        "2.0": None,
        "": None,
    }
    assert evaluate_expression(
        spark, "string", try_cast_text(col("value"), "int"), cases
    ) == [*cases.values()]


def test_double_cast_accepts_decimal_notation_and_rejects_java_literals(spark):
    cases = {
        "1e2": 100,
        ".5": 0.5,
        "-Infinity": -INFINITY,
        "7d": None,
        "0x1p3": None,
        "1,5": None,
    }
    parsed = evaluate_expression(
        spark, "string", try_cast_text(col("value"), "double"), cases
    )
    assert parsed == [*cases.values()]


def test_format_money_uses_two_decimals_at_any_magnitude(spark):
    cases = {1.005: "1.01", -0.001: "0.00", 1e7: "10000000.00", 1e26: f"1{'0' * 26}.00"}
    cases |= {NAN: "NaN", -INFINITY: "-Infinity", None: None}
    assert evaluate_expression(spark, "double", format_money(col("value")), cases) == [
        *cases.values()
    ]


def test_amount_rounds_price_first_and_does_not_overflow(spark):
    rows = [(3, 0.335), (2**31 - 1, 1e15), (1, NAN), (1, INFINITY), (None, 1.0)]
    amounts_df = create_df(spark, "units int, price double", rows).select(
        amount("units", "price").exact
    )
    assert to_row_multiset(amounts_df) == {
        (Decimal("1.02"),): 1,
        ((2**31 - 1) * 10**15,): 1,
        (None,): 3,
    }


def test_sums_finite_prices_of_any_magnitude(spark):
    rows = [("a", "s1", 1, 1e25), ("a", "s2", 1, 5.0), ("b", "s3", 2 * 10**9, 1e24)]
    rows += [("c", "s4", 1, 1e300), ("c", "s4", -1, 1e300), ("c", "s5", 1, 0.5)]
    sales_df = create_df(
        spark, "who string, sale_id string, quantity int, price double", rows
    )
    expected = (
        ("a", 2, 1e25, 5e24),
        ("b", 1, 2e9 * 1e24, 2e9 * 1e24),
        ("c", 2, 0.5, 0.25),
    )
    assert_rows_equal(compute_sales_metrics(sales_df, ["who"]), *expected)
    assert_rows_equal(
        sum_by_group(sales_df, ["who"], ["price"]),
        ("a", 1e25),
        ("b", 1e24),
        ("c", 2e300),
    )


def test_sum_by_group_sums_each_column_independently(spark):
    sales_df = create_df(
        spark, "who string, quantity int, price double", [("a", 2, 100), ("a", 1, 200)]
    )
    assert_rows_equal(
        sum_by_group(sales_df, ["who"], ["quantity", "price"]), ("a", 3, 300.0)
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**24), 10**24), st.integers(1, 10**12)), min_size=30
    )
)
@example([(1, 2), (-1, 2), (4_999_999, 10_000_000), (-4_999_999, 10_000_000)])
def test_average_rounds_once_half_away_from_zero(spark, cases):
    df = create_df(
        spark,
        "total decimal(38,2), n bigint",
        [(Decimal(cents) / 100, n) for cents, n in cases],
    )
    averages = [row[0] for row in df.select(average(col("total"), col("n"))).collect()]
    expected_cents = [
        int(Fraction(cents, n) + Fraction(1 if cents > 0 else -1, 2))
        for cents, n in cases
    ]
    assert [value * 100 for value in averages] == expected_cents


def test_event_time_parsing_requires_exact_format_and_valid_date(spark):
    valid_timestamp = "2024-02-29 23:59:59"
    inputs = [
        valid_timestamp,
        "2026-02-29 00:00:00",
        "2026-05-01",
        f"{valid_timestamp}\n",
        "0000-01-01 00:00:00",
    ]
    expected = datetime(2024, 2, 29, 23, 59, 59, tzinfo=timezone.utc)
    assert evaluate_expression(spark, "string", parse_event_date("value"), inputs) == [
        expected.date(),
        *[None] * 4,
    ]
    assert evaluate_expression(
        spark, "string", parse_event_timestamp("value"), inputs
    ) == [expected, *[None] * 4]


def test_utc_date_and_hour_round_down_before_epoch(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc)
    expected_hour = datetime(1969, 12, 31, 23, tzinfo=timezone.utc)
    assert evaluate_expression(spark, "timestamp", utc_date("value"), [timestamp]) == [
        date(1969, 12, 31)
    ]
    assert evaluate_expression(spark, "timestamp", utc_hour("value"), [timestamp]) == [
        expected_hour
    ]


@pytest.mark.parametrize(
    "fields, keys",
    [({"a": "int"}, ()), ({"a": "int"}, ("b",)), ({"a.b": "int"}, ("a.b",))],
)
def test_feed_rejects_invalid_keys_and_field_names(fields, keys):
    with pytest.raises(ValueError):
        Feed(fields, keys)
