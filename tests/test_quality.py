from __future__ import annotations

import logging
import math
import re

import pyarrow.parquet as pq
import pytest

from millrace.operators.quality import QualityError, quarantine_split, validate_suite
from millrace.operators.rules import validate_rules
from millrace.plans.quality import RULED_TABLES, rule_driven_validation
from millrace.retail import BRONZE_CHECKS
from millrace.sources.tables import append_part
from millrace.streaming.bronze import validate_bronze
from tests.support import assert_rows_equal, bronze, change, create_df

RULES_SCHEMA = (
    "rule_id bigint, table_name string, kind string, column_name string,"
    " allowed array<string>, regex string, min_value double, max_value double"
)

VALID_CHANGE = change("c", "", 1, price=1.0, customer_id=None, event_ts="")
INVALID_CHANGES = {
    "cdc_op_in_set": change("C", "a", 1),
    "cdc_op_not_null,event_ts_not_null": change(None, "a", 1, event_ts=None),
    "customer_id_regex,quantity_between": change(
        "u", "a", 1, customer_id="C1\n", quantity=0
    ),
    "price_between,product_id_regex": change(
        "u", "a", 1, product_id="P１", price=float("nan")
    ),
    "sale_id_not_null": change("d", None, 1),
}


def test_each_value_check_flags_one_invalid_row(spark):
    report_df = validate_suite(
        bronze(spark, [VALID_CHANGE, *INVALID_CHANGES.values()]), BRONZE_CHECKS
    )
    assert_rows_equal(
        report_df.selectExpr("check_kind = 'exists'", *report_df.columns[2:]),
        *[(True, 6, 0, True, False)] * 4,
        *[(False, 6, 1, False, False)] * 8,
    )


def test_missing_column_fails_only_its_own_checks(spark):
    report_df = validate_suite(
        bronze(spark, [VALID_CHANGE]).drop("product_id"), BRONZE_CHECKS
    )
    failed_df = report_df.filter("NOT success").select("check_kind", "column_name")
    assert_rows_equal(failed_df, ("exists", "product_id"), ("regex", "product_id"))


def test_validate_bronze_accepts_valid_and_rejects_invalid_table(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "millrace")
    append_part(bronze(spark, [VALID_CHANGE]), str(tmp_path), "good")
    assert validate_bronze(spark, str(tmp_path), BRONZE_CHECKS).count() == 12
    assert sum(" passed: " in message for message in caplog.messages) == 12

    append_part(
        bronze(spark, [INVALID_CHANGES["sale_id_not_null"]]), str(tmp_path), "bad"
    )
    with pytest.raises(QualityError, match="sale_id_not_null") as exc_info:
        validate_bronze(spark, str(tmp_path), BRONZE_CHECKS)
    assert exc_info.value.failed == ["sale_id_not_null"]
    assert exc_info.value.report.count() == 12


def test_every_row_is_either_valid_or_quarantined(spark):
    valid_df, quarantined_df = quarantine_split(
        bronze(spark, [VALID_CHANGE, *INVALID_CHANGES.values()]), BRONZE_CHECKS
    )
    assert_rows_equal(valid_df.select("file_no"), (0,))
    assert_rows_equal(
        quarantined_df.select("file_no", "failed_checks"),
        *enumerate(INVALID_CHANGES, start=1),
    )


def test_invalid_rules_do_not_abort_validation(spark):
    df = create_df(
        spark,
        "text string, number double",
        [("ab", 1.0), (None, None), ("c", math.nan)],
    )
    error = ("error", None)
    cases = [
        ({"kind": "exists", "column_name": "text"}, ("passed", None)),
        ({"kind": "exists", "column_name": "Text"}, ("failed", None)),
        ({"kind": "exists", "column_name": "text", "table_name": "other"}, error),
        ({"kind": "unique", "column_name": "text"}, error),
        ({"kind": "not_null", "column_name": "text"}, ("failed", 1)),
        ({"kind": "not_null", "column_name": "Text"}, error),
        (
            {"kind": "in_set", "column_name": "text", "allowed": ["ab", None]},
            ("failed", 1),
        ),
        ({"kind": "in_set", "column_name": "text", "allowed": []}, ("failed", 2)),
        ({"kind": "in_set", "column_name": "text"}, error),
        ({"kind": "in_set", "column_name": "number", "allowed": ["1.0"]}, error),
        ({"kind": "regex", "column_name": "text", "regex": "b|c"}, ("passed", 0)),
        ({"kind": "regex", "column_name": "text", "regex": "("}, error),
        ({"kind": "regex", "column_name": "text"}, error),
        ({"kind": "between", "column_name": "number"}, ("failed", 1)),
        ({"kind": "between", "column_name": "number", "max_value": 0.5}, ("failed", 2)),
        ({"kind": "between", "column_name": "text", "min_value": 0.0}, error),
    ]
    rules = (
        {"rule_id": n, "table_name": "table"} | rule
        for n, (rule, _) in enumerate(cases)
    )
    results_df = validate_rules(create_df(spark, RULES_SCHEMA, rules), {"table": df})
    assert_rows_equal(
        results_df, *((n, *expected) for n, (_, expected) in enumerate(cases))
    )


def evaluate_rule_row_by_row(rule, table):
    if rule["kind"] == "exists":
        return "passed" if rule["column_name"] in table else "failed", None
    if rule["column_name"] not in table:
        return "error", None
    lower_bound = -math.inf if rule["min_value"] is None else rule["min_value"]
    upper_bound = math.inf if rule["max_value"] is None else rule["max_value"]
    is_valid = {
        "not_null": lambda value: value is not None,
        "in_set": lambda value: value is None or value in rule["allowed"],
        "regex": lambda value: value is None or re.search(rule["regex"], value),
        "between": lambda value: value is None or lower_bound <= value <= upper_bound,
    }[rule["kind"]]
    unexpected_count = sum(not is_valid(value) for value in table[rule["column_name"]])
    return "failed" if unexpected_count else "passed", unexpected_count


def test_rule_driven_validation_matches_row_by_row_evaluation(spark, data_dir):
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()
        for name in RULED_TABLES
    }
    rules = pq.read_table(f"{data_dir}/check_rules.parquet").to_pylist()
    expected = (
        (rule["rule_id"], *evaluate_rule_row_by_row(rule, tables[rule["table_name"]]))
        for rule in rules
    )
    assert_rows_equal(rule_driven_validation(spark, data_dir), *expected)
