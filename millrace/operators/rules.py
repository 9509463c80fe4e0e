"""Validate multiple tables against rules stored in a configuration table.

Each rule has a ``rule_id``, ``table_name``, ``column_name`` and ``kind``, with kind-specific
parameters in ``allowed``, ``regex``, ``min_value`` and ``max_value``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, count_if, inline, lit, struct, when
from pyspark.sql.types import NumericType, StringType

from millrace.operators.quality import (
    Check,
    check_between,
    check_in_set,
    check_not_null,
    check_regex,
)

_RESULT_SCHEMA = pa.schema(
    {"rule_id": pa.int64(), "status": pa.string(), "unexpected": pa.int64()}
)


def validate_rules(rules: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each rule's ``status`` ('passed', 'failed' or 'error') and ``unexpected`` row count.

    Rules are configuration, so they are collected to the driver. Each table is then scanned once
    for all of its rules. A rule that cannot run reports 'error' without affecting the others.
    """
    static_results = []
    aggregates_by_table: dict[str, list[Column]] = defaultdict(list)
    for rule in rules.collect():
        table = tables.get(rule.table_name)
        if table is not None and rule.kind == "exists":
            status = "passed" if rule.column_name in table.columns else "failed"
            static_results.append({"rule_id": rule.rule_id, "status": status})
        elif table is not None and (check := _build_row_check(rule, table)):
            aggregates_by_table[rule.table_name].append(
                _build_rule_result(rule.rule_id, check)
            )
        else:
            static_results.append({"rule_id": rule.rule_id, "status": "error"})

    scan_results = (
        tables[name]
        .agg(array(*aggregates).alias("outcomes"))
        .select(inline("outcomes"))
        for name, aggregates in aggregates_by_table.items()
    )
    static_df = rules.sparkSession.createDataFrame(
        pa.Table.from_pylist(static_results, _RESULT_SCHEMA)
    )
    return reduce(DataFrame.union, scan_results, static_df)


def _build_row_check(rule: Row, table: DataFrame) -> Check | None:
    """Build the row-level check for a rule, or return None if it cannot run on the table."""
    column = rule.column_name
    if column not in table.columns:
        return None
    column_type = table.schema[column].dataType
    is_string = isinstance(column_type, StringType)
    if rule.kind == "not_null":
        return check_not_null(column)
    if rule.kind == "in_set" and is_string and rule.allowed is not None:
        return check_in_set(column, rule.allowed)
    if (
        rule.kind == "regex"
        and is_string
        and _is_valid_java_regex(table.sparkSession, rule.regex)
    ):
        return check_regex(column, rule.regex)
    if rule.kind == "between" and isinstance(column_type, NumericType):
        return check_between(column, rule.min_value, rule.max_value)
    return None


def _is_valid_java_regex(spark: SparkSession, pattern: str | None) -> bool:
    """Return whether the pattern compiles on the JVM, whose regex syntax differs from Python's."""
    if pattern is None:
        return False
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(pattern)
    except IllegalArgumentException:
        return False
    return True


def _build_rule_result(rule_id: int, check: Check) -> Column:
    unexpected = count_if(check.fails())
    return struct(
        lit(rule_id).cast("bigint").alias("rule_id"),
        when(unexpected == 0, "passed").otherwise("failed").alias("status"),
        unexpected.alias("unexpected"),
    )
