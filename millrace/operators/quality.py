"""Declarative data-quality checks, evaluated together in a single table scan."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
)

from millrace.functions.conditions import any_of, concat_matching_labels

log = logging.getLogger(__name__)

FAILED_CHECKS_COL = "failed_checks"


@dataclass(frozen=True)
class Check:
    """An expectation on one column. Every check fails if its column is missing.

    Attributes:
        rejects: Predicate that is true for invalid values; a null result counts as a pass. If
            omitted, the check only validates the schema.
    """

    kind: str
    column: str
    rejects: Callable[[Column], Column] | None = None

    @property
    def name(self) -> str:
        return f"{self.column}_{self.kind}"

    def fails(self) -> Column:
        return self.rejects(col(f"`{self.column}`")) if self.rejects else lit(False)


def check_column_exists(column: str) -> Check:
    return Check("exists", column)


def check_not_null(column: str) -> Check:
    return Check("not_null", column, isnull)


def check_in_set(column: str, allowed: Iterable[object]) -> Check:
    """Check that every non-null value is in ``allowed``."""
    values = [value for value in allowed if value is not None]
    return Check("in_set", column, lambda value: isnotnull(value) & ~value.isin(values))


def check_regex(column: str, pattern: str) -> Check:
    """Check that every non-null value contains a match for the Java regex ``pattern``."""
    return Check("regex", column, lambda value: ~value.rlike(pattern))


def check_between(
    column: str, low: float | None = None, high: float | None = None
) -> Check:
    """Check that every non-null value is a number within the optional inclusive bounds."""

    def is_invalid(value: Column) -> Column:
        return isnan(value) | (value < lit(low)) | (value > lit(high))

    return Check("between", column, is_invalid)


class QualityError(Exception):
    """Raised when data fails required quality checks."""

    def __init__(self, failed: Sequence[str], report: DataFrame | None = None) -> None:
        super().__init__(f"failed data-quality checks: {', '.join(failed)}")
        self.failed = list(failed)
        self.report = report


def validate_suite(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its failure count, its status and the overall suite status."""
    return _build_report(df, _results(checks, df.columns))


def enforce_quality_gate(report: DataFrame) -> DataFrame:
    """Log and return a :func:`validate_suite` report, raising if any check failed."""
    if failed := log_report(report):
        raise QualityError(failed, report)
    return report


def log_report(report: DataFrame) -> list[str]:
    """Log each row of a :func:`validate_suite` report and return the names of failed checks."""
    failed = []
    for row in report.collect():
        name = f"{row.column_name}_{row.check_kind}"
        status = "passed" if row.success else "failed"
        log.info(
            "%s %s: %d of %d rows unexpected",
            name,
            status,
            row.unexpected,
            row.total_rows,
        )
        if not row.success:
            failed.append(name)
    return failed


class StreamingQualityGate:
    """Apply :func:`enforce_quality_gate` to each micro-batch of a single stream.

    Streaming queries propagate errors only as text, so the exception is also stored in ``refusal``.
    """

    def __init__(self, checks: Sequence[Check]) -> None:
        self.refusal: QualityError | None = None
        self._results = cache(partial(_results, checks))

    def __call__(self, batch: DataFrame) -> None:
        try:
            enforce_quality_gate(
                _build_report(batch, self._results(tuple(batch.columns)))
            )
        except QualityError as error:
            self.refusal = error
            raise


def quarantine_split(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, tagging the latter with their failed checks."""
    if missing := [check.name for check in checks if check.column not in df.columns]:
        raise QualityError(missing)
    failures = _failure_conditions_by_label(checks, lambda check: check.name)
    is_invalid = coalesce(any_of(failures.values()), lit(False))
    invalid_df = df.filter(is_invalid).withColumn(
        FAILED_CHECKS_COL, concat_matching_labels(failures)
    )
    return df.filter(~is_invalid), invalid_df


def failure_trend(
    df: DataFrame, checks: Sequence[Check], date_col: str, baseline_days: int = 7
) -> DataFrame:
    """Compute each checked column's daily failure rate and its baseline over the preceding days."""
    counts = (
        struct(
            lit(column).alias("column_name"), count_if(condition).alias("unexpected")
        )
        for column, condition in _failure_conditions_by_label(
            checks, lambda check: check.column
        ).items()
    )
    aggregates = count("*").alias("total_rows"), array(*counts).alias("counts")
    daily_counts = (
        df.groupBy(date_col)
        .agg(*aggregates)
        .select(date_col, "total_rows", inline("counts"))
    )
    date_window = Window.partitionBy("column_name").orderBy(unix_date(date_col))
    baseline_window = date_window.rangeBetween(-baseline_days, -1)
    baseline = F.sum("unexpected").over(baseline_window) / F.sum("total_rows").over(
        baseline_window
    )
    return daily_counts.select(
        date_col,
        "column_name",
        "total_rows",
        "unexpected",
        (col("unexpected") / col("total_rows")).alias("failure_rate"),
        baseline.alias("baseline_rate"),
    )


def _results(checks: Sequence[Check], columns: Sequence[str]) -> Column:
    """Build a single aggregate expression that evaluates all checks."""

    def build_result(check: Check) -> Column:
        exists = check.column in columns
        unexpected = count_if(check.fails() if exists else lit(False))
        return struct(
            lit(check.kind).alias("check_kind"),
            lit(check.column).alias("column_name"),
            count("*").alias("total_rows"),
            unexpected.alias("unexpected"),
            (unexpected == 0 if exists else lit(False)).alias("success"),
        )

    return array(*map(build_result, checks)).alias("results")


def _build_report(df: DataFrame, results: Column) -> DataFrame:
    all_passed = "array_min(results.success) AS suite_success"
    return df.agg(results).selectExpr("inline(results)", all_passed)


def _failure_conditions_by_label(
    checks: Sequence[Check], get_label: Callable[[Check], str]
) -> dict[str, Column]:
    """Map each label to a condition that is true when a row fails any check with that label."""
    labels = dict.fromkeys(map(get_label, checks))
    return {
        label: any_of(c.fails() for c in checks if get_label(c) == label)
        for label in labels
    }
