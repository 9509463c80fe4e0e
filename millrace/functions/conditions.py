"""Helpers for combining and labelling boolean column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test two values or structs for null-safe inequality: null equals null, NaN equals NaN."""
    return ~left.eqNullSafe(right)


def first_matching_label(cases: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    (label, condition), *remaining_cases = cases.items()
    result = when(condition, label)
    for label, condition in remaining_cases:
        result = result.when(condition, label)
    return result


def concat_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated labels of all true conditions, or an empty string."""
    return concat_ws(",", *(when(cases[label], label) for label in sorted(cases)))
