"""Equi-joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` table with at most one row per key.

    The join is null-safe. Spark broadcasts the lookup if it is small enough. Otherwise, adaptive
    query execution (AQE) splits the skewed partitions of ``df``, but only if both sides read
    directly from a shuffle, which a lookup just grouped by the join key would not. Null-safe keys
    are partitioned differently from plain keys, so this join always has the shuffles AQE needs.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other``."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti")
