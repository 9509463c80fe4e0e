"""Helpers for exploding one row into multiple rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def explode_non_null(
    df: DataFrame, keep_cols: Sequence[Column | str], entries: Iterable[Column]
) -> DataFrame:
    """Return one row per non-null struct in ``entries``: ``keep_cols``, then the struct fields."""
    exploded = df.select(*keep_cols, explode(array(*entries)).alias("_entry"))
    return exploded.filter("_entry IS NOT NULL").select("*", "_entry.*").drop("_entry")
