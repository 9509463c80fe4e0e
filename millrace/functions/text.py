"""Conversions between payload strings and typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, isnotnull, when

from millrace.functions.money import round_to_cents

FLOATING_TYPES = ("float", "double")

# Spark's cast also accepts Java literals such as "12d" and "0x1p3", which this pattern rejects.
_FLOATING_TEXT = (
    r"(?i)\A\s*([+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)\s*\z"
)


def is_blank(text: Column) -> Column:
    """Return whether the string is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def try_cast_text(text: Column, sql_type: str) -> Column:
    """Cast a string to ``sql_type``, returning null if it is malformed or out of range."""
    if sql_type == "string":
        return text
    value = text.try_cast(sql_type)
    return (
        when(text.rlike(_FLOATING_TEXT), value) if sql_type in FLOATING_TYPES else value
    )


def format_money(value: Column) -> Column:
    """Format a value with two decimal places, or as ``NaN``, ``Infinity`` or ``-Infinity``."""
    fallback = when(isnotnull(value), format_string("%.2f", value))
    return coalesce(round_to_cents(value).cast("string"), fallback)
