"""Exact money arithmetic.

Floating-point sums are order-dependent, so they would vary with partitioning and drift as amounts
are added and retracted. Money is therefore kept as a struct until it is reported: an ``exact``
decimal plus an ``excess`` double for prices too large for cent precision. Either field is null if
no value contributed to it.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    struct,
    try_divide,
    try_mod,
    try_multiply,
    when,
)

MONEY_TYPE = "struct<exact: decimal(38,2), excess: double>"

# Doubles that overflow this type are whole numbers. The precision leaves headroom to multiply by
# any quantity and sum 10^10 such products.
_PRICE_TYPE = "decimal(18,2)"


def round_to_cents(price: Column) -> Column:
    """Cast a price to a decimal rounded half-up to cents; null if NaN, infinite or too large."""
    return price.try_cast(_PRICE_TYPE)


def as_money(price: Column) -> Column:
    """Convert any finite price to a money struct, rounded half-up to cents."""
    rounded_price = round_to_cents(price)
    return _money_struct(
        rounded_price,
        when(isnull(rounded_price) & (F.abs(price) < float("inf")), price),
    )


def times(money: Column, factor: Column) -> Column:
    return _money_struct(money["exact"] * factor, money["excess"] * factor)


def negate_if(condition: Column, money: Column) -> Column:
    return when(condition, _money_struct(-money["exact"], -money["excess"])).otherwise(
        money
    )


def amount(quantity_col: str, price_col: str) -> Column:
    """Multiply the quantity by the price rounded to cents.

    Both fields of the result are null if either input is null or the price is not finite.
    """
    return times(as_money(col(price_col)), col(quantity_col))


def total(money: Column, window: WindowSpec | None = None) -> Column:
    """Sum a money column over a group, or over ``window`` if given."""
    sums = (F.sum(money[field]) for field in ("exact", "excess"))
    return _money_struct(
        *(field_sum.over(window) if window else field_sum for field_sum in sums)
    )


def to_double(money: Column) -> Column:
    """Convert a money struct to a double; null if both fields are null."""
    exact = money["exact"].cast("double")
    excess = money["excess"]
    return coalesce(exact + excess, exact, excess)


def average_as_double(money: Column, count: Column) -> Column:
    """Return ``money / count`` as a double, rounded to cents if small enough for cent precision."""
    exact = when(isnull(money["excess"]), average(money["exact"], count))
    return coalesce(exact.cast("double"), try_divide(to_double(money), count))


def average(decimal_sum: Column, count: Column) -> Column:
    """Return ``decimal_sum / count`` rounded to cents, half away from zero; null if undefined.

    Decimal division implicitly rounds to six places, which could turn x.xx4999996 into x.xx5.
    Truncating the quotient to three places first avoids this double rounding.
    """
    thousandths = try_multiply(decimal_sum, lit(1000))
    truncated_quotient = try_divide(thousandths - try_mod(thousandths, count), count)
    return F.round(truncated_quotient / 1000, 2)


def _money_struct(exact: Column, excess: Column) -> Column:
    return struct(exact.alias("exact"), excess.alias("excess"))
