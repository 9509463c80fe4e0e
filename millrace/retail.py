"""Retail sales feed configuration used by the built-in jobs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import translate, trim

from millrace.feed import ALL_OPS, Feed
from millrace.functions.times import parse_event_date
from millrace.operators.quality import (
    check_between,
    check_column_exists,
    check_in_set,
    check_not_null,
    check_regex,
)

SALES_FEED = Feed(
    fields={
        "sale_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "event_ts": "string",
        "quantity": "int",
        "price": "double",
    },
    keys=("sale_id",),
)

# Valid ID formats. Anchored with \z because $ would also accept a trailing line break.
CUSTOMER_ID_PATTERN = r"^C\d+\z"
PRODUCT_ID_PATTERN = r"^P\d+\z"

# Placeholder ID shared by customers without an account.
WALK_IN_CUSTOMER = "C0000000"

# Data quality checks that bronze must pass before promotion to silver.
BRONZE_CHECKS = (
    check_column_exists("sale_id"),
    check_column_exists("customer_id"),
    check_column_exists("product_id"),
    check_column_exists("event_ts"),
    check_not_null("cdc_op"),
    check_not_null("sale_id"),
    check_not_null("event_ts"),
    check_in_set("cdc_op", ALL_OPS),
    check_regex("customer_id", CUSTOMER_ID_PATTERN),
    check_regex("product_id", PRODUCT_ID_PATTERN),
    check_between("quantity", low=1),
    check_between("price", low=1),
)


def with_sale_date(sales_df: DataFrame) -> DataFrame:
    """Add ``sale_date``, which is null unless ``event_ts`` is well formed."""
    return sales_df.withColumns(daily_grouping())


def daily_grouping() -> dict[str, Column]:
    """Return the grouping expressions for the daily gold aggregate."""
    return {"sale_date": parse_event_date("event_ts")}


def normalization_exprs() -> dict[str, Column]:
    """Return expressions that trim spaces and normalize ASCII case in CDC ops and IDs."""
    to_lower = (ascii_uppercase, ascii_lowercase)
    to_upper = (ascii_lowercase, ascii_uppercase)
    case_mappings = {
        "cdc_op": to_lower,
        "customer_id": to_upper,
        "product_id": to_upper,
    }
    return {
        name: translate(trim(name), *mapping) for name, mapping in case_mappings.items()
    }
