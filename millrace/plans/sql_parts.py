"""DuckDB SQL fragments shared by the jobs' ``*_SQL`` statements."""

from __future__ import annotations

VALUE_COLUMNS = ("customer_id", "product_id", "event_ts", "quantity", "price")
VALUE_COLUMNS_SQL = ", ".join(VALUE_COLUMNS)
SALE_COLUMNS_SQL = f"sale_id, {VALUE_COLUMNS_SQL}"

DECIMAL_PRICE = "try_cast(CAST(price AS VARCHAR) AS DECIMAL(27, 2))"
AMOUNT = f"quantity * {DECIMAL_PRICE}"
REVENUE = f"CAST(sum({AMOUNT}) AS DOUBLE)"

EVENT_TIME = """
    CASE WHEN strftime(try_strptime(event_ts, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = event_ts
          AND event_ts >= '0001'
         THEN try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') END"""
SALE_DATE = f"CAST({EVENT_TIME} AS DATE)"
INGEST_DATE = "CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE)"

ACTIVE_SALES = "(SELECT * FROM silver_sales WHERE cdc_op IN ('c', 'u'))"
LATEST_EXTRACT = """(
    SELECT DISTINCT * FROM source_extracts
    WHERE extract_date = (SELECT max(extract_date) FROM source_extracts))"""

HAS_KEY_AND_VALID_OP = "sale_id IS NOT NULL AND cdc_op IN ('c', 'u', 'd')"
IS_SEQUENCED = f"{HAS_KEY_AND_VALID_OP} AND seq IS NOT NULL"

DEDUPLICATED_CHANGES = f"""(
    SELECT * FROM bronze_changes WHERE {IS_SEQUENCED}
    QUALIFY row_number() OVER (PARTITION BY sale_id, seq ORDER BY file_no) = 1)"""

# The failure predicate for each bronze quality check. A null result counts as a pass.
CHECK_FAILURES = {
    "cdc_op_in_set": "cdc_op NOT IN ('c', 'u', 'd')",
    "cdc_op_not_null": "cdc_op IS NULL",
    "customer_id_regex": "NOT regexp_full_match(customer_id, 'C[0-9]+')",
    "event_ts_not_null": "event_ts IS NULL",
    "price_between": "(price < 1 OR isnan(price))",
    "product_id_regex": "NOT regexp_full_match(product_id, 'P[0-9]+')",
    "quantity_between": "quantity < 1",
    "sale_id_not_null": "sale_id IS NULL",
}
FAILS_ANY_CHECK = f"coalesce({' OR '.join(CHECK_FAILURES.values())}, false)"


def latest_changes_sql(changelog: str) -> str:
    """Build a subquery for each sale's latest change by ``seq``, including deletes."""
    return f"""(
        SELECT * FROM {changelog} WHERE {IS_SEQUENCED}
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY seq DESC, file_no) = 1)"""


def current_sales_sql(changelog: str) -> str:
    return f"(SELECT * FROM {latest_changes_sql(changelog)} WHERE cdc_op <> 'd')"


def first_per_op_sql(changelog: str) -> str:
    return f"""(
        SELECT * FROM {changelog} WHERE {HAS_KEY_AND_VALID_OP}
        QUALIFY row_number() OVER (PARTITION BY sale_id, cdc_op ORDER BY file_no) = 1)"""


def latest_by_arrival_sql(changelog: str) -> str:
    return f"""(
        SELECT * FROM {changelog} WHERE sale_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY file_no DESC) = 1)"""


def apply_changes_sql(table: str) -> str:
    """Build a subquery that merges each sale's latest bronze change into ``table``'s rows."""
    return f"""(
        SELECT {SALE_COLUMNS_SQL}, cdc_op, NULL AS seq FROM {table} ANTI JOIN {DEDUPLICATED_CHANGES} USING (sale_id)
        UNION ALL
        SELECT {SALE_COLUMNS_SQL}, cdc_op, seq FROM {current_sales_sql("bronze_changes")})"""


def metrics(sales: str, group_by: str = "customer_id") -> str:
    return f"""
        SELECT * EXCLUDE (cents),
               sign(cents) * ((2 * abs(cents) + total_orders) // nullif(2 * total_orders, 0)) / 100
                   AS avg_order_value
        FROM (SELECT {group_by}, count(DISTINCT sale_id) AS total_orders, {REVENUE} AS total_revenue,
                     CAST(sum({AMOUNT}) * 100 AS HUGEINT) AS cents
              FROM {sales} GROUP BY 1)"""


def matching_names_sql(conditions: dict[str, str]) -> str:
    """Build an expression for the sorted, comma-separated names whose condition is true."""
    cases = (
        f"CASE WHEN {conditions[name]} THEN '{name}' END" for name in sorted(conditions)
    )
    return f"concat_ws(',', {', '.join(cases)})"


def cast_field_sql(name: str, text_expr: str) -> str:
    """Build an expression that casts a payload field to its type, or null if the cast fails."""
    integer_pattern = r"[+-]?[0-9]+"
    float_pattern = (
        r"(?i)([+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan)"
    )
    cast_rules = {
        "seq": (integer_pattern, "BIGINT"),
        "quantity": (integer_pattern, "INTEGER"),
        "price": (float_pattern, "DOUBLE"),
        "discount": (float_pattern, "DOUBLE"),
    }
    if name not in cast_rules:
        return text_expr
    pattern, sql_type = cast_rules[name]
    return f"""CASE WHEN regexp_full_match(trim({text_expr}), '{pattern}')
                    THEN try_cast(trim({text_expr}) AS {sql_type}) END"""


def coalesce_images_sql(name: str) -> str:
    return f"coalesce(after_image ->> '{name}', before_image ->> '{name}')"


ENVELOPES = f"""(
    SELECT file_no, landed_at, body, doc IS NOT NULL AS is_event, doc ->> 'op' AS op,
           {cast_field_sql("seq", "(doc ->> 'seq')")} AS seq,
           CASE WHEN json_type(doc -> 'before') = 'OBJECT' THEN doc -> 'before' END AS before_image,
           CASE WHEN json_type(doc -> 'after') = 'OBJECT' THEN doc -> 'after' END AS after_image
    FROM (SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT'
                         THEN try_cast(body AS JSON) END AS doc
          FROM landing_files))"""

_FLAT_FIELDS = ", ".join(
    f"{cast_field_sql(n, coalesce_images_sql(n))} AS {n}"
    for n in ("sale_id", *VALUE_COLUMNS)
)

FLAT_EVENTS = rf"""(
    SELECT *, op AS cdc_op, {_FLAT_FIELDS} FROM {ENVELOPES} WHERE regexp_matches(body, '\S'))"""
