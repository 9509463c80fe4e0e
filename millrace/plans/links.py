"""Jobs that resolve relationships between ids using the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.filters import filter_ops
from millrace.operators.graphs import linked_groups, resolve_renames
from millrace.operators.images import key_changes
from millrace.plans import sql_parts as sql
from millrace.plans.inputs import load_landed_events, load
from millrace.retail import CUSTOMER_ID_PATTERN, SALES_FEED, WALK_IN_CUSTOMER


def rekey_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each former sale id to its final id after any number of key changes."""
    chains = resolve_renames(
        key_changes(load_landed_events(spark, data_dir), SALES_FEED)
    )
    final_sale_id = col("new_key.sale_id").alias("final_sale_id")
    return chains.select("old_key.sale_id", final_sale_id, "hops", "last_seq")


REKEY_CHAIN_RESOLUTION_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT before_image ->> 'sale_id' AS old_id, after_image ->> 'sale_id' AS new_id, seq
        FROM {sql.ENVELOPES} WHERE op = 'u' AND seq IS NOT NULL AND old_id <> new_id
        QUALIFY row_number() OVER (PARTITION BY old_id ORDER BY seq DESC, file_no) = 1),
    walks AS (
        SELECT old_id AS sale_id, new_id AS final_sale_id, 1 AS hops, seq AS last_seq FROM links
        UNION ALL
        SELECT sale_id, new_id, hops + 1, seq
        FROM walks JOIN links ON old_id = final_sale_id AND seq > last_seq)
    SELECT * FROM walks QUALIFY hops = max(hops) OVER (PARTITION BY sale_id)"""


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked by reassigned sales to find duplicate accounts.

    The walk-in account and the empty sale id are excluded because unrelated customers share them.
    """
    customer_id = col("customer_id")
    is_personal_account = customer_id.rlike(CUSTOMER_ID_PATTERN) & (
        customer_id != WALK_IN_CUSTOMER
    )
    changes = filter_ops(load(spark, data_dir, "bronze_changes"), SALES_FEED).filter(
        "sale_id <> ''"
    )
    return linked_groups(changes.filter(is_personal_account), "customer_id", "sale_id")
