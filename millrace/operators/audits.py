"""Reconciliation checks between layers that detect lost, duplicate and stale changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from millrace.feed import ALL_OPS, CREATE, DELETE, UPDATE, Feed
from millrace.functions.conditions import (
    is_distinct_from,
    first_matching_label,
    concat_matching_labels,
)
from millrace.operators.filters import (
    drop_null_keys,
    filter_ops,
    filter_keyed_changes,
    filter_sequenced_changes,
)
from millrace.operators.history import change_timelines, row_state
from millrace.operators.metrics import compute_sales_metrics
from millrace.operators.timelines import last_before


def find_lifecycle_anomalies(log: DataFrame, table: DataFrame, feed: Feed) -> DataFrame:
    """Find changes that are invalid for their key's state, using ``table`` as the initial state."""
    feed = feed.narrowed()
    changes = filter_sequenced_changes(log, feed).select(*feed.columns)
    # Seed each existing key's timeline with a create whose null sequence sorts first.
    existing = drop_null_keys(filter_ops(table, feed), feed.keys)
    existing = existing.select(*feed.keys, lit(CREATE).alias(feed.op))
    timelines = change_timelines(
        changes.unionByName(existing, allowMissingColumns=True),
        feed,
        log.count() + table.count(),
    )
    previous = last_before(struct(feed.sequence, feed.is_delete().alias("is_delete")))

    op = col(feed.op)
    is_unknown = isnull("previous")
    is_deleted = col("previous.is_delete")
    anomalies = {
        "create_of_live": (op == CREATE) & ~is_deleted,
        "update_of_unknown": (op == UPDATE) & is_unknown,
        "delete_of_unknown": (op == DELETE) & is_unknown,
        "update_of_deleted": (op == UPDATE) & is_deleted,
        "delete_of_deleted": (op == DELETE) & is_deleted,
    }
    labelled = timelines.scan(previous=previous).rows.select(
        *feed.keys,
        feed.sequence,
        first_matching_label(anomalies).alias("anomaly"),
        col(f"previous.{feed.sequence}").alias("previous_seq"),
    )
    return labelled.filter("anomaly IS NOT NULL")


def find_first_seen_losses(log: DataFrame, feed: Feed) -> DataFrame:
    """Find keys whose final state would be wrong if only the first change per op were kept.

    The status is 'lost' (wrongly deleted), 'ghost' (wrongly present) or 'stale' (wrong values).
    """
    change = struct(feed.arrival, row_state(feed).alias("state"))
    first_per_op = (F.min(when(col(feed.op) == op, change)) for op in ALL_OPS)
    latest = max_by(change, when(isnotnull(feed.sequence), feed.precedence()))
    grouped = filter_keyed_changes(log, feed).groupBy(*feed.keys)
    states = grouped.agg(
        greatest(*first_per_op).alias("first_seen"), latest.alias("ordered")
    )
    first_seen = col("first_seen.state")
    ordered = col("ordered.state")
    status = first_matching_label(
        {"lost": isnull(first_seen), "ghost": isnull(ordered)}
    )
    return states.filter(is_distinct_from(first_seen, ordered)).select(
        *feed.keys,
        status.otherwise("stale").alias("status"),
        col(f"first_seen.{feed.arrival}").alias(f"first_seen_{feed.arrival}"),
        col(f"ordered.{feed.arrival}").alias(f"ordered_{feed.arrival}"),
    )


def find_conflicting_duplicates(log: DataFrame, feed: Feed) -> DataFrame:
    """Find changes with conflicting duplicates, where a merge's result depends on the copy kept."""
    compare_cols = [*feed.values, feed.op]
    # Wrap each value in a struct so that min and max don't skip nulls.
    conflicts = {
        name: F.min(struct(name)) != F.max(struct(name)) for name in compare_cols
    }
    grouped = filter_sequenced_changes(log, feed).groupBy(*feed.keys, feed.sequence)
    return grouped.agg(
        count("*").alias("copies"),
        F.min(feed.arrival).alias(f"first_{feed.arrival}"),
        concat_matching_labels(conflicts).alias("differing_fields"),
    ).filter("differing_fields <> ''")


def reconcile(extract: DataFrame, table: DataFrame, feed: Feed) -> DataFrame:
    """Return the keys whose rows differ between a table and a full extract of its source.

    Uses a union and an aggregation instead of a join, so heavily duplicated keys don't cause
    skew.
    """
    values = struct(*feed.values)
    expected = extract.select(*feed.keys, values.alias("expected"))
    stored = drop_null_keys(table, feed.keys).select(*feed.keys, values.alias("stored"))
    comparison = (
        expected.unionByName(stored, allowMissingColumns=True)
        .groupBy(*feed.keys)
        .agg(
            F.max("expected").alias("expected"),
            F.max("stored").alias("stored"),
            count("stored").alias("stored_rows"),
        )
    )
    statuses = {
        "missing": isnull("stored"),
        "extra": isnull("expected"),
        "repeated": col("stored_rows") > 1,
        "different": is_distinct_from(col("expected"), col("stored")),
    }
    mismatches = {
        n: is_distinct_from(col(f"expected.{n}"), col(f"stored.{n}"))
        for n in feed.values
    }
    differing_fields = when(
        col("status") == "different", concat_matching_labels(mismatches)
    )
    return (
        comparison.withColumn("status", first_matching_label(statuses))
        .filter("status IS NOT NULL")
        .select(
            *feed.keys,
            "status",
            "stored_rows",
            differing_fields.alias("differing_fields"),
        )
    )


def totals_drift(
    gold: DataFrame, sales: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compare each group's stored totals with totals recomputed from sales and add a ``status``."""
    totals = struct("total_orders", "total_revenue")
    stored = gold.select(*group_cols, totals.alias("stored"))
    recomputed = compute_sales_metrics(sales, group_cols).select(
        *group_cols, totals.alias("fresh")
    )
    comparison = (
        stored.unionByName(recomputed, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            count("stored").alias("gold_rows"),
            when(count("stored") == 1, F.max("stored")).alias("stored"),
            F.max("fresh").alias("fresh"),
        )
    )
    orders_differ = is_distinct_from(
        col("stored.total_orders"), col("fresh.total_orders")
    )
    revenues_differ = is_distinct_from(
        F.round("stored.total_revenue", 2), col("fresh.total_revenue")
    )
    statuses = {
        "missing": col("gold_rows") == 0,
        "orphaned": isnull("fresh"),
        "repeated": col("gold_rows") > 1,
        "drifted": orders_differ | revenues_differ,
    }
    return comparison.select(
        *group_cols,
        first_matching_label(statuses).otherwise("ok").alias("status"),
        "gold_rows",
        col("stored.total_orders").alias("stored_orders"),
        col("stored.total_revenue").alias("stored_revenue"),
        coalesce("fresh.total_orders", lit(0)).alias("total_orders"),
        "fresh.total_revenue",
    )
