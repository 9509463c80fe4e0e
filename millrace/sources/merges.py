"""Merge a batch into a keyed table, reading and writing only the keys in that batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count_if,
    element_at,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from millrace.feed import ALL_OPS, DELETE, Feed
from millrace.folders import materialize
from millrace.operators.filters import filter_keyed_changes, filter_sequenced_changes
from millrace.operators.joins import lookup_join
from millrace.operators.latest import resolve_by_precedence, latest_changes
from millrace.operators.merge import ACTION, merge_changes, upsert
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.marks import IdempotencyKey
from millrace.sources.slots import KeyPruningFilter

# The ops that the first-seen merge has applied to a row's key, concatenated into one string.
SEEN_OPS_COL = "_seen_ops"

# Callback that receives the accepted changes before they are written.
MergeObserver = Callable[[DataFrame], object]


def is_tombstone(feed: Feed) -> Column:
    """Return whether a stored row is a delete tombstone.

    A delete with no sequence or arrival number wasn't written by a merge, so it is an ordinary row.
    """
    has_ordering = isnotnull(feed.sequence) | isnotnull(feed.arrival or feed.sequence)
    return feed.is_delete() & has_ordering


def merge_into(table: KeyedTable, batch_df: DataFrame, feed: Feed) -> None:
    """Write the result of :func:`merge_changes` to the table, computing the batch only once."""
    batch_df = _add_missing_columns(table, materialize(batch_df))
    table.merge(
        batch_df,
        lambda existing_df: merge_changes(existing_df.drop(ACTION), batch_df, feed),
    )


def upsert_into(table: KeyedTable, source_df: DataFrame) -> None:
    """Write the result of :func:`upsert` to the table, computing the source only once."""
    source_df = _add_missing_columns(table, materialize(source_df))
    table.merge(
        source_df,
        lambda existing_df: upsert(existing_df.drop(ACTION), source_df, table.keys),
    )


def overwrite_keys(table: KeyedTable, changes_df: DataFrame, feed: Feed) -> None:
    """Replace each changed key's rows with its single change, or remove them if it is a delete."""
    changes_df = materialize(filter_keyed_changes(changes_df, feed))
    table.merge(changes_df, lambda existing_df: changes_df.filter(~feed.is_delete()))


def merge_in_order(
    table: KeyedTable,
    batch_df: DataFrame,
    feed: Feed,
    idempotency_key: IdempotencyKey | None = None,
    observer: MergeObserver | None = None,
    probe: KeyPruningFilter | None = None,
) -> None:
    """Keep the highest-precedence change for each key, whether existing or incoming.

    Deletes are retained as tombstones so that an older update can't restore a deleted key.
    """
    if table.has(idempotency_key):
        return
    changes_df = filter_sequenced_changes(batch_df, feed)
    existing_df = table.rows_for(changes_df, probe=probe).hint("rebalance")
    combined_df = existing_df.withColumn("_is_stored", lit(True)).unionByName(
        changes_df, allowMissingColumns=True
    )
    latest_df = resolve_by_precedence(
        combined_df, feed, struct(feed.precedence(), "_is_stored")
    )
    latest_df = latest_df.filter("_is_stored IS NULL").drop("_is_stored")
    if observer:
        observer(latest_df)
    table.replace(
        _get_replaced_rows(existing_df, latest_df, feed), latest_df, idempotency_key
    )


def append_in_order(
    table: KeyedTable,
    batch_df: DataFrame,
    feed: Feed,
    idempotency_key: IdempotencyKey | None = None,
) -> None:
    """Append changes as a merge-on-read alternative to :func:`merge_in_order`.

    The table isn't read, so the cost is independent of its size and replaced rows aren't recorded.
    The feed must require sequences: only then is the result a per-key maximum that can be deferred.
    """
    table.offer(latest_changes(batch_df, feed), feed.precedence_sql(), idempotency_key)


def merge_first_seen(
    table: KeyedTable,
    batch_df: DataFrame,
    feed: Feed,
    idempotency_key: IdempotencyKey | None = None,
    observer: MergeObserver | None = None,
    probe: KeyPruningFilter | None = None,
) -> int:
    """Apply the first-seen change per key and op in arrival order. Return the number applied."""
    if table.has(idempotency_key):
        return 0
    changes_df = filter_keyed_changes(batch_df, feed)
    existing_df = table.rows_hashing_like(changes_df, probe=probe)
    outcomes_df = compute_first_seen_outcomes(
        existing_df.unionByName(_flag_as_new(changes_df), allowMissingColumns=True),
        feed,
    )
    if observer:
        observer(explode_accepted_changes(outcomes_df, feed))
    observation = Observation()
    new_df = build_outcome_rows(
        outcomes_df.observe(observation, F.sum(size("counted")).alias("changes")), feed
    )
    table.replace(
        _get_replaced_rows(existing_df, outcomes_df.filter("stored_rows > 0"), feed),
        new_df,
        idempotency_key,
    )
    return observation.get["changes"] or 0


def compute_first_seen_outcomes(df: DataFrame, feed: Feed) -> DataFrame:
    """Combine existing rows and new changes in one aggregation, keeping keys with accepted changes.

    Returns each key, its accepted changes in order (``counted``), and its prior ops and row counts.
    If there are no existing rows, ``df`` can be plain keyed changes.
    """
    if "_is_new" not in df.columns:
        df = _flag_as_new(df).withColumn(SEEN_OPS_COL, lit(""))
    value_cols = [
        name
        for name in df.columns
        if name not in (*feed.keys, feed.arrival, SEEN_OPS_COL)
    ]
    change = struct(feed.arrival, *(name for name in value_cols if name != "_is_new"))
    seen_ops = coalesce(F.max(SEEN_OPS_COL), lit(""))
    first_change_per_op = (
        when(
            ~seen_ops.contains(op),
            F.min(when(col("_is_new") & (col(feed.op) == op), change)),
        )
        for op in ALL_OPS
    )
    outcomes_df = df.groupBy(*feed.keys).agg(
        sort_array(array_compact(array(*first_change_per_op))).alias("counted"),
        seen_ops.alias("seen"),
        count_if(isnull("_is_new")).alias("stored_rows"),
        count_if(isnull("_is_new") & ~is_tombstone(feed)).alias("live_rows"),
    )
    # Reference every aggregate to prevent column pruning, so all consumers reuse the same shuffle.
    return outcomes_df.filter("size(counted) > 0 AND live_rows <= stored_rows")


def explode_accepted_changes(outcomes_df: DataFrame, feed: Feed) -> DataFrame:
    return outcomes_df.select(*feed.keys, inline("counted"))


def build_outcome_rows(outcomes_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each key's last accepted change, repeated for every live row it overwrites.

    A key with an accepted delete or no live rows produces a single row.
    """
    ops = col(f"counted.{feed.op}")
    num_copies = when(array_contains(ops, DELETE), 1).otherwise(
        greatest("live_rows", lit(1))
    )
    exploded_df = outcomes_df.select(
        *feed.keys,
        element_at("counted", -1).alias("last"),
        concat_ws("", "seen", ops).alias(SEEN_OPS_COL),
        explode(sequence(lit(1), num_copies)),
    )
    return exploded_df.select(*feed.keys, "last.*", SEEN_OPS_COL)


def _add_missing_columns(table: KeyedTable, df: DataFrame) -> DataFrame:
    """Add any table columns that are missing from ``df`` as typed nulls."""
    missing_fields = (field for field in table.schema if field.name not in df.columns)
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def _get_replaced_rows(
    existing_df: DataFrame, changed_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return each existing row whose key is in ``changed_df``, once.

    Avoids a semi join, which Spark would push down to the table, causing a second scan.
    """
    return lookup_join(existing_df, changed_df.select(*feed.keys), feed.keys)


def _flag_as_new(changes_df: DataFrame) -> DataFrame:
    return changes_df.withColumn("_is_new", lit(True))
