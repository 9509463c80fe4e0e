from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from millrace import Feed
from millrace.folders import materialize, create_scratch_dir
from millrace.operators.extracts import diff_snapshots
from millrace.operators.filters import drop_null_keys, filter_ops, filter_positive
from millrace.operators.latest import compact_log, current_rows, latest_changes
from millrace.operators.merge import (
    DuplicateKeyError,
    apply_ordered_changes,
    merge_changes,
    upsert,
)
from millrace.operators.stamps import (
    with_aggregated_at,
    with_ingested_at,
    stamp_processed,
)
from millrace.plans.inputs import load
from millrace.plans.maintenance import COMPACT_BEFORE
from millrace.retail import SALES_FEED
from millrace.sources.merges import merge_first_seen, merge_in_order, merge_into
from millrace.streaming.silver import read_silver, silver_table
from tests.support import NOON, assert_rows_equal, to_row_multiset, create_df

ITEMS_FEED = Feed({"id": "string", "value": "int"}, keys=("id",))
TABLE_SCHEMA = "id string, value int"
BATCH_SCHEMA = f"{TABLE_SCHEMA}, cdc_op string"

ids = st.sampled_from("abcdefgh")
values = st.none() | st.integers(0, 3)
hypothesis_settings = settings(max_examples=6, deadline=None, database=None)


def test_merge_changes_applies_all_merge_clauses(spark):
    target_rows = [
        (key, 0) for key in ("c", "u", "u", "d", "d", "r", "n", "untouched", None)
    ]
    batch_rows = [
        ("c", 1, "c"),
        ("u", None, "u"),
        ("d", 1, "d"),
        ("r", 1, "r"),
        ("n", 1, None),
    ]
    batch_rows += [(f"new {op}", 1, op) for op in ("c", "u", "d", "r")]
    batch_rows += [(None, 1, "u"), (None, 1, "d")]
    assert_rows_equal(
        merge_changes(
            create_df(spark, TABLE_SCHEMA, target_rows),
            create_df(spark, BATCH_SCHEMA, batch_rows),
            ITEMS_FEED,
        ),
        ("c", 1, "updated"),
        *[("u", None, "updated")] * 2,
        *[(key, 0, "kept") for key in ("r", "n", "untouched", None)],
        *[(key, 1, "inserted") for key in ("new c", "new u", None)],
    )


def test_upsert_never_deletes_rows_or_matches_null_keys(spark):
    target_df = create_df(spark, TABLE_SCHEMA, [("a", 0), ("b", 0), (None, 0)])
    assert_rows_equal(
        upsert(
            target_df, create_df(spark, TABLE_SCHEMA, [("a", 1), (None, 1)]), ["id"]
        ),
        ("a", 1, "updated"),
        ("b", 0, "kept"),
        (None, 0, "kept"),
        (None, 1, "inserted"),
    )


def test_batch_with_duplicate_keys_is_rejected(spark):
    target_df = create_df(spark, TABLE_SCHEMA, [])
    batch_df = create_df(spark, BATCH_SCHEMA, [("a", 1, "c"), ("a", 1, "d")])
    with pytest.raises(DuplicateKeyError, match="'id': 'a'"):
        merge_changes(target_df, batch_df, ITEMS_FEED)
    with pytest.raises(DuplicateKeyError):
        upsert(target_df, batch_df, ["id"])


@hypothesis_settings
@given(
    st.lists(st.tuples(ids, values), min_size=8),
    st.lists(st.tuples(ids, values, st.sampled_from("cud")), min_size=12),
)
def test_merge_first_seen_matches_sequential_merges(spark, target_rows, changes):
    expected, seen = target_rows, set()
    for key, value, op in changes:
        if (key, op) in seen:
            continue
        seen.add((key, op))
        unmatched_rows = [row for row in expected if row[0] != key]
        num_copies = 0 if op == "d" else max(1, len(expected) - len(unmatched_rows))
        expected = unmatched_rows + [(key, value)] * num_copies

    batch_df = create_df(
        spark,
        f"{BATCH_SCHEMA}, file_no bigint",
        [(*row, n) for n, row in enumerate(changes)],
    )
    path = create_scratch_dir(spark, "items")
    table = silver_table(spark, path, ITEMS_FEED).overwrite(
        create_df(spark, TABLE_SCHEMA, target_rows)
    )
    assert merge_first_seen(table, batch_df, ITEMS_FEED) == len(seen)
    assert to_row_multiset(
        read_silver(spark, path, ITEMS_FEED), "id", "value"
    ) == Counter(expected)


@hypothesis_settings
@given(
    st.lists(st.tuples(ids, values, st.sampled_from("cud")), min_size=12), st.randoms()
)
def test_ordered_changes_ignore_arrival_order_and_redelivery(spark, changes, rng):
    expected = {"a": 9, "z": 9}
    for key, value, op in changes:
        expected[key] = value
        if op == "d":
            del expected[key]

    events = [(seq, *row) for seq, row in enumerate(changes)] * 2
    rng.shuffle(events)
    changes_df = create_df(
        spark, ITEMS_FEED.schema(), [(n, *row) for n, row in enumerate(events)]
    )
    target_df = create_df(spark, TABLE_SCHEMA, [("a", 9), ("z", 9)])
    assert_rows_equal(
        apply_ordered_changes(target_df, changes_df, ITEMS_FEED), *expected.items()
    )


def test_optional_sequence_lets_later_arrival_override(spark):
    feed = replace(ITEMS_FEED, requires_sequence=False)
    path = create_scratch_dir(spark, "items")
    changes = [
        (5, "a", 1),
        (None, "b", 1),
        (None, "a", 2),
        (5, "b", 2),
        (5, "a", 1),
        (3, "a", 3),
    ]
    changes_df = create_df(
        spark, ITEMS_FEED.schema(), [(n, *row, "u") for n, row in enumerate(changes)]
    )
    table = silver_table(spark, path, feed).ensure()
    for batch_id in range(3):
        merge_in_order(table, changes_df.filter(f"file_no div 2 = {batch_id}"), feed)
    for result_df in (read_silver(spark, path, feed), current_rows(changes_df, feed)):
        assert_rows_equal(result_df.select("id", "value"), ("a", 2), ("b", 2))


def test_table_merges_accept_batches_without_valid_rows_or_audit_columns(spark):
    table = silver_table(spark, create_scratch_dir(spark, "items"), ITEMS_FEED).ensure()
    noop_batch_df = materialize(
        create_df(spark, ITEMS_FEED.schema(), [(0, 1, "a", 2, "r")])
    )
    assert merge_first_seen(table, noop_batch_df, ITEMS_FEED) == 0
    merge_into(table, create_df(spark, BATCH_SCHEMA, [("a", 1, "c")]), ITEMS_FEED)
    assert merge_first_seen(table, noop_batch_df, ITEMS_FEED) == 0
    merge_in_order(table, noop_batch_df, ITEMS_FEED)
    assert_rows_equal(table.read().select("id", "value"), ("a", 1))


def test_first_arrival_wins_for_conflicting_duplicates(spark):
    changes_df = create_df(
        spark, ITEMS_FEED.schema(), [(2, 5, "a", 2, "d"), (1, 5, "a", 1, "u")]
    )
    assert_rows_equal(current_rows(changes_df, ITEMS_FEED).select("value"), (1,))


@hypothesis_settings
@given(
    st.dictionaries(ids, values, min_size=4), st.dictionaries(ids, values, min_size=4)
)
def test_merging_snapshot_diff_reproduces_new_snapshot(spark, old, new):
    old_df = create_df(spark, TABLE_SCHEMA, old.items())
    new_df = create_df(spark, TABLE_SCHEMA, new.items())
    changes_df = diff_snapshots(new_df, ITEMS_FEED, old_df)
    assert changes_df.count() == len({key for key, _ in old.items() ^ new.items()})
    assert_rows_equal(
        merge_changes(old_df, changes_df, ITEMS_FEED).drop("action"), *new.items()
    )


def test_log_compaction_preserves_latest_changes_and_is_idempotent(spark, awkward_dir):
    changes_df = load(spark, awkward_dir, "bronze_changes")
    compacted_df = compact_log(changes_df, SALES_FEED, COMPACT_BEFORE)
    assert compacted_df.count() < changes_df.count() / 2
    assert to_row_multiset(latest_changes(compacted_df, SALES_FEED)) == to_row_multiset(
        latest_changes(changes_df, SALES_FEED)
    )
    assert to_row_multiset(
        compact_log(compacted_df, SALES_FEED, COMPACT_BEFORE)
    ) == to_row_multiset(compacted_df)


def test_drop_null_keys_keeps_empty_strings(spark):
    df = create_df(spark, TABLE_SCHEMA, [("a", 1), ("", 2), (None, 3)])
    assert_rows_equal(drop_null_keys(df, ["id"]), ("a", 1), ("", 2))


def test_filter_positive_drops_zero_negative_null_and_nan(spark):
    rows = [
        (1, 0.5),
        (0, 9.0),
        (2, -9.0),
        (1, float("nan")),
        (None, 1.0),
        (1, float("inf")),
    ]
    positive_df = filter_positive(
        create_df(spark, "quantity int, price double", rows), ["quantity", "price"]
    )
    assert_rows_equal(positive_df, (1, 0.5), (1, float("inf")))


def test_filter_ops_keeps_only_exact_create_and_update_codes(spark):
    df = create_df(
        spark, "cdc_op string", [(op,) for op in ("c", "u", "d", "C", "u ", None)]
    )
    assert_rows_equal(filter_ops(df, ITEMS_FEED), ("c",), ("u",))


def test_audit_columns_use_provided_timestamp(spark):
    now = lit(NOON)
    df = with_aggregated_at(
        stamp_processed(with_ingested_at(spark.range(1), now), now=now), now
    )
    assert df.columns == [
        "id",
        "_ingested_at",
        "_processed_at",
        "_source",
        "_aggregated_at",
    ]
    assert_rows_equal(df, (0, NOON, NOON, "bronze", NOON))
