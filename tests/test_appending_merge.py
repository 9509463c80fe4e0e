from __future__ import annotations

from dataclasses import replace

import pytest

from millrace.retail import SALES_FEED
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.marks import IdempotencyKey
from millrace.sources.tables import append_part, read_table
from millrace.streaming.batches import AVAILABLE_NOW
from millrace.streaming.gold import IncrementalAggregates, read_gold
from millrace.streaming.silver import read_silver, silver_table, start_appending_merge
from tests.support import (
    assert_rows_equal,
    bronze,
    change,
    remove_last_commit,
    create_df,
)

SCHEMA = "id string, seq int, value string"


def test_offer_merges_by_sequence_and_later_upserts_take_precedence(spark, tmp_path):
    def make_df(*rows):
        return create_df(spark, SCHEMA, rows)

    unchanged_rows = [("twice", None, "old")] * 2 + [(None, None, "old")]
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.overwrite(
        make_df(*unchanged_rows, ("a", None, "x"), ("a", None, "y"), ("b", 5, "stored"))
    )
    first_batch_df = make_df(
        ("a", 1, "first"), ("b", 5, "equal"), ("c", 9, "offered"), ("d", 9, "offered")
    )
    table.offer(first_batch_df, "seq", IdempotencyKey("feed", 0))
    table.offer(make_df(("a", 7, "replayed")), "seq", IdempotencyKey("feed", 0))
    table.upsert(make_df(("c", 2, "upserted"), ("d", 2, "upserted")))
    table.offer(make_df(("a", 1, "equal"), ("b", 4, "late"), ("d", 3, "newer")), "seq")

    merged_rows = [
        ("a", 1, "first"),
        ("b", 5, "stored"),
        ("c", 2, "upserted"),
        ("d", 3, "newer"),
    ]
    assert_rows_equal(read_table(spark, str(tmp_path)), *unchanged_rows, *merged_rows)
    assert_rows_equal(table.rows_for(make_df(("a",), ("b",))), *merged_rows[:2])
    table.compact()
    assert not table.has_patches()
    assert_rows_equal(table.read(), *unchanged_rows, *merged_rows)


def test_streaming_merge_does_not_read_existing_data_files(spark, tmp_path):
    source_path, silver_path, gold_path, checkpoint_path = (
        str(tmp_path / name) for name in "abcd"
    )
    initial_df = bronze(
        spark, [change("c", "kept", 5), change("c", "gone", 1, price=3.0)]
    )
    table = silver_table(spark, silver_path, SALES_FEED).overwrite(initial_df)
    aggregates = IncrementalAggregates(
        spark, silver_path, gold_path, SALES_FEED, ["customer_id"]
    )
    aggregates.catch_up()

    def merge_with_unreadable_files():
        # Temporarily zero out the silver data files so that any attempt to read them fails.
        original_contents = {
            file: file.read_bytes() for file in tmp_path.glob("b/**/*.parquet")
        }
        for file, data in original_contents.items():
            file.write_bytes(bytes(len(data)))
        paths = source_path, silver_path, checkpoint_path
        start_appending_merge(
            spark, *paths, SALES_FEED, trigger=AVAILABLE_NOW
        ).awaitTermination()
        for file, data in original_contents.items():
            file.write_bytes(data)

    append_part(
        bronze(spark, [change("d", "gone", 4), change("c", "new", 6)], 10),
        source_path,
        "one",
    )
    merge_with_unreadable_files()
    append_part(
        bronze(spark, [change("u", "gone", 3), change("u", "kept", 2)], 20),
        source_path,
        "two",
    )
    merge_with_unreadable_files()
    remove_last_commit(checkpoint_path)
    merge_with_unreadable_files()

    assert table.version() == 2
    assert_rows_equal(
        read_silver(spark, silver_path, SALES_FEED).select("sale_id", "seq"),
        ("kept", 5),
        ("new", 6),
    )
    aggregates.catch_up()
    assert_rows_equal(
        read_gold(spark, gold_path, ["customer_id"]).select("total_revenue"), (20.0,)
    )


def test_appending_merge_rejects_feed_without_sequence(spark, tmp_path):
    paths = (str(tmp_path / name) for name in "abc")
    with pytest.raises(ValueError, match="can append"):
        start_appending_merge(
            spark, *paths, replace(SALES_FEED, requires_sequence=False)
        )
