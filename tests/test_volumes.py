"""Check that merges, reads and replays keep shuffle and write volumes close to the input size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from millrace.feed import Feed
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.landing import read_landing
from millrace.sources.merges import merge_first_seen
from millrace.sources.replay import replay_landing
from millrace.sources.tables import append_part, write_table
from millrace.streaming.silver import silver_table
from tests.support import (
    assert_rows_equal,
    to_row_multiset,
    get_shuffle_bytes_written,
    create_df,
    get_rows_scanned,
    settings,
)

ITEMS_FEED = Feed({"id": "string"}, ("id",))
NUM_KEYS = 4000
TOTAL_KEY_BYTES = NUM_KEYS * 128
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def creates(spark, start_id=0):
    return spark.range(start_id, start_id + NUM_KEYS, numPartitions=1).selectExpr(
        "id AS file_no", "id AS seq", "sha2(string(id), 512) AS id", "'c' AS cdc_op"
    )


def get_data_size_bytes(folder):
    return sum(path.stat().st_size for path in folder.rglob("part-*"))


def test_first_seen_merge_shuffles_existing_and_new_keys_once(
    spark, tmp_path, monkeypatch
):
    table = silver_table(spark, str(tmp_path), ITEMS_FEED).overwrite(creates(spark))
    table.upsert(creates(spark, NUM_KEYS))
    patches = []

    def capture_patch(old, new, mark):
        patches.append(old.unionByName(new, allowMissingColumns=True))
        assert len(patches[0].collect()) == NUM_KEYS + 10

    monkeypatch.setattr(table, "replace", capture_patch)
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            merge_first_seen(table, creates(spark, 2 * NUM_KEYS - 10), ITEMS_FEED)
            == NUM_KEYS
        )
    assert get_shuffle_bytes_written(patches[0]) < 4 * TOTAL_KEY_BYTES
    assert get_rows_scanned(patches[0]) == 2 * NUM_KEYS


def test_hash_lookup_returns_only_current_rows(spark, tmp_path):
    def make_df(*values):
        return create_df(spark, "id string, value int", values)

    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.overwrite(
        make_df(("a", 1), ("a", 1), ("b", 1), ("c", 1), ("d", 1), (None, 1))
    )
    table.upsert(make_df(("b", 2), ("c", 2), (None, 2)))
    table.replace(make_df(("b", 2), ("c", 2)), make_df(("b", 3)))
    lookup_df = make_df(("a", 0), ("a", 0), ("b", 0), ("c", 0), ("e", 0), (None, 0))
    assert_rows_equal(
        table.rows_hashing_like(lookup_df), ("a", 1), ("a", 1), ("b", 3), (None, 2)
    )
    table.offer(make_df(("b", 0), (None, 4)), "value")
    assert_rows_equal(
        table.rows_hashing_like(lookup_df), ("a", 1), ("a", 1), ("b", 3), (None, 4)
    )


def test_read_does_not_shuffle_values_of_latest_patch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["seq"]).overwrite(
        creates(spark).filter("seq < 10")
    )
    table.upsert(creates(spark, 5))
    with settings(spark, NO_BROADCAST_CONF):
        df = table.read()
        assert len(df.collect()) == NUM_KEYS + 5
    assert get_shuffle_bytes_written(df) < TOTAL_KEY_BYTES / 2


def test_replayed_landing_files_are_compressed_and_round_trip(spark, tmp_path):
    files_df = spark.range(0, NUM_KEYS, numPartitions=1).selectExpr(
        "id AS file_no",
        "timestamp_seconds(id) AS landed_at",
        "to_json(struct('c' AS op, struct(id, 'Café' AS shop) AS after)) AS body",
    )
    list(replay_landing(files_df, lit(0), str(tmp_path)))
    assert to_row_multiset(read_landing(spark, str(tmp_path))) == to_row_multiset(
        files_df
    )
    assert (
        get_data_size_bytes(tmp_path)
        < files_df.agg(F.sum(octet_length("body"))).first()[0] / 2
    )


@pytest.mark.parametrize(
    "write",
    [
        write_table,
        lambda df, path: append_part(df, path, "first"),
        lambda df, path: KeyedTable(df.sparkSession, path, ["id"]).overwrite(df),
    ],
    ids=["plain", "appended", "keyed"],
)
def test_writes_are_compressed_unless_session_overrides_codec(spark, tmp_path, write):
    write(creates(spark), str(tmp_path / "default"))
    with settings(spark, {"spark.sql.parquet.compression.codec": "uncompressed"}):
        write(creates(spark), str(tmp_path / "chosen"))
    assert (
        get_data_size_bytes(tmp_path / "default")
        < 0.7 * TOTAL_KEY_BYTES
        < get_data_size_bytes(tmp_path / "chosen")
    )
