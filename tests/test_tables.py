from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from millrace.folders import Folder, discarding_intermediates, create_scratch_dir
from millrace.operators.audits import reconcile
from millrace.operators.clustering import cluster_by, with_file_index
from millrace.operators.extracts import latest_extract
from millrace.operators.merge import upsert
from millrace.plans.audits import silver_resync_changes
from millrace.plans.inputs import load_active_sales, load
from millrace.plans.maintenance import compact_clustered
from millrace.retail import SALES_FEED
from millrace.sources import keyed_table
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.marks import IdempotencyKey
from millrace.sources.merges import overwrite_keys, upsert_into
from millrace.sources.replay import equal_width_buckets, replay_table
from millrace.sources.tables import append_part, read_table, write_table
from tests.support import assert_rows_equal, to_row_multiset, create_df

SCHEMA = "id string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame whose last partition fails after the others have been written."""
    value_col = when(col("id") < 99, 1).otherwise(raise_error("lost")).alias("value")
    return spark.range(0, 100, numPartitions=4).select(
        col("id").cast("string"), value_col
    )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["id"], SCHEMA)


def get_parquet_mtimes(path):
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")}


def test_ensure_creates_empty_table_only_if_missing(spark, tmp_path, table, rows):
    table.ensure()
    reopened = KeyedTable(spark, str(tmp_path), ["id"])
    assert reopened.read().dtypes == [("id", "string"), ("value", "int")]
    assert_rows_equal(reopened.read())
    table.upsert(rows(("a", 1)))
    assert_rows_equal(table.ensure().read(), ("a", 1))


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_patch_replaces_all_rows_for_a_key_without_rewriting_files(
    tmp_path, table, rows
):
    table.overwrite(rows(("a", 0), ("a", 0), ("b", 0), ("c", 0), (None, 0)))
    mtimes_before = get_parquet_mtimes(tmp_path)
    table.upsert(rows(("a", 1), (None, 1)))
    table.replace(rows(("b", 0)), rows(("d", 2)))
    assert_rows_equal(table.read(), ("a", 1), ("c", 0), ("d", 2), (None, 1))
    assert_rows_equal(
        table.rows_for(rows(("a", 9), ("b", 9), (None, 9))), ("a", 1), (None, 1)
    )
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()


def test_incremental_upsert_matches_full_table_upsert(tmp_path, table, rows):
    target_df = rows(("a", 0), ("a", 0), ("b", 0), ("c", 0), (None, 0))
    source_df = rows(("a", 1), ("d", 1), (None, 1))
    table.overwrite(target_df)
    mtimes_before = get_parquet_mtimes(tmp_path)
    upsert_into(table, source_df)
    assert to_row_multiset(table.read()) == to_row_multiset(
        upsert(target_df, source_df, ["id"]), "id", "value"
    )
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    assert set(to_row_multiset(table.changes(0, 1), "id")) == {("a",), ("d",), (None,)}


def test_reconcile_finds_no_differences_after_resync(spark, tmp_path, awkward_dir):
    silver = KeyedTable(spark, str(tmp_path), SALES_FEED.keys).overwrite(
        load_active_sales(spark, awkward_dir)
    )
    overwrite_keys(silver, silver_resync_changes(spark, awkward_dir), SALES_FEED)
    extract_df = latest_extract(
        load(spark, awkward_dir, "source_extracts"), "extract_date"
    )
    assert_rows_equal(reconcile(extract_df, silver.read(), SALES_FEED))


def test_write_lists_only_latest_commits(table, rows, monkeypatch):
    monkeypatch.setattr(keyed_table, "_VERSIONS_PER_SHELF", 2)
    for batch_id in range(5):
        table.overwrite(rows(("a", batch_id)), IdempotencyKey("stream", batch_id))
    listed_paths, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_paths.append(folder.path) or list_names(folder),
    )
    table.merge(
        rows(("a", 0)), lambda existing_df: existing_df, IdempotencyKey("stream", 5)
    )
    assert {Path(path).name for path in listed_paths if Path(path).name.isdigit()} == {
        "0000002"
    }
    assert_rows_equal(table.read(version=1), ("a", 1))


def test_reads_have_snapshot_isolation(table, rows):
    snapshot_df = table.overwrite(rows(("a", 0))).read()
    table.upsert(rows(("a", 1)))
    table.compact()
    table.overwrite(rows(("z", 2)))
    assert_rows_equal(snapshot_df, ("a", 0))
    assert_rows_equal(table.read(version=1), ("a", 1))
    assert_rows_equal(table.read(), ("z", 2))


def test_failed_write_is_not_visible_to_readers(table, rows, failing_rows):
    table.overwrite(rows(("1", 0)))
    for write in (table.upsert, table.overwrite):
        with pytest.raises(SparkRuntimeException):
            write(failing_rows, IdempotencyKey("stream", 0))
    assert_rows_equal(table.read(), ("1", 0))
    table.upsert(rows(("1", 1)), IdempotencyKey("stream", 0))
    assert_rows_equal(table.read(), ("1", 1))


def test_writes_are_idempotent_per_source_even_after_compaction(table, rows):
    table.ensure().upsert(rows(("a", 1)), IdempotencyKey("one", 3))
    table.compact()
    table.upsert(rows(("a", 2)), IdempotencyKey("one", 3))
    table.upsert(rows(("b", 1)), IdempotencyKey("two", 0))
    assert_rows_equal(table.read(), ("a", 1), ("b", 1))


def test_change_feed_returns_removed_and_added_rows_unless_overwritten(table, rows):
    table.overwrite(rows(("a", 0), ("b", 0)))
    table.merge(
        rows(("a", 1)),
        lambda existing_df: existing_df.withColumn("value", col("value") + 5),
    )
    table.compact()
    assert_rows_equal(table.changes(0, 1), ("a", 0, 1, False), ("a", 5, 1, True))
    table.overwrite(rows())
    assert table.changes(0, 2) is None


def test_patches_are_compacted_once_they_exceed_snapshot_size(tmp_path, table, rows):
    table.ensure()
    for n in range(11):
        table.upsert(rows(("a", n), (f"k{n % 2}", n)), IdempotencyKey(f"s{n // 3}", n))
    assert len(list(tmp_path.glob("snapshots/*/0*"))) == 2

    obsolete_paths = table.obsolete_paths(oldest_version=table.version())
    # Of the ten compacted patches, those with a source's latest idempotency key must be retained.
    assert len(obsolete_paths) == 10 - 3
    for path in obsolete_paths:
        shutil.rmtree(path)
    assert_rows_equal(table.read(), ("a", 10), ("k0", 10), ("k1", 9))
    assert table.position("s0") == 2


def test_append_part_is_idempotent_and_atomic(spark, tmp_path, rows, failing_rows):
    path = str(tmp_path)
    assert append_part(rows(("a", 1)), path, "first")
    assert not append_part(rows(("a", 2)), path, "first")
    with pytest.raises(SparkRuntimeException):
        append_part(failing_rows, path, "second")
    append_part(rows(("b", 1)).withColumn("more", lit(True)), path, "second")
    assert_rows_equal(read_table(spark, path), ("a", 1, None), ("b", 1, True))


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path, rows):
    write_table(rows(("a", 1)), f"{tmp_path}/table")
    with pytest.raises(FileExistsError):
        write_table(rows(("a", 2)), f"{tmp_path}/table")
    assert_rows_equal(read_table(spark, f"{tmp_path}/table"), ("a", 1))


def test_folder_lists_visible_names_under_path_with_special_characters(spark, tmp_path):
    root = tmp_path / "a, b" / "ü"
    for name in ("x,y", "_hidden", "z"):
        (root / name).mkdir(parents=True)
    assert Folder.at(spark, root).names() == ["x,y", "z"]


def test_scratch_dirs_are_created_under_checkpoint_dir(spark):
    assert Path(create_scratch_dir(spark, "test")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cleanup_deletes_only_intermediates_in_its_own_scope(spark):
    paths = [create_scratch_dir(spark, "earlier")]
    with discarding_intermediates():
        with discarding_intermediates():
            paths += [
                create_scratch_dir(spark, "step"),
                create_scratch_dir(spark, "part"),
            ]
        paths.append(create_scratch_dir(spark, "result"))
    assert [Path(path).exists() for path in paths] == [True, False, False, True]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "test")


def test_replay_delivers_all_rows_in_order(spark, tmp_path):
    numbers_df = create_df(
        spark, "n bigint", [(n,) for n in (2**63 - 1, 0, 1, -(2**63))]
    )
    snapshots = [
        sorted(n for [n] in read_table(spark, f"{tmp_path}/in", "n bigint").collect())
        for _ in replay_table(
            numbers_df, equal_width_buckets(numbers_df, "n", 3), f"{tmp_path}/in"
        )
    ]
    assert snapshots == [[-(2**63)], [-(2**63), 0, 1], [-(2**63), 0, 1, 2**63 - 1]]


def test_compacted_files_cover_ascending_ranges(spark, data_dir):
    file_customers = to_row_multiset(
        compact_clustered(spark, data_dir), "file_index", "customer_id"
    )
    sorted_rows = sorted(
        (index, customer is not None, customer or "")
        for index, customer in file_customers
    )
    file_indexes = {index for index, *_ in sorted_rows}
    assert file_indexes == set(range(len(file_indexes))) and len(file_indexes) <= 8
    assert [row[1:] for row in sorted_rows] == sorted(row[1:] for row in sorted_rows)


def test_file_index_orders_task_ids_numerically_beyond_five_digits(spark, tmp_path):
    for task_id in (100_000, 20_000):
        pq.write_table(
            pa.table({"task": [task_id]}), tmp_path / f"part-{task_id}-c000.parquet"
        )
    assert_rows_equal(
        with_file_index(spark.read.parquet(str(tmp_path))), (20_000, 0), (100_000, 1)
    )


def test_clustering_distributes_identical_hot_key_rows_across_files(spark, tmp_path):
    skewed_df = spark.range(0, 8000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 4000, id) AS value"
    )
    clustered_df = cluster_by(skewed_df, ["value"], row_count=8000, rows_per_file=1000)
    written_df = write_table(clustered_df, f"{tmp_path}/table")
    row_counts = to_row_multiset(with_file_index(written_df), "file_index")
    assert (
        len(row_counts) == 8
        and sum(row_counts.values()) == 8000
        and max(row_counts.values()) < 1500
    )


def test_replace_where_affects_only_matching_keys_and_is_idempotent(
    tmp_path, table, rows
):
    table.overwrite(rows(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    mtimes_before = get_parquet_mtimes(tmp_path)
    for _ in range(2):
        table.replace_where(
            col("id").between("b", "d"), rows(*((key, 2) for key in "acde"))
        )
        assert_rows_equal(table.read(), ("a", 1), ("c", 2), ("d", 2), (None, 1))
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
