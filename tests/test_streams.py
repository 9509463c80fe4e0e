"""Tests for streaming queries across micro-batches, restarts, replays and failures."""

from __future__ import annotations

import os
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, pmod

from millrace.operators.metrics import compute_sales_metrics
from millrace.operators.quality import StreamingQualityGate
from millrace.operators.stamps import stamp_processed
from millrace.plans.inputs import load_active_sales, load
from millrace.retail import BRONZE_CHECKS, SALES_FEED
from millrace.sources.files import ReadLimits
from millrace.sources.replay import replay_table
from millrace.sources.tables import append_part, read_table
from millrace.streaming.batches import (
    AVAILABLE_NOW,
    BatchReport,
    start_micro_batch_query,
)
from millrace.streaming.bronze import stream_bronze
from millrace.streaming.dedup import (
    make_first_seen_handler,
    start_first_seen_filter,
    start_redelivery_filter,
)
from millrace.streaming.gold import (
    IncrementalAggregates,
    read_gold,
    start_running_totals,
)
from millrace.streaming.history import read_history, start_history
from millrace.streaming.hourly import read_hourly_sales, start_hourly_sales
from millrace.streaming.quick_deletes import start_quick_deletes
from millrace.streaming.silver import (
    bootstrap_from_extract,
    read_silver,
    silver_table,
    start_first_seen_merge,
    start_ordered_merge,
)
from millrace.streaming.soft_deletes import read_soft_deleted, start_soft_delete_merge
from tests.support import (
    NOON,
    assert_rows_equal,
    to_row_multiset,
    bronze,
    change,
    files_read,
    remove_last_commit,
    simulate_executor_loss,
)


class StreamHarness:
    """Test harness that feeds a streaming query one batch at a time."""

    def __init__(self, spark, root: Path, start, *args, **options):
        self.spark = spark
        self.root = root
        self.sent = 0
        self.reports = []
        self.source, self.target, self.checkpoint = (
            f"{root}/{name}" for name in ("in", "out", "state")
        )
        paths = self.source, self.target, self.checkpoint
        self.start = partial(start, spark, *paths, SALES_FEED, *args, **options)

    def resume(self):
        query = self.start(trigger=AVAILABLE_NOW, report=self.reports.append)
        query.awaitTermination()
        return query

    def send(self, *changes):
        append_part(
            bronze(self.spark, changes, self.sent), self.source, f"part-{self.sent}"
        )
        self.sent += len(changes) + 1
        return self.resume()

    def replay_last_batch(self):
        """Simulate a crash just before the commit and assert that the replay writes no new files."""
        files_before = set(self.root.rglob("*.parquet"))
        remove_last_commit(self.checkpoint)
        assert self.resume().lastProgress.numInputRows > 0
        assert set(self.root.rglob("*.parquet")) == files_before

    def silver(self, *columns):
        return read_silver(self.spark, self.target, SALES_FEED).select(*columns)


@pytest.fixture
def run_of(spark, tmp_path):
    return partial(StreamHarness, spark, tmp_path)


def at(**offset):
    return {"_ingested_at": NOON + timedelta(**offset)}


def test_ordered_merge_retains_tombstones_across_batches(run_of):
    stream = run_of(start_ordered_merge)
    stream.send(change("d", "a", 5), change("c", "b", 1), change("d", "c", 2))
    stream.send(
        change("u", "a", 4), change("u", "b", 2, quantity=None), change("c", "c", 3)
    )
    stream.replay_last_batch()
    assert_rows_equal(stream.silver("sale_id", "quantity"), ("b", None), ("c", 1))
    assert_rows_equal(
        stream.silver("_source", isnull("_processed_at")).distinct(), ("bronze", False)
    )


def test_only_non_empty_batches_are_processed_and_reported(spark, run_of):
    stream = run_of(start_ordered_merge)
    stream.send()
    stream.send(change("c", "a", 1), change("c", "b", 1))
    assert stream.reports == [BatchReport("silver", 1, 2)]
    assert silver_table(spark, stream.target, SALES_FEED).version() == 1


def test_new_checkpoint_is_not_treated_as_replay(spark, run_of):
    stream = run_of(start_ordered_merge)
    stream.send(change("c", "a", 1))
    checkpoint = f"{stream.root}/new"
    stream.start = partial(
        start_ordered_merge, spark, stream.source, stream.target, checkpoint, SALES_FEED
    )
    stream.send(change("c", "b", 1))
    assert_rows_equal(stream.silver("sale_id"), ("a",), ("b",))


def test_first_seen_merge_drops_subsequent_updates_and_reinserts(run_of):
    stream = run_of(start_first_seen_merge)
    stream.send(
        change("c", "a", None),
        change("c", "b", None),
        change("u", "a", None, quantity=2),
    )
    stream.send(
        change("u", "a", None, quantity=3),
        change("d", "b", None),
        change("c", "b", None),
    )
    assert [(report.rows, report.skipped) for report in stream.reports] == [
        (3, 0),
        (1, 2),
    ]
    stream.replay_last_batch()
    stream.send(change("c", "b", None))
    assert_rows_equal(stream.silver("sale_id", "quantity"), ("a", 2))


@pytest.mark.parametrize("start", [start_first_seen_merge, start_ordered_merge])
def test_merge_counts_and_probes_batch_in_one_pass(run_of, start):
    stream = run_of(start)
    stream.send(change("c", "a", 1))
    batch = change("u", "a", 2, quantity=2), change("c", "b", 1)
    # The other two passes read the batch's keys and its rows.
    assert stream.send(*batch).lastProgress.numInputRows == 3 * len(batch)
    assert_rows_equal(stream.silver("sale_id", "quantity"), ("a", 2), ("b", 1))


@pytest.mark.parametrize(
    ("start", "merged"),
    [
        (start_first_seen_merge, [("a", 2), ("a", 2), ("z", 3), ("z", 3)]),
        (start_ordered_merge, [("a", 2), ("z", 1), ("z", 1)]),
    ],
)
def test_merge_reports_nulls_and_duplicates_as_skipped(spark, run_of, start, merged):
    stream = run_of(start)
    existing_df = bronze(spark, [change("c", key, None) for key in (None, *"aazz")])
    silver_table(spark, stream.target, SALES_FEED).overwrite(existing_df)
    invalid_changes = (
        change("u", None, 1, quantity=9),
        change(None, "a", 9),
        change("r", "z", 9),
    )
    stream.send()
    stream.send(*invalid_changes)
    update = change("u", "a", 1, quantity=2)
    stream.send(update, update, change("u", "z", None, quantity=3), *invalid_changes)
    assert [(report.rows, report.skipped) for report in stream.reports] == [
        (0, 3),
        (2, 4),
    ]
    assert_rows_equal(stream.silver("sale_id", "quantity"), (None, 1), *merged)


def test_quality_gate_fails_before_merging_bad_batch_and_again_on_restart(run_of):
    gate = StreamingQualityGate(BRONZE_CHECKS)
    stream = run_of(start_ordered_merge, before_merge=gate)
    stream.send(change("c", "a", 1))
    with pytest.raises(
        StreamingQueryException, match="quantity_between, price_between"
    ):
        stream.send(change("c", "b", 1), change("u", "a", 2, quantity=0, price=0.5))
    with pytest.raises(StreamingQueryException, match="quantity_between"):
        stream.send(change("c", "c", 1))
    assert gate.refusal.failed == ["quantity_between", "price_between"]
    assert_rows_equal(stream.silver("sale_id", "seq"), ("a", 1))


def test_bootstrap_loads_extract_once_and_ignores_older_changes(spark, run_of):
    stream = run_of(start_ordered_merge)
    bootstrap_from_extract(
        bronze(spark, [change(None, key, 10) for key in "abc"]),
        "seq",
        stream.target,
        SALES_FEED,
    )
    stream.send(change("d", "a", 10), change("c", "gone", 9), change("d", "b", 11))
    bootstrap_from_extract(
        bronze(spark, [change(None, "z", 99)]), "seq", stream.target, SALES_FEED
    )
    stream.send(change("u", "c", 12), change("u", "gone", 10))
    assert_rows_equal(
        stream.silver("sale_id", "seq", "_source"),
        ("a", 10, "extract"),
        ("c", 12, "bronze"),
    )


def test_soft_delete_applies_late_updates_unless_seq_matches_a_delete(spark, run_of):
    stream = run_of(start_soft_delete_merge)
    stream.send(
        change("c", "a", 1),
        change("d", "a", 5),
        change("d", "a", 7),
        change("d", "b", 1),
    )
    stream.send(change("u", "a", 3, quantity=3), change("u", "a", 5, quantity=5))
    stream.replay_last_batch()
    result_df = read_soft_deleted(spark, stream.target, SALES_FEED).select(
        "quantity", "seq", "is_deleted"
    )
    assert_rows_equal(result_df, (3, 7, True), (None, 1, True))


def test_late_change_rewrites_only_the_preceding_history_version(spark, run_of):
    stream = run_of(start_history)
    stream.send(
        change("c", "a", 1),
        change("u", "a", 2),
        change("u", "a", 6),
        change("d", "a", 9),
    )
    stream.send(change("u", "a", 4), change("d", "a", 6))
    stream.replay_last_batch()
    history_df = read_history(spark, stream.target, SALES_FEED).drop(*SALES_FEED.fields)
    assert_rows_equal(history_df, (1, 2, "u"), (2, 4, "u"), (4, 6, "u"), (6, 9, "d"))
    last_patch_df = read_table(spark, f"{stream.target}/patches").filter("_version = 2")
    assert_rows_equal(last_patch_df.select("seq"), (2,), (4,))


def test_running_totals_are_idempotent_and_compact_on_schedule(spark, run_of):
    stream = run_of(start_running_totals, ["customer_id"], compact_every=2)
    stream.send(change("c", "a", 1, quantity=2, price=30.0), change("d", "x", 1))
    stream.send(change("u", "b", 1, price=15.0), change("c", "c", 1, customer_id=None))
    stream.send(change("c", None, 1, customer_id=None))
    stream.replay_last_batch()
    gold_df = read_gold(spark, stream.target, ["customer_id"]).drop("_aggregated_at")
    assert_rows_equal(gold_df, ("C1", 2, 75.0, 37.5), (None, 1, 20.0, 20.0))
    snapshots = Path(stream.target).glob("snapshots/*/*")
    assert sorted(int(path.name.partition(".")[0]) for path in snapshots) == [0, 1, 3]


def make_maintained_totals(spark, stream):
    group_by = {"customer_id": col("customer_id")}
    return IncrementalAggregates(
        spark, stream.target, f"{stream.root}/gold", SALES_FEED, group_by
    )


def read_stored_gold(spark, stream):
    return read_gold(spark, f"{stream.root}/gold", ["customer_id"]).drop(
        "_aggregated_at"
    )


def test_gold_tracks_group_changes_and_deletes_and_recovers_after_crash(spark, run_of):
    stream = run_of(start_ordered_merge)
    aggregates = make_maintained_totals(spark, stream)
    start_with_gold = partial(
        aggregates.start_with_silver, stream.source, stream.checkpoint
    )
    start_with_crash = partial(stream.start, after_merge=lambda: 1 / 0)

    stream.start = start_with_gold
    null_price_sale = change("c", "b", 1, price=None)
    other_sale = change("c", "c", 1, customer_id="C2")
    stream.send(change("c", "a", 1), null_price_sale, other_sale)
    stream.start = start_with_crash
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        stream.send(
            change("u", "a", 2, customer_id=None), change("d", "c", 2, customer_id=None)
        )
    assert_rows_equal(
        read_stored_gold(spark, stream), ("C1", 2, 10.0, 5.0), ("C2", 1, 10.0, 10.0)
    )

    stream.start = start_with_gold
    stream.resume()
    stream.replay_last_batch()
    assert_rows_equal(
        read_stored_gold(spark, stream), ("C1", 1, None, None), (None, 1, 10.0, 10.0)
    )


def test_gold_matches_silver_after_each_out_of_order_batch(spark, run_of, awkward_dir):
    stream = run_of(start_ordered_merge)
    changes_df = load(spark, awkward_dir, "bronze_changes")
    silver = silver_table(spark, stream.target, SALES_FEED).overwrite(
        load_active_sales(spark, awkward_dir)
    )
    stream.start = partial(
        make_maintained_totals(spark, stream).start_with_silver,
        stream.source,
        stream.checkpoint,
    )
    for _ in replay_table(changes_df, pmod(F.hash("file_no"), 3), stream.source):
        stream.resume()
        assert to_row_multiset(read_stored_gold(spark, stream)) == to_row_multiset(
            compute_sales_metrics(stream.silver("*"), ["customer_id"])
        )
        silver.compact()


def test_gold_catches_up_across_multiple_versions_and_untracked_writes(spark, run_of):
    stream = run_of(start_ordered_merge)
    aggregates = make_maintained_totals(spark, stream)
    aggregates.catch_up()
    stream.send(change("c", "a", 1))
    stream.send(change("u", "a", 2, quantity=3))
    aggregates.catch_up()
    assert_rows_equal(read_stored_gold(spark, stream), ("C1", 1, 30.0, 30.0))

    replacement_df = bronze(spark, [change("c", "z", 1, customer_id="C9")])
    silver_table(spark, stream.target, SALES_FEED).overwrite(replacement_df)
    aggregates.catch_up()
    assert_rows_equal(read_stored_gold(spark, stream), ("C9", 1, 10.0, 10.0))

    reassigned_df = stamp_processed(replacement_df.withColumn("customer_id", lit("C8")))
    silver_table(spark, stream.target, SALES_FEED).upsert(reassigned_df)
    aggregates.catch_up()
    assert_rows_equal(read_stored_gold(spark, stream), ("C8", 1, 10.0, 10.0))


def test_catch_up_scans_silver_changes_and_gold_once(spark, run_of):
    stream = run_of(start_ordered_merge)
    aggregates = make_maintained_totals(spark, stream)
    for seq in range(2):
        aggregates.catch_up()
        stream.send(change("u", "a", seq, quantity=seq + 1))
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    with files_read(spark) as scans:
        aggregates.catch_up()
    assert [
        sum(f"/{table}/" in scan for scan in scans) for table in ("out", "gold")
    ] == [1, 1]
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert_rows_equal(read_stored_gold(spark, stream), ("C1", 1, 20.0, 20.0))


def test_gold_handles_null_groups_duplicate_sales_and_noop_batches(spark, run_of):
    stream = run_of(start_ordered_merge)
    anonymous_change = partial(change, customer_id=None)
    existing_rows = [
        anonymous_change("c", "a", None),
        anonymous_change("c", "a", None),
        change("c", None, None),
    ]
    silver_table(spark, stream.target, SALES_FEED).overwrite(
        bronze(spark, existing_rows)
    )
    stream.start = partial(
        make_maintained_totals(spark, stream).start_with_silver,
        stream.source,
        stream.checkpoint,
    )
    stream.send(change("u", "a", 1), change("u", "a", 1), change("d", None, 1))
    stream.send(change("d", "unknown", 1))
    assert_rows_equal(read_stored_gold(spark, stream), ("C1", 1, 20.0, 20.0))
    stream.send(anonymous_change("u", "a", 2, price=None))
    assert_rows_equal(
        read_stored_gold(spark, stream), ("C1", 0, 10.0, None), (None, 1, None, None)
    )


def test_duplicates_extend_dedup_window_and_expired_state_is_evicted(spark, run_of):
    stream = run_of(start_redelivery_filter)
    duplicate = partial(change, "u", "a", 1)
    stream.send(
        duplicate(quantity=0, **at()),
        duplicate(**at(hours=20)),
        change("u", None, 1, quantity=7),
    )
    stream.send(
        duplicate(**at(hours=44)), duplicate(quantity=2, **at(hours=68, microseconds=1))
    )
    stream.replay_last_batch()
    stream.send(change("u", "b", 1, quantity=3, **at(hours=92, microseconds=2)))
    assert_rows_equal(
        read_table(spark, stream.target).select("quantity"), (0,), (7,), (2,), (3,)
    )
    assert_rows_equal(
        read_table(spark, f"{stream.checkpoint}/seen").select("sale_id"), ("b",)
    )


def test_redelivery_filter_keeps_first_occurrence_regardless_of_lateness(spark, run_of):
    stream = run_of(start_redelivery_filter)
    stream.send(change("u", "a", 1, **at(days=9)))
    stream.send(
        change("u", "b", 1, **at()), change("u", "a", 1, **at(days=9, hours=-3))
    )
    assert_rows_equal(
        read_table(spark, stream.target).select("sale_id"), ("a",), ("b",)
    )


def test_first_seen_filter_is_idempotent_on_replay(spark, run_of):
    stream = run_of(start_first_seen_filter, ["sale_id"])
    stream.send(change("c", "a", 1), change("c", "a", 2))
    stream.replay_last_batch()
    stream.send(change("c", "a", 3), change("c", "b", 4))
    assert_rows_equal(read_table(spark, stream.target).select("seq"), (1,), (4,))
    assert_rows_equal(read_table(spark, f"{stream.checkpoint}/seen"), ("a",), ("b",))


def test_stateful_batch_recomputes_deterministically_after_executor_loss(spark, run_of):
    def start(spark, source, target, checkpoint, feed, **options):
        def append_after_executor_loss(batch_df, idempotency_key):
            simulate_executor_loss(spark)
            append_part(batch_df, target, idempotency_key)

        handler = make_first_seen_handler(
            spark, checkpoint, feed, feed.keys, append_after_executor_loss
        )
        return start_micro_batch_query(
            stream_bronze(spark, source, feed), handler, checkpoint, "t", **options
        )

    stream = run_of(start)
    stream.send(change("c", "a", 1), change("c", "a", 2))
    stream.send(change("c", "a", 3), change("c", "b", 4))
    assert_rows_equal(read_table(spark, stream.target).select("seq"), (1,), (4,))


def test_hourly_sales_evaluate_lateness_per_row(spark, run_of):
    stream = run_of(start_hourly_sales, "event_ts")
    stream.send(
        change("c", "future", 1, event_ts="2062-01-01 00:00:00"), change("c", "a", 1)
    )
    on_time = at(hours=2)
    late = at(hours=2, microseconds=1)
    stream.send(
        change("c", "a", 1), change("c", "b", 1, **on_time), change("c", "c", 1, **late)
    )
    stream.replay_last_batch()
    hourly_df = read_hourly_sales(spark, stream.target).drop("hour_start")
    assert_rows_equal(hourly_df, (2, 20.0, 1), (1, 10.0, 0))


def test_quick_deletes_are_paired_once_regardless_of_arrival_order(spark, run_of):
    stream = run_of(start_quick_deletes, [])
    stream.send(
        change("c", "a", 1, **at()),
        change("d", "b", 2, **at()),
        change("c", "c", 1, **at()),
    )
    stream.send(
        change("d", "a", 2, **at(hours=1)),
        change("c", "b", 1, **at(minutes=5)),
        change("d", "c", 2, **at(hours=1, microseconds=1)),
    )
    stream.replay_last_batch()
    stream.send(change("d", "a", 2, **at(hours=1)), change("d", "a", 3, **at(hours=1)))
    assert_rows_equal(
        read_table(spark, stream.target), ("a", 1, 2), ("a", 1, 3), ("b", 1, 2)
    )


def test_quick_deletes_distribute_hot_key_pairs_across_tasks(spark, run_of):
    stream = run_of(start_quick_deletes, [])
    stream.send(*(change("cd"[seq >= 1500], "tab", seq, **at()) for seq in range(1510)))
    rows_per_file = to_row_multiset(
        read_table(spark, stream.target).select("_metadata.file_name")
    )
    assert rows_per_file.total() == 15_000 and max(rows_per_file.values()) < 7500


def test_quick_deletes_scan_earlier_events_once(spark, run_of):
    stream = run_of(start_quick_deletes, ["customer_id"])
    stream.send(change("c", "a", 1), change("d", "b", 2))
    with files_read(spark) as scans:
        stream.send(change("d", "a", 2), change("c", "b", 1))
    assert sum("/events/patches/" in location for location in scans) == 1
    assert_rows_equal(
        read_table(spark, stream.target), ("a", 1, 2, "C1"), ("b", 1, 2, "C1")
    )


def test_quick_deletes_skip_nulls_duplicates_and_empty_batches(spark, run_of):
    stream = run_of(start_quick_deletes, ["customer_id"])
    null_key_changes = change("c", None, 1), change("d", None, 2)
    null_time_changes = change("c", "b", 1, _ingested_at=None), change(
        "d", "b", 2, _ingested_at=None
    )
    stream.send(
        change("c", "a", 1, customer_id=None),
        change("c", "a", 1),
        *null_key_changes,
        *null_time_changes,
    )
    stream.send()
    stream.send(change("u", "a", 2), change("d", "a", None))
    stream.send(
        change("d", "a", 2),
        change("d", "a", 3),
        change("d", "a", 3),
        change("d", "b", 3),
    )
    assert_rows_equal(read_table(spark, stream.target), ("a", 1, 3, None))
    assert [(report.rows, report.skipped) for report in stream.reports] == [
        (3, 1),
        (1, 0),
        (2, 2),
    ]


def test_first_seen_filter_counts_rows_without_extra_scan(run_of):
    stream = run_of(start_first_seen_filter, ["sale_id"])
    changes = change("c", "a", 1), change("c", "a", 1), change("c", None, 1)
    stream.send()
    assert stream.send(*changes).lastProgress.numInputRows == len(changes)
    stream.send(*changes)
    stream.send(*changes, change("c", "b", 1))
    stream.replay_last_batch()
    batch_counts = [(report.rows, report.skipped) for report in stream.reports]
    assert batch_counts == [(2, 1), (0, 3), (1, 3), (0, 4)]


def test_merge_into_plain_parquet_table_preserves_existing_rows(spark, run_of):
    stream = run_of(start_first_seen_merge)
    existing_df = bronze(spark, [change("c", key, None) for key in "aabc"]).drop(
        "file_no", "seq"
    )
    existing_df.write.partitionBy("product_id").parquet(stream.target)
    assert stream.silver("*").count() == 4
    stream.send(change("u", "a", None, quantity=2), change("d", "b", None))
    silver_df = stream.silver("sale_id", "product_id", "quantity")
    assert_rows_equal(silver_df, ("a", "P1", 2), ("a", "P1", 2), ("c", "P1", 1))


def test_running_totals_stream_from_keyed_silver_and_fail_on_delete(spark, run_of):
    stream = run_of(start_ordered_merge)
    paths = stream.target, f"{stream.root}/gold", f"{stream.root}/gold state"
    spark.sql("SELECT 'C9' AS customer_id, 1D AS total_revenue").write.parquet(paths[1])

    def refresh_revenue():
        query = start_running_totals(
            spark, *paths, SALES_FEED, ["customer_id"], trigger=AVAILABLE_NOW
        )
        query.awaitTermination()
        return read_table(spark, paths[1]).select("customer_id", "total_revenue")

    stream.send(change("c", "a", 1, quantity=9))
    stream.send(change("u", "a", 2))
    assert_rows_equal(refresh_revenue(), ("C1", 10.0), ("C9", 1.0))
    stream.send(change("c", "b", 3), change("u", "a", 2))
    silver_table(spark, stream.target, SALES_FEED).compact()
    assert_rows_equal(refresh_revenue(), ("C1", 20.0), ("C9", 1.0))
    assert read_table(spark, stream.target).count() == 2

    stream.send(change("d", "a", 4))
    with pytest.raises(StreamingQueryException, match="updated or deleted"):
        refresh_revenue()


def test_changes_without_a_required_sequence_are_reported_as_skipped(run_of, caplog):
    stream = run_of(start_ordered_merge)
    stream.send(change("c", "a", None), change("c", "b", 1), change("r", "c", 2))
    assert stream.reports == [BatchReport("silver", 0, rows=1, skipped=2)]
    assert "1 changes are skipped for lack of seq" in caplog.text


def test_rate_limited_stream_reads_whole_parts_in_order(spark, run_of):
    stream = run_of(
        start_first_seen_filter, ["sale_id"], intake=ReadLimits(max_files=2)
    )
    for part in range(2):
        part_df = bronze(
            spark, [change("c", key, 1) for key in ("a", str(part)) * 3], 6 * part
        )
        # The first occurrence of each key is in the part's last file.
        append_part(
            part_df.repartitionByRange(3, desc("file_no")), stream.source, str(part)
        )
    stream.resume()
    assert [report.rows + report.skipped for report in stream.reports] == [6, 6]
    assert_rows_equal(
        read_table(spark, stream.target).select("file_no"), (0,), (1,), (7,)
    )


def test_part_with_equal_file_mtimes_is_read_entirely_in_its_first_batch(spark, run_of):
    stream = run_of(
        start_first_seen_filter, ["sale_id"], intake=ReadLimits(max_files=1)
    )
    part_df = bronze(spark, [change("c", key, 1) for key in "abcdefgh"])
    append_part(part_df.repartitionByRange(8, "file_no"), stream.source, "tied")
    for file in Path(stream.source).rglob("*.parquet"):
        os.utime(file, (NOON.timestamp(),) * 2)
    stream.resume()
    assert [(report.batch_id, report.rows) for report in stream.reports] == [(0, 8)]


def test_rate_limited_stream_rereads_same_part_on_replay(run_of):
    batch_sizes = []
    options = {
        "intake": ReadLimits(max_files=9),
        "before_merge": lambda df: batch_sizes.append(df.count()),
    }
    stream = run_of(start_ordered_merge, append=True, **options)
    stream.send(change("c", "a", 1))
    stream.replay_last_batch()
    assert batch_sizes == [1, 1]
