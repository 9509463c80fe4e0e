"""End-to-end tests of the medallion pipeline on a landing directory of plain JSON files."""

from __future__ import annotations

import json
import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millrace import Feed
from millrace.cli import main
from millrace.operators.metrics import MeasureColumns
from millrace.operators.quality import QualityError
from millrace.plans.medallion import FULL_REFRESH_SQL, medallion_continuous_run
from millrace.retail import (
    BRONZE_CHECKS,
    SALES_FEED,
    daily_grouping,
    normalization_exprs,
)
from millrace.sources.files import ReadLimits
from millrace.sources.landing import read_landing
from millrace.sources.publish import publish_changes
from millrace.sources.tables import read_table
from millrace.streaming.batches import AVAILABLE_NOW, BatchReport, wait_until_idle
from millrace.streaming.bronze import start_bronze_ingest, start_screened_ingest
from millrace.streaming.medallion import MedallionPipeline, Triggers
from millrace.streaming.silver import silver_table
from tests.support import (
    assert_rows_equal,
    to_row_multiset,
    bronze,
    change,
    remove_last_commit,
    run_sql,
)

FAST_TRIGGERS = Triggers.all("100 milliseconds")


def make_cdc_event(op, sale_id, seq=None, **overrides):
    image = {
        name: change(op, sale_id, seq)[name] for name in SALES_FEED.fields
    } | overrides
    return json.dumps({"op": op, "before" if op == "d" else "after": image, "seq": seq})


def write_landing_files(landing_dir, *payloads):
    """Write one file per payload, with mtimes one second apart and names in reverse order."""
    landing_dir = Path(landing_dir)
    landing_dir.mkdir(exist_ok=True)
    for index, payload in enumerate(payloads, len(list(landing_dir.iterdir()))):
        temp_file = landing_dir / f".{index}"
        temp_file.write_text(payload)
        os.utime(temp_file, (1_000_000 + index,) * 2)
        temp_file.rename(landing_dir / f"event-{999 - index}.json")


def list_parquet_files(root):
    return set(Path(root).rglob("*.parquet"))


def totals(pipeline):
    return pipeline.gold().select("customer_id", "total_orders", "total_revenue")


@pytest.fixture
def chain(spark, tmp_path):
    return MedallionPipeline(spark, str(tmp_path), SALES_FEED, ["customer_id"])


def test_files_are_ingested_once_and_schema_evolution_preserves_rows(spark, tmp_path):
    landing_path, bronze_path, checkpoint_path = paths = [
        f"{tmp_path}/{name}" for name in ("in", "out", "state")
    ]

    def ingest(feed):
        start_bronze_ingest(
            spark, *paths, feed, trigger=AVAILABLE_NOW
        ).awaitTermination()

    write_landing_files(
        landing_path, make_cdc_event("c", "a", channel="web"), "", "not JSON"
    )
    ingest(SALES_FEED)
    remove_last_commit(checkpoint_path)
    write_landing_files(landing_path, make_cdc_event("c", "b", channel="app"))
    ingest(SALES_FEED.widened(channel="string"))

    bronze_df = read_table(spark, bronze_path).orderBy("file_no")
    channels = bronze_df.select("sale_id", "channel").collect()
    assert channels == [("a", None), (None, None), ("b", "app")]
    assert sorted(to_row_multiset(bronze_df, "_ingested_at").values()) == [1, 2]


def test_backlog_is_ingested_in_bounded_batches(spark, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("in", "out", "state")]
    reports = []
    write_landing_files(paths[0], *(make_cdc_event("c", key) for key in "abc"))
    options = {
        "intake": ReadLimits(max_files=2),
        "trigger": AVAILABLE_NOW,
        "report": reports.append,
    }
    start_bronze_ingest(spark, *paths, SALES_FEED, **options).awaitTermination()
    assert reports == [BatchReport("bronze", 0, 2), BatchReport("bronze", 1, 1)]


def test_crash_between_dead_letter_and_bronze_writes_creates_no_duplicates(
    spark, tmp_path
):
    landing_path, bronze_path, dead_letter_path, checkpoint_path = paths = [
        f"{tmp_path}/{name}" for name in "abcd"
    ]
    write_landing_files(
        landing_path,
        make_cdc_event("c", "a", 1),
        make_cdc_event("c", "b", 2, quantity="two"),
    )
    start_screened_ingest(
        spark, *paths, SALES_FEED, trigger=AVAILABLE_NOW
    ).awaitTermination()

    [part_dir] = Path(bronze_path).iterdir()
    part_dir.rename(part_dir.with_name("_staging"))
    remove_last_commit(checkpoint_path)
    start_screened_ingest(
        spark, *paths, SALES_FEED, trigger=AVAILABLE_NOW
    ).awaitTermination()
    assert_rows_equal(read_table(spark, bronze_path).select("sale_id"), ("a",))
    assert_rows_equal(
        read_table(spark, dead_letter_path).select("reason"), ("bad_number",)
    )


def test_each_landing_file_is_accepted_or_rejected_once(spark, tmp_path):
    landing_path, bronze_path, dead_letter_path, _ = paths = [
        f"{tmp_path}/{name} é" for name in "abcd"
    ]
    multiline_json = json.dumps(json.loads(make_cdc_event("c", "a", 1)), indent=2)
    malformed_json = make_cdc_event("c", "b", 2) + ',"x":1'
    write_landing_files(landing_path, multiline_json, "", " \n", malformed_json)
    Path(landing_path, "more.jsonl").write_text(
        "".join(f"{make_cdc_event('u', 'z', n)}\n" for n in (7, 5, 6))
    )
    start_screened_ingest(
        spark, *paths, SALES_FEED, trigger=AVAILABLE_NOW
    ).awaitTermination()
    assert [
        row.seq for row in read_table(spark, bronze_path).orderBy("file_no").collect()
    ] == [1, 7, 5, 6]
    rejected = (
        read_table(spark, dead_letter_path).orderBy("file_no").drop("file_no").collect()
    )
    assert rejected == [("blank", ""), ("blank", " \n"), ("malformed", malformed_json)]


def test_files_with_same_mtime_get_distinct_file_numbers(spark, tmp_path):
    for index in range(3000):
        (file := tmp_path / f"{index}.json").write_text("{}")
        os.utime(file, (1_000_000, 1_000_000))
    # Allow one hash collision: it occurs in about 1 in 240 runs, and more than one is very rare.
    assert len(to_row_multiset(read_landing(spark, str(tmp_path)), "file_no")) >= 2999


@pytest.mark.parametrize(
    "options, quantity",
    [({}, 3), ({"feed": SALES_FEED.by_arrival()}, 39), ({"first_seen": True}, 0)],
    ids=["sequence", "arrival", "first seen"],
)
def test_published_changes_preserve_arrival_order(spark, chain, options, quantity):
    changes_df = bronze(
        spark,
        [change("u", "a", 9 if 3 <= n < 30 else 1, quantity=n) for n in range(40)],
    )
    chain = replace(chain, **options)
    publish_changes(
        changes_df.repartition(3, "file_no"),
        chain.landing_path,
        f"{chain.base}/aside",
        SALES_FEED,
    )
    chain.run_once()
    assert_rows_equal(chain.silver().select("quantity"), (quantity,))


def test_checks_first_seen_merge_and_daily_running_gold_work_without_sequence(chain):
    reports = []
    options = {"first_seen": True, "checks": BRONZE_CHECKS, "running_gold": True}
    chain = replace(chain, by=daily_grouping(), **options, report=reports.append)
    write_landing_files(
        chain.landing_path,
        make_cdc_event("c", "a", quantity=0),
        make_cdc_event("c", "a"),
        make_cdc_event("c", "a"),
    )
    with pytest.raises(StreamingQueryException, match="quantity_between"):
        chain.run_once()

    chain = replace(chain, quarantining=True)
    chain.run_once()
    assert BatchReport("silver", 0, rows=1, skipped=1, quarantined=1) in reports
    chain.full_refresh()
    write_landing_files(
        chain.landing_path,
        make_cdc_event("u", "a", quantity=2),
        make_cdc_event("d", "a"),
    )
    chain.run_once()
    assert_rows_equal(
        chain.gold().drop("_aggregated_at"), (date(2026, 5, 1), 1, 30.0, 30.0)
    )
    assert_rows_equal(
        chain.quarantine().read().select("failed_checks"), ("quantity_between",)
    )
    assert_rows_equal(chain.silver())


def test_replay_leaves_only_invalid_rows_in_quarantine(spark, chain):
    chain = replace(chain, checks=BRONZE_CHECKS, quarantining=True)
    fixable_events = make_cdc_event("u", "a", 1, customer_id="c2"), make_cdc_event(
        "c", "b", 1, customer_id=" c3 "
    )
    write_landing_files(
        chain.landing_path,
        make_cdc_event("u", "a", 2),
        *fixable_events,
        make_cdc_event("c", "z", 1, customer_id=" guest"),
    )
    chain.run_once()
    silver = silver_table(spark, chain.path("silver"), SALES_FEED)
    for _ in range(2):
        chain.quarantine().replay(normalization_exprs(), silver)
    chain.run_once()
    assert_rows_equal(totals(chain), ("C1", 1, 10.0), ("C3", 1, 10.0))
    assert_rows_equal(chain.quarantine().read().select("customer_id"), (" guest",))


def test_running_streams_ingest_new_files_and_restart_is_noop(spark, chain):
    with chain.running(FAST_TRIGGERS) as streams:
        write_landing_files(
            chain.landing_path, make_cdc_event("c", "a", 1), make_cdc_event("c", "b", 2)
        )
        wait_until_idle(streams)
        assert_rows_equal(totals(chain), ("C1", 2, 20.0))
        write_landing_files(
            chain.landing_path,
            make_cdc_event("u", "a", 3, customer_id="C2"),
            make_cdc_event("d", "b", 4),
        )
        wait_until_idle(streams)
    assert not spark.streams.active
    assert_rows_equal(totals(chain), ("C2", 1, 10.0))

    files_before_restart = list_parquet_files(chain.base)
    chain.run_once()
    assert list_parquet_files(chain.base) == files_before_restart


def test_failed_quality_check_aborts_streams_and_full_refresh(spark, chain):
    write_landing_files(
        chain.landing_path, make_cdc_event("c", "a", 1, customer_id="guest")
    )
    with pytest.raises(StreamingQueryException, match="customer_id_regex"):
        with replace(chain, checks=BRONZE_CHECKS).running(FAST_TRIGGERS) as streams:
            wait_until_idle(streams)
    assert not spark.streams.active
    with pytest.raises(QualityError, match="customer_id_regex"):
        replace(chain, checks=BRONZE_CHECKS).full_refresh()
    assert (chain.bronze().count(), chain.silver().count()) == (1, 0)


@pytest.mark.parametrize("first_seen, revenue", [(True, 20.0), (False, 30.0)])
def test_full_refresh_overwrites_tables_and_streams_resume(chain, first_seen, revenue):
    chain = replace(chain, first_seen=first_seen)
    previous_pipeline = replace(chain, landing=f"{chain.base}/elsewhere")
    write_landing_files(
        previous_pipeline.landing_path, make_cdc_event("c", "old", 1, customer_id="C9")
    )
    previous_pipeline.full_refresh()

    write_landing_files(
        chain.landing_path,
        make_cdc_event("u", "a", 2, quantity=2),
        make_cdc_event("u", "a", 3, quantity=3),
    )
    landing_files = sorted(Path(chain.landing_path).iterdir())
    chain.full_refresh()
    assert_rows_equal(totals(chain), ("C1", 1, revenue))
    assert sorted(Path(chain.landing_path).iterdir()) == landing_files

    write_landing_files(
        chain.landing_path,
        make_cdc_event("c", "b", 4),
        make_cdc_event("u", "a", 1, quantity=9),
    )
    reports = []
    replace(chain, report=reports.append).run_once()
    assert BatchReport("silver", 0, *((1, 1) if first_seen else (2, 0))) in reports
    assert chain.bronze().count() == 4
    assert_rows_equal(totals(chain), ("C1", 2, revenue + 10))


@pytest.mark.parametrize(
    "feed", [SALES_FEED, SALES_FEED.by_arrival()], ids=["default", "by arrival"]
)
def test_latest_file_wins_without_sequence_numbers(chain, feed):
    chain = replace(chain, feed=feed)
    write_landing_files(
        chain.landing_path,
        make_cdc_event("c", "a"),
        make_cdc_event("u", "a", quantity=2),
        make_cdc_event("d", "b"),
    )
    chain.run_once()
    write_landing_files(
        chain.landing_path,
        make_cdc_event("u", "a", quantity=3),
        make_cdc_event("c", "b"),
    )
    chain.run_once()
    assert_rows_equal(totals(chain), ("C1", 2, 40.0))


def test_pipeline_supports_custom_schema(spark, tmp_path):
    trips_feed = Feed(
        {"trip": "bigint", "city": "string", "km": "int", "rate": "double"}, ("trip",)
    )
    pipeline = MedallionPipeline(
        spark, str(tmp_path), trips_feed, ["city"], MeasureColumns("trip", "km", "rate")
    )
    images = (
        {"trip": trip, "city": "Oslo", "km": 4, "rate": 1.25} for trip in (1, 2, 2)
    )
    write_landing_files(
        pipeline.landing_path,
        *(json.dumps({"op": "c", "after": image, "seq": 1}) for image in images),
    )
    pipeline.run_once()
    assert_rows_equal(pipeline.gold().drop("_aggregated_at"), ("Oslo", 2, 10.0, 5.0))
    with pytest.raises(ValueError, match="one key"):
        replace(pipeline, measures=MeasureColumns("city", "km", "rate")).run_once()


def test_default_trigger_intervals():
    assert Triggers() == ("10 seconds", "10 seconds", "30 seconds")


def test_continuous_run_populates_gold_using_triggers(spark, awkward_dir, monkeypatch):
    monkeypatch.delattr(MedallionPipeline, "run_once")
    reports = medallion_continuous_run(spark, awkward_dir, FAST_TRIGGERS).collect()
    by_layer = {
        layer: [r for r in reports if r.layer == layer] for layer in Triggers._fields
    }
    assert all(
        sorted(r.batch_id for r in batches) == [0, 1] for batches in by_layer.values()
    )
    assert (
        sum(r.batch_rows for r in by_layer["bronze"])
        == by_layer["bronze"][0].table_rows
    )
    assert (
        by_layer["gold"][0].table_rows
        == run_sql(awkward_dir, FULL_REFRESH_SQL).num_rows
    )


def test_continuous_run_on_empty_input_terminates_without_reports(spark, empty_dir):
    assert_rows_equal(medallion_continuous_run(spark, empty_dir))


def test_cli_runs_pipeline_end_to_end(spark, tmp_path, capsys):
    base_path, table_path, changes_path = (
        f"{tmp_path}/{name}" for name in ("base", "table", "changes")
    )
    bronze(spark, [change(None, "a", 1), change(None, "b", 1)]).write.parquet(
        table_path
    )
    bronze(spark, [change("u", "a", 2, price=0.25)]).write.parquet(changes_path)

    assert main(["publish-table", base_path, table_path, "--position", "seq"]) == 0
    assert main(["refresh", base_path]) == 0
    assert main(["validate", base_path]) == 0
    assert main(["publish-changes", base_path, changes_path]) == 0
    assert main(["run", base_path, "--once"]) == 0
    assert main(["validate", base_path]) == 1
    assert main(["show", base_path, "gold"]) == 0
    assert "10.25" in capsys.readouterr().out


def test_cli_lists_and_runs_jobs(spark, tmp_path, sample_dir, capsys):
    assert main(["jobs"]) == 0
    assert "top_customers" in capsys.readouterr().out
    assert (
        main(["job", "top_customers", sample_dir, "--output", f"{tmp_path}/top"]) == 0
    )
    assert read_table(spark, f"{tmp_path}/top").count() == 100
