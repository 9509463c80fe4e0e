"""Check physical plans for the optimizations that keep jobs fast on large and skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millrace.operators.joins import anti_join, lookup_join
from millrace.operators.merge import upsert
from millrace.operators.quality import validate_suite
from millrace.plans import envelopes, merges, quality, reports
from millrace.plans.inputs import load
from millrace.retail import BRONZE_CHECKS, SALES_FEED
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.merges import merge_first_seen, merge_in_order
from millrace.streaming.silver import silver_table
from tests.support import bronze, change, get_executed_plan, get_rows_scanned, settings

# Disable auto-broadcast and lower AQE thresholds so kilobyte-sized tables trigger skew handling.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(reports.customer_metrics(spark, sample_dir))
    assert "PushedFilters: [In(cdc_op, [c,u])]" in plan
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "sale_id",
        "customer_id",
        "quantity",
        "price",
        "cdc_op",
    ]


def test_latest_changes_use_partial_aggregation_before_single_shuffle(
    spark, sample_dir
):
    post_shuffle, pre_shuffle = get_executed_plan(
        merges.apply_ordered_changes(spark, sample_dir)
    ).split("Exchange")
    assert "partial_max_by" in pre_shuffle and "Window" not in post_shuffle


def test_all_checks_share_one_scan_per_table(spark, sample_dir):
    report_df = validate_suite(load(spark, sample_dir, "bronze_changes"), BRONZE_CHECKS)
    assert get_executed_plan(report_df).count("FileScan") == 1
    assert (
        get_executed_plan(quality.rule_driven_validation(spark, sample_dir)).count(
            "FileScan"
        )
        == 3
    )


@pytest.mark.parametrize(
    "job",
    [
        envelopes.flatten_whole_image,
        envelopes.apply_key_changes,
        envelopes.partial_update_merge,
    ],
)
def test_json_body_is_parsed_once(spark, sample_dir, job):
    assert get_executed_plan(job(spark, sample_dir)).count("from_json(") == 1


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: lookup_join(
            df, lookup_df.drop("payload"), ["key"], "left"
        ),
        lambda df, lookup_df: anti_join(df, lookup_df, ["key"]),
        lambda df, lookup_df: upsert(df, lookup_df, ["key"]),
    ],
    ids=["lookup", "anti", "upsert"],
)
def test_skew_join_optimization_applies_with_aggregated_lookup(spark, join):
    skewed_df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "nullif(if(id % 3 = 0, 0, id), 1) AS key", "md5(CAST(id AS string)) AS payload"
    )
    lookup_df = skewed_df.groupBy("key").agg(F.max("payload").alias("payload"))
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(join(skewed_df, lookup_df))


def test_point_lookup_scans_small_fraction_of_large_table(spark, tmp_path):
    df = spark.range(0, 200_000, numPartitions=2).selectExpr(
        "md5(string(id)) AS key", "id"
    )
    keys_df = spark.sql("SELECT md5('8') AS key")
    table = KeyedTable(spark, str(tmp_path), ["key"]).overwrite(df)
    table.upsert(df.filter("id % 8 = 0"))
    for maybe_compact in (lambda: None, table.compact, lambda: table.compact(["key"])):
        maybe_compact()
        matched_df = table.rows_for(keys_df)
        assert [row.id for row in matched_df.collect()] == [8]
        assert 0 < get_rows_scanned(matched_df) <= 14_000


def test_probe_counts_all_rows_without_widening_scan(spark, tmp_path):
    df = spark.range(0, 50_000, numPartitions=1).selectExpr("nullif(id, 0) AS id")
    table = KeyedTable(spark, str(tmp_path), ["id"]).overwrite(df)
    probe, totals = table.probe(df, col("id") == 8, [count("*")])
    matched_df = table.rows_for(df.filter("id = 8"), probe=probe)
    assert totals == (50_000,) and [row.id for row in matched_df.collect()] == [8]
    assert 0 < get_rows_scanned(matched_df) <= 4000


def test_sales_rollup_avoids_expand_operator(spark, sample_dir):
    assert "Expand" not in get_executed_plan(reports.sales_rollup(spark, sample_dir))


def test_merge_scans_table_once_and_shuffles_only_matched_rows(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["id"]).overwrite(spark.range(1000))
    captured_dfs = []
    monkeypatch.setattr(
        table, "replace", lambda old, new, _: captured_dfs.append(old.union(new))
    )
    table.merge(spark.range(5), lambda old: old.union(spark.range(5)).distinct())

    plan = get_executed_plan(captured_dfs[0])
    assert plan.count("FileScan") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("merge", [merge_in_order, merge_first_seen])
def test_silver_merge_scans_table_once(spark, tmp_path, monkeypatch, merge):
    table = silver_table(spark, str(tmp_path), SALES_FEED)
    table.overwrite(bronze(spark, [change("c", "a", 1)]))
    plans = []

    def capture_plan(old, new, mark):
        plans.append(get_executed_plan(old.unionByName(new, allowMissingColumns=True)))

    monkeypatch.setattr(table, "replace", capture_plan)
    merge(table, bronze(spark, [change("u", "a", 2)], 1), SALES_FEED)
    assert plans[0].count("FileScan") == 1
