from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from millrace.llm import queries
from millrace.llm.mixing import plan_curriculum, round_robin_schedules, training_order
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    collect_records,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import create_df


def compute_redistributed_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets, word_budget = {}, 1.5 * source_sizes.total()
    while True:
        allocations = {
            source: word_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            word_budget -= targets[source]
            del weights[source]


def test_sampled_word_counts_approximate_redistributed_targets(spark, tmp_path):
    rng = random.Random(3)
    sources = ["hot"] * 300 + ["Z", "", "\uff5e", "\U0001f600", None] * 40
    rows = [
        (n, "w\x0b" * rng.randrange(30), None, source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (-1, None, None, "silent"),
        (-2, " ", None, "Z"),
        (-3, "a\u00a0b " * 400, None, "hot"),
    ]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    mixed_df = queries.curriculum_mix(spark, str(tmp_path))
    results_by_id = {row["doc_id"]: row for row in collect_records(mixed_df)}
    assert len(results_by_id) == len(rows) and not uses_python_udf(mixed_df)

    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc_id, text, _, source in rows:
        size = len((text or "").encode().split())
        assert results_by_id[doc_id]["size"] == size and results_by_id[doc_id][
            "taken"
        ] in (0, size, 2 * size)
        source_sizes[source] += size
        sampled_sizes[source] += results_by_id[doc_id]["taken"]
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = compute_redistributed_targets(source_sizes)
    for doc_id, _, _, source in rows:
        assert results_by_id[doc_id]["source_size"] == source_sizes[source]
        assert results_by_id[doc_id]["target"] == pytest.approx(targets[source])
        assert (
            abs(sampled_sizes[source] - targets[source])
            <= max_doc_sizes[source] / 2 + 1e-6
        )


def test_training_order_follows_cumulative_schedule_weights(spark):
    # Duplicate every row so that every sort key within a source has a tie.
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(n, "w", None, "ab"[n % 2]) for n in range(400)] * 2
    )
    docs_df = with_conflicting_columns(docs_df, "size", "position", "turn", "queue")
    plan_df = plan_curriculum(
        docs_df, round_robin_schedules([(2, 0), (0, 0, 4)]), volume=2, max_epochs=2
    )
    ordered_rows = collect_records(training_order(plan_df))
    assert len(ordered_rows) == 1600 and {row["turn"] for row in ordered_rows} == {
        "clash"
    }
    assert [row["position"] for row in ordered_rows] == sorted(
        row["position"] for row in ordered_rows
    )
    for progress in (0.25, 0.5, 0.75, 1):
        cumulative_counts = Counter(
            row["source"] for row in ordered_rows if row["position"] <= progress
        )
        assert cumulative_counts["a"] == pytest.approx(
            800 * (2 * progress - progress**2), abs=1
        )
        assert cumulative_counts["b"] == pytest.approx(
            800 * 4 * max(progress - 0.5, 0) ** 2, abs=1
        )


def test_samples_nothing_for_empty_input_or_null_schedule(spark):
    assert not collect_records(queries.with_curriculum(create_documents_df(spark, [])))
    [row] = collect_records(
        plan_curriculum(create_documents_df(spark, ["w"]), lambda source: lit(None))
    )
    assert (row["target"], row["positions"]) == (0, [])


def test_rejects_too_many_sources(spark):
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, "w", None, "a"), (None, "w", None, "b")]
    )
    with pytest.raises(ValueError, match="more than 1 sources"):
        plan_curriculum(docs_df, round_robin_schedules([(1, 1)]), max_sources=1)
