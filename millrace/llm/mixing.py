"""Curriculum-based source mixing using only DataFrame operations.

A source's schedule defines its weight at evenly spaced points in training, with linear
interpolation between them. The schedule's total integral sets the source's share of the word
budget, and its integral up to a point sets how many words should be consumed by then. Each source's
documents follow a pseudorandom order that repeats every epoch. A document's position is the point
in training at which its middle word is scheduled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    element_at,
    exists,
    least,
    lit,
    posexplode,
    raise_error,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from millrace.llm.frames import (
    hash_range_bucket,
    get_shuffle_partitions,
    materialise,
    sum_preceding,
    unwrap_struct,
)

Schedule = Callable[[Column], Column]


def round_robin_schedules(schedules: Sequence[Sequence[float]]) -> Schedule:
    """Assign schedules round-robin to sources sorted by code point, with nulls last."""
    choices = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )

    def assign_schedule(source: Column) -> Column:
        source_idx = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return choices[source_idx % len(schedules)]

    return assign_schedule


def plan_curriculum(
    documents: DataFrame,
    schedule: Schedule,
    volume: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    max_sources: int = 1_000_000,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and training ``positions`` in [0, 1].

    ``schedule`` maps the source column to an array of at least two non-negative weights. A budget
    of ``volume`` times the total word count is allocated in proportion to the schedule integrals.
    Each source is capped at ``max_epochs`` times its size, with the excess redistributed to the
    others. Documents are used whole, once per position, so a source deviates from its target by at
    most half a document.

    Null is treated as a separate source. Documents with no words, or whose source has a null or
    zero schedule, get no positions. Duplicate rows are ordered consecutively within their source.
    Existing columns with the output names are overwritten. Texts are never truncated. Empty input
    returns no rows.

    Sources are bucketed by hash range to spread large ones across all tasks. The per-source totals
    are processed in a single task, so more than ``max_sources`` sources raises ``ValueError``.
    """
    word_count = regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
    bucketed = documents.select(
        struct("*").alias("document"),
        "source",
        coalesce(word_count, lit(0)).cast("long").alias("size"),
        xxhash64("doc_id", lit(seed)).alias("turn"),
    ).withColumn(
        "slice", hash_range_bucket(col("turn"), 2 * get_shuffle_partitions(documents))
    )

    buckets = materialise(
        bucketed.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    )
    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    if sources.count() > max_sources:
        raise ValueError(f"found more than {max_sources} sources")
    sources = sources.withColumn(
        "schedule", schedule(col("source")).cast("array<double>")
    )
    buckets = buckets.withColumn("base", sum_preceding("words", ["source"], "slice"))
    buckets = _null_safe_join(
        buckets, _with_targets(sources, volume, max_epochs), "source"
    )

    word_offset = col("base") + sum_preceding("size", ["queue"], "turn", "size")
    joined = _null_safe_join(bucketed, buckets, "source", "slice").withColumn(
        "ahead", word_offset
    )
    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("ahead") + col("size") / 2,
    )
    in_budget = F.filter(
        midpoints, lambda mid: (mid < col("target")) & (col("size") > 0)
    )
    positions = transform(
        in_budget,
        lambda mid: _invert_schedule_integral(mid / col("target") * col("weight")),
    )
    size_columns = {name: col(name) for name in ("size", "source_size", "target")}
    return unwrap_struct(joined, "document", **size_columns, positions=positions)


def training_order(planned: DataFrame) -> DataFrame:
    """Explode the plan into one row per document and ``epoch``, range-sorted by ``position``."""
    exploded = planned.drop("epoch", "position").select(
        "*", posexplode("positions").alias("epoch", "position")
    )
    return exploded.drop("positions").orderBy("position", "doc_id")


def _null_safe_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on ``keys``, wrapped in a ``queue`` struct column so that nulls compare equal."""
    join_key = struct(*keys)
    right = right.withColumn("queue", join_key).drop(*keys)
    return left.withColumn("queue", join_key).join(right, "queue")


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Integrate the schedules and allocate each source's word target by water-filling.

    The level is the number of words per unit of weight. With sources sorted by how early they reach
    their cap, treating any prefix as saturated gives a lower bound on the level: remaining words
    divided by remaining weight. The bound is exact for the correct prefix.
    """
    schedule = col("schedule")
    size = col("source_size")
    weight = col("weight")
    num_segments = F.size(schedule) - 1
    areas = aggregate(
        sequence(lit(1), num_segments),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (schedule[i - 1] + schedule[i]) / (2 * num_segments)
        ),
    )
    is_invalid = (num_segments < 1) | exists(
        schedule, lambda w: w.isNull() | w.isNaN() | (w < 0)
    )
    error = raise_error("a schedule needs two or more weights, none of them negative")
    areas = when(schedule.isNull(), lit([0.0])).when(is_invalid, error).otherwise(areas)
    sources = sources.withColumn("areas", areas).withColumn(
        "weight", element_at("areas", -1)
    )

    global_window = Window.partitionBy()
    cap = size * float(max_epochs)
    sort_keys = (try_divide(size, weight).asc_nulls_last(), "source")
    running_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    words_left = F.sum(size).over(global_window) * volume - sum_preceding(
        cap, [], *sort_keys
    )
    weight_left = (
        F.sum(weight).over(global_window) - F.sum(weight).over(running_window) + weight
    )
    levels = sources.withColumn(
        "level", when(weight > 0, try_divide(words_left, weight_left))
    )
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return levels.withColumn("target", least(cap, level * weight)).drop("level")


def _invert_schedule_integral(area: Column) -> Column:
    """Return the position at which the schedule's integral reaches ``area``.

    Locates the linear segment containing that position and solves a quadratic within it.
    """
    schedule = col("schedule")
    areas = col("areas")
    num_segments = F.size(schedule) - 1
    segment = (
        F.size(F.filter(areas, lambda cumulative_area: cumulative_area < area)) - 1
    )
    residual = (area - areas[segment]) * num_segments
    w_start = schedule[segment]
    w_root = sqrt(
        F.abs(w_start * w_start + 2 * (schedule[segment + 1] - w_start) * residual)
    )
    return (segment + 2 * residual / (w_start + w_root)) / num_segments
