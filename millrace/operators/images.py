"""Operators on the before and after images of parsed CDC envelopes, which flattening discards."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    map_contains_key,
    map_entries,
    map_from_arrays,
    map_keys,
    max_by,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from millrace.feed import CREATE, DELETE, UPDATE, UPSERT_OPS, Feed
from millrace.folders import materialize
from millrace.functions.conditions import all_of, concat_matching_labels
from millrace.functions.text import try_cast_text
from millrace.operators.envelope import (
    FieldReader,
    after_image,
    before_image,
    either_image,
    flatten_envelope,
    parse_envelopes,
)
from millrace.operators.filters import drop_null_keys
from millrace.operators.latest import deduplicate_changes
from millrace.operators.reshape import explode_non_null
from millrace.operators.timelines import Timelines, last_before

# Maps non-numeric variant types to JSON types.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def merge_partial_updates(events: DataFrame, feed: Feed) -> DataFrame:
    """Return the current rows of a feed whose updates contain only the changed fields.

    A create or delete sets every field, while an update sets only those it contains, including
    explicit nulls. Each field takes its value from the last change that set it, so no replay is
    needed.
    """

    def read_field(name: str) -> Column:
        if name in feed.keys:
            return either_image(name)
        return when(col("op") != DELETE, after_image(name))

    is_set_flags = (
        ((col("op") != UPDATE) | map_contains_key("after", name)).alias(name)
        for name in feed.values
    )
    flat = flatten_envelope(
        events, feed, read=read_field, keep=[struct(*is_set_flags).alias("_sets")]
    )
    sequence = col(feed.sequence)
    merged = (
        deduplicate_changes(flat, feed)
        .groupBy(*feed.keys)
        .agg(
            *(
                max_by(n, when(col(f"_sets.{n}"), sequence)).alias(n)
                for n in feed.values
            ),
            F.max(sequence).alias(feed.sequence),
            max_by(feed.is_delete(), sequence).alias("_deleted"),
        )
    )
    return merged.filter("NOT _deleted").drop("_deleted")


def split_key_changes(events: DataFrame, feed: Feed) -> DataFrame:
    """Flatten events, splitting a key update into a delete of the old key and a create of the new.

    The create holds the old key in the ``previous_key`` struct, which is null on all other rows.
    """
    flat = flatten_envelope(
        events, feed, keep=[_previous_key(feed).alias("previous_key")]
    )
    is_key_change = isnotnull("previous_key")

    def build_change(**overrides: Column) -> Column:
        return struct(
            *(overrides.get(name, col(name)).alias(name) for name in flat.columns)
        )

    change = build_change(
        **{feed.op: when(is_key_change, CREATE).otherwise(col(feed.op))}
    )
    old_key = {key: col(f"previous_key.{key}") for key in feed.keys}
    old_key_delete = build_change(
        **old_key, **{feed.op: lit(DELETE)}, previous_key=lit(None)
    )
    return explode_non_null(flat, [], [change, when(is_key_change, old_key_delete)])


def key_changes(events: DataFrame, feed: Feed) -> DataFrame:
    """Return ``old_key``, ``new_key``, ``seq`` and ``file_no`` for each sequenced key update."""
    key_updates = events.select(
        _previous_key(feed).alias("old_key"),
        _typed_struct(feed, after_image, feed.keys).alias("new_key"),
        "seq",
        "file_no",
    )
    return drop_null_keys(key_updates, ["old_key", "seq"])


def before_image_mismatches(events: DataFrame, feed: Feed) -> DataFrame:
    """Find events whose before image differs from the previous after image for the same key.

    Both image types share one timeline per key, so the as-of join needs only one shuffle.
    """

    def build_image_entry(
        reader: FieldReader, ops: Iterable[str], is_after: bool
    ) -> Column:
        entry = struct(
            _typed_struct(feed, reader, feed.keys).alias("_key"),
            _typed_struct(feed, reader, feed.values).alias("image"),
            lit(is_after).alias("is_after"),
        )
        return when(col("op").isin(*ops), entry)

    entries = [
        build_image_entry(before_image, (UPDATE, DELETE), False),
        build_image_entry(after_image, UPSERT_OPS, True),
    ]
    images = explode_non_null(
        events.filter("seq IS NOT NULL"), ["file_no", "seq"], entries
    )
    images = images.select(
        "*", "_key.*", bitwise_not("file_no").alias("_earliest_last")
    )
    # Materialize so that key sampling doesn't parse every message body a second time.
    images = materialize(drop_null_keys(images.drop("_key"), feed.keys))

    # Before images sort first within a seq, so they only match after images with a lower seq.
    order_by = ["seq", "is_after", "_earliest_last"]
    timelines = Timelines.of(images, feed.keys, order_by, images.count())
    previous_after_image = last_before(when(col("is_after"), struct("seq", "image")))
    differing_fields = concat_matching_labels(
        {n: expr(f"image.{n} <> sent.image.{n}") for n in feed.values}
    )
    return (
        timelines.scan(sent=previous_after_image)
        .rows.filter("NOT is_after")
        .select(
            "file_no",
            *feed.keys,
            "seq",
            col("sent.seq").alias("previous_seq"),
            differing_fields.alias("differing_fields"),
        )
        .filter("differing_fields <> ''")
    )


def undeclared_fields(feed: Feed) -> Column:
    """List undeclared fields in either image as a sorted, comma-separated string; null if none."""
    names = (coalesce(map_keys(image), array()) for image in ("before", "after"))
    undeclared = array_except(concat(*names), lit(list(feed.fields)))
    return when(size(undeclared) > 0, array_join(sort_array(undeclared), ","))


def schema_drift(files: DataFrame, feed: Feed) -> DataFrame:
    """Report the file count and first and last landing times per observed field and JSON type."""
    events = parse_envelopes(files, value_type="variant")

    def describe_field(entry: Column) -> Column:
        return struct(
            entry.key.alias("field_name"), _json_type(entry.value).alias("json_type")
        )

    entries = (coalesce(map_entries(image), array()) for image in ("before", "after"))
    field_types = array_distinct(transform(concat(*entries), describe_field))
    return (
        events.select("landed_at", inline(field_types))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("declared", col("field_name").isin(*feed.fields))
    )


def _json_type(value: Column) -> Column:
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    json_types = map_from_arrays(lit([*_JSON_TYPES]), lit([*_JSON_TYPES.values()]))
    return coalesce(try_element_at(json_types, variant_type), lit("number"))


def _typed_struct(feed: Feed, reader: FieldReader, names: Iterable[str]) -> Column:
    return struct(
        *(try_cast_text(reader(name), feed.fields[name]).alias(name) for name in names)
    )


def _previous_key(feed: Feed) -> Column:
    """Return the ``before`` key of an update whose images have different non-null keys, or null."""
    old_key = _typed_struct(feed, before_image, feed.keys)
    new_key = _typed_struct(feed, after_image, feed.keys)
    keys_not_null = all_of(
        isnotnull(key[name]) for key in (old_key, new_key) for name in feed.keys
    )
    return when((col("op") == UPDATE) & keys_not_null & (old_key != new_key), old_key)
