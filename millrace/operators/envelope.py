"""Convert between JSON change envelopes, ``{"op", "before", "after", "seq"}``, and flat rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    raise_error,
    regexp_replace,
    struct,
    to_json,
    when,
)

from millrace.feed import ALL_OPS, DELETE, UPSERT_OPS, Feed
from millrace.functions.conditions import all_of, first_matching_label
from millrace.functions.text import try_cast_text, is_blank
from millrace.operators.reshape import explode_non_null

_ENVELOPE_SCHEMA = (
    "struct<op string, seq string, before map<string, {0}>, after map<string, {0}>>"
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Matches unquoted numeric field values, except simple forms that the parser preserves verbatim.
_REFORMATTED_NUMBER = (
    r"""("(?<=[^\s:,\[{\\]")\s*+:\s*+)(?=[-\d])"""
    r"(?!(?:-?[1-9]\d*+|0|-?(?:[1-9]\d{0,6}|0(?!\.000))\.(?:0|\d{0,7}[1-9]))\s*[,}])"
    r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])"
)

FieldReader = Callable[[str], Column]


def parse_envelopes(files: DataFrame, value_type: str = "string") -> DataFrame:
    """Parse ``body`` and add ``is_event``, ``op``, ``seq``, ``before`` and ``after`` columns.

    A body is an event if it is exactly one JSON object; otherwise the other four are null. Images
    are maps from field name to ``value_type``, and null unless they are objects. Numbers read as
    strings keep their original formatting.
    """
    body = col("body")
    text = (
        regexp_replace(body, _REFORMATTED_NUMBER, '$1"$2"')
        if value_type == "string"
        else body
    )
    # Spark's parser stops after the first value and returns partial results on error. Wrapping the
    # body with an end marker detects truncation and trailing text. The parser also flags an image
    # of the wrong type as corrupt, so those rare bodies get a second, syntax-only check.
    wrapped = concat(lit('{"event":'), text, lit(',"ended":true}'))
    schema = (
        f"event {_ENVELOPE_SCHEMA.format(value_type)}, ended boolean, flawed string"
    )
    is_valid = (
        "_parsed.ended AND (_parsed.flawed IS NULL OR try_parse_json(body) IS NOT NULL)"
    )
    # Trailing text may parse as extra wrapper fields, but never as array elements too.
    is_single_value = json_array_length(concat(lit("["), body, lit(",0]"))) == 2
    event = when(expr(is_valid) & is_single_value, col("_parsed.event"))
    return (
        files.withColumn("_parsed", from_json(wrapped, schema, _STRICT_JSON))
        # The generator blocks predicate pushdown, so downstream steps don't re-parse the body.
        .withColumn("_event", explode(array(event))).selectExpr(
            *files.columns,
            "_event IS NOT NULL AS is_event",
            "_event.op",
            "try_cast(_event.seq AS bigint) AS seq",
            "_event.before",
            "_event.after",
        )
    )


def before_image(name: str) -> Column:
    return expr(f"before['{name}']")


def after_image(name: str) -> Column:
    return expr(f"after['{name}']")


def either_image(name: str) -> Column:
    """Read a field from ``after``, falling back to ``before`` if it is missing or null."""
    return expr(f"coalesce(after['{name}'], before['{name}'])")


def own_image(name: str) -> Column:
    """Read a field from ``before`` for deletes, else ``after``, so an update can set it to null."""
    return expr(f"if(op = '{DELETE}', before, after)['{name}']")


def cast_payload(
    feed: Feed, read: FieldReader, strict: bool = False
) -> dict[str, Column]:
    """Cast each field to its declared type. Invalid values become null, or raise if ``strict``."""
    columns = {}
    for name, sql_type in feed.fields.items():
        text = read(name)
        columns[name] = try_cast_text(text, sql_type)
        if strict and sql_type != "string":
            error = raise_error(
                concat(lit(f"{name} is not a valid {sql_type}: "), text)
            )
            columns[name] = when(_fails_cast(text, sql_type), error).otherwise(
                columns[name]
            )
    return columns


def flatten_envelope(
    events: DataFrame,
    feed: Feed,
    *,
    read: FieldReader = either_image,
    strict: bool = False,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Flatten parsed envelopes into the feed's columns, followed by the ``keep`` columns."""
    columns = _flat_columns(feed, read, strict)
    return events.select(*(columns[name].alias(name) for name in feed.columns), *keep)


def encode_changes(changes: DataFrame, feed: Feed) -> DataFrame:
    """Serialise each change to a JSON ``body``, with ``seq`` if present. Unknown ops raise."""
    return changes.select(event_body(changes, feed).alias("body"))


def event_body(changes: DataFrame, feed: Feed) -> Column:
    op = col(feed.op)
    payload = struct(*feed.fields)
    error = raise_error(concat(lit("unsupported op: "), coalesce(op, lit("null"))))
    envelope = struct(
        when(op.isin(*ALL_OPS), op).otherwise(error).alias("op"),
        when(op == DELETE, payload).alias("before"),
        when(op.isin(*UPSERT_OPS), payload).alias("after"),
        *(
            [col(feed.sequence).alias("seq")]
            if feed.sequence in changes.columns
            else []
        ),
    )
    return to_json(envelope, {"ignoreNullFields": "false"})


def cast_failures(events: DataFrame, feed: Feed) -> DataFrame:
    """Return ``file_no``, ``field_name`` and ``raw_value`` for each value that fails to cast."""
    failures = [
        when(
            _fails_cast(either_image(name), sql_type),
            struct(
                lit(name).alias("field_name"), either_image(name).alias("raw_value")
            ),
        )
        for name, sql_type in feed.fields.items()
    ]
    return explode_non_null(events, ["file_no"], failures)


def rejection_reason(feed: Feed) -> Column:
    """Return the first validation failure for a parsed file, or null if it is a valid change."""
    cast_checks = (
        ~_fails_cast(either_image(name), sql_type)
        for name, sql_type in feed.fields.items()
    )
    sequence = _flat_columns(feed, either_image, strict=False)[feed.sequence]
    return first_matching_label(
        {
            "blank": is_blank(col("body")),
            "malformed": ~col("is_event"),
            "bad_op": isnull("op") | ~col("op").isin(*ALL_OPS),
            "no_image": expr(f"if(op = '{DELETE}', before, after) IS NULL"),
            "no_key": ~all_of(isnotnull(either_image(key)) for key in feed.keys),
            "no_seq": isnull(sequence),
            "bad_number": ~all_of(cast_checks),
        }
    )


def _flat_columns(
    feed: Feed, read: FieldReader, strict: bool
) -> dict[str | None, Column]:
    """Map the feed's column names to expressions over a parsed envelope.

    The sequence comes from ``seq`` unless it is the arrival column or a payload field.
    """
    envelope = {
        feed.sequence: col("seq"),
        feed.arrival: col("file_no"),
        feed.op: col("op"),
    }
    return envelope | cast_payload(feed, read, strict)


def _fails_cast(text: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return lit(False)
    return isnotnull(text) & isnull(try_cast_text(text, sql_type))
