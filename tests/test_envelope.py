"""Tests for parsing, flattening and encoding CDC envelopes. Malformed bodies are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import SparkRuntimeException

from millrace import Feed
from millrace.operators import images
from millrace.operators.envelope import (
    encode_changes,
    flatten_envelope,
    own_image,
    parse_envelopes,
    rejection_reason,
)
from millrace.operators.latest import current_rows
from millrace.plans.exports import landing_change_export
from millrace.retail import SALES_FEED
from millrace.sources.landing import read_landing
from millrace.sources.publish import publish_changes
from millrace.sources.tables import read_table
from tests.support import assert_rows_equal, bronze, change, create_df

STOCK_FEED = Feed(
    {"shop": "int", "item": "string", "units": "int"}, keys=("shop", "item")
)


def parse_bodies(spark, *bodies):
    raw_bodies = (
        body if isinstance(body, str) else json.dumps(body) for body in bodies
    )
    return parse_envelopes(
        create_df(spark, "file_no bigint, body string", enumerate(raw_bodies))
    )


def test_flattens_create_event_to_typed_row(spark):
    sale = dict(
        zip(SALES_FEED.fields, ("s1", "C7", "P9", "2026-07-01 08:00:00", 4, 12.5))
    )
    flattened_df = flatten_envelope(
        parse_bodies(spark, {"op": "c", "before": None, "after": sale}), SALES_FEED
    )
    assert flattened_df.dtypes == list(SALES_FEED.columns.items())
    assert_rows_equal(flattened_df, (0, None, *sale.values(), "c"))


def test_event_body_must_be_single_valid_json_object(spark):
    bodies = [
        '{"op": "c", "after": {"units": 1',
        '{"op": "c", "after": {"units": 1,}, "seq": 3}',
        '{"op": "c", "after": {"units": tru}, "seq": 3}',
        '{"op": "c"} and more',
        '{"op": "c"}{"op": "d"}',
        '{"op": "c"}}',
        '{"op": "c"},"x":1',
        '{"op": "c"},"event":{"op": "d"}',
        '{"op": "c"},"ended":true} and more',
        '{"op": "c"},0] and more',
        "{'op': 'c'}",
        '[{"op": "c"}]',
        "null",
        "",
    ]
    assert_rows_equal(
        parse_bodies(spark, *bodies).select("is_event", "op").distinct(), (False, None)
    )


def test_preserves_original_text_of_unquoted_numbers(spark):
    numbers = [
        "1.10",
        "1e2",
        "-0",
        "0.0001",
        "12345678.5",
        "0.12345678901234567890",
        "2.5",
        "7",
    ]
    fields = ", ".join(f'"n{index}": {number}' for index, number in enumerate(numbers))
    body = f'{{"after": {{{fields}, "text": ": 1.10, \\"a\\": 1.10}}"}}}}'
    [event] = parse_bodies(spark, body).collect()
    assert sorted(event.after.values()) == sorted([*numbers, ': 1.10, "a": 1.10}'])


def test_non_object_image_parses_as_null_without_affecting_other_fields(spark):
    body = {"op": "u", "before": [{"units": 1}], "after": {"units": 2}, "seq": "3"}
    [event] = parse_bodies(spark, body).collect()
    assert (event.op, event.before, event.after, event.seq) == (
        "u",
        None,
        {"units": "2"},
        3,
    )


def test_update_sets_null_only_with_own_image_reader(spark):
    events_df = parse_bodies(
        spark, {"op": "u", "before": {"units": 1}, "after": {"units": None}}
    )
    assert_rows_equal(flatten_envelope(events_df, STOCK_FEED).select("units"), (1,))
    assert_rows_equal(
        flatten_envelope(events_df, STOCK_FEED, read=own_image).select("units"), (None,)
    )


def test_invalid_value_raises_in_strict_mode_and_is_null_in_lenient_mode(spark):
    valid, invalid = ({"op": "c", "after": {"units": units}} for units in ("2", "two"))
    assert_rows_equal(
        flatten_envelope(parse_bodies(spark, valid, invalid), STOCK_FEED).select(
            "units"
        ),
        (2,),
        (None,),
    )
    assert_rows_equal(
        flatten_envelope(parse_bodies(spark, valid), STOCK_FEED, strict=True).select(
            "units"
        ),
        (2,),
    )
    with pytest.raises(SparkRuntimeException, match="units is not a valid int: two"):
        flatten_envelope(
            parse_bodies(spark, invalid), STOCK_FEED, strict=True
        ).collect()


def test_rejection_reason_reports_first_failed_check(spark):
    key = {"shop": 1, "item": ""}
    cases = {
        "blank": " \t",
        "malformed": "{",
        "bad_op": {"op": "C"},
        "no_image": {"op": "d", "after": key},
        "no_key": {"op": "c", "after": {"shop": 1}},
        "no_seq": {"op": "c", "after": key | {"units": "x"}, "seq": 1.5},
        "bad_number": {"op": "c", "after": key | {"units": "x"}, "seq": 1},
        None: {"op": "d", "before": key, "seq": 1},
    }
    reasons_df = parse_bodies(spark, *cases.values()).select(
        "file_no", rejection_reason(STOCK_FEED)
    )
    assert_rows_equal(reasons_df, *enumerate(cases))


def test_partial_updates_distinguish_missing_fields_from_nulls(spark):
    def make_event(op, seq, **after):
        return {"op": op, "seq": seq, "after": after}

    events_df = parse_bodies(
        spark,
        make_event("u", 2, sale_id="a", price=None),
        make_event("c", 1, sale_id="a", quantity=1, price=5),
        make_event("c", 1, sale_id="b", quantity=1, price=5),
        make_event("d", 2, sale_id="b", price=6),
        make_event("u", 3, sale_id="b", quantity=3),
    )
    merged_df = images.merge_partial_updates(events_df, SALES_FEED).select(
        "sale_id", "quantity", "price"
    )
    assert_rows_equal(merged_df, ("a", 1, None), ("b", 3, None))


def test_partial_composite_key_change_removes_old_row(spark):
    before, after = ({"shop": shop, "item": "tea", "units": 5} for shop in (1, 2))
    events_df = parse_bodies(
        spark,
        {"op": "c", "after": before, "seq": 1},
        {"op": "u", "before": before, "after": after, "seq": 2},
    )
    stock_df = current_rows(images.split_key_changes(events_df, STOCK_FEED), STOCK_FEED)
    assert_rows_equal(
        stock_df.selectExpr("shop", "cdc_op", "previous_key.shop AS was"), (2, "c", 1)
    )


@pytest.mark.parametrize("op", ["r", None])
def test_encoding_an_unsupported_op_fails(spark, op):
    with pytest.raises(SparkRuntimeException, match="unsupported op"):
        encode_changes(bronze(spark, [change(op, "a", 1)]), SALES_FEED).collect()


def test_publishing_quarantines_unsupported_ops(spark, tmp_path):
    changes_df = bronze(spark, [change(op, "a", 1) for op in ("c", "d", "r", None)])
    publish_changes(changes_df, f"{tmp_path}/landing", f"{tmp_path}/aside", SALES_FEED)
    events_df = parse_envelopes(read_landing(spark, f"{tmp_path}/landing"))
    image_presence_df = events_df.selectExpr(
        "op", "before IS NOT NULL", "after IS NOT NULL"
    )
    assert_rows_equal(image_presence_df, ("c", False, True), ("d", True, False))
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/aside").select("cdc_op"), ("r",), (None,)
    )


def test_exported_bodies_are_single_lines_of_strict_json(spark, awkward_dir):
    for row in landing_change_export(spark, awkward_dir).collect():
        event = json.loads(row.body, parse_constant=pytest.fail)
        assert "\n" not in row.body
        assert event[row.image]["quantity"] == row.quantity
