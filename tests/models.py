"""Reference implementations that compute each job's expected output in plain Python.

Each model is named after its job, takes the tables as lists of dictionaries and yields the expected
rows. It shares no code with the job or with the job's SQL.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

FIELDS = ("sale_id", "customer_id", "product_id", "event_ts", "quantity", "price")
VALUE_FIELDS = FIELDS[1:]
OPS = ("c", "u", "d")
IMAGES = ("before", "after")

MODELS = {}


def model(function):
    MODELS[function.__name__] = function
    return function


def select_fields(row, *names):
    return tuple(row[name] for name in names)


def rank(*values):
    """Return a sort key that orders nulls first and NaN last, treating NaNs as equal."""
    return tuple((0,) if v is None else (2,) if v != v else (1, v) for v in values)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def changed_fields(left, right):
    return sorted(
        name for name in VALUE_FIELDS if rank(left[name]) != rank(right[name])
    )


def distinct(rows, name):
    return len({rank(row[name]) for row in rows if row[name] is not None})


def round_to_cents(price):
    if price is None or not math.isfinite(price):
        return None
    return Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def exact_revenue(rows):
    factors = [(row["quantity"], round_to_cents(row["price"])) for row in rows]
    amounts = [
        quantity * price for quantity, price in factors if None not in (quantity, price)
    ]
    return sum(amounts) if amounts else None


def revenue(rows, default=None):
    return default if (total := exact_revenue(rows)) is None else float(total)


def metrics(rows):
    orders = distinct(rows, "sale_id")
    total = exact_revenue(rows)
    if not orders or total is None:
        return orders, revenue(rows), None
    rounding_offset = Fraction(1 if total > 0 else -1, 2)
    return (
        orders,
        float(total),
        int(Fraction(total) * 100 / orders + rounding_offset) / 100,
    )


def sale_date(row):
    try:
        timestamp = datetime.strptime(row["event_ts"] or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp.date() if timestamp.isoformat(" ") == row["event_ts"] else None


def ingest_date(row):
    return row["_ingested_at"].date()


def filter_active(rows):
    return [row for row in rows if row and row["cdc_op"] in ("c", "u")]


def filter_keyed_changes(rows):
    by_arrival = sorted(rows, key=lambda row: row["file_no"])
    return [
        row for row in by_arrival if row["sale_id"] is not None and row["cdc_op"] in OPS
    ]


def changes_by_sale(rows):
    """Group changes by sale in sequence order, deduplicating to the first delivery of each."""
    first_deliveries = {}
    for row in filter_keyed_changes(rows):
        if row["seq"] is not None:
            first_deliveries.setdefault(select_fields(row, "seq", "sale_id"), row)
    return group_rows(
        (first_deliveries[key] for key in sorted(first_deliveries)), "sale_id"
    )


def consecutive_change_pairs(rows):
    """Return (previous, current) change pairs per sale; previous is None for the first change."""
    return [
        pair
        for changes in changes_by_sale(rows).values()
        for pair in zip([None, *changes], changes)
    ]


def get_current_sales(rows):
    return filter_active(changes[-1] for changes in changes_by_sale(rows).values())


def latest_extract(tables):
    extracts = group_rows(tables["source_extracts"], "extract_date")
    return {row["sale_id"]: row for row in extracts[max(extracts, default=None)]}


def failing_columns(row):
    is_valid = {name: row[name] is not None for name in ("sale_id", "event_ts")}
    is_valid["cdc_op"] = row["cdc_op"] in OPS
    for name, pattern in (("customer_id", "C[0-9]+"), ("product_id", "P[0-9]+")):
        is_valid[name] = row[name] is None or re.fullmatch(pattern, row[name])
    is_valid |= {
        name: row[name] is None or row[name] >= 1 for name in ("quantity", "price")
    }
    return [name for name in is_valid if not is_valid[name]]


def parse_events(tables):
    for file in tables["landing_files"]:
        try:
            body = json.loads(file["body"])
        except ValueError:
            continue
        if isinstance(body, dict):
            images = {
                n: body[n] if isinstance(body.get(n), dict) else {} for n in IMAGES
            }
            yield file | images | {
                "cdc_op": body.get("op"),
                "seq": cast_field("seq", body.get("seq")),
            }


def text(value):
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def cast_field(name, value):
    if value is None or name not in ("seq", "quantity", "price"):
        return value
    if name == "price":
        number_pattern = (
            r" *([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|Infinity)|NaN) *"
        )
        return float(text(value)) if re.fullmatch(number_pattern, text(value)) else None
    limit = 2 ** (63 if name == "seq" else 31)
    is_integer = re.fullmatch(" *[+-]?[0-9]+ *", text(value))
    return int(value) if is_integer and -limit <= int(value) < limit else None


def get_raw_field(event, name):
    return (
        event["before"].get(name)
        if event["after"].get(name) is None
        else event["after"][name]
    )


@model
def sale_history_versions(tables):
    for changes in changes_by_sale(tables["bronze_changes"]).values():
        version_starts = [
            change
            for previous, change in zip([None, *changes], changes)
            if len(filter_active([previous, change])) < 2
            or changed_fields(previous, change)
        ]
        intervals = zip(
            version_starts, [start["seq"] for start in version_starts[1:]] + [None]
        )
        for version, (row, end_seq) in enumerate(
            (interval for interval in intervals if filter_active(interval[:1])), 1
        ):
            yield *select_fields(row, *FIELDS), version, row[
                "seq"
            ], end_seq, end_seq is None


@model
def change_feed_images(tables):
    for previous, change in consecutive_change_pairs(tables["bronze_changes"]):
        active_before = filter_active([previous])
        active_after = filter_active([change])
        if active_before:
            yield *select_fields(previous, *FIELDS), change["seq"], (
                "update_before" if active_after else "delete"
            )
        if active_after:
            yield *select_fields(change, *FIELDS), change["seq"], (
                "update_after" if active_before else "insert"
            )


@model
def field_change_audit(tables):
    def format_value(value):
        if isinstance(value, float):
            return (
                str(round_to_cents(value))
                if math.isfinite(value)
                else json.dumps(value)
            )
        return None if value is None else str(value)

    for previous, change in consecutive_change_pairs(tables["bronze_changes"]):
        for name in (
            changed_fields(previous, change)
            if len(filter_active([previous, change])) == 2
            else []
        ):
            yield *select_fields(change, "sale_id", "seq"), name, format_value(
                previous[name]
            ), format_value(change[name])


@model
def net_changes_per_day(tables):
    for changes in changes_by_sale(tables["bronze_changes"]).values():
        old = []
        for day in sorted(set(map(ingest_date, changes))):
            new = filter_active(
                [change for change in changes if ingest_date(change) <= day][-1:]
            )
            if len(old) != len(new) or (old and changed_fields(*old, *new)):
                yield day, *select_fields(*(new or old), *FIELDS), (
                    "c" if not old else "u" if new else "d"
                )
            old = new


@model
def merge_daily_metrics(tables):
    counts_by_day = {
        day: Counter()
        for day in sorted(set(map(ingest_date, tables["bronze_changes"])))
    }
    seen, latest_by_sale = set(), {}
    for row in sorted(tables["bronze_changes"], key=lambda row: row["file_no"]):
        previous = latest_by_sale.get(row["sale_id"])
        if row["seq"] is None or not filter_keyed_changes([row]):
            counts_by_day[ingest_date(row)]["invalid"] += 1
            continue
        if select_fields(row, "sale_id", "seq") in seen:
            outcome = "redelivered"
        elif previous and previous["seq"] > row["seq"]:
            outcome = "stale"
        else:
            if_unmatched, if_matched = (
                ("inserted", "updated")
                if filter_active([row])
                else ("ignored", "deleted")
            )
            outcome, latest_by_sale[row["sale_id"]] = (
                if_matched if filter_active([previous]) else if_unmatched
            ), row
        seen.add(select_fields(row, "sale_id", "seq"))
        counts_by_day[ingest_date(row)][outcome] += 1
    outcomes = "invalid redelivered stale inserted updated deleted ignored".split()
    active_count = 0
    for day, counts in counts_by_day.items():
        active_count += counts["inserted"] - counts["deleted"]
        yield day, *select_fields(counts, *outcomes), active_count


@model
def customer_revenue_ledger(tables):
    ledgers = defaultdict(lambda: defaultdict(list))
    for previous, change in consecutive_change_pairs(tables["bronze_changes"]):
        for sign, row in ((-1, previous), (1, change)):
            if filter_active([row]):
                entry = sign, sign * (exact_revenue([row]) or 0)
                ledgers[row["customer_id"]][ingest_date(change)].append(entry)
    for customer_id, entries_by_day in ledgers.items():
        orders = balance = 0
        for day in sorted(entries_by_day):
            orders_delta, revenue_delta = map(sum, zip(*entries_by_day[day]))
            orders = orders + orders_delta
            balance = balance + revenue_delta
            yield customer_id, day, orders_delta, float(revenue_delta), orders, float(
                balance
            )


@model
def daily_revenue_restatements(tables):
    changes = [
        change for _, change in consecutive_change_pairs(tables["bronze_changes"])
    ]
    final_sales = group_rows(get_current_sales(changes), sale_date)
    for day in set(map(sale_date, changes)) - {None}:
        snapshot = get_current_sales(
            change for change in changes if ingest_date(change) <= day
        )
        sales_at_close = [row for row in snapshot if sale_date(row) == day]
        if sales_at_close or final_sales[day]:
            yield day, len(sales_at_close), revenue(sales_at_close, 0), len(
                final_sales[day]
            ), revenue(final_sales[day], 0)


@model
def lifecycle_anomalies(tables):
    silver_ids = {row["sale_id"] for row in filter_active(tables["silver_sales"])}
    for previous, change in consecutive_change_pairs(tables["bronze_changes"]):
        if previous:
            state = "live" if filter_active([previous]) else "deleted"
        else:
            state = "live" if change["sale_id"] in silver_ids else "unknown"
        operation = {"c": "create", "u": "update", "d": "delete"}[change["cdc_op"]]
        if (operation == "create") == (state == "live"):
            yield *select_fields(
                change, "sale_id", "seq"
            ), f"{operation}_of_{state}", previous and previous["seq"]


@model
def before_image_mismatches(tables):
    sequenced_events = [
        event for event in parse_events(tables) if event["seq"] is not None
    ]
    writes_by_sale = group_rows(
        filter_active(sequenced_events), lambda event: event["after"].get("sale_id")
    )
    for event in sequenced_events:
        sale_id = event["before"].get("sale_id")
        earlier_writes = [
            write for write in writes_by_sale[sale_id] if write["seq"] < event["seq"]
        ]
        if sale_id is None or event["cdc_op"] not in ("u", "d") or not earlier_writes:
            continue
        previous = max(
            earlier_writes, key=lambda write: (write["seq"], -write["file_no"])
        )
        actual, expected = (
            {name: cast_field(name, image.get(name)) for name in VALUE_FIELDS}
            for image in (event["before"], previous["after"])
        )
        if mismatched_fields := [
            n
            for n in changed_fields(actual, expected)
            if None not in (actual[n], expected[n])
        ]:
            yield event["file_no"], sale_id, event["seq"], previous["seq"], ",".join(
                mismatched_fields
            )


@model
def first_seen_loss_audit(tables):
    sequenced_changes = changes_by_sale(tables["bronze_changes"])
    for sale_id, rows in group_rows(
        filter_keyed_changes(tables["bronze_changes"]), "sale_id"
    ).items():
        first_seen = [op_rows[0] for op_rows in group_rows(rows, "cdc_op").values()][-1]
        latest = sequenced_changes[sale_id][-1] if sequenced_changes[sale_id] else None
        active_rows = filter_active([first_seen, latest])
        if len(active_rows) == 1 or (active_rows and changed_fields(*active_rows)):
            status = (
                "stale"
                if len(active_rows) == 2
                else "ghost" if filter_active([first_seen]) else "lost"
            )
            yield sale_id, status, first_seen["file_no"], latest and latest["file_no"]


@model
def source_silver_reconciliation(tables):
    source = latest_extract(tables)
    silver = group_rows(filter_active(tables["silver_sales"]), "sale_id")
    for sale_id in {*source, *silver} - {None}:
        silver_rows = silver[sale_id]
        if sale_id not in source or len(silver_rows) != 1:
            status = (
                "missing"
                if not silver_rows
                else "repeated" if sale_id in source else "extra"
            )
            yield sale_id, status, len(silver_rows), None
        elif mismatched_fields := changed_fields(source[sale_id], *silver_rows):
            yield sale_id, "different", 1, ",".join(mismatched_fields)


@model
def silver_resync_changes(tables):
    source = latest_extract(tables)
    silver = group_rows(filter_active(tables["silver_sales"]), "sale_id")
    for sale_id, status, *_ in source_silver_reconciliation(tables):
        if status == "extra":
            yield *max(
                (select_fields(row, *FIELDS) for row in silver[sale_id]),
                key=lambda v: rank(*v),
            ), "d"
        else:
            yield *select_fields(source[sale_id], *FIELDS), (
                "c" if status == "missing" else "u"
            )


@model
def conflicting_redeliveries(tables):
    changes = group_rows(
        filter_keyed_changes(tables["bronze_changes"]),
        lambda row: select_fields(row, "sale_id", "seq"),
    )
    for (sale_id, seq), deliveries in changes.items():
        conflicting_fields = [
            n
            for n in sorted([*VALUE_FIELDS, "cdc_op"])
            if len({rank(row[n]) for row in deliveries}) > 1
        ]
        if conflicting_fields and seq is not None:
            yield sale_id, seq, len(deliveries), deliveries[0]["file_no"], ",".join(
                conflicting_fields
            )


@model
def gold_drift_audit(tables):
    silver = group_rows(filter_active(tables["silver_sales"]), "customer_id")
    gold = group_rows(tables["gold_customers"], "customer_id")
    for customer_id in {*silver, *gold}:
        sales = silver[customer_id]
        gold_rows = gold[customer_id]
        stored = (
            select_fields(*gold_rows, "total_orders", "total_revenue")
            if len(gold_rows) == 1
            else (None, None)
        )
        rounded_revenue = (
            stored[1]
            if round_to_cents(stored[1]) is None
            else float(round_to_cents(stored[1]))
        )
        recomputed = distinct(sales, "sale_id"), revenue(sales)
        statuses = {
            "missing": not gold_rows,
            "orphaned": not sales,
            "repeated": len(gold_rows) > 1,
        }
        statuses |= {
            "drifted": rank(stored[0], rounded_revenue) != rank(*recomputed),
            "ok": True,
        }
        yield customer_id, next(filter(statuses.get, statuses)), len(
            gold_rows
        ), *stored, *recomputed


@model
def group_sums(tables):
    for customer_id, rows in group_rows(tables["silver_sales"], "customer_id").items():
        quantities = [row["quantity"] for row in rows if row["quantity"] is not None]
        yield customer_id, sum(quantities) if quantities else None, revenue(
            [r | {"quantity": 1} for r in rows]
        )


@model
def daily_sales(tables):
    for day, rows in group_rows(
        filter_active(tables["silver_sales"]), sale_date
    ).items():
        yield day, *metrics(rows)


@model
def sales_rollup(tables):
    groups = defaultdict(list)
    for row in filter_active(tables["silver_sales"]):
        month, product_id = (day := sale_date(row)) and day.replace(day=1), row[
            "product_id"
        ]
        for group_key in (("month_product", month, product_id), ("month", month, None)):
            groups[group_key].append(row)
        for group_key in (("product", None, product_id), ("total", None, None)):
            groups[group_key].append(row)
    for group_key, rows in groups.items():
        yield *group_key, distinct(rows, "sale_id"), distinct(
            rows, "customer_id"
        ), revenue(rows)


def rank_by_revenue(rows, group_column, limit):
    groups = group_rows(rows, group_column)
    keys_with_revenue = [
        key for key in groups if key is not None and revenue(groups[key]) is not None
    ]
    top_keys = sorted(
        keys_with_revenue, key=lambda key: (-exact_revenue(groups[key]), key)
    )[:limit]
    for position, key in enumerate(top_keys, 1):
        yield position, key, distinct(groups[key], "sale_id"), revenue(groups[key])


@model
def top_customers(tables):
    total_revenue = revenue(sales := filter_active(tables["silver_sales"]))
    for row in rank_by_revenue(sales, "customer_id", 100):
        yield *row, row[-1] / total_revenue if total_revenue else None


@model
def top_products_per_day(tables):
    for day, rows in group_rows(
        get_current_sales(tables["bronze_changes"]), sale_date
    ).items():
        yield from (
            (day, *row) for row in rank_by_revenue(rows, "product_id", 10) if day
        )


@model
def rolling_product_sales(tables):
    sales_by_product_day = group_rows(
        filter_active(tables["silver_sales"]),
        lambda row: (row["product_id"], sale_date(row)),
    )
    for product_id, day in (key for key in sales_by_product_day if None not in key):
        window_rows = [
            row
            for offset in range(7)
            for row in sales_by_product_day.get(
                (product_id, day - timedelta(offset)), []
            )
        ]
        yield product_id, day, distinct(window_rows, "sale_id"), distinct(
            window_rows, "customer_id"
        ), revenue(window_rows)


@model
def landing_schema_drift(tables):
    json_types = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    arrival_times = defaultdict(list)
    for event in parse_events(tables):
        entries = [*event["before"].items(), *event["after"].items()]
        for field_and_type in {
            (name, json_types.get(type(value), "number")) for name, value in entries
        }:
            arrival_times[field_and_type].append(event["landed_at"])
    for (name, json_type), timestamps in arrival_times.items():
        yield name, json_type, len(timestamps), min(timestamps), max(
            timestamps
        ), name in FIELDS


@model
def strict_cast_failures(tables):
    for event in parse_events(tables):
        for name in ("quantity", "price"):
            if (value := get_raw_field(event, name)) is not None and cast_field(
                name, value
            ) is None:
                yield event["file_no"], name, text(value)


@model
def apply_changes_by_arrival(tables):
    changes = filter_keyed_changes(
        event | {n: cast_field(n, get_raw_field(event, n)) for n in FIELDS}
        for event in parse_events(tables)
    )
    latest_by_sale = {
        row["sale_id"]: row for row in sorted(changes, key=lambda row: row["landed_at"])
    }
    return (
        select_fields(row, *FIELDS, "cdc_op", "file_no", "landed_at")
        for row in filter_active(latest_by_sale.values())
    )


@model
def extract_diff_changes(tables):
    previous = {}
    for day, rows in sorted(
        group_rows(tables["source_extracts"], "extract_date").items()
    ):
        current = {row["sale_id"]: row for row in rows}
        for sale_id, row in (previous | current).items():
            op = (
                "c"
                if sale_id not in previous
                else "d" if sale_id not in current else "u"
            )
            if op != "u" or changed_fields(previous[sale_id], row):
                yield day, *select_fields(row, *FIELDS), op
        previous = current


@model
def sales_as_of(tables):
    cutoff = datetime(2026, 6, 1, tzinfo=timezone.utc)
    ingested_changes = (
        row for row in tables["bronze_changes"] if row["_ingested_at"] < cutoff
    )
    return (
        select_fields(row, *FIELDS, "cdc_op", "seq", "_ingested_at")
        for row in get_current_sales(ingested_changes)
    )


def max_row_per_key(rows, keys, order_by):
    """Yield the max row and row count per key, skipping rows with a null key or first sort column."""
    valid_rows = (
        row for row in rows if None not in select_fields(row, *keys, order_by[0])
    )
    for versions in group_rows(
        valid_rows, lambda row: select_fields(row, *keys)
    ).values():
        yield max(versions, key=lambda row: rank(*select_fields(row, *order_by))), len(
            versions
        )


@model
def composite_key_upsert(tables):
    keys = "l_orderkey", "l_linenumber"
    order_by = "l_shipdate", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice"
    return (
        (*select_fields(row, *keys, *order_by), n)
        for row, n in max_row_per_key(tables["lineitem"], keys, order_by)
    )


@model
def latest_event_per_user(tables):
    payload_columns = "event_type", "value", "props"
    for row, _ in max_row_per_key(
        tables["events"], ["user_id"], ["ts", "event_id", *payload_columns]
    ):
        yield select_fields(row, "user_id", "event_id", "ts", *payload_columns)


@model
def silver_duplicate_repair(tables):
    order_by = (
        "_ingested_at",
        "cdc_op",
        "event_ts",
        "customer_id",
        "product_id",
        "quantity",
        "price",
    )
    for row, row_count in max_row_per_key(
        filter_active(tables["silver_sales"]), ["sale_id"], order_by
    ):
        yield *select_fields(row, *FIELDS, "cdc_op", "_ingested_at"), row_count


@model
def validated_customer_metrics(tables):
    valid_rows = (row for row in tables["bronze_changes"] if not failing_columns(row))
    return (
        (customer_id, *metrics(rows))
        for customer_id, rows in group_rows(
            get_current_sales(valid_rows), "customer_id"
        ).items()
    )


@model
def quality_daily_trend(tables):
    rows_by_day = group_rows(tables["bronze_changes"], ingest_date)
    failures = {
        day: Counter(n for row in rows_by_day[day] for n in failing_columns(row))
        for day in rows_by_day
    }
    for day, rows in rows_by_day.items():
        baseline_days = [d for d in rows_by_day if 1 <= (day - d).days <= 7]
        baseline_row_count = sum(len(rows_by_day[d]) for d in baseline_days)
        for name in (*FIELDS, "cdc_op"):
            baseline_rate = (
                sum(failures[d][name] for d in baseline_days) / baseline_row_count
                if baseline_days
                else None
            )
            failure_count = failures[day][name]
            yield day, name, len(rows), failure_count, failure_count / len(
                rows
            ), baseline_rate


@model
def bronze_column_profile(tables):
    def get_op_group(row):
        return row["cdc_op"] if row["cdc_op"] in OPS else "other"

    for op, rows in group_rows(tables["bronze_changes"], get_op_group).items():
        for name in FIELDS:
            values = [row[name] for row in rows if row[name] is not None]
            lengths = [len(value) for value in values if isinstance(value, str)]
            numbers = [v for v in values if not isinstance(v, str) and math.isfinite(v)]
            bounds = [
                agg(series, default=None)
                for series in (lengths, numbers)
                for agg in (min, max)
            ]
            yield op, name, len(rows), len(rows) - len(values), distinct(
                rows, name
            ), *bounds


@model
def quarantine_repair_replay(tables):
    def repair_row(row):
        normalizers = {
            "cdc_op": bytes.lower,
            "customer_id": bytes.upper,
            "product_id": bytes.upper,
        }
        normalized = {
            n: normalize(row[n].strip(" ").encode()).decode()
            for n, normalize in normalizers.items()
            if row[n]
        }
        return row | normalized | {"repaired": bool(failing_columns(row))}

    valid_rows = (
        row
        for row in map(repair_row, tables["bronze_changes"])
        if not failing_columns(row)
    )
    return (
        select_fields(row, *FIELDS, "cdc_op", "seq", "repaired")
        for row in get_current_sales(valid_rows)
    )


@model
def medallion_daily_catch_up(tables):
    silver = group_rows(tables["silver_sales"], "sale_id")
    seen = set()
    landing_changes = (
        event | {n: cast_field(n, get_raw_field(event, n)) for n in FIELDS}
        for event in parse_events(tables)
    )
    for row in filter_keyed_changes(tables["bronze_changes"]) + filter_keyed_changes(
        landing_changes
    ):
        if select_fields(row, "sale_id", "cdc_op") not in seen:
            seen.add(select_fields(row, "sale_id", "cdc_op"))
            silver[row["sale_id"]] = filter_active([row]) * max(
                len(silver[row["sale_id"]]), 1
            )
    return daily_sales(
        {"silver_sales": [row for rows in silver.values() for row in rows]}
    )


@model
def source_to_gold_replication(tables):
    sales_by_customer = group_rows(latest_extract(tables).values(), "customer_id")
    for customer_id, changes in group_rows(
        extract_diff_changes(tables), lambda row: row[2]
    ).items():
        op_counts = Counter(op for *_, op in changes)
        yield customer_id, *select_fields(op_counts, *OPS), *metrics(
            sales_by_customer[customer_id]
        )
