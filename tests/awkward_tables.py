"""Generate small test tables that cover the edge cases their data contracts allow.

A third of the rows share one hot sale key, duplicate changes conflict, ingestion times are out of
order and fall on time boundaries, and numbers reach the limits of their types. All data, including
the corrupted text, is synthetic.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_SALE_SCHEMA = {
    "sale_id": _TEXT,
    "customer_id": _TEXT,
    "product_id": _TEXT,
    "event_ts": _TEXT,
    "quantity": pa.int32(),
    "price": _DOUBLE,
}
_CHANGE_SCHEMA = {**_SALE_SCHEMA, "cdc_op": _TEXT, "_ingested_at": _INSTANT}

SCHEMAS = {
    "landing_files": {"file_no": _LONG, "landed_at": _INSTANT, "body": _TEXT},
    "bronze_changes": {"file_no": _LONG, "seq": _LONG, **_CHANGE_SCHEMA},
    "silver_sales": {**_CHANGE_SCHEMA, "_processed_at": _INSTANT, "_source": _TEXT},
    "gold_customers": {
        "customer_id": _TEXT,
        "total_orders": _LONG,
        "total_revenue": _DOUBLE,
        "avg_order_value": _DOUBLE,
        "_aggregated_at": _INSTANT,
    },
    "source_extracts": {
        **_SALE_SCHEMA,
        "extract_date": pa.date32(),
        "as_of_seq": _LONG,
    },
    "check_rules": {
        "rule_id": _LONG,
        "table_name": _TEXT,
        "kind": _TEXT,
        "column_name": _TEXT,
        "allowed": pa.list_(_TEXT),
        "regex": _TEXT,
        "min_value": _DOUBLE,
        "max_value": _DOUBLE,
    },
    "events": {
        "event_id": _LONG,
        "ts": pa.timestamp("us"),
        "user_id": _LONG,
        "event_type": _TEXT,
        "value": _DOUBLE,
        "props": _TEXT,
    },
    "lineitem": {
        "l_orderkey": _LONG,
        "l_partkey": _LONG,
        "l_suppkey": _LONG,
        "l_linenumber": pa.int32(),
        "l_quantity": _DOUBLE,
        "l_extendedprice": _DOUBLE,
        "l_shipdate": pa.timestamp("us"),
    },
}

NAN, INFINITY = float("nan"), float("inf")

_EDGE_CASE_VALUES = {
    "sale_id": [None, "", " s1", "S1", "é", "😀", "￮"],
    "customer_id": [
        None,
        "",
        "guest",
        "c1",
        "C1 ",
        "C1\n",
        "C１",
        "C0000000",
        "😀",
        "￮",
    ],
    "product_id": [None, "", "p1", "RÉF-1", "P1;" * 700, 'quote " and \\ and  '],
    "event_ts": [
        None,
        "",
        "2026-05-03",
        "2026-05-03T10:00:00Z",
        "2026-5-3 10:00:00",
        "2026-02-30 10:00:00",
        "2026-05-03 24:00:00",
        "2026-05-03 10:00:60",
        "2026-05-03 10:00:00\n",
        " 2026-05-03 10:00:00",
        "2026-03-08 02:30:00",
        "1969-12-31 23:59:59",
        "1582-10-10 00:00:00",
        "2062-01-01 00:00:00",
    ],
    "quantity": [None, 0, -3, 2**31 - 1, -(2**31)],
    "price": [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        0.0,
        -0.0,
        0.5,
        -2.675,
        1.005,
        0.004,
        1e-9,
    ],
}
_EDGE_CASE_OPS = [None, "", "r", "C", "u "]
_EDGE_CASE_SEQS = [None, 0, -5, 2**63 - 1, -(2**63)]
_EDGE_CASE_JSON_NUMBERS = [
    *("7", " 7 ", "+7", "007", "2.50", "1e2", ".5", "NaN", "-Infinity"),
    *("", "two", "12,50", "7d", "0x10", "１２", "1_000"),
    *(2.5, 2.0, 3_000_000_000, True, None, [1, 2], {"cents": 5}),
]
_EDGE_CASE_BODIES = [
    "",
    "  \t",
    "text",
    "null",
    "7",
    '"c"',
    "[]",
    "{}",
    '[{"op": "c"}]',
    "{'op': 1}",
]

_BASE_TIME = datetime(2026, 5, 1, tzinfo=timezone.utc)


def write(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet. Those missing from ``tables`` are written empty."""
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def build(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "landing_files": _generate_landing_files(rng),
        "bronze_changes": _generate_bronze_changes(rng),
        "silver_sales": _generate_silver_sales(rng),
        "gold_customers": _generate_gold_customers(rng),
        "source_extracts": _generate_source_extracts(rng),
        "events": _generate_events(rng),
        "lineitem": _generate_lineitem(rng),
    }


def _maybe_edge_case(
    rng: Random, rate: float, edge_cases: list, default: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < rate else default


def _generate_sale(rng: Random, sold_at: datetime, dirt: float = 0.08) -> dict:
    defaults = {
        "sale_id": _maybe_edge_case(rng, 0.4, ["hot"], f"s{rng.randrange(400)}"),
        "customer_id": _maybe_edge_case(rng, 0.3, ["C7"], f"C{rng.randrange(900)}"),
        "product_id": f"P{rng.randrange(15)}",
        "event_ts": f"{sold_at:%Y-%m-%d %H:%M:%S}",
        "quantity": rng.randint(1, 3),
        "price": rng.choice([1.0, 9.99, 19.95, 250.0]),
    }
    return {
        name: _maybe_edge_case(rng, dirt, _EDGE_CASE_VALUES[name], defaults[name])
        for name in defaults
    }


def _generate_bronze_changes(rng: Random) -> list[dict]:
    # Start with two days of valid data so that some rows pass a quality gate.
    rows = [
        _generate_sale(rng, _BASE_TIME, dirt=0)
        | {"seq": hour, "cdc_op": "cud"[hour % 3]}
        | {"_ingested_at": _BASE_TIME + timedelta(hours=hour)}
        for hour in range(48)
    ]
    for _ in range(3500):
        ingested_at = _BASE_TIME + timedelta(
            days=rng.choice([29, 30, 31, 32, 39, 40, 44, 45])
        )
        ingested_at += timedelta(
            hours=rng.randrange(24), microseconds=rng.choice([0, 0, 1, -1])
        )
        op = _maybe_edge_case(rng, 0.04, _EDGE_CASE_OPS, rng.choice("ccuuuuud"))
        seq = _maybe_edge_case(rng, 0.03, _EDGE_CASE_SEQS, rng.randrange(100_000))
        row = _generate_sale(rng, ingested_at - timedelta(hours=rng.randrange(5))) | {
            "seq": seq,
            "cdc_op": op,
        }
        prior_row = rng.choice([rows[5], rng.choice(rows), rng.choice(rows)])
        variants = [
            prior_row,
            row | {"sale_id": prior_row["sale_id"], "seq": prior_row["seq"]},
            prior_row | {"seq": (prior_row["seq"] or 0) % 100_000 + 1},
        ]
        rows.append(
            _maybe_edge_case(rng, 0.35, variants, row) | {"_ingested_at": ingested_at}
        )
    numbered_rows = [
        row | {"file_no": 7 * index - 1000} for index, row in enumerate(rows)
    ]
    return rng.sample(numbered_rows, len(numbered_rows))


def _generate_silver_sales(rng: Random) -> list[dict]:
    rows = []
    for _ in range(900):
        timestamp = _BASE_TIME - timedelta(
            days=rng.randrange(70), hours=rng.randrange(2)
        )
        op = _maybe_edge_case(rng, 0.08, [*_EDGE_CASE_OPS, "d"], rng.choice("cu"))
        audit_fields = {
            "_ingested_at": timestamp,
            "_processed_at": timestamp,
            "_source": "bronze",
        }
        rows.append(_generate_sale(rng, timestamp) | {"cdc_op": op} | audit_fields)
    return rows + rng.choices(rows, k=100)


def _generate_gold_customers(rng: Random) -> list[dict]:
    return [
        {
            "customer_id": _generate_sale(rng, _BASE_TIME)["customer_id"],
            "total_orders": rng.randrange(3),
            "total_revenue": rng.choice([None, NAN, 1.0, 9.99, 9.990001, 19.95, 250.0]),
            "avg_order_value": rng.choice([None, NAN, 1.0]),
            "_aggregated_at": _BASE_TIME,
        }
        for _ in range(700)
    ]


def _generate_source_extracts(rng: Random) -> list[dict]:
    rows, snapshot = [], {}
    for month in (1, 3, 4, 5):
        snapshot = {key: sale for key, sale in snapshot.items() if rng.random() < 0.8}
        sales = (_generate_sale(rng, _BASE_TIME) for _ in range(200))
        snapshot |= {
            sale["sale_id"]: sale for sale in sales if sale["sale_id"] is not None
        }
        extract_metadata = {"extract_date": date(2026, month, 1)}
        for sale in snapshot.values():
            rows.append(
                sale | extract_metadata | {"as_of_seq": 40_000 + rng.randrange(2)}
            )
    return rows + rng.choices(rows, k=60)


def _generate_row_image(rng: Random) -> object:
    image = _generate_sale(rng, _BASE_TIME)
    for name in ("quantity", "price"):
        image[name] = _maybe_edge_case(
            rng, 0.2, _EDGE_CASE_JSON_NUMBERS, rng.randint(1, 2)
        )
    extra_fields = {
        "channel": "web",
        "discount": rng.choice(_EDGE_CASE_JSON_NUMBERS),
        "Price": 1,
        "é": None,
    }
    image |= {
        name: value for name, value in extra_fields.items() if rng.random() < 0.15
    }
    image = {name: value for name, value in image.items() if rng.random() < 0.85}
    return _maybe_edge_case(
        rng, 0.2, [None, None, {}, [image], json.dumps(image), 7, ""], image
    )


def _generate_landing_files(rng: Random) -> list[dict]:
    bodies, edge_case_seqs = [], [*_EDGE_CASE_SEQS, 2**63, *_EDGE_CASE_JSON_NUMBERS]
    for _ in range(2500):
        seq = _maybe_edge_case(rng, 0.05, edge_case_seqs, rng.randrange(3000))
        op = _maybe_edge_case(rng, 0.04, [*_EDGE_CASE_OPS, 1], rng.choice("ccuuuud"))
        event = {
            "op": op,
            "before": _generate_row_image(rng),
            "after": _generate_row_image(rng),
            "seq": seq,
        }
        body = json.dumps(event, ensure_ascii=rng.random() < 0.5)
        malformed = [
            body[: rng.randrange(len(body))],
            f"{body} tail",
            body * 2,
            f"{body}}}",
        ]
        reformatted = [
            f" {body}\n",
            json.dumps(event, indent=1),
            body.replace('"op"', '"OP"'),
        ]
        bodies.append(
            _maybe_edge_case(
                rng, 0.1, [*_EDGE_CASE_BODIES, *malformed, *reformatted], body
            )
        )
    bodies += rng.choices(bodies, k=200)
    landing_start = datetime(2026, 7, 6, tzinfo=timezone.utc)
    return [
        {
            "file_no": 3 * n,
            "landed_at": landing_start + timedelta(days=rng.randrange(5)),
            "body": body,
        }
        for n, body in enumerate(rng.sample(bodies, len(bodies)))
    ]


def _generate_events(rng: Random) -> list[dict]:
    return [
        {
            "event_id": rng.randrange(3),
            "ts": rng.choice(
                [None, datetime(2026, 3, 8, 2, 30), datetime(2026, 3, 8, 3, 15)]
            ),
            "user_id": rng.choice([None, 0, rng.randrange(60)]),
            "event_type": rng.choice([None, "😀", "￮"]),
            "value": rng.choice([None, NAN, INFINITY, 1.5]),
            "props": rng.choice([None, "", "{}"]),
        }
        for _ in range(1500)
    ]


def _generate_lineitem(rng: Random) -> list[dict]:
    return [
        {
            "l_orderkey": rng.choice([0, rng.randrange(40)]),
            "l_partkey": rng.choice([None, 1]),
            "l_suppkey": rng.choice([None, 1]),
            "l_linenumber": rng.choice([None, 1, 2]),
            "l_quantity": rng.choice([None, NAN, 1.0]),
            "l_extendedprice": rng.choice([None, NAN, INFINITY, 1.0]),
            "l_shipdate": rng.choice(
                [None, datetime(1995, 1, 1), datetime(1995, 1, 2)]
            ),
        }
        for _ in range(800)
    ]
