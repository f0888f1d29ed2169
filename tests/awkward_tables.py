"""Edge-case input tables that still satisfy their key constraints.

All data is synthetic, including the deliberately corrupted JSON and the error messages. Each large
table is skewed, with about a third of its rows on one key, and many timestamps tie to the second.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tablefollow.sources.schemas import VOTER_TYPES

START = datetime(2026, 7, 10)
BULK_UPDATE_TS = datetime(2026, 7, 24, 2, 30)
NEW_YORK_DST_GAP_TS = datetime(2027, 3, 14, 2, 30)

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "null",
    r"\N",
    "\\",
    r"\\n",
    '"',
    ',"',
    "#",
    "007",
    "moved",
]
TEXTS += [
    "x\ny",
    "x\r\ny",
    "\r",
    "\t",
    "\0",
    "\ufeffé",
    "\u2028",
    "😀" * 10,
    "😀" * 11,
    "w" * 60,
]
TABLE_NAMES = ["busy", "Busy", "busy ", "", "é", "e", "😀", "\uffff", 'q"\n', "a/b"]
TABLE_NAMES += ["t1", "t2", "t3", "t4"]
SOURCES = ["field_app", "archive", "Archive"]
COLUMN_LISTS = [
    None,
    "",
    " ",
    "[]",
    '["id", "updated_at"]',
    '["id","id"]',
    '["id", "n", "a.b", ""]',
]
COLUMN_LISTS += ["[1]", '["a", null]', '[["a"]]', '{"a": "b"}', "null", '"id"']
COLUMN_LISTS += ['["id"] x', '["id"', "['id']"]
NUMBERS = [None, -1, 0, 1, 1, 2, 3, 7, 30, 2**31 - 1]
JSON_VALUES = [None, True, False, 0, 1, -1, 60, 2.5, 60.0, 2**31, 2**70]
JSON_VALUES += ["60", "", [], ["a"], [1], {}]


def write_edge_case_tables(schema_dir: Path, output_dir: Path, seed: int = 1) -> None:
    """Write all input tables to ``output_dir``, using the schemas of those in ``schema_dir``."""
    rng = Random(seed)
    source_rows = _make_source_rows(rng)
    voters = [_make_voter(rng, key) for key in _make_voter_ids(rng)]
    tables = {
        "booth_voter": voters,
        "booth_voter_dest": _make_voter_destination(rng, voters),
        "booth_voter_feed": _add_duplicates(rng, _make_voter_feed(rng, voters)),
        "calendar_entries": _make_calendar_entries(rng),
        "lineitem": _add_duplicates(rng, _make_line_items(rng)),
        "source_rows": source_rows,
        "dest_rows": _make_dest_rows(rng, source_rows),
        "sync_config": [
            _make_config(rng, name) for name in TABLE_NAMES[:-2] + list("klmnopqrstuv")
        ],
        "local_config": _make_local_config(),
        "sync_status": [
            _make_status(rng, name) for name in TABLE_NAMES[3:] + list("klmxyz")
        ],
        "sync_history": [
            _run(rng, run_id) for run_id in rng.sample(range(-99, 5000), 700)
        ],
        "sync_log": _add_duplicates(
            rng, [_make_log_line(rng, line_id) for line_id in range(1500)]
        ),
        "api_requests": _add_duplicates(
            rng, [_make_request(rng, request_id) for request_id in range(600)]
        ),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = pq.read_schema(schema_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 10)


def _random_table_name(rng: Random) -> str:
    return "busy" if rng.random() < 0.33 else rng.choice(TABLE_NAMES)


def _random_watermark(rng: Random) -> datetime | None:
    regular_ts = START + timedelta(
        hours=rng.choice([-936, -30, -24, -1, 1, 2, 30, 330, 900])
    )
    edge_cases = [None, START, datetime(1969, 12, 31, 23, 59, 59), NEW_YORK_DST_GAP_TS]
    return rng.choice(
        [BULK_UPDATE_TS, BULK_UPDATE_TS, regular_ts, rng.choice(edge_cases)]
    )


def _make_voter_ids(rng: Random) -> list[str]:
    edge_case_ids = [
        "",
        "0",
        "00",
        "-1",
        "é",
        "E",
        "e",
        "e ",
        "😀",
        "～",
        r"\N",
        "x\ny",
        "#1",
        "i" * 27,
    ]
    return edge_case_ids + sorted(
        {f"{rng.choice('kK')}{rng.randrange(2500)}" for _ in range(3600)}
    )


def _make_voter(rng: Random, key: str) -> dict:
    row = {
        name: rng.choice(
            TEXTS[:-2] * 9 + TEXTS if dtype == "string" else [None, -1, 0, 1, 1, 2]
        )
        for name, dtype in VOTER_TYPES.items()
    }
    return row | {
        "id": key,
        "sir_verified": rng.choice([1, 1, 1, 1, 0, 2, None]),
        "created_at": START - timedelta(days=int(rng.expovariate(1)), seconds=1),
        "updated_at": START if key in ("", "0", "00", "-1") else _random_watermark(rng),
    }


def _mutate_voter(rng: Random, voter: dict) -> dict:
    new_values = _make_voter(rng, voter["id"])
    changed_columns = rng.sample(sorted(new_values), rng.choice([0, 0, 1, 2, 20]))
    return voter | {name: new_values[name] for name in changed_columns}


def _make_voter_destination(rng: Random, voters: list[dict]) -> list[dict]:
    rows = [_mutate_voter(rng, voter) for voter in rng.sample(voters, 900)]
    rows += [_make_voter(rng, key) for key in ("gone", "È", "k1 ")]
    return [row | {"review_note": rng.choice(TEXTS)} for row in rows]


def _make_voter_feed(rng: Random, voters: list[dict]) -> list[dict]:
    rows = []
    for change_id in rng.sample(range(5000), 600):
        voter = voters[20] if rng.random() < 0.33 else rng.choice(voters[:150])
        arrived_at = BULK_UPDATE_TS + timedelta(
            days=rng.randrange(3), seconds=rng.choice([0, 29.999999, 30, 31, 60, 95.5])
        )
        change_metadata = {"change_id": change_id, "source_name": rng.choice(SOURCES)}
        null_created_at = {"created_at": None} if rng.random() < 0.1 else {}
        oversized_path = {"file_path": "é" * 32_768} if rng.random() < 0.01 else {}
        rows.append(
            _mutate_voter(rng, voter)
            | change_metadata
            | null_created_at
            | oversized_path
        )
        rows[-1]["arrived_at"] = arrived_at
    return rows


def _make_calendar_entries(rng: Random) -> list[dict]:
    adjacent_timestamps = [
        BULK_UPDATE_TS + timedelta(microseconds=n) for n in (499_998, 499_999, 500_000)
    ]
    return [
        {
            "id": key,
            "slug": rng.choice(
                [None, "", "cafe", "Café", "CAFE", "cafe ", "ca-fe", f"s{key}"]
            ),
            "title": rng.choice(TEXTS),
            "event_date": rng.choice([None, START.date()]),
            "fee": rng.choice(
                [None, Decimal("0.0001"), Decimal("-99999999999999.9999")]
            ),
            "rating": rng.choice([None, float("nan"), float("inf"), 0.1]),
            "is_public": rng.choice([None, True, False]),
            "tags": rng.choice([None, [], [None], ["b", "a", ""]]),
            "venue": rng.choice([None, {}, {"hall": "", "seats": 0}]),
            "thumbnail": rng.choice([None, b"", b"\x00\xff"]),
            "created_at": START,
            "updated_at": rng.choice([*adjacent_timestamps, _random_watermark(rng)]),
        }
        for key in [*range(-3, 900), 2**63 - 1, 2**53 + 1]
    ]


def _make_line_items(rng: Random) -> list[dict]:
    return [
        {
            "l_orderkey": rng.randrange(8990, 9010),
            "l_linenumber": rng.choice([None, 2, 3, 4, 10]),
            "l_shipdate": rng.choice(
                [None, *(datetime(y, 1, 1) for y in (1997, 1998, 1999))]
            ),
            "l_partkey": rng.choice([None, 1]),
            "l_suppkey": rng.choice([None, 1]),
            "l_quantity": rng.choice([None, float("nan"), 1.0]),
            "l_extendedprice": rng.choice([None, float("inf"), -1.0]),
        }
        for _ in range(500)
    ]


def _maybe_corrupt(rng: Random, text: str) -> str | None:
    corrupted = [
        None,
        "",
        text[:-1],
        text + "}",
        text + " x",
        f"[{text}]",
        text.replace('"', "'"),
    ]
    return rng.choice([*corrupted, f" {text}\n"]) if rng.random() < 0.15 else text


def _make_source_rows(rng: Random) -> list[dict]:
    keys = {
        (
            rng.choice(SOURCES),
            rng.choice("aaabc"),
            rng.choice(["0", "", "é", str(n // 4)]),
        )
        for n in range(1500)
    }
    rows = []
    for source_name, source_table, record_id in sorted(keys):
        fields = rng.sample(
            ["id", "updated_at", "n", "N", "a.b", ""], rng.choice([0, 5, 6])
        )
        row_json = json.dumps(
            {name: rng.choice([None, 1, {"x": 1}]) for name in fields}
        )
        rows.append(
            {
                "source_name": source_name,
                "source_table": source_table,
                "record_id": record_id,
                "watermark_at": _random_watermark(rng),
                "row_json": _maybe_corrupt(rng, row_json),
            }
        )
    return rows


def _make_dest_rows(rng: Random, source_rows: list[dict]) -> list[dict]:
    overrides = [
        {},
        {},
        {"row_json": None},
        {"watermark_at": None},
        {"record_id": "gone"},
    ]
    sampled_rows = [row | rng.choice(overrides) for row in rng.sample(source_rows, 200)]
    rows_by_key = {(row["source_table"], row["record_id"]): row for row in sampled_rows}
    return [row | {"dest_table": row["source_table"]} for row in rows_by_key.values()]


def _make_config(rng: Random, table_name: str) -> dict:
    numeric_settings = "poll_interval batch_size no_data_threshold backoff_multiplier max_poll_interval"
    source_table = rng.choice("aabcz")
    return {setting: rng.choice(NUMBERS) for setting in numeric_settings.split()} | {
        "table_name": table_name,
        "source_name": rng.choice(SOURCES),
        "source_table": source_table,
        "dest_table": rng.choice([source_table, source_table, table_name]),
        "enabled": (
            1 if table_name == "busy" else rng.choice([1, 1, 1, 1, 1, 0, 2, None])
        ),
        "watermark_column": rng.choice([None, "updated_at", "Updated_At"]),
        "primary_key": rng.choice([None, "id", ""]),
        "columns_json": rng.choice(COLUMN_LISTS + COLUMN_LISTS[4:7] * 3),
        "filters_json": rng.choice(COLUMN_LISTS),
        "last_synced_at": _random_watermark(rng),
        "last_record_id": rng.choice([None, "", "2", "é"]),
    }


def _make_local_config() -> list[dict]:
    defaults = {
        "source_name": "local",
        "source_table": "calendar_entries",
        "enabled": 1,
    }
    defaults |= {
        "primary_key": "id",
        "watermark_column": "updated_at",
        "columns_json": COLUMN_LISTS[4],
    }
    cases = {
        "../all defaults": {},
        "text key": {
            "source_table": "booth_voter",
            "last_synced_at": START,
            "last_record_id": "-",
        },
        "numbers": {
            "last_synced_at": BULK_UPDATE_TS,
            "last_record_id": "99",
            "batch_size": -1,
        },
        "no number": {"last_synced_at": BULK_UPDATE_TS, "last_record_id": "abc"},
        "id without time": {
            "last_record_id": "abc",
            "filters_json": '["", "fee > 0 OR id = 1"]',
        },
        "by date": {
            "watermark_column": "event_date",
            "columns_json": '["event_date", "id"]',
        },
        "same destination": {"dest_table": "numbers", "filters_json": '["is_public"]'},
        "fails while running": {"filters_json": '["title > 1"]'},
        "cut off": {"columns_json": '["id"'},
        "no key": {"primary_key": None},
        "other source": {"source_name": "Local"},
        "not quite enabled": {"enabled": 2},
    }
    return [
        defaults | {"table_name": name, "dest_table": name} | overrides
        for name, overrides in cases.items()
    ]


def _make_status(rng: Random, table_name: str) -> dict:
    return {
        "table_name": table_name,
        "status": rng.choice([None, "idle", "running", "error", "Error"]),
        "last_sync_at": rng.choice([None, _random_watermark(rng)]),
        "last_sync_duration_ms": rng.choice(NUMBERS),
        "last_sync_rows": rng.choice(NUMBERS),
        "last_error": rng.choice(TEXTS),
        "last_error_at": _random_watermark(rng),
        "consecutive_errors": rng.choice(NUMBERS),
        "total_rows_synced": rng.choice([None, 0, 2**40]),
    }


def _run(rng: Random, run_id: int) -> dict:
    table_name = _random_table_name(rng)
    base_ts = rng.choice(
        [START, datetime(2026, 8, 3), datetime(2026, 8, 10), NEW_YORK_DST_GAP_TS]
    )
    offset_seconds = rng.choice([0, 0, -1, 330.5, *range(-1800, 1800, 150)])
    completed_at = base_ts + timedelta(seconds=offset_seconds)
    failed = table_name == "t1" or (table_name != "t2" and rng.random() < 0.4)
    return {
        "run_id": run_id,
        "table_name": table_name,
        "status": rng.choice(["error", "error", "Success"]) if failed else "success",
        "rows_synced": 0 if table_name == "t2" else rng.choice(NUMBERS + [0] * 9),
        "duration_ms": rng.choice(NUMBERS),
        "error_message": rng.choice(
            [*TEXTS[:9], " Row 12\t\r ÉND 3 \nmore", "row 7 Énd ٣"]
        ),
        "started_at": completed_at - timedelta(seconds=rng.choice([0, 1, 120])),
        "completed_at": completed_at,
    }


def _make_log_line(rng: Random, line_id: int) -> dict:
    base_ts = rng.choice(
        [datetime(2026, 8, 16, 23, 55), START, START, NEW_YORK_DST_GAP_TS]
    )
    event_ts = base_ts + timedelta(
        seconds=rng.choice([0, 0, -0.0005, -1.5, -rng.randrange(9000)])
    )
    timestamps = [
        "2026-08-01 00:00:00",
        "2026-08-01T00:00:00.5",
        "2026-07-01T00:00:00",
    ] * 3
    timestamps += [
        "2026-02-30T00:00:00",
        "2026-08-01",
        "2026-08-01T00:00:00Z",
        "2026-08-01T24:00:00",
    ]
    timestamps += ["2026-08-01T00:00:00.1234567", "2026-08-01T00:00:00\n", 5, None]
    ids = ["", "a", "B", "😀", "\uffff", "7", 7, None]
    event_types = "fetch_start write_start write_complete no_data sync_complete sync_error watermark idle"
    event = {
        "event": rng.choice(event_types.split() + ["sync_start"] * 3 + ["other"]),
        "table": _random_table_name(rng),
        "timestamp": event_ts.isoformat(),
        **{name: rng.choice(JSON_VALUES) for name in ("rows", "row_count", "error")},
        "duration_ms": rng.choice([*JSON_VALUES, 999, 1000, 2500]),
        "last_ts": rng.choice(timestamps),
        "last_id": rng.choice(ids),
        "watermark": {
            "last_timestamp": rng.choice(timestamps),
            "last_id": rng.choice(ids),
        },
    }
    event[rng.choice(sorted(event))] = rng.choice(JSON_VALUES + timestamps)
    del event[rng.choice(sorted(event))]
    event_json = json.dumps(event).replace(
        "sync_", rng.choice(["sync_", "sync\\u005f"])
    )
    return {
        "line_id": line_id,
        "shipped_at": START,
        "log_line": _maybe_corrupt(rng, event_json),
    }


def _make_request(rng: Random, request_id: int) -> dict:
    body = {
        name: rng.choice(["a", "b", ""]) for name in ("source_name", "source_table")
    }
    body |= {"dest_table": str(request_id), "remark": {"poll_interval": 0}}
    settings = {
        "enabled": rng.random() < 0.6,
        "poll_interval": 60,
        "columns": ["id", ""],
    }
    settings |= {
        "batch_size": request_id,
        "no_data_threshold": 0,
        "timezone_offset": -8,
    }
    settings |= {
        "filters": [],
        "primary_key": "uid",
        "max_poll_interval": 9,
        "backoff_multiplier": 3,
    }
    body |= {name: settings[name] for name in rng.sample(sorted(settings), 3)}
    if rng.random() < 0.4:
        body[rng.choice(sorted(body))] = rng.choice(JSON_VALUES)
    if rng.random() < 0.2:
        body = dict(rng.sample(sorted(body.items()), rng.randrange(3)))
    request_kinds = [
        "create",
        "create",
        "update",
        "update",
        "delete",
        "get",
        "cancel",
        "Create",
    ]
    return {
        "request_id": request_id,
        "requested_at": START + timedelta(seconds=rng.choice([0, rng.randrange(50)])),
        "request_kind": rng.choice(request_kinds),
        "table_name": None if rng.random() < 0.05 else _random_table_name(rng),
        "body_json": _maybe_corrupt(rng, json.dumps(body)),
    }
