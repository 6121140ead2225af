"""Builders for small test tables. All rows, including the malformed text, are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.schema import (
    LEAF_PATHS,
    START_LEAVES,
    STOP_LEAVES,
    STRUCT_PATHS,
    build_path_tree,
)
from clickloom.sources.tables import FLAT_COLUMNS, SCHEMAS

Row = dict[str, Any]

T0 = 1704067200

VALID_LEAF_VALUES = {
    "project_id": "proj-00a1f3",
    "project_name": "Project_100",
    "app_version": "1.0.9",
    "api_version": "5.0",
    "app_installed_time": T0 - 30000,
    "mac_address": "00:0a:ff:10:7c:03",
    "device_model": "Device_100",
    "last_update_time": T0 - 3000,
    "manufacturer": "Apple",
    "system_name": "Android",
    "system_version": "16.0",
    "previous_screen_name": "Page_3",
    "current_screen_name": "Page_3",
    "nav_id": "nav-9b20ce",
    "nav_type": "swipe",
    "session_id": "session-4d77e0",
    "event_id": "event-00002b",
    "event_type": "scroll",
    "test_id": "test-c0de11",
    "gh_type": "userInteraction",
    "gh_sub_type": "tap",
    "payload_type": "video",
    "category": "news",
    "title": "Title_7",
    "description": "Description for event 3",
    "tags": ["tag5", "tag2", "tag5"],
    "url": "https://example.com/resource/5e1f08",
    "media_format": "jpg",
    "media_language": "fr",
    "media_size": 500,
    "rating": 5.0,
    "latitude": 0.000012,
    "longitude": -179.999999,
    "user_label": "user4",
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    'say "hi"',
    "it's",
    "back\\slash",
    "two\nlines\r\n",
    "\x00\x1f\x7f",
    "é😀\u2028",
    "None",
    "{}",
]


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``T0``."""
    return datetime.fromtimestamp(T0, UTC) + timedelta(seconds=seconds)


def body(
    start: int | None = 0,
    dwell: int | None = 5,
    without: str | None = None,
    **overrides: Any,
) -> Row:
    """Build a valid event body starting at ``T0 + start``, then apply leaf overrides and null the ``without`` struct."""
    start_time = None if start is None else T0 + start
    stop_time = None if start_time is None or dwell is None else start_time + dwell
    values = (
        VALID_LEAF_VALUES
        | dict.fromkeys(START_LEAVES, start_time)
        | dict.fromkeys(STOP_LEAVES, stop_time)
        | overrides
    )
    tree = build_path_tree({path: values[name] for name, path in LEAF_PATHS.items()})
    if without:
        parent, _, key = without.rpartition(".")
        (get_value_at_path(tree, parent) if parent else tree)[key] = None
    return tree


def get_value_at_path(tree: Row | None, path: str) -> Any:
    """Return the value at a dotted path in nested dictionaries, or ``None`` if the path does not exist."""
    for key in path.split("."):
        tree = tree.get(key) if isinstance(tree, dict) else None
    return tree


def flatten_body(tree: Row | None) -> Row:
    """Return an event body's leaf values keyed by flat name, plus the paths of its outermost null structs."""
    null_struct_paths = [
        path
        for path in STRUCT_PATHS
        if get_value_at_path(tree, path) is None
        and (
            "." not in path
            or get_value_at_path(tree, path.rpartition(".")[0]) is not None
        )
    ]
    leaves = {name: get_value_at_path(tree, path) for name, path in LEAF_PATHS.items()}
    return leaves | {"null_structs": None if tree is None else null_struct_paths}


def event(
    event_no: int,
    user_no: int | None = 1,
    run_id: int = 1,
    queued: float = 0,
    **overrides: Any,
) -> Row:
    """Build an ``app_events`` row."""
    overrides.setdefault("event_id", f"event-{event_no % 16**6:06x}")
    keys = {"event_no": event_no, "run_id": run_id, "user_no": user_no}
    return keys | {"queued_at": at(queued), "body": body(**overrides)}


def make_receipt(
    attempt_no: int, event_no: int, status: int = 200, sent: float = 0, **overrides: Any
) -> Row:
    """Build a ``send_receipts`` row."""
    row = {
        "attempt_no": attempt_no,
        "run_id": 1,
        "event_no": event_no,
        "status": status,
        "sent_at": at(sent),
    }
    defaults = {
        "event_id": f"event-{event_no:06x}",
        "message": "",
        "transport_error": False,
        "elapsed_ms": 5,
    }
    return row | defaults | overrides


def run(
    run_id: int,
    preset: str = "compact",
    pause_ms: int | None = 100,
    is_captured: bool = True,
) -> Row:
    """Build a ``delivery_runs`` row."""
    row = {
        "run_id": run_id,
        "preset": preset,
        "requested_at": at(0),
        "pause_ms": pause_ms,
        "is_captured": is_captured,
    }
    return row | {"collector_url": f"https://collector-{run_id % 2}.invalid/events"}


def make_arrow_table(name: str, rows: list[Row]) -> pa.Table:
    """Build an Arrow table from rows, using the schema of the named standard table."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def frame(spark: SparkSession, name: str, rows: list[Row]) -> DataFrame:
    """Build a DataFrame from rows, using the schema of the named standard table."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: list[Row]) -> str:
    """Write the given tables to ``folder`` as Parquet. All other standard tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[Row]]:
    """Generate all standard tables with data as dirty and skewed as their data contracts allow."""
    rng = random.Random(seed)
    events = [_make_edge_case_event(rng, event_no) for event_no in range(-5, 400)]
    receipts = [
        _make_edge_case_receipt(rng, 3 * i, rng.choice(events[:300]))
        for i in range(500)
    ]
    collector_lines = [
        _make_edge_case_collector_line(rng, line_no, rng.choice(events[:120]))
        for line_no in range(250)
    ]
    console_lines = [
        {"line_no": line_no, "run_id": 1, "raw_text": _make_edge_case_log_message(rng)}
        for line_no in range(120)
    ]
    nav_steps = [
        (0, None, None, 0, at(0.9)),
        (-1, None, "", -3, at(-0.1)),
        (2**63 - 1, 1, "é", 2**31 - 1, at(1)),
        (-(2**63), 1, "é", None, None),
    ]
    planned_sessions = [
        (-1, 1, "s", T0, None, None),
        (0, 1, "s", T0, 0, 0),
        (1, None, None, None, 0, 2),
        (2, 2, "", T0, -1, 5),
        (3, 2, "", T0, 9, None),
        (2**63 - 1, 2, "", T0, 4000, 4200),
    ]
    external_event_ids = [0, 1, 1, -1, 16**6, 2**63 - 1, -(2**63)]

    def to_dicts(table: str, rows: list[tuple]) -> list[Row]:
        return [
            dict(zip(StructType.fromDDL(SCHEMAS[table]).names, row)) for row in rows
        ]

    def with_duplicates(rows: list[Row]) -> list[Row]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        return rng.sample(all_rows, len(all_rows))

    return {
        "app_events": with_duplicates(events),
        "send_receipts": with_duplicates(receipts),
        "collector_lines": with_duplicates(collector_lines),
        "console_lines": with_duplicates(console_lines),
        "flat_events": [
            _make_edge_case_flat_row(rng, row_id, rng.choice(events))
            for row_id in range(150)
        ],
        "delivery_runs": [
            run(1),
            run(2, "wide", 10),
            run(3, "compact", None),
            run(4, "Compact", -1, False),
            run(8),
        ],
        "screens": [
            {"screen_no": 7 * i, "screen_name": name, "app_area": None}
            for i, name in enumerate("abcz")
        ],
        "app_users": [
            {
                "user_no": user_no,
                "preset": preset,
                "signed_up_at": signed_up_at,
                "is_scripted": is_scripted,
            }
            for user_no, preset, signed_up_at, is_scripted in [
                (-1, "compact", at(-0.5), True),
                (1, "wide", at(0), False),
                (2, None, None, None),
                (3, "Compact", at(8 * 86400), True),
                (5, "compact", at(5), False),
                (99, "other", at(6 * 86400), None),
            ]
        ],
        "nav_steps": to_dicts("nav_steps", nav_steps),
        "planned_sessions": to_dicts("planned_sessions", planned_sessions),
        "events": [
            {
                "event_id": event_id,
                "ts": at(-0.25) if event_id else None,
                "user_id": event_id or None,
                "event_type": text,
            }
            for event_id, text in zip(external_event_ids, [None, *EDGE_CASE_TEXTS])
        ],
    }


def _make_edge_case_event(rng: random.Random, event_no: int) -> Row:
    choice = rng.choice
    is_hot_key = rng.random() < 0.4
    start = choice([0, 3590, 86390, 8 * 86400, 32 * 86400]) + choice(
        [0, 0, 10, 20, 30, 1800, 3601, 5402]
    )
    screens = ["a", "a", "b", "c", "A", "a ", "", "é", "😀", "\uffff", None]
    return event(
        event_no,
        user_no=1 if is_hot_key else choice([None, -1, 1, 2, 3, 4, 5]),
        run_id=1 if is_hot_key else choice([2, 3, 4, 5]),
        queued=start + choice([-5, 0, 3600, 3600.000001, 200000]),
        start=choice([start] * 12 + [None]),
        dwell=choice([5, 5, 5, 0, -7, 61, 90000, None]),
        without=choice([None] * 60 + list(STRUCT_PATHS)),
        session_id=(
            "session-aaaaaa"
            if is_hot_key
            else choice(["session-aaaaaa", "session-bbbbbb", "", None])
        ),
        event_id=choice(
            [f"event-{event_no % 97:06x}"] * 6
            + ["event-00000a\n", "EVENT-00000A", "", None]
        ),
        event_type=choice(["view", "scroll", "click", "Click", None]),
        previous_screen_name=choice(screens),
        current_screen_name=choice(screens),
        manufacturer=choice(["Apple", "APPLE", "Éclair", "(unknown)", None]),
        app_version=choice(["1.0", "(all)", None]),
        mac_address=choice(
            [None, "", "02:00:00:00:00:00", "aa:bb:cc:dd:ee:ff\n"] * 30
            + ["AA-BB-CC-DD-EE-FF"] * 2
        ),
        title=choice(EDGE_CASE_TEXTS),
        description=choice([*EDGE_CASE_TEXTS, None, "long " * 5000]),
        tags=choice(
            [
                None,
                [],
                [None],
                ["a", "b"],
                ["b", "a", "a"],
                ["", "😀", "\uffff", None],
                ["a,b"],
            ]
        ),
        category=choice(["news", "news ", None]),
        url=(
            "hub"
            if is_hot_key and rng.random() < 0.5
            else choice([None, "?", "u1?x=1", *(f"u{n}" for n in range(14))])
        ),
        media_language=choice(["en", "fr", "EN", None]),
        media_size=choice([500, 5000, 5001, 2**53, 2**53 + 1, None]),
        rating=choice([1.0, 5.0, 0.0, -0.0, 3.3, 1e300, None]),
        latitude=choice([90.0, -90.0, -0.000012, 0.5, 90.5, None]),
        longitude=choice([180.0, -180.0, -179.999999, 0.1 + 0.2, 361.5]),
    )


def _make_edge_case_receipt(rng: random.Random, attempt_no: int, sent: Row) -> Row:
    choice = rng.choice
    status = choice([200, 299, 199, 300, 401, 429, 500, 500, 503])
    return make_receipt(
        attempt_no,
        choice([sent["event_no"]] * 9 + [999]),
        status,
        sent_at=sent["queued_at"]
        + timedelta(seconds=choice([-0.000001, 0, 0.105, 0.9, 86400, 86400.000001])),
        run_id=sent["run_id"],
        event_id=get_value_at_path(sent["body"], LEAF_PATHS["event_id"]),
        message=choice(
            [
                *EDGE_CASE_TEXTS,
                None,
                "Shard 12 at 0X1fA\tfailed ",
                "shard 7 at 10xf failed",
                "É\u00a0",
                "%s",
            ]
        ),
        transport_error=status == 500 and rng.random() < 0.5,
        elapsed_ms=choice([5, 5, 0, 2**31 - 1, None]),
    )


def _make_edge_case_collector_line(rng: random.Random, line_no: int, sent: Row) -> Row:
    text = json.dumps(sent["body"], ensure_ascii=rng.random() < 0.5)
    corrupted_texts = [
        None,
        " ",
        "[]",
        "null",
        text[:-1],
        text + "x",
        f"[{text}]",
        f"{text} {text}",
        f" \n{text}\t",
    ]
    schema_drift_texts = [
        '{"eventInformation": {"eventId": 5, "sessionId": "s"}, "user": "u"}',
        '{"eventInformation": "text", "User": "u", "a/b": {"~": [{"hidden": 1}], "c": true, "d": 1e3}}',
        "{}",
    ]
    raw_text = rng.choice([text] * 12 + corrupted_texts + schema_drift_texts)
    return {
        "line_no": line_no,
        "run_id": sent["run_id"],
        "received_at": at(rng.randrange(4)),
        "raw_text": raw_text,
    }


def _make_edge_case_log_message(rng: random.Random) -> str | None:
    event_id = rng.choice(["event-00002b", "None", "", "a b", "a:b", "é\n"])
    sent_message = f"✅ Événement {event_id} envoyé - Statut: {rng.choice(['200', '503', '20', '2000', '٢٠٠', '200\n'])}"
    error_message = f"❌ Erreur lors de l'envoi de l'événement {event_id}: {rng.choice(['', 'a: b', 'x\ny', 'None'])}"
    body_repr = repr(body(title=rng.choice(EDGE_CASE_TEXTS)))
    return rng.choice(
        [
            sent_message,
            sent_message,
            error_message,
            error_message,
            body_repr,
            " " + sent_message,
            error_message[:20],
            body_repr[:-1],
            None,
        ]
    )


def _make_edge_case_flat_row(rng: random.Random, row_id: int, source_event: Row) -> Row:
    leaves = flatten_body(source_event["body"]) | {
        "title": f"revision {row_id}",
        "rating": rng.choice([2.5, None]),
    }
    extra_fields = {
        "user_no": source_event["user_no"],
        "start_time": leaves["section_start"],
        "stop_time": leaves["section_stop"],
    }
    updated_at = rng.choice([None, source_event["queued_at"], at(0), at(90 * 86400)])
    return {"row_id": row_id, "updated_at": updated_at} | {
        name: (leaves | extra_fields)[name] for name in FLAT_COLUMNS
    }
