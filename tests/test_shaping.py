"""Test nesting and flattening, daily exports, the event store, and event IDs."""

import json
import re
from pathlib import Path

import pytest

from clickloom.operators.merge import EventStore
from clickloom.operators.quality import (
    VALIDATION_RULES,
    flag_violations,
    make_event_ids_unique,
)
from clickloom.operators.shape import nest_columns, nest_flat_rows, select_paths
from clickloom.plans import quality
from clickloom.plans.shared import EVENTS
from clickloom.sources.exports import list_day_folders, read_daily, write_daily
from clickloom.sources.tables import read_table
from tests.builders import T0, event, flatten_body, frame
from tests.support import assert_same_rows, query, collect_rows

SECONDS_PER_DAY = 86400


def test_nest_columns_and_select_paths_round_trip(spark):
    nested_df = nest_columns(
        spark.range(1),
        {"a.b": "id", "c": "'fixed'", "a.it's odd": "id + 1"},
        keep=["id"],
    )
    assert collect_rows(nested_df) == [
        {"id": 0, "body": {"a": {"b": 0, "it's odd": 1}, "c": "fixed"}}
    ]
    assert collect_rows(select_paths(nested_df, {"x y": "a.it's odd", "z": "c"})) == [
        {"x y": 1, "z": "fixed"}
    ]


def test_rejects_path_used_as_both_value_and_struct(spark):
    with pytest.raises(ValueError, match="both for a value and for a struct"):
        nest_columns(spark.range(1), {"a": "id", "a.b": "id"})


@pytest.mark.parametrize("path", ["payload.nothing", "user.name", "Payload.title", ""])
def test_rejects_unknown_path(spark, path):
    with pytest.raises(ValueError, match="unknown paths"):
        select_paths(frame(spark, "app_events", []), {"value": path})


def test_validates_flat_schema_before_nesting(spark):
    flat_df = (
        frame(spark, "flat_events", []).drop("title").withColumnRenamed("url", "link")
    )
    with pytest.raises(ValueError, match="title must be string but is missing"):
        nest_flat_rows(flat_df)
    with pytest.raises(ValueError, match="rating must be double but is string"):
        nest_flat_rows(flat_df.withColumn("rating", flat_df.link))


def test_daily_export_overwrites_only_affected_partitions(spark, tmp_path):
    first_batch = [
        event(1, queued=-0.000001),
        event(2, queued=0),
        event(3, queued=SECONDS_PER_DAY - 1),
        event(4, queued=SECONDS_PER_DAY),
    ]
    second_batch = [event(5, queued=5), event(6, queued=6, event_id="event-000005")]
    write_daily(frame(spark, "app_events", first_batch), str(tmp_path))
    write_daily(frame(spark, "app_events", second_batch * 2), str(tmp_path))

    expected = {
        "2023-12-31": first_batch[:1],
        "2024-01-01": second_batch,
        "2024-01-02": first_batch[3:],
    }
    on_disk = {
        day: [
            json.loads(line)
            for file in Path(partition_dir.removeprefix("file:")).glob("part-*")
            for line in file.open()
        ]
        for day, partition_dir in list_day_folders(spark, str(tmp_path)).items()
    }
    assert on_disk == {
        day: [row["body"] for row in rows] for day, rows in expected.items()
    }
    read_back = [
        (str(row["queued_day"]), row["body"])
        for row in collect_rows(read_daily(spark, str(tmp_path)))
    ]
    assert sorted(read_back, key=str) == [
        (day, row["body"]) for day, rows in expected.items() for row in rows
    ]
    text_reader_bodies = [
        json.loads(row.value) for row in spark.read.text(str(tmp_path)).collect()
    ]
    assert sorted(text_reader_bodies, key=str) == sorted(
        (body for _, body in read_back), key=str
    )


def test_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    events_df = read_table(spark, odd_dir, "app_events")
    flat_df = read_table(spark, odd_dir, "flat_events")
    baseline_store = EventStore(spark, f"{tmp_path}/once")
    replayed_store = EventStore(spark, f"{tmp_path}/again")
    baseline_store.merge_queued(events_df)
    baseline_store.merge_flat(flat_df)
    replayed_store.merge_flat(flat_df)
    replayed_store.merge_queued(events_df)
    replayed_store.merge_flat(flat_df)

    reopened_store = EventStore(spark, f"{tmp_path}/again")
    merged_rows = collect_rows(baseline_store.read())
    quarantined_rows = collect_rows(baseline_store.read_quarantine())
    assert_same_rows(collect_rows(reopened_store.read()), merged_rows)
    assert_same_rows(collect_rows(reopened_store.read_quarantine()), quarantined_rows)
    assert (
        {row["origin"] for row in quarantined_rows}
        == {row["origin"] for row in merged_rows}
        == {"app_events", "flat_events"}
    )
    assert {"missing user_no", "missing session_id, event_id"} <= {
        row["reason"] for row in quarantined_rows
    }


def test_each_violation_sets_only_its_own_flag(spark):
    cases = [
        (None, {}),
        ("missing_leaf", {"without": "eventInformation"}),
        ("missing_leaf", {"tags": ["tag1", None]}),
        ("bad_id", {"test_id": "test-c0de11\n"}),
        ("bad_id", {"nav_id": "nav-9B20CE"}),
        ("bad_mac", {"mac_address": "00-0a-ff-10-7c-03"}),
        ("bad_code", {"gh_type": "heartbeat"}),
        ("out_of_range", {"tags": []}),
        ("out_of_range", {"longitude": 180.000001}),
        ("bad_times", {"dwell": -1}),
        ("bad_times", {"payload_stop": T0 + 6}),
        ("bad_times", {"app_installed_time": 7, "last_update_time": 7}),
    ]
    events_df = frame(
        spark,
        "app_events",
        [event(event_no, **overrides) for event_no, (_, overrides) in enumerate(cases)],
    )
    for row, (flag, _) in zip(
        collect_rows(flag_violations(events_df)), cases, strict=True
    ):
        assert [name for name in (*VALIDATION_RULES, "is_valid") if row[name]] == [
            flag or "is_valid"
        ]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_lowest_event_no_keeps_duplicate_id(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rows = collect_rows(quality.reissue_event_ids(spark, input_dir))
    new_ids = [row.pop("new_event_id") for row in rows]
    keeps_id_sql = (
        "event_id IS NOT NULL AND event_no = min(event_no) OVER (PARTITION BY event_id)"
    )
    expected_sql = f"SELECT event_no, event_id AS old_event_id, NOT ({keeps_id_sql}) AS reissued FROM {EVENTS}"
    assert_same_rows(rows, query(input_dir, expected_sql))
    assert len(set(new_ids)) == len(new_ids)
    for row, new_id in zip(rows, new_ids):
        assert (
            re.fullmatch("event-[0-9a-f]{16}", new_id)
            if row["reissued"]
            else new_id == row["old_event_id"]
        )


def test_reissue_changes_only_id_and_avoids_collisions(spark):
    event_without_id = event(1, without="eventInformation")
    [reissued_event] = collect_rows(
        make_event_ids_unique(frame(spark, "app_events", [event_without_id]))
    )
    old = flatten_body(event_without_id["body"])
    new = flatten_body(reissued_event["body"])
    assert {name for name in old if old[name] != new[name]} == {
        "event_id",
        "null_structs",
    }

    colliding_event = event(2, event_id=new["event_id"], without="payload.metadata")
    rows = collect_rows(
        make_event_ids_unique(
            frame(spark, "app_events", [event_without_id, colliding_event])
        ).orderBy("event_no")
    )
    assert rows[1]["body"] == colliding_event["body"]
    assert flatten_body(rows[0]["body"])["event_id"] not in (None, new["event_id"])
