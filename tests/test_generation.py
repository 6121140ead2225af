"""Tests for session and navigation expansion, synthetic event generation, and replay of recorded events."""

import json
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clickloom.operators.expand import validate_plans, expand_plans, repeat_rows
from clickloom.operators.generate import generate_events
from clickloom.operators.quality import flag_violations
from clickloom.operators.replay import replicate_sessions, sample_whole_sessions
from clickloom.plans import streams, synthesis
from clickloom.plans.shared import EVENTS, STEPS
from clickloom.schema import EVENT_TYPE, START_LEAVES, STOP_LEAVES, TIME_LEAVES
from clickloom.traffic import TrafficConfig, export_traffic
from clickloom.vocabulary import COMPACT, WIDE
from tests.builders import T0, body, event, flatten_body, frame
from tests.support import (
    assert_frequencies,
    assert_same_rows,
    assert_uniform,
    group_rows,
    query,
    collect_rows,
)


def assert_contiguous_from_zero(groups, column):
    assert all(
        sorted(row[column] for row in rows) == list(range(len(rows)))
        for rows in groups.values()
    )


def get_nested_key_order(node):
    return (
        [(key, get_nested_key_order(value)) for key, value in node.items()]
        if isinstance(node, dict)
        else None
    )


def test_session_counts_match_user_preset(spark, large_data_dir):
    presets = {
        row["user_no"]: row["preset"] for row in query(large_data_dir, "FROM app_users")
    }
    users = group_rows(
        collect_rows(synthesis.expand_sessions(spark, large_data_dir)), "user_no"
    )
    assert users.keys() == presets.keys()
    assert_contiguous_from_zero(users, "session_no")
    assert_uniform(
        (len(rows) for user_no, rows in users.items() if presets[user_no] == "compact"),
        range(6, 11),
    )
    assert_uniform(
        (len(rows) for user_no, rows in users.items() if presets[user_no] != "compact"),
        range(5, 11),
    )
    assert all(
        row["user_label"] == f"user{user_no}"
        for user_no, rows in users.items()
        for row in rows
    )


@pytest.mark.parametrize(
    "job, required",
    [
        (synthesis.expand_navigations, ()),
        (streams.stream_synthesize_events, ("user_no", "session_id", "base_time")),
    ],
)
def test_plans_expand_within_their_bounds(spark, large_data_dir, job, required):
    rows_by_plan = group_rows(collect_rows(job(spark, large_data_dir)), "plan_id")
    assert_contiguous_from_zero(rows_by_plan, "nav_no")
    bounds_sql = "SELECT *, coalesce(min_events, 3) AS low, coalesce(max_events, 8) AS high FROM planned_sessions"
    for (low, high), plans in group_rows(
        query(large_data_dir, bounds_sql), "low", "high"
    ).items():
        valid_plans = [
            plan
            for plan in plans
            if 0 <= low <= high and all(plan[name] is not None for name in required)
        ]
        lengths = []
        for plan in valid_plans:
            rows = rows_by_plan.pop(plan["plan_id"], [])
            lengths.append(len(rows))
            assert all(row["session_id"] == plan["session_id"] for row in rows)
            assert not required or all(
                row["start_time"] == plan["base_time"] + 10 * row["nav_no"]
                for row in rows
            )
        if valid_plans:
            assert_uniform(lengths, range(low, high + 1))
    assert not rows_by_plan


def test_invalid_plans_have_rejection_reason(spark):
    bounds = [(None, None), (0, 0), (-1, 4), (9, None), (None, 2)]
    rows = [
        {"plan_id": n, "user_no": n or None, "min_events": a, "max_events": b}
        for n, (a, b) in enumerate(bounds)
    ]
    validated_df = validate_plans(
        frame(spark, "planned_sessions", rows), required=["user_no"]
    )
    reversed_bounds = "min_events above max_events"
    reasons = [row["reason"] for row in collect_rows(validated_df)]
    assert reasons == [
        "missing user_no",
        None,
        "negative min_events",
        reversed_bounds,
        reversed_bounds,
    ]
    assert expand_plans(validated_df).isEmpty()


def test_large_row_expansion_is_spread_across_partitions(spark):
    repeated_df = repeat_rows(
        spark.range(1).withColumn("times", F.lit(300_000)), "times", "n", ["id"]
    )
    assert tuple(
        repeated_df.agg(F.count("n"), F.count_distinct("n"), F.max("n")).first()
    ) == (300_000, 300_000, 299_999)
    assert (
        max(
            row["count"]
            for row in repeated_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 75_000
    )


def test_generated_events_match_their_preset(spark, data_dir):
    is_compact = {
        row["user_no"]: row["preset"] == "compact"
        for row in query(data_dir, "FROM app_users")
    }
    rows = collect_rows(synthesis.generate_events(spark, data_dir))
    sessions = group_rows(rows, "user_no", "session_no")
    assert {user_no for user_no, _ in sessions} == is_compact.keys()
    assert_contiguous_from_zero(sessions, "nav_no")
    assert_uniform(map(len, sessions.values()), range(3, 9))
    assert all(
        len({row["session_id"] for row in steps}) == 1 for steps in sessions.values()
    )
    assert all(
        len({row["mac_address"] for row in steps}) == len(steps)
        for steps in sessions.values()
    )
    for row in rows:
        assert {row[name] for name in START_LEAVES} == {T0 + 10 * row["nav_no"]}
        assert {row[name] for name in STOP_LEAVES} == {T0 + 10 * row["nav_no"] + 5}
        assert (
            T0 - 50000
            <= row["app_installed_time"]
            <= T0 - 10000
            < T0 - 5000
            <= row["last_update_time"]
            <= T0 - 1000
        )
        assert row["description"] == f"Description for event {row['nav_no'] + 1}"
        assert row["user_label"] == f"user{row['user_no']}"
    for compact, num_screens in ((True, 8), (False, 50)):
        for name in ("previous_screen_name", "current_screen_name"):
            screen_names = (
                row[name] for row in rows if is_compact[row["user_no"]] == compact
            )
            assert_uniform(
                screen_names, (f"Page_{number}" for number in range(1, num_screens + 1))
            )


def test_generated_events_are_valid_and_deterministic_per_user(spark):
    subset_df = generate_events(spark.range(20).toDF("user_no"), WIDE, T0, tasks=1)
    superset_df = generate_events(
        spark.range(-5, 60).toDF("user_no"), WIDE, T0, tasks=7
    )
    assert subset_df.schema["body"].dataType.simpleString() == EVENT_TYPE.simpleString()
    assert flag_violations(superset_df).filter("not is_valid").isEmpty()
    assert_same_rows(
        collect_rows(subset_df),
        [row for row in collect_rows(superset_df) if 0 <= row["user_no"] < 20],
    )


def test_seeded_output_is_stable_across_releases(spark):
    events = collect_rows(
        generate_events(
            spark.range(1, 7).toDF("user_no"), COMPACT, T0, seed=42, tasks=1
        )
    )
    first = flatten_body(events[0]["body"])
    assert len(events) == 289
    assert (first["event_id"], first["mac_address"]) == (
        "event-181320",
        "85:97:e7:a4:27:0b",
    )
    assert (first["app_version"], first["tags"], first["latitude"]) == (
        "4.9.7",
        ["tag5", "tag3"],
        19.379585,
    )


def test_preset_bounds_are_configurable(spark):
    users_df = spark.range(3).toDF("user_no")
    fixed_preset = replace(
        WIDE, min_sessions=2, max_sessions=2, min_events=12, max_events=12
    )
    assert generate_events(users_df, fixed_preset, T0).count() == 3 * 2 * 12
    assert generate_events(
        users_df, replace(WIDE, min_sessions=0, max_sessions=0), T0
    ).isEmpty()
    with pytest.raises(ValueError, match="reversed"):
        replace(WIDE, min_events=9)


def test_exported_json_lines_contain_complete_events(spark, data_dir):
    rows = collect_rows(synthesis.generate_export(spark, data_dir))
    for row in rows:
        parsed = json.loads(row["json_line"])
        leaves = flatten_body(parsed)
        assert get_nested_key_order(parsed) == get_nested_key_order(body())
        assert None not in leaves.values()
        assert (row["user_label"], row["start_time"]) == (
            leaves["user_label"],
            leaves["screen_start_time"],
        )
    session_counts = Counter(
        row["user_label"] for row in rows if row["start_time"] == T0
    )
    assert session_counts.keys() == {
        f"user{row['user_no']}" for row in query(data_dir, "FROM app_users")
    }
    assert_uniform(session_counts.values(), range(6, 11))
    assert_uniform(
        (row["current_screen"] for row in rows),
        (f"Page_{number}" for number in range(1, 9)),
    )


def test_reexport_replaces_previous_batch(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("keep me")
    export_traffic(
        spark.range(5).toDF("user_no"), TrafficConfig(COMPACT, T0), str(tmp_path)
    )
    initial_files = {file.name for file in tmp_path.rglob("*") if file.is_file()}
    exported_df = export_traffic(
        spark.range(7, 8).toDF("user_no"), TrafficConfig(COMPACT, T0), str(tmp_path)
    )
    assert {row["body"]["user"] for row in collect_rows(exported_df)} == {"user7"}
    assert spark.read.text(str(tmp_path)).count() == exported_df.count()
    assert initial_files < {file.name for file in tmp_path.rglob("*")}


def test_amplified_sessions_start_at_base_time_with_new_ids(spark, data_dir):
    rows = collect_rows(synthesis.amplify_sessions(spark, data_dir))
    expected_sql = f"""
        SELECT event_no, copy_no, user_no, current_screen_name AS current_screen,
            screen_start_time + shift AS start_time, screen_end_time + shift AS stop_time, session_id
        FROM (SELECT *, 1709251200 - min(screen_start_time) OVER (PARTITION BY user_no, session_id) AS shift
            FROM {STEPS}), range(1, 4) AS copies(copy_no)"""
    expected = query(data_dir, expected_sql)
    old_ids = {row["event_no"]: row.pop("session_id") for row in expected}
    new_ids = {
        (
            row["user_no"],
            old_ids[row["event_no"]],
            row["copy_no"],
            row.pop("new_session_id"),
        )
        for row in rows
    }
    event_ids = [row.pop("new_event_id") for row in rows]
    assert_same_rows(rows, expected)
    assert (
        len(new_ids)
        == len({key[:3] for key in new_ids})
        < 1.01 * len({key[3] for key in new_ids})
    )
    assert all(re.fullmatch("event-[0-9a-f]{6}", event_id) for event_id in event_ids)
    assert len(set(event_ids)) > 0.99 * len(event_ids)


@pytest.mark.usefixtures("split_heavy_groups")
def test_replication_changes_only_timestamps_and_ids(spark):
    originals = [
        event(n, start=100 + n, without=path)
        for n, path in enumerate([None, "appInfo", "payload", None])
    ]
    copies = collect_rows(
        replicate_sessions(
            frame(spark, "app_events", originals * 2), copies=2, base_time=T0
        )
    )
    assert len(copies) == 8
    for copy in copies:
        old, new = flatten_body(originals[copy["event_no"]]["body"]), flatten_body(
            copy["body"]
        )
        shifted_times = {name: old[name] and old[name] - 100 for name in TIME_LEAVES}
        assert new == old | shifted_times | {
            name: new[name] for name in ("session_id", "event_id")
        }


def test_sampling_selects_ten_percent_of_sessions_with_all_their_events(
    spark, large_data_dir
):
    events_sql = f"SELECT event_no, user_no, session_id FROM {EVENTS} WHERE user_no IS NOT NULL AND session_id IS NOT NULL"
    sessions = group_rows(query(large_data_dir, events_sql), "user_no", "session_id")
    rows = collect_rows(synthesis.sample_sessions(spark, large_data_dir))
    sampled = group_rows(rows, "user_no", "session_id")
    assert_same_rows(rows, [row for key in sampled for row in sessions[key]])
    assert_frequencies((key in sampled for key in sessions), {True: 0.1, False: 0.9})
    most_active_user, _ = Counter(user_no for user_no, _ in sessions).most_common(1)[0]
    assert_frequencies(
        (key in sampled for key in sessions if key[0] == most_active_user),
        {True: 0.1, False: 0.9},
    )


def test_sampling_fraction_and_seed_are_configurable(spark):
    events_df = frame(
        spark, "app_events", [event(number, user_no=number) for number in range(200)]
    )
    half, quarter, reseeded_half = (
        {
            row["event_no"]
            for row in collect_rows(sample_whole_sessions(events_df, fraction, seed))
        }
        for fraction, seed in ((0.5, 1), (0.25, 1), (0.5, 2))
    )
    assert quarter < half != reseeded_half
