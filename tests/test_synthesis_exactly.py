"""Check every random value from the synthesis jobs against a pure-Python reference, on small edge-case tables."""

import struct
from fractions import Fraction
from hashlib import blake2b

import pytest
import xxhash

from clickloom.functions.draws import (
    BackdatedTimestamp,
    Choice,
    HexId,
    UniformInteger,
    ListOf,
    MacAddress,
    UniformReal,
    Template,
)
from clickloom.plans.shared import EVENTS
from clickloom.vocabulary import COMPACT, RECIPES, WIDE
from tests.builders import T0
from tests.support import JOBS, group_rows, query, collect_rows

UINT64_MASK = 2**64 - 1
COLUMN_JOBS = {name for name in JOBS if name.startswith("add_")} - {
    "add_intervals",
    "add_screen_samples",
}


def spark_hash(*values):
    state = 42
    for value in values:
        if value is not None:
            struct_format = "<i" if isinstance(value, bool) else "<q"
            data = (
                value.encode()
                if isinstance(value, str)
                else struct.pack(struct_format, value)
            )
            state = xxhash.xxh64_intdigest(data, seed=state)
    return state - 2**64 * (state >> 63)


def hash_with_label(bits, label):
    return spark_hash(
        bits
        ^ int.from_bytes(
            blake2b(str(label).encode(), digest_size=8).digest(), signed=True
        )
    )


def reference_random_bits(name, *key):
    return hash_with_label(
        spark_hash(42, *(part for value in key for part in (value is None, value))),
        name,
    )


def reference_recipe_value(recipe, bits, row):
    match recipe:
        case UniformInteger(low, high):
            return low + bits % (row.get(high, high) - low + 1)
        case UniformReal(low, high, decimal_places):
            num_half_steps = 2 * (high - low) * 10**decimal_places
            return float(
                round(
                    low
                    + (high - low)
                    * (bits % num_half_steps + Fraction(1, 2))
                    / num_half_steps,
                    decimal_places,
                )
            )
        case Choice(values):
            return values[bits % len(values)]
        case HexId(prefix, digits):
            return prefix + f"{bits & UINT64_MASK:016x}"[:digits]
        case MacAddress():
            return (bits & UINT64_MASK).to_bytes(8)[:6].hex(":")
        case BackdatedTimestamp(base_column, offset):
            return row[base_column] and row[base_column] - reference_recipe_value(
                offset, bits, row
            )
        case ListOf(element, min_length, max_length):
            positions = range(
                reference_recipe_value(
                    UniformInteger(min_length, max_length), bits, row
                )
            )
            seeds = (
                xxhash.xxh64_digest(
                    struct.pack("<i", n), seed=spark_hash(bits) & UINT64_MASK
                )
                for n in positions
            )
            return [
                reference_recipe_value(element, int.from_bytes(seed, signed=True), row)
                for seed in seeds
            ]
        case Template(text, [str()]):
            return None if row["nav_no"] is None else text.format(row["nav_no"] + 1)
        case Template(text, slots):
            return text.format(
                *(
                    reference_recipe_value(
                        slot, hash_with_label(bits, n) if n else bits, row
                    )
                    for n, slot in enumerate(slots)
                )
            )


def draw(name, row, *key):
    return reference_recipe_value(
        RECIPES[name.removeprefix("new_")], reference_random_bits(name, *key), row
    )


def count(name, low, high, *key):
    return reference_recipe_value(
        UniformInteger(low, high), reference_random_bits(name, *key), {}
    )


@pytest.mark.parametrize("name", sorted(COLUMN_JOBS))
def test_added_columns_match_reference(spark, odd_dir, name):
    steps_by_id = group_rows(
        query(
            odd_dir,
            "SELECT *, floor(epoch(base_at))::BIGINT AS base_time FROM nav_steps",
        ),
        "step_id",
    )
    for row in collect_rows(JOBS[name](spark, odd_dir).drop("tag_count")):
        [step] = steps_by_id.pop(row["step_id"])
        step["new_session_id"] = draw(
            "new_session_id", step, step["user_no"], step["session_id"]
        )
        assert row == {
            field: step[field] if field in step else draw(field, step, step["step_id"])
            for field in row
        }
    assert not steps_by_id


def test_filled_fields_match_reference(spark, odd_dir):
    originals_by_id = group_rows(query(odd_dir, "FROM flat_events"), "row_id")
    for row in collect_rows(JOBS["fill_missing_fields"](spark, odd_dir).drop("filled")):
        [original] = originals_by_id[row["row_id"]]
        assert row == {
            field: (
                draw(field, original, original["row_id"])
                if original[field] is None
                else original[field]
            )
            for field in row
        }


def test_generated_sessions_and_events_match_reference(spark, odd_dir):
    users = query(odd_dir, "FROM app_users")
    presets = {
        user["user_no"]: COMPACT if user["preset"] == "compact" else WIDE
        for user in users
    }
    expected_sessions = {
        (user_no, session_no): draw("session_id", {}, user_no, session_no)
        for user_no, preset in presets.items()
        for session_no in range(
            count("_sessions", preset.min_sessions, preset.max_sessions, user_no)
        )
    }
    session_rows = collect_rows(JOBS["expand_sessions"](spark, odd_dir))
    assert {
        (row["user_no"], row["session_no"]): row["session_id"] for row in session_rows
    } == expected_sessions

    events = group_rows(
        collect_rows(JOBS["generate_events"](spark, odd_dir)),
        "user_no",
        "session_no",
        "nav_no",
    )
    assert events.keys() == {
        (*session, n)
        for session in expected_sessions
        for n in range(count("_events", 3, 8, *session))
    }
    for key, [row] in events.items():
        context = {
            "base_time": T0,
            "screens": presets[row["user_no"]].screens,
            "nav_no": row["nav_no"],
        }
        expected = {field: draw(field, context, *key) for field in RECIPES} | {
            "session_id": expected_sessions[key[:2]]
        }
        assert {field: row[field] for field in RECIPES} == expected


def test_planned_navigations_match_reference(spark, odd_dir):
    valid_plans_sql = """
        SELECT plan_id, coalesce(min_events, 3) AS low, coalesce(max_events, 8) AS high, user_no, session_id
        FROM planned_sessions WHERE low BETWEEN 0 AND high"""
    expected = [
        (plan_id, nav_no, *passthrough_values)
        for plan_id, low, high, *passthrough_values in map(
            dict.values, query(odd_dir, valid_plans_sql)
        )
        for nav_no in range(count("_events", low, high, plan_id))
    ]
    assert sorted(
        map(tuple, JOBS["expand_navigations"](spark, odd_dir).collect())
    ) == sorted(expected)


def test_sampled_sessions_match_reference(spark, odd_dir):
    events = query(
        odd_dir, f"FROM {EVENTS} WHERE user_no IS NOT NULL AND session_id IS NOT NULL"
    )
    expected = [
        row
        for row in events
        if reference_random_bits("is_kept", row["user_no"], row["session_id"])
        & UINT64_MASK
        < 0.1 * 2**64
    ]
    sampled = collect_rows(JOBS["sample_sessions"](spark, odd_dir))
    assert expected
    assert sorted(row["event_no"] for row in sampled) == sorted(
        row["event_no"] for row in expected
    )
