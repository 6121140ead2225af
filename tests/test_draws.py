"""Tests that synthetic columns follow the expected distributions and are deterministic for a given seed and key."""

import re
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from clickloom.functions.draws import (
    Bernoulli,
    Choice,
    HexId,
    UniformInteger,
    ListOf,
    UniformReal,
    Template,
)
from clickloom.operators.columns import (
    fill_missing,
    with_random_columns,
    with_interval,
    with_samples,
)
from clickloom.plans import synthesis
from clickloom.vocabulary import RECIPES, get_recipes
from tests.support import assert_frequencies, assert_uniform, query, collect_rows

CATEGORIES = {
    "manufacturer": ["Apple", "Samsung", "Google", "OnePlus"],
    "system_name": ["iOS", "Android"],
    "nav_type": ["menu", "button", "swipe"],
    "event_type": ["click", "view", "scroll"],
    "gh_sub_type": ["navigation", "gesture", "tap"],
    "payload_type": ["video", "article", "image"],
    "category": ["news", "sports", "entertainment"],
    "media_format": ["mp4", "jpg", "png"],
    "media_language": ["en", "fr", "es"],
}


@pytest.fixture(scope="module")
def steps(large_data_dir):
    return {row["step_id"]: row for row in query(large_data_dir, "FROM nav_steps")}


@pytest.fixture
def run_job(spark, large_data_dir, steps):
    def run(job):
        rows = collect_rows(job(spark, large_data_dir))
        assert sorted(row["step_id"] for row in rows) == sorted(steps)
        return rows

    return run


def draw_values(spark, recipe, count=3000):
    return [
        row["value"]
        for row in collect_rows(
            with_random_columns(spark.range(count), {"value": recipe}, ["id"])
        )
    ]


def test_choices_are_uniform_and_independent(run_job):
    rows = run_job(synthesis.add_choices)
    for a, b in combinations(CATEGORIES, 2):
        assert_uniform(
            ((row[a], row[b]) for row in rows), product(CATEGORIES[a], CATEGORIES[b])
        )


def test_screen_samples_are_uniform_despite_catalog_gaps(run_job, large_data_dir):
    rows = run_job(synthesis.add_screen_samples)
    screens = [row["screen_name"] for row in query(large_data_dir, "FROM screens")]
    assert_uniform((row["previous_screen"] for row in rows), screens)
    assert_uniform((row["current_screen"] for row in rows), screens)
    p_same = 1 / len(screens)
    assert_frequencies(
        (row["previous_screen"] == row["current_screen"] for row in rows),
        {True: p_same, False: 1 - p_same},
    )


def test_content_size_is_uniform_over_range(run_job, steps):
    rows = run_job(synthesis.add_content_size)
    assert_uniform((row["media_size"] for row in rows), range(500, 5001))
    assert_uniform(((row["media_size"] - 500) * 10 // 4501 for row in rows), range(10))
    assert all(row["user_no"] == steps[row["step_id"]]["user_no"] for row in rows)


def test_rounded_real_endpoints_have_half_probability(run_job):
    rows = run_job(synthesis.add_rounded_reals)
    rating_probs = {tenths / 10: 1 / 40 for tenths in range(10, 51)} | {
        1.0: 1 / 80,
        5.0: 1 / 80,
    }
    assert_frequencies((row["rating"] for row in rows), rating_probs)
    grid_cells = (
        ((row["latitude"] + 90) // 18, (row["longitude"] + 180) // 36) for row in rows
    )
    assert_uniform(grid_cells, product(range(10), repeat=2))
    assert all(
        row[name] == round(row[name], 6)
        for row in rows
        for name in ("latitude", "longitude")
    )


def test_hex_ids_are_uniform_and_session_id_is_constant_per_session(run_job, steps):
    rows = run_job(synthesis.add_hex_ids)
    sessions = {}
    for row in rows:
        step = steps[row["step_id"]]
        first_row = sessions.setdefault((step["user_no"], step["session_id"]), row)
        assert row["new_session_id"] == first_row["new_session_id"]
    prefixes = {
        "project_id": "proj-",
        "nav_id": "nav-",
        "event_id": "event-",
        "test_id": "test-",
    }
    for name, prefix in (
        prefixes
        | {"url": "https://example.com/resource/", "new_session_id": "session-"}
    ).items():
        ids = [
            row[name]
            for row in (sessions.values() if name == "new_session_id" else rows)
        ]
        assert {value[:-6] for value in ids} == {prefix}
        for position in range(-6, 0):
            assert_uniform((value[position] for value in ids), "0123456789abcdef")
    for a, b in combinations(prefixes, 2):
        assert_uniform((int(row[a][-1] + row[b][-1], 16) for row in rows), range(256))


def test_template_placeholders_are_filled_independently(run_job, steps):
    rows = run_job(synthesis.add_templated_text)
    templates = {
        "project_name": ("Project_{}", range(1, 101)),
        "app_version": ("{}.{}.{}", range(1, 6), range(10), range(10)),
        "api_version": ("{}.{}", range(1, 6), range(10)),
        "device_model": ("Device_{}", range(100, 1000)),
        "system_version": ("{}.{}", range(9, 17), range(10)),
        "title": ("Title_{}", range(1, 101)),
    }
    for name, (template, *domains) in templates.items():
        assert_uniform(
            (row[name] for row in rows),
            (template.format(*values) for values in product(*domains)),
        )
    for row in rows:
        nav_no = steps[row["step_id"]]["nav_no"]
        assert row["description"] == (
            None if nav_no is None else f"Description for event {nav_no + 1}"
        )


def test_mac_addresses_have_no_reserved_bits(run_job):
    addresses = [row["mac_address"] for row in run_job(synthesis.add_mac_address)]
    assert all(
        re.fullmatch("([0-9a-f]{2}:){5}[0-9a-f]{2}", address) for address in addresses
    )
    for position in range(6):
        assert_uniform(
            (int(address.split(":")[position], 16) for address in addresses), range(256)
        )


def test_tag_lists_preserve_order_and_duplicates(run_job):
    rows = run_job(synthesis.add_tags)
    tags = [f"tag{number}" for number in range(1, 6)]
    list_probs = {
        tag_list: 1 / 3 / 5**length
        for length in (1, 2, 3)
        for tag_list in product(tags, repeat=length)
    }
    assert_frequencies((tuple(row["tags"]) for row in rows), list_probs)
    assert all(row["tag_count"] == len(row["tags"]) for row in rows)


def test_backdated_times_precede_base_time(run_job, steps):
    rows = run_job(synthesis.add_backdated_times)
    for row in rows:
        base_at = steps[row["step_id"]]["base_at"]
        assert row["base_time"] == (base_at and base_at.timestamp() // 1)
        assert (
            (row["app_installed_time"] is None)
            == (row["last_update_time"] is None)
            == (base_at is None)
        )
    for name, low, high in (
        ("app_installed_time", 10000, 50000),
        ("last_update_time", 1000, 5000),
    ):
        offsets = (row["base_time"] - row[name] for row in rows if row["base_time"])
        assert_uniform(
            ((offset - low) * 10 // (high - low + 1) for offset in offsets), range(10)
        )


def test_fill_missing_replaces_only_nulls_and_is_idempotent(spark, large_data_dir):
    columns = (
        "event_type",
        "nav_type",
        "category",
        "media_size",
        "rating",
        "latitude",
        "longitude",
    )
    originals = {
        row["row_id"]: row for row in query(large_data_dir, "FROM flat_events")
    }
    filled_df = synthesis.fill_missing_fields(spark, large_data_dir)
    rows = collect_rows(filled_df)
    assert len(rows) == len(originals)
    for row in rows:
        original = originals[row["row_id"]]
        assert row["filled"] == sum(original[name] is None for name in columns)
        assert all(
            row[name] is not None and original[name] in (None, row[name])
            for name in columns
        )
    latitudes = (
        row["latitude"] for row in rows if originals[row["row_id"]]["latitude"] is None
    )
    assert_uniform(((latitude + 90) // 18 for latitude in latitudes), range(10))
    refilled_df = fill_missing(filled_df, get_recipes(*columns), ["row_id"], seed=1)
    assert collect_rows(refilled_df) == [row | {"filled": 0} for row in rows]


def test_draws_depend_only_on_seed_and_key(spark):
    def generate_rows_by_id(df, seed):
        input_df = df.selectExpr(
            "id", "1000 as base_time", "8 as screens", "0 as nav_no"
        )
        return {
            row["id"]: row
            for row in collect_rows(
                with_random_columns(input_df, RECIPES, ["id"], seed)
            )
        }

    baseline = generate_rows_by_id(spark.range(200, numPartitions=1), 42)
    repartitioned = generate_rows_by_id(spark.range(-50, 300).repartition(7), 42)
    reseeded = generate_rows_by_id(spark.range(200), 43)
    assert all(
        repartitioned[key] == row != reseeded[key] for key, row in baseline.items()
    )


def test_null_is_a_distinct_key_value(spark):
    keys_df = spark.createDataFrame(
        [(1, None), (None, 1), (None, None), (0, 0), (1, 1)], "a bigint, b bigint"
    )
    assert (
        len(
            {
                row["id"]
                for row in collect_rows(
                    with_random_columns(keys_df, {"id": HexId("", 16)}, ["a", "b"])
                )
            }
        )
        == 5
    )


@pytest.mark.parametrize(
    "recipe, domain",
    [
        (UniformInteger(-2, 1), [-2, -1, 0, 1]),
        (UniformInteger(2**63 - 2, 2**63 - 1), [2**63 - 2, 2**63 - 1]),
        (UniformInteger(7, 7), [7]),
        (UniformReal(-1, 0, places=0), [-1.0, 0.0]),
        (UniformReal(-2.5, -2.5, places=1), [-2.5]),
        (Bernoulli(0), [False]),
        (Bernoulli(1), [True]),
        (Choice([0.5, 1e-7]), [0.5, 1e-7]),
        (
            Choice(["it's", "a\\b", "${spark.master}", "é\n", ""]),
            ["it's", "a\\b", "${spark.master}", "é\n", ""],
        ),
        (
            Template("'{}%s{}\\", [UniformInteger(-1, 0), "id - id"]),
            ["'-1%s0\\", "'0%s0\\"],
        ),
    ],
)
def test_recipes_are_uniform_over_their_domain(spark, recipe, domain):
    assert_uniform(draw_values(spark, recipe), domain)


@pytest.mark.parametrize("digits", [1, 15, 16, 17, 40])
def test_hex_ids_support_arbitrary_length(spark, digits):
    ids = draw_values(spark, HexId("Id.", digits))
    assert all(re.fullmatch(rf"Id\.[0-9a-f]{{{digits}}}", value) for value in ids)
    assert_uniform((value[3] for value in ids), "0123456789abcdef")


def test_lists_may_be_empty(spark):
    assert_uniform(
        map(tuple, draw_values(spark, ListOf(Choice(["x"]), 0, 2))),
        [(), ("x",), ("x", "x")],
    )


@pytest.mark.parametrize(
    "recipe, arguments",
    [
        (Choice, [[]]),
        (UniformInteger, [2, 1]),
        (UniformReal, [2, 1, 1]),
        (Bernoulli, [1.5]),
        (HexId, ["id-", 0]),
        (Template, ["{}{}", [UniformInteger(0, 1)]]),
        (ListOf, [UniformInteger(0, 1), -1, 2]),
    ],
)
def test_invalid_recipe_arguments_are_rejected(recipe, arguments):
    with pytest.raises(ValueError):
        recipe(*arguments)


def test_samples_are_independent_of_catalog_order(spark):
    catalog_df = spark.range(3000).selectExpr("concat('s', id) as name")
    samples = [
        sorted(
            with_samples(
                spark.range(500), ["pick"], ordered_df, "name", ["id"]
            ).collect()
        )
        for ordered_df in (
            catalog_df,
            catalog_df.orderBy(F.desc("name")).repartition(5),
        )
    ]
    assert len(samples[0]) == 500
    assert samples[0] == samples[1]


def test_empty_catalog_is_rejected(spark):
    with pytest.raises(ValueError, match="empty catalogue"):
        with_samples(spark.range(3), ["pick"], spark.range(0), "id", ["id"])


def test_interval_step_and_length_are_configurable(spark):
    intervals_df = with_interval(
        spark.range(2), F.lit(100), F.col("id"), step=60, length=1
    )
    assert [tuple(row) for row in intervals_df.collect()] == [
        (0, 100, 101),
        (1, 160, 161),
    ]
