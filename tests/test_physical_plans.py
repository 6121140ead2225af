"""Test the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from clickloom.delivery.dry_run import create_dry_run_collector
from clickloom.delivery.sender import prepare_requests, post_requests
from clickloom.operators.generate import EVENT_KEYS, generate_events
from clickloom.operators.skew import skew_join
from clickloom.sources.tables import read_table
from clickloom.vocabulary import WIDE
from tests.builders import T0
from tests.support import JOBS, settings

# The JVM interprets methods larger than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explained(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_generate_and_send_shuffles_only_users(spark, data_dir, explained):
    events_df = generate_events(read_table(spark, data_dir, "app_users"), WIDE, T0)
    node_names = steps(
        explained(
            post_requests(
                prepare_requests(events_df), create_dry_run_collector(), EVENT_KEYS
            )
        )
    )
    assert node_names.count("Exchange") == 1
    assert node_names.index("Exchange") < node_names.index("Generate")
    assert [name for name in node_names if "Arrow" in name or "Python" in name] == [
        "MapInArrow"
    ]


def test_generator_codegen_stays_below_jit_limit(spark, data_dir, explained):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = explained(
            generate_events(read_table(spark, data_dir, "app_users"), WIDE, T0),
            "codegen",
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )


@pytest.mark.parametrize(
    "name",
    [
        "add_choices",
        "add_hex_ids",
        "add_tags",
        "expand_sessions",
        "fill_missing_fields",
        "nest_flat_events",
    ],
)
def test_row_level_jobs_run_in_single_pass(spark, data_dir, explained, name):
    assert set(steps(explained(JOBS[name](spark, data_dir)))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
    }


@pytest.mark.parametrize(
    "name, columns",
    [("active_users", 2), ("sample_sessions", 3), ("session_funnel", 5)],
)
def test_reports_prune_unused_nested_columns(spark, data_dir, explained, name, columns):
    [schema] = re.findall("ReadSchema: (.*)", explained(JOBS[name](spark, data_dir)))
    assert len(re.findall(":(?!struct)", schema)) == columns


def test_logged_json_is_parsed_once_in_jvm(spark, data_dir, explained):
    plan = explained(JOBS["reconcile_collector"](spark, data_dir))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("threshold, is_broadcast", [("10m", True), ("100", False)])
def test_skew_join_respects_broadcast_threshold(
    spark, data_dir, explained, threshold, is_broadcast
):
    receipts_df = read_table(spark, data_dir, "send_receipts")
    runs_df = read_table(spark, data_dir, "delivery_runs")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = explained(
            skew_join(receipts_df, runs_df, ["run_id"], spread_by=["attempt_no"])
        )
    assert ("BroadcastExchange" in steps(plan)) == is_broadcast
