"""Test that streaming results are independent of micro-batch boundaries, arrival order, and restarts."""

import random
from collections import Counter
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickloom.delivery.dispatch import run_lane
from clickloom.delivery.dry_run import create_dry_run_collector
from clickloom.delivery.sender import Route
from clickloom.operators.expand import validate_plans
from clickloom.operators.generate import REQUIRED_PLAN_COLUMNS, generate_planned_events
from clickloom.plans import streams
from clickloom.sources.stored import StoredTable
from clickloom.sources.tables import SCHEMAS, read_table, stream_files
from clickloom.streaming import activity, events, monitoring
from clickloom.traffic import TrafficConfig, send_in_background
from clickloom.vocabulary import WIDE
from tests.builders import T0, make_arrow_table, event
from tests.support import (
    assert_same_rows,
    assert_uniform,
    group_rows,
    query,
    collect_rows,
)

NUM_PARTS = 3


class IncrementalTableFeed:
    """Randomly split tables into parts and write them to streaming source directories one part at a time."""

    def __init__(self, spark, data_dir, folder, table_names):
        self._folder = folder
        self._tables = {
            name: pq.read_table(f"{data_dir}/{name}.parquet") for name in table_names
        }
        for name in table_names:
            (folder / name).mkdir()
        self.streams = [
            stream_files(spark, str(folder / name), SCHEMAS[name], files_per_batch=1)
            for name in table_names
        ]

    def arrive(self, part_index):
        for name, table in self._tables.items():
            shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
            pq.write_table(
                table.take(shuffled_indices[part_index::NUM_PARTS]),
                self._folder / name / f"{part_index}.parquet",
            )


@pytest.fixture
def out(tmp_path):
    return f"{tmp_path}/out"


@pytest.fixture
def run_with_crash(spark, odd_dir, tmp_path, out):
    """Run two micro-batches, simulate a crash just after the second is written, run a third, and restart again."""

    def run(start_job, *table_names, data_dir=odd_dir):
        feed = IncrementalTableFeed(spark, data_dir, tmp_path, table_names)
        feed.arrive(0)
        feed.arrive(1)
        assert not start_job(*feed.streams).finish().isEmpty()
        for commit_file in ("1", ".1.crc"):
            Path(out, "checkpoint", "commits", commit_file).unlink()
        feed.arrive(2)
        restarted_job = start_job(*feed.streams)
        restarted_job.finish()
        assert [
            progress.batchId for progress in restarted_job.query.recentProgress
        ] == [1, 2]
        return start_job(*feed.streams).finish()

    return run


def test_delivery_posts_each_event_once(run_with_crash, recorder, odd_dir, out):
    receipts_df = run_with_crash(
        lambda events_df: events.deliver_stream(events_df, recorder.collector(), out),
        "app_events",
    )
    expected = query(odd_dir, streams.DELIVER_STREAM_SQL)
    assert_same_rows(collect_rows(receipts_df.select(*expected[0])), expected)
    assert recorder.ids() == Counter(row["event_id"] for row in expected)


def assert_paced(receipts, senders):
    assert {row["sender_no"] for row in receipts} <= set(range(senders))
    for group in group_rows(receipts, "sender_no").values():
        assert sorted(row["sent_ms"] for row in group) == list(
            range(0, 10 * len(group), 10)
        )
    for group in group_rows(
        sorted(receipts, key=lambda row: (row["batch_no"], row["event_no"])), "run_id"
    ).values():
        assert all(
            later["sent_ms"] >= earlier["sent_ms"] + 10
            for earlier, later in pairwise(group)
        )


def test_paced_stream_preserves_order_and_clocks_across_waves_and_restarts(
    run_with_crash, recorder, odd_dir, out
):
    options = {"route": Route(pause_ms=10), "senders": 2, "wave_events": 100}
    start_job = partial(
        events.deliver_stream,
        collector=recorder.collector(),
        folder=out,
        lane=run_lane(),
        **options,
    )
    receipts = collect_rows(run_with_crash(start_job, "app_events"))
    assert_paced(receipts, senders=2)
    assert recorder.ids() == Counter(
        row["event_id"] for row in query(odd_dir, streams.DELIVER_STREAM_SQL)
    )


def test_paced_feed_uses_multiple_batches_and_senders(spark, data_dir):
    receipts = collect_rows(streams.stream_paced_feed(spark, data_dir))
    assert_paced(receipts, senders=4)
    assert (
        group_rows(receipts, "batch_no").keys(),
        len(group_rows(receipts, "sender_no")),
    ) == ({0, 1}, 4)
    expected = query(
        data_dir,
        f"SELECT event_no, run_id, status, transport_error FROM ({streams.DELIVER_STREAM_SQL})",
    )
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in receipts], expected
    )


def test_batches_respect_byte_limit_and_source_plan_avoids_arrow(
    spark, tmp_path, out, capsys
):
    source_dir = tmp_path / "queue [a,b]"
    source_dir.mkdir()
    for event_no in range(2):
        pq.write_table(
            make_arrow_table("app_events", [event(event_no), event(9)]),
            source_dir / f"{event_no}.parquet",
        )
    stream_df = stream_files(
        spark, str(source_dir), SCHEMAS["app_events"], bytes_per_batch=100
    )
    job = events.deliver_stream(stream_df, create_dry_run_collector(), out)
    assert sorted(row.batch_no for row in job.finish().collect()) == [0, 0, 1]
    job.query.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Arrow" not in plan


def test_duplicates_within_batch_are_dropped_before_state_store(spark, tmp_path, out):
    pq.write_table(
        make_arrow_table("app_events", [event(1)] * 3000 + [event(2)]),
        tmp_path / "queue.parquet",
    )
    job = activity.track_screen_traffic(
        stream_files(spark, f"{tmp_path}/queue.parquet", SCHEMAS["app_events"]), out
    )
    assert job.finish().first().events == 2
    [dedupe_operator] = (
        op
        for op in job.query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    )
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] == 0


def test_ingestion_keeps_first_body_and_quarantines_invalid_lines(
    spark, run_with_crash, odd_dir, out
):
    rows = collect_rows(
        run_with_crash(
            lambda lines_df: events.ingest_stream(lines_df, out), "collector_lines"
        )
    )
    text_by_line_no = {
        line["line_no"]: line["raw_text"]
        for line in query(odd_dir, "FROM collector_lines")
    }
    assert all(
        row.pop("first_body") == text_by_line_no[row["first_line_no"]] for row in rows
    )
    assert_same_rows(rows, query(odd_dir, streams.STREAM_INGEST_EVENTS_SQL))
    quarantined = collect_rows(StoredTable(spark, f"{out}/quarantine").read())
    assert len(quarantined) + sum(row["copies"] for row in rows) == len(text_by_line_no)
    assert all(
        line["reason"] and line["raw_text"] == text_by_line_no[line["line_no"]]
        for line in quarantined
    )


def test_streaming_synthesis_matches_batch_job(spark, run_with_crash, data_dir, out):
    streamed_df = run_with_crash(
        lambda df: events.synthesize_stream(df, out),
        "planned_sessions",
        data_dir=data_dir,
    )
    plans_df = validate_plans(
        read_table(spark, data_dir, "planned_sessions"), REQUIRED_PLAN_COLUMNS
    )
    assert_same_rows(
        collect_rows(streamed_df), collect_rows(generate_planned_events(plans_df))
    )
    quarantined_df = StoredTable(spark, f"{out}/quarantine").read()
    assert_same_rows(
        collect_rows(quarantined_df),
        collect_rows(plans_df.filter("reason is not null")),
    )


def test_screen_traffic_counts_each_event_once(run_with_crash, odd_dir, out):
    counts_df = run_with_crash(
        lambda events_df: activity.track_screen_traffic(events_df, out), "app_events"
    )
    assert_same_rows(
        collect_rows(counts_df), query(odd_dir, streams.STREAM_SCREEN_TRAFFIC_SQL)
    )


def test_visits_survive_restarts(run_with_crash, odd_dir, out):
    visits_df = run_with_crash(
        lambda events_df: activity.track_visits(events_df, out), "app_events"
    )
    assert_same_rows(
        collect_rows(visits_df), query(odd_dir, streams.STREAM_USER_VISITS_SQL)
    )


def test_late_event_merges_two_visits(spark, tmp_path, out):
    source_dir = tmp_path / "queue"
    source_dir.mkdir()

    def ingest_and_get_visits(*start_offsets):
        pq.write_table(
            make_arrow_table("app_events", [event(n, start=n) for n in start_offsets]),
            source_dir / f"{start_offsets[0]}.parquet",
        )
        visits_df = activity.track_visits(
            stream_files(spark, str(source_dir), SCHEMAS["app_events"]), out
        ).finish()
        return sorted(
            (row.first_start - T0, row.last_start - T0, row.events)
            for row in visits_df.collect()
        )

    assert ingest_and_get_visits(0, 3600, 5401, 10**7) == [
        (0, 0, 1),
        (3600, 3600, 1),
        (5401, 5401, 1),
        (10**7, 10**7, 1),
    ]
    assert ingest_and_get_visits(1800) == [
        (0, 3600, 3),
        (5401, 5401, 1),
        (10**7, 10**7, 1),
    ]


def test_collector_health_counts_each_attempt_once(spark, run_with_crash, odd_dir, out):
    runs_df = read_table(spark, odd_dir, "delivery_runs")
    rows = collect_rows(
        run_with_crash(
            lambda receipts_df: monitoring.monitor_collectors(
                receipts_df, runs_df, out
            ),
            "send_receipts",
        )
    )
    assert {row["alert"] for row in rows} == {True, False}
    assert_same_rows(rows, query(odd_dir, streams.STREAM_DELIVERY_HEALTH_SQL))


def test_events_match_receipts_regardless_of_arrival_order(
    spark, run_with_crash, odd_dir, out
):
    runs_df = read_table(spark, odd_dir, "delivery_runs").filter("preset = 'compact'")
    matches_df = run_with_crash(
        lambda *stream_dfs: monitoring.match_receipts(*stream_dfs, runs_df, out),
        "app_events",
        "send_receipts",
    )
    assert_same_rows(
        collect_rows(matches_df), query(odd_dir, streams.STREAM_MATCH_RECEIPTS_SQL)
    )


def test_background_traffic_is_acknowledged_first_and_sent_once(
    spark, run_with_crash, recorder, odd_dir, out
):
    traffic_config = TrafficConfig(WIDE, T0)
    ack_snapshots = []

    def start_job(users_df):
        ack = send_in_background(users_df, traffic_config, recorder.collector(), out)
        ack_snapshots.append((ack.status, len(recorder.requests())))
        return ack.job

    receipts = collect_rows(run_with_crash(start_job, "app_users"))
    assert ack_snapshots[0] == ("Processing started", 0)
    expected_df = traffic_config.events_for(
        read_table(spark, odd_dir, "app_users")
    ).orderBy("session_no", "nav_no")
    bodies = [request["body"] for request in recorder.requests()]
    assert group_rows(bodies, "user") == group_rows(
        [row["body"] for row in collect_rows(expected_df)], "user"
    )
    assert (
        len(receipts) == len(bodies) == StoredTable(spark, f"{out}/log").read().count()
    )
    assert {row["free_ms"] - row["sent_ms"] for row in receipts} == {10}


def test_background_traffic_matches_wide_preset(spark, data_dir):
    rows = collect_rows(streams.generate_send_background(spark, data_dir))
    sessions = group_rows(rows, "user_no", "session_no")
    assert_uniform(Counter(user_no for user_no, _ in sessions).values(), range(5, 11))
    assert_uniform(map(len, sessions.values()), range(3, 9))
    for row in rows:
        remainder = int(row["event_id"][6:], 16) % 10
        assert row["start_time"] == T0 + 10 * row["nav_no"]
        assert (row["status"], row["transport_error"]) == (
            {0: 500, 1: 500, 2: 401}.get(remainder, 200),
            remainder == 0,
        )


def test_interval_trigger_keeps_query_active_and_session_config_unchanged(
    spark, odd_dir, tmp_path, out
):
    feed = IncrementalTableFeed(spark, odd_dir, tmp_path, ["app_events"])
    original_conf = spark.conf.getAll
    job = events.deliver_stream(
        *feed.streams, create_dry_run_collector(), out, every="100 milliseconds"
    )
    try:
        assert spark.conf.getAll == original_conf
        assert job.read().isEmpty()
        feed.arrive(0)
        job.query.processAllAvailable()
        assert job.query.isActive
        assert not job.read().isEmpty()
    finally:
        job.query.stop()
