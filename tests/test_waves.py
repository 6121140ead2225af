"""Test that deliveries run in waves under a global sender limit and report only what actually happened."""

import json
import os
import time
from collections import Counter
from dataclasses import replace
from functools import partial
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from clickloom.delivery import capacity, dispatch, pacing, progress
from clickloom.delivery.dry_run import (
    AcceptingTransport,
    EchoTransport,
    create_dry_run_collector,
)
from clickloom.delivery.transport import RUN_HEADER, Collector, Reply, SystemClock
from clickloom.plans import sending
from clickloom.session import get_task_slots
from clickloom.sources.stored import StoredTable
from clickloom.traffic import TrafficConfig, send_and_report
from clickloom.vocabulary import COMPACT
from tests.builders import T0, event, frame, run
from tests.recording import TOKEN
from tests.support import group_rows, query, collect_rows, settings


class SlowTransport(AcceptingTransport):
    """Transport that adds 10 ms of wall-clock latency to every request."""

    def send(self, request):
        time.sleep(0.01)
        return super().send(request)


class QuotingTransport(AcceptingTransport):
    """Transport that returns HTTP 500 with the request URL and a header value in the message."""

    def send(self, request):
        return Reply(
            500, f"server error at {request.url} for {request.headers.get('x-account')}"
        )


class SharedRateLimitTransport(AcceptingTransport):
    """Transport that enforces one per-second rate limit across all connections, using shared files as counters."""

    def __init__(self, folder, per_second):
        self._folder = folder
        self._per_second = per_second

    def send(self, request):
        with open(
            f"{self._folder}/{request.headers[RUN_HEADER]}-{request.sent_ms // 1000}",
            "ab",
            0,
        ) as counter_file:
            counter_file.write(b".")
            return Reply(
                (
                    200
                    if os.lseek(counter_file.fileno(), 0, os.SEEK_CUR)
                    <= self._per_second
                    else 429
                ),
                "",
            )


def make_events_df(spark, count, **overrides):
    return frame(
        spark, "app_events", [event(event_no, **overrides) for event_no in range(count)]
    )


def test_failure_resends_only_current_wave_and_committed_waves_stay_readable(
    spark, recorder, tmp_path
):
    events_df = make_events_df(spark, 30)
    folder = str(tmp_path / "run[1]")
    send = partial(
        dispatch.deliver,
        events_df,
        recorder.collector(),
        folder,
        dispatch.run_lane(),
        wave_events=10,
    )
    failure_marker = recorder.break_at("event-00001d")
    with pytest.raises(PythonException, match="broke down"):
        send()
    [snapshot] = progress.read_progress(progress.run_sizes(events_df), folder).collect()
    assert (snapshot.events, snapshot.attempted, snapshot.last_event_no) == (30, 20, 19)
    assert snapshot.last_log_line == "✅ Événement event-000013 envoyé - Statut: 200"

    failure_marker.unlink()
    assert send().count() == send().count() == 30
    assert [int(request["id"][-6:], 16) for request in recorder.requests()] == [
        *range(29),
        *range(20, 30),
    ]


def test_skewed_lane_never_exceeds_sender_concurrency_limit(
    spark, split_heavy_groups, tmp_path
):
    events_df = frame(
        spark,
        "app_events",
        [event(n, run_id=n if n % 3 == 0 else 1) for n in range(150)],
    )
    collector = replace(create_dry_run_collector(SlowTransport), clock=SystemClock)
    receipts_df = dispatch.deliver(
        events_df,
        collector,
        str(tmp_path),
        dispatch.run_lane(),
        senders=2,
        wave_events=60,
    )
    rows = receipts_df.orderBy("event_no").collect()
    concurrency_deltas = sorted(
        [(row.sent_ms, 1) for row in rows]
        + [(row.sent_ms + row.elapsed_ms, -1) for row in rows]
    )
    assert max(accumulate(delta for _, delta in concurrency_deltas)) <= 2
    assert all(
        a.free_ms <= b.sent_ms
        for a, b in pairwise(row for row in rows if row.run_id == 1)
    )


@pytest.mark.parametrize("senders, id_type", [(1, "int"), (2, "bigint")])
def test_paced_delivery_without_broadcast_preserves_clocks_and_sender_limit(
    spark, recorder, tmp_path, senders, id_type
):
    run_ids = [1, 2, 3, 4, 5, None]
    pauses = {1: 7, 2: 0, 3: -5, 4: None, 9: 1}
    effective_pauses = [7, 0, 100, 100, 100, 100]
    events_df = frame(
        spark, "app_events", [event(n, run_id=run_ids[n % 6]) for n in (*range(24), 3)]
    )

    def send(pause_by_run):
        runs_df = spark.createDataFrame(
            [*pause_by_run.items()] * 2, f"run_id {id_type}, pause_ms int"
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            collector = recorder.collector()
            folder = str(tmp_path)
            receipts_df = pacing.deliver_paced(
                events_df, runs_df, collector, folder, senders=senders, wave_events=12
            )
        return [
            (row.pause_ms, row.sent_ms, row.free_ms)
            for row in receipts_df.orderBy("event_no").collect()
        ]

    expected = [
        (
            pauses.get(run_ids[n % 6]),
            n // 6 * effective_pauses[n % 6],
            (n // 6 + 1) * effective_pauses[n % 6],
        )
        for n in range(24)
    ]
    assert send(pauses) == send(pauses | {9: 2}) == expected
    assert recorder.ids().total() == 24
    assert recorder.connections() <= 3 * senders
    with pytest.raises(ValueError, match="differs in pauses"):
        send(pauses | {1: 8})


def test_echo_transport_arrival_numbers_continue_across_waves(spark, tmp_path):
    collector = create_dry_run_collector(
        partial(EchoTransport, TOKEN, (tmp_path / "echo").as_uri())
    )
    runs_df = frame(spark, "delivery_runs", [run(1)])
    receipts_df = dispatch.deliver_runs(
        make_events_df(spark, 9), runs_df, collector, str(tmp_path), wave_events=3
    )
    assert [
        json.loads(row.message)["arrival_no"]
        for row in receipts_df.orderBy("event_no").collect()
    ] == [*range(1, 10)]


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_unknown_runs_passing_prefilter_are_not_sent_or_marked_as_sent(
    spark, tmp_path, monkeypatch, broadcast
):
    monkeypatch.setattr(dispatch, "may_be_among", lambda lookup_df, keys: F.lit(True))
    collector = create_dry_run_collector(
        partial(EchoTransport, TOKEN, (tmp_path / "echo").as_uri())
    )
    events_df = frame(
        spark,
        "app_events",
        [event(n, run_id=[1, 2, 3, None][n % 4]) for n in (*range(12), 0)],
    )
    known_runs = [
        run(1) | {"collector_url": "https://a.invalid/in"},
        run(2) | {"collector_url": None},
    ]
    send = partial(
        dispatch.deliver_runs,
        events_df,
        collector=collector,
        folder=str(tmp_path),
        senders=2,
        wave_events=4,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        echoes = {
            row.event_no: json.loads(row.message)
            for row in send(frame(spark, "delivery_runs", known_runs)).collect()
        }
        with pytest.raises(ValueError, match="differs in events;"):
            send(
                frame(
                    spark, "delivery_runs", [*known_runs, known_runs[0] | {"run_id": 3}]
                )
            )
    urls = ["https://a.invalid/in", collector.url]
    assert {
        event_no: (echo["url"], echo["arrival_no"]) for event_no, echo in echoes.items()
    } == {
        event_no: (urls[event_no % 4], event_no // 4 + 1)
        for event_no in range(12)
        if event_no % 4 < 2
    }


def test_generated_traffic_is_sent_in_waves_and_rejects_folder_reuse_with_different_inputs(
    spark, recorder, tmp_path
):
    users_df = spark.range(6).toDF("user_no")
    traffic_config = TrafficConfig(COMPACT, T0)
    folder = str(tmp_path)
    assert (
        send_and_report(
            users_df, traffic_config, create_dry_run_collector(), folder, wave_events=88
        ).count()
        == 6
    )
    assert len(StoredTable(spark, f"{folder}/log").commits()) == 3
    mismatched_args = {
        "collector": (users_df, traffic_config, recorder.collector()),
        "traffic": (
            users_df,
            traffic_config._replace(seed=1),
            create_dry_run_collector(),
        ),
        "users": (
            spark.range(1, 7).toDF("user_no"),
            traffic_config,
            create_dry_run_collector(),
        ),
    }
    for changed_input, args in mismatched_args.items():
        with pytest.raises(ValueError, match=f"differs in {changed_input};"):
            send_and_report(*args, folder)


def test_rejects_folder_reuse_with_different_bodies_or_url(spark, tmp_path):
    dispatch.deliver(
        make_events_df(spark, 2), create_dry_run_collector(), str(tmp_path)
    )
    with pytest.raises(ValueError, match="differs in events"):
        dispatch.deliver(
            make_events_df(spark, 2, title="other"),
            create_dry_run_collector(),
            str(tmp_path),
        )
    with pytest.raises(ValueError, match="differs in collector"):
        other_collector = replace(
            create_dry_run_collector(), url="https://other.invalid/events"
        )
        dispatch.deliver(make_events_df(spark, 2), other_collector, str(tmp_path))


def test_redacts_only_secrets_and_never_persists_url_credentials(spark, tmp_path):
    # These are dummy credentials for the test.
    runs_df = frame(
        spark,
        "delivery_runs",
        [run(1) | {"collector_url": "https://me:pw9@a.invalid/in?key=k3y"}],
    )
    headers = {"x-partition-key": "er", "X-Account": "acc7"}
    collector = Collector(
        headers=headers, secret_headers=["X-Account"], transport=QuotingTransport
    )
    receipts_df = dispatch.deliver_runs(
        make_events_df(spark, 4), runs_df, collector, str(tmp_path), wave_events=2
    )
    assert {row.message for row in receipts_df.collect()} == {
        "server error at https://me:[redacted]@a.invalid/in?[redacted] for [redacted]"
    }
    file_contents = [
        pq.ParquetFile(file).read().to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    file_contents += [file.read_text() for file in tmp_path.rglob("*.json")]
    assert not [
        secret for secret in ("k3y", "pw9", "acc7'") if secret in str(file_contents)
    ]


def test_replay_stays_on_schedule_with_more_partitions_and_senders_than_cores(
    spark, tmp_path
):
    events_df = frame(spark, "app_events", [event(n, n, queued=n) for n in range(300)])
    collector = replace(create_dry_run_collector(), clock=SystemClock)
    parallelism = 4 * get_task_slots(spark)
    with settings(spark, {"spark.sql.shuffle.partitions": str(parallelism)}):
        rows = pacing.deliver_as_recorded(
            events_df, collector, str(tmp_path), 100, parallelism, lead_ms=10_000
        ).collect()
    assert len({row.due_ms - 10 * row.event_no for row in rows}) == 1
    assert (
        0 <= min(row.late_ms for row in rows) <= max(row.late_ms for row in rows) < 250
    )


@pytest.mark.parametrize("limit, senders", [(50, 1), (320, 3), (20_000, 2)])
def test_capacity_search_finds_rate_limit_shared_by_all_senders(
    spark, tmp_path, limit, senders
):
    collector = create_dry_run_collector(
        partial(SharedRateLimitTransport, tmp_path, limit)
    )
    search = partial(
        capacity.search_capacity, senders=senders, trial_seconds=1, precision=0.1
    )
    trials = collect_rows(
        search(make_events_df(spark, 500), collector, f"{tmp_path}/search")
    )
    assert 0.9 * limit <= trials[0]["capacity"] <= 1.02 * limit
    assert trials[0]["outcome"] == capacity.LIMIT_FOUND
    assert all(0 <= trial["events"] - trial["target_rate"] < 1 for trial in trials)


@pytest.mark.parametrize(
    "collector, outcome",
    [
        (create_dry_run_collector(AcceptingTransport), capacity.CEILING_SUSTAINED),
        (
            replace(create_dry_run_collector(SlowTransport), clock=SystemClock),
            capacity.SENDERS_TOO_SLOW,
        ),
        (create_dry_run_collector(QuotingTransport), capacity.NOTHING_SUSTAINED),
    ],
)
def test_capacity_search_reports_outcome_when_no_limit_is_found(
    spark, tmp_path, collector, outcome
):
    search = partial(
        capacity.search_capacity,
        first_rate=200,
        max_rate=300,
        trial_seconds=0.01,
        senders=1,
        lead_ms=0,
    )
    assert (
        search(make_events_df(spark, 9), collector, str(tmp_path)).first().outcome
        == outcome
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_progress_is_polled_multiple_times_during_delivery(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sql = sending.DELIVER_EVENTS_SQL.replace("event_no,", "event_no, run_id,", 1)
    receipts_by_run = group_rows(query(folder, f"{sql} ORDER BY event_no"), "run_id")
    snapshots = collect_rows(sending.delivery_progress(spark, folder))
    attempt_counts = Counter()
    for row in snapshots:
        sent = receipts_by_run[row["run_id"]][: row["attempted"]]
        attempt_counts[row["reading_no"]] += len(sent)
        assert row["events"] == len(receipts_by_run[row["run_id"]])
        assert row["delivered"] == sum(receipt["status"] == 200 for receipt in sent)
        assert row["last_event_no"] == (sent[-1]["event_no"] if sent else None)
        assert (
            str(sent[-1]["event_id"]) in row["last_log_line"]
            if sent
            else row["last_log_line"] is None
        )
    total = sum(map(len, receipts_by_run.values()))
    assert (len(snapshots), attempt_counts[len(attempt_counts)]) == (
        len(attempt_counts) * len(receipts_by_run),
        total,
    )
    assert all(
        0
        < attempt_counts[reading_no] - attempt_counts[reading_no - 1]
        <= -(-total // 3)
        for reading_no in attempt_counts
    )


def test_rejects_folder_reuse_when_bodies_differ_only_in_map_field(spark, tmp_path):
    def make_events_with_colour(colour):
        extras = F.create_map(F.lit("colour"), F.lit(colour))
        return make_events_df(spark, 2).withColumn(
            "body", F.col("body").withField("extras", extras)
        )

    assert (
        dispatch.deliver(
            make_events_with_colour("red"), create_dry_run_collector(), str(tmp_path)
        ).count()
        == 2
    )
    with pytest.raises(ValueError, match="differs in events"):
        dispatch.deliver(
            make_events_with_colour("blue"), create_dry_run_collector(), str(tmp_path)
        )
