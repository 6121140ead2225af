"""Tests for event delivery: request contents, ordering, rate limiting, retries and persisted state."""

import io
import json
import time
from bisect import bisect_right
from collections import Counter
from dataclasses import replace
from functools import partial
from itertools import pairwise

import pytest
import requests
from pyspark.errors import PythonException, SparkRuntimeException

from clickloom.delivery import capacity, dispatch, pacing, recovery, reports
from clickloom.delivery.dry_run import RecoveringTransport, create_dry_run_collector
from clickloom.delivery.sender import Route
from clickloom.delivery.state import DeliveryState
from clickloom.delivery.transport import Collector, HttpTransport, SystemClock
from clickloom.plans import sending
from clickloom.plans.receipts import UPSERT_DELIVERY_STATE_SQL
from clickloom.sources.stored import UpsertTable, StoredTable
from clickloom.sources.tables import read_table
from clickloom.traffic import TrafficConfig, send_and_report, send_flat_rows
from clickloom.vocabulary import COMPACT
from tests.builders import (
    T0,
    body,
    event,
    flatten_body,
    frame,
    make_receipt,
    run,
    write_tables,
)
from tests.recording import TOKEN
from tests.support import (
    assert_same_rows,
    assert_uniform,
    group_rows,
    query,
    collect_rows,
)


def event_id(event_no):
    return f"event-{event_no:06x}"


def get_sent_event_numbers(recorder):
    return [int(request["id"][-6:], 16) for request in recorder.requests()]


class ScriptedAdapter(requests.adapters.BaseAdapter):
    """Stub adapter for a real HTTP session. The event title is the status code to return or the exception to raise."""

    def send(self, request, timeout=None, **kwargs):
        title = json.loads(request.body)["payload"]["title"]
        if not title.isdigit():
            raise getattr(requests.exceptions, title)(f"{title} at {request.url}")
        response = requests.Response()
        response.status_code, response.encoding, response.request = (
            int(title),
            "utf-8",
            request,
        )
        response.raw = io.BytesIO(
            f"é {request.method} {timeout} {request.headers['Authorization']}".encode()
        )
        return response

    def close(self):
        """No-op; the stub holds no resources."""


def scripted_http():
    transport = HttpTransport()
    transport.session.mount("https://", ScriptedAdapter())
    return transport


def test_posts_each_event_once_with_only_its_body(spark, recorder, tmp_path):
    rows = [
        event(1, title='é "x"\n'),
        event(2, without="payload"),
        event(3, event_id=event_id(2)),
        event(10, None),
    ]
    events_df = frame(spark, "app_events", rows * 3)
    receipts_df = dispatch.deliver(
        events_df, recorder.collector(), str(tmp_path), dispatch.user_lane()
    )
    outcomes_df = receipts_df.select("event_no", "status", "message", "transport_error")
    assert sorted(map(tuple, outcomes_df.collect())) == [
        (1, 500, "server error", False),
        (2, 401, "unauthorized", False),
        (3, 401, "unauthorized", False),
        (10, 500, "refused", True),
    ]
    rerun_df = dispatch.deliver(
        events_df, recorder.collector(), str(tmp_path), dispatch.user_lane()
    )
    assert rerun_df.count() == receipts_df.count() == 4
    sent_requests = recorder.requests()
    assert sorted(json.dumps(request["body"]) for request in sent_requests) == sorted(
        json.dumps(row["body"]) for row in rows
    )
    assert sent_requests[0]["url"] == "https://collector.invalid/events"
    assert sent_requests[0]["headers"] == {
        "accept": "*/*",
        "content-type": "application/json",
        "x-api-version": "7",
        "authorization": f"Bearer {TOKEN}",
    }


def test_sender_count_is_configurable(spark, recorder, tmp_path):
    events_df = frame(spark, "app_events", [event(n) for n in range(40)] * 2)
    assert (
        dispatch.deliver(
            events_df, recorder.collector(), str(tmp_path), senders=3
        ).count()
        == 40
    )
    assert (recorder.connections(), len(recorder.requests())) == (3, 40)


def test_idempotency_key_is_unique_per_event_and_stable_across_retries(
    spark, recorder, tmp_path
):
    duplicate_id_df = frame(
        spark, "app_events", [event(n, event_id=event_id(0)) for n in (1, 2)]
    )
    collector = replace(recorder.collector(), idempotency_header="Idempotency-Key")
    recovery.deliver_until_settled(
        duplicate_id_df, collector, str(tmp_path), max_attempts=3
    )
    key_counts = Counter(
        request["headers"]["idempotency-key"] for request in recorder.requests()
    )
    assert list(key_counts.values()) == [3, 3]


def test_http_failures_produce_receipts_with_redacted_credentials(spark, tmp_path):
    titles = [
        "201",
        "503",
        "ConnectTimeout",
        "ReadTimeout",
        "SSLError",
        "ChunkedEncodingError",
    ]
    events_df = frame(
        spark, "app_events", [event(n, title=title) for n, title in enumerate(titles)]
    )
    # The key in this URL is a dummy test value.
    collector = Collector(
        "https://collector.invalid/in?key=k3y",
        token=TOKEN,
        timeout_s=3,
        transport=scripted_http,
    )
    receipts_df = dispatch.deliver(events_df, collector, str(tmp_path)).orderBy(
        "event_no"
    )
    assert [
        tuple(row)
        for row in receipts_df.select("status", "message", "transport_error").collect()
    ] == [
        (201, "é POST 3 [redacted]", False),
        (503, "é POST 3 [redacted]", False),
        *(
            (500, f"{title} at https://collector.invalid/in?[redacted]", True)
            for title in titles[2:]
        ),
    ]
    assert TOKEN not in repr(collector) + receipts_df._jdf.queryExecution().toString()


def test_non_transport_errors_fail_the_job(spark, tmp_path):
    collector = Collector("no-scheme", token=TOKEN, transport=scripted_http)
    with pytest.raises(PythonException, match="MissingSchema"):
        dispatch.deliver(
            frame(spark, "app_events", [event(1)]), collector, str(tmp_path)
        )


def test_rejects_malformed_credential_without_leaking_it():
    with pytest.raises(ValueError, match="authorization") as exc_info:
        Collector("https://collector.invalid", token=f"{TOKEN}\n")
    assert TOKEN not in str(exc_info.value)


def test_system_clock_sleeps_between_requests(spark, recorder, tmp_path):
    events_df = frame(spark, "app_events", [event(n) for n in range(4)])
    collector = replace(recorder.collector(), clock=SystemClock)
    route = Route(pause_ms=50)
    receipts_df = dispatch.deliver(
        events_df, collector, str(tmp_path), dispatch.run_lane(), route=route
    )
    assert all(
        later["at"] - earlier["at"] >= 50e6
        for earlier, later in pairwise(recorder.requests())
    )
    assert all(
        0 < time.time() - row.sent_ms / 1000 < 60 for row in receipts_df.collect()
    )


def test_long_lane_is_sent_in_batches_and_resumes_from_failed_batch(
    spark, recorder, tmp_path
):
    events_df = frame(
        spark,
        "app_events",
        [event(n, run_id=1 if n < 60 else n) for n in reversed(range(80))],
    )
    runs_df = frame(spark, "delivery_runs", [run(1, pause_ms=7)])
    failure_marker = recorder.break_at(event_id(45))
    with pytest.raises(PythonException, match="broke down"):
        pacing.deliver_paced(
            events_df, runs_df, recorder.collector(), str(tmp_path), wave_events=20
        )
    failure_marker.unlink()
    receipts = collect_rows(
        pacing.deliver_paced(
            events_df, runs_df, recorder.collector(), str(tmp_path)
        ).orderBy("event_no")
    )

    long_run_event_nos = [n for n in get_sent_event_numbers(recorder) if n < 60]
    failed_batch_start = long_run_event_nos[45]
    assert 0 < failed_batch_start <= 45
    assert long_run_event_nos == [*range(45), *range(failed_batch_start, 60)]
    assert sorted(n for n in get_sent_event_numbers(recorder) if n >= 60) == list(
        range(60, 80)
    )
    assert [row["event_no"] for row in receipts] == list(range(80))
    assert [(row["sent_ms"], row["free_ms"]) for row in receipts[:60]] == [
        (7 * n, 7 * n + 7) for n in range(60)
    ]


@pytest.mark.usefixtures("split_heavy_groups")
@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_parallel_senders_saturate_rate_limit_without_exceeding_it(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    rows = collect_rows(sending.deliver_rate_capped(spark, input_dir))
    expected = query(
        input_dir, "SELECT DISTINCT event_no, user_no, 200 AS status FROM app_events"
    )
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert 1 < len({row["sender_no"] for row in rows} | {0}) <= 8
    send_times = sorted(row["sent_ms"] for row in rows)
    for window_ms in (0, 9, 100, 1000, 30_000):
        assert all(
            bisect_right(send_times, start + window_ms) - i <= window_ms / 10 + 8
            for i, start in enumerate(send_times)
        )
    assert send_times[-1] <= 11 * len(rows)
    for user_no, user_rows in group_rows(
        sorted(rows, key=lambda row: row["event_no"]), "user_no"
    ).items():
        assert user_no is None or all(
            a["sent_ms"] < b["sent_ms"] for a, b in pairwise(user_rows)
        )


def test_generated_traffic_is_sent_in_order_logged_and_reported(
    spark, recorder, tmp_path
):
    users_df = spark.range(1, 13).toDF("user_no")
    traffic_config = TrafficConfig(COMPACT, T0)
    send_and_report(
        users_df, traffic_config, recorder.collector(), str(tmp_path), senders=3
    )
    user_reports = collect_rows(
        send_and_report(users_df, traffic_config, recorder.collector(), str(tmp_path))
    )
    events_by_user = group_rows(
        collect_rows(
            traffic_config.events_for(users_df).orderBy("session_no", "nav_no")
        ),
        "user_no",
    )
    sent_requests = recorder.requests()

    assert len(user_reports) == 12
    for report in user_reports:
        events = events_by_user[report["user_no"]]
        bodies = [row["body"] for row in events]
        results = json.loads(report["report"])["results"]
        assert [
            request["body"]
            for request in sent_requests
            if request["body"]["user"] == report["user_label"]
        ] == bodies
        assert [result["eventId"] for result in results] == [
            flatten_body(event_body)["event_id"] for event_body in bodies
        ]
        assert (report["sessions"], report["events"]) == (
            events[-1]["session_no"] + 1,
            len(events),
        )
        assert report["delivered"] == sum(result["status"] == 200 for result in results)
    receipts, log_rows = (
        collect_rows(StoredTable(spark, f"{tmp_path}/{name}").read())
        for name in ("receipts", "log")
    )
    assert len(receipts) == len(log_rows) == len(sent_requests)
    assert {row["free_ms"] - row["sent_ms"] for row in receipts} == {100}
    assert TOKEN not in str([receipts, log_rows, user_reports])


def test_send_report_lists_collector_responses_for_every_user(spark, data_dir):
    rows = collect_rows(sending.generate_send_report(spark, data_dir))
    assert {row["user_no"] for row in rows} == {
        row["user_no"] for row in query(data_dir, "FROM app_users")
    }
    assert_uniform((row["sessions"] for row in rows), range(6, 11))
    error_responses = {
        0: (500, "refused"),
        1: (500, "server error"),
        2: (401, "unauthorized"),
    }
    for result in (
        result for row in rows for result in json.loads(row["report"])["results"]
    ):
        assert list(result) == ["eventId", "status", "message"]
        assert (result["status"], result["message"]) == error_responses.get(
            int(result["eventId"][6:], 16) % 10, (200, "ok")
        )


def test_flat_rows_are_sent_as_complete_events_or_quarantined(
    spark, odd_dir, recorder, tmp_path
):
    outcomes_df = send_flat_rows(
        read_table(spark, odd_dir, "flat_events"), recorder.collector(), str(tmp_path)
    )
    outcome_counts = dict(outcomes_df.groupBy("outcome").count().collect())
    sent_requests = recorder.requests()
    assert len(sent_requests) == outcome_counts["sent"]
    assert all(
        list(request["body"]) == list(body())
        and not flatten_body(request["body"])["null_structs"]
        for request in sent_requests
    )
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert (
        quarantine_df.filter("reason like 'missing %'").count()
        == outcome_counts["quarantined"]
    )


def test_resume_sends_remaining_events_once_in_order(spark, recorder, tmp_path):
    events_df = frame(spark, "app_events", [event(n) for n in (9, 3, 7, 5, 4, 4, 8)])
    history = recovery.ReceiptHistory(spark, str(tmp_path))
    history.add(
        frame(
            spark,
            "send_receipts",
            [make_receipt(40, 3, 503), make_receipt(41, 5, event_id=event_id(7))],
        )
    )
    first_resume_df = recovery.resume(events_df, history, recorder.collector())
    second_resume_df = recovery.resume(
        events_df, recovery.ReceiptHistory(spark, str(tmp_path)), recorder.collector()
    )

    assert {row.event_no for row in first_resume_df.collect() if row.resumed} == {
        4,
        7,
        8,
        9,
    }
    assert [row.resumed for row in second_resume_df.collect()] == [False] * 6
    assert get_sent_event_numbers(recorder) == [4, 7, 8, 9]
    event_no_by_attempt = dict(
        history.read().select("attempt_no", "event_no").orderBy("attempt_no").collect()
    )
    assert list(event_no_by_attempt.values()) == [3, 5, 4, 7, 8, 9]


def test_redelivery_appends_to_receipt_history(spark, recorder, tmp_path):
    prior_attempts = [
        (3, 429),
        (4, 401),
        (5, 200),
        (5, 500),
        (6, 500),
        (6, 400),
        (11, 503),
    ]
    events_df = frame(spark, "app_events", [event(n) for n in range(12)])
    history = recovery.ReceiptHistory(spark, str(tmp_path))
    history.add(
        frame(
            spark,
            "send_receipts",
            [make_receipt(n, *attempt) for n, attempt in enumerate(prior_attempts)],
        )
    )
    result_dfs = [
        recovery.redeliver(events_df, history, recorder.collector()) for _ in range(2)
    ]
    assert [
        dict(df.select("event_no", "earlier_attempts").collect()) for df in result_dfs
    ] == [{3: 1, 11: 1}, {11: 2}]
    assert get_sent_event_numbers(recorder) == [3, 11, 11]
    assert history.read().count() == len(prior_attempts) + 3


def test_retries_resume_after_job_failure_and_produce_dead_letters(
    spark, recorder, tmp_path
):
    events_df = frame(spark, "app_events", [event(n) for n in (0, 2, 3)] * 2)
    deliver_with_retries = partial(
        recovery.deliver_until_settled,
        events_df,
        recorder.collector(RecoveringTransport),
        str(tmp_path),
    )
    failure_marker = recorder.break_at(event_id(0), attempt=3)
    with pytest.raises(PythonException, match="broke down"):
        deliver_with_retries()
    failure_marker.unlink()
    dead_letters = {
        row.outcome: json.loads(row.json_text)
        for row in deliver_with_retries().dead_letters.collect()
    }
    assert dead_letters == {"exhausted": event(0)["body"], "rejected": event(2)["body"]}
    assert recorder.ids() == {event_id(0): 4, event_id(2): 1, event_id(3): 1}


def test_retries_stop_when_no_events_are_pending(spark, tmp_path):
    events_df = frame(spark, "app_events", [event(1)])
    result = recovery.deliver_until_settled(
        events_df, create_dry_run_collector(RecoveringTransport), str(tmp_path)
    )
    assert tuple(result.outcomes.select("attempts", "outcome").first()) == (
        3,
        "delivered",
    )
    assert not (tmp_path / "attempt-4").exists()


@pytest.mark.parametrize("limit", [320, 104])
def test_capacity_search_converges_to_rate_limit(spark, tmp_path, limit):
    peak_receipts = [
        make_receipt(n, n, sent=n / 1000, run_id=1 + 2 * (n % 2)) for n in range(limit)
    ]
    other_receipts = [
        make_receipt(1000, 1, 429),
        make_receipt(1001, 1, run_id=2),
        make_receipt(1002, 1, sent=1),
    ]
    tables = {
        "send_receipts": peak_receipts * 2 + other_receipts,
        "delivery_runs": [run(1), run(2), run(3)],
    }
    assert (
        capacity.get_peak_throughput(
            *(frame(spark, name, rows) for name, rows in tables.items())
        )
        == limit
    )
    input_dir = write_tables(
        tmp_path, app_events=[event(n) for n in range(500)], **tables
    )
    trials = collect_rows(sending.collector_capacity_search(spark, input_dir))
    assert {trial["sustained"] for trial in trials} == {True, False}
    assert 0.95 * limit < trials[0]["capacity"] <= limit


def test_capacity_search_finds_no_sustained_rate_without_accepted_events(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        app_events=[event(1)],
        send_receipts=[make_receipt(1, 1, 500)],
        delivery_runs=[run(1)],
    )
    assert (
        sending.collector_capacity_search(spark, input_dir).first().outcome
        == capacity.NOTHING_SUSTAINED
    )


def test_log_lines_parse_back_into_receipts(spark):
    transport_error_receipt = make_receipt(
        3, 3, 500, transport_error=True, message="a: b\n"
    )
    rows = [
        make_receipt(1, 1, 404),
        make_receipt(2, 2, event_id=None),
        transport_error_receipt,
    ]
    log_df = reports.format_log_lines(
        frame(spark, "send_receipts", rows), ["attempt_no"]
    )
    parsed_df = reports.parse_log_receipts(
        log_df.withColumnRenamed("log_line", "raw_text"), ["attempt_no"]
    )
    expected = [
        (1, event_id(1), 404, False, None),
        (2, None, 200, False, None),
        (3, event_id(3), 500, True, "a: b\n"),
    ]
    assert [tuple(row) for row in parsed_df.collect()] == expected


@pytest.mark.usefixtures("split_heavy_groups")
def test_concatenated_pages_match_full_report(spark):
    receipts_df = frame(
        spark, "send_receipts", [make_receipt(n**2, n) for n in reversed(range(25))] * 2
    )
    pages_df = reports.report_pages(receipts_df, page_size=2).orderBy("page_no")
    pages = [json.loads(row.report)["results"] for row in pages_df.collect()]
    all_results = json.loads(
        reports.build_run_reports(receipts_df, page_size=2).first().report
    )["results"]
    assert [len(page) for page in pages] == [2] * 12 + [1]
    assert sum(pages, []) == all_results
    assert [result["eventId"] for result in all_results] == [
        event_id(n) for n in range(25)
    ]
    with pytest.raises(SparkRuntimeException, match="run 1 is too large"):
        reports.build_run_reports(receipts_df, page_size=2, max_bytes=500).collect()


def test_delivery_state_upsert_handles_overlaps_replays_and_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    receipts_df = read_table(spark, odd_dir, "send_receipts")
    late_df = receipts_df.filter("attempt_no >= 600")
    early_df = receipts_df.filter("attempt_no < 900")
    state = DeliveryState(spark, str(tmp_path))
    state.merge(late_df)
    rows_before_failure = collect_rows(state.read())

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "merge", raise_interrupted)
        state.merge(early_df)
    restarted_state = DeliveryState(spark, str(tmp_path))
    assert_same_rows(collect_rows(restarted_state.read()), rows_before_failure)
    for batch_df in (early_df, late_df):
        restarted_state.merge(batch_df)
        assert_same_rows(
            collect_rows(restarted_state.read()),
            query(odd_dir, UPSERT_DELIVERY_STATE_SQL),
        )
