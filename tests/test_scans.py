"""Test that jobs minimize scans of their input and their own stored tables."""

import json

import pytest

from clickloom.delivery import outbox
from clickloom.delivery.dispatch import run_lane
from clickloom.delivery.dry_run import create_dry_run_collector
from clickloom.delivery.sender import Route
from clickloom.operators.skew import MIN_HEAVY_ROWS, find_skewed_keys
from clickloom.sources.exports import read_daily, write_daily
from clickloom.sources.files import load_or_compute
from clickloom.sources.ledger import BatchLog
from clickloom.sources.stored import StoredTable
from clickloom.sources.tables import SCHEMAS, read_table, stream_files
from clickloom.streaming.events import deliver_stream
from tests.builders import at, event, frame, write_tables
from tests.support import JOBS, collect_rows, count_input_rows, settings, task_metrics


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that enqueues events and delivers them with one rate-limited sender in waves of 100."""

    def enqueue_and_deliver(event_numbers):
        events = [
            event(event_no or 0) | {"event_no": event_no} for event_no in event_numbers
        ]
        frame(spark, "app_events", events).coalesce(1).write.parquet(
            f"{tmp_path}/queue", mode="append"
        )
        stream_df = stream_files(spark, f"{tmp_path}/queue", SCHEMAS["app_events"])
        options = {"route": Route(pause_ms=10), "senders": 1, "wave_events": 100}
        return deliver_stream(
            stream_df,
            create_dry_run_collector(),
            f"{tmp_path}/out",
            run_lane(),
            **options,
        ).finish()

    return enqueue_and_deliver


@pytest.mark.parametrize(
    "most_files, passes", [(128, 9), (4, 11)], ids=["few tasks", "many tasks"]
)
def test_rate_limited_stream_plans_waves_with_bounded_scans(
    spark, tmp_path, monkeypatch, feed, most_files, passes
):
    monkeypatch.setattr(outbox, "_MOST_FILES_PER_WAVE", most_files)
    event_numbers = [*range(390), *range(10)]
    with task_metrics(spark, tmp_path) as tasks:
        receipts_df = feed(event_numbers)
    assert sorted(receipts_df.select("event_no", "sent_ms").collect()) == [
        (n, 10 * n) for n in range(390)
    ]
    assert count_input_rows(tasks) <= passes * len(event_numbers)


def test_rate_limited_stream_deduplicates_across_skewed_replayed_and_empty_batches(
    feed,
):
    for event_numbers in (
        [None, None, *range(120), *[7] * 150],
        [*range(120)] * 2,
        [],
        range(10, 220),
    ):
        receipts_df = feed(event_numbers)
    expected = [
        (None, 0, 0),
        *((n, 0 if n < 120 else 3, 10 * n + 10) for n in range(220)),
    ]
    assert (
        receipts_df.select("event_no", "batch_no", "sent_ms")
        .orderBy("sent_ms")
        .collect()
        == expected
    )


@pytest.mark.parametrize("keys, sizes", [(40_000, [8_000] * 5), (1, [1])])
def test_waves_stay_balanced_and_ordered_with_many_duplicates(
    spark, tmp_path, keys, sizes
):
    df = spark.range(50_000).selectExpr(f"least(id, {keys - 1}) as id")
    waves = outbox.Outbox(
        spark, str(tmp_path), create_dry_run_collector(), ["id"], {}
    ).waves(df, ["id"], 10_000)
    ids_per_wave = [sorted(row.id for row in wave_df.collect()) for _, wave_df in waves]
    assert sum(ids_per_wave, []) == [*range(keys)]
    assert list(map(len, ids_per_wave)) == pytest.approx(sizes, rel=0.3)


@pytest.mark.parametrize(
    "ids, span",
    [([5, None, -2, 5], [-2, 5]), ([None], [None, None]), ([], [None, None])],
)
def test_batch_log_computes_row_count_and_key_range_in_one_scan(
    spark, tmp_path, ids, span
):
    table = StoredTable(spark, f"{tmp_path}/ledger")
    table.append(spark.createDataFrame([(n,) for n in ids], "id bigint"))
    with task_metrics(spark, tmp_path) as tasks:
        assert (BatchLog(table, "id").span(0), BatchLog(table, "id").size(0)) == (
            span,
            len(ids),
        )
    assert count_input_rows(tasks) == len(ids)


def test_batch_log_reads_metadata_without_row_count(spark, tmp_path):
    batch_log = BatchLog(StoredTable(spark, str(tmp_path)), "id")
    batch_log.stored.append(spark.range(3))
    load_or_compute(spark, f"{tmp_path}/_spans/0.json", lambda: [0, 2])
    assert (batch_log.span(0), batch_log.size(0)) == ([0, 2], 3)


def test_verification_scans_events_of_unlogged_runs_once_without_shuffle(
    spark, tmp_path
):
    events = [event(n, run_id=n // 20) for n in range(1000)]
    lines = [
        {
            "line_no": n,
            "run_id": 0,
            "received_at": at(0),
            "raw_text": json.dumps(events[n]["body"]),
        }
        for n in range(20)
    ]
    input_dir = write_tables(tmp_path, app_events=events, collector_lines=lines)
    with task_metrics(spark, tmp_path) as tasks:
        verified_rows = collect_rows(JOBS["verify_received_bodies"](spark, input_dir))
    assert sorted((row["event_no"], row["verdict"]) for row in verified_rows) == [
        (n, "intact") for n in range(20)
    ]
    assert count_input_rows(tasks) < 1.5 * len(events)
    assert sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ) < 0.5 * len(events)


@pytest.mark.usefixtures("split_heavy_groups")
@pytest.mark.parametrize(
    "numbers, scans",
    [([*range(100), *[7, None] * 5], 2), ([*range(100), *[7, None] * 150], 3), ([], 0)],
    ids=["few copies", "flood of copies", "empty"],
)
def test_daily_export_detects_duplicate_skew_in_one_scan(
    spark, tmp_path, numbers, scans
):
    events = [
        event(event_no or 0, title=str(event_no)) | {"event_no": event_no}
        for event_no in numbers
    ]
    events_df = read_table(
        spark, write_tables(tmp_path, app_events=events), "app_events"
    )
    with task_metrics(spark, tmp_path) as tasks:
        write_daily(events_df, f"{tmp_path}/export")
    titles = [
        row["body"]["payload"]["title"]
        for row in collect_rows(read_daily(spark, f"{tmp_path}/export"))
    ]
    assert sorted(titles) == sorted(set(map(str, numbers)))
    assert count_input_rows(tasks) == scans * len(numbers)


@pytest.mark.parametrize(
    "least, sizes", [(2, [40_000, 30_000]), (5_000, [40_000, 30_000]), (50_000, [])]
)
def test_single_pass_skew_detection_matches_two_pass(spark, least, sizes):
    key_expr = "case when id < 40000 then null when id < 70000 then 1 when id < 85000 then 2 else id end as key"
    df = spark.range(100_000, numPartitions=8).selectExpr(key_expr)
    with settings(spark, {MIN_HEAVY_ROWS: str(least)}):
        two_pass = find_skewed_keys(df, ["key"])
        single_pass = find_skewed_keys(df, ["key"], count_first=False)
    assert single_pass.sizes.keys() == two_pass.sizes.keys()
    assert list(single_pass.sizes.values()) == pytest.approx(sizes, rel=0.1)
