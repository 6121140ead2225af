"""Test that jobs minimize shuffle and I/O of event bodies, which are by far the largest part of an event."""

import gzip
import random

import pyarrow.parquet as pq
import pytest

from clickloom.delivery import capacity, dispatch, outbox, pacing
from clickloom.delivery.dry_run import AcceptingTransport, create_dry_run_collector
from clickloom.models import lookalike
from clickloom.sources.tables import read_table
from clickloom.traffic import TrafficConfig, export_traffic
from clickloom.vocabulary import COMPACT
from tests.builders import T0, event, frame, make_receipt, run, write_tables
from tests.support import (
    JOBS,
    SQL_BY_JOB_NAME,
    assert_same_rows,
    bytes_moved,
    query,
    collect_rows,
    settings,
)

EVENTS, BODY_BYTES = 300, 20_000
TOTAL_BODY_BYTES = EVENTS * BODY_BYTES


def make_incompressible_text(seed, size=BODY_BYTES):
    """Generate synthetic random text that shuffle compression can barely shrink."""
    return random.Random(seed).randbytes(size // 2).hex()


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory):
    """Write large events in random order with a few duplicates. Ten were never attempted and ten others failed."""
    events = [
        event(n, n % 9, run_id=n % 5, description=make_incompressible_text(n))
        for n in range(EVENTS)
    ]
    random.Random(0).shuffle(events)
    receipts = [make_receipt(n, n, 500 if n < 20 else 200) for n in range(10, EVENTS)]
    tables = {
        "app_events": events + events[:5],
        "send_receipts": receipts,
        "delivery_runs": list(map(run, range(5))),
    }
    return write_tables(tmp_path_factory.mktemp("wide"), **tables)


@pytest.fixture
def moved_by(spark, wide_dir, tmp_path, monkeypatch):
    """Run a job in multiple waves, check it against its reference SQL, and return its shuffle and I/O byte counts."""
    monkeypatch.setattr(outbox, "WAVE_EVENTS_PER_SENDER", 20)

    def measure(job_name, broadcast_threshold="10m"):
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            with bytes_moved(spark, tmp_path) as io_bytes:
                rows = collect_rows(JOBS[job_name](spark, wide_dir))
        assert_same_rows(rows, query(wide_dir, SQL_BY_JOB_NAME[job_name]))
        return io_bytes

    return measure


def test_multi_wave_delivery_shuffles_each_body_once(moved_by):
    assert (
        0.9 * TOTAL_BODY_BYTES
        < moved_by("deliver_events")["shuffled"]
        < 1.3 * TOTAL_BODY_BYTES
    )


def test_waves_spanning_many_partitions_are_compacted_into_few_files(
    spark, recorder, tmp_path, monkeypatch
):
    monkeypatch.setattr(outbox, "_MOST_FILES_PER_WAVE", 2)
    events_df = frame(spark, "app_events", [event(n) for n in range(30)]).repartition(
        6, "event_no"
    )
    dispatch.deliver(
        events_df,
        recorder.collector(),
        str(tmp_path),
        dispatch.run_lane(),
        senders=1,
        wave_events=15,
    )
    assert [int(request["id"][-6:], 16) for request in recorder.requests()] == [
        *range(30)
    ]
    assert len(list(tmp_path.glob("backlog/0/*/_wave=*/*.parquet"))) == 2


def test_paced_delivery_shuffles_each_body_once(moved_by):
    assert moved_by("deliver_paced")["shuffled"] < 1.3 * TOTAL_BODY_BYTES


def test_paced_delivery_without_broadcast_shuffles_each_body_once(moved_by):
    assert (
        moved_by("deliver_paced", broadcast_threshold="-1")["shuffled"]
        < 1.3 * TOTAL_BODY_BYTES
    )


def test_lane_clocks_carry_over_without_being_persisted_after_every_wave(
    spark, tmp_path
):
    events_df = frame(spark, "app_events", [event(n, run_id=n % 25) for n in range(50)])
    runs_df = frame(spark, "delivery_runs", [run(n, pause_ms=n) for n in range(25)])
    receipts_df = pacing.deliver_paced(
        events_df,
        runs_df,
        create_dry_run_collector(),
        str(tmp_path),
        senders=2,
        wave_events=10,
    )
    assert [row.sent_ms for row in receipts_df.orderBy("event_no").collect()] == [
        0
    ] * 25 + [*range(25)]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("clocks/*/*.parquet")
        )
        <= 25
    )


def test_per_run_url_delivery_shuffles_each_body_once(moved_by):
    assert moved_by("deliver_requests")["shuffled"] < 1.3 * TOTAL_BODY_BYTES


def test_per_run_url_delivery_without_broadcast_shuffles_each_body_once(moved_by):
    assert (
        moved_by("deliver_requests", broadcast_threshold="-1")["shuffled"]
        < 1.3 * TOTAL_BODY_BYTES
    )


def test_streaming_delivery_shuffles_each_body_once(moved_by):
    assert moved_by("deliver_stream")["shuffled"] < 1.3 * TOTAL_BODY_BYTES


def test_retries_shuffle_each_body_once_per_attempt_and_store_it_compressed(moved_by):
    io_bytes = moved_by("deliver_until_settled")
    assert io_bytes["shuffled"] < 1.8 * TOTAL_BODY_BYTES
    assert io_bytes["written"] < 1.5 * TOTAL_BODY_BYTES


def test_paced_feed_shuffles_bodies_only_to_enqueue_and_send(
    spark, wide_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(outbox, "WAVE_EVENTS_PER_SENDER", 25)
    with bytes_moved(spark, tmp_path) as io_bytes:
        rows = collect_rows(JOBS["stream_paced_feed"](spark, wide_dir))
    assert sorted(row["event_no"] for row in rows) == [*range(EVENTS)]
    assert {row["batch_no"] for row in rows} == {0, 1}
    assert io_bytes["shuffled"] < 2.5 * TOTAL_BODY_BYTES
    assert io_bytes["written"] < 2.5 * TOTAL_BODY_BYTES


def test_lookalikes_process_text_once_per_distinct_value_not_per_event(
    spark, tmp_path, capsys
):
    text = make_incompressible_text(0, 2 * BODY_BYTES)
    recorded_events = [event(n, n, description=text) for n in (*range(EVENTS), 0, 0)]
    events_df = spark.read.parquet(
        f"{write_tables(tmp_path, app_events=recorded_events)}/app_events.parquet"
    )
    with bytes_moved(spark, tmp_path) as io_bytes:
        model = lookalike.fit_traffic_model(events_df, f"{tmp_path}/model")
    assert io_bytes["shuffled"] < 0.2 * TOTAL_BODY_BYTES
    assert [row["count"] for row in collect_rows(model.frequencies)] == [EVENTS] * 8
    synthetic_df = lookalike.synthesize_lookalikes(
        spark.range(2).toDF("user_no"), model
    )
    synthetic_df.explain("formatted")
    assert "from_json" not in capsys.readouterr().out
    assert [
        row["body"]["payload"]["description"] for row in collect_rows(synthetic_df)
    ] == [text] * 2


def test_export_is_gzipped_unless_compression_is_disabled(spark, tmp_path):
    users_df = spark.range(40).toDF("user_no")
    traffic_config = TrafficConfig(COMPACT, T0)
    lines = sorted(
        row.json_line.encode()
        for row in export_traffic(
            users_df, traffic_config, f"{tmp_path}/packed"
        ).collect()
    )
    compressed = b"".join(
        file.read_bytes() for file in tmp_path.glob("packed/*/part-*")
    )
    assert len(compressed) < sum(map(len, lines)) / 5
    assert sorted(gzip.decompress(compressed).splitlines()) == lines
    export_traffic(users_df, traffic_config, f"{tmp_path}/plain", compression="none")
    assert (
        sorted(
            b"".join(
                file.read_bytes() for file in tmp_path.glob("plain/*/part-*")
            ).splitlines()
        )
        == lines
    )


def test_resume_shuffles_only_pending_bodies(moved_by):
    assert (
        moved_by("resume_delivery", broadcast_threshold="-1")["shuffled"]
        < 0.2 * TOTAL_BODY_BYTES
    )


def test_redelivery_shuffles_only_failed_bodies(moved_by):
    assert (
        moved_by("redeliver_failures", broadcast_threshold="-1")["shuffled"]
        < 0.2 * TOTAL_BODY_BYTES
    )


def test_capacity_search_fetches_bodies_on_demand(
    spark, wide_dir, recorder, tmp_path, monkeypatch
):
    monkeypatch.setattr(capacity, "_FETCH_AHEAD", 2, raising=False)
    events_df = read_table(spark, wide_dir, "app_events")
    collector = recorder.collector(AcceptingTransport)
    with bytes_moved(spark, tmp_path) as io_bytes:
        capacity.search_capacity(
            events_df,
            collector,
            str(tmp_path),
            first_rate=2,
            max_rate=8,
            trial_seconds=1,
            senders=1,
        )
    expected_order = (
        events_df.selectExpr("event_no", "xxhash64(event_no) as draw")
        .distinct()
        .orderBy("draw")
        .head(2 + 4 + 8)
    )
    assert [int(request["id"][-6:], 16) for request in recorder.requests()] == [
        row.event_no for row in expected_order
    ]
    assert io_bytes.total() < 0.6 * TOTAL_BODY_BYTES
