"""Event delivery jobs. They run against dry-run collectors; the underlying library calls also accept a real one."""

import secrets
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.delivery import dispatch, pacing, progress, recovery
from clickloom.delivery.capacity import get_peak_throughput, search_capacity
from clickloom.delivery.dry_run import (
    AcceptingTransport,
    EchoTransport,
    RecoveringTransport,
    ThrottlingTransport,
    create_dry_run_collector,
)
from clickloom.delivery.sender import Route
from clickloom.plans.shared import (
    ATTEMPTS,
    BASE_TIME,
    EVENTS,
    OUTCOME_BUCKET,
    FLAKY_RESPONSE,
    FLAKY_STATUS,
)
from clickloom.session import get_task_slots
from clickloom.sources.files import to_arrow_uri
from clickloom.sources.stored import StoredTable
from clickloom.sources.tables import read_table
from clickloom.sources.workspace import materialize, new_scratch_path
from clickloom.traffic import TrafficConfig, send_and_report, send_flat_rows
from clickloom.vocabulary import COMPACT

_RESPONSE_COLUMNS = ("status", "message", "transport_error")


def generate_send_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate compact-preset traffic for every user, send each event, and summarize the receipts per user."""
    users = read_table(spark, data_dir, "app_users")
    return send_and_report(
        users,
        TrafficConfig(COMPACT, BASE_TIME),
        create_dry_run_collector(),
        new_scratch_path(spark, "campaign"),
    )


def deliver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each queued event once, preserving per-user order, and return the delivery receipts."""
    events = read_table(spark, data_dir, "app_events")
    receipts = dispatch.deliver(
        events,
        create_dry_run_collector(),
        new_scratch_path(spark, "send"),
        dispatch.user_lane(),
    )
    return receipts.select("event_no", "event_id", *_RESPONSE_COLUMNS)


DELIVER_EVENTS_SQL = f"SELECT event_no, event_id, {FLAKY_RESPONSE} FROM {EVENTS}"


def delivery_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each run's events in order, and snapshot per-run progress and the latest log line every 20% of events."""
    events = read_table(spark, data_dir, "app_events")
    output_dir = new_scratch_path(spark, "send")
    run_sizes = materialize(progress.run_sizes(events), "run-sizes")
    snapshots = StoredTable(spark, f"{output_dir}/readings")

    def record_progress() -> None:
        reading_no = F.lit(snapshots.next_number() + 1).cast("long").alias("reading_no")
        snapshots.append(
            progress.read_progress(run_sizes, output_dir).select(reading_no, "*")
        )

    options = {
        "route": Route(pause_ms=100),
        "wave_events": max(1, -(-events.count() // 5)),
        "after_wave": record_progress,
    }
    dispatch.deliver(
        events, create_dry_run_collector(), output_dir, dispatch.run_lane(), **options
    )
    return snapshots.read()


def shape_and_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert flat rows to nested events and send them, quarantining rows with a missing ID."""
    return send_flat_rows(
        read_table(spark, data_dir, "flat_events"),
        create_dry_run_collector(),
        new_scratch_path(spark, "send"),
    )


SHAPE_AND_DELIVER_SQL = f"""
WITH judged AS (SELECT *, user_no IS NULL OR session_id IS NULL OR event_id IS NULL AS lacking FROM flat_events)
SELECT row_id, event_id, 'sent' AS outcome, {FLAKY_RESPONSE} FROM judged WHERE NOT lacking
UNION ALL SELECT row_id, event_id, 'quarantined', NULL, NULL, NULL FROM judged WHERE lacking
"""


def deliver_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each run's events to that run's collector in order, and return the requests the collector received."""
    events = read_table(spark, data_dir, "app_events")
    runs = read_table(spark, data_dir, "delivery_runs")
    token = secrets.token_hex()
    state_uri = to_arrow_uri(spark, new_scratch_path(spark, "echo"))
    collector = create_dry_run_collector(
        partial(EchoTransport, token, state_uri), {"x-api-version": "test"}, token
    )
    receipts = dispatch.deliver_runs(
        events, runs, collector, new_scratch_path(spark, "send")
    )
    return receipts.select(
        "event_no", F.inline(F.array(F.from_json("message", EchoTransport.SCHEMA)))
    )


DELIVER_REQUESTS_SQL = f"""
SELECT event_no, 'POST' AS http_method, collector_url AS url, '*/*' AS accept, 'application/json' AS content_type,
    'test' AS api_version, true AS has_bearer, event_id AS echoed_event_id, description AS echoed_description,
    row_number() OVER (PARTITION BY run_id ORDER BY event_no) AS arrival_no
FROM {EVENTS} JOIN delivery_runs USING (run_id)
"""


def deliver_paced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each run at its configured pace, and return the run's elapsed time at each attempt and after each pause."""
    events = read_table(spark, data_dir, "app_events")
    runs = read_table(spark, data_dir, "delivery_runs")
    receipts = pacing.deliver_paced(
        events, runs, create_dry_run_collector(), new_scratch_path(spark, "send")
    )
    return receipts.select("event_no", "run_id", "status", "sent_ms", "free_ms")


DELIVER_PACED_SQL = f"""
SELECT event_no, run_id, status, (position - 1) * pause AS sent_ms, position * pause AS free_ms
FROM (
    SELECT event_no, run_id, {FLAKY_STATUS} AS status, if(pause_ms >= 0, pause_ms, 100) AS pause,
        row_number() OVER (PARTITION BY run_id ORDER BY event_no) AS position
    FROM {EVENTS} LEFT JOIN delivery_runs USING (run_id))
"""


def deliver_rate_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send all events from eight senders with a combined rate limit of 100 events per second."""
    events = read_table(spark, data_dir, "app_events")
    collector = create_dry_run_collector(AcceptingTransport)
    output_dir = new_scratch_path(spark, "send")
    receipts = pacing.deliver_rate_capped(
        events, collector, output_dir, events_per_second=100, senders=8
    )
    return receipts.select("event_no", "user_no", "status", "sender_no", "sent_ms")


def replay_recorded_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events with their original queue timing at 3600x speed, as a realistic load test."""
    events = read_table(spark, data_dir, "app_events")
    output_dir = new_scratch_path(spark, "send")
    receipts = pacing.deliver_as_recorded(
        events,
        create_dry_run_collector(),
        output_dir,
        3600,
        get_task_slots(spark),
        lead_ms=0,
    )
    return receipts.select("event_no", "status", "sent_ms", "late_ms")


REPLAY_RECORDED_PACE_SQL = f"""
SELECT event_no, {FLAKY_STATUS} AS status,
    (epoch_us(queued_at) - min(epoch_us(queued_at)) OVER ()) // 3600000 AS sent_ms, 0 AS late_ms
FROM {EVENTS}
"""


def _copy_receipt_history(
    spark: SparkSession, data_dir: str
) -> recovery.ReceiptHistory:
    history = recovery.ReceiptHistory(spark, new_scratch_path(spark, "history"))
    history.add(read_table(spark, data_dir, "send_receipts"))
    return history


def resume_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume interrupted compact-preset runs by sending only the events that have no receipt."""
    compact_runs = read_table(spark, data_dir, "delivery_runs").filter(
        F.col("preset") == COMPACT.name
    )
    events = dispatch.join_runs(
        read_table(spark, data_dir, "app_events"), compact_runs.select("run_id")
    )
    return recovery.resume(
        events, _copy_receipt_history(spark, data_dir), create_dry_run_collector()
    )


RESUME_DELIVERY_SQL = f"""
WITH due AS (
    SELECT event_no, run_id, event_id FROM {EVENTS} JOIN delivery_runs USING (run_id) WHERE preset = 'compact'),
latest AS (FROM {ATTEMPTS} QUALIFY attempt_no = max(attempt_no) OVER (PARTITION BY event_no))
SELECT event_no, due.run_id, false AS resumed, status, message, transport_error FROM due JOIN latest USING (event_no)
UNION ALL SELECT event_no, run_id, true, {FLAKY_RESPONSE} FROM due ANTI JOIN latest USING (event_no)
"""


def redeliver_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry each event that failed with a transient error once, and record the new attempts."""
    events = read_table(spark, data_dir, "app_events")
    receipts = recovery.redeliver(
        events, _copy_receipt_history(spark, data_dir), create_dry_run_collector()
    )
    return receipts.select(
        "event_no", "earlier_attempts", "previous_status", *_RESPONSE_COLUMNS
    )


REDELIVER_FAILURES_SQL = f"""
SELECT event_no, earlier_attempts, previous_status, {FLAKY_RESPONSE}
FROM {EVENTS} JOIN (
    SELECT event_no, count(*) AS earlier_attempts, arg_max(status, attempt_no) AS previous_status
    FROM {ATTEMPTS} GROUP BY event_no HAVING NOT bool_or(ok)) USING (event_no)
WHERE previous_status = 429 OR previous_status >= 500
"""


def deliver_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send all events, retrying server errors for up to four total attempts, and store the dead letters."""
    events = read_table(spark, data_dir, "app_events")
    collector = create_dry_run_collector(RecoveringTransport)
    result = recovery.deliver_until_settled(
        events, collector, new_scratch_path(spark, "send"), max_attempts=4
    )
    return result.outcomes.select(
        "event_no", "attempts", "status", "transport_error", "outcome"
    )


DELIVER_UNTIL_SETTLED_SQL = f"""
SELECT event_no,
    CASE fate WHEN 0 THEN 4 WHEN 1 THEN 3 ELSE 1 END AS attempts,
    CASE fate WHEN 0 THEN 500 WHEN 2 THEN 401 ELSE 200 END AS status,
    fate = 0 AS transport_error,
    CASE fate WHEN 0 THEN 'exhausted' WHEN 2 THEN 'rejected' ELSE 'delivered' END AS outcome
FROM (SELECT event_no, {OUTCOME_BUCKET} AS fate FROM {EVENTS})
"""


def collector_capacity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ramp up the send rate to find the maximum sustained throughput of a collector throttled at the recorded peak."""
    rate_limit = get_peak_throughput(
        *(
            read_table(spark, data_dir, name)
            for name in ("send_receipts", "delivery_runs")
        )
    )
    collector = create_dry_run_collector(
        partial(ThrottlingTransport, per_second=rate_limit)
    )
    return search_capacity(
        read_table(spark, data_dir, "app_events"),
        collector,
        new_scratch_path(spark, "ramp"),
        senders=8,
    )
