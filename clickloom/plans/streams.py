"""Structured Streaming jobs. Each processes all available input and returns the output written by the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.delivery.dispatch import run_lane
from clickloom.delivery.dry_run import create_dry_run_collector
from clickloom.delivery.sender import Route
from clickloom.operators.generate import EVENT_KEYS, PLAN_KEYS
from clickloom.operators.shape import fields
from clickloom.plans.shared import (
    ATTEMPTS,
    BASE_TIME,
    EVENTS,
    FLAKY_RESPONSE,
    JSON_OBJECT_LINES,
)
from clickloom.sources.tables import read_table, stream_in_batches, stream_table
from clickloom.sources.workspace import new_scratch_path
from clickloom.streaming import activity, events, monitoring
from clickloom.traffic import TrafficConfig, send_in_background
from clickloom.vocabulary import COMPACT, WIDE

_PACED_ROUTE = Route(pause_ms=WIDE.pause_ms)


def generate_send_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate wide-preset traffic for a stream of users, send it in the background, and return the receipts."""
    users = stream_table(spark, data_dir, "app_users")
    output_dir = new_scratch_path(spark, "campaign")
    handle = send_in_background(
        users, TrafficConfig(WIDE, BASE_TIME), create_dry_run_collector(), output_dir
    )
    return handle.job.finish().select(
        *EVENT_KEYS, "session_id", "event_id", "start_time", "status", "transport_error"
    )


def deliver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of events and send them to the collector at the wide preset's pace."""
    event_stream = stream_table(spark, data_dir, "app_events")
    output_dir = new_scratch_path(spark, "stream")
    receipts = events.deliver_stream(
        event_stream,
        create_dry_run_collector(),
        output_dir,
        run_lane(),
        route=_PACED_ROUTE,
    ).finish()
    return receipts.select(
        "event_no", "run_id", "event_id", "status", "message", "transport_error"
    )


DELIVER_STREAM_SQL = (
    f"SELECT event_no, run_id, event_id, {FLAKY_RESPONSE} FROM {EVENTS}"
)


def stream_paced_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send recorded events in micro-batches, preserving per-run order, from four senders with a 10 ms pause."""
    event_stream = stream_in_batches(
        read_table(spark, data_dir, "app_events"),
        new_scratch_path(spark, "queue"),
        "event_no",
        2,
    )
    output_dir = new_scratch_path(spark, "stream")
    receipts = events.deliver_stream(
        event_stream,
        create_dry_run_collector(),
        output_dir,
        run_lane(),
        route=_PACED_ROUTE,
        senders=4,
    ).finish()
    return receipts.select(
        "event_no",
        "run_id",
        "status",
        "transport_error",
        "batch_no",
        "sender_no",
        "sent_ms",
    )


def stream_synthesize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic events from a stream of planned sessions and append them to a table."""
    plans = stream_table(spark, data_dir, "planned_sessions")
    stored = events.synthesize_stream(plans, new_scratch_path(spark, "stream")).finish()
    flattened = fields(
        stored,
        *PLAN_KEYS,
        "user_label",
        "session_id",
        "screen_start_time",
        "screen_end_time",
        "event_id",
    )
    return flattened.withColumnsRenamed(
        {"screen_start_time": "start_time", "screen_end_time": "stop_time"}
    )


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of raw JSON bodies into a deduplicated table with one row per event."""
    lines = stream_table(spark, data_dir, "collector_lines")
    return (
        events.ingest_stream(lines, new_scratch_path(spark, "stream"))
        .finish()
        .drop("first_body")
    )


STREAM_INGEST_EVENTS_SQL = f"""
SELECT document ->> '/user' AS user_label, document ->> '/eventInformation/sessionId' AS session_id,
    document ->> '/eventInformation/eventId' AS event_id, count(*) AS copies,
    first(line_no ORDER BY received_at, line_no) AS first_line_no, min(received_at) AS first_received_at
FROM {JSON_OBJECT_LINES}
WHERE json_type(document, '/user') = 'VARCHAR' AND json_type(document, '/eventInformation/sessionId') = 'VARCHAR'
    AND json_type(document, '/eventInformation/eventId') = 'VARCHAR'
GROUP BY ALL
"""


def stream_screen_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per screen and event-time hour on a stream with late and early arrivals."""
    event_stream = stream_table(spark, data_dir, "app_events")
    return activity.track_screen_traffic(
        event_stream, new_scratch_path(spark, "stream")
    ).finish()


STREAM_SCREEN_TRAFFIC_SQL = f"""
SELECT to_timestamp(screen_start_time - screen_start_time % 3600) AS hour_start, current_screen_name AS screen_name,
    count(*) AS events, count(*) FILTER (event_type = 'click') AS click_events,
    count(*) FILTER (epoch_us(queued_at) > (screen_start_time + 3600) * 1000000) AS late_events
FROM {EVENTS} WHERE screen_start_time IS NOT NULL AND current_screen_name IS NOT NULL GROUP BY ALL
"""


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's event stream into visits using a 30-minute inactivity gap, ignoring session IDs."""
    event_stream = stream_table(spark, data_dir, "app_events")
    return activity.track_visits(
        event_stream, new_scratch_path(spark, "stream"), gap=1800
    ).finish()


STREAM_USER_VISITS_SQL = f"""
SELECT user_no, min(moment) AS first_start, max(moment) AS last_start, count(*) AS events
FROM (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_no ORDER BY moment) AS visit_no
    FROM (
        SELECT user_no, screen_start_time AS moment,
            screen_start_time - lag(screen_start_time) OVER (PARTITION BY user_no ORDER BY screen_start_time) AS gap
        FROM {EVENTS} WHERE user_no IS NOT NULL AND screen_start_time IS NOT NULL))
GROUP BY user_no, visit_no
"""


def stream_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a stream of receipts in sliding windows, and alert when a collector's failure rate reaches 50%."""
    receipts = stream_table(spark, data_dir, "send_receipts")
    runs = read_table(spark, data_dir, "delivery_runs")
    return monitoring.monitor_collectors(
        receipts, runs, new_scratch_path(spark, "stream")
    ).finish()


STREAM_DELIVERY_HEALTH_SQL = f"""
SELECT collector_url, to_timestamp(slot * 300) AS window_start, count(*) AS attempts,
    count(*) FILTER (NOT ok) AS failures, count(*) FILTER (transport_error) AS transport_errors,
    attempts >= 10 AND 2 * failures >= attempts AS alert
FROM (SELECT *, epoch_us(sent_at) // 300000000 - unnest([0, 1]) AS slot FROM {ATTEMPTS})
JOIN delivery_runs USING (run_id) GROUP BY collector_url, slot
"""


def stream_match_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the event and receipt streams of compact-preset runs to flag events not delivered within 24 hours."""
    event_stream = stream_table(spark, data_dir, "app_events")
    receipts = stream_table(spark, data_dir, "send_receipts")
    compact_runs = read_table(spark, data_dir, "delivery_runs").filter(
        F.col("preset") == COMPACT.name
    )
    return monitoring.match_receipts(
        event_stream, receipts, compact_runs, new_scratch_path(spark, "stream")
    ).finish()


STREAM_MATCH_RECEIPTS_SQL = f"""
SELECT queued.event_no, queued_at, count(attempt_no) AS attempts, min(sent_at) FILTER (ok) AS delivered_at,
    delivered_at IS NULL AS overdue
FROM {EVENTS} AS queued JOIN delivery_runs USING (run_id)
LEFT JOIN {ATTEMPTS} AS tried
    ON tried.event_no = queued.event_no AND sent_at BETWEEN queued_at AND queued_at + INTERVAL 24 HOUR
WHERE preset = 'compact' GROUP BY queued.event_no, queued_at
"""
