"""Jobs that convert events between flat rows, nested rows, JSON text and files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.nesting import leaf, to_wire_json
from clickloom.operators import shape
from clickloom.operators.merge import EventStore
from clickloom.operators.parsing import (
    DUMP_PREFIX,
    parse_dumped_events,
    parse_json_events,
)
from clickloom.plans.shared import EVENTS, LEAF_COLUMNS, NULL_STRUCTS
from clickloom.schema import LEAF_PATHS
from clickloom.sources.exports import read_daily, write_daily
from clickloom.sources.stored import write_with_quarantine
from clickloom.sources.tables import read_table
from clickloom.sources.workspace import new_scratch_path


def nest_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert flat rows to nested events, and return each event's leaf fields and JSON text."""
    events = shape.nest_flat_rows(
        read_table(spark, data_dir, "flat_events"), keep=["row_id"]
    )
    flattened = shape.select_paths(
        events.withColumn("json_text", to_wire_json("body")),
        keep=["row_id", "json_text"],
    )
    return flattened.selectExpr("row_id", *LEAF_PATHS, "json_text")


NEST_FLAT_EVENTS_SQL = f"""
SELECT row_id, {LEAF_COLUMNS}, to_json(body)::VARCHAR AS json_text
FROM (
    SELECT row_id, struct_pack(startTime := start_time, stopTime := stop_time) AS span, struct_pack(
        appInfo := struct_pack(
            projectId := project_id, projectName := project_name,
            versions := struct_pack(appVersion := app_version, apiVersion := api_version),
            appInstalledTime := app_installed_time),
        deviceInformation := struct_pack(
            macAddress := mac_address, deviceModel := device_model, lastUpdateTime := last_update_time,
            manufacturer := manufacturer, systemName := system_name, systemVersion := system_version),
        navigation := struct_pack(
            previousScreenName := previous_screen_name, currentScreenName := current_screen_name,
            navigationParams := struct_pack(id := nav_id, type := nav_type)),
        eventInformation := struct_pack(
            sessionId := session_id, eventId := event_id,
            eventData := struct_pack(eventType := event_type, testId := test_id),
            ghTypes := struct_pack(ghType := 'userInteraction', ghSubType := gh_sub_type),
            timeInformation := struct_pack(
                screenTimeInformation := struct_pack(screenStartTime := start_time, screenEndTime := stop_time),
                sectionTimeInterval := span)),
        payload := struct_pack(
            type := payload_type, category := category, title := title, description := description, tags := tags,
            sectionTimeInterval := span,
            metadata := struct_pack(
                url := url, format := media_format, language := media_language, size := media_size,
                rating := rating, geo := struct_pack(latitude := latitude, longitude := longitude))),
        "user" := 'user' || user_no) AS body
    FROM flat_events)
"""


def extract_event_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested events into one column per leaf field."""
    return shape.select_paths(
        read_table(spark, data_dir, "app_events"), keep=["event_no"]
    )


EXTRACT_EVENT_PATHS_SQL = f"SELECT event_no, {LEAF_COLUMNS} FROM app_events"


def encode_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events and serialize each one to wire-format JSON."""
    events = read_table(spark, data_dir, "app_events").select("event_no", "body")
    return shape.encode_json(events.dropDuplicates(["event_no"]))


ENCODE_EVENTS_JSON_SQL = """
SELECT DISTINCT event_no, body.eventInformation.eventId AS event_id, to_json(body)::VARCHAR AS json_text FROM app_events
"""


def adapt_foreign_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map a generic event table to the wire format so that it can be exported or sent."""
    return shape.adapt_foreign_events(read_table(spark, data_dir, "events")).select(
        F.col("source_id").alias("event_id"),
        leaf("event_id").alias("wire_id"),
        leaf("user_label").alias("user_label"),
        leaf("screen_start_time").alias("start_time"),
        to_wire_json("body").alias("json_text"),
    )


ADAPT_FOREIGN_EVENTS_SQL = """
SELECT
    event_id,
    'event-' || lower(lpad(hex(event_id), greatest(length(hex(event_id)), 6)::INTEGER, '0')) AS wire_id,
    'user' || (user_id::HUGEINT + 1) AS user_label,
    floor(epoch(ts))::BIGINT AS start_time,
    to_json({
        'eventInformation': {
            'eventId': wire_id,
            'eventData': {'eventType': event_type},
            'ghTypes': {'ghType': 'userInteraction'},
            'timeInformation': {'screenTimeInformation': {'screenStartTime': start_time}}},
        'user': user_label})::VARCHAR AS json_text
FROM events
"""


def export_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export events as JSON Lines partitioned by day, then read the files back and return the flattened rows."""
    export_dir = new_scratch_path(spark, "daily-export")
    write_daily(read_table(spark, data_dir, "app_events"), export_dir)
    return shape.flatten_lossless(read_daily(spark, export_dir), keep=["queued_day"])


EXPORT_EVENTS_SQL = f"""
SELECT timezone('UTC', queued_at)::DATE AS queued_day, {LEAF_COLUMNS}, {NULL_STRUCTS} AS null_structs
FROM (SELECT DISTINCT * FROM app_events)
"""


def import_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged JSON bodies that match the event schema into a table, and quarantine the rest."""
    lines = parse_json_events(read_table(spark, data_dir, "collector_lines").distinct())
    is_valid = F.col("verdict") == "ok"
    records = lines.withColumn("raw_text", F.when(~is_valid, F.col("raw_text")))
    stored = write_with_quarantine(records, is_valid, new_scratch_path(spark, "import"))
    return shape.flatten_lossless(stored.rows, keep=["line_no", "verdict"])


def parse_console_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the events that senders logged as Python literals, and quarantine malformed lines."""
    dump_lines = read_table(spark, data_dir, "console_lines").filter(
        F.col("raw_text").startswith(DUMP_PREFIX)
    )
    lines = parse_dumped_events(dump_lines.distinct())
    records = lines.withColumn("raw_text", F.when(~F.col("parsed"), F.col("raw_text")))
    stored = write_with_quarantine(
        records, F.col("parsed"), new_scratch_path(spark, "dump")
    )
    return shape.flatten_lossless(stored.rows, keep=["line_no", "run_id", "parsed"])


def merge_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load queued events into a table, upsert the flat rows, and return the latest version of each event."""
    table = EventStore(spark, new_scratch_path(spark, "event-store"))
    table.merge_queued(read_table(spark, data_dir, "app_events"))
    table.merge_flat(read_table(spark, data_dir, "flat_events"))
    latest_events = table.read().withColumns(
        {"rating": leaf("rating"), "title": leaf("title")}
    )
    return latest_events.drop("body")


MERGE_FLAT_EVENTS_SQL = f"""
FROM (
    SELECT user_no, session_id, event_id, 'app_events' AS origin, event_no AS origin_no, queued_at AS version_at,
        rating, title
    FROM {EVENTS}
    UNION ALL SELECT user_no, session_id, event_id, 'flat_events', row_id, updated_at, rating, title FROM flat_events)
WHERE user_no IS NOT NULL AND session_id IS NOT NULL AND event_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_no, session_id, event_id ORDER BY version_at DESC NULLS LAST, origin DESC, origin_no DESC)
"""
