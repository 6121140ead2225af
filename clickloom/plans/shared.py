"""Settings and SQL fragments shared across jobs."""

from clickloom.schema import LEAF_PATHS, STRUCT_PATHS

# 2024-01-01 00:00:00 UTC. Synthetic sessions use a fixed start time so that job output is deterministic.
BASE_TIME = 1704067200

LEAF_COLUMNS = ", ".join(f"body.{path} AS {name}" for name, path in LEAF_PATHS.items())

NULL_STRUCTS = "list_filter([{}], lambda path: path IS NOT NULL)".format(
    ", ".join(
        f"if({f'body.{path}'.rpartition('.')[0]} IS NOT NULL AND body.{path} IS NULL, '{path}', NULL)"
        for path in STRUCT_PATHS
    )
)

# Deduplicated events, with leaf fields flattened into columns.
EVENTS = f"(SELECT DISTINCT event_no, run_id, user_no, queued_at, {LEAF_COLUMNS} FROM app_events)"

# Events with a non-null session key and start time, and the window that orders them within a session.
STEPS = f"(FROM {EVENTS} WHERE user_no IS NOT NULL AND session_id IS NOT NULL AND screen_start_time IS NOT NULL)"
SESSION_WINDOW = (
    "(PARTITION BY user_no, session_id ORDER BY screen_start_time, event_no)"
)

# Event start time as a timezone-naive UTC timestamp.
START_TIMESTAMP = "make_timestamp(screen_start_time * 1000000)"

# Deduplicated delivery attempts.
ATTEMPTS = "(SELECT DISTINCT *, status BETWEEN 200 AND 299 AS ok FROM send_receipts)"

# The flaky dry-run collector's response, derived from the row's event_id.
OUTCOME_BUCKET = "if(regexp_full_match(event_id, 'event-[0-9a-f]{6}'), TRY_CAST('0x' || event_id[7:] AS INTEGER) % 10, 9)"
FLAKY_STATUS = f"CASE {OUTCOME_BUCKET} WHEN 0 THEN 500 WHEN 1 THEN 500 WHEN 2 THEN 401 ELSE 200 END"
FLAKY_RESPONSE = f"""{FLAKY_STATUS} AS status,
    CASE {OUTCOME_BUCKET} WHEN 0 THEN 'refused' WHEN 1 THEN 'server error' WHEN 2 THEN 'unauthorized' ELSE 'ok' END AS message,
    {OUTCOME_BUCKET} = 0 AS transport_error"""

# Deduplicated collector lines that parse as JSON objects.
JSON_OBJECT_LINES = """(
    SELECT DISTINCT line_no, run_id, received_at, TRY_CAST(raw_text AS JSON) AS document
    FROM collector_lines WHERE json_type(TRY_CAST(raw_text AS JSON)) = 'OBJECT')"""
