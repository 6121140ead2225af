"""Jobs that analyse the output of past delivery runs: receipts, console lines and collector logs."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.delivery import audit, reports
from clickloom.delivery.state import DeliveryState
from clickloom.delivery.verification import verify_bodies
from clickloom.plans.shared import ATTEMPTS, JSON_OBJECT_LINES
from clickloom.sources.tables import read_table
from clickloom.sources.workspace import new_scratch_path


def delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the sender's log line for each attempt."""
    required_columns = (
        "attempt_no",
        "run_id",
        "event_id",
        "status",
        "message",
        "transport_error",
    )
    attempts_df = (
        read_table(spark, data_dir, "send_receipts")
        .select(*required_columns)
        .distinct()
    )
    return reports.format_log_lines(attempts_df, keep=["attempt_no", "run_id"])


DELIVERY_LOG_SQL = f"""
SELECT attempt_no, run_id, if(transport_error, 'error', 'sent') AS kind,
    if(transport_error,
        '❌ Erreur lors de l''envoi de l''événement ' || coalesce(event_id, 'None') || ': ' || coalesce(message, 'None'),
        '✅ Événement ' || coalesce(event_id, 'None') || ' envoyé - Statut: ' || status) AS log_line
FROM {ATTEMPTS}
"""


def parse_console_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse receipts from console log lines, for runs that have no other record."""
    lines_df = read_table(spark, data_dir, "console_lines")
    return reports.parse_log_receipts(lines_df, keep=["line_no", "run_id"]).distinct()


PARSE_CONSOLE_RECEIPTS_SQL = r"""
WITH slots AS (
    SELECT DISTINCT line_no, run_id,
        regexp_extract(raw_text, '\A✅ Événement ([^ :]+) envoyé - Statut: ([0-9]{3})\z', ['id', 'status']) AS sent,
        regexp_extract(raw_text, '(?s)\A❌ Erreur lors de l''envoi de l''événement ([^ :]+): (.*)\z', ['id', 'cause'])
            AS failed
    FROM console_lines)
SELECT line_no, run_id, nullif(sent.id, 'None') AS event_id, sent.status::INTEGER AS status, false AS transport_error,
    NULL AS cause
FROM slots WHERE sent.id <> ''
UNION ALL SELECT line_no, run_id, nullif(failed.id, 'None'), 500, true, failed.cause FROM slots WHERE failed.id <> ''
"""


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's receipts, in send order, into one JSON report."""
    return reports.build_run_reports(read_table(spark, data_dir, "send_receipts"))


_REPORT_COLUMNS = """count(*) AS receipts,
    first(event_id ORDER BY attempt_no) AS first_event_id,
    last(event_id ORDER BY attempt_no) AS last_event_id,
    json_object('results', list(struct_pack(eventId := event_id, status := status, message := message)
        ORDER BY attempt_no))::VARCHAR AS report"""

DELIVERY_REPORT_SQL = (
    f"SELECT run_id, {_REPORT_COLUMNS} FROM {ATTEMPTS} GROUP BY run_id"
)


def delivery_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each run's receipts, in send order, into JSON reports of up to 500 entries, to support runs of any size."""
    return reports.report_pages(
        read_table(spark, data_dir, "send_receipts"), page_size=500
    )


DELIVERY_REPORT_PAGES_SQL = f"""
SELECT run_id, page_no, {_REPORT_COLUMNS}
FROM (SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY attempt_no) - 1) // 500 AS page_no FROM {ATTEMPTS})
GROUP BY run_id, page_no
"""


def upsert_delivery_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the per-event delivery state table by upserting receipts in chronological batches."""
    state = DeliveryState(spark, new_scratch_path(spark, "delivery-state"))
    state.backfill(read_table(spark, data_dir, "send_receipts"), batches=2)
    return state.read()


UPSERT_DELIVERY_STATE_SQL = f"""
SELECT event_no, count(*) AS attempts, max(attempt_no) AS last_attempt_no,
    last(status ORDER BY attempt_no) AS last_status, last(message ORDER BY attempt_no) AS last_message,
    min(sent_at) AS first_sent_at, min(sent_at) FILTER (ok) AS delivered_at
FROM {ATTEMPTS} GROUP BY event_no
"""


def run_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many of each run's events were attempted and delivered."""
    table_names = ("delivery_runs", "app_events", "send_receipts")
    return audit.summarize_runs(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


RUN_DELIVERY_SUMMARY_SQL = f"""
SELECT *,
    CASE WHEN events = 0 THEN 'empty' WHEN attempted = 0 THEN 'no_receipts' WHEN attempted < events THEN 'stopped'
        WHEN delivered < events THEN 'with_failures' ELSE 'complete' END AS run_state
FROM (
    SELECT runs.run_id, count(DISTINCT queued.event_no) AS events, count(DISTINCT tried.event_no) AS attempted,
        count(DISTINCT tried.event_no) FILTER (ok) AS delivered, count(attempt_no) AS attempts,
        count(*) FILTER (transport_error) AS transport_errors, max(sent_at) AS last_sent_at
    FROM delivery_runs AS runs
    LEFT JOIN (SELECT DISTINCT event_no, run_id FROM app_events) AS queued ON queued.run_id = runs.run_id
    LEFT JOIN {ATTEMPTS} AS tried ON tried.event_no = queued.event_no
    GROUP BY runs.run_id)
"""


def reconcile_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile receipts with collector logs to find lost, duplicated and unexpected events."""
    table_names = ("delivery_runs", "send_receipts", "collector_lines")
    return audit.reconcile(*(read_table(spark, data_dir, name) for name in table_names))


RECONCILE_COLLECTOR_SQL = f"""
WITH sent AS (
    SELECT run_id, event_id, count(*) AS tries, count(*) FILTER (ok) AS successes, count(DISTINCT event_no) AS owners
    FROM {ATTEMPTS} WHERE event_id IS NOT NULL GROUP BY ALL),
logged AS (
    SELECT run_id, document ->> '/eventInformation/eventId' AS event_id, count(*) AS arrivals
    FROM {JSON_OBJECT_LINES} WHERE json_type(document, '/eventInformation/eventId') = 'VARCHAR' GROUP BY ALL)
SELECT run_id, event_id, coalesce(tries, 0) AS attempts, coalesce(successes, 0) AS acknowledged,
    coalesce(arrivals, 0) AS received,
    CASE WHEN attempts = 0 THEN 'unexpected' WHEN received < acknowledged THEN 'lost'
        WHEN received = 0 THEN 'not_delivered' WHEN received > owners THEN 'duplicated' ELSE 'matched' END AS verdict
FROM sent FULL JOIN logged USING (run_id, event_id)
WHERE run_id IN (SELECT run_id FROM delivery_runs WHERE is_captured)
"""


def pacing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check from the receipts whether each run respected its configured delay between sends, and find its peak send rate."""
    receipts_df = read_table(spark, data_dir, "send_receipts")
    runs_df = read_table(spark, data_dir, "delivery_runs")
    return audit.audit_pacing(receipts_df, runs_df)


PACING_AUDIT_SQL = f"""
SELECT run_id, count(*) AS attempts, min(idle_us) AS min_idle_us,
    if(pause_ms IS NULL, NULL, count(*) FILTER (idle_us < pause_ms::BIGINT * 1000)) AS short_pauses,
    max(in_second) AS peak_per_second
FROM (
    SELECT run_id, count(*) OVER (PARTITION BY run_id, floor(epoch(sent_at))) AS in_second,
        epoch_us(lead(sent_at) OVER (PARTITION BY run_id ORDER BY attempt_no)) - epoch_us(sent_at)
            - elapsed_ms::BIGINT * 1000 AS idle_us
    FROM {ATTEMPTS})
LEFT JOIN delivery_runs USING (run_id)
GROUP BY run_id, pause_ms
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages (three or more consecutive failed attempts within a run) and their recovery times."""
    return audit.find_outages(
        read_table(spark, data_dir, "send_receipts"), min_failures=3
    )


FAILURE_STREAKS_SQL = f"""
SELECT run_id, min(attempt_no) AS first_attempt_no, max(attempt_no) AS last_attempt_no, count(*) AS failures,
    count(*) FILTER (transport_error) AS transport_errors, first(sent_at ORDER BY attempt_no) AS started_at,
    last(next_sent_at ORDER BY attempt_no) AS recovered_at
FROM (
    SELECT *, lead(sent_at) OVER in_run AS next_sent_at,
        row_number() OVER in_run - row_number() OVER (PARTITION BY run_id, ok ORDER BY attempt_no) AS island
    FROM {ATTEMPTS} WINDOW in_run AS (PARTITION BY run_id ORDER BY attempt_no))
WHERE NOT ok GROUP BY run_id, island HAVING count(*) >= 3
"""


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed attempts by collector and cause, distinguishing actual HTTP 500 responses from transport errors."""
    receipts_df = read_table(spark, data_dir, "send_receipts")
    runs_df = read_table(spark, data_dir, "delivery_runs")
    return audit.group_failures(receipts_df, runs_df)


FAILURE_CAUSES_SQL = rf"""
SELECT collector_url, status, transport_error,
    trim(regexp_replace(regexp_replace(regexp_replace(
        translate(coalesce(message, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '0x[0-9a-f]+', '#', 'g'), '[0-9]+', '#', 'g'), '[ \t\n\r]+', ' ', 'g'), ' ') AS cause,
    count(*) AS attempts, count(DISTINCT event_no) AS events, count(DISTINCT run_id) AS runs, max(sent_at) AS last_seen
FROM {ATTEMPTS} LEFT JOIN delivery_runs USING (run_id)
WHERE NOT ok GROUP BY ALL
"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per collector and week."""
    receipts_df = read_table(spark, data_dir, "send_receipts")
    runs_df = read_table(spark, data_dir, "delivery_runs")
    return audit.compute_latency_quantiles(receipts_df, runs_df)


def verify_received_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request body logged by a collector to its queued event, and list the leaf fields that changed in transit."""
    return verify_bodies(
        read_table(spark, data_dir, "collector_lines"),
        read_table(spark, data_dir, "app_events"),
    )
