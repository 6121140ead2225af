"""Data quality jobs that validate, profile and repair event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.nesting import leaf
from clickloom.operators import profiling
from clickloom.operators.comparison import (
    COMPARED_FIELDS,
    FIELD_TO_LEAF,
    compare_fields,
)
from clickloom.operators.parsing import profile_json_paths
from clickloom.operators.quality import (
    VALIDATION_RULES,
    flag_violations,
    make_event_ids_unique,
    find_id_collisions,
)
from clickloom.operators.sessions import audit_session_shapes
from clickloom.plans.shared import EVENTS, SESSION_WINDOW, JSON_OBJECT_LINES, STEPS
from clickloom.schema import INTEGER, LEAVES, LEAF_PATHS, REAL, STRUCT_PATHS
from clickloom.sources.stored import overwrite_table, write_with_quarantine
from clickloom.sources.tables import read_table
from clickloom.sources.workspace import new_scratch_path

# Unpivot to one row per event and non-null categorical leaf field.
_CATEGORIES_SQL = "({})".format(
    " UNION ALL ".join(
        f"SELECT event_no, {position} AS place, '{label}' AS leaf_name, {name} AS value FROM once WHERE {name} IS NOT NULL"
        for position, (label, name) in enumerate(profiling.CATEGORICAL_LEAVES.items())
    )
)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate events against the wire format, write the valid ones and quarantine the rest with their violation flags."""
    flagged_df = flag_violations(
        read_table(spark, data_dir, "app_events").dropDuplicates(["event_no"])
    )
    write_result = write_with_quarantine(
        flagged_df, F.col("is_valid"), new_scratch_path(spark, "validated")
    )
    return write_result.rows.select("event_no", *VALIDATION_RULES, "is_valid")


VALIDATE_EVENTS_SQL = f"""
SELECT event_no,
    {" OR ".join(f"{name} IS NULL" for name in LEAF_PATHS)} OR list_count(tags) < len(tags) AS missing_leaf,
    (regexp_full_match(project_id, 'proj-[0-9a-f]{{6}}') AND regexp_full_match(nav_id, 'nav-[0-9a-f]{{6}}')
        AND regexp_full_match(session_id, 'session-[0-9a-f]{{6}}')
        AND regexp_full_match(event_id, 'event-[0-9a-f]{{6}}')
        AND regexp_full_match(test_id, 'test-[0-9a-f]{{6}}')) IS FALSE AS bad_id,
    regexp_full_match(mac_address, '([0-9a-f]{{2}}:){{5}}[0-9a-f]{{2}}') IS FALSE AS bad_mac,
    (event_type IN ('click', 'view', 'scroll') AND nav_type IN ('menu', 'button', 'swipe')
        AND gh_type = 'userInteraction' AND gh_sub_type IN ('navigation', 'gesture', 'tap')
        AND payload_type IN ('video', 'article', 'image') AND category IN ('news', 'sports', 'entertainment')
        AND media_format IN ('mp4', 'jpg', 'png') AND media_language IN ('en', 'fr', 'es')) IS FALSE AS bad_code,
    (media_size BETWEEN 500 AND 5000 AND rating BETWEEN 1 AND 5 AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND len(tags) BETWEEN 1 AND 3) IS FALSE AS out_of_range,
    (screen_end_time < screen_start_time OR section_stop < section_start OR payload_stop < payload_start
        OR list_unique([screen_start_time, section_start, payload_start]) > 1
        OR list_unique([screen_end_time, section_stop, payload_stop]) > 1
        OR app_installed_time >= last_update_time) IS TRUE AS bad_times,
    NOT (missing_leaf OR bad_id OR bad_mac OR bad_code OR out_of_range OR bad_times) AS is_valid
FROM {EVENTS}
"""


def profile_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 40 leaf fields: null counts, distinct counts and value ranges."""
    return profiling.profile_leaves(read_table(spark, data_dir, "app_events"))


PROFILE_EVENT_FIELDS_SQL = f"WITH once AS {EVENTS} " + " UNION ALL ".join(
    f"""SELECT '{path}' AS leaf_path, count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        min(measure) AS low, max(measure) AS high
    FROM (SELECT *, {name if data_type in (INTEGER, REAL) else f"len({name})"}::DOUBLE AS measure FROM once)"""
    for path, name, data_type in LEAVES
)


def uniformity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical field's chi-square statistic against the uniform distribution used by synthetic traffic."""
    return profiling.measure_uniformity(read_table(spark, data_dir, "app_events"))


UNIFORMITY_AUDIT_SQL = f"""
WITH once AS {EVENTS}
SELECT leaf_name, sum(n)::BIGINT AS observed, count(*) AS levels, sum((n - expected) ** 2 / expected) AS chi_square,
    first(value ORDER BY n DESC, value) AS top_value, max(n) / sum(n) AS top_share
FROM (
    SELECT leaf_name, value, count(*) AS n, avg(count(*)) OVER (PARTITION BY leaf_name) AS expected
    FROM {_CATEGORIES_SQL} GROUP BY leaf_name, value)
GROUP BY leaf_name
"""


def independence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square and Cramer's V for each pair of categorical fields, which synthetic traffic samples independently."""
    return profiling.measure_association(read_table(spark, data_dir, "app_events"))


INDEPENDENCE_AUDIT_SQL = f"""
WITH once AS {EVENTS}, categories AS {_CATEGORIES_SQL},
leaves AS (
    SELECT unnest(titles) AS leaf_name, generate_subscripts(titles, 1) AS place
    FROM (SELECT {list(profiling.CATEGORICAL_LEAVES)} AS titles)),
cells AS (
    SELECT x.leaf_name AS leaf_a, y.leaf_name AS leaf_b, x.value AS a, y.value AS b, count(*) AS n
    FROM categories AS x JOIN categories AS y ON x.event_no = y.event_no AND x.place < y.place GROUP BY ALL),
grid AS (
    SELECT leaf_a, leaf_b, a, b, coalesce(n, 0) AS seen,
        with_a * with_b / sum(n) OVER (PARTITION BY leaf_a, leaf_b) AS expected
    FROM (SELECT leaf_a, leaf_b, a, sum(n) AS with_a FROM cells GROUP BY ALL)
    JOIN (SELECT leaf_a, leaf_b, b, sum(n) AS with_b FROM cells GROUP BY ALL) USING (leaf_a, leaf_b)
    LEFT JOIN cells USING (leaf_a, leaf_b, a, b)),
measured AS (
    SELECT leaf_a, leaf_b, sum(seen)::BIGINT AS total, sum((seen - expected) ** 2 / expected) AS statistic,
        least(count(DISTINCT a), count(DISTINCT b)) AS k
    FROM grid GROUP BY ALL)
SELECT leaf_a, leaf_b, coalesce(total, 0) AS observed, if(k > 1, statistic, NULL) AS chi_square,
    sqrt(chi_square / (total * (k - 1))) AS cramers_v
FROM (SELECT x.leaf_name AS leaf_a, y.leaf_name AS leaf_b FROM leaves AS x JOIN leaves AS y ON x.place < y.place)
LEFT JOIN measured USING (leaf_a, leaf_b)
"""


def session_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each user's sessions against the length, timing and screen continuity of synthetic traffic."""
    return audit_session_shapes(read_table(spark, data_dir, "app_events"))


SESSION_SHAPE_AUDIT_SQL = f"""
SELECT user_no, count(*) AS sessions, count(*) FILTER (steps BETWEEN 3 AND 8) AS usual_length,
    count(*) FILTER (on_beat = steps) AS on_cadence, count(DISTINCT first_start) AS distinct_starts,
    sum(breaks)::BIGINT AS chain_breaks
FROM (
    SELECT user_no, count(*) AS steps, min(screen_start_time) AS first_start,
        count(*) FILTER (screen_end_time = screen_start_time + 5 AND coalesce(gap, 10) = 10) AS on_beat,
        count(*) FILTER (previous_screen_name <> shown_before) AS breaks
    FROM (
        SELECT *, screen_start_time - lag(screen_start_time) OVER {SESSION_WINDOW} AS gap,
            lag(current_screen_name) OVER {SESSION_WINDOW} AS shown_before
        FROM {STEPS})
    GROUP BY user_no, session_id)
GROUP BY user_no
"""


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find short random IDs that collide across different events or users."""
    return find_id_collisions(read_table(spark, data_dir, "app_events"))


ID_COLLISIONS_SQL = f"""
WITH once AS {EVENTS}
SELECT id_kind, id_value, count(DISTINCT holder) AS owners, min(holder) AS first_owner, max(holder) AS last_owner
FROM (
    SELECT 'event' AS id_kind, event_id AS id_value, event_no AS holder FROM once
    UNION ALL SELECT 'nav', nav_id, event_no FROM once
    UNION ALL SELECT 'session', session_id, user_no FROM once)
WHERE id_value IS NOT NULL GROUP BY ALL HAVING owners > 1
"""


def reissue_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events with unique IDs, and return the old-to-new ID mapping with reissued IDs flagged."""
    stored_df = overwrite_table(
        make_event_ids_unique(read_table(spark, data_dir, "app_events")),
        new_scratch_path(spark, "reissued"),
    )
    return stored_df.select(
        "event_no", "old_event_id", "reissued", leaf("event_id").alias("new_event_id")
    )


def json_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the JSON paths and types in logged bodies and flagging paths not in the schema."""
    return profile_json_paths(read_table(spark, data_dir, "collector_lines"))


JSON_SHAPE_DRIFT_SQL = f"""
WITH RECURSIVE members AS (
    SELECT line_no, received_at, '' AS json_path, document AS member FROM {JSON_OBJECT_LINES}
    UNION ALL
    SELECT line_no, received_at, json_path || step, json_extract(member, step)
    FROM (
        SELECT *, '/' || replace(replace(unnest(json_keys(member)), '~', '~0'), '/', '~1') AS step
        FROM members WHERE json_type(member) = 'OBJECT'))
SELECT json_path,
    CASE WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(member) = 'VARCHAR' THEN 'string' ELSE lower(json_type(member)) END AS json_kind,
    count(DISTINCT line_no) AS line_count, min(received_at) AS first_seen, max(received_at) AS last_seen,
    json_path IN {tuple("/" + path.replace(".", "/") for path in (*STRUCT_PATHS, *LEAF_PATHS.values()))} AS in_schema
FROM members WHERE json_path <> '' GROUP BY ALL
"""


def compare_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-field distributions of flat and recorded events, to check if the flat events are a valid substitute."""
    return compare_fields(
        read_table(spark, data_dir, "app_events"),
        read_table(spark, data_dir, "flat_events"),
    )


_FIELD_DISTANCE_TEMPLATE = """
SELECT '{name}' AS field_name,
    (SELECT avg(({leaf} IS NULL)::INTEGER) FROM once) AS recorded_null_share,
    (SELECT avg(({name} IS NULL)::INTEGER) FROM flat_events) AS candidate_null_share,
    if({is_number}, max(abs(so_far)), sum(abs(gap)) / 2) AS distance
FROM (
    SELECT gap, sum(gap) OVER (ORDER BY value) AS so_far
    FROM (
        SELECT value, sum(ours) / nullif(sum(sum(ours)) OVER (), 0)
            - sum(1 - ours) / nullif(sum(sum(1 - ours)) OVER (), 0) AS gap
        FROM (SELECT {leaf} AS value, 1 AS ours FROM once UNION ALL SELECT {name}, 0 FROM flat_events)
        WHERE value IS NOT NULL GROUP BY value))
"""

COMPARE_TRAFFIC_SQL = f"WITH once AS MATERIALIZED {EVENTS} " + " UNION ALL ".join(
    _FIELD_DISTANCE_TEMPLATE.format(
        name=name,
        leaf=FIELD_TO_LEAF.get(name, name),
        is_number=data_type in ("bigint", "double"),
    )
    for name, data_type in COMPARED_FIELDS.items()
)
