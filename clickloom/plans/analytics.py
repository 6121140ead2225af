"""Analytics jobs over recorded traffic: sessions, screens, audiences, content and their relationships."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import sessions, sketches, usage
from clickloom.operators.identity import group_users_by_device
from clickloom.operators.ranking import rank_resources
from clickloom.operators.sequences import mine_frequent_sequences
from clickloom.plans.shared import EVENTS, SESSION_WINDOW, START_TIMESTAMP, STEPS
from clickloom.sources.stored import overwrite_table
from clickloom.sources.tables import read_table
from clickloom.sources.workspace import new_scratch_path


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into sessions with their time range, entry and exit screens and total screen time."""
    return sessions.summarize_sessions(read_table(spark, data_dir, "app_events"))


SESSION_SUMMARY_SQL = f"""
SELECT user_no, session_id, count(*) AS events, min(screen_start_time) AS first_start,
    max(screen_start_time) AS last_start,
    first(current_screen_name ORDER BY screen_start_time, event_no) AS entry_screen,
    last(current_screen_name ORDER BY screen_start_time, event_no) AS exit_screen,
    count(DISTINCT current_screen_name) AS distinct_screens,
    sum(greatest(screen_end_time - screen_start_time, 0))::BIGINT AS screen_seconds
FROM {STEPS} GROUP BY ALL
"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each stage of the view, scroll, click funnel per day."""
    return sessions.compute_daily_funnel(read_table(spark, data_dir, "app_events"))


SESSION_FUNNEL_SQL = f"""
SELECT start_day, count(*) AS sessions, count(*) FILTER (trail LIKE '%v%') AS viewed,
    count(*) FILTER (trail LIKE '%v%s%') AS scrolled, count(*) FILTER (trail LIKE '%v%s%c%') AS clicked
FROM (
    SELECT min({START_TIMESTAMP})::DATE AS start_day,
        string_agg(if(event_type IN ('view', 'scroll', 'click'), event_type[1], '.')
            ORDER BY screen_start_time, event_no) AS trail
    FROM {STEPS} GROUP BY user_no, session_id)
GROUP BY start_day
"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly session concurrency, for sizing load tests and collectors."""
    return sessions.compute_hourly_concurrency(
        read_table(spark, data_dir, "app_events")
    )


CONCURRENT_SESSIONS_SQL = f"""
WITH spans AS (
    SELECT min(screen_start_time) AS opens, max(greatest(screen_start_time, screen_end_time)) AS closes
    FROM {STEPS} GROUP BY user_no, session_id),
hourly AS (SELECT *, unnest(range(opens - opens % 3600, closes + 1, 3600)) AS hour_second FROM spans),
moments AS (
    SELECT hour_second, count(*) AS in_hour, count(*) FILTER (moment BETWEEN opens AND closes) AS at_once
    FROM (SELECT DISTINCT hour_second, greatest(opens, hour_second) AS moment FROM hourly)
    JOIN hourly USING (hour_second) GROUP BY hour_second, moment)
SELECT to_timestamp(hour_second) AS hour_start, max(in_hour) AS open_sessions, max(at_once) AS peak_sessions
FROM moments GROUP BY hour_second
"""


def screen_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reported screen transitions and each one's share of all transitions from its source screen."""
    return usage.count_transitions(read_table(spark, data_dir, "app_events"))


SCREEN_TRANSITIONS_SQL = f"""
SELECT previous_screen_name AS from_screen, current_screen_name AS to_screen, count(*) AS moves,
    count(DISTINCT user_no) AS users, count(*) / sum(count(*)) OVER (PARTITION BY previous_screen_name) AS move_share
FROM {EVENTS} WHERE previous_screen_name IS NOT NULL AND current_screen_name IS NOT NULL
GROUP BY previous_screen_name, current_screen_name
"""


def screen_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dwell time per screen, including unvisited screens and screens missing from the catalogue."""
    return usage.compute_dwell_by_screen(
        read_table(spark, data_dir, "app_events"),
        read_table(spark, data_dir, "screens"),
    )


SCREEN_DWELL_SQL = f"""
SELECT screen_name, screen_no IS NOT NULL AS in_catalogue, app_area, coalesce(len(dwells), 0) AS visits,
    coalesce(list_sum(dwells), 0)::BIGINT AS total_seconds, dwells[(visits + 1) // 2] AS median_seconds,
    dwells[(95 * visits + 99) // 100] AS p95_seconds
FROM screens FULL JOIN (
    SELECT current_screen_name AS screen_name, list_sort(list(screen_end_time - screen_start_time)) AS dwells
    FROM {EVENTS} WHERE current_screen_name IS NOT NULL AND screen_end_time >= screen_start_time GROUP BY ALL)
USING (screen_name)
"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily, trailing seven-day and first-time active users."""
    return usage.count_active_users(read_table(spark, data_dir, "app_events"))


ACTIVE_USERS_SQL = f"""
WITH seen AS (
    SELECT DISTINCT user_no, {START_TIMESTAMP}::DATE AS seen_day, min({START_TIMESTAMP}::DATE) OVER (PARTITION BY user_no) AS first_day
    FROM {EVENTS} WHERE user_no IS NOT NULL AND screen_start_time IS NOT NULL)
SELECT active_day, count(*) FILTER (seen_day = active_day) AS daily_users, count(DISTINCT user_no) AS weekly_users,
    count(*) FILTER (first_day = active_day) AS new_users
FROM (SELECT DISTINCT seen_day AS active_day FROM seen) JOIN seen ON seen_day BETWEEN active_day - 6 AND active_day
GROUP BY active_day
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week user retention for each weekly sign-up cohort."""
    return usage.compute_weekly_retention(
        read_table(spark, data_dir, "app_users"),
        read_table(spark, data_dir, "app_events"),
    )


COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (SELECT user_no, date_trunc('week', timezone('UTC', signed_up_at))::DATE AS cohort_week FROM app_users))
SELECT cohort_week, (({START_TIMESTAMP}::DATE - cohort_week) // 7)::INTEGER AS weeks_later, cohort_users,
    count(DISTINCT user_no) AS retained_users, count(DISTINCT user_no) / cohort_users AS retention
FROM members JOIN {EVENTS} USING (user_no)
WHERE {START_TIMESTAMP} >= cohort_week GROUP BY cohort_week, weeks_later, cohort_users
"""


def device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by operating system, manufacturer and app version, with subtotals."""
    return usage.roll_up_devices(read_table(spark, data_dir, "app_events"))


DEVICE_ROLLUP_SQL = f"""
SELECT (3 - grouping(platform) - grouping(maker) - grouping(build))::INTEGER AS depth,
    coalesce(platform, '(all)') AS system_name, coalesce(maker, '(all)') AS manufacturer,
    coalesce(build, '(all)') AS app_version, count(*) AS events, count(DISTINCT user_no) AS users,
    count(DISTINCT user_no || ' ' || session_id) AS sessions
FROM (
    SELECT user_no, session_id, coalesce(system_name, '(unknown)') AS platform,
        coalesce(lower(manufacturer), '(unknown)') AS maker, coalesce(app_version, '(unknown)') AS build
    FROM {EVENTS})
GROUP BY ROLLUP (platform, maker, build)
"""


def top_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten resources by distinct users in each content category."""
    return usage.rank_resources_by_audience(
        read_table(spark, data_dir, "app_events"), places=10
    )


TOP_CONTENT_SQL = f"""
SELECT category, row_number() OVER (PARTITION BY category ORDER BY users DESC, events DESC, resource)::INTEGER AS place,
    resource, users, events, mean_rating
FROM (
    SELECT category, split_part(url, '?', 1) AS resource, count(DISTINCT user_no) AS users, count(*) AS events,
        avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
    FROM {EVENTS} WHERE category IS NOT NULL AND url IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
"""


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of tags that appear on the same event."""
    return usage.count_tag_pairs(read_table(spark, data_dir, "app_events"))


TAG_PAIRS_SQL = f"""
WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS with_tag, count(DISTINCT event_no) OVER () AS with_any
    FROM (SELECT DISTINCT event_no, unnest(tags) AS tag FROM {EVENTS}) WHERE tag IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS events,
    count(*) * any_value(a.with_any) / any_value(a.with_tag * b.with_tag) AS lift
FROM tagged AS a JOIN tagged AS b ON a.event_no = b.event_no AND a.tag < b.tag GROUP BY a.tag, b.tag
"""


def geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic on a one-degree grid, with each cell's distinct users and most common language."""
    return usage.aggregate_traffic_by_grid(read_table(spark, data_dir, "app_events"))


GEO_GRID_SQL = f"""
SELECT lat_cell, lon_cell, count(*) AS events, count(DISTINCT user_no) AS users,
    first(media_language ORDER BY speakers DESC, media_language) AS top_language
FROM (
    SELECT *, count(media_language) OVER (PARTITION BY lat_cell, lon_cell, media_language) AS speakers
    FROM (
        SELECT *, if(latitude = 90, 89, floor(latitude))::INTEGER AS lat_cell,
            if(longitude = 180, -180, floor(longitude))::INTEGER AS lon_cell
        FROM {EVENTS} WHERE abs(latitude) <= 90 AND abs(longitude) <= 180))
GROUP BY ALL
"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per app and day, and estimate weekly and total users and devices from the sketches alone."""
    daily_sketches_df = sketches.build_daily_audience_sketches(
        read_table(spark, data_dir, "app_events")
    )
    return sketches.estimate_audience_by_period(
        overwrite_table(daily_sketches_df, new_scratch_path(spark, "sketches"))
    )


def approx_hot_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter URLs (at least 0.5% of traffic) and estimate their counts in bounded memory."""
    return sketches.find_hot_resources(
        read_table(spark, data_dir, "app_events"), share=0.005, error=0.0005
    )


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components, linked directly or transitively by shared devices."""
    return group_users_by_device(read_table(spark, data_dir, "app_events"))


IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE owned AS (
    SELECT DISTINCT user_no, replace(lower(mac_address), '-', ':') AS device FROM {EVENTS}
    WHERE user_no IS NOT NULL AND regexp_full_match(device, '([0-9a-f]{{2}}:){{5}}[0-9a-f]{{2}}')
        AND device <> '02:00:00:00:00:00'),
reached AS (
    SELECT DISTINCT user_no, user_no AS other FROM app_events WHERE user_no IS NOT NULL
    UNION
    SELECT reached.user_no, far.user_no
    FROM reached JOIN owned AS near ON near.user_no = other JOIN owned AS far USING (device))
SELECT user_no, min(other) AS group_no, count(*) AS group_users,
    (SELECT count(*) FROM owned WHERE owned.user_no = reached.user_no) AS devices
FROM reached GROUP BY user_no
"""


def content_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank resources by weighted PageRank over the in-session navigation graph."""
    return rank_resources(
        read_table(spark, data_dir, "app_events"), iterations=20, damping=0.85
    )


CONTENT_RANK_SQL = f"""
WITH RECURSIVE shown AS (SELECT url, lag(url) OVER {SESSION_WINDOW} AS came_from FROM {STEPS} WHERE url IS NOT NULL),
links AS (
    SELECT came_from, url, count(*) / sum(count(*)) OVER (PARTITION BY came_from) AS share
    FROM shown WHERE came_from <> url GROUP BY came_from, url),
nodes AS (SELECT url, count(*) FILTER (came_from <> url) AS in_weight, count(*) OVER () AS n FROM shown GROUP BY url),
scores AS (
    SELECT 0 AS iteration, url, in_weight, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, url, in_weight,
        coalesce(inflow, 0) + (1 - sum(coalesce(inflow, 0)) OVER ()) / count(*) OVER ()
    FROM scores LEFT JOIN (
        SELECT links.url, 0.85 * sum(score * share) AS inflow
        FROM links JOIN scores ON scores.url = came_from GROUP BY links.url) USING (url)
    WHERE iteration < 20)
SELECT url, in_weight, score FROM scores WHERE iteration = 20
"""


def frequent_screen_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequential patterns of two to five screens from sessions, allowing gaps between screens."""
    return mine_frequent_sequences(
        read_table(spark, data_dir, "app_events"),
        min_share=0.005,
        min_sessions=3,
        max_length=5,
    )


FREQUENT_SCREEN_SEQUENCES_SQL = f"""
WITH RECURSIVE trails AS (
    SELECT list(current_screen_name ORDER BY screen_start_time, event_no) AS rest
    FROM {STEPS} GROUP BY user_no, session_id),
grown AS (
    SELECT []::VARCHAR[] AS path, rest FROM trails
    UNION ALL
    SELECT list_append(path, screen), rest[list_position(rest, screen) + 1:]
    FROM (SELECT *, unnest(list_distinct(rest)) AS screen FROM grown WHERE len(path) < 5)
    QUALIFY 200 * count(*) OVER (PARTITION BY path, screen) >= (SELECT greatest(count(*), 600) FROM trails))
SELECT array_to_string(path, ' > ') AS screen_path, len(path)::INTEGER AS path_length, count(*) AS sessions
FROM grown WHERE len(path) >= 2 GROUP BY path
"""
