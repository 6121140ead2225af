"""Jobs that generate synthetic rows and columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import expand, faults, generate
from clickloom.operators.columns import (
    fill_missing,
    with_random_columns,
    with_interval,
    with_samples,
)
from clickloom.operators.replay import replicate_sessions, sample_whole_sessions
from clickloom.operators.shape import fields, select_paths
from clickloom.plans.shared import BASE_TIME
from clickloom.sources.exports import read_lines
from clickloom.sources.stored import overwrite_table
from clickloom.sources.tables import read_table
from clickloom.sources.workspace import materialize, new_scratch_path
from clickloom.traffic import TrafficConfig, export_traffic
from clickloom.vocabulary import (
    COMPACT,
    RECIPES,
    SCREEN_PREFIX,
    USER_PREFIX,
    WIDE,
    get_recipes,
)

# 2024-03-01 00:00:00 UTC, the start time of sessions replicated for a load test.
LOAD_TEST_TIME = 1709251200


def generate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store nested events for every user, sized by the user's preset, and return their leaf fields."""
    events = generate.generate_events(
        read_table(spark, data_dir, "app_users"), WIDE, BASE_TIME, by_name=[COMPACT]
    )
    return select_paths(
        overwrite_table(events, new_scratch_path(spark, "events")),
        keep=generate.EVENT_KEYS,
    )


def generate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export generated compact-preset traffic as JSON Lines without sending it, and return the exported lines."""
    export_dir = new_scratch_path(spark, "export")
    export_traffic(
        read_table(spark, data_dir, "app_users"),
        TrafficConfig(COMPACT, BASE_TIME),
        export_dir,
    )
    leaf_names = (
        "user_label",
        "session_id",
        "screen_start_time",
        "current_screen_name",
    )
    flattened = fields(
        read_lines(spark, export_dir, leaf_names), *leaf_names, "json_line"
    )
    return flattened.toDF(
        "user_label", "session_id", "start_time", "current_screen", "json_line"
    )


def label_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two numbered dimension tables: one label per user, and one per screen in the wide preset."""
    users = expand.build_label_table(
        spark, read_table(spark, data_dir, "app_users").count(), USER_PREFIX
    )
    screens = expand.build_label_table(spark, WIDE.screens, SCREEN_PREFIX)
    return users.selectExpr("'users' as dimension", "*").unionByName(
        screens.selectExpr("'screens' as dimension", "*")
    )


LABEL_TABLES_SQL = """
SELECT 'users' AS dimension, label_no, 'user' || label_no AS label
FROM (SELECT row_number() OVER () AS label_no FROM app_users)
UNION ALL SELECT 'screens', range, 'Page_' || range FROM range(1, 51)
"""


def expand_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each user into a random number of sessions, each with a session ID."""
    users = expand.with_preset(
        read_table(spark, data_dir, "app_users"), WIDE, by_name=[COMPACT]
    )
    return expand.expand_sessions(users).select(
        "user_no", "session_no", "user_label", "session_id"
    )


def expand_navigations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each planned session into a random number of navigations, and store invalid plans with the reason."""
    plans = expand.validate_plans(read_table(spark, data_dir, "planned_sessions"))
    overwrite_table(
        plans.filter(F.isnotnull("reason")), new_scratch_path(spark, "rejected-plans")
    )
    return expand.expand_plans(plans).select(
        "plan_id", "nav_no", "user_no", "session_id"
    )


def _generate_step_columns(
    spark: SparkSession, data_dir: str, *leaf_names: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    steps = read_table(spark, data_dir, "nav_steps").withColumn(
        "base_time", F.unix_seconds("base_at")
    )
    return with_random_columns(steps, get_recipes(*leaf_names), ["step_id"]).select(
        "step_id", *keep, *leaf_names
    )


def add_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add nine categorical columns to each navigation, each sampled uniformly from its allowed values."""
    device_cols = ("manufacturer", "system_name")
    action_cols = ("nav_type", "event_type", "gh_sub_type")
    return _generate_step_columns(
        spark,
        data_dir,
        *device_cols,
        *action_cols,
        "payload_type",
        "category",
        "media_format",
        "media_language"
    )


def add_screen_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a previous and a current screen to each navigation, sampled independently from the screens table."""
    steps = read_table(spark, data_dir, "nav_steps")
    screens = read_table(spark, data_dir, "screens")
    screen_cols = ["previous_screen", "current_screen"]
    return with_samples(
        steps.select("step_id"), screen_cols, screens, "screen_name", keys=["step_id"]
    )


def add_content_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a uniformly distributed content size to each navigation."""
    return _generate_step_columns(spark, data_dir, "media_size", keep=("user_no",))


def add_rounded_reals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a rating, latitude and longitude to each navigation, sampled uniformly and rounded."""
    return _generate_step_columns(spark, data_dir, "rating", "latitude", "longitude")


def add_hex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add random IDs to each navigation, plus a new session ID shared by all rows in the same session."""
    session_keys = ("user_no", "session_id")
    steps = _generate_step_columns(
        spark,
        data_dir,
        "project_id",
        "nav_id",
        "event_id",
        "test_id",
        "url",
        keep=session_keys,
    )
    return with_random_columns(
        steps, {"new_session_id": RECIPES["session_id"]}, session_keys
    ).drop(*session_keys)


def add_templated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add labels, versions and a description to each navigation, generated from templates."""
    app_cols = ("project_name", "app_version", "api_version")
    device_cols = ("device_model", "system_version")
    return _generate_step_columns(
        spark, data_dir, *app_cols, *device_cols, "title", "description"
    )


def add_mac_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a random MAC address to each navigation."""
    return _generate_step_columns(spark, data_dir, "mac_address", keep=("session_id",))


def add_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an array of one to three tags to each navigation, sampled with replacement."""
    return _generate_step_columns(spark, data_dir, "tags").select(
        "step_id", F.size("tags").alias("tag_count"), "tags"
    )


def add_backdated_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an install time and a last update time to each navigation, both shortly before its base time."""
    return _generate_step_columns(
        spark, data_dir, "app_installed_time", "last_update_time", keep=("base_time",)
    )


def add_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a five-second interval to each navigation, starting ``10 * nav_no`` seconds after its base time."""
    steps = with_interval(
        read_table(spark, data_dir, "nav_steps"),
        F.unix_seconds("base_at"),
        F.col("nav_no"),
    )
    return steps.select("step_id", "start_time", "stop_time")


ADD_INTERVALS_SQL = """
SELECT step_id, floor(epoch(base_at))::BIGINT + 10 * nav_no::BIGINT AS start_time, start_time + 5 AS stop_time
FROM nav_steps
"""


def fill_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing categorical and numeric fields in flat rows with random values, preserving existing ones."""
    recipes = get_recipes(
        "event_type",
        "nav_type",
        "category",
        "media_size",
        "rating",
        "latitude",
        "longitude",
    )
    filled = fill_missing(
        read_table(spark, data_dir, "flat_events"), recipes, ["row_id"]
    )
    return filled.select("row_id", "filled", *recipes)


def amplify_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store three copies of each recorded session for a load test, with new IDs and a common start time."""
    copies = replicate_sessions(
        read_table(spark, data_dir, "app_events"), copies=3, base_time=LOAD_TEST_TIME
    )
    keys = ("event_no", "copy_no", "user_no")
    leaf_names = (
        "current_screen_name",
        "screen_start_time",
        "screen_end_time",
        "session_id",
        "event_id",
    )
    flattened = fields(
        overwrite_table(copies, new_scratch_path(spark, "copies")), *keys, *leaf_names
    )
    return flattened.toDF(
        *keys,
        "current_screen",
        "start_time",
        "stop_time",
        "new_session_id",
        "new_event_id"
    )


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 10% sample of the recorded sessions, keeping all events of each sampled session."""
    sample = sample_whole_sessions(
        read_table(spark, data_dir, "app_events"), fraction=0.1
    )
    return sample.select("event_no", "user_no", "session_id")


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a feed with 10% of events dropped, duplicated, delayed, truncated or mistyped, and record each fault."""
    faulty_events = materialize(
        faults.inject_faults(read_table(spark, data_dir, "app_events")), "faulty-events"
    )
    faults.write_faulty_feed(faulty_events, new_scratch_path(spark, "faulty-feed"))
    return faulty_events
