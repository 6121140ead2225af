"""Session analytics. A session is a user's events with one session ID, ordered by start time and event number.

Session IDs are short and collide across users, and a user's sessions may overlap in time, so neither the
ID alone nor an inactivity gap identifies a session. Duplicate rows are counted once throughout.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import (
    DAY,
    HOUR,
    duration_seconds,
    period_start,
    utc_date,
)
from clickloom.operators.ordered import with_window_columns
from clickloom.operators.shape import fields, filter_not_null
from clickloom.vocabulary import DWELL_SECONDS, MAX_EVENTS, MIN_EVENTS, STEP_SECONDS

START = "screen_start_time"
END = "screen_end_time"
SCREEN = "current_screen_name"
SESSION_KEYS = ("user_no", "session_id")
SESSION_ORDER = (START, "event_no")


def get_session_steps(events: DataFrame, *field_names: str) -> DataFrame:
    """Select session keys, sort keys and the given fields, skipping null session keys or start times. Keeps duplicates."""
    return filter_not_null(
        fields(events, *SESSION_KEYS, *SESSION_ORDER, *field_names),
        *SESSION_KEYS,
        START
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its event count, time range, entry and exit screens and screen time."""
    sort_key = F.struct(*SESSION_ORDER)
    return (
        get_session_steps(events, END, SCREEN)
        .distinct()
        .groupBy(*SESSION_KEYS)
        .agg(
            F.count("*").alias("events"),
            F.min(START).alias("first_start"),
            F.max(START).alias("last_start"),
            F.min_by(SCREEN, sort_key).alias("entry_screen"),
            F.max_by(SCREEN, sort_key).alias("exit_screen"),
            F.count_distinct(SCREEN).alias("distinct_screens"),
            F.coalesce(F.sum(duration_seconds(START, END)), F.lit(0)).alias(
                "screen_seconds"
            ),
        )
    )


def compute_daily_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach each stage of the ordered view, scroll, click funnel, by session start date."""
    event_type = F.col("event_type")
    steps = with_window_columns(
        get_session_steps(events, "event_type"),
        SESSION_KEYS,
        SESSION_ORDER,
        running={"views": event_type == "view", "clicks": event_type == "click"},
    )
    scroll_after_view = (event_type == "scroll") & (F.col("views") > 0)
    sessions = steps.groupBy(*SESSION_KEYS).agg(
        utc_date(F.min(START)).alias("start_day"),
        (F.max("views") > 0).alias("viewed"),
        F.bool_or(scroll_after_view).alias("scrolled"),
        (F.max("clicks") > F.min(F.when(scroll_after_view, F.col("clicks")))).alias(
            "clicked"
        ),
    )
    stage_counts = (
        F.count_if(stage).alias(stage) for stage in ("viewed", "scrolled", "clicked")
    )
    return sessions.groupBy("start_day").agg(
        F.count("*").alias("sessions"), *stage_counts
    )


def with_step_deltas(events: DataFrame, *field_names: str) -> DataFrame:
    """Compare each session step with the previous one, adding ``gap`` (seconds), ``device_change`` and ``chain_break``.

    ``chain_break`` is true when a step's reported previous screen differs from the preceding step's screen.
    Any additional ``field_names`` are included in the result.
    """
    steps = with_window_columns(
        get_session_steps(
            events, END, SCREEN, "previous_screen_name", "mac_address", *field_names
        ),
        SESSION_KEYS,
        SESSION_ORDER,
        previous={
            "start_before": START,
            "screen_before": SCREEN,
            "mac_before": "mac_address",
        },
    )
    return steps.withColumns(
        {
            "gap": F.col(START) - F.col("start_before"),
            "device_change": F.col("mac_address") != F.col("mac_before"),
            "chain_break": F.col("previous_screen_name") != F.col("screen_before"),
        }
    )


def audit_session_shapes(events: DataFrame) -> DataFrame:
    """Summarize signs of synthetic sessions per user: length, fixed cadence, shared start times and chain breaks."""
    matches_cadence = (F.col(END) - F.col(START)).eqNullSafe(DWELL_SECONDS) & (
        F.isnull("gap") | (F.col("gap") == STEP_SECONDS)
    )
    sessions = (
        with_step_deltas(events)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.count("*").between(MIN_EVENTS, MAX_EVENTS).alias("usual_length"),
            F.bool_and(matches_cadence).alias("on_cadence"),
            F.min(START).alias("first_start"),
            F.count_if("chain_break").alias("chain_breaks"),
        )
    )
    return sessions.groupBy("user_no").agg(
        F.count("*").alias("sessions"),
        F.count_if("usual_length").alias("usual_length"),
        F.count_if("on_cadence").alias("on_cadence"),
        F.count_distinct("first_start").alias("distinct_starts"),
        F.sum("chain_breaks").alias("chain_breaks"),
    )


def compute_hourly_concurrency(events: DataFrame) -> DataFrame:
    """Compute the number of open sessions and the peak per-second concurrency for each UTC hour.

    Sessions are split at midnight and aggregated into per-second deltas, so the running sum is partitioned
    by day and runs in parallel, over at most 86,400 rows per day.
    """
    intervals = (
        get_session_steps(events, END)
        .groupBy(*SESSION_KEYS)
        .agg(F.min(START).alias("first"), F.max(F.greatest(START, END)).alias("last"))
    )
    day = F.col("day")
    second = F.col("second")
    hour = F.col("hour")
    daily_intervals = intervals.withColumn(
        "day",
        F.explode(F.sequence(period_start(F.col("first"), DAY), "last", F.lit(DAY))),
    )
    start_delta = F.struct(
        F.greatest("first", day).alias("second"), F.lit(1).alias("change")
    )
    end_delta = F.struct(
        F.least(F.col("last") + 1, day + DAY).alias("second"), F.lit(-1).alias("change")
    )
    deltas = (
        daily_intervals.select("day", F.inline(F.array(start_delta, end_delta)))
        .groupBy("day", "second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("opened"),
        )
    )
    day_window = Window.partitionBy("day").orderBy("second")
    concurrency = deltas.withColumns(
        {
            "open": F.sum("change").over(day_window),
            "until": F.lead("second").over(day_window) - 1,
        }
    )
    hourly = concurrency.filter(F.col("open") > 0).withColumn(
        "hour", F.explode(F.sequence(period_start(second, HOUR), "until", F.lit(HOUR)))
    )
    # Count the sessions open in the hour's first second plus those that start later in the hour.
    return hourly.groupBy(F.timestamp_seconds(hour).alias("hour_start")).agg(
        F.sum(F.when(second <= hour, F.col("open")).otherwise(F.col("opened"))).alias(
            "open_sessions"
        ),
        F.max("open").alias("peak_sessions"),
    )
