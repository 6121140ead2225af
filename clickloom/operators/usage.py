"""Exact usage reports by user, screen, device, content and location. Duplicate rows are counted once throughout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import duration_seconds, monday_of, utc_date
from clickloom.operators.expand import repeat_rows
from clickloom.operators.sessions import END, SCREEN, START
from clickloom.operators.shape import select_distinct_fields, fields, filter_not_null
from clickloom.operators.skew import skew_join
from clickloom.sources.workspace import materialize
from clickloom.vocabulary import RECIPES

UNKNOWN, ALL = "(unknown)", "(all)"


def count_active_users(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Count daily active users, active users over the trailing ``window_days``, and new users for each active day."""
    day = F.col("day")
    user_days = (
        _select_user_timestamps(events)
        .select("user_no", utc_date(F.col(START)).alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_no").orderBy(day)
    # Cap each active day's coverage at the user's next active day to avoid double counting.
    days_covered = F.least(
        F.datediff(F.lead(day).over(user_window), day), F.lit(window_days)
    )
    intervals = user_days.select(
        day,
        days_covered.alias("reach"),
        F.isnull(F.lag(day).over(user_window)).alias("is_first"),
    )
    exploded = intervals.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
    )
    is_active_day = F.col("days_later") == 0
    counts = exploded.groupBy(F.date_add(day, "days_later").alias("active_day")).agg(
        F.count_if(is_active_day).alias("daily_users"),
        F.count("*").alias("weekly_users"),
        F.count_if(is_active_day & F.col("is_first")).alias("new_users"),
    )
    return counts.filter(F.col("daily_users") > 0)


def compute_weekly_retention(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute retention for each weekly signup cohort by the number of weeks since signup."""
    cohort_week = monday_of(utc_date(F.unix_seconds("signed_up_at"))).alias(
        "cohort_week"
    )
    user_cohorts = filter_not_null(users, "signed_up_at").select("user_no", cohort_week)
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_users")
    )
    active_weeks = (
        _select_user_timestamps(events)
        .select("user_no", monday_of(utc_date(F.col(START))).alias("week"))
        .distinct()
    )
    retained = (
        active_weeks.join(user_cohorts, "user_no")
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("retained_users"))
    )
    retention = (F.col("retained_users") / F.col("cohort_users")).alias("retention")
    return retained.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "weeks_later", "cohort_users", "retained_users", retention
    )


def _select_user_timestamps(events: DataFrame) -> DataFrame:
    return filter_not_null(fields(events, "user_no", START), "user_no", START)


def count_transitions(events: DataFrame) -> DataFrame:
    """Count the screen transitions reported by events, with each one's share of its source screen's transitions."""
    renames = {"previous_screen_name": "from_screen", SCREEN: "to_screen"}
    transitions = filter_not_null(
        select_distinct_fields(events, "user_no", *renames), *renames
    ).withColumnsRenamed(renames)
    counts = transitions.groupBy(*renames.values()).agg(
        F.count("*").alias("moves"), F.count_distinct("user_no").alias("users")
    )
    # After aggregation a screen has one row per destination, so high-traffic screens do not skew the window.
    return counts.withColumn(
        "move_share",
        F.col("moves") / F.sum("moves").over(Window.partitionBy("from_screen")),
    )


def compute_dwell_by_screen(events: DataFrame, screens: DataFrame) -> DataFrame:
    """Compute visits and dwell time for every screen that appears in the catalogue, the events, or both.

    The quantiles are exact, and are computed from a histogram of whole seconds to avoid sorting the visits.
    """
    screen_events = fields(events, "event_no", SCREEN, START, END)
    visits = screen_events.select(
        "event_no",
        F.col(SCREEN).alias("screen_name"),
        duration_seconds(START, END).alias("dwell"),
    )
    histogram = (
        filter_not_null(visits, "screen_name", "dwell")
        .distinct()
        .groupBy("screen_name", "dwell")
        .count()
    )
    screen_window = Window.partitionBy("screen_name")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(screen_window.orderBy("dwell")),
            "total": F.sum("count").over(screen_window),
        }
    )
    dwell_stats = cumulative.groupBy("screen_name").agg(
        F.sum("count").alias("visits"),
        F.sum(F.col("count") * F.col("dwell")).alias("total_seconds"),
        *(
            F.min(
                F.when(
                    100 * F.col("so_far") >= percentile * F.col("total"), F.col("dwell")
                )
            ).alias(name)
            for name, percentile in (("median_seconds", 50), ("p95_seconds", 95))
        ),
    )
    catalogue = screens.select(
        "screen_name", F.lit(True).alias("in_catalogue"), "app_area"
    )
    return catalogue.join(dwell_stats, "screen_name", "full").fillna(
        {"in_catalogue": False, "visits": 0, "total_seconds": 0}
    )


def roll_up_devices(events: DataFrame) -> DataFrame:
    """Count events, users and sessions by system, manufacturer and app version, with subtotals at each ``depth``."""
    levels = ["system_name", "manufacturer", "app_version"]
    devices = select_distinct_fields(events, "user_no", "session_id", *levels)
    normalized = devices.withColumn("manufacturer", F.lower("manufacturer")).fillna(
        UNKNOWN, levels
    )
    # Aggregate by session and then by user to replace both distinct counts with plain counts.
    grouping_sets = [
        [*levels[:depth], "user_no", "session_id"] for depth in range(len(levels) + 1)
    ]
    depth = sum(1 - F.grouping(level) for level in levels).alias("depth")
    base_counts = normalized.groupBy(*grouping_sets[-1]).count()
    sessions = base_counts.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        depth, F.sum("count").alias("events")
    )
    has_session_keys = F.isnotnull("user_no") & F.isnotnull("session_id")
    users = sessions.groupBy("depth", *levels, "user_no").agg(
        F.sum("events").alias("events"), F.count_if(has_session_keys).alias("sessions")
    )
    empty_total = events.sparkSession.sql(
        "select 0 as depth, 0L as events, 0L as sessions"
    )
    totals = (
        users.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("depth", *levels)
        .agg(
            F.sum("events").alias("events"),
            F.count("user_no").alias("users"),
            F.sum("sessions").alias("sessions"),
        )
    )
    return totals.fillna(ALL, levels)


def rank_resources_by_audience(events: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` resources per content category by distinct users, ignoring URL query strings."""
    content_events = filter_not_null(
        fields(events, "event_no", "user_no", "category", "url", "rating"),
        "category",
        "url",
    )
    views = (
        content_events.withColumn("resource", F.substring_index("url", "?", 1))
        .drop("url")
        .distinct()
    )
    resources = views.groupBy("category", "resource").agg(
        F.count_distinct("user_no").alias("users"),
        F.count("*").alias("events"),
        F.avg(
            F.when(F.expr(RECIPES["rating"].accepts("rating")), F.col("rating"))
        ).alias("mean_rating"),
    )
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("users"), F.desc("events"), "resource"
    )
    rank = F.row_number().over(rank_window).alias("place")
    ranked = resources.select(
        "category", rank, "resource", "users", "events", "mean_rating"
    )
    return ranked.filter(F.col("place") <= places)


def count_tag_pairs(events: DataFrame) -> DataFrame:
    """Count co-occurring tag pairs and compute their ``lift``, the ratio of observed to expected co-occurrences.

    Events are pre-aggregated by tag set, so pairs are generated once per distinct set rather than once per event.
    """
    tag_set = F.sort_array(F.array_distinct(F.array_compact("tags"))).alias("tags")
    tagged_events = (
        fields(events, "event_no", "tags")
        .select("event_no", tag_set)
        .filter(F.size("tags") > 0)
    )
    tag_sets = materialize(tagged_events.distinct().groupBy("tags").count(), "tag-sets")
    total_events = tag_sets.agg(F.sum("count")).first()[0]
    # Distribute long tag lists by position first, so that no single task generates all of a list's pairs.
    tag_positions = repeat_rows(
        tag_sets.withColumn("length", F.size("tags").cast("long")),
        "length",
        "position",
        ["tags"],
    )
    position = F.col("position").cast("int")
    later_tags = F.explode(F.slice("tags", position + 2, F.size("tags"))).alias("tag_b")
    exploded_pairs = tag_positions.select(
        F.get("tags", position).alias("tag_a"), later_tags, "count"
    )
    pair_counts = materialize(
        exploded_pairs.groupBy("tag_a", "tag_b").agg(F.sum("count").alias("events")),
        "tag-pairs",
    )
    exploded_tags = tag_sets.select(F.explode("tags").alias("tag"), "count")
    tag_counts = materialize(
        exploded_tags.groupBy("tag").agg(F.sum("count").cast("double").alias("events")),
        "tags",
    )
    with_a_count = skew_join(
        pair_counts, tag_counts.toDF("tag_a", "with_a"), ["tag_a"], spread_by=["tag_b"]
    )
    with_both_counts = skew_join(
        with_a_count,
        tag_counts.toDF("tag_b", "with_b"),
        ["tag_b"],
        spread_by=["tag_a"],
        sized_by=pair_counts,
    )
    lift = (
        F.col("events") * float(total_events or 0) / (F.col("with_a") * F.col("with_b"))
    )
    return with_both_counts.select("tag_a", "tag_b", "events", lift.alias("lift"))


def aggregate_traffic_by_grid(events: DataFrame) -> DataFrame:
    """Compute event counts, user counts and the most frequent language for each cell of a one-degree grid."""
    has_valid_coordinates = " and ".join(
        RECIPES[name].accepts(name) for name in ("latitude", "longitude")
    )
    cell_keys = ["lat_cell", "lon_cell"]
    geo_events = fields(
        events, "event_no", "user_no", "media_language", "latitude", "longitude"
    ).filter(has_valid_coordinates)
    binned_events = geo_events.select(
        *("event_no", "user_no", "media_language"),
        F.least(F.floor("latitude"), F.lit(89)).cast("int").alias("lat_cell"),
        (F.pmod(F.floor("longitude") + 180, 360) - 180).cast("int").alias("lon_cell"),
    )
    grouping_sets = [[*cell_keys, "user_no"], [*cell_keys, "media_language"]]
    counts = (
        binned_events.distinct()
        .groupingSets(grouping_sets, *cell_keys, "user_no", "media_language")
        .agg(F.when(F.grouping("user_no") == 1, F.count("*")).alias("in_language"))
    )
    language_sort_key = F.when(
        F.isnotnull("media_language"), F.struct(-F.col("in_language"), "media_language")
    )
    return counts.groupBy(*cell_keys).agg(
        F.sum("in_language").alias("events"),
        F.count("user_no").alias("users"),
        F.min_by("media_language", language_sort_key).alias("top_language"),
    )
