"""Streaming aggregations of user activity. Events may be late, early or duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import HOUR, period_start
from clickloom.operators.shape import fields, filter_not_null
from clickloom.operators.skew import first_per_key
from clickloom.sources.stored import UpsertTable, StoredTable
from clickloom.streaming.copies import deduplicate_stream
from clickloom.streaming.runner import StreamJob, start_stream


def track_screen_traffic(
    events: DataFrame,
    folder: str,
    late_threshold: int = HOUR,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Count events, clicks and late arrivals per screen and hour of event time."""
    screen_events_df = fields(
        events,
        "event_no",
        "queued_at",
        "screen_start_time",
        "current_screen_name",
        "event_type",
    )
    start_time = F.col("screen_start_time")
    deduped_df = deduplicate_stream(
        filter_not_null(screen_events_df, "screen_start_time", "current_screen_name"),
        ["event_no"],
    )
    keyed_df = deduped_df.withColumns(
        {
            "hour_start": F.timestamp_seconds(period_start(start_time, HOUR)),
            "screen_name": F.col("current_screen_name"),
        }
    )
    agg_exprs = [
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "click").alias("click_events"),
        F.count_if(
            F.col("queued_at") > F.timestamp_seconds(start_time + late_threshold)
        ).alias("late_events"),
    ]
    return _upsert_aggregates(
        keyed_df, ["hour_start", "screen_name"], agg_exprs, folder, trigger_interval
    )


def track_visits(
    events: DataFrame, folder: str, gap: int = 1800, trigger_interval: str | None = None
) -> StreamJob:
    """Sessionize each user's events into visits, starting a new visit after more than ``gap`` seconds of inactivity.

    Events are pre-aggregated per user and slot, a tumbling window of ``gap`` seconds. A slot can never span two
    visits, so visits are exact unions of slots. Unlike a session window, this needs no watermark, lets an
    arbitrarily late event merge two visits, and avoids skew by spreading a very active user across all tasks.
    """
    valid_df = filter_not_null(
        fields(events, "event_no", "user_no", "screen_start_time"),
        "user_no",
        "screen_start_time",
    )
    start_time = F.col("screen_start_time")
    keyed_df = deduplicate_stream(valid_df, ["event_no"]).withColumn(
        "slot", period_start(start_time, gap)
    )
    agg_exprs = [
        F.min(start_time).alias("first_start"),
        F.max(start_time).alias("last_start"),
        F.count("*").alias("events"),
    ]
    slots_job = _upsert_aggregates(
        keyed_df, ["user_no", "slot"], agg_exprs, folder, trigger_interval
    )
    return StreamJob(slots_job.query, lambda: _merge_slots(slots_job.read(), gap))


def _merge_slots(slots_df: DataFrame, gap: int) -> DataFrame:
    # Window partitions stay small: a user's slot count is bounded by the time range, not by event volume.
    user_window = Window.partitionBy("user_no").orderBy("slot")
    is_new_visit = F.col("first_start") - F.lag("last_start").over(user_window) > gap
    numbered_df = slots_df.withColumn("after_gap", is_new_visit).withColumn(
        "visit_no", F.count_if("after_gap").over(user_window)
    )
    visits_df = numbered_df.groupBy("user_no", "visit_no").agg(
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("events").alias("events"),
    )
    return visits_df.drop("visit_no")


def _upsert_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    folder: str,
    trigger_interval: str | None,
) -> StreamJob:
    """Aggregate a stream and upsert the groups changed by each micro-batch into the ``totals`` table."""
    updates_df = df.groupBy(*keys).agg(*agg_exprs)
    table = UpsertTable(
        StoredTable(
            df.sparkSession,
            f"{folder}/totals",
            f"{updates_df.schema.toDDL()}, batch_no bigint",
        ),
        lambda versions_df: first_per_key(versions_df, keys, [F.desc("batch_no")]),
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> bool:
        return table.merge(
            batch_df.withColumn("batch_no", F.lit(batch_no).cast("long")), batch_no
        )

    query = start_stream(
        updates_df, folder, write_batch, output_mode="update", every=trigger_interval
    )
    return StreamJob(query, lambda: table.read().drop("batch_no"))
