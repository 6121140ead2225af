"""Streaming jobs that monitor delivery health. Receipts may be late or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.delivery.dispatch import join_runs
from clickloom.functions.logic import is_success
from clickloom.functions.times import DAY
from clickloom.operators.skew import skew_join
from clickloom.sources.ledger import BatchLog
from clickloom.sources.stored import UpsertTable, StoredTable
from clickloom.streaming.copies import deduplicate_stream
from clickloom.streaming.runner import StreamJob, start_stream

_MICROS_PER_SECOND = 1_000_000
_HEALTH_COUNTS = ("attempts", "failures", "transport_errors")
_HEALTH_SCHEMA = "collector_url string, window_start timestamp, " + ", ".join(
    f"{n} bigint" for n in _HEALTH_COUNTS
)
_MATCH_SCHEMA = (
    "event_no bigint, queued_at timestamp, attempts bigint, delivered_at timestamp"
)


def monitor_collectors(
    receipts: DataFrame,
    runs: DataFrame,
    folder: str,
    *,
    window: str = "10 minutes",
    slide: str = "5 minutes",
    min_attempts: int = 10,
    failure_rate_threshold: float = 0.5,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Count attempts and failures per collector in sliding windows, and set ``alert`` on high failure rates."""
    windows_table = UpsertTable(
        StoredTable(receipts.sparkSession, f"{folder}/windows", _HEALTH_SCHEMA),
        _aggregate_window_counts,
    )
    collectors_df = runs.select("run_id", "collector_url")

    def write_batch(batch_df: DataFrame, batch_no: int) -> bool:
        # Aggregate per run before the join so that a very large run does not skew one task.
        run_counts_df = batch_df.groupBy(
            "run_id", F.window("sent_at", window, slide)["start"].alias("window_start")
        ).agg(
            F.count("*").alias("attempts"),
            F.count_if(~is_success()).alias("failures"),
            F.count_if("transport_error").alias("transport_errors"),
        )
        return windows_table.merge(
            run_counts_df.join(collectors_df, "run_id").drop("run_id"), batch_no
        )

    attempts_df = receipts.select(
        "attempt_no", "run_id", "status", "transport_error", "sent_at"
    )
    query = start_stream(
        deduplicate_stream(attempts_df, ["attempt_no"]),
        folder,
        write_batch,
        every=trigger_interval,
    )
    should_alert = (F.col("attempts") >= min_attempts) & (
        F.col("failures") >= failure_rate_threshold * F.col("attempts")
    )
    return StreamJob(
        query, lambda: windows_table.read().withColumn("alert", should_alert)
    )


def _aggregate_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("collector_url", "window_start").agg(
        *(F.sum(name).alias(name) for name in _HEALTH_COUNTS)
    )


def match_receipts(
    events: DataFrame,
    receipts: DataFrame,
    runs: DataFrame,
    folder: str,
    deadline: int = DAY,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Join the events of ``runs`` to attempts within ``deadline`` seconds, flagging undelivered ones as ``overdue``.

    Either side may arrive first, by any margin. A stream-stream join would need unbounded state, so both streams
    are buffered in the ``arrivals`` table instead, and each micro-batch reads only the time range it can match.
    """
    spark = events.sparkSession
    # Store times as integers, because Parquet keeps no min/max statistics for Spark's default timestamp encoding.
    queued_df = events.select(
        "event_no", "run_id", F.unix_micros("queued_at").alias("at")
    )
    attempts_df = receipts.select(
        "event_no", "attempt_no", F.unix_micros("sent_at").alias("at"), "status"
    )
    combined_df = deduplicate_stream(
        queued_df.unionByName(attempts_df, allowMissingColumns=True),
        ["event_no", "attempt_no"],
    )
    arrivals_log = BatchLog(
        StoredTable(spark, f"{folder}/arrivals", combined_df.schema), "at"
    )
    matches_table = UpsertTable(
        StoredTable(spark, f"{folder}/matches", _MATCH_SCHEMA), _aggregate_matches
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> bool:
        batch_consumed = arrivals_log.stored.append(batch_df, batch_no)
        new_df = arrivals_log.stored.read(batch_no)
        history_df = arrivals_log.near(batch_no, reach=deadline * _MICROS_PER_SECOND)
        new_events_df = _select_monitored_events(new_df, runs)
        earlier_events_df = _select_monitored_events(history_df, runs)
        # Each event-receipt pair is counted once, in the batch where the later of the two arrives.
        changes_df = (
            new_events_df.selectExpr(
                "*", "0L as attempts", "cast(null as timestamp) as delivered_at"
            )
            .unionByName(
                _join_events_to_receipts(
                    new_events_df, new_df.unionByName(history_df), deadline
                )
            )
            .unionByName(_join_events_to_receipts(earlier_events_df, new_df, deadline))
        )
        matches_table.merge(changes_df, batch_no)
        return batch_consumed

    query = start_stream(combined_df, folder, write_batch, every=trigger_interval)
    return StreamJob(
        query,
        lambda: matches_table.read().withColumn("overdue", F.isnull("delivered_at")),
    )


def _select_monitored_events(arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    events_df = join_runs(
        arrivals.filter(F.isnull("attempt_no")), runs.select("run_id"), how="left_semi"
    )
    return events_df.select("event_no", F.timestamp_micros("at").alias("queued_at"))


def _join_events_to_receipts(
    events: DataFrame, arrivals: DataFrame, deadline: int
) -> DataFrame:
    joined_df = skew_join(
        arrivals.filter(F.isnotnull("attempt_no")),
        events,
        ["event_no"],
        spread_by=["attempt_no"],
    )
    return joined_df.filter(
        (F.col("at") - F.unix_micros("queued_at")).between(
            0, deadline * _MICROS_PER_SECOND
        )
    ).select(
        "event_no",
        "queued_at",
        F.lit(1).cast("long").alias("attempts"),
        F.when(is_success(), F.timestamp_micros("at")).alias("delivered_at"),
    )


def _aggregate_matches(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("event_no", "queued_at").agg(
        F.sum("attempts").alias("attempts"), F.min("delivered_at").alias("delivered_at")
    )
