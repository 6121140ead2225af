"""Audit runs and collectors using stored delivery receipts. Duplicate rows are counted once in all metrics."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.logic import is_success
from clickloom.functions.strict_json import text_at, with_parsed_json
from clickloom.functions.times import monday_of, utc_date
from clickloom.operators.ordered import with_window_columns
from clickloom.operators.shape import filter_not_null
from clickloom.operators.skew import skew_join
from clickloom.schema import LEAF_PATHS


def _attempts(receipts: DataFrame, *columns: Column | str) -> DataFrame:
    return receipts.select("attempt_no", *columns).distinct()


def _join_collector_url(attempts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    return skew_join(
        attempts,
        runs.select("run_id", "collector_url"),
        ["run_id"],
        ["attempt_no"],
        how,
    )


def summarize_runs(
    runs: DataFrame, events: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Count attempted and delivered events per run, and derive ``run_state`` from the counts."""
    per_event = (
        _attempts(receipts, "event_no", "status", "transport_error", "sent_at")
        .groupBy("event_no")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(is_success()).alias("delivered"),
            F.count_if("transport_error").alias("transport_errors"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    per_run = (
        events.select("event_no", "run_id")
        .distinct()
        .join(per_event, "event_no", "left")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("events"),
            F.count("attempts").alias("attempted"),
            F.count_if("delivered").alias("delivered"),
            F.sum("attempts").alias("attempts"),
            F.sum("transport_errors").alias("transport_errors"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
    )
    run_state = (
        F.when(F.col("events") == 0, "empty")
        .when(F.col("attempted") == 0, "no_receipts")
        .when(F.col("attempted") < F.col("events"), "stopped")
        .when(F.col("delivered") < F.col("events"), "with_failures")
        .otherwise("complete")
    )
    return (
        runs.select("run_id")
        .join(per_run, "run_id", "left")
        .fillna(0)
        .withColumn("run_state", run_state)
    )


def reconcile(
    runs: DataFrame, receipts: DataFrame, collector_lines: DataFrame
) -> DataFrame:
    """Reconcile receipts with the collector's log, returning a ``verdict`` per captured run and event ID."""
    captured_runs = runs.filter("is_captured").select("run_id")
    attempts = receipts.select("run_id", "event_id", "attempt_no", "event_no", "status")
    sent = skew_join(attempts, captured_runs, ["run_id"], spread_by=["attempt_no"])
    parsed_lines = with_parsed_json(collector_lines, "raw_text").select(
        "run_id", text_at(LEAF_PATHS["event_id"]).alias("event_id"), "line_no"
    )
    logged = skew_join(
        parsed_lines,
        captured_runs,
        ["run_id"],
        spread_by=["line_no"],
        sized_by=collector_lines,
    )
    combined = filter_not_null(
        sent.unionByName(logged, allowMissingColumns=True), "event_id"
    ).distinct()
    counts = combined.groupBy("run_id", "event_id").agg(
        F.count("attempt_no").alias("attempts"),
        F.count_if(is_success()).alias("acknowledged"),
        F.count("line_no").alias("received"),
        F.count_distinct("event_no").alias("events"),
    )
    verdict = (
        F.when(F.col("attempts") == 0, "unexpected")
        .when(F.col("received") < F.col("acknowledged"), "lost")
        .when(F.col("received") == 0, "not_delivered")
        .when(F.col("received") > F.col("events"), "duplicated")
        .otherwise("matched")
    )
    return counts.withColumn("verdict", verdict).drop("events")


def audit_pacing(receipts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's minimum idle time between attempts, count of too-short pauses and peak attempts per second."""
    timings = receipts.select("run_id", "attempt_no", "sent_at", "elapsed_ms")
    paced = skew_join(
        timings,
        runs.select("run_id", "pause_ms"),
        ["run_id"],
        spread_by=["attempt_no"],
        how="left",
    )
    attempts = with_window_columns(
        paced, ["run_id"], ["attempt_no"], following={"next_sent_at": "sent_at"}
    )
    idle_us = (
        F.unix_micros("next_sent_at")
        - F.unix_micros("sent_at")
        - F.col("elapsed_ms").cast("long") * 1000
    )
    per_second = attempts.groupBy("run_id", "pause_ms", F.unix_seconds("sent_at")).agg(
        F.count("*").alias("attempts"),
        F.min(idle_us).alias("min_idle_us"),
        F.count_if(idle_us < F.col("pause_ms").cast("long") * 1000).alias(
            "short_pauses"
        ),
    )
    per_run = per_second.groupBy("run_id", "pause_ms").agg(
        F.sum("attempts").alias("attempts"),
        F.min("min_idle_us").alias("min_idle_us"),
        F.when(F.isnotnull("pause_ms"), F.sum("short_pauses")).alias("short_pauses"),
        F.max("attempts").alias("peak_per_second"),
    )
    return per_run.drop("pause_ms")


def find_outages(receipts: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failed attempts in a run, with their recovery times."""
    attempts = with_window_columns(
        receipts.select("run_id", "attempt_no", "status", "transport_error", "sent_at"),
        ["run_id"],
        ["attempt_no"],
        following={"next_sent_at": "sent_at"},
        running={"successes": is_success()},
    )
    # Gaps and islands: failures with the same running count of successes are consecutive.
    failure_streaks = (
        attempts.filter(~is_success())
        .groupBy("run_id", "successes")
        .agg(
            F.min("attempt_no").alias("first_attempt_no"),
            F.max("attempt_no").alias("last_attempt_no"),
            F.count("*").alias("failures"),
            F.count_if("transport_error").alias("transport_errors"),
            F.min_by("sent_at", "attempt_no").alias("started_at"),
            F.max_by("next_sent_at", "attempt_no").alias("recovered_at"),
        )
    )
    return failure_streaks.filter(F.col("failures") >= min_failures).drop("successes")


def normalize_error_message(message: str) -> Column:
    """Normalize an error message for grouping: lowercase, mask hex addresses and numbers, and collapse whitespace."""
    text = F.translate(F.coalesce(message, F.lit("")), ascii_uppercase, ascii_lowercase)
    for pattern, replacement in (
        ("0x[0-9a-f]+", "#"),
        ("[0-9]+", "#"),
        (r"[ \t\n\r]+", " "),
    ):
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(text)


def group_failures(receipts: DataFrame, runs: DataFrame) -> DataFrame:
    """Count failed attempts by collector, status and cause. ``collector_url`` is null for unknown runs."""
    failure_columns = ["status", "transport_error", "cause"]
    failures = receipts.filter(~is_success()).withColumn(
        "cause", normalize_error_message("message")
    )
    attempts = _attempts(failures, "run_id", "event_no", "sent_at", *failure_columns)
    return (
        _join_collector_url(attempts, runs, "left")
        .groupBy("collector_url", *failure_columns)
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("event_no").alias("events"),
            F.count_distinct("run_id").alias("runs"),
            F.max("sent_at").alias("last_seen"),
        )
    )


def compute_latency_quantiles(
    receipts: DataFrame, runs: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate p50, p95 and p99 latency per collector and week. Relative rank error is at most ``1 / accuracy``."""
    responses = filter_not_null(receipts, "elapsed_ms").filter(
        ~F.col("transport_error")
    )
    week_start = monday_of(utc_date(F.unix_seconds("sent_at"))).alias("week_start")
    latencies = _join_collector_url(
        _attempts(responses, "run_id", week_start, "elapsed_ms"), runs, "inner"
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = F.percentile_approx("elapsed_ms", list(quantiles.values()), accuracy)
    return latencies.groupBy("collector_url", "week_start").agg(
        F.count("*").alias("replies"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles))
    )
