"""Recover from interrupted or failed deliveries: resume, redeliver, and retry with exponential backoff."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.delivery.dispatch import deliver, run_lane
from clickloom.delivery.outbox import BODY_COMPRESSION, Outbox
from clickloom.delivery.sender import Route, prepare_requests
from clickloom.delivery.transport import ATTEMPT_HEADER, Collector
from clickloom.functions.logic import (
    is_retryable_failure,
    is_server_failure,
    is_success,
)
from clickloom.operators.sieve import may_be_among
from clickloom.sources.stored import StoredTable
from clickloom.sources.tables import SCHEMAS


class ReceiptHistory:
    """Persistent history of all delivery attempts, stored with the ``send_receipts`` schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._attempts = StoredTable(
            spark, f"{folder}/attempts", SCHEMAS["send_receipts"]
        )

    def add(self, receipts: DataFrame) -> None:
        """Record attempts that were made elsewhere."""
        self._attempts.append(receipts)

    def read(self) -> DataFrame:
        """Return all recorded attempts."""
        return self._attempts.read()

    def last_attempts(self) -> DataFrame:
        """Return each attempted event's ``attempts`` count, whether it was ever ``delivered``, and latest outcome."""
        outcome_columns = ("status", "message", "transport_error")
        return (
            self.read()
            .groupBy("event_no")
            .agg(
                F.count_distinct("attempt_no").alias("attempts"),
                F.bool_or(is_success()).alias("delivered"),
                *(F.max_by(name, "attempt_no").alias(name) for name in outcome_columns),
            )
        )

    def send(
        self, events: DataFrame, collector: Collector, operation: str
    ) -> DataFrame:
        """Post events in order within each run, record the attempts and return their receipts.

        Until the attempts are recorded, a call with the same ``operation`` and collector resumes this delivery
        instead of starting a new one, even if more events have arrived since.
        """
        commit_number = self._attempts.next_number()
        folder = (
            f"{self._folder}/{operation}-{commit_number}-{collector.fingerprint()[:12]}"
        )
        outbox = Outbox(
            events.sparkSession, folder, collector, ["event_no"], identity={}
        )
        outbox.deliver(prepare_requests(events, run_lane()), Route())
        receipts = outbox.receipts.read()
        last_attempt_no = self.read().agg(F.max("attempt_no")).first()[0] or 0
        # Attempt numbers increase in each run's send order but have gaps, so tasks can assign them independently.
        attempts = receipts.orderBy("event_no").select(
            (F.monotonically_increasing_id() + last_attempt_no + 1).alias("attempt_no"),
            *("run_id", "event_no", "event_id", "status", "message", "transport_error"),
            F.timestamp_millis("sent_ms").alias("sent_at"),
            "elapsed_ms",
        )
        self._attempts.append(attempts, commit_number)
        return receipts


def resume(
    events: DataFrame, history: ReceiptHistory, collector: Collector
) -> DataFrame:
    """Post the events that have no receipt yet, and return every event's latest outcome with a ``resumed`` flag."""
    outcome_columns = ["status", "message", "transport_error"]
    attempted = history.last_attempts().select("event_no", *outcome_columns)
    existing_outcomes = (
        events.select("event_no", "run_id").distinct().join(attempted, "event_no")
    )
    may_be_unsent = may_be_among(
        events.join(attempted, "event_no", "left_anti"), ["event_no"]
    )
    candidates = events.select("event_no", "run_id", "body").filter(may_be_unsent)
    unsent = candidates.join(attempted.filter(may_be_unsent), "event_no", "left_anti")
    new_receipts = history.send(unsent, collector, "resume")
    previous, resumed = (
        df.select(
            "event_no", "run_id", F.lit(is_resumed).alias("resumed"), *outcome_columns
        )
        for df, is_resumed in ((existing_outcomes, False), (new_receipts, True))
    )
    return previous.unionByName(resumed)


def redeliver(
    events: DataFrame, history: ReceiptHistory, collector: Collector
) -> DataFrame:
    """Retry, once, the undelivered events whose last attempt was throttled or failed with a server error."""
    retryable = (
        history.last_attempts()
        .filter(~F.col("delivered") & is_retryable_failure())
        .select(
            "event_no",
            F.col("attempts").alias("earlier_attempts"),
            F.col("status").alias("previous_status"),
        )
    )
    may_be_retryable = may_be_among(retryable, ["event_no"])
    candidates = events.select("event_no", "run_id", "body").filter(may_be_retryable)
    return history.send(
        candidates.join(retryable.filter(may_be_retryable), "event_no"),
        collector,
        "redeliver",
    )


class DeliveryResult(NamedTuple):
    """Each event's final receipt with its ``outcome``, and the persisted dead letters with their ``json_text``."""

    outcomes: DataFrame
    dead_letters: DataFrame


def deliver_until_settled(
    events: DataFrame,
    collector: Collector,
    folder: str,
    max_attempts: int = 4,
    backoff_ms: int = 1000,
    senders: int | None = None,
) -> DeliveryResult:
    """Post all events and retry server errors, making up to ``max_attempts`` attempts per event.

    The backoff between passes starts at ``backoff_ms`` and doubles. Failed receipts retain the event's JSON, so
    the input is read only once. Each pass is checkpointed, and a restart resumes after the last completed one.
    """
    if max_attempts < 1:
        raise ValueError("events need at least one attempt")
    should_retry = is_server_failure()
    retry_columns = [name for name in events.columns if name != "body"] + [
        "event_id",
        "json_text",
    ]
    pending, final_receipts = events, None
    for attempt in range(1, max_attempts + 1):
        route = Route(headers={ATTEMPT_HEADER: F.lit(attempt)}, keep_failed=True)
        receipts = deliver(
            pending,
            collector,
            f"{folder}/attempt-{attempt}",
            route=route,
            senders=senders,
        )
        pending = receipts.filter(should_retry).select(*retry_columns)
        is_last = attempt == max_attempts or pending.isEmpty()
        finished = (receipts if is_last else receipts.filter(~should_retry)).withColumn(
            "attempts", F.lit(attempt)
        )
        final_receipts = (
            finished if final_receipts is None else final_receipts.unionByName(finished)
        )
        if is_last:
            break
        collector.clock().sleep_ms(backoff_ms * 2 ** (attempt - 1))
    outcomes = final_receipts.withColumn(
        "outcome",
        F.when(is_success(), "delivered")
        .when(should_retry, "exhausted")
        .otherwise("rejected"),
    )
    dead_letters = StoredTable(
        events.sparkSession, f"{folder}/dead_letters", compression=BODY_COMPRESSION
    )
    dead_letters.replace(outcomes.filter(~is_success()))
    return DeliveryResult(outcomes.drop("json_text"), dead_letters.read())
