"""A persistent table of each event's current delivery state, updated incrementally from receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.logic import is_success
from clickloom.sources.ledger import BatchLog
from clickloom.sources.stored import UpsertTable, StoredTable

_LEDGER_SCHEMA = (
    "attempt_no bigint, event_no bigint, status int, message string, sent_at timestamp"
)
_STATE_SCHEMA = (
    "event_no bigint, attempts bigint, last_attempt_no bigint, last_status int, last_message string, "
    "first_sent_at timestamp, delivered_at timestamp"
)


class DeliveryState:
    """State table with one row per attempted event. Receipt batches may overlap, repeat or arrive out of order.

    A batch's new attempts are first appended to a write-ahead log. Each log commit is then merged into the state
    table under the same commit number. If the job fails between the two steps, the next merge replays the commit.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._ledger = BatchLog(
            StoredTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA), "attempt_no"
        )
        self._state = UpsertTable(
            StoredTable(spark, f"{folder}/state", _STATE_SCHEMA), _merge_states
        )

    def merge(self, receipts: DataFrame) -> None:
        """Upsert the state of each event in a batch of receipts."""
        attempts = receipts.select(
            "attempt_no", "event_no", "status", "message", "sent_at"
        ).distinct()
        new_commit = self._ledger.stored.next_number()
        existing = self._ledger.between(
            *receipts.agg(F.min("attempt_no"), F.max("attempt_no")).first(),
            before=new_commit,
        )
        self._ledger.stored.append(
            attempts.join(existing, "attempt_no", "left_anti"), new_commit
        )
        for commit_number in range(self._state.stored.next_number(), new_commit + 1):
            self._state.merge(
                _attempts_to_state(self._ledger.stored.read(commit_number)),
                commit_number,
            )

    def backfill(self, receipts: DataFrame, batches: int) -> None:
        """Merge a long history in equal time intervals, so that a failure loses at most one interval's work."""
        sent_micros = F.unix_micros("sent_at")
        min_micros, max_micros = receipts.agg(
            F.min(sent_micros), F.max(sent_micros)
        ).first()
        if min_micros is None:
            return
        interval = (max_micros - min_micros) // batches + 1
        for start in range(min_micros, min_micros + batches * interval, interval):
            bounds = (
                F.timestamp_micros(F.lit(micros))
                for micros in (start, start + interval - 1)
            )
            self.merge(receipts.filter(F.col("sent_at").between(*bounds)))

    def read(self) -> DataFrame:
        """Return the state as of the last completed merge."""
        return self._state.read()


def _attempts_to_state(attempts: DataFrame) -> DataFrame:
    return attempts.select(
        "event_no",
        F.lit(1).cast("long").alias("attempts"),
        F.col("attempt_no").alias("last_attempt_no"),
        F.col("status").alias("last_status"),
        F.col("message").alias("last_message"),
        F.col("sent_at").alias("first_sent_at"),
        F.when(is_success(), F.col("sent_at")).alias("delivered_at"),
    )


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("event_no").agg(
        F.sum("attempts").alias("attempts"),
        F.max("last_attempt_no").alias("last_attempt_no"),
        F.max_by("last_status", "last_attempt_no").alias("last_status"),
        F.max_by("last_message", "last_attempt_no").alias("last_message"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.min("delivered_at").alias("delivered_at"),
    )
