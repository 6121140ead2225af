"""Upsert new and updated events into a persistent table of nested events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.nesting import leaf
from clickloom.operators.shape import IDENTITY_KEYS, nest_flat_rows, split_by_identity
from clickloom.operators.skew import first_per_key
from clickloom.sources.stored import UpsertTable, StoredTable

QUEUED, FLAT = "app_events", "flat_events"


class EventStore:
    """Stores the latest version of each event, keyed by user, session id and event id.

    The latest version replaces the whole event; a null timestamp sorts as oldest. Ties are broken in favour of
    flat rows, then by the highest row number, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._events = UpsertTable(
            StoredTable(spark, f"{folder}/events"), _get_latest_versions
        )
        self._quarantine = UpsertTable(
            StoredTable(spark, f"{folder}/quarantine"),
            lambda df: df.dropDuplicates(["origin", "origin_no"]),
        )

    def merge_queued(self, events_df: DataFrame) -> None:
        """Upsert nested events, versioned by ``queued_at``."""
        self._merge(events_df, QUEUED, "event_no", "queued_at")

    def merge_flat(self, flat_df: DataFrame) -> None:
        """Nest flat rows and upsert them, versioned by ``updated_at``."""
        self._merge(
            nest_flat_rows(flat_df, keep=["row_id", "user_no", "updated_at"]),
            FLAT,
            "row_id",
            "updated_at",
        )

    def read(self) -> DataFrame:
        """Return each event's identity keys and the origin, timestamp and ``body`` of its latest version."""
        return self._events.read()

    def read_quarantine(self) -> DataFrame:
        """Return the versions quarantined for a missing identity key, with the ``reason``."""
        return self._quarantine.read()

    def _merge(
        self, events_df: DataFrame, origin: str, origin_no_col: str, version_col: str
    ) -> None:
        versions = events_df.select(
            "user_no",
            leaf("session_id").alias("session_id"),
            leaf("event_id").alias("event_id"),
            F.lit(origin).alias("origin"),
            F.col(origin_no_col).alias("origin_no"),
            F.col(version_col).alias("version_at"),
            "body",
        )
        valid_df, invalid_df = split_by_identity(versions)
        self._quarantine.merge(invalid_df)
        self._events.merge(valid_df)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    newest_first = [
        F.desc_nulls_last("version_at"),
        F.desc(F.col("origin") == FLAT),
        F.desc("origin_no"),
    ]
    return first_per_key(versions, IDENTITY_KEYS, newest_first)
