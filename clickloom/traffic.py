"""End-to-end entry points that generate traffic and send it with a report, send it in the background, or export it.

Functions that send accept ``senders``, ``wave_events`` and ``after_wave`` as additional ``options``. See
:func:`clickloom.delivery.dispatch.deliver`.
"""

import math
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.delivery.dispatch import deliver
from clickloom.delivery.outbox import Census, Outbox
from clickloom.delivery.reports import aggregate_small_report
from clickloom.delivery.sender import OUTCOME_SCHEMA, Route, prepare_requests
from clickloom.delivery.transport import Collector
from clickloom.functions.draws import DEFAULT_SEED
from clickloom.functions.logic import is_success
from clickloom.functions.nesting import leaf
from clickloom.operators.generate import EVENT_KEYS, generate_events
from clickloom.operators.shape import nest_flat_rows, require_columns, split_by_identity
from clickloom.sources.exports import LINES_COMPRESSION, read_lines, write_lines
from clickloom.sources.stored import StoredTable, overwrite_table
from clickloom.sources.tables import FLAT_COLUMNS
from clickloom.streaming.runner import StreamJob, start_stream
from clickloom.vocabulary import USER_LABEL_SQL, TrafficPreset

# Status returned immediately by send_in_background.
STARTED_STATUS = "Processing started"

_RECEIPT_SCHEMA = (
    "user_no bigint, session_no bigint, nav_no bigint, session_id string, start_time bigint, event_id string, "
    + OUTCOME_SCHEMA
)


class TrafficConfig(NamedTuple):
    """Traffic generation settings. The same settings always produce the same events for a given user."""

    preset: TrafficPreset
    base_time: int
    seed: int = DEFAULT_SEED

    def events_for(self, users: DataFrame, num_tasks: int | None = None) -> DataFrame:
        """Generate events for each ``user_no`` in ``users``."""
        return generate_events(
            users.select("user_no"),
            self.preset,
            self.base_time,
            self.seed,
            tasks=num_tasks,
        )


class Acknowledgement(NamedTuple):
    """The result of :func:`send_in_background`: a status and the running job, whose output is the receipts."""

    status: str
    job: StreamJob


class _BatchSender:
    """Generates and sends events for numbered batches of users via an outbox, never splitting a user across waves."""

    def __init__(self, outbox: Outbox, traffic: TrafficConfig) -> None:
        self._outbox, self._traffic = outbox, traffic
        self.receipts = StoredTable(
            outbox.receipts.spark, outbox.receipts.folder, _RECEIPT_SCHEMA
        )

    def send(
        self, users: DataFrame, batch_no: int, row_count: int | None = None
    ) -> None:
        preset = self._traffic.preset
        users_per_wave = math.ceil(
            self._outbox.wave_events / max(preset.mean_user_events, 1)
        )
        for wave_no, wave_df in self._outbox.waves(
            users, ["user_no"], users_per_wave, row_count, batch_no
        ):
            # Events are generated already partitioned by user and sorted, so their bodies are never shuffled.
            events_df = self._traffic.events_for(
                wave_df, self._outbox.senders
            ).withColumns(
                {
                    "session_id": leaf("session_id"),
                    "start_time": leaf("screen_start_time"),
                }
            )
            self._outbox.send(
                prepare_requests(
                    events_df, F.col("user_no"), Route(pause_ms=preset.pause_ms)
                ),
                wave_no,
            )


def send_and_report(
    users: DataFrame,
    traffic: TrafficConfig,
    collector: Collector,
    folder: str,
    **options: Any,
) -> DataFrame:
    """Generate traffic, post every event, and return one report of receipts per user.

    Each sender waits for the preset's pause after every attempt. The ``receipts`` and ``log`` tables are written to
    ``folder`` wave by wave, followed by ``reports``. Rerunning with the same arguments sends only the missing waves.
    Reusing ``folder`` with different users, traffic or collector raises an error.
    """
    user_ids_df = users.select("user_no")
    user_stats = Census.of(user_ids_df)
    outbox = Outbox(
        users.sparkSession,
        folder,
        collector,
        EVENT_KEYS,
        {"users": user_stats, "traffic": traffic},
        **options,
    )
    batch_sender = _BatchSender(outbox, traffic)
    batch_sender.send(user_ids_df, 0, user_stats.rows)
    # The preset caps the number of events per user, so each report stays small.
    reports_df = (
        batch_sender.receipts.read()
        .groupBy("user_no", F.expr(USER_LABEL_SQL).alias("user_label"))
        .agg(
            F.count_if(F.col("nav_no") == 0).alias("sessions"),
            F.count("*").alias("events"),
            F.count_if(is_success()).alias("delivered"),
            aggregate_small_report(EVENT_KEYS).alias("report"),
        )
    )
    return overwrite_table(reports_df, f"{folder}/reports")


def send_in_background(
    users: DataFrame,
    traffic: TrafficConfig,
    collector: Collector,
    folder: str,
    every: str | None = None,
    **options: Any,
) -> Acknowledgement:
    """Start a job that generates and posts traffic for a stream of users, and return without blocking.

    The ``receipts`` and ``log`` tables are written to ``folder``. Restarting with the same ``folder`` skips completed
    waves. Reusing it with different traffic or a different collector raises an error.
    """
    outbox = Outbox(
        users.sparkSession,
        folder,
        collector,
        EVENT_KEYS,
        {"traffic": traffic},
        **options,
    )
    batch_sender = _BatchSender(outbox, traffic)
    query = start_stream(
        users.select("user_no"), folder, batch_sender.send, every=every
    )
    return Acknowledgement(STARTED_STATUS, StreamJob(query, batch_sender.receipts.read))


def export_traffic(
    users: DataFrame,
    traffic: TrafficConfig,
    folder: str,
    compression: str = LINES_COMPRESSION,
) -> DataFrame:
    """Write generated traffic to ``folder`` as JSON lines, overwriting any previous export, and read it back."""
    write_lines(traffic.events_for(users), folder, compression)
    return read_lines(users.sparkSession, folder)


def send_flat_rows(
    df: DataFrame, collector: Collector, folder: str, **options: Any
) -> DataFrame:
    """Post flat rows as nested events, quarantine rows with a missing ID, and return each row's ``outcome``.

    The ``receipts``, ``log`` and ``quarantine`` tables are written to ``folder``.
    """
    require_columns(df, {"row_id": "bigint"} | FLAT_COLUMNS)
    valid_df, missing_id_df = split_by_identity(df)
    events_df = nest_flat_rows(valid_df, keep=["row_id"])
    receipts_df = deliver(events_df, collector, folder, key=["row_id"], **options)
    quarantined_df = overwrite_table(missing_id_df, f"{folder}/quarantine")
    sent_outcomes_df = receipts_df.select(
        "row_id",
        "event_id",
        F.lit("sent").alias("outcome"),
        "status",
        "message",
        "transport_error",
    )
    quarantined_outcomes_df = quarantined_df.select(
        "row_id", "event_id", F.lit("quarantined").alias("outcome")
    )
    return sent_outcomes_df.unionByName(
        quarantined_outcomes_df, allowMissingColumns=True
    )
