"""Streaming jobs that generate, ingest and deliver events."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.delivery.outbox import BODY_COMPRESSION, Outbox
from clickloom.delivery.sender import Route, prepare_requests, post_requests
from clickloom.delivery.transport import Collector
from clickloom.functions.draws import DEFAULT_SEED
from clickloom.functions.logic import describe_missing_columns
from clickloom.functions.strict_json import DOCUMENT_COLUMN, text_at, with_parsed_json
from clickloom.operators.expand import validate_plans
from clickloom.operators.generate import REQUIRED_PLAN_COLUMNS, generate_planned_events
from clickloom.operators.sieve import deduplicate
from clickloom.schema import EVENT_TYPE, LEAF_PATHS
from clickloom.sources.ledger import BatchLog
from clickloom.sources.stored import UpsertTable, StoredTable
from clickloom.sources.workspace import interim_tables
from clickloom.streaming.copies import deduplicate_stream
from clickloom.streaming.runner import StreamJob, start_stream

_WIRE_IDENTITY_KEYS = ("user_label", "session_id", "event_id")
_INGESTED_SCHEMA = (
    "user_label string, session_id string, event_id string, copies bigint, first_line_no bigint, "
    "first_received_at timestamp, first_body string"
)


def synthesize_stream(
    plans: DataFrame, folder: str, seed: int = DEFAULT_SEED, every: str | None = None
) -> StreamJob:
    """Generate events from planned sessions and append them to ``events``. Invalid plans go to ``quarantine``."""
    schema = f"plan_id bigint, nav_no bigint, body {EVENT_TYPE.simpleString()}"
    events_table = StoredTable(plans.sparkSession, f"{folder}/events", schema)
    quarantine_table = StoredTable(plans.sparkSession, f"{folder}/quarantine")

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        quarantine_table.append(batch_df.filter(F.isnotnull("reason")), batch_no)
        events_table.append(generate_planned_events(batch_df, seed=seed), batch_no)

    return StreamJob(
        start_stream(
            validate_plans(plans, REQUIRED_PLAN_COLUMNS),
            folder,
            write_batch,
            every=every,
        ),
        events_table.read,
    )


def deliver_stream(
    events: DataFrame,
    collector: Collector,
    folder: str,
    lane: Column | None = None,
    *,
    route: Route = Route(),
    every: str | None = None,
    **options: Any,
) -> StreamJob:
    """Post each event once, even if its row is late or duplicated, and write the ``receipts`` and ``log`` tables.

    Each micro-batch is sent as in :func:`clickloom.delivery.dispatch.deliver`, with the same ``options``.
    Events with the same ``lane`` value go to one sender, which posts them ordered by ``batch_no`` and ``event_no``.
    A sender applies the route's pause after each attempt, and its clock carries over between batches. Receipts
    include ``sender_no``.

    Deduplication runs in the JVM, against the earlier batches whose ``event_no`` range overlaps the current batch's.
    """
    spark, keys = events.sparkSession, ["event_no"]
    outbox = Outbox(spark, folder, collector, keys, {"events": "stream"}, **options)
    sender_no = F.pmod(
        F.xxhash64(*keys) if lane is None else lane, F.lit(outbox.senders)
    ).cast("int")
    assigned_df = events.withColumns(
        {"sender_no": sender_no, "batch_no": F.lit(0).cast("long")}
    )
    requests_df = prepare_requests(assigned_df, F.col("sender_no"), route)
    arrivals_table = StoredTable(
        spark, f"{folder}/arrivals", requests_df.schema, compression=BODY_COMPRESSION
    )
    arrivals_log = BatchLog(arrivals_table, "event_no")
    receipts_table = StoredTable(
        spark,
        outbox.receipts.folder,
        post_requests(requests_df, collector, keys).schema,
    )

    def deliver_batch(batch_df: DataFrame, batch_no: int) -> None:
        arrivals_log.stored.append(
            batch_df.withColumn("batch_no", F.lit(batch_no).cast("long")), batch_no
        )
        staged_df = arrivals_log.stored.read(batch_no)
        batch_size = arrivals_log.size(batch_no)
        deduped_df = deduplicate(staged_df, keys, seen=arrivals_log.near(batch_no))
        # Let the outbox count a small batch after deduplication: if it then fits in one wave, it needs no backlog.
        row_count = batch_size if batch_size > 2 * outbox.wave_events else None
        outbox.deliver(
            staged_df,
            route,
            row_count,
            batch_no=batch_no,
            once=deduped_df,
            lanes=outbox.senders,
        )

    return StreamJob(
        start_stream(requests_df, folder, deliver_batch, every=every),
        receipts_table.read,
    )


def ingest_stream(lines: DataFrame, folder: str, every: str | None = None) -> StreamJob:
    """Upsert raw JSON lines into the ``events`` table, keeping each event's first body and its occurrence count.

    Lines that are not JSON objects, or that lack a user, session ID or event ID, go to ``quarantine``.
    """
    events_table = UpsertTable(
        StoredTable(lines.sparkSession, f"{folder}/events", _INGESTED_SCHEMA),
        _merge_arrivals,
    )
    quarantine_table = StoredTable(lines.sparkSession, f"{folder}/quarantine")
    reason = F.when(F.isnull(DOCUMENT_COLUMN), "not a JSON object").otherwise(
        describe_missing_columns(_WIRE_IDENTITY_KEYS)
    )
    key_exprs = {name: text_at(LEAF_PATHS[name]) for name in _WIRE_IDENTITY_KEYS}

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        with interim_tables(batch_df.sparkSession, "ingest") as materialize:
            parsed_df = with_parsed_json(
                materialize(batch_df), "raw_text", materialize
            ).withColumns(key_exprs)
            validated_df = materialize(
                parsed_df.select(
                    *lines.columns, *_WIRE_IDENTITY_KEYS, reason.alias("reason")
                )
            )
            valid_df = validated_df.filter(F.isnull("reason")).select(
                *_WIRE_IDENTITY_KEYS,
                F.lit(1).cast("long").alias("copies"),
                F.col("line_no").alias("first_line_no"),
                F.col("received_at").alias("first_received_at"),
                F.col("raw_text").alias("first_body"),
            )
            quarantine_table.append(
                validated_df.filter(F.isnotnull("reason")).drop(*_WIRE_IDENTITY_KEYS),
                batch_no,
            )
            events_table.merge(valid_df, batch_no)

    return StreamJob(
        start_stream(
            deduplicate_stream(lines, ["line_no"]), folder, write_batch, every=every
        ),
        events_table.read,
    )


def _merge_arrivals(arrivals: DataFrame) -> DataFrame:
    first_arrival = F.min(
        F.struct("first_received_at", "first_line_no", "first_body")
    ).alias("first")
    merged_df = arrivals.groupBy(*_WIRE_IDENTITY_KEYS).agg(
        F.sum("copies").alias("copies"), first_arrival
    )
    return merged_df.select(
        *_WIRE_IDENTITY_KEYS,
        "copies",
        "first.first_line_no",
        "first.first_received_at",
        "first.first_body",
    )
