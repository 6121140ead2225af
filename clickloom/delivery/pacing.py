"""Paced delivery using a per-run pause, a global rate limit, or a replay of the recorded timing.

Additional ``options`` are passed to :func:`clickloom.delivery.dispatch.deliver`.
"""

import math
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.delivery.dispatch import deliver, move_run_id_first, run_lane, user_lane
from clickloom.delivery.sender import DUE_MS, Route
from clickloom.delivery.transport import Collector
from clickloom.session import get_task_slots
from clickloom.vocabulary import COMPACT


def deliver_paced(
    events: DataFrame,
    runs: DataFrame,
    collector: Collector,
    folder: str,
    default_pause_ms: int = COMPACT.pause_ms,
    **options: Any,
) -> DataFrame:
    """Send each run's events in order, waiting its ``pause_ms`` (or the default, if unset) after each attempt."""
    route = Route(pause_ms=default_pause_ms, pauses=runs.select("run_id", "pause_ms"))
    return deliver(
        move_run_id_first(events), collector, folder, run_lane(), route=route, **options
    )


def deliver_rate_capped(
    events: DataFrame,
    collector: Collector,
    folder: str,
    events_per_second: float,
    senders: int,
    **options: Any,
) -> DataFrame:
    """Send events from parallel senders under a global rate limit, preserving per-user order.

    Senders do not coordinate. Each gets a share of the rate proportional to its event count, so all finish
    together even when the data is skewed by a very active user. Receipts include ``sender_no``.
    """
    if events_per_second <= 0 or senders < 1:
        raise ValueError("the rate and the number of senders must be positive")
    assigned = _assign_senders(events, senders)
    events_per_sender = dict(
        assigned.groupBy("sender_no").agg(F.count_distinct("event_no")).collect()
    )
    duration_ms = 1000 * sum(events_per_sender.values()) / events_per_second
    pauses_ms = [
        math.ceil(duration_ms / events_per_sender.get(sender_no, 1))
        for sender_no in range(senders)
    ]
    route = Route(pause_ms=F.get(F.lit(pauses_ms), "sender_no"))
    return deliver(
        assigned,
        collector,
        folder,
        F.col("sender_no"),
        route=route,
        senders=senders,
        **options,
    )


def deliver_as_recorded(
    events: DataFrame,
    collector: Collector,
    folder: str,
    speedup: int,
    senders: int,
    lead_ms: int = Route().lead_ms,
    **options: Any,
) -> DataFrame:
    """Replay events with their original ``queued_at`` spacing, accelerated by a factor of ``speedup``.

    All senders must run concurrently, so ``senders`` is capped at the cluster's number of task slots. Each wave
    covers a time range and gets ``lead_ms`` to start; the remaining schedule is delayed accordingly to avoid a burst.
    A sender that falls behind within a wave sends without waiting until it catches up. Receipts include
    ``sender_no`` and ``late_ms``, the delay between an event's scheduled and actual send times.
    """
    if speedup < 1 or senders < 1:
        raise ValueError("the speed-up and the number of senders must be positive")
    senders = min(senders, get_task_slots(events.sparkSession))
    start_us = events.agg(F.min(F.unix_micros("queued_at"))).first()[0] or 0
    route = Route(
        due_ms=F.expr(f"(unix_micros(queued_at) - {start_us}) div {1000 * speedup:d}"),
        lead_ms=lead_ms,
    )
    assigned = _assign_senders(events, senders)
    lane = F.col("sender_no")
    key = ["queued_at", "event_no"]
    receipts = deliver(
        assigned,
        collector,
        folder,
        lane,
        key=key,
        route=route,
        senders=senders,
        **options,
    )
    return receipts.withColumn("late_ms", F.col("sent_ms") - F.col(DUE_MS))


def _assign_senders(events: DataFrame, senders: int) -> DataFrame:
    return events.withColumn("sender_no", F.pmod(user_lane(), senders).cast("int"))
