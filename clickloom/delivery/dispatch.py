"""Delivering a table: posting each of its events once, and storing a receipt and a log line for each.

A delivery belongs to its folder. Receipts are written there once, so reading them sends nothing. The same call
with the same folder carries on with the wave at which it stopped, and a call for other events or another collector
is refused. A lost task is run again, so a collector may see a request twice, but no event ever gets two receipts.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.delivery.outbox import Census, Outbox
from clickloom.delivery.sender import Route, prepare_requests
from clickloom.delivery.transport import RUN_HEADER, Collector
from clickloom.functions.quoting import identifier
from clickloom.operators.sieve import may_be_among
from clickloom.operators.skew import skew_join


def user_lane(key: str = "event_no") -> Column:
    """One lane per user. Anonymous events have no order among them, so each is a lane by itself."""
    return F.xxhash64(F.isnull("user_no"), F.coalesce("user_no", key))


def run_lane() -> Column:
    """One lane per run."""
    return F.xxhash64("run_id")


def join_runs(events: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """Join events to their rows of ``runs``, however many events one run has."""
    return skew_join(events, runs, ["run_id"], spread_by=["event_no"], how=how)


def move_run_id_first(events: DataFrame) -> DataFrame:
    """Put ``run_id`` before the other columns, where the receipts of a delivery by runs have it."""
    return events.select("run_id", *map(identifier, events.drop("run_id").columns))


def deliver(
    events: DataFrame,
    collector: Collector,
    folder: str,
    lane: Column | None = None,
    *,
    key: Sequence[str] = ("event_no",),
    route: Route = Route(),
    senders: int | None = None,
    wave_events: int | None = None,
    after_wave: Callable[[], None] | None = None,
) -> DataFrame:
    """Post each event once, and return the stored receipts. Rows with equal ``key`` are copies.

    Events with the same ``lane`` number go out one by one in ``key`` order; without lanes, any order will do.
    The collector never gets more than ``senders`` connections. The receipts and log lines of about every
    ``wave_events`` events are stored, and ``after_wave`` is called, before any more are sent.
    """
    census = Census.of(
        events, None if route.addresses is None else route.addresses.select("run_id")
    )
    identity = {"events": census}
    if route.addresses is not None:
        without_credentials = F.regexp_replace(
            "collector_url", r"(?<=//)[^/]*@|\?.*", ""
        ).alias("place")
        identity["addresses"] = Census.of(
            route.addresses.select(without_credentials).distinct()
        )
    if route.pauses is not None:
        in_use = route.pauses.join(
            events.select("run_id").distinct(), "run_id", "left_semi"
        )
        identity["pauses"] = Census.of(in_use.select("run_id", "pause_ms"))
    outbox = Outbox(
        events.sparkSession,
        folder,
        collector,
        key,
        identity,
        senders,
        wave_events,
        after_wave,
    )
    lane = F.pmod(F.xxhash64(*key), F.lit(outbox.senders)) if lane is None else lane
    outbox.deliver(prepare_requests(events, lane, route), route, census.rows)
    return outbox.receipts.read()


def deliver_runs(
    events: DataFrame,
    runs: DataFrame,
    collector: Collector,
    folder: str,
    **options: Any,
) -> DataFrame:
    """Post each event to its own run's ``collector_url``, in order. Events of unknown runs are not sent."""
    known = events.select("run_id").distinct().join(runs, "run_id", "left_semi")
    # The few unknown runs that pass this sieve are dropped when their wave finds no address for them.
    candidates = move_run_id_first(events).filter(may_be_among(known, ["run_id"]))
    route = Route(addresses=runs, headers={RUN_HEADER: F.col("run_id")})
    return deliver(candidates, collector, folder, run_lane(), route=route, **options)
