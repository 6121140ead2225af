"""Load testing to find a collector's maximum sustainable request rate."""

import math
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickloom.delivery.outbox import Census, Outbox, claim_folder
from clickloom.delivery.sender import Route, prepare_requests
from clickloom.delivery.transport import RUN_HEADER, SENDERS_HEADER, Collector
from clickloom.functions.logic import is_retryable_failure, is_success
from clickloom.operators.ordered import with_row_index
from clickloom.operators.shape import encode_json
from clickloom.operators.sieve import may_be_among
from clickloom.operators.skew import skew_join
from clickloom.session import create_local_dataframe, get_task_slots
from clickloom.sources.stored import StoredTable

# Possible outcomes of a capacity search.
LIMIT_FOUND = "limit found"
NOTHING_SUSTAINED = "no rate sustained"
CEILING_SUSTAINED = "limit not reached: max_rate was sustained"
SENDERS_TOO_SLOW = "limit not reached: the senders could not go faster"

# If the senders achieve less than this fraction of a trial's target rate, they are the bottleneck.
_KEEPING_UP = 0.8

# Prefetch factor. Fetching bodies scans all events, so fetch this multiple of the number needed so far.
_FETCH_AHEAD = 16

_TRIAL_SCHEMA = (
    "trial_no int, target_rate double, achieved_rate double, events bigint, failures bigint, "
    "mean_elapsed_ms double, sustained boolean"
)


def get_peak_throughput(receipts: DataFrame, runs: DataFrame) -> int:
    """Return the most distinct attempts that any collector accepted in one clock second, across all its runs."""
    accepted = receipts.filter(is_success()).select(
        "attempt_no", "run_id", F.unix_seconds("sent_at").alias("second")
    )
    with_urls = skew_join(
        accepted,
        runs.select("run_id", "collector_url"),
        ["run_id"],
        spread_by=["attempt_no"],
    )
    per_second = with_urls.groupBy("collector_url", "second").agg(
        F.count_distinct("attempt_no").alias("accepted")
    )
    return per_second.agg(F.max("accepted")).first()[0] or 0


def search_capacity(
    events: DataFrame,
    collector: Collector,
    folder: str,
    *,
    first_rate: float = 100,
    max_rate: float = math.inf,
    trial_seconds: float = 10,
    precision: float = 0.05,
    tolerance: float = 0.01,
    senders: int = 8,
    lead_ms: int = Route().lead_ms,
) -> DataFrame:
    """Double the send rate until the collector starts to fail, then binary search for the limit within ``precision``.

    Each trial sends ``trial_seconds`` worth of events, evenly spaced across all senders, regardless of table size.
    Events are used in pseudorandom order, wrapping around once all have been used. A trial is ``sustained`` if
    the fraction of attempts that are throttled or fail on the server side is at most ``tolerance``.

    Returns one row per trial. Every row also includes ``capacity``, the highest achieved rate of a sustained trial,
    and the search's ``outcome``, which indicates whether a limit was found. All senders must run concurrently, so
    ``senders`` is capped at the cluster's number of task slots.
    """
    if min(first_rate, max_rate, trial_seconds, precision, senders) <= 0:
        raise ValueError(
            "rates, trial length, precision and the number of senders must be positive"
        )
    spark = events.sparkSession
    senders = min(senders, get_task_slots(spark))
    pool = _EventPool(events, folder)
    offset = 0
    trials = []
    rate = float(min(first_rate, max_rate))
    lower_bound = 0.0
    upper_bound = math.inf
    outcome = None
    for trial_no in count(1) if pool.size else ():
        size = math.ceil(rate * trial_seconds)
        batch = _get_next_batch(
            pool.covering(offset + size), pool.size, offset, size
        ).withColumn("trial_no", F.lit(trial_no))
        metrics = _run_trial(
            batch, collector, f"{folder}/trial-{trial_no}", rate, size, senders, lead_ms
        )
        sustained = metrics.failures <= tolerance * metrics.events
        trials.append((trial_no, rate, *metrics, sustained))

        lower_bound, upper_bound = (
            (rate, upper_bound) if sustained else (lower_bound, rate)
        )
        if sustained and metrics.achieved_rate < _KEEPING_UP * rate:
            outcome = SENDERS_TOO_SLOW
        elif lower_bound >= max_rate:
            outcome = CEILING_SUSTAINED
        elif upper_bound <= lower_bound * (1 + precision):
            outcome = LIMIT_FOUND
        elif not sustained and size == 1:
            outcome = NOTHING_SUSTAINED
        if outcome:
            break
        rate = float(min(2 * rate, (lower_bound + upper_bound) / 2, max_rate))
        offset = offset + size

    capacity = max(
        (achieved_rate for _, _, achieved_rate, *_, sustained in trials if sustained),
        default=None,
    )
    summary_columns = {
        "capacity": F.lit(capacity).cast("double"),
        "outcome": F.lit(outcome).cast("string"),
    }
    return create_local_dataframe(spark, trials, _TRIAL_SCHEMA).withColumns(
        summary_columns
    )


class _EventPool:
    """Deduplicated events in pseudorandom order, indexed from 0 by ``slot``.

    Only the event numbers are sorted. Bodies are fetched, encoded and stored lazily as trials need them.
    """

    def __init__(self, events: DataFrame, folder: str) -> None:
        claim_folder(
            events.sparkSession, f"{folder}/events.json", {"events": Census.of(events)}
        )
        order_table, self._bodies = (
            StoredTable(events.sparkSession, f"{folder}/{name}")
            for name in ("order", "events")
        )
        if not order_table.commits():
            hashed_keys = events.select("event_no").withColumns(
                {"_all": F.lit(0), "_draw": F.xxhash64("event_no")}
            )
            order_table.append(
                with_row_index(
                    hashed_keys, ["_all"], ["_draw", "event_no"], "slot"
                ).select("event_no", "slot")
            )
        self._events = events
        self._order = order_table.read()
        self.size = self._order.count()
        self._fetched = self._bodies.read().count() if self._bodies.commits() else 0

    def covering(self, num_slots: int) -> DataFrame:
        """Return encoded events for at least the first ``num_slots`` slots, or the whole pool if it is smaller."""
        if self._fetched < min(num_slots, self.size):
            stop = min(_FETCH_AHEAD * num_slots, self.size)
            slots = self._order.filter(F.col("slot").between(self._fetched, stop - 1))
            candidates = (
                self._events.filter(may_be_among(slots, ["event_no"]))
                .dropDuplicates(["event_no"])
                .drop("slot")
            )
            indexed = candidates.join(
                slots.toDF("_drawn", "slot"), F.expr("event_no <=> _drawn")
            ).drop("_drawn")
            self._bodies.append(encode_json(indexed).sortWithinPartitions("slot"))
            self._fetched = stop
        return self._bodies.read()


def _get_next_batch(
    pool: DataFrame, pool_size: int, offset: int, size: int
) -> DataFrame:
    """Return ``size`` events from ``offset``, wrapping around, indexed by ``turn``. Only the needed slots are read."""
    first_slot = offset % pool_size
    slot = F.col("slot")
    selected = pool.filter(
        slot.between(first_slot, first_slot + size - 1)
        | (slot < first_slot + size - pool_size)
    )
    positions = F.sequence(
        F.pmod(slot - first_slot, F.lit(pool_size)), F.lit(size - 1), F.lit(pool_size)
    )
    return selected.withColumn("turn", F.explode(positions))


def _run_trial(
    batch: DataFrame,
    collector: Collector,
    folder: str,
    rate: float,
    size: int,
    senders: int,
    lead_ms: int,
) -> Row:
    """Send the batch as one wave and return its metrics. Per-event due times keep rounding from limiting the rate."""
    headers = {RUN_HEADER: F.col("trial_no"), SENDERS_HEADER: F.lit(senders)}
    route = Route(
        due_ms=F.floor(F.col("turn") * 1000 / rate), lead_ms=lead_ms, headers=headers
    )
    outbox = Outbox(
        batch.sparkSession,
        folder,
        collector,
        ["turn"],
        {"rate": rate, "events": size},
        senders,
        size,
    )
    outbox.deliver(prepare_requests(batch, F.col("turn") % senders, route), route, size)
    duration_ms = F.greatest(
        F.max("free_ms") - F.min("sent_ms"), 1000 * F.count("*") / rate
    )
    return (
        outbox.receipts.read()
        .agg(
            (1000 * F.count("*") / duration_ms).alias("achieved_rate"),
            F.count("*").alias("events"),
            F.count_if(is_retryable_failure()).alias("failures"),
            F.avg("elapsed_ms"),
        )
        .first()
    )
