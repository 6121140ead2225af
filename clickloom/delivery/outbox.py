"""Shared send path for all deliveries: a fixed number of senders post requests in checkpointed waves.

A wave is a contiguous range of the request key, so key order is preserved across waves. Waves run one at a time with
one task per sender, which makes ``senders`` a hard limit on connections. Each wave is committed before the next
starts, so an interruption loses at most the in-flight wave, and receipts and logs of earlier waves remain readable.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.delivery.reports import format_log_lines
from clickloom.delivery.sender import (
    DUE_MS,
    LANE,
    NOT_BEFORE_MS,
    PAUSE_MS,
    URL,
    Route,
    post_requests,
)
from clickloom.delivery.transport import Collector
from clickloom.functions.quoting import identifier
from clickloom.operators.lookup import Lookup, partition_with_lookups
from clickloom.operators.sieve import deduplicate, with_range_id
from clickloom.session import get_task_count
from clickloom.sources.files import escape_glob, list_paths, load_or_compute
from clickloom.sources.stored import StoredTable

# Default number of events per sender in a wave.
WAVE_EVENTS_PER_SENDER = 20_000

# Codec for tables that may contain bodies. It compresses their repeated keys much better than Spark's default.
BODY_COMPRESSION = "zstd"

# Rebalance before writing if waves would average more files than this, to avoid many small files.
_MOST_FILES_PER_WAVE = 128
# Approximate number of candidate keys per wave for choosing range boundaries. This exceeds Spark's own sample size.
_BOUND_CANDIDATES_PER_WAVE = 1_000
# A wave's commit number is batch_no * _WAVES_PER_BATCH + its index within the batch.
_WAVES_PER_BATCH = 10**9
# Rewrite the lane clock snapshot only after this many events per stored clock, keeping the amortized cost constant.
_EVENTS_PER_STORED_CLOCK = 16


class Census(NamedTuple):
    """Table fingerprint consisting of a row count and an order-independent checksum."""

    rows: int
    checksum: str

    @classmethod
    def of(cls, df: DataFrame, filter_keys: DataFrame | None = None) -> "Census":
        """Compute the fingerprint in one scan, shuffling only partial sums.

        Spark cannot hash maps, so columns containing them are serialized to JSON first.

        :param filter_keys: a DataFrame of key columns. If given, only rows with a matching key are included.
        """
        columns = (
            (F.col(identifier(name)), "map<" in dtype) for name, dtype in df.dtypes
        )
        row_hash = F.xxhash64(
            *(F.to_json(column) if has_map else column for column, has_map in columns)
        )
        keys = [] if filter_keys is None else filter_keys.columns
        sums = df.groupBy(*keys).agg(
            F.count("*").alias("_rows"),
            F.sum(row_hash.cast("decimal(38, 0)")).alias("_sum"),
        )
        if filter_keys is not None:
            sums = sums.join(filter_keys, keys, "left_semi")
        row_count, checksum = sums.agg(
            F.sum("_rows"), F.sum("_sum").cast("string")
        ).first()
        return cls(row_count or 0, checksum)


def claim_folder(spark: SparkSession, path: str, identity: Mapping[str, Any]) -> None:
    """Record a folder's ``identity`` at ``path``, or raise ``ValueError`` if a different one is already recorded."""
    expected = {name: repr(value) for name, value in identity.items()}
    stored = load_or_compute(spark, path, lambda: expected)
    if mismatched := sorted(
        name for name in stored | expected if stored.get(name) != expected.get(name)
    ):
        raise ValueError(
            f"{path} belongs to a delivery that differs in {', '.join(mismatched)}; use a new folder"
        )


class Outbox:
    """Manages a delivery's output folder, including its ``receipts`` and ``log`` tables.

    The folder is bound to the collector and the values in ``identity``, so receipts from one delivery, such as a
    dry run, are never mistaken for those of another.

    :param after_wave: callback invoked after each wave's receipts and log lines are committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        collector: Collector,
        key: Sequence[str],
        identity: Mapping[str, Any],
        senders: int | None = None,
        wave_events: int | None = None,
        after_wave: Callable[[], None] | None = None,
    ) -> None:
        self.senders = get_task_count(spark) if senders is None else senders
        self.wave_events = (
            self.senders * WAVE_EVENTS_PER_SENDER
            if wave_events is None
            else wave_events
        )
        if self.senders < 1 or self.wave_events < 1:
            raise ValueError(
                "the number of senders and the size of a wave must be positive"
            )
        claim_folder(
            spark,
            f"{folder}/delivery.json",
            {"collector": collector.fingerprint(), **identity},
        )
        self._spark = spark
        self._folder = folder
        self._collector = collector
        self._key = list(key)
        self._after_wave = after_wave
        self._stored_clocks = 0
        self.receipts = StoredTable(
            spark, f"{folder}/receipts", compression=BODY_COMPRESSION
        )
        self.log = StoredTable(spark, f"{folder}/log")

    def deliver(
        self,
        requests: DataFrame,
        route: Route,
        row_count: int | None = None,
        batch_no: int = 0,
        once: DataFrame | None = None,
        lanes: int | None = None,
    ) -> None:
        """Send requests in waves, deduplicated by key and ordered by key within each lane.

        :param once: see :meth:`waves`.
        :param lanes: upper bound on the number of lanes in the delivery, if known.
        """
        start_ms = None
        for number, wave in self.waves(
            requests, self._key, self.wave_events, row_count, batch_no, once
        ):
            lookups, derived_columns = [], {}
            if not self.receipts.commits(number):
                if route.due_ms is not None:
                    start_ms = self._start_of_schedule(wave, route, start_ms)
                    wave = wave.withColumn(DUE_MS, F.col(DUE_MS) + start_ms)
                    wave = wave.withColumn(NOT_BEFORE_MS, F.col(DUE_MS))
                lookups, derived_columns = self._lookups(route, number, lanes)
            partitioned = self._dealt_to_senders(wave, lookups).withColumns(
                derived_columns
            )
            self.send(partitioned.select(*map(identifier, wave.columns)), number)

    def waves(
        self,
        df: DataFrame,
        key: Sequence[str],
        rows_per_wave: int,
        row_count: int | None = None,
        batch_no: int = 0,
        once: DataFrame | None = None,
    ) -> Iterator[tuple[int, DataFrame]]:
        """Range-partition ``df``, which has ``row_count`` rows, by key and yield ``(commit number, wave)`` pairs.

        The waves are staged in storage so that a restart sees the same ranges. Staging is skipped for a single wave.
        Only the key columns are shuffled to find range boundaries and duplicates.

        :param once: the deduplicated rows to send, if the caller already has them. Range boundaries are still
            computed from ``df``, which is cheaper to read.
        """
        folder = f"{self._folder}/backlog/{batch_no}"
        base_number = batch_no * _WAVES_PER_BATCH
        to_send = df if once is None else once
        num_waves = load_or_compute(
            self._spark,
            f"{folder}/waves.json",
            lambda: math.ceil((row_count or to_send.count()) / rows_per_wave),
        )
        if num_waves <= 1:
            yield base_number, to_send
            return
        backlog = StoredTable(self._spark, folder, compression=BODY_COMPRESSION)
        if not backlog.commits():
            once = deduplicate(df, key) if once is None else once
            keys = df.select(*key)
            sample_modulus = max(1, rows_per_wave // _BOUND_CANDIDATES_PER_WAVE)
            sampled_keys = keys.filter(
                F.pmod(F.xxhash64(F.lit("bounds"), *key), sample_modulus) == 0
            ).distinct()
            with_wave_ids = with_range_id(
                once, key, num_waves, "_wave", f"{folder}/bounds", sized_by=sampled_keys
            )
            # Each scan or deduplication task writes at most one file per wave.
            if (
                keys.rdd.getNumPartitions() + get_task_count(self._spark)
                > _MOST_FILES_PER_WAVE
            ):
                num_files = (
                    with_wave_ids.select(F.spark_partition_id(), "_wave")
                    .distinct()
                    .count()
                )
                if num_files > num_waves * _MOST_FILES_PER_WAVE:
                    with_wave_ids = with_wave_ids.hint("rebalance", "_wave")
            backlog.append(with_wave_ids, 0, ["_wave"])
        paths = list_paths(
            self._spark, f"{escape_glob(backlog.commits()[0].path)}/_wave=*"
        )
        for wave_index, path in sorted(
            (int(path.rpartition("=")[2]), path) for path in paths
        ):
            yield base_number + wave_index, backlog.read_paths([path]).drop("_wave")

    def send(self, requests: DataFrame, number: int) -> None:
        """Send one wave, with one sender per partition, unless its receipts are already committed."""
        self.receipts.append(
            post_requests(requests, self._collector, self._key), number
        )
        log_columns = dict.fromkeys([*self._key, *({"run_id"} & set(requests.columns))])
        if (
            self.log.append(
                format_log_lines(self.receipts.read(number), list(log_columns)), number
            )
            and self._after_wave
        ):
            self._after_wave()

    def _lookups(
        self, route: Route, number: int, lanes: int | None
    ) -> tuple[list[Lookup], dict[str, Column]]:
        """Return the lookup tables to join to a wave's requests and the columns derived from them."""
        lookups, derived_columns = [], {}
        if route.addresses is not None:
            addresses = route.addresses.select(
                "run_id", F.col("collector_url").alias("_run_url")
            )
            lookups.append(Lookup(addresses, "run_id", "inner"))
            derived_columns[URL] = F.col("_run_url")
        if route.pauses is not None:
            lookups.append(
                Lookup(
                    route.pauses.select(
                        "run_id", F.col("pause_ms").alias("_run_pause_ms")
                    ),
                    "run_id",
                )
            )
            run_pause = F.col("_run_pause_ms")
            derived_columns |= {
                "pause_ms": run_pause,
                PAUSE_MS: F.when(run_pause >= 0, run_pause.cast("long")).otherwise(
                    F.col(PAUSE_MS)
                ),
            }
        is_paced = route.pause_ms is not None or route.pauses is not None
        if is_paced and (clocks := self._lane_clocks(number, lanes)) is not None:
            lookups.append(Lookup(clocks, LANE))
            derived_columns[NOT_BEFORE_MS] = F.greatest(NOT_BEFORE_MS, "free_ms")
        return lookups, derived_columns

    def _dealt_to_senders(
        self, wave: DataFrame, lookups: Sequence[Lookup]
    ) -> DataFrame:
        """Assign each lane to one sender. A single shuffle groups lanes, co-locates duplicates and joins lookups."""
        sort_columns = ["_sender", LANE, *self._key]
        assigned = wave.withColumn(
            "_sender", F.pmod(LANE, F.lit(self.senders)).cast("int")
        )
        deduplicated = partition_with_lookups(
            assigned, self.senders, "_sender", lookups
        ).dropDuplicates(sort_columns)
        return deduplicated.sortWithinPartitions(*sort_columns).drop("_sender")

    def _start_of_schedule(
        self, wave: DataFrame, route: Route, start_ms: int | None
    ) -> int:
        """Return the base time for due times, postponed if the wave would otherwise start late and cause a burst."""
        if route.addresses is not None:
            wave = (
                wave.groupBy("run_id")
                .agg(F.min(DUE_MS).alias(DUE_MS))
                .join(route.addresses, "run_id", "left_semi")
            )
        first_due_ms = wave.agg(F.min(DUE_MS)).first()[0] or 0
        earliest_start_ms = (
            self._collector.clock().now_ms() + route.lead_ms - first_due_ms
        )
        return (
            earliest_start_ms if start_ms is None else max(start_ms, earliest_start_ms)
        )

    def _lane_clocks(self, number: int, lanes: int | None) -> DataFrame | None:
        """Return when each lane's last pause ends, so pacing continues across waves, or None for the first wave."""
        clocks = StoredTable(
            self._spark, f"{self._folder}/clocks", f"{LANE} bigint, free_ms bigint"
        )
        receipts = StoredTable(self._spark, self.receipts.folder, clocks.schema)
        # The snapshot committed under a wave's number aggregates the receipts of all earlier waves.
        snapshot_number = clocks.next_number() - 1
        new_paths = [
            commit.path
            for commit in receipts.commits()
            if snapshot_number <= commit.number < number
        ]
        if not new_paths:
            return clocks.read(number) if clocks.commits(number) else None
        snapshot = clocks.read()
        latest = (
            receipts.read_paths(new_paths)
            .union(snapshot)
            .groupBy(LANE)
            .agg(F.max("free_ms").alias("free_ms"))
        )
        # Clocks are never deleted, so the count can be skipped once every lane has one.
        if self._stored_clocks != lanes:
            self._stored_clocks = snapshot.count()
        if (
            len(new_paths) * self.wave_events
            < _EVENTS_PER_STORED_CLOCK * self._stored_clocks
        ):
            return latest
        clocks.replace(latest, number)
        return clocks.read(number)
