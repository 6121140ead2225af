"""Helpers for starting streaming queries that write micro-batches to stored tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.session import SHUFFLE_PARTITIONS, get_task_count

# Late rows are never dropped, so state grows without bound. RocksDB keeps it on disk instead of on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = Lock()


class StreamJob(NamedTuple):
    """A running streaming query and a function that reads its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def start_stream(
    df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], bool | None],
    *,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its number to ``write_batch``, and return without blocking.

    The query processes all available data and stops, unless ``every`` sets a trigger interval such as ``"1 minute"``.
    After a failure, the last batch is replayed with the same number. ``write_batch`` must therefore be idempotent,
    and must return ``False`` if it did not consume the batch.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if write_batch(batch_df, batch_no) is False:
            # The state store only advances when a batch is evaluated, so run skipped batches through the noop sink.
            batch_df.write.format("noop").mode("append").save()

    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    spark = df.sparkSession
    with _STREAM_START_LOCK, _temporary_conf_defaults(
        spark, _STATE_STORE_CONFIG | {SHUFFLE_PARTITIONS: str(get_task_count(spark))}
    ):
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are unset in the session, so a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
