"""Monitor the progress of a delivery by reading its committed output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.logic import is_success
from clickloom.sources.stored import StoredTable


def run_sizes(events: DataFrame) -> DataFrame:
    """Count the distinct events in each run."""
    return events.groupBy("run_id").agg(F.count_distinct("event_no").alias("events"))


def read_progress(run_sizes_df: DataFrame, folder: str) -> DataFrame:
    """Add the progress and latest log line of the delivery in ``folder`` to each row of :func:`run_sizes`.

    Safe to call from any session at any time. The result is a snapshot of the batches whose receipts and log lines
    are both committed at the time of the call; later batches do not change it.
    """
    spark = run_sizes_df.sparkSession
    log_table = StoredTable(
        spark, f"{folder}/log", "run_id bigint, event_no bigint, log_line string"
    )
    receipts_table = StoredTable(
        spark, f"{folder}/receipts", "run_id bigint, status int"
    )
    log_paths = {commit.number: commit.path for commit in log_table.commits()}
    attempts = receipts_table.read_paths(
        [
            commit.path
            for commit in receipts_table.commits()
            if commit.number in log_paths
        ]
    )
    combined = attempts.unionByName(
        log_table.read_paths(list(log_paths.values())), allowMissingColumns=True
    )
    progress = combined.groupBy("run_id").agg(
        F.count("status").alias("attempted"),
        F.count_if(is_success()).alias("delivered"),
        F.max("event_no").alias("last_event_no"),
        F.max_by("log_line", "event_no").alias("last_log_line"),
    )
    return run_sizes_df.join(progress, "run_id", "left").fillna(
        0, ["attempted", "delivered"]
    )
