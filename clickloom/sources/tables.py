"""Schemas and readers for the input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.schema import EVENT_TYPE, LEAVES, START_LEAVES, STOP_LEAVES
from clickloom.session import get_task_count
from clickloom.sources.files import escape_glob, list_paths

_DERIVED_LEAVES = {"gh_type", "user_label", *START_LEAVES, *STOP_LEAVES}

# Columns required to build an event from a flat row: the user, start and stop times, and every non-derived leaf field.
FLAT_COLUMNS = {
    "user_no": "bigint",
    "start_time": "bigint",
    "stop_time": "bigint",
    **{
        leaf.name: leaf.data_type.simpleString()
        for leaf in LEAVES
        if leaf.name not in _DERIVED_LEAVES
    },
}

SCHEMAS = {
    "app_users": "user_no bigint, preset string, signed_up_at timestamp, is_scripted boolean",
    "screens": "screen_no bigint, screen_name string, app_area string",
    "planned_sessions": (
        "plan_id bigint, user_no bigint, session_id string, base_time bigint, min_events int, max_events int"
    ),
    "nav_steps": "step_id bigint, user_no bigint, session_id string, nav_no int, base_at timestamp",
    "app_events": (
        f"event_no bigint, run_id bigint, user_no bigint, queued_at timestamp, body {EVENT_TYPE.simpleString()}"
    ),
    "flat_events": (
        "row_id bigint, updated_at timestamp, "
        + ", ".join(f"{name} {data_type}" for name, data_type in FLAT_COLUMNS.items())
    ),
    "delivery_runs": (
        "run_id bigint, preset string, requested_at timestamp, collector_url string, pause_ms int, "
        "is_captured boolean"
    ),
    "send_receipts": (
        "attempt_no bigint, run_id bigint, event_no bigint, event_id string, status int, message string, "
        "transport_error boolean, sent_at timestamp, elapsed_ms int"
    ),
    "collector_lines": "line_no bigint, run_id bigint, received_at timestamp, raw_text string",
    "console_lines": "line_no bigint, run_id bigint, raw_text string",
    # The files store ts without a time zone. Declaring it as timestamp reads it as UTC in any session time zone.
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    return stream_files(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int = 16 << 30,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or a directory that receives new files, as a stream.

    Each micro-batch reads whole files, limited to ``files_per_batch`` if set and to ``bytes_per_batch`` otherwise.
    """
    parent, separator, name = escape_glob(path.rstrip("/")).rpartition("/")
    # The file source treats a plain path as a directory, whereas a glob pattern also matches a single file.
    pattern = f"{parent}{separator}{{{name}}}"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": bytes_per_batch}
    )
    # The default maxFileAge would skip files more than a week older than the newest file seen.
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit, maxFileAge="36500d")
        .parquet(pattern)
    )


def stream_in_batches(
    df: DataFrame, folder: str, order_by: str, num_batches: int
) -> DataFrame:
    """Replay ``df`` as a stream of about ``num_batches`` micro-batches, staging its files in a new ``folder``."""
    spark = df.sparkSession
    df.repartitionByRange(
        max(num_batches, get_task_count(spark)), order_by
    ).write.parquet(folder)
    num_files = len(list_paths(spark, f"{escape_glob(folder)}/part-*"))
    return stream_files(
        spark, folder, df.schema, files_per_batch=math.ceil(num_files / num_batches)
    )
