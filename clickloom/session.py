"""Spark session setup and helpers."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import clickloom

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session without the web UI. Leave ``master`` unset to take it from ``spark-submit``."""
    builder = SparkSession.builder.appName("clickloom")
    if master:
        builder = builder.master(master)
    defaults = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use where adaptive query execution cannot infer it from the shuffle size.

    This applies before a stage that explodes rows or is network-bound. Uses the session's shuffle
    partition count if explicitly set; otherwise the count is based on the available cores.
    """
    configured = spark.conf.get(SHUFFLE_PARTITIONS, None)
    if configured:
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return max(
        1,
        spark.sparkContext.defaultParallelism
        // int(spark.conf.get("spark.task.cpus", "1")),
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimizer and that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ship_library_with_tasks() -> None:
    """Pickle the library's executor-side code by value with each task, so that executors don't need it installed."""
    cloudpickle.register_pickle_by_value(clickloom)
