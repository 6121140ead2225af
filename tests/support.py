"""Test helpers for comparing results, collecting task metrics and checking frequency distributions."""

import json
import math
import sys
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from clickloom.plans import all_jobs
from clickloom.sources.tables import SCHEMAS

JOBS = all_jobs()
SQL_BY_JOB_NAME = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}

_JSON_COLUMNS = ("json_text", "report")


def collect_rows(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a DataFrame's rows as plain dictionaries."""
    return df.toArrow().to_pylist()


def group_rows(rows: Iterable[Any], *keys: Hashable) -> dict[Any, list[Any]]:
    """Group rows by a single key's value or a tuple of key values, preserving input order."""
    groups: dict[Any, list[Any]] = {}
    for row in rows:
        groups.setdefault(
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys), []
        ).append(row)
    return groups


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bytes_moved(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count the shuffle and spill bytes (``shuffled``) and output bytes (``written``) of tasks run in the block."""
    byte_counts = Counter()
    with task_metrics(spark, folder) as tasks:
        yield byte_counts
    for task in tasks:
        byte_counts["shuffled"] += (
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            + task["Disk Bytes Spilled"]
        )
        byte_counts["written"] += task["Output Metrics"]["Bytes Written"]


def count_input_rows(tasks: Iterable[Mapping[str, Any]]) -> int:
    """Return the total number of rows read from files by the tasks captured with :func:`task_metrics`."""
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict[str, Any]]]:
    """Capture metrics for tasks run in the block. The yielded list is populated from an event log on exit."""
    sc, jvm, tasks = spark._jsc.sc(), spark._jvm, []
    event_log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        event_log_conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "tasks").read_bytes().splitlines():
        if task := json.loads(line).get("Task Metrics"):
            tasks.append(task)


def query(data_dir: str, sql: str) -> list[dict[str, Any]]:
    """Run a DuckDB SQL query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: list[dict[str, Any]], expected: list[dict[str, Any]]
) -> None:
    """Assert that rows match in any order, comparing floats with a 1e-9 tolerance and JSON columns after parsing."""

    def normalize_rows(rows: list[dict[str, Any]]) -> list[dict[str, Any]]:
        parsed_rows = [
            {
                name: (
                    json.loads(value, object_pairs_hook=list)
                    if name in _JSON_COLUMNS
                    else value
                )
                for name, value in row
            }
            for row in map(dict.items, rows)
        ]
        return sorted(
            parsed_rows, key=lambda row: [_to_sort_key(value) for value in row.values()]
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        normalize_rows(actual), normalize_rows(expected)
    ):
        assert list(actual_row) == list(expected_row)
        assert actual_row == expected_row or actual_row == {
            name: _approx_if_float(value) for name, value in expected_row.items()
        }


def _to_sort_key(value: Any) -> str:
    if hasattr(value, "timestamp"):
        return repr(value.timestamp())
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _approx_if_float(value: Any) -> Any:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def assert_frequencies(
    values: Iterable[Hashable], probabilities: Mapping[Hashable, float]
) -> None:
    """Assert that only the listed values occur, each within about six standard deviations of its expected count."""
    counts = Counter(values)
    assert counts.keys() <= probabilities.keys()
    for value, probability in probabilities.items():
        expected = probability * counts.total()
        assert abs(counts[value] - expected) <= 6 * math.sqrt(expected) + 6, value


def assert_uniform(values: Iterable[Hashable], domain: Iterable[Hashable]) -> None:
    """Assert that values are approximately uniformly distributed over ``domain``, with none outside it."""
    domain_values = list(domain)
    assert_frequencies(values, dict.fromkeys(domain_values, 1 / len(domain_values)))
