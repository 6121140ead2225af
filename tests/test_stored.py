"""Test atomic commits to stored tables and scratch storage in the session's checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from clickloom.sources.ledger import BatchLog
from clickloom.sources.stored import UpsertTable, StoredTable, write_with_quarantine
from clickloom.sources.workspace import interim_tables, materialize, get_checkpoint_dir


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_accumulates_and_replace_overwrites(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(2))
    table.append(spark.range(2, 3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 as id"))
    table.append(spark.range(1))
    assert ids(snapshot_df) == [0, 1, 2]
    assert ids(StoredTable(spark, str(tmp_path)).read()) == [0, 10, 11, 12]
    assert ids(table.read(1)) == [2]


def test_duplicate_commit_number_is_skipped_without_evaluation(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert table.append(spark.range(1), number=7)
    assert not table.append(
        spark.range(1).select(F.raise_error("computed").cast("long").alias("id")),
        number=7,
    )
    assert ids(table.read()) == [0]


def test_incomplete_write_is_invisible_and_retryable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(1))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(8).selectExpr("if(id = 7, raise_error('stop'), id) as id")
        )
    table.replace(spark.range(5, 7), number=1)
    # Simulate a writer killed just before committing: the data files exist, but the _SUCCESS marker does not.
    Path(table.commits(1)[0].path.removeprefix("file:"), "_SUCCESS").unlink()
    assert ids(table.read()) == [0]
    assert table.replace(spark.range(5, 7), number=1)
    assert ids(table.read()) == [5, 6]


def test_replace_preserves_old_commits_and_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    assert unrelated_file.exists()
    assert [commit.number for commit in table.commits()] == [0, 1]
    assert [commit.number for commit in table.live_commits()] == [1]


def test_reading_table_without_commits_requires_schema(spark, tmp_path):
    assert StoredTable(spark, f"{tmp_path}/none", "id bigint").read().collect() == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, f"{tmp_path}/none").read()


def test_compaction_preserves_rows_and_reduces_live_commits(spark, tmp_path):
    table = UpsertTable(
        StoredTable(spark, str(tmp_path)),
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        compact_every=3,
    )
    for batch_no in [0, 1, 2, 3, 3, 4, 1]:
        table.merge(spark.range(batch_no + 1).selectExpr("id", "1L as n"), batch_no)
    assert dict(table.read().collect()) == {0: 5, 1: 4, 2: 3, 3: 2, 4: 1}
    assert [commit.number for commit in table.stored.live_commits()] == [3, 4]


def test_batch_log_files_read_do_not_grow_with_history(spark, tmp_path):
    batch_log = BatchLog(StoredTable(spark, str(tmp_path / "{ledger}*")), "id")
    for batch_no in range(31):
        batch_log.stored.append(
            spark.range(10 * batch_no - 5, 10 * batch_no + 10, numPartitions=1)
        )
    assert [len(batch_log.near(batch_no).inputFiles()) for batch_no in (5, 30)] == [
        1,
        1,
    ]
    assert ids(batch_log.near(30, reach=2)) == [*range(293, 300)]
    assert ids(batch_log.between(-1, 0, before=31)) == [-1, 0]
    assert ids(batch_log.between(None, None, before=31)) == []


def test_write_with_quarantine_partitions_by_disposition(spark, tmp_path):
    result = write_with_quarantine(
        spark.range(4), F.nullif(F.col("id"), F.lit(0)) > 1, str(tmp_path)
    )
    assert (ids(result.rows), ids(result.accepted), ids(result.quarantined)) == (
        [0, 1, 2, 3],
        [2, 3],
        [0, 1],
    )
    [quarantine_dir] = tmp_path.glob("*/disposition=quarantined")
    assert ids(spark.read.parquet(str(quarantine_dir))) == [0, 1]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_cleanup_removes_only_interim_tables(spark):
    with interim_tables(spark, "test") as materialize_interim:
        interim_df = materialize_interim(spark.range(3))
        files = [Path(path.removeprefix("file:")) for path in interim_df.inputFiles()]
        materialized_df = materialize(interim_df, "test")
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert ids(materialized_df) == [0, 1, 2]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=spark_context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///scratch"
