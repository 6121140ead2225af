"""Line-level deduplication across documents, backed by LSM-style sorted runs of line hashes.

Uses only built-in Spark functions; no Python UDFs.
"""

import re
import string
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.quoting import literal
from clickloom.llm.documents import (
    DOC_KEY,
    join_results,
    key_columns,
    bind_once,
    unpack_rows,
    pack_rows,
    text_or_empty,
)
from clickloom.operators.skew import skew_join
from clickloom.session import get_task_count
from clickloom.sources.files import escape_glob, list_paths, load_or_compute
from clickloom.sources.workspace import materialize, new_scratch_path

# Lines are identified by a 128-bit hash of their normalized text, stored as two 64-bit columns.
HASH_COLUMNS = ["high", "low"]

_RUN_SCHEMA = "high bigint, low bigint, docs bigint"
_GLOB_PATHS_OPTION = "__globPaths__"
_COMMITTED_RUN_PATTERN = re.compile(
    r"(.*/level-(\d+)/batches-(\d+)-(\d+)-buckets-(\d+)-\w+)/_SUCCESS"
)


class SortedRun(NamedTuple):
    """A persisted table of line hashes and their document counts, covering batches ``first`` to ``last``."""

    path: str
    level: int
    first: int
    last: int
    buckets: int


@dataclass(frozen=True)
class LineCountStore:
    """Incremental document counts per line, persisted in ``folder`` as levels of sorted runs.

    Each batch of new documents adds a run to level 0, and every ``fanout`` runs in a level are compacted into one
    run in the next, so the number of runs is logarithmic in the number of batches. Runs are bucketed and sorted
    by hash, which lets Spark merge and join them without a shuffle. A run is live from when it is committed
    until a compacted run supersedes it. Nothing is deleted, and all state is stored in the folder.

    :param min_docs: number of documents a line must appear in to be frequent. Counting stops once a line reaches
        this threshold, so the folder cannot be reopened with a different value.
    """

    spark: SparkSession
    folder: str
    min_docs: int = 10
    fanout: int = 3

    def __post_init__(self) -> None:
        stored_min_docs = load_or_compute(
            self.spark, f"{self.folder}/min_docs.json", lambda: self.min_docs
        )
        if stored_min_docs != self.min_docs:
            raise ValueError(
                f"the runs in {self.folder} were counted with min_docs={stored_min_docs}; use a new folder"
            )

    def live_runs(self) -> list[SortedRun]:
        """Return the committed runs that together cover each batch exactly once, oldest first."""
        success_markers = list_paths(
            self.spark, f"{escape_glob(self.folder)}/level-*/batches-*/_SUCCESS"
        )
        committed = (
            _COMMITTED_RUN_PATTERN.fullmatch(marker).groups()
            for marker in success_markers
        )
        live: list[SortedRun] = []
        for run in sorted(
            (SortedRun(path, *map(int, fields)) for path, *fields in committed),
            key=_run_sort_key,
        ):
            if not live or run.first > live[-1].last:
                live.append(run)
        return live

    def add(self, batch_id: int, lines_df: DataFrame) -> None:
        """Count a batch of new documents, given as :func:`hash_lines` output, and compact any full levels.

        Batch IDs must be increasing. Already added batches are skipped, so a failed job is safe to retry.
        """
        runs = self.live_runs()
        if not runs or batch_id > runs[-1].last:
            buckets = runs[0].buckets if runs else get_task_count(self.spark)
            counts_df = lines_df.groupBy(*HASH_COLUMNS).agg(
                F.count_distinct(*DOC_KEY).alias("docs")
            )
            for run in runs:
                frequent_df = self._read(run).filter(F.col("docs") >= self.min_docs)
                counts_df = counts_df.join(
                    frequent_df.hint("merge"), HASH_COLUMNS, "left_anti"
                )
            self._write(
                counts_df.repartition(buckets, *HASH_COLUMNS),
                0,
                batch_id,
                batch_id,
                buckets,
            )
        self._compact()

    def frequent(self) -> DataFrame:
        """Return the hashes of lines that appear in at least ``min_docs`` documents."""
        return (
            self._merged(self.live_runs())
            .filter(F.col("docs") >= self.min_docs)
            .select(*HASH_COLUMNS)
        )

    def clean(self, batch_id: int, docs: DataFrame) -> DataFrame:
        """Add a batch of new documents and return its rows with the currently frequent lines removed.

        Suitable for ``foreachBatch``: a replayed batch is counted once and produces the same output. Lines that
        become frequent later stay in earlier batches. See :func:`with_frequent_lines_removed` for edge cases.
        """
        lines_df = hash_lines(docs)
        self.add(batch_id, lines_df)
        return unpack_rows(
            drop_lines(pack_rows(docs, "doc_id", "text"), lines_df, self.frequent()),
            text="kept_text",
        )

    def _compact(self) -> None:
        while True:
            runs = self.live_runs()
            level_runs = [run for run in runs if run.level == runs[-1].level]
            if len(level_runs) < max(2, self.fanout):
                return
            self._write(
                self._merged(level_runs),
                level_runs[0].level + 1,
                level_runs[0].first,
                level_runs[-1].last,
                level_runs[0].buckets,
            )

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        """Merge runs from newest to oldest, so that only the smaller side of each join is ever shuffled."""
        if not runs:
            return self.spark.range(0).selectExpr(
                "id as high", "id as low", "id as docs"
            )
        return reduce(_merge_counts, map(self._read, reversed(runs)))

    def _write(
        self,
        counts_df: DataFrame,
        level: int,
        first_batch: int,
        last_batch: int,
        buckets: int,
    ) -> None:
        path = f"{self.folder}/level-{level}/batches-{first_batch}-{last_batch}-buckets-{buckets}-{uuid4().hex}"
        with self._table_name() as table_name:
            writer = (
                counts_df.write.format("parquet")
                .option("path", path)
                .option(_GLOB_PATHS_OPTION, False)
            )
            writer.bucketBy(buckets, *HASH_COLUMNS).sortBy(*HASH_COLUMNS).saveAsTable(
                table_name
            )

    def _read(self, run: SortedRun) -> DataFrame:
        with self._table_name() as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet OPTIONS ({_GLOB_PATHS_OPTION} false)
                CLUSTERED BY (high, low) SORTED BY (high, low) INTO {run.buckets} BUCKETS
                LOCATION {literal(run.path)}"""
            )
            return self.spark.table(table_name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for a short-lived external table, since Spark only supports bucketing via the catalog."""
        table_name = f"line_run_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _merge_counts(newer: DataFrame, older: DataFrame) -> DataFrame:
    # Avoid union + groupBy: Spark 4.1 relies on the bucketing of a union's inputs, but may then scan them unbucketed.
    joined_df = newer.withColumnRenamed("docs", "newer_docs").join(
        older.hint("merge"), HASH_COLUMNS, "full"
    )
    return joined_df.selectExpr(
        *HASH_COLUMNS, "coalesce(newer_docs, 0) + coalesce(docs, 0) as docs"
    )


def _run_sort_key(run: SortedRun) -> tuple[int, int]:
    return run.first, -run.last


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its document key, zero-based ``line_no`` and hash.

    Lines are normalized before hashing by trimming ASCII whitespace and lowercasing ASCII letters.
    """
    split_df = docs.select(*key_columns(), _split_lines().alias("lines"))
    lines_df = split_df.select(
        *DOC_KEY, F.posexplode_outer("lines").alias("line_no", "line")
    )
    trimmed = F.btrim("line", F.lit(string.whitespace))
    # The explode blocks predicate pushdown, which would otherwise compute the key twice.
    line_key = F.explode(
        F.array(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    )
    keyed_df = lines_df.select(*DOC_KEY, "line_no", line_key.alias("key")).filter(
        "key <> ''"
    )
    return keyed_df.select(
        *DOC_KEY,
        "line_no",
        F.xxhash64("key").alias("high"),
        F.xxhash64(F.lit(1), "key").alias("low"),
    )


def drop_lines(
    docs: DataFrame, lines_df: DataFrame, drop_hashes_df: DataFrame
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, given the documents' hashed lines and the hashes to drop."""
    matched_df = skew_join(
        lines_df,
        drop_hashes_df,
        HASH_COLUMNS,
        spread_by=[*DOC_KEY, "line_no"],
        how="left_semi",
    )
    joined_df = join_results(
        docs,
        matched_df.groupBy(*DOC_KEY).agg(F.collect_set("line_no").alias("n_dropped")),
    )
    dropped_indices = F.col("n_dropped")

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    cleaned_df = joined_df.withColumn(
        "kept_text",
        F.when(dropped_indices.isNull(), text_or_empty()).otherwise(
            bind_once(_split_lines(), join_kept_lines)
        ),
    )
    counts = {
        "n_lines": F.size(_split_lines()),
        "n_dropped": F.coalesce(F.array_size(dropped_indices), F.lit(0)),
    }
    return cleaned_df.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )


def with_frequent_lines_removed(
    docs: DataFrame, min_docs: int = 10, num_batches: int = 4
) -> DataFrame:
    """Add line counts and ``kept_text``, the text without lines that appear in at least ``min_docs`` documents.

    The corpus is hash-partitioned into ``num_batches`` batches that are added sequentially to a new
    :class:`LineCountStore`, which bounds the size of each shuffle. The batch count does not affect the result.

    A null or empty text counts as one empty line, and blank lines are always kept. Rows with the same ID and text
    count as one document, and a null ID is treated as a regular value. A text becomes empty if all its lines are
    dropped. Input columns with the same name as an output column are overwritten. Empty input gives empty output.
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(spark, "lines")
    batched_df = hash_lines(docs).withColumn(
        "batch", F.pmod(F.xxhash64(*DOC_KEY), F.lit(num_batches))
    )
    batched_df.write.partitionBy("batch").parquet(f"{scratch_path}/hashes")
    lines_df = spark.read.schema(batched_df.schema).parquet(
        f"{escape_glob(scratch_path)}/hashes"
    )

    store = LineCountStore(spark, f"{scratch_path}/runs", min_docs)
    for batch_id in range(num_batches):
        store.add(batch_id, lines_df.filter(F.col("batch") == batch_id))
    return drop_lines(docs, lines_df, materialize(store.frequent(), "frequent-lines"))


def remove_frequent_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Return all rows with only ``text`` changed, as cleaned by :func:`with_frequent_lines_removed`."""
    return unpack_rows(
        with_frequent_lines_removed(pack_rows(docs, "doc_id", "text"), min_docs),
        text="kept_text",
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")
