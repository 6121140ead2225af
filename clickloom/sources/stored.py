"""Output tables with atomic commits, on any file system that Spark can write to.

Each write goes to a new commit directory and becomes visible only once Spark writes its ``_SUCCESS`` marker.
A failed job therefore leaves the table unchanged, and writes with an explicit commit number are idempotent.
Superseded commits are ignored on read but never deleted. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.session import create_local_dataframe
from clickloom.sources.files import escape_glob, list_paths

_SUCCESS_MARKER_CONFIG = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_APPEND, _REPLACE = "append", "replace"


class Commit(NamedTuple):
    """Metadata for a completed write."""

    number: int
    replaces: bool
    path: str


class StoredTable:
    """A table made up of the commits in ``folder``, starting from the most recent overwrite."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.file_format = file_format
        self.compression = compression

    def commits(self, number: int | None = None) -> list[Commit]:
        """List completed commits in order, optionally filtered to one commit ``number``."""
        prefix = "" if number is None else f"{number:010d}-"
        commits_by_number = {}
        for marker in list_paths(
            self.spark, f"{escape_glob(self.folder)}/commit={prefix}*/_SUCCESS"
        ):
            path = marker.rpartition("/")[0]
            padded_number, mode, _ = path.rpartition("commit=")[2].split("-")
            commits_by_number.setdefault(
                padded_number, Commit(int(padded_number), mode == _REPLACE, path)
            )
        return sorted(commits_by_number.values())

    def live_commits(self) -> list[Commit]:
        """List the commits in the current snapshot. Any other subdirectory is safe to delete."""
        commits = self.commits()
        start = max(
            (index for index, commit in enumerate(commits) if commit.replaces),
            default=0,
        )
        return commits[start:]

    def next_number(self) -> int:
        """Return the commit number that the next write uses by default."""
        return max((commit.number for commit in self.commits()), default=-1) + 1

    def append(
        self, df: DataFrame, number: int | None = None, partition_by: Sequence[str] = ()
    ) -> bool:
        """Append ``df``. If commit ``number`` already exists, return ``False`` without evaluating ``df``."""
        return self._write(df, number, _APPEND, partition_by)

    def replace(
        self, df: DataFrame, number: int | None = None, partition_by: Sequence[str] = ()
    ) -> bool:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write(df, number, _REPLACE, partition_by)

    def read(self, number: int | None = None) -> DataFrame:
        """Read the current snapshot, or only commit ``number``. Later writes do not affect the result."""
        commits = self.live_commits() if number is None else self.commits(number)
        return self.read_paths([commit.path for commit in commits])

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the given commit or partition directories of the table."""
        if not paths and self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        patterns = list(map(escape_glob, paths))
        return self.spark.read.load(
            patterns, self.file_format, self.schema, basePath=self.folder
        ).drop("commit")

    def _write(
        self, df: DataFrame, number: int | None, mode: str, partition_by: Sequence[str]
    ) -> bool:
        self.schema = self.schema or df.schema
        if number is None:
            number = self.next_number()
        elif self.commits(number):
            return False
        writer = df.write.format(self.file_format).option(_SUCCESS_MARKER_CONFIG, True)
        if self.compression:
            writer = writer.option("compression", self.compression)
        writer.partitionBy(*partition_by).save(
            f"{self.folder}/commit={number:010d}-{mode}-{uuid4().hex[:12]}"
        )
        if not self.commits(number):
            raise OSError(
                f"commit {number} was written to {self.folder} but cannot be found there"
            )
        return True


def overwrite_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, folder)
    table.replace(df)
    return table.read()


class UpsertTable:
    """A merge-on-read table with one row per key, whose upsert cost scales with the changes, not the table size.

    ``combine`` reduces rows to one per key and must accept its own output. A merge writes only the combined
    delta, a read combines the stored deltas, and every ``compact_every``-th merge compacts the whole table
    to keep reads cheap.
    """

    def __init__(
        self,
        table: StoredTable,
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ) -> None:
        self.stored = table
        self.combine = combine
        self.compact_every = compact_every

    def merge(self, changes_df: DataFrame, number: int | None = None) -> bool:
        """Upsert ``changes_df``. Return ``False`` if commit ``number`` already exists."""
        number = self.stored.next_number() if number is None else number
        if number % self.compact_every == 0 and self.stored.commits():
            return self.stored.replace(
                self.combine(changes_df.unionByName(self.stored.read())), number
            )
        return self.stored.append(self.combine(changes_df), number)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        commits = self.stored.live_commits()
        df = self.stored.read_paths([commit.path for commit in commits])
        return df if len(commits) <= 1 else self.combine(df)


class QuarantineSplit(NamedTuple):
    """All written rows, along with their accepted and quarantined partitions."""

    rows: DataFrame
    accepted: DataFrame
    quarantined: DataFrame


def write_with_quarantine(
    df: DataFrame, is_valid: Column, folder: str
) -> QuarantineSplit:
    """Write ``df`` in one pass, partitioned into accepted rows that satisfy ``is_valid`` and quarantined rows."""
    table = StoredTable(df.sparkSession, folder)
    labeled_df = df.withColumn(
        "disposition", F.when(is_valid, "accepted").otherwise("quarantined")
    )
    table.replace(labeled_df, partition_by=["disposition"])
    stored_df = table.read()
    partitions = (
        stored_df.filter(F.col("disposition") == name).drop("disposition")
        for name in ("accepted", "quarantined")
    )
    return QuarantineSplit(stored_df.drop("disposition"), *partitions)
