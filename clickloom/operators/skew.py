"""Detect skewed keys and mitigate join skew with broadcasting or salting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.quoting import identifier, format_literals
from clickloom.session import get_task_count

# Spark session config key: groups with at most this many rows are never treated as skewed.
MIN_HEAVY_ROWS = "spark.clickloom.minHeavyGroupRows"
_DEFAULT_MIN_HEAVY_ROWS = 100_000

_SAMPLE_ROWS_AT_THRESHOLD = 1_000
_SALT = "_salt"


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(identifier, keys))})"


@dataclass(frozen=True)
class SkewedKeys:
    """The groups of ``keys`` with more than ``limit`` rows. Falsy if there are none.

    ``sizes`` maps key hashes to estimated row counts. A collision only causes a small group to be treated as skewed.
    """

    keys: Sequence[str]
    sizes: Mapping[int, int]
    limit: int

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def holds_row(self) -> Column:
        """A predicate that is true for rows with a skewed key."""
        return (
            F.expr(f"{_group_hash(self.keys)} in ({format_literals(self.sizes)})")
            if self
            else F.lit(False)
        )

    @property
    def salted_keys(self) -> list[str]:
        """The join keys for the results of :meth:`spread` and :meth:`copy`."""
        return [*self.keys, _SALT] if self else list(self.keys)

    def spread(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Salt the rows with skewed keys to distribute them across all tasks."""
        if not self:
            return df
        # Hashing the partition ID spreads even exact duplicates, and is stable across task retries.
        return df.withColumn(
            _SALT,
            F.pmod(F.xxhash64(*spread_by, F.spark_partition_id()), self._salts(df)),
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate the rows with skewed keys once per salt value."""
        return (
            df.withColumn(_SALT, F.explode(F.sequence(F.lit(0), self._salts(df) - 1)))
            if self
            else df
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join on the keys, salting the skewed keys in ``left`` and replicating the matching rows of ``right``."""
        return (
            self.spread(left, spread_by)
            .join(self.copy(right), self.salted_keys, how)
            .drop(_SALT)
        )

    def _salts(self, df: DataFrame) -> Column:
        return (
            F.when(self.holds_row, get_task_count(df.sparkSession))
            .otherwise(1)
            .cast("long")
        )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], count_first: bool = True
) -> SkewedKeys:
    """Find the keys with more than twice the average number of rows per task.

    Only the key columns are read, and the full table is never shuffled: sizes are estimated from a few hundred rows
    per task, much as Spark estimates range bounds. The estimates affect only partitioning, never the results.
    There are always fewer skewed keys than tasks, which bounds the data collected to the driver.

    :param count_first: whether to count the rows in a separate scan, which keeps the sample that small. Otherwise the
        row count is estimated too, sampling at the rate required by the minimum skew threshold: 1% by default.
    """
    num_tasks = get_task_count(df.sparkSession)
    total_rows = df.count() if count_first else 0
    threshold = max(
        1,
        2 * total_rows // num_tasks,
        int(df.sparkSession.conf.get(MIN_HEAVY_ROWS, str(_DEFAULT_MIN_HEAVY_ROWS))),
    )
    if count_first and total_rows <= threshold:
        return SkewedKeys(keys, {}, threshold)
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    sample = df.select(F.expr(_group_hash(keys)).alias("group")).sample(
        fraction, seed=0
    )
    sample_counts = (
        sample.groupBy("group") if count_first else sample.rollup("group")
    ).count()
    top_groups = (
        sample_counts.filter(F.col("count") > fraction * threshold)
        .orderBy(F.desc("count"))
        .limit(num_tasks)
        .collect()
    )
    sizes = {key_hash: round(count / fraction) for key_hash, count in top_groups}
    # Hashes are never null, so a null group is the rollup's grand total.
    if None in sizes:
        threshold = max(threshold, 2 * sizes.pop(None) // num_tasks)
        sizes = {key_hash: size for key_hash, size in sizes.items() if size > threshold}
    return SkewedKeys(keys, sizes, threshold)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one inner, left or semi join that handles skewed join keys in ``left``.

    If ``right`` is within the session's broadcast threshold, it is broadcast. Otherwise the skewed keys are salted
    using the ``spread_by`` columns, which should vary within a key. Adaptive query execution is not enough here,
    since it does not split a skewed join when an upstream or downstream operator shares the join's partitioning.
    If ``left`` is expensive to compute, pass a cheaper DataFrame as ``sized_by`` to estimate the key counts from.
    """
    if is_broadcastable(right):
        return left.join(F.broadcast(right), list(keys), how)
    return find_skewed_keys(left if sized_by is None else sized_by, keys).join(
        left, right, spread_by, how
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Spark applies the limit per task before the shuffle, so skewed keys are cheap."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )
