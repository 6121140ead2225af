"""Skew-tolerant lag, lead and running totals over ordered groups of any size.

A standard window processes each group in a single task, so it is used only for non-skewed groups. Skewed groups
are range-partitioned and scanned in parallel, then corrected with boundary rows and totals from the other ranges.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.skew import find_skewed_keys
from clickloom.session import get_task_count
from clickloom.sources.workspace import materialize

_RANGE = "_range"


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    running: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add lag, lead and running total columns, partitioned by ``keys`` and sorted ascending by ``order_by``.

    Rows are deduplicated on ``keys`` and ``order_by``.

    :param previous: maps output columns to the column to read from the previous row; null for the first row.
    :param following: maps output columns to the column to read from the next row; null for the last row.
    :param running: maps output columns to an integer expression to sum from the first row to the current row.
    """
    running_exprs = {
        name: F.coalesce(expr.cast("long"), F.lit(0))
        for name, expr in (running or {}).items()
    }
    scan = _OrderedScan(
        list(keys), list(order_by), previous or {}, following or {}, running_exprs
    )
    skewed_keys = find_skewed_keys(df, keys)
    result_df = scan.whole_groups(df.filter(~skewed_keys.holds_row))
    if skewed_keys:
        result_df = result_df.unionByName(
            scan.range_by_range(df.filter(skewed_keys.holds_row))
        )
    return result_df


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Add a zero-based row index per group, sorted ascending by ``order_by``. Duplicate rows are dropped."""
    return with_window_columns(
        df, keys, order_by, running={index_col: F.lit(1)}
    ).withColumn(index_col, F.col(index_col) - 1)


@dataclass(frozen=True)
class _OrderedScan:
    keys: list[str]
    order: list[str]
    previous: Mapping[str, str]
    following: Mapping[str, str]
    running: Mapping[str, Column]

    def whole_groups(self, df: DataFrame) -> DataFrame:
        """Scan groups that fit in one task, duplicates included. Deduplication and the window share one shuffle."""
        return self._within(
            df.repartition(*self.keys).dropDuplicates(self.keys + self.order), self.keys
        )

    def range_by_range(self, df: DataFrame) -> DataFrame:
        """Scan skewed groups by range-partitioning them across tasks."""
        ranged_df = (
            df.dropDuplicates(self.keys + self.order)
            .repartitionByRange(
                get_task_count(df.sparkSession), *self.keys, *self.order
            )
            .withColumn(
                _RANGE, F.struct(*self.keys, F.spark_partition_id().alias("_number"))
            )
        )
        # Range bounds are sampled, so materialize to ensure both sides of the join see the same ranges.
        ranged_df = materialize(ranged_df, "ranges")
        # Safe to broadcast: ranges are contiguous, so their count is at most tasks plus skewed groups.
        joined_df = self._within(ranged_df, [_RANGE]).join(
            F.broadcast(self._surroundings(ranged_df)), _RANGE
        )
        sort_key = F.struct(*self.order)
        corrected_cols = {
            name: F.col(name) + F.col(f"_carried_{name}") for name in self.running
        }
        for offset_cols, boundary_col, adjacent_col in (
            (self.previous, "_first", "_before"),
            (self.following, "_last", "_after"),
        ):
            for name, source in offset_cols.items():
                corrected_cols[name] = F.when(
                    sort_key == F.col(boundary_col), F.col(adjacent_col)[source]
                ).otherwise(F.col(name))
        return joined_df.withColumns(corrected_cols).select(
            *df.columns, *corrected_cols
        )

    def _within(self, df: DataFrame, partition_cols: list[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {name: F.lag(source).over(window) for name, source in self.previous.items()}
            | {
                name: F.lead(source).over(window)
                for name, source in self.following.items()
            }
            | {
                name: F.sum(expr).over(cumulative_window)
                for name, expr in self.running.items()
            }
        )

    def _surroundings(self, ranged_df: DataFrame) -> DataFrame:
        """Return each range's first and last sort key, its adjacent rows and the totals of the preceding ranges."""
        sort_key = F.struct(*self.order)
        values = F.struct(
            *dict.fromkeys(
                [*self.order, *self.previous.values(), *self.following.values()]
            )
        )
        range_stats_df = ranged_df.groupBy(_RANGE).agg(
            F.min(sort_key).alias("_first"),
            F.max(sort_key).alias("_last"),
            F.min_by(values, sort_key).alias("_head"),
            F.max_by(values, sort_key).alias("_tail"),
            *(F.sum(expr).alias(name) for name, expr in self.running.items()),
        )
        window = Window.partitionBy(*(F.col(_RANGE)[key] for key in self.keys)).orderBy(
            _RANGE
        )
        return range_stats_df.select(
            _RANGE,
            "_first",
            "_last",
            F.lag("_tail").over(window).alias("_before"),
            F.lead("_head").over(window).alias("_after"),
            *(
                (F.sum(name).over(window) - F.col(name)).alias(f"_carried_{name}")
                for name in self.running
            ),
        )
