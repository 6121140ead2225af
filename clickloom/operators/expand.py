"""One-to-many expansion: numbers to labels, users to sessions, sessions to navigations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.draws import DEFAULT_SEED, UniformInteger
from clickloom.functions.logic import describe_missing_columns
from clickloom.operators.columns import with_random_columns
from clickloom.session import get_task_count
from clickloom.vocabulary import (
    MAX_EVENTS,
    MIN_EVENTS,
    USER_LABEL_SQL,
    TrafficPreset,
    get_recipes,
)

_PRESET_COLUMNS = (
    "min_sessions",
    "max_sessions",
    "min_events",
    "max_events",
    "screens",
)
_BLOCK_ROWS = 4096


def build_label_table(spark: SparkSession, size: int, prefix: str) -> DataFrame:
    """Build a dimension table with ``label_no`` from 1 to ``size`` and ``label``, the prefix plus that number."""
    if size < 0:
        raise ValueError(f"a table cannot have {size} rows")
    numbers_df = spark.range(1, size + 1).toDF("label_no")
    return numbers_df.withColumn("label", F.concat(F.lit(prefix), "label_no"))


def _explode_range(start: Column, stop: Column) -> Column:
    """Explode ``[start, stop)`` into rows. The guard stops ``sequence`` from counting down on an empty range."""
    return F.explode(F.when(start < stop, F.sequence(start.cast("long"), stop - 1)))


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, keys: Sequence[str]
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, adding a zero-based ``index_col``.

    The repeats are first split into blocks and repartitioned, so a very large count does not skew a single task.
    """
    blocks_df = df.withColumn(
        "_block", _explode_range(F.lit(0), F.ceil(F.col(count_col) / _BLOCK_ROWS))
    )
    block_start = F.col("_block") * _BLOCK_ROWS
    return (
        blocks_df.repartition(get_task_count(df.sparkSession), *keys, "_block")
        .withColumn(
            index_col,
            _explode_range(
                block_start, F.least(block_start + _BLOCK_ROWS, F.col(count_col))
            ),
        )
        .drop("_block")
    )


def with_preset(
    users_df: DataFrame, default: TrafficPreset, by_name: Sequence[TrafficPreset] = ()
) -> DataFrame:
    """Add each user's bounds from the ``by_name`` preset matching its ``preset`` column, or else from ``default``."""

    def resolve_setting(field: str) -> Column:
        overrides = (
            F.when(F.col("preset") == preset.name, getattr(preset, field))
            for preset in by_name
        )
        return F.coalesce(*overrides, F.lit(getattr(default, field)))

    return users_df.withColumns(
        {field: resolve_setting(field) for field in _PRESET_COLUMNS}
    )


def expand_sessions(users_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Expand each user from :func:`with_preset` into a uniform random number of sessions, each with a number and id."""
    counts_df = with_random_columns(
        users_df,
        {"_sessions": UniformInteger("min_sessions", "max_sessions")},
        ["user_no"],
        seed,
    )
    sessions_df = counts_df.select(
        *users_df.columns,
        _explode_range(F.lit(0), F.col("_sessions")).alias("session_no"),
    )
    labelled_df = sessions_df.withColumn("user_label", F.expr(USER_LABEL_SQL))
    return with_random_columns(
        labelled_df, get_recipes("session_id"), ["user_no", "session_no"], seed
    )


def expand_navigations(sessions_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Expand each session from :func:`expand_sessions` into a uniform random number of navigations, with no shuffle."""
    counts_df = _with_event_count(sessions_df, ["user_no", "session_no"], seed)
    return counts_df.select(
        *sessions_df.columns, _explode_range(F.lit(0), F.col("_events")).alias("nav_no")
    )


def validate_plans(plans_df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Fill in default bounds and add ``reason``: the plan's validation error, or null if it is valid."""
    filled_df = plans_df.fillna({"min_events": MIN_EVENTS, "max_events": MAX_EVENTS})
    reason = (
        F.when(F.col("min_events") < 0, "negative min_events")
        .when(F.col("min_events") > F.col("max_events"), "min_events above max_events")
        .otherwise(describe_missing_columns(required))
    )
    return filled_df.withColumn("reason", reason)


def expand_plans(validated_plans_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Expand each valid plan from :func:`validate_plans` into a uniform random number of navigations, however large."""
    valid_df = validated_plans_df.filter(F.isnull("reason")).drop("reason")
    return repeat_rows(
        _with_event_count(valid_df, ["plan_id"], seed), "_events", "nav_no", ["plan_id"]
    ).drop("_events")


def _with_event_count(
    sessions_df: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    return with_random_columns(
        sessions_df, {"_events": UniformInteger("min_events", "max_events")}, keys, seed
    )
