"""Generate synthetic nested events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.draws import DEFAULT_SEED
from clickloom.operators.columns import with_random_columns, with_interval
from clickloom.operators.expand import (
    expand_navigations,
    expand_plans,
    expand_sessions,
    with_preset,
)
from clickloom.operators.shape import get_flat_mapping, nest_columns
from clickloom.session import get_task_count
from clickloom.vocabulary import RECIPES, WIDE, TrafficPreset

# Keys that identify and order generated events. They are top-level columns and never part of the body.
EVENT_KEYS = ("user_no", "session_no", "nav_no")
PLAN_KEYS = ("plan_id", "nav_no")

# Columns required to generate events from a planned session.
REQUIRED_PLAN_COLUMNS = ("user_no", "session_id", "base_time")

_PER_EVENT_RECIPES = {
    name: recipe
    for name, recipe in RECIPES.items()
    if name not in ("session_id", "gh_type")
}


def generate_events(
    users_df: DataFrame,
    preset: TrafficPreset,
    base_time: int,
    seed: int = DEFAULT_SEED,
    *,
    by_name: Sequence[TrafficPreset] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Generate sessions of events for every ``user_no``, returning the event keys and a ``body``.

    Every session starts at ``base_time``, in epoch seconds. A user whose ``preset`` column matches a preset in
    ``by_name`` uses it instead of the default. Only the users are shuffled: the result has ``tasks`` partitions,
    partitioned by user and sorted by the event keys, ready to be sent.
    """
    partitioned_df = with_preset(users_df, preset, by_name).repartition(
        tasks or get_task_count(users_df.sparkSession), "user_no"
    )
    navigations_df = expand_navigations(
        expand_sessions(partitioned_df, seed), seed
    ).sortWithinPartitions(*EVENT_KEYS)
    return _synthesize(
        navigations_df.withColumn("base_time", F.lit(base_time).cast("long")),
        EVENT_KEYS,
        seed,
    )


def generate_planned_events(
    validated_plans_df: DataFrame, screens: int = WIDE.screens, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate events for planned sessions, each of which specifies its user, session id, start time and bounds."""
    return _synthesize(
        expand_plans(validated_plans_df, seed).withColumn("screens", F.lit(screens)),
        PLAN_KEYS,
        seed,
    )


def _synthesize(navigations_df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    timestamped_df = with_interval(navigations_df, F.col("base_time"), F.col("nav_no"))
    return nest_columns(
        with_random_columns(timestamped_df, _PER_EVENT_RECIPES, keys, seed),
        get_flat_mapping(),
        keep=keys,
    )
