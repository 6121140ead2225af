"""Random walks of any length over a Markov chain of any size.

The chain is a transition table, and each step is sampled from it with a join. A join advances only one step, so a chain
small enough for Spark to broadcast is shipped to the tasks in a UDF instead. Both strategies produce identical walks.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.skew import is_broadcastable, skew_join
from clickloom.operators.weighted import WeightedSampler
from clickloom.session import ship_library_with_tasks
from clickloom.sources.files import escape_glob
from clickloom.sources.workspace import interim_tables, materialize, new_scratch_path

# Every walk starts in this state, and returns to it from any state with no observed outgoing transitions.
ENTRY_STATE = 0

# Walks are written in segments to bound row size and query plan size. Each segment resumes where the previous one ended.
_HELD_LEG_STEPS, _JOINED_LEG_STEPS = 1024, 8

# ``onward`` is the state from which the next transition is sampled.
_TRANSITION_COLUMNS = ("source", "target", "onward")
_PATH_TYPE = "array<struct<source: bigint, target: bigint, onward: bigint>>"

# Adds a ``_path`` from ``source`` with one transition per random value in ``_lucks``. The int is the maximum path length.
_SegmentWalker = Callable[[DataFrame, int], DataFrame]


def simulate_markov_chain(
    walks: DataFrame, length_col: str, step_col: str, transitions: DataFrame, bits: str
) -> DataFrame:
    """Simulate a walk of ``length_col`` steps for each row, seeded by the SQL expression ``bits``.

    ``transitions`` has ``source`` and ``target`` states and a ``count``; counts for the same pair are summed. Returns
    one row per step with its ``source``, its ``target`` and its zero-based index in ``step_col``.
    """
    spark = walks.sparkSession
    chain = _aggregate_transitions(transitions)
    use_udf = is_broadcastable(chain)
    walk_segment, segment_length = (
        (_make_udf_walker(chain), _HELD_LEG_STEPS)
        if use_udf
        else (_make_join_walker(chain), _JOINED_LEG_STEPS)
    )
    step_indices = (
        f"sequence(_first, least(_first + {segment_length}, {length_col}) - 1)"
    )
    random_values = F.expr(
        f"transform({step_indices}, _step -> xxhash64({bits}, _step))"
    )
    scratch_dir = new_scratch_path(spark, "legs")
    with interim_tables(spark, "walks") as persist:
        walk_states = persist(walks).withColumn(
            "source", F.lit(ENTRY_STATE).cast("long")
        )
        max_length = walk_states.agg(F.greatest(F.max(length_col), F.lit(1))).first()[0]
        for first_step in range(0, max_length, segment_length):
            active_walks = walk_states.filter(
                F.col(length_col) > first_step
            ).withColumn("_first", F.lit(first_step).cast("long"))
            paths = walk_segment(
                active_walks.withColumn("_lucks", random_values),
                min(segment_length, max_length - first_step),
            )
            segment = paths.select(*walks.columns, "_first", "_path")
            segment.write.parquet(f"{scratch_dir}/{first_step}")
            stored_segment = spark.read.schema(segment.schema).parquet(
                escape_glob(f"{scratch_dir}/{first_step}")
            )
            walk_states = stored_segment.select(
                *walks.columns, F.element_at("_path", -1)["onward"].alias("source")
            )
    segments = spark.read.schema(segment.schema).parquet(
        f"{escape_glob(scratch_dir)}/*"
    )
    steps = segments.select(
        *walks.columns, "_first", F.posexplode("_path").alias("_place", "_move")
    )
    return steps.select(
        *walks.columns,
        F.expr("_first + _place").alias(step_col),
        "_move.source",
        "_move.target",
    )


def _aggregate_transitions(transitions: DataFrame) -> DataFrame:
    """Return one row per ``source`` and ``target``, with the total ``count`` and the next state ``onward``."""
    pair_counts = transitions.groupBy("source", "target").agg(
        F.sum("count").alias("count")
    )
    source_states = transitions.selectExpr(
        "source as target", "source as onward"
    ).distinct()
    joined = skew_join(
        pair_counts,
        source_states,
        ["target"],
        spread_by=["source"],
        how="left",
        sized_by=transitions,
    )
    return materialize(
        joined.withColumn("onward", F.coalesce("onward", F.lit(ENTRY_STATE))), "chain"
    )


def _make_join_walker(chain: DataFrame) -> _SegmentWalker:
    sampler = WeightedSampler(
        chain, given=["source"], outcome=["target", "onward"], weight="count"
    )

    def walk_segment(active_walks: DataFrame, num_steps: int) -> DataFrame:
        paths = active_walks.withColumn("_path", F.array().cast(_PATH_TYPE))
        step_updates = {
            "_path": F.array_append("_path", F.struct(*_TRANSITION_COLUMNS)),
            "source": F.col("onward"),
        }
        for step in range(num_steps):
            # Finished walks keep sampling so that the query plan stays linear.
            sampled = sampler.draw(paths, f"_lucks[{step} % size(_lucks)]")
            paths = sampled.withColumns(step_updates).drop("target", "onward")
        return paths.withColumn("_path", F.slice("_path", 1, F.size("_lucks")))

    return walk_segment


def _make_udf_walker(chain: DataFrame) -> _SegmentWalker:
    ship_library_with_tasks()
    chain_table = (
        chain.select(*_TRANSITION_COLUMNS, "count")
        .toArrow()
        .sort_by([("source", "ascending"), ("target", "ascending")])
    )
    sources, targets, next_states, counts = (
        column.to_numpy() for column in chain_table.columns
    )
    cumulative_counts = np.append(0, np.cumsum(counts))

    @F.arrow_udf(_PATH_TYPE)
    def sample_paths(start_states: pa.Array, random_values: pa.Array) -> pa.Array:
        lengths = random_values.value_lengths().to_numpy()
        draws = random_values.flatten().to_numpy()
        offsets = np.append(0, np.cumsum(lengths))
        sampled_idx = np.zeros(len(draws), np.int64)
        for step in range(lengths.max(initial=0)):
            positions = offsets[:-1][lengths > step] + step
            states = (
                next_states[sampled_idx[positions - 1]]
                if step
                else start_states.to_numpy()
            )
            lower, upper = (
                cumulative_counts[np.searchsorted(sources, states, side)]
                for side in ("left", "right")
            )
            sampled_idx[positions] = (
                np.searchsorted(
                    cumulative_counts,
                    lower + draws[positions] % (upper - lower),
                    "right",
                )
                - 1
            )
        path = pa.StructArray.from_arrays(
            [sources[sampled_idx], targets[sampled_idx], next_states[sampled_idx]],
            _TRANSITION_COLUMNS,
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), path)

    return lambda active_walks, _: active_walks.withColumn(
        "_path", sample_paths("source", "_lucks")
    )
