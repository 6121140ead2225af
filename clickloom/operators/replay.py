"""Sample or replicate recorded sessions to scale traffic for replay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.draws import DEFAULT_SEED, Bernoulli
from clickloom.functions.nesting import leaf, leaf_path, replace_leaves
from clickloom.operators.columns import with_random_columns
from clickloom.operators.sessions import SESSION_KEYS, START, get_session_steps
from clickloom.operators.shape import filter_not_null
from clickloom.operators.skew import skew_join
from clickloom.schema import TIME_LEAVES
from clickloom.vocabulary import RECIPES


def sample_whole_sessions(
    events: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the deduplicated events of a random ``fraction`` of the sessions.

    Selection depends only on the seed, the user and the session ID, so the filter runs before any shuffle.
    """
    session_events = filter_not_null(
        events.withColumn("session_id", leaf("session_id")), *SESSION_KEYS
    )
    sampled = with_random_columns(
        session_events, {"is_kept": Bernoulli(fraction)}, SESSION_KEYS, seed
    ).filter("is_kept")
    return sampled.drop("is_kept").dropDuplicates(["event_no"])


def replicate_sessions(
    events: DataFrame, copies: int, base_time: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replicate every session ``copies`` times with new IDs, starting each copy at epoch second ``base_time``.

    All timestamps of an event are shifted by the same offset, which preserves durations and ages. The result
    contains the original ``event_no`` and ``user_no``, a 1-based ``copy_no``, and the updated ``body``.
    """
    if copies < 1:
        raise ValueError(f"cannot make {copies} copies")
    steps = get_session_steps(events).distinct()
    offsets = steps.groupBy(*SESSION_KEYS).agg(
        (base_time - F.min(START)).alias("shift")
    )
    # Compute offsets from the key columns alone, so event bodies are shuffled only once and without skew.
    event_offsets = skew_join(steps, offsets, SESSION_KEYS, spread_by=["event_no"])
    originals = (
        events.select("event_no", "body")
        .dropDuplicates(["event_no"])
        .join(event_offsets.hint("merge"), "event_no")
    )
    replicas = originals.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), F.lit(copies)))
    )
    replicas = with_random_columns(
        replicas,
        {"new_session_id": RECIPES["session_id"]},
        [*SESSION_KEYS, "copy_no"],
        seed,
    )
    replicas = with_random_columns(
        replicas, {"new_event_id": RECIPES["event_id"]}, ["event_no", "copy_no"], seed
    )
    replacements = {name: f"{leaf_path(name)} + shift" for name in TIME_LEAVES}
    replacements |= {"session_id": "new_session_id", "event_id": "new_event_id"}
    return replicas.select(
        "event_no", "copy_no", "user_no", replace_leaves(replacements).alias("body")
    )
