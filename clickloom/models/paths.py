"""Fit screen transition probabilities and generate new sessions as random walks over them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.draws import DEFAULT_SEED, derive_bits, row_bits
from clickloom.operators.ordered import with_window_columns
from clickloom.operators.sessions import (
    SCREEN,
    SESSION_KEYS,
    SESSION_ORDER,
    get_session_steps,
)
from clickloom.operators.shape import filter_not_null
from clickloom.operators.weighted import WeightedSampler
from clickloom.session import get_task_count
from clickloom.vocabulary import MAX_EVENTS


def fit_transitions(events: DataFrame) -> DataFrame:
    """Fit a first-order Markov chain, returning the count (``moves``) and ``probability`` of each screen transition.

    A null ``from_screen`` marks the start of a session, and a null ``to_screen`` marks its end.
    """
    steps = with_window_columns(
        filter_not_null(get_session_steps(events, SCREEN), SCREEN),
        SESSION_KEYS,
        SESSION_ORDER,
        previous={"before": SCREEN},
        following={"after": SCREEN},
    )
    stacked = steps.selectExpr(
        f"stack(2, {SCREEN}, after, null, if(before is null, {SCREEN}, null))"
    )
    transitions = stacked.toDF("from_screen", "to_screen").filter(
        "from_screen is not null or to_screen is not null"
    )
    counts = transitions.groupBy("from_screen", "to_screen").agg(
        F.count("*").alias("moves")
    )
    return counts.withColumn(
        "probability",
        F.col("moves") / F.sum("moves").over(Window.partitionBy("from_screen")),
    )


def generate_random_walks(
    plans: DataFrame,
    transitions: DataFrame,
    max_screens: int = MAX_EVENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate an independent random walk per ``plan_id``, with one row of ``nav_no`` and ``screen_name`` per step."""
    sampler = WeightedSampler(
        transitions, given=["from_screen"], outcome=["to_screen"], weight="moves"
    )
    bits = row_bits(seed, ["plan_id"])
    repartitioned = plans.select("plan_id").repartition(
        get_task_count(plans.sparkSession), "plan_id"
    )
    walks = repartitioned.selectExpr(
        "plan_id",
        "string(null) as from_screen",
        "cast(array() as array<string>) as path",
    )
    for step in range(max_screens):
        # Finished walks keep sampling so that the query plan stays linear, but nothing more is appended to their path.
        is_active = f"size(path) = {step} and to_screen is not null"
        walks = sampler.draw(walks, derive_bits(bits, f"step {step}")).selectExpr(
            "plan_id",
            "to_screen as from_screen",
            f"if({is_active}, concat(path, array(to_screen)), path) as path",
        )
    steps = walks.select("plan_id", F.posexplode("path").alias("nav_no", "screen_name"))
    return steps.withColumn("nav_no", F.col("nav_no").cast("long"))
