"""Unsupervised anomaly scoring for sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import duration_seconds
from clickloom.operators.sessions import (
    END,
    SCREEN,
    SESSION_KEYS,
    START,
    with_step_deltas,
)
from clickloom.operators.shape import filter_not_null
from clickloom.operators.skew import skew_join
from clickloom.sources.workspace import materialize

# Maps each group to its features, and each feature to the tail of its distribution that counts as anomalous.
FEATURE_GROUPS = {
    "timing": {
        "events": "high",
        "mean_dwell": "both",
        "dwell_spread": "low",
        "gap_spread": "low",
        "bad_times": "high",
    },
    "screens": {
        "chain_breaks": "high",
        "move_surprise": "high",
        "blank_screens": "high",
    },
    "devices": {"device_changes": "high"},
}

# Features are binned on a log scale, which keeps each one under a thousand bins.
_BINS_PER_LOG_UNIT = 20


def score_sessions(events: DataFrame) -> DataFrame:
    """Return each session's score per feature group, their sum ``anomaly_score``, and the top contributing feature.

    Each feature contributes the negative log of the fraction of sessions with a value at least as extreme, following
    the empirical tail probability method of Li et al. (2022). More typical sessions get lower scores.
    """
    sessions = materialize(_compute_session_features(events), "sessions")
    tail_scores = _build_tail_scores(
        sessions,
        {
            name: side
            for sides in FEATURE_GROUPS.values()
            for name, side in sides.items()
        },
    )
    scored = sessions.withColumns(
        {f"_{name}": score for name, score in tail_scores.items()}
    )
    group_scores = {
        group: sum(F.col(f"_{name}") for name in sides)
        for group, sides in FEATURE_GROUPS.items()
    }
    contributions = F.array(
        *(
            F.struct(F.col(f"_{name}").alias("score"), F.lit(name).alias("name"))
            for name in tail_scores
        )
    )
    total_score = sum(group_scores.values())
    return scored.select(
        *SESSION_KEYS,
        "events",
        *(score.alias(f"{group}_score") for group, score in group_scores.items()),
        total_score.alias("anomaly_score"),
        F.when(total_score > 0, F.array_max(contributions)["name"]).alias(
            "main_reason"
        ),
    )


def _compute_session_features(events: DataFrame) -> DataFrame:
    transition_keys = ["screen_before", SCREEN]
    step_features = with_step_deltas(events).select(
        *SESSION_KEYS,
        "event_no",
        *transition_keys,
        duration_seconds(START, END).alias("dwell"),
        "gap",
        "chain_break",
        "device_change",
    )
    steps = materialize(step_features, "steps")
    transitions = filter_not_null(steps, *transition_keys)
    surprisal = F.log(transitions.count() / F.count("*")).alias("surprise")
    surprisals = materialize(
        transitions.groupBy(*transition_keys).agg(surprisal), "surprises"
    )

    def rate(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    def log_stddev(name: str) -> Column:
        return F.stddev_samp(F.log1p(name))

    return (
        skew_join(
            steps, surprisals, transition_keys, spread_by=["event_no"], how="left"
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            F.count("*").alias("events"),
            F.avg("dwell").alias("mean_dwell"),
            log_stddev("dwell").alias("dwell_spread"),
            log_stddev("gap").alias("gap_spread"),
            rate(F.isnull("dwell")).alias("bad_times"),
            rate(F.col("chain_break")).alias("chain_breaks"),
            F.avg("surprise").alias("move_surprise"),
            rate(F.isnull(SCREEN)).alias("blank_screens"),
            rate(F.col("device_change")).alias("device_changes"),
        )
    )


def _log_bin_sql(name: str) -> str:
    return f"int(ceil(log1p({name}) * {_BINS_PER_LOG_UNIT}))"


def _build_tail_scores(
    sessions: DataFrame, tail_sides: dict[str, str]
) -> dict[str, Column]:
    """Build a tail score expression for each feature. A null feature value scores 0."""
    stack_args = ", ".join(
        f"'{name}', '{side}', {_log_bin_sql(name)}" for name, side in tail_sides.items()
    )
    stacked = sessions.selectExpr(
        f"stack({len(tail_sides)}, {stack_args}) as (measure, side, bin)"
    ).filter("bin is not null")
    feature_window = Window.partitionBy("measure")
    lower_tail, upper_tail = (
        F.sum("count").over(feature_window.orderBy(order))
        / F.sum("count").over(feature_window)
        for order in ("bin", F.desc("bin"))
    )
    side = F.col("side")
    tail_prob = (
        F.when(side == "low", lower_tail)
        .when(side == "high", upper_tail)
        .otherwise(F.least(2 * lower_tail, 2 * upper_tail, F.lit(1.0)))
    )
    histogram = (
        stacked.groupBy("measure", "side", "bin")
        .count()
        .select("measure", "bin", F.log(1 / tail_prob))
        .collect()
    )

    def build_score_lookup(name: str) -> Column:
        scores_by_bin = {
            bin_no: score for feature, bin_no, score in histogram if feature == name
        }
        scores = ", ".join(
            f"{scores_by_bin.get(bin_no, 0.0)}D"
            for bin_no in range(max(scores_by_bin, default=0) + 1)
        )
        return F.expr(f"coalesce(get(array({scores}), {_log_bin_sql(name)}), 0D)")

    return {name: build_score_lookup(name) for name in tail_sides}
