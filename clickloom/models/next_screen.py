"""Predict a session's next screen from its last two screens."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.ordered import with_window_columns
from clickloom.operators.sessions import (
    SCREEN,
    SESSION_KEYS,
    SESSION_ORDER,
    START,
    get_session_steps,
)
from clickloom.operators.shape import filter_not_null
from clickloom.operators.skew import skew_join
from clickloom.sources.workspace import materialize

_CONTEXT = ("previous_screen", "current_screen")


def build_navigation_examples(events: DataFrame) -> DataFrame:
    """Return each step that has a ``next_screen``, with its start time, ``current_screen`` and ``previous_screen``."""
    steps = with_window_columns(
        filter_not_null(get_session_steps(events, SCREEN), SCREEN).withColumnRenamed(
            SCREEN, "current_screen"
        ),
        SESSION_KEYS,
        SESSION_ORDER,
        previous={"previous_screen": "current_screen"},
        following={"next_screen": "current_screen"},
    )
    return filter_not_null(steps, "next_screen").select(
        "event_no", START, *_CONTEXT, "next_screen"
    )


def fit_rules(examples: DataFrame, prior_weight: float = 30.0) -> DataFrame:
    """Fit rules that give a ``predicted_screen`` per screen pair, per current screen, and as a global fallback.

    A null screen in a rule is a wildcard. Each pair's counts are smoothed with ``prior_weight`` pseudo-counts from
    its current screen's overall distribution, so a rare pair does not override that screen's rule on little data.
    """
    counts = materialize(examples.groupBy(*_CONTEXT, "next_screen").count(), "moves")
    transitions = counts.groupBy("current_screen", "next_screen").agg(
        F.sum("count").alias("moves")
    )
    probability = F.col("moves") / F.sum("moves").over(
        Window.partitionBy("current_screen")
    )
    priors = transitions.select(
        "current_screen", "next_screen", (prior_weight * probability).alias("prior")
    )
    screen_rules = _select_best_prediction(priors, ["current_screen"], F.col("prior"))
    pair_counts = filter_not_null(counts, "previous_screen").join(
        priors, ["current_screen", "next_screen"]
    )
    pair_rules = _select_best_prediction(
        pair_counts, _CONTEXT, F.col("count") + F.col("prior")
    )
    baseline_support = screen_rules.select(
        "current_screen", F.col("support").alias("to_beat")
    )
    overrides = (
        pair_rules.join(baseline_support, "current_screen")
        .filter("support > to_beat")
        .drop("to_beat")
    )
    fallback_rule = _select_best_prediction(
        counts.groupBy("next_screen").agg(F.sum("count").alias("moves")),
        [],
        F.col("moves"),
    )
    rules = overrides.unionByName(screen_rules, allowMissingColumns=True).unionByName(
        fallback_rule, allowMissingColumns=True
    )
    return filter_not_null(rules, "predicted_screen")


def _select_best_prediction(
    candidates: DataFrame, context_cols: Sequence[str], support: Column
) -> DataFrame:
    return candidates.groupBy(*context_cols).agg(
        F.min_by("next_screen", F.struct(-support, "next_screen")).alias(
            "predicted_screen"
        ),
        F.max(support).cast("double").alias("support"),
    )


def predict(examples: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_screen`` from the most specific matching rule. It is null only if there are no rules."""
    pair_rules = filter_not_null(rules, "previous_screen").select(
        *_CONTEXT, F.col("predicted_screen").alias("by_pair")
    )
    wildcard_rules = rules.filter(F.isnull("previous_screen"))
    screen_rules = wildcard_rules.select(
        "current_screen", F.col("predicted_screen").alias("by_screen")
    )
    fallback_screen = (
        wildcard_rules.filter(F.isnull("current_screen"))
        .select("predicted_screen")
        .scalar()
    )
    matched = skew_join(
        examples, pair_rules, _CONTEXT, spread_by=["event_no"], how="left"
    )
    matched = skew_join(
        matched,
        screen_rules,
        ["current_screen"],
        spread_by=["event_no"],
        how="left",
        sized_by=examples,
    )
    return matched.select(
        *examples.columns,
        F.coalesce("by_pair", "by_screen", fallback_screen).alias("predicted_screen")
    )
