"""Predict whether sending an event to a collector will fail, using features of the event and its run."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.delivery.dispatch import join_runs
from clickloom.functions.logic import is_success
from clickloom.functions.nesting import leaf
from clickloom.models.logistic import fit_and_save, with_probability
from clickloom.sources.workspace import materialize

_NUM_FEATURES = 4096
# Precision of the Gaussian prior on each coefficient, which limits the influence of rarely observed features.
_PRIOR_PRECISION = 2.0


def get_first_attempts(
    receipts: DataFrame, events: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return ``sent_at``, ``failed`` and ``traits`` for each event's first attempt, excluding attempts from unknown runs."""
    first_attempts = receipts.groupBy("event_no").agg(
        *(
            F.min_by(name, "attempt_no").alias(name)
            for name in ("run_id", "sent_at", "status")
        )
    )
    attempts = with_send_features(
        events.select("event_no", "body"), runs, first_attempts
    )
    return attempts.select(
        "event_no", "sent_at", (~is_success()).alias("failed"), "traits"
    )


def with_send_features(
    events: DataFrame, runs: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Add ``traits``, the features available before sending, to ``assignments`` of an ``event_no`` to a ``run_id``."""
    text_bytes = sum(
        F.coalesce(F.octet_length(leaf(name)), F.lit(0))
        for name in ("title", "description")
    )
    event_features = events.select(
        "event_no",
        F.coalesce(F.concat(F.lit("v"), leaf("api_version")), F.lit("none")).alias(
            "api"
        ),
        F.floor(F.log2(1 + text_bytes / 512)).alias("size"),
        (F.isnull(leaf("event_id")) | F.isnull(leaf("session_id"))).alias("lacks_id"),
    )
    joined = join_runs(assignments, runs.select("run_id", "collector_url")).join(
        event_features.distinct(), "event_no"
    )
    feature_groups = [
        ["api"],
        ["size"],
        ["lacks_id"],
        ["collector_url"],
        ["api", "collector_url"],
    ]
    feature_tokens = F.array(
        *(F.concat_ws("|", F.lit("+".join(group)), *group) for group in feature_groups)
    )
    return joined.select(*assignments.columns, feature_tokens.alias("traits"))


def train_failure_model(attempts: DataFrame, model_dir: str) -> None:
    """Train and save a model that predicts ``failed`` from ``traits``.

    Identical attempts are aggregated first, so the optimizer iterates over a small table of weighted examples. One
    featureless failure and one featureless success are added, so an empty history predicts 0.5 and none predicts 0 or 1.
    """
    attempt_counts = (
        attempts.groupBy("traits", F.col("failed").cast("double"))
        .count()
        .toDF("traits", "label", "weight")
    )
    pseudo_examples = attempts.sparkSession.range(2, numPartitions=1).selectExpr(
        "cast(array() as array<string>) as traits",
        "double(id) as label",
        "1L as weight",
    )
    examples = materialize(attempt_counts.unionByName(pseudo_examples), "cells")
    total_weight = examples.agg(F.sum("weight")).first()[0]
    fit_and_save(
        _with_features(examples),
        model_dir,
        regParam=_PRIOR_PRECISION / total_weight,
        standardization=False,
    )


def score_sends(sends: DataFrame, model_dir: str) -> DataFrame:
    """Add ``failure_probability``, predicted from ``traits`` by the saved model."""
    return with_probability(_with_features(sends), model_dir, "failure_probability")


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    ).transform(df)
