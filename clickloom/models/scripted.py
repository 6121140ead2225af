"""Classify users as scripted or real from behavioural features."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import duration_seconds
from clickloom.models.logistic import fit_and_save, with_probability
from clickloom.operators.sessions import END, SCREEN, START, with_step_deltas
from clickloom.operators.shape import filter_not_null
from clickloom.vocabulary import DWELL_SECONDS, STEP_SECONDS

_REG_PARAM = 0.01


def _smoothed_rate(condition: Column) -> Column:
    """Return an aggregate for the rate at which ``condition`` holds, shrunk towards zero for small samples."""
    return F.count_if(condition) / (F.count(condition) + 2)


def _feature_aggregates() -> dict[str, Column]:
    """Return the feature aggregates over a user's steps, in the order of the model's coefficients."""
    dwell = duration_seconds(START, END)
    gap = F.col("gap")
    return {
        "activity": F.log(F.count("*")),
        "scripted_dwells": _smoothed_rate(dwell == DWELL_SECONDS),
        "scripted_gaps": _smoothed_rate(gap == STEP_SECONDS),
        "chain_breaks": _smoothed_rate(F.col("chain_break")),
        "stays_on_screen": _smoothed_rate(F.col(SCREEN) == F.col("screen_before")),
        "device_changes": _smoothed_rate(F.col("device_change")),
        "clicks": _smoothed_rate(F.col("event_type") == "click"),
        "views": _smoothed_rate(F.col("event_type") == "view"),
        "screen_variety": F.count_distinct(SCREEN) / F.count("*"),
        "typical_dwell": F.avg(F.log1p(dwell)),
        "dwell_spread": F.stddev_pop(F.log1p(dwell)),
        "typical_gap": F.avg(F.log1p(gap)),
        "gap_spread": F.stddev_pop(F.log1p(gap)),
    }


def build_behaviour_features(events: DataFrame) -> DataFrame:
    """Build a ``traits`` feature array for each ``user_no`` with events.

    Features cover actions, navigation and device changes, and never the user's identity.
    """
    aggregates = _feature_aggregates()
    user_features = (
        with_step_deltas(events, "event_type")
        .groupBy("user_no")
        .agg(F.array(*aggregates.values()).alias("traits"))
    )
    active_users = filter_not_null(events, "user_no").select("user_no").distinct()
    imputed_features = F.array(
        *(F.coalesce(F.get("traits", i), F.lit(0.0)) for i in range(len(aggregates)))
    )
    return active_users.join(user_features, "user_no", "left").withColumn(
        "traits", imputed_features
    )


def train_detector(users: DataFrame, model_dir: str) -> None:
    """Train and save a model that predicts ``is_scripted`` from ``traits``. If a class is missing, it always predicts 0.5."""
    examples = filter_not_null(users, "is_scripted").select(
        F.col("is_scripted").cast("double").alias("label"), "traits"
    )
    if examples.select("label").distinct().count() < 2:
        zero_features = F.array_repeat(F.lit(0.0), len(_feature_aggregates())).alias(
            "traits"
        )
        examples = users.sparkSession.range(2).select(
            F.col("id").cast("double").alias("label"), zero_features
        )
    fit_and_save(
        _with_features(examples).withColumn("weight", F.lit(1.0)),
        model_dir,
        regParam=_REG_PARAM,
    )


def score_users(users: DataFrame, model_dir: str) -> DataFrame:
    """Add ``score``, the saved model's probability that a user with these ``traits`` is scripted."""
    return with_probability(_with_features(users), model_dir, "score")


def _with_features(users: DataFrame) -> DataFrame:
    return users.withColumn("features", array_to_vector("traits"))
