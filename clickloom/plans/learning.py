"""Jobs that train models on recorded traffic. Each saves its model and applies the saved copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.models import (
    anomalies,
    lookalike,
    next_screen,
    paths,
    scripted,
    segments,
    send_failures,
)
from clickloom.operators.generate import EVENT_KEYS
from clickloom.operators.sessions import START
from clickloom.operators.shape import select_paths
from clickloom.sources.stored import overwrite_table
from clickloom.sources.tables import read_table
from clickloom.sources.workspace import materialize, new_scratch_path

# 2024-02-01 00:00:00 UTC. Predictive models are trained on data before this cutoff and applied to the rest.
TRAINING_END = 1706745600


def detect_scripted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a scripted-user classifier on labelled users with a 20% holdout, and score every active user."""
    features_df = scripted.build_behaviour_features(
        read_table(spark, data_dir, "app_events")
    )
    labels_df = read_table(spark, data_dir, "app_users").select(
        "user_no", "is_scripted"
    )
    users_df = materialize(
        labels_df.join(features_df, "user_no").withColumn(
            "held_out", F.col("user_no") % 5 == 0
        ),
        "traits",
    )
    model_dir = new_scratch_path(spark, "scripted-model")
    scripted.train_detector(users_df.filter(~F.col("held_out")), model_dir)
    return scripted.score_users(users_df, model_dir).drop("traits")


def send_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a send-failure model on receipts before the training cutoff, and score the later events."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("send_receipts", "app_events", "delivery_runs")
    )
    attempts_df = materialize(send_failures.get_first_attempts(*tables), "attempts")
    is_training = F.unix_seconds("sent_at") < TRAINING_END
    model_dir = new_scratch_path(spark, "failure-model")
    send_failures.train_failure_model(attempts_df.filter(is_training), model_dir)
    scored_df = send_failures.score_sends(attempts_df.filter(~is_training), model_dir)
    return scored_df.select("event_no", "failed", "failure_probability")


def next_screen_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-screen model on session steps before the training cutoff, and predict for the later steps."""
    examples_df = materialize(
        next_screen.build_navigation_examples(
            read_table(spark, data_dir, "app_events")
        ),
        "cases",
    )
    is_training = F.col(START) < TRAINING_END
    rules_df = overwrite_table(
        next_screen.fit_rules(examples_df.filter(is_training)),
        new_scratch_path(spark, "next-screen-model"),
    )
    predictions_df = next_screen.predict(examples_df.filter(~is_training), rules_df)
    return predictions_df.select(
        "event_no", "current_screen", "next_screen", "predicted_screen"
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments as a basis for realistic synthetic traffic."""
    profiles_df = materialize(
        segments.build_usage_profiles(read_table(spark, data_dir, "app_events")),
        "profiles",
    )
    centroids_df = overwrite_table(
        segments.fit_centroids(profiles_df, segments=5),
        new_scratch_path(spark, "segment-centres"),
    )
    return segments.assign_segments(profiles_df, centroids_df)


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sessions for anomalous timing, screens and devices, to detect broken clients and scripts."""
    return anomalies.score_sessions(read_table(spark, data_dir, "app_events"))


def synthesize_learned_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a screen transition model to recorded sessions, and generate a random walk for each planned session."""
    transitions_df = overwrite_table(
        paths.fit_transitions(read_table(spark, data_dir, "app_events")),
        new_scratch_path(spark, "moves"),
    )
    return paths.generate_random_walks(
        read_table(spark, data_dir, "planned_sessions"), transitions_df
    )


def synthesize_lookalike_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the joint distribution of all leaf fields in recorded events, and generate similar traffic for every user."""
    model = lookalike.fit_traffic_model(
        read_table(spark, data_dir, "app_events"),
        new_scratch_path(spark, "traffic-model"),
    )
    events_df = lookalike.synthesize_lookalikes(
        read_table(spark, data_dir, "app_users"), model
    )
    return select_paths(events_df, keep=EVENT_KEYS)
