"""Tests that evaluate models on held-out data and compare generator output with the input distribution."""

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.models import lookalike
from clickloom.models.anomalies import score_sessions
from clickloom.models.chain import ENTRY_STATE, simulate_markov_chain
from clickloom.plans import learning
from clickloom.plans.shared import ATTEMPTS, EVENTS, SESSION_WINDOW, STEPS
from clickloom.schema import INTEGER, LEAVES, REAL
from tests.builders import event, flatten_body, frame, make_receipt, run, write_tables
from tests.support import (
    assert_frequencies,
    assert_same_rows,
    group_rows,
    query,
    collect_rows,
    settings,
)

FEBRUARY_OFFSET_SECONDS = 31 * 86400

# Regex patterns for the leaf fields that are newly generated for lookalike events.
GENERATED_ID_PATTERNS = {
    f"{kind}_id": kind + "-[0-9a-f]{6}" for kind in ("nav", "session", "event")
}
GENERATED_ID_PATTERNS |= {"mac_address": "[0-9a-f:]{17}", "user_label": "user-?[0-9]+"}

SCREEN_VIEWS_SQL = f"""(
    SELECT event_no, screen_start_time, current_screen_name AS current_screen,
        lead(current_screen_name) OVER {SESSION_WINDOW} AS next_screen, row_number() OVER {SESSION_WINDOW} AS position
    FROM {STEPS} WHERE current_screen_name IS NOT NULL)"""


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def total_variation_distance(first, second):
    """Return the total variation distance between the empirical distributions of two samples."""
    a, b = Counter(first), Counter(second)
    return sum(abs(a[value] / a.total() - b[value] / b.total()) for value in a | b) / 2


def bucketize_samples(real, synthetic, is_numeric):
    """Bucket both samples by the real sample's deciles if numeric, otherwise by its 20 most frequent values."""
    if is_numeric:
        deciles = np.quantile(
            [value for value in real if value is not None], np.arange(1, 10) / 10
        ).tolist()
        return [
            [
                None if value is None else bisect_right(deciles, value)
                for value in values
            ]
            for values in (real, synthetic)
        ]
    top_values = dict(Counter(map(str, real)).most_common(20))
    return [
        [value if value in top_values else "other" for value in map(str, values)]
        for values in (real, synthetic)
    ]


def test_detects_scripted_users_in_holdout_set(spark, large_data_dir):
    rows = collect_rows(learning.detect_scripted_users(spark, large_data_dir))
    scores = {row["user_no"]: row.pop("score") for row in rows}
    active_users_sql = """
        SELECT user_no, is_scripted, user_no % 5 = 0 AS held_out FROM app_users SEMI JOIN app_events USING (user_no)"""
    assert_same_rows(rows, query(large_data_dir, active_users_sql))
    assert all(0 <= score <= 1 for score in scores.values())
    holdout = [
        row for row in rows if row["held_out"] and row["is_scripted"] is not None
    ]
    assert (
        area_under_curve(
            [scores[row["user_no"]] for row in holdout],
            [row["is_scripted"] for row in holdout],
        )
        >= 0.85
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    users = [
        {"user_no": user_no, "is_scripted": user_no % 5 == 0}
        for user_no in (1, 2, 5, -10)
    ]
    events = [
        event(1, 1, dwell=40),
        event(2, 2, session_id=None),
        event(3, 5),
        event(4, -10),
    ]
    scored_df = learning.detect_scripted_users(
        spark, write_tables(tmp_path, app_users=users, app_events=events)
    )
    assert [row.score for row in scored_df.collect()] == [0.5] * 4


def test_failure_model_beats_per_api_version_baseline(spark, large_data_dir):
    first_attempts_sql = f"""
        SELECT event_no, NOT ok AS failed, api_version, sent_at < '2024-02-01' AS is_early
        FROM (FROM {ATTEMPTS} QUALIFY attempt_no = min(attempt_no) OVER (PARTITION BY event_no))
        JOIN delivery_runs USING (run_id) JOIN {EVENTS} USING (event_no)"""
    attempts = group_rows(query(large_data_dir, first_attempts_sql), "is_early")
    train_by_version = group_rows(attempts[True], "api_version")
    rows = collect_rows(learning.send_failure_model(spark, large_data_dir))
    predicted = {row["event_no"]: row.pop("failure_probability") for row in rows}
    assert_same_rows(
        rows,
        [
            {"event_no": row["event_no"], "failed": row["failed"]}
            for row in attempts[False]
        ],
    )

    def smoothed_failure_rate(row):
        train_rows = train_by_version.get(row["api_version"], [])
        return (sum(attempt["failed"] for attempt in train_rows) + 1) / (
            len(train_rows) + 2
        )

    def log_loss(probabilities):
        return -sum(
            math.log(p if row["failed"] else 1 - p)
            for row, p in zip(attempts[False], probabilities)
        )

    rates = {
        version: smoothed_failure_rate(test_rows[0])
        for version, test_rows in group_rows(attempts[False], "api_version").items()
    }
    baseline_loss = log_loss(rates[row["api_version"]] for row in attempts[False])
    assert (
        log_loss(predicted[row["event_no"]] for row in attempts[False]) < baseline_loss
    )


def test_failure_probability_defaults_to_half_without_training_data(spark, tmp_path):
    holdout_receipts = [make_receipt(1, 1, 500, sent=FEBRUARY_OFFSET_SECONDS)]
    tables_dir = write_tables(
        tmp_path,
        app_events=[event(1)],
        delivery_runs=[run(1)],
        send_receipts=holdout_receipts,
    )
    assert [
        tuple(row) for row in learning.send_failure_model(spark, tables_dir).collect()
    ] == [(1, True, 0.5)]


def test_next_screen_accuracy_matches_most_frequent_transition_baseline(
    spark, large_data_dir
):
    split_sql = f"SELECT *, screen_start_time < {learning.TRAINING_END} AS is_early FROM {SCREEN_VIEWS_SQL} WHERE next_screen NOT NULL"
    examples = group_rows(query(large_data_dir, split_sql), "is_early")
    rows = collect_rows(learning.next_screen_model(spark, large_data_dir))
    num_correct = sum(row["predicted_screen"] == row["next_screen"] for row in rows)
    assert {row.pop("predicted_screen") for row in rows} <= {
        example["next_screen"] for example in examples[True]
    }
    assert_same_rows(
        rows, [{name: example[name] for name in rows[0]} for example in examples[False]]
    )
    baseline = {
        screen: min(
            Counter(example["next_screen"] for example in train_rows).items(),
            key=lambda item: (-item[1], item[0]),
        )[0]
        for screen, train_rows in group_rows(examples[True], "current_screen").items()
    }
    assert num_correct >= sum(
        baseline.get(row["current_screen"]) == row["next_screen"] for row in rows
    ) - 0.02 * len(rows)


def test_next_screen_model_uses_previous_screen_when_predictive(spark, tmp_path):
    paths = (
        [(0, "axb")] * 80
        + [(0, "cxd")] * 60
        + [(FEBRUARY_OFFSET_SECONDS, path) for path in ("axb", "cxd", "?x")]
    )
    steps = [
        (user_no, start, screen)
        for user_no, (start, path) in enumerate(paths)
        for screen in path
    ]
    events = [
        event(n, user, start=start, current_screen_name=screen)
        for n, (user, start, screen) in enumerate(steps)
    ]
    rows = collect_rows(
        learning.next_screen_model(spark, write_tables(tmp_path, app_events=events))
    )
    assert len(rows) == 5
    assert all(row["predicted_screen"] == row["next_screen"] for row in rows)


@pytest.mark.parametrize("tables", ["data_dir", "large_data_dir"])
def test_segments_are_compact_and_converged(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    rows = collect_rows(learning.user_segments(spark, tables_dir))
    segments = np.array([row.pop("segment_no") for row in rows])
    profiles_sql = f"""
        SELECT user_no, count(*) AS events, count(*) FILTER (event_type = 'click') / count(*) AS click_share,
            count(*) FILTER (event_type = 'scroll') / count(*) AS scroll_share,
            coalesce(avg(screen_end_time - screen_start_time) FILTER (screen_end_time >= screen_start_time), 0)
                AS mean_dwell
        FROM {EVENTS} WHERE user_no IS NOT NULL GROUP BY user_no"""
    assert_same_rows(rows, query(tables_dir, profiles_sql))
    _, event_counts, click_shares, scroll_shares, mean_dwells = np.array(
        [list(row.values()) for row in rows]
    ).T
    features = np.column_stack(
        [np.log(event_counts), click_shares, scroll_shares, np.log1p(mean_dwells)]
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [scaled[segments == segment_no].mean(axis=0) for segment_no in range(5)]
    )
    assert (
        ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((scaled - centroids[segments]) ** 2).sum() <= 0.6 * (scaled**2).sum()


@pytest.mark.parametrize("kinds", [1, 3])
def test_identical_users_share_segment_with_fewer_profiles_than_clusters(
    spark, tmp_path, kinds
):
    event_types = ["click", "scroll", "view"]
    events = [
        event(n, user_no=n, dwell=10 * (n % kinds), event_type=event_types[n % kinds])
        for n in range(7)
    ]
    rows = collect_rows(
        learning.user_segments(spark, write_tables(tmp_path, app_events=events))
    )
    assert (
        len(group_rows(rows, "segment_no"))
        == len(group_rows(rows, "segment_no", "mean_dwell"))
        == kinds
    )


def test_unsupervised_anomaly_scores_rank_scripted_sessions_higher(
    spark, large_data_dir
):
    rows = collect_rows(learning.session_anomaly_scores(spark, large_data_dir))
    assert len(rows) == len(
        query(large_data_dir, f"SELECT DISTINCT user_no, session_id FROM {STEPS}")
    )
    labels = {
        row["user_no"]: row["is_scripted"]
        for row in query(large_data_dir, "FROM app_users")
    }
    labeled = [row for row in rows if labels.get(row["user_no"]) is not None]
    assert (
        area_under_curve(
            [row["anomaly_score"] for row in labeled],
            [labels[row["user_no"]] for row in labeled],
        )
        > 0.7
    )


def test_main_reason_identifies_anomalous_feature(spark):
    def make_step(user_no, position):
        overrides = {
            1: {"dwell": -3},
            2: {"mac_address": f"00:00:00:00:00:0{position}"},
        }.get(user_no, {})
        return event(4 * user_no + position, user_no, start=20 * position, **overrides)

    events_df = frame(
        spark,
        "app_events",
        [
            make_step(user_no, position)
            for user_no in range(40)
            for position in range(4)
        ],
    )
    reasons = {
        row.user_no: row.main_reason
        for row in score_sessions(events_df).collect()
        if row.anomaly_score > 0
    }
    assert reasons == {1: "bad_times", 2: "device_changes"}


def test_random_walks_match_recorded_transition_frequencies(spark, large_data_dir):
    recorded = query(large_data_dir, f"FROM {SCREEN_VIEWS_SQL}")
    recorded_transitions = [
        (None, row["current_screen"]) for row in recorded if row["position"] == 1
    ]
    recorded_transitions += [
        (row["current_screen"], row["next_screen"]) for row in recorded
    ]
    walks = group_rows(
        collect_rows(
            learning.synthesize_learned_paths(spark, large_data_dir).orderBy("nav_no")
        ),
        "plan_id",
    )
    assert walks.keys() == {
        row["plan_id"] for row in query(large_data_dir, "FROM planned_sessions")
    }
    simulated_transitions = []
    for steps in walks.values():
        assert [row["nav_no"] for row in steps] == list(range(len(steps)))
        screens = [row["screen_name"] for row in steps]
        simulated_transitions += list(zip([None, *screens], [*screens, None]))[:8]
    assert max(map(len, walks.values())) == 8
    expected = group_rows(recorded_transitions, 0)
    for source, transitions in group_rows(simulated_transitions, 0).items():
        assert_frequencies(
            transitions,
            {
                pair: count / len(expected[source])
                for pair, count in Counter(expected[source]).items()
            },
        )


def test_lookalikes_match_recorded_distributions(spark, large_data_dir):
    recorded = query(large_data_dir, f"FROM {EVENTS}")
    generated = collect_rows(
        learning.synthesize_lookalike_events(spark, large_data_dir)
    )
    assert {row["user_no"] for row in generated} == {
        row["user_no"] for row in query(large_data_dir, "FROM app_users")
    }
    assert len(group_rows(generated, "user_no", "session_no", "nav_no")) == len(
        generated
    )
    column_groups = [
        ("current_screen_name", "event_type"),
        ("previous_screen_name", "current_screen_name"),
        ("payload_type", "media_format", "category"),
        ("manufacturer", "system_name"),
        ("app_version", "api_version"),
        ("media_language",),
        ("rating",),
    ]
    for columns in column_groups:
        real, synthetic = (
            [tuple(row[name] for name in columns) for row in rows]
            for rows in (recorded, generated)
        )
        assert set(synthetic) <= set(real)
        assert total_variation_distance(real, synthetic) < 0.2, columns
    recorded_steps = query(large_data_dir, f"SELECT user_no, session_id FROM {STEPS}")
    lengths = [
        map(len, group_rows(rows, "user_no", "session_id").values())
        for rows in (recorded_steps, generated)
    ]
    assert total_variation_distance(*lengths) < 0.05
    assert not {row["mac_address"] for row in generated} & {
        row["mac_address"] for row in recorded
    }
    for leaf in LEAVES:
        real, synthetic = (
            [row[leaf.name] for row in rows] for rows in (recorded, generated)
        )
        if leaf.name in GENERATED_ID_PATTERNS:
            assert all(
                re.fullmatch(GENERATED_ID_PATTERNS[leaf.name], value)
                for value in synthetic
            ), leaf.name
        else:
            assert (
                total_variation_distance(
                    *bucketize_samples(
                        real, synthetic, leaf.data_type in (INTEGER, REAL)
                    )
                )
                < 0.15
            ), leaf.name


def test_traffic_model_size_is_bounded_for_repetitive_traffic(spark, tmp_path):
    recorded = [
        event(n, n // 6, start=7 * n, dwell=n % 50, current_screen_name="abc"[n % 3])
        for n in range(1200)
    ]
    model = lookalike.fit_traffic_model(
        frame(spark, "app_events", recorded), str(tmp_path)
    )
    assert sum(table.count() for table in model) < 30


def test_saved_traffic_model_generates_events_for_any_user_count(spark, tmp_path):
    recorded = [
        event(number, start=30 * number, current_screen_name=name)
        for number, name in enumerate("abc")
    ]
    lookalike.fit_traffic_model(frame(spark, "app_events", recorded), str(tmp_path))
    model = lookalike.load_traffic_model(spark, str(tmp_path))
    generated = collect_rows(
        lookalike.synthesize_lookalikes(spark.range(50).toDF("user_no"), model).orderBy(
            "nav_no"
        )
    )
    assert len(generated) == 150
    for rows in group_rows(generated, "user_no").values():
        steps = [flatten_body(row["body"]) for row in rows]
        assert [step["current_screen_name"] for step in steps] == list("abc")
        assert [
            step["screen_start_time"] - steps[0]["screen_start_time"] for step in steps
        ] == [0, 30, 60]


def test_rare_transition_frequency_is_preserved_with_over_a_million_transitions(
    spark, tmp_path
):
    recorded = [
        event(1, 1, current_screen_name="common"),
        event(2, 2, current_screen_name="rare"),
    ]
    model = lookalike.fit_traffic_model(
        frame(spark, "app_events", recorded), str(tmp_path)
    )
    transitions_df = spark.range(1_200_000).selectExpr(
        f"bigint({ENTRY_STATE}) as source",
        "if(id < 1000000, 'common', 'rare') as current_screen_name",
        "string(id) as previous_screen_name",
        "if(id < 1000000, 2L, 1L) as count",
    )
    model = model._replace(
        moves=transitions_df.withColumn("target", F.xxhash64("current_screen_name"))
    )
    generated = collect_rows(
        lookalike.synthesize_lookalikes(spark.range(2200).toDF("user_no"), model)
    )
    assert len(generated) == 2200
    screens = [flatten_body(row["body"])["current_screen_name"] for row in generated]
    assert_frequencies(screens, {"common": 10 / 11, "rare": 1 / 11})


def test_markov_chain_output_is_identical_without_broadcast(spark):
    transitions = [
        (ENTRY_STATE, 1, 3),
        (ENTRY_STATE, -2, 1),
        (1, -2, 2),
        (1, -2, 3),
        (1, 1, 2),
        (-2, 1, 4),
        (-2, 3, 1),
    ]
    transitions_df = spark.createDataFrame(
        transitions, "source long, target long, count long"
    )
    walks_df = spark.range(60).selectExpr("id", "id % 11 as steps")
    broadcast_rows = collect_rows(
        simulate_markov_chain(
            walks_df, "steps", "step_no", transitions_df, "xxhash64(id)"
        ).orderBy("step_no")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            collect_rows(
                simulate_markov_chain(
                    walks_df, "steps", "step_no", transitions_df, "xxhash64(id)"
                )
            ),
            broadcast_rows,
        )
    assert {(row["source"], row["target"]) for row in broadcast_rows} == {
        transition[:2] for transition in transitions
    }
    for steps in group_rows(broadcast_rows, "id").values():
        assert [row["step_no"] for row in steps] == list(range(steps[0]["steps"]))
        next_states = [
            ENTRY_STATE if row["target"] == 3 else row["target"] for row in steps
        ]
        assert [row["source"] for row in steps] == [ENTRY_STATE, *next_states[:-1]]


def test_lookalikes_reproduce_outliers_in_session_count_length_and_dwell(
    spark, tmp_path
):
    recorded = [
        event(n, n, dwell={0: -900, 1: 90_000}.get(n, 5 + n % 7)) for n in range(600)
    ]
    recorded += [event(1000 + n, 600, session_id=f"session-{n:06x}") for n in range(40)]
    recorded += [event(2000 + n, 601, start=n) for n in range(50)]
    model = lookalike.fit_traffic_model(
        frame(spark, "app_events", recorded), str(tmp_path)
    )
    events_df = lookalike.synthesize_lookalikes(
        spark.range(10_000).toDF("user_no"), model
    )
    interval = "body.payload.sectionTimeInterval"
    generated = collect_rows(
        events_df.selectExpr(
            "user_no",
            "session_no",
            f"{interval}.stopTime - {interval}.startTime as dwell",
        )
    )
    sessions = group_rows(generated, "user_no", "session_no")
    lengths = list(map(len, sessions.values()))
    session_counts = list(Counter(user for user, _ in sessions).values())
    assert (set(lengths), set(session_counts)) == ({1, 50}, {1, 40})
    assert_frequencies(lengths, {1: 640 / 641, 50: 1 / 641})
    assert_frequencies(session_counts, {1: 601 / 602, 40: 1 / 602})
    dwells = [row["dwell"] for row in generated]
    assert (min(dwells), max(dwells)) == (-900, 90_000)
    assert_frequencies(
        [5 <= dwell <= 11 for dwell in dwells], {True: 688 / 690, False: 2 / 690}
    )


def test_long_session_never_restarts_and_has_increasing_timestamps(spark, tmp_path):
    screens = ["home", *"abc" * 400]
    recorded = [
        event(n, start=n + 500 * (n // 10), current_screen_name=name)
        for n, name in enumerate(screens)
    ]
    model = lookalike.fit_traffic_model(
        frame(spark, "app_events", recorded), str(tmp_path)
    )
    generated = collect_rows(
        lookalike.synthesize_lookalikes(spark.range(3).toDF("user_no"), model)
    )
    assert len(generated) == 3 * len(screens)
    for rows in group_rows(
        sorted(generated, key=lambda row: row["nav_no"]), "user_no"
    ).values():
        steps = [flatten_body(row["body"]) for row in rows]
        assert [step["current_screen_name"] for step in steps] == screens
        start_times = [step["screen_start_time"] for step in steps]
        assert all(
            1 <= later - earlier <= 501 for earlier, later in pairwise(start_times)
        )
