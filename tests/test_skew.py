"""Test that skewed keys are split across tasks and that results match pure-Python reference implementations."""

import random
import re
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.operators.components import connected_components
from clickloom.operators.identity import group_users_by_device
from clickloom.operators.ordered import with_window_columns, with_row_index
from clickloom.operators.ranking import rank_resources
from clickloom.operators.sequences import mine_frequent_sequences
from clickloom.operators.skew import find_skewed_keys, skew_join
from clickloom.operators.usage import count_tag_pairs
from clickloom.operators.weighted import WeightedSampler
from tests.builders import event, frame
from tests.support import (
    assert_frequencies,
    assert_same_rows,
    group_rows,
    collect_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("split_heavy_groups")

FORCE_SHUFFLE_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "keys, heavy_groups", [(["key"], 2), (["v"], 3), (["key", "v"], 0)]
)
def test_window_columns_match_reference(spark, keys, heavy_groups):
    choice = random.Random(5).choice
    rows = [
        {
            "key": choice(["hot", None, f"k{n % 40}"]),
            "a": choice([0, 1, 2]),
            "b": n,
            "v": choice([None, -2, 9]),
        }
        for n in range(900)
    ]
    df = spark.createDataFrame(rows + rows[:200], "key string, a int, b int, v int")
    assert len(find_skewed_keys(df, keys).sizes) == heavy_groups
    windowed_df = with_window_columns(
        df,
        keys,
        ["a", "b"],
        previous={"before": "v"},
        following={"after": "v"},
        running={"total": F.col("v")},
    )
    expected = []
    for group in group_rows(rows, *keys).values():
        sorted_rows = sorted(group, key=lambda row: (row["a"], row["b"]))
        values = [row["v"] for row in sorted_rows]
        window_values = zip(
            [None, *values],
            [*values[1:], None],
            accumulate(value or 0 for value in values),
        )
        expected += [
            row | dict(zip(("before", "after", "total"), new_values))
            for row, new_values in zip(sorted_rows, window_values)
        ]
    assert_same_rows(collect_rows(windowed_df), expected)


def test_row_index_splits_skewed_key_across_tasks(spark):
    with settings(spark, FORCE_SHUFFLE_CONFIG | {"spark.sql.shuffle.partitions": "32"}):
        indexed_df = with_row_index(
            spark.range(6000).selectExpr("id", "greatest(id, 3000) as key"),
            ["key"],
            ["id"],
            "n",
        )
        assert largest_task_share(indexed_df.filter("n >= 0")) < 0.15


@pytest.mark.parametrize(
    "row_id", ["id", "greatest(id, 3000)"], ids=["distinct rows", "exact copies"]
)
def test_skew_join_splits_skewed_key_across_tasks(spark, row_id):
    skewed_df = spark.range(6000, numPartitions=120).selectExpr(
        f"{row_id} as id", "greatest(id, 3000) as key"
    )
    lookup_df = spark.range(3000, 5000).selectExpr("id as key", "-id as value")
    with settings(spark, FORCE_SHUFFLE_CONFIG):
        joined_df = skew_join(
            skewed_df, lookup_df, ["key"], spread_by=["id"], how="left"
        )
        assert largest_task_share(joined_df) < 0.2
        assert sorted(joined_df.collect(), key=str) == sorted(
            skewed_df.join(lookup_df, "key", "left").collect(), key=str
        )


def test_connected_components_converges_on_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(1000), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, spoke) for spoke in range(2000, 2300)),
        (-3, -7),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high bigint, low bigint"
    )
    # Tiny batches keep tasks from resolving components locally, which exercises the star contraction steps.
    roots = dict(connected_components(edges_df, edges_at_once=3).collect())
    components = [chain, [*range(2000, 2300), 5000], [-3, -7]]
    assert roots == {
        node: min(nodes) for nodes in components for node in nodes if node != min(nodes)
    }


def test_only_valid_mac_addresses_link_users(spark):
    mac_a = "aa:00:00:00:00:01"
    mac_b = "aa:00:00:00:00:02"
    placeholder_mac = "02-00-00-00-00-00"
    user_macs = [
        (9, mac_a),
        (4, mac_a.upper().replace(":", "-")),
        (4, mac_b),
        (7, mac_b),
        (1, placeholder_mac),
        (2, placeholder_mac),
        (2, ""),
        (None, mac_a),
    ]
    events = [
        event(event_no, user_no, mac_address=address)
        for event_no, (user_no, address) in enumerate(user_macs)
    ]
    groups = sorted(
        map(tuple, group_users_by_device(frame(spark, "app_events", events)).collect())
    )
    assert groups == [
        (1, 1, 1, 0),
        (2, 2, 1, 0),
        (4, 4, 3, 2),
        (7, 4, 3, 1),
        (9, 4, 3, 1),
    ]


def test_pagerank_matches_power_iteration(spark):
    click_paths = ["abcaab", "ad", "bd", "e", "acadaf"]
    visits = [
        (user_no, url)
        for user_no, click_path in enumerate(click_paths)
        for url in click_path
    ]
    events_df = frame(
        spark,
        "app_events",
        [event(n, user_no, url=url) for n, (user_no, url) in enumerate(visits)],
    )
    urls = "abcdef"
    weights = np.zeros((6, 6))
    for click_path in click_paths:
        for source, target in zip(click_path, click_path[1:]):
            weights[urls.index(source), urls.index(target)] += source != target
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(6, 1 / 6) for row in weights]
    )
    scores = np.full(6, 1 / 6)
    for _ in range(3):
        scores = 0.15 / 6 + 0.85 * scores @ transition_matrix
    expected = [
        dict(url=u, in_weight=int(w), score=float(s))
        for u, w, s in zip(urls, weights.sum(axis=0), scores)
    ]
    assert_same_rows(collect_rows(rank_resources(events_df, iterations=3)), expected)


def test_frequent_sequences_span_block_boundaries(spark):
    rng = random.Random(2)
    click_paths = [
        "".join(rng.choices("aabc-", k=rng.randrange(1, 9))) for _ in range(12)
    ] + ["a" * 22 + "bcdabd", "dbd"]
    visits = [
        (user_no, screen.strip("-") or None)
        for user_no, click_path in enumerate(click_paths)
        for screen in click_path
    ]
    events = [
        event(n, user_no, current_screen_name=screen)
        for n, (user_no, screen) in enumerate(visits)
    ]
    support = Counter(
        pattern
        for click_path in click_paths
        for length in (2, 3, 4)
        for pattern in set(combinations(click_path.replace("-", ""), length))
    )
    sequences_df = mine_frequent_sequences(
        frame(spark, "app_events", events), min_sessions=2, max_length=4, block_size=3
    )
    expected = [
        (" > ".join(pattern), len(pattern), sessions)
        for pattern, sessions in support.items()
        if sessions > 1
    ]
    assert sorted(map(tuple, sequences_df.collect())) == sorted(expected)


def test_weighted_sampler_frequencies_match_weights(spark):
    weights = {
        None: {"x": 1, None: 3},
        "a": {"x": 900, "y": 90, **{f"z{n}": 1 for n in range(10)}},
    }
    counts = [
        (context, outcome, weight)
        for context, outcome_weights in weights.items()
        for outcome, weight in outcome_weights.items()
    ]
    sampler = WeightedSampler(
        spark.createDataFrame(counts, "given string, outcome string, n int"),
        ["given"],
        ["outcome"],
        "n",
    )
    input_df = spark.range(30_000).selectExpr(
        "id", "get(array(null, 'a', 'unseen'), int(id % 3)) as given"
    )
    samples = group_rows(collect_rows(sampler.draw(input_df, "xxhash64(id)")), "given")
    assert {context: len(rows) for context, rows in samples.items()} == {
        None: 10_000,
        "a": 10_000,
    }
    for context, outcome_weights in weights.items():
        probabilities = {
            outcome: weight / sum(outcome_weights.values())
            for outcome, weight in outcome_weights.items()
        }
        assert_frequencies((row["outcome"] for row in samples[context]), probabilities)


def test_weighted_sampler_splits_single_context_across_tasks(spark):
    counts_df = spark.range(500).selectExpr(
        "string(null) as given", "id as outcome", "1 as n"
    )
    with settings(spark, FORCE_SHUFFLE_CONFIG):
        sampler = WeightedSampler(counts_df, ["given"], ["outcome"], "n")
        sampled_df = sampler.draw(
            spark.range(6000).selectExpr("id", "string(null) as given"), "xxhash64(id)"
        )
        plan = sampled_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\(_context#\w+, \d+\)", plan)
        assert largest_task_share(sampled_df) < 0.2


def test_tag_pair_join_splits_skewed_tag_across_tasks(spark):
    events_df = frame(
        spark,
        "app_events",
        [event(event_no, tags=["~hub", f"tag{event_no}"]) for event_no in range(800)],
    )
    with settings(spark, FORCE_SHUFFLE_CONFIG | {"spark.sql.shuffle.partitions": "32"}):
        pairs_df = count_tag_pairs(events_df)
        assert largest_task_share(pairs_df) < 0.2
        assert pairs_df.count() == 800
