"""Tests that a mix meets its source targets, caps upsampling, and is a subset of mixes with larger budgets."""

from collections import Counter

import pytest

from clickloom.llm.jobs import read_corpus_table, source_mix, build_standard_mix
from clickloom.llm.mixing import plan_mix
from clickloom.session import create_local_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_table_rows,
    split_words,
)
from tests.support import group_rows, collect_rows, settings


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while weights:
        rate = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2 * sizes[source]
            for source in weights
            if rate * weights[source] > 2 * sizes[source]
        }
        targets |= capped_targets or {
            source: rate * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_mix_matches_targets(shares, copies_of_a_row=1):
    rows_by_source = group_rows(shares, "source")
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
        tolerance = copies_of_a_row * max(row["size"] for row in rows) / 2
        assert abs(sum(row["taken"] for row in rows) - target) <= tolerance + 1e-6


def test_mix_meets_targets_and_is_independent_of_partitioning(spark, data_dir):
    shares = collect_rows(source_mix(spark, data_dir))
    assert_mix_matches_targets(shares)
    expected_sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_table_rows(data_dir)
    }
    assert {row["doc_id"]: row["size"] for row in shares} == expected_sizes
    repartitioned_shares_df = build_standard_mix(
        read_corpus_table(spark, data_dir, "documents").repartition(5)
    ).shares()
    assert group_rows(collect_rows(repartitioned_shares_df), "doc_id") == group_rows(
        shares, "doc_id"
    )


def test_mix_handles_edge_case_rows(spark, split_heavy_groups):
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mix = build_standard_mix(docs)
        shares = collect_rows(mix.shares())
        mixed_df = mix.apply(docs)
    assert len(shares) == len(make_edge_case_rows())
    assert_mix_matches_targets(shares, copies_of_a_row=3)
    assert mixed_df.columns == [*docs.columns, "copy_no"]
    expected_counts = Counter(
        row["doc_id"] for row in shares for _ in range(row["copies"])
    )
    assert Counter(row["doc_id"] for row in collect_rows(mixed_df)) == expected_counts


def test_large_buckets_yield_exact_counts_and_smaller_mix_is_subset_of_larger(spark):
    docs = spark.range(40_000).selectExpr(
        "id as doc_id", "'word' as text", "if(id < 100, 'unwanted', 'web') as source"
    )
    weights_df = create_local_dataframe(
        spark, [("web", 1.0)], "source string, weight double"
    )
    small_mix_ids, large_mix_ids = (
        {
            row.doc_id
            for row in plan_mix(docs, weights_df, budget)
            .shares()
            .filter("copies > 0")
            .collect()
        }
        for budget in (0.25, 0.5)
    )
    assert (len(small_mix_ids), len(large_mix_ids)) == (10_000, 20_000)
    assert small_mix_ids < large_mix_ids and min(large_mix_ids) >= 100


def test_mix_handles_empty_and_blank_corpora(spark):
    assert build_standard_mix(documents(spark, [])).shares().collect() == []
    assert [
        row.taken
        for row in build_standard_mix(documents(spark, [(1, None), (2, " ")]))
        .shares()
        .collect()
    ] == [0, 0]
