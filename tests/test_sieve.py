"""Test that key-only filtering, deduplication and range assignment agree with a full-row shuffle."""

from collections import Counter

import pytest

from clickloom.operators import sieve


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 1) as id")
    keys_df = df.filter("id % 20 = 0 or id is null")
    matched_rows = set(df.filter(sieve.may_be_among(keys_df, ["id"])).collect())
    assert set(keys_df.collect()) <= matched_rows and len(matched_rows) < 1100
    assert df.filter(sieve.may_be_among(keys_df.limit(0), ["id"])).isEmpty()


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_deduplication_is_exact_even_when_bloom_filter_is_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", words)
    df = spark.range(600).selectExpr("id as payload", "nullif(id % 500, 0) as id")
    deduplicated_df = sieve.deduplicate(df, ["id"], seen=spark.range(90, 110))
    assert deduplicated_df.columns == df.columns
    assert Counter(row.id for row in deduplicated_df.collect()) == Counter(
        [None, *range(1, 90), *range(110, 500)]
    )


@pytest.mark.parametrize("count", [1, 4, 5, 50])
def test_range_ids_follow_key_order(spark, tmp_path, count):
    df = spark.range(20).selectExpr("timestamp_seconds(nullif(id % 3, 0)) as at", "id")
    result_df = sieve.with_range_id(
        df, ["at", "id"], count, "range_no", str(tmp_path)
    ).orderBy("at", "id")
    assert [row.range_no for row in result_df.collect()] == [
        index * min(count, 20) // 20 for index in range(20)
    ]
