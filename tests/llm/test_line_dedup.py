"""Tests for frequent-line removal and for compaction of the line count store."""

from collections import Counter

import pytest

from clickloom.llm.line_dedup import (
    LineCountStore,
    with_frequent_lines_removed,
    hash_lines,
)
from tests.llm.corpus import ascii_lower, documents, make_edge_case_rows
from tests.support import collect_rows, settings


def key_of(line):
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def assert_matches_reference(spark, rows, min_docs, batches):
    doc_counts = Counter(
        key
        for _, text in set(rows)
        for key in set(map(key_of, (text or "").split("\n")))
    )
    result_df = with_frequent_lines_removed(
        documents(spark, rows, clashing=True), min_docs, batches
    )
    result_rows = collect_rows(result_df)
    assert Counter((row["doc_id"], row["text"]) for row in result_rows) == Counter(rows)
    for row in result_rows:
        lines = (row["text"] or "").split("\n")
        expected_lines = [
            line
            for line in lines
            if not key_of(line) or doc_counts[key_of(line)] < min_docs
        ]
        assert (row["n_lines"], row["n_dropped"]) == (
            len(lines),
            len(lines) - len(expected_lines),
        )
        assert row["kept_text"] == "\n".join(expected_lines)
    return result_df


@pytest.mark.parametrize("batches", [1, 4])
def test_edge_case_rows_match_reference(spark, batches):
    assert_matches_reference(spark, make_edge_case_rows(), 3, batches)


def test_keys_normalize_only_ascii_case_and_outer_whitespace_and_count_once_per_document(
    spark, split_heavy_groups
):
    texts = [
        "Menu\nÉté\n\nonly two\nonly two",
        " \tMENU\x0b\r\nété\n\nonly two",
        "menu\nété\n \n menu",
        "me nu",
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = assert_matches_reference(spark, list(enumerate(texts)), 3, 2)
    assert [row["n_dropped"] for row in result_df.orderBy("doc_id").collect()] == [
        1,
        1,
        1,
        0,
    ]


def test_empty_input_returns_empty_output(spark):
    assert_matches_reference(spark, [], 10, 1)


def test_store_compacts_runs_skips_known_frequent_lines_and_survives_restart(
    spark, tmp_path
):
    store_dir = str(tmp_path / "runs [1]")
    for batch_no in (0, 1, 1, 2, 3, 0, 4):
        store = LineCountStore(spark, store_dir, min_docs=2, fanout=2)
        store.add(
            batch_no,
            hash_lines(documents(spark, [(batch_no, f"footer\nline {batch_no}")])),
        )
    assert [(run.level, run.first, run.last) for run in store.live_runs()] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    merged_df = store._merged(store.live_runs())
    assert sorted(row["docs"] for row in merged_df.collect()) == [1, 1, 1, 1, 1, 2]
    assert "Exchange" not in merged_df._jdf.queryExecution().executedPlan().toString()
    assert store.frequent().count() == 1
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_store_rejects_mismatched_min_docs(spark, tmp_path):
    lines_df = hash_lines(documents(spark, [(1, "footer"), (2, "footer")]))
    LineCountStore(spark, str(tmp_path), min_docs=2).add(0, lines_df)
    with pytest.raises(ValueError, match="min_docs=2"):
        LineCountStore(spark, str(tmp_path), min_docs=3)


def test_streaming_dedup_uses_cumulative_line_counts(spark, tmp_path):
    input_batches = [
        [(1, "Footer\none"), (2, None)],
        [(3, "footer\nthree"), (3, "footer\nthree")],
        [(4, "four\n FOOTER"), (None, "")],
    ]
    texts_by_batch = {}

    def process_batch(batch_df, batch_no):
        store = LineCountStore(
            batch_df.sparkSession, str(tmp_path / "runs"), min_docs=3
        )
        texts_by_batch[batch_no] = sorted(
            row.text for row in store.clean(batch_no, batch_df).collect()
        )

    for rows in input_batches:
        docs = documents(spark, rows, clashing=True)
        docs.write.mode("append").parquet(str(tmp_path / "inbox"))
        writer = (
            spark.readStream.schema(docs.schema)
            .parquet(str(tmp_path / "inbox"))
            .writeStream.foreachBatch(process_batch)
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "offsets")
        ).awaitTermination()
    expected = {0: ["", "Footer\none"], 1: ["footer\nthree"] * 2, 2: ["", "four"]}
    assert texts_by_batch == expected
    process_batch(docs, 2)
    assert texts_by_batch == expected
