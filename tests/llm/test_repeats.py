"""Tests that repeated substring detection is exact regardless of how the corpus is sharded."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickloom.llm.arrays import mask_to_spans
from clickloom.llm.jobs import read_corpus_table, repeated_passages
from clickloom.llm.repeat_routing import ROUTE_AGAIN, WindowRouter
from clickloom.llm.repeats import remove_repeated_substrings
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import collect_rows, settings

TIGHT_LIMITS = {
    "shard_bytes": 20_000,
    "max_rivals": 3,
    "max_copies": 2,
    "bucket_fragments": 900,
}


def assert_matches_reference(docs_df, window, **limits):
    result = collect_rows(
        remove_repeated_substrings(docs_df, window, **limits).withColumn(
            "tie", F.xxhash64("text")
        )
    )
    assert len(result) == docs_df.count()
    seen_windows, repeat_masks = set(), {}
    for row in sorted(
        result, key=lambda row: (row["doc_id"] is None, row["doc_id"], row["tie"])
    ):
        data = (row["text"] or "").encode()
        doc_key = (row["doc_id"], row["text"])
        if doc_key not in repeat_masks:
            repeat_masks[doc_key] = np.zeros(len(data), bool)
            for start in range(len(data) - window + 1):
                if data[start : start + window] in seen_windows:
                    repeat_masks[doc_key][start : start + window] = True
                seen_windows.add(data[start : start + window])
        assert [(span["start"], span["end"]) for span in row["spans"]] == list(
            zip(*mask_to_spans(repeat_masks[doc_key]))
        )
        assert (
            row["kept_bytes"]
            == np.frombuffer(data, np.uint8)[~repeat_masks[doc_key]].tobytes()
        )
    return result


@pytest.mark.parametrize("limits", [{}, TIGHT_LIMITS], ids=["usual", "tight"])
def test_edge_case_rows_match_reference(spark, limits):
    assert_matches_reference(
        documents(spark, make_edge_case_rows(), clashing=True), 100, **limits
    )


@pytest.mark.parametrize("window", [5, 40, 100])
def test_randomly_spliced_passages_match_reference(spark, window):
    rng = random.Random(window)
    passages = [prose(i, 40) for i in range(3)] + ["ab" * 90, "é" * 80]
    texts = [
        "".join(
            rng.choice(passages)[rng.randrange(60) : rng.randrange(60, 260)]
            for _ in range(rng.randrange(5))
        )
        for _ in range(60)
    ]
    # Use a small Arrow batch size so that skewed buckets span multiple batches.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert_matches_reference(
            documents(spark, enumerate(texts)),
            window,
            **TIGHT_LIMITS | {"bucket_fragments": 8},
        )


def test_many_single_byte_runs_match_reference(spark):
    assert_matches_reference(
        documents(spark, [(i, f"{i}{'-' * (100 + i)}") for i in range(30)]),
        100,
        **TIGHT_LIMITS,
    )


def test_duplicate_rows_produce_no_requests():
    text = prose(0).encode()
    zeros = np.zeros(500, np.int32)
    batch = pa.record_batch(
        {
            "doc": np.zeros(500, np.int64),
            "twin": zeros,
            "start": zeros,
            "data": [text] * 500,
        }
    )
    router = WindowRouter(100, 32)
    assert sum(map(len, router._route(router._parcels([batch] * 3, buckets=1)))) == 0


def test_match_requires_full_window_within_one_document(spark):
    passage = "".join(f"{i:03d}," for i in range(25))
    texts = [
        passage[:50],
        passage[50:],
        f"<{passage[:99]}>",
        f"({passage})",
        f"[{passage}]",
    ]
    result = assert_matches_reference(documents(spark, enumerate(texts)), 100)
    assert {row["doc_id"]: row["kept_bytes"] for row in result if row["spans"]} == {
        4: b"[]"
    }


def test_stored_corpus_and_report_match_reference(spark, data_dir):
    result = assert_matches_reference(
        read_corpus_table(spark, data_dir, "documents"), 100
    )
    report = collect_rows(repeated_passages(spark, data_dir))
    assert {
        (row["doc_id"], row["n_bytes"] - row["n_removed"], row["n_spans"])
        for row in report
    } == {(row["doc_id"], len(row["kept_bytes"]), len(row["spans"])) for row in result}


def test_empty_input_returns_no_rows(spark):
    assert assert_matches_reference(documents(spark, []), 100) == []


@pytest.mark.parametrize("bucket_fragments", [200, 500_000])
def test_cell_size_is_bounded_for_highly_duplicated_passage(bucket_fragments):
    texts = [f"{prose(i, 15)} {prose('shared', 30)}".encode() for i in range(3_000)]
    zeros = np.zeros(len(texts), np.int32)
    batches = pa.table(
        {"doc": np.arange(len(texts)), "twin": zeros, "start": zeros, "data": texts}
    ).to_batches(300)
    router = WindowRouter(
        100, 32, max_rivals=50, max_copies=20, bucket_fragments=bucket_fragments
    )
    requests = pa.Table.from_batches(
        router._route(router._parcels(batches, buckets=1))
    ).to_pylist()
    assert (
        max(
            Counter(
                row["cell"] for row in requests if row["role"] != ROUTE_AGAIN
            ).values()
        )
        < 500
    )
