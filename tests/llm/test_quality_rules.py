"""Tests for line-level rules, document-level filtering and quality metrics."""

import re
from collections import Counter

import pytest

from clickloom.llm.jobs import quality_verdicts
from clickloom.llm.quality_rules import evaluate_quality, filter_clean_documents
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_table_rows,
    split_words,
)
from tests.support import collect_rows

# Synthetic lines, each mapped to the count column of the rule it violates.
BAD_LINES = {
    "Click here now": "n_punctuation_lines",
    "It ended. then six more words trail off here": "n_punctuation_lines",
    "BUY!! NOW!! CHEAP!! ###.": "n_punctuation_lines",
    "Home » Products » Garden tools » Spades.": "n_navigation_lines",
    "© Example Ltd. ALL RIGHTS RESERVED.": "n_boilerplate_lines",
}


def reference_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_metrics_match_reference_on_edge_case_rows(spark):
    result_rows = collect_rows(
        evaluate_quality(documents(spark, make_edge_case_rows(), clashing=True))
    )
    assert Counter((row["doc_id"], row["text"]) for row in result_rows) == Counter(
        make_edge_case_rows()
    )
    for row in result_rows:
        assert reference_measures(row["text"]).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])
        assert row["results"] == "mine"


@pytest.mark.parametrize("line", BAD_LINES)
def test_removes_failing_line_and_keeps_document(spark, line):
    texts = [
        f"{line}\n{prose(1)}",
        f"{prose(1)}\n\n{line}\n{prose(2)}",
        f"{prose(1)}\n{line}",
    ]
    result_rows = collect_rows(
        evaluate_quality(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    assert [row["cleaned_text"] for row in result_rows] == [
        prose(1),
        f"{prose(1)}\n\n{prose(2)}",
        prose(1),
    ]
    assert all(row["kept"] and row[BAD_LINES[line]] == 1 for row in result_rows)


def test_drops_document_when_more_than_half_of_text_is_removed(spark):
    line = prose(1, 20)
    texts = [
        f"{line}\n{'x' * len(line.replace(' ', ''))}",
        f"{line}\n{'x' * len(line.replace(' ', ''))}x",
    ]
    assert [
        row["text"]
        for row in collect_rows(
            filter_clean_documents(documents(spark, enumerate(texts)))
        )
    ] == [line]


def test_empty_input_returns_empty_output(spark):
    assert evaluate_quality(documents(spark, [])).select("kept").collect() == []


def test_filter_decisions_agree_with_quality_labels(spark, large_data_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(large_data_dir, "labels")
    }
    labeled_rows = [
        row
        for row in collect_rows(quality_verdicts(spark, large_data_dir))
        if row["doc_id"] in labels
    ]
    matches = [
        row["kept"] == labels[row["doc_id"]]
        for row in labeled_rows
        if not row["base_failed"]
    ]
    assert sum(matches) > 0.995 * len(matches)
