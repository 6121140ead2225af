"""Tests that each pipeline stage applies its filter and that clean documents are preserved."""

from collections import Counter

import pytest

import corpus_pipeline
from clickloom.llm.jobs import read_corpus_table
from clickloom.sources.workspace import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import collect_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_injected_defect_is_removed_by_expected_stage(spark, odd_corpus_dir):
    clean_rows = [(doc_id, prose(f"clean {doc_id}", 200)) for doc_id in range(12)]
    bad_rows = [
        (20, "Home | News | Sport | " * 10),
        (21, clean_rows[0][1].replace(" ", "  ")),
        (22, f"{prose('leak', 200)}\n{prose(5)}"),
    ]
    docs = documents(
        spark,
        [
            (doc_id, f"{text}\nThanks for reading.\nShare")
            for doc_id, text in clean_rows + bad_rows
        ],
    )
    remaining_bad_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, odd_corpus_dir), name)
        remaining_bad_ids.append(
            sorted(row.doc_id for row in docs.filter("doc_id >= 20").collect())
        )
    assert remaining_bad_ids == [[21, 22], [21, 22], [22], []]
    assert sorted((row.doc_id, row.text, row.n_chars) for row in docs.collect()) == [
        (doc_id, text, len(text)) for doc_id, text in clean_rows
    ]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, odd_corpus_dir, name):
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    result_df = STAGES[name](spark, docs, odd_corpus_dir)
    assert result_df.drop("copy_no").dtypes == docs.dtypes
    assert {
        row[column]
        for row in collect_rows(result_df)
        for column in CONFLICTING_COLUMN_NAMES
    } == {"mine"}
    assert STAGES[name](spark, documents(spark, []), odd_corpus_dir).collect() == []


def test_pipeline_end_to_end(spark, data_dir):
    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert (
        mixed_df.drop("copy_no").dtypes
        == read_corpus_table(spark, data_dir, "documents").dtypes
    )
    assert set(Counter(row.text for row in mixed_df.collect()).values()) == {1, 2}
