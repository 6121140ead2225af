"""Tests for the quality and toxicity classifiers: training, held-out recall and scoring of edge-case text."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickloom.llm import recurrent
from clickloom.llm.jobs import quality_scores, toxicity_scores
from clickloom.llm.quality_model import fit_hinge, fit_quality_model
from clickloom.llm.toxicity import fit_network, fit_toxicity_model
from clickloom.llm.training import TrainingSample, draw_sample, with_scores
from clickloom.session import create_local_dataframe
from tests.llm.corpus import documents, make_edge_case_rows, prose, read_table_rows
from tests.support import collect_rows

FIT_FUNCTIONS = [fit_quality_model, fit_toxicity_model]
JOBS = [(quality_scores, "quality", 5, 0), (toxicity_scores, "toxic", 3, 1)]

# Minimum held-out recall for classes 0 and 1 of each label. About 6% of the stored texts labelled toxic contain
# nothing toxic, so no model can exceed 94% recall on that class.
MIN_RECALL = {"quality": (0.97, 0.99), "toxic": (0.99, 0.87)}


def labels(spark, rows):
    return create_local_dataframe(spark, list(rows), "doc_id long, label int")


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=array.shape)
        for name, array in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    gradients, d_inputs = recurrent.compute_logits_with_backward(weights, inputs)[1](
        d_logits
    )
    for array, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        base_logits = recurrent.compute_logits(weights, inputs)
        perturbation = rng.normal(size=array.shape) * 1e-7
        array += perturbation
        finite_difference = (
            recurrent.compute_logits(weights, inputs) - base_logits
        ) @ d_logits
        assert finite_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_coordinate_descent_finds_max_margin_solution():
    values = [np.array([value], np.float32) for value in (2, 5, -2, -3)]
    solution = fit_hinge(
        [np.array([0])] * 4,
        values,
        np.array([True, True, False, False]),
        1,
        cost=10,
        tolerance=1e-4,
    )
    assert solution == pytest.approx([0.5, 0], abs=1e-3)


def test_detects_unseen_spelling_of_toxic_word_anywhere_in_long_text():
    # The "toxic" words are synthetic.
    texts = [prose(i) for i in range(300)]
    texts[:60] = [
        text.replace(" ", f" wyrxq{'aeiou'[i % 5]} ", 1)
        for i, text in enumerate(texts[:60])
    ]
    model = fit_network(
        TrainingSample([text.encode() for text in texts], np.arange(300) < 60)
    )
    words = prose("unseen", 5_000).split()
    positions = [*range(40), 2_500, 5_000]
    toxic_texts = [
        " ".join([*words[:position], "WYRXQest!", *words[position:]]).encode()
        for position in positions
    ]
    assert model.score(toxic_texts).min() > 0.7
    assert model.score([" ".join(words).encode(), b""]).max() < 0.3


def test_sample_respects_limits_without_truncating_texts(spark):
    docs = documents(spark, make_edge_case_rows())
    labels_df = labels(spark, ((doc_id, 1) for doc_id, _ in make_edge_case_rows()))
    assert len(draw_sample(docs, labels_df, max_rows=7, max_bytes=10**9).texts) == 7
    sample = draw_sample(docs, labels_df, max_rows=100, max_bytes=5_000)
    assert 4_000 < sum(map(len, sample.texts)) <= 5_000
    assert set(sample.texts) <= {
        (text or "").encode() for _, text in make_edge_case_rows()
    }
    assert (
        draw_sample(docs.repartition(5), labels_df, max_rows=100, max_bytes=5_000).texts
        == sample.texts
    )


def test_sample_ignores_null_labels_and_uses_max_label_per_document(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (2, "b"), (3, None), (None, "d")])
    sample = draw_sample(
        docs,
        labels(spark, [(1, 0), (1, 1), (2, None), (3, 0), (None, 1), (9, 1)]),
        10,
        100,
    )
    assert sorted(zip(sample.texts, sample.labels)) == [(b"", False), (b"a", True)]


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_scores_edge_case_rows(spark, fit):
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    model = fit(
        docs,
        labels(
            spark, ((doc_id, (doc_id or 0) % 2) for doc_id, _ in make_edge_case_rows())
        ),
    )
    scored_rows = collect_rows(with_scores(docs, model))
    assert len(scored_rows) == len(make_edge_case_rows())
    for row in scored_rows:
        assert 0 <= row["score"] <= 1
        assert row["score"] == pytest.approx(
            model.score([(row["text"] or "").encode()])[0], abs=1e-4
        )


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_handles_degenerate_training_samples(spark, fit):
    docs = documents(spark, [(1, ""), (2, None)])
    assert fit(docs, labels(spark, [])).score([b"text"]) == [0.5]
    assert fit(docs, labels(spark, [(1, 1), (2, 1)])).score([b"text"]) == [0.75]
    assert 0 < fit(docs, labels(spark, [(1, 0), (2, 1)])).score([b"text"])[0] < 1
    assert (
        with_scores(
            documents(spark, []), fit(documents(spark, []), labels(spark, [(1, 1)]))
        ).collect()
        == []
    )


@pytest.mark.parametrize("job, label, folds, fold", JOBS)
def test_held_out_recall_meets_minimum(spark, large_data_dir, job, label, folds, fold):
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(large_data_dir, "labels")
    }
    scored_rows = collect_rows(job(spark, large_data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % folds == fold)
        for row in scored_rows
    )
    for value in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored_rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == value
        ]
        assert predictions.count(value) >= MIN_RECALL[label][value] * len(predictions)


@pytest.mark.parametrize("job, label, folds, fold", JOBS)
def test_held_out_labels_do_not_leak_into_training(
    spark, odd_corpus_dir, tmp_path, job, label, folds, fold
):
    rows = read_table_rows(odd_corpus_dir, "labels")
    for row in rows:
        if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold:
            row[label] = int(not row[label])
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_table_rows(odd_corpus_dir)),
        tmp_path / "documents.parquet",
    )
    assert collect_rows(job(spark, str(tmp_path))) == collect_rows(
        job(spark, odd_corpus_dir)
    )
