"""NB-SVM quality classifier: a support vector machine over naive Bayes features (Wang and Manning, 2012).

Each text is represented by binary word and word-shape n-gram features, scaled by their log-count ratio between
the two classes. A linear hinge-loss model is fitted on those features by dual coordinate descent
(Hsieh et al., 2008). Its margins are calibrated to probabilities with a sigmoid fitted on held-out rows.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from clickloom.llm.arrays import (
    to_binary_array,
    combine_hashes,
    run_start_mask,
    distinct_pairs,
    lengths_to_offsets,
)
from clickloom.llm.texts import NON_WHITESPACE_TABLE, TextBatch, WordBatch
from clickloom.llm.training import Calibration, TrainingSample, Scorer, draw_sample

_FEATURE_BITS = 20
_WORD_ORDER, _SHAPE_ORDER = 2, 3

# A word shape keeps punctuation and collapses each run of uppercase letters, digits or other letters to one character.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)

# Every nth row of the sample is held out for calibration.
_CALIBRATION_STEP = 5


@dataclass(frozen=True)
class LinearScorer:
    """A linear model over hashed n-grams, with a sigmoid that calibrates the normalized score to a probability."""

    weights: np.ndarray
    calibration: Calibration

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each UTF-8 text."""
        text_ids, features = _extract_ngram_features(texts)
        weight_sums = np.bincount(text_ids, self.weights[features], len(texts))
        return self.calibration(weight_sums / np.sqrt(np.bincount(text_ids)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> Scorer:
    """Train a classifier that predicts ``labels`` (``doc_id``, ``label``) from document text only.

    Training uses a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text. See
    :func:`clickloom.llm.training.draw_sample` for sampling and the handling of null and duplicate labels. If either
    class is missing, as with empty input, the model predicts the smoothed prior of label 1 for every text.
    """
    sample = draw_sample(docs, labels, max_rows, max_bytes, seed)
    return sample.fallback() or fit_nb_svm(sample, seed=seed)


def fit_nb_svm(
    sample: TrainingSample, cost: float = 1.0, min_count: int = 3, seed: int = 0
) -> LinearScorer:
    """Fit an NB-SVM on a sample with both classes. N-grams in fewer than ``min_count`` texts get zero weight."""
    rows = []
    for batch in sample.parts():
        text_ids, features = _extract_ngram_features(batch)
        rows += np.split(
            features.astype(np.int32), np.flatnonzero(run_start_mask(text_ids))[1:]
        )

    def fit(train_indices: np.ndarray) -> np.ndarray:
        examples = [rows[i] for i in train_indices]
        labels = sample.labels[train_indices]
        ratios = log_count_ratios(examples, labels, min_count)
        values = [
            ratios[features] / np.float32(np.sqrt(len(features)))
            for features in examples
        ]
        return (
            ratios * fit_hinge(examples, values, labels, len(ratios), cost, seed)[:-1]
        )

    sorted_indices = np.argsort(sample.labels, kind="stable")
    calibration_indices = sorted_indices[_CALIBRATION_STEP - 1 :: _CALIBRATION_STEP]
    weights = fit(sorted_indices)
    if len(set(sample.labels[calibration_indices])) == 2:
        calibration_weights = fit(np.setdiff1d(sorted_indices, calibration_indices))
    else:
        calibration_indices, calibration_weights = sorted_indices, weights
    margins = np.array(
        [
            calibration_weights[rows[i]].sum() / np.sqrt(len(rows[i]))
            for i in calibration_indices
        ]
    )
    return LinearScorer(
        weights, Calibration.fit(margins, sample.labels[calibration_indices])
    )


def log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, min_count: int
) -> np.ndarray:
    """Return the log ratio of each feature's relative document frequency in class 1 to that in class 0.

    Both frequencies get the same additive smoothing, so a feature absent from both classes is neutral.
    """
    counts = np.zeros((2, 1 << _FEATURE_BITS), np.float32)
    for features, label in zip(rows, labels):
        counts[int(label), features] += 1
    class_sizes = np.maximum(np.bincount(labels, minlength=2), 1)
    freqs = counts / class_sizes[:, None] + 1 / class_sizes.min()
    return (
        np.log(freqs[1] / freqs[0])
        * (counts.sum(axis=0) >= min(min_count, class_sizes.min()))
    ).astype(np.float32)


def fit_hinge(
    rows: list[np.ndarray],
    values: list[np.ndarray],
    labels: np.ndarray,
    num_features: int,
    cost: float,
    seed: int = 0,
    tolerance: float = 0.02,
    max_epochs: int = 200,
) -> np.ndarray:
    """Minimize ``|w|² / 2 + cost * hinge loss`` over sparse rows; return the weights followed by the bias.

    Each coordinate descent step optimizes one row's dual variable. As a shrinking heuristic, rows well outside
    the margin are skipped until the active set converges, and are then rechecked.
    """
    signs = np.where(labels, 1.0, -1.0)
    duals = np.zeros(len(rows))
    hessian_diag = [float(value @ value) + 1 for value in values]
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    rng = np.random.default_rng(seed)
    active = list(range(len(rows)))
    for _ in range(max_epochs):
        is_full_pass = len(active) == len(rows)
        max_violation = 0.0
        order = rng.permutation(active)
        active = []
        for i in order:
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[rows[i]] += np.float32(step * signs[i]) * values[i]
                bias = bias + step * signs[i]
                max_violation = max(max_violation, abs(gradient))
            if duals[i] or gradient < 0.2:
                active.append(i)
        if max_violation < tolerance:
            if is_full_pass:
                break
            active = list(range(len(rows)))
    return np.append(weights, np.float32(bias))


def _extract_ngram_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, hashed feature) pairs. Every text has at least a length feature."""
    words = WordBatch(TextBatch(texts), NON_WHITESPACE_TABLE)
    codes, vocabulary = words.encode()
    word_hashes, shape_hashes = (hashes[codes] for hashes in _hash_words(vocabulary))
    text_ids = words.owners()
    # Give a word a different shape hash when it repeats the previous word.
    shape_hashes += ~run_start_mask(word_hashes, text_ids)

    feature_groups = [
        (
            np.arange(len(texts)),
            combine_hashes(np.log2(words.counts + 1).astype(np.uint64), 1),
        )
    ]
    for tokens, order in ((word_hashes, _WORD_ORDER), (shape_hashes, _SHAPE_ORDER)):
        ngrams = combine_hashes(tokens, order)
        for offset in range(order):
            ngrams = combine_hashes(ngrams[:-1], tokens[offset:]) if offset else ngrams
            in_same_text = text_ids[: len(ngrams)] == text_ids[offset:]
            feature_groups.append(
                (text_ids[offset:][in_same_text], ngrams[in_same_text])
            )
    text_ids, hashes = map(np.concatenate, zip(*feature_groups))
    return distinct_pairs(text_ids, (hashes >> 64 - _FEATURE_BITS).astype(np.int64))


def _hash_words(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of each word's lowercase form and of its shape."""
    words = vocabulary.to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
    char_classes = np.frombuffer(b"".join(words).translate(_WORD_SHAPE_TABLE), np.uint8)
    keep_mask = run_start_mask(char_classes) | ~np.isin(char_classes, list(b"A0a"))
    keep_mask[offsets[:-1]] = True
    shapes = to_binary_array(
        char_classes[keep_mask], lengths_to_offsets(keep_mask)[offsets]
    ).to_numpy(zero_copy_only=False)
    return tuple(
        np.fromiter(map(xxh3_64_intdigest, forms), np.uint64)
        for forms in (map(bytes.lower, words), shapes)
    )
