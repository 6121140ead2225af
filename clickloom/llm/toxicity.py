"""A toxicity classifier that runs a recurrent network over overlapping sliding windows of a text.

Each word is represented by a learned embedding concatenated with its max-pooled character n-gram embeddings, which
generalize to unseen spellings. A text's score comes from its highest-scoring windows. Labels apply to whole texts,
so training uses multiple-instance learning: it alternates between selecting each text's top window and fitting
the network on those windows.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickloom.llm import recurrent
from clickloom.llm.arrays import (
    distinct_pairs,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)
from clickloom.llm.texts import ALPHANUMERIC_TABLE, TextBatch, WordBatch
from clickloom.llm.training import (
    Calibration,
    TrainingSample,
    Scorer,
    draw_sample,
    sigmoid,
)

_GRAM_BYTES, _STEM_BYTES = 4, 8
_WINDOWS_PER_BATCH = 512
_TOP_K_WINDOWS = 3
# Pseudo-count of non-toxic texts added to every term, so toxicity is attributed to a stem before its rare variants.
_EVIDENCE_SMOOTHING = 3


@dataclass(frozen=True)
class NetworkConfig:
    """Hyperparameters for the network and its training schedule.

    :param window: number of words per window; a new window starts every ``stride`` words.
    :param max_terms: maximum vocabulary size, applied separately to words and character n-grams.
    :param rounds: number of times the top windows are selected; each round trains on ``steps`` batches.
    :param word_dropout: fraction of words represented only by their character n-grams during training.
    """

    window: int = 32
    stride: int = 24
    embedding: int = 6
    hidden: int = 12
    max_terms: int = 30_000
    rounds: int = 3
    steps: int = 80
    batch: int = 96
    rate: float = 0.02
    embedding_rate: float = 0.002
    word_dropout: float = 0.15


class _EncodedWindows(NamedTuple):
    """Texts as windows of word codes. Each code maps to a word id and a list of n-gram ids; the last code is padding."""

    windows: np.ndarray
    window_offsets: np.ndarray
    word_ids: np.ndarray
    gram_ids: np.ndarray
    gram_offsets: np.ndarray


@dataclass(frozen=True)
class WindowScorer:
    """The network and its vocabularies. Row 0 of both embedding tables represents out-of-vocabulary terms."""

    design: NetworkConfig
    words: pa.Array
    grams: pa.Array
    weights: recurrent.Weights
    calibration: Calibration | None = None

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is toxic. An empty text is scored as one empty window."""
        return self.calibration(self.alarms(self.read(texts)))

    def alarms(self, encoded: _EncodedWindows) -> np.ndarray:
        """Return each text's top-k window probabilities, highest first, so non-toxic windows do not dilute its score."""
        probs = sigmoid(self.window_logits(encoded).astype(float))
        ends = encoded.window_offsets[1:, None]
        sorted_probs = probs[
            np.lexsort([probs, lengths_to_segment_ids(np.diff(encoded.window_offsets))])
        ]
        return sorted_probs[
            np.maximum(
                ends - 1 - np.arange(_TOP_K_WINDOWS), encoded.window_offsets[:-1, None]
            )
        ]

    def read(self, texts: list[bytes]) -> _EncodedWindows:
        """Split texts into sliding windows that cover every word, and look up their word and n-gram ids."""
        words = WordBatch(TextBatch(texts), ALPHANUMERIC_TABLE, lower=True)
        codes, vocabulary = words.encode()
        window_counts = (
            -(-np.maximum(words.counts - self.design.window, 0) // self.design.stride)
            + 1
        )
        text_ids = lengths_to_segment_ids(window_counts)
        starts = words.offsets[text_ids] + ranges(0, window_counts) * self.design.stride
        positions = starts[:, None] + np.arange(self.design.window)
        positions[positions >= words.offsets[text_ids + 1, None]] = len(codes)

        grams, gram_counts = _extract_char_ngrams(vocabulary)
        word_codes, gram_ids = distinct_pairs(
            lengths_to_segment_ids(gram_counts), _lookup_term_ids(grams, self.grams)
        )
        return _EncodedWindows(
            np.append(codes, np.int32(len(vocabulary)))[positions],
            lengths_to_offsets(window_counts),
            np.append(_lookup_term_ids(vocabulary, self.words), 0),
            np.append(gram_ids, 0).astype(np.int32),
            lengths_to_offsets(np.append(np.bincount(word_codes), 1)),
        )

    def embed(self, encoded: _EncodedWindows) -> np.ndarray:
        """Return each code's input vector: its word embedding followed by its max-pooled n-gram embeddings."""
        gram_vectors = np.ascontiguousarray(self.weights["gram"].T).take(
            encoded.gram_ids, axis=1
        )
        max_pooled = np.maximum.reduceat(
            gram_vectors, encoded.gram_offsets[:-1], axis=1
        ).T
        return np.hstack(
            [self.weights["word"].take(encoded.word_ids, axis=0), max_pooled]
        )

    def window_logits(self, encoded: _EncodedWindows) -> np.ndarray:
        """Compute the logit of every window."""
        vectors = np.ascontiguousarray(self.embed(encoded))
        batches = np.split(
            encoded.windows,
            range(_WINDOWS_PER_BATCH, len(encoded.windows), _WINDOWS_PER_BATCH),
        )
        return np.concatenate(
            [
                recurrent.compute_logits(self.weights, vectors.take(batch.T, axis=0).mT)
                for batch in batches
            ]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5_000,
    max_bytes: int = 16 << 20,
    design: NetworkConfig = NetworkConfig(),
    seed: int = 0,
) -> Scorer:
    """Train a classifier to predict ``labels`` (``doc_id``, ``label``) from text alone.

    Training uses a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text. See
    :func:`clickloom.llm.training.draw_sample`, which also covers null and duplicate labels. If either class is
    missing, as with empty input, the model predicts the smoothed positive rate for every text.
    """
    sample = draw_sample(docs, labels, max_rows, max_bytes, seed)
    return sample.fallback() or fit_network(sample, design, seed)


def fit_network(
    sample: TrainingSample, design: NetworkConfig = NetworkConfig(), seed: int = 0
) -> WindowScorer:
    """Train the network on a sample that contains both classes."""
    rng = np.random.default_rng(seed)
    model = _init_model(sample, design, rng)
    encoded = _concat_encoded_windows([model.read(chunk) for chunk in sample.parts()])
    learning_rates = dict.fromkeys(model.weights, design.rate) | dict.fromkeys(
        ("word", "gram"), design.embedding_rate
    )
    optimizer = recurrent.Adam(model.weights, learning_rates)

    text_ids = lengths_to_segment_ids(np.diff(encoded.window_offsets))
    negative_windows = np.flatnonzero(~sample.labels[text_ids])
    # The network is untrained in the first round, so rank windows by the toxicity evidence in the initial embeddings.
    window_scores = (
        model.embed(encoded)[:, :: design.embedding]
        .sum(axis=1)[encoded.windows]
        .max(axis=1)
    )
    for round_index in range(design.rounds):
        if round_index:
            window_scores = model.window_logits(encoded)
        top_windows = np.lexsort([window_scores, text_ids])[
            encoded.window_offsets[1:] - 1
        ]
        for _ in range(design.steps):
            pools = (
                top_windows[sample.labels],
                top_windows[~sample.labels],
                negative_windows,
            )
            window_indices = np.concatenate(
                [rng.choice(pool, design.batch // len(pools)) for pool in pools]
            )
            batch = _build_training_batch(
                encoded, window_indices, design.word_dropout, rng
            )
            optimizer.step(
                _compute_gradients(
                    model, batch, sample.labels[text_ids[window_indices]]
                )
            )
    return replace(
        model, calibration=Calibration.fit(model.alarms(encoded), sample.labels)
    )


def _init_model(
    sample: TrainingSample, design: NetworkConfig, rng: np.random.Generator
) -> WindowScorer:
    """Randomly initialize the network, setting the first embedding dimension to each term's toxicity evidence."""
    word_counter = _TermCounter()
    gram_counter = _TermCounter()
    text_offset = 0
    for chunk in sample.parts():
        words = WordBatch(TextBatch(chunk), ALPHANUMERIC_TABLE, lower=True)
        codes, vocabulary = words.encode()
        text_ids, codes = distinct_pairs(words.owners() + text_offset, codes)
        word_counter.add(vocabulary, text_ids, codes, sample.labels)
        grams, counts = _extract_char_ngrams(vocabulary)
        encoded = grams.dictionary_encode()
        gram_codes = encoded.indices.to_numpy()[
            ranges(lengths_to_offsets(counts)[codes], counts[codes])
        ]
        gram_counter.add(
            encoded.dictionary,
            *distinct_pairs(np.repeat(text_ids, counts[codes]), gram_codes),
            sample.labels,
        )
        text_offset += len(chunk)

    weights = recurrent.init_weights(2 * design.embedding, design.hidden, rng)
    word_vocab, weights["word"] = word_counter.embeddings(design, rng)
    gram_vocab, weights["gram"] = gram_counter.embeddings(design, rng)
    return WindowScorer(design, word_vocab, gram_vocab, weights)


class _TermCounter:
    """Tracks the document frequency of each word or n-gram, and which terms occur in each toxic text."""

    def __init__(self) -> None:
        self._terms: list[pa.Array] = []
        self._tallies: list[tuple[np.ndarray, ...]] = []

    def add(
        self,
        terms: pa.Array,
        text_ids: np.ndarray,
        codes: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        """Accumulate distinct (text id, code) pairs, where each code is an index into ``terms``."""
        is_toxic = labels[text_ids]
        code_offset = sum(map(len, self._terms))
        self._terms.append(terms)
        self._tallies.append(
            (np.bincount(codes), text_ids[is_toxic], codes[is_toxic] + code_offset)
        )

    def embeddings(
        self, design: NetworkConfig, rng: np.random.Generator
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the vocabulary and its initial embeddings, selecting likely toxic terms first, then the most frequent."""
        encoded = pa.concat_arrays(self._terms).dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        counts, toxic_text_ids, toxic_codes = map(np.concatenate, zip(*self._tallies))
        doc_freqs = np.bincount(term_ids, counts)
        evidence = _fit_noisy_or(doc_freqs, toxic_text_ids, term_ids[toxic_codes])
        candidates = np.flatnonzero(doc_freqs > 2)
        selected = candidates[
            np.lexsort([-doc_freqs[candidates], evidence[candidates] < 0.01])
        ][: design.max_terms]
        vectors = rng.normal(0, 0.02, (len(selected) + 1, design.embedding)).astype(
            np.float32
        )
        vectors[1:, 0] = evidence[selected]
        return encoded.dictionary.take(selected), vectors


def _fit_noisy_or(
    doc_freqs: np.ndarray,
    text_ids: np.ndarray,
    term_ids: np.ndarray,
    n_iterations: int = 12,
) -> np.ndarray:
    """Score how likely each term is to make a text toxic on its own, given (toxic text id, term id) pairs.

    Fits a noisy-OR model by expectation-maximization. The terms in a toxic text share responsibility for its
    label, so a rare but benign word is explained away by a co-occurring insult.
    """
    term_probs = np.full(len(doc_freqs), 0.01)
    for _ in range(n_iterations):
        text_probs = -np.expm1(np.bincount(text_ids, np.log1p(-term_probs[term_ids])))
        expected_counts = np.bincount(
            term_ids,
            term_probs[term_ids] / (text_probs[text_ids] + 1e-9),
            len(doc_freqs),
        )
        term_probs = expected_counts / (doc_freqs + _EVIDENCE_SMOOTHING)
    return np.sqrt(term_probs)


def _extract_char_ngrams(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the n-grams of every word, each packed into an integer, and the n-gram count per word.

    A word's n-grams are its prefixes, which approximate its stem, then all byte 4-grams through its trailing space.
    """
    lengths = pc.binary_length(vocabulary).to_numpy()
    data = b"".join(
        [b"   ".join(vocabulary.to_numpy(zero_copy_only=False)), b" " * _STEM_BYTES]
    )
    n_prefixes = np.clip(lengths - _GRAM_BYTES + 1, 0, _STEM_BYTES - _GRAM_BYTES + 1)
    n_grams = np.maximum(lengths - 2, 1)
    word_indices = lengths_to_segment_ids(n_prefixes + n_grams)
    positions = ranges(-n_prefixes, n_prefixes + n_grams)
    starts = lengths_to_offsets(lengths + 3)[word_indices] + np.maximum(positions, 0)
    packed = np.ndarray(len(data) - 7, "<u8", data, strides=1)[starts]
    prefixes = packed << (8 * (9 - _GRAM_BYTES + np.minimum(positions, 0))).astype(
        np.uint64
    )
    return (
        pa.array(np.where(positions < 0, prefixes, packed & 0xFFFFFFFF)),
        n_prefixes + n_grams,
    )


def _lookup_term_ids(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(terms, vocabulary).fill_null(-1).to_numpy() + 1


def _concat_encoded_windows(chunks: list[_EncodedWindows]) -> _EncodedWindows:
    code_offsets = lengths_to_offsets(
        np.array([len(chunk.word_ids) for chunk in chunks])
    ).astype(np.int32)
    return _EncodedWindows(
        np.concatenate(
            [chunk.windows + offset for chunk, offset in zip(chunks, code_offsets)]
        ),
        lengths_to_offsets(
            np.concatenate([np.diff(chunk.window_offsets) for chunk in chunks])
        ),
        np.concatenate([chunk.word_ids for chunk in chunks]),
        np.concatenate([chunk.gram_ids for chunk in chunks]),
        lengths_to_offsets(
            np.concatenate([np.diff(chunk.gram_offsets) for chunk in chunks])
        ),
    )


def _build_training_batch(
    encoded: _EncodedWindows,
    window_indices: np.ndarray,
    word_dropout: float,
    rng: np.random.Generator,
) -> _EncodedWindows:
    """Batch the selected windows with only the codes they use, applying random circular shifts and word dropout."""
    window_size = encoded.windows.shape[1]
    positions = (
        np.arange(window_size)
        + rng.integers(window_size, size=(len(window_indices), 1))
    ) % window_size
    codes, windows = np.unique(
        encoded.windows[window_indices[:, None], positions], return_inverse=True
    )
    gram_counts = encoded.gram_offsets[codes + 1] - encoded.gram_offsets[codes]
    return _EncodedWindows(
        windows.reshape(len(window_indices), -1),
        np.arange(len(window_indices) + 1),
        encoded.word_ids[codes] * (rng.random(len(codes)) >= word_dropout),
        encoded.gram_ids[ranges(encoded.gram_offsets[codes], gram_counts)],
        lengths_to_offsets(gram_counts),
    )


def _compute_gradients(
    model: WindowScorer, batch: _EncodedWindows, labels: np.ndarray
) -> recurrent.Weights:
    """Compute the gradients of the mean log loss over a batch of windows."""
    vectors = model.embed(batch)
    dim = model.design.embedding
    logits, backward = recurrent.compute_logits_with_backward(
        model.weights, vectors[batch.windows.T].mT
    )
    gradients, d_inputs = backward((sigmoid(logits) - labels) / np.float32(len(labels)))

    d_vectors = _scatter_add(
        batch.windows.T.ravel(), d_inputs.mT.reshape(-1, 2 * dim), len(vectors)
    )
    codes = lengths_to_segment_ids(np.diff(batch.gram_offsets))
    is_max = model.weights["gram"][batch.gram_ids] == vectors[codes, dim:]
    gradients["word"] = _scatter_add(
        batch.word_ids, d_vectors[:, :dim], len(model.weights["word"])
    )
    gradients["gram"] = _scatter_add(
        batch.gram_ids, d_vectors[codes, dim:] * is_max, len(model.weights["gram"])
    )
    return gradients


def _scatter_add(indices: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(indices, column, n_rows).astype(values.dtype)
            for column in values.T
        ]
    )
