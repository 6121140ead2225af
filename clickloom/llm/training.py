"""Shared text classifier utilities: drawing a bounded training sample and scoring a corpus with a fitted model."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import lengths_to_offsets, runs
from clickloom.llm.documents import to_utf8_bytes
from clickloom.llm.tasks import SLICE_BYTES, share, with_text_results
from clickloom.session import create_local_dataframe
from clickloom.sources.workspace import interim_tables


class Scorer(Protocol):
    """A fitted classifier of bounded size."""

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each UTF-8 text."""


@dataclass(frozen=True)
class ConstantScorer:
    """Fallback model for a training sample that does not contain both classes."""

    probability: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the same score for every text."""
        return np.full(len(texts), self.probability)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a sigmoid that maps a model's raw outputs, one or more per text, to probabilities."""

    coefficients: np.ndarray

    @classmethod
    def fit(cls, outputs: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit a logistic regression of the smoothed labels on the outputs using Newton's method."""
        n_positives = labels.sum()
        targets = np.where(
            labels,
            (n_positives + 1) / (n_positives + 2),
            1 / (len(labels) - n_positives + 2),
        )
        features = np.column_stack([outputs, np.ones(len(outputs))])
        coefficients = np.zeros(features.shape[1])
        l2_penalty = 0.01 * np.eye(features.shape[1])
        for _ in range(50):
            probs = sigmoid(features @ coefficients)
            hessian = (
                features.T @ (features * (probs * (1 - probs))[:, None]) + l2_penalty
            )
            coefficients -= np.linalg.solve(
                hessian, features.T @ (probs - targets) + l2_penalty @ coefficients
            )
        return cls(coefficients)

    def __call__(self, outputs: np.ndarray) -> np.ndarray:
        return sigmoid(
            np.column_stack([outputs, np.ones(len(outputs))]) @ self.coefficients
        )


class TrainingSample(NamedTuple):
    """Untruncated texts and their boolean labels."""

    texts: list[bytes]
    labels: np.ndarray

    def fallback(self) -> ConstantScorer | None:
        """Return a constant scorer with the smoothed positive rate, or None if both classes are present."""
        n_positives = int(self.labels.sum())
        return (
            None
            if 0 < n_positives < len(self.labels)
            else ConstantScorer((n_positives + 1) / (len(self.labels) + 2))
        )

    def parts(self) -> Iterator[list[bytes]]:
        """Yield the texts in chunks of about ``SLICE_BYTES``."""
        starts = lengths_to_offsets(np.fromiter(map(len, self.texts), np.int64))[:-1]
        return (
            self.texts[start : start + count]
            for start, count in zip(*runs(starts // SLICE_BYTES))
        )


def draw_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int = 0
) -> TrainingSample:
    """Draw a deterministic sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    ``labels`` has columns ``doc_id`` and ``label``. Rows with a null in either are ignored, and an id with multiple
    labels takes the maximum. Labels are sampled first and broadcast, so the corpus is scanned but never shuffled.
    Texts that exceed the remaining byte budget are skipped, not truncated.
    """
    spark = docs.sparkSession
    valid_labels = labels.select(
        "doc_id", (F.col("label").cast("double") > 0).alias("label")
    ).dropna()
    ordered_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
    )
    labelled_df = docs.select("doc_id", to_utf8_bytes().alias("data")).join(
        F.broadcast(ordered_labels.limit(max_rows)), "doc_id"
    )
    with interim_tables(spark, "sample") as materialize:
        candidates_df = materialize(
            labelled_df.withColumn("ticket", F.xxhash64(F.lit(seed), "doc_id", "data"))
        )
        sizes_df = (
            candidates_df.select("ticket", F.length("data"))
            .distinct()
            .orderBy("ticket")
            .limit(max_rows)
        )
        sample_keys, remaining_bytes = [], max_bytes
        for sample_key, size in sizes_df.collect():
            if size <= remaining_bytes:
                sample_keys.append((sample_key,))
                remaining_bytes -= size
        sample_df = candidates_df.join(
            F.broadcast(create_local_dataframe(spark, sample_keys, "ticket long")),
            "ticket",
        )
        table = (
            sample_df.select("ticket", "data", "label")
            .distinct()
            .toArrow()
            .sort_by("ticket")
        )
    return TrainingSample(
        table["data"].to_pylist(), np.array(table["label"].to_pylist(), bool)
    )


def with_scores(docs: DataFrame, model: Scorer) -> DataFrame:
    """Add a ``score`` between 0 and 1 for each text, without truncation.

    A null text is scored as an empty string. Rows are scored independently, so ids may be null or duplicated. An
    existing ``score`` column is replaced, and empty input produces empty output.
    """
    return with_text_results(
        docs, partial(_score, share(docs.sparkSession, model)), "score double"
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _score(model: Callable[[], Scorer], texts: list[bytes]) -> dict[str, np.ndarray]:
    return {"score": model().score(texts)}
