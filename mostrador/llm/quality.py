"""Document quality classifier using a regularised quadratic discriminant (Friedman, 1989) on text features."""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from operator import eq
from string import ascii_uppercase, digits

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.documents import (
    document_bytes,
    document_id,
    document_key,
    exclude_documents,
)
from mostrador.operators.joins import adaptive_skew_join
from mostrador.sources.scratch import materialize
from mostrador.sources.workers import map_rows, get_column_type

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    "\n",
    ".",
    ",;:",
    "!?",
    "#$%&*+<=>@^_~",
    "|/\\()[]{}",
)
_CHARACTER_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES], float
)

# Added to the ratio denominators so that very short texts do not produce extreme values.
_SMOOTHING_BYTES = 40
_SMOOTHING_WORDS = 6
_SCORING_BATCH_SIZE = 4096


def text_statistics(data: bytes) -> np.ndarray:
    """Compute log word count, log word length, and arcsine square roots of character and repetition ratios.

    The transforms stabilise the variances, which brings each class closer to a normal distribution.
    """
    words = data.split()
    word_counts = Counter(words)
    n_bigrams = max(len(words) - 1, 0)
    repetition_counts = [
        len(words) - len(word_counts),
        max(word_counts.values(), default=1) - 1,
        sum(map(eq, words, words[1:])),
        n_bigrams - len(set(pairwise(words))),
    ]
    char_counts = _CHARACTER_CLASS_MATRIX @ np.bincount(
        np.frombuffer(data, np.uint8), minlength=256
    )
    n_bytes = len(data) + _SMOOTHING_BYTES
    n_words = len(words) + _SMOOTHING_WORDS
    ratios = np.concatenate(
        [char_counts / n_bytes, np.divide(repetition_counts, n_words)]
    )
    return np.concatenate(
        [[math.log(n_words), math.log(n_bytes / n_words)], np.arcsin(np.sqrt(ratios))]
    )


@dataclass(frozen=True)
class _Gaussian:
    """Class-conditional Gaussian that stores the inverse Cholesky factor of its covariance for scoring."""

    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Binary QDA model: the prior log odds of label 1, plus one Gaussian per label if both had examples."""

    prior_log_odds: float
    classes: tuple[_Gaussian, ...] = ()

    @classmethod
    def from_moments(
        cls, moments: dict[int, np.ndarray], pooling: float, ridge: float
    ) -> "QuadraticDiscriminant":
        """Build a model from per-label sums of the outer products of ``[1, *features]``."""
        counts = [moments[label][0, 0] if label in moments else 0 for label in (0, 1)]
        prior_log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
        if not all(counts):
            return cls(prior_log_odds)

        def estimate_gaussian(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            mean = sums[0, 1:] / sums[0, 0]
            return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

        means, covariances = zip(
            *(estimate_gaussian(moments[label]) for label in (0, 1)), strict=True
        )
        pooled = np.average(covariances, axis=0, weights=counts)
        # Floor the variances so that a feature that was constant in training cannot dominate the score.
        variances = np.maximum(
            np.diag(estimate_gaussian(moments[0] + moments[1])[1]), 1e-3
        )
        regularised = [
            (1 - ridge) * ((1 - pooling) * cov + pooling * pooled)
            + ridge * np.diag(variances)
            for cov in covariances
        ]
        factors = [np.linalg.inv(np.linalg.cholesky(cov)) for cov in regularised]
        return cls(prior_log_odds, tuple(map(_Gaussian, means, factors)))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature vector."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            log_odds += self.classes[1].log_density(features) - self.classes[
                0
            ].log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def _extract_features(documents: Iterator[tuple]) -> Iterator[tuple]:
    return ((doc, text_statistics(data)) for doc, data in documents)


def _sum_moments(examples: Iterator[tuple]) -> Iterator[tuple]:
    sums = {}
    for label, features in examples:
        augmented = np.array([1.0, *features])
        sums[label] = sums.get(label, 0) + np.outer(augmented, augmented)
    return ((label, total.ravel()) for label, total in sums.items())


def _score_partition(
    model: QuadraticDiscriminant, documents: Iterator[tuple]
) -> Iterator[tuple]:
    while batch := list(islice(documents, _SCORING_BATCH_SIZE)):
        keys, features = zip(*batch, strict=True)
        yield from zip(keys, model.scores(np.array(features)).tolist(), strict=True)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize ``doc`` and its features (``statistics``) so that fitting and scoring read the texts only once."""
    documents = docs.select(document_key(), document_bytes())
    return materialize(
        map_rows(
            documents,
            _extract_features,
            f"doc {get_column_type(documents, 'doc')}, statistics array<double>",
        )
    )


def fit_discriminant(
    features: DataFrame, labels: DataFrame, pooling: float = 0.5, ridge: float = 0.1
) -> QuadraticDiscriminant:
    """Fit on documents with a ``quality`` label of 0 or 1, collecting only two small matrices to the driver.

    Each class covariance is shrunk toward the pooled covariance by ``pooling``, and toward a
    diagonal matrix by ``ridge``. Other labels and null ids are ignored, duplicate labels count once,
    and a document with both labels counts for both classes. If either class has no examples, every
    score is the smoothed prior of label 1, which is 0.5 when there are no labels.
    """
    if not 0 <= pooling <= 1 or not 0 < ridge <= 1:
        raise ValueError("pooling must lie in [0, 1] and ridge in (0, 1]")
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select(document_id(), F.col("quality").cast("int"))
        .distinct()
    )
    examples = adaptive_skew_join(
        features.select("doc.doc_id", "statistics"), valid_labels, ["doc_id"]
    )
    moment_entries = (
        map_rows(
            examples.select("quality", "statistics"),
            _sum_moments,
            "label int, sums array<double>",
        )
        .select("label", F.posexplode("sums").alias("cell", "value"))
        .groupBy("label", "cell")
        .sum("value")
    )
    sums: dict[int, list[float]] = {}
    for label, _, value in sorted(moment_entries.collect()):
        sums.setdefault(label, []).append(value)
    moments = {
        label: np.reshape(values, (math.isqrt(len(values)), -1))
        for label, values in sums.items()
    }
    return QuadraticDiscriminant.from_moments(moments, pooling, ridge)


def apply_discriminant(features: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Return ``doc`` and its ``score``. The ``model`` may have been fitted on a different corpus."""
    return map_rows(
        features,
        partial(_score_partition, model),
        f"doc {get_column_type(features, 'doc')}, score double",
    )


def _fit_and_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    features = document_statistics(docs)
    return apply_discriminant(features, fit_discriminant(features, labels))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the probability that its ``quality`` is 1.

    The model uses only the full text, so duplicate rows get the same score. Null and empty texts
    are scored as having no words. See :func:`fit_discriminant` for how labels are handled.
    """
    return _fit_and_score(docs, labels).select("doc.doc_id", "score")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``threshold``, with all their columns."""
    return exclude_documents(
        docs, _fit_and_score(docs, labels).filter(F.col("score") < threshold)
    )
