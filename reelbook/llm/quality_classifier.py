"""A quality classifier using regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian over a few transformed statistics of the whole text. Its
covariance is shrunk toward the pooled covariance and then toward a diagonal (Friedman, 1989), and
factored once. A document's score is the posterior computed from the difference of the two
Mahalanobis log-densities. Moments are aggregated over all labelled documents, without sampling.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.arrays import (
    TokenizedTexts,
    split_batches_by_size,
    strings_to_bytes,
    splitmix64,
    run_start_mask,
    split_words,
)
from reelbook.llm.documents import resolve_binary_labels, doc_id, staged, text_or_empty
from reelbook.operators.skew import skew_safe_join

_BYTE_CLASSES = {
    "symbols": "#*$%&|<>{}[]~^=_\\",
    "digits": string.digits,
    "capitals": string.ascii_uppercase,
    "sentence_ends": ".!?",
    "line_breaks": "\n",
}
FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "stutters",
    "repeated_words",
    "repeated_phrases",
    "words",
    "word_length",
)
_SHORT_WORD_LENGTH = 3
_PHRASE_WORDS = 3
# Smoothing terms added to the ratio denominators, so very short texts do not get extreme values.
_EXTRA_BYTES, _EXTRA_WORDS = 50, 5
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Shrinkage:
    """Weights for shrinking a class covariance toward the pooled covariance, then a diagonal."""

    to_pooled: float = 0.1
    to_diagonal: float = 0.05


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: mean, inverse Cholesky factor and log-density constant."""

    mean: np.ndarray
    whitening: np.ndarray
    constant: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = np.einsum("df,wf->dw", features - self.mean, self.whitening)
        return self.constant - (whitened**2).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    """The fitted Gaussians for low-quality (label 0) and high-quality (label 1) documents."""

    low: Gaussian
    high: Gaussian

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.high.log_density(features) - self.low.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``score``, the probability of label 1."""

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = np.column_stack([batch[name].to_numpy() for name in FEATURES])
                scores = self.probabilities(matrix)
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return features.mapInArrow(score_batches, "doc_id long, score double")


def score_quality(
    docs: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and return a ``score`` for every row of ``docs``.

    The score depends only on the text, and a null text is treated as empty. Null labels and ids are
    excluded from training. If either class has no examples, every score is the smoothed prior of
    label 1. Duplicate rows get the same score, other columns are ignored, and empty input gives
    empty output.
    """
    features = staged(extract_document_features(docs)).rows
    return fit_quality_model(features, labels, shrinkage).score(features)


def fit_quality_model(
    features: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> QualityModel:
    """Fit the model to ``extract_document_features`` output joined to ``labels`` on ``doc_id``."""
    labelled = skew_safe_join(features, resolve_binary_labels(labels), "doc_id")
    counts, means, class_covs = _compute_class_moments(labelled)
    if not counts.all():
        means = np.zeros_like(means)
        class_covs = np.zeros_like(class_covs)
    priors = (counts + 1) / (counts.sum() + 2)
    pooled_cov = np.tensordot(priors, class_covs, 1)
    total_variance = pooled_cov.diagonal() + priors.prod() * (means[1] - means[0]) ** 2
    blended_covs = (
        1 - shrinkage.to_pooled
    ) * class_covs + shrinkage.to_pooled * pooled_cov
    diagonal = np.diag(shrinkage.to_diagonal * total_variance + _MIN_VARIANCE)
    covariances = (1 - shrinkage.to_diagonal) * blended_covs + diagonal
    return QualityModel(*map(Gaussian.of, means, covariances, priors))


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``FEATURES``: square roots of ratios and log-scaled sizes."""
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)])
    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        _extract_feature_batches, schema
    )


def _compute_class_moments(
    labelled: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row count, mean vector and covariance matrix of each class."""
    n_features = len(FEATURES)
    rows, columns = np.triu_indices(n_features)
    product_exprs = ", ".join(
        f"avg({FEATURES[i]} * {FEATURES[j]})" for i, j in zip(rows, columns)
    )
    moments = labelled.groupBy(F.col("label").cast("int")).agg(
        F.count("*"), F.array(*map(F.avg, FEATURES)), F.expr(f"array({product_exprs})")
    )
    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    for label, count, mean, second_moments in moments.collect():
        counts[label], means[label] = count, mean
        covariances[label, rows, columns] = covariances[label, columns, rows] = (
            second_moments
        )
        covariances[label] -= np.outer(mean, mean)
    return counts, means, covariances


def _extract_feature_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    byte_classes = _BYTE_CLASSES.values()
    class_mask = np.array(
        [[chr(byte) in chars for chars in byte_classes] for byte in range(256)]
    )
    for batch in split_batches_by_size(batches):
        data, bounds = strings_to_bytes(batch["text"])
        texts = np.split(data, bounds[1:-1])
        byte_counts = np.array([np.bincount(text, minlength=256) for text in texts])
        byte_ratios = (byte_counts @ class_mask).T / (np.diff(bounds) + _EXTRA_BYTES)

        words = split_words(batch["text"])
        word_counts = np.diff(words.bounds)
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        word_ratios = [
            words.totals(word_lengths <= _SHORT_WORD_LENGTH),
            words.totals(
                ~run_start_mask(words.codes) & ~run_start_mask(words.owners())
            ),
            _count_repeated_ngrams(words, 1),
            _count_repeated_ngrams(words, _PHRASE_WORDS),
        ] / (word_counts + _EXTRA_WORDS)
        sizes = [word_counts, words.totals(word_lengths) / np.maximum(word_counts, 1)]
        columns = [*np.sqrt(byte_ratios), *np.sqrt(word_ratios), *np.log1p(sizes)]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **dict(zip(FEATURES, columns))}
        )


def _count_repeated_ngrams(words: TokenizedTexts, length: int) -> np.ndarray:
    """Count, per text, the n-grams of ``length`` words that already occurred earlier in it."""
    doc_indices = words.owners()
    starts = np.flatnonzero(
        np.arange(len(doc_indices)) + length <= words.bounds[1:][doc_indices]
    )
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        ngram_hashes = splitmix64(
            ngram_hashes + words.codes[starts + offset].astype(np.uint64)
        )
    doc_bits = len(words.bounds).bit_length()
    keys = np.sort(
        doc_indices[starts].astype(np.uint64) << (64 - doc_bits)
        | ngram_hashes >> doc_bits
    )
    repeat_doc_indices = keys[~run_start_mask(keys)] >> (64 - doc_bits)
    return np.bincount(
        repeat_doc_indices.astype(np.int64), minlength=len(words.bounds) - 1
    )
