"""Toxicity scoring: a conditional random field tags the toxic spans of every document.

Per-word marginals are aggregated into a toxic word count. A logistic regression on that count and
its density, fitted to the document labels, converts it to a score.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.arrays import (
    SPANS_TYPE,
    TokenizedTexts,
    lengths_to_bounds,
    split_batches_by_size,
    find_marked_runs,
    spans_from_bounds,
    split_words,
    word_offsets,
)
from reelbook.llm.crf import SpanTagger, fit_tagger, minimise_lbfgs
from reelbook.llm.documents import doc_id, staged, text_or_empty
from reelbook.llm.toxic_words import (
    TrainingLimits,
    label_words,
    sample_training_documents,
)

_TOXIC_WORD_THRESHOLD = 0.5
_SCORE_FEATURES = (
    "1D",
    "log1p(toxic_words)",
    "log1p(100 * toxic_words / (n_words + 20))",
)
_SCORE_REGULARISATION = 0.05


def score_toxicity(
    docs: DataFrame, labels: DataFrame, bounds: TrainingLimits = TrainingLimits()
) -> DataFrame:
    """Train on document ``labels`` (``doc_id``, ``label``) and score every row of ``docs``.

    Returns ``doc_id``, a ``score`` from 0 to 1, and the toxic ``spans`` in code points. ``bounds``
    limits only the training data. The score depends solely on the full text, so duplicate rows get
    the same score, and a null or empty text scores like any other text without toxic words. Null
    labels and ids are ignored in training; if no toxic word is learnt, all scores are equal. Empty
    input gives an empty result.
    """
    with staged(sample_training_documents(docs, labels, bounds)) as sample:
        tagger = train_tagger(label_words(sample.rows, bounds), bounds)
        labelled_df = tag_documents(sample.rows, tagger).join(
            sample.rows.drop("text"), "doc_id"
        )
        score = _fit_document_score(labelled_df)
    return tag_documents(docs, tagger).select("doc_id", score.alias("score"), "spans")


def train_tagger(
    segments_df: DataFrame, bounds: TrainingLimits = TrainingLimits()
) -> SpanTagger:
    """Fit a tagger on a capped sample of short ``words`` rows with per-word toxicity ``tags``."""
    has_tag = F.array_contains("tags", True)
    sample_key = F.xxhash64("words", "tags")
    with staged(segments_df) as staged_segments:
        tagged_rows = (
            staged_segments.rows.filter(has_tag)
            .orderBy(sample_key)
            .take(bounds.tagged_stretches)
        )
        rows = tagged_rows + staged_segments.rows.filter(~has_tag).orderBy(
            sample_key
        ).take(bounds.plain_stretches)
    all_words = pa.array([word for row in rows for word in row.words], pa.string())
    encoded = all_words.dictionary_encode()
    lengths = [len(row.words) for row in rows]
    words = TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_bounds(lengths)
    )
    return fit_tagger(words, np.array([tag for row in rows for tag in row.tags], bool))


def tag_documents(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``toxic_words`` and the toxic ``spans`` for each row.

    ``toxic_words`` sums the squared marginals, so low probabilities do not add up in long texts.
    """
    schema = f"doc_id long, n_words long, toxic_words double, spans {SPANS_TYPE}"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        partial(_tag_batches, tagger=tagger), schema
    )


def _fit_document_score(labelled_df: DataFrame) -> Column:
    rows = sorted(labelled_df.selectExpr("double(label)", *_SCORE_FEATURES).collect())
    matrix = np.array(rows, float).reshape(-1, 1 + len(_SCORE_FEATURES))
    labels, features = matrix[:, 0], matrix[:, 1:]

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        log_norms = np.logaddexp(0, log_odds)
        loss = (
            log_norms - labels * log_odds
        ).sum() + _SCORE_REGULARISATION * weights @ weights / 2
        return (
            loss,
            (np.exp(log_odds - log_norms) - labels) @ features
            + _SCORE_REGULARISATION * weights,
        )

    weights = minimise_lbfgs(loss_and_gradient, np.zeros(len(_SCORE_FEATURES))).tolist()
    log_odds = sum(
        F.expr(term) * weight for term, weight in zip(_SCORE_FEATURES, weights)
    )
    return 1 / (1 + F.exp(-log_odds))


def _tag_batches(
    batches: Iterable[pa.RecordBatch], tagger: SpanTagger
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        words = split_words(batch["text"])
        marginals = tagger.marginals(words)
        run_starts, run_ends = find_marked_runs(
            marginals >= _TOXIC_WORD_THRESHOLD, words.bounds
        )
        word_starts, word_ends, _ = word_offsets(batch["text"])
        spans = spans_from_bounds(
            word_starts[run_starts],
            word_ends[run_ends - 1],
            run_starts.searchsorted(words.bounds),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "toxic_words": words.totals(marginals**2),
                "spans": spans,
            }
        )
