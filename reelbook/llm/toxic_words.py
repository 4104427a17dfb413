"""Derive token labels from document labels by distant supervision.

A cue is a word or word prefix that occurs mostly in toxic documents, and more often than chance
would explain. Words in a toxic document that match a cue are tagged as toxic; all others are not.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.arrays import (
    split_batches_by_size,
    concat_ranges,
    run_start_mask,
    split_words,
)
from reelbook.llm.crf import word_features
from reelbook.llm.documents import resolve_binary_labels, doc_id, text_or_empty
from reelbook.llm.minhash import compute_shingle_sets, signature
from reelbook.operators.skew import top_n_per_group

WORDS_PER_SEGMENT = 16

_MIN_CUE_PRECISION = 0.6
# Minimum log-likelihood ratio. About one feature in e^10 reaches it by chance.
_MIN_CUE_EVIDENCE = 10
# A document counts as evidence for a prefix once per distinct matching word, up to this cap.
_MAX_EVIDENCE_WORDS = 3
_CLUSTER_KEY_HASHES = 3


@dataclass(frozen=True)
class TrainingLimits:
    """Caps on the training data: documents per label, cues, and tagged and untagged segments."""

    toxic_documents: int = 4_000
    clean_documents: int = 16_000
    cues: int = 100_000
    tagged_stretches: int = 5_000
    plain_stretches: int = 10_000


def label_words(sample_df: DataFrame, limits: TrainingLimits) -> DataFrame:
    """Split texts with a boolean ``label`` into segments of ``words`` and their ``tags``."""
    length = F.length("text")
    toxic_chars, total_chars = sample_df.agg(
        F.sum(F.when(F.col("label"), length)), F.sum(length)
    ).first()
    cues = _find_cues(
        sample_df, ((toxic_chars or 0) + 1) / ((total_chars or 0) + 2), limits.cues
    )
    return sample_df.mapInArrow(
        partial(_tag_segments, cues=cues), "words array<string>, tags array<boolean>"
    )


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits
) -> DataFrame:
    """Return a capped sample of labelled documents: ``doc_id``, ``text`` and a boolean ``label``.

    Only one document per near-duplicate cluster is kept, as the cluster's rare words would
    otherwise all look like cues.
    """
    labels = resolve_binary_labels(labels)
    label_samples = [
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
        for label, max_docs in (
            (True, limits.toxic_documents),
            (False, limits.clean_documents),
        )
    ]
    sample_df = (
        docs.select(doc_id(), text_or_empty())
        .join(F.broadcast(reduce(DataFrame.union, label_samples)), "doc_id")
        .mapInArrow(
            _add_cluster_keys,
            "doc_id long, text string, label boolean, family array<long>",
        )
    )
    for hash_idx in range(_CLUSTER_KEY_HASHES):
        keyed_df = sample_df.withColumn("kin", F.col("family")[hash_idx])
        sample_df = top_n_per_group(keyed_df, ["label", "kin"], ["doc_id", "text"], 1)
    return sample_df.select("doc_id", "text", "label")


def _add_cluster_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        keys = [
            signature(shingles)[:_CLUSTER_KEY_HASHES]
            for shingles in compute_shingle_sets(batch["text"], 3)
        ]
        yield batch.append_column("family", pa.array(keys))


def _find_cues(sample_df: DataFrame, toxic_share: float, max_cues: int) -> np.ndarray:
    count_cols = ("toxic", "clean", "evidence")
    toxic, clean, evidence = map(F.col, count_cols)
    log_likelihood_ratio = sum(
        F.when(count > 0, count * F.log(count / (evidence + clean) / share)).otherwise(
            0
        )
        for count, share in ((evidence, toxic_share), (clean, 1 - toxic_share))
    )
    cues_df = (
        sample_df.mapInArrow(
            _count_features, "feature long, toxic long, clean long, evidence long"
        )
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter((toxic > 1) & (toxic >= _MIN_CUE_PRECISION * (toxic + clean)))
        .filter(log_likelihood_ratio >= _MIN_CUE_EVIDENCE)
        .orderBy(log_likelihood_ratio.desc(), "feature")
    )
    return np.array([row["feature"] for row in cues_df.take(max_cues)], np.int64)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        words, num_docs = split_words(batch["text"]), len(batch)
        feature_ids = word_features(words.vocabulary)
        features, feature_idx = np.unique(feature_ids, return_inverse=True)
        _, canonical_idx, form_idx = np.unique(
            feature_ids[:, 0], return_index=True, return_inverse=True
        )
        # Find each document's distinct words, then their features, using composite keys of the
        # form ``index * num_docs + document``.
        word_keys = np.sort(
            canonical_idx[form_idx[words.codes]] * num_docs + words.owners()
        )
        word_idx, doc_idx = np.divmod(word_keys[run_start_mask(word_keys)], num_docs)
        feature_keys, word_counts = np.unique(
            feature_idx[word_idx] * num_docs + doc_idx[:, None], return_counts=True
        )
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)[
            feature_keys % num_docs
        ]
        counts = {
            "toxic": is_toxic,
            "clean": ~is_toxic,
            "evidence": is_toxic * np.minimum(word_counts, _MAX_EVIDENCE_WORDS),
        }
        totals = {
            name: np.bincount(feature_keys // num_docs, values, len(features)).astype(
                np.int64
            )
            for name, values in counts.items()
        }
        yield pa.record_batch({"feature": features, **totals})


def _tag_segments(
    batches: Iterable[pa.RecordBatch], cues: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split documents into segments and tag the cue words of toxic documents.

    Untagged segments of toxic documents are dropped, as they may contain an unknown toxic word.
    """
    for batch in split_batches_by_size(batches):
        words = split_words(batch["text"])
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)[words.owners()]
        tags = (
            np.isin(word_features(words.vocabulary), cues).any(axis=1)[words.codes]
            & is_toxic
        )
        word_counts = np.diff(words.bounds)
        starts = np.flatnonzero(
            concat_ranges(np.zeros_like(word_counts), word_counts) % WORDS_PER_SEGMENT
            == 0
        )
        bounds = np.append(starts, len(tags)).astype(np.int32)
        segments = pa.record_batch(
            {
                "words": pa.ListArray.from_arrays(
                    bounds, words.vocabulary.take(words.codes)
                ),
                "tags": pa.ListArray.from_arrays(bounds, pa.array(tags)),
            }
        )
        yield segments.filter(
            pa.array(np.logical_or.reduceat(tags, starts) | ~is_toxic[starts])
        )
