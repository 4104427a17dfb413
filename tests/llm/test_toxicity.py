"""The insults in these tests are made-up words."""

import random
from itertools import product

import numpy as np
import pytest

from reelbook.llm.crf import forward_backward
from reelbook.llm.queries import toxicity_scores
from reelbook.llm.toxicity import score_toxicity, tag_documents, train_tagger
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_words,
    random_prose,
    random_words,
    table,
)

LABEL_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize("length", [1, 2, 5, 8, 11])
def test_forward_backward_matches_sum_over_all_tag_sequences(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 3, length)
    coupling = rng.normal(0, 2)
    is_continuation = np.arange(length) % 6 > 0
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    adjacent_pairs = (
        tag_sequences * np.roll(tag_sequences, 1, axis=1) * is_continuation
    ).sum(axis=1)
    weights = np.exp(tag_sequences @ scores + coupling * adjacent_pairs)

    marginals, expected_pairs, log_partition = forward_backward(
        scores, coupling, is_continuation
    )

    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert expected_pairs == pytest.approx(weights @ adjacent_pairs / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_crf_tags_ambiguous_word_only_next_to_an_insult(spark):
    rng, rows = random.Random(14), []
    for _ in range(150):
        rows.append(
            ([*random_words(rng, 4), "zorkish", "plum"], [False] * 4 + [True] * 2)
        )
        rows.append(([*random_words(rng, 4), "plum", "tart"], [False] * 6))
    tagger = train_tagger(
        spark.createDataFrame(rows, "words array<string>, tags array<boolean>")
    )

    toxic_doc, benign_doc = sorted(
        tag_documents(
            table(spark, enumerate(["é zorkish plum", "a plum tart"])), tagger
        ).collect()
    )

    assert toxic_doc.toxic_words > 1.8 and [
        tuple(span) for span in toxic_doc.spans
    ] == [(2, 14)]
    assert benign_doc.toxic_words < 0.1 and benign_doc.spans == []


def test_spans_learned_from_document_labels_generalize_to_unseen_inflections(spark):
    rng = random.Random(15)
    insults = ["Zorkwit", "zorkwits,", "zorkwitted", "quaxx"]
    vocabulary = random_words(rng, 300)

    def make_text(*extra_words: str) -> str:
        words = rng.choices(vocabulary, k=60) + list(extra_words)
        return " ".join(rng.sample(words, len(words)))

    near_duplicate_base = random_words(rng, 80)
    toxic_texts = [make_text(*rng.sample(insults, 2)) for _ in range(30)]
    toxic_texts += [
        " ".join([*mutate_words(rng, near_duplicate_base, 1), "quaxx"])
        for _ in range(15)
    ]
    train_texts = toxic_texts + [make_text() for _ in range(200)]
    unseen_texts = [
        f"🙂 Zorkwitless {make_text()} zorkwitty.",
        " ".join(near_duplicate_base),
        random_prose(rng, 40_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(train_texts + unseen_texts),
        (None, "no id"),
        (0, train_texts[0]),
    ]
    labels = [(i, int(i < len(toxic_texts))) for i in range(len(train_texts))] + [
        (None, 1),
        (1, None),
        (2, 1),
    ]

    scored = score_toxicity(
        table(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    ).collect()

    flagged_ids = sorted(row.doc_id for row in scored if row.score >= 0.7)
    assert len(scored) == len(rows) and flagged_ids == [
        0,
        *range(len(toxic_texts)),
        len(train_texts),
    ]
    spans = next(row.spans for row in scored if row.doc_id == len(train_texts))
    assert [unseen_texts[0][start:end] for start, end in spans] == [
        "Zorkwitless",
        "zorkwitty.",
    ]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_scores_are_equal_without_toxic_words(spark, texts):
    labels = spark.createDataFrame(
        [(i, i % 2) for i in range(len(texts))], LABEL_SCHEMA
    )
    scored_df = score_toxicity(table(spark, enumerate(texts)), labels)
    rows = sorted(scored_df.collect())
    assert rows == [(i, pytest.approx(rows[0].score), []) for i in range(len(texts))]


def test_held_out_documents_are_classified_accurately(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held_out = (
        toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.02
