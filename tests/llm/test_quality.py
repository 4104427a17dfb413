"""Low-quality test documents are generated by deliberately corrupting synthetic prose."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from reelbook.llm.quality_classifier import (
    FEATURES,
    Shrinkage,
    fit_quality_model,
    score_quality,
)
from reelbook.llm.quality_rules import (
    drop_low_quality,
    fit_label_model,
    evaluate_quality,
)
from reelbook.llm.queries import quality_scores
from tests.comparison import PYTHON_NODES, assert_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, random_prose, table, words_of


def junk(rng: random.Random) -> str:
    words = random_prose(rng, rng.randint(30, 200)).split()
    doubled = " ".join(word for word in words for _ in range(2))
    return rng.choice([" | ".join(words), "### ".join(words), doubled])


def expected_base_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(9)
    tokens = ["a", "b", "A", "<é>", "\n", "\r\n", "\t"]
    texts = [" ".join(rng.choices(tokens, k=rng.randint(1, 80))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        "x\nx\n \n \nx \n",
        random_prose(rng, 30_000) * 2,
    ]

    quality_df = evaluate_quality(
        table(spark, [*enumerate(texts), (None, texts[0]), (1, texts[1])])
    )

    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [(i, *expected_base_counts(text)) for i, text in enumerate(texts)]
    expected += [(None, *expected[0][1:]), expected[1]]
    assert_rows(quality_df.select("doc_id", *stat_columns), expected)
    assert quality_df.filter("base_failed AND kept").count() == 0


def test_drops_junk_but_keeps_prose_that_fails_one_rule(spark, written_plans):
    rng = random.Random(10)
    good_texts = [random_prose(rng, rng.randint(15, 300)) for _ in range(100)]
    good_texts.append(random_prose(rng, 80).replace(".", ""))
    docs = table(
        spark, enumerate(good_texts + [junk(rng) for _ in range(30)] + EDGE_CASE_TEXTS)
    )

    filtered_df = drop_low_quality(docs)

    assert filtered_df.columns == docs.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(good_texts)
    assert not [
        node
        for node in PYTHON_NODES
        if node in "".join(written_plans) + get_physical_plan(filtered_df)
    ]


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(11)
    accuracies = [0.95, 0.85, 0.75, 0.6, 0.9]
    vote_counts = Counter()
    for _ in range(30_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        vote_counts[tuple(vote * (rng.random() < 0.6) for vote in votes)] += 1
    model = fit_label_model(list(vote_counts.items()), len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )


def test_quadratic_discriminant_matches_textbook_formula(spark):
    rng = np.random.default_rng(12)
    classes = [
        rng.normal(size=(size, len(FEATURES))) * scale
        for size, scale in ((60, 1.3), (140, 1))
    ]
    points = np.vstack(classes)
    rows = [(i, *point) for i, point in enumerate(points.tolist())]
    features = spark.createDataFrame(rows, ["doc_id", *FEATURES])
    labels = features.selectExpr("doc_id", "int(doc_id >= 60) AS label")

    model = fit_quality_model(features, labels, Shrinkage(0, 0))

    densities = []
    for samples in classes:
        covariance = np.cov(samples.T, bias=True)
        centered = points - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    assert model.probabilities(points) == pytest.approx(
        densities[1] / sum(densities), abs=1e-4
    )


@pytest.mark.parametrize("labelled", [0, 30, 60])
def test_scoring_handles_edge_case_texts_and_labels(spark, labelled):
    rng = random.Random(13)
    texts = [random_prose(rng, 90) for _ in range(40)] + [junk(rng) for _ in range(20)]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS + [random_prose(rng, 40_000)]),
        (None, texts[0]),
        (0, texts[0]),
    ]
    labels = [(i, int(i < 40)) for i in range(labelled)] * 2 + [
        (None, 1),
        (61, None),
        (999, 0),
    ]

    scored_df = score_quality(
        table(spark, rows), spark.createDataFrame(labels, "doc_id long, label int")
    )

    scores = scored_df.collect()
    score_by_id = dict(scores)
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert (
        score_by_id[None] == pytest.approx(score_by_id[0])
        and score_by_id[60] == score_by_id[61]
    )
    assert (
        labelled < 60
        or [score_by_id[i] > 0.5 for i in range(60)] == [True] * 40 + [False] * 20
    )


def test_held_out_documents_are_classified_accurately(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held_out = (
        quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.9
        )


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [])
    assert evaluate_quality(docs).collect() == []
    assert (
        score_quality(
            docs, spark.createDataFrame([], "doc_id long, label int")
        ).collect()
        == []
    )
