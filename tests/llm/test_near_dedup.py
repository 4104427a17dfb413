import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelbook.llm.minhash import (
    NUM_PERMUTATIONS,
    SimilarityConfig,
    compute_shingle_sets,
    signature,
)
from reelbook.llm.near_dedup import drop_near_copies, mark_near_copies
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, mutate_words, random_words, table


def brute_force_near_dedup(
    rows: list[tuple], length: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - length + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + length]) for start in starts})
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    expected = []
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = {
            row[0] for row, row_label in zip(rows, labels) if row_label == label
        } - {None}
        min_id = min(member_ids, default=None)
        expected.append((doc_id, len(shingles), min_id, doc_id == min_id))
    return expected


def test_connected_components_match_brute_force_across_many_tiles(spark):
    rng = random.Random(3)
    base = random_words(rng, 110)
    long_doc = random_words(rng, 20_000)
    boundary_doc = random_words(rng, 22)
    # A large, loose cluster with many pairs just above or below the similarity threshold.
    texts = [
        mutate_words(rng, base, rng.choice([1, 1, 2, 2, 3, 5])) for _ in range(130)
    ]
    chain = [random_words(rng, 90)]
    for _ in range(12):
        chain.append(mutate_words(rng, chain[-1], 2))
    texts += chain + [
        base[:40] + random_words(rng, rng.randint(1, 30)) for _ in range(40)
    ]
    texts += [
        long_doc,
        mutate_words(rng, long_doc, 100),
        boundary_doc,
        boundary_doc[:19],
        boundary_doc[4:],
        ["a", "b"],
        ["A", "b"],
        ["a"],
    ]
    texts += [["É", "b"], ["é", "b"], *[random_words(rng, 50)] * 30]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    rows += [
        rows[0],
        (None, " ".join(chain[3])),
        (None, "quite alone here"),
        (5, "another text"),
    ]

    marked_df = mark_near_copies(
        table(spark, rows), SimilarityConfig(3, 0.85), block_shingles=10_000
    )

    assert_rows(marked_df.drop("identity"), brute_force_near_dedup(rows, 3, 85))


def test_empty_input_preserves_columns(spark):
    docs_df = table(spark, [])
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns and deduped_df.collect() == []


def test_minhash_collision_rate_matches_jaccard_similarity():
    rng = random.Random(4)
    texts = [random_words(rng, 100) for _ in range(300)]
    full_sets, subsets = (
        compute_shingle_sets(
            pa.array([" ".join(words[:num_words]) for words in texts]), 1
        )
        for num_words in (100, 85)
    )
    matches = np.array(
        [(signature(a) == signature(b)).sum() for a, b in zip(full_sets, subsets)]
    )
    assert matches.mean() == pytest.approx(0.85 * NUM_PERMUTATIONS, abs=1)
    assert matches.std() == pytest.approx(
        (0.85 * 0.15 * NUM_PERMUTATIONS) ** 0.5, abs=0.6
    )
    assert matches.min() >= SimilarityConfig(1, 0.85).min_matches


@pytest.mark.parametrize("settings", [(0, 0.8), (5, 1.1), (5, 0.01)])
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(*settings)
