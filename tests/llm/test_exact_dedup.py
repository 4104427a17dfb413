import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from reelbook.definitions import definition
from reelbook.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from reelbook.llm.perfect_hash import build_perfect_hash
from reelbook.llm.queries import exact_copies
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, table


@pytest.mark.parametrize("count", [1, 2, 7, 20_000])
def test_hash_is_minimal_and_perfect(count):
    digests = np.random.default_rng(count).integers(
        2**64, size=(count, 4), dtype=np.uint64
    )
    perfect_hash = build_perfect_hash(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(count))
    assert len(perfect_hash.bits) < 3.6 * count + 50


def test_perfect_hash_rejects_duplicate_digests():
    with pytest.raises(ValueError):
        build_perfect_hash(np.zeros((2, 4), np.uint64))


def test_keeps_one_row_per_text_including_hot_keys(spark):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, "One", "one ", *map(str, range(60))]
    rows = list(
        enumerate(texts + rng.choices(texts[:6] + texts[7:], k=120) + ["hot"] * 150)
    )
    rows += [
        rows[-1],
        rows[-1],
        (None, "hot"),
        (None, "no id"),
        (3, "another text of 3"),
    ]
    docs_df = table(spark, rows)

    marked_df = mark_exact_duplicates(docs_df, shard_rows=20)

    expected, seen = [], set()
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(set(group) - {None}, default=None)
        digest = sha256((text or "").encode()).digest()
        expected.append(
            (
                doc_id,
                keep_id,
                len(group),
                doc_id == keep_id and digest not in seen,
                digest,
            )
        )
        seen |= {digest} if doc_id == keep_id else set()
    assert_rows(marked_df.drop("identity"), expected)

    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        row[0] for row in expected if row[3]
    )


def test_saved_index_marks_seen_texts_and_deduplicates_new_texts_within_batch(
    spark, tmp_path
):
    history_df = table(spark, [(i, f"old {i % 50}") for i in range(100)])
    DigestIndex.of(history_df).save(str(tmp_path / "index"))
    new_rows = [
        (200, "old 7"),
        (201, "new"),
        (202, "new"),
        *((i, f"{i}") for i in range(300, 400)),
    ]

    marked_df = mark_exact_duplicates(
        table(spark, new_rows), DigestIndex.load(spark, str(tmp_path / "index"))
    )

    expected = [(200, 57, 2, False), (201, 202, 2, False), (202, 202, 2, True)]
    expected += [(i, i, 1, True) for i in range(300, 400)]
    assert_rows(marked_df.drop("digest", "identity"), expected)


def test_extending_index_preserves_existing_keep_ids(spark):
    index = DigestIndex.of(table(spark, [(1, "a"), (2, "b")]))
    index = index.extended(table(spark, [(3, "a"), (4, "c"), (5, "c")]))
    marked_df = mark_exact_duplicates(
        table(spark, [(7, "a"), (8, "b"), (9, "c")]), index
    )
    assert_rows(
        marked_df.select("doc_id", "keep_id", "group_size"),
        [(7, 1, 2), (8, 2, 1), (9, 5, 2)],
    )


def test_handles_empty_input_and_empty_index(spark):
    empty_df = table(spark, [])
    assert mark_exact_duplicates(empty_df).collect() == []
    assert (
        mark_exact_duplicates(table(spark, [(1, "a")]), DigestIndex.of(empty_df))
        .first()
        .kept
    )


def test_query_matches_sql_definition(spark, small_dir):
    assert_matches_sql(
        exact_copies(spark, small_dir), small_dir, definition("exact_copies")
    )
