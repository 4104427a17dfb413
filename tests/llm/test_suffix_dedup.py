import random
import re
from collections import Counter
from math import inf

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelbook.llm.suffix_dedup import remove_repeated_windows
from reelbook.llm.suffixes import find_first_equal_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_words,
    random_prose,
    random_words,
    table,
)


def brute_force_suffix_dedup(rows: list[tuple], window: int) -> Counter:
    texts = [
        (inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank_by_window, expected = {}, Counter()
    for rank, data in sorted(texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                first_rank_by_window.setdefault(data[start : start + window], rank)
                < rank
            ):
                removed_mask[start : start + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removed_mask) if not removed
        )
        expected[None if rank == inf else rank, len(data), spans, kept_bytes] += 1
    return expected


def run_suffix_dedup(
    spark, rows: list[tuple], window: int, block_bytes: int
) -> Counter:
    result = remove_repeated_windows(table(spark, rows), window, block_bytes).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab" * 9]), max_size=30),
    st.integers(1, 40),
)
def test_radix_sort_finds_first_occurrence_of_each_window(chunks, depth):
    data = b"".join(chunks)
    starts = np.arange(len(data) - depth + 1)
    first_offsets = find_first_equal_suffixes(
        np.frombuffer(data, np.uint8), starts, depth
    )
    assert first_offsets.tolist() == [
        data.index(data[start : start + depth]) for start in starts
    ]


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(50, 5000), (50, 1 << 20), (5, 20_000)]
)
def test_removed_bytes_match_brute_force(spark, window, block_bytes):
    rng = random.Random(7)
    passage = random_prose(rng, 25)
    base_words = random_words(rng, 120)
    digits = str(7**200)
    texts = [
        f"{random_prose(rng, rng.randint(0, 30))}{passage}{random_prose(rng, 9)}"
        for _ in range(60)
    ]
    texts += [
        " ".join(mutate_words(rng, base_words, rng.randint(0, 9))) for _ in range(25)
    ]
    texts += [
        digits[:49],
        digits[:49],
        digits[50:100],
        digits[50:100],
        digits[:25],
        digits[25:50],
    ]
    texts += [
        "=" * 30_000,
        "x" + "=" * 9000,
        "ab" * 700,
        f"{digits[100:]} {digits[100:]}",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        random_prose(rng, 15_000) + passage,
        "é" + digits[110:],
        "ũ" + digits[110:],
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [
        (None, texts[0]),
        (None, "z" * 70),
        (900, "y" * 70),
        (900, "y" * 70),
        (900, "y" * 80),
    ]
    rng.shuffle(rows)

    assert run_suffix_dedup(
        spark, rows, window, block_bytes
    ) == brute_force_suffix_dedup(rows, window)


@pytest.mark.parametrize(
    "texts",
    [[], EDGE_CASE_TEXTS + ["a text with no repeat, that is longer than a window"]],
)
def test_removes_nothing_without_duplicates(spark, texts):
    rows = list(enumerate(texts))
    assert run_suffix_dedup(spark, rows, 50, 1 << 20) == brute_force_suffix_dedup(
        rows, 50
    )
