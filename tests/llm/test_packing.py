import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelbook.llm import recipe
from reelbook.llm.cutting_stock import solve_cutting_stock
from reelbook.llm.packing import assemble_sequences, pack_documents
from reelbook.llm.tokens import Encoder, Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, random_prose, table

VOCABULARY = recipe.vocabulary()
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)
WORD_ENCODER = Encoder(VOCABULARY.definition, VOCABULARY.word_separator())
TEXT_FRAGMENTS = [
    "<|startoftext|>",
    "<|endoftext|>",
    "<|",
    "|>",
    "It's",
    "'ll",
    "ΟΔΟΣ",
    *" \ń\xa0e9.",
]


def ids_of(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(texts):
    ids, offsets = WORD_ENCODER.encode(pa.array(texts))
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_per_word_encoding_matches_tokenizer_around_punctuation():
    patterns = [
        "{0}",
        "a{0}B.",
        "{0}{0}'%",
        "It{0}",
        "{0}'s",
        ".{0}",
        "x.{0}",
        "{0}<|endoftext|>.",
    ]
    texts = [" ".join(patterns).format(chr(code_point)) for code_point in range(0x530)]
    ids, offsets = WORD_ENCODER.encode(pa.array(texts))
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("reelbook.llm.tokens._REMEMBERED_WORDS", 100)
    rng = random.Random(19)
    for text in [random_prose(rng, 80) for _ in range(4)] * 2:
        assert WORD_ENCODER.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_per_word_encoding_requires_tokenizer_that_drops_whitespace():
    byte_bpe_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert VOCABULARY.word_separator()
    assert Vocabulary.from_file(byte_bpe_path, 0).word_separator() is None


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**11), max_size=12
    )
)
def test_cutting_patterns_fit_capacity_and_meet_demand_exactly(demand):
    bins = solve_cutting_stock(demand, 40)
    placed = Counter()
    for pattern, count in bins.items():
        assert 0 < sum(pattern) <= 40
        placed.update(
            {length: per_bin * count for length, per_bin in Counter(pattern).items()}
        )
    assert placed == demand


def test_column_generation_finds_optimum_missed_by_first_fit():
    # First-fit decreasing needs 11,000 bins on this classic instance.
    assert (
        solve_cutting_stock({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100).total()
        == 9000
    )


def test_packs_every_token_exactly_once_with_little_padding(spark):
    rng = random.Random(16)
    texts = [random_prose(rng, rng.randint(1, 70)) for _ in range(300)] + [
        random_prose(rng, 9)
    ] * 150
    texts += [*EDGE_CASE_TEXTS, "a " * 255, random_prose(rng, 9000)]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]

    packed_df = pack_documents(
        table(spark, rows), VOCABULARY, capacity=256, length_classes=100
    )

    chunks = packed_df.collect()
    expected = Counter()
    sequences = defaultdict(bytes)
    for doc_id, text in rows:
        ids = np.array([*ids_of(text), recipe.EOS_TOKEN_ID], "<u4")
        expected.update(
            (doc_id, i, ids[i : i + 256].tobytes(), len(ids))
            for i in range(0, len(ids), 256)
        )
    assert (
        Counter((row.doc_id, row.start, row.ids, row.doc_tokens) for row in chunks)
        == expected
    )
    for chunk in sorted(chunks, key=lambda row: row.offset):
        assert 4 * chunk.offset == len(sequences[chunk.sequence_id])
        assert 4 * chunk.length == len(chunk.ids)
        sequences[chunk.sequence_id] += chunk.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(chunk.length for chunk in chunks) > 0.97 * 256 * len(sequences)

    for row in assemble_sequences(packed_df, capacity=256, pad_id=7).collect():
        padding = 0 if row.n_tokens.bit_count() == 1 else 256 - row.n_tokens
        assert (
            row.n_tokens <= 256
            and row.ids == sequences[row.sequence_id] + b"\7\0\0\0" * padding
        )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(table(spark, []), VOCABULARY).collect() == []
