"""Encode texts as token ids on the executors, using the ``tokenizers`` library."""

import json
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, repeat
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from reelbook.llm.arrays import lengths_to_bounds, concat_ranges, split_words

# Normalizers that never look across whitespace, and the pre-tokenizer split that discards it.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Latin and Cyrillic letters that those normalizers only lowercase, one-to-one and without context.
_LETTERS = "".join(
    letter
    for letter in map(chr, chain(range(0x180), range(0x400, 0x460)))
    if letter.isalpha() and len(letter.lower()) == 1
)

# An encoder clears its word cache once it exceeds this many entries.
_REMEMBERED_WORDS = 800_000
_WORDS_PER_CALL = 500


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer definition, shipped to executors, and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Vocabulary":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def word_separator(self) -> str | None:
        """Return a special token to separate words, or None if they cannot be encoded one by one."""
        config = json.loads(self.definition)
        normalizer = config["normalizer"] or {"normalizers": []}
        pre_tokenizer = config["pre_tokenizer"]
        added_tokens = [token["content"] for token in config["added_tokens"]]
        steps = normalizer.get("normalizers", [normalizer])
        is_wordwise = (
            all(step in _WORDWISE_NORMALIZERS for step in steps)
            and pre_tokenizer is not None
            and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[:1]
            == [_WORDWISE_SPLIT]
            and all(token.split() == [token] for token in added_tokens)
            and all(
                token.lstrip(_LETTERS).rstrip(string.punctuation)
                for token in added_tokens
            )
            and not config["model"].get("dropout")
        )
        return added_tokens[0] if is_wordwise and added_tokens else None

    def worker_encoder(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Return a function that lazily creates and reuses one encoder per Python worker.

        Only the definition is broadcast. A worker retains the broadcast value between tasks, and
        with it the word cache. A new worker produces the same ids but starts with a cold cache.
        """
        broadcast = spark.sparkContext.broadcast(
            SimpleNamespace(definition=self.definition)
        )
        separator = self.word_separator()

        def get_encoder() -> Encoder:
            if not hasattr(broadcast.value, "encoder"):
                broadcast.value.encoder = Encoder(broadcast.value.definition, separator)
            return broadcast.value.encoder

        return get_encoder


class Encoder:
    """Produces exactly the same ids as ``Tokenizer.encode`` without special tokens.

    With a ``separator``, each distinct word is encoded once and cached, and texts are assembled
    from the cached ids. Most words are a stem of letters plus optional trailing punctuation, so
    ``Word`` and ``word,`` share one stem, which needs neither normalising nor splitting. Any other
    word is encoded whole.
    """

    def __init__(self, definition: str, separator: str | None):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = separator
        self._stem_tokenizer = (
            _build_post_split_tokenizer(self._tokenizer) if separator else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        if self._separator is None:
            ids, lengths = _encode_each(texts.to_pylist(), self._tokenizer)
            return ids, lengths_to_bounds(lengths)
        if len(self._entries) > _REMEMBERED_WORDS:
            self._forget()
        words = split_words(texts)
        stems, remainders = _split_trailing_punctuation(words.vocabulary)
        cache_idx = np.column_stack(
            [
                self._look_up(stems, self._stem_tokenizer),
                self._look_up(remainders, self._tokenizer),
            ]
        )
        word_encodings = _concat_token_ids(
            self._ids,
            self._bounds,
            cache_idx.ravel(),
            2 * np.arange(len(cache_idx) + 1),
        )
        return _concat_token_ids(*word_encodings, words.codes, words.bounds)

    def _forget(self) -> None:
        self._entries = {"": 0}
        self._ids, self._bounds = np.zeros(0, "<u4"), np.zeros(2, np.int64)

    def _look_up(self, words: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_idx = np.fromiter(
            map(self._entries.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        if new_words := distinct_words[cache_idx < 0].tolist():
            new_idx = range(len(self._entries), len(self._entries) + len(new_words))
            cache_idx[cache_idx < 0] = new_idx
            chunks = (
                new_words[i : i + _WORDS_PER_CALL]
                for i in range(0, len(new_words), _WORDS_PER_CALL)
            )
            ids, lengths = zip(
                *(self._encode_words(chunk, tokenizer) for chunk in chunks)
            )
            ends = len(self._ids) + np.cumsum(np.concatenate(lengths))
            self._ids = np.concatenate([self._ids, *ids])
            self._bounds = np.append(self._bounds, ends)
            self._entries.update(zip(new_words, new_idx))
        return cache_idx[encoded.indices.to_numpy()]

    def _encode_words(
        self, words: list[str], tokenizer: Tokenizer
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one text, or individually if any of them contains the separator."""
        ids, _ = _encode_each([self._separator.join([*words, ""])], tokenizer)
        ends = np.flatnonzero(ids == tokenizer.token_to_id(self._separator))
        if len(ends) != len(words):
            return _encode_each(words, tokenizer)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def _build_post_split_tokenizer(tokenizer: Tokenizer) -> Tokenizer:
    """Build a tokenizer with the same model that runs only the steps after the word split."""
    post_split = Tokenizer(tokenizer.model)
    post_split.add_special_tokens(list(tokenizer.get_added_tokens_decoder().values()))
    if isinstance(tokenizer.pre_tokenizer, pre_tokenizers.Sequence):
        post_split.pre_tokenizer = pre_tokenizers.Sequence(
            list(tokenizer.pre_tokenizer)[1:]
        )
    return post_split


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split words into lowercased letters and trailing punctuation; others give ``("", word)``."""
    stems = pc.ascii_rtrim(words, string.punctuation)
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    combined_length = pc.add(pc.binary_length(stems), pc.binary_length(punctuation))
    is_splittable = pc.equal(combined_length, pc.binary_length(words))
    return pc.if_else(is_splittable, pc.utf8_lower(stems), ""), pc.if_else(
        is_splittable, punctuation, words
    )


def _concat_token_ids(
    ids: np.ndarray, bounds: np.ndarray, indices: np.ndarray, group_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the id sequences at ``indices`` and convert ``group_bounds`` to token offsets."""
    starts = bounds[indices]
    lengths = bounds[indices + 1] - starts
    return ids[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)[group_bounds]


def _encode_each(
    texts: list[str], tokenizer: Tokenizer
) -> tuple[np.ndarray, np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids = [encoding.ids for encoding in encodings]
    return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
        map(len, ids), np.int64
    )
