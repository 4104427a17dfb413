"""Substring deduplication by hashing lines or paragraphs.

Every unit is normalised and hashed, the digests are grouped across the whole corpus, and all but
the first occurrence of each are removed.

Line hashing misses passages duplicated in the middle of a line, so short word windows
(``stretches``) are also used as units. Winnowing selects the windows by content alone, so copies of
a passage yield the same windows at any position, and these overlap to cover all but its boundaries.
The few words at the boundaries are compared one by one with the context of the first occurrence.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.arrays import (
    SPANS_TYPE,
    TokenizedTexts,
    lengths_to_bounds,
    split_batches_by_size,
    splitmix64,
    concat_ranges,
    run_start_mask,
    sliding_min,
    spans_from_rows,
    split_words,
    hash_strings,
    word_offsets,
)
from reelbook.llm.documents import (
    WORD_PATTERN,
    bind_once,
    identity,
    staged,
    text_or_empty,
)
from reelbook.operators.skew import skew_safe_join

_UNIT_SCHEMA = "start int, end int, is_stretch boolean, digest long"
_NEXT_WORD = regex.compile(WORD_PATTERN)
_PREVIOUS_WORD = regex.compile(WORD_PATTERN, regex.REVERSE)


@dataclass(frozen=True)
class DedupUnitConfig:
    """Defines the units to hash after NFKC normalisation, lower-casing and whitespace collapsing.

    Units are lines (or ``paragraphs`` separated by blank lines) and windows of ``stretch_words``
    words (0 disables them). Any duplicate passage of twice that length is detected, and removed as
    far as it matches its first occurrence. Every line or paragraph with at least one word is a
    unit; there is no minimum length.
    """

    paragraphs: bool = False
    stretch_words: int = 16


def remove_repeated_units(
    docs: DataFrame,
    units: DedupUnitConfig = DedupUnitConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove all but the first occurrence of each unit, ordered by ``rank``, ``doc_id`` and offset.

    Returns one row per input row: ``doc_id``, the remaining ``text``, and the ``removed`` spans as
    code point offsets into the original text. Each span includes the whitespace on one side.

    Null text is treated as empty, and a null rank or id sorts last. Rows with the same id and text
    are treated as one document and get the same result. Other columns are ignored, and empty input
    produces an empty result.
    """
    rank = F.lit(0) if rank is None else rank
    texts = docs.select(identity(), text_or_empty(), rank.alias("rank"))
    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, {_UNIT_SCHEMA}"
    with staged(
        texts.mapInArrow(partial(_hash_units, units=units), schema)
    ) as occurrences:
        duplicates = staged(_find_repeated_occurrences(occurrences.rows)).rows
    # Keep both joins against the texts in one query plan so that they reuse a single shuffle.
    texts = texts.drop("rank")
    removals = duplicates.drop("edges").join(
        _fetch_boundary_context(texts, duplicates, units), "identity", "left"
    )
    return (
        skew_safe_join(texts, removals, "identity", "left")
        .select("identity.doc_id", "text", "repeats", "fringes")
        .mapInArrow(
            _remove_repeated_spans, f"doc_id long, text string, removed {SPANS_TYPE}"
        )
    )


def _find_repeated_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return each document's duplicate spans (``repeats``) and passage boundaries (``edges``)."""
    nulls_last = [
        part for name in ("rank", "identity.doc_id") for part in (F.isnull(name), name)
    ]
    sort_key = F.struct(*nulls_last, "identity.text_hash", "start")
    first_occurrences = (
        occurrences.groupBy("digest")
        .agg(F.min(sort_key).alias("earliest"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    origin = F.struct("earliest.doc_id", "earliest.text_hash", "earliest.start")
    duplicate = F.struct(
        "start", "end", F.when(F.col("is_stretch"), origin).alias("origin")
    )
    spans = F.transform("later", lambda unit: F.array(unit["start"], unit["end"]))
    stretches = F.filter("later", lambda unit: unit["origin"].isNotNull())
    return (
        skew_safe_join(occurrences, first_occurrences, "digest")
        .filter(F.struct("identity.*", "start") != origin)
        .groupBy("identity")
        .agg(F.sort_array(F.collect_set(duplicate)).alias("later"))
        .select(
            "identity",
            spans.alias("repeats"),
            bind_once(stretches, _passage_boundaries).alias("edges"),
        )
    )


def _passage_boundaries(stretches: Column) -> Column:
    """Return the start and end of each run of sorted windows, with that window's ``origin``."""

    def has_gap_after(idx: Column) -> Column:
        gap = F.get(stretches, idx + 1)["start"] - F.get(stretches, idx)["end"]
        return F.coalesce(gap > 1, F.lit(True))

    def to_boundaries(outer_windows: Column, forward: bool) -> Column:
        def to_boundary(window: Column) -> Column:
            origin = (
                window["origin"].withField("forward", F.lit(forward)).alias("origin")
            )
            return F.struct(
                window["end" if forward else "start"].alias("offset"), origin
            )

        return F.transform(outer_windows, to_boundary)

    return F.concat(
        to_boundaries(
            F.filter(stretches, lambda _, idx: has_gap_after(idx - 1)), forward=False
        ),
        to_boundaries(
            F.filter(stretches, lambda _, idx: has_gap_after(idx)), forward=True
        ),
    )


def _fetch_boundary_context(
    texts: DataFrame, duplicates: DataFrame, units: DedupUnitConfig
) -> DataFrame:
    """Return each document's passage boundaries with the adjacent ``words`` at their origins.

    Each origin (first occurrence) is read once, regardless of how many documents duplicate it.
    """
    boundaries = duplicates.select("identity", F.inline("edges"))
    origin_key = F.struct("origin.doc_id", "origin.text_hash").alias("identity")
    origins_by_doc = boundaries.groupBy(origin_key).agg(
        F.collect_set("origin").alias("origins")
    )
    schema = f"{boundaries.select('origin').schema.toNullable().toDDL()}, words string"
    origin_contexts = (
        skew_safe_join(texts, origins_by_doc, "identity")
        .mapInArrow(partial(_read_context_words, length=units.stretch_words), schema)
        .distinct()
    )
    context_list = F.collect_list(F.struct("offset", "origin.forward", "words")).alias(
        "fringes"
    )
    return (
        skew_safe_join(boundaries, origin_contexts, "origin")
        .groupBy("identity")
        .agg(context_list)
    )


def _hash_units(
    batches: Iterable[pa.RecordBatch], units: DedupUnitConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        words = split_words(batch["text"])
        starts, ends, line_breaks = word_offsets(batch["text"])
        normalised = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKC"))
        hashes = hash_strings(normalised)[words.codes, 0]
        doc_indices = words.owners()

        follows_break = line_breaks >= (2 if units.paragraphs else 1)
        unit_starts = np.flatnonzero(run_start_mask(doc_indices) | follows_break)
        word_counts = np.diff(unit_starts, append=len(doc_indices))
        num_line_units = len(unit_starts)
        if units.stretch_words:
            window_starts = _winnow_window_starts(words, hashes, units.stretch_words)
            unit_starts = np.append(unit_starts, window_starts)
            word_counts = np.append(
                word_counts, np.full(len(window_starts), units.stretch_words)
            )

        positions = concat_ranges(np.zeros_like(word_counts), word_counts).astype(
            np.uint64
        )
        positional_hashes = splitmix64(
            hashes[concat_ranges(unit_starts, word_counts)] + positions
        )
        digests = np.add.reduceat(
            positional_hashes, lengths_to_bounds(word_counts)[:-1]
        )
        yield pa.record_batch(
            {
                "identity": batch["identity"].take(doc_indices[unit_starts]),
                "rank": batch["rank"].take(doc_indices[unit_starts]),
                "start": starts[unit_starts].astype(np.int32),
                "end": ends[unit_starts + word_counts - 1].astype(np.int32),
                "is_stretch": np.arange(len(unit_starts)) >= num_line_units,
                "digest": digests.view(np.int64),
            }
        )


def _winnow_window_starts(
    words: TokenizedTexts, hashes: np.ndarray, length: int
) -> np.ndarray:
    """Select the lowest-hashing of every ``length`` consecutive windows, by first and last word."""
    starts = np.arange(len(hashes) - length + 1, dtype=np.int64)
    window_hashes = splitmix64(
        splitmix64(hashes[starts]) + hashes[starts + length - 1]
    ).view(np.int64)
    selected = sliding_min(window_hashes << 32 | starts, length) & 0xFFFFFFFF
    doc_ends = words.bounds[1:][words.owners()[: len(selected)]]
    selected = selected[starts[: len(selected)] + 2 * length - 1 <= doc_ends]
    return selected[run_start_mask(selected)]


def _iter_words_from(text: str, offset: int, forward: bool) -> Iterator:
    """Iterate over the word matches after or before ``offset``, nearest first."""
    if forward:
        return _NEXT_WORD.finditer(text, pos=offset)
    return _PREVIOUS_WORD.finditer(text, endpos=offset)


def _read_context_words(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Read ``length`` context words per origin; a longer match includes another selected window."""
    for batch in split_batches_by_size(batches):
        words = []
        for text, origins in zip(
            batch["text"].to_pylist(), batch["origins"].to_pylist()
        ):
            for origin in origins:
                num_skipped = length if origin["forward"] else 0
                matches = _iter_words_from(text, origin["start"], origin["forward"])
                words.append(
                    " ".join(
                        word[0]
                        for word in islice(matches, num_skipped, num_skipped + length)
                    )
                )
        yield pa.record_batch({"origin": batch["origins"].flatten(), "words": words})


def _find_matching_span(text: str, offset: int, forward: bool, words: str) -> list[int]:
    """Return the span after or before ``offset`` over which ``text`` matches ``words``."""
    match_limit = offset
    for word_match, expected_word in zip(
        _iter_words_from(text, offset, forward), words.split(" ")
    ):
        if _normalise_word(word_match[0]) != _normalise_word(expected_word):
            break
        match_limit = word_match.end() if forward else word_match.start()
    return sorted((offset, match_limit))


def _normalise_word(word: str) -> str:
    return unicodedata.normalize("NFKC", word).lower()


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        texts, removed = [], []
        for text, duplicate_spans, contexts in zip(
            *batch.drop_columns("doc_id").to_pydict().values()
        ):
            boundary_spans = [
                _find_matching_span(text, **context) for context in contexts or []
            ]
            merged_spans = _merge_spans(
                text, sorted((duplicate_spans or []) + boundary_spans)
            )
            spans = [_extend_over_whitespace(text, *span) for span in merged_spans]
            offsets = [0, *(offset for span in spans for offset in span), len(text)]
            texts.append(
                "".join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
            removed.append(spans)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": texts,
                "removed": spans_from_rows(removed),
            }
        )


def _merge_spans(text: str, spans: list[list[int]]) -> list[list[int]]:
    """Merge sorted spans that overlap or are separated only by whitespace."""
    merged = []
    for start, end in spans:
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _extend_over_whitespace(text: str, start: int, end: int) -> tuple[int, int]:
    """Extend a span over the whitespace on one side, preserving the side with more newlines."""
    extended_start, extended_end = start, end
    while extended_start and text[extended_start - 1].isspace():
        extended_start -= 1
    while extended_end < len(text) and text[extended_end].isspace():
        extended_end += 1
    fewer_newlines_before = text.count("\n", extended_start, start) < text.count(
        "\n", end, extended_end
    )
    return (
        (extended_start, end)
        if extended_start and (fewer_newlines_before or extended_end == len(text))
        else (start, extended_end)
    )
