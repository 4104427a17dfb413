"""Shared executor-side NumPy and Arrow utilities for batching, tokenizing and hashing."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20
SPANS_TYPE = "array<struct<start: long, end: long>>"


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``limit`` bytes of ``column``, plus one value."""
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        for start, stop in pairwise(run_bounds(cumulative_bytes // limit)):
            yield batch.slice(start, stop - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key. Rows must be sorted by ``key``, a non-null integer column."""
    slices, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in pairwise(run_bounds(keys)):
            if slices and keys[start] != current_key:
                yield pa.concat_batches(slices)
                slices = []
            current_key = keys[start]
            slices.append(batch.slice(start, stop - start))
    if slices:
        yield pa.concat_batches(slices)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def lengths_to_bounds(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def bytes_to_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``strings_to_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def hash_strings(strings: pa.Array, prefix_lengths: Sequence[int] = ()) -> np.ndarray:
    """Return one row per string: its 64-bit hash, then one hash per prefix length in bytes."""
    data, bounds = strings_to_bytes(strings)
    starts, lengths = bounds[:-1], np.diff(bounds)
    positions = np.arange(len(data)) - np.repeat(starts, lengths)
    prefix_sums = np.append(np.uint64(0), np.cumsum(splitmix64(positions * 256 + data)))
    hashed_lengths = np.column_stack(
        [lengths, *(np.minimum(lengths, size) for size in prefix_lengths)]
    )
    return prefix_sums[starts[:, None] + hashed_lengths] - prefix_sums[starts, None]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners(), word_values, len(self.bounds) - 1).astype(
            float
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    bounds = lengths_to_bounds(pc.list_value_length(tokens).to_numpy())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        bounds - empty_indices.searchsorted(bounds),
    )


def word_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start, end and the number of newlines immediately before it.

    Offsets are in code points, relative to the start of the word's text.
    """
    data, bounds = strings_to_bytes(pc.binary_join_element_wise(texts, "", " "))
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts, ends = np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - continuation_offsets.searchsorted(byte_offsets)

    text_starts = np.repeat(
        to_code_point_offsets(bounds[:-1]), np.diff(starts.searchsorted(bounds))
    )
    newline_counts = np.diff(
        np.flatnonzero(data == 0x0A).searchsorted(starts), prepend=0
    )
    return (
        to_code_point_offsets(starts) - text_starts,
        to_code_point_offsets(ends) - text_starts,
        newline_counts,
    )


def find_marked_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the true runs in ``mask``, splitting runs at ``bounds``."""
    is_boundary = np.append(run_start_mask(mask), True)
    is_boundary[bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    is_marked = mask[boundaries[:-1]]
    return boundaries[:-1][is_marked], boundaries[1:][is_marked]


def spans_from_bounds(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Build a ``SPANS_TYPE`` column whose row ``i`` holds spans ``bounds[i]:bounds[i + 1]``."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(bounds.astype(np.int32), spans)


def spans_from_rows(rows: Sequence[Sequence[tuple[int, int]]]) -> pa.Array:
    """Build a ``SPANS_TYPE`` column from each row's ``(start, end)`` pairs."""
    return pa.array(
        rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    )
