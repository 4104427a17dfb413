"""Fixed-depth suffix sorting, window hashing and anchors (minimizers) for byte arrays."""

import numpy as np

from reelbook.llm.arrays import splitmix64, run_bounds, run_start_mask, sliding_min

# Number of positions hashed at a time, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _sliding_int64_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view that reads the eight bytes at each position as one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def find_first_equal_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """For each suffix in ``starts``, return the index of the first with the same ``depth`` bytes.

    Uses a most-significant-digit radix sort. Each pass sorts the groups of tied suffixes by their
    next digit, which is as many bytes as fit in a 64-bit key alongside the group id. Singleton
    groups are dropped after each pass, and the groups left at ``depth`` are the repeated windows.
    """
    digits = _sliding_int64_view(data, ">u8")
    active = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.int64)
    offset = 0
    while offset < depth and len(active):
        bits = 8 * min(depth - offset, (64 - int(group_ids[-1]).bit_length()) // 8)
        keys = group_ids.view(np.uint64) << bits | digits[offset:][starts[active]] >> (
            64 - bits
        )
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[1:][keys[1:] < keys[:-1]]] = True
        unsorted_idx = np.flatnonzero(needs_sort[group_ids])
        order = unsorted_idx[np.argsort(keys[unsorted_idx])]
        keys[unsorted_idx], active[unsorted_idx] = keys[order], active[order]

        is_group_start = run_start_mask(keys)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        active = active[is_tied]
        group_ids = np.cumsum(is_group_start[is_tied])
        offset = offset + bits // 8

    first_idx = np.arange(len(starts))
    bounds = run_bounds(group_ids)
    first_idx[active] = np.repeat(
        np.minimum.reduceat(active, bounds[:-1]), np.diff(bounds)
    )
    return first_idx


def hash_windows(
    data: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at each start position."""
    int64_view = _sliding_int64_view(data, "<u8")
    hashes = 0
    for offset in range(0, length, 8):
        hashes = (
            hashes ^ int64_view[offset:][starts] << 8 * max(offset + 8 - length, 0)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def find_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and anchors of each text's runs of windows that share an anchor.

    A window's anchor is its minimizer: the minimum hash of its n-grams of about half its length.
    Equal windows always have the same anchor, and adjacent windows usually do.
    """
    ngram_size = max(window // 16 * 8, min(window, 8))
    anchors = np.zeros(len(data) + 1, np.uint64)
    for start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        chunk = data[start : start + _CHUNK_SIZE + window - 1]
        hashes = hash_windows(chunk, slice(len(chunk) - ngram_size + 1), ngram_size)
        min_hashes = sliding_min(hashes, window - ngram_size + 1)
        anchors[start : start + len(min_hashes)] = min_hashes

    stops = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    is_boundary = run_start_mask(anchors)
    is_boundary[bounds] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    is_full_window = starts < stops[bounds.searchsorted(starts, "right") - 1]
    return (
        starts[is_full_window],
        np.diff(boundaries)[is_full_window],
        splitmix64(anchors[starts[is_full_window]]),
    )
