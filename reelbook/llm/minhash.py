"""Shingling, MinHash signatures, and pairwise comparison within one tile of a posting list."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from hashlib import blake2b
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelbook.llm.arrays import (
    lengths_to_bounds,
    split_batches_by_size,
    splitmix64,
    concat_ranges,
    run_start_mask,
    iter_sorted_groups,
    split_words,
    hash_strings,
)

# Must be a power of two: a posting key is a MinHash value with its permutation index in the low bits.
NUM_PERMUTATIONS = 128
_MULTIPLIERS = splitmix64(np.arange(NUM_PERMUTATIONS)) | np.uint64(1)
_SHINGLES_PER_CHUNK = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near-duplicates if their shingle sets have Jaccard similarity >= ``threshold``.

    ``miss_rate`` bounds the false negative rate: the probability that two texts exactly at the
    threshold have too few signature collisions to be compared. That probability drops sharply as
    similarity increases.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range")
        if not self.min_matches:
            raise ValueError(f"{NUM_PERMUTATIONS} coordinates are too few for {self}")

    @cached_property
    def min_matches(self) -> int:
        """Minimum number of signature positions that must collide for a pair to be a candidate."""
        p_match = self.threshold
        p_mismatch = 1 - self.threshold
        binomial_pmf = (
            comb(NUM_PERMUTATIONS, n)
            * p_match**n
            * p_mismatch ** (NUM_PERMUTATIONS - n)
            for n in range(NUM_PERMUTATIONS)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Check ``numerator / denominator >= threshold`` using exact integer arithmetic."""
        return (
            numerator * self._ratio.denominator >= denominator * self._ratio.numerator
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, after ASCII lower-casing.

    A text with fewer than ``shingle_words`` words yields a single shingle of all its words.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes, 0]
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.repeat(words.bounds[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        next_words = hashes.take(starts + offset, mode="clip") * (
            starts + offset < ends
        )
        shingles = splitmix64(shingles + next_words)
    sorted_shingles = (
        np.sort(shingles[start:stop])
        for start, stop in pairwise(lengths_to_bounds(counts))
    )
    return [values[run_start_mask(values)] for values in sorted_shingles]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Return the MinHash signature of a shingle set, encoded as posting keys."""
    min_hashes = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
        values = shingles[start : start + _SHINGLES_PER_CHUNK, None] * _MULTIPLIERS
        np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
    return min_hashes.view(np.int64) & -NUM_PERMUTATIONS | np.arange(NUM_PERMUTATIONS)


def sketch(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Replace each text with the size and 128-bit digest of its shingle set.

    The signature is computed only for the first occurrence of each non-empty set within a task.
    """
    seen_digests = set()
    for batch in split_batches_by_size(batches):
        shingle_sets = compute_shingle_sets(batch["text"], rule.shingle_words)
        digests = [
            blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
        ]
        signatures = []
        for shingles, digest in zip(shingle_sets, digests):
            signatures.append(
                signature(shingles)
                if len(shingles) and digest not in seen_digests
                else None
            )
            seen_digests.add(digest)
        yield pa.record_batch(
            {
                "identity": batch["identity"],
                "size": [len(shingles) for shingles in shingle_sets],
                "digest": digests,
                "signature": pa.array(signatures, pa.list_(pa.int64())),
            }
        )


def count_collisions(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Filter each tile to the members of candidate pairs with at least ``min_matches`` collisions.

    Each pair is recorded in the ``partners`` column of the member on the tile's probe side.
    """
    for tile in iter_sorted_groups(batches, "tile"):
        nodes = tile["node"].to_numpy()
        partners = [nodes[:0]] * len(nodes)
        is_paired = np.zeros(len(nodes), bool)
        for probe, candidates in _find_colliding_pairs(tile, rule):
            partners[probe] = nodes[candidates]
            is_paired[probe] = is_paired[candidates] = True
        if is_paired.any():
            members = tile.select(["tile", "node", "label"])
            yield members.append_column("partners", pa.array(partners)).filter(
                pa.array(is_paired)
            )


def _find_colliding_pairs(
    tile: pa.RecordBatch, rule: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each pair only in its rarest shared posting list, pruning pairs that cannot qualify."""
    labels, sizes, blocks = (
        tile[name].to_numpy() for name in ("label", "size", "block")
    )
    signatures, is_rarer = _build_signature_matrix(
        tile["keys"], tile["rank"].to_numpy()
    )
    rarer_bits = np.packbits(is_rarer, axis=1).view(np.uint64)
    is_build_side = blocks == tile["far_block"][0].as_py()
    for probe in np.flatnonzero(blocks == tile["near_block"][0].as_py()):
        is_build_side[probe] = False
        # If this is the pair's rarest shared list, every rarer posting of either is a mismatch.
        min_mismatches = np.bitwise_count(rarer_bits | rarer_bits[probe]).sum(axis=1)
        passes_size_filter = rule.reached(
            np.minimum(sizes, sizes[probe]), np.maximum(sizes, sizes[probe])
        )
        can_match = passes_size_filter & (
            min_mismatches <= NUM_PERMUTATIONS - rule.min_matches
        )
        candidates = np.flatnonzero(
            is_build_side & (labels != labels[probe]) & can_match
        )
        collisions = np.packbits(
            signatures[candidates] == signatures[probe], axis=1
        ).view(np.uint64)
        shares_rarer_list = (collisions & rarer_bits[probe]).any(axis=1)
        has_min_matches = np.bitwise_count(collisions).sum(axis=1) >= rule.min_matches
        if (matches := candidates[has_min_matches & ~shares_rarer_list]).size:
            yield probe, matches


def _build_signature_matrix(
    keys: pa.ListArray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signature matrix and a mask of the postings ranked before the tile's posting list.

    ``keys`` holds only shared postings, rarest first. The remaining positions get sentinel values
    that never match.
    """
    flat_keys = keys.flatten().to_numpy()
    lengths = keys.value_lengths().to_numpy()
    row_indices = np.arange(len(keys), dtype=np.int32)
    cell_indices = np.repeat(row_indices, lengths), flat_keys % NUM_PERMUTATIONS
    signatures = np.repeat(-1 - row_indices[:, None], NUM_PERMUTATIONS, axis=1)
    signatures[cell_indices] = flat_keys
    is_rarer = np.ones(signatures.shape, bool)
    is_rarer[cell_indices] = concat_ranges(-ranks, lengths) < 0
    return signatures, is_rarer


def confirm_links(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by exact Jaccard similarity and emit only edges that merge components."""
    for tile in iter_sorted_groups(batches, "tile"):
        if edges := list(_find_spanning_edges(tile, rule)):
            yield pa.record_batch(dict(zip("ab", np.array(edges).T)))


def _find_spanning_edges(
    tile: pa.RecordBatch, rule: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    nodes = tile["node"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    shingle_sets = compute_shingle_sets(tile["text"], rule.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bounds = lengths_to_bounds(sizes)
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    probe_by_shingle = np.full(len(unique_shingles), -1, np.int32)
    for probe, partners in enumerate(tile["partners"].to_numpy(zero_copy_only=False)):
        candidates = nodes.searchsorted(partners)
        candidates = candidates[labels[candidates] != labels[probe]]
        if not candidates.size:
            continue
        probe_by_shingle[shingle_ids[bounds[probe] : bounds[probe + 1]]] = probe
        in_probe = (
            probe_by_shingle[
                shingle_ids[concat_ranges(bounds[candidates], sizes[candidates])]
            ]
            == probe
        )
        intersection = np.add.reduceat(
            in_probe, lengths_to_bounds(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            rule.reached(intersection, sizes[probe] + sizes[candidates] - intersection)
        ]
        for label in set(labels[matches].tolist()):
            yield labels[probe], label
            labels[labels == label] = labels[probe]
