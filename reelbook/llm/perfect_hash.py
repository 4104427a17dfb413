"""A minimal perfect hash of SHA-256 digests, using cascading bit arrays (Limasset et al., 2017).

Each level hashes the remaining digests into a bit array with two bits per digest. A digest with no
collision sets its bit, and colliding digests move to the next level. A digest's slot is the number
of set bits before its own, so ``n`` digests map to slots 0 to ``n - 1``, at about 3.3 bits each.
"""

from typing import NamedTuple

import numpy as np

from reelbook.llm.arrays import splitmix64

_BITS_PER_DIGEST = 2
# Each level resolves about 60% of the remaining digests, so only duplicates reach this limit.
_MAX_LEVELS = 200


def _hash_to_positions(digests: np.ndarray, level: int, width: int) -> np.ndarray:
    hashes = np.full(len(digests), level, np.uint64)
    for part in digests.T:
        hashes = splitmix64(hashes) ^ part
    return (splitmix64(hashes) % np.uint64(width)).astype(np.int64)


class PerfectHash(NamedTuple):
    """The concatenated bit arrays and widths of all levels. Digests are rows of 64-bit integers."""

    bits: np.ndarray
    widths: list[int]

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot. Unknown digests also get a slot, so verify its contents."""
        ranks = np.cumsum(self.bits) - 1
        slots = np.zeros(len(digests), np.int64)
        pending, offset = np.arange(len(digests)), 0
        for level, width in enumerate(self.widths):
            positions = offset + _hash_to_positions(digests[pending], level, width)
            found = self.bits[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending, offset = pending[~found], offset + width
        return slots


def build_perfect_hash(digests: np.ndarray) -> PerfectHash:
    """Build a minimal perfect hash function for one or more distinct digests."""
    levels = []
    while len(digests):
        if len(levels) == _MAX_LEVELS:
            raise ValueError("a perfect hash needs distinct digests")
        width = _BITS_PER_DIGEST * len(digests)
        positions = _hash_to_positions(digests, len(levels), width)
        levels.append(np.bincount(positions, minlength=width) == 1)
        digests = digests[~levels[-1][positions]]
    return PerfectHash(np.concatenate(levels), [len(level) for level in levels])
