"""Solve the cutting-stock problem on a histogram of lengths with Gilmore-Gomory column generation.

A pattern is a multiset of lengths that fit in one bin. The linear program (LP) minimises the number
of bins needed to meet the demand for every length. Its dual prices feed an unbounded knapsack
subproblem, which finds patterns with negative reduced cost. The running time depends only on the
bin capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from math import ceil

import numpy as np

Pattern = tuple[int, ...]

_TOLERANCE = 1e-7
# Stop once the bin count is within this relative gap of the lower bound, or within one bin of it.
_OPTIMALITY_GAP = 1e-4
# Column generation converges slowly near the optimum. Stopping early only adds a little padding.
_MAX_PRICING_ROUNDS = 150
_PATTERNS_PER_ROUND = 32


def solve_cutting_stock(demand: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of bins per pattern, such that every item is packed exactly once.

    The LP solution is rounded down, and the few remaining items are packed with first-fit
    decreasing.
    """
    remaining, bins = Counter(demand), Counter()

    def allocate_bins(pattern: Pattern, max_bins: int) -> None:
        length_counts = Counter(pattern)
        count = min(
            max_bins,
            *(
                remaining[length] // per_bin
                for length, per_bin in length_counts.items()
            ),
        )
        bins[pattern] += count
        remaining.subtract(
            {length: count * per_bin for length, per_bin in length_counts.items()}
        )

    for pattern, amount in solve_relaxation(demand, capacity).items():
        allocate_bins(pattern, int(amount + 1e-3))
    while remaining := +remaining:
        pattern = _first_fit_pattern(remaining, capacity)
        allocate_bins(pattern, remaining[pattern[0]])
    return +bins


def solve_relaxation(demand: dict[int, int], capacity: int) -> dict[Pattern, float]:
    """Solve the LP relaxation and return the fractional number of bins per pattern."""
    if not demand:
        return {}
    simplex = _Simplex(demand, capacity)
    lower_bound = sum(length * count for length, count in demand.items()) / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        candidates = _generate_patterns(simplex.lengths, simplex.prices, capacity)
        patterns = list(islice(candidates, _PATTERNS_PER_ROUND))
        lower_bound = max(
            lower_bound, simplex.amounts.sum() / simplex.worth(patterns[0])
        )
        for pattern in patterns:
            simplex.offer(pattern)
        if simplex.amounts.sum() - lower_bound <= max(
            1.0, _OPTIMALITY_GAP * lower_bound
        ):
            break
    return dict(zip(simplex.basis, simplex.amounts.tolist()))


def _first_fit_pattern(remaining: Mapping[int, float], capacity: int) -> Pattern:
    pattern, free_space = [], capacity
    for length in sorted(remaining, reverse=True):
        count = min(ceil(remaining[length]), free_space // length)
        pattern += [length] * count
        free_space -= length * count
    return tuple(pattern)


class _Simplex:
    """Revised simplex solver whose basis holds one pattern per length."""

    def __init__(self, demand: dict[int, int], capacity: int):
        self.lengths = np.array(sorted(demand))
        # Randomly perturb the demand to break degenerate ties, which could cause cycling.
        perturbations = np.random.default_rng(0).uniform(1e-6, 1e-5, len(demand))
        remaining = {
            length: demand[length] + epsilon
            for length, epsilon in zip(sorted(demand), perturbations)
        }

        # Each initial pattern exhausts the demand for one length, which makes the basis triangular.
        self.basis, amounts = [], []
        basis_matrix = np.zeros((len(demand), len(demand)))
        while remaining:
            pattern = _first_fit_pattern(remaining, capacity)
            length_counts = Counter(pattern)
            amount, exhausted_length = min(
                (remaining[length] / per_bin, length)
                for length, per_bin in length_counts.items()
            )
            for length, per_bin in length_counts.items():
                remaining[length] = max(
                    remaining[length] - amount * per_bin, _TOLERANCE
                )
                basis_matrix[self.lengths.searchsorted(length), len(amounts)] = per_bin
            del remaining[exhausted_length]
            self.basis.append(pattern)
            amounts.append(amount)
        self.amounts = np.array(amounts)
        self._inverse = np.linalg.inv(basis_matrix)
        self.prices = self._inverse.sum(axis=0)

    def worth(self, pattern: Pattern) -> float:
        return self.prices[self.lengths.searchsorted(pattern)].sum()

    def offer(self, pattern: Pattern) -> None:
        """Pivot a pattern into the basis if its reduced cost is negative."""
        gain = self.worth(pattern) - 1
        if gain <= _TOLERANCE:
            return
        direction = self._inverse[:, self.lengths.searchsorted(pattern)].sum(axis=1)
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            np.argmin(self.amounts[candidate_rows] / direction[candidate_rows])
        ]
        step = self.amounts[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(direction)
        self._inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        self.amounts = np.maximum(self.amounts - step * direction, 0)
        self._inverse[leaving], self.amounts[leaving], self.basis[leaving] = (
            pivot_row,
            step,
            pattern,
        )
        self.prices = self.prices - gain * pivot_row


def _generate_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> Iterator[Pattern]:
    """Yield the highest-value pattern containing each length, in descending order of dual value."""
    best_value = np.zeros(capacity + 1)
    last_item = [0] * (capacity + 1)
    for free_space in range(lengths[0], capacity + 1):
        num_fitting = lengths.searchsorted(free_space, "right")
        totals = prices[:num_fitting] + best_value[free_space - lengths[:num_fitting]]
        best_idx = num_fitting - 1 - totals[::-1].argmax()
        if totals[best_idx] > 0:
            best_value[free_space], last_item[free_space] = totals[best_idx], int(
                lengths[best_idx]
            )

    for length in lengths[
        np.argsort(-prices - best_value[capacity - lengths], kind="stable")
    ].tolist():
        pattern, free_space = [length], capacity - length
        while last_item[free_space]:
            pattern.append(last_item[free_space])
            free_space -= last_item[free_space]
        yield tuple(sorted(pattern, reverse=True))
