"""A column generation solver for the cutting-stock problem over a histogram of sizes.

Based on Gilmore and Gomory, "A linear programming approach to the cutting-stock problem" (1961).
Runtime depends on the number of distinct sizes and on the capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-7


class Pattern(NamedTuple):
    """A packing pattern for `repeats` bins, each holding `counts[size]` items of each size."""

    counts: dict[int, int]
    repeats: int


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int, tolerance: float = 1e-3
) -> list[Pattern]:
    """Pack exactly `demand[size]` items of each size into a near-minimal number of bins.

    The LP solution is rounded down, leaving less than one bin per distinct size unpacked. The
    remaining items are packed using first-fit decreasing.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    remaining = np.array([demand[size] for size in sorted(demand)])
    patterns = []
    for column, bin_count in zip(
        *solve_lp_relaxation(sizes, remaining, capacity, tolerance)
    ):
        nonzero = np.flatnonzero(column)
        if repeats := int(
            min(bin_count + 0.01, *(remaining[nonzero] // column[nonzero]))
        ):
            remaining = remaining - repeats * column
            counts = dict(zip(sizes[nonzero].tolist(), column[nonzero].tolist()))
            patterns.append(Pattern(counts, repeats))
    return patterns + _first_fit(np.repeat(sizes, remaining)[::-1].tolist(), capacity)


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and their fractional bin counts that satisfy the demand.

    Uses the revised simplex method. Stops when the total bin count is provably within `tolerance`
    of the optimum, based on either the total-size lower bound or the patterns' reduced costs.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demand to break ties in the ratio test and prevent cycling.
    solution = inverse @ (
        demand + np.random.default_rng(0).uniform(1e-5, 2e-5, len(sizes))
    )
    lower_bound = sizes @ demand / capacity
    while solution.sum() > lower_bound * (1 + tolerance):
        dual_prices = inverse.sum(axis=0)
        columns = _find_best_patterns(sizes, dual_prices, capacity)
        gains = columns @ dual_prices - 1
        if gains.max() <= tolerance:
            break
        min_gain = max(tolerance, gains.max() / 4)
        while gains[entering := gains.argmax()] > min_gain:
            nonzero = np.flatnonzero(columns[entering])
            direction = inverse[:, nonzero] @ columns[entering, nonzero]
            candidates = np.flatnonzero(direction > _EPSILON)
            leaving = candidates[
                (solution[candidates] / direction[candidates]).argmin()
            ]
            step = solution[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            solution = np.maximum(solution - step * direction, 0)
            basis[leaving], inverse[leaving], solution[leaving] = (
                columns[entering],
                pivot_row,
                step,
            )
            gains = gains - gains[entering] * (columns @ pivot_row)
    return basis, solution


def _find_best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the best pattern containing each size by unbounded knapsack. Sizes must be ascending."""
    best_values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    for limit in range(sizes[0], capacity + 1):
        num_feasible = np.searchsorted(sizes, limit, side="right")
        candidates = (
            best_values[limit - sizes[:num_feasible]] + dual_prices[:num_feasible]
        )
        if candidates[best := candidates.argmax()] > 0:
            best_values[limit], patterns[limit] = (
                candidates[best],
                patterns[limit - sizes[best]],
            )
            patterns[limit, best] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))


def _first_fit(item_sizes: list[int], capacity: int) -> list[Pattern]:
    remaining_capacity = np.full(len(item_sizes), capacity)
    bins: list[Counter[int]] = []
    for size in item_sizes:
        bin_idx = (remaining_capacity[: len(bins) + 1] >= size).argmax()
        if bin_idx == len(bins):
            bins.append(Counter())
        bins[bin_idx][size] += 1
        remaining_capacity[bin_idx] -= size
    return [Pattern(dict(counts), 1) for counts in bins]
