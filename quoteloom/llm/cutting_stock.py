"""The cutting-stock problem, solved by column generation (Gilmore and Gomory, 1961).

The input is a histogram of sizes, so the running time depends on the capacity and not on the number of items. A
pattern specifies how many items of each size go into one bin.
"""

from __future__ import annotations

import numpy as np

_EPSILON = 1e-7
_GAP_IN_BINS = 0.1
_PIVOTS_PER_PRICING = 24
_MAX_PRICING_ROUNDS = 150


def plan_bins(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that together hold exactly `demand[i]` items of each size `sizes[i]`.

    The solution to the LP relaxation is rounded down. The residual demand, less than one bin per size, is packed
    greedily, largest items first.
    """
    plan, remaining = [], demand.astype(np.int64)

    def add_pattern(pattern: np.ndarray, max_bins: float) -> None:
        if n_bins := int(
            min(max_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        ):
            plan.append((pattern, n_bins))
            remaining[:] -= n_bins * pattern

    if remaining.any():
        for pattern, bin_count in zip(*solve_lp_relaxation(sizes, demand, capacity)):
            add_pattern(pattern, bin_count + _EPSILON)
    while remaining.any():
        add_pattern(_build_greedy_pattern(sizes, remaining, capacity), np.inf)
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns, one per row, and the fractional bin counts that meet the demand with the fewest total bins.

    Uses the revised simplex method, generating columns from a knapsack subproblem over the dual prices. Every
    iteration stays feasible, so the solver can stop once the gap to the lower bound is negligible, or after a fixed
    number of pricing rounds.
    """
    basis, inverse = _build_initial_basis(sizes, demand, capacity)
    bin_counts = np.maximum(inverse @ demand, 0)
    duals = inverse.sum(axis=0)
    lower_bound = sizes @ demand / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        columns = _solve_pricing_knapsack(sizes, duals, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (columns @ duals).max())
        if bin_counts.sum() - lower_bound <= _GAP_IN_BINS:
            break
        for _ in range(_PIVOTS_PER_PRICING):
            gains = columns @ duals - 1
            column = columns[gains.argmax()]
            gain = gains.max()
            if gain <= _EPSILON:
                break
            direction = inverse[:, column > 0] @ column[column > 0]
            candidates = np.flatnonzero(direction > _EPSILON)
            # Break ties by the largest pivot to minimize rounding error.
            leaving = candidates[
                ((bin_counts[candidates] + _EPSILON) / direction[candidates]).argmin()
            ]
            step = bin_counts[leaving] / direction[leaving]
            _pivot(inverse, direction, leaving)
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            duals = duals - gain * inverse[leaving]
            basis[leaving], bin_counts[leaving] = column, step
    return basis, bin_counts


def _pivot(inverse: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    """Update the basis inverse in place. `direction` is the entering pattern expressed in the current basis."""
    pivot_row = inverse[leaving] / direction[leaving]
    nonzero_rows = np.flatnonzero(abs(direction) > _EPSILON**2)
    inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
    inverse[leaving] = pivot_row


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a basis of greedy patterns. Each exhausts one size's demand, making the basis nonsingular and feasible.

    The inverse is built incrementally because `np.linalg.inv` can hang after a fork, and starting Spark forks.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    remaining = demand.astype(float)
    while (unmet_demand := np.ceil(remaining - _EPSILON).astype(np.int64)).max() > 0:
        pattern = _build_greedy_pattern(sizes, unmet_demand, capacity)
        items = np.flatnonzero(pattern)
        limiting_item = items[(remaining[items] / pattern[items]).argmin()]
        remaining -= remaining[limiting_item] / pattern[limiting_item] * pattern
        _pivot(inverse, inverse[:, items] @ pattern[items], limiting_item)
        basis[limiting_item], remaining[limiting_item] = pattern, 0
    return basis, inverse


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, solving the knapsack by dynamic programming."""
    best_value = np.zeros(capacity + 1)
    best_pattern = np.zeros((capacity + 1, len(sizes)))
    for limit in range(1, capacity + 1):
        value_with_item = np.where(sizes <= limit, duals + best_value[limit - sizes], 0)
        item = value_with_item.argmax()
        if value_with_item[item] > best_value[limit - 1]:
            best_value[limit], best_pattern[limit] = (
                value_with_item[item],
                best_pattern[limit - sizes[item]],
            )
            best_pattern[limit, item] += 1
        else:
            best_value[limit], best_pattern[limit] = (
                best_value[limit - 1],
                best_pattern[limit - 1],
            )
    return best_pattern[capacity - sizes] + np.eye(len(sizes))


def _build_greedy_pattern(
    sizes: np.ndarray, demand: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    while len(
        candidates := np.flatnonzero((sizes <= free_capacity) & (pattern < demand))
    ):
        item = candidates[sizes[candidates].argmax()]
        pattern[item] = min(demand[item], free_capacity // sizes[item])
        free_capacity -= pattern[item] * sizes[item]
    return pattern
