"""Cutting-stock solver for a histogram of lengths (Gilmore and Gomory, 1961).

A *pattern* gives the number of items of each width in one bin. A linear program chooses how often
to use each pattern, and a knapsack over its dual prices generates improving patterns. The running
time depends on the capacity and the number of widths, not on the number of items.
"""

from dataclasses import dataclass

import numpy as np

_EPSILON = 1e-9
# Column generation stops within this relative gap of its lower bound, or within half a bin.
_OPTIMALITY_GAP = 1e-4


@dataclass(frozen=True)
class CuttingPlan:
    """A pattern matrix (one row per pattern, one column per width) and the bin count per pattern."""

    widths: np.ndarray
    patterns: np.ndarray
    uses: np.ndarray

    @property
    def n_bins(self) -> int:
        return int(self.uses.sum())


def plan_bins(histogram: np.ndarray, max_widths: int) -> CuttingPlan:
    """Plan bins with exactly one slot per item, given the count of each length up to capacity.

    Each item is assigned a slot of the smallest width that fits it.
    """
    capacity = len(histogram) - 1
    widths, demand = bucket_lengths(histogram, max_widths)
    if not len(widths):
        return CuttingPlan(widths, np.zeros((0, 0), np.int64), np.zeros(0, np.int64))
    patterns, amounts = solve_relaxation(widths, demand, capacity)
    return _round_solution(patterns, amounts, widths, demand, capacity)


def bucket_lengths(
    histogram: np.ndarray, max_widths: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bucket widths and demand, merging lengths upward where that adds the least padding."""
    widths = np.flatnonzero(histogram[1:]) + 1
    demand = histogram[widths].astype(np.int64)
    while len(widths) > max_widths:
        merge_idx = np.argmin(demand[:-1] * np.diff(widths))
        demand[merge_idx + 1] += demand[merge_idx]
        widths = np.delete(widths, merge_idx)
        demand = np.delete(demand, merge_idx)
    return widths, demand


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional amounts that meet the demand with the fewest bins.

    Solves the LP relaxation by the revised simplex method, starting from single-width patterns.
    """
    patterns = np.diag(capacity // widths)
    basis_inverse = np.diag(1 / (capacity // widths))
    # Perturb the demand slightly to prevent cycling among degenerate bases.
    amounts = basis_inverse @ (
        demand + 1e-4 * np.random.default_rng(0).random(len(widths))
    )
    lower_bound = widths @ demand / capacity
    while True:
        prices = basis_inverse.sum(axis=0)
        columns = price_patterns(prices, widths, capacity)
        best_value = (columns @ prices).max()
        objective = amounts.sum()
        lower_bound = max(lower_bound, objective / max(best_value, 1))
        if objective - lower_bound <= max(0.5, _OPTIMALITY_GAP * objective):
            return patterns, amounts

        # Pivot on these columns while they still improve enough, before solving another knapsack.
        while (values := columns @ prices).max() > 1 + (best_value - 1) / 4:
            entering = columns[values.argmax()]
            direction = basis_inverse @ entering
            candidates = np.flatnonzero(direction > 1e-7)
            leaving = candidates[np.argmin(amounts[candidates] / direction[candidates])]
            step = amounts[leaving] / direction[leaving]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            amounts = np.maximum(amounts - step * direction, 0)
            basis_inverse -= np.outer(direction, pivot_row)
            patterns[leaving], amounts[leaving], basis_inverse[leaving] = (
                entering,
                step,
                pivot_row,
            )
            prices = prices - (values.max() - 1) * pivot_row


def price_patterns(prices: np.ndarray, widths: np.ndarray, capacity: int) -> np.ndarray:
    """Return, for each width, the highest-value pattern containing it. Widths must be ascending.

    All patterns come from a single unbounded knapsack, solved for every remaining capacity.
    """
    value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > _EPSILON):
        width, price = widths[item], prices[item]
        if value[width] >= price:
            continue
        while width <= capacity:
            with_item = value[: capacity + 1 - width] + price
            is_better = with_item > value[width:] + _EPSILON
            value[width:][is_better], last_item[width:][is_better] = (
                with_item[is_better],
                item,
            )
            width, price = 2 * width, 2 * price

    patterns = np.eye(len(widths))
    free_space = capacity - widths
    while len(unfilled := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[unfilled]]
        patterns[unfilled, items] += 1
        free_space[unfilled] -= widths[items]
    return patterns


def _round_solution(
    patterns: np.ndarray,
    amounts: np.ndarray,
    widths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
) -> CuttingPlan:
    """Round amounts down, then up where demand remains, and pack the rest first-fit decreasing."""
    remaining, pattern_counts = demand.copy(), {}

    def apply_pattern(pattern: np.ndarray, count: int) -> None:
        in_pattern = pattern > 0
        if count := int(
            min(count, (remaining[in_pattern] // pattern[in_pattern]).min())
        ):
            remaining[in_pattern] -= count * pattern[in_pattern]
            pattern_counts[tuple(pattern)] = (
                pattern_counts.get(tuple(pattern), 0) + count
            )

    for pattern, amount in zip(patterns, amounts):
        apply_pattern(pattern, int(amount))
    for idx in np.argsort(-(amounts % 1), kind="stable"):
        if amounts[idx] % 1 >= 0.5:
            apply_pattern(patterns[idx], 1)
    while remaining.any():
        pattern, free_space = np.zeros_like(remaining), capacity
        for item in np.flatnonzero(remaining)[::-1]:
            pattern[item] = min(remaining[item], free_space // widths[item])
            free_space -= pattern[item] * widths[item]
        apply_pattern(pattern, remaining.max())
    return CuttingPlan(
        widths, np.array(list(pattern_counts)), np.array(list(pattern_counts.values()))
    )
