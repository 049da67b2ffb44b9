"""Bounded knapsack solver that chooses how many documents of each size to sample for a token budget."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int, reserve: int = 2**15
) -> np.ndarray:
    """Return the number of documents to select for each size. ``sizes`` must be in ascending order.

    All but about ``reserve`` tokens are allocated in proportion to the counts, which preserves the size
    distribution. A bounded knapsack fills the remaining budget, so its DP table does not grow with the corpus.
    """
    selected = _allocate_proportionally(sizes, counts, budget, reserve)
    return selected + solve_closest_subset_sum(
        sizes, counts - selected, budget - int(selected @ sizes), seed
    )


def solve_closest_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return per-size quantities, up to ``counts``, with total size closest to ``budget``; ties go to the smaller sum."""
    # Any sum above twice the budget is farther from it than the empty selection.
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    eligible_indices = np.flatnonzero((sizes > 0) & (sizes < len(reachable)))
    items = [
        (size_idx, quantity)
        for size_idx in np.random.default_rng(seed).permutation(eligible_indices)
        for quantity in _binary_split(
            min(counts[size_idx], 2 * budget // sizes[size_idx])
        )
    ]
    for item_idx, (size_idx, quantity) in enumerate(items):
        weight = sizes[size_idx] * quantity
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, item_idx
        if reachable[budget]:
            break

    sums = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        size_idx, quantity = items[backpointers[total]]
        selected[size_idx] += quantity
        total -= sizes[size_idx] * quantity
    return selected


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int, reserve: int
) -> np.ndarray:
    """Allocate proportionally in descending size order, carrying each rounding remainder to the next size."""
    selected = np.zeros_like(counts)
    total = int(sizes @ counts)
    cumulative = allocated = 0
    for size_idx in np.flatnonzero(sizes)[::-1] if budget > reserve else ():
        size = int(sizes[size_idx])
        count = int(counts[size_idx])
        cumulative += size * count
        quota = (cumulative * (budget - reserve) // total - allocated) // size
        # A long document may be required if all shorter ones combined cannot fill the budget.
        min_required = min(
            -((total - cumulative - budget + allocated) // size),
            (budget - allocated) // size,
        )
        selected[size_idx] = quantity = min(max(quota, min_required, 0), count)
        allocated += quantity * size
    return selected


def _binary_split(count: int) -> Iterator[int]:
    """Split ``count`` into powers of two plus a remainder, whose subset sums cover 0 through ``count``."""
    chunk_size = 1
    while count > 0:
        yield min(chunk_size, count)
        count = count - chunk_size
        chunk_size = 2 * chunk_size
