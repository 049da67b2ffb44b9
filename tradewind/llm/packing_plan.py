"""Choose sequence packing patterns and their repeat counts (Krell, Kosec, Perez and Fitzgibbon, 2021).

Planning uses a histogram of at most a few hundred widths, so its cost is independent of the corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[int, ...]

# A window has at most 2**8 grid steps, and a short piece's width keeps at least 5 significant bits.
_GRID_BITS = 8
_SIGNIFICANT_BITS = 5


def compute_padded_widths(lengths: np.ndarray, window: int) -> np.ndarray:
    """Round piece lengths up to padded widths, adding less than 1/16 of the length and less than one grid step."""
    granularity = np.minimum(
        _grid_step(window), 1 << np.maximum(np.frexp(lengths)[1] - _SIGNIFICANT_BITS, 0)
    )
    return np.minimum(-(-lengths // granularity) * granularity, window)


def plan_packing(
    histogram: Mapping[int, int], window: int, depth: int
) -> list[tuple[Pattern, int]]:
    """Return width patterns and repeat counts that together cover the histogram's pieces exactly."""
    remaining, plan = Counter(histogram), []

    def add_pattern(pattern: Pattern, max_repeats: float) -> None:
        width_counts = Counter(pattern)
        repeats = min(
            max_repeats,
            *(remaining[width] // count for width, count in width_counts.items()),
        )
        if repeats > 0:
            plan.append((pattern, repeats))
            remaining.subtract(
                {width: count * repeats for width, count in width_counts.items()}
            )

    for pattern, repeats in sorted(
        fit_patterns(histogram, window, depth).items(), key=lambda item: -item[1]
    ):
        add_pattern(pattern, round(repeats))
    while remaining := +remaining:
        add_pattern(_build_greedy_pattern(remaining, window), np.inf)
    return plan


def fit_patterns(
    histogram: Mapping[int, int], window: int, depth: int
) -> dict[Pattern, float]:
    """Fit repeat counts to the histogram for patterns of up to ``depth`` widths that fill a window.

    Residuals are weighted by width, since leftover short pieces are easy to pack afterwards.
    """
    step = _grid_step(window)
    num_steps = window // step
    patterns = np.array(list(_iter_integer_partitions(num_steps, depth, num_steps)))
    counts = np.array(
        [histogram.get(size * step, 0) for size in range(num_steps + 1)], float
    )
    selected, repeats = nonnegative_least_squares(
        patterns, counts, weights=np.arange(num_steps + 1) / num_steps
    )
    return {
        tuple(int(size) * step for size in patterns[row] if size): float(x)
        for row, x in zip(selected, repeats)
    }


def nonnegative_least_squares(
    patterns: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected pattern indices and their repeat counts, using the Lawson-Hanson active-set method.

    A pattern lists one index into ``counts`` per piece. Matrix columns are built only for selected patterns.
    """
    target = counts * weights
    selected = np.zeros(0, int)
    repeats = np.zeros(0)
    matrix = np.zeros((len(counts), 0))
    residual, tolerance = target, 1e-9 * target.max()
    while True:
        gains = (residual * weights)[patterns].sum(axis=1)
        gains[selected] = 0
        if gains[best := gains.argmax()] <= tolerance:
            return selected, repeats
        column = np.bincount(patterns[best], minlength=len(counts)) * weights
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        matrix = np.column_stack([matrix, column])
        while (
            negative := np.flatnonzero(
                (unconstrained := _solve_least_squares(matrix, target)) < 0
            )
        ).size:
            # Step toward the unconstrained solution until a repeat count reaches zero, then drop that pattern.
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            repeats = np.maximum(
                repeats + step_sizes.min() * (unconstrained - repeats), 0
            )
            keep_mask = np.arange(len(selected)) != negative[step_sizes.argmin()]
            selected = selected[keep_mask]
            repeats = repeats[keep_mask]
            matrix = matrix[:, keep_mask]
        repeats = unconstrained
        prev_residual = residual
        residual = target - matrix @ unconstrained
        if residual @ residual >= prev_residual @ prev_residual:
            return selected, repeats


def _solve_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        matrix.T @ matrix + 1e-13 * np.eye(matrix.shape[1]), matrix.T @ target
    )


def _iter_integer_partitions(
    total: int, num_terms: int, max_term: int
) -> Iterator[Pattern]:
    """Yield the non-increasing tuples of ``num_terms`` non-negative integers that sum to ``total``."""
    if num_terms == 1:
        yield (total,)
        return
    for first in range(-(-total // num_terms), min(total, max_term) + 1):
        yield from (
            (first, *rest)
            for rest in _iter_integer_partitions(total - first, num_terms - 1, first)
        )


def _build_greedy_pattern(remaining: Mapping[int, int], capacity: int) -> Pattern:
    pattern: list[int] = []
    for width in sorted(remaining, reverse=True):
        count = min(remaining[width], capacity // width)
        pattern += [width] * count
        capacity -= width * count
    return tuple(pattern)


def _grid_step(window: int) -> int:
    return 1 << max((window - 1).bit_length() - _GRID_BITS, 0)
