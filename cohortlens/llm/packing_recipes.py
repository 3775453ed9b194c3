"""Choose sequence packing strategies from a length histogram (Krell et al., 2021).

A strategy is a tuple of lengths packed into one context window. The problem size depends on the
window length, not on the size of the corpus.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

PackingStrategy = tuple[int, ...]


def enumerate_exact_strategies(
    capacity: int, depth: int, max_length: int | None = None
) -> Iterator[PackingStrategy]:
    """Yield every descending tuple of at most ``depth`` lengths that sums to ``capacity``."""
    if capacity == 0:
        yield ()
        return
    for first in range(
        min(capacity, max_length or capacity), -(-capacity // depth) - 1, -1
    ):
        for rest in enumerate_exact_strategies(capacity - first, depth - 1, first):
            yield (first, *rest)


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``||matrix @ x - target||`` subject to x >= 0, using the Lawson-Hanson method.

    The solution has at most as many non-zeros as the matrix has rows, so rounding adds little error.
    """
    columns = np.ascontiguousarray(matrix.T)
    passive_set, coefs = np.zeros(0, dtype=int), np.zeros(0)
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    residual = target
    while (
        dual := columns @ residual
    ).max() > tolerance and dual.argmax() not in passive_set:
        passive_set, coefs = np.append(passive_set, dual.argmax()), np.append(coefs, 0)
        while True:
            basis = columns[passive_set]
            unconstrained = np.linalg.solve(basis @ basis.T, basis @ target)
            if (unconstrained >= 0).all():
                break
            infeasible = np.flatnonzero(unconstrained < 0)
            steps = coefs[infeasible] / (coefs[infeasible] - unconstrained[infeasible])
            coefs += steps.min() * (unconstrained - coefs)
            passive_set, coefs = (
                np.delete(arr, infeasible[steps.argmin()])
                for arr in (passive_set, coefs)
            )
        coefs, prev_residual, residual = (
            unconstrained,
            residual,
            target - unconstrained @ basis,
        )
        if residual @ residual >= prev_residual @ prev_residual:
            break
    solution = np.zeros(len(columns))
    solution[passive_set] = coefs
    return solution


def best_fit_decreasing(histogram: np.ndarray) -> Counter:
    """Return strategy counts from best-fit decreasing packing, filling identical bins in bulk."""
    window = len(histogram) - 1
    bins_by_space: dict[int, list[tuple[PackingStrategy, int]]] = defaultdict(list)
    for length in range(window, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            space = next(
                (space for space in range(length, window) if bins_by_space[space]),
                window,
            )
            strategy, n_open = (
                bins_by_space[space].pop() if space < window else ((), remaining)
            )
            per_bin = min(space // length, remaining)
            n_filled = min(n_open, remaining // per_bin)
            if strategy and n_open > n_filled:
                bins_by_space[space].append((strategy, n_open - n_filled))
            bins_by_space[space - per_bin * length].append(
                (strategy + (length,) * per_bin, n_filled)
            )
            remaining -= per_bin * n_filled
    strategy_counts = Counter()
    for groups in bins_by_space.values():
        for strategy, repeats in groups:
            strategy_counts[strategy] += repeats
    return strategy_counts


def solve_strategy_counts(histogram: np.ndarray, depth: int) -> Counter:
    """Return repeat counts per strategy such that length i is used exactly ``histogram[i]`` times.

    The window length is the last index of ``histogram``. Least-squares counts for the exact-fit
    strategies are rounded and capped by the available pieces. The remainder is packed greedily.
    """
    candidates = list(enumerate_exact_strategies(len(histogram) - 1, depth))
    packing_matrix = np.array(
        [np.bincount(strategy, minlength=len(histogram)) for strategy in candidates]
    ).T
    # Weight residuals by length: short leftovers fit anywhere, while long ones waste a window.
    weights = np.arange(len(histogram)) / len(histogram)
    solution = nonnegative_least_squares(
        packing_matrix * weights[:, None], histogram * weights
    )
    strategy_counts = Counter()
    remaining = histogram.copy()
    for candidate in np.flatnonzero(solution):
        needed = packing_matrix[:, candidate]
        repeats = min(
            round(solution[candidate]),
            (remaining[needed > 0] // needed[needed > 0]).min(),
        )
        strategy_counts[candidates[candidate]] = int(repeats)
        remaining -= repeats * needed
    return strategy_counts + best_fit_decreasing(remaining)
