"""Ridge logistic regression by Newton's method, for several models in the same passes.

Newton's method needs a handful of passes where a gradient method needs dozens, and all folds of a
cross-validation can share them. Each pass takes the step for a block of the coefficients that are
furthest from their optimum, which bounds the memory however many features there are.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from cohortlens.models.convergence import steps
from cohortlens.operators.dense import sum_batches

COEFFICIENTS_PER_BLOCK = 512
MAX_PASSES_PER_BLOCK = 100
# The fit ends when no step would lower the loss by more than about this much per row.
TOLERANCE = 1e-5
# Keeps the intercept finite when only one label occurs.
_INTERCEPT_PENALTY = 1e-2

# From the columns of a batch to each model's training features, 0/1 labels and row weights.
Design = Callable[..., Iterable[tuple[np.ndarray, np.ndarray, np.ndarray | float]]]


def probability(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each row; the first coefficient is the intercept."""
    log_odds = coefficients[0] + features @ coefficients[1:]
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    rows: DataFrame, design: Design, penalties: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """The coefficients of one model per entry of ``penalties``, which has a penalty per feature."""
    ridges = [np.r_[_INTERCEPT_PENALTY, penalty] for penalty in penalties]
    models = [np.zeros(len(ridge)) for ridge in ridges]
    blocks = [np.arange(len(model))[:COEFFICIENTS_PER_BLOCK] for model in models]
    shapes = [
        s for m, block in zip(models, blocks) for s in ((2, len(m)), block.shape * 2)
    ]

    def derivatives(*columns: np.ndarray) -> list[np.ndarray]:
        sums = [len(columns[0])]
        for model, block, (features, labels, weights) in zip(
            models, blocks, design(*columns)
        ):
            chance = probability(features, model)
            terms = np.c_[np.ones(len(labels)), features]
            errors = weights * (labels - chance)
            spread = weights * chance * (1 - chance)
            own = terms[:, block]
            sums += [[errors @ terms, spread @ terms**2], (own.T * spread) @ own]
        return sums

    # Each model stops on its own, so that none depends on the rows of the others.
    unfinished = set(range(len(models)))
    n_blocks = max(map(len, models)) // COEFFICIENTS_PER_BLOCK + 1
    for _ in steps(MAX_PASSES_PER_BLOCK * n_blocks, "Logistic regression"):
        n_rows, *sums = sum_batches(rows, derivatives, (), *shapes)
        for at in sorted(unfinished):
            (slopes, curvatures), hessian = sums[2 * at : 2 * at + 2]
            gradient, block = slopes - ridges[at] * models[at], blocks[at]
            step = np.linalg.solve(
                hessian + np.diag(ridges[at][block]), gradient[block]
            )
            models[at][block] += step
            gains = gradient**2 / (curvatures + ridges[at]) / 2
            gains[block] = 0
            blocks[at] = np.sort(np.argsort(-gains, kind="stable")[: len(block)])
            if gradient[block] @ step / 2 + gains.sum() <= TOLERANCE * n_rows:
                unfinished.remove(at)
        if not unfinished:
            break
    return models
