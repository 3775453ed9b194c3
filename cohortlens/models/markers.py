"""A short weighted list of genes that separates cases from controls."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import functions as F

from cohortlens.functions.codes import CASE
from cohortlens.models.logistic import fit_logistic
from cohortlens.models.profiles import LogProfiles
from cohortlens.operators.dense import safe_divide, sum_batches

# A pass fetches the products of this many promising columns with all others.
COLUMNS_PER_PASS = 128
PENALTY = 1.0


def _select_forward(
    products: Callable[[np.ndarray], np.ndarray],
    squares: np.ndarray,
    covariance: np.ndarray,
    size: int,
) -> list[int]:
    """Add, one by one, the column that explains most of what the chosen ones leave of the label.

    Every column competes in every step. A step needs only the winner's ``products`` with all
    columns, and those of the runners-up are fetched with them, which saves most passes.
    """
    is_open = squares > 0
    unexplained = squares + PENALTY
    chosen = []
    factors = np.zeros((0, len(squares)))
    fetched = {}
    while is_open.any() and len(chosen) < size:
        gains = np.where(is_open, safe_divide(covariance**2, unexplained), -1)
        leaders = np.argsort(-gains.round(9), kind="stable")[:COLUMNS_PER_PASS]
        best = int(leaders[0])
        if best not in fetched:
            fetched = dict(zip(leaders, products(leaders)))
        norm = np.sqrt(unexplained[best])
        factor = (fetched[best] - factors[:, best] @ factors) / norm
        covariance = covariance - factor * covariance[best] / norm
        unexplained = unexplained - factor**2
        factors, is_open[best] = np.vstack([factors, factor]), False
        chosen.append(best)
    return chosen


def learn_signature(profiles: LogProfiles, size: int) -> dict[int, float]:
    """A non-zero weight, on the z-score, for at most ``size`` columns; none if an arm is empty.

    Forward selection prefers genes that add to each other over genes that repeat one signal, and
    logistic regression then weights them.
    """
    rows = profiles.rows.select((F.col("arm") == CASE).cast("double"), "logs")
    z_scores = profiles.scale.standardized

    def column_sums(y: np.ndarray, logs: np.ndarray) -> tuple:
        # Z-scores sum to 0, so their sum over the cases is n times their covariance with the label.
        z = z_scores(logs)
        return y.sum(), np.square(z).sum(axis=0), y @ z

    def products(columns: np.ndarray) -> np.ndarray:
        def per_batch(_: np.ndarray, logs: np.ndarray) -> list[np.ndarray]:
            z = z_scores(logs)
            return [z[:, columns].T @ z]

        return sum_batches(rows, per_batch, (len(columns), profiles.width))[0]

    n_cases, squares, covariance = sum_batches(
        rows, column_sums, (), *[(profiles.width,)] * 2
    )
    if n_cases in (0, profiles.n_rows):
        return {}
    markers = _select_forward(products, squares, covariance, size)
    (fit,) = fit_logistic(
        rows,
        lambda y, logs: [(z_scores(logs)[:, markers], y, 1.0)],
        [np.full(len(markers), PENALTY)],
    )
    return {
        column: weight for column, weight in zip(markers, fit[1:].tolist()) if weight
    }
