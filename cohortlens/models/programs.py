"""Non-negative matrix factorization by alternating least squares.

Row weights are never materialized. In each pass, a task solves for the weights of its own rows and
returns only the two small matrix products needed to update the gene weights.
"""

import numpy as np
from pyspark.sql import DataFrame

from cohortlens.models.convergence import steps
from cohortlens.models.spectrum import compute_truncated_svd
from cohortlens.operators.dense import safe_divide, sum_batches

MAX_PASSES = 500
# Stop when the squared error is within this factor of the unconstrained (SVD) optimum.
ACCEPTABLE_ERROR_RATIO = 1.04
# Also stop when a pass reduces the squared error by less than this fraction.
TOLERANCE = 1e-3
# Minimum improvement as a fraction of the total sum of squares, for when an exact fit exists.
_EPSILON = 1e-7
_SWEEPS = 100
# Scale of the initial programs' perturbation from the overall expression pattern.
_START_SPREAD = 0.5


def _non_negative_fit(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise w G w - 2 b w subject to w >= 0 by coordinate descent, for each target row b."""
    weights = np.maximum(np.linalg.pinv(gram, 1e-12, hermitian=True) @ targets.T, 0)
    for _ in range(_SWEEPS):
        for i in np.flatnonzero(np.diag(gram) > 0):
            weights[i] = np.maximum(
                weights[i] + (targets[:, i] - gram[i] @ weights) / gram[i, i], 0
            )
    return weights.T


def compute_program_usage(logs: np.ndarray, programs: np.ndarray) -> np.ndarray:
    """Compute each row's non-negative weights for ``programs``, a gene-by-program matrix."""
    return _non_negative_fit(programs.T @ programs, np.nan_to_num(logs) @ programs)


def learn_programs(logs: DataFrame, width: int, k: int, seed: int) -> np.ndarray:
    """Fit a ``width`` x ``k`` gene weight matrix to a materialized column of log-value arrays."""
    components, eigvals, total = compute_truncated_svd(logs, np.nan_to_num, width, k)
    if len(eigvals) == 0:
        return np.zeros((width, k))
    # Initialize at the vertices of a simplex around the first component, in the top SVD subspace.
    basis = np.linalg.qr(
        np.c_[np.ones(k), np.random.default_rng(seed).standard_normal((k, k - 1))]
    ).Q
    perturbation = components[:, 1:] @ basis[:, 1 : len(eigvals)].T
    programs = np.maximum(np.abs(components[:, :1]) + _START_SPREAD * perturbation, 0)

    def compute_products(batch: np.ndarray) -> tuple:
        usage = compute_program_usage(batch, programs)
        return usage.T @ usage, np.nan_to_num(batch).T @ usage

    target_error = ACCEPTABLE_ERROR_RATIO * (total - eigvals.sum()) + 1e-12 * total
    prev_error = np.inf
    for _ in steps(MAX_PASSES, "The factorization"):
        gram, targets = sum_batches(logs, compute_products, (k, k), (width, k))
        updated = _non_negative_fit(gram, targets)
        error = total - 2 * (updated * targets).sum() + (updated @ gram * updated).sum()
        programs = safe_divide(updated, np.linalg.norm(updated, axis=0))
        if (
            error <= target_error
            or prev_error - error <= TOLERANCE * error + _EPSILON * total
        ):
            break
        prev_error = error
    return programs
