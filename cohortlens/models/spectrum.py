"""Truncated singular value decomposition (SVD) of a tall matrix."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortlens.models.convergence import steps
from cohortlens.operators.dense import sum_batches

# Target number of entries in each pass's aggregate, exceeded if the requested components need more.
CELLS_PER_PASS = 1 << 20
OVERSAMPLING_DIRECTIONS = 30
# Restart from the leading vectors once the basis exceeds this many blocks.
MAX_BLOCKS = 3
MAX_PASSES = 200
# A vector has converged when its residual norm is below this fraction of its eigenvalue.
TOLERANCE = 1e-7
# Components below this fraction of the total sum of squares are treated as rounding error.
_VARIANCE_EPSILON = 1e-12


class Spectrum(NamedTuple):
    """Unit singular vectors (as columns), squared singular values and the total sum of squares."""

    directions: np.ndarray
    strengths: np.ndarray
    total: float


def compute_truncated_svd(
    df: DataFrame, preprocess: Callable[..., np.ndarray], width: int, k: int
) -> Spectrum:
    """Compute the top ``k`` right singular vectors of ``df`` after applying ``preprocess``.

    Uses a restarted block Krylov method. Each pass multiplies a block of trial vectors by the
    gene-by-gene Gram matrix, and the residuals of the current leading vectors form the next block.
    For a narrow matrix, the first block spans the full space, so one pass is enough. Zero-variance
    components are dropped. Signs are chosen so each vector's largest-magnitude entry is positive.
    """
    if width == 0:
        return Spectrum(np.zeros((0, 0)), np.zeros(0), 0.0)

    def multiply_by_gram(block: np.ndarray) -> list[np.ndarray]:
        def multiply_batch(*columns: np.ndarray) -> tuple:
            batch = preprocess(*columns)
            return batch.T @ (batch @ block), np.square(batch).sum()

        return sum_batches(df, multiply_batch, block.shape, ())

    block_size = min(max(CELLS_PER_PASS // width, k + OVERSAMPLING_DIRECTIONS), width)
    residuals = np.random.default_rng(0).standard_normal((width, block_size))
    vectors = products = np.zeros((width, 0))
    for _ in steps(MAX_PASSES, "The search for the main directions"):
        block = np.linalg.qr(np.c_[vectors, residuals]).Q[:, vectors.shape[1] :]
        product, total = multiply_by_gram(block)
        basis = np.c_[vectors, block]
        products = np.c_[products, product]
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        top_indices = np.argsort(-eigenvalues)[: MAX_BLOCKS * block_size]
        vectors = basis @ rotation[:, top_indices]
        products = products @ rotation[:, top_indices]
        eigenvalues = eigenvalues[top_indices]
        residuals = (products - vectors * eigenvalues)[:, :block_size]
        tolerances = TOLERANCE * eigenvalues[:k] + _VARIANCE_EPSILON * total
        if (np.linalg.norm(residuals[:, :k], axis=0) <= tolerances).all():
            break

    nonzero_indices = [
        i
        for i in np.argsort(-eigenvalues)[:k]
        if eigenvalues[i] > _VARIANCE_EPSILON * total
    ]
    vectors = vectors[:, nonzero_indices]
    signs = np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(len(nonzero_indices))]
    )
    return Spectrum(vectors * signs, eigenvalues[nonzero_indices], float(total))
