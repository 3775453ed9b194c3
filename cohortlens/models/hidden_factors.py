"""Estimate latent confounders and adjust cluster effects for them.

Follows the two-step method of Wang, Zhao, Hastie and Owen (2017). Gene loadings are fitted within
arms to avoid leaking the disease effect. Each factor's between-arm shift is then estimated from
the per-gene differences by robust regression, assuming the disease affects only a minority of
genes. Under that assumption, a factor affecting only a minority may reflect disease severity, so
it is controlled for within arms but its between-arm difference is preserved.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.cells import finite, log_value
from cohortlens.functions.codes import CASE
from cohortlens.models.spectrum import compute_truncated_svd
from cohortlens.operators.dense import map_rows, safe_divide, sum_batches
from cohortlens.operators.matrix import Matrix, drop_all_missing_rows
from cohortlens.operators.scoring import ClusterIndex, score_sets
from cohortlens.workspace import checkpoint

# A factor is broad if its median absolute loading is at least this fraction of its RMS loading.
MIN_BREADTH = 0.5
_REWEIGHTINGS = 50
# Tukey's bisquare cutoff of 4.685 standard deviations, in units of the median absolute residual.
_BISQUARE_LIMIT = 6.946
# A sum of squares below this fraction of the raw sum is treated as rounding error.
_CANCELLATION_TOLERANCE = 1e-12


def robust_regression(design: np.ndarray, response: np.ndarray) -> np.ndarray:
    """Fit outlier-robust coefficients by least absolute deviations, refined by Tukey's bisquare."""
    weights = np.ones(len(response))
    for step in range(2 * _REWEIGHTINGS):
        sqrt_weights = np.sqrt(weights)
        coefficients = np.linalg.lstsq(
            design * sqrt_weights[:, None], response * sqrt_weights
        )[0]
        residuals = np.maximum(np.abs(response - design @ coefficients), 1e-9)
        if step < _REWEIGHTINGS:
            weights = 1 / residuals
        else:
            weights = (
                np.maximum(
                    1 - (residuals / (_BISQUARE_LIMIT * np.median(residuals))) ** 2, 0
                )
                ** 2
            )
    return coefficients


def _estimate_factor_shifts(
    loadings: np.ndarray, differences: np.ndarray
) -> np.ndarray:
    """Estimate each factor's case-minus-control shift; 0 for factors below ``MIN_BREADTH``."""
    if len(loadings) == 0:
        return np.zeros(loadings.shape[1])
    breadth = np.median(np.abs(loadings), axis=0) * np.sqrt(len(loadings))
    return robust_regression(loadings, differences) * (breadth >= MIN_BREADTH)


@dataclass(frozen=True)
class HiddenFactors:
    """Control and case mean log values, gene loadings, and each factor's shift in cases."""

    arm_means: np.ndarray
    loadings: np.ndarray
    case_excess: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, width: int, k: int) -> "HiddenFactors":
        """Fit at most ``k`` factors to materialized rows with a 0/1 label and log values."""

        def sum_by_arm(label: np.ndarray, logs: np.ndarray) -> tuple:
            one_hot = np.eye(2)[label].T
            return one_hot @ np.nan_to_num(logs), one_hot @ np.isfinite(logs)

        totals, counts = sum_batches(rows, sum_by_arm, (2, width), (2, width))
        means = safe_divide(totals, counts)

        def centre_by_arm(label: np.ndarray, logs: np.ndarray) -> np.ndarray:
            return np.nan_to_num(logs - means[label])

        loadings = compute_truncated_svd(rows, centre_by_arm, width, k).directions
        informative = counts.all(axis=0) & (np.abs(loadings).sum(axis=1) > 1e-9)
        differences = means[1] - means[0]
        return cls(
            means,
            loadings,
            _estimate_factor_shifts(loadings[informative], differences[informative]),
        )

    def values(self, label: np.ndarray, logs: np.ndarray) -> np.ndarray:
        """Compute the factor scores for each row."""
        within_arm = np.nan_to_num(logs - self.arm_means[label]) @ self.loadings
        return within_arm + np.outer(label, self.case_excess)


def _label_effect(gram: np.ndarray) -> np.ndarray:
    """Return the label's coefficient and t from Gram matrices of [1, covariates, label, response]."""
    xx = gram[:, :-2, :-2]
    xy = gram[:, :-2, -2:]
    yy = gram[:, -2:, -2:]
    schur = (
        yy - xy.mT @ np.linalg.pinv(xx, _CANCELLATION_TOLERANCE, hermitian=True) @ xy
    )
    label_ss = schur[:, 0, 0] * (schur[:, 0, 0] > _CANCELLATION_TOLERANCE * yy[:, 0, 0])
    effect = safe_divide(schur[:, 0, 1], label_ss, np.nan)
    rss = schur[:, 1, 1] - effect * schur[:, 0, 1]
    rss *= rss > _CANCELLATION_TOLERANCE * yy[:, 1, 1]
    dof = (
        gram[:, 0, 0]
        - np.linalg.matrix_rank(xx, rtol=_CANCELLATION_TOLERANCE, hermitian=True)
        - 1
    )
    return np.c_[
        effect, safe_divide(effect, np.sqrt(safe_divide(rss, dof * label_ss)), np.nan)
    ]


def adjusted_effects(scores: DataFrame, factors: list[str]) -> DataFrame:
    """Regress each cluster's ``score`` on ``label``, with and without the ``factors`` columns.

    Returns ``n``, unadjusted ``raw_effect`` and ``raw_t``, and adjusted ``effect`` and ``t_score``.
    """
    variables = ["1D", *factors, "label", "score"]
    n_vars = len(variables)
    unadjusted_idx = [0, -2, -1]
    sums = ", ".join(
        f"sum(1D * {a} * {b})" for a, b in combinations_with_replacement(variables, 2)
    )

    def fit_ols(upper_triangles: np.ndarray) -> np.ndarray:
        gram, (i, j) = np.zeros(
            (len(upper_triangles), n_vars, n_vars)
        ), np.triu_indices(n_vars)
        gram[:, i, j] = gram[:, j, i] = upper_triangles
        unadjusted = _label_effect(gram[:, unadjusted_idx][:, :, unadjusted_idx])
        return np.c_[gram[:, 0, 0], unadjusted, _label_effect(gram)]

    stats = scores.groupBy("cluster_id").agg(F.expr(f"array({sums})").alias("products"))
    names = ("n", "raw_effect", "raw_t", "effect", "t_score")
    results = stats.select(
        "cluster_id", map_rows(fit_ols, "products", of=stats).alias("fit")
    ).select(
        "cluster_id", *(F.col("fit")[i].alias(name) for i, name in enumerate(names))
    )
    return results.withColumn("n", F.col("n").cast("bigint"))


def adjust_for_hidden_factors(
    arms: Matrix, index: ClusterIndex, k: int
) -> tuple[DataFrame, HiddenFactors]:
    """Return the ``adjusted_effects`` on the rows' log scores, and the fitted hidden factors."""
    label = (F.col("arm") == CASE).cast("int").alias("label")
    parsed = arms.rows.select("row_id", label, arms.numbers().alias("cells"))
    checkpointed = checkpoint(
        parsed.withColumn("logs", F.transform("cells", log_value))
    )
    rows = drop_all_missing_rows(checkpointed, "logs")
    factors = HiddenFactors.fit(rows.select("label", "logs"), arms.width, k)

    factor_cols = {
        f"factor_{i}": F.col("factors")[i] for i in range(len(factors.case_excess))
    }
    rows = rows.withColumn(
        "factors", map_rows(factors.values, "label", "logs", of=rows)
    )
    with_factors = arms.with_rows(rows.withColumns(factor_cols))
    scores = score_sets(with_factors, index, ["row_id", "label", *factor_cols])
    logs = scores.withColumn("score", finite(log_value(F.col("score")))).dropna(
        subset="score"
    )
    return adjusted_effects(logs, list(factor_cols)), factors
