"""Empirical Bayes batch effect correction (ComBat; Johnson, Li and Rabinovic, 2007).

A log value is modelled as the gene's cohort level, plus an additive batch shift, plus noise scaled
per batch. Cohort levels are compared within batches, so a case/control imbalance is not mistaken
for a batch effect.
"""

from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.arrays import typed_literal, double_array_literal
from cohortlens.functions.codes import COHORTS
from cohortlens.functions.moments import Moments, combine_moments
from cohortlens.models.convergence import steps
from cohortlens.operators.contrasts import group_stats
from cohortlens.operators.dense import map_rows, safe_divide
from cohortlens.operators.joins import Lookup
from cohortlens.operators.matrix import Matrix, melt
from cohortlens.operators.partitioning import estimate_task_count
from cohortlens.workspace import checkpoint, measure

MAX_POSTERIOR_UPDATES = 10_000
# Target number of cells per task when aggregating batch moments.
CELLS_PER_TASK = 1 << 21
# Genes with residual variance below this are treated as constant and left uncorrected.
_MIN_VARIANCE = 1e-12


def correct_batches(matrix: Matrix) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``logs`` and batch-``corrected`` logs. Requires a ``cohort`` column.

    Also returns the fitted parameters: per-gene ``shifts`` and ``scales`` for each ``batch_id``.
    """
    parsed = matrix.rows.withColumn("logs", matrix.log_values()).drop("cells")
    rows, metrics = measure(checkpoint, parsed, n_rows=F.count("*"))
    # Each task holds per-gene moments for every batch in its partition. Range partitioning limits
    # the batches per task while still splitting very large batches.
    n_tasks = estimate_task_count(
        rows, metrics["n_rows"] * matrix.width, CELLS_PER_TASK
    )
    by_batch = rows.repartitionByRange(n_tasks, "batch_id", "row_id")
    cells = melt(by_batch, "logs", ["batch_id", "cohort"])
    moments = group_stats(cells, ["batch_id", "column"], "cohort", COHORTS, "value")
    moments = checkpoint(
        moments.select("*", *combine_moments(*map(Moments.read, COHORTS)).columns())
    )
    levels, deviations = _fit_cohort_levels(**_sum_over_batches(moments, matrix.width))
    batch_params = Lookup(_fit_batches(moments, levels, deviations))
    by_cohort = typed_literal(
        dict(zip(COHORTS, levels.T.tolist())), "map<string, array<double>>"
    )

    def correct_value(value: Column, idx: Column) -> Column:
        level = by_cohort[F.col("cohort")][idx]
        return level + (value - level - F.col("shifts")[idx]) / F.col("scales")[idx]

    corrected = F.transform("logs", correct_value).alias("corrected")
    joined = batch_params.join(rows, ["batch_id"], spread_by=["row_id"])
    return joined.select(*rows.columns, corrected), batch_params.frame


def _sum_over_batches(moments: DataFrame, width: int) -> dict[str, np.ndarray]:
    """Collect per-gene sufficient statistics for least squares with one intercept per batch."""
    cohorts = list(map(Moments.read, COHORTS))
    batch = Moments.read()
    terms = {
        "n": [cohort.n for cohort in cohorts],
        "total": [cohort.n * cohort.mean for cohort in cohorts],
        "excess": [cohort.n * (cohort.mean - batch.mean) for cohort in cohorts],
        "shared": [a.n / batch.n * b.n for a, b in product(cohorts, repeat=2)],
        "within": [batch.scatter, batch.n - 1],
    }
    aggregates = (
        F.array(*map(F.sum, exprs)).alias(name) for name, exprs in terms.items()
    )
    sums = {name: np.zeros((width, len(exprs))) for name, exprs in terms.items()}
    for gene in moments.where(batch.n > 0).groupBy("column").agg(*aggregates).collect():
        for name in terms:
            sums[name][gene.column] = [value or 0 for value in gene[name]]
    return sums


def _fit_cohort_levels(
    n: np.ndarray,
    total: np.ndarray,
    excess: np.ndarray,
    shared: np.ndarray,
    within: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each gene's cohort levels in an average batch, and its residual standard deviation."""
    width, k = n.shape
    normal_matrix = n[:, :, None] * np.eye(k) - shared.reshape(width, k, k)
    eigvals, eigvecs = np.linalg.eigh(normal_matrix)
    estimable = eigvals > 1e-12 * n.sum(axis=1, keepdims=True)
    pseudoinverse = (
        eigvecs * safe_divide(1.0, eigvals * estimable)[:, None, :]
    ) @ eigvecs.mT

    # Start from the raw cohort means, the fallback when no within-batch comparison is possible.
    levels = safe_divide(total, n)
    residuals = excess[..., None] - normal_matrix @ levels[..., None]
    levels += (pseudoinverse @ residuals)[..., 0]
    levels += safe_divide((total - n * levels).sum(axis=1), n.sum(axis=1))[:, None]

    scatter, dof = within.T
    variance = safe_divide(
        scatter - (levels * excess).sum(axis=1), dof - estimable.sum(axis=1)
    )
    return levels, np.sqrt(np.where(variance > _MIN_VARIANCE, variance, 0))


def _fit_batches(
    moments: DataFrame, levels: np.ndarray, deviations: np.ndarray
) -> DataFrame:
    """Fit ``shifts`` and ``scales`` per ``batch_id`` after subtracting the cohort levels."""

    def subtract_level(cohort: str, level: np.ndarray) -> Moments:
        stats = Moments.read(cohort)
        return Moments(
            stats.n,
            stats.mean - F.get(double_array_literal(level), "column"),
            stats.var,
        )

    residuals = combine_moments(*map(subtract_level, COHORTS, levels.T)).columns()
    genes = F.sort_array(F.collect_list(F.struct("column", *residuals))).alias("genes")
    fit = map_rows(
        partial(_shrink_batch_effects, deviations),
        "genes.n",
        "genes.mean",
        "genes.var",
        of=moments,
    )
    width = len(deviations)
    param_cols = {
        "shifts": F.slice("fit", 1, width),
        "scales": F.slice("fit", width + 1, width),
    }
    fitted = moments.groupBy("batch_id").agg(genes).select("batch_id", fit.alias("fit"))
    return fitted.withColumns(param_cols).drop("fit")


def _shrink_batch_effects(
    deviations: np.ndarray, n: np.ndarray, mean: np.ndarray, var: np.ndarray
) -> np.ndarray:
    """Return posterior shifts followed by scales, from batch-by-gene residual moments.

    Each batch's priors (normal for shifts, inverse gamma for variances) are moment-matched to its
    estimates across genes. The computation is standardized by the per-gene ``deviations``.
    """
    n = n * (deviations > 0)
    raw_shift = safe_divide(np.nan_to_num(mean), deviations)
    scatter = safe_divide(n * np.nan_to_num(var), deviations**2)
    raw_variance = safe_divide(scatter, n - 1, default=1.0)

    def mean_over_genes(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return safe_divide((values * mask).sum(axis=1), mask.sum(axis=1))[:, None]

    prior_shift = mean_over_genes(raw_shift, n > 0)
    excess_variance = (raw_shift - prior_shift) ** 2 - safe_divide(raw_variance, n)
    var_of_shifts = np.maximum(mean_over_genes(excess_variance, n > 0), 0)
    prior_variance = mean_over_genes(raw_variance, n > 1)
    var_of_variances = mean_over_genes((raw_variance - prior_variance) ** 2, n > 1)
    prior_weight = var_of_variances + prior_variance**2

    variance = np.ones(n.shape)
    for _ in steps(MAX_POSTERIOR_UPDATES, "The shrinkage of batch effects"):
        data_weight = safe_divide(n * var_of_shifts, n * var_of_shifts + variance)
        shift = prior_shift + data_weight * (raw_shift - prior_shift)
        sum_squares = scatter + n * (raw_shift - shift) ** 2
        prev_variance = variance
        variance = safe_divide(
            prior_weight * prior_variance + var_of_variances * sum_squares / 2,
            prior_weight + var_of_variances * n / 2,
            default=1.0,
        )
        if np.allclose(variance, prev_variance, rtol=1e-10, atol=1e-14):
            break
    return np.c_[shift * deviations, np.where(n > 0, np.sqrt(variance), 1.0)]
