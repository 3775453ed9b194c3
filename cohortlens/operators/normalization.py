"""Normalization for differences in sample depth and gene scale."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.arrays import array_sum, evaluate_once, typed_literal
from cohortlens.functions.cells import log_value
from cohortlens.functions.moments import Moments
from cohortlens.operators.dense import (
    map_rows,
    mean_over_ties,
    safe_divide,
    sum_batches,
)
from cohortlens.operators.matrix import Matrix, melt, drop_all_missing_rows
from cohortlens.operators.medians import column_medians
from cohortlens.workspace import checkpoint

DEPTH_SCALE = 1_000_000


def normalize_quantiles(matrix: Matrix) -> DataFrame:
    """Replace ``cells`` with quantile-normalized ``values``, dropping all-missing rows.

    Missing values count as 0. Each value becomes the mean, over all rows, of values at its rank.
    """
    parsed_df = checkpoint(
        matrix.rows.withColumn("values", matrix.numbers()).drop("cells")
    )
    valid_df = drop_all_missing_rows(parsed_df, "values")

    def sum_by_rank(batch: np.ndarray) -> tuple:
        return np.sort(np.nan_to_num(batch), axis=1).sum(axis=0), len(batch)

    rank_means = safe_divide(
        *sum_batches(valid_df.select("values"), sum_by_rank, (matrix.width,), ())
    )
    normalized = map_rows(
        lambda batch: mean_over_ties(np.nan_to_num(batch), rank_means),
        "values",
        of=valid_df,
    )
    return valid_df.withColumn("values", normalized)


def within_row_percentiles(matrix: Matrix) -> Column:
    """Divide each value's average rank in its row by the row's non-null count; null if missing."""

    def compute_percentiles(batch: np.ndarray) -> np.ndarray:
        ranks = mean_over_ties(batch, np.arange(batch.shape[1]) + 1.0)
        return safe_divide(ranks, np.isfinite(batch).sum(axis=1, keepdims=True), np.nan)

    return map_rows(compute_percentiles, matrix.numbers(), of=matrix.rows)


def log_counts_per_million(matrix: Matrix) -> Column:
    """Return each row's log counts per million (log-CPM); all null if the row total is 0."""

    def to_log_cpm(counts: Column) -> Column:
        total = array_sum(
            F.transform(counts, lambda value: F.greatest(value, F.lit(0.0)))
        )
        return evaluate_once(
            total,
            lambda depth: F.transform(
                counts, lambda x: log_value(F.try_divide(DEPTH_SCALE * x, depth))
            ),
        )

    return evaluate_once(matrix.numbers(), to_log_cpm)


def standardize_columns(df: DataFrame, array_col: str) -> DataFrame:
    """Standardize equal-length arrays to per-index z-scores; null where the variance is zero."""
    checkpointed = checkpoint(df)
    moments = Moments.of(F.col("value"))
    summary = (
        melt(checkpointed, array_col).groupBy("column").agg(moments.mean, moments.std)
    )
    column_stats = typed_literal(
        [row[1:] for row in sorted(summary.collect())], "array<array<double>>"
    )
    z_scores = F.zip_with(
        array_col,
        column_stats,
        lambda value, stats: F.try_divide(value - stats[0], stats[1]),
    )
    return checkpointed.withColumn(array_col, z_scores)


def _row_medians(df: DataFrame, column_effects: np.ndarray) -> Column:
    return map_rows(
        lambda batch: np.nanmedian(batch - column_effects, axis=1, keepdims=True),
        "logs",
        of=df,
    )[0]


def polish_medians(
    matrix: Matrix, n_iterations: int
) -> tuple[dict[int, float], DataFrame]:
    """Run Tukey's median polish on log values, returning effects per gene column and ``row_id``.

    The median is shift-equivariant, so each row or column sweep can start from the original values
    minus the other axis's effects. The matrix stays row-major and is never shuffled.
    """
    df = checkpoint(matrix.rows.select("row_id", matrix.log_values().alias("logs")))
    gene_effects, df = {}, drop_all_missing_rows(df, "logs").withColumn(
        "effect", F.lit(0.0)
    )
    for _ in range(n_iterations):
        cells = melt(df, "logs", ["effect"])
        gene_effects = column_medians(
            cells.withColumn("value", F.col("value") - F.col("effect"))
        )
        column_effects = np.array(
            [gene_effects.get(column, 0.0) for column in range(matrix.width)]
        )
        df = checkpoint(df.withColumn("effect", _row_medians(df, column_effects)))
    return gene_effects, df.select("row_id", "effect")
