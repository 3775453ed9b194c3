"""Normalization, batch correction and imputation jobs for the expression matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.models.batch_effects import correct_batches
from cohortlens.models.imputation import Imputation
from cohortlens.operators.cohorts import label_cohorts
from cohortlens.operators.joins import local_table
from cohortlens.operators.matrix import melt
from cohortlens.operators.normalization import normalize_quantiles, polish_medians
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import Study
from cohortlens.workspace import run_concurrently


def quantile_normalize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quantile-normalize the samples to a common distribution and write the normalized matrix."""
    matrix = Study(spark, data_dir).matrix
    output = Output.of_job(spark, output_dir, "quantile_normalize")
    cells = melt(
        output.write(normalize_quantiles(matrix)), "values", ["row_id"], "normalized"
    )
    return cells.select("row_id", matrix.pos(), "normalized")


def median_polish(spark: SparkSession, data_dir: str, sweeps: int = 3) -> DataFrame:
    """Decompose the log matrix into robust gene and sample effects using median polish."""
    matrix = Study(spark, data_dir).matrix
    gene_effects, row_effects = polish_medians(matrix, sweeps)
    gene_rows = (
        ("gene", matrix.positions[i], effect) for i, effect in gene_effects.items()
    )
    sample_df = row_effects.select(F.lit("row"), "row_id", "effect")
    return local_table(spark, gene_rows, "side string, id bigint, effect double").union(
        sample_df
    )


def shrunken_batch_correction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove per-gene location and scale batch effects from log values, preserving cohort effects.

    Writes the corrected rows to ``matrix`` and the fitted parameters to ``batches``. Returns each
    observed cell's log value before and after correction. Missing values are not imputed.
    """
    output = Output.of_job(spark, output_dir, "shrunken_batch_correction")
    matrix = Study(spark, data_dir).matrix.transform(label_cohorts)
    corrected, batch_params = correct_batches(matrix)
    written_df, _ = run_concurrently(
        spark,
        lambda: (output / "matrix").write(corrected),
        lambda: (output / "batches").write(batch_params),
    )
    id_cols = ["row_id", "batch_id", "cohort"]
    cells = melt(written_df, F.arrays_zip("logs", "corrected"), id_cols)
    values = F.col("value.logs").alias("log_value"), "value.corrected"
    return cells.select(*id_cols, matrix.pos(), matrix.gene_id(), *values).dropna(
        subset="log_value"
    )


def impute_missing_cells(
    spark: SparkSession,
    data_dir: str,
    hold_out_every: int = 20,
    rank: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Impute missing cells in rows with at least one observed value and evaluate on held-out cells.

    An observed value is held out if ``row_id + pos`` is divisible by ``hold_out_every``. The
    ``matrix`` table keeps all observed values and imputes missing ones on the same scale. The
    ``held_out_error`` table compares the model's log-scale error with a column-mean baseline.
    If ``rank`` is omitted, it is set to the number of factors above the noise level.
    """
    output = Output.of_job(spark, output_dir, "impute_missing_cells")
    imputation = Imputation(Study(spark, data_dir).matrix, hold_out_every, rank)
    run_concurrently(
        spark,
        lambda: (output / "matrix").write(imputation.completed()),
        lambda: (output / "held_out_error").write(imputation.held_out_error()),
    )
    return imputation.unseen_cells()
