"""Unsupervised learning jobs: patient subtypes, PCA, expression programs and latent factors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.arrays import double_array_literal
from cohortlens.functions.codes import CASE_CODES
from cohortlens.models.hidden_factors import adjust_for_hidden_factors
from cohortlens.models.profiles import LogProfiles, per_gene_table
from cohortlens.models.programs import learn_programs, compute_program_usage
from cohortlens.models.spectrum import compute_truncated_svd
from cohortlens.models.subtypes import find_subtypes
from cohortlens.operators.cohorts import select_arms, select_cohort
from cohortlens.operators.dense import map_rows
from cohortlens.operators.matrix import melt, drop_all_missing_rows
from cohortlens.operators.ranking import rank_by_t
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import Study
from cohortlens.workspace import checkpoint


def patient_subtypes(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster the case samples into subtypes by their centered log profiles.

    Writes the overall mean and the subtype centroids for each gene column.
    """
    cases = Study(spark, data_dir).matrix.transform(select_cohort, CASE_CODES)
    profiles = LogProfiles.of(cases, skip_empty=True)
    subtypes, centroids = find_subtypes(profiles, k, seed)
    model = per_gene_table(
        cases, mean=profiles.scale.means, subtype_profiles=centroids.T
    )
    Output.of_job(spark, output_dir, "patient_subtypes").write(model)
    return subtypes


def principal_components(
    spark: SparkSession, data_dir: str, k: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Project all samples onto the top principal components to show disease and batch structure.

    Writes the mean and the component loadings for each gene column.
    """
    matrix = Study(spark, data_dir).matrix
    profiles = LogProfiles.of(matrix)
    scaler = profiles.scale
    loadings, eigenvalues, total_sum_sq = compute_truncated_svd(
        profiles.rows.select("logs"), scaler.centred, matrix.width, k
    )
    model = per_gene_table(matrix, mean=scaler.means, directions=loadings)
    Output.of_job(spark, output_dir, "principal_components").write(model)
    coordinates = map_rows(
        lambda logs: scaler.centred(logs) @ loadings, "logs", of=profiles.rows
    )
    projected = profiles.rows.withColumn("coordinates", coordinates)
    return melt(projected, "coordinates", ["row_id"], "coordinate").select(
        "row_id",
        (F.col("column") + 1).alias("component"),
        "coordinate",
        F.get(double_array_literal(eigenvalues / total_sum_sq), "column").alias(
            "variance_share"
        ),
    )


def expression_programs(
    spark: SparkSession,
    data_dir: str,
    k: int = 8,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit additive gene programs and their per-sample usage as an alternative to the catalog.

    Writes the gene weights, which ``compute_program_usage`` can apply to new samples.
    """
    matrix = Study(spark, data_dir).matrix
    parsed = checkpoint(matrix.rows.select("row_id", matrix.log_values().alias("logs")))
    rows = drop_all_missing_rows(parsed, "logs")
    programs = learn_programs(rows.select("logs"), matrix.width, k, seed)
    output = Output.of_job(spark, output_dir, "expression_programs")
    gene_weights = output.write(per_gene_table(matrix, weights=programs))
    usage = map_rows(
        lambda logs: compute_program_usage(logs, programs), "logs", of=rows
    )
    sample_usage = rows.select(F.lit("row"), "row_id", usage)
    weights = gene_weights.selectExpr("'gene' AS side", "pos AS id", "weights").union(
        sample_usage
    )
    return melt(weights, "weights", ["side", "id"], "weight").withColumnRenamed(
        "column", "program"
    )


def hidden_factor_adjustment(
    spark: SparkSession, data_dir: str, k: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Re-rank the clusters after adjusting for ``k`` latent factors, and write the gene loadings.

    Each case or control row with a numeric value is a separate observation. Cluster scores use the
    log scale because the factors are modeled on that scale. ``raw_effect`` and ``raw_t`` are
    unadjusted; ``effect``, ``t_score`` and ``rank`` control for the factors.
    """
    study = Study(spark, data_dir)
    matrix = study.matrix.transform(select_arms)
    effects, factors = adjust_for_hidden_factors(matrix, study.index, k)
    model = per_gene_table(matrix, loadings=factors.loadings)
    Output.of_job(spark, output_dir, "hidden_factor_adjustment").write(model)
    return rank_by_t(effects)
