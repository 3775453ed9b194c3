"""Cluster scores per subject and per row, with their moments and quantiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.cells import finite
from cohortlens.functions.codes import ARMS, CONTROL_CODES
from cohortlens.functions.moments import Moments
from cohortlens.operators import contrasts
from cohortlens.operators.cohorts import label_cohorts, select_arms, select_cohort
from cohortlens.operators.joins import Lookup, local_table
from cohortlens.operators.normalization import within_row_percentiles
from cohortlens.operators.ordering import top_n_per_group
from cohortlens.operators.ranking import rank_order
from cohortlens.operators.scoring import (
    SUBJECT_KEY,
    ClusterIndex,
    complete_row_scores,
    mean_row_scores,
    score_sets,
)
from cohortlens.operators.weighted_sums import Term
from cohortlens.operators.wide import cluster_row_sums
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import PANEL_COLUMNS, Study

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def cluster_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every subject on every cluster and write the scores with their cell counts."""
    study = Study(spark, data_dir)
    terms = {
        "score": Term.VALUE_OR_ZERO,
        "n_cells": Term.COUNT_ALL,
        "n_missing": Term.COUNT_MISSING,
    }
    scores = study.index.sums(study.matrix.rows, SUBJECT_KEY, terms)
    counts = {name: F.col(name).cast("bigint") for name in ("n_cells", "n_missing")}
    return Output.of_job(spark, output_dir, "cluster_scores").write(
        scores.withColumns(counts)
    )


def panel_row_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise sums for each cluster that the gene panel fully covers."""
    study = Study(spark, data_dir)
    return cluster_row_sums(study.table("gene_panel"), study.catalog, PANEL_COLUMNS)


def arm_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's score count, sum and sum of squares per arm, for pooling studies."""
    return contrasts.arm_moments(Study(spark, data_dir).arm_scores())


def cohort_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score count, sum and sum of squares, with one row per cluster and cohort."""
    study = Study(spark, data_dir)
    scores = score_sets(
        study.matrix.transform(label_cohorts), study.index, [*SUBJECT_KEY, "cohort"]
    )
    return contrasts.long_moments(scores, "cohort")


def describe_complete_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score count, mean and mean square per cluster and arm.

    Only rows with a numeric value for every cluster member are included.
    """
    study = Study(spark, data_dir)
    # Add a placeholder row per arm so that empty arms appear in the result. It has no cells, so
    # it contributes no score.
    placeholders = local_table(
        spark, [(arm, []) for arm in ARMS], "arm string, cells array<string>"
    )
    rows = select_arms(study.matrix.rows).unionByName(
        placeholders, allowMissingColumns=True
    )
    scores = complete_row_scores(
        study.matrix.with_rows(rows), study.index, ["row_id", "arm"]
    )
    return contrasts.describe_scores(scores)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per cluster and arm, for box plots and normal ranges."""
    percentiles = F.percentile_approx(
        "score", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = (
        percentiles[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    scores = Study(spark, data_dir).arm_scores()
    return scores.groupBy("cluster_id", "arm").agg(
        F.count("*").alias("n"), *quantile_columns
    )


def patient_extreme_clusters(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return each subject's top k clusters by absolute z-score relative to the controls."""
    study = Study(spark, data_dir)
    control_scores = score_sets(
        study.matrix.transform(select_cohort, CONTROL_CODES), study.index
    )
    baselines = control_scores.groupBy("cluster_id").agg(
        *Moments.of(F.col("score")).columns()
    )
    baseline = Moments.read()
    scores_with_baseline = Lookup(baselines.where(finite(baseline.var) > 0)).join(
        score_sets(study.matrix, study.index, gather=True),
        ["cluster_id"],
        spread_by=SUBJECT_KEY,
    )
    z_score = ((F.col("score") - baseline.mean) / baseline.std).alias("z_score")
    z_scores = scores_with_baseline.select(*SUBJECT_KEY, "cluster_id", z_score)
    extremes = top_n_per_group(
        z_scores, SUBJECT_KEY, k, rank_order(F.abs("z_score")), "rank"
    )
    return extremes.select(*SUBJECT_KEY, "rank", "cluster_id", "z_score")


def rank_based_cluster_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row by its genes' mean within-row percentile, which is invariant to depth."""
    study = Study(spark, data_dir)
    index = ClusterIndex.of(study.catalog, study.matrix, repeats=False)
    rows = study.matrix.rows.select(
        "row_id", within_row_percentiles(study.matrix).alias("cells")
    )
    return mean_row_scores(rows, index, ["row_id"], study.matrix.width)
