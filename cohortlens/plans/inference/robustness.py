"""Sensitivity analyses that repeat the case-control comparison under alternative assumptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.codes import (
    ARMS,
    CASE,
    CASE_CODES,
    COHORT_CODES,
    CONTROL,
    STAGE_CODES,
)
from cohortlens.operators.cohorts import select_arms, select_cohort
from cohortlens.operators.contrasts import value_in_arm, t_aggregate, t_scores
from cohortlens.operators.joins import Lookup
from cohortlens.operators.normalization import (
    log_counts_per_million,
    standardize_columns,
)
from cohortlens.operators.scoring import (
    ARM_SUBJECT_KEY,
    ClusterIndex,
    mean_row_scores,
    nan_to_null,
    score_sets,
)
from cohortlens.operators.sensitivity import (
    sigma_clip_scores,
    leave_one_batch_out_t_scores,
    leave_one_gene_out_t_scores,
)
from cohortlens.operators.weighted_sums import Term
from cohortlens.sources.study import Study
from cohortlens.workspace import run_concurrently


def missing_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cluster's t-score under zero imputation and complete-case analysis."""
    study = Study(spark, data_dir)
    terms = {"score": Term.VALUE_OR_ZERO, "complete": Term.VALUE_OR_NAN}
    sums = study.index.sums(select_arms(study.matrix.rows), ARM_SUBJECT_KEY, terms)
    is_dropped = F.col("complete").isNull()
    return (
        sums.withColumn("complete", nan_to_null("complete"))
        .groupBy("cluster_id")
        .agg(
            t_aggregate("score").alias("t_zero"),
            t_aggregate("complete").alias("t_complete"),
            *(
                F.count_if(value_in_arm(arm, is_dropped)).alias(f"dropped_{arm}")
                for arm in ARMS
            ),
        )
    )


def normalized_t_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster t-scores on standardized log-CPM values so that no single gene dominates."""
    study = Study(spark, data_dir)
    matrix = study.matrix.transform(select_arms)
    log_cpm = matrix.rows.select(
        "row_id", "arm", log_counts_per_million(matrix).alias("cells")
    )
    z_scores, index = run_concurrently(
        spark,
        lambda: standardize_columns(log_cpm, "cells"),
        lambda: ClusterIndex.of(study.catalog, matrix, repeats=False),
    )
    return t_scores(mean_row_scores(z_scores, index, ["row_id", "arm"]))


def clipped_t_scores(
    spark: SparkSession, data_dir: str, passes: int = 5, limit: float = 3.0
) -> DataFrame:
    """Compute cluster t-scores after removing outliers in each arm by iterative sigma clipping."""
    scores = sigma_clip_scores(Study(spark, data_dir).arm_scores(), passes, limit)
    inlier_score = F.when(F.col("kept"), F.col("score"))
    return scores.groupBy("cluster_id").agg(
        t_aggregate(inlier_score).alias("t_score"),
        *(F.count(value_in_arm(arm, inlier_score)).alias(f"n_{arm}") for arm in ARMS),
        F.count_if(~F.col("kept")).alias("n_removed"),
    )


def leave_one_batch_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of each cluster's t-score when one lab batch is excluded at a time."""
    trials = leave_one_batch_out_t_scores(Study(spark, data_dir).arm_row_scores())
    return trials.groupBy("cluster_id", "t_all").agg(
        F.count("t_score").alias("n_trials"),
        F.min("t_score").alias("t_min"),
        F.max("t_score").alias("t_max"),
    )


def leave_one_gene_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute cluster t-scores excluding each measured gene in turn to find influential genes."""
    study = Study(spark, data_dir)
    return leave_one_gene_out_t_scores(study.matrix, study.index)


def converter_t_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare MCI patients who later converted to the disease with those who did not.

    Patients are excluded unless they have a follow-up visit with a valid diagnosis code.
    """
    study = Study(spark, data_dir)
    has_converted = F.bool_or(F.col("diagnosis").isin(*CASE_CODES))
    outcomes = (
        select_cohort(study.table("diagnosis_updates"), STAGE_CODES)
        .groupBy("patient_id")
        .agg(F.when(has_converted, CASE).otherwise(CONTROL).alias("arm"))
    )
    mci_rows = select_cohort(study.rows, COHORT_CODES["mci"])
    labeled_rows = Lookup(outcomes).join(mci_rows, ["patient_id"], spread_by=["row_id"])
    return t_scores(
        score_sets(study.matrix_of(labeled_rows), study.index, ARM_SUBJECT_KEY)
    )
