"""Significance tests and confidence intervals for differences in cluster scores."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.codes import COHORT_CODES
from cohortlens.operators.bootstrap import bootstrap_intervals
from cohortlens.operators.cohorts import select_arms
from cohortlens.operators.contrasts import t_scores
from cohortlens.operators.hypotheses import (
    false_discovery_rates,
    one_way_anova,
    rank_sum_test,
    welch_test,
    within_batch_effects,
)
from cohortlens.operators.permutation import permutation_test
from cohortlens.operators.scoring import ARM_SUBJECT_KEY, arm_scores
from cohortlens.sources.matrix_file import parse_matrix
from cohortlens.sources.study import Study
from cohortlens.workspace import run_concurrently


def cluster_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test per cluster and compute false discovery rates over all tested clusters."""
    return false_discovery_rates(welch_test(Study(spark, data_dir).arm_scores()))


def cluster_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA per cluster across the three disease stages."""
    return one_way_anova(
        Study(spark, data_dir).stage_scores(), "cohort", list(COHORT_CODES)
    )


def cluster_rank_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the arms with a Wilcoxon rank-sum test per cluster, which is robust to outliers."""
    return rank_sum_test(Study(spark, data_dir).arm_scores())


def batch_adjusted_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's case-control difference, controlling for batch."""
    return within_batch_effects(Study(spark, data_dir).arm_row_scores())


def permutation_p_values(
    spark: SparkSession, data_dir: str, trials: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute unadjusted and max-T adjusted permutation p-values for each cluster's t-score."""
    study = Study(spark, data_dir)
    subjects = (
        select_arms(study.table("expression_rows")).select(*ARM_SUBJECT_KEY).distinct()
    )
    return permutation_test(study.arm_scores(), subjects, trials, seed)


def bootstrap_mean_differences(
    spark: SparkSession,
    data_dir: str,
    trials: int = 1000,
    seed: int = 0,
    level: float = 0.95,
) -> DataFrame:
    """Bootstrap a confidence interval for each cluster's mean difference by resampling subjects."""
    return bootstrap_intervals(Study(spark, data_dir).arm_scores(), trials, seed, level)


def study_replication(
    spark: SparkSession, data_dir: str, min_t: float = 2.0
) -> DataFrame:
    """Score the same catalog on the raw and stored matrices and flag the clusters that replicate.

    A finding replicates if both studies reach ``min_t`` in the same direction.
    """
    study = Study(spark, data_dir)
    raw_stats, stored_stats = run_concurrently(
        spark,
        lambda: t_scores(
            arm_scores(parse_matrix(study.lines("matrix_lines")), study.catalog)
        ),
        lambda: t_scores(study.arm_scores()),
    )
    joined = raw_stats.select("cluster_id", F.col("t_score").alias("t_first")).join(
        stored_stats.select("cluster_id", F.col("t_score").alias("t_second")),
        "cluster_id",
        "full",
    )
    t1, t2 = F.col("t_first"), F.col("t_second")
    is_replicated = ((t1 >= min_t) & (t2 >= min_t)) | ((t1 <= -min_t) & (t2 <= -min_t))
    return joined.withColumns(
        {
            "t_combined": (t1 + t2) / math.sqrt(2),
            "replicated": is_replicated.eqNullSafe(True),
        }
    )
