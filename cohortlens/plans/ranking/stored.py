"""Cluster rankings computed from the stored catalogue and matrix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.codes import CASE, CASE_CODES, COHORT_CODES, CONTROL
from cohortlens.functions.moments import Moments, t_statistic
from cohortlens.operators.cohorts import exclude_codes, label_arms, select_arms
from cohortlens.operators.contrasts import (
    group_stats,
    value_in_arm,
    t_aggregate,
    t_scores,
)
from cohortlens.operators.members import explode_members
from cohortlens.operators.ordering import top_n_per_group
from cohortlens.operators.ranking import rank_by_t, rank_order
from cohortlens.operators.redundancy import flag_redundant_clusters
from cohortlens.operators.scoring import ARM_SUBJECT_KEY, score_sets
from cohortlens.operators.stage_counts import count_stages
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import Study
from cohortlens.sources.wide_table import write_table

# The (case, control) cohorts of each contrast between disease stages.
STAGE_CONTRASTS = (("ad", "nci"), ("mci", "nci"), ("ad", "mci"))


def cluster_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all scored clusters by signed t-score and write them with their names to sorted CSV."""
    study = Study(spark, data_dir)
    names = study.catalog.groupBy("cluster_id").agg(
        F.min("cluster_name").alias("cluster_name")
    )
    named_scores = t_scores(study.arm_scores()).join(names, "cluster_id")
    ranking = rank_by_t(named_scores.select("cluster_id", "cluster_name", "t_score"))
    with Output.of_job(
        spark, output_dir, "cluster_ranking"
    ).new_version() as version_dir:
        write_table(ranking.orderBy("rank"), version_dir)
    return ranking


def deny_list_t_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster statistics, treating every non-excluded, non-control code as a case.

    ``n_unknown`` counts the case scores whose diagnosis is not a known case code.
    """
    study = Study(spark, data_dir)
    labelled = study.matrix.transform(exclude_codes).transform(label_arms, case=None)
    n_case = F.count(value_in_arm(CASE))
    return (
        score_sets(labelled, study.index, ARM_SUBJECT_KEY)
        .groupBy("cluster_id")
        .agg(
            t_aggregate().alias("t_score"),
            n_case.alias("n_case"),
            F.count(value_in_arm(CONTROL)).alias("n_control"),
            (n_case - F.count_if(F.col("diagnosis").isin(*CASE_CODES))).alias(
                "n_unknown"
            ),
        )
    )


def cohort_pair_t_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the clusters for every pair of disease stages in a single pass over the matrix."""

    def build_contrast(case: str, control: str) -> Column:
        case_moments = Moments.read(case)
        control_moments = Moments.read(control)
        return F.struct(
            F.lit(f"{case}_{control}").alias("contrast"),
            t_statistic(case_moments, control_moments).alias("t_score"),
            case_moments.n.alias("n_case"),
            control_moments.n.alias("n_control"),
        )

    contrasts = F.inline(F.array(*(build_contrast(*pair) for pair in STAGE_CONTRASTS)))
    stage_stats = group_stats(
        Study(spark, data_dir).stage_scores(),
        ["cluster_id"],
        "cohort",
        list(COHORT_CODES),
    )
    ranked = rank_by_t(stage_stats.select("cluster_id", contrasts), by=["contrast"])
    return ranked.select(
        "contrast", "cluster_id", "rank", "t_score", "n_case", "n_control"
    )


def top_clusters_per_batch(
    spark: SparkSession, data_dir: str, k: int = 5, min_per_arm: int = 3
) -> DataFrame:
    """Return the top k clusters per lab batch, to check consistency across batches."""
    study = Study(spark, data_dir)
    scores = score_sets(
        study.matrix.transform(select_arms), study.index, ["batch_id", *ARM_SUBJECT_KEY]
    )
    report = t_scores(scores, ["batch_id", "cluster_id"]).dropna(subset="t_score")
    eligible = report.where(F.least("n_case", "n_control") >= min_per_arm)
    top_ranked = top_n_per_group(eligible, ["batch_id"], k, rank_order(), "rank")
    return top_ranked.select(
        "batch_id", "rank", "cluster_id", "t_score", "n_case", "n_control"
    )


def nonredundant_top_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clusters as redundant if their genes mostly overlap a higher-ranked retained cluster."""
    study = Study(spark, data_dir)
    measured = explode_members(study.catalog).join(
        F.broadcast(study.matrix.columns()), "gene_id"
    )
    gene_sets = measured.groupBy("cluster_id").agg(
        F.collect_set("gene_id").alias("genes")
    )
    report = t_scores(study.arm_scores()).select("cluster_id", "t_score").dropna()
    flagged = flag_redundant_clusters(rank_by_t(report.join(gene_sets, "cluster_id")))
    return flagged.select("cluster_id", "t_score", "kept", "covered_by")


def ranking_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records at each stage of the ranking, to size a run and see what gets dropped."""
    study = Study(spark, data_dir)
    return count_stages(study.matrix_of(study.table("expression_rows")), study.catalog)
