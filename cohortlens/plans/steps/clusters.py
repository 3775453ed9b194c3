"""Pipeline steps from the catalogue's member lists to the ranked report, on the stored matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import contrasts, members, ranking, reports, scoring, wide
from cohortlens.operators.cohorts import select_arms
from cohortlens.operators.matrix import clean_values, melt_matrix
from cohortlens.operators.requests import parse_cluster_requests, parse_top_k_requests
from cohortlens.sources.catalog_file import parse_catalog
from cohortlens.sources.study import PANEL_COLUMNS, Study


def explode_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership table of the latest catalogue release."""
    return members.explode_members(
        parse_catalog(Study(spark, data_dir).lines("cluster_lines"))
    )


def lookup_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each entry of the latest release in the stored catalogue by cluster id."""
    study = Study(spark, data_dir)
    entries = parse_catalog(study.lines("cluster_lines"))
    return members.lookup_sets(study.catalog, entries.select("line_id", "cluster_id"))


def join_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join case and control cells to cluster members by gene, giving the terms of each score."""
    study = Study(spark, data_dir)
    cells = clean_values(melt_matrix(study.matrix.transform(select_arms)))
    gene_values = cells.select("patient_id", "diagnosis", "gene_id", "value")
    return members.join_members(gene_values, members.explode_members(study.catalog))


def row_sum(
    spark: SparkSession, data_dir: str, genes: Sequence[str] = tuple(PANEL_COLUMNS)
) -> DataFrame:
    """Sum the given panel genes (all by default) per row; null if any value is not finite."""
    sums = wide.row_sum(
        Study(spark, data_dir).table("gene_panel"),
        [PANEL_COLUMNS[gene] for gene in genes],
    )
    return sums.select("row_id", "score", "score_sq")


def score_sets(
    spark: SparkSession, data_dir: str, missing: str = "propagate"
) -> DataFrame:
    """Score cases and controls. A missing cell makes the score null unless ``missing='zero'``."""
    study = Study(spark, data_dir)
    return scoring.score_sets(
        study.matrix.transform(select_arms),
        study.index,
        scoring.ARM_SUBJECT_KEY,
        missing,
    )


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean and mean square per cluster and arm for subjects with no missing cells."""
    return contrasts.describe_scores(score_sets(spark, data_dir))


def long_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score count, sum and sum of squares, with one row per cluster and arm."""
    return contrasts.long_moments(Study(spark, data_dir).arm_scores())


def arm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score count, mean, population variance and standard deviation per cluster and arm."""
    return contrasts.arm_stats(Study(spark, data_dir).arm_scores())


def t_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored cluster's t-score (cases minus controls) and arm sizes."""
    return contrasts.t_scores(Study(spark, data_dir).arm_scores())


def t_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored cluster's t-score and per-arm mean, count and standard deviation."""
    return contrasts.t_report(Study(spark, data_dir).arm_scores())


def sort_by_t(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all scored clusters by signed t-score in descending order."""
    return ranking.sort_by_t(t_scores(spark, data_dir).select("cluster_id", "t_score"))


def top_k(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the top k clusters by t-score, with their ranks and arm sizes."""
    return ranking.top_k(t_scores(spark, data_dir), k)


def top_k_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top clusters for each distinct requested k, from a single ranking."""
    k_values = (
        parse_top_k_requests(Study(spark, data_dir).table("report_requests"))
        .select("k")
        .distinct()
    )
    return ranking.top_k_many(
        t_scores(spark, data_dir).select("cluster_id", "t_score"), k_values
    )


def top_sets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the k clusters of the latest release most upregulated in the stored matrix's cases."""
    study = Study(spark, data_dir)
    return reports.top_sets(
        study.matrix, parse_catalog(study.lines("cluster_lines")), k
    )


def top_sets_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the k most upregulated clusters in the stored catalogue, with report statistics."""
    study = Study(spark, data_dir)
    return reports.top_sets_report(study.matrix, study.catalog, k)


def set_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report statistics per requested cluster, over stored rows with no missing members."""
    study = Study(spark, data_dir)
    return reports.set_report(
        study.matrix,
        study.catalog,
        parse_cluster_requests(study.table("report_requests")),
    )
