"""Per-gene differential expression and cluster enrichment analysis."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.cells import log_value
from cohortlens.functions.distributions import hypergeometric_tail
from cohortlens.models.variance_prior import moderate_t_statistics
from cohortlens.operators.cohorts import select_arms
from cohortlens.operators.contrasts import REPORT_COLUMNS, arm_stats, t_report
from cohortlens.operators.genes import rank_cluster_genes
from cohortlens.operators.joins import local_table
from cohortlens.operators.matrix import melt_numbers
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import Study

# A cluster only gets an enrichment score if the sum of |t| over its genes exceeds this threshold.
MIN_TOTAL_T = 1e-9


def gene_t_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case-control t-test statistics and the log2 fold change for every gene column."""
    matrix = Study(spark, data_dir).matrix.transform(select_arms)
    report = t_report(melt_numbers(matrix, ["arm"]), ["column"], "value")
    log2_fold = (F.log2("mean_case") - F.log2("mean_control")).alias("log2_fold")
    return (
        matrix.columns()
        .join(report, "column", "left")
        .fillna(0, ["n_case", "n_control"])
        .select("pos", "gene_id", *REPORT_COLUMNS, log2_fold)
    )


def moderated_gene_t_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute moderated t-scores on log values, using a variance prior fitted to all genes.

    The prior's variance and degrees of freedom are written to the ``prior`` table.
    """
    matrix = Study(spark, data_dir).matrix.transform(select_arms)
    log_values = melt_numbers(matrix, ["arm"]).withColumn(
        "value", log_value(F.col("value"))
    )
    t_stats, prior = moderate_t_statistics(arm_stats(log_values, ["column"], "value"))
    prior_df = local_table(spark, [prior], "prior_variance double, prior_dof double")
    (Output.of_job(spark, output_dir, "moderated_gene_t_scores") / "prior").write(
        prior_df
    )
    return t_stats.select(matrix.pos(), matrix.gene_id(), "shrunk_var", "moderated_t")


def cluster_overrepresentation(
    spark: SparkSession, data_dir: str, top_percent: int = 10
) -> DataFrame:
    """Test each cluster for overrepresentation of the top upregulated genes (hypergeometric)."""
    study = Study(spark, data_dir)
    members, universe_size = rank_cluster_genes(study.matrix, study.catalog)
    n_top = math.ceil(universe_size * top_percent / 100)
    n_genes = F.col("n_genes")
    n_hits = F.col("n_hits")
    counts = members.groupBy("cluster_id").agg(
        F.count("*").alias("n_genes"),
        F.count_if(F.col("rank") <= n_top).alias("n_hits"),
    )
    return counts.withColumns(
        {
            "fold": F.try_divide(n_hits * universe_size, n_genes * n_top),
            "p_value": hypergeometric_tail(n_hits, n_genes, n_top, universe_size),
        }
    )


def cluster_enrichment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's GSEA enrichment scores for the top and bottom of the gene ranking.

    The running sum increases at cluster members (hits) and decreases at other genes (misses). Its
    extrema occur just after or just before a hit, so only the hits need to be evaluated.
    """
    study = Study(spark, data_dir)
    members, universe_size = rank_cluster_genes(study.matrix, study.catalog)
    cluster_window = Window.partitionBy("cluster_id")
    abs_t = F.abs("t_score")
    running_window = cluster_window.orderBy("rank")
    running_sums = members.select(
        "cluster_id",
        abs_t.alias("step"),
        F.count("*").over(cluster_window).alias("n_genes"),
        F.sum(abs_t).over(cluster_window).alias("total"),
        F.sum(abs_t).over(running_window).alias("risen"),
        (F.col("rank") - F.row_number().over(running_window)).alias("misses"),
    )
    n_genes, total = F.col("n_genes"), F.col("total")
    score_after_hit = F.col("risen") / total - F.col("misses") / (
        universe_size - n_genes
    )
    score_before_hit = score_after_hit - F.col("step") / total
    return (
        running_sums.where((n_genes < universe_size) & (total > MIN_TOTAL_T))
        .groupBy("cluster_id", "n_genes")
        .agg(
            F.greatest(F.max(score_after_hit), F.lit(0.0)).alias("es_up"),
            F.least(F.min(score_before_hit), F.lit(0.0)).alias("es_down"),
        )
    )
