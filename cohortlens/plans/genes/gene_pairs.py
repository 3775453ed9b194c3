"""Gene co-expression and interaction network analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import graphs
from cohortlens.operators.cohorts import select_arms
from cohortlens.operators.correlation import (
    correlated_pairs,
    correlation_strips,
    summarize_within_clusters,
)
from cohortlens.operators.genes import gene_statistics
from cohortlens.operators.members import MEMBER_SEPARATOR, explode_members
from cohortlens.operators.scoring import column_weights
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import Study
from cohortlens.workspace import checkpoint


def gene_correlations(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of gene columns whose log values are positively or negatively correlated."""
    matrix = Study(spark, data_dir).matrix
    corr_blocks = correlation_strips(matrix)
    return correlated_pairs(corr_blocks, threshold).select(
        *(matrix.pos(f"column_{side}").alias(f"pos_{side}") for side in "ab"),
        *(matrix.gene_id(f"column_{side}").alias(f"gene_{side}") for side in "ab"),
        "n_rows",
        "correlation",
    )


def cluster_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize within-cluster correlation per arm to check that summing genes is meaningful."""
    study = Study(spark, data_dir)
    matrix = study.matrix.transform(select_arms)
    corr_blocks = correlation_strips(matrix, label="arm")
    weights = column_weights(explode_members(study.catalog), matrix.columns())
    return summarize_within_clusters(corr_blocks, weights).withColumnRenamed(
        "label", "arm"
    )


def coexpression_modules(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.7,
    output_dir: str | None = None,
) -> DataFrame:
    """Find co-expression modules as connected components of strongly correlated gene columns.

    Modules with two or more columns are written using the cluster catalog schema.
    """
    matrix = Study(spark, data_dir).matrix
    corr_blocks = correlation_strips(matrix)
    edges = correlated_pairs(corr_blocks, threshold, signed=True).selectExpr(
        "column_a AS src", "column_b AS dst"
    )
    nodes = graphs.label_components(
        matrix.columns().withColumnRenamed("column", "node"), edges
    )
    module_id = matrix.pos("component").alias("module_id")
    size = F.col("component_size")
    modules = checkpoint(
        nodes.select("pos", "gene_id", module_id, size.alias("module_size"))
    )

    members = F.array_join(F.sort_array(F.collect_set("gene_id")), MEMBER_SEPARATOR)
    catalog = (
        modules.where(F.col("module_size") > 1)
        .groupBy("module_id")
        .agg(members.alias("members"))
    )
    Output.of_job(spark, output_dir, "coexpression_modules").write(
        catalog.select(
            F.col("module_id").cast("string").alias("cluster_id"),
            F.format_string("co-expression module %d", "module_id").alias(
                "cluster_name"
            ),
            *(
                F.lit(None).cast("string").alias(name)
                for name in ("synonyms", "organism")
            ),
            "members",
        )
    )
    return modules


def endpoint_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's weighted degree, counting every edge's weight at both endpoints."""
    edges = Study(spark, data_dir).table("gene_links")
    return graphs.endpoint_totals(edges, "src_gene", "dst_gene").withColumnRenamed(
        "node", "gene_id"
    )


def propagate_gene_signal(
    spark: SparkSession, data_dir: str, steps: int = 10, restart: float = 0.5
) -> DataFrame:
    """Propagate positive t-scores over the interaction network, including to unmeasured genes."""
    study = Study(spark, data_dir)
    edges = (
        study.table("gene_links")
        .toDF("src", "dst", "weight")
        .where("src != dst AND weight > 0")
    )
    upregulated = (
        gene_statistics(study.matrix).where(F.col("t_score") > 0).toDF("node", "heat")
    )
    return graphs.random_walk_with_restart(
        edges, upregulated, steps, restart
    ).withColumnRenamed("node", "gene_id")
