"""Per-gene case-versus-control statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cohorts import select_arms
from cohortlens.operators.contrasts import t_scores
from cohortlens.operators.joins import local_table
from cohortlens.operators.matrix import Matrix, melt_numbers
from cohortlens.operators.members import explode_members
from cohortlens.operators.ordering import head_rows
from cohortlens.operators.ranking import rank_order


def gene_statistics(matrix: Matrix) -> DataFrame:
    """Compute ``t_score`` per ``gene_id``, pooling numeric values from all of the gene's columns.

    Genes with an undefined t statistic are dropped.
    """
    long_df = melt_numbers(matrix.transform(select_arms), ["arm"])
    gene_stats = t_scores(
        long_df.select(matrix.gene_id(), "arm", "value"), ["gene_id"], "value"
    )
    return gene_stats.select("gene_id", "t_score").dropna()


def rank_cluster_genes(matrix: Matrix, catalog: DataFrame) -> tuple[DataFrame, int]:
    """Return ``rank`` and ``t_score`` for each cluster's distinct genes, and the ranked gene count.

    The ranking has at most one row per gene column, so it is small enough to collect to the driver.
    """
    order = rank_order(tie_break="gene_id")
    ranking = head_rows(
        gene_statistics(matrix), matrix.width, order, position="rank"
    ).collect()
    ranks = local_table(
        catalog.sparkSession, ranking, "rank bigint, gene_id string, t_score double"
    )
    members = explode_members(catalog).join(F.broadcast(ranks), "gene_id")
    return members.select("cluster_id", "rank", "t_score").distinct(), len(ranking)
