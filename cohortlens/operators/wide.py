"""Operators on a typed wide table with one double column per gene, for a small set of genes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.arrays import array_sum
from cohortlens.functions.cells import finite
from cohortlens.operators.joins import local_table
from cohortlens.operators.members import explode_members
from cohortlens.operators.scoring import ClusterIndex, column_weights, nan_to_null
from cohortlens.operators.weighted_sums import Term


def _with_squared_score(scores: DataFrame) -> DataFrame:
    return scores.withColumn("score_sq", F.col("score") * F.col("score"))


def row_sum(wide_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``score``, the sum of the columns, and ``score_sq``; null unless all are finite."""
    values = F.array(*(finite(F.col(column).cast("double")) for column in columns))
    return _with_squared_score(wide_df.withColumn("score", array_sum(values)))


def cluster_row_sums(
    wide_df: DataFrame, catalog: DataFrame, gene_columns: Mapping[str, str]
) -> DataFrame:
    """Compute ``row_sum`` per ``row_id`` for clusters whose non-empty members all have a column."""
    genes = list(gene_columns)
    members = explode_members(catalog).where(F.col("gene_id") != "")
    incomplete_clusters = (
        members.where(~F.col("gene_id").isin(genes)).select("cluster_id").distinct()
    )
    gene_lookup = local_table(
        wide_df.sparkSession, enumerate(genes), "column int, gene_id string"
    )
    weights = column_weights(members, gene_lookup).join(
        incomplete_clusters, "cluster_id", "anti"
    )
    cells = F.array(*gene_columns.values()).alias("cells")
    sums = ClusterIndex(weights).sums(
        wide_df.select("row_id", cells), ["row_id"], {"score": Term.VALUE_OR_NAN}
    )
    return _with_squared_score(sums.withColumn("score", nan_to_null("score")))


def unpivot_genes(
    wide_df: DataFrame, id_cols: Sequence[str], gene_columns: Mapping[str, str]
) -> DataFrame:
    """Unpivot to ``id_cols``, ``gene_id`` and ``value``, replacing non-finite values with null."""
    value_cols = [F.col(column).alias(gene) for gene, column in gene_columns.items()]
    long_df = wide_df.unpivot(list(id_cols), value_cols, "gene_id", "value")
    return long_df.withColumn("value", finite(F.col("value")))
