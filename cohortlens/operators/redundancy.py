"""Greedy pruning of clusters that are mostly covered by a higher-ranked kept cluster.

Whether a cluster is kept depends on earlier decisions, but only within its *group*: its connected
component in the graph of shared genes. All groups are processed in parallel, in batches called
*waves*. Each wave evaluates a bounded number of each group's top undecided clusters in rank order,
and a join then drops every cluster that the kept ones cover. Clusters are compared only with kept
ones, which avoids all-pairs comparisons among near-duplicates.
"""

from collections import Counter, defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.graphs import connected_components
from cohortlens.operators.joins import Lookup
from cohortlens.operators.ordering import number_in_groups
from cohortlens.workspace import checkpoint, measure

WAVE_SIZE = 16_384


def with_connected_components(ranking: DataFrame) -> DataFrame:
    """Add ``group``: the smallest gene in the cluster's connected component of shared genes."""
    ranking = ranking.withColumn("node", F.array_min("genes"))
    edges = ranking.select(F.explode("genes").alias("src"), F.col("node").alias("dst"))
    joined = Lookup(connected_components(edges)).join(
        ranking, ["node"], ["rank"], how="left"
    )
    return joined.withColumn("group", F.coalesce("component", "node")).drop(
        "node", "component"
    )


def _select_uncovered_clusters(wave: pa.Table) -> pa.Table:
    """Return the clusters in one group's wave that no higher-ranked kept cluster covers."""
    wave = wave.sort_by("rank")
    inverted_index = defaultdict(list)
    kept_indices = []
    for row_idx, genes in enumerate(wave["genes"].to_pylist()):
        overlap_counts = Counter(
            kept_idx for gene in genes for kept_idx in inverted_index[gene]
        )
        if 2 * max(overlap_counts.values(), default=0) < len(genes):
            kept_indices.append(row_idx)
            for gene in genes:
                inverted_index[gene].append(row_idx)
    return wave.take(kept_indices)


def _decide_wave(undecided: DataFrame) -> DataFrame:
    """Add ``holder``: the top newly kept cluster covering at least half of a row's genes, if any."""
    numbered = number_in_groups(undecided, ["group"], ["rank"], "turn")
    wave = numbered.where(F.col("turn") <= WAVE_SIZE)
    kept_clusters = wave.groupBy("group").applyInArrow(
        _select_uncovered_clusters, wave.schema
    )
    kept_genes = kept_clusters.select(
        F.struct("rank", "cluster_id").alias("holder"), F.explode("genes").alias("gene")
    )
    genes = undecided.select(
        "rank", F.size("genes").alias("size"), F.explode("genes").alias("gene")
    )
    covering_clusters = (
        Lookup(kept_genes)
        .join(genes, ["gene"], spread_by=["rank"])
        .where(F.col("holder.rank") <= F.col("rank"))
        .groupBy("rank", "size", "holder")
        .count()
        .where(2 * F.col("count") >= F.col("size"))
        .groupBy("rank")
        .agg(F.min("holder").cluster_id.alias("holder"))
    )
    return undecided.join(covering_clusters, "rank", "left")


def flag_redundant_clusters(ranking: DataFrame) -> DataFrame:
    """Add ``kept`` and ``covered_by`` to rows of ``rank``, ``cluster_id`` and distinct ``genes``.

    A cluster is redundant if a higher-ranked kept cluster contains at least half of its genes.
    ``covered_by`` is the highest-ranked such cluster. ``genes`` must not be empty.
    """
    covering_id = F.col("holder")
    decided = []
    undecided = with_connected_components(ranking)
    while True:
        result, metrics = measure(
            checkpoint, _decide_wave(undecided), n=F.count_if(covering_id.isNull())
        )
        decided.append(result.where(covering_id.isNotNull()))
        if metrics["n"] == 0:
            break
        undecided = result.where(covering_id.isNull()).drop("holder")
    is_kept = covering_id == F.col("cluster_id")
    output_cols = {"kept": is_kept, "covered_by": F.when(~is_kept, covering_id)}
    return reduce(DataFrame.union, decided).withColumns(output_cols).drop("holder")
