"""Exact set-similarity join for gene sets with a Jaccard similarity of at least 0.5.

A naive self-join on genes would pair all sets that share any gene. Three lossless optimizations
avoid that: deduplicating identical sets, joining only on each set's rarest genes (prefix filtering:
Xiao, Wang, Lin and Yu, 2008), and pruning pairs whose sizes cannot reach the threshold.

Two sets meet the threshold if and only if they share at least a third of the sum of their sizes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.joins import Lookup, salted_join_by_size
from cohortlens.operators.ordering import number_in_groups
from cohortlens.operators.partitioning import repartition_for_compute
from cohortlens.workspace import stage


@dataclass(frozen=True)
class Overlaps:
    """Pairs of distinct sets with Jaccard >= 0.5. A set's id is its smallest cluster id."""

    # ``cluster_id``, ``set_id``, ``size`` and ``n_copies`` for every cluster with genes.
    clusters: DataFrame
    # ``set_a``, ``set_b``, ``n_shared`` and ``jaccard``, one row per pair of distinct sets.
    pairs: DataFrame

    def links(self) -> DataFrame:
        """Return ``src``, ``dst`` edges with the same connectivity as the full overlap graph."""
        cluster_to_set = self.clusters.select("cluster_id", "set_id")
        return cluster_to_set.union(self.pairs.select("set_a", "set_b")).toDF(
            "src", "dst"
        )

    def cluster_pairs(self) -> DataFrame:
        """Expand set pairs to ``cluster_a`` < ``cluster_b``, with ``n_shared`` and ``jaccard``."""
        duplicates = self.clusters.where("n_copies > 1")
        cluster_lookup = Lookup(duplicates.select("set_id", "cluster_id"))

        def join_cluster_ids(pairs: DataFrame, side: str) -> DataFrame:
            keyed = pairs.withColumn("set_id", F.col(f"set_{side}"))
            joined = cluster_lookup.join(
                keyed, ["set_id"], spread_by=pairs.columns, how="left"
            )
            return joined.select(
                *pairs.columns, F.coalesce("cluster_id", "set_id").alias(side)
            )

        self_pairs = duplicates.where("cluster_id = set_id").select(
            "set_id", "set_id", "size", F.lit(1.0)
        )
        expanded_a = repartition_for_compute(
            join_cluster_ids(self.pairs.union(self_pairs), "a"), "a", "set_b"
        )
        pair_cols = F.least("a", "b").alias("cluster_a"), F.greatest("a", "b").alias(
            "cluster_b"
        )
        return (
            join_cluster_ids(expanded_a, "b")
            .where("set_a != set_b OR a < b")
            .select(*pair_cols, "n_shared", "jaccard")
        )


def find_overlaps(gene_sets: DataFrame) -> Overlaps:
    """Find overlapping gene sets, given distinct ``cluster_id``, ``gene_id`` rows."""
    members = stage(gene_sets)
    clusters = stage(_assign_canonical_set_ids(members))
    canonical_sets = Lookup(clusters.where("cluster_id = set_id"))
    canonical_members = canonical_sets.join(
        members, ["cluster_id"], spread_by=["gene_id"]
    )
    genes = stage(
        _order_by_rarity(canonical_members.select("set_id", "size", "gene_id"))
    )
    return Overlaps(clusters, _verify_candidates(_candidates(genes), genes))


def _assign_canonical_set_ids(members: DataFrame) -> DataFrame:
    """Give identical sets one id, matching on size and a 128-bit digest to avoid collecting them."""
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(salt), "gene_id")) for salt in (0, 1))
    )
    digests = members.groupBy("cluster_id").agg(
        F.count("*").alias("size"), digest.alias("digest")
    )
    duplicates = Lookup(
        digests.groupBy("size", "digest")
        .agg(F.min("cluster_id").alias("set_id"), F.count("*").alias("n_copies"))
        .where("n_copies > 1")
    )
    joined = duplicates.join(
        digests, ["size", "digest"], spread_by=["cluster_id"], how="left"
    )
    set_id = F.coalesce("set_id", "cluster_id").alias("set_id")
    return joined.select("cluster_id", set_id, "size", "n_copies").fillna(1, "n_copies")


def _order_by_rarity(genes: DataFrame) -> DataFrame:
    """Keep genes found in multiple sets and rank them per set in ``rest``, most frequent first."""
    counts = genes.groupBy("gene_id").agg(F.count("*").alias("n_sets"))
    shared = Lookup(counts.where("n_sets > 1")).join(
        genes, ["gene_id"], spread_by=["set_id"]
    )
    return number_in_groups(shared, ["set_id"], [F.desc("n_sets"), "gene_id"], "rest")


def _candidates(genes: DataFrame) -> DataFrame:
    """Return pairs with enough genes, from their rarest shared one on, to reach the threshold."""

    def select_prefix(side: str, condition: str) -> DataFrame:
        renames = {
            "set_id": f"set_{side}",
            "size": f"size_{side}",
            "rest": f"rest_{side}",
        }
        return genes.where(condition).withColumnsRenamed(renames)

    # The smaller set must share at least two thirds of its genes, and the larger at least half.
    smaller = select_prefix("a", "3 * rest >= 2 * size")
    larger = select_prefix("b", "2 * rest >= size")
    return (
        salted_join_by_size(
            larger, smaller, ["gene_id"], size="n_sets", spread_by="set_b"
        )
        .where("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .where("3 * least(rest_a, rest_b) >= size_a + size_b")
        .selectExpr("set_a", "set_b", "size_a", "size_a + size_b AS both_sizes")
        .distinct()
    )


def _verify_candidates(candidates: DataFrame, genes: DataFrame) -> DataFrame:
    """Count the shared genes of each candidate pair and keep pairs with Jaccard >= 0.5."""
    smaller = genes.selectExpr("set_id AS set_a", "size AS size_a", "gene_id")
    return (
        salted_join_by_size(
            smaller, candidates, ["set_a"], size="size_a", spread_by="gene_id"
        )
        .join(genes.selectExpr("set_id AS set_b", "gene_id"), ["set_b", "gene_id"])
        .groupBy("set_a", "set_b", "both_sizes")
        .agg(F.count("*").alias("n_shared"))
        .where("3 * n_shared >= both_sizes")
        .selectExpr(
            "set_a",
            "set_b",
            "n_shared",
            "n_shared / (both_sizes - n_shared) AS jaccard",
        )
    )
