"""Cluster scores: the sum of a sample's cells over the cluster's member genes.

Logically this joins cells to cluster members on gene and groups by sample and cluster. Most
catalogue genes are not in the matrix, so the matching subset is usually small. When a size check
confirms this, the subset is inlined in the query plan and the sums are computed map-side, so no
cell is shuffled. Otherwise scoring falls back to an explicit join.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortlens.functions.arrays import typed_literal
from cohortlens.functions.cells import cast_cells
from cohortlens.operators.cohorts import select_arms_by_rule
from cohortlens.operators.joins import Lookup
from cohortlens.operators.matrix import (
    Matrix,
    MissingPolicy,
    check_missing_policy,
    melt,
)
from cohortlens.operators.members import explode_members
from cohortlens.operators.partitioning import estimate_task_count
from cohortlens.operators.weighted_sums import (
    Term,
    Weights,
    weighted_sum_arrays,
    weighted_sums,
)
from cohortlens.workspace import checkpoint

# Maximum number of (cluster, gene column) pairs to inline in the query plan.
MAX_INLINE_PAIRS = 100_000
# Target number of scores per task when repartitioning by group.
GATHERED_SCORES_PER_TASK = 1 << 19

# Rows are summed per patient and diagnosis; a patient with two diagnoses gets separate scores.
SUBJECT_KEY = ("patient_id", "diagnosis")
ARM_SUBJECT_KEY = (*SUBJECT_KEY, "arm")


def nan_to_null(total: str) -> Column:
    """Convert a ``Term.VALUE_OR_NAN`` sum to null if a missing cell made it NaN."""
    return F.nanvl(total, F.lit(None)).alias(total)


def column_weights(members: DataFrame, columns: DataFrame) -> DataFrame:
    """Return ``cluster_id``, ``column`` and ``weight``, the gene's count in the member list."""
    matched = members.join(F.broadcast(columns), "gene_id")
    return matched.groupBy("cluster_id", "column").agg(F.count("*").alias("weight"))


def _group_weights_by_cluster(weight_rows: Sequence[Row]) -> dict[str, Weights]:
    """Group the weights by cluster, in descending order of cluster size."""
    grouped = defaultdict(list)
    for cluster_id, column, weight in sorted(weight_rows):
        grouped[cluster_id].append((column, weight))
    return dict(sorted(grouped.items(), key=lambda cluster: -len(cluster[1])))


class ClusterIndex:
    """Mapping from each cluster to its gene columns and their weights."""

    def __init__(self, weights: DataFrame):
        self.weights = weights.select("cluster_id", "column", "weight")
        # ``clusters`` is None if the index is too large to inline in the query plan.
        self.clusters: dict[str, Weights] | None = None
        weight_rows = self.weights.limit(MAX_INLINE_PAIRS + 1).collect()
        if len(weight_rows) <= MAX_INLINE_PAIRS:
            self.clusters = _group_weights_by_cluster(weight_rows)

    @classmethod
    def of(
        cls, catalog: DataFrame, matrix: Matrix, repeats: bool = True
    ) -> "ClusterIndex":
        """Match members to gene columns by exact string, merging rows with the same cluster id.

        With ``repeats=False`` each column has weight 1, even if its gene is listed repeatedly.
        """
        weights = column_weights(explode_members(catalog), matrix.columns())
        return cls(weights if repeats else weights.withColumn("weight", F.lit(1)))

    def distinct(self) -> "ClusterIndex":
        """Deduplicate clusters with identical columns and weights, keeping the smallest id."""
        hashes = (
            F.bit_xor(F.xxhash64(F.lit(seed), "column", "weight")) for seed in (0, 1)
        )
        digests = self.weights.groupBy("cluster_id").agg(
            F.struct(*hashes).alias("digest")
        )
        min_ids = digests.groupBy("digest").agg(F.min("cluster_id").alias("cluster_id"))
        return ClusterIndex(
            checkpoint(self.weights.join(min_ids, "cluster_id", "semi"))
        )

    def score_arrays(
        self, rows: DataFrame, by: Sequence[str], output_col: str
    ) -> DataFrame:
        """Return ``by`` and a score array ordered by cluster id. Rows must have no absent cells."""
        if self.clusters is not None:
            weights = [
                self.clusters[cluster_id] for cluster_id in sorted(self.clusters)
            ]
            return weighted_sum_arrays(rows, by, cell_values(rows), weights, output_col)
        scores = self._sums_by_join(rows, by, {output_col: Term.VALUE_OR_ZERO})
        ordered = F.sort_array(F.collect_list(F.struct("cluster_id", output_col)))[
            output_col
        ]
        return scores.groupBy(*by).agg(ordered.alias(output_col))

    def sums(
        self,
        rows: DataFrame,
        by: Sequence[str],
        terms: Mapping[str, Term],
        gather: bool = False,
        width: int | None = None,
    ) -> DataFrame:
        """Sum each term over a cluster's cells, grouped by ``cluster_id`` and ``by``.

        ``rows`` must have ``row_id`` and a ``cells`` array of strings or doubles. A group with
        none of a cluster's cells produces no row for that cluster.

        With ``gather``, the output is partitioned by group, and the partition count scales with
        the data. A window over the group then sorts small partitions and needs no shuffle.

        Pass ``width`` if every row has exactly that many cells. This avoids the shuffle when each
        group has only one row.
        """
        n_partitions = self._tasks_to_gather(rows) if gather else None
        if self.clusters is None:
            sums = self._sums_by_join(rows, by, terms)
            return sums.repartition(n_partitions, *by) if gather else sums
        weights = list(self.clusters.values())
        sums = weighted_sums(
            rows, by, cell_values(rows), weights, terms, n_partitions, width
        )
        cluster_id = F.get(typed_literal(list(self.clusters), "array<string>"), "index")
        return sums.select(cluster_id.alias("cluster_id"), *by, *terms)

    def _tasks_to_gather(self, rows: DataFrame) -> int:
        if self.clusters is None:
            n_clusters = (
                self._stored_weights.frame.select("cluster_id").distinct().count()
            )
        else:
            n_clusters = len(self.clusters)
        return estimate_task_count(
            rows, rows.count() * n_clusters, GATHERED_SCORES_PER_TASK
        )

    @cached_property
    def _stored_weights(self) -> Lookup:
        return Lookup(self.weights)

    def _sums_by_join(
        self, rows: DataFrame, by: Sequence[str], terms: Mapping[str, Term]
    ) -> DataFrame:
        cells = melt(rows, cell_values(rows), [*by, F.hash("row_id").alias("row_hash")])
        joined = self._stored_weights.join(cells, ["column"], spread_by=["row_hash"])
        sum_exprs = (
            f"sum(weight * {term.of('value')}) AS {name}"
            for name, term in terms.items()
        )
        return joined.groupBy("cluster_id", *by).agg(*map(F.expr, sum_exprs))


def cell_values(rows: DataFrame) -> Column:
    """Return ``cells`` as doubles, each finite if and only if the cell is a valid number."""
    cells = F.col("cells")
    return cast_cells(cells) if dict(rows.dtypes)["cells"] == "array<string>" else cells


def score_sets(
    matrix: Matrix,
    index: ClusterIndex,
    by: Sequence[str] = SUBJECT_KEY,
    missing: MissingPolicy = "zero",
    gather: bool = False,
) -> DataFrame:
    """Return ``cluster_id``, ``by`` and ``score``, counting duplicate rows, columns and members.

    A missing cell counts as 0, or makes the score null under ``missing='propagate'``. Set
    ``gather`` if the scores will be ranked within each group; see ``ClusterIndex.sums``.
    """
    check_missing_policy(missing)
    if missing == "zero":
        return index.sums(matrix.rows, by, {"score": Term.VALUE_OR_ZERO}, gather)
    scores = index.sums(matrix.rows, by, {"score": Term.VALUE_OR_NAN}, gather)
    return scores.withColumn("score", nan_to_null("score"))


def arm_scores(matrix: Matrix, catalog: DataFrame, rule: str = "allow") -> DataFrame:
    """Return the score and ``arm`` of every case and control subject for every cluster."""
    arm_matrix = matrix.transform(select_arms_by_rule, rule)
    return score_sets(arm_matrix, ClusterIndex.of(catalog, matrix), ARM_SUBJECT_KEY)


def complete_row_scores(
    matrix: Matrix, index: ClusterIndex, key: Sequence[str]
) -> DataFrame:
    """Return a ``score`` per cluster and row, null if any of its cells is missing or absent."""
    return score_sets(matrix.padded(), index, key, missing="propagate")


def mean_row_scores(
    rows: DataFrame, index: ClusterIndex, key: Sequence[str], width: int | None = None
) -> DataFrame:
    """Return the count (``n_genes``) and mean (``score``) of numeric cells per row and cluster.

    Pairs with no numeric cells are omitted, and rows that share a ``key`` are aggregated together.
    For ``width``, see ``ClusterIndex.sums``.
    """
    terms = {"total": Term.VALUE_OR_ZERO, "n_genes": Term.COUNT_NUMBERS}
    sums = index.sums(rows, key, terms, width=width).where(F.col("n_genes") > 0)
    mean = (F.col("total") / F.col("n_genes")).alias("score")
    return sums.select("cluster_id", *key, F.col("n_genes").cast("bigint"), mean)
