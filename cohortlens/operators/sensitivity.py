"""Sensitivity of a cluster's t-statistic to excluding a batch, a gene or outlier scores."""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.arrays import typed_literal, struct_array_literal
from cohortlens.functions.cells import finite, null_to_zero
from cohortlens.functions.codes import ARMS, CASE, CONTROL
from cohortlens.functions.moments import Moments, combine_moments, t_statistic
from cohortlens.operators.cohorts import select_arms
from cohortlens.operators.contrasts import (
    group_stats,
    value_in_arm,
    pool_moments,
    t_aggregate,
    t_score,
    t_scores,
)
from cohortlens.operators.joins import Lookup
from cohortlens.operators.matrix import Matrix
from cohortlens.operators.scoring import (
    ARM_SUBJECT_KEY,
    SUBJECT_KEY,
    ClusterIndex,
    cell_values,
    score_sets,
)
from cohortlens.operators.weighted_sums import (
    Term,
    Weights,
    weighted_sum_arrays,
    weighted_sums,
)
from cohortlens.workspace import checkpoint, measure, stage

# Subtracting a batch loses too much precision if less than this fraction of the scatter remains.
MIN_REMAINING_SCATTER = 1e-4
# Likewise for a gene, if the remaining standard deviation is below this fraction of the operands.
MIN_REMAINING_DEVIATION = 1e-5
# Half a unit in the sixth decimal place, the precision used to compare against the clipping limit.
_ROUNDING_TOLERANCE = 5e-7


def leave_one_batch_out_t_scores(scores: DataFrame) -> DataFrame:
    """Return ``cluster_id``, the ``left_out`` batch, ``t_all`` and the ``t_score`` without it.

    Each batch's moments are subtracted from the cluster's, which is linear in the number of
    batches. The other batches are re-aggregated only when a batch accounts for nearly all of an
    arm's scatter, which is possible for very few batches per cluster.
    """
    batch_stats = checkpoint(
        group_stats(scores, ["cluster_id", "batch_id"], "arm", ARMS)
    )
    results, counts = measure(
        checkpoint, _subtract_batch_moments(batch_stats), inexact=F.count_if("inexact")
    )
    key_cols = ["cluster_id", "left_out"]
    exact = results.where("NOT inexact").select(*key_cols, "t_all", "t_score")
    if counts["inexact"] == 0:
        return exact
    inexact_lookup = Lookup(results.where("inexact").select(*key_cols, "t_all"))
    joined = inexact_lookup.join(batch_stats, ["cluster_id"], spread_by=["batch_id"])
    pooled = pool_moments(joined.where("batch_id != left_out"), key_cols, ARMS)
    return exact.union(
        inexact_lookup.join(pooled, key_cols).select(*key_cols, "t_all", t_score())
    )


def _subtract_batch_moments(batch_stats: DataFrame) -> DataFrame:
    cluster_stats = pool_moments(batch_stats, ["cluster_id"], ARMS).select(
        "cluster_id",
        t_score().alias("t_all"),
        *Moments.read(CASE).columns(f"all_{CASE}"),
        *Moments.read(CONTROL).columns(f"all_{CONTROL}"),
    )

    def subtract_batch(arm: str) -> list[Column]:
        total = Moments.read(f"all_{arm}")
        remaining = combine_moments(total, Moments.read(arm).removed())
        return [
            *remaining.columns(arm),
            (MIN_REMAINING_SCATTER * total.scatter).alias(f"floor_{arm}"),
        ]

    def is_inexact(arm: str) -> Column:
        remaining = Moments.read(arm)
        return (remaining.n > 0) & (remaining.scatter < F.col(f"floor_{arm}"))

    base_cols = ["cluster_id", "left_out", "t_all"]
    return (
        Lookup(cluster_stats)
        .join(batch_stats, ["cluster_id"], spread_by=["batch_id"])
        .withColumnRenamed("batch_id", "left_out")
        .select(*base_cols, *subtract_batch(CASE), *subtract_batch(CONTROL))
        .select(
            *base_cols,
            t_score(),
            (is_inexact(CASE) | is_inexact(CONTROL)).alias("inexact"),
        )
    )


def leave_one_gene_out_t_scores(matrix: Matrix, index: ClusterIndex) -> DataFrame:
    """Return ``cluster_id``, ``gene_id``, ``t_all`` and ``t_without`` for multi-gene clusters.

    Each gene's contribution is subtracted from the full score, so the cost is linear rather than
    quadratic in cluster size. The other genes are summed again only when one gene dominates.
    """
    arm_matrix = matrix.transform(select_arms)
    key_cols = ["cluster_id", "gene_id"]
    members = index.weights.select("cluster_id", matrix.gene_id(), "weight").distinct()
    if index.clusters is None:
        gene_totals = _gene_totals_by_join(arm_matrix, index, members)
    else:
        gene_totals = _gene_totals_without_join(arm_matrix, index.clusters)
    score = F.col("score")
    contribution = F.col("weight") * null_to_zero(F.col("total"))
    cases, controls = (
        Moments.of(value_in_arm(arm, score - contribution)) for arm in ARMS
    )
    min_std = MIN_REMAINING_DEVIATION * F.max(F.abs(contribution))
    gene_stats = gene_totals.groupBy(*key_cols).agg(
        t_aggregate().alias("t_all"),
        t_statistic(cases, controls).alias("t_without"),
        (F.nanvl(F.greatest(cases.std, controls.std), F.lit(0.0)) < min_std).alias(
            "inexact"
        ),
    )
    with_counts = members.withColumn(
        "n_genes", F.count("*").over(Window.partitionBy("cluster_id"))
    )
    results = (
        with_counts.where("n_genes > 1")
        .select(*key_cols)
        .join(gene_stats, key_cols, "left")
    )
    results, counts = measure(checkpoint, results, inexact=F.count_if("inexact"))
    if counts["inexact"]:
        recomputed = _recompute_t_without_gene(
            arm_matrix, index, results.where("inexact").select(*key_cols)
        )
        t_without = F.when(F.col("inexact"), F.col("t_score")).otherwise(
            F.col("t_without")
        )
        results = results.join(recomputed, key_cols, "left").withColumn(
            "t_without", t_without
        )
    return results.select(*key_cols, "t_all", "t_without")


def _recompute_t_without_gene(
    arm_matrix: Matrix, index: ClusterIndex, exclusions: DataFrame
) -> DataFrame:
    """Recompute ``t_score`` for each ``cluster_id`` with the weight of its ``gene_id`` set to 0."""
    composite_key = F.to_json(F.struct(*exclusions.columns)).alias("cluster_id")
    weight = F.when(arm_matrix.gene_id() == F.col("gene_id"), 0).otherwise(
        F.col("weight")
    )
    joined = exclusions.join(index.weights, "cluster_id")
    weights = joined.select(composite_key, "column", weight.alias("weight"))
    results = t_scores(score_sets(arm_matrix, ClusterIndex(weights), ARM_SUBJECT_KEY))
    parsed = results.select(
        F.from_json("cluster_id", exclusions.schema).alias("trial"), "t_score"
    )
    return parsed.select("trial.*", "t_score")


def _columns_by_gene(matrix: Matrix) -> dict[str, Weights]:
    columns = defaultdict(list)
    for column, gene in enumerate(matrix.genes):
        columns[gene].append((column, 1))
    return columns


def _gene_totals_without_join(
    arm_matrix: Matrix, clusters: dict[str, Weights]
) -> DataFrame:
    """Return the cluster ``score`` and gene ``total`` and ``weight`` per subject and member gene.

    A subject's gene totals and cluster scores are computed in a single array to avoid a join.
    """
    genes = _columns_by_gene(arm_matrix)
    gene_to_idx = {gene: idx for idx, gene in enumerate(genes)}
    members = struct_array_literal(
        (
            (cluster_id, gene, weight, score_idx, gene_to_idx[gene])
            for score_idx, (cluster_id, pairs) in enumerate(
                clusters.items(), start=len(genes)
            )
            for gene, weight in {
                arm_matrix.genes[column]: weight for column, weight in pairs
            }.items()
        ),
        "cluster_id string, gene_id string, weight double, score_at int, total_at int",
    )
    sum_specs = [*genes.values(), *clusters.values()]
    return (
        weighted_sum_arrays(
            arm_matrix.rows,
            ARM_SUBJECT_KEY,
            cell_values(arm_matrix.rows),
            sum_specs,
            "sums",
        )
        .select("arm", "sums", F.inline(members))
        .withColumns(
            {"score": F.get("sums", "score_at"), "total": F.get("sums", "total_at")}
        )
    )


def _gene_totals_by_join(
    arm_matrix: Matrix, index: ClusterIndex, members: DataFrame
) -> DataFrame:
    """Fallback for ``_gene_totals_without_join`` when the catalogue is too large to inline."""
    genes = _columns_by_gene(arm_matrix)
    terms = {"total": Term.VALUE_OR_ZERO}
    totals = weighted_sums(
        arm_matrix.rows,
        SUBJECT_KEY,
        cell_values(arm_matrix.rows),
        list(genes.values()),
        terms,
    )
    gene_totals = totals.withColumn(
        "gene_id", F.get(typed_literal(list(genes), "array<string>"), "index")
    )
    scores = score_sets(arm_matrix, index, ARM_SUBJECT_KEY)
    member_scores = Lookup(members).join(scores, ["cluster_id"], spread_by=SUBJECT_KEY)
    return member_scores.join(gene_totals, [*SUBJECT_KEY, "gene_id"], "left")


def sigma_clip_scores(
    scores: DataFrame, n_iterations: int, n_sigma: float
) -> DataFrame:
    """Add a ``kept`` flag by iteratively sigma-clipping scores within each cluster and arm.

    Each iteration removes scores more than ``n_sigma`` standard deviations from the mean of the
    remaining scores. These always form an interval, so only its bounds pass between iterations.
    """
    key_cols = ["cluster_id", "arm"]
    score = F.col("score")
    in_bounds = score.between(F.col("low"), F.col("high"))
    moments = Moments.of(score)
    max_deviation = F.nullifzero(moments.std) * (n_sigma + _ROUNDING_TOLERANCE)
    low = F.greatest(F.max("low"), finite(moments.mean - max_deviation)).alias("low")
    high = F.least(F.min("high"), finite(moments.mean + max_deviation)).alias("high")

    staged = stage(scores.select(*key_cols, score))
    with_bounds = staged.withColumns({"low": F.lit(-math.inf), "high": F.lit(math.inf)})
    for _ in range(n_iterations):
        bounds = Lookup(with_bounds.where(in_bounds).groupBy(*key_cols).agg(low, high))
        with_bounds = bounds.join(staged, key_cols, spread_by=["score"], how="left")
    return with_bounds.select(
        *key_cols, score, in_bounds.eqNullSafe(True).alias("kept")
    )
