"""K-means on centred log profiles, with multiple initializations sharing each data pass."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.arrays import typed_literal
from cohortlens.models.convergence import steps
from cohortlens.models.profiles import LogProfiles
from cohortlens.operators.dense import map_rows, safe_divide, sum_batches
from cohortlens.operators.matrix import melt
from cohortlens.workspace import checkpoint

N_STARTS = 32
MAX_PASSES = 200
# Stop when a pass reduces the best cost (sum of squared distances) by less than this fraction.
TOLERANCE = 1e-3


def _squared_distances(profiles: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances with one row per profile and one column per centroid."""
    return np.column_stack(
        [np.square(profiles - centroid).sum(axis=1) for centroid in centroids]
    )


def _init_kmeans_plus_plus(df: DataFrame, width: int, k: int, seed: int) -> np.ndarray:
    """Select up to ``k`` distinct centroids per initialization using k-means++ over all rows.

    Profiles are sampled in proportion to their squared distance from that initialization's nearest
    centroid (Arthur and Vassilvitskii, 2007), using weighted sampling with exponential keys.
    """
    centroids = np.zeros((N_STARTS, 0, width))

    def compute_sampling_weights(batch: np.ndarray) -> np.ndarray:
        if not centroids.shape[1]:
            return np.ones((len(batch), N_STARTS))
        return np.column_stack(
            [
                _squared_distances(batch, centroid_set).min(axis=1)
                for centroid_set in centroids
            ]
        )

    for step in range(k):
        row_hash = F.xxhash64(F.lit(seed), F.lit(step), "column", "row_id")
        sampling_key = -F.log(
            (F.pmod(row_hash, F.lit(2**52)) + 1) / (2**52 + 1)
        ) / F.col("speed")
        weights = map_rows(compute_sampling_weights, "profile", of=df)
        candidates = melt(df, weights, ["row_id"], "speed").where("speed > 0")
        sampled_ids = dict(
            candidates.groupBy("column").agg(F.min_by("row_id", sampling_key)).collect()
        )
        if len(sampled_ids) < N_STARTS:
            break
        profiles_by_id = dict(
            df.where(F.col("row_id").isin(*sampled_ids.values())).collect()
        )
        new_centroids = np.array(
            [[profiles_by_id[sampled_ids[i]]] for i in range(N_STARTS)]
        )
        centroids = np.concatenate([centroids, new_centroids], axis=1)
    return centroids


def _fit_kmeans(profiles: DataFrame, init_centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm per initialization; return the best centroids with no empty cluster."""
    centroids, best_centroids, best_cost = init_centroids, init_centroids[0], np.inf

    def compute_cluster_stats(batch: np.ndarray) -> tuple:
        similarity = 2 * centroids @ batch.T - np.square(centroids).sum(
            axis=2, keepdims=True
        )
        membership = (
            similarity.argmax(axis=1)[:, None] == np.arange(centroids.shape[1])[:, None]
        )
        return membership.sum(axis=2), membership @ batch, np.square(batch).sum()

    for _ in steps(MAX_PASSES, "K-means"):
        sizes, sums, sum_sq = sum_batches(
            profiles,
            compute_cluster_stats,
            init_centroids.shape[:2],
            init_centroids.shape,
            (),
        )
        means = safe_divide(sums, sizes[..., None])
        costs = np.where(
            sizes.all(axis=1), sum_sq - (means * sums).sum(axis=(1, 2)), np.inf
        )
        # Use a tolerance so that identical clusterings tie regardless of summation order.
        best_idx = np.flatnonzero(costs <= costs.min() + 1e-12 * sum_sq)[0]
        improved = costs[best_idx] < best_cost * (1 - TOLERANCE)
        if costs[best_idx] < best_cost:
            best_centroids = centroids[best_idx]
            best_cost = costs[best_idx]
        if not improved:
            break
        centroids = means
    return best_centroids


def _assign_to_centres(
    df: DataFrame, centroids: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Assign each row to its nearest centroid.

    Returns the assignments (``group`` and ``distance_sq`` from the group mean) and the group means.
    """

    def find_nearest_centroid(batch: np.ndarray) -> np.ndarray:
        return _squared_distances(batch, centroids).argmin(axis=1)

    def compute_group_sums(batch: np.ndarray) -> tuple:
        membership = np.eye(len(centroids))[find_nearest_centroid(batch)].T
        return membership @ batch, membership.sum(axis=1)

    shapes = centroids.shape, (len(centroids), 1)
    means = safe_divide(*sum_batches(df.select("profile"), compute_group_sums, *shapes))

    def assign_batch(batch: np.ndarray) -> np.ndarray:
        group = find_nearest_centroid(batch)
        return np.c_[group, np.square(batch - means[group]).sum(axis=1)]

    assignments = df.withColumn("place", map_rows(assign_batch, "profile", of=df))
    return (
        assignments.selectExpr(
            "row_id", "int(place[0]) AS group", "place[1] AS distance_sq"
        ),
        means,
    )


def find_subtypes(
    profiles: LogProfiles, k: int, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster profiles into subtypes and return the assignments and each subtype's mean profile.

    Assignments contain ``row_id``, ``subtype`` and ``distance_sq`` from the subtype mean. Subtypes
    are numbered in order of their minimum row ID. Fewer than ``k`` are returned only if there are
    fewer than ``k`` distinct profiles.
    """
    df = checkpoint(profiles.rows.select("row_id", profiles.centred().alias("profile")))
    init_centroids = _init_kmeans_plus_plus(df, profiles.width, k, seed)
    if not init_centroids.shape[1]:
        return (
            df.selectExpr("row_id", "0 AS subtype", "0D AS distance_sq"),
            init_centroids[0],
        )
    assignments, means = _assign_to_centres(
        df, _fit_kmeans(df.select("profile"), init_centroids)
    )
    assignments = checkpoint(assignments)

    min_row_ids = dict(assignments.groupBy("group").agg(F.min("row_id")).collect())
    order = sorted(min_row_ids, key=min_row_ids.get)
    subtype = (
        F.array_position(typed_literal(order, "array<int>"), F.col("group")) - 1
    ).cast("int")
    return (
        assignments.select("row_id", subtype.alias("subtype"), "distance_sq"),
        means[order],
    )
