"""Bootstrap confidence intervals for the difference in arm means, for all clusters at once.

Each arm's scores are resampled with replacement at the original sample size. Resamples of a block
of scores are computed as matrix products with the per-score draw counts. Each trial's draws are
split multinomially across an arm's blocks, deterministically from the seed, so the result is a
standard bootstrap for any arm size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.codes import CASE, CONTROL
from cohortlens.operators.contrasts import arm_stats
from cohortlens.operators.dense import to_arrow, to_numpy
from cohortlens.operators.joins import Lookup
from cohortlens.operators.partitioning import hash_bucket
from cohortlens.operators.scoring import SUBJECT_KEY
from cohortlens.workspace import checkpoint, stage

SUBJECTS_PER_BLOCK = 8192
CLUSTERS_PER_BLOCK = 48
# Approximate number of draws generated and counted per batch, sized to fit in the CPU cache.
DRAWS_PER_STEP = 1 << 15


def _cumulative_draw_counts(
    offset: int, n: int, trials: int, seed: tuple[int, ...]
) -> np.ndarray:
    """Count how many of each trial's ``n`` draws select one of the first ``offset`` scores.

    Draws are split binomially while bisecting the range of ``n`` scores. Blocks compute identical
    splits for shared ranges, so their counts are consistent without coordination between tasks.
    """
    start = 0
    end = n
    n_before = np.zeros(trials, dtype=np.int64)
    n_within = np.full(trials, n)
    while start < offset < end:
        middle = (start + end) // 2
        rng = np.random.default_rng([*seed, n, start, end])
        n_lower = rng.binomial(n_within, (middle - start) / (end - start))
        if offset < middle:
            end, n_within = middle, n_lower
        else:
            start = middle
            n_before = n_before + n_lower
            n_within = n_within - n_lower
    return n_before if offset == start else n_before + n_within


def _iter_draw_counts(
    offset: int, size: int, n: int, trials: int, seed: tuple[int, ...]
) -> Iterator[np.ndarray]:
    """Yield draw counts for the ``size`` scores starting at ``offset``, in batches of trials."""
    counts = _cumulative_draw_counts(
        offset + size, n, trials, seed
    ) - _cumulative_draw_counts(offset, n, trials, seed)
    rng = np.random.default_rng([*seed, n, offset, offset])
    batch_size = max(DRAWS_PER_STEP // size, 1)
    for batch_counts in np.split(counts, range(batch_size, trials, batch_size)):
        draws = rng.integers(size, size=batch_counts.sum())
        draws += (size * np.arange(len(batch_counts))).repeat(batch_counts)
        yield np.bincount(draws, minlength=len(batch_counts) * size).reshape(
            -1, size
        ).astype(float)


def _resampled_shifts(contributions: DataFrame, trials: int, seed: int) -> DataFrame:
    """Sum the resampled contributions (``pull``) into a ``shift`` per cluster and ``trial``."""

    def resample_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        is_case, offset, size, n, _ = (field.as_py() for field in key)
        clusters = table["cluster_id"].combine_chunks().dictionary_encode()
        order = np.argsort(to_numpy(clusters.indices), kind="stable").reshape(-1, size)
        subjects, values = (
            to_numpy(table[name])[order] for name in ("subject", "pull")
        )
        values = np.take_along_axis(values, subjects.argsort(axis=1), axis=1)
        draw_counts = _iter_draw_counts(offset, size, n, trials, (seed, int(is_case)))
        shifts = np.hstack([values @ counts.T for counts in draw_counts])
        return pa.table({"cluster_id": clusters.dictionary, "shifts": to_arrow(shifts)})

    block_key = ["cluster_id", "is_case", "n", "block"]
    size = F.col("count")
    offset = (
        F.sum(size).over(Window.partitionBy("cluster_id", "is_case").orderBy("block"))
        - size
    )
    block_offsets = checkpoint(
        contributions.groupBy(*block_key).count().withColumn("first", offset)
    )
    # Group clusters whose blocks cover the same index range in an arm so they can share draws.
    range_key = ["is_case", "first", "count", "n"]
    cluster_counts = Lookup(
        block_offsets.groupBy(*range_key).agg(F.count("*").alias("n_clusters"))
    )
    group = hash_bucket("cluster_id", F.col("n_clusters"), CLUSTERS_PER_BLOCK).alias(
        "group"
    )
    groups = Lookup(
        cluster_counts.join(block_offsets, range_key, ["cluster_id"]).select(
            *block_offsets.columns, group
        )
    )
    return (
        groups.join(contributions, block_key)
        .drop("block")
        .groupBy(*range_key, "group")
        .applyInArrow(resample_block, "cluster_id string, shifts array<double>")
        .select("cluster_id", F.posexplode("shifts").alias("trial", "shift"))
        .groupBy("cluster_id", "trial")
        .agg(F.sum("shift").alias("shift"))
    )


def bootstrap_intervals(
    scores: DataFrame, trials: int, seed: int, confidence_level: float
) -> DataFrame:
    """Return the ``difference`` in means, ``ci_low`` and ``ci_high`` for each cluster.

    Clusters with fewer than two scores in either arm are dropped.
    """
    staged_scores = stage(scores)
    observed_stats = Lookup(
        arm_stats(staged_scores).where(F.least("n_case", "n_control") >= 2)
    )
    is_case = F.col("arm") == CASE
    subject_hash = F.xxhash64(*SUBJECT_KEY)

    def get_arm_stat(statistic: str) -> Column:
        case_stat, control_stat = (
            F.col(f"{statistic}_{arm}") for arm in (CASE, CONTROL)
        )
        return F.when(is_case, case_stat).otherwise(control_stat)

    # Contribution of a single draw to the difference in means, relative to an average draw.
    sign = F.when(get_arm_stat("var") == 0, 0).when(is_case, 1).otherwise(-1)
    contribution = sign * (F.col("score") - get_arm_stat("mean")) / get_arm_stat("n")
    contributions = observed_stats.join(
        staged_scores, ["cluster_id"], spread_by=SUBJECT_KEY
    ).select(
        is_case.alias("is_case"),
        hash_bucket(subject_hash, get_arm_stat("n"), SUBJECTS_PER_BLOCK).alias("block"),
        get_arm_stat("n").alias("n"),
        "cluster_id",
        subject_hash.alias("subject"),
        contribution.alias("pull"),
    )
    bounds = F.percentile(
        "shift", [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
    ).alias("ends")
    intervals = (
        _resampled_shifts(contributions, trials, seed).groupBy("cluster_id").agg(bounds)
    )
    difference = F.col("mean_case") - F.col("mean_control")
    return observed_stats.join(intervals, ["cluster_id"]).select(
        "cluster_id",
        difference.alias("difference"),
        (difference + F.col("ends")[0]).alias("ci_low"),
        (difference + F.col("ends")[1]).alias("ci_high"),
    )
