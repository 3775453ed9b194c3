"""Distributed permutation test over all clusters at once.

Scores are grouped into blocks of bounded size: thousands of subjects by dozens of clusters. Each
block computes all trials as one matrix product with the permuted labels, and Spark aggregates the
partial sums, so scores are never replicated per trial. Labels are deterministic given the seed and
block index, so a retried task generates the same ones.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.codes import ARMS, CASE
from cohortlens.functions.moments import (
    ROUNDING_TOLERANCE,
    Moments,
    combine_moments,
    zero_within_tolerance,
    t_statistic,
)
from cohortlens.operators.contrasts import arm_stats, t_score
from cohortlens.operators.joins import Lookup
from cohortlens.operators.ordering import number_rows
from cohortlens.operators.partitioning import hash_bucket
from cohortlens.operators.scoring import SUBJECT_KEY
from cohortlens.workspace import run_concurrently, stage

SUBJECTS_PER_BLOCK = 8192
CLUSTERS_PER_BLOCK = 32
# A permuted statistic within this tolerance of the observed one counts as at least as extreme.
_TOLERANCE = 1e-10

_CASE_SUMS = ("n_drawn", "total", "squares")


def _sample_hypergeometric(
    rng: np.random.Generator, successes: np.ndarray, population: int, sample_size: int
) -> np.ndarray:
    """Draw exact hypergeometric success counts for a population of any size.

    Bernoulli sampling gives a uniform subset of roughly the target size. If it is too large,
    sampling continues within it; otherwise it is accepted and sampling continues in its complement.
    """
    pool = np.array([successes, population - successes])
    remaining = np.full(len(successes), sample_size)
    counts = np.zeros_like(successes)
    while remaining.any():
        subset = rng.binomial(pool, remaining / np.maximum(pool.sum(axis=0), 1))
        accepted = subset.sum(axis=0) <= remaining
        counts = counts + accepted * subset[0]
        remaining = remaining - accepted * subset.sum(axis=0)
        pool = np.where(accepted, pool - subset, subset)
    return counts


@dataclass(frozen=True)
class LabelPermutations:
    """Uniform permutations of the case labels over indexed subjects, generated block by block."""

    n_subjects: int
    n_cases: int
    block_size: int
    trials: int
    seed: int

    def cases_in(self, block: int) -> np.ndarray:
        """Return the number of case labels in a block of consecutive subjects, for each trial.

        The labels are allocated by repeatedly bisecting the range of blocks. Blocks make identical
        draws for the ranges they share, so their counts are consistent without coordination.
        """
        start = 0
        end = math.ceil(self.n_subjects / self.block_size)
        cases = np.full(self.trials, self.n_cases)
        while end - start > 1:
            middle = (start + end) // 2
            left_cases = _sample_hypergeometric(
                self._random(start, end),
                cases,
                self._size(start, end),
                self._size(start, middle),
            )
            if block < middle:
                end, cases = middle, left_cases
            else:
                start, cases = middle, cases - left_cases
        return cases

    def labels(self, block: int) -> np.ndarray:
        """Return the block's (trials, subjects) label matrix: 1 for a case and 0 for a control."""
        case_mask = (
            np.arange(self._size(block, block + 1)) < self.cases_in(block)[:, None]
        )
        return self._random(block, block + 1).permuted(case_mask.astype(float), axis=1)

    def _size(self, start: int, end: int) -> int:
        return min(end * self.block_size, self.n_subjects) - start * self.block_size

    def _random(self, start: int, end: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, start, end])


def _aggregate_permuted_cases(
    scores: DataFrame, n_clusters: int, permutations: LabelPermutations
) -> DataFrame:
    """Compute the count, sum and sum of squares of permuted case scores per cluster and trial."""

    def sum_block(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        labels = permutations.labels(int(key[0]))
        cluster_idx, cluster_ids = pd.factorize(pdf["cluster_id"], sort=True)
        subject_idx = pdf["place"].to_numpy() % permutations.block_size
        powers = np.zeros((len(_CASE_SUMS), len(cluster_ids), labels.shape[1]))
        powers[:, cluster_idx, subject_idx] = [
            pdf["score"] ** p for p in range(len(_CASE_SUMS))
        ]
        sums = dict(zip(_CASE_SUMS, map(list, powers @ labels.T)))
        return pd.DataFrame({"cluster_id": cluster_ids, **sums})

    block = F.floor(F.col("place") / permutations.block_size).alias("block")
    cluster_bucket = hash_bucket("cluster_id", n_clusters, CLUSTERS_PER_BLOCK).alias(
        "group"
    )
    schema = ", ".join(
        ["cluster_id string", *(f"{name} array<double>" for name in _CASE_SUMS)]
    )
    return (
        scores.select(block, cluster_bucket, "cluster_id", "place", "score")
        .groupBy("block", "group")
        .applyInPandas(sum_block, schema)
        .select(
            "cluster_id", F.posexplode(F.arrays_zip(*_CASE_SUMS)).alias("trial", "sums")
        )
        .groupBy("cluster_id", "trial")
        .agg(*(F.sum(f"sums.{name}").alias(name) for name in _CASE_SUMS))
    )


def _permuted_t() -> Column:
    """Compute t from the permuted cases' sums of centred scores and the overall moments."""
    overall = Moments.read()
    n_cases, total, squares = map(F.col, _CASE_SUMS)

    def arm_moments(n: Column, arm_total: Column, arm_squares: Column) -> Moments:
        mean = F.try_divide(arm_total, n)
        scatter = zero_within_tolerance(
            arm_squares - arm_total * mean, overall.scatter * ROUNDING_TOLERANCE
        )
        return Moments(n, mean, F.try_divide(scatter, n))

    controls = arm_moments(overall.n - n_cases, -total, overall.scatter - squares)
    return t_statistic(arm_moments(n_cases, total, squares), controls)


def permuted_t_scores(
    scores: DataFrame, subjects: DataFrame, trials: int, seed: int
) -> DataFrame:
    """Return ``cluster_id``, ``t_score``, ``trial`` and ``permuted_t`` where ``t_score`` is defined.

    Each trial permutes the ``arm`` labels across all distinct ``subjects``, including those without
    scores, and applies the same permutation to every cluster.
    """

    def compute_observed() -> tuple[DataFrame, Lookup]:
        staged = stage(scores)
        overall_cols = combine_moments(*map(Moments.read, ARMS)).columns()
        summary = arm_stats(staged).select("cluster_id", t_score(), *overall_cols)
        return staged, Lookup(summary.dropna(subset="t_score"))

    def index_subjects() -> tuple[Lookup, LabelPermutations]:
        numbered, sizes = number_rows(subjects, SUBJECT_KEY, "nth", by=["arm"])
        n_cases = sizes[(CASE,)]
        subject_idx = (
            F.col("nth") - 1 + F.when(F.col("arm") == CASE, 0).otherwise(n_cases)
        )
        permutations = LabelPermutations(
            sizes.total(), n_cases, SUBJECTS_PER_BLOCK, trials, seed
        )
        return (
            Lookup(numbered.select(*SUBJECT_KEY, subject_idx.alias("place"))),
            permutations,
        )

    (staged, observed), (subject_lookup, permutations) = run_concurrently(
        scores.sparkSession, compute_observed, index_subjects
    )
    with_means = observed.join(staged, ["cluster_id"], spread_by=SUBJECT_KEY)
    centred = with_means.withColumn("score", F.col("score") - F.col("mean"))
    indexed = subject_lookup.join(centred, SUBJECT_KEY, spread_by=["cluster_id"])
    sums = _aggregate_permuted_cases(indexed, observed.n_rows, permutations)
    permuted_t = _permuted_t().alias("permuted_t")
    return observed.join(sums, ["cluster_id"]).select(
        "cluster_id", "t_score", "trial", permuted_t
    )


def permutation_test(
    scores: DataFrame, subjects: DataFrame, trials: int, seed: int
) -> DataFrame:
    """Return ``t_score``, its permutation ``p_value`` and the max-|t| adjusted ``p_family``."""
    permuted = stage(permuted_t_scores(scores, subjects, trials, seed))
    trial_maxima = Lookup(
        permuted.groupBy("trial").agg(F.max(F.abs("permuted_t")).alias("largest"))
    )
    threshold = F.abs("t_score") * (1 - _TOLERANCE) - _TOLERANCE

    def p_value(statistic: str) -> Column:
        return (1 + F.count_if(F.abs(statistic) >= threshold)) / (trials + 1)

    return (
        trial_maxima.join(permuted, ["trial"], spread_by=["cluster_id"])
        .groupBy("cluster_id", "t_score")
        .agg(
            p_value("permuted_t").alias("p_value"), p_value("largest").alias("p_family")
        )
    )
