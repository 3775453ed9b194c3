"""Locality-sensitive hashing (LSH) to find highly correlated samples from different patients.

To avoid an all-pairs comparison, samples are hashed by the signs of random projections (Charikar,
2002). Band length grows with the sample count to keep buckets small. Pairs within a bucket are
filtered by the Hamming distance between short sketches of additional sign bits, then verified
exactly. There are no false positives, a true pair is found with a known probability, and unrelated
samples' profiles are never shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.dense import map_rows, safe_divide, to_arrow, to_numpy
from cohortlens.operators.joins import Lookup, salted_join_by_size
from cohortlens.operators.matrix import melt
from cohortlens.workspace import checkpoint, stage

# Band length is the bit length of the sample count minus this value. Longer bands would require
# more bands, and shuffling a sketch costs far more than comparing two.
BUCKET_BITS = 6
_MIN_BITS, _MIN_BANDS = 8, 32
# Number of 64-bit words per sketch.
SKETCH_WORDS = 8
# Share of the false-negative budget (1 - recall) given to the sketch filter; banding gets the rest.
_SKETCH_MISS_RATE = 0.01
# Buckets with more samples are salted, and pairs within their most frequent patient are skipped.
CROWDED_BUCKET = 1000
# A centred profile with a norm below this is constant up to rounding error.
_MIN_NORM = 1e-11


def choose_lsh_bands(
    n_samples: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the band count and bits per band that achieve ``recall`` at the threshold."""
    band_bits = max(n_samples.bit_length() - BUCKET_BITS, _MIN_BITS)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** band_bits
    if collision_prob >= recall:
        return 1, band_bits
    return (
        max(math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)), _MIN_BANDS),
        band_bits,
    )


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the distance a pair at the threshold exceeds with probability <= ``miss_rate``."""
    n = 64 * SKETCH_WORDS
    flip_prob = math.acos(threshold) / math.pi
    pmf = [
        math.comb(n, k) * flip_prob**k * (1 - flip_prob) ** (n - k)
        for k in range(n, 0, -1)
    ]
    return int((np.cumsum(pmf) > miss_rate).sum())


def _center_and_normalize(profiles: np.ndarray) -> np.ndarray:
    """Centre and L2-normalize rows so dot products are correlations; constant rows become NaN."""
    centred = profiles - profiles.mean(axis=1, keepdims=True)
    norms = np.linalg.norm(centred, axis=1, keepdims=True)
    return safe_divide(centred, np.where(norms > _MIN_NORM, norms, 0), np.nan)


def _correlations(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.vecdot(_center_and_normalize(a), _center_and_normalize(b))[:, None].clip(
        -1, 1
    )


def find_correlated_samples(
    samples: DataFrame, threshold: float, recall: float, seed: int
) -> DataFrame:
    """Return pairs as ``row_a`` < ``row_b``, ``patient_a``, ``patient_b`` and ``correlation``.

    ``samples`` needs ``row_id``, ``patient_id`` and a ``profile`` with no missing values. It is
    scanned more than once, so it should come from materialized data.
    """
    miss_rate = (1 - recall) * _SKETCH_MISS_RATE
    buckets = _assign_lsh_buckets(
        samples, *choose_lsh_bands(samples.count(), threshold, recall + miss_rate), seed
    )
    candidates = checkpoint(
        _candidates(buckets, max_hamming_distance(threshold, miss_rate)).distinct()
    )
    candidate_ids = Lookup(
        candidates.select(
            F.explode(F.array("row_a", "row_b")).alias("row_id")
        ).distinct()
    )
    profiles = checkpoint(
        candidate_ids.join(samples, ["row_id"], how="semi").select(
            "row_id", "patient_id", "profile"
        )
    )
    pair_cols = ["row_a", "row_b", "patient_a", "patient_b"]
    scored_pairs = (
        candidates.join(profiles.toDF("row_a", "patient_a", "a").hint("merge"), "row_a")
        .join(profiles.toDF("row_b", "patient_b", "b").hint("merge"), "row_b")
        .withColumn("dot", map_rows(_correlations, "a", "b", of=profiles))
    )
    correlations = melt(scored_pairs, "dot", pair_cols, "correlation").drop("column")
    return correlations.where(F.col("correlation") >= threshold)


def _assign_lsh_buckets(
    samples: DataFrame, n_bands: int, band_bits: int, seed: int
) -> DataFrame:
    """Return ``bucket``, ``row_id``, ``patient_id`` and the sketch words per sample and band.

    Constant profiles are excluded.
    """

    def hash_profiles(profiles: pa.Array) -> pa.Array:
        unit_vectors = _center_and_normalize(to_numpy(profiles))
        rng = np.random.default_rng(seed)

        def project_to_words(n_words: int, n_bits: int) -> np.ndarray:
            signs = (
                unit_vectors
                @ rng.standard_normal((unit_vectors.shape[1], n_words * n_bits))
                > 0
            )
            return signs.reshape(-1, n_words, n_bits) @ (1 << np.arange(n_bits))

        has_variance = np.isfinite(unit_vectors).any(axis=1)
        return to_arrow(
            np.c_[
                project_to_words(SKETCH_WORDS, 64),
                project_to_words(n_bands, band_bits),
                has_variance,
            ]
        )

    hashes = F.arrow_udf(hash_profiles, "array<bigint>")("profile").alias("hashes")
    staged = stage(samples.select("row_id", "patient_id", hashes))
    sketch_cols = {f"word_{i}": F.col("hashes")[i] for i in range(SKETCH_WORDS)}
    non_constant = staged.where(F.element_at("hashes", -1) == 1).withColumns(
        sketch_cols
    )
    sample_cols = ["row_id", "patient_id", *sketch_cols]
    codes = melt(
        non_constant, F.slice("hashes", SKETCH_WORDS + 1, n_bands), sample_cols, "code"
    )
    return codes.select(
        (F.col("code") * n_bands + F.col("column")).alias("bucket"), *sample_cols
    )


def _candidates(buckets: DataFrame, tolerance: int) -> DataFrame:
    """Return cross-patient pairs ``row_a`` < ``row_b`` within Hamming distance ``tolerance``.

    A pair appears once per shared bucket. The most frequent patient in an oversized bucket is kept
    on one side of the join, so the many near-identical runs of a pooled control sample are never
    joined to each other there.
    """
    patient_hash = F.xxhash64("patient_id")
    bucket_sizes = buckets.groupBy("bucket").count()
    hot_buckets = Lookup(
        Lookup(bucket_sizes.where(F.col("count") > CROWDED_BUCKET))
        .join(buckets, ["bucket"], spread_by=["row_id"], how="semi")
        .groupBy("bucket", "patient_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by(patient_hash, "count").alias("main_patient"),
            F.sum("count").alias("size"),
        )
    )
    left = hot_buckets.join(
        buckets, ["bucket"], spread_by=["row_id"], how="left"
    ).select(
        *buckets.columns,
        F.coalesce("size", F.lit(1)).alias("size"),
        patient_hash.eqNullSafe(F.col("main_patient")).alias("is_main"),
    )
    right_cols = (
        F.col(name).alias(f"other_{name}") for name in buckets.drop("bucket").columns
    )
    right = left.where("NOT is_main").select("bucket", "size", *right_cols)
    distance = " + ".join(
        f"bit_count(word_{i} ^ other_word_{i})" for i in range(SKETCH_WORDS)
    )
    return (
        salted_join_by_size(
            left, right.hint("merge"), ["bucket"], size="size", spread_by="row_id"
        )
        .where(f"{distance} <= {tolerance}")
        .where("(is_main OR row_id < other_row_id) AND patient_id != other_patient_id")
        .select(
            F.least("row_id", "other_row_id").alias("row_a"),
            F.greatest("row_id", "other_row_id").alias("row_b"),
        )
    )
