"""Test that the sample similarity search shuffles full profiles only for close candidate pairs."""

import math

import numpy as np
import pytest

from cohortlens.operators import neighbours
from cohortlens.operators.joins import local_table
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("crowded", [1000, 3])
def test_exact_correlation_is_computed_only_for_similar_pairs(
    spark, monkeypatch, crowded
):
    # Synthetic profiles: 20 mix-ups, 30 control replicates, 1 mislabelled replicate and 1 constant.
    rng = np.random.default_rng(0)
    tissues = np.r_[0:900, 0:20, [900] * 32]
    patients = np.r_[0:920, [920] * 30, 921, 922]
    profiles = rng.normal(size=(901, 60))[tissues] + rng.normal(0, 0.1, (952, 60))
    profiles[-1] = 1.0
    rows = zip(range(952), map(str, patients), profiles.tolist())
    samples_df = local_table(
        spark, rows, "row_id bigint, patient_id string, profile array<double>"
    )
    find_candidates = neighbours._candidates
    candidate_dfs = []

    def capture_candidates(*args):
        candidate_dfs.append(find_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(neighbours, "_candidates", capture_candidates)
    monkeypatch.setattr(neighbours, "CROWDED_BUCKET", crowded, raising=False)
    detected_pairs = collect_sorted_tuples(
        neighbours.find_correlated_samples(samples_df, 0.9, 0.98, 0)
    )
    correlations = np.corrcoef(profiles[:-1])
    expected_pairs = [
        (a, b) for a, b in np.argwhere(correlations >= 0.9) if patients[a] < patients[b]
    ]
    assert [row[:2] for row in detected_pairs] == expected_pairs
    np.testing.assert_allclose(
        [row[-1] for row in detected_pairs],
        [correlations[pair] for pair in expected_pairs],
    )
    assert candidate_dfs[0].distinct().count() == len(expected_pairs) == 50


def test_sketch_false_negative_rate_is_low_at_threshold():
    n_bits = 64 * neighbours.SKETCH_WORDS
    mismatch_probability = math.acos(0.9) / math.pi
    hamming_distances = np.random.default_rng(0).binomial(
        n_bits, mismatch_probability, 1_000_000
    )
    assert (
        0.001
        < np.mean(hamming_distances > neighbours.max_hamming_distance(0.9, 0.002))
        < 0.0021
    )
    assert neighbours.max_hamming_distance(1.0, 0.002) == 0
