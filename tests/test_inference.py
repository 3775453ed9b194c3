"""Test tail probabilities, resampling and sketches against exact or brute-force results."""

import math
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.functions.distributions import (
    digamma,
    hypergeometric_tail,
    student_t_two_sided_p_value,
    trigamma,
)
from cohortlens.models.variance_prior import fit_prior
from cohortlens.operators.joins import Lookup, local_table
from cohortlens.operators.permutation import LabelPermutations
from cohortlens.plans.catalog.jobs import approx_patients_per_cluster
from cohortlens.plans.genes.single_genes import moderated_gene_t_scores
from cohortlens.plans.inference.significance import (
    bootstrap_mean_differences,
    cluster_significance,
    permutation_p_values,
)
from cohortlens.plans.scores.jobs import approx_score_quantiles
from tests.support import (
    load_log_matrix,
    query_shared_relations,
    read_output_table,
    collect_sorted_tuples,
    write_study,
)

# Diagnosis code and values for genes a, b, flat and late per subject. Short rows omit some genes.
SUBJECTS = [
    ("1", [1, 7, 0.1, 2]),
    ("1", [2, 1, 0.1, 9]),
    ("1", [2, 4, 0.1]),
    ("1", [6, 8, 0.1, 4]),
    ("1", []),
    ("4", [5, 2, 0.3, 8]),
    ("4", [9, 6, 0.3]),
    ("5", [7, 5, 0.3, 12]),
    ("5", [12]),
]
GENES = ["a", "b", "flat", "late"]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_study(
        tmp_path_factory.mktemp("tiny"),
        expression_rows=[
            (row_id, f"P{row_id}", diagnosis, 1, None, list(map(str, values)))
            for row_id, (diagnosis, values) in enumerate(SUBJECTS)
        ],
        gene_columns=enumerate(GENES, start=2),
        gene_clusters=[(gene, None, None, None, gene) for gene in GENES],
    )


def gene_scores_by_arm(gene, case_ids):
    gene_index = GENES.index(gene)
    labelled_scores = [
        (row_id in case_ids, values[gene_index])
        for row_id, (_, values) in enumerate(SUBJECTS)
        if gene_index < len(values)
    ]
    return [
        np.array([score for is_case, score in labelled_scores if is_case == label])
        for label in (True, False)
    ]


def student_t_tail_probability(t, dof):
    """Compute the two-sided p-value by Gauss-Legendre quadrature of the density from 0 to |t|."""
    nodes, weights = np.polynomial.legendre.leggauss(200)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    density = scale * (1 + ((nodes + 1) * t / 2) ** 2 / dof) ** (-(dof + 1) / 2)
    return 1 - abs(t) * weights @ density


def test_student_t_p_values_match_quadrature(spark):
    grid_df = local_table(
        spark,
        product([0, 1e-7, -0.9, 1, 2.5, -12], [1, 2.7, 30, 2e4]),
        "t double, dof double",
    )
    for t, dof, p in grid_df.select(
        "*", student_t_two_sided_p_value(F.col("t"), F.col("dof"))
    ).collect():
        assert p == pytest.approx(student_t_tail_probability(t, dof), abs=1e-10)


def test_hypergeometric_tail_preserves_relative_precision(spark):
    cases = [
        (draws, hits)
        for draws in (1, 7, 130, 395)
        for hits in range(max(draws - 360, 0), min(draws, 40) + 1)
    ]
    cases_df = local_table(spark, cases, "draws bigint, hits bigint")
    for draws, hits, p in cases_df.select(
        "*", hypergeometric_tail(F.col("hits"), F.col("draws"), 40, 400)
    ).collect():
        tail_count = sum(
            math.comb(40, k) * math.comb(360, draws - k) for k in range(hits, draws + 1)
        )
        assert p == pytest.approx(tail_count / math.comb(400, draws), rel=1e-12, abs=0)


def test_digamma_and_trigamma_at_known_points():
    assert digamma(0.5, math.log) == pytest.approx(
        -np.euler_gamma - 2 * math.log(2), abs=1e-14
    )
    assert trigamma(1.0) == pytest.approx(math.pi**2 / 6, abs=1e-14)


def test_significance_matches_welch_test_with_benjamini_hochberg(spark, awkward_dir):
    expected = {}
    for row in query_shared_relations(
        awkward_dir, "FROM stored_report WHERE least(n_case, n_control) > 1"
    ).to_pylist():
        sizes = np.array([row["n_case"], row["n_control"]])
        se_squared = np.array([row["std_case"], row["std_control"]]) ** 2 / (sizes - 1)
        if se_squared.any():
            t, dof = (
                (row["mean_case"] - row["mean_control"]) / se_squared.sum() ** 0.5,
                se_squared.sum() ** 2 / (se_squared**2 / (sizes - 1)).sum(),
            )
            expected[row["cluster_id"]] = (t, dof, student_t_tail_probability(t, dof))
    sorted_p = sorted(p for *_, p in expected.values())
    scaled_p = [p * len(sorted_p) / rank for rank, p in enumerate(sorted_p, start=1)]
    assert {
        row[0]: row[1:]
        for row in collect_sorted_tuples(cluster_significance(spark, awkward_dir))
    } == {
        cluster_id: pytest.approx(
            (t, dof, p, min(scaled_p[sorted_p.index(p) :])), abs=1e-10
        )
        for cluster_id, (t, dof, p) in expected.items()
    }


def test_moderated_t_uses_fitted_prior(spark, sample_dir, tmp_path):
    result = collect_sorted_tuples(
        moderated_gene_t_scores(spark, sample_dir, str(tmp_path))
    )
    s0, d0 = read_output_table(spark, tmp_path / "prior").first()
    rows, positions, log_matrix = load_log_matrix(sample_dir)
    arms = [
        log_matrix[[row["diagnosis"] in codes for row in rows]]
        for codes in (("4", "5"), ("1",))
    ]
    n = np.array([np.isfinite(arm).sum(axis=0) for arm in arms])
    s2 = sum(size * np.nanvar(arm, axis=0) for size, arm in zip(n, arms)) / (
        n.sum(axis=0) - 2
    )
    has_variance = s2 > 0
    mean_diff = (np.nanmean(arms[0], axis=0) - np.nanmean(arms[1], axis=0))[
        has_variance
    ]
    n, s2, d = n[:, has_variance], s2[has_variance], n[:, has_variance].sum(axis=0) - 2
    e = np.log(s2) - digamma(d / 2, np.log) + np.log(d / 2)
    assert trigamma(d0 / 2) == pytest.approx(
        e.var(ddof=1) - trigamma(d / 2).mean(), rel=1e-10
    )
    assert math.log(s0) == pytest.approx(
        e.mean() + digamma(d0 / 2, math.log) - math.log(d0 / 2), rel=1e-10
    )
    posterior_var = (d0 * s0 + d * s2) / (d0 + d)
    assert [row[0] for row in result] == np.array(positions)[has_variance].tolist()
    expected = np.c_[
        posterior_var, mean_diff / np.sqrt(posterior_var * (1 / n).sum(axis=0))
    ]
    np.testing.assert_allclose(
        [row[2:] for row in result], expected, rtol=1e-9, atol=1e-12
    )


def test_prior_has_infinite_dof_without_excess_variance():
    assert fit_prior(centre=0.0, excess=-0.1) == (1.0, math.inf)


@pytest.mark.parametrize(("block_size", "n_subjects"), [(7, 45), (10**9, 45 * 10**8)])
def test_permutations_preserve_total_case_count(block_size, n_subjects):
    permutations = LabelPermutations(
        n_subjects, n_subjects // 3, block_size, trials=4000, seed=1
    )
    case_counts = np.array(
        [permutations.cases_in(b) for b in range(math.ceil(n_subjects / block_size))]
    )
    assert (case_counts.sum(axis=0) == n_subjects // 3).all()
    assert case_counts[0].mean() == pytest.approx(block_size / 3, rel=0.03)
    assert case_counts[0].var() == pytest.approx(
        block_size * 2 / 9 * (n_subjects - block_size) / (n_subjects - 1), rel=0.1
    )


@pytest.mark.parametrize("block_size", [2, 100])
def test_permutation_p_values_approximate_exact_test(
    spark, tiny_dir, monkeypatch, block_size
):
    def compute_abs_t(gene, case_ids):
        case, control = gene_scores_by_arm(gene, case_ids)
        if min(len(case), len(control)) == 0 or case.var() + control.var() == 0:
            return -math.inf
        return abs(case.mean() - control.mean()) / math.sqrt(
            case.var() / len(case) + control.var() / len(control)
        )

    monkeypatch.setattr(
        "cohortlens.operators.permutation.SUBJECTS_PER_BLOCK", block_size
    )
    monkeypatch.setattr(
        "cohortlens.operators.permutation.CLUSTERS_PER_BLOCK", block_size
    )
    result = collect_sorted_tuples(permutation_p_values(spark, tiny_dir, trials=5000))
    null_distributions = {
        gene: [compute_abs_t(gene, case_ids) for case_ids in combinations(range(9), 4)]
        for gene in ("a", "b", "late")
    }
    assert [row[0] for row in result] == list(null_distributions)
    for gene, t_score, *p_values in result:
        assert abs(t_score) == pytest.approx(compute_abs_t(gene, range(5, 9)))
        for p_value, statistic in zip(
            p_values,
            (
                null_distributions[gene],
                np.max(list(null_distributions.values()), axis=0),
            ),
        ):
            exact = np.mean(np.array(statistic) >= abs(t_score) - 1e-9)
            assert p_value == pytest.approx(
                exact, abs=0.001 + 4 * math.sqrt(exact * (1 - exact) / 5000)
            )


@pytest.mark.parametrize("block_size", [1, 2, 100])
def test_bootstrap_intervals_match_exact_bootstrap_distribution(
    spark, tiny_dir, monkeypatch, block_size
):
    monkeypatch.setattr("cohortlens.operators.bootstrap.SUBJECTS_PER_BLOCK", block_size)
    result = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(bootstrap_mean_differences(spark, tiny_dir))
    }
    assert len(set(result.pop("flat"))) == 1
    assert list(result) == ["a", "b", "late"]
    for gene, (difference, low, high) in result.items():
        case, control = gene_scores_by_arm(gene, range(5, 9))
        means = [
            np.mean(list(product(arm, repeat=len(arm))), axis=1)
            for arm in (case, control)
        ]
        bounds = np.quantile(np.subtract.outer(*means), [0.005, 0.07, 0.93, 0.995])
        assert difference == pytest.approx(case.mean() - control.mean())
        assert bounds[0] - 1e-9 <= low <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= high <= bounds[3] + 1e-9


def test_blockwise_bootstrap_interval_widths_match_standard_errors(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("cohortlens.operators.bootstrap.SUBJECTS_PER_BLOCK", 50)
    standard_error_sql = (
        "SELECT sqrt(std_case ^ 2 / n_case + std_control ^ 2 / n_control) "
        "FROM stored_report ORDER BY cluster_id"
    )
    expected = (
        2 * 1.96 * query_shared_relations(sample_dir, standard_error_sql)[0].to_numpy()
    )
    widths = [
        high - low
        for *_, low, high in collect_sorted_tuples(
            bootstrap_mean_differences(spark, sample_dir)
        )
    ]
    np.testing.assert_allclose(widths, expected, rtol=0.2)


@pytest.mark.parametrize("job", [permutation_p_values, bootstrap_mean_differences])
def test_resampling_is_deterministic_per_seed(spark, tiny_dir, job):
    first, rerun, reseeded = (
        collect_sorted_tuples(job(spark, tiny_dir, trials=99, seed=seed))
        for seed in (5, 5, 6)
    )
    assert first == rerun != reseeded


def test_approx_quantile_rank_error_is_within_one_percent(spark, awkward_dir):
    groups = query_shared_relations(
        awkward_dir,
        "SELECT cluster_id, arm, list(score) AS s FROM arm_scores GROUP BY ALL",
    )
    scores_by_group = {
        (row["cluster_id"], row["arm"]): np.array(row["s"])
        for row in groups.to_pylist()
    }
    result = collect_sorted_tuples(approx_score_quantiles(spark, awkward_dir))
    assert [row[:2] for row in result] == sorted(scores_by_group)
    for cluster_id, arm, n, *estimates in result:
        scores = scores_by_group[cluster_id, arm]
        assert n == len(scores)
        for q, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), estimates):
            assert (scores < estimate).sum() <= (q + 0.01) * n + 1
            assert (scores > estimate).sum() <= (1 - q + 0.01) * n + 1


@pytest.mark.parametrize(
    "value",
    ["binary(text)", "map(1, text)", "array(struct(text))", "array_repeat(0L, 12500)"],
)
def test_lookup_with_large_values_is_not_broadcast(spark, monkeypatch, value):
    monkeypatch.setattr("cohortlens.operators.joins.MAX_BROADCAST_BYTES", 900_000)
    text_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 100_000))
    lookup_df = text_df.selectExpr("id", f"{value} AS value")
    assert Lookup(lookup_df.limit(2)).is_small and not Lookup(lookup_df).is_small


@pytest.mark.parametrize(
    ("study", "limit"), [("awkward_dir", 10**8), ("sample_dir", -1)]
)
def test_approx_distinct_patient_counts_are_within_five_percent(
    spark, request, monkeypatch, study, limit
):
    monkeypatch.setattr("cohortlens.operators.joins.MAX_BROADCAST_BYTES", limit)
    data_dir = request.getfixturevalue(study)
    exact_counts = query_shared_relations(
        data_dir,
        """SELECT cluster_id, arm, count(DISTINCT patient_id) AS n
           FROM gene_readings JOIN numbers USING (raw_value) JOIN arms USING (diagnosis)
           JOIN listed_members USING (gene_id) GROUP BY ALL HAVING n > 0""",
    )
    assert {
        row[:2]: row[2]
        for row in collect_sorted_tuples(approx_patients_per_cluster(spark, data_dir))
    } == {
        (row["cluster_id"], row["arm"]): pytest.approx(row["n"], rel=0.05)
        for row in exact_counts.to_pylist()
    }
