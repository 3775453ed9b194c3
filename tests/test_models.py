"""Test fitted models against full-matrix NumPy results, held-out data and synthetic ground truth."""

import numpy as np
import pytest

from cohortlens.models.convergence import NotConverged
from cohortlens.models.imputation import FactorModel
from cohortlens.models.profiles import LogProfiles
from cohortlens.models.programs import compute_program_usage
from cohortlens.models.risk import RiskModel
from cohortlens.plans.genes.gene_pairs import coexpression_modules
from cohortlens.plans.learning.supervised import (
    diagnosis_classifier,
    mci_risk_scores,
    sparse_marker_genes,
)
from cohortlens.plans.learning.unsupervised import (
    expression_programs,
    hidden_factor_adjustment,
    patient_subtypes,
    principal_components,
)
from cohortlens.plans.quality.checks import find_sample_mixups
from cohortlens.plans.quality.corrections import (
    impute_missing_cells,
    shrunken_batch_correction,
)
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import Study
from tests.support import (
    add_part,
    auc,
    load_log_matrix,
    query_shared_relations,
    read_output_table,
    collect_sorted_tuples,
    write_study,
)


def create_synthetic_study(
    directory, log_matrix, diagnoses, batches=None, patients=None
):
    """Write a study from log expression values, with one cluster per gene and an all-missing row."""
    rows = [
        (
            row_id,
            f"P{row_id if patients is None else patients[row_id]}",
            diagnoses[row_id],
            0 if batches is None else batches[row_id],
            None,
            [str(2**value - 1) for value in values],
        )
        for row_id, values in enumerate(log_matrix)
    ]
    genes = [str(column) for column in range(log_matrix.shape[1])]
    return write_study(
        directory,
        expression_rows=[*rows, (-1, "failed", None, -1, None, ["NA", None])],
        gene_columns=enumerate(genes, start=2),
        gene_clusters=[(gene, None, None, None, gene) for gene in genes],
    )


def centred(log_matrix):
    return np.nan_to_num(log_matrix - np.nanmean(log_matrix, axis=0))


@pytest.fixture(scope="module")
def best_single_auc(sample_dir):
    rows = query_shared_relations(
        sample_dir,
        "SELECT row_id, arm FROM expression_rows JOIN arms USING (diagnosis)",
    ).to_pandas()
    scores = query_shared_relations(sample_dir, "FROM arm_row_scores").to_pandas()
    features = (
        scores.pivot(index="row_id", columns="cluster_id", values="score")
        .reindex(rows.row_id)
        .fillna(0)
    )
    return max(auc(values, rows.arm == "case") for _, values in features.items())


def test_cross_validated_predictions_outperform_best_single_cluster(
    spark, sample_dir, best_single_auc, tmp_path
):
    result = diagnosis_classifier(
        spark, sample_dir, output_dir=str(tmp_path)
    ).toPandas()
    assert result.probability.between(0, 1).all()
    assert (result.groupby("patient_id").fold.nunique() == 1).all()
    assert (
        result.drop_duplicates("patient_id")
        .fold.value_counts(normalize=True)
        .between(0.18, 0.22)
        .all()
    )
    model_auc = auc(result.probability, result.label)
    assert model_auc > best_single_auc
    assert read_output_table(
        spark, tmp_path / "performance"
    ).first().auc == pytest.approx(model_auc, abs=1e-4)


def test_cross_validation_has_no_label_leakage(spark, tmp_path):
    rng = np.random.default_rng(0)
    log_matrix = rng.normal(6, 1, (60, 80))
    diagnoses = rng.choice(["1", "4"], 60)
    first_run = collect_sorted_tuples(
        diagnosis_classifier(
            spark, create_synthetic_study(tmp_path / "a", log_matrix, diagnoses)
        )
    )
    in_fold = np.array([fold == 0 for *_, fold, _ in first_run])
    flipped_diagnoses = np.where(
        in_fold, np.where(diagnoses == "1", "4", "1"), diagnoses
    )
    second_run = collect_sorted_tuples(
        diagnosis_classifier(
            spark, create_synthetic_study(tmp_path / "b", log_matrix, flipped_diagnoses)
        )
    )
    probability_diffs = np.abs([a[-1] - b[-1] for a, b in zip(first_run, second_run)])
    assert probability_diffs[in_fold].max() < 1e-9 < probability_diffs[~in_fold].min()


def test_classifier_is_robust_to_overrepresented_mislabelled_patient(spark, tmp_path):
    rng = np.random.default_rng(0)
    patients = np.r_[np.arange(200), [200] * 100]
    is_case = np.r_[np.arange(200) % 2, [0] * 100]
    log_matrix = rng.normal(8, 1, (300, 10)) + is_case[:, None]
    diagnoses = np.where(is_case | (patients == 200), "4", "1")
    data_dir = create_synthetic_study(
        tmp_path, log_matrix, diagnoses, patients=patients
    )
    other_patients = (
        diagnosis_classifier(spark, data_dir).where("patient_id != 'P200'").toPandas()
    )
    assert ((other_patients.probability > 0.5) == other_patients.label).mean() > 0.9


def test_risk_increases_with_disease_stage(
    spark, sample_dir, best_single_auc, tmp_path
):
    result = mci_risk_scores(spark, sample_dir, str(tmp_path)).toPandas()
    mean_risk = result.groupby("cohort").risk.mean()
    case_control = result[result.cohort != "mci"]
    assert result.risk.between(0, 1).all()
    assert mean_risk["nci"] < mean_risk["mci"] < mean_risk["ad"]
    assert auc(case_control.risk, case_control.cohort == "ad") > best_single_auc
    assert all(
        feature.genes and feature.deviation > 0
        for feature in RiskModel.load(
            Output(spark, str(tmp_path / "model"))
        ).features.collect()
    )


def test_risk_is_unchanged_when_catalog_is_too_large_to_inline(
    spark, awkward_dir, monkeypatch
):
    inline_scores = dict(
        collect_sorted_tuples(mci_risk_scores(spark, awkward_dir), "row_id", "risk")
    )
    monkeypatch.setattr("cohortlens.operators.scoring.MAX_INLINE_PAIRS", 0)
    assert dict(
        collect_sorted_tuples(mci_risk_scores(spark, awkward_dir), "row_id", "risk")
    ) == pytest.approx(inline_scores)


def test_signature_outperforms_top_twenty_univariate_genes(spark, sample_dir, tmp_path):
    sparse_marker_genes(spark, sample_dir, output_dir=str(tmp_path))
    signature = read_output_table(spark, tmp_path).toPandas()
    rows, positions, log_matrix = load_log_matrix(sample_dir)
    diagnoses = np.array([row["diagnosis"] for row in rows])
    in_arms = np.isin(diagnoses, ["1", "4", "5"])
    log_matrix = log_matrix[in_arms]
    is_case = diagnoses[in_arms] != "1"
    z = centred(log_matrix) / np.maximum(np.nanstd(log_matrix, axis=0), 1e-12)
    mean_diffs = z[is_case].mean(axis=0) - z[~is_case].mean(axis=0)
    top_idx = np.argsort(-np.abs(mean_diffs))[:20]
    signature_idx = np.searchsorted(positions, signature.pos)
    np.testing.assert_allclose(
        signature["mean"], np.nanmean(log_matrix, axis=0)[signature_idx]
    )
    np.testing.assert_allclose(
        signature.deviation, np.nanstd(log_matrix, axis=0)[signature_idx]
    )
    assert len(signature) == 20
    assert auc(z[:, signature_idx] @ signature.weight, is_case) > auc(
        z[:, top_idx] @ np.sign(mean_diffs[top_idx]), is_case
    )


def test_subtypes_recover_imbalanced_synthetic_groups(spark, tmp_path):
    rng = np.random.default_rng(0)
    groups = np.r_[0, 1, 1, 2, rng.choice(3, 196, p=[0.02, 0.8, 0.18])]
    log_matrix = rng.normal(8, 1, (3, 20))[groups] + rng.normal(0, 0.4, (200, 20))
    data_dir = create_synthetic_study(tmp_path / "study", log_matrix, ["4"] * 200)
    result = np.array(
        collect_sorted_tuples(
            patient_subtypes(spark, data_dir, output_dir=str(tmp_path / "out"))
        )
    )
    centroids = np.array(
        [centred(log_matrix)[groups == group].mean(axis=0) for group in range(3)]
    )
    np.testing.assert_array_equal(result[:, 1], groups)
    np.testing.assert_allclose(
        result[:, 2], np.square(centred(log_matrix) - centroids[groups]).sum(axis=1)
    )
    saved_rows = collect_sorted_tuples(
        read_output_table(spark, tmp_path / "out"), "pos", "subtype_profiles"
    )
    np.testing.assert_allclose([profiles for _, profiles in saved_rows], centroids.T)


@pytest.mark.parametrize("groups", [[0, 1, 0, 1], [0] * 300 + [1, 2]])
def test_few_distinct_profiles_map_to_separate_subtypes(spark, tmp_path, groups):
    log_matrix = np.array([[1.0, 2.0], [1.0, 2.1], [5.0, 2.0]])[groups]
    result = patient_subtypes(
        spark, create_synthetic_study(tmp_path, log_matrix, ["5"] * len(groups))
    )
    assert collect_sorted_tuples(result, "row_id", "subtype") == list(enumerate(groups))


@pytest.mark.parametrize(
    ("study", "cells_per_pass"),
    [("awkward_dir", 100), ("sample_dir", 10**6), ("sample_dir", 0)],
)
def test_principal_components_match_exact_svd(
    spark, request, monkeypatch, study, cells_per_pass
):
    monkeypatch.setattr("cohortlens.models.spectrum.CELLS_PER_PASS", cells_per_pass)
    monkeypatch.setattr("cohortlens.operators.dense.FAN_IN", 3)
    data_dir = request.getfixturevalue(study)
    u, singular_values, _ = np.linalg.svd(
        centred(load_log_matrix(data_dir)[2]), full_matrices=False
    )
    result = np.array(
        collect_sorted_tuples(principal_components(spark, data_dir))
    ).reshape(len(u), 5, 4)
    np.testing.assert_allclose(
        np.abs(result[..., 2]), np.abs(u * singular_values)[:, :5], atol=1e-3
    )
    np.testing.assert_allclose(
        result[0, :, 3],
        singular_values[:5] ** 2 / np.square(singular_values).sum(),
        rtol=1e-7,
    )


@pytest.mark.parametrize(
    "job",
    [
        principal_components,
        expression_programs,
        impute_missing_cells,
        hidden_factor_adjustment,
    ],
)
def test_wide_matrix_results_match_exact_decomposition(
    spark, tmp_path, monkeypatch, job
):
    rng = np.random.default_rng(0)
    log_matrix = 12 + rng.normal(0, 0.5, (90, 9)) @ rng.normal(size=(9, 1200))
    data_dir = create_synthetic_study(
        tmp_path, log_matrix + rng.normal(0, 0.3, log_matrix.shape), ["1", "4"] * 45
    )
    results = []
    for cells_per_pass in (1200**2, 0):
        monkeypatch.setattr("cohortlens.models.spectrum.CELLS_PER_PASS", cells_per_pass)
        rows = collect_sorted_tuples(job(spark, data_dir).drop("rank"))
        results.append(
            [value for row in rows for value in row if isinstance(value, float)]
        )
    np.testing.assert_allclose(*results, rtol=1e-4, atol=1e-4)


def test_fit_raises_when_not_converged(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("cohortlens.models.subtypes.MAX_PASSES", 1)
    with pytest.raises(NotConverged, match="K-means"):
        patient_subtypes(spark, awkward_dir)


def test_risk_model_includes_every_distinct_cluster(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(0)
    log_matrix = rng.normal(8, 1, (120, 90)) + 0.3 * (np.arange(120) % 2)[:, None]
    data_dir = create_synthetic_study(tmp_path / "study", log_matrix, ["1", "4"] * 60)
    add_part(
        tmp_path / "study",
        "gene_clusters",
        [("copy", None, None, None, "7;unmeasured")],
    )
    baseline_scores = collect_sorted_tuples(
        mci_risk_scores(spark, data_dir, str(tmp_path)), "row_id", "risk"
    )
    assert RiskModel.load(Output(spark, str(tmp_path / "model"))).features.count() == 90
    monkeypatch.setattr("cohortlens.models.logistic.COEFFICIENTS_PER_BLOCK", 40)
    blockwise_scores = collect_sorted_tuples(
        mci_risk_scores(spark, data_dir), "row_id", "risk"
    )
    np.testing.assert_allclose(blockwise_scores, baseline_scores, atol=0.01)


def test_signature_includes_suppressor_variable(spark, tmp_path):
    rng = np.random.default_rng(0)
    log_matrix = rng.normal(8, 1, (200, 150))
    background = rng.normal(8, 1, 100).repeat(2)
    log_matrix[:, 0], log_matrix[:, 1] = background + np.arange(200) % 2, background
    signature = sparse_marker_genes(
        spark, create_synthetic_study(tmp_path, log_matrix, ["1", "4"] * 100), size=2
    )
    assert collect_sorted_tuples(signature, "gene_id") == [("0",), ("1",)]


@pytest.mark.parametrize("n_factors", [0, 3, 40])
def test_imputation_infers_rank_from_spectrum(spark, tmp_path, n_factors):
    rng = np.random.default_rng(0)
    # Use equal-magnitude loadings so that every standardized gene has the same noise variance.
    log_matrix = 20 + rng.normal(0, 0.4, (400, n_factors)) @ rng.choice(
        [-1, 1], (n_factors, 200)
    )
    data_dir = create_synthetic_study(
        tmp_path, log_matrix + rng.normal(0, 0.3, log_matrix.shape), ["1"] * 400
    )
    profiles = LogProfiles.of(Study(spark, data_dir).matrix, skip_empty=True)
    assert FactorModel.fit(profiles).loadings.shape == (200, n_factors)
    assert FactorModel.fit(profiles, rank=2).loadings.shape == (200, 2)


def test_saved_pca_directions_reproduce_projection(spark, awkward_dir, tmp_path):
    coordinates = [
        row[2]
        for row in collect_sorted_tuples(
            principal_components(spark, awkward_dir, 2, str(tmp_path))
        )
    ]
    _, means, directions = zip(
        *collect_sorted_tuples(
            read_output_table(spark, tmp_path), "pos", "mean", "directions"
        )
    )
    projected = np.nan_to_num(load_log_matrix(awkward_dir)[2] - means) @ directions
    np.testing.assert_allclose(projected.ravel(), coordinates, atol=1e-9)


def test_zero_variance_components_are_dropped(spark, tmp_path):
    log_matrix = 3 + np.outer([0, 1, 2, 5], [1, 2, 0, 1, 3, 1])
    result = principal_components(
        spark, create_synthetic_study(tmp_path, log_matrix, ["1"] * 4)
    )
    assert collect_sorted_tuples(
        result.select("component", "variance_share").distinct()
    ) == [(1, pytest.approx(1))]


def test_programs_give_near_optimal_low_rank_approximation(spark, sample_dir, tmp_path):
    result = collect_sorted_tuples(
        expression_programs(spark, sample_dir, output_dir=str(tmp_path))
    )
    gene_factors, row_factors = (
        np.reshape([row[3] for row in result if row[0] == side], (-1, 8))
        for side in ("gene", "row")
    )
    log_matrix = load_log_matrix(sample_dir)[2]
    log_matrix = np.nan_to_num(log_matrix[np.isfinite(log_matrix).any(axis=1)])
    assert min(gene_factors.min(), row_factors.min()) >= 0
    assert np.linalg.norm(
        log_matrix - row_factors @ gene_factors.T
    ) < 1.03 * np.linalg.norm(np.linalg.svdvals(log_matrix)[8:])
    saved_weights = np.array(
        [
            weights
            for _, weights in collect_sorted_tuples(
                read_output_table(spark, tmp_path), "pos", "weights"
            )
        ]
    )
    np.testing.assert_allclose(
        compute_program_usage(log_matrix, saved_weights), row_factors, atol=1e-8
    )


@pytest.mark.parametrize("job", [patient_subtypes, expression_programs])
def test_model_is_deterministic_per_seed(spark, sample_dir, job):
    assert collect_sorted_tuples(
        job(spark, sample_dir, seed=7)
    ) == collect_sorted_tuples(job(spark, sample_dir, seed=7))


def test_imputation_outperforms_column_means_on_held_out_cells(
    spark, sample_dir, tmp_path
):
    result = impute_missing_cells(
        spark, sample_dir, output_dir=str(tmp_path)
    ).toPandas()
    rows, positions, log_matrix = load_log_matrix(sample_dir)
    is_held_out = (
        np.add.outer([row["row_id"] for row in rows], positions) % 20 == 0
    ) & np.isfinite(log_matrix)
    baseline_rmse = np.sqrt(
        np.mean(
            (
                log_matrix
                - np.nanmean(np.where(is_held_out, np.nan, log_matrix), axis=0)
            )[is_held_out]
            ** 2
        )
    )
    held_out_cells = result[result.kind == "held_out"].sort_values(["row_id", "pos"])
    rmse = np.sqrt(np.mean((held_out_cells.predicted - log_matrix[is_held_out]) ** 2))
    np.testing.assert_allclose(held_out_cells.actual, log_matrix[is_held_out])
    assert rmse < 0.7 * baseline_rmse
    assert tuple(
        read_output_table(spark, tmp_path / "held_out_error").first()
    ) == pytest.approx((len(held_out_cells), rmse, baseline_rmse))


def test_imputation_fills_missing_and_preserves_observed_values(
    spark, awkward_dir, tmp_path
):
    result = impute_missing_cells(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).toPandas()
    cells = query_shared_relations(
        awkward_dir, "SELECT row_id, pos, value FROM stored_cells"
    ).to_pylist()
    input_values = {(cell["row_id"], cell["pos"]): cell["value"] for cell in cells}
    positions = load_log_matrix(awkward_dir)[1]
    expected_kinds = {}
    imputed_rows = dict(
        collect_sorted_tuples(
            read_output_table(spark, tmp_path / "matrix"), "row_id", "values"
        )
    )
    assert set(imputed_rows) == {
        row_id for (row_id, _), value in input_values.items() if value is not None
    }
    for row_id, values in imputed_rows.items():
        for pos, value in zip(positions, values, strict=True):
            if input_values.get((row_id, pos)) is None:
                assert value >= 0
                expected_kinds[row_id, pos] = (
                    "missing" if (row_id, pos) in input_values else "absent"
                )
            else:
                assert value == input_values[row_id, pos]
                if (row_id + pos) % 20 == 0:
                    expected_kinds[row_id, pos] = "held_out"
    assert result.set_index(["row_id", "pos"]).kind.to_dict() == expected_kinds
    assert (result.predicted >= 0).all()


def test_batch_correction_removes_batch_effects_and_preserves_disease_effect(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    batches = np.r_[np.repeat(np.arange(4), 60), 4]
    is_case = rng.random(241) < np.array([0.2, 0.4, 0.6, 0.8, 0.5])[batches]
    noise = rng.normal(0, 0.3, (241, 30)) * np.array([0.5, 1, 1, 2, 1])[batches, None]
    log_matrix = (
        9
        + np.outer(is_case, np.arange(30) < 5)
        + (rng.normal(0, 1, (5, 30)) + np.c_[:5])[batches]
        + noise
    )
    log_matrix[:, -1], log_matrix[5, 3] = 2, np.nan
    data_dir = create_synthetic_study(
        tmp_path, log_matrix, np.where(is_case, "4", "1"), batches
    )
    cells = shrunken_batch_correction(spark, data_dir).toPandas()
    corrected = cells.pivot(
        index="row_id", columns="pos", values="corrected"
    ).to_numpy()

    np.testing.assert_array_equal(np.isnan(corrected), np.isnan(log_matrix))
    np.testing.assert_allclose(corrected[:, -1], 2)
    arm_means = np.array(
        [np.nanmean(corrected[is_case == label], axis=0) for label in (False, True)]
    )
    np.testing.assert_allclose(arm_means[1] - arm_means[0], np.arange(30) < 5, atol=0.2)
    batch_residuals = (corrected - arm_means[is_case.astype(int)])[:240, :-1].reshape(
        4, 60, 29
    )
    assert np.abs(np.nanmean(batch_residuals, axis=1)).max() < 0.1
    batch_stds = np.nanstd(batch_residuals, axis=(1, 2))
    assert batch_stds.max() < 1.1 * batch_stds.min()


def test_hidden_factor_adjustment_removes_false_positives(spark, tmp_path):
    rng = np.random.default_rng(0)
    is_case = np.arange(300) % 2
    confounder = np.outer(rng.normal(0, 1, 300) + 1.5 * is_case, rng.normal(0, 0.6, 60))
    log_matrix = (
        12
        + confounder
        + np.outer(is_case, np.arange(60) < 4) * 0.5
        + rng.normal(0, 0.3, (300, 60))
    )
    data_dir = create_synthetic_study(tmp_path, log_matrix, np.where(is_case, "4", "1"))
    result = (
        hidden_factor_adjustment(spark, data_dir, k=2).toPandas().sort_values("rank")
    )
    signal_clusters = result[:4]
    null_clusters = result[4:]
    assert set(signal_clusters.cluster_id) == {"0", "1", "2", "3"}
    assert signal_clusters.effect.between(0.35, 0.65).all()
    assert null_clusters.raw_t.abs().max() > 10
    assert null_clusters.t_score.abs().max() < 4


def test_disease_severity_is_not_treated_as_confounder(spark, tmp_path):
    rng = np.random.default_rng(0)
    is_case = np.arange(300) % 2
    severity = rng.normal(0, 1, 300) + is_case
    log_matrix = (
        12 + np.outer(severity, np.arange(60) < 8) + rng.normal(0, 0.3, (300, 60))
    )
    data_dir = create_synthetic_study(tmp_path, log_matrix, np.where(is_case, "4", "1"))
    top_clusters = (
        hidden_factor_adjustment(spark, data_dir, k=2).where("rank <= 8").toPandas()
    )
    assert set(top_clusters.cluster_id) == set(map(str, range(8)))
    np.testing.assert_allclose(top_clusters.effect, top_clusters.raw_effect, rtol=0.1)


def test_mixup_detection_has_high_recall_and_no_false_positives(spark, tmp_path):
    rng = np.random.default_rng(0)
    tissues = np.r_[np.arange(200), np.arange(100), [200] * 150]
    patients = np.r_[np.arange(301), [300] * 149]
    log_matrix = rng.normal(8, 1, (201, 120))[tissues] + rng.normal(0, 0.3, (450, 120))
    log_matrix[0, :20] = np.nan
    detected_pairs = collect_sorted_tuples(
        find_sample_mixups(
            spark,
            create_synthetic_study(
                tmp_path, log_matrix, ["1"] * 450, patients=patients
            ),
        )
    )
    correlations = np.corrcoef(centred(log_matrix))
    expected_pairs = {
        (a, b)
        for a, b in np.argwhere(correlations >= 0.9)
        if 0 < a < b and patients[a] != patients[b]
    }
    assert len(expected_pairs) > 50
    assert len(detected_pairs) >= 0.95 * len(expected_pairs)
    for a, b, *rest in detected_pairs:
        assert (a, b) in expected_pairs
        assert rest == [
            f"P{patients[a]}",
            f"P{patients[b]}",
            pytest.approx(correlations[a, b]),
        ]


def test_coexpression_modules_are_written_as_catalog(spark, tmp_path):
    signal, noise = np.random.default_rng(0).normal(0, 1, (2, 30))
    log_matrix = 6 + np.c_[signal, noise, 0.5 * signal, -signal]
    coexpression_modules(
        spark,
        create_synthetic_study(tmp_path / "study", log_matrix, ["1"] * 30),
        output_dir=str(tmp_path / "out"),
    )
    assert collect_sorted_tuples(
        read_output_table(spark, tmp_path / "out"), "cluster_id", "members"
    ) == [("2", "0;2")]
