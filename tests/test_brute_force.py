"""Check jobs against Python reference implementations independent of their SQL definitions."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from cohortlens.cli import find_jobs
from cohortlens.plans.inference.outcomes import cluster_hazard_ratios
from cohortlens.plans.inference.robustness import leave_one_gene_out
from tests import plain_study as plain
from tests.awkward_study import GENE_COLUMNS, START
from tests.plain_study import (
    ARM_SAMPLES,
    MEMBERS,
    SAMPLES,
    TABLES,
    split_by_arm,
    scores,
    reference_t_score,
)
from tests.support import (
    assert_keyed_rows,
    submit_parametrized_checks,
    collect_sorted_tuples,
    write_study,
)

MEASURED_GENES = set(GENE_COLUMNS.values())


def transposed_corners():
    header, *body = (line for _, line in sorted(TABLES["matrix_lines"]))
    data_lines = [line for line in body if line != header and "," in line]
    split_lines = [line.split(",") for line in [header, *data_lines]]
    column_names, *rows = (
        [*fields[:-1], fields[-1].strip(" \t")] for fields in split_lines
    )
    for matrix in ("nci", "mci", "ad", "other", "tagged"):
        matrix_rows = [
            row
            for row in rows
            if matrix in ("tagged", plain.STAGE_BY_CODE.get(row[1], "other"))
        ]
        for slot, fields in enumerate([column_names, *matrix_rows][:10]):
            for pos in range(6 if matrix == "tagged" else 3):
                tag = fields[1] if matrix == "tagged" and slot and pos >= 2 else None
                yield (matrix, pos, slot), (
                    fields[pos] if pos < len(fields) else None,
                    tag,
                )


def cluster_anova():
    for cluster, genes in MEMBERS.items():
        groups = defaultdict(list)
        for (_, code), score in scores(SAMPLES, genes).items():
            if code in plain.STAGE_BY_CODE:
                groups[plain.STAGE_BY_CODE[code]].append(score)
        if values := sum(groups.values(), []):
            n = len(values)
            k = len(groups)
            ss_total = len(values) * np.var(values)
            ss_within = sum(len(group) * np.var(group) for group in groups.values())
            f = (
                (ss_total - ss_within) / (k - 1) / (ss_within / (n - k))
                if ss_within and k > 1
                else None
            )
            yield (cluster,), (n, k, f, 1 - ss_within / ss_total if ss_total else None)


def clipped_t_scores():
    def sigma_clip(values):
        for _ in range(5):
            if len(values) and values.std():
                values = values[
                    np.round(np.abs(values - values.mean()) / values.std(), 6) <= 3
                ]
        return values

    for cluster, genes in MEMBERS.items():
        if subject_scores := scores(ARM_SAMPLES, genes):
            cases, controls = map(sigma_clip, split_by_arm(subject_scores))
            sizes = len(cases), len(controls)
            yield (cluster,), (
                reference_t_score(cases, controls),
                *sizes,
                len(subject_scores) - sum(sizes),
            )


def to_value_matrix(samples):
    rows = [
        [s.cells.get(pos, (None, None))[1] for pos in GENE_COLUMNS] for s in samples
    ]
    return np.maximum(np.array(rows, dtype=float), 0)


def normalized_t_scores():
    samples = [sample for sample in ARM_SAMPLES if np.nansum(to_value_matrix([sample]))]
    values = to_value_matrix(samples)
    log_cpm = np.log2(1 + 1e6 * values / np.nansum(values, axis=1, keepdims=True))
    std = np.nanstd(log_cpm, axis=0)
    z = (log_cpm - np.nanmean(log_cpm, axis=0)) / np.where(std > 0, std, np.nan)
    for cluster, genes in MEMBERS.items():
        member_z = z[:, [gene in genes for gene in GENE_COLUMNS.values()]]
        means = {
            s[:3]: np.nanmean(row)
            for s, row in zip(samples, member_z)
            if np.isfinite(row).any()
        }
        if means:
            yield (cluster,), (
                reference_t_score(*split_by_arm(means)),
                *map(len, split_by_arm(means)),
            )


def batch_adjusted_effects():
    for cluster, genes in MEMBERS.items():
        row_scores = scores(ARM_SAMPLES, genes, lambda s: (s.row_id, s.batch, s.code))
        batches = {batch for _, batch, _ in row_scores}
        design = np.array(
            [
                [code != "1", *(b == batch for b in batches)]
                for _, batch, code in row_scores
            ]
        )
        if row_scores and np.linalg.matrix_rank(design := design.astype(float)) > len(
            batches
        ):
            coefs, (rss,), *_ = np.linalg.lstsq(design, list(row_scores.values()))
            covariance = (
                rss
                / (len(row_scores) - len(batches) - 1)
                * np.linalg.inv(design.T @ design)
            )
            yield (cluster,), (
                len(row_scores),
                len(batches),
                coefs[0],
                math.sqrt(covariance[0, 0]),
            )


def cluster_enrichment_scores():
    ranking = plain.gene_t_scores()
    for cluster, genes in MEMBERS.items():
        hits = ranking.keys() & genes
        total_weight = sum(abs(ranking[gene]) for gene in hits)
        if len(hits) < len(ranking) and total_weight > 1e-9:
            miss_step = -1 / (len(ranking) - len(hits))
            steps = (
                abs(t) / total_weight if gene in hits else miss_step
                for gene, t in ranking.items()
            )
            running_sum = np.cumsum([0, *steps])
            yield (cluster,), (len(hits), running_sum.max(), running_sum.min())


def median_polish():
    samples = [
        sample for sample in SAMPLES if np.isfinite(to_value_matrix([sample])).any()
    ]
    residuals = np.log2(1 + to_value_matrix(samples))
    effects = [0, 0]
    for axis in (0, 1) * 3:
        medians = np.nanmedian(residuals, axis=axis, keepdims=True)
        residuals, effects[axis] = residuals - medians, effects[axis] + medians.ravel()
    yield from (
        (("gene", pos), (effect,)) for pos, effect in zip(GENE_COLUMNS, effects[0])
    )
    yield from (
        (("row", sample.row_id), (effect,))
        for sample, effect in zip(samples, effects[1])
    )


def propagate_gene_signal():
    links = defaultdict(Counter)
    for a, b, weight in TABLES["gene_links"]:
        if None not in (a, b, weight) and a != b and weight > 0:
            links[a][b] += weight
            links[b][a] += weight
    heat = initial_heat = {
        gene: max(plain.gene_t_scores().get(gene, 0), 0) for gene in links
    }
    for _ in range(10):
        heat_per_weight = {gene: heat[gene] / links[gene].total() for gene in links}
        inflow = {
            v: sum(heat_per_weight[u] * weight for u, weight in links[v].items())
            for v in links
        }
        heat = {gene: (initial_heat[gene] + inflow[gene]) / 2 for gene in links}
    yield from (((gene,), (value,)) for gene, value in heat.items())


def nonredundant_top_clusters():
    t_scores = {
        name: reference_t_score(*split_by_arm(scores(SAMPLES, genes)))
        for name, genes in MEMBERS.items()
    }
    selected = {}
    for cluster, t in plain.rank_t_scores(t_scores).items():
        genes = MEASURED_GENES.intersection(MEMBERS[cluster])
        covering = (
            name
            for name, members in selected.items()
            if 2 * len(members & genes) >= len(genes)
        )
        covered_by = next(covering, None)
        if covered_by is None:
            selected[cluster] = genes
        yield (cluster,), (t, covered_by is None, covered_by)


def genes_left_out():
    for cluster, genes in MEMBERS.items():
        measured = MEASURED_GENES.intersection(genes)
        baseline = scores(SAMPLES, genes)
        for gene in measured if len(measured) > 1 else ():
            without_gene = dict.fromkeys(baseline, 0) | scores(
                SAMPLES, [g for g in genes if g != gene]
            )
            yield (cluster, gene), (
                reference_t_score(*split_by_arm(baseline)),
                reference_t_score(*split_by_arm(without_gene)),
            )


def merge_lab_files():
    cells = defaultdict(list)
    for file_name, samples in plain.samples_by_lab_file().items():
        for sample in samples:
            for pos, (gene, value) in sample.cells.items():
                cells[sample.patient, gene].append(
                    (sample.row_id, pos, value, file_name)
                )
    for key, candidates in cells.items():
        latest = max(
            (cell for cell in candidates if cell[2] is not None), default=[None] * 4
        )
        yield key, (*latest[2:], len(candidates), len({cell[3] for cell in candidates}))


def lab_meta_analysis():
    for cluster, genes in plain.released_members().items():
        file_arms, effects = [
            split_by_arm(scores(samples, genes))
            for samples in plain.samples_by_lab_file().values()
        ], []
        for a, b in (arms for arms in file_arms if min(map(len, arms)) >= 2):
            n = len(a) + len(b)
            if (
                pooled_std := math.sqrt((len(a) * a.var() + len(b) * b.var()) / (n - 2))
            ) > 1e-6:
                g = (1 - 3 / (4 * n - 9)) * (a.mean() - b.mean()) / pooled_std
                effects.append((g, 1 / len(a) + 1 / len(b) + g * g / (2 * n)))
        if effects:
            (g, v), k = np.array(effects).T, len(effects)
            q = ((g - np.average(g, weights=1 / v)) ** 2 / v).sum()
            tau_squared = (
                max((q - k + 1) / (sum(1 / v) - sum(v**-2) / sum(1 / v)), 0)
                if k > 1
                else 0
            )
            weights = 1 / (v + tau_squared)
            yield (cluster,), (
                k,
                np.average(g, weights=weights),
                weights.sum() ** -0.5,
                q,
                tau_squared,
            )
        elif any(len(arm) for arms in file_arms for arm in arms):
            yield (cluster,), (0, None, None, None, None)


def fit_cox_model(values, days, events):
    """Return the Cox coefficient, fitted by bisection, and its standard error."""
    z = (values - values.mean()) / (values.std() or 1)

    def compute_derivatives(beta):
        gradient = information = 0
        for event_z, at_risk in (
            (z[i], z[days >= days[i]]) for i in np.flatnonzero(events)
        ):
            weights = np.exp(beta * at_risk - (beta * at_risk).max())
            mean = np.average(at_risk, weights=weights)
            gradient += event_z - mean
            information += np.average((at_risk - mean) ** 2, weights=weights)
        return gradient, information

    low, high = -1e9, 1e9
    if compute_derivatives(low)[0] < 1e-12 or compute_derivatives(high)[0] > -1e-12:
        return None, None
    for _ in range(90):
        mid = (low + high) / 2
        low, high = (mid, high) if compute_derivatives(mid)[0] > 0 else (low, mid)
    return low, compute_derivatives(low)[1] ** -0.5


def hazard_ratios():
    outcomes = {}
    for baseline in {sample.patient: sample for sample in reversed(SAMPLES)}.values():
        visits = [
            (visited_at, code in "45")
            for _, patient, code, visited_at in TABLES["diagnosis_updates"]
            if patient == baseline.patient and code in plain.STAGE_BY_CODE
            if visited_at and baseline.measured_at and visited_at > baseline.measured_at
        ]
        if visits and baseline.code in ("1", "2", "3"):
            end, event = min(
                (visit for visit in visits if visit[1]), default=max(visits)
            )
            outcomes[baseline.row_id] = (
                end.date() - baseline.measured_at.date()
            ).days, event
    with_follow_up = [sample for sample in SAMPLES if sample.row_id in outcomes]
    for cluster, genes in MEMBERS.items():
        if row_scores := scores(with_follow_up, genes, lambda sample: sample.row_id):
            values, days, events = np.array(
                [(v, *outcomes[row_id]) for row_id, v in row_scores.items()]
            ).T
            yield (cluster,), (
                len(row_scores),
                events.sum(),
                *fit_cox_model(values, days, events),
            )


EXPECTED = {
    "transposed_corners": transposed_corners,
    "cluster_anova": cluster_anova,
    "clipped_t_scores": clipped_t_scores,
    "normalized_t_scores": normalized_t_scores,
    "batch_adjusted_effects": batch_adjusted_effects,
    "cluster_enrichment_scores": cluster_enrichment_scores,
    "median_polish": median_polish,
    "propagate_gene_signal": propagate_gene_signal,
    "nonredundant_top_clusters": nonredundant_top_clusters,
    "leave_one_gene_out": genes_left_out,
    "merge_lab_files": merge_lab_files,
    "lab_meta_analysis": lab_meta_analysis,
    "cluster_hazard_ratios": hazard_ratios,
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    jobs = find_jobs()
    yield from submit_parametrized_checks(
        request, lambda name: jobs[name](spark, awkward_dir).collect()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_reference_implementation(request, results, name):
    assert_keyed_rows(results[request.node.nodeid].result(), dict(EXPECTED[name]()))


@pytest.mark.parametrize("inline_pairs", [0, 100])
def test_leaving_out_dominant_gene_preserves_precision(
    spark, tmp_path, monkeypatch, inline_pairs
):
    monkeypatch.setattr("cohortlens.operators.scoring.MAX_INLINE_PAIRS", inline_pairs)
    values = np.array(
        [[1e12, 0, 0, 3, 0, 1, 0], [0.005, 0.007, 0.009, 0.003, 0.001, 0.002, 0.003]]
    )
    data_dir = write_study(
        tmp_path,
        expression_rows=[
            (i, f"P{i}", "4" if i < 4 else "1", 1, None, list(map(str, cells)))
            for i, cells in enumerate(values.T)
        ],
        gene_columns=[(2, "huge"), (3, "tiny")],
        gene_clusters=[("c", None, None, None, "huge;tiny")],
    )
    assert collect_sorted_tuples(
        leave_one_gene_out(spark, data_dir), "gene_id", "t_without"
    ) == [
        (gene, pytest.approx(reference_t_score(remaining[:4], remaining[4:]), rel=1e-9))
        for gene, remaining in zip(("huge", "tiny"), values[::-1])
    ]


def test_hazard_ratios_handle_ties_outliers_and_monotone_likelihood(spark, tmp_path):
    rng = np.random.default_rng(0)
    risk = rng.normal(size=80)
    days = np.ceil(rng.exponential(8 * np.exp(-risk)))
    events = rng.random(80) < 0.7
    genes = {
        "real": risk,
        "spiked": np.where(days == days.max(), -1e4, risk),
        "clock": -days,
    }
    genes = {name: values.round(3) for name, values in genes.items()} | {
        "flat": np.ones(80)
    }
    data_dir = write_study(
        tmp_path,
        expression_rows=[
            (i, f"P{i}", "2", 1, START, [str(values[i]) for values in genes.values()])
            for i in range(80)
        ],
        gene_columns=enumerate(genes, 2),
        gene_clusters=[(gene, None, None, None, gene) for gene in genes],
        diagnosis_updates=[
            (i, f"P{i}", "4" if events[i] else "2", START + timedelta(days[i]))
            for i in range(80)
        ],
    )
    fits = {row[0]: row[3:] for row in cluster_hazard_ratios(spark, data_dir).collect()}
    assert fits == {
        gene: pytest.approx(fit_cox_model(values, days, events))
        for gene, values in genes.items()
    }
    assert fits["clock"] == fits["flat"] == (None, None)
