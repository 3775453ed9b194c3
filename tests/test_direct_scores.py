"""Check scores and statistics against Python reference implementations independent of the SQL."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest

from cohortlens.cli import find_jobs
from tests import plain_study as plain
from tests.awkward_study import GENE_COLUMNS
from tests.plain_study import (
    ARM_BY_CODE,
    ARM_SAMPLES,
    MEMBERS,
    SAMPLES,
    TABLES,
    split_by_arm,
    scores,
    reference_t_score,
)
from tests.support import assert_keyed_rows, submit_parametrized_checks


def cluster_scores_by_arm(samples, key=plain.subject):
    """Return the case and control scores per cluster, omitting clusters with neither."""
    arms_by_cluster = {
        cluster: split_by_arm(scores(samples, genes, key))
        for cluster, genes in MEMBERS.items()
    }
    return {
        cluster: arms
        for cluster, arms in arms_by_cluster.items()
        if sum(map(len, arms))
    }


def make_arm_key(is_case):
    """Return a subject key function that assigns the arm using the ``is_case`` predicate."""
    return lambda sample: (*plain.subject(sample), "4" if is_case(sample) else "1")


def contrast(arms):
    return reference_t_score(*arms), *map(len, arms)


def enumerate_by_rank(arms_by_cluster):
    ranked = plain.rank_t_scores(
        {cluster: reference_t_score(*arms) for cluster, arms in arms_by_cluster.items()}
    )
    return enumerate([*ranked, *sorted(arms_by_cluster.keys() - ranked.keys())], 1)


def addends_by_subject(samples, genes):
    """Return the cell values summed into each subject's score, with None for missing values."""
    addends = defaultdict(list)
    for sample in samples:
        for gene, value in sample.cells.values():
            if gene in genes:
                addends[plain.subject(sample)] += [value] * genes.count(gene)
    return addends


def cluster_scores():
    for cluster, genes in MEMBERS.items():
        for subject, cells in addends_by_subject(SAMPLES, genes).items():
            yield (cluster, *subject), (
                sum(filter(None, cells)),
                len(cells),
                cells.count(None),
            )


def ranking_stage_counts():
    joined = [addends_by_subject(ARM_SAMPLES, genes) for genes in MEMBERS.values()]
    yield ("members",), (sum(map(len, MEMBERS.values())),)
    yield ("rows",), (len(SAMPLES),)
    yield ("cells",), (sum(len(sample.cells) for sample in SAMPLES),)
    yield ("arm_cells",), (sum(len(sample.cells) for sample in ARM_SAMPLES),)
    yield ("joined",), (
        sum(len(cells) for addends in joined for cells in addends.values()),
    )
    yield ("scores",), (sum(map(len, joined)),)
    yield ("clusters",), (sum(map(bool, joined)),)


def cohort_moments():
    groups = defaultdict(list)
    for cluster, genes in MEMBERS.items():
        for (_, code), score in scores(SAMPLES, genes).items():
            groups[cluster, plain.STAGE_BY_CODE.get(code, "other")].append(score)
    return {
        key: (len(values), sum(values), np.square(values).sum())
        for key, values in groups.items()
    }


def describe_complete_scores():
    for cluster, genes in MEMBERS.items():
        columns = [
            pos
            for member in genes
            for pos, gene in GENE_COLUMNS.items()
            if gene == member
        ]
        for arm in ("case", "control") if columns else ():
            rows = (
                plain.numbers(sample)
                for sample in ARM_SAMPLES
                if ARM_BY_CODE[sample.code] == arm
            )
            sums = [
                sum(map(row.get, columns)) for row in rows if row.keys() >= set(columns)
            ]
            means = (np.mean(sums), np.square(sums).mean()) if sums else (None, None)
            yield (cluster, arm), (len(sums), *means)


def panel_row_sums():
    panel = [str(gene) for gene in range(101, 125)]
    for cluster, members in MEMBERS.items():
        if (genes := list(filter(None, members))) and set(genes) <= set(panel):
            for row_id, _, _, *values in TABLES["gene_panel"]:
                addends = [values[panel.index(gene)] for gene in genes]
                all_finite = None not in addends and all(map(math.isfinite, addends))
                yield (cluster, row_id), (
                    (sum(addends), sum(addends) ** 2) if all_finite else (None, None)
                )


def rank_based_cluster_scores():
    for sample in SAMPLES:
        row = plain.numbers(sample)
        values = np.array(list(row.values()))
        ranks = {
            pos: (values < x).sum() + ((values == x).sum() + 1) / 2
            for pos, x in row.items()
        }
        for cluster, genes in MEMBERS.items():
            if member_ranks := [
                rank for pos, rank in ranks.items() if GENE_COLUMNS[pos] in genes
            ]:
                yield (cluster, sample.row_id), (
                    len(member_ranks),
                    np.mean(member_ranks) / len(row),
                )


def patient_extreme_clusters():
    z_scores = defaultdict(dict)
    for cluster, genes in MEMBERS.items():
        subject_scores = scores(SAMPLES, genes)
        _, controls = split_by_arm(subject_scores)
        for subject, score in subject_scores.items() if len(set(controls)) > 1 else ():
            z_scores[subject][cluster] = (score - controls.mean()) / controls.std()
    for subject, z_by_cluster in z_scores.items():
        ranked = plain.rank_t_scores(
            {cluster: abs(z) for cluster, z in z_by_cluster.items()}
        )
        for rank, cluster in zip((1, 2, 3), ranked):
            yield (*subject, rank), (cluster, z_by_cluster[cluster])


def deny_list_t_scores():
    samples = [sample for sample in SAMPLES if sample.code not in ("NA", "2", "3", "6")]
    unknown = [sample for sample in samples if sample.code not in ARM_BY_CODE]
    for cluster, arms in cluster_scores_by_arm(
        samples, make_arm_key(lambda sample: sample.code != "1")
    ).items():
        yield (cluster,), (*contrast(arms), len(scores(unknown, MEMBERS[cluster])))


def cohort_pair_t_scores():
    stage_scores = defaultdict(lambda: defaultdict(list))
    for cluster, genes in MEMBERS.items():
        for (_, code), score in scores(SAMPLES, genes).items():
            if code in plain.STAGE_BY_CODE:
                stage_scores[cluster][plain.STAGE_BY_CODE[code]].append(score)
    for pair in (("ad", "nci"), ("mci", "nci"), ("ad", "mci")):
        arms_by_cluster = {
            name: [np.array(by_stage[cohort]) for cohort in pair]
            for name, by_stage in stage_scores.items()
        }
        for rank, cluster in enumerate_by_rank(arms_by_cluster):
            yield ("_".join(pair), cluster), (rank, *contrast(arms_by_cluster[cluster]))


def top_clusters_per_batch():
    for batch in {sample.batch for sample in SAMPLES}:
        arms_by_cluster = cluster_scores_by_arm(
            [sample for sample in SAMPLES if sample.batch == batch]
        )
        t_scores = {
            cluster: reference_t_score(*arms)
            for cluster, arms in arms_by_cluster.items()
            if min(map(len, arms)) >= 3
        }
        for rank, cluster in zip(range(1, 6), plain.rank_t_scores(t_scores)):
            yield (batch, rank), (cluster, *contrast(arms_by_cluster[cluster]))


def missing_policy_comparison():
    for cluster, arms in cluster_scores_by_arm(SAMPLES).items():
        addends = addends_by_subject(SAMPLES, MEMBERS[cluster])
        complete = split_by_arm(
            {
                subject: sum(cells)
                for subject, cells in addends.items()
                if None not in cells
            }
        )
        n_dropped = (len(before) - len(after) for before, after in zip(arms, complete))
        yield (cluster,), (
            reference_t_score(*arms),
            reference_t_score(*complete),
            *n_dropped,
        )


def converter_t_scores():
    stages = defaultdict(set)
    for _, patient, code, _ in TABLES["diagnosis_updates"]:
        if code in plain.STAGE_BY_CODE:
            stages[patient].add(plain.STAGE_BY_CODE[code])
    with_follow_up = [
        s for s in SAMPLES if s.code in ("2", "3") and s.patient in stages
    ]
    arms_by_cluster = cluster_scores_by_arm(
        with_follow_up, make_arm_key(lambda sample: "ad" in stages[sample.patient])
    )
    return {(cluster,): contrast(arms) for cluster, arms in arms_by_cluster.items()}


def t_scores_after_rediagnosis():
    min_timestamp = datetime.min.replace(tzinfo=timezone.utc)
    updates = sorted(
        TABLES["diagnosis_updates"], key=lambda row: (row[3] or min_timestamp, row[0])
    )
    latest_codes = {
        patient: code for _, patient, code, _ in updates if code is not None
    }
    before = cluster_scores_by_arm(SAMPLES)
    after = cluster_scores_by_arm(
        [s._replace(code=latest_codes.get(s.patient, s.code)) for s in SAMPLES]
    )
    for cluster in before | after:
        old, new = (
            by_cluster.get(cluster, split_by_arm({})) for by_cluster in (before, after)
        )
        yield (cluster,), (reference_t_score(*old), *contrast(new))


def study_replication():
    studies = cluster_scores_by_arm(
        plain.parse_file_samples(TABLES["matrix_lines"])
    ), cluster_scores_by_arm(SAMPLES)
    for cluster in studies[0] | studies[1]:
        t_scores = [
            reference_t_score(*study.get(cluster, split_by_arm({})))
            for study in studies
        ]
        if None in t_scores:
            yield (cluster,), (*t_scores, None, False)
        else:
            replicated = bool(min(t_scores) >= 2 or max(t_scores) <= -2)
            yield (cluster,), (*t_scores, sum(t_scores) / math.sqrt(2), replicated)


def leave_one_batch_out():
    for cluster, genes in MEMBERS.items():
        if row_scores := scores(
            ARM_SAMPLES, genes, lambda s: (s.batch, s.row_id, s.code)
        ):
            t_scores = (
                reference_t_score(
                    *split_by_arm(
                        {
                            key: score
                            for key, score in row_scores.items()
                            if key[0] != batch
                        }
                    )
                )
                for batch in {batch for batch, *_ in row_scores}
            )
            valid_t_scores = [t for t in t_scores if t is not None]
            t_range = min(valid_t_scores, default=None), max(
                valid_t_scores, default=None
            )
            yield (cluster,), (
                reference_t_score(*split_by_arm(row_scores)),
                len(valid_t_scores),
                *t_range,
            )


def cluster_rank_sum():
    for cluster, arms in cluster_scores_by_arm(SAMPLES).items():
        cases, controls = (np.round(arm, 6) for arm in arms)
        if n_pairs := len(cases) * len(controls):
            u = (np.sign(cases[:, None] - controls) + 1).sum() / 2
            n, tie_counts = (
                len(cases) + len(controls),
                Counter([*cases, *controls]).values(),
            )
            variance = (
                n_pairs
                / 12
                * (n + 1 - sum(c**3 - c for c in tie_counts) / (n * (n - 1)))
            )
            z = (u - n_pairs / 2) / math.sqrt(variance) if len(tie_counts) > 1 else None
            yield (cluster,), (len(cases), len(controls), u, u / n_pairs, z)


def cluster_overrepresentation():
    universe = list(plain.gene_t_scores())
    n = len(universe)
    k = math.ceil(len(universe) / 10)
    for cluster, genes in MEMBERS.items():
        if size := len(set(genes) & set(universe)):
            hits = len(set(genes) & set(universe[:k]))
            tail_count = sum(
                math.comb(k, i) * math.comb(n - k, size - i)
                for i in range(hits, size + 1)
            )
            yield (cluster,), (
                size,
                hits,
                hits / size / (k / n),
                tail_count / math.comb(n, size),
            )


COMPUTATIONS = [
    cluster_scores,
    ranking_stage_counts,
    cohort_moments,
    describe_complete_scores,
    panel_row_sums,
    rank_based_cluster_scores,
    patient_extreme_clusters,
    deny_list_t_scores,
    cohort_pair_t_scores,
    top_clusters_per_batch,
    missing_policy_comparison,
    converter_t_scores,
    t_scores_after_rediagnosis,
    study_replication,
    leave_one_batch_out,
    cluster_rank_sum,
    cluster_overrepresentation,
]


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    jobs = find_jobs()
    yield from submit_parametrized_checks(
        request, lambda expected: jobs[expected.__name__](spark, awkward_dir).collect()
    )


@pytest.mark.parametrize("expected", COMPUTATIONS)
def test_job_matches_reference_implementation(request, results, expected):
    assert_keyed_rows(results[request.node.nodeid].result(), dict(expected()))
