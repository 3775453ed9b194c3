"""Check loading, catalog and quality jobs against SQL-independent reference implementations."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from cohortlens.cli import find_jobs
from cohortlens.plans.catalog.jobs import cluster_members, join_readings_to_clusters
from tests import plain_study as plain
from tests.awkward_study import GENE_COLUMNS
from tests.plain_study import (
    ARM_BY_CODE,
    ARM_SAMPLES,
    MEMBERS,
    SAMPLES,
    TABLES,
    numbers,
)
from tests.support import (
    assert_keyed_rows,
    submit_parametrized_checks,
    collect_sorted_tuples,
)

MEASURED_GENES = set(GENE_COLUMNS.values())
GENE_SETS = {cluster: set(genes) - {""} for cluster, genes in sorted(MEMBERS.items())}


def logs(sample):
    return {pos: math.log2(1 + max(value, 0)) for pos, value in numbers(sample).items()}


def pearson(pairs):
    is_defined = len(pairs) >= 3 and np.ptp(pairs, axis=0).all()
    return np.corrcoef(np.transpose(pairs))[0, 1] if is_defined else None


def column_pairs(samples, a, b):
    return [(row[a], row[b]) for row in map(logs, samples) if a in row and b in row]


def group_samples_by_patient():
    samples = defaultdict(list)
    for sample in SAMPLES:
        samples[sample.patient].append(sample)
    return samples


def load_matrix_cells():
    lines = dict(TABLES["matrix_lines"])
    for sample in plain.parse_file_samples(lines.items()):
        subject = (
            sample.patient,
            sample.code,
            plain.STAGE_BY_CODE.get(sample.code, "other"),
        )
        fields = lines[sample.row_id].split(",")
        for pos, (gene, value) in sample.cells.items():
            yield (sample.row_id, pos), (
                *subject,
                gene,
                fields[pos],
                value or 0,
                value is None,
            )


def infer_matrix_schema():
    (_, header), *body = sorted(TABLES["matrix_lines"])
    rows = [line.split(",") for _, line in body if line != header and "," in line]
    for pos, name in enumerate(header.split(",")):
        fields = [row[pos] for row in rows if pos < len(row)]
        non_null = [field for field in fields if field not in ("", "NA", "nan", "NaN")]
        data_type = "string" if None in map(plain.number, non_null) else "double"
        if non_null and all(
            re.fullmatch(r"(?a)\s*[+-]?\d{1,18}\s*", field) for field in non_null
        ):
            data_type = "bigint"
        yield (pos,), (name, data_type, len(rows) - len(non_null), len(non_null))


def load_cluster_catalog():
    for line_id, (cluster, *fields) in plain.released_entries().items():
        *labels, members = (
            None if field in ("", "NA") else field for field in fields[:4]
        )
        yield (line_id,), (
            cluster,
            *labels,
            members,
            len(re.findall("[^;]+", members or "")),
        )


def expected_lookup_row(cluster):
    n_rows = sum(row[0] == cluster for row in TABLES["gene_clusters"])
    members = ";".join(sorted(filter(None, MEMBERS[cluster]))) if n_rows else None
    return cluster, n_rows > 0, n_rows, members


def lookup_clusters():
    for request_id, kind, argument, _ in TABLES["report_requests"]:
        if kind == "cluster":
            is_integer = re.fullmatch(r"(?a)\s*[+-]?\d+\s*", argument or "")
            yield (request_id,), expected_lookup_row(
                str(int(argument)) if is_integer else None
            )


def lookup_sets():
    for line_id, (cluster, *_) in plain.released_entries().items():
        yield (line_id,), expected_lookup_row(cluster)


def split_header():
    (_, header), *body = sorted(TABLES["matrix_lines"])
    for line_id, line in body:
        if line != header:
            yield (line_id,), (line.count(",") + 1, header.count(",") + 1)


def select_cohort():
    for sample in SAMPLES:
        if ARM_BY_CODE.get(sample.code) == "case":
            yield (sample.row_id,), plain.subject(sample)


def label_cohorts():
    for sample in SAMPLES:
        yield (sample.row_id,), (
            *plain.subject(sample),
            plain.STAGE_BY_CODE.get(sample.code, "other"),
        )


def row_sum():
    for row_id, _, _, *values in TABLES["gene_panel"]:
        all_finite = all(value is not None and math.isfinite(value) for value in values)
        yield (row_id,), (sum(values), sum(values) ** 2) if all_finite else (None, None)


def validate_matrix_lines():
    (_, header), *body = sorted(TABLES["matrix_lines"])
    n_columns = len(header.split(","))
    seen_lines = set()
    codes_by_patient = defaultdict(set)
    for line_id, line in body:
        if line == header or "," not in line:
            yield (line_id, "header_copy" if line == header else "no_fields"), (1,)
            continue
        patient, code, *_ = fields = line.split(",")
        non_numeric = [
            cell for cell in fields[2:n_columns] if plain.number(cell) is None
        ]
        problems = {
            "short": n_columns - len(fields),
            "long": len(fields) - n_columns,
            "empty_patient": not patient,
            "unknown_diagnosis": code not in {*"123456", "NA"},
            "repeated_line": line in seen_lines,
            "repeated_patient": bool(codes_by_patient[patient]),
            "conflicting_diagnosis": bool(codes_by_patient[patient] - {code}),
            "bad_cells": sum(cell not in ("", "NA") for cell in non_numeric),
        }
        yield from (
            ((line_id, name), (int(n),)) for name, n in problems.items() if n > 0
        )
        seen_lines.add(line)
        codes_by_patient[patient].add(code)


def unpivot_panel():
    for row_id, patient, code, *values in TABLES["gene_panel"]:
        subject = patient, str(code or "NA")
        for gene, value in enumerate(values, 101):
            is_missing = value is None or not math.isfinite(value)
            yield (row_id, str(gene)), (
                *subject,
                0 if is_missing else value,
                is_missing,
            )


def cluster_coverage():
    for cluster, genes in GENE_SETS.items():
        n_members = sum(map(bool, MEMBERS[cluster]))
        n_measured = len(genes & MEASURED_GENES)
        n_padded = sum(
            gene.strip(" ") in MEASURED_GENES for gene in genes - MEASURED_GENES
        )
        coverage = n_measured / len(genes) if genes else None
        yield (cluster,), (n_members, len(genes), n_measured, n_padded, coverage)


def cluster_overlaps():
    for (a, left), (b, right) in combinations(GENE_SETS.items(), 2):
        if 2 * len(left & right) >= len(left | right) > 0:
            yield (a, b), (len(left & right), len(left & right) / len(left | right))


def cluster_families():
    families = {cluster: {cluster} for cluster in MEMBERS}
    for (a, b), _ in cluster_overlaps():
        merged = families[a] | families[b]
        families.update(dict.fromkeys(merged, merged))
    return {
        (cluster,): (min(family), len(family)) for cluster, family in families.items()
    }


def gene_correlations():
    for a, b in combinations(sorted(GENE_COLUMNS), 2):
        pairs = column_pairs(SAMPLES, a, b)
        if abs(round(pearson(pairs) or 0, 6)) >= 0.5:
            yield (a, b), (GENE_COLUMNS[a], GENE_COLUMNS[b], len(pairs), pearson(pairs))


def cluster_coherence():
    for arm in ("case", "control"):
        samples = [sample for sample in ARM_SAMPLES if ARM_BY_CODE[sample.code] == arm]
        for cluster, genes in MEMBERS.items():
            columns = [pos for pos, gene in GENE_COLUMNS.items() if gene in genes]
            correlations = (
                pearson(column_pairs(samples, *pair))
                for pair in combinations(columns, 2)
            )
            if non_null := [r for r in correlations if r is not None]:
                yield (cluster, arm), (len(non_null), np.mean(non_null), min(non_null))


def gene_quality_profile():
    for pos, gene in GENE_COLUMNS.items():
        cells = [sample.cells[pos][1] for sample in SAMPLES if pos in sample.cells]
        values = [cell for cell in cells if cell is not None]
        counts = (
            len(values),
            cells.count(None),
            len(SAMPLES) - len(cells),
            values.count(0),
        )
        summary = (agg_fn(values) for agg_fn in (min, np.median, max, np.mean, np.std))
        yield (pos,), (gene, *counts, *summary)


def row_quality_outliers():
    rows = {sample.row_id: list(logs(sample).values()) for sample in SAMPLES}
    row_means = {row_id: np.mean(values) for row_id, values in rows.items() if values}
    median = np.median(list(row_means.values()))
    scaled_mad = 1.4826 * np.median([abs(mean - median) for mean in row_means.values()])
    for row_id, values in rows.items():
        z = (row_means[row_id] - median) / scaled_mad if values else None
        is_sparse = len(values) < 0.9 * len(GENE_COLUMNS)
        status = "sparse" if is_sparse else "outlier" if abs(z) > 3.5 else "ok"
        yield (row_id,), (len(values), row_means.get(row_id), z, status)


def repeated_patients():
    raw_cells = {
        row_id: tuple(cells) for row_id, *_, cells in TABLES["expression_rows"]
    }
    for patient, samples in group_samples_by_patient().items():
        if len(samples) > 1:
            attributes = zip(
                *(
                    (raw_cells[sample.row_id], sample.code, sample.batch)
                    for sample in samples
                )
            )
            distinct_counts = (len(set(values)) for values in attributes)
            in_both_arms = {ARM_BY_CODE.get(sample.code) for sample in samples} >= {
                "case",
                "control",
            }
            yield (patient,), (
                len(samples),
                *distinct_counts,
                samples[0].row_id,
                in_both_arms,
            )


def replicate_concordance():
    for patient, samples in group_samples_by_patient().items():
        for previous, current in pairwise(samples):
            old, new = logs(previous), logs(current)
            pairs = [(old[pos], new[pos]) for pos in old.keys() & new.keys()]
            mean_abs_diff = np.mean([abs(a - b) for a, b in pairs]) if pairs else None
            yield (current.row_id,), (
                patient,
                previous.row_id,
                len(pairs),
                pearson(pairs),
                mean_abs_diff,
            )


def quantile_normalize():
    rows = {sample.row_id: row for sample in SAMPLES if (row := numbers(sample))}
    matrix = np.array(
        [[row.get(pos, 0) for pos in GENE_COLUMNS] for row in rows.values()]
    )
    targets = np.sort(matrix).mean(axis=0)
    for row_id, values in zip(rows, matrix):
        for pos, value in zip(GENE_COLUMNS, values):
            yield (row_id, pos), (targets[np.sort(values) == value].mean(),)


COMPUTATIONS = [
    load_matrix_cells,
    infer_matrix_schema,
    load_cluster_catalog,
    lookup_clusters,
    lookup_sets,
    split_header,
    select_cohort,
    label_cohorts,
    row_sum,
    validate_matrix_lines,
    unpivot_panel,
    cluster_coverage,
    cluster_overlaps,
    cluster_families,
    gene_correlations,
    cluster_coherence,
    gene_quality_profile,
    row_quality_outliers,
    repeated_patients,
    replicate_concordance,
    quantile_normalize,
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


def test_member_lists_explode_to_one_row_per_entry(spark, awkward_dir):
    expected = Counter(
        (cluster, position, gene)
        for cluster, *_, members in TABLES["gene_clusters"]
        for position, gene in enumerate((members or "").split(";"), 1)
    )
    assert (
        Counter(collect_sorted_tuples(cluster_members(spark, awkward_dir))) == expected
    )


def test_distinct_readings_join_once_per_matching_member_entry(spark, awkward_dir):
    expected = Counter(
        (cluster, reading_id, patient, code, gene, plain.number(cell) or 0)
        for reading_id, patient, code, gene, cell, *_ in set(TABLES["gene_readings"])
        for cluster, genes in MEMBERS.items()
        for member in genes
        if code in ARM_BY_CODE and member == gene
    )
    assert (
        Counter(collect_sorted_tuples(join_readings_to_clusters(spark, awkward_dir)))
        == expected
    )
