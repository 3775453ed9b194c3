"""Pure-Python reference for the edge-case study, independent of the production code and SQL."""

import csv
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

import numpy as np

from tests.awkward_study import GENE_COLUMNS, StudyGenerator

TABLES = StudyGenerator(seed=0).tables()
ARM_BY_CODE = {"1": "control", "4": "case", "5": "case"}
STAGE_BY_CODE = {"1": "nci", "2": "mci", "3": "mci", "4": "ad", "5": "ad"}


class Sample(NamedTuple):
    """An expression matrix row; ``cells`` maps each cell's position to (gene, value or None)."""

    row_id: int
    patient: str
    code: str | None
    cells: dict[int, tuple[str, float | None]]
    batch: int | None = None
    measured_at: datetime | None = None


def number(cell: str | None) -> float | None:
    """Parse a cell as a finite decimal number, returning None if it is missing or invalid."""
    text = (cell or "").strip(" \t\n\r\f\v")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


def _parse_cells(genes: dict[int, str], fields: Sequence) -> dict:
    return {
        pos: (genes[pos], number(cell))
        for pos, cell in enumerate(fields, 2)
        if pos in genes
    }


SAMPLES = sorted(
    Sample(row_id, patient, code, _parse_cells(GENE_COLUMNS, cells), batch, measured_at)
    for row_id, patient, code, batch, measured_at, cells in TABLES["expression_rows"]
)
ARM_SAMPLES = [sample for sample in SAMPLES if sample.code in ARM_BY_CODE]


def parse_file_samples(lines: Iterable[tuple[int, str]]) -> list[Sample]:
    """Parse samples from a matrix file's ``(line_id, line)`` pairs, skipping non-data lines."""
    (_, header), *body = sorted(lines)
    genes = dict(enumerate(header.split(",")[2:], 2))
    rows = (
        (line_id, line.split(","))
        for line_id, line in body
        if line != header and "," in line
    )
    return [
        Sample(line_id, *fields[:2], _parse_cells(genes, fields[2:]))
        for line_id, fields in rows
    ]


def samples_by_lab_file() -> dict[str, list[Sample]]:
    """Return the parsed samples of each lab file, keyed by file name."""
    file_names = {name for _, name, _ in TABLES["lab_lines"]}
    return {
        name: parse_file_samples(
            (line_id, line)
            for line_id, source_file, line in TABLES["lab_lines"]
            if source_file == name
        )
        for name in file_names
    }


def _group_members_by_cluster(entries: Iterable[Sequence]) -> dict[str, list[str]]:
    members = defaultdict(list)
    for entry in entries:
        members[entry[0]] += (entry[4] or "").split(";")
    return dict(members)


MEMBERS = _group_members_by_cluster(TABLES["gene_clusters"])


def released_entries() -> dict[int, list[str]]:
    """Parse the catalogue CSV into fields by line ID, skipping headers and malformed lines."""
    (_, header), *body = sorted(TABLES["cluster_lines"])
    entries = {}
    for line_id, line in body:
        try:
            (fields,) = csv.reader([line], strict=True)
        except csv.Error:
            continue
        if line != header and len(fields) >= 5:
            entries[line_id] = fields
    return entries


def released_members() -> dict[str, list[str]]:
    """Return the member genes of each cluster in the catalogue file."""
    return _group_members_by_cluster(released_entries().values())


def numbers(sample: Sample) -> dict[int, float]:
    """Return the sample's numeric values, keyed by column position."""
    return {pos: value for pos, (_, value) in sample.cells.items() if value is not None}


def subject(sample: Sample) -> tuple:
    """Return the ``(patient, code)`` grouping key used to aggregate scores."""
    return sample.patient, sample.code


def scores(
    samples: Iterable[Sample], genes: Sequence[str], key: Callable = subject
) -> dict:
    """Sum the values of ``genes`` grouped by ``key``, omitting groups with no matching cells."""
    totals = defaultdict(float)
    for sample in samples:
        for gene, value in sample.cells.values():
            if gene in genes:
                totals[key(sample)] += genes.count(gene) * (value or 0)
    return dict(totals)


def split_by_arm(values: dict[tuple, float]) -> list[np.ndarray]:
    """Split values into case and control arrays using the code at the end of each key."""
    return [
        np.array(
            [
                value
                for (*_, code), value in values.items()
                if ARM_BY_CODE.get(code) == arm
            ]
        )
        for arm in ("case", "control")
    ]


def reference_t_score(cases: np.ndarray, controls: np.ndarray) -> float | None:
    """Return the unpooled t-score using population variances, or None if it is undefined."""
    if not len(cases) or not len(controls) or np.ptp(cases) + np.ptp(controls) == 0:
        return None
    standard_error = math.sqrt(
        cases.var() / len(cases) + controls.var() / len(controls)
    )
    return (cases.mean() - controls.mean()) / standard_error


def gene_t_scores() -> dict[str, float]:
    """Return each gene's t-score in descending order, omitting undefined scores."""
    values_by_gene = defaultdict(dict)
    for sample in ARM_SAMPLES:
        for pos, (gene, value) in sample.cells.items():
            if value is not None:
                values_by_gene[gene][sample.row_id, pos, sample.code] = value
    return rank_t_scores(
        {
            gene: reference_t_score(*split_by_arm(values))
            for gene, values in values_by_gene.items()
        }
    )


def rank_t_scores(t_scores: dict[str, float | None]) -> dict[str, float]:
    """Drop undefined t-scores and sort the rest in descending order, breaking ties by name."""
    valid_scores = [(name, t) for name, t in t_scores.items() if t is not None]
    return dict(sorted(valid_scores, key=lambda pair: (-round(pair[1], 6), pair[0])))
