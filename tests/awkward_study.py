"""A small study dataset full of edge cases. All data, including corrupt records, is synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.support import write_study

START = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Gene 102 has two columns, position 7 is unmapped, and one gene id is empty.
GENE_COLUMNS = {
    2: "101",
    3: "102",
    4: "zero",
    5: "flat",
    6: "102",
    8: "β",
    9: "",
    10: "9",
    11: "10",
}
GENES = [*GENE_COLUMNS.values(), "103", "104", " 101", "None", "999"]
CODES = ["1"] * 6 + ["4", "5"] * 3 + ["2", "3"] * 2 + ["6", "NA", "7", " 4", "4.0", ""]
PATIENTS = ["POOL"] * 12 + ["", " P1", "p1"] + [f"P{i}" for i in range(40)]
EDGE_CASE_CELLS = [
    *(
        "",
        "NA",
        "nan",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "<0.01",
        "1d",
        "0x1p3",
        "1_0",
        "١",
        ".",
    ),
    *(" 3.5", "12.25\t", "+2.5", ".5", "7.", "25E-2", "-0", "-1.5", "\x011"),
]
REQUEST_ARGUMENTS = [
    *(
        "1",
        "2",
        "3",
        "10",
        "100",
        " 007",
        "+4",
        "-3",
        "0",
        "-0",
        "9" * 40,
        "-" + "9" * 40,
    ),
    *("5.0", "abc", "", "١", "1 2", None),
]


class StudyGenerator:
    """Generates reproducible study tables from a random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random.random() < null_probability else value

    def moment(self) -> datetime:
        days = self.random.choice([0, 30, 31, 59, 60])
        hours = self.random.choice([0, 11, 23])
        return START + timedelta(days=days, hours=hours)

    def cell(self, gene: str | None, log_offset: float = 0) -> str:
        if gene in ("zero", "flat"):
            return "0" if gene == "zero" else "2.5"
        if self.random.random() < 0.12:
            return self.random.choice(EDGE_CASE_CELLS)
        outlier_offset = 12 if self.random.random() < 0.015 else 0
        return str(
            round(2 ** self.random.gauss(log_offset + outlier_offset + 5, 0.6)) / 4
        )

    def cells(self, genes: list) -> list[str]:
        log_offset = self.random.gauss(0, 2)
        cells = [self.cell(gene, log_offset) for gene in [*genes, None, None]]
        is_ragged = self.random.random() < 0.2
        return cells[
            : self.random.randrange(len(cells) + 1) if is_ragged else len(genes)
        ]

    def with_copies(self, rows: list) -> list:
        return rows + self.random.choices(rows, k=len(rows) // 6)

    def matrix_file(self, genes: list[str], n_rows: int) -> list[str]:
        header = ",".join(["PATIENT_ID", "DIAGNOSIS", *genes])
        lines = [header, "", "one field", "P3,4 ", "P4,DIAGNOSIS\t"]
        for _ in range(n_rows):
            fields = [
                self.random.choice(PATIENTS),
                self.random.choice(CODES),
                *self.cells(genes),
            ]
            lines.append(",".join(fields) + self.random.choice(["", "", "", " ", "\t"]))
        lines = self.with_copies(lines)
        return [header, *self.random.sample(lines, len(lines))]

    def member_list(self) -> str:
        return ";".join(
            self.random.choices(GENES, k=self.random.choice([0, 1, 2, 2, 3, 4, 7]))
        )

    def catalog(self) -> list[tuple]:
        fixed_member_lists = [
            "zero",
            "flat",
            "zero;flat",
            "101;flat",
            "101;zero",
            "10",
            "999",
            None,
        ]
        rows = [
            (f"fixed {members}", None, None, "Human", members)
            for members in fixed_member_lists
        ]
        for _ in range(36):
            name = self.maybe(
                self.random.choice(['a "long", form', "β/γ", "NA", "", " pad "])
            )
            cluster_id = self.random.choice(["", "07", *map(str, range(30))])
            rows.append(
                (cluster_id, name, None, "Human", self.maybe(self.member_list()))
            )
        return self.with_copies(rows)

    def catalog_file(self) -> list[str]:
        def format_csv_field(text: str | None) -> str:
            text = text or ""
            should_quote = "," in text or self.random.random() < 0.2
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        header = "ClusterID,name,synonyms,organism,subunits(Entrez IDs),method"
        malformed_lines = [
            "",
            "1,cut",
            '2,"open,,Human,101',
            '3,"a"b,,Human,101',
            '4,a,,Human,101,"x""',
        ]
        lines = [
            header,
            *malformed_lines,
            '5,5" disk,,Human,9;10,',
            '"","""",NA,"NA",NA',
        ]
        for row in self.catalog():
            lines.append(
                ",".join(map(format_csv_field, row))
                + self.random.choice(["", ",", ',"a, b"'])
            )
        return [header, *self.random.sample(lines, len(lines))]

    def expression_rows(self) -> list[tuple]:
        genes = [GENE_COLUMNS.get(pos) for pos in range(2, max(GENE_COLUMNS) + 1)]
        rows = [
            (
                self.random.choice(PATIENTS),
                self.maybe(self.random.choice(CODES), 0.05),
                self.random.choice([1, 1, 1, 2, 2, 3, 3, -4]),
                self.maybe(self.moment()),
                [self.maybe(cell, 0.02) for cell in self.cells(genes)],
            )
            for _ in range(90)
        ]
        return self.numbered(self.with_copies(rows))

    def readings(self) -> list[tuple]:
        rows = []
        for reading_id in range(400):
            gene = self.random.choice(["101"] * 6 + GENES)
            measured_at = self.moment()
            delay = timedelta(
                hours=self.random.choice([1, 24, 500]), microseconds=reading_id % 2
            )
            patient_id = self.random.choice(PATIENTS)
            diagnosis = self.random.choice(CODES)
            fields = patient_id, diagnosis, gene, self.cell(gene), measured_at
            rows.append((reading_id, *map(self.maybe, fields), measured_at + delay))
        return self.with_copies(rows)

    def panel_row(self) -> tuple:
        finite_values = [self.random.randrange(400) / 4 for _ in range(20)]
        values = self.random.choices(
            [*finite_values, None, math.nan, math.inf, -math.inf], k=24
        )
        return (
            self.maybe(self.random.choice(PATIENTS)),
            self.maybe(self.random.randint(1, 7)),
            *values,
        )

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        """Prepend ascending, non-contiguous ids that may be negative, then shuffle the rows."""
        ids = sorted(self.random.sample(range(-50, 1_000_000), len(rows)))
        return self.random.sample(
            [(row_id, *row) for row_id, row in zip(ids, rows)], len(rows)
        )

    def tables(self) -> dict[str, list[tuple]]:
        choice = self.random.choice
        maybe_null = self.maybe
        lab_lines = [
            (file_name, line)
            for file_name in ("a.csv", "b.csv", "")
            for line in self.matrix_file(self.random.choices(GENES, k=6), 12)
        ]
        updates = [
            (
                update_id,
                maybe_null(choice([*PATIENTS, "unknown"])),
                maybe_null(choice(CODES)),
                maybe_null(self.moment()),
            )
            for update_id in range(70)
        ]
        requests = [
            (kind, argument, START)
            for kind in ("top_k", "cluster", "?")
            for argument in REQUEST_ARGUMENTS
        ]
        links = [
            (
                maybe_null(choice(GENES)),
                maybe_null(choice(GENES)),
                maybe_null(self.random.randint(-2, 6)),
            )
            for _ in range(40)
        ]
        matrix_lines = self.matrix_file([*GENE_COLUMNS.values(), "103 "], 70)
        return {
            "matrix_lines": self.numbered([(line,) for line in matrix_lines]),
            "cluster_lines": self.numbered([(line,) for line in self.catalog_file()]),
            "lab_lines": self.numbered(lab_lines),
            "expression_rows": self.expression_rows(),
            "gene_columns": list(GENE_COLUMNS.items())[::-1],
            "gene_clusters": self.catalog(),
            "gene_panel": self.numbered([self.panel_row() for _ in range(30)]),
            "gene_readings": self.readings(),
            "diagnosis_updates": self.with_copies(updates),
            "report_requests": self.numbered(self.with_copies(requests)),
            "gene_links": self.with_copies([*links, ("far", "away", 1)]),
        }


def write(output_dir: Path, seed: int = 0) -> str:
    """Write the study tables and return their directory."""
    return write_study(output_dir, **StudyGenerator(seed).tables())
