"""Line-level data quality checks for matrix files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.cells import number
from cohortlens.functions.codes import KNOWN_CODES
from cohortlens.operators.joins import Lookup
from cohortlens.operators.matrix import FIRST_GENE_POS
from cohortlens.operators.ordering import top_n_per_group
from cohortlens.workspace import checkpoint, run_concurrently

# Accepted markers for a missing value.
BLANK_CELLS = ("NA", "")


def _summarize_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """Summarize each line in a few columns, so that comparing lines never shuffles their cells."""
    width = (header or "").count(",") + 1

    def is_invalid(cell: Column) -> Column:
        return number(cell).isNull() & ~cell.isin(*BLANK_CELLS)

    cells = F.slice("fields", FIRST_GENE_POS + 1, max(width - FIRST_GENE_POS, 0))
    return lines.withColumn("fields", F.split("line", ",")).select(
        "line_id",
        F.sha2("line", 256).alias("digest"),
        (F.col("line") == F.lit(header)).alias("is_header"),
        F.get("fields", 0).alias("patient_id"),
        F.get("fields", 1).alias("diagnosis"),
        (F.size("fields") - width).alias("surplus"),
        F.size(F.filter(cells, is_invalid)).alias("n_bad"),
    )


def _find_duplicate_patients(data_lines: DataFrame) -> DataFrame:
    """Return each duplicated patient's first line and first line with a conflicting diagnosis."""
    subjects = data_lines.groupBy("patient_id", "diagnosis").agg(
        F.min("line_id").alias("line_id"), F.count("*").alias("n")
    )
    first_two_diagnoses = top_n_per_group(
        subjects, ["patient_id"], 2, ["line_id"], "nth"
    )
    patients = first_two_diagnoses.groupBy("patient_id").agg(
        F.min("line_id").alias("first_of_patient"),
        F.max(F.when(F.col("nth") == 2, F.col("line_id"))).alias("first_conflict"),
        F.sum("n").alias("n"),
    )
    return patients.where(F.col("n") > 1).drop("n")


def find_line_problems(lines: DataFrame, header: str | None) -> DataFrame:
    """Return ``line_id``, ``problem`` and ``amount`` for each failed check on each line.

    ``amount`` is the number of missing or extra fields or unparseable cells, and otherwise 1.
    """
    summaries = checkpoint(_summarize_lines(lines, header))
    is_header = F.col("is_header")
    line_id = F.col("line_id")
    is_data = ~is_header & F.col("diagnosis").isNotNull()
    digest_counts = summaries.groupBy("digest").agg(
        F.min("line_id").alias("first_copy"), F.count("*").alias("n")
    )
    duplicate_lines, duplicate_patients = run_concurrently(
        lines.sparkSession,
        lambda: Lookup(digest_counts.where(F.col("n") > 1).drop("n")),
        lambda: Lookup(_find_duplicate_patients(summaries.where(is_data))),
    )
    joined = duplicate_lines.join(
        summaries, ["digest"], spread_by=["line_id"], how="left"
    )
    joined = duplicate_patients.join(
        joined, ["patient_id"], spread_by=["line_id"], how="left"
    )

    data_line_checks = {
        "short": -F.col("surplus"),
        "long": F.col("surplus"),
        "empty_patient": F.col("patient_id") == "",
        "unknown_diagnosis": ~F.col("diagnosis").isin(*KNOWN_CODES),
        "repeated_line": line_id > F.col("first_copy"),
        "repeated_patient": line_id > F.col("first_of_patient"),
        "conflicting_diagnosis": line_id >= F.col("first_conflict"),
        "bad_cells": F.col("n_bad"),
    }
    checks = {
        "header_copy": is_header & (line_id > F.col("first_copy")),
        "no_fields": ~is_header & F.col("diagnosis").isNull(),
        **{
            problem: F.when(is_data, check)
            for problem, check in data_line_checks.items()
        },
    }
    amounts = [check.cast("bigint").alias(problem) for problem, check in checks.items()]
    return joined.unpivot("line_id", amounts, "problem", "amount").where(
        F.col("amount") > 0
    )
