"""Pipeline steps that filter, label and reshape the stored matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.codes import CASE_CODES, COHORTS, EXCLUDED_CODES
from cohortlens.operators import cohorts, matrix, ordering, stage_counts, transpose
from cohortlens.operators.joins import local_table
from cohortlens.sources.study import Study


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Study(spark, data_dir)
        .table("expression_rows")
        .select("row_id", "patient_id", "diagnosis")
    )


def exclude_codes(
    spark: SparkSession, data_dir: str, codes: Sequence[str] = EXCLUDED_CODES
) -> DataFrame:
    """Filter out samples with the given diagnosis codes, keeping unknown and null codes."""
    return cohorts.exclude_codes(_read_samples(spark, data_dir), codes)


def select_cohort(
    spark: SparkSession, data_dir: str, codes: Sequence[str] = CASE_CODES
) -> DataFrame:
    """Return the samples with any of the given diagnosis codes (the case codes by default)."""
    return cohorts.select_cohort(_read_samples(spark, data_dir), codes)


def label_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sample with its cohort."""
    return cohorts.label_cohorts(_read_samples(spark, data_dir))


def label_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sample with its arm, or null if it is neither a case nor a control."""
    return cohorts.label_arms(_read_samples(spark, data_dir))


def melt_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the matrix to long format: one row per cell, with its raw value and gene id."""
    return matrix.melt_matrix(Study(spark, data_dir).matrix).drop(
        "batch_id", "measured_at"
    )


def clean_values(
    spark: SparkSession, data_dir: str, missing: str = "zero"
) -> DataFrame:
    """Parse readings as numbers. Unparsable ones become 0, or null with ``missing='propagate'``."""
    readings = Study(spark, data_dir).table("gene_readings")
    return matrix.clean_values(readings.select("reading_id", "raw_value"), missing)


def count_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells in samples whose diagnosis code is not excluded."""
    return stage_counts.count_cells(
        Study(spark, data_dir).matrix.transform(cohorts.exclude_codes)
    )


def head_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first n cells of the long-format matrix, ordered by gene, row and position."""
    return ordering.head_rows(
        melt_matrix(spark, data_dir), n, ["gene_id", "row_id", "pos"]
    )


def tag_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each sample's cells with its diagnosis."""
    return transpose.tag_cells(Study(spark, data_dir).matrix.rows).select(
        "row_id", "patient_id", "cells"
    )


def transpose_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose each cohort to gene-major blocks of consecutive samples, including the id rows."""
    labelled = Study(spark, data_dir).matrix.transform(cohorts.label_cohorts)
    return transpose.transpose_matrix(
        labelled, local_table(spark, zip(COHORTS), "cohort string")
    )


def slice_matrix(
    spark: SparkSession, data_dir: str, n_rows: int = 3, n_cols: int = 10
) -> DataFrame:
    """Return the samples in the top-left corner of each cohort's transposed matrix."""
    labelled = Study(spark, data_dir).matrix.transform(cohorts.label_cohorts)
    return transpose.slice_matrix(labelled, ["cohort"], n_rows, n_cols).drop(
        "diagnosis"
    )
