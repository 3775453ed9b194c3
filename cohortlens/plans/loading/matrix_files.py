"""Validation, schema inference and loading of matrix files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.cells import number
from cohortlens.functions.codes import COHORTS
from cohortlens.operators.cohorts import label_cohorts
from cohortlens.operators.joins import Lookup, local_table
from cohortlens.operators.matrix import clean_values, melt, melt_matrix
from cohortlens.operators.validation import find_line_problems
from cohortlens.sources.matrix_file import (
    gene_fields,
    has_id_fields,
    id_fields,
    parse_matrix,
    read_matrix,
)
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import Study
from cohortlens.sources.text import LinesWithHeader, read_lines, write_lines
from cohortlens.sources.wide_table import (
    PROFILE_SCHEMA,
    profile_columns,
    build_typed_table,
)
from cohortlens.workspace import run_concurrently

CELL_COLUMNS = (
    "line_id",
    "pos",
    "patient_id",
    "diagnosis",
    "cohort",
    "gene_id",
    "raw_value",
    "value",
    "is_missing",
)


def _load_cells(file: LinesWithHeader, output: Output) -> DataFrame:
    matrix = parse_matrix(file).transform(label_cohorts)
    cells = clean_values(melt_matrix(matrix)).withColumnRenamed("row_id", "line_id")
    written_df, _ = run_concurrently(
        output.spark,
        lambda: (output / "cells").write(
            cells.select(*CELL_COLUMNS), ["cohort"], values=COHORTS
        ),
        lambda: (output / "quarantine").write(
            file.body().where(~has_id_fields(F.col("line")))
        ),
    )
    return written_df


def load_matrix_file(
    spark: SparkSession, matrix_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load a matrix file into the typed, long-format ``cells`` table, partitioned by cohort.

    Lines with fewer than two fields go to ``quarantine``. The load is idempotent: readers never
    see a partial write, and a rerun overwrites the table without creating duplicates.
    """
    output = Output.of_job(spark, output_dir, "load_matrix_file")
    return _load_cells(read_lines(spark, matrix_path, numbered=True), output)


def load_matrix_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a study's raw matrix into a long-format table of cells. See ``load_matrix_file``."""
    output = Output.of_job(spark, output_dir, "load_matrix_cells")
    return _load_cells(Study(spark, data_dir).lines("matrix_lines"), output)


def _validate_matrix_file(file: LinesWithHeader, output: Output) -> DataFrame:
    reasons = F.sort_array(F.collect_list(F.struct("problem", "amount"))).alias(
        "reasons"
    )
    errors = Lookup(
        find_line_problems(file.lines, file.header).groupBy("line_id").agg(reasons)
    )

    def write_clean_file() -> None:
        with (output / "clean").new_version() as version_dir:
            write_lines(errors.join(file.lines, ["line_id"], how="anti"), version_dir)

    def write_quarantine() -> None:
        (output / "quarantine").write(errors.join(file.lines, ["line_id"]))

    run_concurrently(output.spark, write_clean_file, write_quarantine)
    return errors.frame.select("line_id", F.inline("reasons"))


def validate_file(
    spark: SparkSession, matrix_path: str, output_dir: str | None = None
) -> DataFrame:
    """Validate a matrix file and return one row per line and validation error.

    Invalid lines are written to ``quarantine`` with their errors. The header and valid lines
    are written to the matrix file ``clean`` in their original order.
    """
    output = Output.of_job(spark, output_dir, "validate_file")
    return _validate_matrix_file(read_lines(spark, matrix_path, numbered=True), output)


def validate_matrix_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate a study's raw matrix before analysis. See ``validate_file``."""
    output = Output.of_job(spark, output_dir, "validate_matrix_lines")
    return _validate_matrix_file(Study(spark, data_dir).lines("matrix_lines"), output)


def type_file(
    spark: SparkSession, matrix_path: str, output_dir: str | None = None
) -> DataFrame:
    """Infer a matrix file's schema from all of its values and write the typed table.

    Duplicate column names get a numeric suffix in the table. Returns the profile of each column.
    """
    matrix = read_matrix(spark, matrix_path)
    profiles = profile_columns(matrix)
    if profiles:
        Output.of_job(spark, output_dir, "type_file").write(
            build_typed_table(matrix, profiles)
        )
    return local_table(spark, profiles, PROFILE_SCHEMA)


def infer_matrix_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a study's raw matrix to a typed wide table. See ``type_file``."""
    return type_file(spark, Study(spark, data_dir).unpack("matrix_lines"), output_dir)


def parse_lab_cells(lines: DataFrame) -> DataFrame:
    """Parse multiple matrix files into cells, using the header of each ``file_name`` for genes."""
    headers = lines.groupBy("file_name").agg(
        F.min_by("line", "line_id").alias("header")
    )
    line = F.col("line")
    joined = Lookup(headers).join(
        lines.where(has_id_fields(line)), ["file_name"], spread_by=["line_id"]
    )
    gene_values = F.arrays_zip(
        gene_fields(F.col("header")).alias("gene_id"), gene_fields(line).alias("text")
    )
    id_cols = dict(zip(("patient_id", "diagnosis"), id_fields(line)))
    sample_cols = ["file_name", "line_id", *id_cols]
    rows = joined.where(line != F.col("header"))
    cells = melt(rows.withColumns(id_cols), gene_values, sample_cols, "cell").select(
        "*", "cell.*"
    )
    value = number(F.col("text")).alias("value")
    return cells.dropna(subset=["gene_id", "text"]).select(
        *sample_cols, "column", "gene_id", value
    )


def merge_lab_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge matrix files with different gene columns and write one value per patient and gene.

    Keeps the latest non-null value in arrival order, so nulls never overwrite observed values.
    """
    cells = parse_lab_cells(Study(spark, data_dir).spread_table("lab_lines", "line_id"))
    observed_record = F.when(
        F.col("value").isNotNull(), F.struct("line_id", "column", "value", "file_name")
    )
    merged = cells.groupBy("patient_id", "gene_id").agg(
        F.max(observed_record).value.alias("value"),
        F.max(observed_record).file_name.alias("source_file"),
        F.count("*").alias("n_cells"),
        F.count_distinct("file_name").alias("n_files"),
    )
    return Output.of_job(spark, output_dir, "merge_lab_files").write(merged)
