"""Readers and writers as standalone jobs. Writer jobs read back and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.csv_fields import count_fields, split_fields
from cohortlens.sources import exports, text, wide_table
from cohortlens.sources.matrix_file import escape_text_fields, parse_matrix
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import Study

# A gene-major line has one item per patient, so it is returned in blocks.
ITEMS_PER_BLOCK = 256


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw matrix file as numbered lines of fields, stripping trailing whitespace."""
    return text.read_delimited(
        spark, Study(spark, data_dir).unpack("matrix_lines"), strip_last=True
    )


def split_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field count of each raw matrix data line alongside the header's field count."""
    matrix_file = Study(spark, data_dir).lines("matrix_lines")
    return matrix_file.body().select(
        "line_id",
        count_fields(F.col("line")).alias("n_fields"),
        count_fields(F.lit(matrix_file.header)).alias("n_header_fields"),
    )


def read_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the gene panel as quoted CSV with ``NA`` for nulls and read it back with its schema."""
    panel = Study(spark, data_dir).table("gene_panel")
    with Output.of_job(spark, output_dir, "read_table").new_version() as version_dir:
        wide_table.write_table(panel, version_dir)
    return wide_table.read_table(spark, version_dir, panel.schema)


def write_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw catalogue's split lines as delimited text, stripping trailing whitespace."""
    fields = split_fields(F.col("line"), strip_last=True).alias("fields")
    with Output.of_job(spark, output_dir, "write_rows").new_version() as version_dir:
        text.write_rows(
            Study(spark, data_dir).table("cluster_lines").select("line_id", fields),
            version_dir,
        )
    return text.read_lines(spark, version_dir, numbered=True).lines


def write_cohort_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write only the four gene-major cohort files of the raw matrix."""
    matrix = parse_matrix(Study(spark, data_dir).lines("matrix_lines"), strip_last=True)
    with Output.of_job(
        spark, output_dir, "write_cohort_matrices"
    ).new_version() as version_dir:
        exports.write_cohort_matrices(matrix, version_dir)
    return exports.read_export_blocks(spark, version_dir, ITEMS_PER_BLOCK)


def write_tagged_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write only the gene-major file in which each cell is tagged with its diagnosis."""
    matrix = parse_matrix(Study(spark, data_dir).lines("matrix_lines"), strip_last=True)
    with Output.of_job(
        spark, output_dir, "write_tagged_matrix"
    ).new_version() as version_dir:
        exports.write_tagged_matrix(matrix, version_dir)
    return exports.read_export_blocks(spark, version_dir, ITEMS_PER_BLOCK)


def export_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five gene-major files of the stored matrix.

    The format has no quoting, so commas and line breaks in ids, cells and gene names are encoded
    with ``escape_field``.
    """
    with Output.of_job(
        spark, output_dir, "export_cohorts"
    ).new_version() as version_dir:
        exports.export_cohorts(
            escape_text_fields(Study(spark, data_dir).matrix), version_dir
        )
    return exports.read_export_blocks(spark, version_dir, ITEMS_PER_BLOCK)
