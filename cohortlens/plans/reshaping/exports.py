"""Export a raw matrix file as gene-major text, and restore it from an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.codes import COHORTS, diagnosis_to_cohort
from cohortlens.operators.joins import local_table
from cohortlens.operators.matrix import FIRST_GENE_POS
from cohortlens.operators.transpose import slice_matrix
from cohortlens.sources.exports import (
    TAGGED,
    export_cohorts,
    read_export_blocks,
    read_export_lines,
    restore_lines,
    write_cohort_matrices,
)
from cohortlens.sources.matrix_file import parse_matrix, read_matrix
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import Study

CORNER_COLUMNS = 10
CORNER_ROWS = 3
TAGGED_CORNER_ROWS = 6


def export_file(
    spark: SparkSession, matrix_path: str, output_dir: str | None = None
) -> DataFrame:
    """Export a matrix file as gene-major text: one output per cohort and one with tagged cells.

    A rerun replaces all five outputs at once. Returns the lines as they were written.
    """
    with Output.of_job(spark, output_dir, "export_file").new_version() as version_dir:
        export_cohorts(read_matrix(spark, matrix_path, strip_last=True), version_dir)
    return read_export_lines(spark, version_dir)


def export_cohort_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a study's raw matrix as four gene-major cohort files and one tagged file."""
    return export_file(spark, Study(spark, data_dir).unpack("matrix_lines"), output_dir)


def corners_of_file(spark: SparkSession, matrix_path: str) -> DataFrame:
    """Preview the top-left corner of each of the five matrices that ``export_file`` would write."""
    matrix = read_matrix(spark, matrix_path, strip_last=True)
    output_names = F.explode(
        F.array(diagnosis_to_cohort(F.col("diagnosis")), F.lit(TAGGED))
    )
    routed = matrix.with_rows(matrix.rows.withColumn("matrix", output_names))
    is_tagged = F.col("matrix") == TAGGED
    pos = F.col("pos")
    tag = F.when(is_tagged & (pos >= FIRST_GENE_POS), F.col("diagnosis")).alias("tag")
    sample_cells = (
        slice_matrix(routed, ["matrix"], TAGGED_CORNER_ROWS, CORNER_COLUMNS)
        .where(is_tagged | (pos < CORNER_ROWS))
        .select("matrix", "pos", "slot", "item", tag)
    )
    row_limits = dict.fromkeys(COHORTS, CORNER_ROWS) | {TAGGED: TAGGED_CORNER_ROWS}
    header_cells = [
        (output_name, position, 0, name, None)
        for output_name, row_limit in row_limits.items()
        for position, name in enumerate(matrix.header[:row_limit])
    ]
    schema = "matrix string, pos bigint, slot int, item string, tag string"
    return sample_cells.unionByName(local_table(spark, header_cells, schema))


def transposed_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the top-left corners of a study's five transposed matrices before exporting."""
    return corners_of_file(spark, Study(spark, data_dir).unpack("matrix_lines"))


def restore_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild the patient-major lines of each cohort using only a gene-major export."""
    blocks = read_export_blocks(spark, Output(spark, export_dir).current())
    return restore_lines(blocks.where(F.col("matrix") != TAGGED)).select(
        F.col("matrix").alias("cohort"),
        "position",
        F.get("fields", 0).alias("patient_id"),
        F.array_join("fields", ",", "").alias("line"),
    )


def restore_matrix_from_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a study's raw matrix by cohort and rebuild its lines from those files."""
    output = Output.of_job(spark, output_dir, "restore_matrix_from_export")
    matrix = parse_matrix(Study(spark, data_dir).lines("matrix_lines"), strip_last=True)
    with output.new_version() as version_dir:
        write_cohort_matrices(matrix, version_dir)
    return restore_export(spark, output.path)
