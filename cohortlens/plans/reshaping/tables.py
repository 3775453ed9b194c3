"""Reshape stored tables into cohort-partitioned, gene-major, wide and long formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.arrays import typed_literal
from cohortlens.functions.cells import number, null_to_zero
from cohortlens.functions.codes import COHORTS
from cohortlens.operators.cohorts import label_arms, label_cohorts
from cohortlens.operators.readings import NOT_AVAILABLE, pivot_readings
from cohortlens.operators.transpose import (
    concat_blocks,
    transpose_blocks,
    with_block_ids,
)
from cohortlens.operators.wide import unpivot_genes
from cohortlens.sources.matrix_file import write_matrix
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import PANEL_COLUMNS, Study
from cohortlens.workspace import checkpoint, run_concurrently


def split_by_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the matrix partitioned by cohort, so that each cohort can be read independently.

    A rerun overwrites the table. Returns each stored row's labels and number of values.
    """
    labelled = label_arms(
        label_cohorts(Study(spark, data_dir).table("expression_rows"))
    )
    stored = Output.of_job(spark, output_dir, "split_by_cohort").write(
        labelled, ["cohort"]
    )
    n_values = F.size("cells").alias("n_values")
    return stored.select("row_id", "patient_id", "diagnosis", "cohort", "arm", n_values)


def transpose_by_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the matrix as typed gene-major arrays per cohort, in sample order.

    The ``genes`` and ``samples`` tables hold the values and the row ids in aligned blocks of
    bounded length, so they can be written for a study of any size. The result concatenates each
    gene's blocks into one array, which requires a cohort's array to fit in a single row.
    """
    output = Output.of_job(spark, output_dir, "transpose_by_cohort")
    matrix = Study(spark, data_dir).matrix.transform(label_cohorts)
    rows = with_block_ids(matrix.rows, matrix.width, ["cohort"])
    blocks = transpose_blocks(
        rows, F.transform("cells", number), matrix.width, ["cohort"]
    )
    genes = blocks.select(
        "cohort",
        matrix.pos(),
        matrix.gene_id(),
        "block",
        F.col("items").alias("cell_values"),
    )
    samples = rows.groupBy("cohort", "block").agg(
        F.sort_array(F.collect_list("row_id")).alias("row_ids")
    )
    stored_genes, _ = run_concurrently(
        spark,
        lambda: (output / "genes").write(genes, ["cohort"]),
        lambda: (output / "samples").write(samples, ["cohort"]),
    )
    # Add an empty block per cohort and gene so that cohorts with no samples appear in the result.
    empty_blocks = (
        matrix.columns()
        .drop("column")
        .withColumns(
            {
                "cohort": F.explode(typed_literal(COHORTS, "array<string>")),
                "cell_values": typed_literal([], "array<double>"),
            }
        )
    )
    gene_arrays = (
        stored_genes.unionByName(empty_blocks, allowMissingColumns=True)
        .groupBy("cohort", "pos", "gene_id")
        .agg(F.flatten(concat_blocks("cell_values")).alias("cell_values"))
    )
    n_rows = F.size("cell_values").cast("bigint").alias("n_rows")
    return gene_arrays.select("cohort", "pos", "gene_id", n_rows, "cell_values")


def readings_to_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the readings feed into a matrix file that ``rank_files`` can read.

    The file has no quoting, so commas and line breaks in ids are percent-encoded.
    """
    study = Study(spark, data_dir)
    genes = tuple(study.gene_columns.values())
    patients = checkpoint(
        pivot_readings(study.spread_table("gene_readings", "reading_id"), genes)
    )
    with Output.of_job(
        spark, output_dir, "readings_to_matrix"
    ).new_version() as version_dir:
        write_matrix(patients, genes, version_dir)
    return patients


def unpivot_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the typed gene panel to long format so that it can be joined to cluster members."""
    panel = Study(spark, data_dir).table("gene_panel")
    value = F.col("value")
    return unpivot_genes(
        panel, ["row_id", "patient_id", "diagnosis"], PANEL_COLUMNS
    ).select(
        "row_id",
        "gene_id",
        "patient_id",
        F.coalesce(F.col("diagnosis").cast("string"), F.lit(NOT_AVAILABLE)).alias(
            "diagnosis"
        ),
        null_to_zero(value).alias("value"),
        value.isNull().alias("is_missing"),
    )
