"""Row counts for each stage of the ranking pipeline, computed without running the stages.

A row has a cell in every gene column up to its length. All counts can therefore be derived from
the number of rows and subjects covering each column, without exploding or joining any cells.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.arrays import index_array
from cohortlens.functions.codes import ARM_CODES
from cohortlens.operators.matrix import Matrix
from cohortlens.operators.members import explode_members
from cohortlens.operators.scoring import SUBJECT_KEY, column_weights
from cohortlens.workspace import checkpoint


def count_cells(matrix: Matrix) -> DataFrame:
    """Return a single row with ``n``, the number of cells in the matrix."""
    return matrix.rows.agg(F.sum(F.size("cells")).alias("n")).fillna(0)


def _count_column_coverage(matrix: Matrix) -> DataFrame:
    """Count the ``rows``, ``arm_rows`` and ``arm_subjects`` with a cell in each gene ``column``."""
    in_arms = F.col("diagnosis").isin(*ARM_CODES)
    row_counts = matrix.rows.groupBy(*SUBJECT_KEY, F.size("cells").alias("length")).agg(
        F.count("*").alias("rows"), F.count_if(in_arms).alias("arm_rows")
    )
    max_length = F.max("length").alias("length")
    subjects = (
        row_counts.where(in_arms)
        .groupBy(*SUBJECT_KEY)
        .agg(max_length, F.lit(1).alias("arm_subjects"))
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("rows", "arm_rows", "arm_subjects")
    ]
    return (
        row_counts.unionByName(subjects, allowMissingColumns=True)
        .groupBy("length")
        .agg(*sum_exprs)
        .withColumn("column", F.explode(index_array(F.col("length"))))
        .groupBy("column")
        .agg(*sum_exprs)
    )


def count_stages(matrix: Matrix, catalog: DataFrame) -> DataFrame:
    """Return each ``stage`` and its row count ``n``, from members and rows to scored clusters."""
    coverage = checkpoint(_count_column_coverage(matrix))
    members = explode_members(catalog)
    weights = column_weights(members, matrix.columns()).join(
        F.broadcast(coverage), "column"
    )
    # A subject with any of a cluster's columns also has its first, so the max counts all of them.
    cluster_counts = weights.groupBy("cluster_id").agg(
        F.expr("sum(weight * arm_rows) AS joined"),
        F.expr("max(arm_subjects) AS scores"),
    )
    totals = [
        members.selectExpr("count(*) AS members"),
        matrix.rows.selectExpr("count(*) AS rows"),
        coverage.selectExpr("sum(rows) AS cells", "sum(arm_rows) AS arm_cells"),
        cluster_counts.selectExpr(
            "sum(joined) AS joined",
            "sum(scores) AS scores",
            "count(scores) AS clusters",
        ),
    ]
    stage_counts = (df.unpivot([], None, "stage", "n") for df in totals)
    return reduce(DataFrame.union, stage_counts).fillna(0, "n")
