"""Previews of the first rows of each ranking stage, for inspecting a large run."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cohorts import select_arms
from cohortlens.operators.matrix import Matrix, clean_values, melt_matrix
from cohortlens.operators.members import explode_members
from cohortlens.operators.ordering import head_rows
from cohortlens.operators.scoring import SUBJECT_KEY, arm_scores

PREVIEW_ROWS = 5
PREVIEW_MEMBERS = 10


def _preview(
    stage: str, df: DataFrame, order: Sequence[str], n: int = PREVIEW_ROWS
) -> DataFrame:
    head = head_rows(df, n, order, position="nth")
    return head.withColumns(
        {"stage": F.lit(stage), "position": F.col("nth").cast("int")}
    )


def preview_stages(matrix: Matrix, catalog: DataFrame, report: DataFrame) -> DataFrame:
    """Return the first members, cells, scores and t values, given a materialized t ``report``.

    The previewed cells come from the first rows and the previewed scores from the first clusters,
    so only those rows are melted and only those clusters are scored.
    """
    non_empty_rows = select_arms(matrix.rows).where(F.size("cells") > 0)
    first_rows = matrix.with_rows(head_rows(non_empty_rows, PREVIEW_ROWS, ["row_id"]))
    t_values = _preview(
        "t", report.selectExpr("cluster_id", "t_score AS value"), ["cluster_id"]
    )
    cluster_filter = F.col("cluster_id").isin(
        [row.cluster_id for row in t_values.collect()]
    )
    scores = arm_scores(matrix, catalog.where(cluster_filter)).withColumnRenamed(
        "score", "value"
    )
    members = explode_members(catalog, keep=["line_id"])
    previews = [
        _preview("members", members, ["line_id", "position"], PREVIEW_MEMBERS),
        _preview("cells", clean_values(melt_matrix(first_rows)), ["row_id", "pos"]),
        _preview("scores", scores, ["cluster_id", *SUBJECT_KEY]),
        t_values,
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), previews
    )
    return combined.select(
        "stage", "position", "cluster_id", *SUBJECT_KEY, "gene_id", "value"
    )
