"""End-to-end case-control reports built from a matrix and a catalogue."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.cells import null_to_zero
from cohortlens.operators.cohorts import select_arms_by_rule
from cohortlens.operators.contrasts import REPORT_COLUMNS, t_report
from cohortlens.operators.joins import Lookup
from cohortlens.operators.matrix import Matrix, MissingPolicy, check_missing_policy
from cohortlens.operators.members import explode_members
from cohortlens.operators.ranking import top_k
from cohortlens.operators.scoring import (
    ClusterIndex,
    arm_scores,
    complete_row_scores,
    score_sets,
)
from cohortlens.workspace import checkpoint


def top_sets_report(
    matrix: Matrix, catalog: DataFrame, k: int, rule: str = "allow"
) -> DataFrame:
    """Return ``rank``, ``cluster_id`` and the statistics of the top ``k`` clusters by t score."""
    return top_k(t_report(arm_scores(matrix, catalog, rule)), k)


def top_sets(
    matrix: Matrix, catalog: DataFrame, k: int, rule: str = "allow"
) -> DataFrame:
    """Return ``rank``, ``cluster_id`` and ``t_score`` of the top ``k`` clusters by t score."""
    return top_sets_report(matrix, catalog, k, rule).select(
        "rank", "cluster_id", "t_score"
    )


def set_report(
    matrix: Matrix,
    catalog: DataFrame,
    ids: DataFrame,
    missing: MissingPolicy = "propagate",
    on_unknown: Literal["ignore", "error"] = "ignore",
    rule: str = "allow",
) -> DataFrame:
    """Add ``found``, ``n_unmatched`` and the cluster's seven statistics to each row of ``ids``.

    Only the requested clusters are scored, once each. Matrix rows are scored independently, a
    duplicated gene is read from its first column, and by default rows with a missing member are
    excluded. Members without a column are skipped and counted in ``n_unmatched``, or raise
    ``KeyError`` if ``on_unknown='error'``. The statistics are null for ids not in the catalogue.
    """
    check_missing_policy(missing)
    if on_unknown not in ("ignore", "error"):
        raise ValueError(f"on_unknown must be 'ignore' or 'error', not {on_unknown!r}.")
    requested_ids = Lookup(ids.select("cluster_id").distinct())
    members = explode_members(
        requested_ids.join(catalog, ["cluster_id"], spread_by=["members"], how="semi")
    )
    first_columns = (
        matrix.columns().groupBy("gene_id").agg(F.min("column").alias("column"))
    )
    weights = checkpoint(
        members.join(F.broadcast(first_columns), "gene_id", "left")
        .groupBy("cluster_id", "column")
        .agg(F.count("*").alias("weight"))
    )
    is_unmatched = F.col("column").isNull()
    if on_unknown == "error" and (unmatched_row := weights.where(is_unmatched).first()):
        raise KeyError(
            f"Cluster {unmatched_row.cluster_id} lists a gene that the matrix lacks."
        )

    score_fn = score_sets if missing == "zero" else complete_row_scores
    index = ClusterIndex(weights.where(~is_unmatched))
    arms = matrix.transform(select_arms_by_rule, rule)
    report = t_report(score_fn(arms, index, ["row_id", "arm"]))
    unmatched_counts = weights.groupBy("cluster_id").agg(
        null_to_zero(F.sum(F.when(is_unmatched, F.col("weight")))).alias("n_unmatched")
    )
    stats = unmatched_counts.join(report, "cluster_id", "left").fillna(
        0, ["n_case", "n_control"]
    )
    found = F.col("n_unmatched").isNotNull().alias("found")
    joined = Lookup(stats).join(ids, ["cluster_id"], spread_by=ids.columns, how="left")
    return joined.select(*ids.columns, found, "n_unmatched", *REPORT_COLUMNS)
