"""Rankings and reports computed directly from a matrix CSV file and a catalogue CSV file.

Each job comes in two forms: one takes the two paths, and one takes a study directory and runs the
first on the raw files that are stored there. The first form has three options:

- ``rule``: with ``allow``, codes 4 and 5 are cases; with ``deny``, unknown codes are cases too.
- ``quoted``: allow quoted fields in the matrix file. They are always allowed in the catalogue.
- ``columns``: the header names of the patient, diagnosis, cluster id and member list columns,
  for files that do not have these at the default positions.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.cells import plain_integer
from cohortlens.functions.codes import CASE, CONTROL
from cohortlens.operators.contrasts import (
    REPORT_COLUMNS,
    raw_moments,
    t_aggregate,
    t_report,
    t_scores,
)
from cohortlens.operators.joins import local_table
from cohortlens.operators.matrix import Matrix
from cohortlens.operators.ordering import head_rows
from cohortlens.operators.previews import PREVIEW_ROWS, preview_stages
from cohortlens.operators.ranking import rank_by_t, top_k, top_k_many
from cohortlens.operators.reports import set_report, top_sets, top_sets_report
from cohortlens.operators.requests import parse_cluster_requests, parse_top_k_requests
from cohortlens.operators.scoring import arm_scores
from cohortlens.sources.catalog_file import DEFAULT_COLUMNS, read_catalog
from cohortlens.sources.matrix_file import MatrixLayout, read_matrix
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import Study
from cohortlens.workspace import checkpoint, run_concurrently

# Default header names of the patient, diagnosis, cluster id and member list columns.
NAMED_COLUMNS = ("PATIENT_ID", "DIAGNOSIS", "ClusterID", "subunits(Entrez IDs)")


def _read_matrix_and_catalog(
    spark: SparkSession,
    matrix_path: str,
    catalog_path: str,
    quoted: bool = False,
    columns: Sequence[str] = (),
) -> tuple[Matrix, DataFrame]:
    if len(columns) not in (0, len(NAMED_COLUMNS)):
        raise ValueError(f"columns must be four names, such as {NAMED_COLUMNS}.")
    catalog_columns = (
        dict(zip(("cluster_id", "members"), columns[2:])) or DEFAULT_COLUMNS
    )
    matrix, catalog = run_concurrently(
        spark,
        partial(
            read_matrix, spark, matrix_path, layout=MatrixLayout(quoted, *columns[:2])
        ),
        partial(read_catalog, spark, catalog_path, catalog_columns),
    )
    return matrix, catalog


def _unpack_raw_files(study: Study) -> list[str]:
    tasks = (partial(study.unpack, name) for name in ("matrix_lines", "cluster_lines"))
    return run_concurrently(study.spark, *tasks)


def rank_files(
    spark: SparkSession,
    matrix_path: str,
    catalog_path: str,
    k: int = 10,
    rule: str = "allow",
    quoted: bool = False,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the k clusters most upregulated in cases versus controls, from the input files."""
    return top_sets(
        *_read_matrix_and_catalog(spark, matrix_path, catalog_path, quoted, columns),
        k,
        rule,
    )


def rank_named_files(
    spark: SparkSession,
    matrix_path: str,
    catalog_path: str,
    columns: Sequence[str] = NAMED_COLUMNS,
    rule: str = "allow",
    output_dir: str | None = None,
) -> DataFrame:
    """Rank all clusters from two quoted CSV files, resolving columns by header name.

    The ranking is written as a report with the t-score and each arm's mean, count and standard
    deviation.
    """
    matrix, catalog = _read_matrix_and_catalog(
        spark, matrix_path, catalog_path, True, columns
    )
    ranking = rank_by_t(t_report(arm_scores(matrix, catalog, rule)))
    return Output.of_job(spark, output_dir, "rank_named_files").write(ranking)


def top_clusters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the k clusters most upregulated in cases versus controls, from a study's raw files."""
    return rank_files(spark, *_unpack_raw_files(Study(spark, data_dir)), k)


def report_files(
    spark: SparkSession,
    matrix_path: str,
    catalog_path: str,
    k: int = 25,
    rule: str = "allow",
    quoted: bool = False,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the top k clusters with t-scores and per-arm means, counts and standard deviations."""
    return top_sets_report(
        *_read_matrix_and_catalog(spark, matrix_path, catalog_path, quoted, columns),
        k,
        rule,
    )


def top_clusters_report(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Return the top k clusters from a study's raw files with t-scores and per-arm statistics."""
    return report_files(spark, *_unpack_raw_files(Study(spark, data_dir)), k)


def answer_top_k_requests(
    spark: SparkSession,
    matrix_path: str,
    catalog_path: str,
    requests: DataFrame,
    output: Output,
) -> DataFrame:
    """Answer every ``top_k`` request from a single ranking of the input files.

    Requests with a non-integer argument are written to the ``invalid_requests`` table.
    """
    parsed = parse_top_k_requests(requests)
    report = t_scores(
        arm_scores(*_read_matrix_and_catalog(spark, matrix_path, catalog_path))
    )
    results, _ = run_concurrently(
        spark,
        lambda: top_k_many(
            report.select("cluster_id", "t_score"), parsed.select("request_id", "k")
        ),
        lambda: (output / "invalid_requests").write(
            parsed.where(F.col("k").isNull()).drop("k")
        ),
    )
    return results.select("request_id", "rank", "cluster_id", "t_score")


def top_clusters_for_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer all of a study's top-k requests from a single ranking of its raw files."""
    study = Study(spark, data_dir)
    output = Output.of_job(spark, output_dir, "top_clusters_for_requests")
    return answer_top_k_requests(
        spark, *_unpack_raw_files(study), study.table("report_requests"), output
    )


def preview_files(
    spark: SparkSession,
    matrix_path: str,
    catalog_path: str,
    k: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank clusters from the input files and preview the members, cells, scores and t stages.

    Also writes the ``top_clusters`` table and the ``moments_preview`` table, which holds the
    counts, sums and sums of squares of five clusters.
    """
    output = Output.of_job(spark, output_dir, "preview_files")
    matrix, catalog = _read_matrix_and_catalog(spark, matrix_path, catalog_path)
    aggregates = [
        *raw_moments(CONTROL),
        *raw_moments(CASE),
        t_aggregate().alias("t_score"),
    ]
    report = checkpoint(
        arm_scores(matrix, catalog).groupBy("cluster_id").agg(*aggregates)
    )
    moments = head_rows(report.drop("t_score"), PREVIEW_ROWS, ["cluster_id"])
    previews, *_ = run_concurrently(
        spark,
        lambda: preview_stages(matrix, catalog, report),
        lambda: (output / "moments_preview").write(moments),
        lambda: (output / "top_clusters").write(
            top_k(report.select("cluster_id", "t_score"), k)
        ),
    )
    return previews


def ranking_stage_previews(
    spark: SparkSession, data_dir: str, k: int = 10, output_dir: str | None = None
) -> DataFrame:
    """Rank clusters from a study's raw files and preview each stage, to inspect a large run."""
    return preview_files(
        spark, *_unpack_raw_files(Study(spark, data_dir)), k, output_dir
    )


def answer_cluster_requests(
    matrix: Matrix, catalog: DataFrame, requests: DataFrame, rule: str = "allow"
) -> DataFrame:
    """Return a ``status`` and report statistics for each ``request_id`` and ``cluster_id``.

    The status is ``invalid`` (null id), ``no_such_id`` or ``ok``. Members come from a cluster's
    first catalogue entry, and only rows with a numeric value for every member are included.
    """
    first_entries = catalog.groupBy("cluster_id").agg(
        F.min_by("members", "line_id").alias("members")
    )
    status = F.when(F.col("cluster_id").isNull(), "invalid").when(F.col("found"), "ok")
    return set_report(matrix, first_entries, requests, rule=rule).select(
        "request_id",
        "cluster_id",
        status.otherwise("no_such_id").alias("status"),
        "n_unmatched",
        *REPORT_COLUMNS,
    )


def report_clusters(
    spark: SparkSession,
    matrix_path: str,
    catalog_path: str,
    ids: Sequence[str],
    rule: str = "allow",
    quoted: bool = False,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return report statistics for the given clusters over complete samples in the input files."""
    raw_requests = local_table(
        spark, enumerate(map(str, ids), 1), "request_id bigint, argument string"
    )
    requests = raw_requests.select(
        "request_id", plain_integer(F.col("argument")).alias("cluster_id")
    )
    matrix, catalog = _read_matrix_and_catalog(
        spark, matrix_path, catalog_path, quoted, columns
    )
    return answer_cluster_requests(matrix, catalog, requests, rule)


def cluster_reports_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on each cluster in a study's requests, flagging ids that do not exist."""
    study = Study(spark, data_dir)
    requests = parse_cluster_requests(study.table("report_requests"))
    return answer_cluster_requests(
        *_read_matrix_and_catalog(spark, *_unpack_raw_files(study)), requests
    ).drop("cluster_id")
