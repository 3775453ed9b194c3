"""Streaming jobs for matrix rows and cluster ranking requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.codes import diagnosis_to_cohort
from cohortlens.functions.csv_fields import count_fields
from cohortlens.operators.contrasts import t_scores
from cohortlens.operators.joins import Lookup
from cohortlens.operators.matrix import ID_FIELDS, Matrix
from cohortlens.operators.partitioning import repartition_small_input
from cohortlens.operators.ranking import rank_by_t
from cohortlens.operators.requests import parse_cluster_requests
from cohortlens.operators.scoring import ClusterIndex
from cohortlens.sources.matrix_file import has_id_fields, id_fields
from cohortlens.sources.outputs import Output
from cohortlens.sources.score_ledger import ScoreLedger
from cohortlens.sources.study import Study
from cohortlens.streaming.sinks import (
    StreamJob,
    append_to_table,
    create_checkpointed_writer,
)

REJECTED = "rejected"


def maintain_ranking(
    matrix_stream: Matrix, index: ClusterIndex, output: Output
) -> StreamJob:
    """Merge each micro-batch into ``ledger``, then write the updated ``ranking`` table.

    The t-statistic aggregates running sums, which chained streaming aggregations cannot do
    without dropping late rows. The ledger stores that state instead.
    """
    ledger = ScoreLedger(output / "ledger", matrix_stream, index)
    ranking = output / "ranking"

    def compute_ranking_as_of(label: str | None) -> DataFrame:
        report = ledger.report(label)
        return rank_by_t(report.select("cluster_id", "t_score", "n_case", "n_control"))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        previous_label = f"batch-{batch_id - 1}" if batch_id else None
        ledger.add(
            label, repartition_small_input(batch_df, "row_id"), after=previous_label
        )
        ranking.write(compute_ranking_as_of(label))

    writer = create_checkpointed_writer(matrix_stream.rows, output).foreachBatch(
        merge_batch
    )
    return StreamJob(
        writer,
        lambda: ranking.read() if ranking.versions() else compute_ranking_as_of(None),
    )


def stream_cluster_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the cluster ranking from a stream of matrix rows."""
    study = Study(spark, data_dir)
    matrix_stream = study.matrix_of(study.stream("expression_rows", files_per_batch))
    output = Output.of_job(spark, output_dir, "stream_cluster_ranking")
    return maintain_ranking(matrix_stream, study.index, output).drain()


def route_lines(lines: DataFrame, output: Output) -> StreamJob:
    """Append each non-header line to its cohort's ``folder`` partition, or to ``rejected``."""
    line = F.col("line")
    patient_id, diagnosis = id_fields(line, strip_last=True)
    routed_lines = lines.where(~diagnosis.eqNullSafe(ID_FIELDS[1])).select(
        "line_id",
        F.when(has_id_fields(line), diagnosis_to_cohort(diagnosis))
        .otherwise(REJECTED)
        .alias("folder"),
        F.when(has_id_fields(line), patient_id).alias("patient_id"),
        count_fields(line).alias("n_fields"),
        line,
    )
    return append_to_table(routed_lines, output, partition_by=["folder"])


def stream_route_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route a stream of raw matrix lines to cohort partitions with exactly-once semantics."""
    lines = Study(spark, data_dir).stream("matrix_lines", files_per_batch)
    return (
        route_lines(lines, Output.of_job(spark, output_dir, "stream_route_cohorts"))
        .drain()
        .drop("line")
    )


def answer_requests(
    requests: DataFrame, ranking: DataFrame, output: Output
) -> StreamJob:
    """Append the ``rank`` and ``t_score`` of each requested cluster, or nulls if it is unranked."""
    ranking_lookup = Lookup(ranking.select("cluster_id", "rank", "t_score"))
    responses = ranking_lookup.join(
        parse_cluster_requests(requests),
        ["cluster_id"],
        spread_by=["request_id"],
        how="left",
    )
    return append_to_table(
        responses.select("request_id", "cluster_id", "rank", "t_score"), output
    )


def stream_cluster_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Serve a stream of cluster requests from a precomputed ranking."""
    study = Study(spark, data_dir)
    requests = study.stream("report_requests", files_per_batch)
    output = Output.of_job(spark, output_dir, "stream_cluster_requests")
    return answer_requests(
        requests, rank_by_t(t_scores(study.arm_scores())), output
    ).drain()
