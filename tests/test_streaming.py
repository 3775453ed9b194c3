"""Test that streaming jobs match batch results regardless of micro-batching or restarts."""

import random

import pytest

from cohortlens.streaming import feeds, samples
from tests.awkward_study import StudyGenerator
from tests.support import write_study

STREAMED_TABLES = {
    samples.stream_cluster_ranking: "expression_rows",
    samples.stream_route_cohorts: "matrix_lines",
    samples.stream_cluster_requests: "report_requests",
    feeds.stream_cluster_reading_stats: "gene_readings",
    feeds.stream_daily_gene_stats: "gene_readings",
    feeds.stream_outlier_readings: "gene_readings",
    feeds.stream_current_diagnosis: "diagnosis_updates",
}


def create_study_with_pending_rows(study_dir, table_name):
    """Write a study with a third of the table's shuffled rows; return its path and the rest in two batches."""
    tables = StudyGenerator(seed=3).tables()
    shuffled_rows = random.Random(0).sample(tables[table_name], len(tables[table_name]))
    return write_study(study_dir, **{**tables, table_name: shuffled_rows[::3]}), [
        shuffled_rows[1::3],
        shuffled_rows[2::3],
    ]


def test_routes_lines_unchanged_to_output_partitions(spark, tmp_path):
    lines = ["PATIENT_ID,DIAGNOSIS,7", "a,4,1.5 ", "stray", "b,1 "]
    data_dir = write_study(tmp_path / "study", matrix_lines=enumerate(lines))
    samples.stream_route_cohorts(spark, data_dir, str(tmp_path / "out"))
    for partition, line in zip(("ad", "rejected", "nci"), lines[1:]):
        partition_df = spark.read.parquet(
            str(tmp_path / "out" / "table" / f"folder={partition}")
        )
        assert [row.line for row in partition_df.collect()] == [line]
