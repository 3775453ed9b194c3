"""Tests that per-subject ranking runs in tasks of bounded size. All samples are synthetic."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import scoring
from cohortlens.plans.scores.jobs import patient_extreme_clusters
from cohortlens.sources.study import Study
from tests.support import assert_matches_sql, write_study

N_CLUSTERS = 70


def write_three_gene_study(data_dir, samples):
    """Write a three-gene study with more clusters than fit in two stripes."""
    members = (["a"] * (i % 7) + ["b"] * (i // 7) + ["c"] for i in range(N_CLUSTERS))
    return write_study(
        data_dir,
        expression_rows=[(*ids, 1, None, cells) for *ids, cells in samples],
        gene_columns=enumerate("abc", 2),
        gene_clusters=[
            (str(i), "", "", "", ";".join(genes)) for i, genes in enumerate(members)
        ],
    )


def make_control_samples(n):
    return [(i, f"p{i}", "1", [str(i % 5), str(i % 7), str(i % 3)]) for i in range(n)]


@pytest.mark.parametrize("inline_pairs", [scoring.MAX_INLINE_PAIRS, 0])
def test_partition_count_scales_with_subject_count(
    spark, tmp_path, monkeypatch, capsys, inline_pairs
):
    monkeypatch.setattr(scoring, "MAX_INLINE_PAIRS", inline_pairs)
    monkeypatch.setattr(scoring, "GATHERED_SCORES_PER_TASK", 5 * N_CLUSTERS)
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    extremes = patient_extreme_clusters(
        spark, write_three_gene_study(tmp_path, make_control_samples(5 * n_tasks))
    )
    extremes.explain()
    assert capsys.readouterr().out.count("Sort [patient_id") == 1
    assert extremes.rdd.getNumPartitions() == n_tasks


def test_subject_with_most_rows_does_not_skew_partitions(spark, tmp_path):
    skewed_samples = [(100 + i, "pool", "NA", ["1", "2", "3"]) for i in range(900)]
    study = Study(
        spark,
        write_three_gene_study(tmp_path, make_control_samples(100) + skewed_samples),
    )
    scores = scoring.score_sets(study.matrix, study.index, gather=True)
    partition_counts = (
        scores.groupBy("patient_id", F.spark_partition_id()).count().collect()
    )
    assert [row["count"] for row in partition_counts] == [N_CLUSTERS] * 101


def test_ranking_matches_sql_for_malformed_and_duplicate_rows(spark, tmp_path):
    edge_cases = [
        (20, None, None, ["9", "1", "4"]),
        (21, None, None, ["2", "NA", None]),
        (22, "twice", "4", ["3", "8", "1"]),
        (22, "twice", "4", ["3", "8", "1"]),
        (None, "twice", None, ["7"]),
        (23, "empty", "4", []),
        (24, "null", "4", None),
    ]
    data_dir = write_three_gene_study(
        tmp_path / "odd", make_control_samples(20) + edge_cases
    )
    assert_matches_sql(
        patient_extreme_clusters(spark, data_dir), patient_extreme_clusters, data_dir
    )
    assert patient_extreme_clusters(
        spark, write_three_gene_study(tmp_path / "empty", [])
    ).isEmpty()
