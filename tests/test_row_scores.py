"""Test that rows with unique IDs are scored without a shuffle. All samples are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.joins import local_table
from cohortlens.operators.weighted_sums import Term, weighted_sums
from cohortlens.plans.scores.jobs import rank_based_cluster_scores
from tests.support import collect_sorted_tuples, write_study

CLUSTERS = {"ab": "a;b;a", "d": "d", "unmeasured": "z", "null": None}
ASCENDING_VALUES = ["1", "2", "3", "4"]


def compute_cluster_scores(spark, study_dir, samples, clusters=CLUSTERS):
    data_dir = write_study(
        study_dir,
        expression_rows=[
            (row_id, "p", "1", 1, None, cells) for row_id, cells in samples
        ],
        gene_columns=enumerate("abcd", 2),
        gene_clusters=[
            (cluster_id, "", "", "", members)
            for cluster_id, members in clusters.items()
        ],
    )
    return rank_based_cluster_scores(spark, data_dir)


def test_rows_are_ranked_and_scored_in_one_step_without_shuffle(
    spark, tmp_path, capsys
):
    compute_cluster_scores(
        spark, tmp_path, [(1, ASCENDING_VALUES), (2, ASCENDING_VALUES)]
    ).explain()
    downstream_plan, *upstream_plans = capsys.readouterr().out.split("ArrowEvalPython")
    assert len(upstream_plans) == 1
    assert "Exchange" not in downstream_plan and "Aggregate" not in downstream_plan


def test_malformed_rows_are_scored_on_available_numeric_values(spark, tmp_path):
    samples = [
        (None, ASCENDING_VALUES),
        (1, ["5", "5"]),
        (2, ["NA", None, "9", "1", "0"]),
        (3, []),
    ]
    assert collect_sorted_tuples(compute_cluster_scores(spark, tmp_path, samples)) == [
        ("ab", None, 2, 0.375),
        ("ab", 1, 2, 0.75),
        ("d", None, 1, 1.0),
        ("d", 2, 1, 0.5),
    ]


@pytest.mark.parametrize("row_id", [7, None])
def test_rows_with_duplicate_ids_are_aggregated(spark, tmp_path, row_id):
    scores_df = compute_cluster_scores(
        spark, tmp_path, [(row_id, ASCENDING_VALUES), (row_id, ASCENDING_VALUES[::-1])]
    )
    assert collect_sorted_tuples(scores_df) == [
        ("ab", row_id, 4, 0.625),
        ("d", row_id, 2, 0.625),
    ]


@pytest.mark.parametrize(
    "samples, clusters",
    [([], CLUSTERS), ([(1, None)], CLUSTERS), ([(1, ASCENDING_VALUES)], {})],
)
def test_returns_no_scores_without_cells_or_clusters(
    spark, tmp_path, samples, clusters
):
    assert compute_cluster_scores(spark, tmp_path, samples, clusters).collect() == []


def test_skips_sum_udf_when_clusters_far_outnumber_genes(spark, tmp_path, capsys):
    scores_df = compute_cluster_scores(
        spark, tmp_path, [(1, ASCENDING_VALUES)], {str(i): "b" for i in range(50)}
    )
    scores_df.explain()
    assert "add_up" not in capsys.readouterr().out
    assert collect_sorted_tuples(scores_df, "n_genes", "score") == [(1, 0.5)] * 50


def test_per_row_weighted_sums_exactly_match_grouped_aggregation(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(30, 40)).tolist()
    values[0][3], values[1][3], values[2][3] = None, math.nan, math.inf
    df = local_table(spark, enumerate(values), "row_id bigint, values array<double>")
    weight_sets = [
        [(i, i % 3 + 1) for i in range(40)],
        [],
        [(3, 2), (40, 1)],
        [(41, 1)],
        [(5, 1)],
    ]
    args = (
        df,
        ["row_id"],
        F.col("values"),
        weight_sets,
        {term.name: term for term in Term},
    )
    per_row_df = weighted_sums(*args, length=40)
    grouped_df = weighted_sums(*args)
    assert per_row_df.dtypes == grouped_df.dtypes
    assert sorted(map(repr, per_row_df.collect())) == sorted(
        map(repr, grouped_df.collect())
    )
