"""Test physical plan properties that affect job scalability."""

import pytest

from cohortlens.functions.cells import NUMBER_PATTERN
from cohortlens.plans.catalog.jobs import join_readings_to_clusters
from cohortlens.plans.ranking.raw_files import rank_files, top_clusters_for_requests
from cohortlens.plans.ranking.stored import top_clusters_per_batch
from cohortlens.plans.scores.jobs import arm_moments, panel_row_sums


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_ranking_runs_in_jvm_with_one_scan_and_two_shuffles(spark, example, plan_of):
    plan_tree = plan_of(rank_files(spark, *example)).partition("\n\n")[0]
    assert "TakeOrderedAndProject" in plan_tree
    assert (plan_tree.count("Scan"), plan_tree.count("Exchange")) == (1, 2)
    assert not any(node in plan_tree for node in ("Python", "Arrow", "Join", "Window"))


def test_number_parsing_appears_once_in_plan(spark, example, plan_of):
    assert plan_of(rank_files(spark, *example)).count(NUMBER_PATTERN) == 1


def test_arm_moments_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(arm_moments(spark, sample_dir))
    assert "PushedFilters: [In(diagnosis, [1,4,5])]" in plan
    assert "measured_at" not in plan


def test_top_k_per_group_applies_partial_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert ", 5, Partial" in plan_of(top_clusters_per_batch(spark, sample_dir))


@pytest.mark.parametrize("job", [top_clusters_for_requests, panel_row_sums])
def test_plan_has_no_nested_loop_or_cartesian_join(spark, awkward_dir, plan_of, job):
    plan = plan_of(job(spark, awkward_dir))
    assert "NestedLoop" not in plan
    assert "Cartesian" not in plan


def test_lookup_above_size_threshold_is_not_broadcast(
    spark, awkward_dir, plan_of, monkeypatch
):
    assert "BroadcastHashJoin" in plan_of(join_readings_to_clusters(spark, awkward_dir))
    monkeypatch.setattr("cohortlens.operators.joins.MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in plan_of(join_readings_to_clusters(spark, awkward_dir))
