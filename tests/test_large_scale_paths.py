"""Lower the size limits to force the large-scale code paths and check that results are unchanged."""

import pytest

from cohortlens.cli import find_jobs
from tests.support import assert_matches_sql, submit_parametrized_checks

TINY_LIMITS = {
    "cohortlens.operators.correlation.MERGE_FAN_IN": 2,
    "cohortlens.operators.correlation.TILE_WIDTH": 4,
    "cohortlens.operators.graphs.EDGES_PER_SHARD": 2,
    "cohortlens.operators.joins.MAX_BROADCAST_BYTES": -1,
    "cohortlens.operators.joins.ROWS_PER_PART": 2,
    "cohortlens.operators.joins.SALTS_PER_HOT_KEY": 3,
    "cohortlens.operators.medians.BUCKETS": 2,
    "cohortlens.operators.ranking.MAX_MERGED_TOP": 0,
    "cohortlens.operators.redundancy.WAVE_SIZE": 3,
    "cohortlens.operators.scoring.MAX_INLINE_PAIRS": 0,
    "cohortlens.operators.transpose.MAX_CELLS_PER_BLOCK": 40,
    "cohortlens.sources.exports.READ_BYTES": 7,
}

JOBS = [
    "cluster_coherence",
    "cluster_families",
    "cluster_overlaps",
    "cluster_reports_for_requests",
    "cluster_scores",
    "describe_complete_scores",
    "export_cohort_matrices",
    "gene_correlations",
    "gene_quality_profile",
    "incremental_cluster_report",
    "join_readings_to_clusters",
    "leave_one_gene_out",
    "lookup_clusters",
    "merge_lab_files",
    "nonredundant_top_clusters",
    "panel_row_sums",
    "patient_extreme_clusters",
    "propagate_gene_signal",
    "rank_based_cluster_scores",
    "restore_matrix_from_export",
    "stream_cluster_requests",
    "t_scores_after_rediagnosis",
    "top_clusters",
    "top_clusters_for_requests",
    "transpose_by_cohort",
    "upsert_latest_readings",
    "validate_matrix_lines",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    jobs = find_jobs()

    def assert_job_matches_sql(name):
        assert_matches_sql(jobs[name](spark, awkward_dir), jobs[name], awkward_dir)

    with pytest.MonkeyPatch.context() as patch:
        for target, value in TINY_LIMITS.items():
            patch.setattr(target, value)
        yield from submit_parametrized_checks(request, assert_job_matches_sql)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_when_size_limits_are_exceeded(request, comparisons, name):
    comparisons[request.node.nodeid].result()
