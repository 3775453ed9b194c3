"""Test that stateful jobs are idempotent and resumable."""

from functools import partial

import pytest

from cohortlens.operators.joins import local_table
from cohortlens.plans.updates import jobs
from cohortlens.sources.keyed_table import upsert
from cohortlens.sources.outputs import Output
from cohortlens.sources.score_ledger import ScoreLedger
from cohortlens.sources.study import Study
from cohortlens.streaming.samples import stream_cluster_ranking
from tests.awkward_study import START, StudyGenerator
from tests.support import (
    add_part,
    assert_matches_sql,
    query_shared_relations,
    stop_before_completing,
    read_output_table,
    collect_sorted_tuples,
    write_study,
)


def count(data_dir, from_clause):
    return query_shared_relations(data_dir, f"SELECT count(*) FROM {from_clause}")[0][
        0
    ].as_py()


def test_upsert_catalog_release_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df = jobs.upsert_catalog_release(spark, awkward_dir, str(tmp_path))
    second_run_df = jobs.upsert_catalog_release(spark, awkward_dir, str(tmp_path))
    assert {row.change for row in first_run_df.collect()} >= {"added", "changed"}
    assert {row.change for row in second_run_df.collect()} == {"same", "kept"}
    assert collect_sorted_tuples(
        read_output_table(spark, tmp_path / "catalog")
    ) == collect_sorted_tuples(first_run_df, "cluster_id", "members")
    assert read_output_table(spark, tmp_path / "quarantine").count() == 5


def test_upsert_latest_readings_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_sorted_tuples(
        jobs.upsert_latest_readings(spark, awkward_dir, str(tmp_path))
    )
    n_versions = len(Output(spark, str(tmp_path / "latest")).versions())
    with stop_before_completing(f"latest/v{n_versions + 2:08d}"):
        jobs.upsert_latest_readings(spark, awkward_dir, str(tmp_path))
    assert (
        collect_sorted_tuples(read_output_table(spark, tmp_path / "latest"))
        == first_run_rows
    )
    jobs.upsert_latest_readings(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        read_output_table(spark, tmp_path / "latest"),
        jobs.upsert_latest_readings,
        awkward_dir,
    )
    valid_readings_sql = "gene_readings JOIN numbers USING (raw_value) WHERE patient_id || gene_id IS NOT NULL"
    n_invalid = count(awkward_dir, "gene_readings") - count(
        awkward_dir, valid_readings_sql
    )
    assert read_output_table(spark, tmp_path / "quarantine").count() == n_invalid


def test_upsert_does_not_overwrite_newer_row_with_late_data(spark, tmp_path):
    batches = [
        [("a", 5, "new")],
        [("a", 1, "late"), ("b", None, "undated")],
        [("c", 1, "c")],
        [("b", 0, "dated")],
    ]
    batch_dfs = [
        local_table(spark, batch, "key string, time int, value string")
        for batch in batches
    ]
    for batch_df in batch_dfs:
        upsert(Output(spark, str(tmp_path)), batch_df, ["key"], ["time"])
    assert collect_sorted_tuples(read_output_table(spark, tmp_path)) == [
        ("a", 5, "new"),
        ("b", 0, "dated"),
        ("c", 1, "c"),
    ]


def test_apply_diagnoses_is_idempotent(spark, awkward_dir, tmp_path):
    jobs.t_scores_after_rediagnosis(spark, awkward_dir, str(tmp_path))
    study = Study(spark, awkward_dir)
    updated_df = read_output_table(spark, tmp_path / "matrix")
    assert collect_sorted_tuples(updated_df) != collect_sorted_tuples(study.rows)
    assert collect_sorted_tuples(
        jobs.apply_diagnoses(updated_df, study.table("diagnosis_updates"))
    ) == collect_sorted_tuples(updated_df)
    n_unmatched = count(
        awkward_dir, "diagnosis_updates ANTI JOIN expression_rows USING (patient_id)"
    )
    assert (
        read_output_table(spark, tmp_path / "unmatched_updates").count()
        == n_unmatched
        > 0
    )


def test_monthly_report_resumes_from_first_incomplete_month(
    spark, awkward_dir, tmp_path
):
    job = jobs.incremental_cluster_report
    with stop_before_completing("2024-02"):
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), job, awkward_dir)
    entries = Output(spark, str(tmp_path / "ledger")).versions()
    assert [(entry.number, entry.label[:7]) for entry in entries] == [
        (1, "2024-01"),
        (3, "2024-02"),
        (4, "2024-03"),
    ]
    n_null_timestamps = count(awkward_dir, "expression_rows WHERE measured_at IS NULL")
    assert (
        read_output_table(spark, tmp_path / "quarantine").count()
        == n_null_timestamps
        > 0
    )


def test_late_arriving_rows_trigger_backfill_from_affected_month(spark, tmp_path):
    job = jobs.incremental_cluster_report
    tables = StudyGenerator(seed=0).tables()
    rows = tables.pop("expression_rows")
    late_rows = [row for row in rows if row[4] and row[4].month == 2][::2]
    data_dir = write_study(
        tmp_path / "study",
        **tables,
        expression_rows=[row for row in rows if row not in late_rows],
    )
    job(spark, data_dir, str(tmp_path / "out"))
    add_part(tmp_path / "study", "expression_rows", late_rows)
    assert_matches_sql(job(spark, data_dir, str(tmp_path / "out")), job, data_dir)
    entries = Output(spark, str(tmp_path / "out" / "ledger")).versions()
    assert [entry.label[5:7] for entry in entries] == ["01", "02", "03", "02", "03"]


def create_single_gene_study(study_dir):
    """Write a single-gene study with four cases and three controls, all measured in January."""
    rows = [
        (i, f"P{i}", "4" if i < 4 else "1", 1, START, [value])
        for i, value in enumerate("5793123")
    ]
    genes = [(2, "g")]
    clusters = [("c", None, None, None, "g")]
    return write_study(
        study_dir, expression_rows=rows, gene_columns=genes, gene_clusters=clusters
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.incremental_cluster_report,
        partial(stream_cluster_ranking, files_per_batch=1),
    ],
)
def test_large_offsetting_updates_preserve_t_score_precision(spark, tmp_path, job):
    data_dir = create_single_gene_study(tmp_path)
    for month, value in ((1, "1e9"), (2, "-1e9")):
        row = (10 + month, "P0", "4", 1, START.replace(month=month), [value])
        add_part(tmp_path, "expression_rows", [row])
    assert max(job(spark, data_dir).collect()).t_score == pytest.approx(3.296654)


def test_ledger_rejects_changed_catalog(spark, tmp_path):
    data_dir = create_single_gene_study(tmp_path / "study")
    jobs.incremental_cluster_report(spark, data_dir, str(tmp_path / "out"))
    add_part(tmp_path / "study", "gene_clusters", [("c", None, None, None, "g")])
    with pytest.raises(ValueError, match="another catalogue"):
        jobs.incremental_cluster_report(spark, data_dir, str(tmp_path / "out"))


def test_updating_existing_subject_reads_one_bucket_regardless_of_ledger_length(
    spark, tmp_path, monkeypatch
):
    study = Study(spark, create_single_gene_study(tmp_path))
    original_totals = ScoreLedger._totals
    file_counts = []

    def totals_spy(ledger, buckets):
        totals_df = original_totals(ledger, buckets)
        file_counts.append(len(totals_df.inputFiles()))
        return totals_df

    ledger = ScoreLedger(
        Output(spark, str(tmp_path / "ledger")), study.matrix, study.index
    )
    ledger.add("0", study.matrix.rows, after=None)
    monkeypatch.setattr(ScoreLedger, "_totals", totals_spy)
    for batch_id in range(3):
        ledger.add(
            str(batch_id + 1),
            study.matrix.rows.where("row_id = 0"),
            after=str(batch_id),
        )
    assert set(file_counts) == {1}
    assert collect_sorted_tuples(ledger.report("3"), "n_case", "mean_case") == [
        (4, (4 * 5 + 7 + 9 + 3) / 4)
    ]
