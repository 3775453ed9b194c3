"""Test the files and tables written by the reshaping jobs."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.csv_fields import unescape_field
from cohortlens.operators.transpose import concat_blocks, transpose_matrix
from cohortlens.plans.ranking.stored import cluster_ranking
from cohortlens.plans.reshaping.exports import export_file, restore_export
from cohortlens.plans.reshaping.tables import (
    readings_to_matrix,
    split_by_cohort,
    transpose_by_cohort,
)
from cohortlens.plans.steps import samples as sample_steps
from cohortlens.plans.steps.files import export_cohorts
from cohortlens.sources.exports import write_cohort_matrices
from cohortlens.sources.matrix_file import read_matrix
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import Study
from tests import worked_example
from tests.awkward_study import START
from tests.support import (
    read_text_output,
    setting,
    read_output_table,
    collect_sorted_tuples,
    write_study,
)
from tests.worked_example import MATRIX

AD_EXPORT = """\
PATIENT_ID,P04,P05,P06,P07,
DIAGNOSIS,4,4,5,5,
101,5,7,9,3,
102,6,5,10,7,
103,2,1,3,2,
104,5,5,5,5,
105,4,,8,6,
"""


def read_exported_matrix(spark, output_dir, name):
    return read_text_output(
        Path(Output(spark, str(output_dir)).current(), f"matrix={name}")
    )


def test_export_preserves_line_order_across_input_splits(spark, example, tmp_path):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "40"):
        export_file(spark, example[0], str(tmp_path))
    assert read_exported_matrix(spark, tmp_path, "ad") == AD_EXPORT
    tagged_lines = read_exported_matrix(spark, tmp_path, "tagged").splitlines()
    assert tagged_lines[1] == "DIAGNOSIS,1,1,1,4,4,5,5,2,3,6,NA,"
    assert (
        tagged_lines[6]
        == "105,(1;1),(NA;1),(3;1),(4;4),(;4),(8;5),(6;5),(2;2),(6;3),(7;6),(9;NA),"
    )


def test_rerun_overwrites_export_and_empty_cohort_keeps_row_labels(
    spark, example, tmp_path
):
    export_file(spark, example[0], str(tmp_path / "out"))
    small_matrix_path, _ = worked_example.write(
        tmp_path, "PATIENT_ID,DIAGNOSIS,7\nP1,4,2\n"
    )
    assert export_file(spark, small_matrix_path, str(tmp_path / "out")).count() == 15
    assert (
        read_exported_matrix(spark, tmp_path / "out", "ad")
        == "PATIENT_ID,P1,\nDIAGNOSIS,4,\n7,2,\n"
    )
    assert (
        read_exported_matrix(spark, tmp_path / "out", "mci")
        == "PATIENT_ID,\nDIAGNOSIS,\n7,\n"
    )


@pytest.mark.parametrize("cells_per_block", [1, 14, 10_000])
def test_part_files_contain_complete_lines_at_any_block_size(
    spark, example, tmp_path, monkeypatch, cells_per_block
):
    monkeypatch.setattr(
        "cohortlens.operators.transpose.MAX_CELLS_PER_BLOCK", cells_per_block
    )
    monkeypatch.setattr("cohortlens.sources.exports.READ_BYTES", 5)
    output_dir = tmp_path / "by gène 100%"
    returned_rows = collect_sorted_tuples(
        export_file(spark, example[0], str(output_dir)), "matrix", "line"
    )
    part_contents = [
        part_file.read_text() for part_file in output_dir.glob("*/matrix=ad/part-*")
    ]
    assert len(part_contents) > 1 and all(
        content.endswith(",\n") for content in part_contents
    )
    assert read_exported_matrix(spark, output_dir, "ad") == AD_EXPORT
    raw_text_df = spark.read.text(Output(spark, str(output_dir)).current())
    assert collect_sorted_tuples(raw_text_df, "matrix", "value") == returned_rows
    assert collect_sorted_tuples(
        restore_export(spark, str(output_dir)), "line"
    ) == list(zip(MATRIX.splitlines()[1:]))


def test_export_preserves_commas_and_line_breaks(spark, tmp_path):
    texts = ["a,b", "a;b", "a%2Cb", "50%\r\n%25"]
    rows = [(i, text, "4", 1, None, [text]) for i, text in enumerate(texts)]
    data_dir = write_study(tmp_path, expression_rows=rows, gene_columns=[(2, "g,1%2C")])
    blocks_df = export_cohorts(spark, data_dir).where("matrix = 'ad'")
    assert collect_sorted_tuples(
        blocks_df.select("pos", F.transform("items", unescape_field))
    ) == [
        (0, ["PATIENT_ID", *texts]),
        (1, ["DIAGNOSIS", *"4444"]),
        (2, ["g,1%2C", *texts]),
    ]


def test_pivot_preserves_patient_id_containing_comma(spark, tmp_path):
    reading = (1, "Doe, J", "4", "g,1", "2.5", START, START)
    data_dir = write_study(
        tmp_path / "study", gene_readings=[reading], gene_columns=[(2, "g,1")]
    )
    readings_to_matrix(spark, data_dir, str(tmp_path / "out"))
    matrix = read_matrix(spark, str(tmp_path / "out"))
    unescaped_df = matrix.rows.select(
        unescape_field(F.col("patient_id")), "diagnosis", "cells"
    )
    assert (matrix.genes, collect_sorted_tuples(unescaped_df)) == (
        ("g%2C1",),
        [("Doe, J", "4", ["2.5"])],
    )


def test_header_exceeding_max_width_raises_instead_of_truncating(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("cohortlens.operators.matrix.MAX_WIDTH", 3)
    with pytest.raises(ValueError, match="at most 3 gene columns"):
        readings_to_matrix(spark, awkward_dir)


def test_transpose_packs_sparse_row_ids_into_blocks_and_preserves_header_gaps(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cohortlens.operators.transpose.MAX_CELLS_PER_BLOCK", 12)
    rows = [
        (i * 10**6, f"P{i}", "14"[i % 2], 1, None, ["x", "y", str(i)])
        for i in range(10)
    ]
    data_dir = write_study(tmp_path, expression_rows=rows, gene_columns=[(4, "g")])
    blocks_df = sample_steps.transpose_matrix(spark, data_dir)
    assert collect_sorted_tuples(
        blocks_df.where("name = 'g'"), "cohort", "pos", "block", "items"
    ) == [
        ("ad", 4, 0, list("1357")),
        ("ad", 4, 1, ["9"]),
        ("mci", 4, None, []),
        ("nci", 4, 0, list("0246")),
        ("nci", 4, 1, ["8"]),
        ("other", 4, None, []),
    ]
    slice_df = sample_steps.slice_matrix(spark, data_dir).where(
        "cohort = 'ad' AND slot = 2"
    )
    assert collect_sorted_tuples(slice_df, "pos", "item") == [
        (0, "P3"),
        (1, "4"),
        (4, "3"),
    ]


def test_cohort_diagnosis_codes_are_configurable(spark, example, tmp_path):
    write_cohort_matrices(
        read_matrix(spark, example[0]), str(tmp_path / "out"), {"ad": ("4",)}
    )
    assert read_exported_matrix(spark, tmp_path / "out", "ad").startswith(
        "PATIENT_ID,P04,P05,\n"
    )


@pytest.mark.parametrize("cells_per_block", [1, 30, 10_000])
def test_transposed_blocks_concatenate_into_source_columns(
    spark, example, monkeypatch, cells_per_block
):
    monkeypatch.setattr(
        "cohortlens.operators.transpose.MAX_CELLS_PER_BLOCK", cells_per_block
    )
    blocks_df = transpose_matrix(read_matrix(spark, example[0]))
    columns = collect_sorted_tuples(
        blocks_df.groupBy("pos", "name").agg(F.flatten(concat_blocks("items")))
    )
    assert [(name, *items) for _, name, items in columns] == list(
        zip(*csv.reader(MATRIX.splitlines()))
    )


def test_single_cohort_partition_matches_source_rows(spark, awkward_dir, tmp_path):
    for _ in range(2):
        split_by_cohort(spark, awkward_dir, str(tmp_path))
    cases_df = spark.read.parquet(f"{Output(spark, str(tmp_path)).current()}/cohort=ad")
    source_df = Study(spark, awkward_dir).rows.where("diagnosis IN ('4', '5')")
    assert collect_sorted_tuples(cases_df, *source_df.columns) == collect_sorted_tuples(
        source_df
    )


def test_stored_row_ids_align_with_gene_major_values(spark, awkward_dir, tmp_path):
    transpose_by_cohort(spark, awkward_dir, str(tmp_path))
    blocks_df = read_output_table(spark, tmp_path / "genes").join(
        read_output_table(spark, tmp_path / "samples"), ["cohort", "block"]
    )
    cells_df = blocks_df.where("pos = 3").select(
        F.inline(F.arrays_zip("row_ids", "cell_values"))
    )
    matrix = Study(spark, awkward_dir).matrix
    assert collect_sorted_tuples(cells_df) == collect_sorted_tuples(
        matrix.rows.select("row_id", matrix.numbers()[1])
    )


def test_pivoted_readings_round_trip_through_matrix_file(spark, awkward_dir, tmp_path):
    patients_df = readings_to_matrix(spark, awkward_dir, str(tmp_path))
    matrix = read_matrix(spark, str(tmp_path))
    assert matrix.header == Study(spark, awkward_dir).matrix.header
    lines_df = matrix.rows.select("patient_id", "diagnosis", F.array_join("cells", ","))
    assert collect_sorted_tuples(lines_df) == collect_sorted_tuples(
        patients_df.drop("n_filled")
    )


def test_ranking_is_written_as_csv_in_rank_order(spark, awkward_dir, tmp_path):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        ranking = collect_sorted_tuples(
            cluster_ranking(spark, awkward_dir, str(tmp_path))
        )
    part_files = sorted(
        Path(Output(spark, str(tmp_path)).current().removeprefix("file:")).glob(
            "part-*"
        )
    )
    written_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text("utf-8").splitlines())
    ]
    assert len(part_files) > 1
    assert [
        (int(row["rank"]), row["cluster_id"], row["cluster_name"])
        for row in written_rows
    ] == [
        (rank, cluster_id, "NA" if name is None else name)
        for rank, cluster_id, name, _ in ranking
    ]
