"""Test which records the loaders write and which they quarantine. Malformed inputs are synthetic."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from cohortlens.plans.loading.catalog_files import archive_file, load_catalog_file
from cohortlens.plans.loading.matrix_files import (
    load_matrix_cells,
    load_matrix_file,
    type_file,
    validate_file,
)
from cohortlens.sources.outputs import Output
from cohortlens.sources.text import read_delimited, read_lines, write_rows
from cohortlens.sources.wide_table import deduplicate_column_names, read_table
from tests.support import (
    read_text_output,
    read_output_table,
    collect_sorted_tuples,
    write_study,
)


def write_text_file(directory, *lines):
    path = directory / "input.csv"
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def test_matrix_load_is_idempotent_after_interrupted_run(spark, tmp_path):
    path = write_text_file(
        tmp_path, "PATIENT_ID,DIAGNOSIS,7,8", "a,4,1.5,NA,surplus", "stray", "b,1,2"
    )
    output = Output(spark, str(tmp_path / "out"))
    initial_df = load_matrix_file(spark, path, output.path)
    with pytest.raises(InterruptedError), (
        output / "cells"
    ).new_version() as uncommitted_path:
        initial_df.limit(1).write.parquet(uncommitted_path)
        raise InterruptedError
    assert (output / "cells").read().count() == 3

    load_matrix_file(spark, path, output.path)
    cells_df = (output / "cells").read()
    assert collect_sorted_tuples(
        cells_df, "line_id", "cohort", "gene_id", "value", "is_missing"
    ) == [
        (2, "ad", "7", 1.5, False),
        (2, "ad", "8", 0, True),
        (4, "nci", "7", 2, False),
    ]
    assert collect_sorted_tuples((output / "quarantine").read()) == [(3, "stray")]


def test_lines_are_filtered_by_cohort_before_explode(
    spark, tmp_path, monkeypatch, capsys
):
    written_dfs = {}
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path):
        written_dfs[path.rpartition("/")[2]] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    load_matrix_file(
        spark, write_text_file(tmp_path, "PATIENT_ID,DIAGNOSIS,7", "a,4,1", "b,1,2")
    )
    for cohort in ("nci", "mci", "ad", "other"):
        written_dfs[f"cohort={cohort}"].explain()
        post_explode_plan, _, pre_explode_plan = capsys.readouterr().out.partition(
            "Generate"
        )
        assert "Sort" not in post_explode_plan and "Exchange" not in post_explode_plan
        assert f"= {cohort})" in pre_explode_plan


def test_irregular_and_duplicate_lines_are_each_assigned_one_cohort(spark, tmp_path):
    lines = [
        "ID,CODE,7,8",
        "a,4,1,NA",
        "b,,2",
        ", 4,3",
        "c,1",
        "d,1,",
        "",
        None,
        "ID,CODE,7,8",
    ]
    data_dir = write_study(
        tmp_path / "study", matrix_lines=[*enumerate(lines), (1, "a,4,5")]
    )
    cells_df = load_matrix_cells(spark, data_dir, str(tmp_path / "out"))
    for df in (cells_df, read_output_table(spark, tmp_path / "out" / "cells")):
        assert collect_sorted_tuples(
            df, "line_id", "cohort", "gene_id", "raw_value"
        ) == [
            (1, "ad", "7", "1"),
            (1, "ad", "7", "5"),
            (1, "ad", "8", "NA"),
            (2, "other", "7", "2"),
            (3, "other", "7", "3"),
            (5, "nci", "7", ""),
        ]
    assert load_matrix_cells(spark, write_study(tmp_path / "empty")).isEmpty()


def test_load_is_not_committed_when_a_partition_write_fails(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    original_parquet = DataFrameWriter.parquet
    load_matrix_file(spark, write_text_file(tmp_path, "ID,CODE,7", "a,4,1"), output_dir)

    def fail_on_nci_partition(writer, path):
        if path.endswith("cohort=nci"):
            raise InterruptedError
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_on_nci_partition)
    with pytest.raises(InterruptedError):
        load_matrix_file(
            spark, write_text_file(tmp_path, "ID,CODE,7", "b,4,2", "c,1,3"), output_dir
        )
    assert collect_sorted_tuples(
        read_output_table(spark, tmp_path / "out" / "cells"), "patient_id"
    ) == [("a",)]


def test_validation_splits_file_into_clean_and_quarantined_lines(spark, tmp_path):
    header = "PATIENT_ID,DIAGNOSIS,7,8"
    path = write_text_file(tmp_path, header, "a,4,1,NA", header, "a,1,x", "b,NA,,2")
    validate_file(spark, path, str(tmp_path / "out"))
    clean_text = read_text_output(
        Output(spark, str(tmp_path / "out" / "clean")).current()
    )
    assert clean_text == f"{header}\na,4,1,NA\nb,NA,,2\n"
    quarantined_rows = collect_sorted_tuples(
        read_output_table(spark, tmp_path / "out" / "quarantine"),
        "line_id",
        "line",
        "reasons.problem",
    )
    assert quarantined_rows == [
        (3, header, ["header_copy"]),
        (
            4,
            "a,1,x",
            ["bad_cells", "conflicting_diagnosis", "repeated_patient", "short"],
        ),
    ]


def test_type_file_infers_schema_and_deduplicates_column_names(spark, tmp_path):
    path = write_text_file(
        tmp_path, "ID,DIAGNOSIS,7,7,a.b c,none", "a,4, 12\t,1.5,1,NA", "b,NA,-3,2,word"
    )
    type_file(spark, path, str(tmp_path / "out"))
    typed_df = read_output_table(spark, tmp_path / "out")
    assert typed_df.columns == ["ID", "DIAGNOSIS", "7", "7_2", "a.b c", "none"]
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "bigint",
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert collect_sorted_tuples(typed_df) == [
        ("a", 4, 12, 1.5, "1", None),
        ("b", None, -3, 2.0, "word", None),
    ]


def test_deduplication_suffix_avoids_column_name_collisions():
    assert deduplicate_column_names(["a", "A", "a_2", ""]) == ["a", "A_3", "a_2", "_2"]


def test_malformed_catalog_lines_are_quarantined_with_raw_text(spark, tmp_path):
    malformed_lines = ['2,"open,,Human,7', "3,cut"]
    path = write_text_file(
        tmp_path,
        "id,name,synonyms,organism,members",
        '1,"a, ""b""",NA,,7;;7',
        *malformed_lines,
    )
    catalog_df = load_catalog_file(spark, path, str(tmp_path / "out"))
    assert collect_sorted_tuples(catalog_df) == [
        (2, "1", 'a, "b"', None, None, "7;;7", 2)
    ]
    assert collect_sorted_tuples(
        read_output_table(spark, tmp_path / "out" / "quarantine")
    ) == list(enumerate(malformed_lines, 3))


def test_archive_splits_on_every_comma_and_rejects_overwrite(spark, tmp_path):
    path = write_text_file(tmp_path, '"β, γ",', "")
    archive_uri = (tmp_path / "archive").as_uri()
    assert collect_sorted_tuples(archive_file(spark, path, archive_uri)) == [
        (1, 0, '"β'),
        (1, 1, ' γ"'),
        (1, 2, ""),
        (2, 0, ""),
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        archive_file(spark, path, archive_uri)


def test_delimiter_is_treated_as_literal(spark, tmp_path):
    df = read_delimited(
        spark, write_text_file(tmp_path, "a|b ", "| c\t"), sep="|", strip_last=True
    )
    write_rows(df, str(tmp_path / "out"))
    assert read_text_output(tmp_path / "out") == "a,b\n,c\n"


def test_read_table_parses_quoted_fields_and_infers_schema(spark, tmp_path):
    df = read_table(
        spark, write_text_file(tmp_path, "id,name,level", '1,"a, ""b""",NA', "2,c,0.5")
    )
    assert df.dtypes == [("id", "int"), ("name", "string"), ("level", "double")]
    assert collect_sorted_tuples(df) == [(1, 'a, "b"', None), (2, "c", 0.5)]


def test_part_files_are_sorted_numerically_beyond_five_digits(spark, tmp_path):
    for number in (99_998, 99_999, 100_000):
        (tmp_path / f"part-{number:05d}.txt").write_text(f"{number}\n")
    text_file = read_lines(spark, str(tmp_path), numbered=True)
    assert text_file.header == "99998"
    assert collect_sorted_tuples(text_file.lines) == [
        (1, "99998"),
        (2, "99999"),
        (3, "100000"),
    ]
