"""Test rankings and cluster reports built from text files against hand-computed values."""

import csv
import gzip

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.cohorts import exclude_codes, label_arms, select_arms
from cohortlens.operators.contrasts import arm_moments, arm_stats, t_scores
from cohortlens.operators.joins import local_table
from cohortlens.operators.matrix import melt_matrix
from cohortlens.operators.ranking import sort_by_t
from cohortlens.operators.reports import set_report
from cohortlens.operators.scoring import (
    ARM_SUBJECT_KEY,
    ClusterIndex,
    arm_scores,
    score_sets,
)
from cohortlens.plans.ranking.raw_files import (
    NAMED_COLUMNS,
    answer_top_k_requests,
    preview_files,
    rank_files,
    rank_named_files,
    report_clusters,
    report_files,
)
from cohortlens.sources.catalog_file import read_catalog
from cohortlens.sources.matrix_file import read_matrix
from cohortlens.sources.outputs import Output
from tests import worked_example
from tests.support import read_output_table, collect_sorted_tuples
from tests.worked_example import CATALOG, MATRIX, REPORT

HEADER, *DATA_LINES = MATRIX.splitlines(keepends=True)
EXPECTED = {row[0]: pytest.approx(row, abs=1e-6) for row in REPORT}


def report(spark, input_dir, matrix=MATRIX, catalog=CATALOG):
    rows = report_files(
        spark, *worked_example.write(input_dir, matrix, catalog)
    ).collect()
    assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
    return {row.cluster_id: tuple(row)[1:] for row in rows}


def read(spark, paths):
    return read_matrix(spark, paths[0]), read_catalog(spark, paths[1])


def test_report_matches_expected_statistics_in_rank_order(spark, tmp_path):
    assert list(report(spark, tmp_path).items()) == list(EXPECTED.items())


@pytest.mark.parametrize(("k", "n_rows"), [(-1, 0), (0, 0), (3, 3), (10**30, 8)])
def test_rank_files_accepts_any_integer_k(spark, example, k, n_rows):
    top_rows = rank_files(spark, *example, k).orderBy("rank").collect()
    assert [row.cluster_id for row in top_rows] == list(EXPECTED)[:n_rows]


def test_report_ignores_line_order_duplicate_headers_and_invalid_lines(spark, tmp_path):
    invalid_lines = ["\n", "stray\n", HEADER, "P12,7,1,1,1,1,1\n", "P13,4\n"]
    matrix = "".join([HEADER, *invalid_lines, *reversed(DATA_LINES), HEADER]).replace(
        "\n", "\r\n"
    )
    assert (
        report(spark, tmp_path, matrix, CATALOG + '1,"unclosed,x,x,103\n') == EXPECTED
    )


def test_non_finite_cells_count_as_missing(spark, tmp_path):
    matrix = MATRIX.replace("5,NA\n", "5,nan\n").replace("5,\n", "5,inf\n")
    assert report(spark, tmp_path, matrix) == EXPECTED


def test_cluster_with_overflowing_sum_is_ranked_last(spark, tmp_path):
    rows = report(spark, tmp_path, MATRIX + "P12,4,1e308,1e308,1,5,1\n")
    t_values = [row[1] for row in rows.values()]
    assert rows["1"][1] is None
    assert t_values == sorted(t_values, key=lambda t: t is None)


def test_catalog_merges_members_of_duplicate_ids_and_parses_quoted_commas(
    spark, tmp_path
):
    rows = report(spark, tmp_path, catalog=CATALOG + '2,"a, ""b""",x,y,102\n')
    assert rows["2"][1:] == rows["3"][1:]


def test_duplicate_lines_are_summed_into_one_subject_score(spark, tmp_path):
    _, _, _, mean_control, _, n_control, *_ = report(
        spark, tmp_path, MATRIX + DATA_LINES[0]
    )["1"]
    assert (n_control, mean_control) == (3, 6)


def test_ranks_matrix_with_25000_genes(spark, tmp_path):
    extra_gene_names = "".join(f"x{gene}," for gene in range(25_000))
    split_lines = [line.split(",", 2) for line in MATRIX.splitlines(keepends=True)]
    wide_lines = [
        f"{patient_id},{diagnosis},{'1,' * 25_000 if i else extra_gene_names}{rest}"
        for i, (patient_id, diagnosis, rest) in enumerate(split_lines)
    ]
    assert report(spark, tmp_path, "".join(wide_lines)) == EXPECTED


def test_reads_mixed_compression_part_files_from_path_with_special_characters(
    spark, example, tmp_path
):
    input_dir = tmp_path / "50% of a+b"
    input_dir.mkdir()
    (input_dir / "part-0.csv").write_text("")
    (input_dir / "part-1.csv.gz").write_bytes(
        gzip.compress((HEADER + DATA_LINES[0]).encode())
    )
    (input_dir / "part-2.csv").write_text("".join(DATA_LINES[1:]))
    rows = report_files(spark, str(input_dir), example[1]).collect()
    assert {row.cluster_id: tuple(row)[1:] for row in rows} == EXPECTED


def test_intermediate_stages(spark, example):
    matrix, catalog = read(spark, example)
    scores_df = arm_scores(matrix, catalog)
    assert melt_matrix(matrix).count() == 55
    assert scores_df.count() == 56
    assert collect_sorted_tuples(arm_moments(scores_df))[0] == (
        "1",
        3,
        15,
        81,
        4,
        52,
        726,
    )
    assert [row.cluster_id for row in sort_by_t(t_scores(scores_df)).collect()] == list(
        EXPECTED
    )


def test_t_score_is_negated_by_swapping_arms_and_is_scale_invariant(spark, example):
    matrix, catalog = read(spark, example)
    swapped_matrix = matrix.transform(select_arms, control=("4", "5"), case=("1",))
    scores_df = score_sets(
        swapped_matrix, ClusterIndex.of(catalog, matrix), ARM_SUBJECT_KEY
    )
    scaled_df = scores_df.withColumn("score", F.col("score") * 0.1).repartition(5)
    expected = {cluster_id: t and -t for cluster_id, t, *_ in REPORT}
    assert dict(
        collect_sorted_tuples(t_scores(scaled_df), "cluster_id", "t_score")
    ) == pytest.approx(expected, abs=1e-6)


def test_variance_is_stable_with_large_offset_and_zero_for_constant_values(spark):
    rows = [("a", "case", 1e9 + delta) for delta in (1, 2, 3)] + [
        ("a", "control", 0.1)
    ] * 49
    scores_df = local_table(
        spark, rows, "cluster_id string, arm string, score double"
    ).repartition(7)
    stats = arm_stats(scores_df).first()
    assert (stats.var_case, stats.var_control) == (pytest.approx(2 / 3), 0)


def test_deny_list_rule_labels_unknown_codes_as_cases(spark):
    samples_df = local_table(
        spark, zip(["1", "2", "4", "7", "NA", None]), "diagnosis string"
    )
    labelled_df = label_arms(exclude_codes(samples_df), case=None)
    assert collect_sorted_tuples(labelled_df) == [
        (None, "case"),
        ("1", "control"),
        ("4", "case"),
        ("7", "case"),
    ]


def test_cluster_reports_drop_samples_with_missing_gene_values(spark, example):
    rows = collect_sorted_tuples(
        report_clusters(spark, *example, [" 007", "1", "6", "42", "seven"])
    )
    assert [row[1:4] for row in rows] == [
        ("7", "ok", 0),
        ("1", "ok", 0),
        ("6", "ok", 2),
        ("42", "no_such_id", None),
        (None, "invalid", None),
    ]
    assert rows[0][4:] == pytest.approx(
        (2.952927, 11.666667, 4, 3, 2, 3.771236, 2), abs=1e-6
    )
    assert ("1", *rows[1][4:]) == EXPECTED["1"]
    assert rows[2][4:] == (None, None, None, 0, 0, None, None)


def test_set_report_policies(spark, example):
    matrix, catalog = read(spark, example)
    ids_df = local_table(spark, zip(["5", "7"]), "cluster_id string")
    zero_filled_rows = collect_sorted_tuples(
        set_report(matrix, catalog, ids_df, missing="zero").drop("found", "n_unmatched")
    )
    assert zero_filled_rows == [EXPECTED["5"], EXPECTED["7"]]
    with pytest.raises(KeyError, match="Cluster 5"):
        set_report(matrix, catalog, ids_df, on_unknown="error")
    with pytest.raises(ValueError, match="missing"):
        set_report(matrix, catalog, ids_df, missing="skip")


def test_invalid_top_k_requests_are_reported(spark, example, tmp_path):
    request_rows = [
        (1, "top_k", " 2"),
        (2, "top_k", "two"),
        (3, "top_k", None),
        (4, "top_k", "-1"),
    ]
    requests_df = local_table(
        spark, request_rows, "request_id bigint, kind string, argument string"
    )
    output = Output(spark, str(tmp_path))
    responses_df = answer_top_k_requests(spark, *example, requests_df, output)
    assert collect_sorted_tuples(responses_df, "request_id", "rank", "cluster_id") == [
        (1, 1, "1"),
        (1, 2, "8"),
    ]
    assert collect_sorted_tuples((output / "invalid_requests").read()) == [
        (2, "two"),
        (3, None),
    ]


def test_preview_writes_moments_and_top_clusters(spark, example, tmp_path):
    preview_files(spark, *example, k=2, output_dir=str(tmp_path))
    output = Output(spark, str(tmp_path))
    moments = collect_sorted_tuples((output / "moments_preview").read())
    assert [row[0] for row in moments] == ["1", "10", "2", "3", "4"]
    assert collect_sorted_tuples(
        (output / "top_clusters").read(), "rank", "cluster_id"
    ) == [(1, "1"), (2, "8")]


def reformat_csv(text, quote="", step=1):
    """Wrap each CSV field in ``quote`` and reverse the column order if ``step`` is -1."""
    rows = csv.reader(text.splitlines())
    return "".join(
        ",".join(quote + field + quote for field in row[::step]) + "\n" for row in rows
    )


@pytest.mark.parametrize(
    ("quote", "step", "columns"),
    [('"', 1, ()), ("", -1, NAMED_COLUMNS), ('"', -1, NAMED_COLUMNS)],
)
def test_quoted_fields_and_named_columns_produce_same_report(
    spark, tmp_path, quote, step, columns
):
    paths = worked_example.write(
        tmp_path, *(reformat_csv(text, quote, step) for text in (MATRIX, CATALOG))
    )
    rows = report_files(spark, *paths, quoted=bool(quote), columns=columns).collect()
    assert [tuple(row)[1:] for row in rows] == list(EXPECTED.values())


def test_rank_named_files_preserves_quoted_commas_and_writes_report(spark, tmp_path):
    matrix = MATRIX.replace("P04", '"Doe, ""J"""').replace(",101,", ',"1,01",')
    paths = worked_example.write(
        tmp_path, matrix, CATALOG.replace("101;102", '"1,01;102"')
    )
    rank_named_files(spark, *paths, output_dir=str(tmp_path / "out"))
    assert (
        collect_sorted_tuples(read_output_table(spark, tmp_path / "out"))[0][1:]
        == EXPECTED["1"]
    )


def test_missing_column_error_includes_column_name(spark, example):
    with pytest.raises(ValueError, match="no column 'genes'"):
        rank_named_files(spark, *example, columns=[*NAMED_COLUMNS[:3], "genes"])


def test_unknown_codes_are_cases_only_under_deny_rule(spark, tmp_path):
    recoded_matrix = MATRIX.replace("P06,5", "P06,7").replace("P07,5", "P07,")
    paths = worked_example.write(tmp_path, recoded_matrix)
    assert report_files(spark, *paths).first().n_case == 2
    assert tuple(report_files(spark, *paths, rule="deny").first())[1:] == EXPECTED["1"]
    assert report_clusters(spark, *paths, ["1"], rule="deny").first().n_case == 4
