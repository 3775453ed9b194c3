"""Test the output tables written by the data quality jobs."""

import numpy as np

from cohortlens.plans.quality.checks import row_quality_outliers
from cohortlens.plans.quality.corrections import quantile_normalize
from cohortlens.sources.study import Study
from tests.support import read_output_table, collect_sorted_tuples


def test_every_row_is_written_unchanged_to_valid_or_flagged_output(
    spark, awkward_dir, tmp_path
):
    quality_df = row_quality_outliers(spark, awkward_dir, output_dir=str(tmp_path))
    valid_df = read_output_table(spark, tmp_path / "sound")
    flagged_df = read_output_table(spark, tmp_path / "flagged")
    source_df = Study(spark, awkward_dir).rows
    assert (
        collect_sorted_tuples(valid_df, "row_id")
        == collect_sorted_tuples(quality_df.where("verdict = 'ok'"), "row_id")
        != []
    )
    assert collect_sorted_tuples(
        valid_df.union(flagged_df.select(*source_df.columns))
    ) == collect_sorted_tuples(source_df)


def test_quantile_normalize_writes_rows_with_equal_sums(spark, awkward_dir, tmp_path):
    quantile_normalize(spark, awkward_dir, str(tmp_path))
    row_sums = [
        sum(row["values"]) for row in read_output_table(spark, tmp_path).collect()
    ]
    np.testing.assert_allclose(row_sums, row_sums[0])
