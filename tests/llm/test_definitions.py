"""Check corpus jobs that can be expressed in SQL against their reference queries."""

import pytest

from cohortlens.llm.jobs import deduplicate_lines, group_near_duplicates
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, make_texts_df
from tests.support import assert_matches_sql

DEFINED_JOBS = [deduplicate_lines, group_near_duplicates]


@pytest.mark.parametrize("job", DEFINED_JOBS)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), job, sample_dir)


@pytest.mark.parametrize("job", DEFINED_JOBS)
def test_job_matches_reference_sql_on_edge_cases_and_duplicates(spark, tmp_path, job):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(0),
        f"{prose(0)}\nmore",
        "a\n" * 9,
        "\n" * 9,
    ]
    make_texts_df(spark, enumerate(texts, -3)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_matches_sql(job(spark, str(tmp_path)), job, str(tmp_path))
