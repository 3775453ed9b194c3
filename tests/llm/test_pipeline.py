"""End-to-end tests for the corpus pipeline and query plan checks for its Spark-native jobs."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from cohortlens.llm import jobs
from cohortlens.llm.corpus import read_table
from cohortlens.operators.joins import local_table
from cohortlens.workspace import stage
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_duplicate_groups,
    prose,
    with_conflicting_columns,
    tokenize_words,
)
from tests.llm.test_repeated_lines import reference_line_dedup


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, sample_labels
):
    docs = read_table(spark, sample_dir, "documents")
    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == local_table(spark, [], DOCUMENT_SCHEMA).dtypes
        docs = stage(transform(spark, docs, sample_dir))
        stage_outputs.append(docs.collect())
    filtered, line_deduped, doc_deduped = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs[:3]
    )
    mixed, packed = stage_outputs[3:]

    misclassified_ids = [
        i for i, label in sample_labels.items() if (i in filtered) != label["quality"]
    ]
    assert len(misclassified_ids) <= 0.01 * len(sample_labels)
    assert line_deduped == {
        doc_id: text for doc_id, text in reference_line_dedup(filtered).items() if text
    }
    assert doc_deduped == {
        min_id: line_deduped[min_id]
        for min_id in brute_force_duplicate_groups(line_deduped, 80).values()
    }
    assert all(
        (row.text, row.n_chars) == (doc_deduped[row.doc_id], len(row.text))
        for row in mixed
    )
    n_words = sum(len(tokenize_words(text)) for text in doc_deduped.values())
    assert sum(len(tokenize_words(row.text)) for row in mixed) == pytest.approx(
        1.5 * n_words, rel=0.01
    )
    first_piece_counts = Counter(piece.doc_id for piece in packed if piece.start == 0)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, *map(prose, range(12)), prose(0)]]
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, texts):
    rows = [
        (doc_id or None, text, None, None, None)
        for doc_id, text in enumerate(texts, -9)
    ]
    docs = with_conflicting_columns(
        local_table(spark, rows + rows[-3:], DOCUMENT_SCHEMA), "kept score n_lines"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty() == (not texts)


@pytest.mark.parametrize(
    "job",
    [
        jobs.scan_secrets,
        jobs.mix_sources,
        jobs.fingerprint_documents,
        jobs.deduplicate_lines,
    ],
)
def test_native_job_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, capsys, job
):
    job(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
