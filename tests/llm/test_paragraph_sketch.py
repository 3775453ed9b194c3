"""Tests for paragraph sketches based on invertible Bloom lookup tables (IBLTs)."""

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.jobs import fingerprint_documents
from cohortlens.llm.paragraph_sketch import (
    CELLS_PER_TABLE,
    TABLES,
    compare_versions,
    difference,
    from_fingerprint,
    paragraph_digests,
)
from cohortlens.operators.joins import local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns


def numbered(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def versions(spark, pairs):
    return local_table(spark, pairs, "text string, new string")


def test_peeling_recovers_exact_paragraph_diff(spark):
    pairs = [
        (numbered(range(n)), numbered(range(n // 3, n + n // 2)))
        for n in range(0, 90, 2)
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS[:4]]
    pairs.append((numbered(range(5000)), numbered(range(2500, 7000))))
    comparison_df = compare_versions(versions(spark, pairs), "new").withColumns(
        {
            "before": paragraph_digests(F.col("text")),
            "after": paragraph_digests(F.col("new")),
        }
    )
    for row in comparison_df.collect():
        before = set(row.before or ())
        after = set(row.after or ())
        assert row.new_change.removed == sorted(before - after)
        assert row.new_change.added == sorted(after - before)
        jaccard_similarity = (
            len(before & after) / len(before | after) if before | after else 1
        )
        assert row.new_change.likeness == pytest.approx(jaccard_similarity)


def test_sketch_size_scales_with_diff_size_not_text_length(spark):
    long_text = numbered(range(2000))
    pairs = [
        (long_text, long_text + "\nand one more"),
        (long_text, numbered(range(200, 2000))),
    ]
    small_diff, large_diff = compare_versions(versions(spark, pairs), "new").collect()
    assert small_diff.new_change.width == CELLS_PER_TABLE < large_diff.new_change.width
    assert len(small_diff.fingerprint.split(",")) <= TABLES * CELLS_PER_TABLE


def test_recovers_diff_from_stored_fingerprints_alone(spark):
    pairs = [("a\nb\nc", " c \n\na\nd\nd"), ("", "a"), ("", numbered(range(500)))]
    sketches = (
        from_fingerprint(F.col(name))
        for name in ("fingerprint", "new_change.fingerprint")
    )
    comparison_df = compare_versions(versions(spark, pairs), "new")
    edited, appended, over_capacity = comparison_df.withColumn(
        "found", difference(*sketches)
    ).collect()
    assert (len(edited.found.removed), len(edited.found.added)) == (1, 1)
    assert tuple(edited.found) == edited.new_change[:2]
    assert tuple(appended.found) == appended.new_change[:2]
    assert over_capacity.found is None


def test_fingerprints_match_iff_paragraph_sets_match(spark, sample_dir, sample_texts):
    pairs = {
        (
            frozenset(map(str.strip, sample_texts[doc_id].split("\n"))) - {""},
            fingerprint,
        )
        for doc_id, fingerprint in fingerprint_documents(spark, sample_dir).collect()
    }
    paragraph_sets, fingerprints = map(set, zip(*pairs))
    assert len(pairs) == len(paragraph_sets) == len(fingerprints) < len(sample_texts)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        versions(spark, [("a", "a")] * 2), "own fingerprint new_change"
    )
    first, second = compare_versions(docs, "new").collect()
    assert first == second
    assert (first.own, first.fingerprint) == ("mine", first.new_change.fingerprint)
    assert compare_versions(docs.limit(0), "new").count() == 0
