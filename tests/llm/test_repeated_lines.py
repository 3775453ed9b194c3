"""Tests for deduplicating repeated spans of consecutive lines."""

import random

from cohortlens.llm import skew
from cohortlens.llm.jobs import deduplicate_lines
from cohortlens.llm.repeated_lines import remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_texts_df,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import collect_sorted_tuples


def reference_line_dedup(texts):
    seen_windows, cleaned_texts = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = (text or "").split("\n"), set()
        for start in range(len(lines) - 2):
            window = tuple(lines[start : start + 3])
            if window in seen_windows and tokenize_words("".join(window)):
                removed_indices.update(range(start, start + 3))
            seen_windows.add(window)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        cleaned_texts[doc_id] = None if text is None else cleaned_text
    return cleaned_texts


def collect_cleaned_texts(spark, texts):
    return dict(
        collect_sorted_tuples(
            remove_repeated_lines(make_texts_df(spark, texts)), "doc_id", "text"
        )
    )


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = {
        1: "a\nb\nc\nd",
        2: "x\na\nb\nc\nd\ny",
        3: "a\nb\nz\nc\nd",
        4: "b\nc\nd",
        5: "p\n" * 5,
    }
    assert collect_cleaned_texts(spark, texts) == {**texts, 2: "x\ny", 4: "", 5: "p\n"}


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    cleaned_texts = dict(
        collect_sorted_tuples(deduplicate_lines(spark, sample_dir), "doc_id", "text")
    )
    assert cleaned_texts == reference_line_dedup(sample_texts) != sample_texts


def test_skewed_windows_edge_cases_and_long_texts_match_reference(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    rng = random.Random(0)
    texts = ["\n".join(rng.choices(["a", "b", "ab", "", " "], k=9)) for _ in range(200)]
    texts = dict(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, "\n".join(str(i % 9000) for i in range(20_000))]
        )
    )
    assert collect_cleaned_texts(spark, texts) == reference_line_dedup(texts)


def test_line_removal_does_not_affect_other_texts_with_same_id(spark):
    docs = make_texts_df(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (2, "w\nx\ny\nz")])
    cleaned_rows = collect_sorted_tuples(remove_repeated_lines(docs), "doc_id", "text")
    assert cleaned_rows == [(1, "a\nb\nc"), (2, "d"), (2, "w\nx\ny\nz")]


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    rows = [(doc_id, "a\nb\nc") for doc_id in (None, 1, 1, 2, 2)]
    docs = with_conflicting_columns(
        make_texts_df(spark, rows), "window removed_lines document"
    )
    result = collect_sorted_tuples(
        remove_repeated_lines(docs), "doc_id", "removed_lines", "document"
    )
    assert result == [(i, [0, 1, 2] if i == 2 else [], "mine") for i, _ in rows]
    assert remove_repeated_lines(docs.limit(0)).count() == 0
