"""Tests for source mixing by entropy balancing."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from cohortlens.llm import mixing
from cohortlens.llm.jobs import mix_sources
from cohortlens.llm.mixing import plan_mix, replicate_documents
from cohortlens.operators import joins
from cohortlens.operators.joins import local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, tokenize_words
from tests.support import collect_sorted_tuples

SCHEMA = "doc_id bigint, text string, source string"


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }
    remaining_budget, targets = Fraction(3, 2) * sum(sizes.values()), {}
    while True:
        quotas = {
            s: remaining_budget * w / sum(uncapped_weights.values())
            for s, w in uncapped_weights.items()
        }
        capped_sources = [
            source for source, quota in quotas.items() if quota > 2 * sizes[source]
        ]
        if not capped_sources:
            return {
                source: float(target) for source, target in (targets | quotas).items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del uncapped_weights[source]


@pytest.fixture(scope="module")
def by_source(spark, sample_dir):
    rows_by_source = defaultdict(list)
    for row in mix_sources(spark, sample_dir).collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_sizes_and_targets_match_reference(by_source, sample_texts):
    sizes = {row.doc_id: row.size for rows in by_source.values() for row in rows}
    assert sizes == {
        doc_id: len(tokenize_words(text)) for doc_id, text in sample_texts.items()
    }
    totals = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    assert {source: rows[0].source_size for source, rows in by_source.items()} == totals
    targets = {source: rows[0].target for source, rows in by_source.items()}
    assert targets == pytest.approx(expected_targets(totals))


def test_sampling_rates_meet_targets_with_one_exponential_tilt_per_source(by_source):
    for rows in by_source.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, abs=0.5
        )
        tilts = [
            math.log(r.rate / (2 - r.rate)) / r.size
            for r in rows
            if 1e-6 < r.rate < 1.999
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts), rel=1e-6)


def test_copy_counts_are_rounded_rates_and_approximate_targets(by_source):
    for rows in by_source.values():
        assert all(
            abs(row.copies - row.rate) < 1 and 0 <= row.copies <= 2 for row in rows
        )
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.02)


def test_skewed_mix_is_independent_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    rows = [
        (i, "w " * (1 + i * 7 % 50), "hot" if i % 2 else f"s{i % 10}")
        for i in range(600)
    ]
    docs = local_table(spark, rows, SCHEMA)
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_LOT", 40)
    expected = collect_sorted_tuples(
        plan_mix(docs, (3, 1, 2), 1.5), "document.doc_id", "copies"
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    repartitioned_plan_df = plan_mix(docs.repartition(5), (3, 1, 2), 1.5)
    assert (
        collect_sorted_tuples(repartitioned_plan_df, "document.doc_id", "copies")
        == expected
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (i, text, ("é", "Z", None, "null")[i % 4])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "no id at all", ""),
        (20, "twice over", "Z"),
        (20, "twice over", "Z"),
    ]
    docs = with_conflicting_columns(
        local_table(spark, rows, SCHEMA), "size key copies document"
    )
    plan_df = plan_mix(docs, (3, 1, 2), 1.5)
    plan_rows, sizes = plan_df.collect(), Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize_words(text))
    assert len(plan_rows) == len(rows)
    assert {r.document.source: r.target for r in plan_rows} == pytest.approx(
        expected_targets(sizes)
    )
    mixed_df = replicate_documents(plan_df)
    assert mixed_df.columns == docs.columns
    assert mixed_df.count() == sum(row.copies for row in plan_rows)


def test_excludes_source_without_weight(spark):
    docs = local_table(spark, [(i, "a b c", "ab"[i % 2]) for i in range(20)], SCHEMA)
    weights_df = local_table(spark, [("a", 5.0)], "source string, weight double")
    assert (
        collect_sorted_tuples(
            replicate_documents(plan_mix(docs, weights_df, budget=0.5)), "source"
        )
        == [("a",)] * 10
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(local_table(spark, [], SCHEMA), (1,)).count() == 0
