"""Tests for min-max hash signatures and near-duplicate grouping."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import near_duplicates, skew
from cohortlens.llm.jobs import group_near_duplicates
from cohortlens.llm.minmax_hash import Banding, ShingleSets
from cohortlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_duplicate_groups,
    prose,
    extract_shingles,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def assert_matches_brute_force(result_df, texts, threshold_percent):
    groups = brute_force_duplicate_groups(texts, threshold_percent)
    assert collect_sorted_tuples(result_df) == [
        (
            doc_id,
            len(extract_shingles(texts[doc_id])),
            groups[doc_id],
            groups[doc_id] == doc_id,
        )
        for doc_id in sorted(texts)
    ]


def make_near_duplicates(seed, n_texts):
    """Generate texts by editing 1-3 words of earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    variants = [prose(seed).split()]
    while len(variants) < n_texts:
        words = rng.choice(variants).copy()
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        variants.append(words)
    rng.shuffle(variants)
    return [" ".join(words) for words in variants]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    spans = (range(0, 3), range(1, 4))
    texts = [
        " ".join(f"{pair}-{i}" for i in span) for pair in range(3000) for span in spans
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures(32)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * 0.5 * 0.5 / 64


def test_pairs_at_threshold_share_an_lsh_band_and_pass_signature_filter():
    banding = Banding.for_similarity(0.8, 1e-6)
    spans = (range(0, 90), range(10, 100))
    texts = [
        " ".join(f"{pair}-{i}" for i in span) for pair in range(3000) for span in spans
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures(banding.n_permutations)
    matches = (signatures[::2] == signatures[1::2]).reshape(3000, banding.n_bands, -1)
    assert matches.all(axis=2).mean() == pytest.approx(0.8**banding.band_size, abs=0.01)
    assert matches.all(axis=2).any(axis=1).all()
    assert np.all(matches.sum(axis=(1, 2)) >= banding.least_agreement)


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    assert_matches_brute_force(
        group_near_duplicates(spark, sample_dir), sample_texts, 85
    )


def test_skewed_buckets_and_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "DOCUMENTS_PER_BLOCK", 16)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    long_text = prose(3, 30_000)
    texts = [
        *make_near_duplicates(1, 150),
        *[prose(2)] * 80,
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        long_text,
        long_text + " end",
    ]
    texts = dict(enumerate(texts, start=-5))
    assert_matches_brute_force(
        near_duplicate_groups(make_texts_df(spark, texts), 85), texts, 85
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(doc_id, prose(0)) for doc_id in (None, 1, 1, 2, 2)] + [(2, prose(1))]
    docs = with_conflicting_columns(
        make_texts_df(spark, rows), "kept component digest document"
    )
    deduplicated_df = drop_near_duplicates(docs)
    expected = [(*row, "mine") for row in rows if row != (2, prose(0))]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "kept") == expected


def test_texts_with_same_id_are_grouped_independently(spark):
    texts = dict(enumerate([*make_near_duplicates(4, 40), None, prose(4), prose(5)]))
    groups = brute_force_duplicate_groups(texts, 85)
    docs = make_texts_df(spark, [(i // 3, text) for i, text in texts.items()])
    expected = [
        (i // 3, len(extract_shingles(text)), groups[i] // 3)
        for i, text in texts.items()
    ]
    result_df = near_duplicate_groups(docs, 85)
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == sorted(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_texts_df(spark, {})).count() == 0
