"""Tests for the Elias-Fano trie and the trigram language model built on it."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import blocks, language_model, skew, vocabulary
from cohortlens.llm.elias_fano import EliasFano, PackedInts, TrieLevel
from cohortlens.llm.jobs import score_likelihood
from cohortlens.llm.language_model import TrigramModel
from cohortlens.llm.trigram_shards import QUANTUM
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    make_texts_df,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_same_table, collect_sorted_tuples

END = " "


class ReferenceCountModel:
    """Reference trigram model that uses in-memory n-gram counts and no quantisation."""

    def __init__(self, texts, prior):
        self.prior = prior
        self.seen = Counter()
        self.contexts = Counter()
        for text in texts:
            for ngram in self.grams(text):
                self.seen.update(ngram[start:] for start in range(len(ngram)))
                self.contexts.update(ngram[start:-1] for start in range(len(ngram)))
        self.outcomes = (
            self.contexts[()] + sum(len(ngram) == 1 for ngram in self.seen) + 1
        )

    @staticmethod
    def grams(text):
        tokens = (END, *tokenize_words(text), END)
        return [tokens[max(i - 2, 0) : i + 1] for i in range(1, len(tokens))]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.seen[ngram] + 1) / self.outcomes
        smoothed = self.seen[ngram] + self.prior * self.probability(ngram[1:])
        return smoothed / (self.contexts[ngram[:-1]] + self.prior)

    def assert_agrees(self, rows, texts):
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        for row in rows:
            ngrams = self.grams(texts[row.doc_id])
            assert row.n_tokens == len(ngrams)
            assert row.n_known == sum(ngram[-1:] in self.seen for ngram in ngrams)
            unigram_score = sum(
                math.log10(self.probability(ngram[-1:])) for ngram in ngrams
            )
            assert row.base_score == pytest.approx(unigram_score)
            trigram_score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
            assert row.score == pytest.approx(trigram_score, abs=QUANTUM * len(ngrams))


@pytest.mark.parametrize("universe", [1, 50, 10**4, 10**12])
def test_elias_fano_random_access_and_successor_lookup(universe):
    rng = np.random.default_rng(universe)
    values = np.sort(rng.integers(universe, size=700))
    arrays = EliasFano.build(values)
    sequence = EliasFano(*arrays)
    targets = np.append(values, rng.integers(3 * universe, size=900))
    assert (sequence[np.arange(700)] == values).all()
    indices, is_exact_match = sequence.successor(targets)
    assert (indices == np.searchsorted(values, targets)).all()
    assert (is_exact_match == np.isin(targets, values)).all()
    assert 64 * sum(map(len, arrays)) < 700 * (3 + max(math.log2(universe / 700), 0))


def test_packed_ints_round_trip_and_trie_child_lookup():
    values = np.array([-300, 7, 0, -1, 250])
    assert (PackedInts(PackedInts.build(values))[np.arange(5)] == values).all()
    level = TrieLevel(
        TrieLevel.build(np.array([0, 2, 3, 5]), np.array([0, 4, 0, 2, 9]))
    )
    parents, word_ids = np.array(
        [[0, 0, 0, 0, 1, 1, 2, 2, -1], [0, 4, 1, 5, 0, 3, 9, 10, 0]]
    )
    assert level.children(parents, word_ids).tolist() == [
        0,
        1,
        -1,
        -1,
        2,
        -1,
        4,
        -1,
        -1,
    ]


def test_sum_by_key_handles_tuples_too_wide_for_one_sort_key():
    matrix = np.array([[2**62, -1, 2**62], [2**62, 5, 2**62], [1, 2, 3]])
    assert blocks.sum_by_key(matrix).tolist() == [[-1, 2**62], [5, 2**62], [2, 4]]


def test_sample_scores_match_reference_and_beat_unigram_baseline(
    spark, sample_dir, sample_texts
):
    held_out_ids = {i for i in sample_texts if zlib.crc32(str(i).encode()) % 7 == 2}
    reference = ReferenceCountModel(
        (text for i, text in sample_texts.items() if i not in held_out_ids), 1000
    )
    rows = score_likelihood(spark, sample_dir).collect()
    reference.assert_agrees(rows, sample_texts)
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {reference.contexts[()]}
    held_out_rows = [row for row in rows if row.held_out]
    ngrams = [
        ngram
        for row in held_out_rows
        for ngram in reference.grams(sample_texts[row.doc_id])
    ]
    exact_score = sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
    assert sum(row.score for row in held_out_rows) == pytest.approx(
        exact_score, rel=1e-3
    )
    assert exact_score > sum(row.base_score for row in held_out_rows)


def test_rare_words_skewed_bigrams_and_edge_cases_match_reference(spark, monkeypatch):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(20)),
        *["hot pair " * 200] * 9,
        prose(99, 9000),
    ]
    texts = {(-1) ** i * i * 2**50: text for i, text in enumerate(texts)}
    docs = make_texts_df(spark, texts)
    training_texts = dict(list(texts.items())[::2])
    broadcast_scores_df = TrigramModel(
        make_texts_df(spark, training_texts), prior=2
    ).score(docs)
    ReferenceCountModel(training_texts.values(), 2).assert_agrees(
        broadcast_scores_df.collect(), texts
    )
    expected = broadcast_scores_df.toArrow()
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_WORDS", 3)
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 300)
    monkeypatch.setattr(blocks, "TUPLES_IN_MEMORY", 100)
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    join_scores_df = TrigramModel(docs, prior=2, held_out=F.col("doc_id") < 0).score()
    assert_same_table(join_scores_df.toArrow(), expected)


def test_skewed_bigram_is_balanced_across_shards(spark):
    texts = {i: " ".join(f"{i}-{j} hot pair" for j in range(40)) for i in range(60)}
    model = TrigramModel(make_texts_df(spark, texts))
    shard_sizes = [n for (n,) in collect_sorted_tuples(model.shards, "n_trigrams")]
    assert max(shard_sizes) < 1.2 * np.mean(shard_sizes)
    unseen_texts = {1: "new hot pair hot pair 3-4 hot pair"}
    scored_rows = model.score(make_texts_df(spark, unseen_texts)).collect()
    ReferenceCountModel(texts.values(), 1000).assert_agrees(scored_rows, unseen_texts)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_texts_df(spark, [(1, "a"), (1, "a"), (None, "b")]), "score rare"
    )
    model = TrigramModel(docs)
    assert model.n_tokens == 4
    assert collect_sorted_tuples(
        model.score(docs), "doc_id", "n_tokens", "n_known"
    ) == [(1, 4, 4)]
    assert model.score(docs.limit(0)).count() == 0


def test_empty_model_treats_all_tokens_as_out_of_vocabulary(spark):
    model = TrigramModel(make_texts_df(spark, {}))
    assert collect_sorted_tuples(model.score(make_texts_df(spark, {1: "a b"}))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
