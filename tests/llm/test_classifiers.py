"""Tests for the toxicity and quality classifiers. All toxic and low-quality text is synthetic."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.corpus import fold, read_table
from cohortlens.llm.jobs import score_quality, score_toxicity
from cohortlens.llm.text_signals import ABSTAIN, GOOD, JUNK
from cohortlens.llm.toxicity import ToxicityModel
from cohortlens.llm.weak_labels import LabelModel, QualityModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    read_rows,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import auc, collect_sorted_tuples

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, prose(1)),
    (9, prose(1)),
    (9, prose(1)),
]


def test_detects_held_out_toxic_documents(spark, sample_dir):
    # Use the next scale factor, whose held-out fold has about 100 toxic documents.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = collect_sorted_tuples(score_toxicity(spark, data_dir))
    assert [row[:1] for row in rows] == collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    scores_and_labels = [
        (score, labels[i]) for i, held_out, score, _ in rows if held_out and i in labels
    ]
    assert auc(*zip(*scores_and_labels)) > 0.9
    assert (
        np.mean([(score >= 0.5) == toxic for score, toxic in scores_and_labels]) > 0.95
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    baseline_scores = collect_sorted_tuples(score_toxicity(spark, sample_dir))
    flipped_label = F.when(fold(5) == 0, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_table(spark, sample_dir, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(11)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_sorted_tuples(score_toxicity(spark, str(tmp_path))) == baseline_scores
    )


def test_detects_unlabeled_toxic_documents(spark):
    insults = ["Grumblewit!", "snarlpot,", "(FOULNOB)"]
    texts = {
        i: prose(i) + (f" {insults[i % 3]}" if i % 5 == 0 else "") for i in range(1500)
    }
    docs = make_texts_df(spark, texts)
    model = ToxicityModel.fit(
        docs.where("doc_id % 25 = 0"), docs, prior=0.2, max_examples=1000
    )
    flagged_docs = model.score(docs).where("score >= 0.5")
    assert collect_sorted_tuples(flagged_docs, "doc_id") == [
        (i,) for i in range(0, 1500, 5)
    ]
    long_text = prose(0, 40_000)
    scores = model.score(
        make_texts_df(
            spark, [*EDGE_CASE_ROWS, (20, long_text), (21, f"{long_text} snarlpots")]
        )
    )
    assert collect_sorted_tuples(scores.where("score >= 0.1"), "doc_id") == [(21,)]


def test_toxicity_score_falls_back_to_prior_without_positive_examples(spark):
    docs = with_conflicting_columns(make_texts_df(spark, EDGE_CASE_ROWS), "score key")
    model = ToxicityModel.fit(docs.limit(0), docs.limit(0), prior=0.25)
    scored_rows = collect_sorted_tuples(model.score(docs), "key", "score")
    assert scored_rows == [("mine", pytest.approx(0.25))] * len(EDGE_CASE_ROWS)
    assert model.score(docs.limit(0)).count() == 0


def test_label_model_recovers_simulated_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.7, 0.6])
    is_good = rng.random(40_000) < 0.7
    votes = np.where(
        (rng.random((40_000, 6)) < accuracies) == is_good[:, None], GOOD, JUNK
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.01)
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    majority_vote = votes.mean(axis=1) >= ABSTAIN
    assert ((model.posterior(votes) >= 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean()


def test_quality_predictions_match_unseen_labels(
    spark, sample_dir, sample_texts, sample_labels
):
    predictions = dict(
        collect_sorted_tuples(score_quality(spark, sample_dir), "doc_id", "kept")
    )
    assert predictions.keys() == sample_texts.keys()
    for quality in (0, 1):
        is_correct = [
            predictions[i] == quality
            for i, row in sample_labels.items()
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) > 0.98


@pytest.mark.parametrize("n_junk", [0, 6, 400])
def test_quality_model_keeps_only_prose_regardless_of_class_balance(spark, n_junk):
    def make_junk_text(seed):
        text = f"buy {prose(seed)}"
        return [
            text.upper().replace(" ", "!! "),
            text.replace(" ", " | "),
            text[:9] * 90,
        ][seed % 3]

    docs = make_texts_df(
        spark, enumerate([*map(prose, range(300)), *map(make_junk_text, range(n_junk))])
    )
    accepted_docs = QualityModel.fit(docs).score(docs).where("kept")
    assert collect_sorted_tuples(accepted_docs, "doc_id") == [(i,) for i in range(300)]


def test_quality_model_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_texts_df(spark, EDGE_CASE_ROWS), "score kept votes"
    )
    rows = collect_sorted_tuples(
        QualityModel.fit(docs).score(docs), "doc_id", "votes", "kept", "score"
    )
    assert rows[1:4] == [(i, "mine", False, 0.0) for i in range(3)]
    assert rows[0][1:] == rows[-1][1:] == rows[-2][1:]
    untrained_model = QualityModel.fit(docs.limit(0))
    assert untrained_model.score(docs.limit(0)).count() == 0
    assert {
        score
        for (score,) in collect_sorted_tuples(untrained_model.score(docs), "score")
    } == {0.0, 0.5}
