"""A weakly supervised quality classifier that needs no labelled data.

Cheap labelling functions vote on every document. Expectation-maximisation estimates their accuracy
from their agreement (Dawid and Skene, 1979). The posteriors are then used as soft labels for a
linear model on hashed features, which also scores texts where the functions abstain or conflict.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.corpus import limit_arrow_batch_size, sample_training_docs
from cohortlens.llm.descent import minimise_with_adam, sigmoid
from cohortlens.llm.text_signals import (
    FORM_BUCKETS,
    GOOD,
    JUNK,
    LABELLING_FUNCTIONS,
    WORD_BUCKETS,
    TextSignals,
)
from cohortlens.llm.words import Batches, iter_text_chunks
from cohortlens.operators.dense import to_arrow, to_numpy

MAX_EM_STEPS = 10_000
DESCENT_STEPS = 200
L2_PENALTY = 2e-5
# Vote pseudo-counts (junk, abstain, good) for junk and good texts. They prevent label switching.
PRIOR_VOTES = np.array([[6.0, 2.0, 2.0], [0.2, 1.8, 8.0]])


class LabelModel(NamedTuple):
    """The fraction of good texts and ``emissions[function, class, vote]``; class 1 is good."""

    good_share: float
    emissions: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model with EM from the distinct vote ``patterns`` and their ``counts``."""
        one_hot = np.eye(3)[patterns]
        votes = np.tile(PRIOR_VOTES, (patterns.shape[1], 1, 1))
        model = cls(0.5, votes / votes.sum(axis=2, keepdims=True))
        for _ in range(MAX_EM_STEPS):
            n_good = counts * model.posterior(patterns)
            votes = PRIOR_VOTES + np.einsum(
                "cp,plv->lcv", [counts - n_good, n_good], one_hot
            )
            good_share = (n_good.sum() + 1) / (counts.sum() + 2)
            prev_model = model
            model = cls(good_share, votes / votes.sum(axis=2, keepdims=True))
            if np.abs(model.emissions - prev_model.emissions).max() < 1e-7:
                return model
        raise ArithmeticError(
            f"The label model did not converge in {MAX_EM_STEPS} steps."
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its row of ``votes``.

        A text can be junk only if it has at least one ``JUNK`` vote. Without this constraint, the
        model would split a clean corpus into two classes on a difference unrelated to quality.
        """
        log_ratios = np.log(self.emissions[:, 1] / self.emissions[:, 0])
        total_log_ratio = log_ratios[np.arange(votes.shape[1]), votes].sum(axis=1)
        p_good = sigmoid(
            total_log_ratio + np.log(self.good_share / (1 - self.good_share))
        )
        return np.where((votes == JUNK).any(axis=1), p_good, 1.0)

    def accuracies(self) -> np.ndarray:
        """Return each labelling function's estimated accuracy, excluding abstentions."""
        joint = (
            self.emissions * np.array([1 - self.good_share, self.good_share])[:, None]
        )
        return (joint[:, 0, JUNK] + joint[:, 1, GOOD]) / joint[:, :, [JUNK, GOOD]].sum(
            axis=(1, 2)
        )


def fit_label_model(docs: DataFrame) -> LabelModel:
    """Fit the label model on all non-blank texts.

    With k labelling functions, at most 3^k rows are collected to the driver.
    """

    def compute_votes(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            signals = TextSignals(chunk["text"])
            yield pa.record_batch(
                {"votes": to_arrow(signals.votes()[signals.n_words > 0])}
            )

    votes_df = limit_arrow_batch_size(docs.select("text")).mapInArrow(
        compute_votes, "votes array<tinyint>"
    )
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in pattern_counts], dtype=int).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    return LabelModel.fit(patterns, np.array([count for _, count in pattern_counts]))


def _fit_scorer(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on soft labels and return its weights, intercept last."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        margins = features @ weights[:-1].astype(np.float32) + weights[-1]
        errors = (sigmoid(margins) - targets) / len(targets)
        return np.append(
            errors.astype(np.float32) @ features + L2_PENALTY * weights[:-1],
            errors.sum(),
        )

    return minimise_with_adam(
        compute_gradient,
        np.zeros(features.shape[1] + 1),
        DESCENT_STEPS,
        0.5,
        damping=1e-4,
    )


class QualityModel(NamedTuple):
    """A label model and the weights of the linear scorer trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_examples: int = 10_000) -> "QualityModel":
        """Fit the label model on all ``docs`` and the scorer on up to ``max_examples`` of them.

        Blank texts are ignored. Duplicate rows and rows with a null id count towards the label
        model, but the scorer's examples are deduplicated and exclude null ids. If there are no
        examples, every non-blank text scores 0.5.
        """
        label_model = fit_label_model(docs)

        def build_examples(batches: Batches) -> Batches:
            for chunk in iter_text_chunks(batches):
                signals = TextSignals(chunk["text"])
                columns = {
                    "doc_id": chunk["doc_id"],
                    "features": to_arrow(signals.features()),
                    "target": label_model.posterior(signals.votes()),
                }
                yield pa.record_batch(columns).filter(signals.n_words > 0)

        sample = sample_training_docs(docs, max_examples).mapInArrow(
            build_examples, "doc_id bigint, features array<float>, target double"
        )
        examples = sample.toArrow().sort_by("doc_id")
        if not examples.num_rows:
            return cls(label_model, np.zeros(FORM_BUCKETS + WORD_BUCKETS + 1))
        features = to_numpy(examples["features"])
        targets = to_numpy(examples["target"])
        return cls(label_model, _fit_scorer(features, targets))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite ``score``, the probability that a whole text is good, and ``kept``.

        ``kept`` is true for scores of at least 0.5. Null or blank texts score 0. The score depends
        only on the text, other columns are preserved, and empty input gives an empty result.
        """
        weights = self.weights

        def predict_proba(texts: pa.Array) -> pa.Array:
            scores = [np.zeros(0)]
            for chunk in iter_text_chunks([pa.record_batch({"text": texts})]):
                signals = TextSignals(chunk["text"])
                margins = (
                    np.einsum("tf,f->t", signals.features(), weights[:-1]) + weights[-1]
                )
                scores.append(sigmoid(margins) * (signals.n_words > 0))
            return pa.array(np.concatenate(scores))

        scored = docs.withColumn("score", F.arrow_udf(predict_proba, "double")("text"))
        return scored.withColumn("kept", F.col("score") >= 0.5)
