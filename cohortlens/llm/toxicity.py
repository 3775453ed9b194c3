"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators label only toxic texts, so there are no confirmed negatives. Given the fraction ``prior``
of toxic texts, the risk on clean texts is the unlabelled risk minus ``prior`` times the toxic risk.
A flexible model would overfit and drive this estimate below zero, so it is constrained to be
non-negative (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.blocks import count_keys
from cohortlens.llm.corpus import (
    select_texts_with_id,
    limit_arrow_batch_size,
    sample_training_docs,
)
from cohortlens.llm.descent import minimise_with_adam, sigmoid
from cohortlens.llm.words import (
    Batches,
    Words,
    build_translation_table,
    splitmix64_mix,
    sizes_to_offsets,
    positions_in_runs,
    iter_text_chunks,
)
from cohortlens.workspace import measure, stage

# Prefixes of longer words are also terms, so the model generalises across inflections.
STEM_BYTES = (4, 5, 6)
# Minimum likelihood-ratio (G-test) statistic for a term to count as more common in toxic texts.
MIN_EVIDENCE = 10.0
# A selected term's precision must also close this fraction of the gap between the prior and 1.
MIN_PRECISION_GAIN = 0.4
L2_PENALTY = 1e-5
DESCENT_STEPS = 400

_PUNCTUATION_TRANSLATION = build_translation_table(
    string.whitespace + string.punctuation
)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash key of every word and stem."""
    words = Words.of(texts, _PUNCTUATION_TRANSLATION)
    doc_indices = [words.owners]
    keys = [words.hashes()]
    for n_bytes in STEM_BYTES:
        has_stem = words.lengths > n_bytes
        stems = words._replace(
            starts=words.starts[has_stem], lengths=words.lengths[has_stem]
        )
        doc_indices.append(doc_indices[0][has_stem])
        keys.append(~stems.hashes(n_bytes))
    return np.concatenate(doc_indices), np.concatenate(keys).view(np.int64)


def _document_frequencies(texts: DataFrame) -> DataFrame:
    """Count the documents containing each term, returning ``key`` and ``count`` columns."""

    def deduplicate_terms_per_doc(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batches):
            doc_indices, keys = _extract_terms(chunk["text"])
            yield keys[
                ~pd.Index(
                    keys + splitmix64_mix(doc_indices).view(np.int64)
                ).duplicated()
            ]

    return count_keys(
        limit_arrow_batch_size(texts.select("text")), deduplicate_terms_per_doc
    )


def _select_toxic_terms(
    toxic: DataFrame, n_toxic: int, unlabelled: DataFrame, prior: float, max_terms: int
) -> np.ndarray:
    """Return the keys of terms indicating toxicity, ranked by G-test statistic over all texts."""
    n_unlabelled = max(unlabelled.count(), 1)
    toxic_freq = F.col("in_toxic")
    unlabelled_freq = F.coalesce("count", F.lit(0))
    pooled_rate = (toxic_freq + unlabelled_freq) / (n_toxic + n_unlabelled)

    def log_likelihood_ratio(doc_freq: Column, n: int) -> Column:
        cells = ((doc_freq, n * pooled_rate), (n - doc_freq, n * (1 - pooled_rate)))
        return sum(
            F.when(obs > 0, obs * F.log(obs / exp)).otherwise(0.0) for obs, exp in cells
        )

    g_statistic = 2 * (
        log_likelihood_ratio(toxic_freq, n_toxic)
        + log_likelihood_ratio(unlabelled_freq, n_unlabelled)
    )
    min_precision = prior + MIN_PRECISION_GAIN * (1 - prior)
    terms = (
        _document_frequencies(toxic)
        .withColumnRenamed("count", "in_toxic")
        .join(_document_frequencies(unlabelled), "key", "left")
        .where(
            prior * toxic_freq / n_toxic
            >= min_precision * unlabelled_freq / n_unlabelled
        )
        .where(g_statistic >= MIN_EVIDENCE)
        .orderBy(g_statistic.desc(), "key")
    )
    return np.array(
        [row.key for row in terms.select("key").take(max_terms)], dtype=np.int64
    )


class _Incidence(NamedTuple):
    """A sparse binary document-term matrix, as row (``texts``) and column (``cues``) indices."""

    texts: np.ndarray
    cues: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array, terms: pd.Index) -> "_Incidence":
        doc_indices, keys = _extract_terms(texts)
        term_ids = terms.get_indexer(keys)
        flat_indices = np.unique(
            doc_indices[term_ids >= 0] * len(terms) + term_ids[term_ids >= 0]
        )
        return cls(*np.divmod(flat_indices, max(len(terms), 1)), len(texts))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's summed term weights plus the intercept, which is the last weight."""
        return np.bincount(self.texts, weights[self.cues], self.n_texts) + weights[-1]

    def mean_gradient(self, margin_grads: np.ndarray, n_terms: int) -> np.ndarray:
        """Backpropagate ``margin_grads`` to get the weight gradient of the mean loss."""
        totals = np.append(
            np.bincount(self.cues, margin_grads[self.texts], n_terms),
            margin_grads.sum(),
        )
        return totals / max(self.n_texts, 1)


def _collect_examples(
    texts: DataFrame, terms: np.ndarray, max_examples: int
) -> _Incidence:
    """Sample up to ``max_examples`` texts and collect their document-term matrix to the driver."""

    def match_terms(batches: Batches) -> Batches:
        term_index = pd.Index(terms)
        for chunk in iter_text_chunks(batches):
            matrix = _Incidence.of(chunk["text"], term_index)
            offsets = sizes_to_offsets(
                np.bincount(matrix.texts, minlength=matrix.n_texts)
            )
            term_lists = pa.ListArray.from_arrays(offsets, matrix.cues.astype(np.int32))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "cues": term_lists})

    sample = sample_training_docs(texts, max_examples).mapInArrow(
        match_terms, "doc_id bigint, cues array<int>"
    )
    term_lists = sample.toArrow().sort_by("doc_id")["cues"].combine_chunks()
    doc_indices = np.repeat(
        np.arange(len(term_lists)), term_lists.value_lengths().to_numpy()
    )
    return _Incidence(doc_indices, term_lists.flatten().to_numpy(), len(term_lists))


def _minimise_risk(
    toxic: _Incidence, unlabelled: _Incidence, prior: float, n_terms: int
) -> np.ndarray:
    """Fit non-negative term weights and an intercept using the sigmoid loss.

    A text's losses under the clean and toxic labels sum to 1. While the estimated risk on clean
    texts is negative, that part of the objective switches to gradient ascent.
    """

    def compute_risk(
        examples: _Incidence, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the mean loss and its gradient when ``examples`` are labelled clean."""
        losses = sigmoid(examples.margins(weights))
        grad = examples.mean_gradient(losses * (1 - losses), n_terms)
        return losses.sum() / max(examples.n_texts, 1), grad

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        toxic_risk, toxic_grad = compute_risk(toxic, weights)
        unlabelled_risk, unlabelled_grad = compute_risk(unlabelled, weights)
        clean_risk = unlabelled_risk - prior * toxic_risk
        clean_grad = unlabelled_grad - prior * toxic_grad
        return (
            np.sign(clean_risk) * clean_grad
            - prior * toxic_grad
            + L2_PENALTY * (weights - init_weights)
        )

    # Initially, a text with no selected terms scores the prior, and each toxic example's top-ranked
    # terms raise it to at least 0.5. Terms that only co-occur with them start at zero weight.
    init_weights = np.append(np.zeros(n_terms), np.log(prior / (1 - prior)))
    is_top_term = positions_in_runs(np.bincount(toxic.texts)) <= len(STEM_BYTES)
    init_weights[toxic.cues[is_top_term]] = max(-init_weights[-1], 1)
    return minimise_with_adam(
        compute_gradient,
        init_weights,
        DESCENT_STEPS,
        0.2,
        floor=np.append(np.zeros(n_terms), -np.inf),
    )


class ToxicityModel(NamedTuple):
    """A linear classifier: the toxic term keys (``cues``) and their weights, intercept last."""

    cues: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        toxic: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        max_examples: int = 50_000,
        max_terms: int = 1 << 16,
    ) -> "ToxicityModel":
        """Fit on ``toxic`` and ``unlabelled`` documents; ``prior`` is the latter's toxic fraction.

        The top ``max_terms`` terms are selected from document frequencies over both full tables.
        Their weights are fitted on at most ``max_examples`` documents from each. Null texts are
        treated as empty, rows with a null id are dropped, and duplicate rows count as one example.
        If there are no toxic documents, every text scores ``prior``.
        """
        if not 0 < prior < 1:
            raise ValueError(
                f"The share of toxic texts must lie between 0 and 1, not {prior}."
            )
        toxic, metrics = measure(stage, select_texts_with_id(toxic), rows=F.count("*"))
        if not metrics["rows"]:
            return cls(np.zeros(0, dtype=np.int64), np.log([prior / (1 - prior)]))
        unlabelled = select_texts_with_id(unlabelled)
        terms = _select_toxic_terms(
            toxic, metrics["rows"], unlabelled, prior, max_terms
        )
        examples = (
            _collect_examples(texts, terms, max_examples)
            for texts in (toxic, unlabelled)
        )
        return cls(terms, _minimise_risk(*examples, prior, len(terms)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite ``score``: the probability that a row's whole ``text`` is toxic.

        The score depends only on the text. Null or empty texts score like any text with no toxic
        terms, and adding harmless text never lowers a score. All rows and other columns are kept.
        """

        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            term_index = pd.Index(self.cues)
            for texts in batches:
                chunks = iter_text_chunks([pa.record_batch({"text": texts})])
                matrices = (
                    _Incidence.of(chunk["text"], term_index) for chunk in chunks
                )
                margins = [matrix.margins(self.weights) for matrix in matrices]
                yield pa.array(sigmoid(np.concatenate([[], *margins])))

        return docs.withColumn("score", F.arrow_udf(predict_proba, "double")("text"))
