"""The complete vocabulary of a corpus, with word ids assigned by descending frequency.

The most frequent words are broadcast, so most tokens are encoded map-side. Rare words are looked
up with a join, which shuffles only short excerpts around them. This covers every word without
turning frequent words into hot join keys.
"""

from collections.abc import Callable, Iterator
from copy import copy
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.blocks import count_keys
from cohortlens.llm.skew import salted_join
from cohortlens.llm.words import (
    Batches,
    Words,
    sizes_to_offsets,
    positions_in_runs,
    iter_text_chunks,
)
from cohortlens.operators.ordering import number_rows
from cohortlens.workspace import stage

# Each broadcast word key takes eight bytes.
MAX_BROADCAST_WORDS = 1 << 21
# Key of the end-of-text token. Words are keyed by their hash.
END_KEY = 0


class EncodedTexts(NamedTuple):
    """A batch of documents or excerpts, with their token counts and a flat array of word ids.

    The ``due`` mask marks the target tokens to process; the others only provide context.
    """

    doc_ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    due: np.ndarray
    end: int

    def grams(self, order: int) -> np.ndarray:
        """Return one n-gram column per target token, in reverse order and padded with ``end``."""
        positions = positions_in_runs(self.sizes)
        rows = [
            np.where(positions < i, self.end, np.roll(self.tokens, i))
            for i in range(order)
        ]
        return np.compress(self.due, rows, axis=1)

    def owners(self) -> np.ndarray:
        """Return the document id of each target token."""
        return self.doc_ids.repeat(self.sizes)[self.due]


class WordCounts(NamedTuple):
    """Run-length encoded word counts, indexed by word id in descending order of count.

    N tokens yield fewer than sqrt(2 N) distinct counts, so this is small for any corpus.
    """

    first_numbers: np.ndarray
    counts: np.ndarray

    @property
    def n_words(self) -> int:
        """The vocabulary size, which is also the id of out-of-vocabulary words."""
        return int(self.first_numbers[-1])

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the corpus."""
        return int(np.diff(self.first_numbers) @ self.counts[:-1])

    def of(self, words: np.ndarray) -> np.ndarray:
        """Return the corpus count of each word id in ``words``."""
        return self.counts[np.searchsorted(self.first_numbers, words, side="right") - 1]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities, treating all unknown words as a single word."""
        return (counts + 1) / (self.n_tokens + self.n_words + 1)


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token keys, with ``END_KEY`` after each text, and the token count per text."""
    words = Words.of(texts)
    return (
        np.insert(words.hashes().view(np.int64), words.bounds[1:], END_KEY),
        words.counts + 1,
    )


class Vocabulary:
    """Assigns ids to the end token and the lower-cased words of a (``doc_id``, ``text``) table."""

    def __init__(self, texts: DataFrame):
        key_counts = count_keys(
            texts.select("text"),
            lambda batches: (
                _token_keys(chunk["text"])[0] for chunk in iter_text_chunks(batches)
            ),
        )
        ranked = number_rows(key_counts, [F.desc("count"), "key"], "number").rows
        self.table = ranked.withColumn("number", F.col("number") - 1)
        histogram = (
            self.table.groupBy("count").agg(F.count("*").alias("n_words")).toArrow()
        )
        histogram = histogram.sort_by([("count", "descending")])
        self.counts = WordCounts(
            sizes_to_offsets(histogram["n_words"].to_numpy()),
            np.append(histogram["count"].to_numpy(), 0),
        )
        end_rows = self.table.where(F.col("key") == END_KEY).select("number").collect()
        self.end: int = end_rows[0].number if end_rows else self.counts.n_words
        frequent_words = self.table.where(F.col("number") < MAX_BROADCAST_WORDS).drop(
            "count"
        )
        keys = frequent_words.toArrow().sort_by("number")["key"].to_numpy()
        # A pandas Index caches its hash table, so each worker builds it once for all its tasks.
        self.frequent = texts.sparkSession.sparkContext.broadcast(pd.Index(keys))
        self.n_frequent = len(keys)


def _has_rare_word_in_context(
    is_rare: np.ndarray, sizes: np.ndarray, context_size: int
) -> np.ndarray:
    """Flag each rare token and the ``context_size`` tokens that follow it in the same text."""
    has_rare = is_rare.copy()
    positions = positions_in_runs(sizes)
    for lag in range(1, context_size + 1):
        has_rare |= np.roll(is_rare, lag) & (positions >= lag)
    return has_rare


class EncodedCorpus:
    """A corpus encoded as word ids.

    Each token is a target exactly once, with the preceding ``context_size`` word ids resolved.
    """

    def __init__(self, texts: DataFrame, vocabulary: Vocabulary, context_size: int):
        self._texts = texts
        self._vocabulary = vocabulary
        self._context = context_size
        has_rare_words = vocabulary.counts.n_words > vocabulary.n_frequent
        self._excerpts = self._look_up(self._cut_excerpts()) if has_rare_words else None

    def where(self, condition: Column) -> "EncodedCorpus":
        """Filter documents by a ``condition`` on ``doc_id`` without re-encoding them."""
        filtered = copy(self)
        filtered._texts = self._texts.where(condition)
        filtered._excerpts = (
            None if self._excerpts is None else self._excerpts.where(condition)
        )
        return filtered

    def _cut_excerpts(self) -> DataFrame:
        """Extract each row's rare word ``keys`` and surrounding ``tokens`` (-1 for rare words)."""
        frequent_bc = self._vocabulary.frequent
        context_size = self._context

        def extract_excerpts(batches: Batches) -> Batches:
            index = frequent_bc.value
            for chunk in iter_text_chunks(batches):
                keys, sizes = _token_keys(chunk["text"])
                tokens, offsets = index.get_indexer(keys).astype(
                    np.int32
                ), sizes_to_offsets(sizes)
                is_target = _has_rare_word_in_context(tokens < 0, sizes, context_size)
                in_excerpt = _has_rare_word_in_context(
                    is_target[::-1], sizes[::-1], context_size
                )[::-1]
                arrays = [
                    pa.ListArray.from_arrays(
                        sizes_to_offsets(mask)[offsets], values[mask]
                    )
                    for values, mask in ((tokens, in_excerpt), (keys, tokens < 0))
                ]
                excerpts = pa.record_batch(
                    [chunk["doc_id"], *arrays], ["doc_id", "tokens", "keys"]
                )
                yield excerpts.filter(np.logical_or.reduceat(is_target, offsets[:-1]))

        schema = "doc_id bigint, tokens array<int>, keys array<bigint>"
        return stage(self._texts.mapInArrow(extract_excerpts, schema))

    def _look_up(self, excerpts: DataFrame) -> DataFrame:
        """Join to the vocabulary to replace rare word ``keys`` with their ids (``numbers``)."""
        vocabulary = self._vocabulary
        join_keys = ["doc_id", "version"]
        excerpts = excerpts.withColumn("version", F.hash("keys"))
        rare_keys = excerpts.select(
            *join_keys, F.posexplode("keys").alias("nth", "key")
        )
        rare_vocab = vocabulary.table.where(
            F.col("number") >= vocabulary.n_frequent
        ).drop("count")
        joined = salted_join(
            rare_keys, rare_vocab, "key", spread_by="doc_id", how="left"
        )
        word_id = F.coalesce("number", F.lit(vocabulary.counts.n_words)).alias("number")
        ordered_ids = F.sort_array(F.collect_set(F.struct("nth", word_id)))["number"]
        rare_word_ids = joined.groupBy(join_keys).agg(ordered_ids.alias("numbers"))
        return stage(excerpts.drop("keys").join(rare_word_ids, join_keys))

    def map(
        self, func: Callable[[Iterator[EncodedTexts]], Batches], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition of the encoded corpus."""
        frequent_bc = self._vocabulary.frequent
        unknown_id = self._vocabulary.counts.n_words
        context_size = self._context
        end_id = self._vocabulary.end
        has_excerpts = self._excerpts is not None

        def encode_texts(batches: Batches) -> Iterator[EncodedTexts]:
            index = frequent_bc.value
            for chunk in iter_text_chunks(batches):
                keys, sizes = _token_keys(chunk["text"])
                tokens = index.get_indexer(keys)
                is_target = ~_has_rare_word_in_context(
                    (tokens < 0) & has_excerpts, sizes, context_size
                )
                tokens[tokens < 0] = unknown_id
                yield EncodedTexts(
                    chunk["doc_id"].to_numpy(), sizes, tokens, is_target, end_id
                )

        def encode_excerpts(batches: Batches) -> Iterator[EncodedTexts]:
            for batch in batches:
                tokens = np.array(batch["tokens"].flatten(), dtype=np.int64)
                sizes = batch["tokens"].value_lengths().to_numpy()
                is_target = _has_rare_word_in_context(tokens < 0, sizes, context_size)
                tokens[tokens < 0] = batch["numbers"].flatten()
                yield EncodedTexts(
                    batch["doc_id"].to_numpy(), sizes, tokens, is_target, end_id
                )

        mapped = self._texts.mapInArrow(
            lambda batches: func(encode_texts(batches)), schema
        )
        if not has_excerpts:
            return mapped
        return mapped.union(
            self._excerpts.mapInArrow(
                lambda batches: func(encode_excerpts(batches)), schema
            )
        )
