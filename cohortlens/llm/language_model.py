"""A trigram language model over a whole corpus, stored as a sharded Elias-Fano trie.

Nothing is pruned, so the model grows with the corpus and no machine holds all of it. Training
shuffles trigram counts by shard and writes each shard to a file in the shared workspace.
Scoring shuffles each document's trigrams to the same shards and sums the results per document.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import blocks
from cohortlens.llm.blocks import BLOCK_SCHEMA, TUPLES_IN_MEMORY, RoutedBlocks, Exchange
from cohortlens.llm.corpus import select_texts_with_id, limit_arrow_batch_size
from cohortlens.llm.trigram_shards import (
    ORDER,
    QUANTUM,
    Smoothing,
    TrigramShard,
    pair_keys,
    write_shard,
)
from cohortlens.llm.vocabulary import (
    EncodedCorpus,
    EncodedTexts,
    Vocabulary,
    WordCounts,
)
from cohortlens.llm.words import Batches, splitmix64_mix, sizes_to_offsets
from cohortlens.operators.partitioning import get_shuffle_partitions
from cohortlens.sources.filesystem import qualify_path
from cohortlens.workspace import checkpoint, new_scratch_path, release_shuffle_files

TOKENS_PER_SHARD = 1 << 20
# Maximum number of skewed shards, largest first, whose lookups are salted across several tasks.
MAX_SPREAD_SHARDS = 1000
# Number of top words checked for hot pairs. Covers any pair accounting for 1 / 256 of the tokens.
COMMON_WORDS = 256


class _ShardLayout(NamedTuple):
    """Shard locations and the parameters a task needs to build or query a shard."""

    folder: str
    n_shards: int
    smoothing: Smoothing

    def uri(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard}"

    def shards_of(self, trigrams: np.ndarray) -> np.ndarray:
        w, v, u = trigrams[:ORDER]
        salts = (u * (self.smoothing.hot_counts(w, v) > 0)).view(np.uint64)
        return ((splitmix64_mix(pair_keys(w, v)) + salts) % self.n_shards).view(
            np.int64
        )


class _LookupPartitioner(NamedTuple):
    """Assigns lookups to partitions: one per shard, plus ``n_extra`` for each ``busy`` shard."""

    n_shards: int
    busy: np.ndarray
    n_extra: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """The first salted partition of each skewed shard, then the total partition count."""
        return self.n_shards + sizes_to_offsets(self.n_extra)

    def of(self, shards: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        partitions = shards.copy()
        idx = pd.Index(self.busy).get_indexer(shards)
        salts = (
            splitmix64_mix(doc_ids[idx >= 0]).view(np.int64)
            % self.n_extra[idx[idx >= 0]]
        )
        partitions[idx >= 0] = self.firsts[idx[idx >= 0]] + salts
        return partitions

    def shard(self, partition: int) -> int:
        idx = np.searchsorted(self.firsts, partition, side="right")
        return self.busy[idx - 1] if idx else partition


def _count_hot_pairs(encoded: EncodedCorpus, least_count: float) -> pd.Series:
    """Return counts by key for pairs of common words occurring more than ``least_count`` times."""

    def count_pairs(chunks: Iterator[EncodedTexts]) -> Batches:
        totals = np.zeros((COMMON_WORDS, COMMON_WORDS), dtype=np.int64)
        for pairs in (texts.grams(2) for texts in chunks):
            np.add.at(totals, tuple(pairs[:, pairs.max(axis=0) < COMMON_WORDS]), 1)
        seen = np.nonzero(totals)
        yield pa.record_batch({"key": pair_keys(*seen), "count": totals[seen]})

    by_key = encoded.map(count_pairs, "key bigint, count bigint").groupBy("key")
    hot = (
        by_key.agg(F.sum("count").alias("count"))
        .where(F.col("count") > least_count)
        .toArrow()
    )
    return pd.Series(hot["count"].to_numpy(), hot["key"].to_numpy())


def _emit_trigram_counts(
    chunks: Iterator[EncodedTexts], layout: _ShardLayout, to_shards: Exchange
) -> Batches:
    for trigrams in blocks.rebatch(texts.grams(ORDER) for texts in chunks):
        trigram_counts = blocks.sum_by_key(
            np.vstack([trigrams, np.ones_like(trigrams[0])])
        )
        yield to_shards.send(trigram_counts, layout.shards_of(trigram_counts))


def _emit_placeholder_trigrams(shards: Batches, to_shards: Exchange) -> Batches:
    """Emit a zero-count trigram per shard so each gets a file, without affecting probabilities."""
    for batch in shards:
        yield to_shards.send(
            np.zeros((ORDER + 1, len(batch)), np.int64), batch["id"].to_numpy()
        )


def _build_shards(deliveries: RoutedBlocks, layout: _ShardLayout) -> Batches:
    def build_shard(shard: int, counts: Iterator[np.ndarray]) -> pa.RecordBatch:
        (totals,) = blocks.stream_sum_by_key(counts)
        n_bytes = write_shard(totals, layout.smoothing, layout.uri(shard))
        stats = {
            "n_tokens": totals[-1].sum(),
            "n_trigrams": totals.shape[1],
            "n_bytes": n_bytes,
        }
        return pa.RecordBatch.from_pylist([{"shard": shard, **stats}])

    return starmap(build_shard, deliveries)


def _emit_lookups(
    chunks: Iterator[EncodedTexts],
    layout: _ShardLayout,
    searchers: _LookupPartitioner,
    asking: Exchange,
) -> Batches:
    with_doc_ids = (np.vstack([texts.grams(ORDER), texts.owners()]) for texts in chunks)
    for trigrams in blocks.rebatch(with_doc_ids):
        yield asking.send(
            trigrams, searchers.of(layout.shards_of(trigrams), trigrams[ORDER])
        )


def _look_up(
    deliveries: RoutedBlocks,
    layout: _ShardLayout,
    searchers: _LookupPartitioner,
    answering: Exchange,
) -> Batches:
    def iter_costs() -> Iterator[np.ndarray]:
        for partition, lookups in deliveries:
            shard = TrigramShard(
                layout.uri(searchers.shard(partition)), layout.smoothing
            )
            for trigrams in blocks.rebatch(lookups):
                trigrams = trigrams.take(blocks.sort_order(trigrams[:ORDER]), axis=1)
                yield np.vstack([trigrams[ORDER], -shard.quanta(trigrams[:ORDER])])

    for totals in blocks.stream_sum_by_key(iter_costs(), TUPLES_IN_MEMORY):
        yield answering.send(
            totals, splitmix64_mix(totals[0]) % answering.n_destinations
        )


def _sum_costs_by_doc(deliveries: RoutedBlocks) -> Batches:
    for _, costs in deliveries:
        for totals in blocks.stream_sum_by_key(costs, TUPLES_IN_MEMORY):
            yield pa.record_batch(list(totals), ["doc_id", "cost"])


def _score_unigrams(chunks: Iterator[EncodedTexts], counts: WordCounts) -> Batches:
    for texts in chunks:
        starts, frequencies = sizes_to_offsets(texts.sizes)[:-1], counts.of(
            texts.tokens
        )
        scores = np.log10(counts.probability(frequencies))
        terms = {"n_tokens": 1, "n_known": np.sign(frequencies), "base_score": scores}
        totals = {
            name: np.add.reduceat(term * texts.due, starts)
            for name, term in terms.items()
        }
        yield pa.record_batch({"doc_id": texts.doc_ids, **totals})


class TrigramModel:
    """A trigram model trained on ``docs``, excluding rows whose ``doc_id`` matches ``held_out``.

    Texts are tokenized into words with A-Z lower-cased, followed by an end token. ``prior`` is
    the number of observations at which a context has the same weight as its lower-order context.
    ``shards`` is a DataFrame of size statistics for the shard files.

    Null texts are treated as empty and long texts are not truncated. Duplicate rows are each
    counted, rows with a null id are dropped, and other columns are ignored. Empty input produces
    a model with an empty vocabulary, which assigns probability 1 to every text.
    """

    def __init__(
        self, docs: DataFrame, prior: float = 1000.0, held_out: Column | bool = False
    ):
        spark = docs.sparkSession
        texts = limit_arrow_batch_size(select_texts_with_id(docs))
        is_training = ~F.lit(held_out)
        self.vocabulary = Vocabulary(texts.where(is_training))
        self.n_tokens = self.vocabulary.counts.n_tokens
        n_shards = max(
            math.ceil(self.n_tokens / TOKENS_PER_SHARD), get_shuffle_partitions(docs)
        )
        self._corpus = self._encode(texts)
        encoded = self._corpus.where(is_training)
        hot_pairs = _count_hot_pairs(encoded, least_count=self.n_tokens / n_shards / 4)
        self._layout = layout = _ShardLayout(
            qualify_path(spark, new_scratch_path(spark, "trigrams")),
            n_shards,
            Smoothing(self.vocabulary.counts, hot_pairs, self.vocabulary.end, prior),
        )
        to_shards = Exchange(n_shards)
        counts = encoded.map(
            partial(_emit_trigram_counts, layout=layout, to_shards=to_shards),
            BLOCK_SCHEMA,
        )
        placeholders = spark.range(n_shards).mapInArrow(
            partial(_emit_placeholder_trigrams, to_shards=to_shards), BLOCK_SCHEMA
        )
        shard_stats = to_shards.receive(
            counts.union(placeholders),
            partial(_build_shards, layout=layout),
            "shard bigint, n_tokens bigint, n_trigrams bigint, n_bytes bigint",
        )
        self.shards = checkpoint(shard_stats)
        release_shuffle_files(shard_stats)

    def _encode(self, docs: DataFrame) -> EncodedCorpus:
        return EncodedCorpus(select_texts_with_id(docs), self.vocabulary, ORDER - 1)

    def _searchers(self) -> _LookupPartitioner:
        """Build a partitioner that gives a shard with N times the mean token count N partitions."""
        n_shards = self._layout.n_shards
        load = F.floor(F.col("n_tokens") / max(self.n_tokens / n_shards, 1))
        skewed = (
            self.shards.where(load > 1)
            .orderBy(F.desc("n_tokens"))
            .select("shard", load)
        )
        loads = np.array(skewed.take(MAX_SPREAD_SHARDS), dtype=np.int64).reshape(-1, 2)
        return _LookupPartitioner(n_shards, *loads.T)

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each ``doc_id``.

        ``score`` is the log10 probability of the text; ``base_score`` is the same under a unigram
        model with add-one smoothing. Rows are handled as in training, and results are summed by id.
        If ``docs`` is omitted, the model's whole corpus is scored, including held-out documents.
        """
        encoded = self._corpus if docs is None else self._encode(docs)
        partitioner = self._searchers()
        lookup_kwargs = {"layout": self._layout, "searchers": partitioner}
        request_exchange = Exchange(int(partitioner.firsts[-1]))
        response_exchange = Exchange(get_shuffle_partitions(self.shards))
        requests = encoded.map(
            partial(_emit_lookups, **lookup_kwargs, asking=request_exchange),
            BLOCK_SCHEMA,
        )
        responses = request_exchange.receive(
            requests,
            partial(_look_up, **lookup_kwargs, answering=response_exchange),
            BLOCK_SCHEMA,
        )
        costs = response_exchange.receive(
            responses, _sum_costs_by_doc, "doc_id bigint, cost bigint"
        )
        unigram_scores = encoded.map(
            partial(_score_unigrams, counts=self.vocabulary.counts),
            "doc_id bigint, n_tokens bigint, n_known bigint, base_score double",
        )
        totals = (
            F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score")
        )
        return (
            unigram_scores.unionByName(costs, allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(*totals, (F.least(-F.sum("cost"), F.lit(0)) * QUANTUM).alias("score"))
        )
