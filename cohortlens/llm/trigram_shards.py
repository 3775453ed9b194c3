"""Smoothing, serialisation and lookup for one shard of a trigram language model.

Each order is smoothed towards the next lower order by a Dirichlet prior of strength ``prior``:

    P(w | v)    = (c(v w)   + prior * P(w))     / (c(v)   + prior)
    P(w | u, v) = (c(u v w) / prior + P(w | v)) * backoff(u v)
    backoff(u v) = prior / (c(u v) + prior)

The trie is keyed by w, then v, then u, and is sharded by the bigram (w, v). The backoff weight of
u v is applied one token earlier, when that bigram is already being looked up. Each shard therefore
has every count it needs, and the score of a text is a sum of terms from independent shards.

A *hot* bigram would skew the shard sizes, so its trigrams are distributed across all shards by u.
The small table of hot bigram counts is shared by every shard.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from cohortlens.llm.elias_fano import PackedInts, TrieLevel
from cohortlens.llm.vocabulary import WordCounts
from cohortlens.llm.words import run_starts
from cohortlens.sources.filesystem import create_in_task, open_in_task

ORDER = 3
# Log values are quantised to integer multiples of this step, which also makes their sums exact.
QUANTUM = 1 / 32
# A lookup allocates dozens of temporary arrays; at this batch size they fit in the CPU cache.
LOOKUP_BATCH_SIZE = 1 << 15


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) / QUANTUM).astype(np.int64)


def pair_keys(words: np.ndarray, prev_words: np.ndarray) -> np.ndarray:
    """Pack each pair of word ids into a single integer key."""
    return (words << 32) ^ prev_words


class Smoothing(NamedTuple):
    """State shared by all shards: word counts, hot bigram counts, end token id and prior."""

    counts: WordCounts
    hot_pairs: pd.Series
    end: int
    prior: float

    def hot_counts(self, words: np.ndarray, prev_words: np.ndarray) -> np.ndarray:
        """Return each bigram's count if it is hot, and 0 otherwise."""
        return self.hot_pairs.reindex(
            pair_keys(words, prev_words), fill_value=0
        ).to_numpy()

    def of_pairs(
        self, words: np.ndarray, prev_words: np.ndarray, seen_here: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bigram probabilities and backoff weights; ``seen_here`` is the in-shard count."""
        bigram_counts = np.maximum(seen_here, self.hot_counts(words, prev_words))
        p_unigram = self.counts.probability(self.counts.of(words))
        p_bigram = (bigram_counts + self.prior * p_unigram) / (
            self.counts.of(prev_words) + self.prior
        )
        # No token follows the end token, so its backoff weight is 1.
        return p_bigram, self.prior / (bigram_counts * (words != self.end) + self.prior)


def write_shard(trigrams: np.ndarray, smoothing: Smoothing, uri: str) -> int:
    """Write sorted ``trigrams`` (w, v, u, count) as a trie and return its size in bytes."""
    w, v, u, counts = trigrams
    unigram_starts = run_starts(w)
    bigram_starts = run_starts(w, v)
    bigram_offsets = np.append(
        np.searchsorted(bigram_starts, unigram_starts), len(bigram_starts)
    )
    trigram_offsets = np.append(bigram_starts, len(w))
    p_bigram, backoff = smoothing.of_pairs(
        w[bigram_starts], v[bigram_starts], np.add.reduceat(counts, bigram_starts)
    )
    # The first token of a text has only one token of context.
    p_trigram = counts * (v != smoothing.end) / smoothing.prior + p_bigram.repeat(
        np.diff(trigram_offsets)
    )
    arrays = [
        *TrieLevel.build(np.array([0, len(unigram_starts)]), w[unigram_starts]),
        *TrieLevel.build(bigram_offsets, v[bigram_starts]),
        *TrieLevel.build(trigram_offsets, u),
        *(
            PackedInts.build(_quantise(values))
            for values in (p_bigram, backoff, p_trigram)
        ),
    ]
    header = np.array([len(arrays), *map(len, arrays)], dtype=np.uint64)
    buffer = np.concatenate([header, *arrays])
    with create_in_task(uri) as file:
        file.write(buffer)
    return buffer.nbytes


class TrigramShard:
    """Reads a shard file, memory-mapping it on a mounted filesystem and fetching it otherwise."""

    def __init__(self, uri: str, smoothing: Smoothing):
        with open_in_task(uri) as file:
            buffer = np.frombuffer(file.read_buffer(), np.uint64)
        lengths, body = np.split(buffer[1:], [int(buffer[0])])
        arrays = np.split(body, np.cumsum(lengths[:-1], dtype=np.int64))
        n = TrieLevel.N_ARRAYS
        self._levels = [
            TrieLevel(arrays[depth * n : (depth + 1) * n]) for depth in range(ORDER)
        ]
        self._bigram, self._backoff, self._trigram = map(
            PackedInts, arrays[ORDER * n :]
        )
        self._smoothing = smoothing

    def quanta(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the quantised log score of each trigram (w, v, u). Sorted input reuses lookups."""
        batches = np.array_split(
            trigrams, trigrams.shape[1] // LOOKUP_BATCH_SIZE + 1, axis=1
        )
        return np.concatenate([self._search(batch) for batch in batches])

    def _search(self, trigrams: np.ndarray) -> np.ndarray:
        path = [np.zeros(trigrams.shape[1], dtype=np.int64)]
        for depth, level in enumerate(self._levels):
            prefix_starts = run_starts(*trigrams[: depth + 1])
            nodes = level.children(
                path[-1][prefix_starts], trigrams[depth, prefix_starts]
            )
            path.append(nodes.repeat(np.diff(prefix_starts, append=trigrams.shape[1])))
        bigram_nodes, trigram_nodes = path[2:]
        has_bigram = bigram_nodes >= 0
        has_trigram = trigram_nodes >= 0
        has_bigram_only = has_bigram & ~has_trigram
        scores = np.empty_like(bigram_nodes)
        fallback = self._smoothing.of_pairs(*trigrams[:2, ~has_bigram], seen_here=0)
        scores[~has_bigram] = sum(map(_quantise, fallback))
        scores[has_bigram_only] = self._bigram[bigram_nodes[has_bigram_only]]
        scores[has_trigram] = self._trigram[trigram_nodes[has_trigram]]
        scores[has_bigram] += self._backoff[bigram_nodes[has_bigram]]
        return scores
