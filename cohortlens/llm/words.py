"""Vectorized word tokenization and hashing for Arrow batches, with no Python object per word."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate chunk size, chosen so that the working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20
SPACE = ord(" ")
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)

Batches = Iterator[pa.RecordBatch]


def build_translation_table(separators: str) -> bytes:
    """Build a byte table that lowercases A-Z and maps the ASCII ``separators`` to spaces."""
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase
    return bytes.maketrans(source.encode(), target.ljust(len(source)).encode())


WHITE_SPACE_TRANSLATION = build_translation_table(string.whitespace)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices that exceed ``chunk_bytes`` by at most one ``text`` value."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        chunk_starts = run_starts((np.cumsum(sizes) - sizes) // chunk_bytes)
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), dtype=bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run ``sizes`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


class Words(NamedTuple):
    """Words stored as spans of a shared buffer. ``bounds[i:i + 2]`` is text i's word range."""

    raw: bytes
    folded: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation: bytes = WHITE_SPACE_TRANSLATION
    ) -> "Words":
        """Split ``texts`` on bytes that ``translation`` maps to a space; nulls yield no words."""
        encoded = (
            texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        raw = b" ".join([b"", *encoded, b" " * 8])
        folded = raw.translate(translation)
        edges = np.flatnonzero(np.diff(np.frombuffer(folded, np.uint8) != SPACE))
        starts = edges[::2] + 1
        bounds = np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in encoded])
        )
        return cls(raw, folded, starts, edges[1::2] - edges[::2], bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each case-folded word, optionally of only its ``first_bytes``."""
        lengths = (
            self.lengths
            if first_bytes is None
            else np.minimum(self.lengths, first_bytes)
        )
        blocks = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            masked = blocks[starts] & _LOW_BYTES.take(remaining, mode="clip")
            return splitmix64_mix(masked + remaining.astype(np.uint64) * ODD_MULTIPLIER)

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        idx = np.repeat(long_words, extra_blocks)
        offset = 8 * (positions_in_runs(extra_blocks) + 1)
        np.add.at(
            hashes, idx, hash_blocks(self.starts[idx] + offset, lengths[idx] - offset)
        )
        return hashes


def window_hashes(hashes: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word shingle starting at each word, truncated at the end of its text."""
    positions = np.arange(len(hashes)) + np.repeat(
        np.arange(len(counts)) * width, counts
    )
    size = len(hashes) + len(counts) * width
    padded = np.zeros(size + width, dtype=np.uint64)
    padded[positions] = hashes
    rolling_hashes = padded[:size].copy()
    for offset in range(1, width):
        rolling_hashes *= ODD_MULTIPLIER
        rolling_hashes += padded[offset : size + offset]
    return splitmix64_mix(rolling_hashes[positions])
