"""Labelling function votes and hashed features for the text quality classifier.

Both are based on word shape and repetition, so they need no language-specific word lists.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortlens.llm.words import Words, splitmix64_mix, positions_in_runs, window_hashes

JUNK, ABSTAIN, GOOD = 0, 1, 2
# Ratios computed over fewer words than this are too noisy to label a text as junk.
MIN_WORDS_TO_REJECT = 12
# Only count repeats within this many words; long documents naturally repeat at greater distances.
MAX_REPEAT_DISTANCE = 50
FORM_BUCKETS, WORD_BUCKETS = 512, 256

LOWER, UPPER, DIGIT, STOP, PAUSE, SYMBOL, NON_ASCII = (1 << bit for bit in range(7))


def _build_byte_classes() -> bytes:
    classes = np.where(np.arange(256) < 128, SYMBOL, NON_ASCII).astype(np.uint8)
    for characters, flag in (
        (string.whitespace, 0),
        (string.ascii_lowercase, LOWER),
        (string.ascii_uppercase, UPPER),
        (string.digits, DIGIT),
        (".!?", STOP),
        (",;:'\"()-", PAUSE),
    ):
        classes[list(characters.encode())] = flag
    return classes.tobytes()


_BYTE_CLASSES = _build_byte_classes()


class LabellingFunction(NamedTuple):
    """Labels a text by the fraction of its words with ``trait``, abstaining between the limits."""

    trait: str
    good_limit: float
    junk_limit: float

    def vote(self, ratios: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return ``JUNK``, ``ABSTAIN`` or ``GOOD`` for each text."""
        junk_score = (ratios - self.good_limit) / (self.junk_limit - self.good_limit)
        is_junk = (junk_score >= 1) & (n_words >= MIN_WORDS_TO_REJECT)
        is_good = junk_score <= 0
        return np.select([is_junk, is_good & (n_words > 0)], [JUNK, GOOD], ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction("noisy", good_limit=0.05, junk_limit=0.2),
    LabellingFunction("shouted", good_limit=0.1, junk_limit=0.4),
    LabellingFunction("wordlike", good_limit=0.9, junk_limit=0.7),
    LabellingFunction("stuttered", good_limit=0.1, junk_limit=0.25),
    LabellingFunction("looping", good_limit=0.1, junk_limit=0.4),
    LabellingFunction("recurring", good_limit=0.3, junk_limit=0.45),
    LabellingFunction("ends_sentence", good_limit=0.03, junk_limit=0.015),
    LabellingFunction("connective", good_limit=0.18, junk_limit=0.08),
)


def _repeat_distances(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the distance to each hash's previous occurrence in the same text.

    Hashes with no previous occurrence in range get ``MAX_REPEAT_DISTANCE + 1``.
    """
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    distances = np.full(len(hashes), MAX_REPEAT_DISTANCE + 1)
    next_indices = (packed[1:] & ((1 << index_bits) - 1)).view(np.int64)
    distances[next_indices] = np.minimum(np.diff(packed), MAX_REPEAT_DISTANCE + 1)
    return np.where(distances <= positions, distances, MAX_REPEAT_DISTANCE + 1)


class TextSignals:
    """Per-word shape and repetition signals for a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts)
        self.n_words = words.counts
        self._owners = words.owners
        self._hashes = words.hashes()
        classes = np.frombuffer(words.raw.translate(_BYTE_CLASSES), np.uint8)
        ends = words.starts + words.lengths
        positions = positions_in_runs(self.n_words)
        self._held = flags = np.bitwise_or.reduceat(classes, words.starts)
        last_class = classes[ends - 1]
        penultimate_class = classes[ends - 2]
        word_dist = _repeat_distances(self._hashes, positions)
        trigram_dist = _repeat_distances(
            window_hashes(self._hashes, self.n_words, 3), positions
        )
        noisy = (flags & SYMBOL > 0) | (last_class & penultimate_class & STOP > 0)
        self._traits = {
            "noisy": noisy,
            "shouted": (flags & (LOWER | UPPER) == UPPER) & (words.lengths > 2),
            "wordlike": ~noisy
            & (flags & DIGIT == 0)
            & (flags & (LOWER | UPPER | NON_ASCII) > 0),
            "stuttered": word_dist <= 2,
            "looping": trigram_dist <= MAX_REPEAT_DISTANCE,
            "recurring": word_dist <= MAX_REPEAT_DISTANCE,
            "ends_sentence": ~noisy & (last_class == STOP),
            "connective": (flags | LOWER | NON_ASCII == LOWER | NON_ASCII)
            & (words.lengths <= 4)
            & (word_dist > 2),
        }

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labelling function."""
        votes = []
        for lf in LABELLING_FUNCTIONS:
            n_matches = np.bincount(
                self._owners[self._traits[lf.trait]], None, len(self.n_words)
            )
            votes.append(lf.vote(n_matches / np.maximum(self.n_words, 1), self.n_words))
        return np.column_stack(votes).astype(np.int8)

    def features(self) -> np.ndarray:
        """Return each text's relative frequencies of hashed word shapes, then of hashed words."""
        shapes = self._held.astype(np.uint16)
        for trait in self._traits.values():
            shapes = shapes << 1 | trait
        n_texts, counts = len(self.n_words), []
        for hashes, n in (
            (splitmix64_mix(shapes), FORM_BUCKETS),
            (self._hashes, WORD_BUCKETS),
        ):
            flat_indices = self._owners * n + (hashes % n).view(np.int64)
            counts.append(
                np.bincount(flat_indices, minlength=n_texts * n).reshape(n_texts, n)
            )
        return (np.hstack(counts) / np.maximum(self.n_words, 1)[:, None]).astype(
            np.float32
        )
