"""Compressed levels of an n-gram trie (Pibiri and Venturini, 2017).

Each structure is encoded as 64-bit words and supports vectorized queries directly on the encoded
data, so a level can be searched in a memory-mapped file without being decoded.
"""

import numpy as np

from cohortlens.llm.words import sizes_to_offsets

# Lookup table of the set-bit positions of each byte value, in ascending order.
_SET_BITS = np.argsort(
    1 - ((np.arange(256)[:, None] >> np.arange(8)) & 1), axis=1, kind="stable"
)


class PackedInts:
    """Fixed-width bit-packed integers, stored as offsets from a base value."""

    @staticmethod
    def build(values: np.ndarray, width: int | None = None) -> np.ndarray:
        """Pack ``values`` into words. The base is 0 if ``width`` is given, else the minimum."""
        base = int(values.min()) if width is None else 0
        offsets = (values - base).astype(np.uint64)
        width = int(offsets.max()).bit_length() if width is None else width
        bit_pos = np.arange(len(values)) * width
        word_idx = bit_pos >> 6
        shift = (bit_pos & 63).astype(np.uint64)
        words = np.zeros(len(values) * width // 64 + 2, dtype=np.uint64)
        np.add.at(words, word_idx, offsets << shift)
        np.add.at(words, word_idx + 1, offsets >> 1 >> (63 - shift))
        return np.concatenate([np.array([width, base]).view(np.uint64), words])

    def __init__(self, words: np.ndarray):
        self.width, self._floor = words[:2].view(np.int64).tolist()
        self._from_byte = np.ndarray(
            8 * len(words) - 23, "<i8", words, offset=16, strides=(1,)
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_pos = indices * self.width
        return (
            (self._from_byte[bit_pos >> 3] >> (bit_pos & 7)) & ((1 << self.width) - 1)
        ) + self._floor


class EliasFano:
    """A non-decreasing sequence encoded as packed low bits and unary-coded high bits."""

    @staticmethod
    def build(values: np.ndarray) -> list[np.ndarray]:
        """Encode a non-empty array of non-negative values into low and high words."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        one_positions = (values >> width) + np.arange(1, len(values) + 1)
        bits = np.zeros((one_positions[-1] // 64 + 2) * 64, dtype=bool)
        bits[one_positions] = True
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        return [PackedInts.build(values & ((1 << width) - 1), width), high]

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self._low, self._high = PackedInts(low), high
        ones_before = sizes_to_offsets(np.bitwise_count(high))
        self._before = {1: ones_before, 0: 64 * np.arange(len(high) + 1) - ones_before}

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position in the high bits of the occurrence of ``bit`` at each 0-based rank."""
        word_idx = np.searchsorted(self._before[bit], ranks, side="right") - 1
        word = self._high[word_idx] if bit else ~self._high[word_idx]
        remaining = (ranks - self._before[bit][word_idx]).astype(np.uint8)
        skipped = np.uint8(0)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_count = np.bitwise_count(word.astype(half_dtype))
            in_upper_half = remaining >= lower_count
            shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
            remaining -= in_upper_half * lower_count
            word >>= shift
            skipped = skipped + shift
        return 64 * word_idx + skipped + _SET_BITS[word.astype(np.uint8), remaining]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            (self._select(1, indices) - indices - 1) << self._low.width
        ) | self._low[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        width = self._low.width
        high = np.minimum(targets >> width, self._before[0][-1] - 2)
        low = targets & ((1 << width) - 1)
        start = self._select(0, high) - high
        end = self._select(0, high + 1) - high - 1
        is_match = np.zeros(len(targets), dtype=bool)
        active = np.flatnonzero(start < end)
        while len(active):
            mid = (start[active] + end[active]) >> 1
            diff = self._low[mid] - low[active]
            is_below = diff < 0
            start[active[is_below]], end[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            is_match[active[diff == 0]] = True
            active = active[start[active] < end[active]]
        return start, is_match


class TrieLevel:
    """The nodes at one depth of a trie, stored as two monotone sequences.

    The pointers give each parent's range of children. A child's word id is offset by the last
    value of the previous range, which keeps the sequence increasing.
    """

    N_ARRAYS = 4

    @staticmethod
    def build(pointers: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
        """Encode a level. Each ``pointers`` range must be non-empty, with increasing ``words``."""
        bases = sizes_to_offsets(words[pointers[1:] - 1] + 1)[:-1]
        values = np.repeat(bases, np.diff(pointers)) + words + 1
        return [*EliasFano.build(pointers), *EliasFano.build(np.append(0, values))]

    def __init__(self, arrays: list[np.ndarray]):
        self._pointers = EliasFano(*arrays[:2])
        self._words = EliasFano(*arrays[2:])

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child for each (parent, word) pair, or -1 if absent or the parent is -1."""
        nodes = np.full(len(parents), -1)
        has_parent = parents >= 0
        contexts, context_idx = np.unique(parents[has_parent], return_inverse=True)
        bases = self._words[self._pointers[contexts]]
        ends = self._pointers[contexts + 1]
        indices, is_match = self._words.successor(
            bases[context_idx] + words[has_parent] + 1
        )
        nodes[has_parent] = np.where(
            is_match & (indices <= ends[context_idx]), indices - 1, -1
        )
        return nodes
