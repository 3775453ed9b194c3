"""Tokenize texts with a ``tokenizers`` file and split the token ids into segments."""

import os
import string
from collections.abc import Collection, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from cohortlens.llm.corpus import limit_arrow_batch_size, text_or_empty
from cohortlens.llm.words import (
    Batches,
    sizes_to_offsets,
    positions_in_runs,
    iter_text_chunks,
)

# Token ids are stored as raw bytes, in the layout that training data loaders memory-map.
ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 32
_CHUNK_BYTES = 4 << 20
_WORDS_PER_CALL = 1000


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Give a tokenizer folder, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


def _array_from_offsets(
    data: bytes | pa.Buffer, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a zero-copy Arrow array from ``data`` and its 64-bit ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def _build_byte_mask_table(byte_values: Collection[int]) -> bytes:
    """Build a translation table that maps ``byte_values`` to 1 and all other bytes to 0."""
    return bytes(byte in byte_values for byte in range(256))


class _BoundaryFinder:
    """Finds pre-token boundaries, where a text can be split without changing its encoding.

    A byte-level tokenizer has one at a space or newline that precedes a visible character, and
    after an ASCII letter not followed by another letter. Other tokenizers' texts are not split.
    """

    def __init__(self, tokenizer: Tokenizer):
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        reserved = {byte for token in added_tokens for byte in token.content.encode()}
        whitespace = set(b" \n")
        letters = set(string.ascii_letters.encode())
        self._may_cut = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and reserved.isdisjoint(whitespace)
            and not any(token.rstrip or token.single_word for token in added_tokens)
        )
        # UTF-8 leading bytes that cannot start a whitespace character or an added token.
        visible = {*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)}
        visible -= {token.content.encode()[0] for token in added_tokens}
        delimiters = set(range(0x80)) - letters - reserved
        self._classes = [
            _build_byte_mask_table(byte_set)
            for byte_set in (whitespace, visible, letters, delimiters)
        ]

    def cuts(self, text_bytes: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the sorted split offsets in the concatenated texts, including ``text_offsets``."""
        is_boundary = np.zeros(len(text_bytes) + 1, dtype=bool)
        if self._may_cut:
            is_whitespace, is_visible, is_letter, is_delimiter = (
                np.frombuffer(text_bytes.translate(table), bool)
                for table in self._classes
            )
            is_boundary[:-2] = is_whitespace[:-1] & is_visible[1:]
            is_boundary[1:-1] |= is_letter[:-1] & is_delimiter[1:]
            # Don't split at a text's last byte, where the lookahead reads into the next text.
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


class CachingEncoder:
    """Produces the same ids as ``Tokenizer.encode``, caching words to avoid re-encoding them."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cutter = _BoundaryFinder(self._tokenizer)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def _encode_words(self, words: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * ID_TYPE.itemsize
            )
            yield _array_from_offsets(
                np.array(encoding.ids, ID_TYPE).tobytes(), offsets, pa.large_binary()
            )

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache the token ids of the first ``MAX_CACHED_WORDS`` short words.

        Frequent words tend to appear early, and long words rarely repeat.
        """
        is_short = pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_BYTES
        cache_indices = np.flatnonzero(is_short)[:MAX_CACHED_WORDS]
        self._words, self._ids = words.take(cache_indices), ids.take(cache_indices)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[pa.Buffer, np.ndarray]:
        """Return all token ids, with ``end_id`` after each text, and the token count per text."""
        utf8_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        text_bytes = b"".join(utf8_texts)
        text_offsets = sizes_to_offsets([len(text) for text in utf8_texts])
        boundaries = self._cutter.cuts(text_bytes, text_offsets)
        n_cached = len(self._words)
        # Dictionary encoding uses first-occurrence order, so cached words keep their indices.
        words = pa.concat_arrays(
            [
                self._words,
                _array_from_offsets(text_bytes, boundaries, pa.large_string()),
            ]
        )
        dict_encoded = words.dictionary_encode()
        end_entry = pa.array([np.array(end_id, ID_TYPE).tobytes()], pa.large_binary())
        new_entries = self._encode_words(dict_encoded.dictionary[n_cached:])
        id_lookup = pa.concat_arrays([self._ids, *new_entries, end_entry])
        self._remember(dict_encoded.dictionary, id_lookup)

        indices = dict_encoded.indices[n_cached:].to_numpy()
        word_offsets = np.searchsorted(boundaries, text_offsets)
        _, offsets, ids = id_lookup.take(
            np.insert(indices, word_offsets[1:], len(id_lookup) - 1)
        ).buffers()
        id_offsets = np.frombuffer(offsets, np.int64)[
            word_offsets + np.arange(len(word_offsets))
        ]
        return ids, np.diff(id_offsets) // ID_TYPE.itemsize


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into segments of up to ``max_length`` tokens.

    Each segment has ``doc_id``, ``start``, ``length``, ``doc_tokens`` (the document's token count)
    and ``ids`` (little-endian unsigned 32-bit integers). The tokenizer file is read on the driver.

    A null or empty text yields only ``end_id``, and long texts are never truncated. Rows are split
    independently, including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = None
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            encoder = encoder or CachingEncoder(tokenizer_bc.value)
            ids, token_counts = encoder.encode(chunk["text"], end_id)
            n_segments = -(-token_counts // max_length)
            doc_indices = np.repeat(np.arange(len(token_counts)), n_segments)
            starts = positions_in_runs(n_segments) * max_length
            lengths = np.minimum(token_counts[doc_indices] - starts, max_length)
            segments = _array_from_offsets(
                ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize, pa.large_binary()
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": segments.cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return limit_arrow_batch_size(texts).mapInArrow(
        tokenize_partition,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )
