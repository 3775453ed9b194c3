"""Tests for document tokenisation and sequence packing."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlens.llm import token_ids
from cohortlens.llm.jobs import TOKENIZER, pack_documents
from cohortlens.llm.packing import assemble_sequences, assign_pieces_to_sequences
from cohortlens.llm.packing_recipes import (
    enumerate_exact_strategies,
    nonnegative_least_squares,
    solve_strategy_counts,
)
from cohortlens.llm.token_ids import (
    ID_TYPE,
    CachingEncoder,
    tokenize_and_split,
    tokenizer_path,
)
from cohortlens.operators.joins import local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)

WHITE_SPACE = " \n\t\u00a0\u2003\u3000\x85\x1c"
FRAGMENTS = [*WHITE_SPACE, *"'sé1!<語\U0001f600", "  ", " the", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_CACHED_WORDS", 50)
    tokenizer_json = Path(tokenizer_path(name)).read_text("utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    @example(["ends.\n\n", "We're 2nd\n\nin line<|endoftext|>"])
    def assert_matches_tokenizer(texts):
        ids, lengths = encoder.encode(pa.array(texts), 1)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert lengths.tolist() == [len(expected_ids) for expected_ids in expected]
        assert np.frombuffer(ids, ID_TYPE).tolist() == sum(expected, [])

    assert_matches_tokenizer()


def test_exact_strategies_are_depth_limited_partitions_of_sequence_length():
    triples = {(4, 1, 1), (3, 2, 1), (2, 2, 2)}
    assert (
        set(enumerate_exact_strategies(6, 3))
        == {(6,), (5, 1), (4, 2), (3, 3)} | triples
    )


@pytest.mark.parametrize("seed", range(10))
def test_nonnegative_least_squares_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(5, 8))
    target = rng.normal(size=5)
    residual_norms = [np.linalg.norm(target)]
    for support in (list(s) for n in range(1, 6) for s in combinations(range(8), n)):
        coefficients = np.linalg.lstsq(matrix[:, support], target)[0]
        if (coefficients >= 0).all():
            residual_norms.append(
                np.linalg.norm(matrix[:, support] @ coefficients - target)
            )
    solution = nonnegative_least_squares(matrix, target)
    assert (solution >= 0).all()
    assert np.linalg.norm(matrix @ solution - target) == pytest.approx(
        min(residual_norms), abs=1e-7
    )


@pytest.mark.parametrize("n_pieces", [0, 1, 300, 10**11])
def test_strategies_use_each_piece_once_with_low_padding(n_pieces):
    weights = np.exp(-np.arange(1, 65) / 20)
    histogram = np.append(
        0, np.random.default_rng(0).multinomial(n_pieces, weights / weights.sum())
    )
    strategy_counts = solve_strategy_counts(histogram, 3)
    length_counts = Counter()
    for strategy, count in strategy_counts.items():
        assert sum(strategy) <= 64
        for length in strategy:
            length_counts[length] += count
    assert [length_counts[length] for length in range(65)] == histogram.tolist()
    assert strategy_counts.total() <= 1.01 * histogram @ np.arange(65) / 64 + 1


def test_sample_corpus_is_packed_losslessly_with_low_padding(
    spark, sample_dir, sample_texts, encode
):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pack_documents(spark, sample_dir).orderBy("start").collect():
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, text in sample_texts.items():
        ids = np.array(encode(text), ID_TYPE)
        token_offset = 0
        for piece in by_document[doc_id]:
            assert (piece.start, piece.doc_tokens) == (token_offset, len(ids))
            token_offset += piece.length
            assert piece.ids_crc32 == zlib.crc32(
                ids[piece.start : token_offset].tobytes()
            )
        assert token_offset == len(ids)
    sequence_lengths = []
    for pieces in by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) <= 2048 < 1.015 * np.mean(sequence_lengths)


def test_packing_round_trips_edge_case_and_duplicate_rows(spark, encode):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, prose(1)),
        (50, prose(1)),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, rows), "ids length")
    pieces_df = tokenize_and_split(docs, tokenizer_path(TOKENIZER), 1, 48)
    assigned_df = assign_pieces_to_sequences(
        with_conflicting_columns(pieces_df, "id rank piece offset"), 48
    )
    actual_pieces = Counter()
    for sequence in assemble_sequences(assigned_df, 48, pad_id=7).collect():
        ids, n_tokens = np.frombuffer(sequence.ids, ID_TYPE).tolist(), sequence.n_tokens
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (48 - n_tokens)
        )
        for doc_id, (start, end) in zip(
            sequence.doc_ids, pairwise([*sequence.offsets, n_tokens])
        ):
            actual_pieces[(doc_id, *ids[start:end])] += 1
    encoded = [(doc_id, encode(text)) for doc_id, text in rows]
    assert actual_pieces == Counter(
        (doc_id, *ids[i : i + 48])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 48)
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    pieces_df = tokenize_and_split(
        make_texts_df(spark, {}), tokenizer_path(TOKENIZER), 1, 16
    )
    assert assign_pieces_to_sequences(pieces_df, 16).count() == 0
    with pytest.raises(ValueError, match="from 1 to 16"):
        assign_pieces_to_sequences(
            local_table(spark, [(1, 0, 17)], "doc_id int, start int, length int"), 16
        )
