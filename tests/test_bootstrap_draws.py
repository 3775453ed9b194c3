"""Tests that bootstrap draws are generated in small chunks."""

import tracemalloc

import numpy as np

from cohortlens.operators import bootstrap


def test_block_draws_use_bounded_memory():
    tracemalloc.start()
    try:
        n_draws = sum(
            counts.sum()
            for counts in bootstrap._iter_draw_counts(0, 4000, 4000, 1000, (0, 1))
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_draws == 4000 * 1000
    assert peak_bytes < 8e6


def test_draws_are_independent_of_chunk_size(monkeypatch):
    def get_draw_counts(chunk_size):
        monkeypatch.setattr(bootstrap, "DRAWS_PER_STEP", chunk_size)
        return np.vstack(
            list(bootstrap._iter_draw_counts(5, 7, 30, 101, (0, 1)))
        ).tolist()

    assert get_draw_counts(1) == get_draw_counts(50) == get_draw_counts(10**6)
