"""Tests for sorting tuples that are packed into blocks."""

import numpy as np
import pytest

from cohortlens.llm.blocks import sort_order


@pytest.mark.parametrize(
    "low, high", [(0, 9), (0, 1 << 23), (0, 1 << 40), (0, 1 << 62), (-9, 9)]
)
def test_sort_order_is_lexicographic_across_value_ranges(low, high):
    rng = np.random.default_rng(0)
    keys = rng.choice(rng.integers(low, high, 12), (3, 2000))
    assert keys.T[sort_order(keys)].tolist() == sorted(keys.T.tolist())
