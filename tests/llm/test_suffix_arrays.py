"""Property-based tests for both suffix array algorithms against naive suffix sorting."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm.suffix_arrays import sort_by_doubling, sort_by_grouping


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(1, 5),
    st.lists(st.integers(0, 3)),
)
def test_grouping_sorts_all_suffixes(pattern, n_repeats, filler):
    symbols = pattern * n_repeats + filler + pattern
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_by_grouping(np.array(symbols, int)).tolist() == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_doubling_sorts_suffixes_up_to_next_separator(symbols):
    symbols = [*symbols, *symbols, 0]
    keys = [
        (symbol, 0 if symbol else position) for position, symbol in enumerate(symbols)
    ]
    expected = sorted(np.flatnonzero(symbols), key=lambda start: keys[start:])
    assert sort_by_doubling(np.array(symbols)).tolist() == expected
