"""Test hashing and comparison of byte spans."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.hashing import span_hashes, spans_differ
from shelfrank.llm.shingles import shingle_sets
from shelfrank.llm.text_statistics import measure
from tests.llm.made_up import HASH_COLLISION_TEXTS, to_sliced_array


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 30)] * 3), min_size=1), st.integers(0, 63))
def test_spans_and_hashes_differ_iff_bytes_differ(spans, nonzero_index):
    content = np.zeros(72, np.uint8)
    content[nonzero_index] = 1
    starts, other_starts, sizes = np.array(spans).T
    expected = [(content[a : a + n] != content[b : b + n]).any() for a, b, n in spans]
    assert list(spans_differ(content, starts, content, other_starts, sizes)) == expected
    hashes = span_hashes(content, starts, sizes)
    assert list(hashes != span_hashes(content, other_starts, sizes)) == expected
    assert (hashes != span_hashes(content, starts, sizes + 1)).all()


def test_crafted_spans_of_different_lengths_do_not_collide():
    assert len(set(shingle_sets(to_sliced_array(HASH_COLLISION_TEXTS), 5).values)) == 2
    assert measure(
        to_sliced_array(["\n".join(HASH_COLLISION_TEXTS)])
    ).n_dup_lines.tolist() == [0]
