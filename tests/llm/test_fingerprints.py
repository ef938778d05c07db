"""Test winnowing against its definition and verify its match guarantee."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.llm import fingerprints
from shelfrank.llm.fingerprints import (
    FINGERPRINT_TYPE,
    WinnowingSettings,
    fingerprint_documents,
    fingerprint_similarity,
    matching_positions,
    window_min_positions,
)
from shelfrank.llm.hashing import rolling_hashes
from shelfrank.llm.ragged import RaggedArray
from shelfrank.llm.texts import code_points
from tests.llm.made_up import (
    to_sliced_array,
    create_documents_df,
    make_edge_case_rows,
    measure_peak_memory_mb,
    generate_text,
    table,
    add_conflicting_columns,
)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=20), max_size=5), st.integers(1, 7)
)
def test_each_window_selects_its_rightmost_minimum(rows, window):
    values = np.array([value << 32 for row in rows for value in row], np.uint64)
    hashes = RaggedArray.of_sizes(values, [len(row) for row in rows])
    expected = set()
    for row, offset in zip(rows, hashes.starts):
        for start in range(max(len(row) - window + 1, 1) if row else 0):
            window_indices = range(start, min(start + window, len(row)))
            expected.add(offset + min(window_indices, key=lambda i: (row[i], -i)))
    assert window_min_positions(hashes, window).tolist() == sorted(expected)


@settings(deadline=None)
@given(st.lists(st.text("a\x00🧺", max_size=12), max_size=5), st.integers(1, 5))
def test_rolling_hashes_are_equal_iff_kgrams_are_equal(texts, k):
    kgrams = [t[i : i + k] for t in texts if t for i in range(max(len(t) - k + 1, 1))]
    hashes = rolling_hashes(code_points(to_sliced_array(texts)), k).values.tolist()
    assert len(hashes) == len(kgrams)
    assert len(set(zip(kgrams, hashes))) == len(set(kgrams)) == len(set(hashes))


def test_shared_passage_at_guarantee_threshold_is_always_matched(spark):
    winnowing = WinnowingSettings()
    passages = [
        generate_text(seed, 30, "bb")[: winnowing.guarantee] for seed in range(60)
    ]
    pairs = [
        (
            f"{generate_text(n, n)}{passage}{generate_text(n, 5)}",
            f"{generate_text(n, 7, 'cc')}🧺{passage}",
        )
        for n, passage in enumerate(passages)
    ]
    fingerprint_cols = {f"of_{name}": winnowing.fingerprint(name) for name in "ab"}
    fingerprints_df = table(spark, pairs, "a STRING, b STRING").withColumns(
        fingerprint_cols
    )
    matches_col = matching_positions(F.col("of_a"), F.col("of_b"))
    for a, b, matches in fingerprints_df.select("a", "b", matches_col).collect():
        assert matches
        assert all(
            a[pos_a:][: winnowing.k] == b[pos_b:][: winnowing.k]
            for pos_a, pos_b in matches
        )


def test_matches_use_first_equal_hash_including_long_and_empty_texts(spark):
    long_text = generate_text(0, 300_000)
    pairs = [
        (long_text, long_text[900_000:] + long_text),
        (None, "x"),
        ("x", ""),
        ("ab" * 40, "ba" * 40),
    ]
    fingerprint_cols = (
        WinnowingSettings().fingerprint(name).alias(name) for name in "ab"
    )
    fingerprints_df = table(spark, pairs, "a STRING, b STRING").select(
        *fingerprint_cols
    )
    for a, b, matches in fingerprints_df.select(
        "*", matching_positions(F.col("a"), F.col("b"))
    ).collect():
        first_positions = dict(zip(b.hashes[::-1], b.positions[::-1]))
        assert matches == [
            (pos, first_positions[kgram_hash])
            for kgram_hash, pos in zip(*a)
            if kgram_hash in first_positions
        ]
    null_fingerprint = F.lit(None).cast(FINGERPRINT_TYPE)
    assert (
        fingerprints_df.select(
            matching_positions(F.col("a"), null_fingerprint)
        ).collect()
        == [([],)] * 4
    )


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(0, 600)
    pairs = [
        (text, text),
        (text, text[:2400] + generate_text(1, 200)),
        (text, generate_text(2, 600)),
    ]
    pairs += [(None, ""), ("", "x"), ("x", "x")]
    fingerprint_cols = (WinnowingSettings().fingerprint(name) for name in "ab")
    actual = (
        table(spark, pairs, "a STRING, b STRING")
        .select(fingerprint_similarity(*fingerprint_cols))
        .collect()
    )
    assert [value for value, in actual] == pytest.approx([1, 0.5, 0, 1, 0, 1], abs=0.06)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows()
    fingerprints_df = fingerprint_documents(
        add_conflicting_columns(create_documents_df(spark, rows))
    )
    actual = fingerprints_df.select("text", "fingerprint.*", "score").collect()
    assert len(actual) == len(rows) and {row.score for row in actual} == {"mine"}
    assert len({(row.text or "", *row.hashes) for row in actual}) == len(
        {t or "" for _, t in rows}
    )
    for text, hashes, positions, _ in actual:
        assert bool(hashes) == bool(text) and len(hashes) == len(positions)
        assert not text or len(text) - positions[-1] <= WinnowingSettings().guarantee
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []


def test_chunking_bounds_memory_and_preserves_fingerprint(monkeypatch):
    select = WinnowingSettings()._select
    text = generate_text(0, 900, "cc") + "y" * 200
    assert (
        measure_peak_memory_mb(
            select, to_sliced_array([(generate_text(0, 3000) * 1200)[:20_000_000]])
        )
        < 250
    )
    expected = select(to_sliced_array([text]))
    for chunk_size in (1, 7, 100):
        monkeypatch.setattr(fingerprints, "_WINDOWS_AT_ONCE", chunk_size)
        assert select(to_sliced_array([text])) == expected
