"""Test both quality filters: boosted rules over text statistics and the compression classifier."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.boosting import FALLING, FREE, RISING, fit_forest
from shelfrank.llm.compression_quality import (
    CompressionSettings,
    DictionaryPair,
    fit_compression_model,
    score_quality,
)
from shelfrank.llm.quality_rules import apply_quality_rules, fit_quality_rules
from shelfrank.llm.text_statistics import measure
from tests.llm.made_up import (
    to_sliced_array,
    create_documents_df,
    labels,
    make_edge_case_rows,
    measure_peak_memory_mb,
    generate_text,
    add_conflicting_columns,
    split_words,
)

TEXT_FRAGMENTS = [
    *["a "] * 3,
    "b\n",
    "a a a a b ",
    "\n",
    "\r\n",
    " \x0b",
    "é#|",
    "\u00a0",
    "longer-word",
]


def make_document_text(doc_id: int) -> str:
    """Generate a synthetic text; every fourth one is low quality (all caps or symbol-heavy)."""
    text = generate_text(doc_id, 60 + doc_id % 90)
    return {0: text.upper().replace(" ", "!! "), 4: text.replace(" ", "### ")}.get(
        doc_id % 8, text
    )


@pytest.fixture(scope="module")
def training(spark):
    docs_df = create_documents_df(
        spark,
        [*((n, make_document_text(n)) for n in range(400)), *make_edge_case_rows()],
    )
    label_rows = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (9000, 0),
        (9001, None),
        (None, 1),
    ]
    return add_conflicting_columns(docs_df), labels(spark, label_rows)


@pytest.fixture(scope="module")
def unseen(spark):
    return create_documents_df(
        spark, [(n, make_document_text(n)) for n in range(400, 480)]
    )


def compute_reference_statistics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_statistics_match_reference_implementation(texts):
    texts = texts * 2
    assert list(zip(*measure(to_sliced_array(texts))[:5])) == [
        compute_reference_statistics(text) for text in texts
    ]


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = features[:, 0] + np.sin(12 * features[:, 0]) / 3 - features[:, 1]
    y_true = signal + (abs(features[:, 2] - 0.5) < 0.2) > 0.4
    base_points = rng.random((50, 3)).repeat(100, axis=0)

    def compute_probability_deltas(forest, feature: int) -> np.ndarray:
        grid = base_points.copy()
        grid[:, feature] = np.tile(np.linspace(0, 1, 100), 50)
        return np.diff(forest.probability(grid).reshape(50, 100))

    constrained = fit_forest(features[:2000], y_true[:2000], [RISING, FALLING, FREE])
    assert (
        compute_probability_deltas(constrained, 0).min() >= -1e-12
        and compute_probability_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_probability_deltas(constrained, 2).min() < -0.1
        and compute_probability_deltas(constrained, 2).max() > 0.1
    )
    assert (
        (constrained.probability(features[2000:]) > 0.5) == y_true[2000:]
    ).mean() > 0.85
    assert (
        compute_probability_deltas(fit_forest(features, y_true, [FREE] * 3), 0).min()
        < -0.1
    )


def test_flattened_forest_matches_recursive_tree_traversal():
    features = np.random.default_rng(1).integers(0, 9, (300, 3)) / 8
    forest = fit_forest(features, features.sum(axis=1) > 1.4, [RISING, FREE, FREE])

    def get_leaf_value(node: int, row: np.ndarray) -> float:
        if forest.left[node] == node:
            return forest.value[node]
        goes_right = row[forest.feature[node]] > forest.threshold[node]
        return get_leaf_value(forest.left[node] + goes_right, row)

    logits = [
        forest.bias + sum(get_leaf_value(root, row) for root in forest.roots)
        for row in features
    ]
    np.testing.assert_allclose(
        forest.probability(features), 1 / (1 + np.exp(-np.array(logits)))
    )


def test_rules_drop_junk_and_keep_prose(spark, training, unseen):
    forest = fit_quality_rules(*training)
    for row in apply_quality_rules(unseen, forest).collect():
        assert (row.base_failed, row.kept) == (False, row.doc_id % 4 > 0)
    edge_results = apply_quality_rules(
        add_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        forest,
    ).collect()
    assert [row.n_words for row in edge_results] == [
        len(split_words(text)) for _, text in make_edge_case_rows()
    ]
    assert all(
        row.kept == (not row.base_failed) == (row.n_words >= 20) for row in edge_results
    )


def test_base_rules_apply_at_exact_thresholds_without_labels(spark):
    empty_df = create_documents_df(spark, [])
    forest = fit_quality_rules(empty_df, labels(spark, []))
    words = [f"w{n}" for n in range(100)]
    texts = [words[:19], words[:20], words[:85] + words[:15], words[:84] + words[:15]]
    result_df = apply_quality_rules(
        create_documents_df(spark, enumerate(map(" ".join, texts))), forest
    )
    assert [row.kept for row in result_df.collect()] == [False, True, True, False]
    assert apply_quality_rules(empty_df, forest).collect() == []


def test_compression_model_separates_junk_from_prose(spark, training, unseen):
    def compressed_size(content: bytes, dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(3, zstd_dict, write_dict_id=False).compress
        return sum(
            len(compress(content[offset : offset + 256]))
            for offset in range(0, len(content), 256)
        )

    model = fit_compression_model(*training)
    for row in score_quality(unseen, model).collect():
        sizes = [
            [compressed_size(row.text.encode(), d) for d in (p.bad, p.good)]
            for p in model.pairs
        ]
        assert row.margin == pytest.approx(
            np.mean([(b - g) / (b + g) for b, g in sizes])
        )
        assert (row.score >= 0.5) == (row.margin > 0) == (row.doc_id % 4 > 0)
    edge_results = score_quality(
        add_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        model,
    ).collect()
    assert len(edge_results) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in edge_results
    )
    assert (
        len({(row.score, row.margin) for row in edge_results if not row.text}) == 1
        and edge_results[0].margin == 0
    )


def test_margin_is_stable_across_lengths_and_covers_full_text(spark, training):
    def make_junk_text(num_words: int) -> str:
        return generate_text(1000, num_words).replace(" ", "### ")

    clean_text = generate_text(1001, 20_000)
    docs_df = create_documents_df(
        spark,
        enumerate(
            [
                make_junk_text(200),
                make_junk_text(20_000),
                clean_text,
                clean_text + make_junk_text(5000),
            ]
        ),
    )
    scored_df = score_quality(docs_df, fit_compression_model(*training)).orderBy(
        "doc_id"
    )
    short_junk_margin, long_junk_margin, clean_margin, mixed_margin = (
        row.margin for row in scored_df.collect()
    )
    assert long_junk_margin == pytest.approx(short_junk_margin, rel=0.25)
    assert (
        long_junk_margin < 0 < clean_margin
        and long_junk_margin < mixed_margin < clean_margin
    )


@pytest.mark.parametrize(("count", "score"), [(0, 0.5), (12, 0.6)])
def test_insufficient_training_data_falls_back_to_base_rate(spark, count, score):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 3)) for n in range(count)]
    )
    model = fit_compression_model(
        docs_df, labels(spark, [(n, 1) for n in range(count)])
    )
    (actual_score,) = {
        row.score
        for row in score_quality(
            create_documents_df(spark, make_edge_case_rows()), model
        ).collect()
    }
    assert score <= actual_score < 1
    assert score_quality(docs_df, model).count() == count


def test_both_dictionaries_fall_back_to_plain_text_if_either_class_is_too_small(caplog):
    blocks = [generate_text(seed, 99).encode()[:256] for seed in range(300)]
    pair = DictionaryPair.train(blocks[:4], blocks, CompressionSettings())
    assert pair.bad == pair.good == b"".join(blocks[:4]) and "plain text" in caplog.text


def test_long_text_statistics_keep_peak_memory_under_15x_input():
    assert (
        measure_peak_memory_mb(
            measure, to_sliced_array([(generate_text(0, 3000) * 1200)[:20_000_000]])
        )
        < 15 * 20
    )
