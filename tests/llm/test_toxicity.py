"""Test block-max search against brute force, and toxicity scoring on synthetic insults."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import pytest

from shelfrank.llm.block_max import NO_NEIGHBOUR, BlockMaxIndex, SparseVectors
from shelfrank.llm.ragged import RaggedArray
from shelfrank.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity_model,
    score_toxicity,
    term_hashes,
)
from shelfrank.llm.training import Calibration, sample_labelled_texts, sigmoid
from tests.llm.made_up import (
    to_sliced_array,
    create_documents_df,
    to_sorted_tuples,
    labels,
    make_edge_case_rows,
    measure_peak_memory_mb,
    generate_text,
    add_conflicting_columns,
    split_words,
)

INSULTS = ["Grumblewit,", "snorkfool!", "BLÄTHERSKITE", "dingbrain"]


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        RaggedArray.of_sizes(terms, (matrix > 0).sum(axis=1)), matrix[rows, terms]
    )


def make_document_text(doc_id: int) -> str:
    insults = random.Random(doc_id).choices(INSULTS, k=3) if doc_id % 5 == 0 else []
    return " ".join([generate_text(doc_id, 80), *insults])


@pytest.mark.parametrize(("indexed", "k"), [(0, 3), (2, 5), (64, 1), (3000, 10)])
def test_search_is_exact_and_skips_blocks(indexed, k):
    rng = np.random.default_rng(indexed)
    shape = (indexed + 400, 40)
    counts = rng.integers(1, 3, shape) * (rng.random(shape) < 0.8 / np.arange(1, 41))
    vectors = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    examples = vectors[:indexed]
    queries = vectors[indexed:]
    index = BlockMaxIndex.build(to_sparse_vectors(examples), 40)
    result = index.search(to_sparse_vectors(queries), k)

    cosines = np.hstack([queries @ examples.T, np.zeros((len(queries), k))])
    np.testing.assert_allclose(result.scores, -np.sort(-cosines)[:, :k], atol=1e-12)
    np.testing.assert_allclose(
        result.scores, np.take_along_axis(cosines, result.rows, 1), atol=1e-12
    )
    assert ((result.rows == NO_NEIGHBOUR) == (result.scores == 0)).all()
    assert (
        index.search(to_sparse_vectors(queries[7:8]), k).rows.tolist()
        == result.rows[7:8].tolist()
    )
    assert indexed < 1000 or result.blocks_opened.mean() < 0.7 * len(index.rows)


def emphasis(clean: int, toxic: int, n_clean: int, n_toxic: int) -> float:
    observed = np.array([[clean, toxic], [n_clean - clean, n_toxic - toxic]])
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    g_statistic = 2 * sum(
        o * math.log(o / e) for o, e in zip(observed.flat, expected.flat) if o
    )
    rates = clean / n_clean, toxic / n_toxic
    toxic_skew = max(rates[1] - rates[0], 0) / (sum(rates) or 1)
    return 1 + 200 * min(max(g_statistic / 11 - 1, 0), 1) * toxic_skew**4


def test_neighbours_and_scores_match_dense_reference(spark):
    texts = [make_document_text(doc_id) for doc_id in range(260)]
    is_toxic = np.arange(200) % 5 == 0
    docs_df = create_documents_df(spark, enumerate(texts))
    labels_df = labels(
        spark, [(n, None, int(toxic)) for n, toxic in enumerate(is_toxic)]
    )
    scored_rows = (
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df))
        .orderBy("doc_id")
        .collect()
    )

    bags_of_words = [Counter(re.findall(r"\w+", text.lower())) for text in texts]
    counts = pd.DataFrame(bags_of_words).fillna(0).to_numpy()
    class_doc_freqs = np.array(
        [(counts[:200][is_toxic == toxic] > 0).sum(axis=0) for toxic in (0, 1)]
    )
    idf = 1 + np.log(
        261 / (np.where(class_doc_freqs.any(axis=0), (counts > 0).sum(axis=0), 1) + 1)
    )
    tf_idf = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    cached_emphasis = cache(emphasis)

    def compute_vectors(held_out: tuple[int, int]) -> np.ndarray:
        remaining_freqs = np.maximum(class_doc_freqs.T - held_out, 0).tolist()
        weights = tf_idf * [
            cached_emphasis(*pair, 160 - held_out[0], 40 - held_out[1])
            for pair in remaining_freqs
        ]
        return weights / np.linalg.norm(weights, axis=1, keepdims=True)

    def compute_votes(cosines: np.ndarray) -> np.ndarray:
        is_neighbour = cosines >= np.sort(cosines)[:, [-16]]
        return cosines * is_neighbour @ np.where(is_toxic, 1, -41 / 161) / 16

    examples = compute_vectors((0, 0))[:200]
    leave_one_out = np.where(
        is_toxic[:, None], compute_vectors((0, 1))[:200], compute_vectors((1, 0))[:200]
    )
    calibration = Calibration.fit(
        is_toxic, compute_votes(leave_one_out @ examples.T * (1 - np.eye(200)))
    )
    cosines = compute_vectors((0, 0)) @ examples.T
    assert [row.score for row in scored_rows] == pytest.approx(
        calibration.probability(compute_votes(cosines))
    )
    for row, row_cosines in zip(scored_rows, cosines):
        nearest = np.argsort(-row_cosines)[:16]
        assert row.evidence == [
            (n, is_toxic[n], pytest.approx(row_cosines[n])) for n in nearest
        ]


@pytest.mark.parametrize("limit", [{"max_examples": 30}, {"max_postings": 2000}])
def test_bounded_index_keeps_complete_examples_and_balances_classes(spark, limit):
    docs_df = create_documents_df(
        spark, [(n, make_document_text(n)) for n in range(200)]
    )
    labels_df = labels(spark, [(n, None, int(n % 5 == 0)) for n in range(200)])
    bounded_model = fit_toxicity_model(docs_df, labels_df, ToxicitySettings(**limit))
    assert (
        28 <= len(bounded_model.labels) <= 34
        and abs(2 * bounded_model.labels.sum() - len(bounded_model.labels)) <= 1
    )
    for rank, row in enumerate(
        score_toxicity(docs_df, bounded_model).orderBy("score").collect()
    ):
        assert (rank >= 160) == (row.doc_id % 5 == 0)
        assert (row.evidence[0].cosine > 1 - 1e-9) == (
            row.doc_id in bounded_model.doc_ids
        )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark,
        [*((n, make_document_text(n)) for n in range(300)), *make_edge_case_rows()],
    )
    label_rows = [(n, None, int(n % 5 == 0)) for n in range(200)]
    label_rows += [(9000, None, 0), (9001, None, None), (None, None, 1), (5, None, 0)]
    return fit_toxicity_model(
        add_conflicting_columns(docs_df),
        add_conflicting_columns(labels(spark, label_rows)),
    )


def test_detects_insults_in_held_out_texts_regardless_of_position(spark, model):
    rows = [
        *((n, make_document_text(n)) for n in range(200, 300)),
        (0, generate_text(0, 50_000) + " " + make_document_text(0)),
    ]
    for row in score_toxicity(create_documents_df(spark, rows), model).collect():
        assert (row.score >= 0.5) == (row.doc_id % 5 == 0)


def test_edge_case_rows_score_low_and_have_evidence_only_with_known_words(spark, model):
    scored_rows = score_toxicity(
        add_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        model,
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(0 <= row.score < 0.1 and row.col == "mine" for row in scored_rows)
    vocabulary = {
        word
        for doc_id in range(200)
        for word in split_words(make_document_text(doc_id))
    }
    assert all(
        vocabulary.isdisjoint(split_words(row.text)) == (not row.evidence)
        for row in scored_rows
    )


def test_common_word_with_small_but_significant_class_skew_gets_little_emphasis(spark):
    rows = [(n, f"the w{n}" if n % 20 < 16 or n % 2 else f"w{n}") for n in range(2000)]
    docs_df = create_documents_df(spark, rows)
    labels_df = labels(spark, [(n, None, n % 2) for n in range(2000)])
    weights = fit_toxicity_model(docs_df, labels_df).weights
    assert len(weights.hashes) == 2001 and 1 < weights.emphasis.max() < 1.1


def test_empty_training_set_gives_neutral_score(spark):
    empty_df = create_documents_df(spark, [])
    untrained_model = fit_toxicity_model(empty_df, labels(spark, []))
    assert (
        score_toxicity(create_documents_df(spark, [(1, "any")]), untrained_model)
        .first()
        .score
        == 0.5
    )
    assert score_toxicity(empty_df, untrained_model).collect() == []


def test_labelled_sample_is_bounded_deterministic_and_deduplicated(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_text(min(n, 400), 5)) for n in range(500)]
    )
    labels_df = labels(spark, [(n, min(n, 400) % 2) for n in range(500)])
    sample = to_sorted_tuples(
        sample_labelled_texts(docs_df, labels_df, "quality", 50).collect()
    )
    assert 30 < len(sample) == len({row[1] for row in sample}) < 50
    assert (
        to_sorted_tuples(
            sample_labelled_texts(
                docs_df.repartition(3), labels_df, "quality", 50
            ).collect()
        )
        == sample
    )


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    margins = rng.normal(0.1, 0.02, 20_000)
    true_probs = sigmoid(80 * margins - 9)
    calibration = Calibration.fit(rng.random(len(true_probs)) < true_probs, margins)
    np.testing.assert_allclose(calibration.probability(margins), true_probs, atol=0.02)
    constant_calibration = Calibration.fit(np.arange(1000) < 250, np.zeros(1000))
    assert constant_calibration.probability(np.zeros(1)) == pytest.approx(
        0.25, abs=0.01
    )


def test_term_hashes_of_long_texts_match_per_word_hashes():
    texts = [
        "",
        generate_text(0, 90_000, "cc"),
        "Ta ne",
        "",
        f"{'y' * 600_000} ta",
        generate_text(1, 90_000),
        "",
    ]
    actual = term_hashes(to_sliced_array(texts))
    words_per_text = [split_words(text) for text in texts]
    vocabulary = sorted({word for words in words_per_text for word in words})
    hashes = {
        word: term_hashes(to_sliced_array([word])).values.item() for word in vocabulary
    }
    assert actual.to_arrow().to_pylist() == [
        [hashes[word] for word in words] for words in words_per_text
    ]
    assert len(term_hashes(to_sliced_array([]))) == 0


def test_long_text_is_fully_scanned_with_peak_memory_under_5x_input(model):
    filler = (generate_text(0, 3000) * 1200)[:20_000_000]
    predictions = []
    for batch in (
        to_sliced_array([filler]),
        to_sliced_array([" ".join([filler, *INSULTS * 3])]),
    ):
        assert (
            measure_peak_memory_mb(
                lambda texts: predictions.extend(model.predict(texts)), batch
            )
            < 5 * 20
        )
    clean_score, toxic_score = (row["score"].as_py() for row in predictions)
    assert clean_score < toxic_score
