"""Test naive Bayes on three synthetic languages against a reference with exact n-gram counts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from shelfrank.llm import language_id
from shelfrank.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.made_up import (
    SYLLABLES,
    to_sliced_array,
    create_documents_df,
    make_edge_case_rows,
    measure_peak_memory_mb,
    generate_text,
    add_conflicting_columns,
)

LANGUAGES = sorted(SYLLABLES)


def make_labeled_examples(doc_ids: range, num_words: int) -> list[tuple]:
    return [
        (n, generate_text(n, num_words, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in doc_ids
    ]


def extract_ngrams(text: str) -> list[str]:
    normalized = "   " + re.sub(r"[\W\d_]+", " ", text.lower()).lstrip()
    return [
        normalized[end - n : end]
        for end in range(4, len(normalized) + 1)
        for n in (1, 2, 3, 4)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labeled_examples(range(90), 40),
        *make_edge_case_rows(),
        (500, None, "aa"),
        (501, "", "bb"),
    ]
    return fit_language_model(
        add_conflicting_columns(create_documents_df(spark, rows)),
        examples_per_language=20,
    )


@pytest.mark.parametrize("group_size", [1, 2])
def test_posteriors_match_reference_naive_bayes(spark, monkeypatch, group_size):
    monkeypatch.setattr(language_id, "LANGUAGES_PER_GROUP", group_size)
    train_rows = [(0, "Tane, miro!", "x"), (1, "ro su", "x"), (2, "ta zwo 7 ärz", "y")]
    texts = ["ta", "RO-ärz", "q", " su  ta."]
    fitted_model = fit_language_model(create_documents_df(spark, train_rows))
    counts = [
        Counter(g for _, t, lang in train_rows if lang == n for g in extract_ngrams(t))
        for n in "xy"
    ]
    vocabulary = set().union(*counts)
    for row in identify_languages(
        create_documents_df(spark, enumerate(texts)), fitted_model
    ).collect():
        odds = np.array([2.0, 1.0])
        for ngram in filter(vocabulary.__contains__, extract_ngrams(row.text)):
            odds *= [
                ((c[ngram] + 0.1) / (c.total() + 0.1 * len(vocabulary))) ** 0.25
                for c in counts
            ]
        assert row.lang_pred == "xy"[odds.argmax()]
        assert row.score == pytest.approx(odds.max() / odds.sum(), 1e-5)


def test_prediction_uses_full_text_and_ignores_existing_label(spark, model):
    rows = make_labeled_examples(range(100, 160), 6)
    rows += [
        (1, generate_text(0, 2000, "aa") + " " + generate_text(0, 50_000, "bb"), "bb")
    ]
    mislabeled_df = create_documents_df(spark, [(n, text, "cc") for n, text, _ in rows])
    predictions = identify_languages(mislabeled_df, model).collect()
    assert [row.lang_pred for row in predictions] == [lang for _, _, lang in rows]


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs = add_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in LANGUAGES) == (0 < row.score <= 1) == has_letters
        assert has_letters or (row.lang_pred, row.score) == ("und", 0)
    filtered_df = filter_by_language(docs, model, languages=["aa"])
    expected_ids = [
        row.doc_id for row in predictions if row.lang_pred == "aa" and row.score >= 0.65
    ]
    assert filtered_df.columns == docs.columns and {
        row.lang for row in filtered_df.collect()
    } == {"aa"}
    assert [(row.doc_id, row.score) for row in filtered_df.collect()] == [
        (n, "mine") for n in expected_ids
    ]


def test_ties_resolve_to_first_language_and_fall_below_confidence_threshold(spark):
    docs = create_documents_df(spark, [(1, "same", "y"), (2, "same", "x")])
    tied_model = fit_language_model(docs)
    assert identify_languages(docs, tied_model).first()[-2:] == ("x", 0.5)
    assert filter_by_language(docs, tied_model).collect() == []


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = create_documents_df(spark, [])
    empty_model = fit_language_model(empty_df)
    assert (
        identify_languages(create_documents_df(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert filter_by_language(empty_df, empty_model).collect() == []


def test_trains_and_scores_600_languages(spark):
    docs = create_documents_df(
        spark, [(n, chr(0x4E00 + n) * 9, f"language {n}") for n in range(600)]
    )
    predictions = identify_languages(
        docs.coalesce(1), fit_language_model(docs)
    ).collect()
    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]


def test_chunking_bounds_memory_and_preserves_ngram_counts(monkeypatch):
    text = generate_text(0, 3000, "bb")
    assert (
        measure_peak_memory_mb(
            language_id.gram_counts, to_sliced_array([(text * 999)[:20_000_000]])
        )
        < 350
    )
    ngrams, counts = language_id.gram_counts(to_sliced_array([text]))
    monkeypatch.setattr(language_id, "_SYMBOLS_AT_ONCE", 1000)
    chunked_ngrams, chunked_counts = language_id.gram_counts(to_sliced_array([text]))
    assert [*zip(chunked_ngrams.values, chunked_counts)] == [
        *zip(ngrams.values, counts)
    ]
