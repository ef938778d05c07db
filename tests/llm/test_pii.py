"""Test PII detection against reference regexes, and the CRF against brute-force path enumeration.

All names, addresses, numbers and credentials here are synthetic test data.
"""

from __future__ import annotations

import random
import re
import time
from functools import partial
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfrank.llm import jobs, word_shapes
from shelfrank.llm.chain_crf import OUTSIDE_TAG, ChainCrf
from shelfrank.llm.pii import detect_pii, fit_pii_model, redact_pii
from shelfrank.llm.pii_examples import (
    LABELLED_SPANS_SCHEMA,
    generate_synthetic_examples,
)
from shelfrank.llm.pii_patterns import PII_PATTERNS
from shelfrank.llm.ragged import RaggedArray
from tests.llm.made_up import (
    to_sliced_array,
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    measure_peak_memory_mb,
    generate_text,
    table,
    add_conflicting_columns,
)


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(match: str) -> bool:
    weighted = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 10 <= len(extract_digits(m)) <= 15,
    ),
}


def find_reference_matches(text: str) -> list[tuple]:
    matches = (
        (kind, *match.span())
        for kind, (regex, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(regex, text)
        if is_valid(match.group())
    )
    return sorted(matches, key=lambda span: span[1])


def compute_path_scores(crf: ChainCrf, features: np.ndarray) -> dict[tuple, float]:
    def score_path(path: tuple) -> float:
        emission_score = sum(
            crf.weights[row, tag].sum() for row, tag in zip(features, path)
        )
        return (
            emission_score
            + crf.transitions[(OUTSIDE_TAG, *path), (*path, OUTSIDE_TAG)].sum()
        )

    return {path: score_path(path) for path in product(range(3), repeat=len(features))}


@pytest.fixture(scope="module")
def chains():
    """Return a three-tag CRF with random weights, and feature sequences including empty ones."""
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal([1, 0, 0], 1.5, (30, 3)), rng.normal(size=(3, 3)))
    sizes = rng.integers(0, 7, 60)
    return crf, RaggedArray.of_sizes(rng.integers(0, 30, (sizes.sum(), 2)), sizes)


@pytest.fixture(scope="module")
def corpus(spark):
    def make_text(seed: int) -> str:
        sentences = (
            generate_text(100 * seed + n, 3 + n, ("aa", "bb")[seed % 2])
            for n in range(9)
        )
        return "".join(
            sentence.capitalize() + (". ", ".\n")[len(sentence) % 2]
            for sentence in sentences
        )

    return create_documents_df(spark, [(seed, make_text(seed)) for seed in range(600)])


@pytest.fixture(scope="module")
def model(corpus):
    return fit_pii_model(generate_synthetic_examples(corpus.where("doc_id < 300")))


def test_patterns_match_reference_regexes():
    fragments = [
        *"@@...--  ()+_%é",
        "a",
        "b.c",
        "0",
        "1.",
        "25.",
        "256",
        "007",
        "4111",
        "+1",
        "1111 ",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(6000)]
    texts += ["".join(rng.choices("0123456789012345 -", k=20)) for _ in range(1000)]
    texts += [
        "a@b.c_d@e.f",
        "a@b.c@d.e@f.g",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "🧺 1.2.3.0004",
    ]
    expected = [
        (row, *span)
        for row, text in enumerate(texts)
        for span in find_reference_matches(text)
    ]
    batch = to_sliced_array(texts)
    actual = [
        (row, kind, *span)
        for kind in PII_PATTERNS
        for row, *span in PII_PATTERNS[kind].find(batch)
    ]
    assert sorted(actual) == sorted(expected)
    assert {span[1] for span in actual} == set(REFERENCE_RULES)


def test_patterns_take_linear_time_on_long_runs():
    texts = to_sliced_array(
        [run * 300_000 + " a@b.c, 1.2.3.4" for run in ("y", "7", "7 ", "+7")]
    )
    start_time = time.monotonic()
    matched_kinds = [
        kind for kind, pattern in PII_PATTERNS.items() for _ in pattern.find(texts)
    ]
    assert (
        matched_kinds == ["email"] * 4 + ["ip"] * 4
        and time.monotonic() - start_time < 20
    )


def test_decoding_finds_highest_scoring_path(chains):
    crf, sequences = chains
    scores = (
        compute_path_scores(crf, rows)
        for rows in np.split(sequences.values, sequences.starts[1:])
    )
    best_tags = [
        tag for path_scores in scores for tag in max(path_scores, key=path_scores.get)
    ]
    assert (
        crf.decode(np.array_split(sequences.values, 7), sequences.sizes).tolist()
        == best_tags
    )
    assert (
        crf.viterbi(sequences.holding(crf.emissions(sequences.values))).tolist()
        == best_tags
    )


def test_gradients_match_finite_differences(chains):
    (crf, sequences), rng = chains, np.random.default_rng(1)
    tags = sequences.holding(rng.integers(0, 3, len(sequences.values)))
    delta = ChainCrf(
        *(rng.normal(0, 1e-6, param.shape) for param in vars(crf).values())
    )

    def log_likelihood(sign: int) -> float:
        weights = crf.weights + sign * delta.weights
        total = 0.0
        perturbed_crf = ChainCrf(weights, crf.transitions + sign * delta.transitions)
        for start, end in zip(tags.offsets, tags.offsets[1:]):
            path_scores = compute_path_scores(
                perturbed_crf, sequences.values[start:end]
            )
            total += path_scores[tuple(tags.values[start:end])] - np.logaddexp.reduce(
                [*path_scores.values()]
            )
        return total

    emission_grad, transition_grad = crf.gradients(sequences.values, tags)
    expected_change = np.vdot(emission_grad, delta.emissions(sequences.values))
    expected_change += np.vdot(transition_grad, delta.transitions)
    assert (log_likelihood(1) - log_likelihood(-1)) / 2 == pytest.approx(
        expected_change, rel=1e-5
    )


def test_tags_held_out_examples_and_finds_no_pii_in_clean_text(corpus, model):
    holdout_df = corpus.where("doc_id >= 300")
    examples = generate_synthetic_examples(holdout_df, size=2000, seed=1).collect()
    expected = {
        (row, *span) for row, example in enumerate(examples) for span in example.spans
    }
    rows, starts, ends, kinds = model.tag(
        to_sliced_array([example.text for example in examples])
    )
    actual = set(zip(rows, (model.kinds[kind] for kind in kinds), starts, ends))
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))
    assert detect_pii(holdout_df, model).where("size(spans) > 0").count() == 0


def test_redaction_also_masks_pii_missed_by_patterns(spark, model):
    expected = {
        "Please ask Dr. Ilka Vantreeß about it.": "Please ask Dr. [NAME] about it.",
        "She lives at 48 Quillon Road since May.": "She lives at [ADDRESS] since May.",
        "🧺 Just call 212-555-0148 or mail a.b@example.org": "🧺 Just call [PHONE] or mail [EMAIL]",
        "it was 4111111111111112 not 4111111111111111": "it was [CARD] not [CARD]",
        f'set token = "{"9f3a" * 10}" first': 'set token = "[SECRET]" first',
        "ping root@10.0.0.1 now": "ping [EMAIL] now",
        "It sold 1200 of version 2.1 in 2019.": "It sold 1200 of version 2.1 in 2019.",
    }
    rows = redact_pii(create_documents_df(spark, enumerate(expected)), model).collect()
    assert {row.text: row.redacted for row in rows} == expected


def test_learns_new_pii_kind_from_custom_training_data(spark):
    def make_example(index: int) -> tuple:
        keyword = ("badge", "aisle")[index % 2]
        prefix = generate_text(index, 1 + index % 7)
        spans = [("badge", len(prefix) + 7, len(prefix) + 12)] * (keyword == "badge")
        return (
            f"{prefix} {keyword} {10_000 + index} {generate_text(-index, index % 5)}",
            spans,
        )

    edge_cases = [
        (None, None),
        ("", []),
        (" ", None),
        ("x", [(None, 0, 1), ("a", 0, None)]),
    ]
    labelled_df = add_conflicting_columns(
        table(
            spark,
            [*map(make_example, range(300)), *edge_cases, *edge_cases],
            LABELLED_SPANS_SCHEMA,
        )
    )
    docs_df = create_documents_df(spark, [(1, "mi aisle 77123 ro badge 55123 ka")])
    result = detect_pii(docs_df, fit_pii_model(labelled_df, max_chars=12_000)).first()
    assert result.spans == [("badge", 24, 29, False)]


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, model):
    rows = [*make_edge_case_rows(), (1, f"{generate_text(5, 60_000)} a@b.example")]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "0 AS spans"
    )
    redacted_df = redact_pii(docs_df, model)
    assert redacted_df.columns == [*docs_df.columns[:-1], "redacted", "spans"]
    expected = [(i, (text or "").replace("a@b.example", "[EMAIL]")) for i, text in rows]
    assert to_sorted_tuples(
        redacted_df.select("doc_id", "redacted").collect()
    ) == to_sorted_tuples(expected)

    assert detect_pii(create_documents_df(spark, []), model).collect() == []
    assert (
        generate_synthetic_examples(create_documents_df(spark, []), size=40).count()
        == 40
    )
    untrained_model = fit_pii_model(table(spark, [], LABELLED_SPANS_SCHEMA))
    assert detect_pii(docs_df, untrained_model).where("size(spans) > 0").count() == 1


def test_report_keeps_all_pattern_matches_and_adds_only_injected_pii(
    spark, medium_shop
):
    documents = pq.read_table(f"{medium_shop}/documents.parquet").to_pydict()
    texts, extra_matches = dict(zip(documents["doc_id"], documents["text"])), []
    report = jobs.personal_data_report(spark, medium_shop).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        text = texts[row.doc_id] or ""
        base_spans = ["{}:{}:{}".format(*span) for span in find_reference_matches(text)]
        reported_spans = row.spans.split(",") if row.spans else []
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(s.startswith(kind) for s in base_spans) for kind in REFERENCE_RULES
        )
        assert [span for span in reported_spans if span in base_spans] == base_spans
        extra_matches += [
            text[slice(*map(int, s.split(":")[1:]))]
            for s in reported_spans
            if s not in base_spans
        ]
    secrets = re.findall(
        '(?i)token = "([0-9a-f]{40})"', " ".join(filter(None, texts.values()))
    )
    assert secrets and set(secrets) <= set(extra_matches)
    assert all(re.search(r"\d", span) for span in extra_matches)


def test_long_text_is_fully_scanned_with_peak_memory_under_12x_input(model):
    filler = (generate_text(0, 3000) * 1200)[:20_000_000]
    email = "ana@example.org"
    results = []
    batch = to_sliced_array([f"{filler} {email}"])
    assert (
        measure_peak_memory_mb(lambda: results.extend(model.find(batch).to_pylist()))
        < 12 * 20
    )
    pattern_spans = [
        (s["kind"], s["start"], s["end"])
        for s in results[0]["spans"]
        if s["by_pattern"]
    ]
    assert pattern_spans == [("email", len(filler) + 1, len(filler) + 1 + len(email))]


def test_chunk_sizes_do_not_affect_tokens_or_features(monkeypatch):
    def tokenize() -> list[np.ndarray]:
        tokens = tokenizer(batch)
        features = np.concatenate(list(tokens.features()))
        return [tokens.starts.values, tokens.starts.offsets, tokens.sizes, features]

    rng = random.Random(0)
    fragments = [*"aZé9.@買 \n\t\u00a0", "Ana", "555", "  "]
    batch = to_sliced_array(
        ["".join(rng.choices(fragments, k=n)) for n in (0, 1, 300, 0, 0, 7, 2000, 0)]
    )
    tokenizer = word_shapes.Tokenizer()
    unchunked = tokenize()
    monkeypatch.setattr("shelfrank.llm.texts.SLICE_BYTES", 5)
    monkeypatch.setattr(
        word_shapes, "in_slices", partial(word_shapes.in_slices, budget=200)
    )
    monkeypatch.setattr(word_shapes, "_TOKENS_AT_ONCE", 3)
    for actual, expected in zip(tokenize(), unchunked):
        np.testing.assert_array_equal(actual, expected)
