"""Test spelling groups against all-pairs comparison, and the k-d tree against a linear scan."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from shelfrank.llm import one_edit, spelling_variants
from shelfrank.llm.kd_tree import LEAF, KdTree, LetterCountEncoder
from shelfrank.llm.spelling_variants import (
    SpellingSettings,
    group_spelling_variants,
    extract_letter_runs,
)
from tests.llm.made_up import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    table,
    add_conflicting_columns,
)


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), len(shorter)
    )
    return longer[mismatch_index + 1 :] == shorter[mismatch_index:]


def brute_force_variants(counts: Counter, settings: SpellingSettings) -> list[tuple]:
    long_words = (word for word in counts if len(word) >= settings.min_length)
    freq = {
        word: counts[word] for word in long_words if counts[word] >= settings.min_count
    }
    neighbours = {
        word: [other for other in freq if is_one_edit_apart(word, other)]
        for word in freq
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-freq[w], w))
        for word in freq
        if neighbours[word]
    }
    parents = {
        word: form
        for word, form in top_neighbour.items()
        if freq[form] >= settings.dominance * freq[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return to_sorted_tuples(
        (
            w,
            parents.get(w),
            find_root(w),
            freq[w],
            len(neighbours[w]),
            freq.get(parents.get(w)),
        )
        for w in freq
    )


def create_word_occurrences_df(spark, counts: Counter):
    counts_df = table(spark, list(counts.items()), "word STRING, n INT")
    return counts_df.selectExpr("explode(array_repeat(word, n)) AS word")


def generate_random_words(
    count: int, length: int, alphabet_size: int, seed: int
) -> np.ndarray:
    words = np.random.default_rng(seed).integers(
        1, alphabet_size + 1, (count, length), np.uint32
    )
    return np.unique(words, axis=0)


@pytest.mark.parametrize("spread", [{}, {"cell_letters": 150, "sample_letters": 1500}])
def test_groups_match_brute_force(spark, spread):
    rng = random.Random(0)
    words = ["".join(rng.choices("abÉé", k=rng.randint(3, 6))) for _ in range(1500)]
    counts = Counter(
        {word: rng.choice([1, 2, 2, 3, 4, 6, 8, 16, 32, 64]) for word in words}
    )
    settings = SpellingSettings(min_length=4, dominance=2, **spread)
    actual = to_sorted_tuples(
        group_spelling_variants(
            create_word_occurrences_df(spark, counts), settings
        ).collect()
    )
    assert actual == brute_force_variants(counts, settings)
    assert any(form not in (None, root) for _, form, root, *_ in actual)


def test_handles_ties_chains_and_transpositions(spark):
    counts = {
        "recieve": 2,
        "receive": 200,
        "deceive": 200,
        "receeive": 20,
        "receeeive": 2,
    }
    counts |= {"beceive": 20, "receives": 21, "receve": 50, "receiver": 1}
    assert to_sorted_tuples(
        group_spelling_variants(create_word_occurrences_df(spark, counts)).collect()
    ) == [
        ("beceive", "deceive", "deceive", 20, 2, 200),
        ("deceive", None, "deceive", 200, 2, None),
        ("receeeive", "receeive", "receive", 2, 1, 20),
        ("receeive", "receive", "receive", 20, 2, 200),
        ("receive", None, "receive", 200, 4, None),
        ("receives", None, "receives", 21, 1, None),
        ("recieve", None, "recieve", 2, 0, None),
    ]


def test_anagram_group_is_split_into_bounded_tiles(spark, monkeypatch):
    anagrams = [
        "".join(letters)
        for stem in ("abcde", "abcdx")
        for letters in permutations(stem)
    ]
    counts = Counter(
        {f"zz{word}": 2 + 18 * (index % 3) for index, word in enumerate(anagrams)}
    )
    settings = SpellingSettings(cell_letters=70)
    original_search = spelling_variants._search_tile

    def search_with_size_limit(tile):
        if len(tile) > 100:
            raise MemoryError
        return original_search(tile)

    monkeypatch.setattr(spelling_variants, "_search_tile", search_with_size_limit)
    result_df = group_spelling_variants(
        create_word_occurrences_df(spark, counts), settings
    )
    assert to_sorted_tuples(result_df.collect()) == brute_force_variants(
        counts, settings
    )


def test_letter_runs_are_maximal_and_only_ascii_is_lowercased(spark):
    docs_df = create_documents_df(
        spark, [(1, "ÉLÉPHANT's Elephant2elephants short Übergröße×3 abcдdefghij")]
    )
    words = [row.word for row in extract_letter_runs(docs_df).collect()]
    assert words == ["ÉlÉphant", "elephant", "elephants", "Übergröße×", "defghij"]


def test_handles_edge_case_rows_long_words_and_empty_input(spark):
    long_word = "ab" * 40_000
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 1000]
    rows += [
        (1, f"{long_word} " * 20),
        (2, f"{long_word[:777]}{long_word[778:]} " * 2),
        (3, f"c{long_word[1:]} " * 3),
    ]
    runs_df = extract_letter_runs(
        add_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = brute_force_variants(
        Counter(row.word for row in runs_df.collect()), SpellingSettings()
    )
    extended_df = add_conflicting_columns(
        runs_df.union(table(spark, [(4, None)], "doc_id BIGINT, word STRING"))
    )
    assert (
        to_sorted_tuples(
            group_spelling_variants(extended_df.selectExpr("*", "0 AS n")).collect()
        )
        == expected
    )
    assert [row[3:5] for row in expected if row[2] == long_word] == [(2, 1), (20, 2)]
    assert (
        group_spelling_variants(
            extract_letter_runs(create_documents_df(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize(("length", "deficit"), [(24, 1), (23, 0)])
def test_range_search_matches_linear_scan(length, deficit):
    queries = generate_random_words(600, 24, 7, 1)
    words = generate_random_words(3000, length, 7, 2)
    counts = [
        (rows[..., None] == np.arange(8)).sum(axis=1) for rows in (queries, words)
    ]
    counts[1], unique_indices = np.unique(counts[1], axis=0, return_index=True)
    encoder = LetterCountEncoder.spanning(queries, words)
    tree = KdTree.build(encoder.vectors(words[unique_indices]))
    query_indices, leaves = tree.search(encoder.vectors(queries), 1, deficit)
    in_range = np.abs(counts[0][:, None] - counts[1]).sum(axis=2) <= 1 + deficit
    assert len(encoder.marks) > 64 and in_range.sum() > 300
    assert sorted(zip(query_indices, tree.member[leaves])) == list(
        zip(*np.nonzero(in_range))
    )


def test_partition_assigns_unseen_words_to_one_cell_and_prunes_range_search():
    sample = generate_random_words(8000, 8, 26, 3)
    unseen_words = generate_random_words(2000, 8, 30, 4)
    encoder = LetterCountEncoder.spanning(sample)
    partition_tree = KdTree.build(encoder.vectors(sample), leaf_size=16).as_partition()
    exact_hits, _ = partition_tree.search(encoder.vectors(unseen_words), 0, 0)
    range_hits, _ = partition_tree.search(encoder.vectors(unseen_words), 1, 1)
    assert sorted(exact_hits) == list(range(len(unseen_words)))
    assert (
        len(range_hits) / len(unseen_words)
        < np.count_nonzero(partition_tree.lesser == LEAF) / 15
    )


def test_hash_collisions_do_not_change_pairs(monkeypatch):
    sources = generate_random_words(200, 5, 3, 5)
    targets = generate_random_words(100, 4, 3, 6)

    def find_pairs() -> list[tuple]:
        batches = (
            batch
            for candidates in (targets, sources)
            for batch in one_edit.find_one_edit_pairs(sources, candidates)
        )
        return sorted(pair for batch in batches for pair in zip(*batch))

    expected = find_pairs()
    monkeypatch.setattr(one_edit, "GOLDEN", np.uint64(1))
    assert find_pairs() == expected
