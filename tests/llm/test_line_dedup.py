"""Test line deduplication against a brute-force reference that tracks runs of every length."""

from __future__ import annotations

import random

import pytest

from shelfrank.llm.line_dedup import RunThresholds, remove_repeated_runs
from tests.llm.made_up import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)

SAMPLE_LINES = ["a", "a", " a\r", "b b", "c c c", "é é é é é é", "", " \t"]


def brute_force_deduplicate(texts: list[str], thresholds: RunThresholds) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, to_remove = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        for first in range(len(nonblank_indices)):
            for last in range(first, len(nonblank_indices)):
                run = tuple(
                    lines[i].strip() for i in nonblank_indices[first : last + 1]
                )
                num_words = len(split_words(" ".join(run)))
                if run in seen and (
                    len(run) >= thresholds.min_lines
                    or num_words >= thresholds.min_words
                ):
                    to_remove.update(nonblank_indices[first : last + 1])
                seen.add(run)
        for prev_index, next_index in zip(nonblank_indices, nonblank_indices[1:]):
            if {prev_index, next_index} <= to_remove:
                to_remove.update(range(prev_index, next_index))
        results.append(
            "\n".join(line for n, line in enumerate(lines) if n not in to_remove)
        )
    return results


@pytest.mark.parametrize(
    "length", [RunThresholds(1), RunThresholds(4), RunThresholds(6, 12)]
)
def test_removes_only_later_occurrences_of_runs(spark, length):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices(SAMPLE_LINES, k=rng.randrange(25))) for _ in range(120)
    ]
    deduped_df = remove_repeated_runs(
        create_documents_df(spark, [*enumerate(texts)][::-1]), length
    )
    assert [
        row.text for row in sorted(deduped_df.collect())
    ] == brute_force_deduplicate(texts, length)


def test_runs_are_extended_in_both_directions_and_reported(spark):
    passage = [generate_text(n, 4) for n in range(7)]
    long_line = generate_text(9, 50)
    original = "\n".join(["title", *passage, "footer", long_line])
    partial_duplicate = "\n".join(
        ["mine", *passage[1:6], "also mine", "footer", "more", long_line]
    )
    rows = [
        (1, original),
        (2, partial_duplicate),
        (3, original),
        (None, "\n".join(passage)),
    ]
    actual = remove_repeated_runs(create_documents_df(spark, rows)).collect()
    assert {
        row.doc_id: (row.text, row.removed_runs, row.n_lines_removed) for row in actual
    } == {
        1: (original, [], 0),
        2: ("mine\nalso mine\nfooter\nmore", [(1, 5), (9, 9)], 6),
        3: ("", [(0, 9)], 10),
        None: ("", [(0, 6)], 7),
    }


def test_preserves_edge_case_rows_and_collapses_repeated_line(spark):
    docs = add_conflicting_columns(
        create_documents_df(
            spark, [*make_edge_case_rows(), (1, "\n".join(["again"] * 20_000))]
        )
    )
    deduped_df = remove_repeated_runs(docs)
    assert deduped_df.columns == [*docs.columns, "n_lines_removed"]
    expected = [
        (*row, "mine", "mine") for row in [*make_edge_case_rows(), (1, "again")]
    ]
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text", "row", "runs").collect()
    ) == to_sorted_tuples(expected)
    assert remove_repeated_runs(create_documents_df(spark, [])).collect() == []
