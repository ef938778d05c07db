"""Test the filter audit against a brute-force run of every filter order on each document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from shelfrank.llm import filter_audit
from shelfrank.llm.filter_audit import audit_filters, audit_standard_filters
from tests.llm.made_up import (
    create_documents_df,
    to_sorted_tuples,
    labels,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def get_failed_rules(doc_id: int | None, text: str, rows: list[tuple]) -> set[str]:
    words = split_words(text)
    same_text_ids = [i for i, other_text, *_ in rows if (other_text or "") == text]
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(
            None not in (other_id, doc_id) and other_id < doc_id
            for other_id in same_text_ids
        ),
    }
    return {name for name, fails in conditions.items() if fails}


def brute_force_audit(rows: list[tuple], label_rows: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = (
        {label[0] for label in label_rows if label[index] == 1} - {None}
        for index in (1, 2)
    )
    evaluated = [
        (source or "", i, get_failed_rules(i, text or "", rows))
        for i, text, _, source in rows
    ]
    result, shapley = [], Counter()
    for group in {row[0] for row in evaluated}:
        group_rows = [row[1:] for row in evaluated if row[0] == group]
        for order in map("".join, permutations("ABCDE")):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed = [i for i, failed in remaining if name in failed]
                remaining = [
                    (i, failed) for i, failed in remaining if name not in failed
                ]
                redundant = sum(name in failed for _, failed in group_rows) - len(
                    removed
                )
                unique_fails = sum(failed == {name} for _, failed in group_rows)
                removed_by_label = (
                    sum(i in ids for i in removed) for ids in (good_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    unique_fails,
                    *removed_by_label,
                )
                result.append((group, order, step, *counts))
                shapley[group, name] += len(removed)
    return to_sorted_tuples(
        (*row, shapley[row[0], row[1][row[2] - 1]]) for row in result
    )


def test_audit_matches_brute_force(spark, monkeypatch):
    rng, rows = random.Random(0), [(*row, None, "odd") for row in make_edge_case_rows()]
    for doc_id in rng.sample(range(-100, 100), 150):
        text = (
            f"{generate_text(rng.randrange(3), rng.choice([30, 230]))} "
            * rng.choice([1, 3])
        )
        text = rng.choice([text, text.title()]) + rng.choice(["", "#"])
        rows.append((doc_id, text, None, rng.choice([None, "", "web", "books"])))
    rows += [(None, rows[-1][1], None, "web"), rows[-1]]
    label_rows = [
        (rng.choice(rows)[0], *rng.choices([0, 1, None], k=2)) for _ in range(200)
    ]

    monkeypatch.setattr(filter_audit, "_ROWS_AT_ONCE", 700)
    docs = add_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "1 AS part", "2 AS digest"
    )
    audit_df = audit_standard_filters(
        docs, add_conflicting_columns(labels(spark, [*label_rows, (None, 1, 1)]))
    )
    assert (
        len({frozenset(get_failed_rules(row[0], row[1] or "", rows)) for row in rows})
        == 32
    )
    assert to_sorted_tuples(audit_df.collect()) == brute_force_audit(rows, label_rows)


def test_text_exactly_at_threshold_passes(spark):
    words = [f"w{i}" for i in range(200)]
    texts = {
        "200 words": " ".join(words),
        "199 words": " ".join(words[1:]),
        "half distinct": " ".join(words[:100] * 2),
        "under half": " ".join([*words[:100] * 2, "w0"]),
        "2% capitals": "AZ" + "É" * 98,
        "more capitals": "AZ" + "É" * 97,
    }
    docs = create_documents_df(
        spark, [(1, text, None, name) for name, text in texts.items()]
    )
    first_step_df = audit_standard_filters(docs, labels(spark, [])).where(
        "step = 1 AND removed = 1"
    )
    assert {(row.part, row.filter_order[0]) for row in first_step_df.collect()} == {
        ("199 words", "A"),
        ("under half", "B"),
        ("2% capitals", "A"),
        ("more capitals", "A"),
        ("more capitals", "C"),
    }


def test_audits_custom_filters(spark):
    number = F.nullif(F.col("id"), F.lit(0))
    filters = {"2": number % 2 == 0, "3": number % 3 == 0}
    audit_df = audit_filters(
        spark.range(13), filters, F.lit(None), {"large_lost": number > 8}
    )
    assert (
        audit_df.columns[3:]
        == "kept removed redundant unique_fails large_lost shapley".split()
    )
    assert to_sorted_tuples(audit_df.collect()) == [
        ("", "23", 1, 7, 6, 0, 4, 2, 10),
        ("", "23", 2, 5, 2, 2, 2, 1, 6),
        ("", "32", 1, 9, 4, 0, 2, 2, 6),
        ("", "32", 2, 5, 4, 2, 4, 1, 10),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_standard_filters(
            create_documents_df(spark, []), labels(spark, [(1, 1, 1)])
        ).collect()
        == []
    )
