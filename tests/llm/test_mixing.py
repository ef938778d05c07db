"""Test Poisson resampling: copy count distribution, target weights and shuffle order."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm.columns import uniform
from shelfrank.llm.mixing import (
    Mixture,
    mix_sources,
    poisson_table,
    compute_sampling_rates,
)
from tests.llm.made_up import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    add_conflicting_columns,
)

SOURCE_SIZES = {"big": 6400, "small": 400, None: 1600}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return create_documents_df(
        spark, [(n, "nine char", None, source) for n, source in enumerate(sources)]
    )


@pytest.mark.parametrize("rate", [1e-9, 0.3, 1, 40, 5000])
def test_poisson_table_matches_poisson_cdf(rate):
    min_count, cdf = poisson_table(rate)
    counts = range(min_count + len(cdf))
    pmf = [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in counts]
    np.testing.assert_allclose(cdf, np.cumsum(pmf)[min_count:], atol=1e-9)
    assert cdf[-1] == pytest.approx(1, abs=1e-12)


def test_default_weight_is_square_root_of_source_size(docs):
    assert to_sorted_tuples(compute_sampling_rates(docs).collect()) == [
        ("big", 64_000, pytest.approx(4 / 7), pytest.approx(0.75)),
        ("small", 4000, pytest.approx(1 / 7), pytest.approx(3)),
        (None, 16_000, pytest.approx(2 / 7), pytest.approx(1.5)),
    ]


def test_copy_counts_are_poisson_distributed_and_match_target_weights(docs):
    mixture = Mixture({"big": 6, "small": 1, None: 3, "absent": 5}, epochs=2)
    rows = mix_sources(docs, mixture).collect()
    shares = {
        name: n / 16_800 for name, n in Counter(row.source for row in rows).items()
    }
    assert shares == pytest.approx({"big": 0.6, "small": 0.1, None: 0.3}, abs=0.02)
    copy_counts = np.bincount(
        [row.doc_id for row in rows if row.source == "big"], minlength=6400
    )
    assert (copy_counts.var(), (copy_counts == 0).mean()) == pytest.approx(
        (1.575, math.exp(-1.575)), 0.07
    )
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)

    shuffle_keys = [row.shuffle_key for row in rows]
    assert shuffle_keys == sorted(shuffle_keys)
    assert abs(np.corrcoef(shuffle_keys, [row.doc_id for row in rows])[0, 1]) < 0.03
    assert mix_sources(docs.repartition(3), mixture).collect() == rows


def test_copy_count_is_poisson_quantile_of_document_hash(docs):
    def poisson_quantile(rate: float, probability: float) -> int:
        pmf = (math.exp(-rate) * rate**k / math.factorial(k) for k in range(100))
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    rates = {
        name: 8400 * share / SOURCE_SIZES[name]
        for name, share in zip(SOURCE_SIZES, (0.2, 0.6, 0.2))
    }
    uniform_samples = docs.select(
        "doc_id", "source", uniform(F.lit(3), "doc_id", "text")
    ).collect()
    expected = Counter(
        {
            doc_id: poisson_quantile(rates[source], u)
            for doc_id, source, u in uniform_samples
        }
    )
    mixed_df = mix_sources(docs, Mixture({"small": 3}, other_weight=1, seed=3))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_tiny_source_is_upsampled_and_seed_changes_sample(spark):
    docs = create_documents_df(
        spark, [(1, "", None, "tiny"), (2, "x" * 4998, None, "unwanted")]
    )
    first, second = (
        mix_sources(docs, Mixture({"tiny": 1}, seed=n)).collect() for n in (0, 1)
    )
    assert len(first) == pytest.approx(5000, 0.06) and len(first) != len(second)
    assert sorted((row.doc_id, row.copy) for row in first) == [
        (1, n) for n in range(len(first))
    ]


def test_edge_case_rows_are_sampled_like_other_rows(spark):
    docs = add_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    mixed_df = mix_sources(docs, Mixture(epochs=12))
    assert mixed_df.columns == docs.columns
    sampled_rows = mixed_df.select("doc_id", "text", "rate", "lot").distinct().collect()
    assert to_sorted_tuples(sampled_rows) == to_sorted_tuples(
        {(*row, 12.0, "mine") for row in make_edge_case_rows()}
    )


def test_empty_input_or_zero_weight_returns_no_rows(spark, docs):
    assert mix_sources(create_documents_df(spark, [])).collect() == []
    assert mix_sources(docs, Mixture({"absent": 1})).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        Mixture({"big": -1})
