"""Test cached tokenization, the genetic bin-packing search and the packing round trip."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm import packing
from shelfrank.llm.corpus import get_tokenizer_path
from shelfrank.llm.grouping_genetic import Island
from shelfrank.llm.jobs import PACKING_TOKENIZER
from shelfrank.llm.packing import (
    PackingSettings,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from shelfrank.llm.tokenization import TextEncoder, WordCache
from tests.llm.made_up import (
    HASH_COLLISION_TEXTS,
    to_sliced_array,
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aZ .,'\n7İΣßé\u0301\u00a0\x1f",
    "'ll",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(get_tokenizer_path(PACKING_TOKENIZER)))


@pytest.fixture(scope="module")
def tiny_cache(tokenizer):
    return WordCache(tokenizer, bits=4, pool=50)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def generate_triplet_sizes(num_bins: int) -> np.ndarray:
    """Generate triplets of sizes that sum to 1,000, a known hard case for best-fit decreasing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return -np.sort(-np.concatenate([first, second, 1000 - first - second]))


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_cache_matches_tokenizer_after_overflow(tokenizer, tiny_cache, texts):
    actual = tiny_cache.encode(to_sliced_array(texts)).to_arrow().to_pylist()
    assert actual == [encode_text(tokenizer, text) for text in texts]


def test_cache_handles_hash_collisions(tokenizer, monkeypatch):
    monkeypatch.setattr("shelfrank.llm.hashing.scramble", np.zeros_like)
    cache = WordCache(tokenizer, bits=4)
    words = [*HASH_COLLISION_TEXTS, "interesting", "interestinq", "in"]
    for text in (" ".join(words), *words):
        assert cache.encode(to_sliced_array([text])).values.tolist() == encode_text(
            tokenizer, text
        )


def test_whitespace_and_case_sensitive_tokenizer_encodes_full_text():
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "Two  Spaces,\nand a line."
    actual = TextEncoder(path.read_text("utf-8")).encode(to_sliced_array([text]))
    assert actual.values.tolist() == encode_text(Tokenizer.from_file(str(path)), text)


def test_crossover_produces_valid_packing_and_inherits_donor_bin():
    island = Island(generate_triplet_sizes(30), 1000, [0])
    receiver = island.founder()
    donor = island.mutate(receiver, 99)

    def get_bins(assignment: np.ndarray) -> set[tuple]:
        return {
            tuple(np.flatnonzero(assignment == bin_id))
            for bin_id in range(assignment.max() + 1)
        }

    for _ in range(20):
        child = island.cross(receiver, donor)
        loads = np.bincount(child, island.sizes)
        assert 0 < loads.min() and loads.max() <= 1000
        assert get_bins(child) & get_bins(donor)


def test_genetic_search_outperforms_best_fit_decreasing(spark):
    sizes = generate_triplet_sizes(20)
    pieces_df = table(
        spark, [(size, "mine") for size in sizes.tolist()], "length INT, item STRING"
    )
    packed_rows = pack_pieces(
        pieces_df, PackingSettings(capacity=1000, children=300)
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(sizes)
    assert all(
        row.offset + row.length <= 1000 and row.item == "mine" for row in packed_rows
    )
    assert (
        len({row.sequence_id for row in packed_rows})
        < Island(sizes, 1000, [0]).founder().max() + 1
    )


def brute_force_min_bins(sizes: list[int], loads: tuple[int, ...] = ()) -> int:
    if not sizes:
        return len(loads)
    candidates = (
        (*loads[:n], load + sizes[0], *loads[n + 1 :])
        for n, load in enumerate([*loads, 0])
    )
    return min(
        brute_force_min_bins(sizes[1:], candidate)
        for candidate in candidates
        if max(candidate) <= 100
    )


def test_small_cases_match_brute_force_optimum():
    cases = -np.sort(-np.random.default_rng(0).integers(22, 43, (25, 9)))
    num_improved = 0
    for sizes in cases:
        island = Island(sizes, 100, [0])
        best = island.evolve([island.founder()], size=8, children=480)[0]
        assert best.max() + 1 == brute_force_min_bins(sizes.tolist())
        num_improved += best.max() < island.founder().max()
    assert num_improved


def test_elite_migrates_to_next_island_and_becomes_its_best_solution():
    def make_island_table(island: int, *packings: list[int]) -> pa.Table:
        row = {
            "shard": 0,
            "island": island,
            "lengths": [6, 6, 4, 4],
            "packings": packings,
        }
        return pa.Table.from_pylist([row])

    run_epoch_without_offspring = packing._make_epoch_function(
        1, PackingSettings(capacity=10, children=0)
    )
    _, migrant = run_epoch_without_offspring(
        make_island_table(3, [0, 1, 2, 2], [0, 1, 0, 1])
    ).to_pylist()
    assert (migrant["island"], migrant["packings"]) == (0, [[0, 1, 0, 1]])
    target_island, _ = run_epoch_without_offspring(
        make_island_table(0, [0, 1, 2, 3], *migrant["packings"])
    ).to_pylist()
    assert target_island["cost"]["bins"] == 2


def test_pooling_reclaims_unused_shard_capacity_regardless_of_partitioning(spark):
    pieces_df = spark.range(1200).selectExpr(
        "id % 700 AS name", "1 + pmod(hash(name), 40) AS length"
    )
    small_shard_settings = PackingSettings(
        capacity=100, shard_pieces=100, shards_per_pool=12, children=5
    )
    packed_rows = to_sorted_tuples(
        pack_pieces(pieces_df, small_shard_settings).collect()
    )
    assert packed_rows == to_sorted_tuples(
        pack_pieces(pieces_df.repartition(5), small_shard_settings).collect()
    )
    assert (
        len({row[2] for row in packed_rows})
        <= -(-sum(row[1] for row in packed_rows) // 100) + 1
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [
        *((n, generate_text(n, 1 + 37 * n % 300)) for n in range(200)),
        *make_edge_case_rows(),
    ]
    rows += [(300, "a " * 511), (301, "a " * 512)]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    pieces_df = tokenize_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), 1, 512
    )
    packed_df = pack_pieces(pieces_df, PackingSettings(capacity=512, shard_pieces=300))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual, sequence_lengths = [], defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        actual.append((row.doc_id, row.piece, row.start, ids))

    expected = []
    for doc_id, text in rows:
        ids = [*encode_text(tokenizer, text), 1]
        expected += [
            (doc_id, start // 512, start, ids[start : start + 512])
            for start in range(0, len(ids), 512)
        ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert (
        max(sequence_lengths.values()) <= 512
        and len(sequence_lengths) < 1.01 * sum(sequence_lengths.values()) / 512
    )


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, []), get_tokenizer_path(PACKING_TOKENIZER), 1
    )
    assert pack_pieces(pieces_df).collect() == []
    with pytest.raises(Exception, match="must have 1 to 4096 tokens"):
        pack_pieces(table(spark, [(4097,)], "length INT"))
