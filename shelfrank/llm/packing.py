"""Pack documents into token sequences without splitting any document that fits in one.

Pieces are randomly assigned to shards of bounded size, each an independent bin packing problem. A
shard is solved by several islands of a grouping genetic algorithm, in separate Spark groups. After
each epoch, a shuffle migrates every island's best packing to the next island in a ring. The
least-filled bins of multiple shards are then pooled and repacked until one pool remains. The search
uses only lengths; token ids and other columns are shuffled once, when placements are joined back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.core.arrays import to_blobs, flat, positions_within_groups
from shelfrank.core.ordering import rank_within_groups
from shelfrank.core.scratch import materialize
from shelfrank.llm.columns import broadcast_model
from shelfrank.llm.grouping_genetic import Island
from shelfrank.llm.texts import in_slices
from shelfrank.llm.tokenization import TextEncoder
from shelfrank.session import shuffle_partitions

SEQUENCE_TOKENS = 4096
_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_ISLAND_SCHEMA = """shard BIGINT, island INT, lengths ARRAY<BIGINT>, packings ARRAY<ARRAY<INT>>,
    cost STRUCT<bins BIGINT, evenness DOUBLE>"""


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing sequences of ``capacity`` tokens, about ``shard_pieces`` pieces a shard.

    Each of a shard's ``islands`` generates ``children`` packings per epoch from a population of
    size ``population``, and stops early once it finds a provably optimal one. A pool combines the
    least-filled bins of ``shards_per_pool`` shards, each supplying its share of ``shard_pieces``.
    """

    capacity: int = SEQUENCE_TOKENS
    shard_pieces: int = 16_384
    shards_per_pool: int = 32
    islands: int = 4
    epochs: int = 3
    population: int = 8
    children: int = 40
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards_per_pool < 2:
            raise ValueError("A pool takes at least two shards.")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: Path | str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize whole texts, append ``end_id``, and split only those exceeding ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, with the ids encoded as little-endian uint32. A
    null or empty text yields one piece containing only ``end_id``. Every row is treated as a
    document, even if its id is null or duplicated; other columns are ignored.
    """
    encoder = broadcast_model(
        docs.sparkSession, TextEncoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for text_slice in in_slices(texts):
                tokens = encoder.value.encode(text_slice)
                token_ids = np.insert(tokens.values, tokens.offsets[1:], end_id).astype(
                    "<u4"
                )
                yield _build_pieces_batch(
                    doc_ids[: len(text_slice)], token_ids, tokens.sizes + 1, capacity
                )
                doc_ids = doc_ids[len(text_slice) :]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Add or replace each row's ``sequence_id`` and its ``offset`` there, contiguous from 0.

    Packing uses only ``length``, which must be between 1 and ``capacity``; other columns pass
    through. Every row, including duplicates, is placed exactly once, and empty input returns an
    empty DataFrame. Ties in length are broken by a row hash, so the result doesn't depend on the
    input partitioning.
    """
    capacity = settings.capacity
    length_error = F.raise_error(F.lit(f"A piece must have 1 to {capacity} tokens."))
    validated_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(length_error)
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("item"),
            validated_length.cast("long").alias("length"),
            F.struct("*").alias("row"),
            F.xxhash64(F.struct("*").cast("string")).alias("content"),
        )
    )
    ranked = rank_within_groups(indexed_pieces.drop("row"), "content", ["item"], "copy")
    items = ranked.selectExpr("item", "length", "xxhash64(content, copy) AS lot")
    placements = _places(
        items,
        max(math.ceil(indexed_pieces.count() / settings.shard_pieces), 1),
        settings,
    )
    # Placements grow with the corpus, so never broadcast them; a hash join avoids sorting the ids.
    joined = indexed_pieces.join(placements.hint("shuffle_hash"), "item")
    return joined.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, and per-piece ``doc_ids, offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    piece_indices = positions_within_groups(piece_counts)
    piece_lengths = np.minimum(
        doc_lengths.repeat(piece_counts) - piece_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(np.arange(len(doc_lengths)).repeat(piece_counts)),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": to_blobs(token_ids, piece_lengths),
        }
    )


def _places(items: DataFrame, n_shards: int, settings: PackingSettings) -> DataFrame:
    """Pack the shards, repack their least-filled bins, and return ``item, sequence_id, offset``."""
    items = items.selectExpr(
        "*", f"pmod(lot, {n_shards}) AS shard", "int(NULL) AS old_bin"
    )
    finalized = []
    shard_offset = 0
    id_stride = 3 * n_shards
    while True:
        sequence_id = (
            F.col("bin").cast("long") * id_stride + shard_offset + F.col("shard")
        )
        packed = _pack_shards(items, n_shards, settings)
        placements = materialize(packed.withColumn("sequence_id", sequence_id))
        finalized.append(placements.where(~F.col("is_roomy") | (n_shards == 1)))
        if n_shards == 1:
            return reduce(DataFrame.union, finalized).select(
                "item", "sequence_id", "offset"
            )
        shard_offset = shard_offset + n_shards
        n_shards = -(-n_shards // settings.shards_per_pool)
        pool_id = F.expr(f"shard div {settings.shards_per_pool}")
        old_bin = (
            F.dense_rank().over(Window.partitionBy("shard").orderBy("sequence_id")) - 1
        )
        items = (
            placements.where("is_roomy")
            .withColumn("shard", pool_id)
            .withColumn("old_bin", old_bin)
        )


def _pack_shards(
    items: DataFrame, n_shards: int, settings: PackingSettings
) -> DataFrame:
    """Assign each item a ``bin`` and ``offset`` in its shard, and flag the least-filled bins."""
    item_struct = F.struct("length", "lot", "item", "old_bin")
    longest_first = F.sort_array(F.collect_list(item_struct), asc=False)
    shards = materialize(items.groupBy("shard").agg(longest_first.alias("items")))
    solved = shards.join(_find_best_packings(shards, n_shards, settings), "shard")
    binned = solved.selectExpr("shard", "inline(arrays_zip(items, bin))")

    bin_window = Window.partitionBy("shard", "bin")
    n_preceding_pieces = (
        F.rank().over(Window.partitionBy("shard").orderBy("load", "bin")) - 1
    )
    fits_pool = n_preceding_pieces * settings.shards_per_pool < settings.shard_pieces
    return (
        binned.select("shard", "bin", "items.*")
        .repartition("shard")
        .withColumn(
            "offset",
            F.sum("length").over(bin_window.orderBy("lot", "item")) - F.col("length"),
        )
        .withColumn("load", F.sum("length").over(bin_window))
        .withColumn("is_roomy", (F.col("load") < settings.capacity) & fits_pool)
    )


def _find_best_packings(
    shards: DataFrame, n_shards: int, settings: PackingSettings
) -> DataFrame:
    """Return ``shard, bin``: the bin assignments of each shard's items, from its best island.

    A pool's previous bin assignment seeds its initial population, so pooling never adds a sequence.
    """
    islands = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(settings.islands - 1))).alias("island"),
        F.col("items.length").alias("lengths"),
        F.array(F.array_compact("items.old_bin")).alias("packings"),
    )
    n_partitions = min(
        n_shards * settings.islands, shuffle_partitions(shards.sparkSession)
    )
    for epoch in range(settings.epochs):
        grouped = islands.repartition(n_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        islands = grouped.applyInArrow(
            _make_epoch_function(epoch, settings), _ISLAND_SCHEMA
        )
    best_packing = F.min_by(F.col("packings")[0], F.struct("cost", "island"))
    return (
        islands.where("cost IS NOT NULL")
        .groupBy("shard")
        .agg(best_packing.alias("bin"))
    )


def _make_epoch_function(
    epoch: int, settings: PackingSettings
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that evolves one island and emits a population row and an elite migrant."""

    def evolve_island(island_rows: pa.Table) -> pa.Table:
        shard = island_rows["shard"][0].as_py()
        island_id = island_rows["island"][0].as_py()
        lengths = flat(island_rows["lengths"])
        island = Island(
            lengths, settings.capacity, (settings.seed, shard, island_id, epoch)
        )
        packings = flat(island_rows["packings"].combine_chunks().flatten()).reshape(
            -1, len(lengths)
        )
        packings = sorted(packings, key=np.ndarray.tobytes) + (
            [] if epoch else [island.founder()]
        )
        population = island.evolve(packings, settings.population, settings.children)
        cost = dict(zip(("bins", "evenness"), island.cost(population[0])))
        return pa.table(
            {
                "shard": [shard, shard],
                "island": pa.array(
                    [island_id, (island_id + 1) % settings.islands], pa.int32()
                ),
                "lengths": [lengths, None],
                "packings": [population, population[:1]],
                "cost": [cost, None],
            }
        )

    return evolve_island
