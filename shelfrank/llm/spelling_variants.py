"""Group rare spelling variants under a frequent word at edit distance 1.

A single edit changes a word's letter counts by an L1 distance of at most two, so k-d trees over
those counts find all candidates. For each word length, the top levels of the tree are fitted on a
sample and broadcast. Their leaves are cells of bounded size. Each word is indexed in one cell, and
probes the cells of its own length and the next shorter length whose bounding boxes are in range.
Each task builds the rest of the tree for one cell, queries it with the probe words and verifies
letter order. Pairs are never shuffled: a task emits only each word's neighbour count and most
frequent neighbour.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.scratch import materialize
from shelfrank.core.skew import salted_lookup_join
from shelfrank.llm.columns import broadcast_model, uniform
from shelfrank.llm.kd_tree import KdTree, LetterCountEncoder
from shelfrank.llm.one_edit import find_one_edit_pairs
from shelfrank.llm.texts import code_points
from shelfrank.session import shuffle_partitions

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_ROUTED_SCHEMA = "word STRING, n BIGINT, cell BIGINT, lives_here BOOLEAN"
_NEIGHBOURS_SCHEMA = "word STRING, n BIGINT, n_near BIGINT, best STRING, best_n BIGINT"
# A task handles up to this multiple of ``cell_letters`` on each of the indexed and probe sides.
_CELLS_PER_SALT_BUCKET = 3


@dataclass(frozen=True)
class SpellingSettings:
    """Thresholds and partitioning settings for grouping spelling variants.

    Words need at least ``min_length`` code points and ``min_count`` occurrences. A word's canonical
    form must be at least ``dominance`` times as frequent as the word. The other two settings only
    affect partitioning: a cell holds about ``cell_letters`` letters, and cell boundaries are fitted
    on a word sample of about ``sample_letters`` letters in total, which bounds the broadcast size.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: int = 10
    cell_letters: int = 500_000
    sample_letters: int = 1_000_000

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError(
                "A word needs a letter, and its form must be commoner than itself."
            )


def extract_letter_runs(
    docs: DataFrame, min_length: int = SpellingSettings.min_length
) -> DataFrame:
    """Return ``doc_id, word`` for each maximal run of at least ``min_length`` Latin-1 letters.

    Only A-Z are lowercased, and there is no maximum length. Null and empty texts produce no rows,
    and duplicate input rows are not deduplicated.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0)
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each distinct ``word`` in ``occurrences``.

    ``n_near`` counts the words that differ by one inserted, deleted or substituted code point. The
    most frequent of them, with ties broken by code-point order, is the canonical ``form`` if it
    meets the ``dominance`` ratio; otherwise ``form`` and ``form_n`` are null. ``root`` is the end
    of the chain of forms. Every row counts as an occurrence, including duplicates. Nulls and other
    columns are ignored, and empty input gives empty output.
    """
    words = occurrences.select("word").where(F.length("word") >= settings.min_length)
    word_counts = words.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(word_counts.where(F.col("n") >= settings.min_count))
    total_letters, max_count = vocabulary.agg(
        F.sum(F.length("word")), F.max("n")
    ).first()

    router = broadcast_model(
        occurrences.sparkSession,
        _CellRouter.fit(vocabulary, total_letters or 1, settings),
    )
    routed_words = materialize(
        vocabulary.mapInArrow(
            lambda batches: router.value.route(batches), _ROUTED_SCHEMA
        )
    )
    is_dominant = F.col("best_n") >= settings.dominance * F.col("n")
    best_form = F.min(F.when(is_dominant, F.struct(-F.col("best_n"), "best", "best_n")))
    word_forms = (
        _search_cells(routed_words, _CELLS_PER_SALT_BUCKET * settings.cell_letters)
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), best_form.alias("form"))
        .selectExpr("word", "form.best AS form", "n", "n_near", "form.best_n AS form_n")
    )
    word_roots = _with_roots(
        materialize(word_forms), math.log(max_count or 1, settings.dominance)
    )
    return word_roots.select("word", "form", "root", "n", "n_near", "form_n")


@dataclass(frozen=True)
class _CellRouter:
    """Routes words to cells using one top-level k-d tree per word length.

    A length with no tree has a single cell.
    """

    tops: dict[int, tuple[LetterCountEncoder, KdTree]]
    min_length: int

    @classmethod
    def fit(
        cls, vocabulary: DataFrame, total_letters: int, settings: SpellingSettings
    ) -> _CellRouter:
        sample_fraction = min(settings.sample_letters / total_letters, 1)
        trees = {}
        sample = (
            vocabulary.where(uniform("word") < sample_fraction).select("word").toArrow()
        )
        for length, length_group in _group_by_length(sample):
            leaf_size = sample_fraction * settings.cell_letters / length
            if len(length_group) > max(leaf_size, 1):
                encoder = LetterCountEncoder.spanning(words := _spellings(length_group))
                trees[length] = (
                    encoder,
                    KdTree.build(encoder.vectors(words), leaf_size).as_partition(),
                )
        return cls(trees, settings.min_length)

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each word once for its own cell and once for each cell reachable by one edit."""
        for length, length_group in (
            group for batch in batches for group in _group_by_length(batch)
        ):
            yield self._sent(length_group, length, surplus=0, deficit=0)
            yield self._sent(length_group, length, surplus=1, deficit=1)
            if length > self.min_length:
                yield self._sent(length_group, length - 1, surplus=1, deficit=0)

    def _sent(
        self, length_group: pa.RecordBatch, length: int, surplus: int, deficit: int
    ) -> pa.RecordBatch:
        rows = np.arange(len(length_group))
        leaves = np.zeros(len(length_group), np.int64)
        if length in self.tops:
            encoder, tree = self.tops[length]
            rows, leaves = tree.search(
                encoder.vectors(_spellings(length_group)), surplus, deficit
            )
        routed_words = length_group.take(rows).append_column(
            "cell", pa.array(length << 32 | leaves)
        )
        return routed_words.append_column(
            "lives_here", pa.repeat(not surplus, len(rows))
        )


def _search_cells(routed_words: DataFrame, letters_per_bucket: int) -> DataFrame:
    """Co-locate each cell's indexed and probe words in tiles of bounded size and search each tile.

    A k-d tree cannot split a large group of anagrams, so a skewed cell is salted into buckets on
    both sides. Each pair of an indexed bucket and a probe bucket forms one tile.
    """
    side_predicates = {"home": "lives_here", "guest": "NOT lives_here"}
    bucket_count_exprs = (
        f"greatest(ceil(sum(if({predicate}, length(word), 0)) / {letters_per_bucket}), 1) AS {side}"
        for side, predicate in side_predicates.items()
    )
    bucket_counts = materialize(
        routed_words.groupBy("cell").agg(*map(F.expr, bucket_count_exprs))
    )
    salted_words = salted_lookup_join(
        routed_words, bucket_counts, "cell", "inner", salt="word"
    )
    for side, predicate in side_predicates.items():
        buckets_expr = f"if({predicate}, array(pmod(xxhash64(word, 1), {side})), sequence(0, {side} - 1))"
        salted_words = salted_words.withColumn(side, F.explode(F.expr(buckets_expr)))
    tiles = salted_words.repartition(
        shuffle_partitions(routed_words.sparkSession), "cell", *side_predicates
    )
    return tiles.groupBy("cell", *side_predicates).applyInArrow(
        _search_tile, _NEIGHBOURS_SCHEMA
    )


def _search_tile(tile: pa.Table) -> pa.Table:
    """Return each word's neighbour count and most frequent neighbour, omitting unmatched probes."""
    tile = tile.sort_by([("n", "descending"), ("word", "ascending")])
    is_indexed = np.asarray(tile["lives_here"])
    ranked = tile.append_column("row", [np.arange(len(tile))])
    n_near = np.zeros(len(tile), np.int64)
    best_rows = np.full(len(tile), len(tile))
    groups_by_side = (
        dict(_group_by_length(ranked.filter(mask))).values()
        for mask in (~is_indexed, is_indexed)
    )
    for probe_words, indexed_words in product(*groups_by_side):
        for sources, targets in find_one_edit_pairs(
            _spellings(probe_words), _spellings(indexed_words)
        ):
            pair_rows = (
                np.asarray(probe_words["row"])[sources],
                np.asarray(indexed_words["row"])[targets],
            )
            for word_rows, neighbour_rows in (pair_rows, pair_rows[::-1]):
                np.add.at(n_near, word_rows, 1)
                np.minimum.at(best_rows, word_rows, neighbour_rows)
    best_neighbours = tile.take(pa.array(best_rows, mask=n_near == 0))
    columns = [
        tile["word"],
        tile["n"],
        n_near,
        best_neighbours["word"],
        best_neighbours["n"],
    ]
    result = pa.table(columns, ["word", "n", "n_near", "best", "best_n"])
    return result.filter(is_indexed | (n_near > 0))


def _with_roots(word_forms: DataFrame, max_depth: float) -> DataFrame:
    """Add ``root`` by pointer jumping, where each join doubles the number of steps followed.

    Each step multiplies the word count by at least ``dominance``, which bounds the chain depth.
    """
    word_roots = word_forms.withColumn("root", F.coalesce("form", "word"))
    steps = 1
    while steps < max_depth:
        ancestors = word_roots.where("form IS NOT NULL").selectExpr(
            "word AS root", "root AS further"
        )
        joined = salted_lookup_join(word_roots, ancestors, "root", salt="word")
        joined = joined.withColumn("root", F.coalesce("further", "root")).drop(
            "further"
        )
        word_roots, steps = materialize(joined), 2 * steps
    return word_roots


def _group_by_length(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    lengths = np.asarray(pc.utf8_length(rows["word"]))
    return (
        (length, rows.filter(lengths == length))
        for length in np.unique(lengths).tolist()
    )


def _spellings(length_group: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Encode equal-length words as a matrix of code points plus one, with one row per word."""
    words = pa.table(length_group)["word"].cast(pa.large_string()).combine_chunks()
    return code_points(words).values.reshape(len(words), -1) + 1
