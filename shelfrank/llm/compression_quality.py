"""A text quality classifier based on Zstandard dictionary compression.

One dictionary is trained on good text and one on bad text. A text that resembles the good examples
compresses better with the good dictionary. The margin, the difference of the two compressed sizes
divided by their sum, is calibrated on labelled texts that neither dictionary was trained on.
Repetitive text compresses well with either dictionary, so the compression ratio is also a feature.

A long text would soon act as its own dictionary, shrinking the margin as its length grows. To avoid
this, the whole text is compressed in short, independent blocks.

Bad examples are scarce, so cross-validation reuses them for training and calibration. Each fold is
scored with a dictionary pair trained on the other folds, and new texts use the mean over all pairs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.arrays import to_list_array, flat
from shelfrank.core.scratch import materialize
from shelfrank.llm.columns import annotate_documents, map_texts, uniform
from shelfrank.llm.ragged import RaggedArray, to_struct_array
from shelfrank.llm.training import (
    Calibration,
    sample_rows,
    collect_examples,
    sample_labelled_texts,
)

logger = logging.getLogger(__name__)

BLOCK_BYTES = 256
# Added to both sizes in the compression ratio, so the frame header doesn't dominate for tiny texts.
_PADDING = 16


@dataclass(frozen=True)
class CompressionSettings:
    """Training settings for the compression classifier.

    Training uses at most ``max_examples`` labelled texts, and ``training_bytes`` per class. About
    ``bytes_per_text`` are sampled from across each longer text, so none dominates a dictionary.
    """

    max_examples: int = 20_000
    training_bytes: int = 8 << 20
    bytes_per_text: int = 2048
    dictionary_bytes: int = 64 << 10
    level: int = 3
    folds: int = 3

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("Calibrating on unseen texts takes at least two folds.")


@dataclass
class DictionaryPair:
    """Two compression dictionaries, one trained on bad text and one on good text."""

    bad: bytes
    good: bytes
    level: int

    @classmethod
    def train(
        cls,
        bad_blocks: list[bytes],
        good_blocks: list[bytes],
        settings: CompressionSettings,
    ) -> DictionaryPair:
        """Train one dictionary per class, both with the same target size.

        A larger dictionary compresses any text better, so the smaller class limits both sizes. If
        either class has too little data to train on, fall back to equal amounts of raw text.
        """
        dict_size = min(
            settings.dictionary_bytes,
            *(sum(map(len, blocks)) // 4 for blocks in (bad_blocks, good_blocks)),
        )
        train = partial(
            zstandard.train_dictionary, dict_size, k=200, d=6, level=settings.level
        )
        try:
            dictionaries = [
                train(blocks).as_bytes() for blocks in (bad_blocks, good_blocks)
            ]
        except zstandard.ZstdError as error:
            logger.warning(
                "Both dictionaries are %d bytes of plain text: %s", 4 * dict_size, error
            )
            dictionaries = [
                b"".join(blocks)[: 4 * dict_size]
                for blocks in (bad_blocks, good_blocks)
            ]
        return cls(*dictionaries, settings.level)

    def __reduce__(self) -> tuple:
        return DictionaryPair, (self.bad, self.good, self.level)

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return each text's margin and its log compression ratio with the good dictionary.

        The margin ranges from -1 to 1 and is positive when the good dictionary compresses better.
        """
        contents = texts.cast(pa.large_binary()).to_pylist()
        starts = [range(0, len(content) or 1, BLOCK_BYTES) for content in contents]
        blocks = [
            c[i : i + BLOCK_BYTES]
            for c, offsets in zip(contents, starts)
            for i in offsets
        ]

        def compressed_sizes(compressor: zstandard.ZstdCompressor) -> np.ndarray:
            block_sizes = np.fromiter(
                map(len, map(compressor.compress, blocks)), np.int64
            )
            return RaggedArray.of_sizes(block_sizes, [*map(len, starts)]).reduce()

        bad_sizes, good_sizes = map(compressed_sizes, self._compressors)
        ratios = (good_sizes + _PADDING) / (np.array([*map(len, contents)]) + _PADDING)
        return np.column_stack(
            [(bad_sizes - good_sizes) / (bad_sizes + good_sizes), np.log(ratios)]
        )

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        dicts = (
            zstandard.ZstdCompressionDict(d) if d else None
            for d in (self.bad, self.good)
        )
        return [
            zstandard.ZstdCompressor(self.level, d, write_dict_id=False) for d in dicts
        ]


@dataclass(frozen=True)
class CompressionModel:
    """One dictionary pair per fold, and the calibration that maps features to a probability."""

    pairs: tuple[DictionaryPair, ...]
    calibration: Calibration

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good, along with its margin."""
        margins, log_ratios = np.mean(
            [pair.measure(texts) for pair in self.pairs], axis=0
        ).T
        return to_struct_array(
            score=self.calibration.probability(margins, log_ratios), margin=margins
        )


def fit_compression_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: CompressionSettings = CompressionSettings(),
) -> CompressionModel:
    """Fit the model on a bounded sample of the documents in ``labels`` (``doc_id, quality``).

    Null labels are ignored. With fewer than two classes, every text gets the smoothed base rate.
    """
    sample = sample_labelled_texts(docs, labels, "quality", settings.max_examples)
    sample = materialize(
        sample.withColumn("fold", F.pmod("text_hash", F.lit(settings.folds)))
    )
    class_blocks = [
        _sample_blocks(sample.where(F.col("label") == label), settings)
        for label in (0, 1)
    ]

    def train_excluding_fold(fold: int) -> DictionaryPair:
        bad, good = (
            t.filter(pc.field("fold") != fold)["block"].to_pylist()
            for t in class_blocks
        )
        return DictionaryPair.train(bad, good, settings)

    pairs = tuple(map(train_excluding_fold, range(settings.folds)))
    all_features = map_texts(
        lambda texts: to_list_array(np.hstack([pair.measure(texts) for pair in pairs])),
        "ARRAY<DOUBLE>",
    )
    out_of_fold_features = F.slice(all_features, (2 * F.col("fold") + 1).cast("int"), 2)
    examples = collect_examples(sample, out_of_fold_features, settings.max_examples)
    margins, log_ratios = flat(examples["features"]).reshape(-1, 2).T
    calibration = Calibration.fit(np.asarray(examples["label"]), margins, log_ratios)
    return CompressionModel(pairs, calibration)


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add or replace ``score`` and ``margin``, computed from the full text only, without a shuffle.

    A null or empty text compresses to the same size with both dictionaries, so its margin is 0, as
    for any other tie. All rows are returned, including duplicates; empty input gives empty output.
    """
    return annotate_documents(docs, model.predict, "score DOUBLE, margin DOUBLE")


def _sample_blocks(texts: DataFrame, settings: CompressionSettings) -> pa.Table:
    """Return a bounded sample of ``block`` values from the texts, each with its text's ``fold``."""
    binary_texts = texts.where(F.col("text") != "").withColumn(
        "text", F.col("text").cast("binary")
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.length("text"), F.lit(BLOCK_BYTES))
    ).alias("start")
    is_candidate = (
        uniform("start", "text_hash") * F.length("text") < settings.bytes_per_text
    )
    candidates = binary_texts.select("*", starts).where(is_candidate)
    blocks = candidates.select(
        "fold",
        uniform("text_hash", "start").alias("lot"),
        F.substring("text", F.col("start"), F.lit(BLOCK_BYTES)).alias("block"),
    )
    return sample_rows(
        blocks, F.col("lot"), settings.training_bytes // BLOCK_BYTES
    ).toArrow()
