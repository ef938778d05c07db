"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams per language. The log-probability matrix is broadcast, and each batch of
texts is scored by multiplying its sparse count matrix with it. Languages are fitted and scored in
groups, which limits the size of each matrix without affecting the results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.scratch import materialize
from shelfrank.functions.numeric import nested_literal
from shelfrank.llm.columns import map_texts, broadcast_model, uniform
from shelfrank.llm.ragged import RaggedArray, to_struct_array
from shelfrank.llm.texts import code_points, in_slices, is_letter

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
# Limits each log-probability matrix to 64 MB.
LANGUAGES_PER_GROUP = 128

_PREDICTION_TYPE = "STRUCT<shortfall DOUBLE, language STRING, total DOUBLE>"
_SYMBOLS_AT_ONCE = 1 << 19
_SPACE = np.uint32(0x20)
# Knuth's multiplier for hashing 32-bit values.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageGroup:
    """Model parameters for a group of languages.

    ``log_probabilities`` has one row per language and one column per n-gram bucket.
    """

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        """Predict the most likely language in this group for each text.

        ``shortfall`` is the negated maximum logit, and ``total`` is the softmax denominator,
        ``sum(exp(logit - max_logit))``. ``language`` is null if the text has no letters.
        """
        buckets, counts = gram_counts(texts)
        terms = (
            buckets.holding(row[buckets.values] * counts)
            for row in self.log_probabilities
        )
        # Each letter is counted once per n-gram length, so rescale to avoid overconfidence.
        logits = (
            np.column_stack([term.reduce() for term in terms]) / MAX_NGRAM_LENGTH
            + self.log_priors
        )
        best_index = pa.array(logits.argmax(axis=1), mask=buckets.sizes == 0)
        return to_struct_array(
            shortfall=-logits.max(axis=1),
            language=pa.array(self.languages).take(best_index),
            total=np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the sorted languages and one broadcast :class:`LanguageGroup` per group."""

    languages: Sequence[str]
    groups: Sequence[Broadcast]


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 20_000, smoothing: float = 0.1
) -> LanguageModel:
    """Fit the model on rows where both ``text`` and ``lang`` are non-null.

    Languages with more than ``examples_per_language`` rows are downsampled by hash to about that
    many. Priors use all rows. Without training rows, the model labels every text undetermined.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    doc_counts = dict(labelled.groupBy("lang").count().collect())
    if not (languages := sorted(doc_counts)):
        return LanguageModel([], [])
    lang_index = (
        F.array_position(nested_literal(languages, "ARRAY<STRING>"), F.col("lang")) - 1
    )
    sample_rate = (
        examples_per_language
        / nested_literal(doc_counts, "MAP<STRING, DOUBLE>")[F.col("lang")]
    )
    examples = labelled.where(uniform("doc_id", "text") < sample_rate).select(
        lang_index, "text"
    )
    partial_counts = examples.mapInArrow(
        _count_ngrams, "number BIGINT, bucket BIGINT, uses BIGINT"
    )
    ngram_counts = materialize(
        partial_counts.groupBy("number", "bucket").agg(F.sum("uses").alias("uses"))
    )
    seen = np.isin(
        np.arange(BUCKETS), ngram_counts.select("bucket").distinct().toArrow()["bucket"]
    )

    def fit_group(start: int) -> Broadcast:
        names = languages[start : start + LANGUAGES_PER_GROUP]
        group_counts = ngram_counts.where(
            F.col("number").between(start, start + len(names) - 1)
        )
        lang_indices, buckets, frequencies = map(
            np.asarray, group_counts.toArrow().columns
        )
        counts = np.zeros((len(names), BUCKETS), np.float32)
        counts[lang_indices - start, buckets] = frequencies
        log_priors = np.log([doc_counts[name] for name in names])
        group = LanguageGroup(
            names, log_priors, _smoothed_log_probabilities(counts, seen, smoothing)
        )
        return broadcast_model(docs.sparkSession, group)

    group_starts = range(0, len(languages), LANGUAGES_PER_GROUP)
    return LanguageModel(languages, [fit_group(start) for start in group_starts])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, based only on the full text.

    Texts that are null or have no letters get ``und`` with score 0. Very long texts are processed
    in chunks. Ties between languages are broken alphabetically. Every row is returned, including
    duplicates, and empty input returns an empty DataFrame. No shuffle is required.
    """

    def predict_group(group: Broadcast) -> Column:
        return map_texts(lambda texts: group.value.judge(texts), _PREDICTION_TYPE)

    def merge_predictions(predictions: Column) -> Column:
        def add_odds(acc: Column, pred: Column) -> Column:
            return acc + pred["total"] * F.exp(best["shortfall"] - pred["shortfall"])

        best = F.array_min(predictions)
        posterior = 1 / F.aggregate(predictions, F.lit(0.0), add_odds)
        score = F.when(best["language"].isNotNull(), posterior)
        language = F.coalesce(best["language"], F.lit(UNDETERMINED))
        return F.struct(
            language.alias("lang_pred"), score.otherwise(0.0).alias("score")
        )

    group_predictions = F.array(*map(predict_group, model.groups)).cast(
        f"ARRAY<{_PREDICTION_TYPE}>"
    )
    prediction = F.inline(F.transform(F.array(group_predictions), merge_predictions))
    return docs.drop("lang_pred", "score").select("*", prediction)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model. Texts that are null or have no letters are
    always dropped. A null ``lang`` is filled with the prediction; all other values are unchanged.
    """
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    allowed_languages = [
        name for name in languages or model.languages if name != UNDETERMINED
    ]
    is_accepted = F.col("lang_pred").isin(allowed_languages) & (
        F.col("score") >= min_score
    )
    row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return predictions.where(is_accepted).select(row.alias("row")).select("row.*")


def gram_counts(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the sparse count matrix as each text's n-gram buckets and their counts.

    Texts are lower-cased, and each run of non-letters between letters collapses to one space. One
    n-gram of each length ends at every symbol, with spaces as padding at the start of the text.
    """
    symbols = _to_letters_and_spaces(texts)
    if len(symbols) > 1 or len(symbols.values) <= _SYMBOLS_AT_ONCE:
        return RaggedArray(
            _ngram_buckets(symbols).ravel(), symbols.offsets * MAX_NGRAM_LENGTH
        ).tally()
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(symbols.values), _SYMBOLS_AT_ONCE):
        overlap = min(start, MAX_NGRAM_LENGTH - 1)
        chunk = symbols.values[start - overlap : start + _SYMBOLS_AT_ONCE]
        buckets = _ngram_buckets(RaggedArray.of_sizes(chunk, [len(chunk)]))[overlap:]
        counts += np.bincount(buckets.ravel(), minlength=BUCKETS)
    nonzero = np.flatnonzero(counts)
    return RaggedArray.of_sizes(nonzero, [len(nonzero)]), counts[nonzero]


def _ngram_buckets(symbols: RaggedArray) -> np.ndarray:
    """Return the hash buckets of the n-grams ending at each symbol."""
    positions = np.arange(len(symbols.values)) - symbols.starts.repeat(symbols.sizes)
    buckets = np.empty((len(positions), MAX_NGRAM_LENGTH), np.uint32)
    hashes = np.zeros(len(positions), np.uint32)
    for lag in range(MAX_NGRAM_LENGTH):
        shifted = np.roll(symbols.values, lag)
        shifted[positions < lag] = _SPACE
        hashes = (hashes ^ (hashes >> 15) ^ shifted) * _HASH_MULTIPLIER
        buckets[:, lag] = hashes >> (32 - BUCKET_BITS)
    return buckets


def _to_letters_and_spaces(texts: pa.Array) -> RaggedArray:
    chars = code_points(pc.utf8_lower(texts))
    letter_mask = is_letter(chars.values)
    follows_letter = np.concatenate([[False], letter_mask])
    follows_letter[chars.starts] = False
    keep_mask = letter_mask | follows_letter[:-1]
    symbols = chars.values[keep_mask]
    symbols[~letter_mask[keep_mask]] = _SPACE
    n_dropped = np.searchsorted(np.flatnonzero(~keep_mask), chars.offsets)
    return RaggedArray(symbols, chars.offsets - n_dropped)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's counts by language and bucket, so shuffle size stays bounded."""
    totals = defaultdict(lambda: np.zeros(BUCKETS, np.int64))

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            lang_index, counts = totals.popitem()
            nonzero = np.flatnonzero(counts)
            columns = [np.full(len(nonzero), lang_index), nonzero, counts[nonzero]]
            yield pa.record_batch(columns, ["number", "bucket", "uses"])

    for lang_indices, texts in (batch.columns for batch in batches):
        for lang_index in pc.unique(lang_indices).to_pylist():
            for chunk in in_slices(texts.filter(pc.equal(lang_indices, lang_index))):
                buckets, counts = gram_counts(chunk)
                np.add.at(totals[lang_index], buckets.values, counts)
            if len(totals) >= LANGUAGES_PER_GROUP:
                yield from flush()
    yield from flush()


def _smoothed_log_probabilities(
    counts: np.ndarray, seen: np.ndarray, smoothing: float
) -> np.ndarray:
    """Apply additive smoothing. Buckets not ``seen`` in any language contribute 0 to all logits."""
    totals = counts.sum(axis=1, keepdims=True) + smoothing * max(int(seen.sum()), 1)
    return np.log((counts + smoothing) / totals) * seen
