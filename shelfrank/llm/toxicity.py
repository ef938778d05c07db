"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine.

Vectors include every term of a text. Abuse is often a few words in a long text, so plain TF-IDF
would retrieve examples on the same topic. Terms are therefore boosted by how strongly a
likelihood-ratio test associates them with the toxic label (supervised term weighting, Debole and
Sebastiani 2003). The nearest neighbours cast a similarity-weighted vote, which is calibrated with
leave-one-out votes on the examples. The neighbours are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.scratch import materialize
from shelfrank.llm.block_max import NO_NEIGHBOUR, BlockMaxIndex, SparseVectors
from shelfrank.llm.columns import annotate_documents, map_texts, broadcast_model
from shelfrank.llm.ragged import RaggedArray, to_struct_array
from shelfrank.llm.texts import (
    Spans,
    code_points,
    in_slices,
    is_letter,
    split_into_chunks,
)
from shelfrank.llm.training import Calibration, sample_labelled_texts

SCORE_SCHEMA = (
    "score DOUBLE, evidence ARRAY<STRUCT<doc_id BIGINT, toxic INT, cosine DOUBLE>>"
)
# G statistics at which a term's boost starts (p < 0.001) and at which it saturates.
ASSOCIATION_THRESHOLDS = (11.0, 22.0)
_TERM_COUNTS_TYPE = "STRUCT<terms ARRAY<BIGINT>, counts ARRAY<BIGINT>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters and size limits of the toxicity model.

    A term that occurs only in toxic texts is boosted by a factor of up to ``1 + emphasis``. Boosts
    are learned from at most ``max_labels`` labelled texts. Of those, at most ``max_examples`` with
    ``max_postings`` postings in total are indexed, class-balanced until one class runs out.
    Examples are never truncated, and those two limits bound the broadcast size.
    """

    neighbours: int = 16
    emphasis: float = 200.0
    max_labels: int = 20_000
    max_examples: int = 4_000
    max_postings: int = 1_500_000


@dataclass(frozen=True)
class TermWeights:
    """IDF and boost factor of each indexed term, plus a final entry for out-of-vocabulary terms.

    Those match no example, but add to a vector's norm like a term with a document frequency of 1.
    """

    hashes: pd.Index
    idf: np.ndarray
    emphasis: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return each text's L2-normalized ``(1 + ln count) * idf * emphasis`` vector."""
        terms, counts = term_hashes(texts).tally()
        term_ids = self.hashes.get_indexer(terms.values) % len(self.idf)
        factors = self.idf[term_ids] * self.emphasis[term_ids]
        return _unit_vectors(terms.holding(term_ids), counts, factors)


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples and the calibration that maps their votes to a probability."""

    weights: TermWeights
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    toxic_odds: float
    calibration: Calibration = Calibration()

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity score, with its nearest neighbours as evidence."""
        rows, cosines, _ = self.index.search(
            self.weights.vectors(texts), self.neighbours
        )
        found = rows != NO_NEIGHBOUR
        neighbours = to_struct_array(
            doc_id=self.doc_ids[rows[found]],
            toxic=self.labels[rows[found]],
            cosine=cosines[found],
        )
        return to_struct_array(
            score=self.calibration.probability(self.vote(rows, cosines)),
            evidence=RaggedArray.of_sizes(neighbours, found.sum(axis=1)).to_arrow(),
        )

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the neighbours' vote, weighted by cosine similarity. Positive means toxic.

        Clean votes are scaled by the odds of a toxic label, giving both classes equal total weight.
        """
        signed_weights = np.append(np.where(self.labels, 1, -self.toxic_odds), 0)
        return (signed_weights[rows] * cosines).sum(axis=1) / self.neighbours


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the model on a bounded sample of the documents in ``labels`` (``doc_id, toxic``).

    Document frequencies are computed over all of ``docs``. Null labels are ignored. With fewer than
    two classes, every text gets the smoothed base rate.
    """
    sample = materialize(
        sample_labelled_texts(docs, labels, "toxic", settings.max_labels)
    )
    class_sizes = np.array(
        sample.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    examples = _collect_examples(sample, settings)
    doc_ids = np.asarray(examples["doc_id"])
    classes = np.asarray(examples["label"])
    terms, counts = (
        RaggedArray.from_arrow(examples[name]) for name in ("terms", "counts")
    )
    term_ids, hashes = pd.factorize(pd.Series(terms.values))
    terms = terms.holding(term_ids)
    term_freqs = counts.values

    # Document frequencies for three groups: clean sample (0), toxic sample (1), all documents (2).
    grouped = sample.select("label", "text").union(docs.select(F.lit(2), "text"))
    class_freqs, (corpus_freqs,) = np.split(
        _document_frequencies_by_group(grouped, 3, hashes), [2]
    )
    idf = 1 + np.log((docs.count() + 1) / (np.maximum(corpus_freqs, 1) + 1))
    weights = TermWeights(
        hashes, idf, _term_boost_factors(class_freqs, class_sizes, settings)
    )
    vectors = _unit_vectors(terms, term_freqs, (idf * weights.emphasis)[term_ids])
    index = BlockMaxIndex.build(vectors, len(idf))
    odds = (class_sizes[1] + 1) / (class_sizes[0] + 1)
    model = ToxicityModel(weights, index, doc_ids, classes, settings.neighbours, odds)

    held_out_boosts = [
        _term_boost_factors(
            class_freqs - one_hot[:, None], class_sizes - one_hot, settings
        )
        for one_hot in np.eye(2)
    ]
    held_out_factors = (idf * held_out_boosts)[classes[terms.owners], term_ids]
    fitted = Calibration.fit(
        classes,
        _leave_one_out_votes(model, _unit_vectors(terms, term_freqs, held_out_factors)),
    )
    # Correct the class prior, because the indexed examples over-represent the minority class.
    prior_shift = np.log(odds * (np.sum(classes == 0) + 1) / (np.sum(classes == 1) + 1))
    return replace(
        model, calibration=fitted._replace(intercept=fitted.intercept + prior_shift)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score`` and ``evidence``, using only the full text and without a shuffle.

    ``evidence`` lists the neighbours, nearest first, with ties broken by the index's fixed order.
    A text that shares no term with any example, such as a null or empty one, gets no evidence and
    the score of a tied vote. All rows are returned, including duplicates, and empty input gives
    empty output. Very long texts are processed in chunks without truncation; prose needs up to
    five times its size in memory.
    """
    return annotate_documents(docs, model.predict, SCORE_SCHEMA)


def term_hashes(texts: pa.Array) -> RaggedArray:
    """Hash every term of each text. A term is a lowercased run of letters and ASCII digits."""
    chunks = split_into_chunks(texts)
    hashes = [np.int64([])]
    sizes = [[0]]
    for terms in map(_signed_term_hashes, in_slices(chunks.values)):
        hashes.append(terms.values)
        sizes.append(terms.sizes)
    return RaggedArray(
        np.concatenate(hashes), np.concatenate(sizes).cumsum()[chunks.offsets]
    )


def _signed_term_hashes(texts: pa.Array) -> RaggedArray:
    points = code_points(pc.utf8_lower(texts))
    is_digit = (points.values >= ord("0")) & (points.values <= ord("9"))
    hashes = Spans.marked(points, is_letter(points.values) | is_digit).hashes()
    return hashes.holding(hashes.values.view(np.int64))


def _unit_vectors(
    terms: RaggedArray, counts: np.ndarray, factors: np.ndarray
) -> SparseVectors:
    weights = (1 + np.log(counts)) * factors
    norms = np.sqrt(terms.holding(weights**2).reduce())
    return SparseVectors(terms, weights / norms.repeat(terms.sizes))


def _collect_examples(sample: DataFrame, settings: ToxicitySettings) -> pa.Table:
    """Collect ``doc_id, label, terms, counts``, alternating classes until a limit is reached."""

    def count_terms(texts: pa.Array) -> pa.Array:
        terms, counts = term_hashes(texts).tally()
        return to_struct_array(
            terms=terms.to_arrow(), counts=terms.holding(counts).to_arrow()
        )

    term_counts = F.inline(F.array(map_texts(count_terms, _TERM_COUNTS_TYPE)))
    examples = materialize(sample.select("doc_id", "label", "text_hash", term_counts))
    candidates = (
        examples.selectExpr("label", "text_hash", "size(terms) AS postings")
        .toArrow()
        .to_pandas()
    )
    candidates = candidates.assign(turn=candidates.groupby("label").text_hash.rank())
    candidates = candidates.sort_values(["turn", "label"]).head(settings.max_examples)
    within_budget = candidates[candidates.postings.cumsum() <= settings.max_postings]
    is_selected = F.lit(False)
    for label, max_hash in within_budget.groupby("label").text_hash.max().items():
        is_selected |= (F.col("label") == label) & (F.col("text_hash") <= max_hash)
    return examples.where(is_selected).toArrow().sort_by("text_hash")


def _document_frequencies_by_group(
    grouped: DataFrame, n_groups: int, hashes: pd.Index
) -> np.ndarray:
    """Compute each term's document frequency per group from rows of (group index, text)."""
    vocabulary = broadcast_model(grouped.sparkSession, hashes)
    n_terms = len(hashes) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((n_groups, n_terms), np.int64)
        for groups, texts in (batch.columns for batch in batches):
            for group in pc.unique(groups).to_pylist():
                for text_slice in in_slices(texts.filter(pc.equal(groups, group))):
                    term_ids = vocabulary.value.get_indexer(
                        term_hashes(text_slice).tally()[0].values
                    )
                    np.add.at(doc_freqs[group], term_ids[term_ids >= 0], 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(doc_freqs), "users": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = grouped.mapInArrow(count_partition, "cell BIGINT, users BIGINT")
    flat_indices, doc_freqs = (
        partial_counts.groupBy("cell").sum("users").toArrow().columns
    )
    return np.bincount(flat_indices, doc_freqs, n_groups * n_terms).reshape(
        n_groups, n_terms
    )


def _term_boost_factors(
    doc_freqs: np.ndarray, class_sizes: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Compute each term's boost from its clean and toxic document frequencies and the class sizes.

    In a large sample even a weak association is significant, so effect size is factored in too.
    """

    def x_log_x(*counts: np.ndarray) -> np.ndarray:
        return sum(count * np.log(np.maximum(count, 1)) for count in counts)

    absent = class_sizes[:, None] - doc_freqs
    cells = x_log_x(*doc_freqs, *absent, class_sizes.sum())
    marginals = x_log_x(sum(doc_freqs), sum(absent), *class_sizes)
    significance = np.interp(2 * (cells - marginals), ASSOCIATION_THRESHOLDS, (0, 1))
    clean, toxic = doc_freqs * class_sizes[::-1, None]
    effect_size = np.clip((toxic - clean) / np.maximum(toxic + clean, 1), 0, 1)
    return 1 + settings.emphasis * significance * effect_size**4


def _leave_one_out_votes(model: ToxicityModel, examples: SparseVectors) -> np.ndarray:
    """Compute the vote for each example, excluding it from its own neighbours."""
    rows, cosines, _ = model.index.search(examples, model.neighbours + 1)
    not_self = rows != np.arange(len(rows))[:, None]
    is_neighbour = not_self & (not_self.cumsum(axis=1) <= model.neighbours)
    return model.vote(rows, cosines * is_neighbour)
