"""Detect and redact personally identifiable information (PII).

Patterns match well-formed email addresses, IP addresses, card numbers and phone numbers. A
conditional random field (CRF) over word shapes covers what patterns cannot express: names,
addresses, secrets, and numbers that use another format or fail their checksum. The CRF is trained
on a small labelled table, broadcast, and Viterbi-decoded on whole texts, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.arrays import list_lengths
from shelfrank.llm.chain_crf import OUTSIDE_TAG, ChainCrf
from shelfrank.llm.columns import annotate_documents, uniform
from shelfrank.llm.pii_patterns import PII_PATTERNS
from shelfrank.llm.ragged import RaggedArray, to_struct_array, concat_ranges
from shelfrank.llm.word_shapes import Tokenizer, Tokens

SPANS_SCHEMA = (
    "spans ARRAY<STRUCT<kind STRING, start INT, end INT, by_pattern BOOLEAN>>"
)
_MIN_SPAN_FEATURE_COUNT = 3
_MIN_TOTAL_FEATURE_COUNT = 20


class PiiSpans(NamedTuple):
    """Spans in a batch of texts. ``kinds`` are integer ids, and ``ends`` are exclusive."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray

    def take(self, indices: np.ndarray) -> PiiSpans:
        """Return the spans selected by an index array (in that order) or a boolean mask."""
        return PiiSpans(*(column[indices] for column in self))

    def lie_within(self, others: PiiSpans) -> np.ndarray:
        """Return a mask of the spans that are fully contained in one of ``others``."""
        start_keys = _position_key(others.rows, others.starts)
        order = np.argsort(start_keys)
        max_end_keys = np.maximum.accumulate(
            np.append(0, _position_key(others.rows, others.ends)[order])
        )
        n_started = np.searchsorted(
            start_keys[order], _position_key(self.rows, self.starts), "right"
        )
        return max_end_keys[n_started] >= _position_key(self.rows, self.ends)


@dataclass(frozen=True)
class PiiModel:
    """A BIO tagger for PII. Kind ``k`` has begin tag ``2k + 1`` and inside tag ``2k + 2``."""

    kinds: Sequence[str]
    features: pd.Index
    crf: ChainCrf
    tokenizer: Tokenizer = field(default_factory=Tokenizer)

    def tag(self, texts: pa.Array) -> PiiSpans:
        """Return the spans on the CRF's Viterbi path for each text."""
        tokens = self.tokenizer(texts)
        feature_blocks = (
            _to_feature_indices(hashes, self.features) for hashes in tokens.features()
        )
        return _tags_to_spans(
            self.crf.decode(feature_blocks, tokens.starts.sizes), tokens
        )

    def find(self, texts: pa.Array) -> pa.Array:
        """Return each text's pattern matches, plus the CRF spans not contained in any match."""
        matches = [
            (*match, self.kinds.index(kind))
            for kind, pattern in PII_PATTERNS.items()
            for match in pattern.find(texts)
        ]
        pattern_spans = PiiSpans(*np.array(matches, np.int64).reshape(-1, 4).T)
        crf_spans = self.tag(texts)
        combined = PiiSpans(
            *map(
                np.append,
                pattern_spans,
                crf_spans.take(~crf_spans.lie_within(pattern_spans)),
            )
        )
        order = np.lexsort((combined.kinds, combined.starts, combined.rows))
        spans = to_struct_array(
            kind=pa.array(self.kinds).take(combined.kinds[order]),
            start=np.int32(combined.starts[order]),
            end=np.int32(combined.ends[order]),
            by_pattern=order < len(matches),
        )
        span_counts = np.bincount(combined.rows, minlength=len(texts))
        return to_struct_array(
            spans=RaggedArray.of_sizes(spans, span_counts).to_arrow()
        )

    def redact(self, texts: pa.Array) -> pa.Array:
        """Return each text with its PII masked, along with the detected spans."""
        spans = self.find(texts).field("spans")
        has_pii = pa.array(list_lengths(spans) > 0)
        texts_and_spans = (
            column.filter(has_pii).to_pylist() for column in (texts, spans)
        )
        masked = pa.array(map(_mask_spans, *texts_and_spans), pa.string())
        redacted = pc.replace_with_mask(texts.cast(pa.string()), has_pii, masked)
        return to_struct_array(redacted=redacted, spans=spans)


def fit_pii_model(
    labelled: DataFrame, max_chars: int = 2_000_000, epochs: int = 4
) -> PiiModel:
    """Train on rows of ``text`` and ``spans``, each span a ``kind, start, end`` in code points.

    If the table exceeds ``max_chars``, whole rows are sampled down to about that many characters.
    Null texts and span lists are treated as empty, and spans with a null field are ignored. Where
    spans overlap, the later one in the list takes precedence. With no spans at all, as in an empty
    table, the model detects only pattern matches.
    """
    valid_spans = F.filter(
        "spans", lambda span: span["kind"].isNotNull() & (span["start"] < span["end"])
    )
    rows = labelled.select("text", valid_spans.alias("spans")).where(
        F.col("text") != ""
    )
    (total_chars,) = rows.agg(F.sum(F.length("text"))).first()
    sampled_rows = rows.where(
        uniform("text") * (total_chars or 0) < max_chars
    ).distinct()
    sample = (
        sampled_rows.withColumn("lot", uniform("text", "spans"))
        .toArrow()
        .sort_by("lot")
    )

    span_lists = sample["spans"].combine_chunks()
    kind_names, starts, ends = (
        span_lists.flatten().field(name) for name in ("kind", "start", "end")
    )
    kinds = [*PII_PATTERNS, *sorted(set(kind_names.to_pylist()) - set(PII_PATTERNS))]
    row_indices = np.arange(len(span_lists)).repeat(list_lengths(span_lists))
    spans = PiiSpans(
        row_indices,
        *map(np.asarray, (starts, ends, pc.index_in(kind_names, pa.array(kinds)))),
    )

    tokens = Tokenizer()(sample["text"].cast(pa.large_string()).combine_chunks())
    hashes = np.concatenate(list(tokens.features()))
    tags = _spans_to_tags(spans, tokens)
    features = _select_features(hashes, tags.values)
    shape = len(features), 2 * len(kinds) + 1
    return PiiModel(
        kinds,
        features,
        ChainCrf.fit(_to_feature_indices(hashes, features), tags, shape, epochs),
    )


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add or replace ``spans``: ``kind, start, end, by_pattern`` in code points, end exclusive.

    Spans are sorted by start, with ties broken by the order of ``model.kinds``. Every valid pattern
    match is kept, even if other spans overlap it. Texts are never truncated, and null or empty
    texts have no spans. Every row is returned, including duplicates, and empty input returns an
    empty DataFrame. For prose, memory usage is up to twelve times the size of the text.
    """
    return annotate_documents(docs, model.find, SPANS_SCHEMA)


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Like :func:`detect_pii`, but also add ``redacted``: the text with ``[KIND]`` for each span.

    Overlapping spans share the first span's mask. A null text is redacted to an empty string.
    """
    return annotate_documents(docs, model.redact, f"redacted STRING, {SPANS_SCHEMA}")


def _select_features(hashes: np.ndarray, tags: np.ndarray) -> pd.Index:
    """Select the features that meet the minimum count either within spans or overall."""

    def frequent_features(feature_hashes: np.ndarray, min_count: int) -> np.ndarray:
        unique_hashes, counts = np.unique(feature_hashes, return_counts=True)
        return unique_hashes[counts >= min_count]

    span_features = frequent_features(
        hashes[tags != OUTSIDE_TAG], _MIN_SPAN_FEATURE_COUNT
    )
    return pd.Index(
        np.union1d(span_features, frequent_features(hashes, _MIN_TOTAL_FEATURE_COUNT))
    )


def _to_feature_indices(hashes: np.ndarray, features: pd.Index) -> np.ndarray:
    return features.get_indexer(hashes.T.ravel()).reshape(hashes.T.shape).T


def _position_key(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each (row, offset) pair as one integer that sorts by row, then by offset."""
    return (rows << 32) + offsets


def _spans_to_tags(spans: PiiSpans, tokens: Tokens) -> RaggedArray:
    """Return the BIO tag of every token; a token belongs to any span that it overlaps."""
    token_starts = _position_key(tokens.starts.owners, tokens.starts.values)
    first_tokens = np.searchsorted(
        token_starts + tokens.sizes, _position_key(spans.rows, spans.starts), "right"
    )
    token_counts = (
        np.searchsorted(token_starts, _position_key(spans.rows, spans.ends))
        - first_tokens
    )
    span_tokens = concat_ranges(first_tokens, token_counts)
    tags = np.full(len(token_starts), OUTSIDE_TAG)
    tags[span_tokens] = (
        2 * spans.kinds.repeat(token_counts)
        + 1
        + (span_tokens > first_tokens.repeat(token_counts))
    )
    return tokens.starts.holding(tags)


def _tags_to_spans(tags: np.ndarray, tokens: Tokens) -> PiiSpans:
    span_tokens = np.flatnonzero(tags != OUTSIDE_TAG)
    rows = np.searchsorted(tokens.starts.offsets, span_tokens, "right") - 1
    kinds, is_inside_tag = np.divmod(tags[span_tokens] - 1, 2)
    is_adjacent = (np.diff(span_tokens) == 1) & (np.diff(rows) == 0)
    continues_span = np.zeros(len(span_tokens) + 1, bool)
    continues_span[1:-1] = is_inside_tag[1:] & is_adjacent & (np.diff(kinds) == 0)
    is_span_start = ~continues_span[:-1]
    last_tokens = span_tokens[~continues_span[1:]]
    token_starts = tokens.starts.values
    ends = token_starts[last_tokens] + tokens.sizes[last_tokens]
    return PiiSpans(
        rows[is_span_start],
        token_starts[span_tokens[is_span_start]],
        ends,
        kinds[is_span_start],
    )


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
