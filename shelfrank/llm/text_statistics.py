"""Text statistics for quality filtering: word, symbol, letter case and repetition counts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.hashing import GOLDEN, rolling_hashes
from shelfrank.llm.ragged import RaggedArray, concat_ranges, group_runs
from shelfrank.llm.texts import (
    is_whitespace,
    line_spans_of_text,
    utf8_bytes,
    find_word_spans,
    word_starts_by_line,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


class TextStatistics(NamedTuple):
    """Statistics for a batch of texts. Each field holds one count per text."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    n_lines: np.ndarray
    n_distinct_words: np.ndarray
    n_top_word: np.ndarray
    n_capitals: np.ndarray
    n_digits: np.ndarray
    n_punctuation: np.ndarray


def measure(texts: pa.Array) -> TextStatistics:
    """Compute statistics over each full text.

    Words are split on ASCII whitespace and compared case-sensitively. ``word_chars`` counts code
    points. Blank lines are ignored, and a line is a duplicate if it equals an earlier one.
    ``n_repeat_words`` counts the words covered by any 8-gram that occurs more than once in the
    text, including its first occurrence.
    """
    content = utf8_bytes(texts)
    byte_counts = np.bincount(
        content.owners * 256 + content.values, minlength=256 * len(texts)
    )
    byte_counts = byte_counts.reshape(-1, 256)

    def count_characters(characters: str) -> np.ndarray:
        return byte_counts[:, list(characters.encode())].sum(axis=1)

    word_spans = find_word_spans(content)
    line_spans = line_spans_of_text(content)
    word_hashes = word_spans.hashes()
    distinct_words, word_counts = word_hashes.tally()
    nonblank_lines = line_spans.hashes().where(
        word_starts_by_line(word_spans, line_spans).sizes > 0
    )
    n_whitespace = byte_counts[:, is_whitespace(np.arange(256))].sum(axis=1)
    return TextStatistics(
        n_words=word_hashes.sizes,
        word_chars=np.asarray(pc.utf8_length(texts)) - n_whitespace,
        n_symbols=count_characters(SYMBOLS),
        n_dup_lines=nonblank_lines.sizes - nonblank_lines.tally()[0].sizes,
        n_repeat_words=_count_words_in_repeats(word_hashes),
        n_lines=nonblank_lines.sizes,
        n_distinct_words=distinct_words.sizes,
        n_top_word=distinct_words.holding(word_counts).reduce(np.maximum),
        n_capitals=count_characters(string.ascii_uppercase),
        n_digits=count_characters(string.digits),
        n_punctuation=count_characters(string.punctuation),
    )


def _count_words_in_repeats(word_hashes: RaggedArray) -> np.ndarray:
    ngrams = rolling_hashes(word_hashes, REPEAT_WINDOW)
    text_ngram_keys = ngrams.values + ngrams.owners.astype(np.uint64) * GOLDEN
    order = np.argsort(text_ngram_keys)
    ngram_counts = group_runs(text_ngram_keys[order]).sizes
    repeat_starts = ngrams.holding(concat_ranges(word_hashes.starts, ngrams.sizes)).at(
        np.sort(order[(ngram_counts > 1).repeat(ngram_counts)])
    )
    # Clip each repeated n-gram at the start of the next one so overlapping words count only once.
    distance_to_next = np.diff(repeat_starts.values, append=len(word_hashes.values))
    return repeat_starts.holding(np.minimum(distance_to_next, REPEAT_WINDOW)).reduce()
