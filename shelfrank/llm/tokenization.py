"""Encode texts to token ids with a ``tokenizers`` definition, caching each word's ids per worker.

The library takes microseconds per character, and words repeat heavily in a corpus. If a probe text
shows that the tokenizer encodes words independently, texts are split into words in NumPy and only
misses in a fixed-size cache are sent to the library. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfrank.core.arrays import to_blobs
from shelfrank.llm.hashing import spans_differ
from shelfrank.llm.ragged import RaggedArray, concat_ranges
from shelfrank.llm.texts import Spans, utf8_bytes, find_word_spans

CACHE_BITS = 22
POOL_SIZE = 1 << 24
# End of the Latin, Greek and Cyrillic blocks, where normalization never merges adjacent letters.
_SIMPLE_SCRIPTS_END = 0x530
_PROBE_TEXT = (
    "The cat's 12 HATS, e.g. Über-naïve.\tA b,\r\nc.. (Word). é́ ́x  Σ, 'll 'S. end."
)


class TextEncoder:
    """Batch text encoder that adds no special tokens. The tokenizer loads lazily on the worker."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer = self._cache = None

    def __reduce__(self) -> tuple:
        return TextEncoder, (self._definition,)

    def encode(self, texts: pa.LargeStringArray) -> RaggedArray:
        """Return each text's token ids, identical to those from tokenizing the whole text."""
        if self._tokenizer is None:
            self._load()
        if self._cache:
            return self._cache.encode(texts)
        return _as_ragged(_encode_each(self._tokenizer, texts.to_pylist()))

    def _load(self) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None:
            cache = WordCache(tokenizer)
            probe_ids = cache.encode(
                pa.array([_PROBE_TEXT], pa.large_string())
            ).values.tolist()
            self._cache = (
                cache if [probe_ids] == _encode_each(tokenizer, [_PROBE_TEXT]) else None
            )


class WordCache:
    """Direct-mapped cache from a word's hash to its bytes and token ids, stored in a shared pool.

    A hit requires the stored bytes to match the word, so hash collisions never return wrong ids.
    """

    def __init__(
        self, tokenizer: Tokenizer, bits: int = CACHE_BITS, pool: int = POOL_SIZE
    ) -> None:
        self._tokenizer = tokenizer
        self._spellings = _normalized_letter_map(tokenizer)
        self._is_plain = re.compile(
            f"[{''.join(map(chr, self._spellings))} ]+"
        ).fullmatch
        self._shift = 64 - bits
        self._slots = np.zeros(
            1 << bits, [("start", "i8"), ("n_ids", "i4"), ("n_bytes", "i4")]
        )
        self._pool = np.zeros(pool, np.uint32)
        self._budget = pool
        self._used = 0

    def encode(self, texts: pa.LargeStringArray) -> RaggedArray:
        """Return each text's token ids by concatenating the ids of its words."""
        if self._used > self._budget:
            self._slots[:], self._used = 0, 0
        units = _split_cache_units(utf8_bytes(texts))
        content = np.pad(units.content, (0, 8))
        starts = units.starts.values
        sizes = units.sizes
        slots = (units.hashes().values >> self._shift).view(np.int64)
        entries = self._slots.take(slots)
        key_offsets = 4 * (entries["start"] + entries["n_ids"])
        key_sizes = entries["n_bytes"]
        cached_keys = (
            self._pool.view(np.uint8),
            key_offsets,
            np.minimum(sizes, key_sizes),
        )
        misses = np.flatnonzero(
            (sizes != key_sizes) | spans_differ(content, starts, *cached_keys)
        )

        missed_units = to_blobs(
            content[concat_ranges(starts[misses], sizes[misses])], sizes[misses]
        )
        dict_encoded = missed_units.cast(pa.large_string()).dictionary_encode()
        entries[misses] = self._store(dict_encoded.dictionary)[
            np.asarray(dict_encoded.indices)
        ]
        self._slots[slots[misses]] = entries[misses]
        n_ids = entries["n_ids"].astype(np.int64)
        ids = self._pool[concat_ranges(entries["start"], n_ids)]
        return RaggedArray.of_sizes(ids, units.starts.holding(n_ids).reduce())

    def _tokenize(self, units: list[str]) -> RaggedArray:
        """Tokenize the given cache units.

        Words of simple letters bypass the normalizer and pre-tokenizer, which take half the time.
        """
        model_tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        return _as_ragged(
            [
                (
                    [
                        token.id
                        for token in model_tokenize(unit.translate(self._spellings))
                    ]
                    if self._is_plain(unit)
                    else encode(unit, add_special_tokens=False).ids
                )
                for unit in units
            ]
        )

    def _store(self, units: pa.LargeStringArray) -> np.ndarray:
        """Append each unit's token ids and then its bytes to the pool. Return the cache entries."""
        ids = self._tokenize(units.to_pylist())
        keys = utf8_bytes(units)
        bounds = self._used + np.append(0, np.cumsum(ids.sizes + -(-keys.sizes // 4)))
        starts, self._used = bounds[:-1], bounds[-1]
        if self._used + 2 > len(self._pool):
            self._pool = np.resize(self._pool, self._used + 2)
        self._pool[concat_ranges(starts, ids.sizes)] = ids.values
        key_positions = concat_ranges(4 * (starts + ids.sizes), keys.sizes)
        self._pool.view(np.uint8)[key_positions] = keys.values
        return np.rec.fromarrays([starts, ids.sizes, keys.sizes], self._slots.dtype)


def _split_cache_units(content: RaggedArray) -> Spans:
    """Split into words, lowercasing the first letter and detaching a trailing comma or period.

    This lets "Word", "word" and "word." share one cache entry.
    """
    spans = find_word_spans(content)
    text = content.values.copy()
    starts = spans.starts.values
    last = spans.starts.values + spans.sizes - 1
    text[starts[_is_between(text[starts], "A", "Z")]] |= 0x20
    to_split = np.flatnonzero((text[last] == ord(".")) | (text[last] == ord(",")))
    to_split = to_split[
        (spans.sizes[to_split] > 1) & _is_between(text[last[to_split] - 1], "a", "z")
    ]
    sizes = spans.sizes.copy()
    sizes[to_split] -= 1
    starts = np.insert(starts, to_split + 1, last[to_split])
    sizes = np.insert(sizes, to_split + 1, 1)
    return Spans(
        text, RaggedArray(starts, np.searchsorted(starts, content.offsets)), sizes
    )


def _is_between(content: np.ndarray, lower: str, upper: str) -> np.ndarray:
    return (content >= ord(lower)) & (content <= ord(upper))


def _normalized_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each simple letter to its mid-word form after normalization and pre-tokenization."""
    if any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return {}
    letter_map = {}
    for letter in filter(str.isalpha, map(chr, range(_SIMPLE_SCRIPTS_END))):
        normalized = tokenizer.normalizer.normalize_str(f"a{letter}a")
        pieces = [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]
        if len(pieces) == 1 and pieces[0][0] == pieces[0][-1] == "a":
            letter_map[ord(letter)] = pieces[0][1:-1]
    return letter_map


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def _as_ragged(rows: list[list[int]]) -> RaggedArray:
    return RaggedArray.of_sizes(
        np.fromiter(chain.from_iterable(rows), np.uint32), [*map(len, rows)]
    )
