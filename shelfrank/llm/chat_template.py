"""Escaping, parsing and tokenization for the chat template ``<turn>role<text>text</turn>``.

Within roles and texts, backslashes are doubled and control strings are escaped with a backslash
after the ``<``. A formatted conversation therefore contains only the control strings inserted by
the template, and formatting and parsing round-trip exactly.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence

import tiktoken

TURN_START, TEXT_START, TURN_END = CONTROL_STRINGS = ("<turn>", "<text>", "</turn>")
TRAINED_ROLE = "assistant"

_CONTROL_PREFIX_PATTERN = re.compile(
    f"<(?={'|'.join(control[1:] for control in CONTROL_STRINGS)})"
)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}", re.DOTALL)
# Very long runs can overflow the tokenizer's regex stack, so they are encoded in chunks.
_LONG_RUN_LENGTH = 4096
_LONG_RUN_PATTERN = re.compile(rf"(\S{{{_LONG_RUN_LENGTH}}}|\s{{{_LONG_RUN_LENGTH}}})")
# Pre-tokenization pattern expected by byte-level BPE rank files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def escape(text: str) -> str:
    """Escape backslashes and control strings."""
    return _CONTROL_PREFIX_PATTERN.sub(r"<\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into ``(role, text)`` turns."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


class ChatTokenizer:
    """A byte-level BPE tokenizer built from rank file contents, with special control tokens."""

    def __init__(self, rank_file: bytes) -> None:
        self._rank_file = rank_file
        self._loaded = None

    def __reduce__(self) -> tuple:
        return ChatTokenizer, (self._rank_file,)

    def encode_turn(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        """Return a turn's token ids and loss mask. The mask covers only assistant text."""
        start_id, separator_id, end_id = map(
            self._encoding().encode_single_token, CONTROL_STRINGS
        )
        header = [start_id, *self._encode(role), separator_id]
        body = self._encode(text)
        mask = [False] * len(header) + [role == TRAINED_ROLE] * len(body) + [False]
        return [*header, *body, end_id], mask

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to formatted text."""
        return self._encoding().decode(ids, errors="strict")

    def _encode(self, text: str) -> list[int]:
        escaped = escape(text)
        chunks = (
            [escaped]
            if len(escaped) < _LONG_RUN_LENGTH
            else _LONG_RUN_PATTERN.split(escaped)
        )
        ids = []
        for chunk in chunks:
            ids += self._encoding().encode_ordinary(chunk)
        return ids

    def _encoding(self) -> tiktoken.Encoding:
        if self._loaded is None:
            entries = map(bytes.split, self._rank_file.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            control_entries = enumerate(CONTROL_STRINGS, max(ranks.values()) + 1)
            control_ids = {control: token_id for token_id, control in control_entries}
            self._loaded = tiktoken.Encoding(
                "chat",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=control_ids,
            )
        return self._loaded
