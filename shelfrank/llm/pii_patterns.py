"""Regex patterns for structured PII, with digit-based validation of the matches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class PiiPattern:
    """A regex and validator for finding leftmost, non-overlapping PII matches.

    A match that fails ``is_valid`` is dropped, not retried. ``lead`` is an optional character
    class; if set, every match must begin with a run of those characters.
    """

    expression: str
    is_valid: Callable[[str], bool] = bool
    lead: str = ""

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield ``(row, start, end)`` for each valid match, in time linear in the text length.

        A match that fails at the start of a ``lead`` run would fail at every position in it, so
        the search skips the rest of the run. A match can only start mid-run where the previous
        match ended.
        """
        match_at = re.compile(self.expression).match
        search_regex = re.compile(
            f"(?<!{self.lead}){self.expression}" if self.lead else self.expression
        )
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.expression)
        ).to_pylist():
            text, position = texts[row].as_py(), 0
            while match := match_at(text, position) or search_regex.search(
                text, position
            ):
                position = match.end()
                if self.is_valid(match.group()):
                    yield row, *match.span()


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
PII_PATTERNS = {
    "email": PiiPattern(
        rf"{_EMAIL_LOCAL_CHARS}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        lead=_EMAIL_LOCAL_CHARS,
    ),
    "ip": PiiPattern(r"[0-9]+(?:\.[0-9]+){3}", _is_ip_address, lead="[0-9]"),
    "card": PiiPattern(r"[0-9]+(?:[ -][0-9]+)*", _is_card_number),
    "phone": PiiPattern(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}
