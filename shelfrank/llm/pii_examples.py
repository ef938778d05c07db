"""Generate a small synthetic training set for the PII tagger, for corpora without labels.

Passages sampled from the corpus provide ordinary text as context. Synthetic values of each PII kind
are inserted into them after typical cue words, as are hard negatives that only resemble PII. The
table contains no real personal data. Append hand-labelled rows to train on additional formats.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import uniform
from shelfrank.llm.training import sample_rows

LABELLED_SPANS_SCHEMA = (
    "text STRING, spans ARRAY<STRUCT<kind STRING, start INT, end INT>>"
)
PASSAGE_CHARS = 96


class ExampleTemplate(NamedTuple):
    """A value's formats (``forms``) and surrounding context (``cues``), each ``|``-separated.

    In a format, ``<#4>`` is four digits, ``<x4>`` four hex digits, ``<A4>`` four uppercase letters,
    ``<*4>`` four letters or digits, ``<n3>`` a number of up to three digits, ``<w>`` a word,
    ``<W>`` a capitalized word and ``<a/b>`` a choice. In a cue, ``~`` is the value's placeholder.
    """

    forms: str
    cues: str = "~"


PII_TEMPLATES = {
    "email": ExampleTemplate(
        "<w>.<w>@<w>.<com/org/net/de>|<w><n2>@<w>.<w>.<com/org>|<w>.<n2>@<w><#1>.<w>.com"
        "|<w> [at] <w> [dot] <com/org/net>|<w>(at)<w>.<com/org/de>",
        "~|~|email: ~|write to ~|contact ~",
    ),
    "ip": ExampleTemplate(
        "<n3>.<n3>.<n3>.<n3>|<x4>:<x4>:<x4>:<x4>:<x4>:<x4>:<x4>:<x4>|2001:<x3>::<x4>:<x3>",
        "~|~|from ~|host ~|IP address ~",
    ),
    "card": ExampleTemplate(
        "<#16>|<#16>|<#4> <#4> <#4> <#4>|<#4>-<#4>-<#4>-<#4>|<#4> <#6> <#5>",
        "~|~|~|card ~|card number: ~|paid with ~",
    ),
    "phone": ExampleTemplate(
        "+<n2> (<#3>) <#3>-<#4>|+<#2> <#2> <#4> <#4>|(<#3>) <#3>-<#4>|<#3>-<#3>-<#4>"
        "|<#3>.<#3>.<#4>|0<#3> <#7>|0<#1> <#2> <#2> <#2> <#2>",
        "~|~|call ~|call me at ~|phone: ~|Tel. ~|fax ~",
    ),
    "name": ExampleTemplate(
        "<W> <W>|<W> <W>|<W> <A1>. <W>|<W> <W>-<W>",
        "Mr. ~|Mrs. ~|Ms. ~|Dr. ~|Prof. ~|Herr ~|Frau ~|Madame ~|Señor ~|Dear ~,|my name is ~"
        "|Name: ~|signed by ~|Regards, ~|patient ~",
    ),
    "address": ExampleTemplate(
        "<n4> <W> <Street/Road/Avenue/Lane/Drive>|<n3> <W> <W> <Street/Road/Avenue>"
        "|<n2> <rue/avenue> <W>|<Calle/Avenida> <W> <n3>|<W> <Straße/Weg> <n2>",
        "~|~|lives at ~|address: ~|ship to ~",
    ),
    "account": ExampleTemplate(
        "<A2><#2> <#4> <#4> <#4> <#4> <#2>|<A2><#20>|<A2><#2> <A4> <#4> <#4> <#4> <#2>",
        "IBAN ~|IBAN: ~|account ~|transfer to ~",
    ),
    "identity": ExampleTemplate(
        "<#3>-<#2>-<#4>|<#3>-<#2>-<#4>|<A1><#8>",
        "SSN ~|SSN: ~|social security number ~|passport ~|passport number ~",
    ),
    "birthdate": ExampleTemplate(
        "19<#2>-<#2>-<#2>|<#2>/<#2>/19<#2>|<#2>.<#2>.19<#2>|<n2> <W> 19<#2>",
        "born ~|born on ~|date of birth: ~|DOB ~",
    ),
    "secret": ExampleTemplate(
        "<x40>|<x32>|<x64>|<*24>|<*40>|<*12>|<*9>|<w>_<*30>",
        'token = "~"|api_key = "~"|secret: ~|password: ~|password=~|Bearer ~|key=~|"token": "~"',
    ),
}
HARD_NEGATIVE_TEMPLATE = ExampleTemplate(
    "<n2>|<n4>|<#6>|<#8>|<n1>.<n2>|<n1>.<n2>.<n2>|<n3>,<#3>,<#3>|$<n3>.<#2>|<n2>%|<n2>:<#2>"
    "|20<#2>-<#2>-<#2>|<#2>/<#2>/20<#2>|<n2> <W> 20<#2>|19<#2>-20<#2>|<n3>-<n3>|(<n4>)|[<n2>]"
    "|<n2> <n2> <n3> <n2>|<W> <W>|<W> <W> <W>|<A3> <W> <W> <W>, <w> <n1>|<W> <W>, <W> <n1>.<n1>"
    '|<A2> <A2>-<A2> <n1>.<n1>|<A3>|<A1><n3>|<w><n2>|<w>.<com/org>|@<w>|<w> = <n3>|<w> = "<w>"'
    "|<w>_<w>(<w>)|<W>: <W> <w>|(<w>) 20<#2> <W> <W>|<W>-<W>-<W>: <A3>-<n1>.<n1>|<n2> <W> <w>"
    "|<W> <A1>. <W>|<A1>. <W>|<A1>. <A1>. <W>|<W> <W>-<W>|<W>. <W> <W>|<A1> <A1> <A1> <A1> <A1>"
    "|<W> <W> <W> <W> <W> <W> <W> <W>",
    "~|~|~|~.|~,|the ~|in ~|on ~|at ~|by ~|version ~.|page ~|number ~|order ~|No. ~|Oh. ~",
)

_ALPHABETS = {
    "#": string.digits,
    "x": "0123456789abcdef",
    "A": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(
    docs: DataFrame, size: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``size`` rows of ``text, spans`` from one passage each of up to ``size`` documents.

    Passages that may already contain PII are excluded. If none remain, as with an empty table,
    values are inserted into passages of random words.
    """
    sample_key = uniform(F.lit(seed), "doc_id", "text")
    start = 1 + uniform(sample_key) * F.greatest(
        F.length("text") - PASSAGE_CHARS, F.lit(0)
    )
    passage = F.substring("text", start.cast("int"), F.lit(PASSAGE_CHARS))
    sampled = sample_rows(
        docs.select(passage.alias("passage"), sample_key.alias("lot")),
        F.col("lot"),
        size,
    )
    passages = [row.passage for row in sampled.collect() if _is_pii_free(row.passage)]

    generator = _ExampleGenerator(seed)
    kinds = [*PII_TEMPLATES, *[None] * len(PII_TEMPLATES)]
    passages = passages or [
        generator.fill("<w> <w>. <W> <w> <w>, <w> <w> <w>") for _ in range(size)
    ]
    rows = [generator.example(passages, kinds[i % len(kinds)]) for i in range(size)]
    return docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows), LABELLED_SPANS_SCHEMA
    )


def _is_pii_free(passage: str | None) -> bool:
    return bool(passage) and not re.search(r"@|\d\d|\d[^\W\d]|[^\W\d]\d", passage)


class _ExampleGenerator:
    """Generates synthetic values and inserts them into passages, deterministically per seed."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def example(self, passages: Sequence[str], kind: str | None) -> dict:
        """Replace one word of a passage with a value of ``kind``, or a hard negative if None."""
        choice = self._random.choice
        passage = self._random.choice(passages)
        forms, cues = PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATE)
        prefix, suffix = choice(cues.split("|")).split("~")
        start, end = choice(
            [word.span() for word in re.finditer(r"\w+", passage)] or [(0, 0)]
        )
        synthetic_value = self.fill(choice(forms.split("|")))
        parts = [passage[:start] + prefix, synthetic_value, suffix + passage[end:]]
        before, value, after = map(str.upper, parts) if passage.isupper() else parts
        span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
        return {"text": before + value + after, "spans": [span] if kind else []}

    def fill(self, template: str) -> str:
        """Replace each placeholder in ``template`` with a random value."""
        return re.sub("<(.+?)>", lambda match: self._invent(match.group(1)), template)

    def _invent(self, placeholder: str) -> str:
        rng = self._random
        if "/" in placeholder:
            return rng.choice(placeholder.split("/"))
        if placeholder in ("w", "W"):
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            return word if placeholder == "w" else word.capitalize()
        if placeholder[0] == "n":
            return str(rng.randrange(10 ** rng.randint(1, int(placeholder[1:]))))
        return "".join(rng.choices(_ALPHABETS[placeholder[0]], k=int(placeholder[1:])))
