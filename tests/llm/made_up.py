"""Test data and helpers for the corpus tests. All text, including toxic text, is synthetic."""

from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA

SYLLABLES = {
    "aa": "ta ne mi ro su ka le po",
    "bb": "schü bräm glück zwo pf ärz",
    "cc": "да ни ко жу",
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """score evidence margin kept n_words lang_pred fingerprint row document col label
    text_hash runs removed_runs size tokens group set_key leader lot rate copy copies first
    shuffle_key length ids item offset sequence_id id turns path""".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "a\x00b \u00a0\u2003 🧺é 買",
    "\n\n\n",
]
# A 7-byte word and an 8-byte word that collide if the hash simply adds the length.
HASH_COLLISION_TEXTS = ["p檯鴰", "[j`00;yb"]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_sliced_array(texts: list[str]) -> pa.Array:
    """Return the texts as an Arrow slice with a nonzero offset, like most arrays in a task."""
    return pa.array(["before", *texts, "after"], pa.large_string())[1:-1]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples; omitted fields are null."""
    return table(spark, list(rows), DOCUMENTS_SCHEMA)


def labels(spark: SparkSession, rows) -> DataFrame:
    return table(spark, list(rows), LABELS_SCHEMA)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, unusual and very long texts, a duplicate row and ID, and a null ID."""
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 60_000), "y" * 300_000], first_id
        )
    ]
    duplicate_row = (first_id + 20, generate_text(2, 40))
    duplicate_id = first_id + 21
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (duplicate_id, generate_text(3, 9)),
        (duplicate_id, "z"),
        (None, generate_text(4, 30)),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    return df.select("*", *(value.alias(name) for name, value in extra_columns.items()))


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def measure_peak_memory_mb(func, *args) -> float:
    """Return the peak memory, in MB, allocated by Python and NumPy during a call."""
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
