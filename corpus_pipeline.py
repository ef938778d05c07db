"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema and drop any extra input columns. Every stage returns
an empty DataFrame for empty input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core.scratch import IterationState, scratch_scope
from shelfrank.llm.corpus import read_documents, get_tokenizer_path
from shelfrank.llm.jaccard_join import drop_near_duplicates
from shelfrank.llm.jobs import END_OF_DOCUMENT_ID, PACKING_TOKENIZER, TARGET_MIX
from shelfrank.llm.language_id import fit_language_model, filter_by_language
from shelfrank.llm.line_dedup import remove_repeated_runs
from shelfrank.llm.mixing import mix_sources
from shelfrank.llm.packing import tokenize_into_pieces, pack_pieces

logger = logging.getLogger(__name__)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is not identified by a model trained on the corpus labels.

    Null texts and texts without letters are dropped. An incorrect ``lang`` does not cause a drop,
    and a null one is filled with the prediction. If no row has a ``lang``, no model can be trained,
    so a warning is logged and every text containing a letter is kept. Duplicate rows are kept or
    dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if not model.languages:
        logger.warning(
            "No document names its language, so only letterless ones are dropped."
        )
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of three lines or fifty words, and drop documents left blank as a result.

    The first occurrence of a span is kept, and ``n_chars`` is recomputed for modified texts. Other
    rows, including null or empty texts, pass through unchanged. Rows with the same id and text are
    treated identically.
    """
    deduped_df = remove_repeated_runs(docs.select(*DOCUMENT_COLUMNS))
    is_modified = F.col("n_lines_removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    filtered_df = deduped_df.where(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact or near duplicates.

    Null texts and texts without words never match another document and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, then shuffle the rows.

    Upsampled copies keep their ``doc_id``. A null source counts as a separate source, and null and
    empty texts are sampled like any other.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), TARGET_MIX).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the pieces into 4,096-token sequences.

    Returns one row per piece with its token ``ids``, which ``packing.assemble_sequences``
    concatenates. A null or empty text yields only the end-of-document token.
    """
    pieces_df = tokenize_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the scratch directory as Parquet."""
    docs = read_documents(spark, sf_dir)
    state = IterationState(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = state.advance(stage(spark, docs, sf_dir))
    return docs
