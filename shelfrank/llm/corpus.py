"""Corpus table readers, the holdout split, and tokenizer file paths."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core import files
from shelfrank.session import task_slots
from shelfrank.sources.tables import SMALL_BYTES_PER_SLOT, table_path

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
CONVERSATIONS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
NUM_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning a single small file so it doesn't run as one task."""
    path = table_path(data_dir, "documents")
    num_slots = task_slots(spark)
    docs = spark.read.schema(DOCUMENTS_SCHEMA).parquet(path)
    is_single_file = files.is_file(spark, path)
    if (
        is_single_file
        and files.size_in_bytes(spark, path) < num_slots * SMALL_BYTES_PER_SLOT
    ):
        return docs.repartition(num_slots, "doc_id")
    return docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all labels, for reporting. Use :func:`read_training_labels` to train models."""
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents outside the holdout fold."""
    return read_labels(spark, data_dir).where(~held_out())


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all conversations, one turn per row."""
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        table_path(data_dir, "conversations")
    )


def held_out() -> Column:
    """Return whether a document is in the 20% holdout fold, or null if ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0).alias("held_out")


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
