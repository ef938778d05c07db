"""Helpers for applying batch functions as Arrow UDFs while preserving the caller's columns."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.llm.texts import SLICE_BYTES, in_slices

TextFunction = Callable[[pa.Array], pa.Array]


def map_texts(
    func: TextFunction,
    data_type: str,
    text: Column | str = "text",
    budget: int = SLICE_BYTES,
) -> Column:
    """Map each text to a value by calling ``func`` on small batches, with nulls as empty strings."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in in_slices(texts, budget)])

    return F.arrow_udf(process_batch, data_type)(text)


def annotate_documents(
    docs_df: DataFrame, func: TextFunction, fields: str
) -> DataFrame:
    """Add the struct ``fields`` returned by ``func``, replacing columns with the same names.

    ``func`` is broadcast, along with its model if it is a bound method. The struct is expanded with
    a generator expression, because Spark would otherwise re-evaluate it for a filter on its fields.
    """
    broadcast_func = broadcast_model(docs_df.sparkSession, func)
    result = map_texts(lambda texts: broadcast_func.value(texts), f"STRUCT<{fields}>")
    return docs_df.drop(*StructType.fromDDL(fields).names).select(
        "*", F.inline(F.array(result))
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code; each worker loads it once."""
    return spark.sparkContext.broadcast(_PickledWithCode(model))


class _PickledWithCode:
    """A wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def document_key() -> Column:
    """Build a key that handles duplicate or null ids. It sorts by id (nulls last), then text hash."""
    text_hash = F.xxhash64("text").alias("text_hash")
    return F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", text_hash).alias(
        "document"
    )


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select the ``document`` key and nest all columns in ``row`` to avoid name clashes in joins."""
    return docs_df.select(document_key(), F.struct("*").alias("row"))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)
