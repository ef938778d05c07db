"""Readers and writers for Parquet inputs, stage outputs and report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core import files
from shelfrank.session import task_slots
from shelfrank.sources.schemas import INPUT_TABLES

SMALL_BYTES_PER_SLOT = 8 << 20
# CSV options for RFC 4180, where a quote is escaped by doubling and no other character is special.
CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Restarts detect completed outputs by their _SUCCESS marker, which some clusters disable by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, ``<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, repartition_small: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``repartition_small`` for tables that feed expensive per-row work: a table too small to yield
    one split per task slot is repartitioned across all slots. Large tables are never shuffled.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(INPUT_TABLES[name]).parquet(path)
    if (
        repartition_small
        and files.size_in_bytes(spark, path) < task_slots(spark) * SMALL_BYTES_PER_SLOT
    ):
        return df.repartition(task_slots(spark), *df.columns[:2])
    return df


def read_optional(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return empty_table(spark, schema)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that the optimizer prunes from joins and unions."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))")
        .limit(0)
    )


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write a stage's output as Parquet, overwriting any existing output, and read it back."""
    df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_json(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per row, overwriting any existing output, and read it back."""
    df.write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def write_report(
    summary_df: DataFrame, path: str, file_format: str = "csv"
) -> DataFrame:
    """Write a small summary as a single CSV (with header) or JSON file, and read it back.

    Only the final rows are shuffled to the writer task, so the upstream aggregation stays parallel.
    """
    if file_format not in ("csv", "json"):
        raise ValueError(f"Reports are written as csv or json, not {file_format!r}.")
    options = {"header": "true", **CSV_QUOTE_OPTIONS} if file_format == "csv" else {}
    summary_df.repartition(1).write.save(
        path, file_format, "overwrite", **options, **SUCCESS_MARKER_OPTIONS
    )
    return summary_df.sparkSession.read.load(
        path, file_format, summary_df.schema, **options
    )
