"""Read input tables as streams and run checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.core import files
from shelfrank.core.scratch import scratch_scope
from shelfrank.session import task_slots
from shelfrank.sources.schemas import INPUT_TABLES
from shelfrank.sources.tables import table_path

BATCH_BYTES_PER_SLOT = 256 << 20


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, oldest files first.

    Each micro-batch is limited to ``max_files_per_trigger`` files or, by default, a fixed number of
    bytes per task slot. A larger backlog is split across several batches.
    """
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", task_slots(spark) * BATCH_BYTES_PER_SLOT
        )
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A stream with its ``foreachBatch`` handler (``store``) and output reader (``result``).

    The checkpoint is stored in ``folder`` alongside the output tables, so a restarted job resumes
    from it. Spark may replay the last batch on restart, so ``store`` must be idempotent.
    """

    stream: DataFrame
    folder: str
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` like ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_and_tidy)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the stored result."""
        self.start().awaitTermination()
        return self.result()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            self.store(batch_df, batch_id)
