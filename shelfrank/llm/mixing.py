"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each of its documents is
replicated a Poisson-distributed number of times with that mean, so a rate below 1 downsamples the
source, a rate above 1 upsamples it, and the weights are met in expectation. Counts come from
inverse transform sampling on a hash of the document, so they need no coordination between tasks
and are deterministic across retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.scratch import materialize
from shelfrank.core.skew import salted_lookup_join
from shelfrank.functions.numeric import nested_literal
from shelfrank.llm.columns import uniform
from shelfrank.session import shuffle_partitions

# Maximum copies of one document per task; larger counts are first distributed across tasks.
COPIES_PER_TASK = 64
CHARS_PER_PARTITION = 128 << 20


@dataclass(frozen=True)
class Mixture:
    """The target share of output characters for each source.

    ``weights`` need not sum to 1. Unlisted sources get ``other_weight``, and the key ``None``
    matches rows with a null source. Without ``weights``, a source's weight is its size raised to
    the power ``temperature``, which downweights the largest sources. The output size is ``epochs``
    times the input size.
    """

    weights: Mapping[str | None, float] | None = None
    other_weight: float = 0.0
    temperature: float = 0.5
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = (self.epochs, self.other_weight, *(self.weights or {}).values())
        if not all(0 <= value < math.inf for value in values):
            raise ValueError("Weights and epochs must be finite and not negative.")


def compute_sampling_rates(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return ``source, size, target_weight, rate`` per source; a text's size is its length + 1."""
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size")
    source_sizes = docs.select("source", "text").groupBy("source").agg(size)
    sources = materialize(source_sizes.withColumn("weight", _source_weight(mixture)))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    target_weight = F.col("weight") / (total_weight or 1.0)
    rate = target_weight * mixture.epochs * (total_size or 0) / F.col("size")
    return sources.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Resample documents to the target mixture, in a deterministic, globally shuffled order.

    Adds or replaces ``copy`` (0-based), the source's ``rate``, and ``shuffle_key``, by which rows
    are sorted ascending within and across partitions. A null source is treated as its own source,
    and null and empty texts are sampled like any other. Rows with the same id and text get the
    same number of copies. The result is empty if the input is empty or none of its sources has a
    weight.
    """
    rates = compute_sampling_rates(docs, mixture)
    expected_chars, max_rate = rates.agg(
        F.sum(F.col("size") * F.col("rate")), F.max("rate")
    ).first()
    source_key = F.xxhash64("source").alias("source")
    cdf_table = F.arrow_udf(
        _build_poisson_tables, "STRUCT<fewest BIGINT, cumulative ARRAY<DOUBLE>>"
    )("rate")
    cdf_tables = materialize(
        rates.select(source_key, "rate", F.inline(F.array(cdf_table)))
    )

    uniform_draw = uniform(F.lit(mixture.seed), "doc_id", "text").alias("lot")
    rows = docs.select(source_key, uniform_draw, F.struct("*").alias("row"))
    with_rates = salted_lookup_join(rows, cdf_tables, "source", "inner", salt="lot")
    cdf_index = F.size(
        F.filter("cumulative", lambda probability: probability <= F.col("lot"))
    )
    with_counts = with_rates.select(
        "row", "lot", "rate", (F.col("fewest") + cdf_index).alias("copies")
    )
    replicated = _replicate_rows(with_counts, max_rate or 0)

    shuffle_key = uniform("lot", "copy")
    row = F.col("row").withField("copy", F.col("copy")).withField("rate", F.col("rate"))
    mixed = replicated.select(
        row.withField("shuffle_key", shuffle_key).alias("row")
    ).select("row.*")
    # The keys are uniform, so equal-width ranges balance the partitions without a sampling pass.
    n_partitions = math.ceil((expected_chars or 0) / CHARS_PER_PARTITION)
    n_partitions = max(n_partitions, shuffle_partitions(docs.sparkSession))
    partition_id = (F.col("shuffle_key") * n_partitions).cast("int")
    return mixed.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """Return the smallest count with non-negligible mass in double precision, and the CDF from it.

    The final CDF value, 1, is omitted. Masses are computed in log space to avoid underflow.
    """
    if rate <= 0:
        return 0, np.zeros(0)
    half_width = 9 * math.sqrt(rate) + 12
    min_count = max(math.floor(rate - half_width), 0)
    log_ratios = np.log(rate / np.arange(min_count + 1, math.ceil(rate + half_width)))
    log_masses = np.concatenate([[0], np.cumsum(log_ratios)])
    cumulative = np.cumsum(np.exp(log_masses - log_masses.max()))
    return min_count, cumulative[:-1] / cumulative[-1]


def _build_poisson_tables(rates: pa.Array) -> pa.Array:
    table_type = pa.struct({"fewest": pa.int64(), "cumulative": pa.list_(pa.float64())})
    return pa.array(map(poisson_table, rates.to_pylist()), table_type)


def _source_weight(mixture: Mixture) -> Column:
    if mixture.weights is None:
        return F.pow("size", F.lit(mixture.temperature))
    weights_by_source = {
        name: weight for name, weight in mixture.weights.items() if name is not None
    }
    configured_weight = F.try_element_at(
        nested_literal(weights_by_source, "MAP<STRING, DOUBLE>"), F.col("source")
    )
    null_source_weight = F.when(F.isnull("source"), mixture.weights.get(None))
    return F.coalesce(
        null_source_weight, configured_weight, F.lit(float(mixture.other_weight))
    )


def _replicate_rows(rows: DataFrame, max_rate: float) -> DataFrame:
    """Explode to one row per copy. Only sources with a very high rate incur an extra shuffle."""
    chunk_starts = F.expr(
        f"if(copies > 0, sequence(0L, copies - 1, {COPIES_PER_TASK}L), array())"
    )
    chunks = rows.withColumn("first", F.explode(chunk_starts))
    if max_rate > COPIES_PER_TASK:
        is_high_rate = F.col("rate") > COPIES_PER_TASK
        n_partitions = shuffle_partitions(rows.sparkSession)
        high_rate_chunks = chunks.where(is_high_rate).repartition(
            n_partitions, "lot", "first"
        )
        chunks = chunks.where(~is_high_rate).union(high_rate_chunks)
    copy_indices = F.expr(
        f"sequence(first, least(first + {COPIES_PER_TASK}, copies) - 1)"
    )
    return chunks.withColumn("copy", F.explode(copy_indices))
