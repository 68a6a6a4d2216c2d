"""Mix corpus sources to target weights by upsampling and downsampling their documents.

Call ``source_sizes``, add a ``weight`` column (directly or with ``assign_round_robin_weights``),
then call ``build_mixing_plan`` and ``mix_sources``. Sources stay in DataFrames throughout, so this
scales to millions of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.documents import temp_column_name
from tickloom.operators.joins import broadcast_if_small
from tickloom.session import materialise


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Return ``(source, source_size)``, summing ``size`` per source. Null is its own source."""
    total = coalesce(F.sum(size), lit(0)).cast("long")
    return materialise(
        docs.groupBy("source").agg(total.alias("source_size")), "source-sizes"
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add ``weight`` round-robin from ``weights``, with sources in code-point order, nulls last."""
    ordered = sources.orderBy(asc_nulls_last("source"))
    id_cols = {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    numbered = materialise(ordered.withColumns(id_cols), "sources")
    # Ids are consecutive within a partition, so one summary row per partition gives all global ranks.
    partition_stats = numbered.groupBy("part").agg(
        F.min("serial").alias("first"), count("*").alias("n")
    )
    partitions = sorted(partition_stats.collect())
    start_ranks = accumulate((stats.n for stats in partitions), initial=0)
    offsets = {
        stats.part: (rank - stats.first) % len(weights)
        for stats, rank in zip(partitions, start_ranks)
    }
    offset_array = lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    weight_index = (col("serial") + get(offset_array, col("part"))) % len(weights)
    weight = get(lit([float(weight) for weight in weights]), weight_index.cast("int"))
    return numbered.withColumn("weight", weight).drop(*id_cols)


def build_mixing_plan(
    sources: DataFrame, scale_factor: float, max_rate: float
) -> DataFrame:
    """Add ``target`` and ``rate`` to ``(source, source_size, weight)``.

    A budget of ``scale_factor`` times the corpus size is allocated by weight. Each target is capped
    at ``max_rate`` times the source size, and the excess is redistributed until no target exceeds
    its cap. ``rate`` is ``target / source_size``. A source with no size or no positive weight gets 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_rate)
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= cap
        remaining = F.sum("source_size") * scale_factor - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_size_per_weight = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = least(weight * size_per_weight, cap)
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def with_mixing_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Left join ``plan`` on ``source``. The plan columns are null for unmatched sources."""
    join_key = temp_column_name()
    lookup = broadcast_if_small(plan.withColumnRenamed("source", join_key))
    base_docs = docs.drop(*plan.drop("source").columns)
    return base_docs.join(lookup, col("source").eqNullSafe(col(join_key)), "left").drop(
        join_key
    )


def mix_sources(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability ``rate % 1``.

    ``copy_no`` numbers a row's copies from 0. Sampling uses a hash of ``seed``, source and id, so
    it is deterministic across reruns and retries and independent of the text. Within a source, rows
    with the same id (including null) get the same outcome. Rows whose source is not in ``plan`` are
    dropped; the join is null-safe. An existing ``copy_no`` column is overwritten, and empty input
    gives empty output.
    """
    rate_col = temp_column_name()
    rate = coalesce(col(rate_col), lit(0.0))
    uniform_sample = (
        shiftrightunsigned(xxhash64(lit(seed), "source", "doc_id"), 11) / 2.0**53
    )
    n_copies = (floor(rate) + (uniform_sample < rate % 1).cast("int")).cast("int")
    copy_numbers = when(n_copies > 0, sequence(lit(0), n_copies - 1))
    docs_with_rate = with_mixing_plan(
        docs, plan.select("source", col("rate").alias(rate_col))
    )
    return (
        docs_with_rate.drop("copy_no")
        .withColumn("copy_no", explode(copy_numbers))
        .drop(rate_col)
    )
