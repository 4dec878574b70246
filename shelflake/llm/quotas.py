"""Compute per-source word quotas for a mix with any number of sources."""

from collections.abc import Callable, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    get,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from shelflake.sources.scratch import materialize

WeightFunction = Callable[[Column], Column]
Weights = Mapping[str | None, float] | WeightFunction

# Decimal sums are order-independent, so results are exactly reproducible.
_WEIGHT_TYPE = "decimal(38,18)"


def cyclic_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns ``weights`` to sources round-robin by rank."""
    return lambda rank: get(
        array(*map(lit, weights)), (rank % len(weights)).cast("int")
    )


def with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add ``weight`` to a DataFrame with one row per ``source``.

    With a mapping, missing sources get weight 0. A function receives each source's zero-based rank
    in code point order, nulls last.
    """
    if callable(weights):
        return _with_rank(sources).select(
            *sources.columns, weights(col("rank")).alias("weight")
        )
    source_names = pa.array(list(weights), pa.string())
    lookup = pa.table(
        {
            "named": source_names,
            "weight": pa.array(list(weights.values()), pa.float64()),
        }
    )
    lookup = sources.sparkSession.createDataFrame(lookup)
    joined = sources.join(lookup, col("source").eqNullSafe(col("named")), "left")
    return joined.select(*sources.columns, zeroifnull("weight").alias("weight"))


def with_targets(
    sources: DataFrame, word_budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target``, each source's share of ``word_budget`` in proportion to its ``weight``.

    Targets are capped at ``max_epochs`` times ``source_size``, and the excess is redistributed to
    the other sources by weight. Each iteration runs one aggregation and caps all sources that
    exceed their limit.
    """
    sources = materialize(sources, "sources")
    size = col("source_size")
    weight = greatest(col("weight").cast(_WEIGHT_TYPE), lit(0))
    cap = size.cast("double") * max_epochs

    share, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = cap < share
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, size))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, share))
        remaining = float(word_budget - capped_words * max_epochs)
        share = remaining * weight.cast("double") / float(uncapped_weight)
        prev_n_capped = n_capped


def _with_rank(sources: DataFrame) -> DataFrame:
    """Add a global ``rank`` by ranking within range partitions and adding partition offsets."""
    sort_order = asc_nulls_last("source")
    partitioned = sources.repartitionByRange(sort_order).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "source-ranges")
    counts = dict(partitioned.groupBy("range").count().collect())
    offsets = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0))), initial=0
    )
    local_rank = row_number().over(Window.partitionBy("range").orderBy(sort_order)) - 1
    return partitioned.withColumn(
        "rank", get(lit(list(offsets)), "range").cast("long") + local_rank
    )
