"""Helpers for hot key detection, partition sizing and skewed joins."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from shelflake.session import SHUFFLE_PARTITIONS, temporary_settings

# Sorting this many raw records takes about 64 MB.
ROWS_PER_TASK = 200_000

# A partition of up to this multiple of ROWS_PER_TASK is not worth a shuffle to split.
_MAX_OVERLOAD_FACTOR = 5

_COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"

HOT_KEY_ROWS_CONF = "spark.shelflake.heavyKeyRows"

# If HOT_KEY_ROWS_CONF is unset, the hot key threshold is 5% of all rows, clamped to these limits.
# A cold key is sorted in a single task, so the upper limit bounds the rows it adds to that task.
_HOT_KEY_SHARE_DIVISOR = 20
_MIN_HOT_KEY_THRESHOLD = 50_000
_MAX_HOT_KEY_THRESHOLD = 2 * ROWS_PER_TASK

_NUM_HASH_BUCKETS = 2**16
_SKEW_FACTOR = 4

# A hash table of this many numeric values takes about 64 MB.
BROADCAST_IDS = 2_000_000


class KeySkewStats(NamedTuple):
    """A table's :func:`detect_hot_keys` predicate and the row counts of its cold and hot keys."""

    heavy: Column | None
    light_rows: int
    heavy_rows: int


class ScanStats(NamedTuple):
    """A table's row count and whether any input partition far exceeds the target sort size."""

    rows: int
    overfills_a_task: bool


def hash_bucket(keys: Sequence[str]) -> Column:
    """Hash a row's ``keys`` into one of 65,536 buckets."""
    return xxhash64(*keys).bitwiseAND(_NUM_HASH_BUCKETS - 1)


def count_rows_per_bucket(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count (``size``) of each :func:`hash_bucket` and the overall ``total``.

    A key cannot have more rows than its bucket, so counting buckets instead of keys still finds
    every large key. Each task shuffles at most 65,536 counts regardless of key cardinality.
    """
    bucket_sizes = rows.groupBy(hash_bucket(keys).alias("slot")).agg(
        F.count("*").alias("size")
    )
    return bucket_sizes.withColumn("total", bucket_sizes.agg(F.sum("size")).scalar())


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches all rows of every hot key, or ``None`` if no key is hot.

    In a very large table every bucket exceeds the threshold, so a hot bucket must also hold at
    least four times the average, or 1/16,384 of all rows. Costs one pass over the key columns.
    """
    return measure_key_skew(rows, keys).heavy


def measure_key_skew(rows: DataFrame, keys: Sequence[str]) -> KeySkewStats:
    """Count rows and detect hot keys in a single pass."""
    size, total = col("size"), col("total")
    if configured_threshold := rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, None):
        is_large = size >= int(configured_threshold)
    else:
        is_large_share = (size * _HOT_KEY_SHARE_DIVISOR >= total) & (
            size >= _MIN_HOT_KEY_THRESHOLD
        )
        is_large = is_large_share | (size >= _MAX_HOT_KEY_THRESHOLD)
    is_hot = is_large & (size >= total * (_SKEW_FACTOR / _NUM_HASH_BUCKETS))

    hot_buckets_agg = collect_list(when(is_hot, col("slot")))
    count_aggs = [
        zeroifnull(F.sum(when(condition, size))) for condition in (~is_hot, is_hot)
    ]
    hot_buckets, cold_count, hot_count = (
        count_rows_per_bucket(rows, keys).agg(hot_buckets_agg, *count_aggs).first()
    )
    return KeySkewStats(
        hash_bucket(keys).isin(hot_buckets) if hot_buckets else None,
        cold_count,
        hot_count,
    )


def measure_scan(rows: DataFrame) -> ScanStats:
    """Count rows and check for oversized input partitions.

    No setting caps the rows per task, because one task reads a whole Parquet row group of any size.
    """
    partition_sizes = (
        rows.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    total, max_size = partition_sizes.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    return ScanStats(total, max_size > _MAX_OVERLOAD_FACTOR * ROWS_PER_TASK)


def spread(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition about ``count`` rows by non-skewed ``keys`` into partitions of bounded size.

    Adaptive query execution (AQE) sizes partitions by compressed bytes. Rows with long, repeated
    keys compress so well that millions end up in one task, so AQE decides only for small inputs.
    """
    num_partitions = ceil(count / ROWS_PER_TASK)
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def ensure_shuffle_partitions(
    spark: SparkSession, count: int
) -> AbstractContextManager[None]:
    """Temporarily increase the shuffle partition count if it is too low for ``count`` rows.

    Unlike :func:`spread`, this applies to an aggregate's own shuffle, which preserves map-side
    aggregation. An increase also disables AQE coalescing, which would merge the partitions again
    by compressed size.
    """
    num_partitions = ceil(count / ROWS_PER_TASK)
    needs_more_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS)) < num_partitions
    overrides = {
        SHUFFLE_PARTITIONS: str(num_partitions),
        _COALESCE_PARTITIONS_CONF: "false",
    }
    return temporary_settings(spark, overrides if needs_more_partitions else {})


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same keys while allowing AQE skew join optimization.

    AQE splits a skewed join only if both sides come directly from a shuffle, and an aggregate
    already partitioned by the join keys is not shuffled again. Rebalancing the small side forces
    that shuffle. Spark still broadcasts that side if its runtime size is small enough.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a DataFrame of numeric ``keys`` and add a broadcast hint if it is small enough.

    Spark estimates an aggregate's size from its input, so it would otherwise shuffle the other
    side of the join.
    """
    return (
        broadcast(keys) if keys.count() * len(keys.columns) <= BROADCAST_IDS else keys
    )


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` in the scan stage, before a join with ``wanted`` on the numeric ``key``.

    Counts the keys and applies a broadcast semi join. If there are too many to broadcast, returns
    ``rows`` unchanged and leaves the filtering to the later join.
    """
    if wanted.count() > BROADCAST_IDS:
        return rows
    return rows.join(broadcast(wanted.select(key)), key, "left_semi")
