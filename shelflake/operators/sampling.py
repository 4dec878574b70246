"""Deterministic random sampling for tables without a primary key."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    count,
    explode,
    isnull,
    lit,
    log,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from shelflake.operators.relational import top_k_per_group
from shelflake.sources.scratch import materialize

_FINGERPRINT_COL = "_fingerprint"
_COPIES_COL = "_copies"
_PRIORITY_COL = "_time"


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows uniformly from each stratum, adding its row count as ``stratum_rows``.

    Each row gets an exponentially distributed priority derived from its content and the seed, and
    the lowest values are selected, regardless of input order. Sampling runs on row fingerprints,
    and only the selected rows are fetched in full. The strata must not be null.
    """
    value_cols = [name for name in df.columns if name not in strata]
    join_keys = [*strata, _FINGERPRINT_COL]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    fingerprint = xxhash64(lit(seed), *df.columns, *map(isnull, df.columns))
    hashed_df = df.withColumn(_FINGERPRINT_COL, fingerprint)

    counts_df = (
        hashed_df.dropna(subset=list(strata))
        .groupBy(*join_keys)
        .agg(count("*").alias(_COPIES_COL))
    )
    totals_df = counts_df.groupBy(*strata).agg(F.sum(_COPIES_COL).alias("stratum_rows"))
    sampled_df = materialize(
        _sample_fingerprints(counts_df, strata, size).join(totals_df, list(strata)),
        "draws",
    )

    contents_df = (
        hashed_df.join(sampled_df, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.min(struct(*value_cols)).alias("content"))
    )
    return sampled_df.join(contents_df, join_keys).select(
        *strata, "stratum_rows", "content.*"
    )


def _sample_fingerprints(
    counts_df: DataFrame, strata: Sequence[str], size: int
) -> DataFrame:
    """Return the fingerprints of ``size`` sampled rows per stratum, once per sampled duplicate.

    Every sampled row belongs to one of the ``size`` fingerprints with the lowest initial priority
    value, so priorities for further duplicates are generated only for those candidates.
    """
    order_by = [asc(_PRIORITY_COL), asc(_FINGERPRINT_COL)]
    candidates_df = top_k_per_group(
        counts_df.withColumn(_PRIORITY_COL, _exponential_increment(0)),
        strata,
        order_by,
        size,
    )
    priorities = array_compact(
        array(*accumulate(map(_exponential_increment, range(size))))
    )
    sampled_df = top_k_per_group(
        candidates_df.withColumn(_PRIORITY_COL, explode(priorities)),
        strata,
        order_by,
        size,
    )
    return sampled_df.select(*strata, _FINGERPRINT_COL)


def _exponential_increment(finished: int) -> Column:
    """Return the priority increment after a row's first ``finished`` copies; null if none remain.

    The minimum of n independent exponential variables is distributed as one divided by n, so a row
    with millions of duplicates is weighted correctly without enumerating them.
    """
    uniform = (
        shiftrightunsigned(xxhash64(_FINGERPRINT_COL, lit(finished)), 11) + 1
    ) / 2**53
    remaining = col(_COPIES_COL) - finished
    return when(remaining > 0, -log(uniform) / remaining)
