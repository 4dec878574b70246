"""Exact ranks and percentiles of prices, computed from counts instead of sorted rows.

Rows are first aggregated to one count per key and price. Keys with very many distinct prices are
then partitioned by price range to avoid sorting them in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, sqrt, when

from shelflake.operators.sequences import Ordering, total_after, total_before
from shelflake.sources.scratch import materialize


def price_counts(priced_df: DataFrame, *keys: str) -> DataFrame:
    """Count ``rows`` by ``keys`` and ``price_gbp``. A null price has a count of 0."""
    return priced_df.groupBy(*keys, "price_gbp").agg(count("price_gbp").alias("rows"))


def cumulative_price_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Add the running count ``rows_below`` and group total ``key_rows`` to :func:`price_counts`.

    The counts are materialized, so the source is scanned once however often the result is used.
    """
    row_count = col("rows")

    def with_cumulative_counts(df: DataFrame, ordering: Ordering) -> DataFrame:
        cumulative_df = ordering.annotate(
            df, rows_below=total_before(row_count), above=total_after(row_count)
        )
        group_size = col("rows_below") + row_count + col("above")
        return cumulative_df.withColumn("key_rows", group_size).drop("above")

    by_price = Ordering(keys, ("price_gbp",), stretch=floor(sqrt("price_gbp")))
    return by_price.apply(
        materialize(counts_df, "price-counts"), with_cumulative_counts
    )


def percentile(value: Column, percent: float) -> Column:
    """Aggregate a key's cumulative counts into a linearly interpolated percentile of ``value``."""
    position = (col("key_rows") - 1) * percent / 100

    def value_at(index: Column) -> Column:
        return F.max(when(col("rows_below") <= index, value))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def mean_rank() -> Column:
    """Compute the 1-based average rank of rows tied at a price from cumulative counts."""
    return col("rows_below") + (col("rows") + 1) / 2
