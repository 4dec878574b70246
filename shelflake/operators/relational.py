"""Relational helpers shared by the reports and analyses."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    nullifzero,
    when,
)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown on them.

    After a plain projection, Catalyst inlines the expression into each filter that uses it. A
    single-row generator prevents this, while filters on other columns still push down to the scan.
    """
    for name, value in columns.items():
        df = df.withColumn(name, explode(array(value)))
    return df


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def top_k(
    df: DataFrame,
    order_by: Sequence[Column],
    columns: Sequence[str],
    k: int,
    tie_cols: Sequence[str],
) -> DataFrame:
    """Return a deterministic top ``k`` rows, breaking ties by ``tie_cols`` and then ``columns``.

    Each task keeps only its local top ``k`` rows, which avoids a full sort.
    """
    tie_breakers = [
        asc_nulls_last(name) for name in dict.fromkeys([*tie_cols, *columns])
    ]
    return df.orderBy(*order_by, *tie_breakers).limit(k).select(*columns)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``place``.

    Spark also applies the limit map-side, so even a huge group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def nulls_last(*names: str) -> list[Column]:
    """Build struct fields that sort by the named columns with nulls last.

    ``min(struct(...))`` picks a group's first row by partial aggregation, so unlike a ranking
    window it never shuffles the whole group to one task. The values remain accessible by name.
    """
    return [
        field
        for name in names
        for field in (col(name).isNull().alias(f"no_{name}"), col(name))
    ]


def label_sort_key(column: Column, labels: Sequence[str]) -> Column:
    """Build a sort key that follows the order of ``labels`` and puts other values last."""
    return nullifzero(array_position(lit(list(labels)), column)).asc_nulls_last()


def count_matches(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return one row with ``total_rows`` and each check's match count (null for empty input)."""
    counts = [
        F.sum(when(check, 1).otherwise(0)).alias(name) for name, check in checks.items()
    ]
    return df.agg(count("*").alias("total_rows"), *counts)


def truncate_cells(df: DataFrame, width: int) -> DataFrame:
    """Cast every column to a string of at most ``width`` characters for display."""

    def truncate(name: str) -> Column:
        text = col(name).cast("string")
        truncated = concat(text.substr(1, width - 3), lit("..."))
        return when(length(text) > width, truncated).otherwise(text).alias(name)

    return df.select(*map(truncate, df.columns))
