"""Distribute rows across tasks so that partitioned writes avoid small and oversized files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import avg, spark_partition_id

# A task keeps one writer open per partition, up to this limit, instead of sorting by partition.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Files with at least this many rows are large enough that merging them is not worth a shuffle.
FULL_FILE_ROWS = 10_000


def would_write_full_files(rows: DataFrame, partition_columns: Sequence[str]) -> bool:
    """Return whether a write without a shuffle would average at least ``FULL_FILE_ROWS`` per file.

    Scans ``partition_columns`` once, so it is best suited to rows read from a stored table.
    """
    by_file = rows.select(
        spark_partition_id().alias("_task"), *partition_columns
    ).groupBy("_task", *partition_columns)
    return (by_file.count().agg(avg("count")).first()[0] or 0) >= FULL_FILE_ROWS


def partitioned_writer(
    rows: DataFrame, partition_columns: Sequence[str], in_place: bool = False
) -> DataFrameWriter:
    """Return an append-mode writer partitioned by ``partition_columns``.

    The rows are rebalanced, which coalesces small partitions and splits large ones based on their
    runtime size. This requires adaptive query execution (AQE). Without it the shuffle is skipped,
    since one task per output partition would be far worse than small files. Setting ``in_place``
    also skips the shuffle; see :func:`would_write_full_files`.
    """
    aqe_enabled = (
        rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    if aqe_enabled and not in_place:
        rows = rows.hint("rebalance", *partition_columns)
    return rows.write.mode("append").partitionBy(*partition_columns)
