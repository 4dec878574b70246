"""The raw zone: append-only UTF-8 JSON lines, partitioned by ``year=/month=/day=``."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, left, length, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from shelflake.functions.times import day_columns
from shelflake.schemas import DAY_COLUMNS, RAW_FIELDS, UPLOAD_DAY_SCHEMA
from shelflake.session import temporary_settings
from shelflake.sources.commits import FileLayout, append_once
from shelflake.sources.layout import (
    OPEN_FILES_SETTING,
    would_write_full_files,
    partitioned_writer,
)
from shelflake.sources.storage import Folder

# Location of the raw zone, relative to the lake root.
RAW_PREFIX = "raw/books/"

LINE_SCHEMA = StructType([StructField("line", StringType()), *UPLOAD_DAY_SCHEMA])

# By default, the text reader also treats a lone carriage return as a line separator.
LINE_OPTIONS = {"lineSep": "\n"}

_LAYOUT = FileLayout("json", DAY_COLUMNS, {"ignoreNullFields": "false"})

# Gzip files are not splittable, so cap the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}
_MAX_OPEN_DAY_PARTITIONS = 128


def land_records(
    records: DataFrame,
    zone_path: str,
    load_id: str | None = None,
    *,
    bulk: bool = False,
) -> bool:
    """Append the seven raw fields of ``records``, partitioned by ``year``, ``month`` and ``day``.

    With a ``load_id`` the write is idempotent: a repeated call appends nothing and returns False.

    Use ``bulk`` for entire stored tables, which are many times larger as JSON. It gzips the output
    and shuffles the records only if they would otherwise produce small files.
    """
    df = records.select(*RAW_FIELDS, *DAY_COLUMNS)
    if not bulk:
        return append_once(df, zone_path, load_id, _LAYOUT)
    options = {**_LAYOUT.options, **_GZIP_OPTIONS}
    layout = replace(
        _LAYOUT, options=options, in_place=would_write_full_files(df, DAY_COLUMNS)
    )
    with temporary_settings(
        df.sparkSession, {OPEN_FILES_SETTING: str(_MAX_OPEN_DAY_PARTITIONS)}
    ):
        return append_once(df, zone_path, load_id, layout)


def land_uploads(
    uploads: DataFrame, zone_path: str, outer_partition_columns: Sequence[str] = ()
) -> None:
    """Append the lines of each uploaded ``body`` to the partition for its ``uploaded_at`` date.

    Bodies from the same day share files, so the file count scales with data size, not upload count.
    ``outer_partition_columns`` splits the output into multiple zones.
    """
    # Readers strip a byte order mark (BOM) only at the start of a file. Prepend a blank line so
    # that a BOM never starts a file and lines read the same regardless of body order.
    body = col("body")
    body = when(body.startswith("\ufeff"), concat(lit("\n"), body)).otherwise(body)
    df = uploads.select(
        body.alias("body"), *outer_partition_columns, *day_columns(col("uploaded_at"))
    )
    partitioned_writer(df, [*outer_partition_columns, *DAY_COLUMNS]).text(zone_path)


def read_lines(spark: SparkSession, zone_path: str) -> DataFrame:
    """Read every ``line`` in the zone with its ``year``, ``month`` and ``day`` partition values."""
    if not any(Folder(spark, zone_path).data_files()):
        return spark.createDataFrame([], LINE_SCHEMA)
    lines = spark.read.schema(LINE_SCHEMA).options(**LINE_OPTIONS).text(zone_path)
    line = col("line")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return restore_empty_partition_values(lines.withColumn("line", stripped_line))


def day_partition_path() -> Column:
    """The folder of a row's upload day below the zone, such as ``year=2025/month=01/day=06``."""
    return concat_ws("/", *(concat(lit(f"{name}="), name) for name in DAY_COLUMNS))


def restore_empty_partition_values(df: DataFrame) -> DataFrame:
    """Restore empty strings in the day columns, which partition paths can only store as null."""
    return df.fillna("", list(DAY_COLUMNS))
