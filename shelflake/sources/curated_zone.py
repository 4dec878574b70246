"""The curated zone: Snappy Parquet partitioned by rating band, usable by any Parquet reader."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelflake.functions.books import RATING_BANDS
from shelflake.schemas import CURATED_SCHEMA
from shelflake.sources.commits import FileLayout, append_once
from shelflake.sources.compaction import finish_compaction
from shelflake.sources.storage import Folder, StorageUsage

# The zone's path relative to the lake root, and its partition column.
CURATED_PREFIX = "curated/books/"
BAND_COLUMN = "rating_band"

_LAYOUT = FileLayout(
    "parquet", [BAND_COLUMN], {"compression": "snappy"}, clocks=["processed_at"]
)


def append_curated(
    curated_df: DataFrame, zone_path: str, load_id: str | None = None
) -> bool:
    """Append curated rows. Repeating a committed ``load_id`` is a no-op that returns False."""
    return append_once(curated_df, zone_path, load_id, _LAYOUT)


def read_curated(
    spark: SparkSession, zone_path: str, schema: StructType = CURATED_SCHEMA
) -> DataFrame:
    """Complete any interrupted compaction, then read the curated table.

    Filtering on ``rating_band`` enables partition pruning.
    """
    finish_compaction(spark, zone_path)
    return spark.read.schema(schema).parquet(zone_path)


def read_merged_schema(
    spark: SparkSession, zone_path: str, since: datetime | None = None
) -> StructType:
    """Return the merged Parquet schema, with ``rating_band`` last.

    If ``since`` is given, only files modified after that time are included.
    """
    options = (
        {"modifiedAfter": f"{since.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"}
        if since
        else {}
    )
    if (
        not spark.read.options(**options)
        .schema(CURATED_SCHEMA)
        .parquet(zone_path)
        .inputFiles()
    ):
        return CURATED_SCHEMA
    return spark.read.options(**options).parquet(zone_path, mergeSchema=True).schema


def get_usage_by_band(spark: SparkSession, zone_path: str) -> dict[str, StorageUsage]:
    """Return the file count and total bytes of each non-empty rating band partition."""
    folder = Folder(spark, zone_path)
    usage_by_band = {
        band: folder.usage(f"{BAND_COLUMN}={band}") for band in RATING_BANDS
    }
    return {band: usage for band, usage in usage_by_band.items() if usage.files}
