"""Maintenance jobs: compaction, partition expiry, price upserts, daily sketches and quarantine."""

from contextlib import suppress
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, map_from_arrays

from shelflake.functions.books import RATING_BANDS
from shelflake.functions.prices import total_price
from shelflake.operators import listings, records, sketches
from shelflake.operators.accounting import RAW_RETENTION_DAYS
from shelflake.operators.curation import DEFAULT_RULES, CurationRules, rejected_rows
from shelflake.schemas import DAY_COLUMNS, RAW_FIELDS
from shelflake.sources import catalog, compaction, curated_zone, raw_table
from shelflake.sources.layout import partitioned_writer
from shelflake.sources.raw_zone import read_lines
from shelflake.sources.snapshots import KeyedTable, write_version
from shelflake.sources.storage import Folder

_DAY_PARTITION_FORMAT = "year=%Y/month=%m/day=%d"


def compact_curated(
    spark: SparkSession,
    zone: str,
    target_file_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the curated zone's small files, and return totals and file counts per rating band."""

    def count_files_per_band() -> Column:
        usage = curated_zone.get_usage_by_band(spark, zone)
        counts = lit(
            [usage[band].files if band in usage else 0 for band in RATING_BANDS]
        )
        return map_from_arrays(lit(list(RATING_BANDS)), counts)[
            col("rating_band")
        ].cast("long")

    compaction.finish_compaction(spark, zone)
    files_before = count_files_per_band()
    compaction.compact(spark, zone, target_file_bytes)
    return (
        curated_zone.read_curated(spark, zone)
        .groupBy("rating_band")
        .agg(
            count("*").alias("row_count"),
            count_distinct("detail_url").alias("listings"),
            total_price(col("price_gbp")).alias("total_price_gbp"),
        )
        .withColumns(
            {"files_before": files_before, "files_after": count_files_per_band()}
        )
    )


def expire_raw_partitions(
    spark: SparkSession,
    zone: str,
    database: str,
    retention_days: int = RAW_RETENTION_DAYS,
) -> list[str]:
    """Expire raw partitions that are at least ``retention_days`` older than the latest one.

    The partitions are dropped from the catalog, and their folders are moved to the zone's
    ``_expired`` folder for its owner to delete. Folders without a valid date are skipped. Returns
    the expired folders.
    """
    raw_table.register_lines_table(spark, zone, database, catalog.RAW_TABLE)
    storage, day_by_folder = Folder(spark, zone), {}
    for folder in storage.subfolders(depth=len(DAY_COLUMNS)):
        with suppress(ValueError):
            day = datetime.strptime(folder, _DAY_PARTITION_FORMAT)
            if f"{day:{_DAY_PARTITION_FORMAT}}" == folder:
                day_by_folder[folder] = day
    latest_day = max(day_by_folder.values(), default=None)
    expired = sorted(
        name
        for name, day in day_by_folder.items()
        if latest_day - day >= timedelta(retention_days)
    )

    partitions = [
        dict(part.split("=") for part in folder.split("/")) for folder in expired
    ]
    catalog.drop_partitions(
        spark, database, raw_table.get_lines_table_name(catalog.RAW_TABLE), partitions
    )
    archive_path = f"{storage.path}/_expired/{uuid4().hex}"
    for folder in expired:
        storage.move(folder, f"{archive_path}/{folder}")
    return expired


def open_price_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the current prices table. Only a strictly later ``last_seen`` replaces a stored row."""
    precedence = [listings.descending_time_key("last_seen"), write_version()]
    return KeyedTable(spark, path, ["detail_url"], precedence)


def upsert_prices(table: KeyedTable, raw_df: DataFrame) -> DataFrame:
    """Upsert raw records into the price table, and return it with each listing's ``action``.

    ``table`` comes from :func:`open_price_table`. Only listings in the batch are written, and late
    or replayed batches are safe. The commit is atomic, so an interrupted upsert leaves the previous
    prices readable.
    """
    batch_df = listings.current_prices(raw_df)
    existing_df = table.read() if table.exists() else batch_df.limit(0)
    table.upsert(batch_df)
    return listings.merge_actions(existing_df, table.read())


def store_daily_sketches(raw_df: DataFrame, path: str) -> DataFrame:
    """Append listing sketches per shop and day, and return all stored sketches.

    Sketches ignore duplicates, so storing the same records twice does not change the estimates.
    """
    sketches_df = sketches.daily_listing_sketches(raw_df)
    sketches_df.write.mode("append").parquet(path)
    return raw_df.sparkSession.read.schema(sketches_df.schema).parquet(path)


def quarantine_rejected(
    raw_df: DataFrame, path: str, rules: CurationRules = DEFAULT_RULES
) -> DataFrame:
    """Append the records that curation rejects, with reasons, and return all quarantined rows."""
    rejected_df = rejected_rows(raw_df, rules)
    partitioned_writer(rejected_df, ["reason"]).parquet(path)
    return raw_df.sparkSession.read.schema(rejected_df.schema).parquet(path)


def scan_raw_zone(spark: SparkSession, zone: str, quarantine_path: str) -> DataFrame:
    """Read the raw zone with the declared schema, copying corrupt lines to ``quarantine_path``."""
    lines_df = read_lines(spark, zone)
    partitioned_writer(records.find_corrupt_lines(lines_df), DAY_COLUMNS).text(
        quarantine_path
    )
    return records.parse_records(lines_df).select(*RAW_FIELDS, *DAY_COLUMNS)
