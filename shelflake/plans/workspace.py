"""Input readers, scratch zones and scratch databases for the named queries."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators.curation import curate
from shelflake.sources.catalog import DATABASE, create_database
from shelflake.sources.curated_zone import append_curated
from shelflake.sources.raw_zone import land_uploads
from shelflake.sources.scratch import scratch_folder
from shelflake.sources.tables import read_table


def read_pages_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``fetched_pages`` and ``crawl_runs`` tables."""
    return read_table(spark, data_dir, "fetched_pages"), read_table(
        spark, data_dir, "crawl_runs"
    )


def raw_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``raw_books`` table."""
    return read_table(spark, data_dir, "raw_books")


def curated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive curated rows from the raw table without materializing them."""
    return curate(raw_books(spark, data_dir))


def create_populated_raw_zone(spark: SparkSession, data_dir: str) -> str:
    """Write all uploaded files to a new scratch raw zone and return its path."""
    zone_path = scratch_folder(spark, "raw")
    land_uploads(read_table(spark, data_dir, "raw_files"), zone_path)
    return zone_path


def create_populated_curated_zone(spark: SparkSession, data_dir: str) -> str:
    """Curate the raw table into a new scratch curated zone and return its path."""
    zone_path = scratch_folder(spark, "curated")
    append_curated(curated_books(spark, data_dir), zone_path)
    return zone_path


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database to isolate a query from real lake tables."""
    database = f"{DATABASE}_{uuid4().hex}"
    create_database(spark, database, scratch_folder(spark, "database"))
    return database
