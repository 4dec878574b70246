"""Queries that run the curation jobs on a scratch data lake and report on the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelflake.functions.prices import PRICE_STRIP_CHARS, total_price
from shelflake.jobs import curate as jobs
from shelflake.jobs.discover import discover_curated
from shelflake.jobs.workflow import run_workflow
from shelflake.operators import curation
from shelflake.operators.relational import union_batches
from shelflake.plans.shared_sql import CURATED, FILE_RECORDS, PRICED, build_priced_sql
from shelflake.plans.workspace import (
    curated_books,
    read_pages_and_runs,
    raw_books,
    create_scratch_database,
)
from shelflake.schemas import DAY_COLUMNS
from shelflake.sources import curated_zone
from shelflake.sources.bookmarks import Bookmark
from shelflake.sources.catalog import CURATED_TABLE, RAW_TABLE, read_catalog_table
from shelflake.sources.raw_zone import restore_empty_partition_values
from shelflake.sources.scratch import scratch_folder
from shelflake.sources.tables import read_table, register_input_table

AUDIT_COUNTS = """count(*) AS raw_rows, count(*) FILTER (price_gbp > 0) AS clean_rows,
    raw_rows - clean_rows AS dropped_rows"""
_TOTAL_PRICE = "if(isfinite(max(price_gbp)), sum(pence) / 100, max(price_gbp))"


def curate_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw catalog table into Parquet and read the output back."""
    database = create_scratch_database(spark)
    lake_dir = scratch_folder(spark, "lake")
    register_input_table(spark, data_dir, RAW_TABLE, database)
    report = jobs.curate_table(
        spark, "curate_catalogue", database, RAW_TABLE, lake_dir, whole=True
    )
    return curated_zone.read_curated(spark, report.zone)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that curation reads, keeps and drops."""
    return curation.cleaning_audit(raw_books(spark, data_dir))


CLEANING_AUDIT_SQL = f"SELECT {AUDIT_COUNTS} FROM {PRICED}"


def resume_from_bookmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate uncommitted files, advance the bookmark, and return the files processed."""
    lake_dir = scratch_folder(spark, "lake")
    bookmark = Bookmark(spark, f"{lake_dir}/bookmark", "file_id")
    bookmark.adopt(read_table(spark, data_dir, "job_bookmarks"))
    files = read_table(spark, data_dir, "raw_files")
    return jobs.curate_pending(files, bookmark, f"{lake_dir}/curated")


RESUME_FROM_BOOKMARK_SQL = f"""
SELECT file_id, coalesce(attempts, 0) AS stopped_attempts,
       coalesce(raw_rows, 0) AS raw_rows, coalesce(clean_rows, 0) AS clean_rows
FROM raw_files
LEFT JOIN (SELECT file_id, count(DISTINCT attempt_id) AS attempts, max(committed_at) AS committed
           FROM job_bookmarks GROUP BY 1) USING (file_id)
LEFT JOIN (SELECT file_id, {AUDIT_COUNTS}
           FROM {build_priced_sql(FILE_RECORDS)} GROUP BY 1) USING (file_id)
WHERE committed IS NULL"""


def discover_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the high rating band, then the rest, and return statistics per partition.

    Partition discovery runs after each batch.
    """
    database = create_scratch_database(spark)
    curated_dir = scratch_folder(spark, "curated")
    curated_df = curated_books(spark, data_dir)
    is_high_band = col("rating_band") == "high"
    for batch_df in (curated_df.filter(is_high_band), curated_df.filter(~is_high_band)):
        curated_zone.append_curated(batch_df, curated_dir)
        discover_curated(spark, curated_dir, database)
    return (
        read_catalog_table(spark, database, CURATED_TABLE)
        .groupBy("rating_band")
        .agg(
            count("*").alias("row_count"),
            count("rating").alias("rated_rows"),
            F.min("price_gbp").alias("min_price_gbp"),
            F.max("price_gbp").alias("max_price_gbp"),
        )
    )


DISCOVER_CURATED_TABLE_SQL = f"""
SELECT rating_band, count(*) AS row_count, count(rating) AS rated_rows,
       min(price_gbp) AS min_price_gbp, max(price_gbp) AS max_price_gbp
FROM {CURATED} GROUP BY 1"""


def pages_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end workflow on an empty lake, from fetched pages to prices by rating."""
    lake_dir = scratch_folder(spark, "lake")
    return run_workflow(
        *read_pages_and_runs(spark, data_dir), lake_dir, create_scratch_database(spark)
    )


def backfill_upload_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill January 2025, now parsing ``Â£9.99`` as 9.99, and count the rows per day."""
    raw_df = raw_books(spark, data_dir)
    table = jobs.open_dated_table(spark, scratch_folder(spark, "curated"))
    table.overwrite(curation.curate(raw_df, keep=DAY_COLUMNS))
    before_df = table.read()
    corrected_rules = curation.CurationRules(price_noise=PRICE_STRIP_CHARS + "Â")
    jobs.backfill(raw_df, table, "2025-01", "2025-01", corrected_rules)

    combined_df = union_batches(
        raw_df.select(*DAY_COLUMNS),
        before_df.select(*DAY_COLUMNS, lit(True).alias("was_stored")),
        table.read().select(*DAY_COLUMNS, "price_gbp"),
    )
    return (
        restore_empty_partition_values(combined_df)
        .groupBy(*DAY_COLUMNS)
        .agg(
            count("was_stored").alias("rows_before"),
            count("price_gbp").alias("rows_after"),
            total_price(col("price_gbp")).alias("total_price_gbp"),
        )
    )


_CORRECTED_ROWS = build_priced_sql("""(
    SELECT * REPLACE (
        if(year = '2025' AND month = '01', replace(price_raw, 'Â', ''), price_raw) AS price_raw)
    FROM raw_books)""")
BACKFILL_UPLOAD_DAYS_SQL = f"""
SELECT year, month, day, rows_before, coalesce(rows_after, 0) AS rows_after, total_price_gbp
FROM (SELECT year, month, day, count(*) FILTER (price_gbp > 0) AS rows_before
      FROM {PRICED} GROUP BY ALL)
LEFT JOIN (SELECT year, month, day, count(*) AS rows_after, {_TOTAL_PRICE} AS total_price_gbp
           FROM {_CORRECTED_ROWS} WHERE price_gbp > 0 GROUP BY ALL) USING (year, month, day)"""
