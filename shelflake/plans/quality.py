"""Data quality queries on the raw table."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.jobs.curate import curate_passed_runs
from shelflake.jobs.upkeep import quarantine_rejected
from shelflake.operators import listings, quality
from shelflake.plans.curation import AUDIT_COUNTS
from shelflake.plans.shared_sql import (
    FINITE_PRICED,
    HAS_LISTING_URL,
    PRICED,
    RAW_COLUMNS,
    build_timestamped_sql,
)
from shelflake.plans.workspace import raw_books
from shelflake.schemas import RAW_FIELDS
from shelflake.sources.scratch import scratch_folder
from shelflake.sources.tables import read_table


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings, placeholders and distinct values for each raw field."""
    return quality.quality_profile(raw_books(spark, data_dir))


_PLACEHOLDER_CONDITIONS = {
    "title": "title = 'Unknown'",
    "price_raw": "price_raw = '£0.00'",
    "rating": "rating = 0",
    "availability": "availability = 'Unknown'",
    "detail_url": "detail_url LIKE '%/'",
}
QUALITY_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{field_name}' AS column_name, count(*) AS total_rows, count(*) - count({field_name}) AS null_rows,
       count(*) FILTER ({field_name}::VARCHAR = '') AS empty_rows,
       count(*) FILTER ({_PLACEHOLDER_CONDITIONS.get(field_name, "false")}) AS default_rows,
       count(DISTINCT {field_name}) AS distinct_values
FROM raw_books""" for field_name in RAW_FIELDS)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the records dropped by curation, with their rejection reasons."""
    raw_df = raw_books(spark, data_dir).select("run_id", *RAW_FIELDS)
    return quarantine_rejected(raw_df, scratch_folder(spark, "quarantine"))


REJECTED_ROWS_SQL = f"""
SELECT run_id, {RAW_COLUMNS},
       CASE WHEN coalesce(digits, '') = '' THEN 'missing' WHEN price_gbp IS NULL THEN 'unreadable'
            WHEN price_gbp = 0 THEN 'zero' ELSE 'negative' END AS reason
FROM {PRICED} WHERE (price_gbp > 0) IS NOT TRUE"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw partition's records by the lag in days from scrape to ingestion."""
    return quality.late_arrivals(raw_books(spark, data_dir))


LATE_ARRIVALS_SQL = rf"""
SELECT year, month, day,
       (try_cast(regexp_extract(concat_ws('-', year, month, day), '^\d{{4}}-\d\d-\d\d$') AS DATE)
        - seen_at::DATE)::INT AS lag_days,
       count(*) AS records, count(DISTINCT run_id) AS runs
FROM {build_timestamped_sql("raw_books")} GROUP BY ALL"""


def price_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract currency and amount from price strings, including those that curation misparses."""
    return quality.price_recovery(raw_books(spark, data_dir))


PRICE_RECOVERY_SQL = r"""
SELECT price_raw, records,
       CASE WHEN regexp_matches(price_raw, '£|GBP') THEN 'GBP' WHEN price_raw LIKE '%€%' THEN 'EUR'
            WHEN price_raw LIKE '%$%' THEN 'USD' END AS currency,
       CASE WHEN len(found) = 1 AND price_raw NOT LIKE '%-%' THEN try_cast(
            replace(found[1], ',', if(regexp_full_match(found[1], '\d+,\d\d'), '.', '')) AS DOUBLE)
       END AS amount
FROM (SELECT price_raw, regexp_extract_all(price_raw, '\d[\d,.]*\d|\d') AS found,
             count(*) AS records
      FROM raw_books WHERE price_raw IS NOT NULL GROUP BY 1)"""


def availability_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and in-stock records by shop and normalised availability text."""
    return quality.availability_breakdown(raw_books(spark, data_dir))


AVAILABILITY_BREAKDOWN_SQL = rf"""
SELECT shop_id,
       trim(regexp_replace(regexp_replace(lower(availability), '\d+', '#', 'g'),
                           '[\pZ\t-\r\x85]+', ' ', 'g'), ' ') AS wording,
       count(*) AS records, count(*) FILTER (in_stock) AS flagged_in_stock,
       count(*) / sum(count(*)) OVER (PARTITION BY shop_id) AS share
FROM {PRICED} GROUP BY 1, 2"""


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records by listing and run, and count the copies of each."""
    return listings.dedupe_records(raw_books(spark, data_dir))


DEDUPE_RECORDS_SQL = f"""
SELECT run_id, {RAW_COLUMNS}, count(*) OVER (PARTITION BY run_id, detail_url) AS copies
FROM {build_timestamped_sql("raw_books")} WHERE {HAS_LISTING_URL}
QUALIFY 1 = row_number() OVER (
    PARTITION BY run_id, detail_url
    ORDER BY seen_at, page, price_raw, title, rating, availability, scraped_at)
UNION ALL SELECT run_id, {RAW_COLUMNS}, 1 FROM raw_books WHERE ({HAS_LISTING_URL}) IS NOT TRUE"""


def run_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish runs that pass volume and price checks, quarantine the rest, and return verdicts."""
    lake_dir = scratch_folder(spark, "lake")
    runs_df = read_table(spark, data_dir, "crawl_runs")
    return curate_passed_runs(
        raw_books(spark, data_dir), runs_df, f"{lake_dir}/curated", f"{lake_dir}/held"
    )


RUN_QUALITY_GATE_SQL = f"""
SELECT run_id, raw_rows, dropped_rows,
       if(base_url IS NULL, NULL, median(raw_rows) OVER earlier) AS usual_rows,
       CASE WHEN 5 * dropped_rows > raw_rows THEN 'bad_prices'
            WHEN 2 * raw_rows < usual_rows THEN 'too_small' ELSE 'passed' END AS verdict
FROM (SELECT run_id, {AUDIT_COUNTS} FROM {PRICED} GROUP BY 1) LEFT JOIN crawl_runs USING (run_id)
WINDOW earlier AS (
    PARTITION BY base_url ORDER BY started_at, run_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely price errors: over five times or under one fifth of the listing's median."""
    return quality.price_outliers(raw_books(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
SELECT run_id, detail_url, scraped_at, price_raw, price_gbp, usual / 100 AS median_price,
       if(pence > usual, 'high', 'low') AS direction
FROM (SELECT *, median(pence) OVER listing AS usual, count(*) OVER listing AS n
      FROM {FINITE_PRICED} WHERE {HAS_LISTING_URL} WINDOW listing AS (PARTITION BY detail_url))
WHERE n >= 3 AND (pence > 5 * usual OR 5 * pence < usual)"""
