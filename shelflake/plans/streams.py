"""Queries that replay a full table through a streaming job and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelflake.operators.crawls import REQUEST_KEYS
from shelflake.plans.curation import AUDIT_COUNTS
from shelflake.plans.listings import CURRENT_LISTINGS_SQL
from shelflake.plans.reports import BAND_SUMMARY_SQL
from shelflake.plans.shared_sql import (
    FILE_RECORDS,
    LAGGED_PRICES,
    PRICED,
    RAW_COLUMNS,
    REQUESTS,
    build_timestamped_sql,
)
from shelflake.plans.workspace import read_pages_and_runs, raw_books
from shelflake.sources.scratch import scratch_folder
from shelflake.sources.tables import read_table
from shelflake.streaming import crawls, curation, listings, monitors
from shelflake.streaming.replay import replay_table, replay_uploads
from shelflake.streaming.runner import StreamingJob

_OBSERVATION_COLUMNS = ("detail_url", "scraped_at", "price_raw")


def _replay_records(data_dir: str, job: StreamingJob, *columns: str) -> DataFrame:
    """Replay the raw table by crawl run, selecting only the columns that the job reads."""
    return replay_table(
        raw_books(job.spark, data_dir).select("run_id", *columns), ["run_id"], job
    )


def incremental_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table over several incremental runs, loading each raw file exactly once."""
    job = curation.LineCuration(spark, scratch_folder(spark, "curated"))
    return replay_uploads(read_table(spark, data_dir, "raw_files"), job)


def stream_pages_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and curate books page by page, without waiting for the crawl run to finish."""
    pages, runs = read_pages_and_runs(spark, data_dir)
    job = curation.PageCuration(spark, scratch_folder(spark, "curated"), runs)
    return replay_table(pages, REQUEST_KEYS, job).select(
        "run_id",
        col("source_page").alias("page"),
        "position",
        "title",
        "detail_url",
        "rating",
        "price_gbp",
        "in_stock",
        "price_category",
        "rating_band",
    )


def stream_dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records, including those from files re-uploaded much later."""
    job = curation.RecordDeduplication(spark, scratch_folder(spark, "records"))
    return replay_uploads(read_table(spark, data_dir, "raw_files"), job)


STREAM_DEDUPE_RECORDS_SQL = f"SELECT DISTINCT {RAW_COLUMNS} FROM {FILE_RECORDS}"


def stream_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating band report published after the final micro-batch."""
    job = monitors.BandSummary(spark, scratch_folder(spark, "band-summary"))
    return _replay_records(data_dir, job, "price_raw", "rating", "availability")


STREAM_BAND_SUMMARY_SQL = BAND_SUMMARY_SQL


def stream_hourly_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records read, kept and dropped per shop and scrape hour, including late records."""
    job = monitors.HourlyAudit(spark, scratch_folder(spark, "hourly-audit"))
    return _replay_records(data_dir, job, "shop_id", "price_raw", "scraped_at")


STREAM_HOURLY_AUDIT_SQL = f"""
SELECT shop_id, date_trunc('hour', seen_at) AS window_start, {AUDIT_COUNTS}
FROM {build_timestamped_sql(PRICED)} WHERE seen_at IS NOT NULL GROUP BY 1, 2"""


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each listing, handling out-of-order records."""
    job = listings.CurrentListings(spark, scratch_folder(spark, "listings"))
    return _replay_records(
        data_dir, job, *_OBSERVATION_COLUMNS, "title", "rating", "availability"
    )


STREAM_CURRENT_LISTINGS_SQL = f"""
SELECT * EXCLUDE (first_seen, sightings) FROM ({CURRENT_LISTINGS_SQL})"""


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final set of alerts for price drops of 20% or more."""
    job = listings.PriceAlerts(spark, scratch_folder(spark, "price-drops"))
    return _replay_records(data_dir, job, *_OBSERVATION_COLUMNS)


STREAM_PRICE_DROPS_SQL = f"""
SELECT detail_url, seen_at, previous_price, price_gbp FROM {LAGGED_PRICES}
WHERE 5 * round(100 * price_gbp) <= 4 * round(100 * previous_price)"""


def stream_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a completion event for each crawl run known to have finished or failed."""
    pages, runs = read_pages_and_runs(spark, data_dir)
    job = crawls.RunCompletionEvents(
        spark, scratch_folder(spark, "announcements"), runs
    )
    return replay_table(pages.drop("html"), REQUEST_KEYS, job)


STREAM_RUN_COMPLETION_SQL = f"""
WITH looked AS (
    SELECT *, coalesce(min(page) FILTER (stops) OVER (PARTITION BY run_id), max_pages, 5)
              AS last_page
    FROM {REQUESTS} JOIN crawl_runs USING (run_id) WHERE page BETWEEN 1 AND coalesce(max_pages, 5))
SELECT run_id,
       CASE WHEN bool_or(status = 404) THEN 'end_of_catalogue' WHEN bool_or(stops) THEN 'failed'
            ELSE 'limit_reached' END AS outcome,
       last_page, max(fetched_at) AS finished_at
FROM looked WHERE page <= last_page GROUP BY run_id, last_page HAVING count(*) = last_page"""


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each shop's requests across crawl runs to show the load on its site."""
    pages, runs = read_pages_and_runs(spark, data_dir)
    job = crawls.CrawlSessions(spark, scratch_folder(spark, "sessions"), runs)
    return replay_table(pages.drop("html"), REQUEST_KEYS, job)


STREAM_CRAWL_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY shop_id ORDER BY fetched_at)
              > INTERVAL 10 MINUTES AS is_break
    FROM {REQUESTS} JOIN crawl_runs USING (run_id)),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY shop_id ORDER BY fetched_at) AS burst
    FROM marked)
SELECT shop_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS requests,
       count(*) FILTER (stops AND status IS DISTINCT FROM 404) AS failures
FROM numbered GROUP BY shop_id, burst"""
