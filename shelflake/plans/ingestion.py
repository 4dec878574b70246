"""Queries that ingest fetched pages into raw records and monitor crawl health."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.functions.markup import Field
from shelflake.jobs.ingest import ingest
from shelflake.operators import accounting, cards, crawls
from shelflake.operators.extraction import extract_records, materialize_extracted
from shelflake.plans.shared_sql import REQUESTS
from shelflake.plans.workspace import read_pages_and_runs, raw_books
from shelflake.sources.scratch import scratch_folder
from shelflake.sources.tables import read_table

ARTICLE_FIELDS = (
    Field("heading", "article > h1"),
    Field("advert", "div.ad"),
    Field("first_link", "li > a", "href"),
    Field("footer", "footer"),
)


def ingest_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records of successful runs, excluding dry runs, as JSON Lines and return them."""
    lake_dir = scratch_folder(spark, "lake")
    return ingest(
        *read_pages_and_runs(spark, data_dir), lake_dir, keep_records=True
    ).records


def ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each dry run's first three records as JSON, with its total record count.

    Nothing is written to the raw zone.
    """
    pages, runs = read_pages_and_runs(spark, data_dir)
    dry_runs = runs.filter("dry_run")
    dry_run_pages = pages.join(dry_runs, "run_id", "left_semi")
    return ingest(dry_run_pages, dry_runs, dry_run=True, keep_records=True).preview()


def page_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's stop page, outcome, and counts of kept and ignored pages."""
    return crawls.page_ranges(*read_pages_and_runs(spark, data_dir))


PAGE_RANGE_SCAN_SQL = f"""
WITH looked AS (
    SELECT *, page BETWEEN 1 AND coalesce(max_pages, 5) AS in_range,
           min(page) FILTER (stops AND in_range) OVER (PARTITION BY run_id) AS stop_page
    FROM {REQUESTS} JOIN crawl_runs USING (run_id)),
runs AS (
    SELECT run_id, stop_page, max(status) FILTER (page = stop_page) AS stop_status, count(*) AS n,
           count(*) FILTER (in_range AND (stop_page IS NULL OR page < stop_page)) AS before_stop
    FROM looked GROUP BY ALL)
SELECT run_id,
       CASE WHEN stop_page IS NULL THEN 'no_stop' WHEN stop_status = 404 THEN 'end_of_catalogue'
            ELSE 'failed' END AS outcome,
       stop_page, stop_status, if(outcome = 'failed', 0, before_stop) AS pages_kept,
       n - pages_kept AS pages_ignored
FROM runs"""


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every product card from the fetched pages, with its raw field values."""
    pages = crawls.requests(read_table(spark, data_dir, "fetched_pages"), "html")
    cards_df = cards.extract_cards(pages).select(
        *cards.CARD_KEY, *cards.EXTRACTED_FIELDS
    )
    return materialize_extracted(cards_df)


def extract_with_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reuse the extractor on another site's pages to get heading, advert, first link and footer."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "html")
    return materialize_extracted(extract_records(pages, "body", ARTICLE_FIELDS))


def records_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards on each page that was fetched without an error."""
    pages = read_table(spark, data_dir, "fetched_pages")
    return materialize_extracted(cards.records_per_page(pages))


def strict_card_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed cards that cause a run to fail strict ingestion."""
    return materialize_extracted(
        cards.find_card_faults(read_table(spark, data_dir, "fetched_pages"))
    )


def strict_ingest_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that would fail strict ingestion, with the failing page and reason."""
    return ingest(
        *read_pages_and_runs(spark, data_dir), dry_run=True, strict=True
    ).failed_runs


def selector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report empty pages and unmatched selectors per shop and day, to detect layout changes."""
    return materialize_extracted(
        cards.selector_coverage(*read_pages_and_runs(spark, data_dir))
    )


def changed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetched page differs from the previous fetch of the same URL."""
    return crawls.changed_pages(*read_pages_and_runs(spark, data_dir))


CHANGED_PAGES_SQL = """
SELECT run_id, page, lag(run_id) OVER fetches AS previous_run_id,
       CASE lag(html) OVER fetches = html WHEN true THEN 'same' WHEN false THEN 'changed'
            ELSE 'first' END AS state
FROM (SELECT DISTINCT * FROM fetched_pages WHERE status = 200 AND html IS NOT NULL)
JOIN crawl_runs USING (run_id)
WINDOW fetches AS (PARTITION BY base_url, page ORDER BY fetched_at, run_id)"""


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests and crawl delay violations per shop."""
    shops = read_table(spark, data_dir, "shops")
    return crawls.fetch_health(*read_pages_and_runs(spark, data_dir), shops)


FETCH_HEALTH_SQL = f"""
WITH timed AS (
    SELECT shop_id, delay_s, r.page, r.status,
           (epoch_us(r.fetched_at) - epoch_us(p.fetched_at)) / 1e6 AS gap
    FROM {REQUESTS} r JOIN crawl_runs USING (run_id)
    LEFT JOIN {REQUESTS} p ON p.run_id = r.run_id AND p.page = r.page - 1)
SELECT shop_id, host, count(page) AS requests, count(*) FILTER (status = 404) AS not_found,
       count(*) FILTER (status BETWEEN 400 AND 599 AND status <> 404) AS errors,
       count(page) FILTER (status IS NULL) AS no_response,
       count(*) FILTER (gap < coalesce(delay_s, 1)) AS too_soon, avg(gap) AS mean_gap_s
FROM shops LEFT JOIN timed USING (shop_id) GROUP BY ALL"""


def reconcile_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pipeline stage each run reached, including empty runs and duplicate uploads."""
    pages, runs = read_pages_and_runs(spark, data_dir)
    files = read_table(spark, data_dir, "raw_files")
    return accounting.reconcile_runs(runs, pages, files, raw_books(spark, data_dir))


RECONCILE_RUNS_SQL = """
SELECT run_id,
       CASE WHEN dry_run IS NULL THEN 'unknown_run' WHEN dry_run THEN 'dry_run'
            WHEN t.n > 0 THEN 'in_table' WHEN f.n > 0 THEN 'landed' WHEN p.n > 0 THEN 'fetched'
            ELSE 'no_data' END AS state,
       coalesce(p.n, 0) AS pages, coalesce(f.n, 0) AS files,
       coalesce(f.n - f.bodies, 0) AS repeated_files, coalesce(t.n, 0) AS table_rows
FROM crawl_runs
FULL JOIN (SELECT run_id, count(DISTINCT page) AS n FROM fetched_pages GROUP BY 1) p USING (run_id)
FULL JOIN (SELECT run_id, count(*) AS n, count(DISTINCT body) AS bodies
           FROM raw_files GROUP BY 1) f USING (run_id)
FULL JOIN (SELECT run_id, count(*) AS n FROM raw_books GROUP BY 1) t USING (run_id)"""


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalogues whose latest crawl failed, the failing page, and whether it is retryable."""
    return accounting.refetch_plan(*read_pages_and_runs(spark, data_dir))


REFETCH_PLAN_SQL = f"""
SELECT base_url, run_id, base_url || '/page-' || stop_page || '.html' AS page_url,
       stop_status AS status, coalesce(status IN (408, 429) OR status >= 500, true) AS is_transient
FROM ({PAGE_RANGE_SCAN_SQL}) JOIN crawl_runs USING (run_id) WHERE NOT dry_run
QUALIFY row_number() OVER (PARTITION BY base_url ORDER BY started_at DESC, run_id DESC) = 1
    AND outcome = 'failed'
"""
