"""The end-to-end pipeline from fetched pages to a report, as one restartable application."""

import logging

from pyspark.sql import DataFrame

from shelflake.jobs.curate import curate_new_files
from shelflake.jobs.discover import discover_curated, discover_raw
from shelflake.jobs.ingest import ingest
from shelflake.operators.crawls import REQUEST_KEYS
from shelflake.operators.curation import DEFAULT_RULES, CurationRules
from shelflake.operators.reports import price_by_rating
from shelflake.sources.bookmarks import Bookmark
from shelflake.sources.catalog import (
    CURATED_TABLE,
    DATABASE,
    RAW_TABLE,
    read_catalog_table,
)
from shelflake.sources.curated_zone import CURATED_PREFIX
from shelflake.sources.raw_zone import RAW_PREFIX
from shelflake.sources.storage import join_path

log = logging.getLogger(__name__)


def run_workflow(
    pages: DataFrame,
    runs: DataFrame,
    lake: str,
    database: str = DATABASE,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Run ingest, raw discovery, curation and curated discovery, and return prices by rating.

    Stages run sequentially. Ingest bookmarks the pages it has processed and curation checkpoints
    the files it has read, so a rerun after a failure or with more pages loads only what is still
    missing. If a late-arriving page fails its run, the run is reported and writes no further
    records, but its earlier records are not rolled back.
    """
    spark = pages.sparkSession
    raw_path = join_path(lake, RAW_PREFIX)
    curated_path = join_path(lake, CURATED_PREFIX)

    def ingest_requests(requests_df: DataFrame, load_id: str) -> None:
        affected_runs_df = runs.join(
            requests_df.select("run_id").distinct(), "run_id", "left_semi"
        )
        ingest(pages, affected_runs_df, lake, load_id=load_id, only=requests_df)

    page_bookmark = Bookmark(spark, join_path(lake, "progress/pages"), *REQUEST_KEYS)
    page_bookmark.load_pending(pages.join(runs, "run_id", "left_semi"), ingest_requests)
    discover_raw(spark, raw_path, database)
    log.info(
        "curation: %s",
        curate_new_files(spark, database, RAW_TABLE, curated_path, rules=rules),
    )
    discover_curated(spark, curated_path, database)
    return price_by_rating(read_catalog_table(spark, database, CURATED_TABLE))
