"""Reconciliation of crawls and uploads: pipeline progress, refetch plans and expiring data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    format_string,
    lit,
    max_by,
    sha2,
    struct,
    when,
    zeroifnull,
)

from shelflake.functions.times import utc_date
from shelflake.operators.crawls import requests, run_outcomes, runs_with_pages
from shelflake.operators.relational import union_batches

# Catalogue page URL, formatted with the base URL and the page number.
PAGE_URL_TEMPLATE = "%s/page-%d.html"

# Default retention period for raw files in storage.
RAW_RETENTION_DAYS = 30

# Retryable client errors: Request Timeout and Too Many Requests.
_TRANSIENT_CLIENT_ERRORS = (408, 429)


def reconcile_runs(
    runs: DataFrame, pages: DataFrame, files: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return the pipeline state and the page, file and row counts of each run in any input.

    Each input is reduced to partial counts; one aggregation over their union replaces three joins.
    """
    file_counts = files.groupBy("run_id", sha2("body", 256)).agg(
        count("*").alias("files")
    )
    partial_counts = union_batches(
        runs.select("run_id", "dry_run"),
        requests(pages).select("run_id", lit(1).alias("pages")),
        file_counts.select(
            "run_id", "files", (col("files") - 1).alias("repeated_files")
        ),
        raw.select("run_id", lit(1).alias("table_rows")),
    )
    count_cols = ["pages", "files", "repeated_files", "table_rows"]
    state = (
        when(col("dry_run").isNull(), "unknown_run")
        .when(col("dry_run"), "dry_run")
        .when(col("table_rows") > 0, "in_table")
        .when(col("files") > 0, "landed")
        .when(col("pages") > 0, "fetched")
        .otherwise("no_data")
    )
    sums = [zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    totals = partial_counts.groupBy("run_id").agg(
        F.max("dry_run").alias("dry_run"), *sums
    )
    return totals.select("run_id", state.alias("state"), *count_cols)


def refetch_plan(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the catalogues that are stale because their latest crawl failed, ignoring dry runs.

    Each row includes the ``page_url`` that failed. ``is_transient`` indicates that a retry may
    succeed, as after a timeout, a rate limit or a server error.
    """
    non_dry_runs = runs_with_pages(pages, runs.filter(~col("dry_run")))
    result = struct("run_id", "outcome", "stop_page", "stop_status")
    status = col("stop_status")
    is_transient = (
        status.isNull() | status.isin(*_TRANSIENT_CLIENT_ERRORS) | (status >= 500)
    )
    return (
        run_outcomes(pages, non_dry_runs)
        .groupBy("base_url")
        .agg(max_by(result, struct("started_at", "run_id")).alias("latest"))
        .select("base_url", "latest.*")
        .filter(col("outcome") == "failed")
        .select(
            "base_url",
            "run_id",
            format_string(PAGE_URL_TEMPLATE, "base_url", "stop_page").alias("page_url"),
            status.alias("status"),
            is_transient.alias("is_transient"),
        )
    )


def expiring_uploads(
    files: DataFrame, bookmarks: DataFrame, retention_days: int = RAW_RETENTION_DAYS
) -> DataFrame:
    """Return the upload dates with files not yet committed by curation, and their expiry dates.

    Records that are still uncurated when their file expires are permanently lost. File bodies are
    not read.
    """
    committed = bookmarks.groupBy("file_id").agg(
        F.max("committed_at").alias("committed_at")
    )
    return (
        files.join(committed, "file_id", "left")
        .groupBy(utc_date(col("uploaded_at")).alias("upload_date"))
        .agg(
            count("*").alias("files"),
            count_if(col("committed_at").isNull()).alias("uncurated_files"),
        )
        .filter(col("uncurated_files") > 0)
        .withColumn("expires_on", date_add("upload_date", retention_days))
    )
