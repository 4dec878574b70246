"""Crawl runs and their responses: run outcomes, valid page selection and fetch metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
)

from shelflake.functions.times import MICROS_PER_SECOND, MINUTE, time_bucket
from shelflake.operators.sequences import Ordering, lag_value
from shelflake.operators.skew import join_summary, prefilter_by_keys

# Defaults for options that a run leaves unset.
DEFAULT_MAX_PAGES = 5
DEFAULT_DELAY_S = 1.0

# HTTP status codes.
HTTP_OK = 200
HTTP_NOT_FOUND = 404

# A request's key columns. Rows with the same key are duplicates.
REQUEST_KEYS = ["run_id", "page"]


def stops_crawl(status: Column) -> Column:
    """Return whether a request got no response or an HTTP error. Never null."""
    return status.isNull() | status.between(400, 599)


def is_failure(status: Column) -> Column:
    """Return whether a request fails its run; a 404 only marks the end of the catalogue."""
    return stops_crawl(status) & ~status.eqNullSafe(HTTP_NOT_FOUND)


def page_limit() -> Column:
    """Return the highest page number that a run may request."""
    return coalesce("max_pages", lit(DEFAULT_MAX_PAGES))


def requests(pages: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per request, with ``columns``. Each task deduplicates before the shuffle."""
    return pages.select(*REQUEST_KEYS, *columns).dropDuplicates(REQUEST_KEYS)


def runs_with_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the runs that have at least one response in ``pages``."""
    return runs.join(pages.select("run_id").distinct(), "run_id", "left_semi")


def run_outcomes(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``outcome``, ``stop_page``, ``stop_status`` and ``last_kept_page`` to ``runs``.

    A run's first error determines its outcome: a 404 ends the catalogue and any other error fails
    the run. Only the status of error responses is read, never the HTML.
    """
    first_errors = (
        pages.filter(stops_crawl(col("status")) & (col("page") >= 1))
        .groupBy("run_id")
        .agg(
            F.min("page").alias("error_page"),
            min_by("status", "page").alias("error_status"),
        )
    )
    is_stopped = col("error_page") <= page_limit()
    reached_end = is_stopped & (col("error_status") == HTTP_NOT_FOUND)
    outcome_cols = {
        "outcome": when(reached_end, "end_of_catalogue")
        .when(is_stopped, "failed")
        .otherwise("no_stop"),
        "stop_page": when(is_stopped, col("error_page")),
        "stop_status": when(is_stopped, col("error_status")),
        "last_kept_page": (
            when(reached_end, col("error_page") - 1)
            .when(is_stopped, 0)
            .otherwise(page_limit())
        ),
    }
    outcomes = runs.join(first_errors, "run_id", "left").withColumns(outcome_cols)
    return outcomes.select(*runs.columns, *outcome_cols)


def failed_runs(outcomes: DataFrame) -> DataFrame:
    """Return the failed runs in :func:`run_outcomes`, with the failing ``page`` and ``reason``."""
    reason = coalesce(concat(lit("status_"), "stop_status"), lit("no_response"))
    failed = outcomes.filter(col("outcome") == "failed")
    return failed.select(
        "run_id", col("stop_page").alias("page"), reason.alias("reason")
    )


def requests_in_range(pages: DataFrame, runs: DataFrame, *keep: str) -> DataFrame:
    """Return the requests of known runs that are within the run's page limit.

    The result omits the HTML and includes the run's ``max_pages`` and the ``keep`` columns.
    """
    responses = requests(pages, "status", "fetched_at")
    joined = responses.join(runs.select("run_id", "max_pages", *keep), "run_id")
    return joined.filter(col("page").between(1, page_limit()))


def completed_runs(responses: DataFrame) -> DataFrame:
    """Return the runs with no missing pages up to their first error or their page limit.

    ``responses`` holds each row of :func:`requests_in_range` once, so a run has no gaps if and only
    if its page count up to ``last_page`` equals ``last_page``.
    """
    page = col("page")
    last_page = col("last_page")
    last_status = col("last_status")
    last_pages = (
        responses.filter(stops_crawl(col("status")) | (page == page_limit()))
        .groupBy("run_id")
        .agg(
            F.min(page).alias("last_page"), min_by("status", page).alias("last_status")
        )
    )
    outcome = (
        when(last_status == HTTP_NOT_FOUND, "end_of_catalogue")
        .when(is_failure(last_status), "failed")
        .otherwise("limit_reached")
    )
    return (
        join_summary(responses, last_pages, ["run_id"])
        .filter(page <= last_page)
        .groupBy("run_id", outcome.alias("outcome"), last_page)
        .agg(F.max("fetched_at").alias("finished_at"), count("*").alias("pages"))
        .filter(col("pages") == last_page)
        .drop("pages")
    )


def _is_valid_page() -> Column:
    return col("page").between(1, col("last_kept_page"))


def page_ranges(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the outcome, stop page, and kept and ignored page counts of each run with pages."""
    return (
        join_summary(requests(pages), run_outcomes(pages, runs), ["run_id"])
        .groupBy("run_id", "outcome", "stop_page", "stop_status")
        .agg(
            count_if(_is_valid_page()).alias("pages_kept"),
            count_if(~_is_valid_page()).alias("pages_ignored"),
        )
    )


def select_valid_pages(
    pages: DataFrame, outcomes: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Return the distinct pages valid per :func:`run_outcomes`, with ``base_url`` and ``ended_at``.

    ``only`` restricts the result to the given requests. Error responses and runs with no valid
    pages are filtered out at the scan, before any HTML is shuffled.
    """
    candidates = (
        pages if only is None else only.withColumn("page", col("page").cast("int"))
    )
    valid_requests = join_summary(
        candidates.select(*REQUEST_KEYS), outcomes, ["run_id"]
    ).filter(_is_valid_page())
    successful_pages = pages.filter(~stops_crawl(col("status")) & (col("page") >= 1))
    successful_pages = prefilter_by_keys(
        successful_pages, outcomes.filter(col("last_kept_page") >= 1), "run_id"
    )
    return with_html(requests(valid_requests, "base_url", "ended_at"), successful_pages)


def with_html(chosen: DataFrame, pages: DataFrame) -> DataFrame:
    """Join ``html`` and ``fetched_at`` onto the ``chosen`` requests and deduplicate.

    Requests are selected on narrow columns. The HTML is shuffled once, by run and page, so even one
    huge run is spread over all tasks, and only the selected pages are sorted for deduplication.
    HTML compresses so well that Spark would underestimate its size and broadcast it; the join hint
    prevents that.
    """
    bodies = pages.select(*REQUEST_KEYS, "html", "fetched_at")
    return bodies.join(chosen.hint("shuffle_hash"), REQUEST_KEYS).dropDuplicates(
        REQUEST_KEYS
    )


def fetch_health(pages: DataFrame, runs: DataFrame, shops: DataFrame) -> DataFrame:
    """Count requests, failures and crawl delay violations per shop.

    A self-join on page number finds each request's predecessor, so no task holds an entire run.
    """
    fetches = requests(pages, "status", unix_micros("fetched_at").alias("micros"))
    predecessors = fetches.select(
        "run_id",
        (col("page").cast("long") + 1).alias("page"),
        col("micros").alias("before"),
    )
    joined = fetches.join(predecessors, REQUEST_KEYS, "left").join(runs, "run_id")

    status = col("status")
    gap_micros = col("micros") - col("before")
    count_conditions = {
        "requests": lit(True),
        "not_found": status == HTTP_NOT_FOUND,
        "errors": is_failure(status) & status.isNotNull(),
        "no_response": status.isNull(),
        "too_soon": gap_micros / MICROS_PER_SECOND
        < coalesce("delay_s", lit(DEFAULT_DELAY_S)),
    }
    shop_metrics = joined.groupBy("shop_id").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        (avg(gap_micros) / MICROS_PER_SECOND).alias("mean_gap_s"),
    )
    return shops.join(shop_metrics, "shop_id", "left").fillna(0, list(count_conditions))


def changed_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Label each fetch ``first``, ``same`` or ``changed`` relative to its page's previous fetch.

    Pages are compared by their SHA-256 digest, computed at the scan, so no HTML is shuffled.
    """
    successful_pages = pages.filter(
        (col("status") == HTTP_OK) & col("html").isNotNull()
    )
    digest = unhex(sha2("html", 256)).alias("digest")
    catalogues = runs.select("run_id", "base_url")
    fetches = requests(successful_pages, "fetched_at", digest).join(
        catalogues, "run_id"
    )

    def detect_changes(df: DataFrame, ordering: Ordering) -> DataFrame:
        page_ordering = Ordering(
            (*ordering.keys, "page"), ordering.order, ordering.stretch
        )
        state = (
            when(col("previous").isNull(), "first")
            .when(col("previous.digest") == col("digest"), "same")
            .otherwise("changed")
        )
        return page_ordering.annotate(
            df, previous=lag_value(struct("run_id", "digest"))
        ).select(
            *REQUEST_KEYS,
            col("previous.run_id").alias("previous_run_id"),
            state.alias("state"),
        )

    minute_bucket = time_bucket(col("fetched_at"), MINUTE)
    return Ordering(("base_url",), ("fetched_at", "run_id"), minute_bucket).apply(
        fetches, detect_changes, runs
    )


def catalogue_run_ordering() -> Ordering:
    """Return an ordering of each catalogue's runs by start time."""
    return Ordering(
        ("base_url",), ("started_at", "run_id"), time_bucket(col("started_at"), MINUTE)
    )
