"""Run a streaming job by name on a folder of incoming files."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.schemas import INPUT_SCHEMAS
from shelflake.streaming.crawls import CrawlSessions, RunCompletionEvents
from shelflake.streaming.curation import LineCuration, PageCuration, RecordDeduplication
from shelflake.streaming.listings import CurrentListings, PriceAlerts
from shelflake.streaming.monitors import BandSummary, HourlyAudit
from shelflake.streaming.runner import StreamConfig, stream_lines, stream_parquet

# Jobs grouped by source type: JSON lines, Parquet records or Parquet pages.
LINE_JOBS = {"curate-lines": LineCuration, "dedupe-records": RecordDeduplication}
RECORD_JOBS = {
    "band-summary": BandSummary,
    "hourly-audit": HourlyAudit,
    "current-listings": CurrentListings,
    "price-drops": PriceAlerts,
}
PAGE_JOBS = {
    "curate-pages": PageCuration,
    "run-completion": RunCompletionEvents,
    "crawl-sessions": CrawlSessions,
}
JOB_NAMES = (*LINE_JOBS, *RECORD_JOBS, *PAGE_JOBS)


def catch_up(
    spark: SparkSession,
    job_name: str,
    source_path: str,
    target_path: str,
    checkpoint_path: str,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Run a job on the unprocessed files in ``source_path`` and return its output table.

    Jobs that read pages also require the crawl ``runs``.
    """
    if job_name in LINE_JOBS:
        job = LINE_JOBS[job_name](spark, target_path)
        stream = stream_lines(spark, source_path)
    elif job_name in RECORD_JOBS:
        job = RECORD_JOBS[job_name](spark, target_path)
        stream = stream_parquet(spark, source_path, INPUT_SCHEMAS["raw_books"])
    elif runs is None:
        raise ValueError(f"{job_name} needs the crawl runs")
    else:
        job = PAGE_JOBS[job_name](spark, target_path, runs)
        stream = stream_parquet(spark, source_path, INPUT_SCHEMAS["fetched_pages"])
    job.watch(stream, StreamConfig(checkpoint_path)).awaitTermination()
    return job.read()
