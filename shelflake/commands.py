"""Subcommand handlers. Each handler's docstring is used as its CLI help text."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from shelflake.functions.prices import PRICE_STRIP_CHARS
from shelflake.jobs import curate, discover, ingest, publish, upkeep, workflow
from shelflake.operators import reports
from shelflake.operators.curation import CurationRules
from shelflake.plans.registry import get_queries
from shelflake.plans.workspace import read_pages_and_runs
from shelflake.sources.bookmarks import Bookmark
from shelflake.sources.catalog import CURATED_TABLE, RAW_TABLE, read_catalog_table
from shelflake.sources.curated_zone import CURATED_PREFIX
from shelflake.sources.raw_zone import RAW_PREFIX
from shelflake.sources.snapshots import SnapshotTable
from shelflake.sources.storage import Folder, join_path
from shelflake.sources.tables import read_table
from shelflake.streaming.launch import catch_up


def ingest_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest fetched pages into the raw zone as JSON Lines, and list failed runs."""
    pages, runs = read_pages_and_runs(spark, args.data)
    options = {
        "dry_run": args.dry_run,
        "strict": args.strict,
        "keep_records": args.dry_run,
    }
    report = ingest.ingest(pages, runs, args.target, args.prefix, **options)
    return report.preview() if args.dry_run else report.failed_runs


def discover_lake(spark: SparkSession, args: Namespace) -> None:
    """Register a lake's raw and curated zones in the catalog."""
    discover.discover_raw(
        spark, _resolve_zone_path(spark, args.lake, RAW_PREFIX), args.database
    )
    discover.discover_curated(
        spark, _resolve_zone_path(spark, args.lake, CURATED_PREFIX), args.database
    )


def evolve_schema(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the raw files' schema changes day by day, and list them."""
    raw_path = _resolve_zone_path(spark, args.lake, RAW_PREFIX)
    changes = discover.evolve_raw_schema(spark, raw_path, args.database)
    return changes.orderBy("upload_date", "column_name")


def curate_table(spark: SparkSession, args: Namespace) -> None:
    """Incrementally curate a catalog table's unprocessed files into Parquet."""
    location_args = args.database, args.table, args.target, args.prefix
    options = {"checkpoint": args.checkpoint, "whole": args.all}
    curate.curate_table(
        spark, args.job_name, *location_args, _build_curation_rules(args), **options
    )


def resume_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Curate and list the uploaded files not committed by a previous attempt."""
    bookmark = Bookmark(spark, join_path(args.lake, "progress/uploads"), "file_id")
    bookmark.adopt(read_table(spark, args.data, "job_bookmarks"))
    files = read_table(spark, args.data, "raw_files")
    curated_path = join_path(args.lake, CURATED_PREFIX)
    return curate.curate_pending(
        files, bookmark, curated_path, _build_curation_rules(args)
    )


def gate_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Curate the runs that pass the quality gate, and quarantine and list the rest."""
    raw, runs = (
        read_table(spark, args.data, name) for name in ("raw_books", "crawl_runs")
    )
    curated_path = join_path(args.lake, CURATED_PREFIX)
    quarantine_path = join_path(args.lake, "quarantine/runs")
    bookmark = Bookmark(spark, join_path(args.lake, "progress/gate"), "run_id")
    gate_results = curate.curate_passed_runs(
        raw, runs, curated_path, quarantine_path, _build_curation_rules(args), bookmark
    )
    return gate_results.filter("verdict != 'passed'")


def quarantine_bad_input(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy corrupt raw lines and rejected records to quarantine, and count rejections by reason."""
    raw_path = _resolve_zone_path(spark, args.lake, RAW_PREFIX)
    raw = upkeep.scan_raw_zone(spark, raw_path, join_path(args.target, "lines"))
    rejected = upkeep.quarantine_rejected(
        raw, join_path(args.target, "records"), _build_curation_rules(args)
    )
    return rejected.groupBy("reason").count()


def backfill_days(spark: SparkSession, args: Namespace) -> None:
    """Backfill a range of upload dates, overwriting them in a date-partitioned catalog table."""
    raw = read_catalog_table(spark, args.database, args.table)
    table = curate.open_dated_table(spark, args.target)
    curate.backfill(raw, table, args.first, args.last, _build_curation_rules(args))
    table.register(args.database, args.as_table)


def merge_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a raw table into the current prices table, and count rows by merge action."""
    raw = read_catalog_table(spark, args.database, args.table)
    merged = upkeep.upsert_prices(upkeep.open_price_table(spark, args.target), raw)
    return merged.groupBy("action").count()


def run_workflow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all stages incrementally, from fetched pages to the prices-by-rating report."""
    pages, runs = read_pages_and_runs(spark, args.data)
    return workflow.run_workflow(
        pages, runs, args.lake, args.database, _build_curation_rules(args)
    )


def compact_lake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the curated zone's small files, and refresh its catalog table."""
    curated_path = _resolve_zone_path(spark, args.lake, CURATED_PREFIX)
    compaction_report = upkeep.compact_curated(spark, curated_path, args.file_bytes)
    discover.discover_curated(spark, curated_path, args.database)
    return compaction_report


def expire_raw(spark: SparkSession, args: Namespace) -> None:
    """Drop and list the raw table's expired partitions. Their files are archived, not deleted."""
    raw_path = _resolve_zone_path(spark, args.lake, RAW_PREFIX)
    for folder in upkeep.expire_raw_partitions(
        spark, raw_path, args.database, args.keep_days
    ):
        print(folder)


def publish_typed_raw(spark: SparkSession, args: Namespace) -> None:
    """Write the raw zone as a typed Parquet table, including nested columns, and register it."""
    raw_path = _resolve_zone_path(spark, args.lake, RAW_PREFIX)
    target_path = join_path(args.lake, "typed/books")
    publish.publish_typed_raw(spark, raw_path, target_path, args.database)


def publish_mart(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and register the dashboards' fact table and its three dimensions."""
    raw, shops = (read_table(spark, args.data, name) for name in ("raw_books", "shops"))
    publish.publish_mart(raw, shops, join_path(args.lake, "mart"), args.database)


def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the superseded directories of a dated, price or stream table without deleting them."""
    for path in SnapshotTable(spark, args.folder).superseded_folders():
        print(path)


def run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on the files that have arrived since it last ran, and show its table."""
    runs = read_table(spark, args.data, "crawl_runs") if args.data else None
    return catch_up(spark, args.name, args.source, args.target, args.checkpoint, runs)


def run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a standard report on the catalog's tables."""
    table = RAW_TABLE if args.name == "raw_preview" else CURATED_TABLE
    return reports.STANDARD_REPORTS[args.name](
        read_catalog_table(spark, args.database, table)
    )


def run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement on the catalog's tables."""
    return spark.sql(args.statement)


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of input tables."""
    return get_queries()[args.name](spark, args.data)


def _resolve_zone_path(spark: SparkSession, lake_path: str, prefix: str) -> str:
    """Return a zone's path. Raise if the lake is missing, so a typo is not read as an empty lake."""
    if not Folder(spark, lake_path).exists():
        raise FileNotFoundError(f"there is no lake at {lake_path}")
    return join_path(lake_path, prefix)


def _build_curation_rules(args: Namespace) -> CurationRules:
    return CurationRules(price_noise=PRICE_STRIP_CHARS + args.also_delete)
