"""The curation job and its variants: resumed from a bookmark, gated by quality, and backfilled."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from operator import gt, lt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from shelflake.functions.quoting import quote_name
from shelflake.jobs.counting import RowCounter
from shelflake.operators.curation import (
    DEFAULT_RULES,
    CurationRules,
    cleaning_audit,
    curate,
)
from shelflake.operators.quality import check_run_quality
from shelflake.operators.records import parse_file_records, parse_records
from shelflake.operators.reports import sample_preview
from shelflake.schemas import DAY_COLUMNS
from shelflake.sources.bookmarks import Bookmark
from shelflake.sources.catalog import read_catalog_table
from shelflake.sources.commits import append_once
from shelflake.sources.curated_zone import CURATED_PREFIX, append_curated
from shelflake.sources.raw_table import get_lines_table_name
from shelflake.sources.scratch import materialize
from shelflake.sources.snapshots import SnapshotTable
from shelflake.sources.storage import join_path
from shelflake.streaming.runner import StreamConfig, read_table_stream

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurationReport:
    """The output path and the input and output row counts of a curation run."""

    zone: str
    raw_rows: int
    clean_rows: int

    @property
    def dropped_rows(self) -> int:
        """The number of rows dropped for lacking a valid price."""
        return self.raw_rows - self.clean_rows

    def __str__(self) -> str:
        return f"read {self.raw_rows} rows, kept {self.clean_rows}, dropped {self.dropped_rows}"


def curate_table(
    spark: SparkSession,
    job_name: str,
    database: str,
    table: str,
    target: str,
    prefix: str = CURATED_PREFIX,
    rules: CurationRules = DEFAULT_RULES,
    *,
    checkpoint: str | None = None,
    whole: bool = False,
) -> CurationReport:
    """Curate a catalog table into ``<target>/<prefix>``, and show five curated rows.

    Previously processed files are skipped. With ``whole``, the full table is curated and appended
    without checkpointing, which also works for sources that are not file-based.
    """
    zone = join_path(target, prefix)
    raw_df = read_catalog_table(spark, database, table)
    if whole:
        report = _append_with_counts(raw_df, zone, rules)
    else:
        report = curate_new_files(spark, database, table, zone, checkpoint, rules)
    log.info("%s: %s", job_name, report)
    if report.clean_rows:
        sample_preview(curate(raw_df, rules)).show(truncate=False)
    return report


def curate_new_files(
    spark: SparkSession,
    database: str,
    table: str,
    zone: str,
    checkpoint: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
) -> CurationReport:
    """Curate the files of a catalog table that are not yet recorded in the checkpoint.

    By default each source table has its own checkpoint in the zone, so reruns are idempotent.
    """
    has_lines_table = spark.catalog.tableExists(
        quote_name(database, get_lines_table_name(table))
    )
    stream_df = read_table_stream(
        spark, database, get_lines_table_name(table) if has_lines_table else table
    )
    reports = []

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        raw_df = parse_records(batch_df.select("line")) if has_lines_table else batch_df
        reports.append(_append_with_counts(raw_df, zone, rules, load_id))

    stream_config = StreamConfig(checkpoint or join_path(zone, f"_progress/{table}"))
    stream_config.each_batch(stream_df, load_batch).awaitTermination()
    return CurationReport(
        zone, sum(r.raw_rows for r in reports), sum(r.clean_rows for r in reports)
    )


def _append_with_counts(
    raw_df: DataFrame, zone: str, rules: CurationRules, load_id: str | None = None
) -> CurationReport:
    """Curate and append rows, observing counts during the write to avoid a second scan."""
    raw_counter = RowCounter(raw_df)
    clean_counter = RowCounter(curate(raw_counter.rows, rules))
    if not append_curated(clean_counter.rows, zone, load_id):
        return CurationReport(zone, 0, 0)
    return CurationReport(zone, raw_counter.count(), clean_counter.count())


def curate_pending(
    files: DataFrame,
    bookmark: Bookmark,
    zone: str,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Curate the uploaded files that are not yet committed, then advance the bookmark.

    Returns one row per loaded file, with its raw and clean row counts and its number of earlier
    uncommitted attempts (``stopped_attempts``).
    """
    stopped_attempts_df = (
        bookmark.entries()
        .filter(col("committed_at").isNull())
        .groupBy("file_id")
        .agg(count_distinct("attempt_id").alias("stopped_attempts"))
    )

    def parse_files(keys_df: DataFrame) -> DataFrame:
        return parse_file_records(
            files.join(keys_df, "file_id", "left_semi"), "file_id"
        )

    def load_files(keys_df: DataFrame, load_id: str) -> None:
        append_curated(curate(parse_files(keys_df), rules), zone, load_id)

    loaded_df = bookmark.load_pending(files, load_files)
    audit_df = cleaning_audit(parse_files(loaded_df), "file_id", rules=rules).drop(
        "dropped_rows"
    )
    return (
        loaded_df.join(stopped_attempts_df, "file_id", "left")
        .join(audit_df, "file_id", "left")
        .fillna(0)
    )


def curate_passed_runs(
    raw_df: DataFrame,
    runs_df: DataFrame,
    zone: str,
    quarantine_path: str,
    rules: CurationRules = DEFAULT_RULES,
    bookmark: Bookmark | None = None,
) -> DataFrame:
    """Publish the runs that pass the quality gate, and return every run's verdict.

    The raw rows of the other runs are written to ``quarantine_path`` with their run's verdict. With
    a ``bookmark`` on ``run_id``, runs that were already published or quarantined are skipped.
    """
    verdicts_df = materialize(
        check_run_quality(raw_df, runs_df, rules=rules), "verdicts"
    )
    rejected_runs_df = verdicts_df.filter(col("verdict") != "passed").select(
        "run_id", "verdict"
    )

    def route_rows(df: DataFrame, load_id: str | None = None) -> None:
        append_curated(
            curate(df.join(rejected_runs_df, "run_id", "left_anti"), rules),
            zone,
            load_id,
        )
        append_once(df.join(rejected_runs_df, "run_id"), quarantine_path, load_id)

    def route_runs(keys_df: DataFrame, load_id: str) -> None:
        route_rows(raw_df.join(keys_df, "run_id", "left_semi"), load_id)

    if bookmark is None:
        route_rows(raw_df)
    else:
        bookmark.load_pending(verdicts_df, route_runs)
    return verdicts_df


def open_dated_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open a curated table partitioned by upload day, so that individual days can be backfilled."""
    return SnapshotTable(spark, path, partition_by=DAY_COLUMNS)


def backfill(
    raw_df: DataFrame,
    table: SnapshotTable,
    first: str,
    last: str,
    rules: CurationRules = DEFAULT_RULES,
) -> None:
    """Reprocess and overwrite the upload-day partitions from ``first`` to ``last``, inclusive.

    The bounds are ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd``. Only partitions in the range are read and
    written. They are replaced atomically, and a day that no longer has any rows is emptied.
    """
    start, end = _split_date(first), _split_date(last)

    def is_in_range(day: list[str]) -> bool:
        return day[: len(start)] >= start and day[: len(end)] <= end

    in_range_df = raw_df.filter(
        _build_date_bound_filter(start, gt) & _build_date_bound_filter(end, lt)
    )
    table.replace_partitions(curate(in_range_df, rules, keep=DAY_COLUMNS), is_in_range)


def _split_date(bound: str) -> list[str]:
    if not re.fullmatch(r"[0-9]{4}(-[0-9]{2}){0,2}", bound):
        raise ValueError(f"expected yyyy, yyyy-MM or yyyy-MM-dd, not {bound!r}")
    return bound.split("-")


def _build_date_bound_filter(
    bound: list[str], compare: Callable[[Column, str], Column]
) -> Column:
    """Build an inclusive filter on ``bound``, comparing column by column to allow file pruning."""
    condition = lit(True)
    for name, value in reversed(list(zip(DAY_COLUMNS, bound))):
        condition = compare(col(name), value) | ((col(name) == value) & condition)
    return condition
