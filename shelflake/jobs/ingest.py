"""The ingest job: extract records from fetched catalogue pages into the raw zone as JSON lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelflake.jobs.counting import RowCounter
from shelflake.operators import cards, crawls
from shelflake.operators.extraction import materialize_extracted
from shelflake.operators.skew import join_summary
from shelflake.session import SMALL_BATCH_SETTINGS, temporary_settings
from shelflake.sources.commits import FileLayout, append_once
from shelflake.sources.raw_zone import RAW_PREFIX, land_records
from shelflake.sources.scratch import materialize
from shelflake.sources.storage import join_path

log = logging.getLogger(__name__)

FAILED_RUNS_PREFIX = "reports/failed_runs/"


@dataclass(frozen=True)
class IngestReport:
    """The result of an ingest job.

    Attributes:
        records: The raw records of the successful runs, with their position and upload day.
        failed_runs: The ``run_id`` of each failed run, with the failing ``page`` and ``reason``.
        landed: The number of records that this call added to the raw zone.
    """

    records: DataFrame
    failed_runs: DataFrame
    landed: int = 0

    def preview(self) -> DataFrame:
        """Return each run's first three records as JSON, with its total record count."""
        return cards.preview_runs(self.records)


def ingest(
    pages: DataFrame,
    runs: DataFrame,
    target: str | None = None,
    prefix: str = RAW_PREFIX,
    *,
    dry_run: bool = False,
    strict: bool = False,
    layout: cards.CardLayout = cards.DEFAULT_LAYOUT,
    load_id: str | None = None,
    keep_records: bool = False,
    only: DataFrame | None = None,
) -> IngestReport:
    """Extract the runs' records and append them to ``<target>/<prefix>``.

    A failed run writes no records and does not stop the others. It is logged as a JSON line in
    ``<target>/reports/failed_runs``. Runs flagged as dry runs are never written.

    Args:
        dry_run: Extract all given runs without writing them. No target is required.
        strict: Also fail runs that have a malformed card, instead of using fallback values.
        load_id: Idempotency key: a second call with the same id writes no records.
        keep_records: Materialize the records in scratch space, so that using the report's records
            does not parse the pages again.
        only: The distinct ``run_id`` and ``page`` pairs to write records or report failures for.
            Run outcomes are still computed from all pages.
    """
    if target is None and not dry_run:
        raise ValueError("a target is required unless the run is dry")

    outcomes_df = crawls.run_outcomes(
        pages, runs if dry_run else runs.filter(~col("dry_run"))
    )
    outcomes_df = materialize(outcomes_df, "outcomes")
    records_df = cards.extract_raw_records(pages, outcomes_df, layout, only)
    failed_df = crawls.failed_runs(outcomes_df)
    if only is not None:
        failed_df = failed_df.join(only, crawls.REQUEST_KEYS, "left_semi")
    if strict:
        records_df = materialize_extracted(records_df)
        malformed_df = cards.find_malformed_runs(records_df)
        records_df = join_summary(records_df, malformed_df, ["run_id"], "left_anti")
        failed_df = failed_df.unionByName(malformed_df)
    elif keep_records:
        records_df = materialize_extracted(records_df.drop("faults"))

    report = IngestReport(records_df.drop("faults"), failed_df)
    with temporary_settings(pages.sparkSession, SMALL_BATCH_SETTINGS):
        return (
            report if dry_run else _write_raw_records(report, target, prefix, load_id)
        )


def _write_raw_records(
    report: IngestReport, target: str, prefix: str, load_id: str | None
) -> IngestReport:
    zone = join_path(target, prefix)
    failure_log_path = join_path(target, FAILED_RUNS_PREFIX)
    record_counter = RowCounter(report.records)
    failure_counter = RowCounter(report.failed_runs)
    landed_count = (
        record_counter.count()
        if land_records(record_counter.rows, zone, load_id)
        else 0
    )
    log.info("landed %d records in %s", landed_count, zone)
    if append_once(failure_counter.rows, failure_log_path, load_id, FileLayout("json")):
        if failed_count := failure_counter.count():
            log.warning(
                "%d runs failed and landed nothing; see %s",
                failed_count,
                failure_log_path,
            )
    return IngestReport(report.records, report.failed_runs, landed_count)
