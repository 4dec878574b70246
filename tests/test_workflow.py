"""End-to-end workflow tests covering failures and reruns."""

import pytest

from shelflake.jobs import curate, workflow
from tests.failures import stopped_at
from tests.rows import (
    at,
    card,
    make_df,
    make_json_line,
    write_raw_lines,
    make_response,
    run,
)


@pytest.fixture
def report_on(spark, tmp_path, database):
    def run_and_collect_report(*run_ids: int) -> list[tuple]:
        responses = [
            make_response(run_id, 1, html=card(price=f"£{run_id}"))
            for run_id in run_ids
        ]
        pages_df = make_df(spark, "fetched_pages", responses)
        runs_df = make_df(
            spark,
            "crawl_runs",
            [run(run_id, ended_at=at(days=run_id)) for run_id in (1, 2)],
        )
        return list(
            map(
                tuple,
                workflow.run_workflow(pages_df, runs_df, tmp_path, database).collect(),
            )
        )

    return run_and_collect_report


def test_rerun_loads_only_runs_with_new_pages(report_on):
    assert report_on(1) == report_on(1) == [(4, 1, 1.0, 1.0, 1.0)]
    assert report_on(1, 2) == [(4, 2, 1.5, 1.0, 2.0)]


def test_late_arriving_pages_are_added_to_loaded_run(spark, tmp_path, database):
    def run_and_count_books(*page_numbers: int) -> int:
        pages_df = make_df(
            spark,
            "fetched_pages",
            [make_response(1, page_number) for page_number in page_numbers],
        )
        runs_df = make_df(spark, "crawl_runs", [run(1)])
        return (
            workflow.run_workflow(pages_df, runs_df, tmp_path, database)
            .first()
            .book_count
        )

    assert [run_and_count_books(1), run_and_count_books(1, 2, 3)] == [1, 3]


def test_curate_new_files_reports_raw_and_dropped_row_counts(spark, tmp_path, database):
    def load(*lines: str) -> tuple[int, int]:
        if lines:
            write_raw_lines(tmp_path / "raw", "2025-01-06", *lines)
        workflow.discover_raw(spark, f"{tmp_path}/raw", database)
        paths = f"{tmp_path}/curated", f"{tmp_path}/seen"
        report = workflow.curate_new_files(spark, database, "raw_books", *paths)
        return report.raw_rows, report.dropped_rows

    assert load(
        make_json_line(),
        make_json_line(),
        make_json_line(price_raw="n/a"),
        "not a record",
    ) == (3, 1)
    assert load() == (0, 0)
    assert load(make_json_line(price_raw="n/a")) == (1, 1)


@pytest.mark.parametrize(
    ("module", "stage"),
    [(workflow, "ingest"), (curate, "append_curated"), (workflow, "curate_new_files")],
)
def test_restart_after_failed_stage_does_not_duplicate_records(
    spark, database, report_on, module, stage
):
    with stopped_at(module, stage, after=True):
        report_on(1)
    assert not spark.catalog.tableExists(f"{database}.curated_books")
    assert report_on(1, 2) == [(4, 2, 1.5, 1.0, 2.0)]
