"""Tests for the streaming jobs across micro-batches: late data, duplicates and restarts."""

import os
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from shelflake.schemas import INPUT_SCHEMAS
from shelflake.streaming import launch
from shelflake.streaming.monitors import BandSummary
from shelflake.streaming.runner import StreamConfig, stream_parquet
from tests.compare import assert_same_rows, collect_sorted_values
from tests.rows import (
    to_arrow_table,
    at,
    make_book,
    data_files,
    make_df,
    to_iso_utc,
    make_json_line,
    write_raw_lines,
    make_response,
    run,
)


class StreamHarness:
    """Run a streaming job on a source folder, restarting from its checkpoint for each batch."""

    def __init__(self, spark, base_dir, name: str):
        self.spark = spark
        self.home = base_dir
        self.name = name
        self.source = base_dir / "source"
        self.source.mkdir(parents=True)

    def deliver(self, *rows) -> DataFrame:
        if self.name in launch.LINE_JOBS:
            write_raw_lines(self.source, "2025-01-06", *rows)
        else:
            table_name = (
                "fetched_pages" if self.name in launch.PAGE_JOBS else "raw_books"
            )
            pq.write_table(
                to_arrow_table(table_name, list(rows)),
                self.source / f"{uuid4().hex}.parquet",
            )
        return self.catch_up()

    def catch_up(self) -> DataFrame:
        runs_df = make_df(self.spark, "crawl_runs", [run(1, max_pages=3), run(2)])
        folders = (str(self.home / name) for name in ("source", "table", "checkpoint"))
        return launch.catch_up(self.spark, self.name, *folders, runs_df)

    def forget_commit(self, batch_id: int) -> None:
        """Delete a batch's checkpoint commit file to simulate a crash between write and commit."""
        (self.home / f"checkpoint/commits/{batch_id}").unlink()


@pytest.fixture
def feed(spark, tmp_path):
    return lambda name: StreamHarness(spark, tmp_path / uuid4().hex, name)


def make_observation(day: int, price: str, **overrides) -> dict:
    return make_book(scraped_at=to_iso_utc(at(days=day)), price_raw=price, **overrides)


LINES = [make_json_line(page=1), make_json_line(page=2), make_json_line(page=2)]
RECORDS = [
    make_observation(1, "£9"),
    make_observation(2, "£6"),
    make_observation(3, "£3"),
]
PAGES = [make_response(1, 1), make_response(1, 2, 404), make_response(1, 2, 404)]


@pytest.mark.parametrize(
    ("name", "batches", "column", "expected"),
    [
        ("curate-lines", LINES, "source_page", [1, 2, 2]),
        ("dedupe-records", LINES, "page", [1, 2]),
        ("band-summary", RECORDS, "total_books", [3]),
        ("hourly-audit", [make_book()] * 3, "raw_rows", [3]),
        ("current-listings", RECORDS, "price_gbp", [3.0]),
        ("price-drops", RECORDS, "price_gbp", [3.0, 6.0]),
        (
            "curate-pages",
            [make_response(1, page) for page in (1, 2, 2)],
            "source_page",
            [1, 2],
        ),
        ("run-completion", PAGES, "last_page", [2]),
        ("crawl-sessions", PAGES, "requests", [2]),
    ],
)
def test_batch_replay_is_idempotent(feed, name, batches, column, expected):
    job = feed(name)
    job.deliver(batches[0])
    job.deliver(batches[1])
    job.forget_commit(1)
    job.catch_up()
    assert collect_sorted_values(job.deliver(batches[2]), column) == expected


def test_rerun_is_idempotent_and_file_with_old_mtime_is_loaded(feed):
    job = feed("curate-lines")
    job.deliver(make_json_line(page=1))
    assert job.catch_up().count() == 1
    os.utime(
        write_raw_lines(job.source, "2001-01-01", make_json_line(page=2)), (1e9, 1e9)
    )
    assert collect_sorted_values(job.catch_up(), "source_page") == [1, 2]


def test_job_with_trigger_interval_keeps_running_and_publishes_each_batch(
    spark, tmp_path
):
    (tmp_path / "source").mkdir()
    job = BandSummary(spark, f"{tmp_path}/table")
    stream_df = stream_parquet(spark, f"{tmp_path}/source", INPUT_SCHEMAS["raw_books"])
    query = job.watch(
        stream_df, StreamConfig(f"{tmp_path}/checkpoint", interval="100 milliseconds")
    )
    try:
        for expected_count in (1, 2):
            make_df(spark, "raw_books", [make_book()]).write.mode("append").parquet(
                f"{tmp_path}/source"
            )
            # The first call may return after a file listing that started before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_values(job.read(), "total_books") == [expected_count]
    finally:
        query.stop()


def test_older_observation_does_not_overwrite_newer(feed):
    job = feed("current-listings")
    job.deliver(make_observation(5, "£5"))
    assert collect_sorted_values(
        job.deliver(make_observation(1, "£1")), "price_gbp"
    ) == [5.0]
    assert collect_sorted_values(
        job.deliver(make_observation(5, "£4")), "price_gbp"
    ) == [4.0]


def test_late_observation_retracts_only_affected_alert(feed):
    job = feed("price-drops")
    other_listing_rows = [
        make_observation(1, "£50", detail_url="other"),
        make_observation(2, "£5", detail_url="other"),
    ]
    alerts_df = job.deliver(
        make_observation(1, "£10"), make_observation(3, "£8"), *other_listing_rows
    )
    assert collect_sorted_values(alerts_df, "price_gbp") == [5.0, 8.0]
    assert collect_sorted_values(
        job.deliver(make_observation(2, "£9")), "price_gbp"
    ) == [5.0]


def test_in_order_observations_do_not_read_history_or_rewrite_alerts(feed):
    job = feed("price-drops")
    job.deliver(
        make_observation(1, "£10"),
        make_observation(2, "£8"),
        make_observation(30, "£8"),
    )
    history_dir, alerts_dir = (
        job.home / "table" / name for name in ("history", "alerts")
    )
    existing_files = data_files(alerts_dir)
    for file in data_files(history_dir):
        file.write_bytes(b"damaged on purpose")
    assert collect_sorted_values(
        job.deliver(make_observation(31, "£4")), "price_gbp"
    ) == [4.0, 8.0]
    assert (
        sum(
            pq.read_metadata(f).num_rows
            for f in data_files(alerts_dir)
            if f not in existing_files
        )
        == 1
    )


def test_late_observation_is_compared_with_adjacent_observations_weeks_apart(feed):
    job = feed("price-drops")
    job.deliver(
        make_observation(0, "£90"),
        make_observation(20, "£50"),
        make_observation(60, "£30"),
        make_observation(80, "£3"),
    )
    alerts_df = job.deliver(make_observation(40, "£35")).select(
        "previous_price", "price_gbp"
    )
    assert_same_rows(alerts_df, [(90.0, 50.0), (50.0, 35.0), (30.0, 3.0)])


def test_run_completion_is_emitted_when_last_missing_page_arrives(feed):
    job = feed("run-completion")
    assert job.deliver(
        make_response(1, 3), make_response(1, 1), make_response(2, 2, 503)
    ).isEmpty()
    assert collect_sorted_values(job.deliver(make_response(1, 2)), "outcome") == [
        "limit_reached"
    ]
    completed_df = job.deliver(make_response(2, 1), make_response(1, 2)).select(
        "run_id", "outcome", "last_page"
    )
    assert_same_rows(completed_df, [(1, "limit_reached", 3), (2, "failed", 2)])


def test_late_request_merges_two_sessions(feed):
    job = feed("crawl-sessions")
    first, middle, last = (
        make_response(1, n, fetched_at=at(minutes=10 * n)) for n in (1, 2, 3)
    )
    assert collect_sorted_values(job.deliver(first, last), "requests") == [1, 1]
    assert collect_sorted_values(job.deliver(middle), "requests") == [3]
