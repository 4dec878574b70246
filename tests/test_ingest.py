"""Tests for the output of the ingest job."""

import json
from pathlib import Path

import pytest

from shelflake.jobs.ingest import ingest
from shelflake.operators.cards import CardLayout
from shelflake.sources.storage import Folder
from tests.compare import assert_same_rows
from tests.failures import stopped_at
from tests.rows import at, card, data_files, make_df, make_response, run


@pytest.fixture
def land(spark, tmp_path):
    def run_ingest(pages: list[dict], runs: list[dict], **options):
        tables = make_df(spark, "fetched_pages", pages), make_df(
            spark, "crawl_runs", runs
        )
        return ingest(*tables, **{"target": str(tmp_path), **options})

    return run_ingest


def read_stored_records(folder: Path) -> list[dict]:
    lines = [
        line
        for file in data_files(folder)
        for line in file.read_text("utf-8").splitlines()
    ]
    return [json.loads(line) for line in lines]


def test_writes_utf8_json_lines_partitioned_by_run_end_date(land, tmp_path):
    report = land(
        [make_response(1, 1, html=card("Émile 📖"))], [run(1, ended_at=at(hours=24))]
    )

    [file] = data_files(tmp_path / "raw/books")
    assert file.parent == tmp_path / "raw/books/year=2025/month=01/day=07"
    assert file.read_text("utf-8") == (
        '{"title":"Émile 📖","price_raw":"£18.25","rating":4,"availability":"In stock",'
        '"detail_url":"https://shop.example/catalogue/salt.html","page":1,'
        '"scraped_at":"2025-01-06T00:00:01Z"}\n'
    )
    assert report.landed == 1


def test_failed_runs_are_reported_without_blocking_other_runs(land, tmp_path):
    statuses_by_run = {
        1: [200, 404, 500],
        2: [200, 500, 404],
        3: [None],
        4: [404],
        5: [200] * 5 + [500],
    }
    pages = [
        make_response(run_id, page, status)
        for run_id, statuses in statuses_by_run.items()
        for page, status in enumerate(statuses, 1)
    ]
    report = land(pages, [run(run_id) for run_id in statuses_by_run])

    assert report.landed == len(read_stored_records(tmp_path / "raw/books")) == 1 + 5
    failures = [(2, 2, "status_500"), (3, 1, "no_response")]
    assert_same_rows(report.failed_runs, failures)
    assert_same_rows(
        [row.values() for row in read_stored_records(tmp_path / "reports/failed_runs")],
        failures,
    )


def test_loads_are_append_only_and_idempotent(land, tmp_path):
    def load(load_id: str) -> int:
        return land(
            [make_response(1, 1)], [run(1)], prefix="in", load_id=load_id
        ).landed

    assert load("first") == 1
    original_contents = {
        file: file.read_bytes() for file in data_files(tmp_path / "in")
    }
    assert [load("first"), load("second")] == [0, 1]
    assert len(read_stored_records(tmp_path / "in")) == 2
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )


@pytest.mark.parametrize(
    "move", [2, 4], ids=["after the records", "after the failures"]
)
def test_retry_writes_records_and_failures_exactly_once(land, tmp_path, move):
    tables = [make_response(1, 1), make_response(2, 1, 503)], [run(1), run(2)]
    with stopped_at(Folder, "move", call=move):
        land(*tables, load_id="load")
    land(*tables, load_id="load")
    assert (
        len(read_stored_records(tmp_path / "raw/books"))
        == len(read_stored_records(tmp_path / "reports/failed_runs"))
        == 1
    )


def test_strict_mode_fails_entire_run_on_malformed_card(land):
    pages = [
        make_response(1, 1),
        make_response(1, 2, html=card(stars="")),
        make_response(2, 1),
    ]
    report = land(pages, [run(1), run(2)], strict=True)
    assert report.landed == 1
    assert_same_rows(report.failed_runs, [(1, 2, "rating_without_word")])


def test_supports_custom_card_layout_selectors(land):
    html = "<li class=book><h2><a title=Tide></a></h2><b class=cost>£3</b></li>"
    layout = CardLayout(card="li.book", link="h2 > a", price="b.cost")
    report = land(
        [make_response(1, 1, html=html)], [run(1)], layout=layout, dry_run=True
    )
    assert_same_rows(
        report.records.select("title", "price_raw", "rating"), [("Tide", "£3", 0)]
    )


def test_dry_run_writes_nothing(land, tmp_path):
    report = land([make_response(1, 1, html=card() * 4)], [run(1)], dry_run=True)
    assert_same_rows(
        report.preview().select("n", "total_records"), [(1, 4), (2, 4), (3, 4)]
    )
    assert not list(tmp_path.iterdir())


def test_target_is_required_unless_dry_run(land):
    with pytest.raises(ValueError, match="target is required"):
        land([], [], target=None)
