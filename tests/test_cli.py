"""End-to-end tests for every CLI subcommand against a small data lake."""

import csv
import shlex

import pytest

from shelflake import cli
from shelflake.jobs.curate import open_dated_table
from tests.rows import (
    make_book,
    card,
    data_files,
    make_json_line,
    make_response,
    run,
    make_upload,
    write_tables,
)


@pytest.fixture
def shell(spark, tmp_path, database, capsys):
    (tmp_path / "data").mkdir()
    data_dir = write_tables(
        tmp_path / "data",
        crawl_runs=[run(1), run(2)],
        fetched_pages=[
            make_response(1, 1, html=card() + card("Tide", "$3")),
            make_response(2, 1, 503),
        ],
        raw_files=[make_upload(1, make_json_line(), make_json_line())],
        raw_books=[make_book(), make_book(run_id=2, price_raw="n/a")],
    )

    def run_command(command: str) -> str:
        placeholders = {
            "data": data_dir,
            "lake": tmp_path / "lake",
            "tmp": tmp_path,
            "db": database,
        }
        cli.run(spark, cli.parse_arguments(shlex.split(command.format(**placeholders))))
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_pipeline_stages_run_individually(spark, shell, tmp_path):
    assert '"title":"Tide"' in shell("ingest --data {data} --dry-run")
    assert "|2|1|status_503|" in shell("ingest --data {data} --target {lake}")
    shell("discover --lake {lake} --database {db}")
    for _ in range(2):
        shell("curate --database {db} --target {lake}")
    shell("discover --lake {lake} --database {db}")
    assert "|high|1|18.25|1|" in shell("report band_summary --database {db}")
    assert "|Tide|$3|" in shell("report raw_preview --database {db}")

    shell("curate --database {db} --target {lake} --also-delete $ --all")
    assert "|high|3|1|39.5|2|1|" in shell("compact --lake {lake} --database {db}")
    assert "|3|" in shell("sql 'SELECT count(*) FROM {db}.curated_books'")

    assert "|rating|added|bigint|" in shell("evolve --lake {lake} --database {db}")
    assert "|unreadable|1|" in shell("quarantine --lake {lake} --target {tmp}/bad")
    assert "|inserted|1|" in shell("prices --database {db} --target {tmp}/prices")
    for _ in range(2):
        shell(
            "backfill --database {db} --target {tmp}/dated --first 2025 --last 2025-01"
        )
    assert open_dated_table(spark, f"{tmp_path}/dated").read().count() == 1
    assert len(shell("superseded {tmp}/dated").splitlines()) == 1
    assert "|1|06|" in shell(
        "sql 'SELECT count(*), max(day) FROM {db}.curated_books_by_day'"
    )

    shell("typed-raw --lake {lake} --database {db}")
    assert "day=06" in shell("expire --lake {lake} --database {db} --keep-days 0")
    assert "|0|" in shell("sql 'SELECT count(*) FROM {db}.raw_books'")
    assert "|2|" in shell("sql 'SELECT count(*) FROM {db}.raw_books_typed'")


def test_workflow_then_export_from_fresh_catalog(shell):
    assert "|4|1|18.25|" in shell(
        "workflow --data {data} --lake {lake} --database {db}"
    )
    output_dir = shell(
        "report best_value --attach {lake} --database {db}_2 --results {tmp}/out"
    )
    [file] = data_files(output_dir.strip())
    [row] = csv.DictReader(file.read_text("utf-8").splitlines())
    assert (row["title"], row["value_score"]) == ("Salt and Stone", "0.219")


def test_jobs_on_input_tables(shell):
    assert "|1|0|2|2|" in shell("resume --data {data} --lake {lake}")
    assert "|bad_prices|" in shell("gate --data {data} --lake {lake}")
    assert "|2|1|1|" in shell("query cleaning_audit --data {data}")
    path_args = (
        "--source '{data}/fetched_*' --target {tmp}/done --checkpoint {tmp}/seen"
    )
    assert "|2|failed|1|" in shell("stream run-completion --data {data} " + path_args)


def test_nonexistent_lake_path_raises(shell):
    with pytest.raises(FileNotFoundError, match="no lake"):
        shell("report band_summary --attach {tmp}/laek")


@pytest.mark.parametrize(
    "command",
    [
        "ingest --data x",
        "stream curate-pages --source a --target b --checkpoint c",
        "query nope",
    ],
)
def test_rejects_incomplete_commands(command):
    with pytest.raises(SystemExit):
        cli.parse_arguments(command.split())
