"""Tests for the curation job and its variants: output, failure recovery and idempotency."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType

from shelflake.functions.prices import PRICE_STRIP_CHARS
from shelflake.jobs import curate as jobs
from shelflake.operators.curation import (
    CurationRules,
    FieldMapping,
    apply_mapping,
    curate,
)
from shelflake.plans import curation, reports, steps, streams
from shelflake.schemas import CURATED_SCHEMA, DAY_COLUMNS
from shelflake.sources.bookmarks import Bookmark
from shelflake.sources.catalog import create_database
from shelflake.sources.curated_zone import read_curated
from shelflake.sources.tables import register_input_table
from tests import brute_force
from tests.compare import assert_rows_subset, assert_same_rows, collect_sorted_values
from tests.failures import stopped_at
from tests.rows import (
    at,
    make_book,
    data_files,
    make_df,
    make_json_line,
    read_rows,
    run,
    make_upload,
    write_tables,
)


def assert_matches_reference_curation(result, raw_rows: list[dict]) -> None:
    assert result.schema == CURATED_SCHEMA
    assert result.filter("processed_at IS NULL").isEmpty()
    comparable_df = result.drop("processed_at")
    assert_same_rows(
        comparable_df,
        brute_force.select_columns(
            brute_force.curated(raw_rows), comparable_df.columns
        ),
    )


def test_curate_catalogue(spark, mixed_dir, mixed_tables):
    result = curation.curate_catalogue(spark, mixed_dir)
    assert_matches_reference_curation(result, mixed_tables["raw_books"])
    assert len(set(collect_sorted_values(result, "processed_at"))) == 1


def test_incremental_curate(spark, mixed_dir, mixed_tables):
    raw_rows = brute_force.parse_file_records(mixed_tables["raw_files"])
    assert_matches_reference_curation(
        streams.incremental_curate(spark, mixed_dir), raw_rows
    )


def test_previews_return_subset_of_source_rows(spark, mixed_dir, mixed_tables):
    raw_rows = mixed_tables["raw_books"]
    for query, rows in [
        (reports.raw_preview, raw_rows),
        (steps.limit_rows, brute_force.curated(raw_rows)),
    ]:
        preview = query(spark, mixed_dir).drop("processed_at").toArrow()
        assert len(preview) == 10
        assert_rows_subset(
            preview, brute_force.select_columns(rows, preview.column_names)
        )


def test_curate_table_reports_counts_prints_sample_and_writes_one_snappy_file_per_band(
    spark, small_dir, database, tmp_path, capsys
):
    create_database(spark, database)
    register_input_table(spark, small_dir, "raw_books", database)
    report = jobs.curate_table(
        spark, "test", database, "raw_books", str(tmp_path), "out"
    )

    raw_rows = read_rows(small_dir, "raw_books")
    assert (report.raw_rows, report.clean_rows) == (
        len(raw_rows),
        len(brute_force.curated(raw_rows)),
    )
    files = data_files(tmp_path / "out")
    assert [file.parent.name.removeprefix("rating_band=") for file in files] == [
        "high",
        "low",
        "medium",
    ]
    assert {pq.read_metadata(f).row_group(0).column(0).compression for f in files} == {
        "SNAPPY"
    }
    _, *printed_rows = [
        row for row in capsys.readouterr().out.splitlines() if row.startswith("|")
    ]
    assert len(printed_rows) == 5
    assert all(len(cell) <= 40 for row in printed_rows for cell in row.split("|"))


def test_rerun_on_parquet_table_loads_only_new_files(spark, tmp_path, database):
    spark.sql(f"CREATE DATABASE {database}")

    def append_and_curate(*books: dict) -> int:
        make_df(spark, "raw_books", list(books)).write.saveAsTable(
            f"{database}.raw", mode="append"
        )
        return jobs.curate_table(
            spark, "nightly", database, "raw", str(tmp_path)
        ).raw_rows

    assert [
        append_and_curate(make_book(), make_book()),
        append_and_curate(),
        append_and_curate(make_book()),
    ] == [2, 0, 1]


def test_processed_at_is_constant_within_a_run(spark, mixed_dir, mixed_tables):
    timestamps = collect_sorted_values(
        steps.stamp_processed_at(spark, mixed_dir), "processed_at"
    )
    assert timestamps == timestamps[:1] * len(
        brute_force.curated(mixed_tables["raw_books"])
    )


def test_logged_sample_truncates_long_values(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_books=[make_book(title="x" * 41)] * 6)
    expected_row = ("x" * 37 + "...", "18.25", "budget", "4", "high", "true")
    assert_same_rows(steps.preview_curated_sample(spark, data_dir), [expected_row] * 5)


def test_rules_and_processing_time_are_configurable(spark):
    rules = CurationRules(
        "$", "Yes", high_from=5, medium_from=4, budget_under=5, mid_through=6
    )
    raw_df = make_df(
        spark, "raw_books", [make_book(price_raw="$7", availability="Yes"), make_book()]
    )
    columns = ["price_gbp", "in_stock", "price_category", "rating_band", "processed_at"]
    expected = [(7.0, True, "premium", "medium", datetime(2025, 1, 6))]
    assert_same_rows(curate(raw_df, rules, now=at()).select(columns), expected)


def test_apply_mapping_casts_compatible_values_and_keeps_all_rows(spark):
    df = spark.createDataFrame(
        [(" +4 ", 4.0, [1]), ("4.0", 4.5, None)], ["a.b", "c", "d"]
    )
    mappings = [
        FieldMapping("a.b", "from_text", IntegerType()),
        FieldMapping("c", "from_number", IntegerType()),
        FieldMapping("d", "from_array", StringType()),
        FieldMapping("absent", "from_nothing", DoubleType()),
    ]
    assert_same_rows(apply_mapping(df, mappings), [(4, 4, "[1]", None), (None,) * 4])


class TestResumeFromBookmark:
    @pytest.fixture
    def resume(self, spark, tmp_path):
        def run_attempt(*file_ids: int) -> tuple[list[int], list[int]]:
            """Curate pending files; return the loaded file IDs and each stored row's file ID."""
            files_df = make_df(
                spark,
                "raw_files",
                [make_upload(n, make_json_line(page=n)) for n in file_ids],
            )
            bookmark = Bookmark(spark, f"{tmp_path}/bookmark", "file_id")
            loaded_df = jobs.curate_pending(files_df, bookmark, f"{tmp_path}/zone")
            stored_df = read_curated(spark, f"{tmp_path}/zone")
            return collect_sorted_values(loaded_df, "file_id"), collect_sorted_values(
                stored_df, "source_page"
            )

        return run_attempt

    def test_only_new_files_are_loaded(self, resume):
        assert resume(5) == ([5], [5])
        assert resume(5) == ([], [5])
        assert resume(1, 5) == ([1], [1, 5])

    @pytest.mark.parametrize("after_the_write", [False, True])
    def test_interrupted_attempt_does_not_lose_or_duplicate_rows(
        self, resume, after_the_write
    ):
        with stopped_at(jobs, "append_curated", after=after_the_write):
            resume(1, 2)
        assert resume(1, 2, 3) == ([1, 2, 3], [1, 2, 3])


@pytest.mark.parametrize(
    "arrivals", [[12], [10, 12]], ids=["at once", "from a bookmark"]
)
def test_quality_gate_publishes_passing_runs_and_quarantines_failing_runs(
    spark, tmp_path, arrivals
):
    prices_by_run = {
        1: ["£1"] * 4 + ["n/a"],
        2: ["£2"] * 3 + ["n/a"] * 2,
        3: ["£3"] * 2,
    }
    books = [
        make_book(run_id=n, price_raw=price)
        for n, raw_prices in prices_by_run.items()
        for price in raw_prices
    ]
    runs_df = make_df(
        spark, "crawl_runs", [run(n, started_at=at(hours=n)) for n in prices_by_run]
    )
    curated_path = f"{tmp_path}/zone"
    quarantine_path = f"{tmp_path}/held"
    bookmark = (
        Bookmark(spark, f"{tmp_path}/bookmark", "run_id") if len(arrivals) > 1 else None
    )
    for row_count in arrivals:
        raw_df = make_df(spark, "raw_books", books[:row_count])
        jobs.curate_passed_runs(
            raw_df, runs_df, curated_path, quarantine_path, bookmark=bookmark
        )

    assert (
        collect_sorted_values(read_curated(spark, curated_path), "price_gbp")
        == [1.0] * 4
    )
    quarantine_counts_df = (
        spark.read.parquet(quarantine_path).groupBy("run_id", "verdict").count()
    )
    assert_same_rows(quarantine_counts_df, [(2, "bad_prices", 5), (3, "too_small", 2)])


def test_backfill_overwrites_only_requested_partitions_and_is_idempotent(
    spark, tmp_path
):
    days = ["2024-12-30", "2024-12-31", "2025-01-01", "2025-01-02"]
    books = [
        make_book(price_raw=price, **dict(zip(DAY_COLUMNS, day.split("-"))))
        for day in days
        for price in ("£1", "$2")
    ]
    raw_df = make_df(spark, "raw_books", books)
    table = jobs.open_dated_table(spark, str(tmp_path))
    jobs.backfill(raw_df, table, "2024", "2025")
    out_of_range_rows = table.read().filter("day IN ('30', '02')").toArrow()

    for _ in range(2):
        jobs.backfill(
            raw_df,
            table,
            "2024-12-31",
            "2025-01-01",
            CurationRules(PRICE_STRIP_CHARS + "$"),
        )
        assert collect_sorted_values(table.read(), "day") == [
            "01",
            "01",
            "02",
            "30",
            "31",
            "31",
        ]
    jobs.backfill(raw_df, table, "2025-01-01", "2025-01-01", CurationRules("€"))
    assert collect_sorted_values(table.read(), "day") == ["02", "30", "31", "31"]
    assert_same_rows(table.read().filter("day IN ('30', '02')"), out_of_range_rows)

    with pytest.raises(ValueError, match="expected yyyy"):
        jobs.backfill(raw_df, table, "January", "2025")
