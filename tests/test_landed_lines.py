"""Tests for bulk loads into the raw zone and the fast path that bypasses the JSON parser."""

import gzip
import json
import os

import pytest
from pyspark.sql.functions import col, concat, lit

from shelflake.functions import json_lines
from shelflake.jobs.discover import discover_raw
from shelflake.operators import records, schema_drift
from shelflake.plans import steps
from shelflake.schemas import RAW_FIELDS
from shelflake.sources import layout, raw_zone
from shelflake.sources.catalog import RAW_TABLE, read_catalog_table
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_values
from tests.rows import make_book, data_files, make_df, make_json_line, write_raw_lines

# Synthetic values that resemble the surrounding JSON syntax.
TEXTS = [
    "",
    " a ",
    "a:",
    '"',
    '"}',
    'a",',
    '","price_raw":"1',
    '"rating":9,"page":',
    "£é😀 ",
]
ESCAPED_TEXTS = ["a\\", '\\"', "a\nb", "�", None]


def make_compact_line(**overrides) -> str:
    return json.dumps(
        json.loads(make_json_line(**overrides)),
        ensure_ascii=False,
        separators=(",", ":"),
    )


@pytest.fixture(scope="module")
def lines(spark):
    text_lines = [
        make_compact_line(title=text, price_raw=text, scraped_at=text)
        for text in TEXTS + ESCAPED_TEXTS
    ]
    numeric_lines = [
        make_compact_line(rating=n)
        for n in (0, -7, 999_999_999, 2**31, 2**70, 1.5, "4", None)
    ]
    # Deliberately corrupt a valid line.
    valid_line = make_compact_line()
    corrupt_lines = [
        valid_line[:-1],
        valid_line + valid_line,
        valid_line + "x",
        valid_line.replace("Salt", "Sa\tlt"),
        "",
        None,
    ]
    corrupt_lines += [
        valid_line.replace(":4,", f":{number},") for number in ("04", "-0", "+4", "-")
    ]
    return spark.createDataFrame(
        [(text,) for text in text_lines + numeric_lines + corrupt_lines], "line string"
    )


def add_json_whitespace(lines_df):
    """Prepend a space to each line so the JSON is equivalent but no longer compact."""
    return lines_df.select(concat(lit(" "), "line").alias("line"))


@pytest.mark.parametrize(
    "kind", ["string", "int", "bigint", "double", "boolean", "array<string>"]
)
def test_fast_path_values_match_json_parser(lines, kind):
    types = dict.fromkeys(["isbn", *reversed(RAW_FIELDS)], kind)
    expected_df = records.parse_records(add_json_whitespace(lines), types)
    assert_same_rows(records.parse_records(lines, types), expected_df)


def test_fast_path_key_counts_and_corrupt_lines_match_json_parser(lines):
    assert_same_rows(
        schema_drift.key_counts(lines),
        schema_drift.key_counts(add_json_whitespace(lines)),
    )
    assert_same_rows(
        add_json_whitespace(records.find_corrupt_lines(lines)),
        records.find_corrupt_lines(add_json_whitespace(lines)),
    )


def test_landed_records_use_fast_path_and_round_trip(spark, tmp_path, database):
    raw_df = make_df(
        spark, "raw_books", [make_book(title=text) for text in TEXTS + ESCAPED_TEXTS]
    )
    raw_zone.land_records(raw_df, str(tmp_path), bulk=True)
    landed_df = raw_zone.read_lines(spark, str(tmp_path))
    assert landed_df.filter(json_lines.is_compact("line")).count() == len(TEXTS)
    discover_raw(spark, str(tmp_path), database)
    table_df = read_catalog_table(spark, database, RAW_TABLE)
    assert_same_rows(table_df.select(*RAW_FIELDS), raw_df.select(*RAW_FIELDS))


def test_discovery_is_incremental_unless_new_file_has_old_mtime(
    spark, tmp_path, database, monkeypatch
):
    scanned_counts = []
    original_key_types = schema_drift.key_types

    def spy_key_types(df):
        scanned_counts.append(df.count())
        return original_key_types(df)

    monkeypatch.setattr(schema_drift, "key_types", spy_key_types)
    for key, mtime in (("first", 2000), ("late", 3000), ("copied", 1000)):
        os.utime(
            write_raw_lines(tmp_path, "2025-01-06", make_json_line(**{key: 1})),
            (mtime, mtime),
        )
        assert (
            discover_raw(spark, str(tmp_path), database, by_file=True)[key] == "bigint"
        )
    assert scanned_counts == [1, 1, 3]


@pytest.mark.parametrize(("full_from", "files"), [(10, 4), (11, 1)])
def test_bulk_load_shuffles_only_to_avoid_small_files(
    spark, tmp_path, monkeypatch, full_from, files
):
    monkeypatch.setattr(layout, "FULL_FILE_ROWS", full_from)
    columns = {name: lit(value) for name, value in make_book().items()} | {
        "page": col("id")
    }
    raw_df = spark.range(0, 40, 1, 4).withColumns(columns)
    assert raw_zone.land_records(raw_df, str(tmp_path), "history", bulk=True)
    assert not raw_zone.land_records(raw_df, str(tmp_path), "history", bulk=True)
    contents = [gzip.decompress(file.read_bytes()) for file in data_files(tmp_path)]
    pages = [
        json.loads(line)["page"]
        for content in contents
        for line in content.splitlines()
    ]
    assert len(contents) == files and sorted(pages) == collect_sorted_values(
        raw_df, "page"
    )


def assert_well_compressed(zone_path) -> None:
    compressed = [file.read_bytes() for file in data_files(zone_path)]
    assert 3 * sum(map(len, compressed)) < sum(
        len(gzip.decompress(content)) for content in compressed
    )


def test_ndjson_sink_writes_compressed_files(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(steps, "scratch_folder", lambda *_: str(tmp_path))
    assert_matches_sql(
        steps.ndjson_sink(spark, small_dir), steps.NDJSON_SINK_SQL, small_dir
    )
    assert_well_compressed(tmp_path)


def test_register_table_uses_compressed_files(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(steps, "scratch_folder", lambda *_: str(tmp_path))
    assert_matches_sql(
        steps.register_table(spark, small_dir), steps.REGISTER_TABLE_SQL, small_dir
    )
    assert_well_compressed(tmp_path)
