"""Tests for registering lake zones in the catalog as new files arrive and schemas drift."""

import json
import os
from collections import defaultdict
from contextlib import suppress
from functools import reduce
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import lit

from shelflake.jobs import discover
from shelflake.jobs.upkeep import scan_raw_zone
from shelflake.operators.curation import curate
from shelflake.operators.records import find_schema_violations, parse_records
from shelflake.operators.schema_drift import infer_schema, widen
from shelflake.schemas import CURATED_SCHEMA, DAY_COLUMNS, RAW_FIELDS
from shelflake.sources.curated_zone import append_curated
from shelflake.sources.raw_table import column_names
from tests.compare import assert_same_rows, collect_sorted_values
from tests.rows import make_book, data_files, make_df, make_json_line, write_raw_lines

JSON_TYPES = {
    str: "string",
    int: "bigint",
    float: "double",
    list: "array",
    dict: "struct",
}


@pytest.fixture
def zone(tmp_path) -> str:
    return f"{tmp_path}/zone"


def test_rediscovery_adds_partitions_and_columns_without_dropping_any(
    spark, zone, database, caplog
):
    write_raw_lines(
        zone, "2025-01-06", make_json_line(title="old", isbn="1"), "not a record"
    )
    discover.discover_raw(spark, zone, database)
    assert spark.table(f"{database}.raw_books").columns == [
        *RAW_FIELDS,
        "isbn",
        *DAY_COLUMNS,
    ]

    write_raw_lines(
        zone, "2025-02-01", make_json_line(title="new", rating=4.5, tags=["a"])
    )
    types = discover.discover_raw(spark, zone, database)
    assert (types["rating"], types["isbn"], types["tags"]) == (
        "double",
        "string",
        "array",
    )
    df = spark.table(f"{database}.raw_books").select(
        "title", "rating", "isbn", "tags", "month"
    )
    assert_same_rows(
        df, [("old", 4.0, "1", None, "01"), ("new", 4.5, None, ["a"], "02")]
    )
    assert "'isbn'" in caplog.text


def test_only_changed_partitions_are_rescanned(spark, zone, database, monkeypatch):
    write_raw_lines(zone, "2025-01-06", make_json_line())
    write_raw_lines(zone, "2025-01-07", make_json_line())
    initial_types = discover.discover_raw(spark, zone, database)

    days_read = []
    original_key_types = discover.schema_drift.key_types

    def key_types_spy(lines_df):
        days_read.append(collect_sorted_values(lines_df, "day"))
        return original_key_types(lines_df)

    monkeypatch.setattr(discover.schema_drift, "key_types", key_types_spy)
    assert discover.discover_raw(spark, zone, f"{database}_restored") == initial_types
    assert spark.table(f"{database}_restored.raw_books").count() == 2
    write_raw_lines(zone, "2025-01-06", make_json_line(isbn="1"))
    assert "isbn" in discover.discover_raw(spark, zone, database)
    assert days_read == [["06", "06"]]


def test_schema_evolution_updates_column_types_and_keeps_old_files_readable(
    spark, zone, database
):
    write_raw_lines(zone, "2025-01-06", '{"rating": 3, "gone": true}')
    write_raw_lines(zone, "2025-01-08", '{"rating": "Three", "isbn": "x"}')
    changes_df = discover.evolve_raw_schema(spark, zone, database)

    latest_df = changes_df.filter("upload_date = '2025-01-08'").select(
        "column_name", "change"
    )
    assert_same_rows(
        latest_df, [("rating", "retyped"), ("isbn", "added"), ("gone", "missing")]
    )
    df = spark.table(f"{database}.raw_books").drop(*DAY_COLUMNS)
    assert df.dtypes == [("rating", "string"), ("gone", "boolean"), ("isbn", "string")]
    assert_same_rows(df, [("3", True, None), ("Three", None, "x")])


def test_schema_inference_matches_json_parser_on_fuzzed_lines(spark):
    # The corrupted lines are synthetic test data.
    valid_line = (
        r'{"a": "x\":\u00a3:", "b:" : -120, "c\\": ["y", {"d": "\\"}], "e": 10.25e10}'
    )
    rng = Random(2)
    lines = []
    types_by_key = defaultdict(list)
    for _ in range(4000):
        characters = list(valid_line)
        for _ in range(rng.randint(1, 3)):
            characters[rng.randrange(len(valid_line))] = rng.choice([*'"\\:, \t01', ""])
        lines.append("".join(characters))
        with suppress(ValueError):
            for key, value in json.loads(lines[-1]).items():
                types_by_key[key].append(JSON_TYPES[type(value)])

    expected = [
        (key, reduce(widen, types), len(types)) for key, types in types_by_key.items()
    ]
    inferred_df = infer_schema(spark.createDataFrame(zip(lines), "line string"))
    assert_same_rows(inferred_df.drop("unfilled"), expected)


def test_keys_are_sanitized_to_unique_column_names():
    keys = ["Title", "title", "year", "a.b", "a b", ""]
    assert column_names(keys) == ["Title_2", "title", "year_2", "a_b", "a_b_2", "_"]


def test_discovery_handles_record_with_thousands_of_keys(spark, zone, database):
    write_raw_lines(
        zone, "2025-01-06", json.dumps({f"isbn {n}": n for n in range(4100)})
    )
    assert len(discover.discover_raw(spark, zone, database)) == 4100
    assert collect_sorted_values(spark.table(f"{database}.raw_books"), "isbn_4099") == [
        4099
    ]


def test_parsing_inference_and_validation_agree_on_which_lines_are_records(spark):
    # The edge-case lines are synthetic test data.
    duplicate_key_json = '{"k":1,"k":"x"}'
    edge_case_lines = [
        make_json_line(page=1, extra=0).replace(
            '"extra": 0', f'"extra": {duplicate_key_json}'
        ),
        make_json_line(page=2, rating=0).replace(
            '"rating": 0', f'"rating": {duplicate_key_json}'
        ),
        make_json_line(page=3, title={"a:": " b", "c": [":", "d"]}),
        make_json_line(page=4, title=' :" ', rating="4"),
        make_json_line(page=5) + '],"line_ended":true} junk',
        make_json_line(page=6) + '],"seal":0} junk',
    ]
    lines_df = spark.createDataFrame(
        enumerate(edge_case_lines, 1), "n int, line string"
    )
    default_title = make_book()["title"]
    expected_records = [
        (1, default_title, 4),
        (2, default_title, None),
        (3, '{"a:":" b","c":[":","d"]}', 4),
    ]
    expected_records += [(4, ' :" ', None)]
    assert_same_rows(
        parse_records(lines_df).select("page", "title", "rating"), expected_records
    )
    inferred_df = infer_schema(lines_df).filter("column_name IN ('page', 'extra')")
    assert_same_rows(inferred_df, [("page", "bigint", 4, 0), ("extra", "struct", 1, 3)])
    expected_violations = [(n, "wrong_type") for n in (2, 3, 4)] + [
        (n, "not_an_object") for n in (5, 6)
    ]
    assert_same_rows(
        find_schema_violations(lines_df).select("n", "fault"), expected_violations
    )


def test_curated_discovery_does_not_reread_old_files(spark, zone, database):
    append_curated(
        curate(make_df(spark, "raw_books", [make_book()])).withColumn("isbn", lit("x")),
        zone,
    )
    discover.discover_curated(spark, zone, database)
    [file] = data_files(zone)
    file.write_bytes(b"damaged on purpose")
    os.utime(file, (1e9, 1e9))
    append_curated(curate(make_df(spark, "raw_books", [make_book()])), zone)
    discover.discover_curated(spark, zone, f"{database}_restored")
    assert "isbn" in spark.table(f"{database}_restored.curated_books").columns


def test_curated_discovery_picks_up_new_bands_and_columns(spark, zone, database):
    append_curated(curate(make_df(spark, "raw_books", [make_book(rating=5)])), zone)
    discover.discover_curated(spark, zone, database)
    assert spark.table(f"{database}.curated_books").schema == CURATED_SCHEMA

    low_band_df = curate(make_df(spark, "raw_books", [make_book(rating=1)]))
    append_curated(low_band_df.withColumn("isbn", lit("x")), zone)
    discover.discover_curated(spark, zone, database)
    df = spark.table(f"{database}.curated_books")
    assert_same_rows(df.select(df.columns[-2:]), [(None, "high"), ("x", "low")])


def test_managed_table_is_never_replaced(spark, zone, database):
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.curated_books")
    with pytest.raises(ValueError, match="not an external table"):
        discover.discover_curated(spark, zone, database)
    assert spark.table(f"{database}.curated_books").count() == 3


def test_corrupt_lines_are_quarantined_unchanged(spark, zone, tmp_path):
    # The corrupt lines are synthetic test data.
    corrupt_lines = [
        ' {"title": "cut',
        make_json_line() + make_json_line(),
        "[1]",
        "café\r closed",
    ]
    write_raw_lines(
        zone, "2025-01-06", make_json_line() + "\r", "", "  ", *corrupt_lines
    )
    assert scan_raw_zone(spark, zone, f"{tmp_path}/bad").count() == 1

    [file] = data_files(tmp_path / "bad")
    assert file.parent.relative_to(tmp_path) == Path("bad/year=2025/month=01/day=06")
    assert sorted(file.read_bytes().decode().split("\n")[:-1]) == sorted(corrupt_lines)
