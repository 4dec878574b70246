"""Tests for publishing the typed raw table and the dashboard star schema."""

import json

from shelflake.jobs.publish import TYPED_RAW_TABLE, publish_mart, publish_typed_raw
from shelflake.operators import mart
from shelflake.operators.sellers import seller_tag_report
from shelflake.plans import listings
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import make_book, make_df, write_raw_lines


def test_publishes_external_table_with_typed_nested_columns(spark, tmp_path, database):
    seller = {"code": "7", "Code": 1, "a b": [1, 2.5]}
    records = [
        {"seller": seller, "tags": ["a", "a", None], "discount": 5},
        {"seller": {"code": 7}, "tags": ["a", 4], "discount": 2.5, "sponsored": True},
        {"seller": {}, "tags": [], "review_count": "many", "empty": {}},
    ]
    write_raw_lines(
        tmp_path / "raw", "2025-01-06", '{"review_count": 3}', "not a record"
    )
    write_raw_lines(tmp_path / "raw", "2025-01-07", *map(json.dumps, records))
    typed_df = publish_typed_raw(
        spark, f"{tmp_path}/raw", f"{tmp_path}/typed", database
    )

    assert (
        spark.catalog.getTable(f"{database}.{TYPED_RAW_TABLE}").tableType == "EXTERNAL"
    )
    assert (
        dict(typed_df.dtypes)["seller"]
        == "struct<code:string,Code_2:bigint,a_b:array<double>>"
    )
    assert_same_rows(typed_df.groupBy("day").count(), [("06", 1), ("07", 3)])
    expected = [("7", "a", 2, 1, 3.75), ("7", "4", 1, 1, 2.5), (None, None, 2, 0, None)]
    assert_same_rows(seller_tag_report(typed_df), [(*row, None) for row in expected])


def test_facts_reference_point_in_time_listing_version(spark, mixed_dir):
    facts_df = listings.dashboard_mart(spark, mixed_dir)
    assert_matches_sql(
        facts_df.drop("listing_key"), listings.DAILY_FACTS_SQL, mixed_dir
    )
    versions = set(
        facts_df.select("listing_key", "shop_id", "detail_url", "valid_from").collect()
    )
    assert (
        len(versions)
        == len({row[0] for row in versions})
        == len({row[1:] for row in versions})
    )


def test_rebuild_is_idempotent_and_invalid_dimensions_are_detected(
    spark, tmp_path, database
):
    raw_df = make_df(spark, "raw_books", [make_book()])
    shops_df = make_df(spark, "shops", [])
    for _ in range(2):
        star = publish_mart(raw_df, shops_df, str(tmp_path), database)
    assert mart.flatten(star).count() == 1
    invalid_star = star._replace(
        dim_shop=shops_df, dim_date=star.dim_date.union(star.dim_date)
    )
    assert mart.find_invalid_dimensions(invalid_star) == ["dim_shop", "dim_date"]
