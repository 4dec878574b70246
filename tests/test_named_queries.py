"""Tests comparing each named query with its reference SQL on edge-case and empty inputs."""

import re
from pathlib import Path

import pytest

from shelflake.plans.registry import get_queries, get_sql_statements
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
)

QUERIES = get_queries()
SQL_STATEMENTS = get_sql_statements()
END_TO_END_QUERIES = [
    name for name, query in QUERIES.items() if not query.__module__.endswith("steps")
]

ORDERED_QUERIES = [
    "curated_preview",
    "top_affordable",
    "price_by_rating",
    "band_summary",
    "best_value",
    "cheapest_in_band",
    "sort_rows",
    "ordinal_sort",
]
PRICE_RANKING_QUERIES = [
    "price_outliers",
    "price_rank_in_shop",
    "price_rating_correlation",
    "shop_price_percentiles",
]
KEY_HISTORY_QUERIES = [
    "band_transitions",
    "changed_pages",
    "lowest_price_30_days",
    "price_history",
    "run_diff",
    "run_quality_gate",
    "stockout_spells",
    "stream_price_drops",
]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, mixed_dir, name):
    result_df = QUERIES[name](spark, mixed_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, SQL_STATEMENTS[name], mixed_dir)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text("utf-8")
    assert set(re.findall(r"^\| `(\w+)`", docs, re.MULTILINE)) == QUERIES.keys()


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_row_order_matches_reference_sql(spark, small_dir, name):
    expected = connect_duckdb(small_dir).sql(SQL_STATEMENTS[name]).fetchall()
    assert_same_rows(QUERIES[name](spark, small_dir).collect(), expected, ordered=True)


@pytest.mark.usefixtures("few_rows_are_heavy")
@pytest.mark.parametrize("name", PRICE_RANKING_QUERIES + KEY_HISTORY_QUERIES)
def test_splitting_hot_keys_preserves_results(spark, mixed_dir, name):
    assert_matches_sql(QUERIES[name](spark, mixed_dir), SQL_STATEMENTS[name], mixed_dir)


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result_df, SQL_STATEMENTS[name], empty_dir)
    elif name == "approx_distinct_listings":
        assert_same_rows(result_df, [(None, None, 0, 0)])
    else:
        assert result_df.isEmpty()
