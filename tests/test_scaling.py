"""Tests for query scalability: pruning, shuffle counts and skew handling."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, sqrt, when

from shelflake.operators import crawls, reports, sequences, skew
from shelflake.operators.skew import detect_hot_keys, join_summary
from shelflake.plans import listings
from shelflake.plans.curation import curate_catalogue
from shelflake.plans.workspace import (
    curated_books,
    create_populated_curated_zone,
    read_pages_and_runs,
)
from shelflake.session import temporary_settings, apply_tuning_defaults
from shelflake.sources.curated_zone import append_curated, read_curated
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_values
from tests.rows import data_files


def get_scan_detail(df: DataFrame, label: str) -> str:
    return re.search(rf"{label}: (.*)", get_physical_plan(df))[1]


@pytest.fixture(scope="module")
def stored(spark, small_dir) -> DataFrame:
    return read_curated(spark, create_populated_curated_zone(spark, small_dir))


def test_curation_has_no_shuffles_or_python_udfs(spark, small_dir):
    assert not re.search(
        "Exchange|Python", get_physical_plan(curated_books(spark, small_dir))
    )


def test_report_prunes_unused_raw_columns(spark, small_dir):
    report_df = reports.price_by_rating(curated_books(spark, small_dir))
    assert (
        get_scan_detail(report_df, "ReadSchema")
        == "struct<price_raw:string,rating:int>"
    )


def test_filters_are_pushed_down_to_scan(stored):
    assert "= high" in get_scan_detail(
        reports.cheapest_in_band(stored), "PartitionFilters"
    )
    pushed_filters = get_scan_detail(reports.top_affordable(stored), "PushedFilters")
    assert (
        "LessThan(price_gbp,20.0)" in pushed_filters
        and "EqualTo(in_stock,true)" in pushed_filters
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.curated_preview,
        reports.top_affordable,
        reports.best_value,
        reports.cheapest_in_band,
    ],
)
def test_top_n_reports_avoid_global_sort(stored, report):
    plan = get_physical_plan(report(stored))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_per_shop_ranking_applies_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 15, Partial" in get_physical_plan(
        listings.best_value_per_shop(spark, small_dir)
    )


def test_selective_load_from_many_tasks_writes_one_file_per_band(spark, tmp_path):
    df = spark.range(0, 50_000_000, 1, 16).filter("id % 1000000 = 0")
    append_curated(df.withColumn("rating_band", lit("low")), str(tmp_path))
    assert len(data_files(tmp_path)) == 1


def test_html_is_filtered_at_scan_then_shuffled_and_sorted_once(spark, small_dir):
    pages_df, runs_df = read_pages_and_runs(spark, small_dir)
    plan = get_physical_plan(
        crawls.select_valid_pages(pages_df, crawls.run_outcomes(pages_df, runs_df))
    )
    html_nodes = [node for node in plan.split("\n\n") if "html#" in node]
    node_types = [re.match(r"\s*\(\d+\) (\w+)", node)[1] for node in html_nodes]
    assert (
        node_types.count("Scan")
        == node_types.count("Exchange")
        == node_types.count("Sort")
        == 1
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(status,400\)", html_nodes[node_types.index("Scan")]
    )


def test_html_of_dry_and_failed_runs_is_prefiltered_unless_broadcast_limit_is_exceeded(
    spark, small_dir, monkeypatch
):
    pages_df, runs_df = read_pages_and_runs(spark, small_dir)
    outcomes_df = crawls.run_outcomes(pages_df, runs_df.filter("NOT dry_run"))
    excluded_runs_df = runs_df.join(
        outcomes_df.filter("outcome != 'failed'"), "run_id", "left_anti"
    )
    unfiltered_counts = []
    original_with_html = crawls.with_html

    def spy_with_html(selected_df: DataFrame, html_df: DataFrame) -> DataFrame:
        unfiltered_counts.append(html_df.join(excluded_runs_df, "run_id").count())
        return original_with_html(selected_df, html_df)

    monkeypatch.setattr(crawls, "with_html", spy_with_html)
    valid_pages_df = crawls.select_valid_pages(pages_df, outcomes_df)
    monkeypatch.setattr(skew, "BROADCAST_IDS", 0)
    assert sorted(crawls.select_valid_pages(pages_df, outcomes_df).collect()) == sorted(
        valid_pages_df.collect()
    )
    assert unfiltered_counts[0] == 0 < unfiltered_counts[1]


def test_named_query_does_not_modify_session_config(spark, small_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert not curate_catalogue(session, small_dir).isEmpty()
    assert session.conf.getAll == original_conf


def test_detects_hot_keys_only_in_skewed_columns(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 50) AS hot", "id % 50 AS even"
    )
    assert collect_sorted_values(
        df.filter(detect_hot_keys(df, ["hot"])).select("hot").distinct(), "hot"
    ) == [-1]
    assert detect_hot_keys(df, ["even"]) is None


def test_window_functions_match_on_split_and_unsplit_keys(spark):
    df = spark.range(600).selectExpr(
        "id % 3 AS key", "id", "pmod(xxhash64(id), 50) AS value"
    )
    value = col("value")
    nullable_value = when(value > 20, value)
    window_functions = {
        "previous": sequences.lag_value(nullable_value),
        "following": sequences.lead_value(nullable_value),
        "total_before": sequences.total_before(value),
        "total_after": sequences.total_after(value),
        "lowest_before": sequences.running_min(nullable_value),
        "lowest_after": sequences.running_min(nullable_value, ahead=True),
        "last_few": sequences.last_few(value, 5),
    }
    split_ordering = sequences.Ordering(("key",), ("id",), stretch=floor(sqrt("id")))
    unsplit_ordering = replace(split_ordering, stretch=None)
    assert_same_rows(
        split_ordering.annotate(df, **window_functions),
        unsplit_ordering.annotate(df, **window_functions),
    )


def test_join_summary_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(0, 50_000, 1, 8).selectExpr(
        "if(id % 50 = 0, id, -1) AS key", "xxhash64(id)"
    )
    with temporary_settings(spark, skew_join_conf):
        joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 50_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_tuning_defaults_preserve_user_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "9m")
    assert (
        apply_tuning_defaults(session).conf.get("spark.sql.files.openCostInBytes")
        == "9m"
    )
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
