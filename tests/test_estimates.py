"""Compare sketches and samples with exact results, and iterative fits with Python references."""

from collections import Counter
from datetime import timedelta
from math import exp, log
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length

from shelflake.jobs.upkeep import store_daily_sketches
from shelflake.operators import shops, sketches
from shelflake.operators.sampling import stratified_sample
from shelflake.plans import estimates, prices
from shelflake.plans.shared_sql import HAS_LISTING_URL, TIMESTAMPED
from shelflake.plans.workspace import raw_books
from shelflake.sources import scratch
from tests import brute_force
from tests.brute_force import group_by, select_columns
from tests.compare import (
    assert_rows_subset,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
)
from tests.rows import at, make_book, make_df, to_iso_utc


def close_to(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


@pytest.fixture(scope="module")
def priced(mixed_tables) -> list[dict]:
    return brute_force.curate_with_finite_prices(mixed_tables["raw_books"])


def test_approx_distinct_listings(spark, mixed_dir):
    exact = connect_duckdb(mixed_dir).sql(
        f"""SELECT shop_id, concat_ws('-', year, month, day) AS upload_day,
                   count(*), count(DISTINCT detail_url)
            FROM raw_books WHERE {HAS_LISTING_URL} GROUP BY GROUPING SETS (shop_id, upload_day, ())"""
    )
    result = collect_rows(estimates.approx_distinct_listings(spark, mixed_dir))
    assert {r[:3]: r[3] for r in result} == {
        r[:3]: close_to(r[3]) for r in exact.fetchall()
    }


def test_approx_rolling_listings(spark, mixed_dir):
    observations = connect_duckdb(mixed_dir).sql(
        f"SELECT shop_id, seen_at::DATE, detail_url FROM {TIMESTAMPED}"
    )
    by_shop_day = group_by(observations.fetchall(), lambda row: row[:2])
    expected = {}
    for shop, date in by_shop_day:
        window = [
            by_shop_day.get((shop, date - timedelta(offset)), []) for offset in range(7)
        ]
        urls = {url for day_rows in window for _, _, url in day_rows}
        expected[shop, date, sum(map(bool, window))] = close_to(len(urls))
    result = collect_rows(estimates.approx_rolling_listings(spark, mixed_dir))
    assert {row[:3]: row[3] for row in result} == expected


def test_daily_sketches_have_bounded_size_and_idempotent_loads(spark, tmp_path):
    books = [
        make_book(detail_url=f"b{n}", scraped_at=to_iso_utc(at(days=n % 2)))
        for n in range(60_000)
    ]
    for _ in range(2):
        sketches_df = store_daily_sketches(
            make_df(spark, "raw_books", books), str(tmp_path)
        )
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000
    rolling_counts = collect_rows(
        sketches.rolling_listings(sketches_df).select("active_days", "listings_7d")
    )
    assert dict(rolling_counts) == {1: close_to(30_000), 2: close_to(60_000)}


def test_approx_price_quantiles(spark, mixed_dir, priced):
    groups = group_by(priced, lambda row: row["rating"])
    result = collect_rows(estimates.approx_price_quantiles(spark, mixed_dir))
    assert len(result) == 5 * len(groups)
    for rating, percentile, book_count, price in result:
        sorted_prices = sorted(row["price_gbp"] for row in groups[rating])
        ranks = [rank for rank, value in enumerate(sorted_prices, 1) if value == price]
        assert book_count == len(sorted_prices)
        assert (
            min(abs(rank - book_count * percentile / 100) for rank in ranks)
            <= 0.005 * book_count + 1
        )


def test_stratified_review_sample(spark, mixed_dir, mixed_tables):
    curated = brute_force.curated(mixed_tables["raw_books"])
    stratum_sizes = Counter(select_columns(curated, ["shop_id", "rating_band"]))
    sample = estimates.stratified_review_sample(spark, mixed_dir).toArrow()

    sample_sizes = Counter(row[:3] for row in collect_rows(sample))
    assert sample_sizes == {
        (*stratum, size): min(size, 5) for stratum, size in stratum_sizes.items()
    }
    sampled_rows = sample.drop_columns("stratum_rows")
    assert_rows_subset(sampled_rows, select_columns(curated, sampled_rows.column_names))


def test_stratified_sample_is_uniform_with_duplicates_and_order_independent(spark):
    # Each stratum has 15 copies of the value 0 and one row of each value from 1 to 5.
    df = spark.range(40_000).selectExpr(
        "id div 20 AS stratum", "greatest(id % 20 - 14, 0) AS v"
    )
    sample = stratified_sample(df, ["stratum"], size=4).toArrow()
    counts = Counter(sample["v"].to_pylist())
    assert counts.pop(0) == pytest.approx(6000, abs=120)
    assert list(counts.values()) == pytest.approx([400] * 5, abs=70)

    reordered_df = df.orderBy(desc("v")).repartition(3)
    assert_same_rows(stratified_sample(reordered_df, ["stratum"], size=4), sample)


def test_price_tiers(spark, mixed_dir, priced):
    prices_gbp = [row["price_gbp"] for row in priced]
    previous_tiers, tiers = None, [row["price_category"] for row in priced]
    while tiers != previous_tiers:
        clusters = {
            t: [p for p, tier in zip(prices_gbp, tiers) if tier == t]
            for t in set(tiers)
        }
        centroids = sorted(
            (fmean(map(log, tier_prices)), tier)
            for tier, tier_prices in clusters.items()
        )
        previous_tiers = tiers
        tiers = [
            min((abs(c - log(p)), c, tier) for c, tier in centroids)[2]
            for p in prices_gbp
        ]
    expected = [
        (t, len(clusters[t]), exp(c), min(clusters[t]), max(clusters[t]))
        for c, t in centroids
    ]
    assert_same_rows(prices.price_tiers(spark, mixed_dir), expected)


def fit_price_levels(books: list[dict], iterations: int) -> list[tuple]:
    offers = group_by(
        books, lambda row: (brute_force.title_key(row["title"]), row["shop_id"])
    )
    cells = [
        (*key, fmean(log(row["price_gbp"]) for row in rows))
        for key, rows in offers.items()
    ]
    by_title = group_by(cells, lambda cell: cell[0])
    by_title = {
        title: group for title, group in by_title.items() if title and len(group) > 1
    }
    by_shop = group_by(
        (cell for group in by_title.values() for cell in group), lambda cell: cell[1]
    )
    shop_effects = dict.fromkeys(by_shop, 0.0)
    for _ in range(iterations):
        title_effects = {
            t: fmean(y - shop_effects[s] for _, s, y in group)
            for t, group in by_title.items()
        }
        shop_effects = {
            s: fmean(y - title_effects[t] for t, _, y in group)
            for s, group in by_shop.items()
        }
    return [
        (shop, len(by_shop[shop]), exp(effect)) for shop, effect in shop_effects.items()
    ]


def test_shop_price_levels(spark, mixed_dir, priced):
    assert_same_rows(
        prices.shop_price_levels(spark, mixed_dir), fit_price_levels(priced, 20)
    )


def test_price_level_iteration_count_is_configurable(spark, mixed_dir, priced):
    levels_df = shops.shop_price_levels(raw_books(spark, mixed_dir), sweeps=3)
    assert_same_rows(levels_df, fit_price_levels(priced, 3))


def test_price_level_iterations_avoid_single_partition_shuffle(
    spark, mixed_dir, monkeypatch
):
    plans, original_store = [], scratch.store

    def store_spy(df, path):
        plans.append(get_physical_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(scratch, "store", store_spy)
    levels_df = shops.shop_price_levels(raw_books(spark, mixed_dir), sweeps=2)
    assert not any(
        "SinglePartition" in plan for plan in [*plans, get_physical_plan(levels_df)]
    )
