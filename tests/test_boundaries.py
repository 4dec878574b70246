"""Boundary-condition tests for the analytical queries, with hand-computed expected results."""

from datetime import date

import pytest

from shelflake.plans.registry import get_queries
from tests.compare import assert_same_rows
from tests.rows import (
    BASE_URL,
    at,
    make_book,
    to_iso_utc,
    make_response,
    run,
    make_upload,
    write_tables,
)

SHOPS = [
    {"shop_id": shop_id, "host": f"shop{shop_id}.example"} for shop_id in (1, 2, 3)
]


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(
        query_name: str, columns: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        result = get_queries()[query_name](
            spark, write_tables(tmp_path, shops=SHOPS, **tables)
        )
        assert_same_rows(result.select(columns.split()), expected)

    return assert_query_result


def make_observation(
    price: float = 1, url: str = "a", shop_id: int = 1, **offset: float
) -> dict:
    scraped_at = to_iso_utc(at(**offset))
    return make_book(
        price_raw=f"£{price:.2f}",
        detail_url=url,
        shop_id=shop_id,
        scraped_at=scraped_at,
    )


def test_price_history_versions_on_change_and_uses_lowest_price_per_timestamp(expect):
    books = [
        make_observation(10),
        make_observation(10, days=1),
        make_observation(12, days=2),
        make_observation(9.9, days=2),
        make_observation(10, days=3),
    ]
    expected = [
        (1, 10.0, None, at(days=2)),
        (2, 9.9, -0.1, at(days=3)),
        (3, 10.0, 0.1, None),
    ]
    expect(
        "price_history",
        "version price_gbp change_gbp valid_to",
        expected,
        raw_books=books,
    )


def test_lowest_price_window_includes_720_hour_boundary(expect):
    books = [make_observation(5, "a"), make_observation(5, "b", microseconds=-1)]
    books += [make_observation(9, url, hours=1) for url in "ab"] + [
        make_observation(6, url, hours=720) for url in "ab"
    ]
    expected = [("a", 5.0, False), ("b", 9.0, True)]
    expect(
        "lowest_price_30_days",
        "detail_url lowest_30d new_low",
        expected,
        raw_books=books,
    )


def test_stockout_ignores_unknown_availability_and_can_be_open_ended(expect):
    states = ["Sold out", "Unknown", "in stock", "In stock", "Sold out"]
    books = [
        make_observation(days=day) | {"availability": state}
        for day, state in enumerate(states)
    ]
    expected = [(at(), at(days=3), 2), (at(days=4), None, 1)]
    expect(
        "stockout_spells", "out_from back_at observations", expected, raw_books=books
    )


def test_band_transitions_skip_unrated_observations(expect):
    books = [
        make_observation(days=day) | {"rating": rating}
        for day, rating in enumerate([5, 4, 0, 3, 2])
    ]
    expected = [("high", "high", 0.5), ("high", "medium", 0.5), ("medium", "low", 1.0)]
    expect("band_transitions", "from_band to_band share", expected, raw_books=books)


def test_daily_prices_forward_fill_at_most_seven_days(expect):
    expected = [(date(2025, 1, 6 + age), 5.0, age) for age in range(8)] + [
        (date(2025, 1, 15), 6.0, 0)
    ]
    books = [make_observation(5), make_observation(6, days=9)]
    expect("daily_prices", "price_date price_gbp age_days", expected, raw_books=books)


def test_weekly_index_ends_weeks_on_sunday_and_matches_only_consecutive_weeks(expect):
    books = [make_observation(10, url, microseconds=-1) for url in "ab"]
    books += [
        make_observation(20, "a"),
        make_observation(80, "b"),
        make_observation(1, "a", days=14),
    ]
    expected = [(date(2024, 12, 30), 0, 100.0), (date(2025, 1, 6), 2, 400.0)]
    expected += [(date(2025, 1, 20), 0, 400.0)]
    expect(
        "weekly_price_index",
        "week_start matched price_index",
        expected,
        raw_books=books,
    )


def test_run_diff_orders_runs_by_start_time(expect):
    prices_by_run = {
        2: {"a": 1, "b": 2, "c": 3, "d": 4},
        1: {"a": 1, "b": 2.01, "e": 5},
    }
    books = [
        make_observation(price, url) | {"run_id": n}
        for n in prices_by_run
        for url, price in prices_by_run[n].items()
    ]
    runs = [run(1, started_at=at(hours=2)), run(2), run(3, started_at=at(hours=1))]
    columns = "run_id previous_run_id added removed repriced unchanged"
    expect("run_diff", columns, [(1, 2, 1, 2, 1, 1)], raw_books=books, crawl_runs=runs)


def test_request_at_exact_crawl_delay_is_not_too_soon(expect):
    pages = [
        make_response(1, 1),
        make_response(1, 2, 404),
        make_response(1, 2, 404),
        make_response(1, 5, 500),
    ]
    pages += [make_response(1, 3, None, fetched_at=at(seconds=3, microseconds=-1))]
    expected = [(4, 1, 1, 1, 1), *[(0, 0, 0, 0, 0)] * 2]
    columns = "requests not_found errors no_response too_soon"
    expect("fetch_health", columns, expected, fetched_pages=pages, crawl_runs=[run(1)])


def test_changed_pages_compares_with_last_successful_fetch(expect):
    fetches = [(200, "a"), (500, "b"), (200, "a"), (200, "a ")]
    pages = [
        make_response(n, 1, status, html=html)
        for n, (status, html) in enumerate(fetches, 1)
    ]
    tables = {"fetched_pages": pages, "crawl_runs": [run(n) for n in range(1, 5)]}
    expected = [(1, None, "first"), (3, 1, "same"), (4, 3, "changed")]
    expect("changed_pages", "run_id previous_run_id state", expected, **tables)


def test_reconcile_runs_assigns_first_matching_state(expect):
    tables = {
        "crawl_runs": [run(2, dry_run=True), *map(run, range(3, 7))],
        "raw_books": [make_book(run_id=n) for n in (1, 2, 3)],
        "raw_files": [
            make_upload(1, run_id=3),
            make_upload(2, run_id=4),
            make_upload(3, run_id=4),
        ],
        "fetched_pages": [make_response(4, 1), make_response(5, 1)],
    }
    states = ["unknown_run", "dry_run", "in_table", "landed", "fetched", "no_data"]
    expected = [(n, state, int(n == 4)) for n, state in enumerate(states, 1)]
    expect("reconcile_runs", "run_id state repeated_files", expected, **tables)


def test_price_at_exactly_five_times_median_is_not_an_outlier(expect):
    books = [make_observation(price) for price in (1.99, 2, 10, 50, 50.01)] + [
        make_observation(1, "b"),
        make_observation(99, "b"),
    ]
    expected = [(1.99, "low"), (50.01, "high")]
    expect("price_outliers", "price_gbp direction", expected, raw_books=books)


def test_cross_shop_prices_use_latest_price_per_shop(expect):
    books = [
        make_observation(1, shop_id=1),
        make_observation(9, shop_id=1, days=1),
        make_observation(4, shop_id=3),
    ]
    books += [
        make_observation(4, shop_id=2) | {"title": " SALT  and stone"},
        make_observation() | {"title": "Alone"},
    ]
    columns = "shop_count min_price median_price max_price cheapest_host"
    expect(
        "cross_shop_prices",
        columns,
        [(3, 4.0, 4.0, 9.0, "shop2.example")],
        raw_books=books,
    )


def test_shop_overlap_breaks_ties_by_shop_id(expect):
    titles_by_shop = {1: "abcd", 2: "Ab", 3: "cd"}
    books = [
        make_book(shop_id=shop_id, title=title)
        for shop_id, titles in titles_by_shop.items()
        for title in titles
    ]
    expected = [(1, 1, 2, 0.5), (1, 2, 3, 0.5), (2, 1, 1, 0.5), (3, 1, 1, 0.5)]
    expect(
        "shop_overlap", "shop_id place other_shop_id jaccard", expected, raw_books=books
    )


def test_later_dry_run_does_not_supersede_failed_crawl(expect):
    runs = [run(n, started_at=at(hours=n), dry_run=n == 3) for n in (1, 2, 3)]
    pages = [make_response(1, 1, 403), make_response(2, 5, 429), make_response(3, 1)]
    expected = [(2, f"{BASE_URL}/page-5.html", True)]
    tables = {"fetched_pages": pages, "crawl_runs": runs}
    expect("refetch_plan", "run_id page_url is_transient", expected, **tables)


def test_expiring_uploads_reports_only_days_with_uncommitted_files(expect):
    files = [
        make_upload(1, uploaded_at=at(microseconds=-1)),
        make_upload(2),
        make_upload(3),
    ]
    bookmarks = [
        {
            "file_id": n,
            "attempt_id": 1,
            "read_at": at(),
            "committed_at": at() if n < 3 else None,
        }
        for n in (1, 2, 3)
    ]
    tables = {"raw_files": files, "job_bookmarks": bookmarks}
    expected = [(2, 1, date(2025, 2, 5))]
    expect("expiring_uploads", "files uncurated_files expires_on", expected, **tables)
