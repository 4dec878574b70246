"""Compare queries over fetched pages with a pure-Python reference implementation."""

import json

import pytest

from shelflake.plans import curation, ingestion, steps, streams
from shelflake.schemas import RAW_FIELDS
from tests import brute_force, html_tree, rows
from tests.brute_force import group_by, is_error, select_columns
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def pages(mixed_tables) -> list[dict]:
    return brute_force.deduplicate_pages(mixed_tables["fetched_pages"])


@pytest.fixture(scope="module")
def runs(mixed_tables) -> dict[int, dict]:
    return {run["run_id"]: run for run in mixed_tables["crawl_runs"]}


@pytest.fixture(scope="module")
def cards(pages) -> list[dict]:
    return [card for page in pages for card in brute_force.extract_cards(page)]


@pytest.fixture(scope="module")
def records(cards, runs) -> list[dict]:
    """Return one raw record per card, with a null detail_url if its run is unknown."""

    def build_record(card: dict) -> dict:
        if card["run_id"] in runs:
            return brute_force.build_raw_record(card, runs[card["run_id"]])
        return brute_force.build_raw_record(card, rows.run(card["run_id"])) | {
            "detail_url": None
        }

    assert any(card["run_id"] not in runs for card in cards)
    return list(map(build_record, cards))


def assert_matches_records(result, expected: list[dict]) -> None:
    assert expected
    assert_same_rows(result, select_columns(expected, result.columns))


def test_extract_cards(spark, mixed_dir, cards):
    assert_matches_records(ingestion.extract_cards(spark, mixed_dir), cards)


def test_ingest_catalogue(spark, mixed_dir, mixed_tables):
    expected = brute_force.landed_records(mixed_tables)
    assert_matches_records(ingestion.ingest_catalogue(spark, mixed_dir), expected)


def test_pages_to_report(spark, mixed_dir, mixed_tables):
    expected = brute_force.prices_by_rating(brute_force.landed_records(mixed_tables))
    assert_same_rows(
        curation.pages_to_report(spark, mixed_dir).collect(), expected, ordered=True
    )


def test_previews(spark, mixed_dir, pages, runs):
    expected = []
    for run in runs.values():
        run_records, _ = brute_force.crawl(run, pages)
        for n, record in enumerate(run_records[:3], 1):
            fields = {name: record[name] for name in RAW_FIELDS}
            record_json = json.dumps(fields, ensure_ascii=False, separators=(",", ":"))
            expected.append(
                record
                | {
                    "n": n,
                    "total_records": len(run_records),
                    "record_json": record_json,
                }
            )

    assert_matches_records(steps.json_preview(spark, mixed_dir), expected)
    dry_run_records = [
        record for record in expected if runs[record["run_id"]]["dry_run"]
    ]
    assert_matches_records(ingestion.ingest_dry_run(spark, mixed_dir), dry_run_records)


def test_stamp_provenance(spark, mixed_dir, pages, runs):
    expected = [
        record for run in runs.values() for record in brute_force.crawl(run, pages)[0]
    ]
    assert_matches_records(steps.stamp_provenance(spark, mixed_dir), expected)


@pytest.mark.parametrize(
    "step",
    [
        steps.extract_title,
        steps.extract_price_text,
        steps.extract_rating,
        steps.extract_availability,
        steps.extract_detail_url,
    ],
)
def test_single_field_extraction(spark, mixed_dir, records, step):
    assert_matches_records(step(spark, mixed_dir), records)


def test_stream_pages_to_curated(spark, mixed_dir, records, runs):
    non_dry_run_ids = {run_id for run_id, run in runs.items() if not run["dry_run"]}
    eligible_records = [
        r for r in records if r["status"] == 200 and r["run_id"] in non_dry_run_ids
    ]
    assert_matches_records(
        streams.stream_pages_to_curated(spark, mixed_dir),
        brute_force.curated(eligible_records),
    )


def test_records_per_page(spark, mixed_dir, pages):
    non_error_pages = [page for page in pages if not is_error(page["status"])]
    expected = [
        page | {"records": len(brute_force.extract_cards(page))}
        for page in non_error_pages
    ]
    assert_matches_records(ingestion.records_per_page(spark, mixed_dir), expected)


def test_strict_card_validation(spark, mixed_dir, cards):
    non_error_cards = [card for card in cards if not is_error(card["status"])]
    expected = [
        card | {"fault": fault}
        for card in non_error_cards
        for fault in brute_force.find_card_faults(card)
    ]
    assert_matches_records(ingestion.strict_card_validation(spark, mixed_dir), expected)


def test_strict_ingest_failures(spark, mixed_dir, pages, runs):
    expected = []
    for run in runs.values():
        run_records, error = brute_force.crawl(run, pages)
        if error:
            reason = f"status_{error['status']}" if error["status"] else "no_response"
            expected.append(error | {"reason": reason})
        expected += [
            card | {"reason": card["faults"][0]}
            for card in run_records
            if card["faults"]
        ][:1]
    assert_matches_records(ingestion.strict_ingest_failures(spark, mixed_dir), expected)


def test_selector_coverage(spark, mixed_dir, pages, runs):
    def get_shop_day_key(page: dict) -> tuple:
        return runs[page["run_id"]]["shop_id"], page["fetched_at"].date()

    expected = []
    eligible_pages = [
        page for page in pages if page["status"] == 200 and page["run_id"] in runs
    ]
    for key, group in group_by(eligible_pages, get_shop_day_key).items():
        cards_per_page = [brute_force.extract_cards(page) for page in group]
        group_cards = [card for page_cards in cards_per_page for card in page_cards]
        fields = ["link_text", "price_text", "rating_classes", "availability_text"]
        null_counts = [
            sum(card[field] is None for card in group_cards) for field in fields
        ]
        expected.append(
            (*key, len(group), cards_per_page.count([]), len(group_cards), *null_counts)
        )
    assert_same_rows(ingestion.selector_coverage(spark, mixed_dir), expected)


def test_extract_with_selectors(spark, mixed_dir, mixed_tables):
    expected = []
    for page in mixed_tables["pages"]:
        page_records = html_tree.find_records(
            page["html"], "body", ingestion.ARTICLE_FIELDS
        )
        for position, (heading, advert, link, footer) in enumerate(page_records, 1):
            heading, advert, footer = map(
                brute_force.stripped, (heading, advert, footer)
            )
            expected.append((page["page_id"], position, heading, advert, link, footer))
    assert_same_rows(ingestion.extract_with_selectors(spark, mixed_dir), expected)
