"""Row-by-row reference implementation of the ingestion and curation rules in plain Python."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from decimal import ROUND_HALF_UP, Decimal
from math import isfinite, isnan

from shelflake.functions.markup import Field
from shelflake.schemas import RAW_FIELDS
from tests.html_tree import parse
from tests.rows import to_iso_utc

RATING_BY_WORD = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def select_columns(rows: Iterable[dict], columns: Iterable[str]) -> list[tuple]:
    return [tuple(row[column] for column in columns) for row in rows]


def stripped(text: str | None) -> str | None:
    return None if text is None else text.strip()


def coalesce(value, default):
    return default if value is None else value


def price(text: str | None) -> float | None:
    cleaned = re.sub(r"[£,\s]", "", text or "", flags=re.ASCII)
    if cleaned in ("NaN", "Infinity"):
        return float(cleaned)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned):
        return None
    return float(Decimal(cleaned).quantize(Decimal("0.01"), ROUND_HALF_UP))


def curate_with_finite_prices(rows: Iterable[dict]) -> list[dict]:
    return [row for row in curated(rows) if isfinite(row["price_gbp"])]


def curated(rows: Iterable[dict]) -> list[dict]:
    curated_rows = []
    for row in rows:
        price_gbp = coalesce(price(row["price_raw"]), 0)
        rating = coalesce(row["rating"], 0)
        if price_gbp > 0 or isnan(price_gbp):
            derived = {
                "source_page": row["page"],
                "price_gbp": price_gbp,
                "in_stock": coalesce(row["availability"], "").strip(" ") == "In stock",
                "price_category": (
                    "budget"
                    if price_gbp < 20
                    else "mid" if price_gbp <= 40 else "premium"
                ),
                "rating_band": (
                    "high" if rating >= 4 else "medium" if rating == 3 else "low"
                ),
            }
            curated_rows.append(row | derived)
    return curated_rows


def title_key(title: str | None) -> str | None:
    key = re.sub(r"\s+", " ", (title or "").lower(), flags=re.ASCII).strip(" ")
    return None if key in ("", "unknown") else key


def parse_file_records(files: Iterable[dict]) -> list[dict]:
    records = []
    for line in (line for file in files for line in file["body"].split("\n")):
        try:
            parsed = json.loads(line)
        except ValueError:
            continue
        if isinstance(parsed, dict):
            records.append(
                {
                    name: _cast_to_declared_type(name, parsed.get(name))
                    for name in RAW_FIELDS
                }
            )
    return records


def _cast_to_declared_type(name: str, value):
    if name in ("rating", "page"):
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    is_text = value is None or isinstance(value, str)
    return value if is_text else json.dumps(value, separators=(",", ":"))


def deduplicate_pages(pages: Iterable[dict]) -> list[dict]:
    pages_by_key = {(page["run_id"], page["page"]): page for page in pages}
    return [pages_by_key[key] for key in sorted(pages_by_key)]


def is_error(status: int | None) -> bool:
    return status is None or 400 <= status <= 599


def extract_cards(page: dict) -> list[dict]:
    cards = []
    for position, card in enumerate(
        parse(page["html"]).select("article.product_pod"), 1
    ):
        classes = card.value(Field("", "p.star-rating", "class"))
        fields = {
            "position": position,
            "link_text": stripped(card.value(Field("", "h3 > a"))),
            "title": card.value(Field("", "h3 > a", "title")),
            "href": card.value(Field("", "h3 > a", "href")),
            "price_text": stripped(card.value(Field("", "p.price_color"))),
            "rating_classes": classes,
            "rating_word": [*(classes or "").split(), None, None][1],
            "availability_text": stripped(card.value(Field("", "p.availability"))),
        }
        cards.append(page | fields)
    return cards


def find_card_faults(card: dict) -> list[str]:
    has_link = card["link_text"] is not None
    has_rating = card["rating_classes"] is not None
    checks = {
        "link_without_title": has_link and card["title"] is None,
        "link_without_href": has_link and card["href"] is None,
        "rating_without_word": has_rating and card["rating_word"] is None,
    }
    return [fault for fault, applies in checks.items() if applies]


def build_raw_record(card: dict, run: dict) -> dict:
    return card | {
        "faults": find_card_faults(card),
        "title": coalesce(card["title"], "Unknown"),
        "price_raw": coalesce(card["price_text"], "£0.00"),
        "rating": RATING_BY_WORD.get(card["rating_word"], 0),
        "availability": coalesce(card["availability_text"], "Unknown"),
        "detail_url": run["base_url"]
        + "/"
        + re.sub(r"\A[./]*", "", card["href"] or ""),
        "scraped_at": to_iso_utc(card["fetched_at"]),
        **dict(
            zip(["year", "month", "day"], run["ended_at"].date().isoformat().split("-"))
        ),
    }


def crawl(run: dict, pages: Iterable[dict]) -> tuple[list[dict], dict | None]:
    """Return ``(raw_records, None)`` for a successful run, or ``([], failed_response)``."""
    max_pages = coalesce(run["max_pages"], 5)
    records = []
    requested_pages = [
        p for p in pages if p["run_id"] == run["run_id"] and 1 <= p["page"] <= max_pages
    ]
    for page in deduplicate_pages(requested_pages):
        if page["status"] == 404:
            break
        if is_error(page["status"]):
            return [], page
        records += [build_raw_record(card, run) for card in extract_cards(page)]
    return records, None


def landed_records(tables: dict[str, list[dict]]) -> list[dict]:
    non_dry_runs = [run for run in tables["crawl_runs"] if not run["dry_run"]]
    return [
        record
        for run in non_dry_runs
        for record in crawl(run, tables["fetched_pages"])[0]
    ]


def prices_by_rating(raw_records: Iterable[dict]) -> list[tuple]:
    report = []
    for rating, rows in group_by(
        curated(raw_records), lambda row: row["rating"]
    ).items():
        prices = [row["price_gbp"] for row in rows]
        mean = sum(Decimal(str(price_gbp)) for price_gbp in prices) / len(prices)
        report.append((rating, len(prices), price(str(mean)), min(prices), max(prices)))
    return sorted(report, reverse=True)
