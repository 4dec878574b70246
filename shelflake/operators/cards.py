"""Extraction of product cards from catalogue pages, and their conversion to raw records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    count,
    explode,
    get,
    isnull,
    lit,
    size,
    struct,
    to_json,
    when,
)

from shelflake.functions import books
from shelflake.functions.markup import Field
from shelflake.functions.text import class_tokens
from shelflake.functions.times import day_columns, format_instant, utc_date
from shelflake.operators.crawls import (
    HTTP_OK,
    REQUEST_KEYS,
    select_valid_pages,
    requests,
    stops_crawl,
)
from shelflake.operators.extraction import extract_records, find_records
from shelflake.operators.relational import top_k_per_group
from shelflake.schemas import RAW_FIELDS

# A card's key columns, and the fields extracted from it.
CARD_KEY = [*REQUEST_KEYS, "position"]
EXTRACTED_FIELDS = ["title", "href", "price_text", "rating_word", "availability_text"]


@dataclass(frozen=True)
class CardLayout:
    """CSS selectors for a product card and its four elements."""

    card: str = "article.product_pod"
    link: str = "h3 > a"
    price: str = "p.price_color"
    rating: str = "p.star-rating"
    availability: str = "p.availability"

    def fields(self) -> list[Field]:
        """Return the fields to extract. ``link_text`` is null if and only if there is no link."""
        return [
            Field("link_text", self.link),
            Field("title", self.link, "title"),
            Field("href", self.link, "href"),
            Field("price_text", self.price),
            Field("rating_classes", self.rating, "class"),
            Field("availability_text", self.availability),
        ]


DEFAULT_LAYOUT = CardLayout()


def extract_cards(pages: DataFrame, layout: CardLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Extract one row of raw fields per card. ``rating_word`` is the rating's second CSS class."""
    cards = extract_records(pages, layout.card, layout.fields())
    return cards.withColumn("rating_word", get(class_tokens(col("rating_classes")), 1))


def with_book_fields(cards: DataFrame) -> DataFrame:
    """Derive non-null book fields from extracted cards. Requires a ``base_url`` column."""
    detail_url = books.detail_url(col("base_url"), col("href"))
    return with_card_fields(cards).withColumn("detail_url", detail_url)


def with_card_fields(cards: DataFrame) -> DataFrame:
    """Add the book fields that depend only on the card itself."""
    return cards.withColumns(
        {
            "title": coalesce("title", lit(books.UNKNOWN)),
            "price_raw": coalesce("price_text", lit(books.DEFAULT_PRICE)),
            "rating": books.stars(col("rating_word")),
            "availability": coalesce("availability_text", lit(books.UNKNOWN)),
        }
    )


def _card_fault_names() -> Column:
    """Return an array of a card's fault names. Malformed elements count; missing ones do not."""
    has_link = col("link_text").isNotNull()
    checks = {
        "link_without_title": has_link & col("title").isNull(),
        "link_without_href": has_link & col("href").isNull(),
        "rating_without_word": col("rating_classes").isNotNull()
        & col("rating_word").isNull(),
    }
    return array_compact(array(*(when(check, name) for name, check in checks.items())))


def extract_raw_records(
    pages: DataFrame,
    outcomes: DataFrame,
    layout: CardLayout = DEFAULT_LAYOUT,
    only: DataFrame | None = None,
) -> DataFrame:
    """Extract one raw record per card on valid pages, with its key, upload date and ``faults``."""
    valid_pages = select_valid_pages(pages, outcomes, only).select(
        *REQUEST_KEYS,
        "html",
        "base_url",
        format_instant(col("fetched_at")).alias("scraped_at"),
        *day_columns(col("ended_at")),
    )
    cards = extract_cards(valid_pages, layout).withColumn("faults", _card_fault_names())
    fields = [name for name in RAW_FIELDS if name not in CARD_KEY]
    return with_book_fields(cards).select(
        *CARD_KEY, *fields, "year", "month", "day", "faults"
    )


def find_malformed_runs(records: DataFrame) -> DataFrame:
    """Return the runs with malformed cards, with the ``page`` and ``reason`` of the first fault.

    ``records`` is the output of :func:`extract_raw_records`.
    """
    first_fault = F.min(
        struct("page", "position", get("faults", 0).alias("reason"))
    ).alias("first")
    malformed_runs = (
        records.filter(size("faults") > 0).groupBy("run_id").agg(first_fault)
    )
    return malformed_runs.select("run_id", "first.page", "first.reason")


def record_json() -> Column:
    """Serialize a raw record to JSON as it would be written to the landing zone."""
    return to_json(struct(*RAW_FIELDS), {"ignoreNullFields": "false"}).alias(
        "record_json"
    )


def first_records_per_run(records: DataFrame, n: int = 3) -> DataFrame:
    """Return each run's first ``n`` records in scrape order, as JSON."""
    first_records = top_k_per_group(
        records, ["run_id"], [asc("page"), asc("position")], n
    )
    return first_records.select(
        "run_id", col("place").alias("n"), "page", "title", record_json()
    )


def preview_runs(records: DataFrame) -> DataFrame:
    """Return :func:`first_records_per_run` with each run's total record count."""
    totals = records.groupBy("run_id").agg(count("*").alias("total_records"))
    previews = first_records_per_run(records).join(totals, "run_id")
    return previews.select(
        "run_id", "n", "page", "title", "total_records", "record_json"
    )


def _successful_requests(pages: DataFrame) -> DataFrame:
    return requests(pages.filter(~stops_crawl(col("status"))), "html")


def records_per_page(
    pages: DataFrame, layout: CardLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count the cards on each successfully fetched page, including pages with none."""
    cards = find_records(col("html"), layout.card, [Field("unused", layout.card, "id")])
    return _successful_requests(pages).select(
        *REQUEST_KEYS, size(cards).cast("long").alias("records")
    )


def find_card_faults(
    pages: DataFrame, layout: CardLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per malformed card and ``fault``. Strict ingestion fails the affected runs."""
    cards = extract_cards(_successful_requests(pages), layout)
    return cards.select(*CARD_KEY, explode(_card_fault_names()).alias("fault"))


def selector_coverage(
    pages: DataFrame, runs: DataFrame, layout: CardLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count pages without cards, and cards with no match for each selector, per shop and day."""
    fields = [
        Field("no_link", layout.link),
        Field("no_price", layout.price),
        Field("no_rating", layout.rating),
        Field("no_availability", layout.availability),
    ]
    cards = col("found")
    counts = {
        "pages": lit(1),
        "empty_pages": (size(cards) == 0).cast("int"),
        "cards": size(cards),
        **{field.name: size(F.filter(cards[field.name], isnull)) for field in fields},
    }
    return (
        requests(pages.filter(col("status") == HTTP_OK), "html", "fetched_at")
        .withColumn("found", find_records(col("html"), layout.card, fields))
        .withColumns({"fetch_date": utc_date(col("fetched_at")), **counts})
        .join(runs.select("run_id", "shop_id"), "run_id")
        .groupBy("shop_id", "fetch_date")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
