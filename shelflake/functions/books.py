"""Defaults and column expressions for book records: stock, rating bands and price categories."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    lit,
    ltrim,
    trim,
    when,
)

# Placeholders used in raw records for fields missing from the product card.
UNKNOWN = "Unknown"
DEFAULT_PRICE = "£0.00"
DEFAULT_RATING = 0

# CSS class names for ratings of one to five stars.
RATING_WORDS = ("One", "Two", "Three", "Four", "Five")

# The only availability value that counts as in stock.
IN_STOCK = "In stock"

# Rating bands in descending order, and the minimum ratings for high and medium.
RATING_BANDS = ("high", "medium", "low")
MIN_HIGH_RATING = 4
MIN_MEDIUM_RATING = 3

# Price categories in ascending order, and their thresholds in pounds.
PRICE_CATEGORIES = ("budget", "mid", "premium")
MIN_MID_PRICE = 20.0
MAX_MID_PRICE = 40.0


def stars(word: Column) -> Column:
    """Map a rating word to 1-5, or to 0 if there is no exact match."""
    position = array_position(lit(list(RATING_WORDS)), word)
    return coalesce(position.cast("int"), lit(DEFAULT_RATING))


def is_rated(rating: Column) -> Column:
    """Check that a rating is neither a placeholder nor out of range."""
    return rating.between(1, len(RATING_WORDS))


def detail_url(base_url: Column, href: Column) -> Column:
    """Append a card's link to the base URL. Leading dots and slashes are stripped, not resolved."""
    return concat(base_url, lit("/"), ltrim(coalesce(href, lit("")), lit("./")))


def is_listing_url(url: Column) -> Column:
    """Check that a detail URL points to a listing. A missing link yields a trailing slash."""
    return url.isNotNull() & ~url.endswith("/")


def is_valid_title(title: Column) -> Column:
    """Check that a title is not null, empty or a placeholder."""
    return title.isNotNull() & ~title.isin("", UNKNOWN)


def in_stock(availability: Column, wording: str = IN_STOCK) -> Column:
    """Check whether the trimmed availability equals ``wording``. Never returns null."""
    return trim(availability).eqNullSafe(wording)


def rating_band(
    rating: Column,
    high_from: int = MIN_HIGH_RATING,
    medium_from: int = MIN_MEDIUM_RATING,
) -> Column:
    """Classify a rating as ``high``, ``medium`` or ``low``. Null ratings are ``low``."""
    high, medium, low = RATING_BANDS
    return (
        when(rating >= high_from, high)
        .when(rating >= medium_from, medium)
        .otherwise(low)
    )


def price_category(
    price: Column,
    budget_under: float = MIN_MID_PRICE,
    mid_through: float = MAX_MID_PRICE,
) -> Column:
    """Classify a price as ``budget``, ``mid`` or ``premium``. Both ``mid`` bounds are inclusive."""
    budget, mid, premium = PRICE_CATEGORIES
    return (
        when(price < budget_under, budget)
        .when(price <= mid_through, mid)
        .otherwise(premium)
    )
