"""Raw-to-curated transformations. They need no shuffle, so batch and streaming jobs share them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    IntegerType,
    IntegralType,
    NumericType,
    StringType,
)

from shelflake.functions import books, prices
from shelflake.functions.quoting import quote_name
from shelflake.operators.relational import with_columns_no_pushdown
from shelflake.schemas import CURATED_SCHEMA

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


class FieldMapping(NamedTuple):
    """Mapping from a source column to its target name and data type."""

    source: str
    target: str
    data_type: DataType


# Map raw fields to their curated names and types.
BOOK_MAPPINGS = (
    FieldMapping("title", "title", StringType()),
    FieldMapping("price_raw", "price_raw", StringType()),
    FieldMapping("rating", "rating", IntegerType()),
    FieldMapping("availability", "availability", StringType()),
    FieldMapping("detail_url", "detail_url", StringType()),
    FieldMapping("page", "source_page", IntegerType()),
    FieldMapping("scraped_at", "scraped_at", StringType()),
)


@dataclass(frozen=True)
class CurationRules:
    """Settings for cleaning and classifying records."""

    price_noise: str = prices.PRICE_STRIP_CHARS
    in_stock_wording: str = books.IN_STOCK
    high_from: int = books.MIN_HIGH_RATING
    medium_from: int = books.MIN_MEDIUM_RATING
    budget_under: float = books.MIN_MID_PRICE
    mid_through: float = books.MAX_MID_PRICE


DEFAULT_RULES = CurationRules()


def apply_mapping(
    df: DataFrame,
    mappings: Sequence[FieldMapping] = BOOK_MAPPINGS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select, rename and cast columns to isolate downstream steps from schema drift.

    Missing columns and values that cannot be cast become null; no row is rejected. Columns in
    ``keep`` pass through.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def map_column(source: str, target: str, target_type: DataType) -> Column:
        if source not in source_types:
            return lit(None).cast(target_type).alias(target)
        return _safe_cast(
            col(quote_name(source)), source_types[source], target_type
        ).alias(target)

    return df.select(*keep, *(map_column(*mapping) for mapping in mappings))


def _safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column, parsing integers from text and returning null rather than truncating."""
    if source_type == target_type:
        return value
    if isinstance(target_type, AtomicType) and not isinstance(source_type, AtomicType):
        return _safe_cast(to_json(value), StringType(), target_type)
    if not isinstance(target_type, IntegralType):
        return value.try_cast(target_type)
    if isinstance(source_type, NumericType):
        return when(value % 1 == 0, value.try_cast(target_type))
    text = value.cast("string")
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(target_type))


def with_price(raw: DataFrame, rules: CurationRules = DEFAULT_RULES) -> DataFrame:
    """Add ``price_gbp``, null where ``price_raw`` cannot be parsed."""
    return with_columns_no_pushdown(
        raw, price_gbp=prices.parse_price(col("price_raw"), rules.price_noise)
    )


def filter_valid_prices(
    raw: DataFrame, rules: CurationRules = DEFAULT_RULES
) -> DataFrame:
    """Keep rows with a positive price. This is the only filter that curation applies."""
    return with_price(raw, rules).filter(prices.is_valid_price(col("price_gbp")))


def filter_finite_prices(raw: DataFrame) -> DataFrame:
    """Keep rows with a finite, positive price."""
    return with_price(raw).filter(prices.is_finite(col("price_gbp")))


def curate(
    raw: DataFrame,
    rules: CurationRules = DEFAULT_RULES,
    keep: Sequence[str] = (),
    now: datetime | None = None,
) -> DataFrame:
    """Map, clean and classify raw records, dropping those without a valid price.

    ``processed_at`` is ``now``, defaulting to the query start time. Columns in ``keep`` pass through.
    """
    derived_columns = {
        "in_stock": books.in_stock(col("availability"), rules.in_stock_wording),
        "price_category": books.price_category(
            col("price_gbp"), rules.budget_under, rules.mid_through
        ),
        "processed_at": current_timestamp() if now is None else lit(now),
        "rating_band": books.rating_band(
            col("rating"), rules.high_from, rules.medium_from
        ),
    }
    valid_df = filter_valid_prices(apply_mapping(raw, keep=keep), rules)
    return valid_df.withColumns(derived_columns).select(*keep, *CURATED_SCHEMA.names)


def audit_counts() -> list[Column]:
    """Return aggregates that count raw, clean and dropped rows in :func:`with_price` output."""
    raw_count = count("*")
    clean_count = count_if(prices.is_valid_price(col("price_gbp")))
    return [
        raw_count.alias("raw_rows"),
        clean_count.alias("clean_rows"),
        (raw_count - clean_count).alias("dropped_rows"),
    ]


def cleaning_audit(
    raw: DataFrame, *keys: str, rules: CurationRules = DEFAULT_RULES
) -> DataFrame:
    """Count ``raw_rows``, ``clean_rows`` and ``dropped_rows``, overall or grouped by ``keys``."""
    return with_price(raw, rules).groupBy(*keys).agg(*audit_counts())


def rejected_rows(raw: DataFrame, rules: CurationRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that :func:`curate` drops, unchanged, with a rejection ``reason``."""
    price = col("price_gbp")
    price_text = prices.remove_chars(col("price_raw"), rules.price_noise)
    reason = (
        when(price_text.isNull() | (price_text == ""), "missing")
        .when(price.isNull(), "unreadable")
        .when(price == 0, "zero")
        .otherwise("negative")
    )
    rejected_df = with_price(raw, rules).filter(~prices.is_valid_price(price))
    return rejected_df.withColumn("reason", reason).drop("price_gbp")
