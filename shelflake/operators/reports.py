"""The standard reports on the curated table. Each is a top-k scan or one small aggregate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc_nulls_last

from shelflake.functions import books, prices
from shelflake.operators.relational import (
    truncate_cells,
    count_matches,
    label_sort_key,
    top_k,
)
from shelflake.schemas import DAY_COLUMNS, RAW_FIELDS

# Columns used to break ties in rankings.
TIE_BREAKERS = ("detail_url", "scraped_at")

# The columns of the sample that the curation job logs.
SAMPLE_COLUMNS = (
    "title",
    "price_gbp",
    "price_category",
    "rating",
    "rating_band",
    "in_stock",
)


def _rating_price_order() -> list[Column]:
    return [desc_nulls_last("rating"), asc_nulls_last("price_gbp")]


def raw_preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """Return ``n`` arbitrary raw records with their upload day."""
    return raw.select(*RAW_FIELDS, *DAY_COLUMNS).limit(n)


def sample_preview(curated: DataFrame, n: int = 5, width: int = 40) -> DataFrame:
    """Return ``n`` arbitrary curated records, with values truncated for logging."""
    return truncate_cells(curated.select(*SAMPLE_COLUMNS), width).limit(n)


def curated_preview(curated: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` highest-rated records, breaking ties by lowest price."""
    columns = ["title", "price_gbp", "rating", "rating_band", "in_stock", "scraped_at"]
    return top_k(curated, _rating_price_order(), columns, k, TIE_BREAKERS)


def filter_affordable(curated: DataFrame, under: float = 20.0) -> DataFrame:
    """Filter to in-stock records priced strictly below ``under``."""
    return curated.filter(col("in_stock") & (col("price_gbp") < under))


def top_affordable(curated: DataFrame, under: float = 20.0, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-rated affordable records, breaking ties by lowest price."""
    columns = ["title", "price_gbp", "rating", "rating_band"]
    return top_k(
        filter_affordable(curated, under),
        _rating_price_order(),
        columns,
        k,
        TIE_BREAKERS,
    )


def price_stats(curated: DataFrame, key: str) -> DataFrame:
    """Compute the record count and mean, min and max price, grouped by ``key``."""
    return curated.groupBy(key).agg(
        count("*").alias("book_count"),
        prices.mean_price(col("price_gbp")).alias("avg_price_gbp"),
        F.min("price_gbp").alias("min_price_gbp"),
        F.max("price_gbp").alias("max_price_gbp"),
    )


def price_by_rating(curated: DataFrame) -> DataFrame:
    """Compute price statistics per rating, highest rating first."""
    return price_stats(curated, "rating").orderBy(desc_nulls_last("rating"))


def stock_stats(curated: DataFrame, key: str) -> DataFrame:
    """Compute the record count, mean price and in-stock count, grouped by ``key``."""
    return curated.groupBy(key).agg(
        count("*").alias("total_books"),
        prices.mean_price(col("price_gbp")).alias("avg_price"),
        count_if("in_stock").alias("in_stock_count"),
    )


def sort_by_rating_band(df: DataFrame) -> DataFrame:
    """Sort rows by rating band: high, medium, low."""
    return df.orderBy(label_sort_key(col("rating_band"), books.RATING_BANDS))


def band_summary(curated: DataFrame) -> DataFrame:
    """Compute the record count, mean price and in-stock count per rating band, highest first."""
    return sort_by_rating_band(stock_stats(curated, "rating_band"))


def with_value_score(curated: DataFrame) -> DataFrame:
    """Add ``value_score``, the rating divided by the price in GBP."""
    score = prices.value_score(col("rating"), col("price_gbp"))
    return curated.withColumn("value_score", score)


def top_by_value_score(curated: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` records, ranked by the rounded ``value_score``."""
    columns = ["title", "price_gbp", "rating", "value_score"]
    order_by = [desc_nulls_last("value_score")]
    return top_k(with_value_score(curated), order_by, columns, k, TIE_BREAKERS)


def best_value(curated: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` in-stock records with a positive price, ranked by ``value_score``."""
    return top_by_value_score(
        curated.filter(col("in_stock") & (col("price_gbp") > 0)), k
    )


def data_quality_report(curated: DataFrame) -> DataFrame:
    """Count the null values and non-positive prices remaining in the curated table."""
    checks = {
        "null_titles": col("title").isNull(),
        "null_prices": col("price_gbp").isNull(),
        "null_ratings": col("rating").isNull(),
        "zero_prices": col("price_gbp") <= 0,
    }
    return count_matches(curated, checks)


def filter_by_band(curated: DataFrame, band: str = "high") -> DataFrame:
    """Filter to one rating band. On the stored table, this prunes the other bands' partitions."""
    return curated.filter(col("rating_band") == band)


def top_cheapest(curated: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` cheapest records, regardless of stock status."""
    columns = ["title", "price_gbp", "rating"]
    return top_k(curated, [asc_nulls_last("price_gbp")], columns, k, TIE_BREAKERS)


def cheapest_in_band(curated: DataFrame, band: str = "high", k: int = 10) -> DataFrame:
    """Return the ``k`` cheapest records in one rating band."""
    return top_cheapest(filter_by_band(curated, band), k)


STANDARD_REPORTS = {
    "raw_preview": raw_preview,
    "curated_preview": curated_preview,
    "top_affordable": top_affordable,
    "price_by_rating": price_by_rating,
    "band_summary": band_summary,
    "best_value": best_value,
    "data_quality_report": data_quality_report,
    "cheapest_in_band": cheapest_in_band,
}
