"""Standard report queries and result export."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import reports
from shelflake.plans.shared_sql import CURATED, MEAN_PRICE
from shelflake.plans.workspace import (
    curated_books,
    create_populated_curated_zone,
    raw_books,
)
from shelflake.sources.curated_zone import read_curated
from shelflake.sources.exports import export_csv, read_export
from shelflake.sources.scratch import scratch_folder

VALUE_SCORE = """CASE WHEN pence IS NULL THEN rating / price_gbp
    ELSE sign(rating) * floor((abs(rating::DOUBLE) * 200000 + pence) / (2 * pence)) / 1000 END"""


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 raw records, before curation."""
    return reports.raw_preview(raw_books(spark, data_dir))


def curated_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 curated records by rating, breaking ties by lowest price."""
    return reports.curated_preview(curated_books(spark, data_dir))


CURATED_PREVIEW_SQL = f"""
SELECT title, price_gbp, rating, rating_band, in_stock, scraped_at FROM {CURATED}
ORDER BY rating DESC, price_gbp, detail_url, scraped_at, title, in_stock LIMIT 20"""


def top_affordable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated in-stock records priced under £20."""
    return reports.top_affordable(curated_books(spark, data_dir))


TOP_AFFORDABLE_SQL = f"""
SELECT title, price_gbp, rating, rating_band FROM {CURATED} WHERE in_stock AND price_gbp < 20
ORDER BY rating DESC, price_gbp, detail_url, scraped_at, title LIMIT 10"""


def price_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the book count and mean, minimum and maximum price for each rating."""
    return reports.price_by_rating(curated_books(spark, data_dir))


PRICE_STATS = f"""count(*) AS book_count, {MEAN_PRICE} AS avg_price_gbp,
    min(price_gbp) AS min_price_gbp, max(price_gbp) AS max_price_gbp"""
PRICE_BY_RATING_SQL = (
    f"SELECT rating, {PRICE_STATS} FROM {CURATED} GROUP BY 1 ORDER BY 1 DESC"
)


def band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the book count, mean price and in-stock count for each rating band."""
    return reports.band_summary(curated_books(spark, data_dir))


STOCK_STATS = f"""count(*) AS total_books, {MEAN_PRICE} AS avg_price,
    count(*) FILTER (in_stock) AS in_stock_count"""
BAND_ORDER = "list_position(['high', 'medium', 'low'], rating_band)"
BAND_SUMMARY_SQL = f"""
SELECT rating_band, {STOCK_STATS} FROM {CURATED} GROUP BY 1 ORDER BY {BAND_ORDER}"""


def best_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 in-stock records by value score (rating divided by price)."""
    return reports.best_value(curated_books(spark, data_dir))


BEST_VALUE_SQL = f"""
SELECT title, price_gbp, rating, {VALUE_SCORE} AS value_score FROM {CURATED} WHERE in_stock
ORDER BY value_score DESC, detail_url, scraped_at, title, price_gbp, rating LIMIT 15"""


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null values and non-positive prices remaining in the curated table."""
    return reports.data_quality_report(curated_books(spark, data_dir))


DATA_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS total_rows, sum(title IS NULL)::BIGINT AS null_titles,
       sum(price_gbp IS NULL)::BIGINT AS null_prices, sum(rating IS NULL)::BIGINT AS null_ratings,
       sum(price_gbp <= 0)::BIGINT AS zero_prices
FROM {CURATED}"""


def cheapest_in_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 cheapest records in the high rating band, using partition pruning."""
    return reports.cheapest_in_band(
        read_curated(spark, create_populated_curated_zone(spark, data_dir))
    )


CHEAPEST_IN_BAND_SQL = f"""
SELECT title, price_gbp, rating FROM {CURATED} WHERE rating >= 4
ORDER BY price_gbp, detail_url, scraped_at, title, rating LIMIT 10"""


def result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export six columns of the curated table to CSV and read them back."""
    columns = ["title", "price_gbp", "rating", "rating_band", "in_stock", "scraped_at"]
    result_df = curated_books(spark, data_dir).select(*columns)
    return read_export(
        spark, export_csv(result_df, scratch_folder(spark, "results")), result_df.schema
    )


RESULT_EXPORT_SQL = f"""
SELECT title, price_gbp, rating, rating_band, in_stock, scraped_at FROM {CURATED}"""
