"""Queries for approximate aggregation, sampling and prediction."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.jobs.upkeep import store_daily_sketches
from shelflake.operators import models, sketches
from shelflake.operators.curation import curate
from shelflake.operators.sampling import stratified_sample
from shelflake.plans.workspace import raw_books
from shelflake.sources.scratch import scratch_folder


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listings per shop, per upload day and overall."""
    return sketches.distinct_listings(raw_books(spark, data_dir))


def approx_rolling_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's rolling 7-day distinct listings from stored daily sketches."""
    daily_sketches = store_daily_sketches(
        raw_books(spark, data_dir), scratch_folder(spark, "sketches")
    )
    return sketches.rolling_listings(daily_sketches)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per rating, for comparison with the fixed price categories."""
    return sketches.price_quantiles(raw_books(spark, data_dir))


def frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles in at least 0.1% of titled records, such as promoted books and placeholders."""
    return sketches.frequent_titles(raw_books(spark, data_dir))


FREQUENT_TITLES_SQL = """
SELECT title, count(*) AS records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM raw_books WHERE title IS NOT NULL GROUP BY 1 QUALIFY 1000 * records >= total_records"""


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample five curated records per shop and rating band for manual review."""
    strata = ["shop_id", "rating_band"]
    curated_df = curate(raw_books(spark, data_dir), keep=["shop_id"])
    review_df = curated_df.select(
        *strata, "detail_url", "scraped_at", "title", "price_gbp"
    )
    return stratified_sample(review_df, strata, size=5)


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each book's price in each of its shops, to impute prices and find bargains."""
    return models.price_model(raw_books(spark, data_dir))


def rating_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every title, so that unrated titles need not default to low."""
    return models.rating_imputation(raw_books(spark, data_dir))


def stockout_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's probability of an observed stockout within two weeks of the cutoff."""
    return models.stockout_prediction(raw_books(spark, data_dir))
