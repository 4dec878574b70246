"""Queries on price distributions within and across shops."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import correlation, distributions, shops
from shelflake.plans.shared_sql import (
    FINITE_PRICED,
    LATEST_FIRST,
    OBSERVATIONS,
    TITLE_KEY,
)
from shelflake.plans.workspace import raw_books
from shelflake.sources.tables import read_table


def band_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of count, mean price and stock by shop, rating band and price category."""
    return distributions.band_category_cube(raw_books(spark, data_dir))


BAND_CATEGORY_CUBE_SQL = f"""
SELECT shop_id, rating_band, price_category, count(*) AS books, avg(price_gbp) AS avg_price_gbp,
       count(*) FILTER (in_stock) AS in_stock_count
FROM {FINITE_PRICED} GROUP BY CUBE (shop_id, rating_band, price_category) HAVING count(*) > 0"""


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating band's price histogram in £5 bins, including empty bins."""
    return distributions.price_histogram(raw_books(spark, data_dir))


PRICE_HISTOGRAM_SQL = f"""
SELECT rating_band, bin_from, count(price_gbp) AS books,
       sum(books) OVER (PARTITION BY rating_band ORDER BY bin_from)
       / nullif(sum(books) OVER (PARTITION BY rating_band), 0) AS cumulative_share
FROM (SELECT unnest(['high', 'medium', 'low']) AS rating_band, range::INT AS bin_from
      FROM range(0, 101, 5))
LEFT JOIN (SELECT *, least(floor(pence / 500) * 5, 100)::INT AS bin_from FROM {FINITE_PRICED})
USING (rating_band, bin_from) GROUP BY 1, 2"""


def shop_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's exact price quartiles and 99th percentile."""
    return distributions.shop_price_percentiles(raw_books(spark, data_dir))


SHOP_PRICE_PERCENTILES_SQL = f"""
SELECT shop_id, count(*) AS books, quantile_cont(price_gbp, 0.25) AS p25,
       quantile_cont(price_gbp, 0.5) AS p50, quantile_cont(price_gbp, 0.75) AS p75,
       quantile_cont(price_gbp, 0.99) AS p99
FROM {FINITE_PRICED} GROUP BY 1"""


def price_rank_in_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each record by price within its shop."""
    return distributions.price_rank_in_shop(raw_books(spark, data_dir))


PRICE_RANK_IN_SHOP_SQL = f"""
SELECT shop_id, run_id, detail_url, scraped_at, price_gbp,
       rank() OVER (PARTITION BY shop_id ORDER BY price_gbp) - 1 AS cheaper_rows,
       count(*) OVER (PARTITION BY shop_id) AS shop_rows,
       (1 + 10 * cheaper_rows // shop_rows)::INT AS decile
FROM {FINITE_PRICED}"""


def price_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and rating, per shop and overall."""
    return correlation.price_rating_correlation(raw_books(spark, data_dir))


PRICE_RATING_CORRELATION_SQL = f"""
WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY shop_id ORDER BY rating)
           + count(*) OVER (PARTITION BY shop_id, rating) / 2 AS rating_rank,
           rank() OVER (PARTITION BY shop_id ORDER BY price)
           + count(*) OVER (PARTITION BY shop_id, price) / 2 AS price_rank
    FROM (SELECT unnest([shop_id, NULL]) AS shop_id, rating, price_gbp AS price
          FROM {FINITE_PRICED} WHERE rating BETWEEN 1 AND 5))
SELECT shop_id, books, if(both_vary, r, NULL) AS pearson, if(both_vary, rho, NULL) AS spearman,
       if(ratings_vary, slope, NULL) AS slope_gbp
FROM (SELECT shop_id, count(*) AS books, corr(price, rating) AS r,
             corr(price_rank, rating_rank) AS rho, regr_slope(price, rating) AS slope,
             min(rating) < max(rating) AS ratings_vary,
             ratings_vary AND min(price) < max(price) AS both_vary
      FROM ranked GROUP BY 1)"""


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the budget, mid and premium tier boundaries to the price distribution."""
    return distributions.price_tiers(raw_books(spark, data_dir))


def cross_shop_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each title's latest prices across shops and identify the cheapest shop."""
    shops_df = read_table(spark, data_dir, "shops")
    return shops.cross_shop_prices(raw_books(spark, data_dir), shops_df)


CROSS_SHOP_PRICES_SQL = f"""
WITH latest AS (
    SELECT {TITLE_KEY} AS title_key, shop_id, first(price_gbp ORDER BY {LATEST_FIRST}) AS price
    FROM {OBSERVATIONS} WHERE title_key IS NOT NULL GROUP BY ALL),
spread AS (
    SELECT title_key, count(*) AS shop_count, min(price) AS min_price,
           median(price) AS median_price, max(price) AS max_price,
           first(shop_id ORDER BY price, shop_id) AS cheapest_shop_id
    FROM latest GROUP BY 1 HAVING count(*) >= 2)
SELECT spread.*, host AS cheapest_host FROM spread LEFT JOIN shops ON shop_id = cheapest_shop_id"""


def shop_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's five closest competitors by Jaccard similarity of their title sets."""
    return shops.shop_overlap(raw_books(spark, data_dir))


SHOP_OVERLAP_SQL = f"""
WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY shop_id) AS n
    FROM (SELECT DISTINCT shop_id, {TITLE_KEY} AS key FROM raw_books WHERE key IS NOT NULL)),
pairs AS (
    SELECT a.shop_id, b.shop_id AS other_shop_id, count(*) AS shared_titles,
           count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM ranges a JOIN ranges b ON a.key = b.key AND a.shop_id <> b.shop_id GROUP BY 1, 2, a.n, b.n)
SELECT shop_id,
       row_number() OVER (PARTITION BY shop_id ORDER BY jaccard DESC, other_shop_id)::INT AS place,
       other_shop_id, shared_titles, jaccard
FROM pairs QUALIFY place <= 5"""


def shop_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's relative price level, controlling for assortment differences."""
    return shops.shop_price_levels(raw_books(spark, data_dir))
