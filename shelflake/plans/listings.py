"""Queries on the current state and history of listings."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.jobs.publish import publish_mart
from shelflake.jobs.upkeep import open_price_table, upsert_prices
from shelflake.operators import history, listings, mart
from shelflake.operators.records import parse_file_records
from shelflake.plans.reports import VALUE_SCORE
from shelflake.plans.shared_sql import (
    FILE_RECORDS,
    FINITE_PRICED,
    LATEST_FIRST,
    HAS_LISTING_URL,
    LAGGED_PRICES,
    OBSERVATIONS,
    TIMESTAMPED,
    build_observations_sql,
)
from shelflake.plans.workspace import raw_books, create_scratch_database
from shelflake.sources.scratch import scratch_folder
from shelflake.sources.tables import read_table

_OFFERS = f"""(
    SELECT * FROM {OBSERVATIONS}
    QUALIFY row_number() OVER (PARTITION BY shop_id, detail_url ORDER BY {LATEST_FIRST}) = 1
        AND in_stock)"""


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's latest state with its first-seen and last-seen timestamps."""
    return listings.current_listings(raw_books(spark, data_dir))


CURRENT_LISTINGS_SQL = f"""
SELECT detail_url, title, price_gbp, rating, in_stock, min(seen_at) OVER listing AS first_seen,
       seen_at AS last_seen, count(*) OVER listing AS sightings
FROM {OBSERVATIONS} WINDOW listing AS (PARTITION BY detail_url)
QUALIFY row_number() OVER (listing ORDER BY {LATEST_FIRST}) = 1"""


def upsert_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the price table from the raw table, upsert the new files, and return the result."""
    price_table = open_price_table(spark, scratch_folder(spark, "prices"))
    upsert_prices(price_table, raw_books(spark, data_dir))
    return upsert_prices(
        price_table, parse_file_records(read_table(spark, data_dir, "raw_files"))
    )


UPSERT_CURRENT_PRICES_SQL = f"""
SELECT detail_url, price_gbp, seen_at AS last_seen,
       CASE WHEN NOT is_new THEN 'kept' WHEN bool_and(is_new) OVER listing THEN 'inserted'
            ELSE 'updated' END AS action
FROM (SELECT detail_url, price_gbp, seen_at, false AS is_new FROM {OBSERVATIONS}
      UNION ALL SELECT detail_url, price_gbp, seen_at, true FROM {build_observations_sql(FILE_RECORDS)})
WINDOW listing AS (PARTITION BY detail_url)
QUALIFY row_number() OVER (listing ORDER BY seen_at DESC, is_new, price_gbp) = 1"""


def best_value_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's top 15 distinct, currently in-stock listings by value score."""
    return listings.best_value_per_shop(raw_books(spark, data_dir))


BEST_VALUE_PER_SHOP_SQL = f"""
SELECT shop_id,
       row_number() OVER (PARTITION BY shop_id ORDER BY value_score DESC, detail_url)::INT AS place,
       detail_url, title, price_gbp, rating, value_score
FROM (SELECT *, {VALUE_SCORE} AS value_score FROM {_OFFERS} WHERE rating IS NOT NULL)
QUALIFY place <= 15"""


def price_rating_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price-rating Pareto frontier of each shop's in-stock books."""
    return listings.price_rating_frontier(raw_books(spark, data_dir))


PRICE_RATING_FRONTIER_SQL = f"""
WITH rated AS (SELECT * FROM {_OFFERS} WHERE rating BETWEEN 1 AND 5)
SELECT shop_id, detail_url, title, price_gbp, rating FROM rated a
WHERE NOT EXISTS (
    SELECT 1 FROM rated b
    WHERE b.shop_id = a.shop_id AND b.price_gbp <= a.price_gbp AND b.rating >= a.rating
      AND (b.price_gbp < a.price_gbp OR b.rating > a.rating))"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's SCD Type 2 price history, with the amount of each change."""
    return history.price_history(raw_books(spark, data_dir))


PRICE_HISTORY_SQL = f"""
SELECT detail_url, (row_number() OVER changes)::INT AS version, price_gbp,
       round(price_gbp - previous_price, 2) AS change_gbp, seen_at AS valid_from,
       lead(seen_at) OVER changes AS valid_to
FROM {LAGGED_PRICES} WHERE price_gbp IS DISTINCT FROM previous_price
WINDOW changes AS (PARTITION BY detail_url ORDER BY seen_at)"""


def lowest_price_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price cut with the listing's lowest price in the preceding 30 days."""
    return history.price_cuts(raw_books(spark, data_dir))


LOWEST_PRICE_30_DAYS_SQL = f"""
SELECT detail_url, seen_at, price_gbp, previous_price, min(price_gbp) OVER recent AS lowest_30d,
       coalesce(price_gbp < lowest_30d, false) AS new_low
FROM {LAGGED_PRICES}
WINDOW recent AS (
    PARTITION BY detail_url ORDER BY seen_at
    RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY price_gbp < previous_price"""


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's out-of-stock periods and restock times."""
    return history.stockout_spells(raw_books(spark, data_dir))


STOCKOUT_SPELLS_SQL = f"""
WITH observed AS (
    SELECT detail_url, seen_at, bool_or(in_stock) AS in_stock
    FROM {TIMESTAMPED} WHERE availability <> 'Unknown' GROUP BY ALL),
closed AS (
    SELECT *, min(seen_at) FILTER (in_stock)
              OVER (PARTITION BY detail_url ORDER BY seen_at DESC) AS back_at
    FROM observed)
SELECT detail_url, min(seen_at) AS out_from, back_at, count(*) AS observations
FROM closed WHERE NOT in_stock GROUP BY ALL"""


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating band transitions between consecutive crawls of a listing."""
    return history.band_transitions(raw_books(spark, data_dir))


BAND_TRANSITIONS_SQL = f"""
WITH steps AS (
    SELECT detail_url, arg_max(rating_band, rating) AS to_band,
           lag(to_band) OVER (PARTITION BY detail_url ORDER BY seen_at) AS from_band
    FROM {TIMESTAMPED} WHERE rating BETWEEN 1 AND 5 GROUP BY detail_url, seen_at)
SELECT from_band, to_band, count(*) AS transitions, count(DISTINCT detail_url) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY from_band) AS share
FROM steps WHERE from_band IS NOT NULL GROUP BY 1, 2"""


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's daily price, forward-filled for up to seven days."""
    return history.daily_prices(raw_books(spark, data_dir))


DAILY_PRICES_SQL = f"""
WITH closing AS (
    SELECT detail_url, seen_at::DATE AS seen_on, first(price_gbp ORDER BY {LATEST_FIRST}) AS price
    FROM {OBSERVATIONS} GROUP BY ALL),
days AS (
    SELECT detail_url,
           unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY))::DATE AS price_date
    FROM closing GROUP BY 1)
SELECT d.detail_url, price_date, price AS price_gbp, (price_date - seen_on)::INT AS age_days
FROM days d ASOF JOIN closing c ON c.detail_url = d.detail_url AND price_date >= seen_on
WHERE age_days <= 7"""


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's chained weekly price index, unaffected by assortment changes."""
    return history.weekly_price_index(raw_books(spark, data_dir))


WEEKLY_PRICE_INDEX_SQL = f"""
WITH weekly AS (
    SELECT shop_id, detail_url, date_trunc('week', seen_at)::DATE AS week_start,
           first(price_gbp ORDER BY {LATEST_FIRST}) AS price
    FROM {OBSERVATIONS} GROUP BY ALL),
links AS (
    SELECT w.shop_id, w.week_start, count(p.price) AS matched, geomean(w.price / p.price) AS link
    FROM weekly w LEFT JOIN weekly p
      ON p.shop_id = w.shop_id AND p.detail_url = w.detail_url AND p.week_start = w.week_start - 7
    GROUP BY 1, 2)
SELECT *, 100 * product(coalesce(link, 1)) OVER (PARTITION BY shop_id ORDER BY week_start)
          AS price_index
FROM links"""


def run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings added, removed and repriced since the catalogue's previous crawl."""
    return history.run_diff(
        raw_books(spark, data_dir), read_table(spark, data_dir, "crawl_runs")
    )


RUN_DIFF_SQL = f"""
WITH offered AS (
    SELECT run_id, detail_url, min(price_gbp) AS price
    FROM {FINITE_PRICED} WHERE {HAS_LISTING_URL} GROUP BY ALL),
chain AS (
    SELECT run_id, n, lag(run_id) OVER runs AS previous_run_id, lag(n) OVER runs AS previous_n
    FROM (SELECT run_id, count(*) AS n FROM offered GROUP BY 1) JOIN crawl_runs USING (run_id)
    WINDOW runs AS (PARTITION BY base_url ORDER BY started_at, run_id))
SELECT c.run_id, previous_run_id, n - count(old.price) AS added,
       previous_n - count(old.price) AS removed,
       count(*) FILTER (old.price <> new.price) AS repriced,
       count(*) FILTER (old.price = new.price) AS unchanged
FROM chain c JOIN offered new USING (run_id)
LEFT JOIN offered old ON old.run_id = previous_run_id AND old.detail_url = new.detail_url
WHERE previous_run_id IS NOT NULL GROUP BY c.run_id, previous_run_id, n, previous_n"""


def dashboard_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return the daily facts joined to their dimensions."""
    raw_df = raw_books(spark, data_dir)
    shops_df = read_table(spark, data_dir, "shops")
    star_schema = publish_mart(
        raw_df, shops_df, scratch_folder(spark, "mart"), create_scratch_database(spark)
    )
    return mart.flatten(star_schema)


# Covers the whole mart except its surrogate keys, whose values are arbitrary.
DAILY_FACTS_SQL = f"""
WITH facts AS (
    SELECT *, seen_at::DATE AS scrape_date FROM {OBSERVATIONS} QUALIFY row_number()
        OVER (PARTITION BY shop_id, detail_url, scrape_date ORDER BY {LATEST_FIRST}) = 1),
marked AS (
    SELECT *, if(row_number() OVER listing = 1 OR title IS DISTINCT FROM lag(title) OVER listing
                 OR rating IS DISTINCT FROM lag(rating) OVER listing, scrape_date, NULL) AS begins
    FROM facts WINDOW listing AS (PARTITION BY shop_id, detail_url ORDER BY scrape_date))
SELECT shop_id, detail_url, scrape_date, date_trunc('week', scrape_date)::DATE AS week_start, host,
       title, rating, rating_band, max(begins) OVER listing AS valid_from,
       min(begins) OVER (listing ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to,
       price_gbp, price_category, in_stock
FROM marked LEFT JOIN shops USING (shop_id)
WINDOW listing AS (PARTITION BY shop_id, detail_url ORDER BY scrape_date)"""
