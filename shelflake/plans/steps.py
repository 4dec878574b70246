"""Individual job and report steps run on full tables, for tracing how a value is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, element_at, split

from shelflake.functions import books
from shelflake.jobs.discover import discover_raw
from shelflake.operators import cards, crawls, curation, records, reports
from shelflake.operators.extraction import materialize_extracted
from shelflake.plans.reports import BAND_ORDER, PRICE_STATS, STOCK_STATS, VALUE_SCORE
from shelflake.plans.shared_sql import CURATED, CURATED_COLUMNS, PRICED, RAW_COLUMNS
from shelflake.plans.workspace import (
    curated_books,
    create_populated_curated_zone,
    read_pages_and_runs,
    raw_books,
    create_scratch_database,
)
from shelflake.schemas import DAY_COLUMNS, RAW_FIELDS
from shelflake.sources import curated_zone, raw_zone
from shelflake.sources.catalog import RAW_TABLE, read_catalog_table
from shelflake.sources.scratch import scratch_folder


def _extract_all_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, _ = read_pages_and_runs(spark, data_dir)
    return cards.extract_cards(crawls.requests(pages, "html"))


def _extract_card_fields(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    fields_df = cards.with_card_fields(_extract_all_cards(spark, data_dir))
    return materialize_extracted(fields_df.select(*cards.CARD_KEY, *columns))


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's full title and truncated link text."""
    return _extract_card_fields(spark, data_dir, "link_text", "title")


def extract_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's source price text and the value stored in ``price_raw``."""
    return _extract_card_fields(spark, data_dir, "price_text", "price_raw")


def extract_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's rating word and numeric star rating."""
    return _extract_card_fields(spark, data_dir, "rating_word", "rating")


def extract_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's source availability text and the value stored in ``availability``."""
    return _extract_card_fields(spark, data_dir, "availability_text", "availability")


def extract_detail_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each card's href against its catalogue URL. The URL is null for an unknown run."""
    _, runs = read_pages_and_runs(spark, data_dir)
    joined_df = _extract_all_cards(spark, data_dir).join(
        runs.select("run_id", "base_url"), "run_id", "left"
    )
    links_df = cards.with_book_fields(joined_df).select(
        *cards.CARD_KEY, "href", "detail_url"
    )
    return materialize_extracted(links_df)


def _extract_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, runs = read_pages_and_runs(spark, data_dir)
    return cards.extract_raw_records(pages, crawls.run_outcomes(pages, runs))


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card key, scrape time and upload date of each record from a successful run."""
    provenance_df = _extract_raw_records(spark, data_dir).select(
        *cards.CARD_KEY, "scraped_at", *DAY_COLUMNS
    )
    return materialize_extracted(provenance_df)


def json_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first three records of each successful run as raw zone JSON."""
    return materialize_extracted(
        cards.first_records_per_run(_extract_raw_records(spark, data_dir))
    )


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw price text and parsed price."""
    return curation.with_price(raw_books(spark, data_dir)).select(
        "price_raw", "price_gbp"
    )


PARSE_PRICE_SQL = f"SELECT price_raw, price_gbp FROM {PRICED}"


def valid_price_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass the curation price filter."""
    valid_df = curation.filter_valid_prices(raw_books(spark, data_dir))
    return valid_df.select("run_id", "detail_url", "price_gbp")


VALID_PRICE_FILTER_SQL = f"SELECT run_id, detail_url, price_gbp FROM {CURATED}"


def stock_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's availability and derived ``in_stock`` flag."""
    flag = books.in_stock(col("availability")).alias("in_stock")
    return raw_books(spark, data_dir).select("availability", flag)


STOCK_FLAG_SQL = f"SELECT availability, in_stock FROM {PRICED}"


def rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's rating and rating band."""
    band = books.rating_band(col("rating")).alias("rating_band")
    return raw_books(spark, data_dir).select("rating", band)


RATING_BAND_SQL = f"SELECT rating, rating_band FROM {PRICED}"


def price_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each curated record's price and price category."""
    return curated_books(spark, data_dir).select("price_gbp", "price_category")


PRICE_CATEGORY_SQL = f"SELECT price_gbp, price_category FROM {CURATED}"


def stamp_processed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each curated record's scrape and processing timestamps."""
    return curated_books(spark, data_dir).select(
        "detail_url", "scraped_at", "processed_at"
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated records without ``price_raw`` or ``processed_at``, for comparison."""
    return curated_books(spark, data_dir).drop("processed_at")


DROP_COLUMNS_SQL = f"SELECT {CURATED_COLUMNS} FROM {CURATED}"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven raw fields and map them to their curated column names."""
    return curation.apply_mapping(raw_books(spark, data_dir))


PROJECT_COLUMNS_SQL = f"""
SELECT * RENAME (page AS source_page) FROM (SELECT {RAW_COLUMNS} FROM raw_books)"""


def _write_raw_zone(spark: SparkSession, data_dir: str) -> str:
    zone_path = scratch_folder(spark, "raw")
    raw_zone.land_records(raw_books(spark, data_dir), zone_path, bulk=True)
    return zone_path


def ndjson_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table as date-partitioned, gzipped NDJSON and read it back."""
    lines_df = raw_zone.read_lines(spark, _write_raw_zone(spark, data_dir))
    return records.parse_records(lines_df).select(*RAW_FIELDS, *DAY_COLUMNS)


NDJSON_SINK_SQL = f"SELECT {RAW_COLUMNS}, year, month, day FROM raw_books"


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the raw table, then count records per partition through the catalog."""
    database = create_scratch_database(spark)
    discover_raw(spark, _write_raw_zone(spark, data_dir), database)
    raw_df = raw_zone.restore_empty_partition_values(
        read_catalog_table(spark, database, RAW_TABLE)
    )
    return raw_df.groupBy(*DAY_COLUMNS).agg(count("*").alias("records"))


REGISTER_TABLE_SQL = (
    "SELECT year, month, day, count(*) AS records FROM raw_books GROUP BY ALL"
)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated table as Parquet and count the rows in each partition directory."""
    curated_df = curated_zone.read_curated(
        spark, create_populated_curated_zone(spark, data_dir)
    )
    partition_dir = element_at(split("_metadata.file_path", "/"), -2).alias("folder")
    return curated_df.groupBy(partition_dir).agg(count("*").alias("row_count"))


PARQUET_SINK_SQL = f"""
SELECT 'rating_band=' || rating_band AS folder, count(*) AS row_count FROM {CURATED} GROUP BY 1"""


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored curated table with its merged schema and rating band partition column."""
    zone_path = create_populated_curated_zone(spark, data_dir)
    curated_df = curated_zone.read_curated(
        spark, zone_path, curated_zone.read_merged_schema(spark, zone_path)
    )
    return curated_df.drop("processed_at")


PARQUET_SCAN_SQL = DROP_COLUMNS_SQL


def predicate_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all curated records that are in stock and cost under 20 GBP."""
    return reports.filter_affordable(curated_books(spark, data_dir)).select(
        "title", "price_gbp", "rating"
    )


PREDICATE_FILTER_SQL = f"""
SELECT title, price_gbp, rating FROM {CURATED} WHERE in_stock AND price_gbp < 20"""


def partition_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records in the high rating band using partition pruning."""
    curated_df = curated_zone.read_curated(
        spark, create_populated_curated_zone(spark, data_dir)
    )
    return reports.filter_by_band(curated_df).select("title", "price_gbp", "rating")


PARTITION_FILTER_SQL = (
    f"SELECT title, price_gbp, rating FROM {CURATED} WHERE rating >= 4"
)


def value_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each curated record's value score (stars per pound)."""
    scored_df = reports.with_value_score(curated_books(spark, data_dir))
    return scored_df.select("title", "price_gbp", "rating", "value_score")


VALUE_SCORE_SQL = (
    f"SELECT title, price_gbp, rating, {VALUE_SCORE} AS value_score FROM {CURATED}"
)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records."""
    return raw_books(spark, data_dir).agg(count("*").alias("raw_rows"))


ROW_COUNT_SQL = "SELECT count(*) AS raw_rows FROM raw_books"


def grouped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the book count and the mean, minimum and maximum price per price category."""
    return reports.price_stats(curated_books(spark, data_dir), "price_category")


GROUPED_STATS_SQL = f"SELECT price_category, {PRICE_STATS} FROM {CURATED} GROUP BY 1"


def grouped_conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the book count, mean price and in-stock count per price category."""
    return reports.stock_stats(curated_books(spark, data_dir), "price_category")


GROUPED_CONDITIONAL_COUNT_SQL = (
    f"SELECT price_category, {STOCK_STATS} FROM {CURATED} GROUP BY 1"
)


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary curated records with all columns."""
    return curated_books(spark, data_dir).limit(10)


def preview_curated_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curation job's five-record preview, with values truncated to 40 characters."""
    return reports.sample_preview(curated_books(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cheapest curated records across all rating bands."""
    return reports.top_cheapest(curated_books(spark, data_dir))


TOP_K_SQL = f"""
SELECT title, price_gbp, rating FROM {CURATED}
ORDER BY price_gbp, detail_url, scraped_at, title, rating LIMIT 10"""


def top_k_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen curated records by value score, regardless of stock status."""
    return reports.top_by_value_score(curated_books(spark, data_dir))


TOP_K_BY_SCORE_SQL = f"""{VALUE_SCORE_SQL}
ORDER BY value_score DESC, detail_url, scraped_at, title, price_gbp, rating LIMIT 15"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per catalogue page, in ascending page order."""
    page_stats_df = reports.price_stats(curated_books(spark, data_dir), "source_page")
    return page_stats_df.orderBy(asc_nulls_last("source_page"))


SORT_ROWS_SQL = (
    f"SELECT page AS source_page, {PRICE_STATS} FROM {CURATED} GROUP BY 1 ORDER BY 1"
)


def ordinal_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per rating band, in the order high, medium, low."""
    band_stats_df = reports.price_stats(curated_books(spark, data_dir), "rating_band")
    return reports.sort_by_rating_band(band_stats_df)


ORDINAL_SORT_SQL = f"""
SELECT rating_band, {PRICE_STATS} FROM {CURATED} GROUP BY 1 ORDER BY {BAND_ORDER}"""
