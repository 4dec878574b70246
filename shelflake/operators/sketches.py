"""Sketches and other summaries whose size is independent of the record count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from shelflake.functions import times
from shelflake.operators.curation import filter_finite_prices
from shelflake.operators.listings import (
    filter_valid_listings,
    filter_timestamped_listings,
)
from shelflake.operators.relational import union_batches
from shelflake.operators.skew import hash_bucket, count_rows_per_bucket

# 2**14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14


def _listing_sketch() -> Column:
    # Hash the URL first, because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("detail_url"), SKETCH_BITS).alias("sketch")


def _merged_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))


def distinct_listings(raw_df: DataFrame) -> DataFrame:
    """Count records and estimate distinct listings per shop, per upload day and overall.

    One sketch is built per shop and day, then merged for each of the three aggregation levels.
    """
    daily_sketches = (
        filter_valid_listings(raw_df)
        .groupBy("shop_id", times.upload_day().alias("upload_day"))
        .agg(count("*").alias("records"), _listing_sketch())
    )
    agg_exprs = [
        zeroifnull(F.sum("records")).alias("records"),
        _merged_estimate().alias("listings"),
    ]
    rollups = [
        daily_sketches.groupBy(*keys).agg(*agg_exprs)
        for keys in (["shop_id"], ["upload_day"], [])
    ]
    return union_batches(*rollups).select(
        "shop_id", "upload_day", "records", "listings"
    )


def daily_listing_sketches(raw_df: DataFrame) -> DataFrame:
    """Build one mergeable ``sketch`` of the listings seen per shop and ``scrape_date``."""
    scrape_date = times.utc_date(col("seen_at")).alias("scrape_date")
    return (
        filter_timestamped_listings(raw_df)
        .groupBy("shop_id", scrape_date)
        .agg(_listing_sketch())
    )


def rolling_listings(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct listings over a trailing window of ``days`` for each shop and crawl date.

    Requires only the output of :func:`daily_listing_sketches`. A day may have multiple sketches,
    for example after late uploads.
    """
    age = col("age")
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("shop_id", date_add("scrape_date", age).alias("scrape_date"))
        .agg(
            collect_set(age).alias("ages"),
            _merged_estimate().alias(f"listings_{days}d"),
        )
        .filter(array_contains("ages", 0))
        .select(
            "shop_id",
            "scrape_date",
            size("ages").alias("active_days"),
            f"listings_{days}d",
        )
    )


def price_quantiles(
    raw_df: DataFrame,
    percentiles: tuple[int, ...] = (5, 25, 50, 75, 95),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate price quantiles per rating, with a relative rank error within ``1 / accuracy``."""
    estimates = percentile_approx(
        "price_gbp", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        filter_finite_prices(raw_df)
        .groupBy("rating")
        .agg(count("*").alias("books"), estimates.alias("prices"))
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percent"))
        .select("rating", "percent", "books", get("prices", "index").alias("price_gbp"))
    )


def frequent_titles(raw_df: DataFrame, support_divisor: int = 1000) -> DataFrame:
    """Return exact counts for titles that make up at least ``1 / support_divisor`` of titled rows.

    The first pass counts rows per hash bucket. At most ``support_divisor`` buckets can reach the
    threshold, which bounds the broadcast size. The second pass counts only the titles in those
    buckets, which avoids shuffling rare titles.
    """
    titled_df = raw_df.filter(col("title").isNotNull())
    frequent_buckets = count_rows_per_bucket(titled_df, ["title"]).filter(
        col("size") * support_divisor >= col("total")
    )
    return (
        titled_df.select("title", hash_bucket(["title"]).alias("slot"))
        .join(broadcast(frequent_buckets), "slot")
        .groupBy("title")
        .agg(count("*").alias("records"), F.max("total").alias("total_records"))
        .filter(col("records") * support_divisor >= col("total_records"))
    )
