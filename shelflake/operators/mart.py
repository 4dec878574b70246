"""A star schema for dashboards: daily facts with an SCD Type 2 listing dimension."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    last,
    lead,
    monotonically_increasing_id,
    struct,
    trunc,
    when,
)

from shelflake.functions import books
from shelflake.functions.times import utc_date
from shelflake.operators.listings import STATE_COLUMNS, sightings, state_sort_keys
from shelflake.operators.skew import spread
from shelflake.sources.scratch import materialize_in_small_tasks

_LISTING_KEYS = ("shop_id", "detail_url")


class StarSchema(NamedTuple):
    """The fact table and its three dimensions. Field names match the catalog table names."""

    daily_facts: DataFrame
    dim_shop: DataFrame
    dim_date: DataFrame
    dim_listing: DataFrame


_DIMENSION_KEYS = {
    "dim_shop": "shop_id",
    "dim_date": "scrape_date",
    "dim_listing": "listing_key",
}


def build_star_schema(raw_df: DataFrame, shops_df: DataFrame) -> StarSchema:
    """Build the star schema from the latest observation of each listing per day.

    A change of title or rating starts a new listing version. Observations are aggregated by day
    first, so each window partition holds at most one row per day. The surrogate key
    ``listing_key`` is not stable across builds.
    """
    observations_df = sightings(raw_df).withColumn(
        "in_stock", books.in_stock(col("availability"))
    )
    listing_window = Window.partitionBy(*_LISTING_KEYS).orderBy("scrape_date")
    tracked_attrs = struct("title", "rating")
    daily_df = (
        observations_df.groupBy(
            *_LISTING_KEYS, utc_date(col("seen_at")).alias("scrape_date")
        )
        .agg(F.min(struct(*state_sort_keys())).alias("latest"))
        .select(
            *_LISTING_KEYS, "scrape_date", *(f"latest.{name}" for name in STATE_COLUMNS)
        )
        .withColumn(
            "is_new", ~tracked_attrs.eqNullSafe(lag(tracked_attrs).over(listing_window))
        )
        .withColumn("new_key", when(col("is_new"), monotonically_increasing_id()))
        .withColumn(
            "listing_key", last("new_key", ignorenulls=True).over(listing_window)
        )
    )
    daily_df = materialize_in_small_tasks(daily_df, "daily-states")

    category = books.price_category(col("price_gbp")).alias("price_category")
    dates_df = daily_df.select("scrape_date").distinct()
    return StarSchema(
        daily_facts=daily_df.select(
            *_DIMENSION_KEYS.values(), "price_gbp", category, "in_stock"
        ),
        dim_shop=daily_df.select("shop_id")
        .distinct()
        .join(shops_df, "shop_id", "full"),
        dim_date=dates_df.withColumn("week_start", trunc("scrape_date", "week")),
        dim_listing=daily_df.filter("is_new").select(
            *("listing_key", "detail_url", "title", "rating"),
            books.rating_band(col("rating")).alias("rating_band"),
            col("scrape_date").alias("valid_from"),
            lead("scrape_date").over(listing_window).alias("valid_to"),
        ),
    )


def find_invalid_dimensions(star: StarSchema) -> list[str]:
    """Return the dimensions in which some fact's foreign key does not match exactly one row."""

    def is_invalid(dim_df: DataFrame, key: str) -> bool:
        unique_df = dim_df.groupBy(key).count().filter(col("count") == 1)
        return (
            not star.daily_facts.select(key)
            .distinct()
            .join(unique_df, key, "left_anti")
            .isEmpty()
        )

    return [
        name
        for name, key in _DIMENSION_KEYS.items()
        if is_invalid(getattr(star, name), key)
    ]


def flatten(star: StarSchema) -> DataFrame:
    """Join the facts to all three dimensions. A listing version has at most one fact per day."""
    df = spread(star.daily_facts, ["listing_key"], star.daily_facts.count())
    for name, key in _DIMENSION_KEYS.items():
        df = df.join(getattr(star, name), key)
    return df.select(
        *(*_LISTING_KEYS, "scrape_date", "week_start", "host"),
        *("listing_key", "title", "rating", "rating_band", "valid_from", "valid_to"),
        *("price_gbp", "price_category", "in_stock"),
    )
