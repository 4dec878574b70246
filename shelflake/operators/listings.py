"""Listing operators. A listing is one book in one shop, keyed by ``detail_url`` across all crawls.

The latest state is selected with an aggregate, so partial aggregation reduces a hot listing to one
row per task. The aggregation is sort-based, so states are computed in small tasks and materialized.
In a large time-ordered table each task sees a listing about once and partial aggregation saves
little, so the shuffle partition count is derived from the table's row count. If the files cannot
be split into small tasks, non-hot listings are first repartitioned according to their row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    unix_micros,
    when,
)

from shelflake.functions import books, times
from shelflake.operators.curation import filter_finite_prices
from shelflake.operators.relational import (
    with_columns_no_pushdown,
    nulls_last,
    top_k_per_group,
)
from shelflake.operators.reports import with_value_score
from shelflake.operators.skew import (
    broadcast_if_small,
    ensure_shuffle_partitions,
    detect_hot_keys,
    measure_scan,
    spread,
    measure_key_skew,
)
from shelflake.schemas import RAW_FIELDS
from shelflake.session import SMALL_TASK_SETTINGS, temporary_settings
from shelflake.sources.scratch import materialize

STATE_COLUMNS = ("title", "price_gbp", "rating", "in_stock")
_OFFER_COLUMNS = ("detail_url", "title", "price_gbp", "rating")


def filter_valid_listings(raw: DataFrame) -> DataFrame:
    """Keep records with a valid listing URL."""
    return raw.filter(books.is_listing_url(col("detail_url")))


def filter_timestamped_listings(raw: DataFrame) -> DataFrame:
    """Keep records with a valid listing URL and timestamp, parsing the latter into ``seen_at``."""
    seen_at = times.parse_instant(col("scraped_at"))
    return with_columns_no_pushdown(filter_valid_listings(raw), seen_at=seen_at).filter(
        col("seen_at").isNotNull()
    )


def sightings(raw: DataFrame) -> DataFrame:
    """Return price observations: listing records with a valid ``price_gbp`` and ``seen_at``."""
    return filter_finite_prices(filter_timestamped_listings(raw))


def descending_time_key(time_column: str = "seen_at") -> Column:
    """Return a struct field that sorts later timestamps first."""
    return (-unix_micros(time_column)).alias("recency")


def latest_price() -> Column:
    """Return an aggregate for the latest observed price, breaking ties by lowest price."""
    return F.min(struct(descending_time_key(), "price_gbp"))["price_gbp"].alias(
        "price_gbp"
    )


def state_sort_keys(time_column: str = "seen_at") -> list[Column]:
    """Return struct fields that sort the latest state first and break ties deterministically."""
    tiebreakers = [
        col("price_gbp"),
        *nulls_last("rating"),
        col("in_stock"),
        *nulls_last("title"),
    ]
    return [descending_time_key(time_column), *tiebreakers]


def latest_states(raw: DataFrame, *keys: str) -> DataFrame:
    """Return the latest state, first and last seen times, and observation count per ``keys``."""
    observations = sightings(raw).withColumn(
        "in_stock", books.in_stock(col("availability"))
    )
    with temporary_settings(raw.sparkSession, SMALL_TASK_SETTINGS):
        scan_stats = measure_scan(raw)
        if not scan_stats.overfills_a_task:
            with ensure_shuffle_partitions(raw.sparkSession, scan_stats.rows):
                return materialize(
                    _get_latest_states(observations, keys), "latest-states"
                )
        is_hot_key, non_hot_count, _ = measure_key_skew(
            filter_valid_listings(raw), keys
        )
        non_hot_df = (
            observations if is_hot_key is None else observations.filter(~is_hot_key)
        )
        states = _get_latest_states(spread(non_hot_df, keys, non_hot_count), keys)
        if is_hot_key is not None:
            states = states.union(
                _get_latest_states(observations.filter(is_hot_key), keys)
            )
        return materialize(states, "latest-states")


def _get_latest_states(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    summary = observations.groupBy(*keys).agg(
        F.min(struct(*state_sort_keys())).alias("latest"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        count("*").alias("sightings"),
    )
    state_columns = [col("latest")[name].alias(name) for name in STATE_COLUMNS]
    return summary.select(*keys, *state_columns, "first_seen", "last_seen", "sightings")


def current_listings(raw: DataFrame) -> DataFrame:
    """Return the current catalogue, with one row per listing."""
    return latest_states(raw, "detail_url")


def current_prices(raw: DataFrame) -> DataFrame:
    """Return each listing's latest ``price_gbp`` and its ``last_seen`` timestamp."""
    last_seen = F.max("seen_at").alias("last_seen")
    return sightings(raw).groupBy("detail_url").agg(latest_price(), last_seen)


def merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each listing in the post-merge :func:`current_prices` with its merge ``action``."""
    previous_last_seen = col("seen_before")
    action = (
        when(previous_last_seen.isNull(), "inserted")
        .when(col("last_seen") > previous_last_seen, "updated")
        .otherwise("kept")
    )
    previous_df = before.select("detail_url", col("last_seen").alias("seen_before"))
    return after.join(previous_df, "detail_url", "left").select(
        *after.columns, action.alias("action")
    )


def dedupe_records(raw: DataFrame) -> DataFrame:
    """Deduplicate to the earliest record per listing and run, with the number of ``copies``.

    Records without a listing URL have no deduplication key, so all are kept. Duplicates are rare,
    so aggregating before the shuffle would just sort the table twice. Only hot keys need that.
    """
    value_columns = [
        "page",
        "price_raw",
        "title",
        "rating",
        "availability",
        "scraped_at",
    ]
    earliest = F.min(struct(*nulls_last("seen_at", *value_columns)))

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("seen_at", times.parse_instant(col("scraped_at")))
            .groupBy("run_id", "detail_url")
            .agg(earliest.alias("kept"), count("*").alias("copies"))
            .withColumns({name: col("kept")[name] for name in value_columns})
        )

    keyed_df = filter_valid_listings(raw)
    is_hot_key = detect_hot_keys(keyed_df, ["detail_url"])
    non_hot_df = keyed_df if is_hot_key is None else keyed_df.filter(~is_hot_key)
    deduped_df = deduplicate(spread(non_hot_df, ["detail_url"], raw.count()))
    if is_hot_key is not None:
        deduped_df = deduped_df.union(deduplicate(keyed_df.filter(is_hot_key)))
    unkeyed_df = raw.filter(~books.is_listing_url(col("detail_url"))).withColumn(
        "copies", lit(1)
    )
    columns = ["run_id", *RAW_FIELDS, "copies"]
    return deduped_df.select(*columns).union(unkeyed_df.select(*columns))


def get_in_stock_offers(raw: DataFrame) -> DataFrame:
    """Return each shop's listings that were in stock when last seen."""
    return latest_states(raw, "shop_id", "detail_url").filter("in_stock")


def best_value_per_shop(raw: DataFrame, k: int = 15) -> DataFrame:
    """Return each shop's top ``k`` offers by rating-to-price ratio."""
    scored_offers = with_value_score(
        get_in_stock_offers(raw).filter(col("rating").isNotNull())
    )
    top_offers = top_k_per_group(
        scored_offers, ["shop_id"], [desc("value_score"), asc("detail_url")], k
    )
    return top_offers.select("shop_id", "place", *_OFFER_COLUMNS, "value_score")


def price_rating_frontier(raw: DataFrame) -> DataFrame:
    """Return the offers on each shop's Pareto frontier of price and rating.

    An offer is Pareto-optimal if it is the cheapest for its rating and cheaper than all higher-rated
    offers. That leaves at most five points per shop to look up and avoids pairwise comparisons.
    """
    join_keys = ["shop_id", "rating", "price_gbp"]
    # The join infers this filter on one side. Applying it to both lets them share a scan and shuffle.
    rated_offers = get_in_stock_offers(raw.filter(col("shop_id").isNotNull())).filter(
        books.is_rated(col("rating"))
    )
    rating_window = Window.partitionBy("shop_id").orderBy(desc("rating"))
    min_higher_rated_price = F.min("price_gbp").over(
        rating_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    frontier = (
        rated_offers.groupBy("shop_id", "rating")
        .agg(F.min("price_gbp").alias("price_gbp"))
        .withColumn(
            "unbeaten", coalesce(col("price_gbp") < min_higher_rated_price, lit(True))
        )
        .filter("unbeaten")
    )
    frontier_offers = rated_offers.join(
        broadcast_if_small(frontier.select(*join_keys)), join_keys, "left_semi"
    )
    return frontier_offers.select("shop_id", *_OFFER_COLUMNS)
