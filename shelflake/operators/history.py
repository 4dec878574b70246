"""Track how listings change across crawls.

Analyses of individual observations use :func:`listing_time_ordering`, which buckets hot listings
by minute to handle skew. The others first aggregate each listing to one row per day or week, so
the date range bounds the size of their window partitions.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    explode,
    lag,
    lead,
    least,
    lit,
    log,
    sequence,
    stack,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
    zeroifnull,
)

from shelflake.functions import books, prices, times
from shelflake.operators.crawls import catalogue_run_ordering
from shelflake.operators.curation import filter_finite_prices
from shelflake.operators.listings import (
    latest_price,
    filter_valid_listings,
    sightings,
    filter_timestamped_listings,
)
from shelflake.operators.sequences import (
    Ordering,
    lead_value,
    running_min,
    lag_value,
    total_after,
    total_before,
)
from shelflake.sources.scratch import materialize


def listing_time_ordering() -> Ordering:
    """Return an ordering partitioned by listing and sorted by observation time."""
    minute = times.time_bucket(col("seen_at"), times.MINUTE)
    return Ordering(("detail_url",), ("seen_at",), minute)


def _with_adjacent_prices(seen: DataFrame, ordering: Ordering) -> DataFrame:
    """Return the lowest price per listing and time, with ``previous_price`` and ``next_price``."""
    price = col("price_gbp")
    min_prices = ordering.places(seen).agg(F.min(price).alias("price_gbp"))
    return ordering.annotate(
        min_prices, previous_price=lag_value(price), next_price=lead_value(price)
    )


def price_history(raw: DataFrame) -> DataFrame:
    """Build each listing's SCD Type 2 price history: versioned intervals with no gaps or overlaps."""

    def build_intervals(df: DataFrame, ordering: Ordering) -> DataFrame:
        price = col("price_gbp")
        previous_price = col("previous_price")
        changes = _with_adjacent_prices(sightings(df), ordering).filter(
            ~price.eqNullSafe(previous_price)
        )
        window_exprs = {
            "earlier": total_before(lit(1)),
            "valid_to": lead_value(col("seen_at")),
        }
        return ordering.annotate(changes.drop("next_price"), **window_exprs).select(
            "detail_url",
            (col("earlier") + 1).cast("int").alias("version"),
            price,
            ((prices.to_pence(price) - prices.to_pence(previous_price)) / 100).alias(
                "change_gbp"
            ),
            col("seen_at").alias("valid_from"),
            "valid_to",
        )

    return listing_time_ordering().apply(filter_valid_listings(raw), build_intervals)


def price_drops(
    seen: DataFrame, min_percent: int = 20, weigh: DataFrame | None = None
) -> DataFrame:
    """Return the observations where a listing's price fell by at least ``min_percent``.

    Hot keys are detected in ``weigh``, if given: a superset of ``seen`` that is cheaper to scan.
    """

    def find_drops(df: DataFrame, ordering: Ordering) -> DataFrame:
        current_pence = prices.to_pence(col("price_gbp"))
        previous_pence = prices.to_pence(col("previous_price"))
        drops = _with_adjacent_prices(df, ordering).filter(
            current_pence * 100 <= previous_pence * (100 - min_percent)
        )
        return drops.select("detail_url", "seen_at", "previous_price", "price_gbp")

    return listing_time_ordering().apply(seen, find_drops, weigh)


def price_cuts(raw: DataFrame, days: int = 30) -> DataFrame:
    """Return each price cut with the lowest price of the preceding ``days`` and a ``new_low`` flag.

    Spark recomputes a sliding minimum for every row, which is quadratic for a hot listing. Instead,
    time is split into window-sized blocks and each observation is copied one block later. The window
    then reduces to two running minima: over the block's earlier observations and its later copies.
    Only the last of consecutive equal prices can affect a later cut, so the rest are pruned first.
    """
    window_seconds = days * times.DAY
    min_price_column = f"lowest_{days}d"

    def find_cuts(df: DataFrame, ordering: Ordering) -> DataFrame:
        price = col("price_gbp")
        is_shifted = col("is_echo")
        offset_micros = when(
            is_shifted, window_seconds * times.MICROS_PER_SECOND
        ).otherwise(0)
        is_cut = price < col("previous_price")
        with_shifted_copies = (
            _with_adjacent_prices(sightings(df), ordering)
            .filter(is_cut | (price != col("next_price")))
            .drop("next_price")
            .withColumn("is_echo", explode(lit([False, True])))
            .withColumn(
                "seen_at", timestamp_micros(unix_micros("seen_at") + offset_micros)
            )
            .withColumn("block", times.time_bucket(col("seen_at"), window_seconds))
        )
        block_ordering = replace(
            ordering, keys=("detail_url", "block"), order=("seen_at", "is_echo")
        )
        minima = block_ordering.annotate(
            with_shifted_copies,
            this_block=running_min(when(~is_shifted, price)),
            last_block=running_min(when(is_shifted, price), ahead=True),
        )
        return (
            minima.filter(~is_shifted & is_cut)
            .withColumn(min_price_column, least("this_block", "last_block"))
            .withColumn("new_low", coalesce(price < col(min_price_column), lit(False)))
            .select(
                "detail_url",
                "seen_at",
                price,
                "previous_price",
                min_price_column,
                "new_low",
            )
        )

    return listing_time_ordering().apply(filter_valid_listings(raw), find_cuts)


def stockout_spells(raw: DataFrame) -> DataFrame:
    """Return each listing's intervals of consecutive out-of-stock observations."""

    def find_stockouts(df: DataFrame, ordering: Ordering) -> DataFrame:
        in_stock = col("in_stock")
        any_in_stock = F.max(books.in_stock(col("availability"))).alias("in_stock")
        observations = ordering.places(filter_timestamped_listings(df)).agg(
            any_in_stock
        )
        stock_changes = ordering.annotate(
            observations, was_stocked=lag_value(in_stock), to_come=total_after(lit(1))
        ).filter(~in_stock.eqNullSafe(col("was_stocked")))
        intervals = ordering.annotate(
            stock_changes, back=lead_value(struct("seen_at", "to_come"))
        )
        return intervals.filter(~in_stock).select(
            "detail_url",
            col("seen_at").alias("out_from"),
            col("back.seen_at").alias("back_at"),
            (col("to_come") - coalesce("back.to_come", lit(-1))).alias("observations"),
        )

    known_availability = filter_valid_listings(raw).filter(
        col("availability") != books.UNKNOWN
    )
    return listing_time_ordering().apply(known_availability, find_stockouts)


def band_transitions(raw: DataFrame) -> DataFrame:
    """Count transitions and distinct listings for each pair of consecutive rating bands."""

    def count_transitions(df: DataFrame, ordering: Ordering) -> DataFrame:
        band = books.rating_band(F.max("rating")).alias("to_band")
        observations = ordering.places(filter_timestamped_listings(df)).agg(band)
        transitions = ordering.annotate(
            observations, from_band=lag_value(col("to_band"))
        )
        return transitions.groupBy("detail_url", "from_band", "to_band").count()

    rated_listings = filter_valid_listings(raw).filter(books.is_rated(col("rating")))
    from_band_total = F.sum("transitions").over(Window.partitionBy("from_band"))
    return (
        listing_time_ordering()
        .apply(rated_listings, count_transitions)
        .filter(col("from_band").isNotNull())
        .groupBy("from_band", "to_band")
        .agg(F.sum("count").alias("transitions"), count("*").alias("listings"))
        .withColumn("share", col("transitions") / from_band_total)
    )


def daily_prices(raw: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Return a price per listing and day, forward-filled up to ``max_age_days`` between crawls."""
    day = times.utc_date(col("seen_at")).alias("seen_on")
    next_day = lead("seen_on").over(Window.partitionBy("detail_url").orderBy("seen_on"))
    fill_days = least(zeroifnull(datediff(next_day, "seen_on") - 1), lit(max_age_days))
    return (
        sightings(raw)
        .groupBy("detail_url", day)
        .agg(latest_price())
        .withColumn("carried", fill_days)
        .withColumn("age_days", explode(sequence(lit(0), "carried")))
        .withColumn("price_date", date_add("seen_on", "age_days"))
        .select("detail_url", "price_date", "price_gbp", "age_days")
    )


def weekly_price_index(raw: DataFrame) -> DataFrame:
    """Compute each shop's chained price index from listings priced in consecutive weeks.

    A week's ``link`` is the geometric mean of their price ratios, and the index starts at 100.
    """
    week = trunc(times.utc_date(col("seen_at")), "week").alias("week_start")
    listing_window = Window.partitionBy("shop_id", "detail_url").orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(listing_window)) == 7
    log_ratio = when(
        is_consecutive, log("price_gbp") - log(lag("price_gbp").over(listing_window))
    )
    log_index = F.sum("log_link").over(
        Window.partitionBy("shop_id").orderBy("week_start")
    )
    return (
        sightings(raw)
        .groupBy("shop_id", "detail_url", week)
        .agg(latest_price())
        .withColumn("log_ratio", log_ratio)
        .groupBy("shop_id", "week_start")
        .agg(count("log_ratio").alias("matched"), avg("log_ratio").alias("log_link"))
        .withColumns(
            {"link": exp("log_link"), "price_index": 100 * exp(zeroifnull(log_index))}
        )
        .drop("log_link")
    )


def run_diff(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Count listings added, removed, repriced and unchanged since the catalogue's previous crawl.

    Each listing is emitted twice, for its own run's comparison and for the next run's, and an
    aggregation pairs the two sides. Only the small runs table needs to be sorted.
    """
    price = col("price_gbp")
    offers = filter_finite_prices(filter_valid_listings(raw))
    runs_with_offers = runs.join(
        offers.select("run_id").distinct(), "run_id", "left_semi"
    )

    def find_adjacent_runs(df: DataFrame, ordering: Ordering) -> DataFrame:
        run_id = col("run_id")
        annotated = ordering.annotate(
            df, before=lag_value(run_id), after=lead_value(run_id)
        )
        return annotated.select("run_id", "before", "after")

    adjacent_runs = materialize(
        catalogue_run_ordering().apply(
            runs_with_offers, find_adjacent_runs, weigh=runs
        ),
        "run-chain",
    )
    comparison_sides = stack(
        lit(2),
        *(col("run_id"), col("before"), lit(True)),
        *(col("after"), col("run_id"), lit(False)),
    ).alias("run_id", "previous_run_id", "is_new")
    new_price, old_price = col("new"), col("old")
    return (
        offers.join(adjacent_runs, "run_id")
        .select(comparison_sides, "detail_url", price)
        .dropna(subset=["run_id", "previous_run_id"])
        .groupBy("run_id", "previous_run_id", "detail_url")
        .agg(
            F.min(when(col("is_new"), price)).alias("new"),
            F.min(when(~col("is_new"), price)).alias("old"),
        )
        .groupBy("run_id", "previous_run_id")
        .agg(
            count_if(old_price.isNull()).alias("added"),
            count_if(new_price.isNull()).alias("removed"),
            count_if(new_price != old_price).alias("repriced"),
            count_if(new_price == old_price).alias("unchanged"),
        )
    )
