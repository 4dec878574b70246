"""Exact price statistics, computed from pre-aggregated counts to keep shuffles small."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    try_divide,
    when,
)

from shelflake.functions import books
from shelflake.operators.curation import filter_finite_prices
from shelflake.operators.ranks import percentile, price_counts, cumulative_price_counts
from shelflake.sources.scratch import materialize


def band_category_cube(raw: DataFrame) -> DataFrame:
    """Aggregate book count, mean price and stock by shop, band and category; null marks subtotals.

    Pre-aggregating at the finest grain avoids applying the cube's 8x expansion to every record.
    """
    band = books.rating_band(col("rating")).alias("rating_band")
    category = books.price_category(col("price_gbp")).alias("price_category")
    valid_df = filter_finite_prices(raw)
    pre_aggregated = valid_df.groupBy("shop_id", band, category).agg(
        count("*").alias("rows"),
        F.sum("price_gbp").alias("total"),
        count_if(books.in_stock(col("availability"))).alias("stocked"),
    )
    return pre_aggregated.cube("shop_id", "rating_band", "price_category").agg(
        F.sum("rows").alias("books"),
        (F.sum("total") / F.sum("rows")).alias("avg_price_gbp"),
        F.sum("stocked").alias("in_stock_count"),
    )


def price_histogram(
    raw: DataFrame, bin_width: int = 5, last_bin: int = 100
) -> DataFrame:
    """Count books per rating band and price bin, including empty bins. The last bin is unbounded."""
    bin_from = (floor(least("price_gbp", lit(last_bin)) / bin_width) * bin_width).cast(
        "int"
    )
    counts = filter_finite_prices(raw).select(
        books.rating_band(col("rating")).alias("rating_band"),
        bin_from.alias("bin_from"),
        lit(1).alias("books"),
    )
    all_bins = raw.sparkSession.range(0, last_bin + 1, bin_width, 1).select(
        explode(lit(list(books.RATING_BANDS))), col("id").cast("int"), lit(0)
    )
    band_window = Window.partitionBy("rating_band")
    share = try_divide(
        F.sum("books").over(band_window.orderBy("bin_from")),
        F.sum("books").over(band_window),
    )
    bins = counts.union(all_bins).groupBy("rating_band", "bin_from")
    return bins.agg(F.sum("books").alias("books")).withColumn("cumulative_share", share)


def _shop_price_distributions(raw: DataFrame) -> DataFrame:
    return cumulative_price_counts(
        price_counts(filter_finite_prices(raw), "shop_id"), "shop_id"
    )


def shop_price_percentiles(
    raw: DataFrame, percents: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute exact price percentiles for each shop."""
    percentile_columns = [
        percentile(col("price_gbp"), percent).alias(f"p{percent}")
        for percent in percents
    ]
    return (
        _shop_price_distributions(raw)
        .groupBy("shop_id")
        .agg(F.sum("rows").alias("books"), *percentile_columns)
    )


def price_rank_in_shop(raw: DataFrame) -> DataFrame:
    """Return each record with its price decile and the number of cheaper records in its shop.

    The rank table has one row per shop and distinct price. It is materialized so that Spark knows
    its size and can broadcast it when it is small enough, which avoids shuffling the records.
    """
    price_ranks = _shop_price_distributions(raw).select(
        "shop_id",
        "price_gbp",
        col("rows_below").alias("cheaper_rows"),
        col("key_rows").alias("shop_rows"),
    )
    decile = expr("cast(1 + 10 * cheaper_rows div shop_rows AS int)").alias("decile")
    record_columns = ["shop_id", "run_id", "detail_url", "scraped_at", "price_gbp"]
    return (
        filter_finite_prices(raw)
        .join(materialize(price_ranks, "places"), ["shop_id", "price_gbp"], "left")
        .select(*record_columns, "cheaper_rows", "shop_rows", decile)
    )


def price_tiers(raw: DataFrame) -> DataFrame:
    """Cluster log prices into three tiers with k-means, initialised from the fixed categories.

    The records are scanned once. Each iteration then aggregates a table with one row per distinct
    price and collects one row per tier.
    """
    counts = materialize(price_counts(filter_finite_prices(raw)), "price-counts")
    tier = books.price_category(col("price_gbp"))
    seen_assignments = set()
    while True:
        tiers = _summarise_tiers(counts, tier)
        sorted_tiers = sorted(tiers.collect(), key=lambda row: row.min_price_gbp)
        # Tiers are contiguous price ranges, so their sizes uniquely identify the assignment.
        assignment = tuple((row.tier, row.books) for row in sorted_tiers)
        if len(sorted_tiers) < 2 or assignment in seen_assignments:
            break
        seen_assignments.add(assignment)
        tier = _nearest_tier(sorted_tiers)
    centroid = exp("centre").alias("centre_gbp")
    return tiers.select("tier", "books", centroid, "min_price_gbp", "max_price_gbp")


def _summarise_tiers(counts: DataFrame, tier: Column) -> DataFrame:
    return counts.groupBy(tier.alias("tier")).agg(
        F.sum("rows").alias("books"),
        (F.sum(log("price_gbp") * col("rows")) / F.sum("rows")).alias("centre"),
        F.min("price_gbp").alias("min_price_gbp"),
        F.max("price_gbp").alias("max_price_gbp"),
    )


def _nearest_tier(tiers_ascending: Sequence[Row]) -> Column:
    """Return the tier whose centroid is nearest to the log price. Ties go to the cheaper tier."""
    tier_cases = [
        when(log("price_gbp") <= (lower.centre + upper.centre) / 2, lower.tier)
        for lower, upper in pairwise(tiers_ascending)
    ]
    return coalesce(*tier_cases, lit(tiers_ascending[-1].tier))
