"""Exact correlation between price and rating, without ranking individual records.

Records are first aggregated to one row per shop and price, with a count for each of the five
ratings. Ranks and moments are then computed as weighted sums over those rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_if,
    explode,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelflake.functions import books
from shelflake.operators.curation import filter_finite_prices
from shelflake.operators.ranks import mean_rank, cumulative_price_counts
from shelflake.operators.skew import join_summary

_RATINGS = range(1, len(books.RATING_WORDS) + 1)

# Column names for each rating's record count per price and per group.
_PRICE_COUNT_COLUMNS = {rating: f"stars_{rating}_at_price" for rating in _RATINGS}
_GROUP_COUNT_COLUMNS = {rating: f"stars_{rating}_in_group" for rating in _RATINGS}


def price_rating_correlation(raw: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations and the regression slope of price on rating.

    Returns one row per shop, plus an overall row with a null ``shop_id``. A statistic is null where
    it is undefined because all ratings, or all prices, are equal.
    """
    price = col("price_gbp")
    row_count = col("rows")
    group_size = col("key_rows")
    cumulative_counts = cumulative_price_counts(_counts_by_price(raw), "group")
    totals = cumulative_counts.groupBy("group").agg(
        (F.sum(price * row_count) / F.sum(row_count)).alias("mean_price"),
        *(
            F.sum(_PRICE_COUNT_COLUMNS[rating]).alias(_GROUP_COUNT_COLUMNS[rating])
            for rating in _RATINGS
        ),
    )
    group_stats = (
        join_summary(cumulative_counts, totals, ["group"])
        .groupBy("group")
        .agg(
            F.sum(row_count).alias("books"),
            bool_and(greatest(*_GROUP_COUNT_COLUMNS.values()) < group_size).alias(
                "ratings_vary"
            ),
            (F.count("*") > 1).alias("prices_vary"),
            _moments(_centred_ratings(), price - col("mean_price")).alias("of_values"),
            _moments(_centred_rating_ranks(), mean_rank() - (group_size + 1) / 2).alias(
                "of_ranks"
            ),
        )
    )

    value_moments = col("of_values")
    ratings_vary = col("ratings_vary")
    both_vary = ratings_vary & col("prices_vary")
    return group_stats.select(
        "group.shop_id",
        "books",
        when(both_vary, _correlation(value_moments)).alias("pearson"),
        when(both_vary, _correlation(col("of_ranks"))).alias("spearman"),
        when(ratings_vary, try_divide(value_moments["xy"], value_moments["xx"])).alias(
            "slope_gbp"
        ),
    )


def _counts_by_price(raw: DataFrame) -> DataFrame:
    """Count rated records per ``group`` and price, both for each shop and across all shops.

    The group is a struct because the all-shops ``shop_id`` is null, and null join keys never match.
    """
    all_shops = lit(None).cast("long").alias("shop_id")
    rating_counts = [
        count_if(col("rating") == rating).alias(_PRICE_COUNT_COLUMNS[rating])
        for rating in _RATINGS
    ]
    return (
        filter_finite_prices(raw.filter(books.is_rated(col("rating"))))
        .groupBy("shop_id", "price_gbp")
        .agg(F.count("*").alias("rows"), *rating_counts)
        .withColumn("group", explode(array(struct("shop_id"), struct(all_shops))))
        .groupBy("group", "price_gbp")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ["rows", *_PRICE_COUNT_COLUMNS.values()]
            )
        )
    )


def _centred_ratings() -> dict[int, Column]:
    """Return each rating minus its group's mean rating."""
    mean = sum(rating * col(_GROUP_COUNT_COLUMNS[rating]) for rating in _RATINGS) / col(
        "key_rows"
    )
    return {rating: rating - mean for rating in _RATINGS}


def _centred_rating_ranks() -> dict[int, Column]:
    """Return each rating's rank, averaged over ties, minus the group's mean rank."""
    ranks, cumulative_count = {}, lit(0)
    for rating in _RATINGS:
        tie_count = col(_GROUP_COUNT_COLUMNS[rating])
        ranks[rating] = cumulative_count + (tie_count - col("key_rows")) / 2
        cumulative_count += tie_count
    return ranks


def _moments(x_by_rating: dict[int, Column], y: Column) -> Column:
    """Aggregate centred values into sums of squares and cross products.

    Centring first avoids the catastrophic cancellation that raw sums of squares can cause.
    """
    weighted = [
        (col(_PRICE_COUNT_COLUMNS[rating]), x) for rating, x in x_by_rating.items()
    ]
    return struct(
        F.sum(sum(count * x * x for count, x in weighted)).alias("xx"),
        F.sum(sum(count * x for count, x in weighted) * y).alias("xy"),
        F.sum(col("rows") * y * y).alias("yy"),
    )


def _correlation(moments: Column) -> Column:
    return try_divide(moments["xy"], sqrt(moments["xx"]) * sqrt(moments["yy"]))
