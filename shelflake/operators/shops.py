"""Shop comparisons based on shared titles.

Records are first aggregated to one row per title and shop. Every group is therefore bounded by the
number of shops, which does not grow with the number of crawls.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    exp,
    first,
    inline,
    lit,
    log,
    median,
    size,
    struct,
    when,
)

from shelflake.functions.text import title_key
from shelflake.operators.curation import filter_finite_prices
from shelflake.operators.listings import latest_price, sightings
from shelflake.operators.relational import with_columns_no_pushdown, top_k_per_group
from shelflake.sources.scratch import materialize, materialize_result

_TITLES_PER_BLOCK = 1024


def with_title_key(df: DataFrame) -> DataFrame:
    """Add the normalized ``title_key`` column and drop rows without a valid title."""
    keyed_df = with_columns_no_pushdown(df, title_key=title_key(col("title")))
    return keyed_df.filter(col("title_key").isNotNull())


def cross_shop_prices(raw_df: DataFrame, shops: DataFrame) -> DataFrame:
    """Return latest-price statistics and the cheapest shop for each title in multiple shops."""
    latest_aggs = [latest_price(), F.max("seen_at").alias("seen_at")]
    return (
        with_title_key(sightings(raw_df).groupBy("shop_id", "title").agg(*latest_aggs))
        .groupBy("title_key", "shop_id")
        .agg(latest_price())
        .groupBy("title_key")
        .agg(
            count("*").alias("shop_count"),
            F.min("price_gbp").alias("min_price"),
            median("price_gbp").alias("median_price"),
            F.max("price_gbp").alias("max_price"),
            F.min(struct("price_gbp", "shop_id"))["shop_id"].alias("cheapest_shop_id"),
        )
        .filter(col("shop_count") >= 2)
        .join(shops, col("cheapest_shop_id") == col("shop_id"), "left")
        .drop("shop_id")
        .withColumnRenamed("host", "cheapest_host")
    )


def _sum_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``incidence.T @ incidence`` for each batch's title-shop matrix, weighted by title."""
    for batch in batches:
        shop_ids = np.unique(batch["shops"].flatten().to_numpy())
        weights = np.zeros((len(shop_ids), len(shop_ids)))
        for start in range(0, len(batch), _TITLES_PER_BLOCK):
            titles = batch.slice(start, _TITLES_PER_BLOCK)
            shop_counts = titles["shops"].value_lengths().to_numpy()
            shop_indices = np.searchsorted(
                shop_ids, titles["shops"].flatten().to_numpy()
            )
            incidence = np.zeros((len(titles), len(shop_ids)))
            incidence[np.repeat(np.arange(len(titles)), shop_counts), shop_indices] = 1
            weights += incidence.T @ (incidence * titles["weight"].to_numpy()[:, None])
        rows, cols = np.nonzero(weights)
        yield pa.record_batch(
            {
                "shop_id": shop_ids[rows],
                "other_shop_id": shop_ids[cols],
                "weight": weights[rows, cols],
            }
        )


def shop_cooccurrence_weights(titles: DataFrame) -> DataFrame:
    """For each pair of shops, sum the ``weight`` of the titles whose ``shops`` include both.

    Each task multiplies its part of the title-shop matrix by its transpose, so a widely sold title
    is never exploded into shop pairs. The result includes self-pairs.
    """
    return (
        titles.select("shops", col("weight").cast("double"))
        .mapInArrow(
            _sum_outer_products, "shop_id long, other_shop_id long, weight double"
        )
        .groupBy("shop_id", "other_shop_id")
        .agg(F.sum("weight").alias("weight"))
    )


def shop_overlap(raw_df: DataFrame, k: int = 5) -> DataFrame:
    """Return each shop's top ``k`` competitors by the Jaccard similarity of their title sets."""
    shop_sets = (
        with_title_key(raw_df.select("shop_id", "title").distinct())
        .groupBy("title_key")
        .agg(array_sort(collect_set("shop_id")).alias("shops"))
        .groupBy("shops")
        .agg(count("*").alias("weight"))
    )
    shop = col("shop_id")
    other_shop = col("other_shop_id")
    shared_count = col("shared_titles")
    pairs = shop_cooccurrence_weights(shop_sets).withColumn(
        "shared_titles", col("weight").cast("long")
    )
    set_size = F.max(when(shop == other_shop, shared_count))
    size_sum = set_size.over(Window.partitionBy(shop)) + set_size.over(
        Window.partitionBy(other_shop)
    )
    scored_pairs = pairs.withColumn(
        "jaccard", shared_count / (size_sum - shared_count)
    ).filter(shop != other_shop)
    top_pairs = top_k_per_group(
        scored_pairs, ["shop_id"], [desc("jaccard"), other_shop.asc()], k
    )
    return top_pairs.select(shop, "place", other_shop, shared_count, "jaccard")


def shop_price_levels(raw_df: DataFrame, sweeps: int = 20) -> DataFrame:
    """Estimate relative shop price levels by fitting title and shop fixed effects to log price.

    The fit alternates between the two sets of effects. Substituting one step into the other gives
    ``effects = gap + mixing @ effects``, where ``gap`` is a shop's mean residual from its titles'
    means and ``mixing`` depends only on which shops sell which titles. One pass over the data
    therefore serves all ``sweeps`` iterations. Each iteration joins the shop pairs to the current
    effects and materializes the updated effects.
    """

    def compute() -> DataFrame:
        equations = materialize(
            _build_shop_equations(_shared_titles(raw_df)), "shop-equations"
        )
        self_pairs = equations.filter(col("shop_id") == col("other_shop_id"))
        effects = self_pairs.select("shop_id", "titles", lit(0.0).alias("effect"))
        for _ in range(sweeps):
            effects = materialize(
                _update_shop_effects(equations, effects), "shop-effects"
            )
        return effects.select("shop_id", "titles", exp("effect").alias("price_level"))

    return materialize_result(raw_df.sparkSession, "price-levels", compute)


def _shared_titles(raw_df: DataFrame) -> DataFrame:
    """Return per-shop mean log prices (``sold.y``) and their mean for titles in multiple shops."""
    title_variants = (
        filter_finite_prices(raw_df)
        .groupBy("shop_id", "title")
        .agg(F.sum(log("price_gbp")).alias("log_total"), count("*").alias("rows"))
    )
    titles = (
        with_title_key(title_variants)
        .groupBy("title_key", "shop_id")
        .agg((F.sum("log_total") / F.sum("rows")).alias("y"))
        .groupBy("title_key")
        .agg(collect_list(struct("shop_id", "y")).alias("sold"), avg("y").alias("mean"))
        .filter(size("sold") >= 2)
    )
    return materialize(titles.drop("title_key"), "shared-titles")


def _build_shop_equations(titles: DataFrame) -> DataFrame:
    """Compute ``mixing`` for each shop pair that shares a title, with the first shop's ``gap``."""
    mean_residuals = (
        titles.select(inline("sold"), "mean")
        .groupBy("shop_id")
        .agg(count("*").alias("titles"), avg(col("y") - col("mean")).alias("gap"))
    )
    weighted_titles = titles.withColumns(
        {"shops": col("sold.shop_id"), "weight": 1 / size("sold")}
    )
    pairs = shop_cooccurrence_weights(weighted_titles).join(mean_residuals, "shop_id")
    return pairs.withColumn("mixing", col("weight") / col("titles")).drop("weight")


def _update_shop_effects(equations: DataFrame, effects: DataFrame) -> DataFrame:
    """Compute each shop's next ``effect`` as ``gap + mixing @ effects``."""
    other_effects = effects.select(col("shop_id").alias("other_shop_id"), "effect")
    return (
        equations.join(other_effects, "other_shop_id")
        .groupBy("shop_id", "titles")
        .agg((first("gap") + F.sum(col("mixing") * col("effect"))).alias("effect"))
    )
