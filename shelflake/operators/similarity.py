"""Near-duplicate title detection without an all-pairs comparison.

MinHash LSH assigns similar trigram sets to the same buckets. Boilerplate can produce large buckets
of dissimilar titles, so these are split by each title's rarest trigrams (prefix filtering), which
loses no similar pairs. Every candidate pair is then verified with its exact similarity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from shelflake.operators.relational import with_columns_no_pushdown
from shelflake.operators.shops import with_title_key
from shelflake.operators.skew import join_summary
from shelflake.sources.scratch import materialize

# Buckets with more titles than this are split, and the remaining comparisons use this tile size.
LARGE_BUCKET_THRESHOLD = 128


def trigrams(text: Column) -> Column:
    """Return the distinct substrings of three code points."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(.{3}))."), 1))


def minhash_buckets(hashes: Column, num_bands: int, rows_per_band: int) -> Column:
    """Return one LSH bucket per band for a non-empty array of 64-bit hashes.

    Sets with Jaccard similarity s share a bucket with probability
    ``1 - (1 - s**rows_per_band)**num_bands``.
    """
    # Multiplying by an odd number permutes the 64-bit values, so each one defines a hash function.
    multipliers = np.random.default_rng(0).integers(
        2**64, size=(num_bands, rows_per_band), dtype=np.uint64
    )
    multipliers |= np.uint64(1)

    @arrow_udf("array<long>")
    def compute_buckets(hash_sets: pa.Array) -> pa.Array:
        flat_hashes = hash_sets.flatten().to_numpy().view(np.uint64)
        starts = hash_sets.offsets.to_numpy()[:-1] - hash_sets.offsets[0].as_py()
        buckets = np.zeros((num_bands, len(hash_sets)), np.uint64)
        for band_buckets, band_multipliers in zip(buckets, multipliers):
            for multiplier in band_multipliers:
                band_buckets += np.minimum.reduceat(flat_hashes * multiplier, starts)
                band_buckets *= multiplier
        offsets = np.arange(len(hash_sets) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, buckets.T.ravel().view(np.int64))

    return compute_buckets(hashes)


def similar_titles(
    raw_df: DataFrame,
    threshold: float = 0.8,
    num_bands: int = 32,
    rows_per_band: int = 8,
    crowded_above: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return pairs of title keys whose trigram Jaccard ``similarity`` is at least ``threshold``.

    The default bands give 99.7 percent recall at a similarity of 0.8, and higher recall above it.
    """
    titles = _index_titles(raw_df, num_bands, rows_per_band)
    entries = _drop_singleton_buckets(
        titles.select("id", "grams", explode("buckets").alias("bucket"))
    )
    is_large_bucket = col("members") > crowded_above
    if not entries.filter(is_large_bucket).isEmpty():
        split_entries = _split_by_rare_trigrams(
            entries.filter(is_large_bucket), titles, threshold
        )
        entries = entries.filter(~is_large_bucket).unionByName(
            _drop_singleton_buckets(split_entries)
        )
    pairs = _with_similarity(
        _generate_candidate_pairs(entries, threshold, crowded_above), titles
    )
    return pairs.filter(col("similarity") >= threshold)


def _index_titles(raw_df: DataFrame, num_bands: int, rows_per_band: int) -> DataFrame:
    """Index each ``title_key`` with an ``id``, its trigram count (``grams``) and its ``buckets``.

    The result is materialized so that the IDs stay stable across task retries.
    """
    key = col("title_key")
    hashes = transform(trigrams(key), lambda gram: xxhash64(gram))
    distinct_keys = (
        with_title_key(raw_df.select("title").distinct()).select(key).distinct()
    )
    titles = (
        distinct_keys.filter(length(key) >= 3)
        .withColumn("hashes", hashes)
        .select(
            monotonically_increasing_id().alias("id"),
            key,
            size("hashes").alias("grams"),
            minhash_buckets(col("hashes"), num_bands, rows_per_band).alias("buckets"),
        )
    )
    return materialize(titles, "titles")


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop buckets with a single entry and add the bucket size as ``members``."""
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return materialize(join_summary(entries, bucket_sizes, ["bucket"]), "title-buckets")


def _split_by_rare_trigrams(
    entries: DataFrame, titles: DataFrame, threshold: float
) -> DataFrame:
    """Assign each entry to one sub-bucket per rare trigram of its title (prefix filtering).

    A title with n trigrams has at most ``(1 - threshold) * n`` that a similar title lacks. With
    trigrams sorted rarest first, prefixes one longer than that must therefore share a trigram.
    """
    title_grams = titles.join(entries.select("id").distinct(), "id").select(
        "id", "grams", explode(trigrams(col("title_key"))).alias("gram")
    )
    rarity_rank = (
        row_number().over(Window.partitionBy("id").orderBy("count", "gram")) - 1
    )
    prefix_grams = (
        join_summary(title_grams, title_grams.groupBy("gram").count(), ["gram"])
        .withColumn("rarer", rarity_rank)
        .filter((col("grams") - col("rarer")) / col("grams") >= threshold)
        .select("id", "gram")
    )
    sub_bucket = xxhash64("bucket", "gram").alias("bucket")
    return entries.join(prefix_grams, "id").select("id", "grams", sub_bucket)


def _generate_candidate_pairs(
    entries: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return the IDs ``a`` and ``b`` of titles that share a bucket and pass the length filter.

    Buckets that are still large after splitting contain titles that really are similar. The
    self-join is salted with a tile number to distribute their comparisons across tasks.
    """
    num_tiles = ceil(col("members") / tile_size)
    salted_df = entries.withColumn("tile", pmod(xxhash64("id"), num_tiles))
    replicated_df = entries.withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
    gram_counts = (col("one.grams"), col("other.grams"))
    return (
        salted_df.alias("one")
        .join(replicated_df.alias("other"), ["bucket", "tile"])
        .filter(col("one.id") < col("other.id"))
        .filter(least(*gram_counts) / greatest(*gram_counts) >= threshold)
        .select(col("one.id").alias("a"), col("other.id").alias("b"))
        .distinct()
    )


def _with_similarity(pairs: DataFrame, titles: DataFrame) -> DataFrame:
    """Resolve each ID pair to its sorted title keys and compute their exact ``similarity``."""
    for side in ("a", "b"):
        title_lookup = titles.select(
            col("id").alias(side), col("title_key").alias(f"key_{side}")
        )
        pairs = pairs.join(title_lookup, side).withColumn(
            f"set_{side}", trigrams(col(f"key_{side}"))
        )
    intersection_size = size(array_intersect("set_a", "set_b"))
    union_size = size("set_a") + size("set_b") - intersection_size
    return with_columns_no_pushdown(
        pairs, similarity=intersection_size / union_size
    ).select(
        least("key_a", "key_b").alias("title_a"),
        greatest("key_a", "key_b").alias("title_b"),
        "similarity",
    )
