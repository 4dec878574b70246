"""Entity resolution: match the same book across different URLs and titles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    first,
    greatest,
    least,
    length,
    lit,
    nullif,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelflake.functions import books, prices, times, titles
from shelflake.operators.components import connected_components, build_star_edges
from shelflake.operators.curation import with_price
from shelflake.operators.editions import STANDARD_EDITION, split_editions
from shelflake.operators.listings import filter_valid_listings
from shelflake.operators.relational import with_columns_no_pushdown
from shelflake.operators.skew import join_summary, prefilter_by_keys, spread
from shelflake.sources.scratch import materialize

# A word that is this many times rarer than a near-identical word is treated as a typo of it.
TYPO_FREQUENCY_RATIO = 3

# Maximum relative price change for a renamed listing to still count as the same book.
MAX_RENAME_PRICE_CHANGE = 0.25

_LISTING_KEYS = ["shop_id", "detail_url"]


def listing_lineage(raw: DataFrame) -> DataFrame:
    """Return each URL with the minimum URL and the size of its lineage (connected component).

    URLs are connected, transitively, if a shop showed the same title under both.
    """
    listing_titles = _aggregate_listing_titles(raw)
    edges = build_star_edges(
        listing_titles.dropna(subset="title"), ["shop_id", "title"], "detail_url"
    )
    lineages = connected_components(edges).withColumnRenamed("node", "detail_url")
    all_urls = listing_titles.select("detail_url").distinct()
    return all_urls.join(lineages, "detail_url", "left").select(
        "detail_url",
        coalesce("root", "detail_url").alias("lineage_url"),
        coalesce("size", lit(1)).alias("lineage_size"),
    )


def match_books(raw: DataFrame) -> DataFrame:
    """Resolve each listing to a ``book_id``, ``book_title`` and ``edition``.

    Titles belong to one *work* if they match ignoring encoding, case, accents, punctuation and
    known suffixes. A typo or a renamed listing suggests that two works are the same book, but each
    such edge needs supporting evidence, as one false match would corrupt the results for every
    shop. Listings that never had a title get nulls.
    """
    price = col("price_gbp")
    seen_at = times.parse_instant(col("scraped_at"))
    listing_titles = _aggregate_listing_titles(
        with_price(raw).withColumn("seen_at", seen_at),
        F.min(when(prices.is_finite(price), price)).alias("price"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    work_key = coalesce(nullif(array_join("name", ""), lit("")), "title")
    # Until the final join, the URL only distinguishes listings within a shop, so a hash suffices.
    hashed_listings = listing_titles.withColumn("detail_url", xxhash64("detail_url"))
    title_variants = split_editions(hashed_listings).withColumn(
        "work", xxhash64(work_key)
    )
    title_variants = materialize(title_variants, "spellings")
    listing_works = hashed_listings.join(
        title_variants.select("title", "work"), "title"
    ).drop("title", "records")
    listing_works = materialize(listing_works, "named-works")
    works = materialize(_aggregate_works(title_variants, listing_works), "works")
    book_components = connected_components(
        _find_typo_edges(works).union(_find_rename_edges(listing_works, works))
    )

    title_sort_key = struct(col("title").isNull(), -col("records"), "title")
    return (
        listing_titles.groupBy(*_LISTING_KEYS)
        .agg(F.min(title_sort_key)["title"].alias("title"))
        .join(_assign_book_ids(title_variants, book_components), "title", "left")
        .select(*_LISTING_KEYS, "title", "book_id", "book_title", "edition")
    )


def _aggregate_listing_titles(raw: DataFrame, *measures: Column) -> DataFrame:
    """Count ``records`` per shop, listing and title. Placeholder titles become null."""
    title = when(books.is_valid_title(col("title")), col("title")).alias("title")
    counts = (
        filter_valid_listings(raw)
        .groupBy(*_LISTING_KEYS, title)
        .agg(count("*").alias("records"), *measures)
    )
    return materialize(counts, "namings")


def _aggregate_works(title_variants: DataFrame, listing_works: DataFrame) -> DataFrame:
    """Aggregate each work's ``name``, ``listings``, ``shops`` and ``words`` with their frequencies."""
    canonical_name = F.min(struct(-col("listings"), "name"))["name"].alias("name")
    listing_stats = (
        listing_works.select("work", *_LISTING_KEYS).distinct().groupBy("work")
    )
    listing_stats = listing_stats.agg(
        count("*").alias("listings"), collect_set("shop_id").alias("shops")
    )
    names = title_variants.groupBy("work").agg(canonical_name)
    word_counts = title_variants.select(
        explode("name").alias("word"), "listings"
    ).groupBy("word")
    word_counts = word_counts.agg(F.sum("listings").alias("uses"))
    return (
        join_summary(
            names.withColumn("word", explode_outer("name")),
            word_counts,
            ["word"],
            "left",
        )
        .groupBy("work", "name")
        .agg(collect_list(struct("word", "uses")).alias("words"))
        .join(listing_stats, "work")
    )


def _find_typo_edges(works: DataFrame) -> DataFrame:
    """Link each work to the most listed work within one edit, if the difference is a typo.

    Deletion variants dominate the matching cost, so they are shuffled once, as three numeric columns.
    The works per variant are bounded by its length times the alphabet size, so they fit in a window.
    """
    variant = explode(titles.hash_deletion_variants(col("letters"))).alias("variant")
    title_numbers = titles.extract_title_numbers(array_join("name", " "))
    named_works = works.filter(size("name") > 0).withColumn(
        "letters", array_join("name", "")
    )
    variants = (
        with_columns_no_pushdown(named_works, numbering=title_numbers)
        .select("work", "listings", "numbering", variant)
        .select("work", "listings", xxhash64("numbering", "variant").alias("variant"))
    )
    variant_count = named_works.agg(F.sum(length("letters") + 1)).first()[0] or 0
    variant_window = Window.partitionBy("variant").orderBy(
        desc("listings"), desc("work")
    )
    pairs = spread(variants, ["variant"], variant_count).select(
        first("work").over(variant_window).alias("a"), col("work").alias("b")
    )
    pairs = materialize(pairs.filter(col("a") != col("b")).distinct(), "near-works")
    endpoint_keys = {endpoint: pairs.select(endpoint) for endpoint in pairs.columns}
    for endpoint, alias in (("a", "usual"), ("b", "other")):
        work_details = named_works.select(
            col("work").alias(endpoint), struct("*").alias(alias)
        )
        pairs = pairs.join(
            prefilter_by_keys(work_details, endpoint_keys[endpoint], endpoint), endpoint
        )
    return pairs.filter(_is_typo(col("usual"), col("other"))).select("a", "b")


def _is_typo(canonical: Column, candidate: Column) -> Column:
    """Check whether two works one edit apart are the same book, based on the words that differ.

    An insertion, deletion or transposition is a typo if the word is long or one of the words is
    much rarer. A substitution often produces another valid word, so it needs both conditions. Works
    of similar frequency stay separate if one shop sells both or several shops sell each.
    """
    canonical_only = array_except(canonical["words"], candidate["words"])
    candidate_only = array_except(candidate["words"], canonical["words"])
    frequencies = array_min(canonical_only["uses"]), array_min(candidate_only["uses"])
    is_rarer = greatest(*frequencies) >= TYPO_FREQUENCY_RATIO * least(*frequencies)
    max_length = array_max(
        transform(
            concat(canonical_only, candidate_only)["word"], lambda word: length(word)
        )
    )
    letters = [
        sort_array(split(work["letters"], "")) for work in (canonical, candidate)
    ]
    is_indel_or_transposition = (size(letters[0]) != size(letters[1])) | (
        letters[0] == letters[1]
    )

    has_shop_support = (size(candidate["shops"]) > 1) | arrays_overlap(
        canonical["shops"], candidate["shops"]
    )
    are_distinct = (
        has_shop_support
        & ~is_rarer
        & (canonical["listings"] < TYPO_FREQUENCY_RATIO * candidate["listings"])
    )
    is_likely_typo = when(
        is_indel_or_transposition, (max_length >= 4) | is_rarer
    ).otherwise((max_length >= 5) & is_rarer)
    return (
        (size(canonical_only) > 0)
        & (size(candidate_only) > 0)
        & is_likely_typo
        & ~are_distinct
    )


def _find_rename_edges(listing_works: DataFrame, works: DataFrame) -> DataFrame:
    """Link a listing's first work to its later works, unless the URL was reused for another book.

    Either several shops made the same change, covering at least half the listings of one work, or
    the new title appears nowhere else and replaced the old one at a similar price.
    """
    work_record = struct("first_seen", "work", "last_seen", "price")
    first_works = listing_works.groupBy(*_LISTING_KEYS).agg(
        F.min(work_record).alias("first")
    )
    is_similar_price = (
        F.abs(col("price") / col("first.price") - 1) <= MAX_RENAME_PRICE_CHANGE
    )
    is_replacement = is_similar_price & (col("first_seen") >= col("first.last_seen"))
    changes = (
        join_summary(listing_works, first_works, _LISTING_KEYS)
        .filter(col("work") != col("first.work"))
        .groupBy(col("first.work").alias("a"), col("work").alias("b"))
        .agg(
            count("*").alias("changes"),
            size(collect_set("shop_id")).alias("shops"),
            count_if(is_replacement).alias("takeovers"),
        )
    )
    for endpoint, alias in (("a", "old"), ("b", "new")):
        changes = changes.join(
            works.select("work", "listings").toDF(endpoint, alias), endpoint
        )
    has_consensus = (col("shops") > 1) & (2 * col("changes") >= least("old", "new"))
    return changes.filter(has_consensus | (col("takeovers") >= col("new"))).select(
        "a", "b"
    )


def _assign_book_ids(
    title_variants: DataFrame, book_components: DataFrame
) -> DataFrame:
    """Add ``book_id`` and ``book_title``: the most listed title, preferring no edition suffix."""
    resolved = title_variants.join(book_components, col("work") == col("node"), "left")
    resolved = resolved.withColumn("book_id", coalesce("root", "work"))
    has_suffix = col("edition") != STANDARD_EDITION
    canonical_title = F.min(struct(has_suffix, -col("listings"), "title"))["title"]
    book_titles = resolved.groupBy("book_id").agg(
        titles.repair_encoding(canonical_title).alias("book_title")
    )
    return join_summary(resolved, book_titles, ["book_id"])
