"""Infer from the data which title suffixes denote an edition.

A punctuation-delimited suffix counts if it has an explicit edition keyword, or if it recurs on
several titles that are also sold without it. A suffix that is added to or removed from the same
listing, such as a reissue number, does not denote an edition and is simply stripped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    zeroifnull,
)

from shelflake.functions import titles
from shelflake.operators.relational import with_columns_no_pushdown
from shelflake.sources.scratch import materialize

STANDARD_EDITION = "standard"

# Minimum number and fraction of titles with a given suffix that must also occur without it.
MIN_SUPPORT_COUNT = 3
MIN_SUPPORT_RATIO = 0.2

_MAX_SUFFIX_WORDS = 5
_EDITION_SUFFIX_PATTERN = r"\S (?:edition|edn|ed|printing)\z"


def split_editions(listing_titles: DataFrame) -> DataFrame:
    """Split each distinct listing ``title`` into its ``name`` tokens and its ``edition``."""
    title_counts = (
        listing_titles.dropna(subset="title")
        .groupBy("title")
        .agg(count("*").alias("listings"))
    )
    text = col("text")
    tokenized = with_columns_no_pushdown(
        title_counts, text=titles.normalize_title(col("title"))
    ).select(
        "title",
        "listings",
        titles.tokenize_title(text).alias("name"),
        titles.extract_title_suffix(text).alias("ending"),
    )
    tokenized = materialize(tokenized, "worded-titles")

    base_length = size("name") - size("ending")
    suffixed = tokenized.filter(
        (base_length > 0) & size("ending").between(1, _MAX_SUFFIX_WORDS)
    )
    suffixed = suffixed.select(
        "title",
        F.slice("name", 1, base_length).alias("name"),
        _join_suffix_words("ending"),
    )

    relisting_suffixes = _find_relisting_suffixes(listing_titles, tokenized, suffixed)
    stripped = materialize(
        _strip_suffixes(tokenized, relisting_suffixes, any_number=True).drop("note"),
        "plain-titles",
    )
    split_titles = _strip_suffixes(
        stripped, _find_edition_suffixes(stripped, suffixed), any_number=False
    )
    return split_titles.withColumn(
        "edition", coalesce("note", lit(STANDARD_EDITION))
    ).drop("note")


def _join_suffix_words(words: str | Column) -> Column:
    return array_join(words, " ").alias("note")


def _normalise_numbers(suffix: Column) -> Column:
    return regexp_replace(suffix, r"\d+", "0")


def _count_suffix_support(suffixed: DataFrame, base_titles: DataFrame) -> DataFrame:
    """Count distinct rows per suffix and flag whether enough also occur in ``base_titles``."""
    base_lookup = base_titles.distinct().withColumn("met", lit(1))
    joined = suffixed.distinct().join(base_lookup, base_titles.columns, "left")
    min_support = greatest(lit(MIN_SUPPORT_COUNT), count("*") * MIN_SUPPORT_RATIO)
    return joined.groupBy("note").agg(
        count("*").alias("bearers"), (count("met") >= min_support).alias("is_witnessed")
    )


def _find_relisting_suffixes(
    listing_titles: DataFrame, tokenized: DataFrame, suffixed: DataFrame
) -> DataFrame:
    join_keys = ["shop_id", "detail_url", "name"]
    suffix = _normalise_numbers(col("note")).alias("note")
    with_suffix = listing_titles.join(suffixed, "title").select(*join_keys, suffix)
    return _count_suffix_support(
        with_suffix, listing_titles.join(tokenized, "title").select(join_keys)
    ).filter("is_witnessed")


def _find_edition_suffixes(tokenized: DataFrame, suffixed: DataFrame) -> DataFrame:
    """Find edition suffixes. Numbered ones with no edition keyword are volumes (separate books)."""
    is_recurring = col("is_witnessed") & (
        titles.extract_title_numbers(col("note")) == ""
    )
    suffixes = _count_suffix_support(suffixed.drop("title"), tokenized.select("name"))
    return suffixes.filter(is_recurring | col("note").rlike(_EDITION_SUFFIX_PATTERN))


def _strip_suffixes(
    tokenized: DataFrame, suffixes: DataFrame, any_number: bool
) -> DataFrame:
    """Move a known suffix from ``name`` to ``note``, tolerating missing punctuation or a typo."""
    suffixes = materialize(suffixes, "notes")
    max_length = suffixes.agg(F.max(length("note"))).first()[0] or 0

    def add_join_keys(df: DataFrame, text: Column) -> DataFrame:
        letters = replace(text, lit(" "))
        match_columns = {
            "numbering": titles.extract_title_numbers(text),
            "letters": letters,
        }
        eligible_df = df.withColumns(match_columns).filter(
            length("letters") <= max_length + 1
        )
        return eligible_df.withColumn(
            "variant", explode(titles.hash_deletion_variants(col("letters")))
        )

    suffix_sizes = explode(sequence(lit(1), lit(_MAX_SUFFIX_WORDS)))
    suffix_text = _join_suffix_words(F.slice("name", -col("cut"), col("cut")))
    candidates = tokenized.withColumn("cut", suffix_sizes).filter(
        col("cut") < size("name")
    )
    candidates = add_join_keys(
        candidates, _normalise_numbers(suffix_text) if any_number else suffix_text
    )
    known_suffixes = add_join_keys(suffixes, col("note")).withColumnRenamed(
        "letters", "proper"
    )

    # Prefer the longest suffix, then its most frequent spelling.
    edit_distance = levenshtein("letters", "proper")
    sort_keys = [
        -size(split("note", " ")),
        -col("bearers"),
        edit_distance,
        "cut",
        "note",
    ]
    best_matches = (
        candidates.select("title", "cut", "letters", "numbering", "variant")
        .join(known_suffixes, ["numbering", "variant"])
        .groupBy("title")
        .agg(F.min(struct(*sort_keys)).alias("best"))
    )
    name = F.slice("name", 1, size("name") - zeroifnull("best.cut")).alias("name")
    return tokenized.join(best_matches, "title", "left").select(
        "title", "listings", name, "best.note"
    )
