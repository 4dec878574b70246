"""Detect benchmark contamination in training text, including edited or paraphrased items.

1. Select each item's rare n-grams as *seeds*. An n-gram's probability is estimated from the
   corpus-wide frequencies of its words. Using the frequency of the n-gram itself would make a
   heavily duplicated leak look like common text. Text shared by many items, such as a reading
   passage, provides seeds for all of them.
2. Extract the passages around candidate seed matches, using a fixed-size lookup table.
3. Join passages to items on their seeds, which scales to benchmarks of any size.
4. Score each pair with Smith-Waterman alignment, allowing substitutions, insertions and deletions.
   Alignment is skipped only when an upper bound on the score rules out a leak.

Words are alphanumeric tokens, compared ignoring case and punctuation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    percent_rank,
    posexplode,
    size,
    struct,
    xxhash64,
)

from shelflake.llm.alignment import MATCH, compute_score_upper_bounds, smith_waterman
from shelflake.llm.arrays import to_hash_list_array, concat_ranges
from shelflake.llm.frames import (
    DOCUMENT_KEY,
    pack_and_join,
    document_key,
    select_keyed_texts,
    unpack_docs,
)
from shelflake.llm.words import (
    Words,
    tokenize_alphanumeric,
    ngram_hashes,
    split_batches,
    make_text_udf,
)
from shelflake.operators.skew import join_summary
from shelflake.sources.scratch import materialize, materialize_result

# Bucket counts for the two per-task lookup tables, independent of the benchmark size.
_WORD_BUCKETS = 2**20
_SEED_BUCKETS = 2**24

_PASSAGE_SCHEMA = (
    "doc_id long, version long, offset long, words array<long>, "
    "hits array<struct<gram: long, at: long>>"
)


@dataclass(frozen=True)
class LeakConfig:
    """Thresholds for seed selection and leak detection.

    An n-gram of ``seed_words`` words is a seed if its probability is at most ``seed_chance`` or it
    is in the rarer half of its item's n-grams. Any passage that shares a seed with an item is
    aligned, and is a leak if it scores at least ``similarity`` times the score of an exact copy.
    That threshold is floored at the score of ``min_words`` matching words (or the whole item, if
    shorter) and capped at the score of ``sure_words`` matching words.

    Among the n-grams that an item shares with the fewest other items, the rarer half are also
    seeds, so that a long shared passage does not crowd out the item's own question.
    """

    seed_words: int = 3
    seed_chance: float = 1e-6
    similarity: float = 0.4
    min_words: int = 7
    sure_words: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return one row per document and leaked benchmark item (``item_id``, ``text``).

    The output has ``doc_id``, ``version`` (a hash of the text), ``item_id``, and the best
    alignment's ``score``, ``similarity``, and ``start`` and ``end`` word offsets. Texts are never
    truncated. Documents with a null id or text are skipped, as are items shorter than a seed; items
    with a null id are still searched for. Duplicate rows count once, ties go to the earlier
    passage, and the result is empty if either input is empty.
    """
    texts = select_keyed_texts(docs)

    def compute() -> DataFrame:
        items = materialize(_prepare_benchmark_items(benchmark, rule), "items")
        seeds = materialize(_select_seeds(items, texts, rule), "seeds")
        extract = partial(
            _extract_passages,
            width=rule.seed_words,
            reach_bits=_build_extension_table(seeds),
        )
        passages = materialize(texts.mapInArrow(extract, _PASSAGE_SCHEMA), "passages")
        return _select_best_leaks(_align_candidates(passages, seeds, items, rule), rule)

    return materialize_result(docs.sparkSession, "leaks", compute)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop rows whose text is flagged by :func:`find_leaks`, also checking rows with a null id."""
    join_keys = document_key()
    join_keys["doc_id"] = coalesce(join_keys["doc_id"], join_keys["version"])
    leaks = find_leaks(
        docs.select(join_keys["doc_id"].alias("doc_id"), "text"), benchmark, rule
    )
    joined = pack_and_join(docs, leaks.groupBy(*DOCUMENT_KEY).count(), **join_keys)
    return unpack_docs(joined.filter(col("count").isNull()))


def _tokenize_casefolded(texts: pa.Array) -> Words:
    # Upper-casing turns a sharp s into SS, which lower-casing does not undo.
    return tokenize_alphanumeric(pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"))


def _prepare_benchmark_items(benchmark: DataFrame, rule: LeakConfig) -> DataFrame:
    """Deduplicate items and add an ``item`` key, hashed ``words`` and ``grams``, and ``length``."""

    def tokenize_and_hash(texts: pa.Array) -> pa.StructArray:
        words = _tokenize_casefolded(texts)
        hashes, (windows, bounds) = words.hashes(), words.windows(rule.seed_words)
        ngrams = to_hash_list_array(
            ngram_hashes(hashes, rule.seed_words)[windows], np.diff(bounds)
        )
        arrays = [to_hash_list_array(hashes, words.counts()), ngrams]
        return pa.StructArray.from_arrays(arrays, ["words", "grams"])

    tokenized = make_text_udf(
        tokenize_and_hash, "words array<long>, grams array<long>"
    )("text").alias("split")
    item_key = xxhash64("item_id", "text").alias("item")
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", item_key, tokenized)
    )
    return items.select(
        "item_id", "item", "split.*", size("split.words").alias("length")
    )


def _select_seeds(items: DataFrame, texts: DataFrame, rule: LeakConfig) -> DataFrame:
    """Return the rare n-grams of each item, along with the item's ``length``."""
    item_cols = ["item", "length", "wording"]
    ngrams = items.withColumn("wording", xxhash64("words"))
    ngrams = ngrams.select(*item_cols, "words", posexplode("grams").alias("at", "gram"))
    word = explode(F.slice("words", col("at") + 1, rule.seed_words)).alias("word")
    ngram_words = ngrams.select(*item_cols, "at", "gram", word)
    ngram_words = ngram_words.withColumn(
        "slot", col("word").bitwiseAND(_WORD_BUCKETS - 1)
    )

    word_counts, total_words = _count_words_by_bucket(texts, ngram_words.select("slot"))
    surprisal = log((total_words + 1) / (coalesce("times", lit(0)) + 1)).cast(
        "decimal(12,6)"
    )
    item_window = Window.partitionBy("item")
    is_rare = exp(-col("surprise")) <= rule.seed_chance
    scored_ngrams = (
        ngram_words.join(word_counts, "slot", "left")
        .groupBy(*item_cols, "at", "gram")
        .agg(F.sum(surprisal).alias("surprise"))
        .dropDuplicates(["item", "gram"])
    )

    def in_rarer_half(*partition_cols: str) -> Column:
        return (
            percent_rank().over(
                Window.partitionBy(*partition_cols).orderBy(desc("surprise"))
            )
            <= 0.5
        )

    items_per_ngram = ngrams.groupBy("gram").agg(
        count_distinct("wording").alias("holders")
    )
    is_seed = (
        is_rare
        | in_rarer_half("item")
        | col("is_own") & in_rarer_half("item", "is_own")
    )
    return (
        join_summary(scored_ngrams, items_per_ngram, ["gram"])
        .withColumn("is_own", col("holders") == F.min("holders").over(item_window))
        .withColumn("is_seed", is_seed)
        .filter("is_seed")
        .select("gram", "item", "length")
    )


def _count_words_by_bucket(
    texts: DataFrame, buckets: DataFrame
) -> tuple[DataFrame, int]:
    """Return the corpus word count (``times``) for each of ``buckets``, and the total count."""
    bucket_mask = np.zeros(_WORD_BUCKETS, bool)
    bucket_mask[buckets.distinct().toArrow()["slot"].to_numpy()] = True

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(_WORD_BUCKETS, np.int64)
        for batch in split_batches(batches):
            hashes = _tokenize_casefolded(batch["text"]).hashes().view(np.int64)
            np.add.at(histogram, hashes & (_WORD_BUCKETS - 1), 1)
        matched = np.flatnonzero(bucket_mask & (histogram > 0))
        counts = {
            "slot": np.append(matched, -1),
            "times": np.append(histogram[matched], histogram.sum()),
        }
        yield pa.record_batch(counts)

    counts = texts.select("text").mapInArrow(count_words, "slot long, times long")
    counts = materialize(
        counts.groupBy("slot").agg(F.sum("times").alias("times")), "word-counts"
    )
    total_row = counts.filter(col("slot") == -1).first()
    return counts, total_row.times if total_row else 0


def _max_seed_extension(length: Column | str) -> Column:
    """Return how far a match can extend from a seed: the item length plus 50% for edits."""
    return ceil(col(length) * 1.5)


def _build_extension_table(seeds: DataFrame) -> np.ndarray:
    """Build a lookup table of ceil(log2(max seed extension)) per bucket; 0 for empty buckets."""
    bucket = col("gram").bitwiseAND(_SEED_BUCKETS - 1).cast("int").alias("slot")
    bits = ceil(log2(F.max(_max_seed_extension("length")))).cast("byte").alias("bits")
    bits_by_bucket = seeds.groupBy(bucket).agg(bits).toArrow()
    table = np.zeros(_SEED_BUCKETS, np.int8)
    table[bits_by_bucket["slot"].to_numpy()] = bits_by_bucket["bits"].to_numpy()
    return table


def _extract_passages(
    batches: Iterator[pa.RecordBatch], width: int, reach_bits: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the passages around candidate seed matches, merging overlapping spans."""
    for batch in split_batches(batches):
        words = _tokenize_casefolded(batch["text"])
        hashes = words.hashes()
        ngrams = ngram_hashes(hashes, width).view(np.int64)
        bits = reach_bits[ngrams & (_SEED_BUCKETS - 1)]
        hits = np.flatnonzero(bits)
        rows = np.searchsorted(words.bounds, hits, "right") - 1
        is_within_doc = hits + width <= words.bounds[rows + 1]
        hits = hits[is_within_doc]
        rows = rows[is_within_doc]
        if not len(hits):
            continue

        extension = 1 << bits[hits].astype(np.int64)
        span_starts = np.minimum.accumulate(
            np.maximum(hits - extension, words.bounds[rows])[::-1]
        )[::-1]
        span_ends = np.maximum.accumulate(
            np.minimum(hits + extension, words.bounds[rows + 1])
        )
        hit_bounds = np.flatnonzero(
            np.concatenate([[True], span_starts[1:] >= span_ends[:-1], [True]])
        )
        starts = span_starts[hit_bounds[:-1]]
        passage_rows = rows[hit_bounds[:-1]]
        lengths = span_ends[hit_bounds[1:] - 1] - starts
        hit_positions = hits - np.repeat(starts, np.diff(hit_bounds))
        hit_structs = pa.StructArray.from_arrays(
            [ngrams[hits], hit_positions], ["gram", "at"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(passage_rows),
                "version": batch["version"].take(passage_rows),
                "offset": starts - words.bounds[passage_rows],
                "words": to_hash_list_array(
                    hashes[concat_ranges(starts, lengths)], lengths
                ),
                "hits": pa.ListArray.from_arrays(
                    hit_bounds.astype(np.int32), hit_structs
                ),
            }
        )


def _align_candidates(
    passages: DataFrame, seeds: DataFrame, items: DataFrame, rule: LeakConfig
) -> DataFrame:
    """Join passages to items on shared seeds and compute the ``alignment`` around those seeds."""
    passage_key = [*DOCUMENT_KEY, "offset"]
    candidate_pairs = (
        passages.select(*passage_key, inline("hits"))
        .join(seeds, "gram")
        .groupBy(*passage_key, "item", "length")
        .agg(
            greatest(F.min("at") - _max_seed_extension("length"), lit(0)).alias("low"),
            (F.max("at") + _max_seed_extension("length")).alias("high"),
        )
    )
    context_words = F.slice("words", col("low") + 1, col("high") - col("low")).alias(
        "around"
    )
    offset = (col("offset") + col("low")).alias("first_word")
    alignment_inputs = (
        candidate_pairs.join(passages.drop("hits"), passage_key)
        .select(*DOCUMENT_KEY, "item", offset, context_words)
        .join(items.drop("grams"), "item")
    )
    align_udf = arrow_udf(_align_pairs, "score long, start long, end long")
    return alignment_inputs.withColumn(
        "alignment", align_udf("words", "around", _min_leak_score(rule))
    )


def _align_pairs(items: pa.Array, passages: pa.Array, needed: pa.Array) -> pa.Array:
    """Align each pair, returning zeros where the score's upper bound is below ``needed``."""
    alignments = np.zeros((len(items), 3), np.int64)
    for i in np.flatnonzero(
        compute_score_upper_bounds(items, passages) >= needed.to_numpy()
    ):
        alignments[i] = smith_waterman(
            items[i].values.to_numpy(), passages[i].values.to_numpy()
        )
    return pa.StructArray.from_arrays(list(alignments.T), ["score", "start", "end"])


def _min_leak_score(rule: LeakConfig) -> Column:
    """Return the minimum score that counts as a leak for an item of ``length`` words."""
    length = col("length")
    min_matches = greatest(length * rule.similarity, least(length, lit(rule.min_words)))
    return MATCH * least(min_matches, lit(rule.sure_words))


def _select_best_leaks(aligned: DataFrame, rule: LeakConfig) -> DataFrame:
    length, score = col("length"), col("score")
    start, end = (
        col("first_word") + col("alignment")[field] for field in ("start", "end")
    )
    leak = struct("alignment.score", (-start).alias("earliness"), end.alias("end"))
    return (
        aligned.groupBy(*DOCUMENT_KEY, "item", "item_id", "length")
        .agg(F.max(leak).alias("leak"))
        .select("*", "leak.*")
        .filter(score >= _min_leak_score(rule))
        .withColumns(
            {"similarity": score / (MATCH * length), "start": -col("earliness")}
        )
        .select(*DOCUMENT_KEY, "item_id", "score", "similarity", "start", "end")
    )
