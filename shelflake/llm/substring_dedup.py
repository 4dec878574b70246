"""Deduplicate substrings across a corpus with a seed-and-extend search.

Winnowing assigns an anchor to every window of ``min_words`` words: its leftmost n-gram with the
minimum hash. Identical windows have the same anchor at the same offset, and adjacent windows
usually share an anchor, so a join on about a seventh of the n-grams finds every repeat.

1. *Seed.* Count the anchors, and reread only the documents that have a shared anchor.
2. *Extend.* Join each occurrence to its anchor's first occurrence, rather than to all others, and
   extend the match word by word in both directions. A *self-repeat*, an occurrence that fully
   matches an earlier one in the same text, is resolved without a shuffle.
3. A window that differs from the first occurrence may still match another earlier window. Resolve
   these few windows exactly, by fingerprint.
4. Merge overlapping matches on the same diagonal (source and shift) into maximal repeats.

Texts are split on ASCII whitespace, and words are compared by 64-bit hash without normalization.
Hot anchors only go through partial aggregates and joins that adaptive query execution can split.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelflake.llm.arrays import (
    lengths_to_offsets,
    unique_per_segment,
    to_hash_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from shelflake.llm.frames import (
    DOCUMENT_KEY,
    pack_and_join,
    document_key,
    select_keyed_texts,
    unpack_docs,
)
from shelflake.llm.words import (
    Words,
    ngram_hashes,
    split_batches,
    tokenize_whitespace,
    make_text_udf,
)
from shelflake.operators.skew import join_summary
from shelflake.sources.scratch import materialize, materialize_result

# Each row is a seed (anchor plus left and right context) or a run of self-repeats (end and shift).
_OCCURRENCE_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*DOCUMENT_KEY, "at", "anchor", "end", "shift"], pa.int64()),
        **dict.fromkeys(["left", "right"], pa.list_(pa.int64())),
        "is_first": pa.bool_(),
    }
)


@dataclass(frozen=True)
class RepeatConfig:
    """``min_words`` is the minimum repeat length. ``anchor_words`` affects cost, not results."""

    min_words: int = 20
    anchor_words: int = 8

    def __post_init__(self):
        if not 0 < self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be between 1 and min_words")


def remove_repeats(docs: DataFrame, rule: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Remove :func:`find_maximal_repeats` spans from ``text``; add ``n_words`` and ``n_removed``.

    The first occurrence of a passage is kept, as is the whitespace between the remaining words.
    Texts are never truncated. Null and empty texts are unchanged and count as 0 words. Rows with a
    null id are unchanged. Duplicate rows are treated as one document and all get the same result.
    """
    spans = find_maximal_repeats(docs, rule).groupBy(*DOCUMENT_KEY)
    spans = spans.agg(sort_array(collect_list(array("start", "end"))).alias("spans"))
    deduplicated = make_text_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )("doc.text", "spans")
    joined = pack_and_join(docs, spans, **document_key()).select(
        "doc", deduplicated.alias("cut")
    )
    return unpack_docs(
        joined, **{n: F.col("cut")[n] for n in ("text", "n_words", "n_removed")}
    )


def find_maximal_repeats(
    docs: DataFrame, rule: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Find word spans ``[start, end)`` that repeat document ``source_id`` from ``source_start``.

    Each row is a maximal run of windows whose earlier duplicates are also consecutive. Occurrences
    are ordered by ``doc_id``, then position; different texts that share an id are ordered by
    ``version``, their hash. Rows with a null id or text are ignored. Empty input returns no rows.
    """
    texts = select_keyed_texts(docs)
    spark = docs.sparkSession

    def compute() -> DataFrame:
        shared = materialize_result(
            spark, "shared", partial(_find_shared_anchors, texts, rule)
        )
        candidates = texts.join(shared, "doc_id").dropDuplicates(list(DOCUMENT_KEY))
        occurrences = candidates.mapInArrow(
            partial(_find_anchor_occurrences, rule=rule),
            from_arrow_schema(_OCCURRENCE_SCHEMA),
        )
        occurrences = materialize(occurrences, "occurrences")
        extended = materialize(
            _extend_seeds(occurrences.dropna(subset="anchor"), rule), "extended"
        )
        self_repeats = occurrences.dropna(subset="shift").withColumn(
            "source_id", F.col("doc_id")
        )
        self_repeats = self_repeats.select(
            *DOCUMENT_KEY, "at", "end", "source_id", "shift"
        )
        matches = _find_long_matches(extended, rule).union(
            _match_unresolved_windows(extended, rule)
        )
        return _merge_overlapping_matches(matches.union(self_repeats))

    return materialize_result(spark, "repeats", compute)


def _find_shared_anchors(texts: DataFrame, rule: RepeatConfig) -> DataFrame:
    """Collect each document's anchors that repeat in the corpus, each with its first document."""
    anchors = texts.drop("version").mapInArrow(
        partial(_count_anchors, rule=rule), "doc_id long, anchor long, times long"
    )
    anchors = materialize(anchors, "anchors")
    shared = (
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("first_doc"), F.sum("times").alias("times"))
        .where(F.col("times") > 1)
        .drop("times")
    )
    return (
        join_summary(anchors.drop("times"), shared, ["anchor"])
        .groupBy("doc_id")
        .agg(collect_set(struct("anchor", "first_doc")).alias("shared"))
    )


def _extend_seeds(seeds: DataFrame, rule: RepeatConfig) -> DataFrame:
    """Extend each seed against its anchor's first occurrence.

    ``back`` and ``ahead`` count the matching words on each side, and ``open`` lists the unresolved
    windows. Different texts that share an id can each be flagged as first; joining to all of them
    does not change the result.
    """
    first = struct(_position_struct("at").alias("place"), "left", "right").alias(
        "first"
    )
    first_occurrences = seeds.where("is_first").select("anchor", first)
    later_occurrences = seeds.join(first_occurrences, "anchor").where(
        _position_struct("at") > F.col("first.place")
    )
    extended = later_occurrences.withColumns(
        {
            "back": _common_prefix_length("left", "first.left"),
            "ahead": _common_prefix_length("right", "first.right"),
        }
    )

    # A window is identified by its anchor offset: the number of its words before the anchor.
    context_size = rule.min_words - rule.anchor_words
    offsets = sequence(context_size - size("right"), size("left"))
    unresolved_offsets = F.filter(
        offsets, lambda n: (n > F.col("back")) | (context_size - n > F.col("ahead"))
    )

    def build_window(offset: Column) -> Column:
        fingerprint = xxhash64(
            offset,
            F.slice("left", 1, offset),
            F.slice("right", 1, context_size - offset),
        )
        return struct(
            (F.col("at") - offset).alias("start"), "anchor", fingerprint.alias("words")
        )

    source = F.col("first.place").alias("source")
    windows = transform(unresolved_offsets, build_window)
    return extended.select(
        *DOCUMENT_KEY, "at", source, "back", "ahead", windows.alias("open")
    )


def _position_struct(position_col: str) -> Column:
    return struct(*DOCUMENT_KEY, F.col(position_col).alias("at"))


def _common_prefix_length(col: str, other_col: str) -> Column:
    """Return the length of the longest common prefix of two array columns."""
    first_mismatch = array_position(
        zip_with(col, other_col, lambda a, b: a.eqNullSafe(b)), False
    )
    return when(F.col(col) == F.col(other_col), size(col)).otherwise(first_mismatch - 1)


def _build_matches(
    df: DataFrame, at: str, words_before: Column | int, length: Column | int
) -> DataFrame:
    """Build matches of ``length`` words starting at ``at - words_before``.

    The position in column ``at`` is aligned with the ``source`` position.
    """
    return df.select(
        *DOCUMENT_KEY,
        (F.col(at) - words_before).alias("start"),
        (F.col(at) - words_before + length).alias("end"),
        F.col("source.doc_id").alias("source_id"),
        (F.col("source.at") - F.col(at)).alias("shift"),
    )


def _find_long_matches(extended: DataFrame, rule: RepeatConfig) -> DataFrame:
    length = F.col("back") + rule.anchor_words + F.col("ahead")
    return _build_matches(
        extended.where(length >= rule.min_words), "at", F.col("back"), length
    )


def _match_unresolved_windows(extended: DataFrame, rule: RepeatConfig) -> DataFrame:
    """Find repeats among the unresolved windows, whose duplicates are always unresolved too."""
    windows = extended.select(*DOCUMENT_KEY, inline("open"))
    first_occurrences = (
        windows.groupBy("anchor", "words")
        .agg(
            F.min(_position_struct("start")).alias("source"), count("*").alias("times")
        )
        .where(F.col("times") > 1)
    )
    duplicates = join_summary(windows, first_occurrences, ["anchor", "words"])
    return _build_matches(
        duplicates.where(_position_struct("start") > F.col("source")),
        "start",
        0,
        rule.min_words,
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    diagonal_key = [*DOCUMENT_KEY, "source_id", "shift"]
    diagonal_window = Window.partitionBy(*diagonal_key).orderBy("start")
    prev_max_end = F.max("end").over(
        diagonal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("repeat", count_if("after_gap").over(diagonal_window))
        .groupBy(*diagonal_key, "repeat")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("source_start", F.col("start") + F.col("shift"))
        .select(*DOCUMENT_KEY, "start", "end", "source_id", "source_start")
    )


class _Anchors(NamedTuple):
    """Anchors, each with the index of its first word and the word range its windows cover."""

    hashes: np.ndarray
    at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def only(self, mask: np.ndarray) -> "_Anchors":
        return _Anchors(*(values[mask] for values in self))


def _winnow(words: Words, hashes: np.ndarray, rule: RepeatConfig) -> _Anchors:
    windows, _ = words.windows(rule.min_words)
    if not len(windows):
        return _Anchors(windows, windows, windows, windows)
    ngrams = ngram_hashes(hashes, rule.anchor_words).view(np.int64)
    min_offsets = sliding_window_view(
        ngrams, rule.min_words - rule.anchor_words + 1
    ).argmin(axis=1)
    anchor_positions = windows + min_offsets[windows]
    first = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    last = np.append(first[1:], len(anchor_positions)) - 1
    at = anchor_positions[first]
    return _Anchors(ngrams[at], at, windows[first], windows[last] + rule.min_words)


def _count_anchors(
    batches: Iterator[pa.RecordBatch], rule: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        words = tokenize_whitespace(chunk["text"])
        anchors = _winnow(words, words.hashes(), rule)
        text_offsets = np.searchsorted(anchors.at, words.bounds)
        anchor_hashes, offsets, counts = unique_per_segment(
            anchors.hashes, text_offsets
        )
        ids = chunk["doc_id"].take(offsets_to_segment_ids(offsets))
        yield pa.record_batch({"doc_id": ids, "anchor": anchor_hashes, "times": counts})


def _find_anchor_occurrences(
    batches: Iterator[pa.RecordBatch], rule: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        words = tokenize_whitespace(chunk["text"])
        hashes = words.hashes()
        anchors = _winnow(words, hashes, rule)
        shared = chunk["shared"].flatten()
        shared_indices = (
            pc.index_in(anchors.hashes, shared.field("anchor")).fill_null(-1).to_numpy()
        )
        first_docs = shared.field("first_doc").take(shared_indices[shared_indices >= 0])
        anchors = anchors.only(shared_indices >= 0)

        rows = np.searchsorted(words.bounds, anchors.at, "right") - 1
        shifts = _shifts_to_previous(anchors, rows)
        is_first = (shifts == 0) & (
            first_docs.to_numpy() == chunk["doc_id"].to_numpy()[rows]
        )
        is_self_repeat = _matches_at_shift(anchors, shifts, hashes, words.bounds[rows])
        self_repeats = _merge_self_repeats(
            anchors.only(is_self_repeat), shifts[is_self_repeat]
        )
        yield _build_occurrence_batch(chunk, words, **self_repeats)

        anchor_hashes, at, starts, ends = anchors.only(~is_self_repeat)
        anchor_ends = at + rule.anchor_words
        left = to_hash_list_array(
            hashes[concat_ranges(at - 1, at - starts, -1)], at - starts
        )
        right = to_hash_list_array(
            hashes[concat_ranges(anchor_ends, ends - anchor_ends)], ends - anchor_ends
        )
        seeds = {
            "anchor": anchor_hashes,
            "left": left,
            "right": right,
            "is_first": is_first[~is_self_repeat],
        }
        yield _build_occurrence_batch(chunk, words, at, **seeds)


def _shifts_to_previous(anchors: _Anchors, rows: np.ndarray) -> np.ndarray:
    """Return the negative offset to each anchor's previous occurrence in its text, or 0 if none."""
    order = np.argsort(anchors.hashes, kind="stable")
    earlier, later = order[:-1], order[1:]
    is_repeat = (anchors.hashes[earlier] == anchors.hashes[later]) & (
        rows[earlier] == rows[later]
    )
    shifts = np.zeros(len(order), np.int64)
    shifts[later[is_repeat]] = (anchors.at[earlier] - anchors.at[later])[is_repeat]
    return shifts


def _matches_at_shift(
    anchors: _Anchors, shifts: np.ndarray, hashes: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Check whether all words in an anchor's windows equal those ``shifts`` away in its text."""
    lengths = (anchors.ends - anchors.starts) * (
        (shifts < 0) & (anchors.starts + shifts >= text_starts)
    )
    positions = concat_ranges(anchors.starts, lengths)
    is_mismatch = hashes[positions] != hashes[positions + np.repeat(shifts, lengths)]
    return (lengths > 0) & (sum_segments(is_mismatch, lengths_to_offsets(lengths)) == 0)


def _merge_self_repeats(repeats: _Anchors, shifts: np.ndarray) -> dict[str, np.ndarray]:
    """Merge overlapping self-repeats with the same shift, so a long run of one word is one row."""
    is_boundary = np.ones(len(shifts) + 1, bool)
    is_boundary[1:-1] = (shifts[1:] != shifts[:-1]) | (
        repeats.starts[1:] >= repeats.ends[:-1]
    )
    is_run_start = is_boundary[:-1]
    is_run_end = is_boundary[1:]
    return {
        "at": repeats.starts[is_run_start],
        "end": repeats.ends[is_run_end],
        "shift": shifts[is_run_start],
    }


def _build_occurrence_batch(
    chunk: pa.RecordBatch,
    words: Words,
    at: np.ndarray,
    end: np.ndarray | None = None,
    **extra_columns
) -> pa.RecordBatch:
    """Build an ``_OCCURRENCE_SCHEMA`` batch, with ``at`` and ``end`` relative to the text start."""
    rows = np.searchsorted(words.bounds, at, "right") - 1
    columns = {
        field.name: pa.nulls(len(at), field.type) for field in _OCCURRENCE_SCHEMA
    } | extra_columns
    columns |= {name: chunk[name].take(rows) for name in DOCUMENT_KEY}
    columns["at"] = at - words.bounds[rows]
    if end is not None:
        columns["end"] = end - words.bounds[rows]
    return pa.record_batch(columns, schema=_OCCURRENCE_SCHEMA)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Remove the words in each text's sorted spans, along with their trailing whitespace."""
    words = tokenize_whitespace(texts)
    data = words.data.tobytes()
    cleaned_texts = []
    n_removed = np.zeros(len(texts), np.int64)
    for row, row_spans in enumerate(spans.to_pylist()):
        cursor = words.text_bounds[row]
        text_end = words.text_bounds[row + 1] - 1
        starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
        parts, prev_end = [], 0
        for start, end in row_spans or ():
            if end > prev_end:
                parts.append(data[cursor : starts[start]])
                n_removed[row] += end - max(start, prev_end)
                cursor = starts[end] if end < len(starts) else text_end
                prev_end = end
        cleaned_texts.append(b"".join([*parts, data[cursor:text_end]]))
    text = pc.if_else(
        texts.is_valid(), pa.array(cleaned_texts, pa.binary()).view(pa.string()), None
    )
    columns = [text, pa.array(words.counts()), pa.array(n_removed)]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
