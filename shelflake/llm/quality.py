"""A quality classifier using gradient-boosted trees over document-level statistics.

The features are language-independent signals of low quality: stray symbols, excessive uppercase,
keyword lists, and repeated words, phrases and lines. The model is fitted on a bounded sample of
labelled rows and stored as a few arrays. Scoring takes one pass and requires no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from shelflake.llm import arrays, words
from shelflake.llm.boosting import BoostingParams, Forest, fit_forest
from shelflake.sources.scratch import materialize, scratch_scope

MAX_TRAINING_ROWS = 50_000
ACCEPT_THRESHOLD = 0.3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a model on the documents that have a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_rows`` labels are used, sampled by a hash of ``doc_id``. Null and unmatched labels
    are ignored, and duplicates count once. If there are no usable labels, all scores are 0.5.
    """
    doc_ids = docs.select("doc_id")
    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    sample_hash = xxhash64("doc_id")
    with scratch_scope(docs.sparkSession):
        sampled_labels = (
            valid_labels.join(doc_ids, "doc_id", "left_semi")
            .orderBy(sample_hash, "quality")
            .limit(max_rows)
        )
        sample = docs.select("doc_id", "text").join(
            broadcast(materialize(sampled_labels, "labels")), "doc_id"
        )
        features = words.make_text_udf(_build_feature_array, "array<float>")("text")
        sample = sample.select(
            sample_hash.alias("luck"), "quality", features.alias("statistics")
        )
        table = sample.orderBy(*sample.columns).limit(max_rows).toArrow()
    feature_values = table["statistics"].combine_chunks().flatten().to_numpy()
    n_features = len(compute_document_statistics(pa.array([""])))
    return fit_forest(
        feature_values.reshape(-1, n_features), table["quality"].to_numpy(), params
    )


def score_quality(
    docs: DataFrame, model: Forest, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted`` (1 or 0).

    Texts are never truncated, and a null text is scored as an empty one. Only the text is read, so
    duplicate rows and null ids need no special handling. Empty input returns no rows.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(_build_feature_matrix(texts)))

    score = words.make_text_udf(predict, "double")("text")
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the statistics keyed by name, each with one finite value per text."""
    tokens = words.tokenize_whitespace(texts)
    byte_classes = words.classify_bytes(tokens.data)
    hashes = tokens.hashes()
    word_counts = tokens.counts()
    word_lengths = tokens.ends - tokens.starts
    last_byte_classes = byte_classes[tokens.ends - 1]
    class_counts = _count_character_classes(tokens, byte_classes)
    char_counts = class_counts.sum(axis=0)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(arrays.sum_segments(values, tokens.bounds), word_counts)

    return {
        "words": word_counts,
        "characters": char_counts,
        **{
            f"kind_{class_id}": _safe_ratio(counts, char_counts)
            for class_id, counts in enumerate(class_counts)
        },
        "word_bytes": average_over_words(word_lengths),
        "tiny_words": average_over_words(word_lengths == 1),
        "short_words": average_over_words((word_lengths > 1) & (word_lengths <= 3)),
        "long_words": average_over_words(word_lengths > 20),
        "capitalised_words": average_over_words(
            byte_classes[tokens.starts] == words.UPPER
        ),
        "words_starting_oddly": average_over_words(
            byte_classes[tokens.starts] < words.LOWER
        ),
        "words_ending_in_symbol": average_over_words(last_byte_classes == words.SYMBOL),
        "words_ending_in_punctuation": average_over_words(
            last_byte_classes == words.PUNCTUATION
        ),
        "words_ending_in_stop": average_over_words(
            tokens.data[tokens.ends - 1] == ord(".")
        ),
        **_compute_repetition_statistics("word", hashes, tokens.bounds),
        **_compute_repetition_statistics("pair", *_hash_ngrams(tokens, hashes, 2)),
        **_compute_repetition_statistics("phrase", *_hash_ngrams(tokens, hashes, 5)),
        **_compute_line_statistics(tokens, hashes),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values())).astype(
        np.float32
    )


def _build_feature_array(texts: pa.Array) -> pa.Array:
    matrix = _build_feature_matrix(texts)
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_character_classes(
    tokens: words.Words, byte_classes: np.ndarray
) -> np.ndarray:
    """Count characters by class and text, excluding the newline appended to each text."""
    n_classes = words.IDEOGRAPH + 1
    end = tokens.text_bounds[-1]
    bin_ids = (
        arrays.offsets_to_segment_ids(tokens.text_bounds) * n_classes
        + byte_classes[:end]
    )
    bin_ids = bin_ids[words.is_character_start(tokens.data[:end])]
    counts = (
        np.bincount(bin_ids, minlength=n_classes * len(tokens.counts()))
        .reshape(-1, n_classes)
        .T
    )
    counts[words.SPACE] -= 1
    return counts


def _hash_ngrams(
    tokens: words.Words, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    windows, offsets = tokens.windows(width)
    return words.ngram_hashes(hashes, width)[windows], offsets


def _compute_repetition_statistics(
    prefix: str, hashes: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each text's fraction of duplicate items and the probability that two are equal."""
    _, unique_offsets, frequencies = arrays.unique_per_segment(hashes, offsets)
    counts = np.diff(offsets)
    equal_pairs = arrays.sum_segments(frequencies * (frequencies - 1), unique_offsets)
    return {
        f"{prefix}_repeats": _safe_ratio(counts - np.diff(unique_offsets), counts),
        f"{prefix}_concentration": _safe_ratio(equal_pairs, counts * (counts - 1)),
    }


def _compute_line_statistics(
    tokens: words.Words, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute statistics over non-blank lines. Lines with the same words count as equal."""
    line_breaks = np.searchsorted(
        tokens.starts, np.flatnonzero(tokens.data == ord("\n"))
    )
    line_boundaries = np.union1d(line_breaks, [0])
    offsets = np.searchsorted(line_boundaries, tokens.bounds)
    line_counts = np.diff(offsets)
    ends_with_period = tokens.data[tokens.ends[line_boundaries[1:] - 1] - 1] == ord(".")
    return {
        "words_per_line": _safe_ratio(tokens.counts(), line_counts),
        "short_lines": _safe_ratio(
            arrays.sum_segments(np.diff(line_boundaries) < 4, offsets), line_counts
        ),
        "lines_ending_in_stop": _safe_ratio(
            arrays.sum_segments(ends_with_period, offsets), line_counts
        ),
        **_compute_repetition_statistics(
            "line", arrays.sum_segments(hashes, line_boundaries), offsets
        ),
    }
