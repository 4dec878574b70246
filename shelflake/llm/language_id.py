"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes and suffixes, its byte n-grams and its entry in a lexicon of
frequent training words. Learned transitions keep adjacent words in one language unless there is
strong evidence of a switch, so code-switched text is segmented into spans. Corpora only have
document-level labels, so training concatenates segments from documents in different languages.

The model is fitted on a bounded sample of every label and has a fixed size per language. Inference
requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    least,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from shelflake.llm import arrays, words
from shelflake.llm.crf import forward_backward
from shelflake.llm.frames import with_struct_fields

UNDETERMINED = "und"

_FEATURE_HASH_BITS = 17
_AFFIX_BYTES = (1, 2, 3, 4)
_NGRAM_BYTES = (2, 3)
_LEXICON_SIZE = 50_000

_SEGMENTS_PER_SEQUENCE = 4
_SEQUENCES_PER_STEP = 64
_LEARNING_RATE = 0.2
_TRANSITION_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample size limits and number of epochs.

    Each label contributes up to ``runs_per_language`` segments of up to ``run_words`` words,
    sampled from any position in about ``documents_per_language`` documents. If the total would
    exceed ``total_runs``, that budget is split evenly across labels.
    """

    documents_per_language: int = 2000
    runs_per_language: int = 4000
    run_words: int = 24
    total_runs: int = 800_000
    epochs: int = 2
    seed: int = 0

    def runs_each(self, n_languages: int) -> int:
        """Return the maximum number of segments per language, which is at least one."""
        return max(
            min(self.runs_per_language, self.total_runs // max(n_languages, 1)), 1
        )


class LanguageModel(NamedTuple):
    """Hashed feature weights and transition weights, with one column for each of ``languages``."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null in either or no letters.

    If there are no usable rows, the model has no languages and predicts ``und``.
    """
    segments = _sample_segments(labelled_docs.select("text", "lang").dropna(), config)
    encoded = segments["lang"].combine_chunks().dictionary_encode()
    languages = encoded.dictionary.to_pylist()
    labels = encoded.indices.to_numpy()
    texts = segments["run"].combine_chunks()
    word_hashes, counts = np.unique(
        _tokenize_lowercase(texts).hashes(), return_counts=True
    )
    top_indices = np.argsort(-counts, kind="stable")[:_LEXICON_SIZE]
    model = LanguageModel(
        languages,
        lexicon=word_hashes[top_indices[counts[top_indices] > 1]],
        weights=np.zeros((2**_FEATURE_HASH_BITS, len(languages)), np.float32),
        transitions=np.zeros((len(languages), len(languages)), np.float32),
    )
    _fit(model, texts, labels, config)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the dominant language, and ``score``, its share of the words.

    Texts are never truncated. Only the text is read, so duplicate rows and null ids need no special
    handling. A null text or one with no letters gets ``und`` with score 0. Ties resolve to the
    language that sorts first. Empty input returns no rows.
    """
    return with_struct_fields(docs, _prediction_column(model), "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` and scores at least ``min_score``.

    ``wanted`` defaults to all of the model's languages.
    """
    prediction = _prediction_column(model)
    is_wanted = prediction["lang_pred"].isin(
        model.languages if wanted is None else wanted
    )
    return docs.filter(is_wanted & (prediction["score"] >= min_score))


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``spans`` of words in the same ``lang``, with ``start`` and ``end`` in code points."""
    return_type = "array<struct<start: long, end: long, lang: string>>"
    return docs.withColumn(
        "spans", _apply_model_udf(_predict_spans, model, return_type)
    )


def _prediction_column(model: LanguageModel) -> Column:
    return _apply_model_udf(_predict, model, "lang_pred string, score double")


def _apply_model_udf(predict_fn, model: LanguageModel, return_type: str) -> Column:
    # Memory scales with words times languages, but larger batches vectorize each step across texts.
    max_batch_bytes = 16 * words.PIECE_BYTES // max(len(model.languages), 4)
    return words.make_text_udf(
        partial(predict_fn, model=model), return_type, max_batch_bytes
    )("text")


def _tokenize_lowercase(texts: pa.Array) -> words.Words:
    return words.tokenize_alphanumeric(pc.utf8_lower(texts), least_kind=words.MARK)


def _extract_features(
    tokens: words.Words,
    token_indices: np.ndarray,
    hashes: np.ndarray,
    lexicon: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Yield ``(feature_ids, lengths)`` of the selected words for each feature template.

    ``lengths`` is the number of features per word, or ``None`` if each word has exactly one.
    """
    starts = tokens.starts[token_indices]
    ends = tokens.ends[token_indices]
    lengths = ends - starts

    def hash_features(template_id: int, values: np.ndarray) -> np.ndarray:
        multiplier = arrays.splitmix64(
            np.array([template_id + 1], np.uint64)
        ) | np.uint64(1)
        return (
            (values + np.uint64(1)) * multiplier >> np.uint64(64 - _FEATURE_HASH_BITS)
        ).view(np.int64)

    in_lexicon = pc.is_in(hashes, pa.array(lexicon)).to_numpy(zero_copy_only=False)
    yield hash_features(0, hashes * in_lexicon), None
    for size in _AFFIX_BYTES:
        affix_lengths = np.minimum(lengths, size)
        yield hash_features(
            10 + size, words.pack_bytes(tokens.data, starts, affix_lengths)
        ), None
        yield hash_features(
            20 + size,
            words.pack_bytes(tokens.data, ends - affix_lengths, affix_lengths),
        ), None
    byte_positions = arrays.concat_ranges(starts, lengths)
    suffixes = words.pack_bytes(
        tokens.data, byte_positions, np.repeat(ends, lengths) - byte_positions
    )
    for size in _NGRAM_BYTES:
        yield hash_features(30 + size, suffixes & np.uint64(256**size - 1)), lengths


def _score_words(features, weights: np.ndarray) -> np.ndarray:
    """Sum each word's feature weights to get its score for each language."""
    scores = 0
    for feature_ids, lengths in features:
        template_scores = weights.take(feature_ids, axis=0)
        if lengths is not None and len(template_scores):
            template_scores = np.add.reduceat(
                template_scores, arrays.lengths_to_offsets(lengths)[:-1]
            )
        scores = scores + template_scores
    return scores


def _label_words(
    texts: pa.Array, model: LanguageModel
) -> tuple[words.Words, np.ndarray]:
    """Return the tokens and their marginals. Features are computed once per distinct word."""
    tokens = _tokenize_lowercase(texts)
    hashes = tokens.hashes()
    codes, unique_indices = arrays.factorize(hashes)
    scores = _score_words(
        _extract_features(
            tokens, unique_indices, hashes[unique_indices], model.lexicon
        ),
        model.weights,
    )
    posterior = forward_backward(
        scores.take(codes, axis=0), tokens.bounds, model.transitions
    )
    return tokens, posterior.marginals


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    labels = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        tokens, marginals = _label_words(texts, model)
        if len(rows := np.flatnonzero(tokens.counts())):
            totals = np.add.reduceat(marginals, tokens.bounds[rows], dtype=np.float64)
            labels[rows], scores[rows] = totals.argmax(axis=1), totals.max(
                axis=1
            ) / totals.sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    has_no_letters = ~has_letter.to_numpy(zero_copy_only=False)
    labels[has_no_letters], scores[has_no_letters] = len(model.languages), 0
    predictions = pa.array([*model.languages, UNDETERMINED]).take(labels)
    return pa.StructArray.from_arrays(
        [predictions, pa.array(scores)], ["lang_pred", "score"]
    )


def _predict_spans(texts: pa.Array, model: LanguageModel) -> pa.ListArray:
    if model.languages:
        tokens, marginals = _label_words(texts, model)
        labels = marginals.argmax(axis=1)
    else:
        tokens = _tokenize_lowercase(texts)
        labels = np.zeros(len(tokens.starts), np.int64)
    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, tokens.bounds)
    first_tokens = boundaries[:-1]
    last_tokens = boundaries[1:] - 1
    offsets = np.searchsorted(boundaries, tokens.bounds)
    # Arrow lowercases code points one-to-one, so positions are also valid in the original text.
    char_offsets = arrays.lengths_to_offsets(words.is_character_start(tokens.data))
    text_starts = char_offsets[
        tokens.text_bounds[arrays.offsets_to_segment_ids(offsets)]
    ]
    fields = {
        "start": char_offsets[tokens.starts[first_tokens]] - text_starts,
        "end": char_offsets[tokens.ends[last_tokens]] - text_starts,
        "lang": pa.array([*model.languages, UNDETERMINED]).take(labels[first_tokens]),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


def _sample_segments(labelled_docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample segments with their ``lang``. Hashing makes the sample independent of partitioning."""
    lang_counts = labelled_docs.groupBy("lang").count().toArrow()
    docs_with_counts = labelled_docs.join(
        broadcast(labelled_docs.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    doc_count = col("count")
    max_segments = config.runs_each(len(lang_counts))
    fraction = least(config.documents_per_language / doc_count, lit(1))
    sample_hash = pmod(xxhash64("text", lit(config.seed)), lit(2**32))
    sampled_docs = (
        docs_with_counts.withColumn("luck", sample_hash)
        .filter(col("luck") < fraction * 2**32)
        .distinct()
    )

    # Oversample segments from each text, since short texts may not fill their quota.
    quota = ceil(4 * max_segments / (doc_count * fraction))
    extract_segments = partial(_extract_segments, longest=config.run_words)
    segments = sampled_docs.withColumn("quota", quota).mapInArrow(
        extract_segments, "lang string, run string"
    )
    lang_window = Window.partitionBy("lang").orderBy(xxhash64("run", lit(config.seed)))
    segments = segments.withColumn("place", row_number().over(lang_window))
    segments = segments.filter(col("place") <= max_segments)
    return segments.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])


def _extract_segments(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``quota`` evenly spaced segments per text, with a length sampled per text."""
    for batch in words.split_batches(batches):
        tokens = _tokenize_lowercase(batch["text"])
        segment_lengths = 1 + batch["luck"].to_numpy() % longest
        counts = np.minimum(
            -(-tokens.counts() // segment_lengths), batch["quota"].to_numpy()
        )
        rows = np.repeat(np.arange(len(batch)), counts)
        segment_indices = arrays.concat_ranges(np.zeros_like(counts), counts)
        first_tokens = (
            tokens.bounds[rows]
            + segment_indices * tokens.counts()[rows] // counts[rows]
        )
        last_tokens = (
            np.minimum(first_tokens + segment_lengths[rows], tokens.bounds[rows + 1])
            - 1
        )
        starts = tokens.starts[first_tokens]
        # Also cap each segment's byte length to guard against very long words and separators.
        ends, data = (
            np.minimum(tokens.ends[last_tokens], starts + 32 * longest),
            tokens.data.tobytes(),
        )
        segments = [
            data[start:end].decode(errors="ignore") for start, end in zip(starts, ends)
        ]
        yield pa.record_batch(
            {"lang": batch["lang"].take(rows), "run": pa.array(segments, "string")}
        )


def _fit(
    model: LanguageModel, segments: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> None:
    """Update the model in place to maximize the conditional likelihood of concatenated segments."""
    rng = np.random.default_rng(config.seed)
    feature_optimizer = _AdaGrad(model.weights, _LEARNING_RATE)
    transition_optimizer = _AdaGrad(model.transitions, _TRANSITION_LEARNING_RATE)
    batch_size = _SEGMENTS_PER_SEQUENCE * _SEQUENCES_PER_STEP
    for _ in range(config.epochs):
        indices = _sample_balanced(labels, config.runs_each(len(model.languages)), rng)
        for start in range(0, len(indices), batch_size):
            batch = indices[start : start + batch_size]
            feature_ids, feature_grad, transition_grad = _compute_gradients(
                model, segments.take(batch), labels[batch]
            )
            feature_optimizer.climb(feature_ids, feature_grad)
            transition_optimizer.climb(slice(None), transition_grad)


class _AdaGrad:
    """In-place gradient ascent, with per-parameter steps that shrink as gradients accumulate."""

    def __init__(self, params: np.ndarray, learning_rate: float):
        self._values = params
        self._rate = learning_rate
        self._squares = np.ones_like(params)

    def climb(self, rows: np.ndarray | slice, gradient: np.ndarray) -> None:
        self._squares[rows] += gradient**2
        self._values[rows] += self._rate * gradient / np.sqrt(self._squares[rows])


def _sample_balanced(
    labels: np.ndarray, n_per_label: int, rng: np.random.Generator
) -> np.ndarray:
    """Return shuffled indices of ``n_per_label`` segments per language, oversampling rare ones."""
    indices = [
        np.resize(np.flatnonzero(labels == label), n_per_label)
        for label in np.unique(labels)
    ]
    return rng.permutation(np.array(indices, np.int64).ravel())


def _compute_gradients(
    model: LanguageModel, segments: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the active feature ids, their gradients and the transition gradients.

    Each gradient is the observed count minus the expected count.
    """
    tokens = _tokenize_lowercase(segments)
    n_languages = len(model.languages)
    offsets = np.append(tokens.bounds[:-1:_SEGMENTS_PER_SEQUENCE], tokens.bounds[-1])
    token_labels = np.repeat(labels, tokens.counts())
    features = list(
        _extract_features(
            tokens, np.arange(len(token_labels)), tokens.hashes(), model.lexicon
        )
    )
    posterior = forward_backward(
        _score_words(features, model.weights), offsets, model.transitions
    )

    residuals = (
        np.eye(n_languages, dtype=np.float32)[token_labels] - posterior.marginals
    )
    token_indices = np.arange(len(token_labels))
    feature_ids = np.concatenate([ids for ids, _ in features])
    feature_to_token = np.concatenate(
        [token_indices if n is None else token_indices.repeat(n) for _, n in features]
    )
    codes, unique_indices = arrays.factorize(feature_ids)
    feature_grad = np.column_stack(
        [np.bincount(codes, column[feature_to_token]) for column in residuals.T]
    )
    transition_grad = -posterior.transitions
    non_initial = np.setdiff1d(np.arange(len(token_labels)), offsets)
    np.add.at(
        transition_grad, (token_labels[non_initial - 1], token_labels[non_initial]), 1
    )
    return feature_ids[unique_indices], feature_grad, transition_grad
