"""Smith-Waterman local alignment of two sequences of word hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelflake.llm.arrays import splitmix64

MATCH, MISMATCH, GAP = 2, -1, -1

_SCORE_UNIT = 2**32


class Alignment(NamedTuple):
    """The best local alignment's score and its start and end word offsets in the passage."""

    score: int
    start: int
    end: int


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment, using one vectorised step per word of ``query``.

    Memory is linear in the passage length. Each cell packs its score into the high bits and its
    start offset into the low bits, which avoids a traceback. With a linear gap penalty, all gaps
    within a row reduce to one cumulative maximum.
    """
    zero_score_row = np.arange(len(passage) + 1)
    gap_penalties = zero_score_row * (GAP * _SCORE_UNIT)
    row, best = zero_score_row, Alignment(0, 0, 0)
    for word in query:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        row = np.maximum(row + GAP * _SCORE_UNIT, zero_score_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), _SCORE_UNIT)
        if score > best.score:
            best = Alignment(score, start, end)
    return best


def compute_score_upper_bounds(
    queries: pa.ListArray, passages: pa.ListArray
) -> np.ndarray:
    """Compute an upper bound on the alignment score of each query-passage pair, in linear time.

    The bound is the maximum subarray sum over the passage, scoring each word that occurs anywhere
    in the query as a match.
    """
    pair_ids, word_hashes = _hash_words_by_pair(passages)
    is_in_query = pc.is_in(word_hashes, _hash_words_by_pair(queries)[1]).to_numpy(
        zero_copy_only=False
    )
    word_scores = np.where(is_in_query, MATCH, max(MISMATCH, GAP))
    # Offset each pair far below the previous one, so the cumulative minimum resets between pairs.
    prefix_sums = np.cumsum(word_scores) - pair_ids * _SCORE_UNIT
    upper_bounds = np.zeros(len(passages), np.int64)
    np.maximum.at(
        upper_bounds,
        pair_ids,
        prefix_sums - np.minimum.accumulate(prefix_sums - word_scores),
    )
    return upper_bounds


def _hash_words_by_pair(sequences: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return each word's pair index, and a combined hash of the word and that index."""
    pair_ids = np.repeat(
        np.arange(len(sequences)), sequences.value_lengths().to_numpy()
    )
    word_hashes = splitmix64(sequences.flatten().to_numpy().view(np.uint64))
    return pair_ids, pa.array(word_hashes + pair_ids.view(np.uint64))
