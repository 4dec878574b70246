"""Batched forward-backward algorithm for a linear-chain conditional random field."""

from typing import NamedTuple

import numpy as np

from shelflake.llm.arrays import lengths_to_offsets, concat_ranges


class Posterior(NamedTuple):
    """Each position's label probabilities, and the expected count of each transition."""

    marginals: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the posterior of concatenated sequences, given label ``scores`` for each position.

    Positions are packed in time-major order, longest sequence first, so each time step processes
    all active sequences as one slice without padding. Rescaling at each step prevents underflow
    for sequences of any length.
    """
    lengths = np.diff(offsets)
    batch_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1][1:]
    step_offsets = lengths_to_offsets(batch_sizes)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[
        concat_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(length_ranks, lengths)

    scores_by_label = np.ascontiguousarray(scores.T)
    emissions = np.empty_like(scores)
    emissions[packed_indices] = np.exp(scores_by_label - scores_by_label.max(axis=0)).T
    transition_weights = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ones = np.ones((len(transition_weights), 1), scores.dtype)
    steps = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            batch_sizes[1:].tolist(),
        )
    )

    # ``forward`` excludes a position's own emission, while ``backward`` includes it.
    forward = np.ones_like(emissions)
    backward = emissions.copy()
    for prev_start, start, batch_size in steps:
        alpha = (
            forward[prev_start : prev_start + batch_size]
            * emissions[prev_start : prev_start + batch_size]
        )
        forward[start : start + batch_size] = alpha.dot(transition_weights) / alpha.dot(
            ones
        )
    for prev_start, start, batch_size in reversed(steps):
        beta = backward[start : start + batch_size]
        backward[prev_start : prev_start + batch_size] *= beta.dot(
            transition_weights.T
        ) / beta.dot(ones)

    joint = forward * backward
    normalizer = joint.dot(ones)
    alpha = (forward * emissions)[concat_ranges(step_offsets[:-2], batch_sizes[1:])]
    successors = slice(len(scores) - len(alpha), None)
    expected_counts = (alpha / alpha.dot(ones)).T.dot(
        backward[successors] / normalizer[successors]
    ) * transition_weights
    return Posterior((joint / normalizer)[packed_indices], expected_counts)
