"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from typing import NamedTuple

import numpy as np

from wardhouse.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, ranges


class Marginals(NamedTuple):
    """Marginal label probabilities per position and expected transition counts per label pair."""

    labels: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> Marginals:
    """Compute exact marginals for the sequences in `scores`, whose rows are delimited by `offsets`.

    `scores` has one log-potential per position and label, and `transitions` has one per label pair. Sequences are
    processed in lockstep, longest first, so the active sequences at each time step always form a prefix of the batch.
    """
    lengths = np.diff(offsets)
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    seq_ids = ranges(np.zeros_like(batch_sizes), batch_sizes)
    step_ids = offsets_to_segment_ids(step_offsets)
    row_indices = offsets[np.argsort(-lengths, kind="stable")][seq_ids] + step_ids
    emissions = scores.take(row_indices, axis=0)
    emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions - transitions.max()).astype(emissions.dtype)
    ones = np.ones((len(exp_transitions), 1), emissions.dtype)
    step_bounds = step_offsets.tolist()

    # Rescale both passes at every step to avoid floating-point underflow or overflow on long sequences.
    alpha = emissions / (emissions @ ones)
    for prev_start, start, end in zip(
        step_bounds, step_bounds[1:], step_bounds[2:], strict=False
    ):
        unnormalized = (
            alpha[prev_start : prev_start + end - start].dot(exp_transitions)
            * emissions[start:end]
        )
        alpha[start:end] = unnormalized / unnormalized.dot(ones)
    beta = np.ones_like(emissions)
    for end, start, prev_start in zip(
        step_bounds[::-1], step_bounds[-2::-1], step_bounds[-3::-1], strict=False
    ):
        unnormalized = (beta[start:end] * emissions[start:end]).dot(exp_transitions.T)
        beta[prev_start : prev_start + end - start] = unnormalized / unnormalized.dot(
            ones
        )

    joint = alpha * beta
    label_probs = np.empty_like(joint)
    label_probs[row_indices] = joint / (joint @ ones)
    tail = slice(np.count_nonzero(lengths), None)
    prev_alpha = alpha.take(step_offsets[step_ids[tail] - 1] + seq_ids[tail], axis=0)
    weighted_beta = beta[tail] * emissions[tail]
    return Marginals(
        label_probs,
        exp_transitions
        * (
            prev_alpha.T
            @ (weighted_beta / ((prev_alpha @ exp_transitions * weighted_beta) @ ones))
        ),
    )
