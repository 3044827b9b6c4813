"""A linear-chain conditional random field over per-position tag scores. Tag 0 means "outside"."""

import numpy as np

from frostlane.llm.recurrent import one_hot, softmax

OUTSIDE = 0


def gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return negative log-likelihood gradients for scores (position, tag, window) and transitions.

    Both are expected minus observed counts, from the scaled forward-backward algorithm.
    """
    emissions = softmax(scores.astype(float))
    exp_transitions = np.exp(transitions.astype(float))
    alpha = emissions.copy()
    beta = np.ones_like(emissions)
    scale = np.ones_like(emissions[:, :1])
    for step in range(1, len(emissions)):
        alpha[step] *= exp_transitions.T @ alpha[step - 1]
        scale[step] = alpha[step].sum(axis=0)
        alpha[step] /= scale[step]
    emissions /= scale
    for step in reversed(range(1, len(emissions))):
        beta[step - 1] = exp_transitions @ (emissions[step] * beta[step])
    observed = one_hot(tags, len(transitions))
    expected_counts = exp_transitions * (alpha[:-1] @ (emissions * beta)[1:].mT).sum(
        axis=0
    )
    d_transitions = expected_counts - (observed[:-1] @ observed[1:].mT).sum(axis=0)
    return (alpha * beta - observed).astype(scores.dtype), d_transitions


def max_tag_gain(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the maximum gain of entering any tag over OUTSIDE, for scores (position, tag, window)."""
    entry_gains = transitions.max(axis=0) - transitions[OUTSIDE, OUTSIDE]
    return (scores[:, 1:] + entry_gains[1:, None]).max(axis=1) - scores[:, OUTSIDE]


def find_taggable_positions(gains: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of positions in any segment whose total gain offsets its exit transition cost.

    Elsewhere the best path is OUTSIDE, since untagging such a segment would improve the score.
    """
    exit_gain = transitions[1:, OUTSIDE].max() - transitions[OUTSIDE, OUTSIDE]
    prefix_sums = np.cumsum(gains, dtype=float)
    min_prefix_sums = np.minimum.accumulate(prefix_sums - gains)
    return np.maximum.accumulate(prefix_sums[::-1])[::-1] + exit_gain >= min_prefix_sums


def viterbi_decode(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the Viterbi path for segments of scores (position, tag) bounded by OUTSIDE tags.

    Segments are concatenated and begin at `starts`. They are decoded as a batch, longest first.
    """
    lengths = np.diff(starts, append=len(scores))
    order = np.argsort(-lengths)
    starts, lengths = starts[order], lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    backpointers = np.zeros(scores.shape, np.uint8)
    best_scores = (transitions[OUTSIDE] + scores[starts]).astype(float)
    for step, count in enumerate(active_counts[1:], 1):
        positions = starts[:count] + step
        path_scores = best_scores[:count, None, :] + transitions.T
        backpointers[positions] = path_scores.argmax(axis=2)
        best_scores[:count] = path_scores.max(axis=2) + scores[positions]

    tags = np.zeros(len(scores), np.uint8)
    current_tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step in reversed(range(len(active_counts))):
        count = active_counts[step]
        positions = starts[:count] + step
        tags[positions] = current_tags[:count]
        current_tags[:count] = backpointers[positions, current_tags[:count]]
    return tags
