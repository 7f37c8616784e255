"""A linear-chain conditional random field over (time, tag, sequence) scores.

``transitions[a, b]`` is the score of a transition from tag a to tag b.
"""

from __future__ import annotations

import numpy as np

BLOCKS_PER_BATCH = 256


def loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of (time, sequence) tags and its gradients.

    The gradients are with respect to ``scores`` and ``transitions``.
    """
    length, num_tags, _ = scores.shape
    scores = scores - scores.max(axis=1, keepdims=True)
    emissions = np.exp(scores, dtype=np.float64)
    exp_trans = np.exp(transitions, dtype=np.float64)

    alpha = emissions.copy()
    scale = np.empty_like(emissions[:, :1])
    for time in range(length):
        if time:
            alpha[time] *= exp_trans.T @ alpha[time - 1]
        scale[time] = alpha[time].sum(axis=0)
        alpha[time] /= scale[time]
    beta = np.ones_like(emissions)
    weighted_beta = emissions / scale
    for time in range(length - 1, 0, -1):
        weighted_beta[time] *= beta[time]
        beta[time - 1] = exp_trans @ weighted_beta[time]

    one_hot = tags[:, None] == np.arange(num_tags)[:, None]
    observed = np.bincount(
        (tags[:-1] * num_tags + tags[1:]).ravel(), minlength=num_tags**2
    ).reshape(num_tags, -1)
    loss = np.log(scale).sum() - scores[one_hot].sum() - (observed * transitions).sum()
    expected = exp_trans * (alpha[:-1] @ weighted_beta[1:].mT).sum(axis=0)
    return (
        float(loss),
        (alpha * beta - one_hot).astype(scores.dtype),
        expected - observed,
    )


def local_gradient(scores: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Return the gradient of the per-character log loss, ignoring transitions."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    one_hot = tags[:, None] == np.arange(scores.shape[1])[:, None]
    return exp_scores / exp_scores.sum(axis=1, keepdims=True) - one_hot


def decode_tags(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the (time, sequence) tags of the Viterbi paths. Ties resolve to the lower tag."""
    # These gains bound what transitions into and out of a tag can add relative to tag 0. If tag 0
    # leads by that margin at every step, as in most text, it is optimal and Viterbi is skipped.
    gains = np.maximum(transitions - transitions[0, 0], 0)
    bounds = scores[:, 1:] + (gains.max(axis=0) + gains[:, 0])[1:, None]
    to_decode = np.flatnonzero(
        (bounds.max(axis=1, initial=-np.inf) > scores[:, 0]).any(axis=0)
    )
    tags = np.zeros((len(scores), scores.shape[2]), np.int8)
    if len(to_decode):
        tags[:, to_decode] = _viterbi(scores.take(to_decode, axis=2), transitions)
    return tags


def decode_tags_blockwise(
    blocks: np.ndarray, is_continuation: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run ``decode_tags`` on long sequences split into blocks, each possibly continuing the last.

    Each block receives the best prefix score for each first tag and the best suffix score for each
    last tag. Its best path then matches its segment of the globally best path, so all blocks can
    be decoded in parallel.
    """
    continuations = np.flatnonzero(is_continuation)
    linked = np.union1d(continuations - 1, continuations)
    path_scores = {}
    for batch in np.split(
        linked, range(BLOCKS_PER_BATCH, len(linked), BLOCKS_PER_BATCH)
    ):
        path_scores.update(
            zip(
                batch,
                _best_scores_by_endpoints(blocks.take(batch, axis=2), transitions),
            )
        )

    prefix_scores, suffix_scores = np.zeros((2, *blocks.shape[1:]))
    for block in continuations:
        by_last = (prefix_scores[:, block - 1, None] + path_scores[block - 1]).max(
            axis=0
        )
        prefix_scores[:, block] = (by_last[:, None] + transitions).max(
            axis=0
        ) - by_last.max()
    for block in continuations[::-1]:
        by_first = (path_scores[block] + suffix_scores[:, block]).max(axis=1)
        suffix_scores[:, block - 1] = (transitions + by_first).max(
            axis=1
        ) - by_first.max()
    adjusted_blocks = blocks.copy()
    adjusted_blocks[0] += prefix_scores
    adjusted_blocks[-1] += suffix_scores
    return decode_tags(adjusted_blocks, transitions)


def _best_scores_by_endpoints(
    scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the best path scores, indexed by (sequence, first tag, last tag)."""
    best = np.where(
        np.eye(len(transitions), dtype=bool)[:, :, None], scores[0], -np.inf
    )
    for step in scores[1:]:
        best = (best[:, :, None] + transitions[:, :, None]).max(axis=1) + (
            step - step[0]
        )
    return best.transpose(2, 0, 1)


def _viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    best = scores.copy()
    for time in range(1, len(best)):
        best[time] += (best[time - 1, :, None] + transitions[:, :, None]).max(axis=0)
    tags = np.empty((len(best), best.shape[2]), np.int8)
    tags[-1] = tag = best[-1].argmax(axis=0)
    for time in range(len(best) - 2, -1, -1):
        tags[time] = tag = (best[time] + transitions.take(tag, axis=1)).argmax(axis=0)
    return tags
