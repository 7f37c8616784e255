"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The prediction vector is a position-weighted sum of the context word embeddings. The score of the
next word is the dot product of that vector with the word's output embedding, plus its unigram
log-probability. Words are binned into classes by frequency, and

    P(word | context) = P(class | context) * P(word | class, context).

Training skips normalisation and only learns to distinguish the true target from unigram noise.
Scoring normalises both factors exactly, which takes about 2 * sqrt(words) dot products per token.

Embeddings are stored as columns, so every array operation is vectorised along the batch axis.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orderloom.llm.arrays import sizes_to_offsets, concat_ranges

MIN_BATCH_SIZE = 256
MAX_BATCH_SIZE = 4_096
SCORES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class NetworkConfig:
    """Model dimensions and training hyperparameters."""

    words: int = 8_192
    classes: int = 64
    context: int = 3
    width: int = 15
    noise_samples: int = 2
    rate: float = 0.25


def build_contexts(
    tokens: np.ndarray, offsets: np.ndarray, size: int, padding: int
) -> np.ndarray:
    """Build the context matrix, where row n holds the token n + 1 positions before each token.

    Positions before the start of a text are filled with ``padding``.
    """
    contexts = np.full((size, len(tokens)), padding, tokens.dtype)
    for lag in range(1, size + 1):
        contexts[lag - 1, lag:] = tokens[:-lag]
        contexts[
            lag - 1, concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))
        ] = padding
    return contexts


class LogBilinear:
    """A log-bilinear model over word IDs 0, 1, ..., whose counts should be roughly descending.

    All learned parameters are stored in ``state`` so that models can be averaged. Its columns are
    the word and class output embeddings, the word context embeddings, and the position weights.
    The first ``width`` rows are followed by the output biases and AdaGrad's sum of squared
    gradients.
    """

    def __init__(self, counts: np.ndarray, network: NetworkConfig = NetworkConfig()):
        self.network = network
        cumulative_mass = sizes_to_offsets(np.sqrt(counts) * 1_000)
        _, self.class_of = np.unique(
            cumulative_mass[:-1] * network.classes // cumulative_mass[-1],
            return_inverse=True,
        )
        self.class_starts = sizes_to_offsets(np.bincount(self.class_of))
        class_counts = np.bincount(self.class_of, counts)
        priors = np.concatenate(
            [counts / class_counts[self.class_of], class_counts / counts.sum()]
        )
        self.log_priors = np.log(priors, dtype=np.float32)

        self.first_class = len(counts)
        self.first_context = len(priors)
        self.first_position = self.first_context + len(counts)
        self.state = np.zeros(
            (network.width + 2, self.first_position + network.context), np.float32
        )
        self.state[:-2, self.first_position :] = 1
        self.state[:-2, self.first_context : self.first_position] = (
            np.random.default_rng(0).normal(0, 0.05, (network.width, len(counts)))
        )
        self.state[-1] = 1

    def _predictions(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return prediction vectors (with a trailing 1 for the bias) and context embeddings."""
        embeddings = self.state[:-2].take(
            contexts + self.first_context, axis=1, mode="wrap"
        )
        predictions = np.ones((self.network.width + 1, contexts.shape[1]), np.float32)
        np.matmul(
            self.state[:-2, None, self.first_position :],
            embeddings,
            out=predictions[:-1, None],
        )
        return predictions, embeddings

    def learn(self, contexts: np.ndarray, words: np.ndarray, seen: int) -> None:
        """Train for one shuffled pass. Batch size grows with the number of examples ``seen``."""
        rng = np.random.default_rng(seen)
        examples = np.column_stack([words, *contexts]).take(
            rng.permutation(len(words)), axis=0
        )
        offset = 0
        while offset < len(words):
            batch = examples[offset:][
                : np.clip((seen + offset) // 64, MIN_BATCH_SIZE, MAX_BATCH_SIZE)
            ]
            class_order = np.argsort(
                self.class_of.take(batch[:, 0]).astype(np.uint16), kind="stable"
            )
            batch = batch.take(class_order, axis=0).T.astype(np.intp, order="C")
            self._step(batch[1:], batch[0], rng)
            offset += len(class_order)

    def _step(
        self, contexts: np.ndarray, words: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad step on a batch that is sorted by class and shuffled within each class.

        Noise samples are in-batch negatives: paired examples swap targets. A random partner's
        class is a sample from the unigram distribution over classes, and a neighbour's word is a
        sample from the unigram distribution within their class.
        """
        num_samples, classes = self.network.noise_samples, self.class_of.take(words)
        predictions, embeddings = self._predictions(contexts)
        gradient = np.zeros(self.state[:-1].shape, np.float32)

        starts = np.flatnonzero(np.diff(classes, prepend=-1))
        columns = self.first_class + classes[starts]
        outputs = np.repeat(
            self.state[:-1].take(columns, axis=1),
            np.diff([*starts, len(words)]),
            axis=1,
        )
        noise = [
            (_pair_examples(rng.permutation(len(words)), 1), True)
            for _ in range(num_samples)
        ]
        d_predictions, d_outputs = _nce_gradients(predictions, outputs, noise)
        gradient[:, columns] = np.add.reduceat(d_outputs, starts, axis=1)

        # Skip the most frequent words: their singleton classes need no within-class update.
        first = np.searchsorted(classes, np.argmax(np.diff(self.class_starts) > 1))
        words, classes = words[first:], classes[first:]
        outputs = self.state[:-1].take(words, axis=1, mode="wrap")
        neighbours = (
            _pair_examples(np.arange(len(words)), xor_mask)
            for xor_mask in range(1, num_samples + 1)
        )
        noise = [(partners, classes == classes[partners]) for partners in neighbours]
        d_within_class, d_outputs = _nce_gradients(
            predictions[:, first:].copy(), outputs, noise
        )
        d_predictions[:, first:] += d_within_class
        _add_to_columns(gradient, words, d_outputs)

        d_embeddings = (
            d_predictions[:-1, None] * self.state[:-2, self.first_position :, None]
        )
        _add_to_columns(gradient, contexts + self.first_context, d_embeddings)
        d_positions = (embeddings @ d_predictions[:-1, :, None])[:, :, 0]
        gradient[:-1, self.first_position :] = d_positions / contexts.shape[1]
        self.state[-1] += np.einsum("ij,ij->j", gradient, gradient)
        gradient *= self.network.rate / np.sqrt(self.state[-1])
        self.state[:-1] += gradient

    def log_probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's normalised probability given its context."""
        outputs = self.state[:-1, : self.first_context].T.copy()
        outputs[:, -1] += self.log_priors
        classes = self.class_of.take(words)
        class_order = np.argsort(classes.astype(np.uint16), kind="stable")
        bounds = sizes_to_offsets(np.bincount(classes))
        examples = np.column_stack([words, *contexts])
        log_probs = np.empty(len(words))
        for class_id in range(len(bounds) - 1):
            word_start, word_end = self.class_starts[class_id : class_id + 2]
            example_indices = class_order[bounds[class_id] : bounds[class_id + 1]]
            batch_size = 1 + SCORES_PER_BATCH // max(
                word_end - word_start, len(self.class_starts)
            )
            for start in range(0, len(example_indices), batch_size):
                batch_indices = example_indices[start : start + batch_size]
                batch = examples.take(batch_indices, axis=0).T.astype(
                    np.intp, order="C"
                )
                predictions, _ = self._predictions(batch[1:])
                class_log_probs = _log_softmax(
                    outputs[self.first_class :] @ predictions, class_id
                )
                word_log_probs = _log_softmax(
                    outputs[word_start:word_end] @ predictions, batch[0] - word_start
                )
                log_probs[batch_indices] = class_log_probs + word_log_probs
        return log_probs


def _pair_examples(order: np.ndarray, xor_mask: int) -> np.ndarray:
    """Pair each example with a nearby one in ``order``. Trailing examples may be self-paired."""
    partners = np.arange(len(order))
    partner_positions = np.arange(len(order)) ^ xor_mask
    has_partner = partner_positions < len(order)
    partners[order[has_partner]] = order[partner_positions[has_partner]]
    return partners


def _nce_gradients(
    predictions: np.ndarray,
    outputs: np.ndarray,
    noise: list[tuple[np.ndarray, np.ndarray | bool]],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the NCE objective's gradients for the predictions and target output embeddings.

    Each ``noise`` sample holds the indices of the partners that swap targets, and a mask of the
    valid pairs.
    """

    def positive_probability(vectors: np.ndarray) -> np.ndarray:
        scores = np.einsum("ij,ij->j", vectors, outputs)
        return 1 / (1 + len(noise) * np.exp(-scores.clip(-30, 30)))

    positive_weight = 1 - positive_probability(predictions)
    d_predictions = positive_weight * outputs
    d_outputs = positive_weight * predictions
    for partners, valid_mask in noise:
        negatives = predictions.take(partners, axis=1, mode="wrap")
        negative_weight = positive_probability(negatives) * valid_mask
        d_outputs -= np.multiply(negative_weight, negatives, out=negatives)
        d_predictions -= np.multiply(negative_weight, outputs, out=negatives).take(
            partners, axis=1, mode="wrap"
        )
    return d_predictions, d_outputs


def _log_softmax(scores: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
    scores -= scores.max(axis=0)
    target_scores = scores[targets, np.arange(scores.shape[1])]
    return target_scores - np.log(np.exp(scores, out=scores).sum(axis=0))


def _add_to_columns(
    matrix: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> None:
    # View as float32: unpickled arrays have a separate dtype object, which makes add.at 10x slower.
    for row, updates in zip(matrix, values.view(np.float32)):
        np.add.at(row, columns.ravel(), updates.ravel())
