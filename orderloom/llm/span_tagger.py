"""A BiLSTM-CRF that is trained on labelled spans and tags texts of any length.

Each text is split into overlapping windows that are decoded independently and then merged. Every
character takes its scores from the window in which it is furthest from an edge, and each run of
consecutive windows containing or bordering a detection is decoded again as one sequence. A span
that crosses window boundaries is therefore emitted once and intact, regardless of its length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from orderloom.llm import crf
from orderloom.llm.arrays import to_code_points, sizes_to_offsets, concat_ranges
from orderloom.llm.lstm import BiLstm
from orderloom.llm.optimizers import Adam
from orderloom.llm.pii_rules import Span

CORE_CHARS = 320
MARGIN_CHARS = 24
WINDOWS_AT_A_TIME = 640

# One symbol per ASCII character, plus one shared by all non-ASCII characters.
ALPHABET_SIZE = 129
OUTSIDE_TAG = 0
_INVALID_TRANSITION_SCORE = -50.0


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training schedule. Each step uses ``batch`` samples of length ``chars``."""

    width: int = 7
    units: int = 8
    steps: int = 800
    batch: int = 32
    chars: int = 72
    rate: float = 0.02
    seed: int = 0


def _encode_chars(text: str) -> np.ndarray:
    return np.minimum(to_code_points(text), ALPHABET_SIZE - 1).astype(np.uint8)


class SpanTagger:
    """BIO tagger: tag 0 is outside, and span kind n has begin tag 2n + 1 and inside tag 2n + 2."""

    def __init__(
        self, kinds: Sequence[str], training: TrainingConfig = TrainingConfig()
    ):
        self.kinds = list(kinds)
        self.training = training
        n_tags = 2 * len(kinds) + 1
        rng = np.random.default_rng(training.seed)
        self.network = BiLstm(
            ALPHABET_SIZE, training.width, training.units, n_tags, rng
        )
        # Initialise letters with similar embeddings, and likewise digits, so that patterns can be
        # learned from few examples.
        for in_char_class in (str.isalpha, str.isdigit):
            class_mask = [in_char_class(chr(symbol)) for symbol in range(ALPHABET_SIZE)]
            embedding = self.network.embedding
            embedding[class_mask] = (
                embedding[class_mask][0] + 0.1 * embedding[class_mask]
            )
        from_tag, to_tag = np.indices((n_tags, n_tags))
        self.allowed = (
            (to_tag % 2 == 1)
            | (to_tag == OUTSIDE_TAG)
            | ((from_tag + 1) // 2 == to_tag // 2)
        )
        self.transitions = np.where(self.allowed, 0, _INVALID_TRANSITION_SCORE).astype(
            np.float32
        )

    def fit(self, examples: Sequence[tuple[str, Sequence[Span]]]) -> SpanTagger:
        """Train on excerpts sampled from the texts, maximising the labelled spans' likelihood."""
        config = self.training
        if not (examples and self.kinds):
            return self
        symbols, tags, starts = self._excerpts(examples)
        rng = np.random.default_rng(config.seed)
        optimizer = Adam([*self.network.parameters(), self.transitions])
        for step in range(config.steps):
            positions = (
                rng.choice(starts, config.batch) + np.arange(config.chars)[:, None]
            )
            forward_cache = []
            scores = self.network.scores(symbols[positions], forward_cache)
            _, d_scores, d_transitions = crf.loss_and_gradients(
                scores, self.transitions, tags[positions]
            )
            # Add a per-character loss: if the network is accurate without the CRF, text with no
            # spans is cheap to decode.
            d_scores += crf.local_gradient(scores, tags[positions])
            gradients = self.network.gradients(
                symbols[positions], forward_cache, d_scores
            )
            learning_rate = config.rate * min(1, 2 * (1 - step / config.steps))
            optimizer.step([*gradients, d_transitions * self.allowed], learning_rate)
        return self

    def _excerpts(
        self, examples: Sequence[tuple[str, Sequence[Span]]]
    ) -> tuple[np.ndarray, ...]:
        """Return all symbols and tags, plus start offsets of span-centred and tiled excerpts."""
        seq_len = self.training.chars
        texts = [text.ljust(seq_len) for text, _ in examples]
        offsets = sizes_to_offsets([len(text) for text in texts])
        tags, centred_starts, tiled_starts = np.zeros(offsets[-1] + 1, np.int64), [], []
        for (_, spans), text_start, text_end in zip(examples, offsets, offsets[1:]):
            for kind, start, stop in spans:
                tags[text_start + start : text_start + stop] = (
                    2 * self.kinds.index(kind) + 2
                )
                tags[text_start + start] -= 1
                centred_starts.append(
                    np.clip(
                        text_start + (start + stop - seq_len) // 2,
                        text_start,
                        text_end - seq_len,
                    )
                )
            tiled_starts += range(text_start, text_end - seq_len + 1, seq_len)
        # Skip tiled excerpts that split a span, since a partial span is not a valid example.
        is_inside = (tags > OUTSIDE_TAG) & (tags % 2 == 0)
        valid_starts = [
            start
            for start in tiled_starts
            if not (is_inside[start] or is_inside[start + seq_len])
        ]
        return (
            _encode_chars("".join(texts)),
            tags,
            np.unique(centred_starts + valid_starts),
        )

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text, independently of the other texts in the batch."""
        # Pad each text with spaces to a whole number of windows, with a margin on either side.
        window_counts = np.array(
            [-(-len(text) // CORE_CHARS) for text in texts], np.int64
        )
        sizes = window_counts * CORE_CHARS + MARGIN_CHARS
        padded = " " * MARGIN_CHARS + "".join(map(str.ljust, texts, sizes))
        rows = np.repeat(np.arange(len(texts)), window_counts)
        window_positions = concat_ranges(0, window_counts)
        starts = sizes_to_offsets(sizes)[rows] + window_positions * CORE_CHARS

        spans = [[] for _ in texts]
        has_previous = np.append(window_positions > 0, False)
        core_scores = self._promising_cores(_encode_chars(padded), starts, has_previous)
        if not core_scores:
            return spans
        window_ids = np.array(sorted(core_scores))
        continues_run = has_previous[window_ids] & (
            np.diff(window_ids, prepend=-2) == 1
        )
        scores = np.stack(
            [core_scores.pop(window_id) for window_id in window_ids], axis=2
        )
        tags = crf.decode_tags_blockwise(scores, continues_run, self.transitions).T
        run_starts = np.flatnonzero(~continues_run)
        for window_id, run_tags in zip(
            window_ids[run_starts], np.split(tags, run_starts[1:])
        ):
            row = rows[window_id]
            offset = int(window_positions[window_id]) * CORE_CHARS
            spans[row] += self._spans(
                run_tags.ravel()[: len(texts[row]) - offset], offset
            )
        return spans

    def _promising_cores(
        self, symbols: np.ndarray, starts: np.ndarray, has_previous: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Decode all windows and return the scores of the cores that contain or border a span."""
        core_scores = {}
        core = slice(MARGIN_CHARS, MARGIN_CHARS + CORE_CHARS)
        is_candidate = np.zeros(len(starts), bool)
        for batch_start in range(0, len(starts), WINDOWS_AT_A_TIME):
            # Include the previous window, in case a span in the first one extends back into it.
            window_ids = np.arange(
                max(0, batch_start - 1),
                min(batch_start + WINDOWS_AT_A_TIME, len(starts)),
            )
            windows = symbols.take(
                starts[window_ids] + np.arange(core.stop + MARGIN_CHARS)[:, None]
            )
            scores = self.network.scores(windows)
            in_span = crf.decode_tags(scores, self.transitions) != OUTSIDE_TAG
            is_candidate[window_ids[in_span.any(axis=0)]] = True
            is_candidate[
                window_ids[
                    in_span[: core.start + 1].any(axis=0) & has_previous[window_ids]
                ]
                - 1
            ] = True
            is_candidate[
                window_ids[
                    in_span[core.stop - 1 :].any(axis=0) & has_previous[window_ids + 1]
                ]
                + 1
            ] = True
            for column in np.flatnonzero(is_candidate[window_ids]):
                core_scores[window_ids[column]] = scores[core, :, column].copy()
        return core_scores

    def _spans(self, tags: np.ndarray, offset: int) -> list[Span]:
        kind_ids = (tags + 1) // 2
        boundaries = np.flatnonzero(
            (tags % 2 == 1) | (np.diff(kind_ids, prepend=0) != 0)
        ).tolist()
        return [
            Span(self.kinds[kind_ids[start] - 1], offset + start, offset + end)
            for start, end in zip(boundaries, [*boundaries[1:], len(tags)])
            if kind_ids[start]
        ]
