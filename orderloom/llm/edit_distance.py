"""Bit-parallel minimum edit distance between a pattern and any substring of a text (Myers, 1999).

Each column of the edit distance matrix is encoded as two bit vectors, marking the rows with a
vertical delta of +1 and -1. The same update step works on arbitrary-precision Python integers and
on NumPy arrays of 64-bit words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

WORD_BITS = 64


def _advance[Bits](
    match_mask: Bits, v_pos: Bits, v_neg: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Advance one text character and return the vertical and horizontal +1/-1 delta vectors."""
    diagonal_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | ~(diagonal_zero | v_pos)
    h_neg = v_pos & diagonal_zero
    h_pos_shifted = h_pos << 1
    return (
        (h_neg << 1) | ~(diagonal_zero | h_pos_shifted),
        h_pos_shifted & diagonal_zero,
        h_pos,
        h_neg,
    )


def find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance and the earliest end offset that achieves it."""
    char_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    last_bit = len(pattern) - 1
    v_pos = full_mask = (1 << len(pattern)) - 1
    v_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, character in enumerate(text, 1):
        v_pos, v_neg, h_pos, h_neg = _advance(char_masks[character], v_pos, v_neg)
        v_pos = v_pos & full_mask
        v_neg = v_neg & full_mask
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        if distance < best[0]:
            best = distance, end
    return best


def find_best_match(
    pattern: str, text: str, max_edits: int
) -> tuple[int, int, int] | None:
    """Return the best match as (distance, start, end), or None if it exceeds ``max_edits``."""
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    distance, end = find_best_match_end(pattern, text)
    if distance > max_edits:
        return None
    _, length = find_best_match_end(
        pattern[::-1], text[max(0, end - len(pattern) - distance) : end][::-1]
    )
    return distance, end - length, end


def batch_min_distances(
    pattern_lengths: np.ndarray, match_masks: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the minimum edit distance for each (pattern, text) pair in a batch.

    Patterns are limited to 64 characters. For each text position, ``match_masks`` yields one
    bitmask per pair, marking where that text character occurs in the pattern.
    """
    last_bit = (pattern_lengths - 1).astype(np.uint64)
    v_neg = np.zeros(len(pattern_lengths), np.uint64)
    v_pos = ~v_neg
    distance = pattern_lengths.astype(np.uint64)
    min_distance = distance.copy()
    for match_mask in match_masks:
        v_pos, v_neg, h_pos, h_neg = _advance(match_mask, v_pos, v_neg)
        distance += h_pos >> last_bit & 1
        distance -= h_neg >> last_bit & 1
        np.minimum(min_distance, distance, out=min_distance)
    return min_distance.astype(np.int64)
