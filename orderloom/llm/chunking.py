"""Content-defined chunking with a gear rolling hash.

A boundary is placed where the hash of the last 16 bytes is the local maximum within a radius.
Boundaries therefore depend only on nearby bytes, and an insertion does not affect distant ones.
Using local maxima, rather than testing for zero bits in the hash, makes very long and very short
chunks rare: they average twice the radius. When words repeat within the radius, the maxima tie
and each becomes a boundary, so every repetition produces the same chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from orderloom.llm.arrays import (
    SPACE,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)

_GEAR_TABLE = splitmix64(np.arange(256, dtype=np.uint64)).astype(np.uint32)
_SHIFT_BITS = 2
WINDOW_BYTES = 32 // _SHIFT_BITS
MAX_CHUNK_RADII = 12


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 2) + gear[byte]`` at each byte, using window doubling."""
    hashes = _GEAR_TABLE.take(data)
    width = 1
    while width < WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << np.uint32(_SHIFT_BITS * width)
        width *= 2
    return hashes


def _sliding_max(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.maximum(values[:-step], values[step:])
        covered += step
    return values


def chunk_texts(
    texts: Sequence[bytes], radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split UTF-8 texts into contiguous chunks; return their text indices, byte starts and ends.

    Boundaries align to the start of a word if one is nearby, and never split a character.
    """
    # Padding keeps each text's boundaries independent of adjacent texts.
    padding = b" " * (radius + WINDOW_BYTES)
    data = np.frombuffer(padding.join([b"", *texts, b""]), np.uint8)
    sizes = np.array([len(text) for text in texts], np.int64)
    text_starts = sizes_to_offsets(sizes + len(padding))[:-1] + len(padding)

    is_continuation_byte = (data & 0xC0) == 0x80
    starts_word = (data[:-1] <= SPACE) & (data[1:] > SPACE)
    scores = np.zeros(len(data), np.uint32)
    scores[1:] = gear_hashes(data)[:-1] >> 1 | starts_word.astype(np.uint32) << 31
    scores[is_continuation_byte] = 0
    window_max = _sliding_max(scores, radius)
    middle = scores[radius:-radius]
    left_max = window_max[: -radius - 1]
    right_max = window_max[radius + 1 :]
    repeats_word = (middle == left_max) & starts_word[radius - 1 : -radius]
    is_boundary = np.zeros(len(data), bool)
    is_boundary[radius:-radius] = ((middle > left_max) | repeats_word) & (
        middle >= right_max
    )
    is_boundary[text_starts] = is_boundary[text_starts + sizes] = True

    # A long word with a short period has no local maxima, so split it at fixed intervals.
    boundaries = np.flatnonzero(is_boundary)
    max_chunk_bytes = MAX_CHUNK_RADII * radius
    num_forced = (np.diff(boundaries) - 1) // max_chunk_bytes
    forced = (
        boundaries[parent_indices(num_forced)]
        + concat_ranges(1, num_forced) * max_chunk_bytes
    )
    for _ in range(3):
        forced -= is_continuation_byte[forced]
    is_boundary[forced] = True

    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
    starts = boundaries[:-1] - text_starts[rows]
    ends = boundaries[1:] - text_starts[rows]
    in_text = (rows >= 0) & (starts < sizes[rows])
    return rows[in_text], starts[in_text], ends[in_text]
