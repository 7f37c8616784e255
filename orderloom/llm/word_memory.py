"""A fixed-size cache of token ids by word, with vectorized lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)

SLOT_BITS = 22
ENTRIES = 1 << 20
# An entry packs a word's bytes and length into three uint64 values, followed by eight 16-bit ids.
UINT64S_PER_KEY = 3
MAX_WORD_BYTES = 8 * UINT64S_PER_KEY - 1
MAX_IDS_PER_WORD = 8
NO_ID = 0xFFFF

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class WordCache:
    """A ring buffer of recently encoded words, indexed by a hash table of slots.

    Words are compared byte for byte, so cache contents affect only performance, never the ids.
    Words that are too long for an entry are re-encoded each time.
    """

    def __init__(self) -> None:
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        self.entries = np.zeros(
            (ENTRIES, UINT64S_PER_KEY + MAX_IDS_PER_WORD // 4), np.uint64
        )
        self.written = 0

    def ids(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, encode: EncodeFn
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets for the given byte ranges of UTF-8 ``data``."""
        keys = _pack_keys(data, starts, sizes)
        hashes = splitmix64(
            keys[0] + splitmix64(keys[1] + keys[2] * np.uint64(0x9E3779B97F4A7C15))
        )
        slot_indices = (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        candidates = self.entries.take(self.slots.take(slot_indices), axis=0)
        is_hit = np.logical_and.reduce(
            [candidates[:, part] == key for part, key in enumerate(keys)]
        )

        misses = np.flatnonzero(~is_hit)
        words = _to_string_array(
            data, starts[misses], sizes[misses]
        ).dictionary_encode()
        new_ids, new_offsets = encode(words.dictionary)
        dict_indices = words.indices.to_numpy()
        new_counts = np.diff(new_offsets)[dict_indices]
        new_ids = new_ids[concat_ranges(new_offsets[dict_indices], new_counts)]
        is_cacheable = (sizes[misses] <= MAX_WORD_BYTES) & (
            new_counts <= MAX_IDS_PER_WORD
        )
        to_cache = misses[is_cacheable]
        self._remember(
            slot_indices[to_cache],
            keys[:, to_cache],
            new_ids[np.repeat(is_cacheable, new_counts)],
            new_counts[is_cacheable],
        )

        cached_ids = candidates[:, UINT64S_PER_KEY:].copy().view(np.uint16)
        cached_ids[misses] = NO_ID
        is_id = cached_ids != NO_ID
        counts = np.bitwise_count(is_id.view(np.uint64).ravel()).astype(np.int64)
        counts[misses] = new_counts
        offsets = sizes_to_offsets(counts)
        ids = np.empty(offsets[-1], np.int32)
        is_cached = np.ones(offsets[-1], bool)
        new_positions = concat_ranges(offsets[misses], new_counts)
        ids[new_positions], is_cached[new_positions] = new_ids, False
        ids[is_cached] = np.compress(is_id.ravel(), cached_ids)
        return ids, offsets

    def _remember(
        self,
        slot_indices: np.ndarray,
        keys: np.ndarray,
        ids: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        padded_ids = np.full((len(slot_indices), MAX_IDS_PER_WORD), NO_ID, np.uint16)
        padded_ids[parent_indices(counts), concat_ranges(0, counts)] = ids
        slot_indices, first_indices = np.unique(
            slot_indices[:ENTRIES], return_index=True
        )
        self.slots[slot_indices] = rows = (
            self.written + np.arange(len(slot_indices))
        ) % ENTRIES
        self.entries[rows] = np.hstack([keys.T, padded_ids.view(np.uint64)])[
            first_indices
        ]
        self.written += len(slot_indices)


def _pack_keys(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    padded = np.append(data, np.zeros(8 * UINT64S_PER_KEY + 8, np.uint8))
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    keys = np.zeros((UINT64S_PER_KEY, len(starts)), np.uint64)
    for part, key in enumerate(keys):
        word_indices = np.flatnonzero(sizes > 8 * part) if part else slice(None)
        byte_masks = _BYTE_MASKS.take(sizes[word_indices] - 8 * part, mode="clip")
        key[word_indices] = uint64_windows[starts[word_indices] + 8 * part] & byte_masks
    keys[-1] |= np.minimum(sizes, 255).view(np.uint64) << np.uint64(56)
    return keys


def _to_string_array(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    offsets = sizes_to_offsets(sizes).astype(np.int32)
    content = data[concat_ranges(starts, sizes)]
    return pa.StringArray.from_buffers(
        len(sizes), pa.py_buffer(offsets), pa.py_buffer(content)
    )
