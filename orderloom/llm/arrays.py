"""Array helpers shared by the operators. Ragged data is stored as a flat array plus offsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return each segment's start offset in the flat array, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def batch_slices(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Yield batches of total size at most ``limit``; an oversized segment gets its own batch."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with the SplitMix64 mixing function."""
    bits = keys + np.uint64(0x9E3779B97F4A7C15)
    bits ^= bits >> np.uint64(30)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits


def ngram_hashes(codes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield 32-bit n-gram hashes by start position for n = 1 to ``max_n``. Use their high bits."""
    hashes = np.ones(len(codes) + 1, np.uint32)
    for offset in range(max_n):
        hashes = (hashes[:-1] ^ codes[offset:]) * np.uint32(0x9E3779B1)
        yield hashes


def whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


@cache
def _normalization_table(keep_digits: bool) -> np.ndarray:
    codes = np.arange(0x110000, dtype=np.uint32)
    characters = codes.view("U1")
    is_word_char = (
        np.strings.isalnum(characters)
        if keep_digits
        else np.strings.isalpha(characters)
    )
    table = np.where(is_word_char, codes, np.uint32(SPACE))
    for code in np.flatnonzero(is_word_char & np.strings.isupper(characters)):
        table[code] = ord(chr(code).lower()[0])
    return table


def normalize_text(text: str, keep_digits: bool) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the text and collapse each run of non-word characters into a single space.

    Returns the code points and their positions in the original text.
    """
    codes = _normalization_table(keep_digits).take(to_code_points(text))
    keep_mask = codes != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[:1] = True
    positions = np.flatnonzero(keep_mask)
    return codes.take(positions), positions


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat word array and each text's offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
    non_empty = pc.binary_length(words).to_numpy() > 0
    if non_empty.all():
        return words, offsets
    return words.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )
