"""Convert texts to bags (multisets) of word shingles and compare them exactly."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from orderloom.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
    split_words,
)
from orderloom.llm.bag_minhash import Bags


def shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Return each text's sorted shingle hashes and their counts.

    Texts are lowercased and split on whitespace. A text with fewer than ``shingle_size`` words
    produces one shingle, and a text with no words produces none.
    """
    words, offsets = split_words(pc.utf8_lower(texts))
    words = words.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles do not cross text boundaries.
    counts = np.diff(offsets)
    starts = sizes_to_offsets(counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = word_hashes.take(
        words.indices.to_numpy()
    )
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for i in range(shingle_size):
        rolling_hashes = (
            splitmix64(rolling_hashes) ^ padded[i : i + len(rolling_hashes)]
        )

    counts = np.maximum(counts - shingle_size + 1, counts > 0)
    hashes = rolling_hashes.take(concat_ranges(starts[:-1], counts))
    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    sizes = np.bincount(parent_indices(counts)[run_starts[:-1]], minlength=len(counts))
    return Bags(hashes[run_starts[:-1]], np.diff(run_starts), sizes)


class _OverlapIndex:
    """Index for repeatedly computing the exact intersection sizes of one bag with all others.

    Bags are converted to sets by treating each occurrence of an element as a distinct element.
    Frequent elements, such as those shared across a near-duplicate cluster, are compared using
    bitsets. The rest are looked up in an inverted index from element to bags.
    """

    def __init__(self, bags: Bags):
        self.count = len(bags.sizes)
        bag_ids = np.repeat(parent_indices(bags.sizes), bags.weights)
        occurrence_hashes = splitmix64(concat_ranges(0, bags.weights).view(np.uint64))
        elements = np.repeat(bags.elements, bags.weights) ^ occurrence_hashes
        order = np.argsort(elements)
        is_run_start = np.append(True, np.diff(elements[order]) != 0)[: len(order)]
        element_ids = np.empty(len(order), np.int64)
        element_ids[order] = np.cumsum(is_run_start) - 1
        self.holders = bag_ids[order]
        self.first_holder = np.flatnonzero(is_run_start)
        self.holder_count = np.diff(self.first_holder, append=len(order))

        is_frequent = self.holder_count > max(1, self.count // 64)
        is_dense = is_frequent[element_ids]
        bit_indices = np.cumsum(is_frequent)[element_ids] - 1
        self.bits = np.zeros((is_frequent.sum() // 64 + 1, self.count), np.uint64)
        bit_masks = np.uint64(1) << (bit_indices[is_dense] % 64).view(np.uint64)
        np.add.at(
            self.bits.ravel(),
            bit_indices[is_dense] // 64 * self.count + bag_ids[is_dense],
            bit_masks,
        )

        is_indexed = ~is_dense & (self.holder_count[element_ids] > 1)
        self.listed = element_ids[is_indexed]
        self.offsets = sizes_to_offsets(
            np.bincount(bag_ids[is_indexed], minlength=self.count)
        )
        # Elements unique to one bag never match, so this bounds each bag's overlap with any other.
        self.most = np.bincount(bag_ids[is_dense | is_indexed], minlength=self.count)

    def of(self, bag_id: int) -> np.ndarray:
        element_ids = self.listed[self.offsets[bag_id] : self.offsets[bag_id + 1]]
        postings = self.holders[
            concat_ranges(
                self.first_holder[element_ids], self.holder_count[element_ids]
            )
        ]
        common_bits = np.bitwise_count(self.bits & self.bits[:, bag_id, None])
        return common_bits.sum(axis=0, dtype=np.int64) + np.bincount(
            postings, minlength=self.count
        )


def find_spanning_edges(
    bags: Bags, components: np.ndarray, probes: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield pairs of bags whose exact weighted Jaccard similarity is at least ``threshold``.

    Each bag in ``probes`` is compared with all other bags. ``components`` labels the connected
    components known so far. Only edges that merge two components are yielded, so there are fewer
    edges than bags.
    """
    overlap_index = _OverlapIndex(bags)
    totals = bags.totals()
    components = components.copy()

    def meets_threshold(overlap: np.ndarray, combined_totals: np.ndarray) -> np.ndarray:
        return overlap >= threshold * (combined_totals - overlap) - 1e-9

    can_match = meets_threshold(overlap_index.most, totals + overlap_index.most)
    for probe in probes[can_match[probes]]:
        is_candidate = can_match & (components != components[probe])
        if not is_candidate.any():
            return
        matches = np.flatnonzero(
            is_candidate
            & meets_threshold(overlap_index.of(probe), totals + totals[probe])
        )
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            yield from ((probe, other) for other in matches[first_indices])
