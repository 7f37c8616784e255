"""Vectorised BagMinHash signatures (Ertl, 2018) for a batch of bags.

An element of weight w covers levels 1 to w. Each level of each element has a rate-1 Poisson process
whose arrivals are assigned to random signature components, and each component records the level
with the earliest arrival. The probability that two bags match in a component is exactly their
weighted Jaccard similarity.

The processes are not sampled level by level. A range of levels is a single process with their
combined rate. A random half of the range inherits its first arrival, and the other half samples
its own first arrival from that time on. A range is pruned once its arrival is too late to affect
the signature, so the cost is logarithmic in the weight. All randomness comes from hashing the
element and the range, so arrivals are consistent across bags.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import parent_indices, concat_ranges, splitmix64


class Bags(NamedTuple):
    """Flattened multisets: 64-bit ``elements``, integer ``weights`` and each bag's size."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def totals(self) -> np.ndarray:
        return np.bincount(
            parent_indices(self.sizes), self.weights, len(self.sizes)
        ).astype(np.int64)


def _exponential_samples(bits: np.ndarray) -> np.ndarray:
    """Convert the upper 40 bits to exponential waiting times with mean 1."""
    return -np.log(((bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40)


def _level_seeds(
    elements: np.ndarray, lower: np.ndarray, width: np.ndarray
) -> np.ndarray:
    """Return each element's random seed for the level range ``(lower, lower + width]``."""
    return splitmix64(elements ^ splitmix64((lower << 32 | width).view(np.uint64)))


def _first_arrivals(
    bags: Bags, indices: np.ndarray, cutoff: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, seed and time of each level that first arrives by the cutoff."""
    # The top-level ranges are (0, 1], (1, 2], (2, 4] and so on, since most weights are small.
    num_ranges = 1 + np.frexp(bags.weights[indices] - 1)[1]
    idx, lower = np.repeat(indices, num_ranges), 1 << concat_ranges(0, num_ranges) >> 1
    width = np.maximum(lower, 1)
    time = _exponential_samples(_level_seeds(bags.elements[idx], lower, width)) / width
    arrivals = []
    while len(idx):
        keep_mask = (time <= cutoff[idx]) & (lower < bags.weights[idx])
        idx, lower, width, time = (
            array[keep_mask] for array in (idx, lower, width, time)
        )
        seed, is_leaf = _level_seeds(bags.elements[idx], lower, width), width == 1
        arrivals.append((idx[is_leaf], seed[is_leaf], time[is_leaf]))

        idx, lower, width, time, seed = (
            array[~is_leaf] for array in (idx, lower, width // 2, time, seed)
        )
        in_upper_half = (seed & np.uint64(1)).view(np.int64)
        child = lower + width * in_upper_half
        sibling = lower + width * (1 - in_upper_half)
        sibling_time = (
            time
            + _exponential_samples(_level_seeds(bags.elements[idx], sibling, width))
            / width
        )
        idx, width = np.tile(idx, 2), np.tile(width, 2)
        lower, time = np.concatenate([child, sibling]), np.concatenate(
            [time, sibling_time]
        )
    return tuple(map(np.concatenate, zip(*arrivals)))


def compute_signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Compute one row of 64-bit signature components per bag; all zeros for an empty bag."""
    bag_ids = parent_indices(bags.sizes)
    totals = bags.totals()
    min_times = np.full(len(totals) * num_components, np.inf)
    signatures = np.zeros(len(totals) * num_components, np.uint64)
    # Every component most likely has an arrival by this time. Incomplete bags are retried.
    cutoff = num_components * (np.log(num_components) + 2.5) / np.maximum(totals, 1)
    pending = totals > 0
    while pending.any():
        idx, seed, time = _first_arrivals(
            bags, np.flatnonzero(pending[bag_ids]), cutoff[bag_ids]
        )
        bag, num_drawn = bag_ids[idx], 0
        while len(bag):
            # Double each level's number of sampled arrivals until it passes the cutoff.
            count = max(1, num_drawn)
            bits = splitmix64(
                seed
                + splitmix64(np.arange(num_drawn, num_drawn + count, dtype=np.uint64))[
                    :, None
                ]
            )
            times = np.vstack([time, _exponential_samples(bits)])
            for row in range(count):
                times[row + 1] += times[row]
            component = (bits & np.uint64(0xFFFFFF)).view(
                np.int64
            ) * num_components >> 24
            slots = bag * num_components + component
            np.minimum.at(min_times, slots.ravel(), times[:-1].ravel())
            min_indices = np.flatnonzero(min_times.take(slots) == times[:-1])
            signatures[slots.take(min_indices)] = seed.take(min_indices % len(seed))
            active = np.flatnonzero(times[-1] <= cutoff[bag])
            bag = bag[active]
            seed = seed[active]
            time = times[-1, active]
            num_drawn = num_drawn + count
        pending &= min_times.reshape(-1, num_components).max(axis=1) > cutoff
        cutoff *= 2
    return signatures.reshape(-1, num_components)
