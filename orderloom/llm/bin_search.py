"""Bin packing within a single task: best fit decreasing, refined by swap-based local search.

The search increases the sum of squared bin loads. Any exchange that raises the larger of two bins'
loads improves this objective, so free space accumulates in the emptiest bins until they are empty.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

# Each sweep pairs a bin with the emptiest bins, plus a sample of others that varies per sweep.
EMPTIEST_PARTNERS = 4
ROTATING_PARTNERS = 4
MAX_SWEEPS = 24


def pack(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins, returning each bin as a list of indices into ``sizes``."""
    return improve_packing(best_fit_decreasing(sizes, capacity), sizes, capacity)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Place each item, largest first, in the bin where it leaves the least free space."""
    bins, bins_by_residual, residuals = [], {}, []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        idx = bisect_left(residuals, sizes[item])
        if idx == len(residuals):
            residual, items = capacity, []
            bins.append(items)
        else:
            residual = residuals[idx]
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del bins_by_residual[residual], residuals[idx]
        items.append(item)
        residual -= sizes[item]
        if residual not in bins_by_residual:
            insort(residuals, residual)
        bins_by_residual.setdefault(residual, []).append(items)
    return bins


class _Bin:
    """A bin and its swap candidates: subsets of zero, one or two items, keyed by total size."""

    def __init__(self, items: list[int], sizes: Sequence[int]):
        self.sizes = sizes
        self.hold(items)

    def hold(self, items: list[int]) -> None:
        self.items = items
        self.fill = sum(self.sizes[item] for item in items)
        self._offers = {}

    def offers(self, max_items: int) -> tuple[list[int], dict[int, tuple[int, ...]]]:
        """Return the sorted subset sums of up to ``max_items`` items, and one subset per sum."""
        if max_items not in self._offers:
            by_size = defaultdict(list)
            for item in self.items:
                by_size[self.sizes[item]].append(item)
            candidates = [
                item for group in by_size.values() for item in group[:max_items]
            ]
            by_total = {
                sum(self.sizes[item] for item in subset): subset
                for count in range(max_items + 1)
                for subset in combinations(candidates, count)
            }
            self._offers[max_items] = sorted(by_total), by_total
        return self._offers[max_items]


def _try_exchange(target: _Bin, source: _Bin, capacity: int) -> bool:
    """Apply the improving move, 1-for-1 or 2-for-1 swap that fills ``target`` most, if any."""
    residual = capacity - target.fill
    # A net transfer of this size or less would not increase the sum of squared loads.
    best_gain = max(0, source.fill - target.fill)
    best_swap = None
    for max_source_items, max_target_items in ((2, 1), (1, 2)):
        source_totals, source_subsets = source.offers(max_source_items)
        target_totals, target_subsets = target.offers(max_target_items)
        for total in source_totals:
            idx = bisect_left(target_totals, total - residual)
            if idx == len(target_totals) or best_gain == residual:
                break
            if total - target_totals[idx] > best_gain:
                best_gain = total - target_totals[idx]
                best_swap = source_subsets[total], target_subsets[target_totals[idx]]
    if best_swap is None:
        return False
    incoming, outgoing = best_swap
    target.hold(
        [item for item in target.items if item not in outgoing] + list(incoming)
    )
    source.hold(
        [item for item in source.items if item not in incoming] + list(outgoing)
    )
    return True


def improve_packing(
    packing: list[list[int]], sizes: Sequence[int], capacity: int
) -> list[list[int]]:
    """Swap items between underfull bins until the lower bound, convergence or ``MAX_SWEEPS``."""
    bins = [_Bin(items, sizes) for items in packing]
    lower_bound = max(
        math.ceil(sum(sizes) / capacity), sum(2 * size > capacity for size in sizes)
    )
    for sweep in range(MAX_SWEEPS):
        if len(bins) <= lower_bound:
            break
        underfull = sorted((b for b in bins if b.fill < capacity), key=lambda b: b.fill)
        changed, num_empty = False, 0
        for rank in range(len(underfull) - 1, 0, -1):
            while not underfull[num_empty].items:
                num_empty += 1
            if rank <= num_empty:
                break
            target = underfull[rank]
            step = math.ceil((rank - num_empty) / ROTATING_PARTNERS)
            emptiest = underfull[num_empty : min(rank, num_empty + EMPTIEST_PARTNERS)]
            rotating = underfull[num_empty + hash((sweep, rank)) % step : rank : step]
            for source in emptiest + rotating:
                while target.fill < capacity and _try_exchange(
                    target, source, capacity
                ):
                    changed = True
        bins = [b for b in bins if b.items]
        if not changed:
            break
    return [b.items for b in bins]
