"""Bin packing on a size histogram, using Martello-Toth reduction followed by best-fit decreasing.

Items of equal size are interchangeable, so bins with identical contents are planned as a group.
Time and memory depend only on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of `count` identical bins, whose `contents` are (size, item count) pairs."""

    count: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(histogram: np.ndarray, capacity: int) -> list[BinGroup]:
    """Pack `histogram[size]` items of each size from 1 to `capacity` into bins."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: np.ndarray, capacity: int
) -> tuple[list[BinGroup], np.ndarray]:
    """Return bins that belong to some optimal packing, and a histogram of the remaining items.

    A set that dominates all other feasible bins for one of its items stays dominant when items are
    removed, so it is fixed as many times as the item counts allow (Martello and Toth 1990).
    """
    remaining = histogram.copy()
    fixed_bins = []
    n_fixed = -1
    while len(fixed_bins) > n_fixed:
        n_fixed = len(fixed_bins)
        for size in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[size] and (
                items := _find_dominant_set(size, remaining, capacity)
            ):
                contents = tuple(Counter(sorted(items, reverse=True)).items())
                n_bins = int(
                    min(remaining[item_size] // n for item_size, n in contents)
                )
                for item_size, n in contents:
                    remaining[item_size] -= n_bins * n
                fixed_bins.append(BinGroup(n_bins, contents))
    return fixed_bins, remaining


def _find_dominant_set(size: int, remaining: np.ndarray, capacity: int) -> list[int]:
    """Return a dominant set of up to three item sizes including `size`, or [] if none is found."""
    free_space = capacity - size
    other_counts = remaining[: free_space + 1] - (np.arange(free_space + 1) == size)
    # The checks below need at most three items of each size.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return [size]
    largest = int(candidates[-1])
    max_extra_items = np.count_nonzero(np.cumsum(candidates[:3]) <= free_space)
    if largest == free_space or max_extra_items == 1:
        return [size, largest]
    if max_extra_items > 2:
        return []

    # Pair each candidate with the largest preceding candidate that still fits.
    n_fitting = candidates.searchsorted(free_space - candidates, "right")
    pair_indices = np.minimum(n_fitting, np.arange(len(candidates))) - 1
    pair_sums = np.where(pair_indices >= 0, candidates + candidates[pair_indices], 0)
    if largest >= pair_sums.max():
        return [size, largest]
    paired_size = int(candidates[pair_indices[-1]])
    larger = candidates[candidates > paired_size]
    if pair_sums[-1] == pair_sums.max() and (
        len(larger) < 2 or larger[0] + larger[1] > free_space
    ):
        return [size, largest, paired_size]
    return []


def best_fit_decreasing(histogram: np.ndarray, capacity: int) -> list[BinGroup]:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    # Sorted (free space, bin group) pairs, initialized with one empty bin per item.
    groups = [(capacity, BinGroup(int(histogram.sum()), ()))]
    for size in np.flatnonzero(histogram)[::-1].tolist():
        n_items = int(histogram[size])
        while n_items:
            free_space, bins = groups.pop(bisect_left(groups, (size,)))
            # The selected bin remains the best fit until no more items of this size fit.
            per_bin = min(free_space // size, n_items)
            n_filled = min(bins.count, n_items // per_bin)
            n_items -= n_filled * per_bin
            insort(
                groups,
                (
                    free_space - per_bin * size,
                    BinGroup(n_filled, (*bins.contents, (size, per_bin))),
                ),
            )
            if n_filled < bins.count:
                insort(
                    groups, (free_space, BinGroup(bins.count - n_filled, bins.contents))
                )
    return [bins for _, bins in groups if bins.contents]
