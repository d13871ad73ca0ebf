"""Bin packing on a histogram of item sizes. Cost scales with bin capacity, not item count.

``counts[size]`` is the number of items of that size, so the capacity is ``len(counts) - 1``.
"""

from bisect import bisect_left, insort
from collections import Counter
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A packing pattern shared by ``n_bins`` identical bins, stored as ``(size, count)`` runs."""

    runs: tuple[tuple[int, int], ...]
    n_bins: int


def plan_bins(counts: np.ndarray) -> list[Pattern]:
    """Fix bins known to be in an optimal packing, then pack the rest with best-fit decreasing."""
    fixed, remaining = reduce_by_dominance(counts)
    return fixed + best_fit_decreasing(remaining)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Apply the Martello and Toth (1990) reduction and return the fixed bins and remaining counts.

    Bin A dominates bin B if B's items can be partitioned into groups, each no larger than a distinct
    item of A. A bin that dominates all bins containing a given item is part of an optimal packing.
    Removing items preserves dominance, so the bin is repeated as often as the item counts allow.
    """
    counts, fixed, n_fixed = counts.copy(), [], -1
    while n_fixed < len(fixed):
        n_fixed = len(fixed)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (dominant_items := _find_dominant_items(counts, size)) is not None
            ):
                runs = tuple(Counter([size, *dominant_items]).items())
                n_bins = int(min(counts[item_size] // n for item_size, n in runs))
                for item_size, n in runs:
                    counts[item_size] -= n * n_bins
                fixed.append(Pattern(runs, n_bins))
    return fixed, counts


def _find_dominant_items(counts: np.ndarray, size: int) -> list[int] | None:
    """Return up to two items that provably form a dominant bin with an item of ``size``, or None."""
    free_space = len(counts) - 1 - size
    other_counts = counts - (np.arange(len(counts)) == size)
    # At most three additional items per bin are considered, so three of each size are enough.
    candidates = np.repeat(
        np.arange(free_space + 1), np.minimum(other_counts[: free_space + 1], 3)
    )
    if len(candidates) < 2 or candidates[-1] == free_space:
        return candidates[-1:].tolist()
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    largest = int(candidates[-1])
    pair_indices = np.searchsorted(candidates, free_space - candidates, "right") - 1
    is_smaller_of_pair = pair_indices > np.arange(len(candidates))
    smaller = candidates[is_smaller_of_pair]
    larger = candidates[pair_indices[is_smaller_of_pair]]
    if np.all(smaller + larger <= largest):
        return [largest]
    return [largest, int(smaller[-1])] if larger[-1] == largest else None


def best_fit_decreasing(counts: np.ndarray) -> list[Pattern]:
    """Pack items in decreasing size order, placing each in the fullest bin it fits in.

    Identical bins are filled in bulk. Each size adds at most two patterns.
    """
    capacity = len(counts) - 1
    get_free_space = itemgetter(0)
    sorted_bins = [(capacity, Pattern((), int(counts.sum())))]
    for size in np.flatnonzero(counts)[::-1].tolist():
        n_items = int(counts[size])
        while n_items:
            free_space, (runs, n_bins) = sorted_bins.pop(
                bisect_left(sorted_bins, size, key=get_free_space)
            )
            per_bin = min(free_space // size, n_items)
            n_filled = min(n_bins, n_items // per_bin)
            filled = Pattern((*runs, (size, per_bin)), n_filled)
            insort(
                sorted_bins, (free_space - size * per_bin, filled), key=get_free_space
            )
            if n_filled < n_bins:
                insort(
                    sorted_bins,
                    (free_space, Pattern(runs, n_bins - n_filled)),
                    key=get_free_space,
                )
            n_items -= n_filled * per_bin
    return [pattern for _, pattern in sorted_bins if pattern.runs]
