"""Bin packing on a histogram of lengths, so that the cost scales with bin capacity rather than item count.

Uses the reduction from Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin Packing
Problem" (1990). A feasible set of items A dominates a set B if B can be partitioned into groups that are each
no larger than a distinct item of A. If a set dominates all others containing a given item, it is part of
some optimal packing and can be fixed.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Bins(NamedTuple):
    """A group of `count` identically packed bins. `contents` holds (item length, copies per bin) pairs."""

    room: int
    contents: tuple[tuple[int, int], ...]
    count: int

    def with_items(self, length: int, copies: int, count: int) -> "Bins":
        """Return `count` of these bins, each with `copies` additional items of the given length."""
        return Bins(
            self.room - length * copies, (*self.contents, (length, copies)), count
        )


def plan_bins(counts: np.ndarray) -> list[Bins]:
    """Pack `counts[n]` items of each length n >= 1 into bins of capacity `len(counts) - 1`."""
    fixed_bins, remaining_counts = reduce_by_dominance(counts)
    return fixed_bins + best_fit_decreasing(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[Bins], np.ndarray]:
    """Return the bins of up to three items that can be fixed without losing optimality, and the remaining counts.

    Removing items only removes alternatives, so a dominating set is fixed repeatedly until its items run out.
    """
    counts, capacity, fixed_bins = counts.copy(), len(counts) - 1, []
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (other_items := _find_dominating_items(counts, length)) is not None
            ):
                contents = tuple(Counter([length, *other_items]).items())
                count = min(int(counts[item]) // copies for item, copies in contents)
                for item, copies in contents:
                    counts[item] -= count * copies
                fixed_bins.append(
                    Bins(capacity - length - sum(other_items), contents, count)
                )
                changed = True
    return fixed_bins, counts


def _find_dominating_items(counts: np.ndarray, length: int) -> list[int] | None:
    """Return up to two items that provably form a dominating set with an item of `length`, or None if not found."""
    residual_capacity = len(counts) - 1 - length
    available = counts[: residual_capacity + 1] - (
        np.arange(residual_capacity + 1) == length
    )
    candidates = np.repeat(np.arange(residual_capacity + 1), np.minimum(available, 3))
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if largest == residual_capacity:
        return [largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= residual_capacity:
        return None
    second = int(
        candidates[:-1].max(
            initial=0, where=candidates[:-1] <= residual_capacity - largest
        )
    )
    # A pair is dominated unless both items exceed `second` and their sum exceeds `largest`.
    if _max_pair_sum(candidates[candidates > second], residual_capacity) > largest:
        return None
    return [largest, second] if second else [largest]


def _max_pair_sum(sorted_lengths: np.ndarray, limit: int) -> int:
    pair_idx = (
        np.minimum(
            np.searchsorted(sorted_lengths, limit - sorted_lengths, "right"),
            np.arange(len(sorted_lengths)),
        )
        - 1
    )
    return int(
        (sorted_lengths + sorted_lengths[pair_idx]).max(initial=0, where=pair_idx >= 0)
    )


def best_fit_decreasing(counts: np.ndarray) -> list[Bins]:
    """Place each item, longest first, in the fullest bin it fits in. Identical bins are filled in one step."""
    capacity, bin_groups = len(counts) - 1, []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(bin_groups, (length,))
            bins = (
                bin_groups.pop(index)
                if index < len(bin_groups)
                else Bins(capacity, (), remaining)
            )
            # A bin remains the best fit for items of the same length until no more of them fit.
            copies = bins.room // length
            num_placed = min(remaining, copies * bins.count)
            num_filled, remainder = divmod(num_placed, copies)
            subgroups = (
                bins.with_items(length, copies, num_filled),
                bins.with_items(length, remainder, int(remainder > 0)),
                bins._replace(count=bins.count - num_filled - (remainder > 0)),
            )
            for subgroup in subgroups:
                if subgroup.count and subgroup.contents:
                    insort(bin_groups, subgroup)
            remaining -= num_placed
    return bin_groups
