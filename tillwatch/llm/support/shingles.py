"""Word shingle sets, MinHash sampling and exact set overlap. Each shingle is represented by a 64-bit hash."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillwatch.llm.support.arrays import (
    sizes_to_bounds,
    find_run_starts,
    mix64,
    concat_ranges,
)
from tillwatch.llm.support.words import Words

_SHINGLE_BATCH_SIZE = 2**16
_VALUE_BLOCK_SIZE = 1024


class ShingleSets(NamedTuple):
    """A ragged array of shingle hashes in which each row is sorted and deduplicated."""

    values: np.ndarray
    bounds: np.ndarray

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit hash of each set. Equal sets have equal hashes."""
        rows = (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))
        return pa.array(list(map(xxhash.xxh3_128_digest, rows)), pa.binary())

    def min_hashes(self, num_samples: int) -> np.ndarray:
        """Return a row of `num_samples` MinHash samples for each set.

        Two sets agree on a sample with probability equal to their Jaccard similarity. Shingles are already hashed,
        so multiplying by an odd number is enough to produce another random permutation.
        """
        multipliers = (
            mix64(np.arange(1, num_samples + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        samples = np.zeros((len(self.bounds) - 1, num_samples), np.uint32)
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        for rows in np.split(
            nonempty_rows,
            np.flatnonzero(np.diff(self.bounds[nonempty_rows] // _SHINGLE_BATCH_SIZE))
            + 1,
        ):
            if len(rows):
                values = self.values[
                    self.bounds[rows[0]] : self.bounds[rows[-1] + 1]
                ].astype(np.uint32)
                starts = self.bounds[rows] - self.bounds[rows[0]]
                samples[rows] = np.transpose(
                    [
                        np.minimum.reduceat(values * multiplier, starts)
                        for multiplier in multipliers
                    ]
                )
        return samples


def build_shingle_sets(
    words: Words, starts: np.ndarray, lengths: np.ndarray, shingle_size: int
) -> ShingleSets:
    """Build each span's set of `shingle_size`-word shingles. Shorter spans yield one shingle; empty spans yield none."""
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    values = words.phrase_hashes(
        concat_ranges(starts, counts),
        np.repeat(np.minimum(lengths, shingle_size), counts),
    )
    bounds = sizes_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    distinct_indices = find_run_starts(values, bounds)
    return ShingleSets(
        values[distinct_indices], np.searchsorted(distinct_indices, bounds)
    )


def intersection_union_sizes(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Return the intersection and union sizes of two sorted sets."""
    intersection_size = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return intersection_size, len(left) + len(right) - intersection_size


def pairwise_intersection_sizes(
    sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between each set in `rows` and each other set in `columns` using matrix products."""
    _, value_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[value_ids]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[is_shared]
    block_ids, offsets = np.divmod(
        (np.cumsum(counts > 1) - 1)[value_ids[is_shared]], _VALUE_BLOCK_SIZE
    )
    intersection_sizes = np.zeros((len(rows), len(columns)), np.int64)
    for in_block in (
        block_ids == block_id for block_id in range(block_ids.max(initial=-1) + 1)
    ):
        membership = np.zeros((len(sets), offsets[in_block].max() + 1), np.float32)
        membership[set_ids[in_block], offsets[in_block]] = 1
        intersection_sizes += (membership[rows] @ membership[columns].T).astype(
            np.int32
        )
    return intersection_sizes
