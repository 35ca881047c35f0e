"""Approximate nearest neighbours by collision counting (Huang et al., "Query-Aware Locality-Sensitive Hashing").

Each shard is indexed with one sorted array per random projection. A vector collides with a query when it falls
within a window centred on the query's projection. Widening the windows is equivalent to rehashing with a larger
radius, without rebuilding the index (virtual rehashing). Vectors that reach the collision threshold are verified
by exact distance, and the search stops once the k-th verified distance is within the radius.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, exists

from tillwatch.llm.support.chances import binomial_tail_probability
from tillwatch.llm.support.vectors import (
    BLOCK_VALUES,
    Vectors,
    filter_finite_vectors,
    search_shards,
)

_MAX_COLLISION_COUNTERS = 2**23
_LEAST_GROWTH, _MOST_GROWTH = 1.15, 8.0


@dataclass(frozen=True)
class LshConfig:
    """LSH indexing and search parameters.

    Attributes:
        projections: Number of random projections. More projections leave fewer candidates to verify.
        reach: Half-width of a window, as a multiple of the search radius.
        recall: Minimum probability that a vector within the radius is verified, regardless of the data.
        seed: Random seed for the projections.
    """

    projections: int = 64
    reach: float = 1.35
    recall: float = 0.97
    seed: int = 0

    @property
    def collisions_needed(self) -> int:
        """The highest collision threshold that still meets `recall`."""
        collision_prob = math.erf(self.reach / math.sqrt(2))
        thresholds = range(1, self.projections + 1)
        return max(
            (
                n
                for n in thresholds
                if binomial_tail_probability(n, self.projections, collision_prob)
                >= self.recall
            ),
            default=1,
        )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    hashing: LshConfig = LshConfig(),
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both DataFrames need `vec_id` and `embedding`; other columns are ignored. Every vector is indexed, and `score`
    is the exact Euclidean distance. A query never matches its own id, and ties go to the smaller id. Fewer than
    `k` rows are returned only if fewer than `k` vectors are available. Short vectors are zero-padded, and duplicate
    ids count once. Rows are skipped if the id is null or the vector is null, all zeros or has a non-finite value.
    """
    is_nonzero = exists("embedding", lambda x: x != 0)
    queries, vectors = (
        filter_finite_vectors(df).filter(is_nonzero) for df in (queries, vectors)
    )
    search_fn = partial(_search_shard, k=k, hashing=hashing)
    return search_shards(queries, vectors, search_fn, k, asc("score"), block_values)


def _search_shard(
    queries: Vectors, shard: Vectors, k: int, hashing: LshConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    index = _ShardIndex(shard, hashing)
    batch_size = max(1, _MAX_COLLISION_COUNTERS // len(shard.ids))
    results = []
    for start in range(0, len(queries.ids), batch_size):
        batch = slice(start, start + batch_size)
        states = index.search(Vectors(queries.ids[batch], queries.matrix[batch]), k)
        results += [(state.nearest, state.distances) for state in states]
    indices, distances = zip(*results, strict=True)
    return (
        np.repeat(queries.ids, list(map(len, indices))),
        shard.ids[np.concatenate(indices)],
        np.concatenate(distances),
    )


class _QueryState:
    """Collision counts and the top-k verified neighbours for a single query."""

    def __init__(
        self,
        query_id: int,
        vector: np.ndarray,
        shard: Vectors,
        k: int,
        min_collisions: int,
    ):
        self._vector = vector
        self._shard = shard
        self._k = k
        self._needed = min_collisions
        self._collisions = np.zeros(len(shard.ids), np.int16)
        self._unverified = shard.ids != query_id
        self.nearest = np.empty(0, np.int64)
        self.distances = np.empty(0)

    @property
    def verified(self) -> int:
        """The number of vectors verified by exact distance, counting the query's own vector."""
        return np.count_nonzero(~self._unverified)

    def collide(self, indices: np.ndarray) -> None:
        """Record collisions for vectors that entered a window, and verify those that reach the threshold."""
        self._collisions += np.bincount(indices, minlength=len(self._collisions))
        candidates = np.flatnonzero(
            self._unverified & (self._collisions >= self._needed)
        )
        self._unverified[candidates] = False
        nearest = np.concatenate([self.nearest, candidates])
        distances = np.concatenate(
            [
                self.distances,
                np.linalg.norm(self._shard.matrix[candidates] - self._vector, axis=1),
            ]
        )
        top_k = np.lexsort((nearest, distances))[: self._k]
        self.nearest, self.distances = nearest[top_k], distances[top_k]

    def next_radius(self, radius: float) -> float:
        """Return the next radius, or the same one when done. Growth is faster while no vector is near the threshold."""
        if not self._unverified.any():
            return radius
        growth = self._needed / max(1, (self._collisions * self._unverified).max())
        kth_distance = (
            self.distances[-1] if len(self.distances) == self._k else math.inf
        )
        return max(
            radius,
            min(kth_distance, radius * min(max(growth, _LEAST_GROWTH), _MOST_GROWTH)),
        )


class _ShardIndex:
    """An index of sorted random projections for one shard."""

    def __init__(self, shard: Vectors, hashing: LshConfig):
        self._shard = shard
        self._reach = hashing.reach
        self._needed = hashing.collisions_needed
        shape = hashing.projections, shard.matrix.shape[1]
        self._directions = np.random.default_rng(hashing.seed).standard_normal(shape)
        projected = self._directions @ shard.matrix.T
        order = np.argsort(projected, axis=1)
        self._values = np.take_along_axis(projected, order, axis=1)
        self._places = order.ravel()

    def search(self, queries: Vectors, k: int) -> list[_QueryState]:
        """Search by widening all query windows in lockstep, counting only the new collisions at each step."""
        states = [
            _QueryState(*query, self._shard, k, self._needed)
            for query in zip(*queries, strict=True)
        ]
        centres = queries.matrix @ self._directions.T
        lows = highs = self._positions(centres, "left")
        gaps = np.abs(self._values.ravel().take(lows + 1, mode="clip") - centres)
        # Projections of a query and its duplicates can differ by rounding error, so start with a nonzero width.
        radii = np.maximum(
            np.median(gaps, axis=1),
            1e-9 * np.abs(centres).max(axis=1) + np.finfo(float).tiny,
        )
        active = np.arange(len(states))
        while len(active):
            new_lows = self._positions(
                centres[active] - self._reach * radii[:, None], "left"
            )
            new_highs = self._positions(
                centres[active] + self._reach * radii[:, None], "right"
            )
            starts = np.hstack([new_lows, highs]).tolist()
            ends = np.hstack([lows, new_highs]).tolist()
            for i, new_ranges in zip(active, map(zip, starts, ends), strict=True):
                states[i].collide(
                    np.concatenate(
                        [self._places[start:end] for start, end in new_ranges]
                    )
                )
            new_radii = np.array(
                [states[i].next_radius(radius) for i, radius in zip(active, radii)]
            )
            expanded = new_radii > radii
            active, radii, lows, highs = (
                active[expanded],
                new_radii[expanded],
                new_lows[expanded],
                new_highs[expanded],
            )
        return states

    def _positions(self, edges: np.ndarray, side: str) -> np.ndarray:
        """Return the indices of the window edges (one row per query) in the flattened sorted arrays."""
        indices = [
            np.searchsorted(values, edge, side)
            for values, edge in zip(self._values, edges.T, strict=True)
        ]
        return np.column_stack(indices) + np.arange(len(indices)) * len(self._shard.ids)
