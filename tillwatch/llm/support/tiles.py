"""Tiled pairwise comparison for neighbourhoods of any size. Each tile is a pair of blocks that fits in one task.

Members of a neighbourhood's largest component ("settled" in column names) are already connected, so they are only
compared with the remaining ("loose") members. A tile emits only the links that merge components, so the full list
of pairs is never materialized.

The number of tiles is quadratic in the number of loose members, so oversized neighbourhoods are first reduced in two
lossless steps. Members that provably cannot link are pruned. The rest are then compared with a growing number of the
largest component's blocks, and any member that matches is merged into that component.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tillwatch.llm.support.arrays import from_lists
from tillwatch.llm.support.graph import components, to_star_edges
from tillwatch.llm.support.shingles import (
    intersection_union_sizes,
    pairwise_intersection_sizes,
)
from tillwatch.llm.support.similarity import SimilarityConfig
from tillwatch.llm.support.workers import Batches, map_batches
from tillwatch.operators.joins import salted_join
from tillwatch.sources.workspace import MaterializeFn

# Bounds on block weight, measured in shingles. Within them, blocks are sized to give about two tiles per task.
LIGHTEST_BLOCK, HEAVIEST_BLOCK = 2**15, 2**20
CROWD_WEIGHT = 2**22
_MEMBER_WEIGHT = 512
# Above this many candidate pairs per member, one matrix product over all sets is cheaper than per-pair comparisons.
_PAIRS_PER_MEMBER = 4


class _Member(NamedTuple):
    tile: tuple[int, int, int]
    block: int
    component: int
    sketch: bytes
    buckets: np.ndarray
    shingles: np.ndarray


def links_between_components(
    members: DataFrame,
    units: DataFrame,
    similarity: SimilarityConfig,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return enough (`unit`, `other`) links to merge all components with similar candidates in a neighbourhood.

    `members` has `neighbourhood`, `unit`, `component` and `buckets`; `units` has each unit's `sketch` and `shingles`.
    """
    members = materialize(
        members.join(
            units.select("unit", "sketch", "shingles", size("shingles").alias("size")),
            "unit",
        )
    )
    links, probe_limit = [], 1
    while True:
        layout = materialize(_plan_tile_layout(members))
        is_oversized = (col("loose_weight") > CROWD_WEIGHT) & (
            col("settled_blocks") >= probe_limit
        )
        links.append(
            materialize(_find_links(members, layout.filter(~is_oversized), similarity))
        )
        if layout.filter(is_oversized).isEmpty():
            return reduce(DataFrame.union, links)
        members = materialize(
            _prune_candidates(members, layout.filter(is_oversized), similarity)
        )
        links.append(
            materialize(
                _find_links(
                    members,
                    materialize(_plan_tile_layout(members)),
                    similarity,
                    probe_limit,
                )
            )
        )
        joined = salted_join(
            members,
            components(links[-1], materialize).toDF("component", "joined"),
            "component",
            "left",
        )
        members = materialize(
            joined.withColumn("component", coalesce("joined", "component")).drop(
                "joined"
            )
        )
        probe_limit *= 4


def _plan_tile_layout(members: DataFrame) -> DataFrame:
    """For each multi-component neighbourhood, return the `largest` component and block counts for it and the rest."""
    weights = members.groupBy("neighbourhood", "component").agg(
        F.sum(col("size") + _MEMBER_WEIGHT).alias("weight"),
        F.min("size").alias("least_size"),
    )
    target_blocks = (
        2 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")) ** 0.5
    )
    block_weight = least(
        greatest(F.sum("weight") / target_blocks, lit(LIGHTEST_BLOCK)),
        lit(HEAVIEST_BLOCK),
    )
    loose_weight = F.sum("weight") - F.max("weight")
    layout = weights.groupBy("neighbourhood").agg(
        max_by("component", "weight").alias("largest"),
        ceil(F.max("weight") / block_weight).alias("settled_blocks"),
        ceil(loose_weight / block_weight).alias("loose_blocks"),
        loose_weight.alias("loose_weight"),
        F.min("least_size").alias("least_size"),
    )
    return layout.filter(col("loose_blocks") > 0)


def _prune_candidates(
    members: DataFrame, layout: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the layout's members whose upper bound on Jaccard similarity meets the threshold.

    The bound assumes that a single match contains every shingle the member shares with other components. Oversized
    neighbourhoods are mostly texts with a common passage plus unique content, which this prunes in linear time.
    """
    candidates = salted_join(
        members, layout.select("neighbourhood", "least_size"), "neighbourhood"
    )
    shingles = candidates.dropDuplicates(["unit"]).select(
        "unit", "component", explode("shingles").alias("shingle")
    )
    shared = (
        shingles.groupBy("shingle")
        .agg((F.min("component") != F.max("component")).alias("shared"))
        .filter("shared")
    )
    with_counts = candidates.join(
        salted_join(shingles, shared, "shingle").groupBy("unit").count(), "unit"
    )
    min_union_size = col("size") + greatest(col("least_size") - col("count"), lit(0))
    return with_counts.filter(
        similarity.is_reached(col("count"), min_union_size)
    ).select(members.columns)


def _find_links(
    members: DataFrame,
    layout: DataFrame,
    similarity: SimilarityConfig,
    probe_limit: int | None = None,
) -> DataFrame:
    """Find links in all of the layout's tiles, or only in those involving the first `probe_limit` settled blocks.

    Settled blocks are numbered from 0 upwards, and loose blocks from -1 downwards.
    """
    num_loose = col("loose_blocks")
    num_settled = col("settled_blocks")
    unit_hash = xxhash64("unit")
    in_largest = col("component") == col("largest")
    block = when(in_largest, pmod(unit_hash, num_settled)).otherwise(
        -1 - pmod(unit_hash, num_loose)
    )
    last_probed_block = (
        num_settled if probe_limit is None else least(num_settled, lit(probe_limit))
    ) - 1
    partner_blocks = when(
        col("block") < 0,
        sequence(-num_loose if probe_limit is None else lit(0), last_probed_block),
    )
    partner_blocks = partner_blocks.when(
        col("block") <= last_probed_block, sequence(-num_loose, lit(-1))
    )
    tiled = salted_join(members, layout, "neighbourhood").withColumn("block", block)
    tiled = tiled.withColumn("partner", explode(partner_blocks))
    tiled = tiled.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    tile_key = ["neighbourhood", "low", "high"]
    tiled = (
        tiled.select(*tile_key, *_Member._fields[1:])
        .repartition(*tile_key)
        .sortWithinPartitions(*tile_key)
    )
    return map_batches(
        tiled, partial(_compare_tiles, similarity=similarity), "unit long, other long"
    )


def _compare_tiles(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for _, members in groupby(_iter_members(batches), lambda member: member.tile):
        if (links := _find_tile_links(list(members), similarity)).size:
            yield pa.record_batch(list(to_star_edges(links)), ["unit", "other"])


def _iter_members(batches: Batches) -> Iterator[_Member]:
    for batch in batches:
        tiles = zip(
            *(
                batch[name].to_numpy().tolist()
                for name in ("neighbourhood", "low", "high")
            ),
            strict=True,
        )
        scalar_cols = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in ("block", "component", "sketch")
        )
        list_cols = (from_lists(batch[name]) for name in ("buckets", "shingles"))
        yield from map(
            _Member,
            tiles,
            *scalar_cols,
            *(
                np.split(values.to_numpy(), bounds[1:-1])
                for values, bounds in list_cols
            ),
        )


def _find_tile_links(
    members: list[_Member], similarity: SimilarityConfig
) -> np.ndarray:
    """Return linked components as a 2 x N array, filtering pairs by shared buckets, sketches, then exact similarity."""
    (_, low, high), (_, blocks, component_ids, sketches, buckets, shingles) = members[
        0
    ].tile, zip(*members, strict=True)
    left, right, component_ids = *(
        np.flatnonzero(np.equal(blocks, block)) for block in (low, high)
    ), np.array(component_ids)
    is_cross_component = (
        component_ids[left, None] < component_ids[right]
        if low == high
        else component_ids[left, None] != component_ids[right]
    )
    if not is_cross_component.any():
        return component_ids[:0]
    sketches = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(members), -1)
    candidates = is_cross_component & (
        pairwise_intersection_sizes(buckets, left, right) >= similarity.collisions
    )
    candidates &= similarity.passes_screen(sketches[left, None], sketches[right])
    if np.count_nonzero(candidates) > _PAIRS_PER_MEMBER * len(members):
        sizes = np.array(list(map(len, shingles)))
        intersection_sizes = pairwise_intersection_sizes(shingles, left, right)
        candidates &= similarity.is_reached(
            intersection_sizes, sizes[left, None] + sizes[right] - intersection_sizes
        )
    else:
        for row, column in np.argwhere(candidates).tolist():
            candidates[row, column] = similarity.is_reached(
                *intersection_union_sizes(shingles[left[row]], shingles[right[column]])
            )
    rows, columns = np.nonzero(candidates)
    return np.array([component_ids[left[rows]], component_ids[right[columns]]])
