"""Connected components for similarity graphs, which typically have many tiny components and a few very large ones."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.support.workers import Batches, map_batches
from tillwatch.operators.components import connected_components
from tillwatch.sources.workspace import MaterializeFn

LINKS_PER_TASK = 1_000_000


def components(links: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Label each `unit` with `component`, the smallest id in its connected component.

    `links` is a materialized edge list with columns `unit` and `other`. The smallest id of each component is omitted
    from the result. Each partition first reduces its edges to star graphs. `connected_components` then merges
    components across partitions, in fewer iterations than the raw edges would need.
    """
    num_partitions = max(1, -(-links.count() // LINKS_PER_TASK))
    star_edges = map_batches(
        links.select("unit", "other").repartition(num_partitions),
        _partition_star_edges,
        "unit long, component long",
    )
    merged = (
        star_edges
        if num_partitions == 1
        else connected_components(materialize(star_edges)).toDF("unit", "component")
    )
    return materialize(merged.filter("unit != component"))


def to_star_edges(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of a 2 x N edge array and their roots (the smallest id in each component)."""
    nodes = np.unique(links)
    roots = nodes[_find_component_roots(*np.searchsorted(nodes, links))]
    return nodes[nodes != roots], roots[nodes != roots]


def _partition_star_edges(batches: Batches) -> Batches:
    if links := [np.array([batch["unit"], batch["other"]]) for batch in batches]:
        yield pa.record_batch(
            list(to_star_edges(np.hstack(links))), ["unit", "component"]
        )


def _find_component_roots(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Find each node's root by vectorized union-find with path compression, attaching larger roots to smaller ones."""
    roots = np.arange(max(src.max(), dst.max()) + 1)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
