"""Distributed exhaustive vector search, for when neither the queries nor the vectors fit in a single task."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tillwatch.llm.support.arrays import from_lists
from tillwatch.llm.support.workers import prepare_workers
from tillwatch.operators.ranking import top_n_per_group

BLOCK_VALUES = 2**21
_MIN_SHARD_ROWS = 512


class Vectors(NamedTuple):
    """Vectors stored as matrix rows, sorted by id. Shorter vectors are zero-padded."""

    ids: np.ndarray
    matrix: np.ndarray


# Takes queries and one shard; returns the query ids, vector ids and scores of each query's top matches in that shard.
ShardSearch = Callable[[Vectors, Vectors], tuple[np.ndarray, np.ndarray, np.ndarray]]


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` (as doubles) for rows with a non-null id and only finite components."""
    df = df.select(col("vec_id").cast("long"), col("embedding").cast("array<double>"))
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return df.filter(col("vec_id").isNotNull() & is_finite)


def search_shards(
    queries: DataFrame,
    vectors: DataFrame,
    search_fn: ShardSearch,
    k: int,
    score_order: Column,
    block_values: int,
) -> DataFrame:
    """Search every shard of `vectors` for every block of `queries`, and merge the results into the top `k` per query.

    Shards and blocks are hash-partitioned by id, so duplicate vectors are spread out, and each holds about
    `block_values` components. Neither side is broadcast. Scores have the same data type as the components.
    """
    spark = vectors.sparkSession
    union_df = queries.withColumn("is_query", lit(True)).union(
        vectors.withColumn("is_query", lit(False))
    )
    num_queries, num_rows, dim = union_df.agg(
        count_if("is_query"), F.count("*"), F.max(size("embedding"))
    ).first()
    dim = dim or 1
    num_blocks = max(1, math.ceil(num_queries * dim / block_values))
    min_shards = min(
        spark.sparkContext.defaultParallelism // num_blocks,
        (num_rows - num_queries) // _MIN_SHARD_ROWS,
    )
    num_shards = max(
        1, math.ceil((num_rows - num_queries) * dim / block_values), min_shards
    )

    block, shard = (
        pmod(xxhash64("vec_id"), lit(count)) for count in (num_blocks, num_shards)
    )
    cell_ids = when(
        col("is_query"), sequence(block * num_shards, (block + 1) * num_shards - 1)
    ).otherwise(sequence(shard, lit(num_blocks * num_shards - 1), lit(num_shards)))

    def search_cell(cell: pa.Table) -> pa.Table:
        is_query = cell["is_query"].to_numpy()
        sides = [_as_matrix(cell.filter(mask), dim) for mask in (is_query, ~is_query)]
        empty_result = sides[0].ids[:0], sides[0].ids[:0], sides[0].matrix[:0, 0]
        matches = (
            search_fn(*sides) if all(len(side.ids) for side in sides) else empty_result
        )
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    prepare_workers(spark)
    num_tasks = min(num_blocks * num_shards, 64 * spark.sparkContext.defaultParallelism)
    cells_df = union_df.withColumn("cell", explode(cell_ids)).withColumn(
        "task", (col("cell") % num_tasks).cast("int")
    )
    score_type = vectors.schema["embedding"].dataType.elementType.simpleString()
    by_cell = cells_df.repartitionById(num_tasks, "task").groupBy("task", "cell")
    matches_df = by_cell.applyInArrow(
        search_cell, f"query_id long, vec_id long, score {score_type}"
    )
    top_k_df = top_n_per_group(
        matches_df, ["query_id"], [score_order, col("vec_id")], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _as_matrix(table: pa.Table, dim: int) -> Vectors:
    """Convert an Arrow table to `Vectors`, keeping the lexicographically smallest vector for a duplicate id."""
    values, bounds = from_lists(table["embedding"].combine_chunks())
    values = values.to_numpy()
    ids = table["vec_id"].to_numpy()
    matrix = np.zeros((len(ids), dim), values.dtype)
    matrix[np.arange(dim) < np.diff(bounds)[:, None]] = values
    unique_ids, indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort(matrix.T[::-1])
        indices = order[np.unique(ids[order], return_index=True)[1]]
    return Vectors(unique_ids, matrix[indices])
