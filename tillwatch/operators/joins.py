"""Joins that handle skewed keys and lookup tables too large to fit in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillwatch.sources.workspace import checkpoint

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 24


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner or left equi-join that distributes hot or null keys across tasks.

    Adaptive query execution (AQE) splits skewed join partitions, but silently skips two common cases: when
    one side is already partitioned by the join key, as after an aggregation, and when the next operator reuses
    the join's partitioning. Both would leave a hot key in a single task. Joining on a one-to-one transform of the
    key gives the join a partitioning that no adjacent operator shares, so any partition above the session's
    skew thresholds is split. Spark can still broadcast a side that is small enough.

    Null keys never match, so a left join on a single bigint key salts them directly instead of relying on AQE.
    The salt is a hash of the `spread_by` columns or, if none are given, of the input partition id.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dtypes = dict(rows.dtypes)
    derived_keys = {f"_{key}": _image(key, dtypes[key]) for key in keys}
    if how == "left" and [dtypes[key] for key in keys] == ["bigint"]:
        (key,), (derived_key,) = keys, derived_keys.values()
        salted = rows.withColumn(
            "_dealt",
            coalesce(derived_key, xxhash64(*spread_by or [spark_partition_id()])),
        )
        condition = (col("_dealt") == col("_image")) & col(key).isNotNull()
        return salted.join(
            lookup.withColumn("_image", derived_key).drop(key), condition, how
        ).drop("_dealt", "_image")
    return (
        rows.withColumns(derived_keys)
        .join(lookup.withColumns(derived_keys).drop(*keys), list(derived_keys), how)
        .drop(*derived_keys)
    )


def _image(key: str, kind: str) -> Column:
    # Keep integer keys as integers so Spark can use its much faster long-keyed hash table.
    return (
        bitwise_not(key)
        if kind in ("int", "bigint")
        else when(col(key).isNotNull(), col(key))
    )


def aggregate_with_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    by: Sequence[str],
    measures: Sequence[Column],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `lookup` on `key`, then aggregate by the `by` columns and all non-key lookup columns.

    A small lookup is broadcast, so only the final groups are shuffled. Otherwise rows are pre-aggregated
    before the join, which then shuffles one row per key and group regardless of skew. `measures` must
    therefore be able to re-aggregate their own output, as `sums` and `min_aggs` can.
    """
    lookup_cols = [column for column in lookup.columns if column != key]
    if fits_broadcast(lookup):
        joined = rows.join(broadcast(lookup), key, how)
    else:
        joined = salted_join(rows.groupBy(*by, key).agg(*measures), lookup, key, how)
    return joined.groupBy(*by, *lookup_cols).agg(*measures)


def flag_matching_keys(
    rows: DataFrame, lookup: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column `name` indicating whether each row's key exists in `lookup`. False for null keys.

    `lookup` may contain duplicates. If it is too large to broadcast, an anti join on the key column alone finds
    the unmatched keys first. These are usually few enough to broadcast, which avoids shuffling the wide rows.
    """
    lookup = lookup.select(key).distinct()
    if fits_broadcast(lookup):
        return rows.join(
            broadcast(lookup.withColumn(name, lit(True))), key, "left"
        ).fillna(False, [name])
    unmatched_keys = (
        rows.select(key)
        .distinct()
        .join(lookup, key, "left_anti")
        .withColumn(name, lit(False))
    )
    flagged = salted_join(rows, broadcast_if_small(unmatched_keys), key, "left")
    return flagged.withColumn(name, coalesce(name, col(key).isNotNull()))


def prefilter_lookup(lookup: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large lookup with a broadcast semi join to avoid shuffling rows that will not match.

    `keys` holds only the join key column. If it has too many distinct values to broadcast, or the
    lookup is already small, the lookup is returned unchanged.
    """
    if fits_broadcast(lookup):
        return lookup
    keys = checkpoint(keys.distinct())
    return (
        lookup.join(broadcast(keys), keys.columns, "left_semi")
        if _fits_broadcast_limit(keys)
        else lookup
    )


def selective_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join a small but expensive DataFrame, computing it once and prefiltering a large lookup by its keys."""
    if not fits_broadcast(lookup):
        rows = checkpoint(rows)
        lookup = prefilter_lookup(lookup, rows.select(key))
    return salted_join(rows, lookup, key)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, which is derived from input file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `estimate_size_bytes` is within the session's auto-broadcast threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its measured size is within the limit.

    Spark cannot predict the output size of a selective filter, and would shuffle the large side of the
    join before finding out. Above the limit, the DataFrame gets no hint and falls back to a shuffle join.
    """
    return broadcast_stored_if_small(checkpoint(rows))


def broadcast_stored_if_small(rows: DataFrame) -> DataFrame:
    """Like `broadcast_if_small` but without the checkpoint, for stored tables that are cheap to read twice."""
    return broadcast(rows) if _fits_broadcast_limit(rows) else rows


def _fits_broadcast_limit(rows: DataFrame) -> bool:
    row_bytes = sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    base_bytes = lit(_BYTES_PER_FIELD).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return base_bytes + zeroifnull(octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        return zeroifnull(
            aggregate(
                value,
                base_bytes,
                lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
            )
        )
    return base_bytes
