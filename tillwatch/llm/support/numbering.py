"""Distributed row numbering for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillwatch.operators.joins import salted_join
from tillwatch.sources.workspace import scratch, written


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row number per group as `output_col`. Nulls form one group, and ties are broken arbitrarily.

    Range partitioning spreads a large group, even one of identical rows, across many partitions. The window only
    processes one count per group and partition. `df` is evaluated once.
    """
    with scratch(df.sparkSession) as materialize:
        sort_keys = [group_col, *order_by, "_serial"]
        with_ids = materialize(df.withColumn("_serial", monotonically_increasing_id()))
        sorted_df = with_ids.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        position_cols = {
            "_serial": monotonically_increasing_id(),
            "_task": spark_partition_id(),
        }
        sorted_df = written(sorted_df.withColumns(position_cols))
    partition_stats = sorted_df.groupBy(group_col, "_task").agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(group_col).orderBy("_task")
    ) - col("_size")
    join_key = struct(group_col, "_task").alias("_run")
    offsets = written(
        partition_stats.select(
            join_key, (preceding_count - col("_first")).alias("_shift")
        )
    )
    with_offsets = salted_join(sorted_df.withColumn("_run", join_key), offsets, "_run")
    return with_offsets.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )
