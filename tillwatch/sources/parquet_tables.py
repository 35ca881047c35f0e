"""Idempotent writes of result tables to Parquet."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillwatch.sources.files import join_path, list_dir
from tillwatch.sources.workspace import checkpoint


def get_partition_values(rows: DataFrame, partition_expr: Column) -> list[str]:
    """Collect the distinct partition values as strings, formatted as in partition folder names."""
    return [
        row[0]
        for row in rows.select(partition_expr.cast("string")).distinct().collect()
    ]


def in_partitions(column: str, partitions: Sequence[str]) -> Column:
    """Build a partition-pruning filter for the given partition values."""
    return col(column).cast("string").isin(*partitions)


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so each small partition is written as one file and large ones are split across tasks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_others: bool = False,
) -> None:
    """Overwrite a table. With `keep_others`, dynamically overwrite only the partitions present in `rows`."""
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.partitionBy(*partition_by).parquet(path)


def store_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table and read it back."""
    write_table(rebalance_for_write(rows, partition_by), path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def overwrite_date_partitions(
    rows: DataFrame, path: str, column: str, dates: Sequence[date]
) -> DataFrame:
    """Overwrite the given date partitions of a table partitioned by `column`, and read them back.

    An existing partition for one of these dates is overwritten with an empty file if it has no incoming rows.
    """
    spark = rows.sparkSession
    existing_partitions = set(list_dir(spark, path)) & {
        f"{column}={day}" for day in dates
    }
    if existing_partitions:
        rows = checkpoint(rows)
        incoming_partitions = {
            f"{column}={day}" for day in get_partition_values(rows, col(column))
        }
        for partition in existing_partitions - incoming_partitions:
            write_table(rows.drop(column).limit(0), join_path(path, partition))
    write_table(rebalance_for_write(rows, [column]), path, [column], keep_others=True)
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .filter(col(column).isin(*dates))
        .select(rows.columns)
    )
