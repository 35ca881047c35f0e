"""Sorted lists of ids per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    flatten,
    shiftright,
    sort_array,
)

_PAGE_BITS = 16


def collect_id_pages(
    df: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Collect a sorted `ids` array per group and `page`, where each page covers a range of 65,536 id values.

    A skewed group can be distributed across as many tasks as it has pages, so this scales to any group size.
    """
    page = shiftright(id_col, _PAGE_BITS).alias("page")
    return df.groupBy(*group_cols, page).agg(
        sort_array(collect_list(id_col)).alias("ids")
    )


def collect_sorted_ids(
    df: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Collect each group's ids into one sorted `ids` array, without deduplication or truncation.

    Ids are collected and sorted per page, then the pages are concatenated in order. The array must fit
    in one Spark row (2 GB). If it might not, use `collect_id_pages` directly.
    """
    pages = sort_array(collect_list("ids"))
    return (
        collect_id_pages(df, group_cols, id_col)
        .groupBy(*group_cols)
        .agg(flatten(pages).alias("ids"))
    )


def format_ids(ids_col: str) -> Column:
    """Format an array of ids as a comma-separated string for reports, e.g. '11, 12, 17'."""
    return array_join(col(ids_col).cast("array<string>"), ", ")
