"""Ranking and top-N selection within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log1p, signum

from tillwatch.operators.joins import salted_join
from tillwatch.operators.sequences import add_cumulative_aggregates

# Adjacent buckets differ by about 0.1% in value, so 38-digit numbers need fewer than 90,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1024


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `row_number_col`.

    Spark applies the limit within each input partition before the shuffle, so even a very large group
    shuffles at most `n` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(row_number_col, row_number).filter(col(row_number_col) <= n)


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`, ranking each group by `value_col` descending, nulls last. Ties share a rank and leave gaps.

    A plain window would sort each group in one task. Instead, rows are counted per distinct value and the
    values are split into narrow log-scale buckets that are sorted independently. Group columns must not
    be null, and `df` is read more than once.
    """
    numeric_value = coalesce(col(value_col).cast("double"), lit(float("-inf")))
    bucketed = df.withColumns(
        {
            "_band": floor(
                -signum(numeric_value)
                * log1p(F.abs(numeric_value))
                * _BUCKETS_PER_LOG_UNIT
            ),
            "_negated": -coalesce(value_col, lit(0)),
        }
    )
    order_by = ["_band", "_negated"]
    rank_keys = [*group_cols, *order_by]
    value_counts = bucketed.groupBy(*rank_keys).count()
    cumulative_counts = add_cumulative_aggregates(
        value_counts,
        group_cols,
        col("_band"),
        order_by,
        sum_before={"_above": col("count")},
    )
    ranks = cumulative_counts.select(
        *rank_keys, (col("_above") + 1).cast("int").alias(rank_col)
    )
    return salted_join(bucketed, ranks, rank_keys).select(*df.columns, rank_col)
