"""Skew-resistant operators for ordered data: cumulative aggregates, lookahead, sessionization and gap filling.

A window partitioned by key sends all of that key's rows to one task. To handle skew, these operators split each
key's rows into buckets, process each bucket separately, and exchange only one summary row per bucket.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from tillwatch.functions.columns import is_true, max_aggs, min_aggs
from tillwatch.functions.dates import time_bucket
from tillwatch.operators.joins import broadcast_if_small, salted_join

_BUCKETS_PER_LEVEL = 1024


def minute_bucket(time_col: str) -> Column:
    """Return one-minute buckets for `add_cumulative_aggregates`: fine enough to spread bursts, about 500k a year."""
    return time_bucket(time_col, timedelta(minutes=1))


def _preceding_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _following_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    # Reverse the sort to keep this linear; Spark recomputes an unbounded following frame for every row.
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*map(desc, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


class _CumulativeScan(NamedTuple):
    """Aggregation spec for `add_cumulative_aggregates`, with plain window and bucketed implementations."""

    keys: Sequence[str]
    order: Sequence[str]
    sum_before: Mapping[str, Column]
    min_after: Mapping[str, Column]

    def within(self, partition_by: Sequence[str]) -> dict[str, Column]:
        """Return the aggregates as window expressions over the given partition columns."""
        preceding = _preceding_window(partition_by, self.order)
        following = _following_window(partition_by, self.order)
        return {
            **{
                name: zeroifnull(F.sum(value).over(preceding))
                for name, value in self.sum_before.items()
            },
            **{
                name: F.min(value).over(following)
                for name, value in self.min_after.items()
            },
        }

    def across(self, df: DataFrame, bucket: Column, levels: int = 2) -> DataFrame:
        """Add the aggregates by combining a scan within each bucket with a recursive scan over bucket totals."""
        if levels == 0:
            return df.withColumns(self.within(self.keys))
        bucket_col = f"_slice_{levels}"
        bucket_keys = [*self.keys, bucket_col]
        bucketed = df.withColumn(bucket_col, bucket)
        totals = bucketed.groupBy(*bucket_keys).agg(
            *(F.sum(value).alias(name) for name, value in self.sum_before.items()),
            *(F.min(value).alias(name) for name, value in self.min_after.items()),
        )
        totals_scan = _CumulativeScan(
            self.keys,
            [bucket_col],
            {f"_earlier_{name}": col(name) for name in self.sum_before},
            {f"_later_{name}": col(name) for name in self.min_after},
        )
        cross_bucket_totals = totals_scan.across(
            totals, floor(col(bucket_col) / _BUCKETS_PER_LEVEL), levels - 1
        )
        local_aggs = self.within(bucket_keys)
        return bucketed.join(cross_bucket_totals.drop(*local_aggs), bucket_keys).select(
            *df.columns,
            *(
                (local_aggs[name] + col(f"_earlier_{name}")).alias(name)
                for name in self.sum_before
            ),
            *(
                least(local_aggs[name], f"_later_{name}").alias(name)
                for name in self.min_after
            ),
        )


def _find_hot_keys(df: DataFrame, keys: Sequence[str], hot_from: int) -> DataFrame:
    """Estimate which keys have at least `hot_from` rows. Sampling error affects only performance, not results."""
    fraction = min(1.0, 100 / hot_from)
    counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return broadcast_if_small(
        counts.filter(col("count") >= hot_from * fraction).drop("count")
    )


def add_cumulative_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    sum_before: Mapping[str, Column] | None = None,
    min_after: Mapping[str, Column] | None = None,
    hot_from: int = 20_000,
) -> DataFrame:
    """Deduplicate rows, then add sums over preceding rows and minimums over following rows within each key.

    `order_by` must uniquely order a key's distinct rows, and `bucket` must be non-decreasing in that order.
    Keys and buckets must be non-null. Over an empty frame, a sum is 0 and a minimum is null.

    Only hot keys, with roughly `hot_from` rows or more, are bucketed. All other keys need a single shuffle.
    """
    scan = _CumulativeScan(keys, order_by, sum_before or {}, min_after or {})
    hot_keys = _find_hot_keys(df, keys, hot_from)
    unskewed = (
        salted_join(df, hot_keys, keys, "left_anti")
        .repartition(*keys)
        .distinct()
        .withColumns(scan.within(keys))
    )
    if hot_keys.isEmpty():
        return unskewed
    return unskewed.unionByName(
        scan.across(salted_join(df, hot_keys, keys, "left_semi").distinct(), bucket)
    )


def flag_followed_within(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    horizon: timedelta,
    flag_col: str,
) -> DataFrame:
    """Add `flag_col`: whether `events` has a row with the same keys that is strictly later by at most `horizon`.

    With time buckets as wide as the horizon, only two events matter: the last in the row's bucket and the
    first in the next. Each row therefore joins to one summary row instead of every matching event.
    """
    bucket = time_bucket(time_col, horizon)
    summaries = (
        events.select(
            *keys,
            time_col,
            posexplode(array(bucket, bucket - 1)).alias("_ahead", "_slice"),
        )
        .groupBy(*keys, "_slice")
        .agg(
            F.max(when(col("_ahead") == 0, col(time_col))).alias("_last_in_own"),
            F.min(when(col("_ahead") == 1, col(time_col))).alias("_first_in_next"),
        )
    )
    is_followed = (col("_last_in_own") > col(time_col)) | (
        col("_first_in_next") <= col(time_col) + horizon
    )
    joined = salted_join(
        df.withColumn("_slice", bucket), summaries, [*keys, "_slice"], "left"
    )
    return joined.select(*df.columns, is_true(is_followed).alias(flag_col))


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    measures: Sequence[Column],
) -> DataFrame:
    """Group each key's events into sessions, returning `session_start`, `session_end` and `measures` for each.

    Consecutive events at most `gap` apart share a session, so events are pre-aggregated into buckets of that
    width. The number of rows sorted per key is then bounded by the time range rather than the event count.
    `measures` must support re-aggregation of their own output.
    """
    partial_sessions = df.groupBy(
        *keys, time_bucket(time_col, gap).alias("_slice")
    ).agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        *measures,
    )
    return merge_sessions(partial_sessions, keys, gap, measures)


def merge_sessions(
    pieces: DataFrame, keys: Sequence[str], gap: timedelta, measures: Sequence[Column]
) -> DataFrame:
    """Merge sessions with the same key that overlap or are at most `gap` apart."""
    max_prior_end = F.max("session_end").over(
        _preceding_window(keys, ["session_start"])
    )
    is_new_session = ~is_true(col("session_start") <= max_prior_end + gap)
    return (
        pieces.withColumn("_opens", is_new_session.cast("int"))
        .withColumn(
            "_session",
            F.sum("_opens").over(Window.partitionBy(*keys).orderBy("session_start")),
        )
        .groupBy(*keys, "_session")
        .agg(*min_aggs("session_start"), *max_aggs("session_end"), *measures)
        .drop("_session")
    )


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], date_col: str, through: date | None = None
) -> DataFrame:
    """Fill date gaps with null-valued rows in a table that has one row per key and day.

    Each key's range runs from its first date to its last, or to `through` if that is later.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    fill_end = greatest(
        date_col, coalesce(date_sub(next_date, 1), lit(through).cast("date"))
    )
    value_cols = [column for column in df.columns if column not in (*keys, date_col)]
    return (
        df.withColumn("_until", fill_end)
        .withColumn("_day", explode(sequence(date_col, "_until")))
        .select(
            *keys,
            col("_day").alias(date_col),
            *(
                when(col("_day") == col(date_col), col(column)).alias(column)
                for column in value_cols
            ),
        )
    )
