"""Detect new keys by their first-seen time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.functions.columns import all_not_null


def find_new_keys_since(
    df: DataFrame, keys: Sequence[str], time_col: str, since: date, first_seen_col: str
) -> DataFrame:
    """Return non-null keys first seen on or after `since`, with their earliest `time_col` as `first_seen_col`."""
    first_seen = (
        df.filter(all_not_null(*keys, time_col))
        .groupBy(*keys)
        .agg(F.min(time_col).alias(first_seen_col))
    )
    return first_seen.filter(col(first_seen_col) >= since)
