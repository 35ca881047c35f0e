"""Deterministic fixed-size sampling that is independent of partitioning.

Rows are ordered by a seeded hash of their key and the first N are selected. Every row is equally
likely to be sampled, and a retried task selects the same rows as the original attempt.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, least, lit, xxhash64

from tillwatch.operators.ranking import top_n_per_group


def _hash_sort_keys(key: str, seed: str) -> list[Column]:
    return [xxhash64(lit(seed), key), col(key)]


def sample_rows(df: DataFrame, key: str, size: int, seed: str) -> DataFrame:
    """Sample `size` rows, or all if there are fewer. Each task keeps its top `size` rows, avoiding a full sort."""
    return df.orderBy(*_hash_sort_keys(key, seed)).limit(size)


def sample_stratified(
    df: DataFrame, key: str, stratum_col: str, size: int, seed: str
) -> DataFrame:
    """Sample up to `size` rows per value of `stratum_col`, including null.

    Adds `stratum_size` and `sample_weight`, the number of input rows that each sampled row represents.
    """
    stratum_sizes = df.groupBy(col(stratum_col).alias("_stratum")).agg(
        count("*").alias("stratum_size")
    )
    sampled = top_n_per_group(
        df, [stratum_col], _hash_sort_keys(key, seed), size, "_position"
    )
    return sampled.join(
        stratum_sizes, col(stratum_col).eqNullSafe(col("_stratum"))
    ).select(
        *df.columns,
        "stratum_size",
        (col("stratum_size") / least("stratum_size", lit(size))).alias("sample_weight"),
    )
