"""Find the most frequent store-entered brand names using frequent-items sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

from tillwatch.functions.text import normalize_text
from tillwatch.sources.tables import Source, open_tables

# This many counters keeps the estimation error below 0.03% of the total item count.
_NUM_COUNTERS = 10_000
_ERROR_MARGIN = 0.0005
# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_NUM_MERGE_GROUPS = 256


def approx_top_unlinked_brands(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find brand names that appear on at least `min_share` of unlinked menu items, so they can be prioritized.

    There are no false negatives. Names up to 0.1 percentage points below `min_share` may also be returned.
    """
    if min_share <= 2 * _ERROR_MARGIN:
        raise ValueError(
            f"the sketch cannot tell apart shares of {2 * _ERROR_MARGIN} or less"
        )
    threshold = min_share - _ERROR_MARGIN
    unlinked = open_tables(spark, source)["imported_products"].filter(
        col("product_id").isNull()
    )
    brand_names = unlinked.select(normalize_text("brand").alias("text")).filter(
        col("text").isNotNull()
    )
    partial_sketches = brand_names.groupBy(
        spark_partition_id() % _NUM_MERGE_GROUPS
    ).agg(
        count("*").alias("items"),
        expr(f"approx_top_k_accumulate(text, {_NUM_COUNTERS})").alias("sketch"),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_NUM_COUNTERS}), {math.ceil(1 / threshold)})"
    )
    return (
        # Group by a constant: a global aggregate would try to combine sketches on empty input and fail.
        partial_sketches.groupBy(lit("all"))
        .agg(top_k.alias("top"), F.sum("items").alias("total_items"))
        .select(inline("top").alias("brand_text", "estimated_items"), "total_items")
        .filter(col("estimated_items") >= col("total_items") * threshold)
    )
