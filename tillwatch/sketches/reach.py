"""Approximate distinct receipts, stores and customers with HyperLogLog sketches, mergeable across days and weeks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from tillwatch.functions.columns import all_not_null, sums
from tillwatch.functions.dates import day_of, week_of
from tillwatch.operators.joins import salted_join
from tillwatch.plans.brand_sales import PRODUCT_KEY
from tillwatch.plans.receipt_lines import SOLD_AT, is_included_in_insights
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.files import Location
from tillwatch.sources.parquet_tables import store_table
from tillwatch.sources.tables import Source, open_tables
from tillwatch.sources.workspace import resolve_output_folder

# 2**14 registers: a standard error of 0.8% in at most 16 kB, and nearly exact at low cardinality.
_HLL_PRECISION = 14


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, _HLL_PRECISION)


def approx_state_traffic(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct receipts and customers per state and sale date over a trailing window (default 30 days)."""
    lines = open_tables(spark, source)["product_sales"].filter(
        all_not_null("state", SOLD_AT)
    )
    daily_sketches = lines.groupBy("state", day_of(SOLD_AT).alias("sale_date")).agg(
        count("*").alias("lines"),
        _hll_sketch("receipt_id").alias("receipts"),
        _hll_sketch("customer_key").alias("customers"),
    )
    window = (
        Window.partitionBy("state")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(1 - settings.store_window_days, 0)
    )
    return daily_sketches.select(
        "state",
        "sale_date",
        F.sum("lines").over(window).alias("line_count"),
        hll_sketch_estimate(hll_union_agg("receipts").over(window)).alias("receipts"),
        hll_sketch_estimate(hll_union_agg("customers").over(window)).alias(
            "customer_count"
        ),
    )


def build_weekly_reach_summaries(
    lines: DataFrame, dim_product: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the exact `line_count` and the `stores` and `customers` sketches per state, brand and week."""
    valid_lines = lines.filter(
        is_included_in_insights() & all_not_null("state", SOLD_AT)
    )
    return (
        salted_join(
            valid_lines,
            dim_product.filter(col("brand") != settings.house_brand),
            PRODUCT_KEY,
        )
        .groupBy("state", "brand", week_of(SOLD_AT).alias("week_start"))
        .agg(
            count("*").alias("line_count"),
            _hll_sketch("store_id").alias("stores"),
            _hll_sketch("customer_key").alias("customers"),
        )
    )


def merge_weekly_summaries(summaries: DataFrame) -> DataFrame:
    """Merge any subset of weekly summaries into one row per state and brand."""
    return summaries.groupBy("state", "brand").agg(
        *sums("line_count"),
        hll_union_agg("stores").alias("stores"),
        hll_union_agg("customers").alias("customers")
    )


def approx_brand_reach(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate distinct stores and customers per brand and state, both weekly and across all weeks.

    The weekly summaries are persisted, and the all-weeks rows (null `week_start`) are rolled up from them alone.
    """
    tables = open_tables(spark, source)
    summaries = build_weekly_reach_summaries(
        tables["product_sales"], tables["dim_product"], settings
    )
    stored = store_table(
        summaries, resolve_output_folder(spark, output_dir, "brand_reach_summaries")
    )
    return stored.unionByName(
        merge_weekly_summaries(stored), allowMissingColumns=True
    ).select(
        "state",
        "brand",
        "week_start",
        "line_count",
        hll_sketch_estimate("stores").alias("store_count"),
        hll_sketch_estimate("customers").alias("customer_count"),
    )
