"""Brand distribution across stores, based on receipt lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    when,
)

from tillwatch.functions.amounts import to_money, to_money_or_zero, safe_divide
from tillwatch.functions.columns import is_true, sums
from tillwatch.functions.dates import week_of
from tillwatch.plans.brand_sales import MARKET_KEYS, MARKET_BRAND_KEYS, alerted_brands
from tillwatch.plans.receipt_lines import (
    SOLD_AT,
    get_branded_lines,
    filter_lines_to_brands,
    net_amount,
    aggregate_store_periods,
)
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.tables import Source, open_tables


def lost_brand_stores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the stores that stopped selling an alerted brand, and whether they still report any sales."""
    tables = open_tables(spark, source)
    alerts = alerted_brands(
        tables["fact_daily_product_sales"], tables["dim_product"], settings
    )
    lines = filter_lines_to_brands(
        tables.lines_dated(settings.prior_start), tables["dim_product"], alerts
    )
    reporting_stores = (
        tables.lines_dated(settings.current_start).select("store_id").distinct()
    )
    return (
        aggregate_store_periods(lines, ["state", "brand"], settings)
        .filter(~col("in_current"))
        .join(reporting_stores.withColumn("reporting", lit(True)), "store_id", "left")
        .select(
            "state",
            "brand",
            "store_id",
            to_money("prior_sales").alias("lost_sales"),
            is_true("reporting").alias("store_reporting"),
        )
    )


def brand_sales_bridge(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each brand's weekly change in net sales by gained, lost and retained stores.

    prior_sales + gained_sales - lost_sales + kept_change = current_sales.
    """
    tables = open_tables(spark, source)
    lines = get_branded_lines(
        tables.lines_dated(settings.prior_start), tables["dim_product"], settings
    )
    is_gained = ~col("in_prior")
    is_lost = ~col("in_current")
    is_retained = ~is_gained & ~is_lost
    prior_sales = to_money_or_zero("prior_sales")
    current_sales = to_money_or_zero("current_sales")
    return (
        aggregate_store_periods(lines, MARKET_BRAND_KEYS, settings)
        .groupBy(*MARKET_BRAND_KEYS)
        .agg(
            count_if(is_gained).alias("gained_stores"),
            count_if(is_lost).alias("lost_stores"),
            count_if(is_retained).alias("kept_stores"),
            F.sum(prior_sales).alias("prior_sales"),
            F.sum(current_sales).alias("current_sales"),
            to_money_or_zero(F.sum(when(is_gained, current_sales))).alias(
                "gained_sales"
            ),
            to_money_or_zero(F.sum(when(is_lost, prior_sales))).alias("lost_sales"),
            to_money_or_zero(
                F.sum(when(is_retained, current_sales - prior_sales))
            ).alias("kept_change"),
        )
    )


def brand_store_distribution(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the weekly share of a market's stores that sell each brand, unweighted and sales-weighted."""
    tables = open_tables(spark, source)
    market_week_keys = ("week_start", *MARKET_KEYS)
    market_window = Window.partitionBy(*market_week_keys)
    # Count each store only at the first brand in its array to get market totals without a second pass.
    is_first_brand = col("place") == 0
    return (
        get_branded_lines(tables["product_sales"], tables["dim_product"], settings)
        .groupBy(week_of(SOLD_AT).alias("week_start"), *MARKET_KEYS, "store_id")
        # The array size is bounded by the number of brands in the category, regardless of the store's line count.
        .agg(
            to_money_or_zero(F.sum(net_amount())).alias("store_sales"),
            collect_set("brand").alias("brands"),
        )
        .select(
            *market_week_keys,
            "store_sales",
            posexplode(sort_array("brands")).alias("place", "brand"),
        )
        .groupBy(*market_week_keys, "brand")
        .agg(
            count("*").alias("selling_stores"),
            *sums("store_sales"),
            count_if(is_first_brand).alias("stores_counted"),
            F.sum(when(is_first_brand, col("store_sales"))).alias("sales_counted"),
        )
        .withColumn("category_stores", F.sum("stores_counted").over(market_window))
        .select(
            *market_week_keys,
            "brand",
            "selling_stores",
            "category_stores",
            safe_divide("selling_stores", "category_stores").alias("store_share"),
            safe_divide(
                "store_sales", F.sum("sales_counted").over(market_window)
            ).alias("weighted_share"),
        )
    )
