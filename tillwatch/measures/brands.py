"""The measures behind the brand alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, when

from tillwatch.functions.amounts import to_money, safe_divide, share_of_total
from tillwatch.functions.columns import sums
from tillwatch.plans.brand_sales import (
    MARKET_KEYS,
    MARKET_BRAND_KEYS,
    PRODUCT_KEY,
    brand_rank,
    filter_valid_sales,
    aggregate_by_brand,
    compare_recent_periods,
    get_recent_sales,
    rule_fires,
    aggregate_sale_dates,
)
from tillwatch.plans.receipt_lines import get_branded_lines
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.tables import Source, Tables, open_tables


def _aggregate_all_time_sales(tables: Tables, settings: Settings) -> DataFrame:
    sales_df = filter_valid_sales(tables["fact_daily_product_sales"])
    totals_df = aggregate_by_brand(
        sales_df, tables["dim_product"], settings, sums("sales", "quantity")
    )
    return totals_df.select(
        *MARKET_BRAND_KEYS,
        to_money("sales").alias("total_sales"),
        col("quantity").alias("total_quantity"),
    )


def average_item_prices(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each brand's all-time average item price per market, as a baseline for the item price in an alert."""
    totals_df = _aggregate_all_time_sales(open_tables(spark, source), settings)
    return totals_df.withColumn("aip", safe_divide("total_sales", "total_quantity"))


def all_time_ranks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the brands in each market by all-time sales, to distinguish established leaders from one-week spikes."""
    rank = brand_rank("total_sales", "total_quantity", *MARKET_KEYS)
    return _aggregate_all_time_sales(open_tables(spark, source), settings).withColumn(
        "brand_rank", rank
    )


def all_time_shares(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each brand's all-time market share, as a baseline for its weekly share."""
    totals_df = _aggregate_all_time_sales(open_tables(spark, source), settings).drop(
        "total_quantity"
    )
    return totals_df.withColumn(
        "market_share", share_of_total("total_sales", *MARKET_KEYS)
    )


def brand_sale_dates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first and last sale date for each brand in each market."""
    tables = open_tables(spark, source)
    return aggregate_sale_dates(
        tables["fact_daily_product_sales"], tables["dim_product"], settings
    )


def brand_growth(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare sales and units for brands present in both weeks, since competitor growth alone can lower a share."""
    tables = open_tables(spark, source)
    return (
        compare_recent_periods(
            tables["fact_daily_product_sales"], tables["dim_product"], settings
        )
        .filter(col("in_prior") & col("in_current"))
        .select(
            *MARKET_BRAND_KEYS,
            to_money("prior_sales").alias("prior_sales"),
            to_money("current_sales").alias("current_sales"),
            "prior_quantity",
            "current_quantity",
            safe_divide(
                col("current_sales") - col("prior_sales"), F.abs("prior_sales")
            ).alias("sales_growth"),
        )
    )


def fired_alert_rules(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the rules that triggered each brand alert, with the prior rank and share change they evaluated."""
    tables = open_tables(spark, source)
    fired_rules = array_compact(
        array(*(when(rule_fires(rule), rule.name) for rule in settings.alert_rules))
    )
    return compare_recent_periods(
        tables["fact_daily_product_sales"], tables["dim_product"], settings
    ).select(
        *MARKET_BRAND_KEYS,
        explode(fired_rules).alias("rule"),
        "prior_rank",
        "share_change",
    )


def newly_sold_products(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the products in each state that have sales records in the current week but not in the prior week."""
    recent_df = get_recent_sales(
        open_tables(spark, source)["fact_daily_product_sales"], settings
    )
    current_df, prior_df = (
        recent_df.filter(period).select("state", PRODUCT_KEY)
        for period in ("in_current", "in_prior")
    )
    return current_df.subtract(prior_df)


def brand_stockists(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the stores that have ever sold each brand, to distinguish first-time stockists from those reordering."""
    tables = open_tables(spark, source)
    lines_df = get_branded_lines(
        tables["product_sales"], tables["dim_product"], settings
    )
    return lines_df.select("state", "brand", "store_id").distinct()
