"""Weekly brand sales forecast using the median of recent weeks, which is robust to a single spike.

The lookback window, up to the full history, is chosen by backtesting on the latest complete weeks. It is chosen
per category, and separately for inactive brands, which may have left the market. All arithmetic uses exact
decimals, so the forecast is deterministic.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    datediff,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    min_by,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from tillwatch.functions.amounts import to_money_or_zero
from tillwatch.functions.columns import sums
from tillwatch.operators.joins import salted_join
from tillwatch.plans.brand_sales import (
    MARKET_BRAND_KEYS,
    filter_valid_sales,
    aggregate_by_brand,
)
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.tables import Source, open_tables
from tillwatch.sources.workspace import checkpoint

# Sentinel for an unbounded lookback: more periods than there are days in the supported date range.
FULL_HISTORY_WEEKS = 10**7
LOOKBACK_CANDIDATES = (1, 3, 5, 9, 13, 26, FULL_HISTORY_WEEKS)
BACKTEST_WEEKS = 6
INACTIVE_WEEKS = 2


def build_weekly_histories(
    daily_sales: DataFrame, dim_product: DataFrame, settings: Settings
) -> DataFrame:
    """Return current-period `actual_sales` and a `history` array for each market and brand with earlier sales.

    The history runs newest first, from the prior period to the brand's first. Periods without sales are 0.
    """
    periods_back = floor(
        datediff(lit(settings.days_ago(1)), "sold_on") / settings.period_days
    )
    past_sales = filter_valid_sales(daily_sales).filter(
        col("sold_on") < settings.run_date
    )
    sales_with_offset = past_sales.withColumn("back", periods_back)
    sales_by_period = map_from_entries(collect_list(struct("back", "sales")))
    offsets = sequence(lit(1), "oldest")
    return (
        aggregate_by_brand(
            sales_with_offset, dim_product, settings, sums("sales"), by=["back"]
        )
        .groupBy(*MARKET_BRAND_KEYS)
        .agg(sales_by_period.alias("sales"), F.max("back").alias("oldest"))
        .filter(col("oldest") > 0)
        .select(
            *MARKET_BRAND_KEYS,
            to_money_or_zero(col("sales")[0]).alias("actual_sales"),
            transform(
                offsets, lambda offset: to_money_or_zero(col("sales")[offset])
            ).alias("history"),
        )
    )


def _median_forecast(holdout_weeks: Column, lookback: Column) -> Column:
    """Return the median of the `lookback` periods before the latest `holdout_weeks`, floored at zero."""
    sorted_sales = sort_array(F.slice("history", holdout_weeks + 1, lookback))
    count = least(size("history") - holdout_weeks, lookback)
    return greatest(
        (sorted_sales[shiftright(count - 1, 1)] + sorted_sales[shiftright(count, 1)])
        / 2,
        lit(0),
    )


def _is_inactive(holdout_weeks: Column) -> Column:
    """Return whether the brand had no sales in the `INACTIVE_WEEKS` before the latest `holdout_weeks`."""
    return array_max(F.slice("history", holdout_weeks + 1, INACTIVE_WEEKS)) <= 0


def select_best_lookbacks(histories: DataFrame) -> DataFrame:
    """Select the `look_back` with the lowest absolute backtest error per category and inactivity flag (`quiet`).

    Ties are broken in favour of the longest lookback.
    """
    error = F.abs(
        _median_forecast(col("hidden"), col("look_back"))
        - element_at("history", col("hidden"))
    )
    return (
        histories.withColumn("hidden", explode(sequence(lit(1), lit(BACKTEST_WEEKS))))
        .filter(size("history") > col("hidden"))
        .withColumn("look_back", explode(lit(list(LOOKBACK_CANDIDATES))))
        .groupBy("category", _is_inactive(col("hidden")).alias("quiet"), "look_back")
        .agg(F.sum(error).alias("error"))
        .groupBy("category", "quiet")
        .agg(min_by("look_back", struct("error", -col("look_back"))).alias("look_back"))
    )


def brand_sales_forecast(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each brand's past-week sales from earlier weeks, as a more stable baseline than the prior week."""
    tables = open_tables(spark, source)
    histories = checkpoint(
        build_weekly_histories(
            tables["fact_daily_product_sales"], tables["dim_product"], settings
        )
    )
    lookback = coalesce("look_back", lit(FULL_HISTORY_WEEKS))
    brands = histories.withColumn("quiet", _is_inactive(lit(0)))
    return salted_join(
        brands, select_best_lookbacks(histories), ["category", "quiet"], "left"
    ).select(
        *MARKET_BRAND_KEYS,
        _median_forecast(lit(0), lookback).cast("double").alias("forecast_sales"),
        "actual_sales",
        col("history")[0].alias("prior_sales"),
    )
