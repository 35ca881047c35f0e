"""Data quality checks on the daily sales fact table that feeds the brand alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    get,
    lit,
    size,
    sort_array,
    weekday,
    when,
)

from tillwatch.functions.amounts import (
    to_money,
    to_money_or_zero,
    safe_divide,
    share_of_total,
)
from tillwatch.functions.columns import all_not_null, max_aggs, sums
from tillwatch.functions.dates import at_hour, day_of, week_of
from tillwatch.operators.joins import aggregate_with_lookup, salted_join
from tillwatch.operators.sequences import fill_missing_days
from tillwatch.plans.brand_sales import (
    MARKET_KEYS,
    MARKET_BRAND_KEYS,
    PRODUCT_KEY,
    filter_valid_sales,
    aggregate_by_brand,
)
from tillwatch.plans.receipt_lines import SOLD_AT, is_included_in_insights, net_amount
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.tables import Source, open_tables

_BASELINE_WEEKS = 8
_OUTLIER_FACTOR = 2


def late_sales_restatement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare reported and final weekly sales and share for brands with rows loaded after that week's run."""
    tables = open_tables(spark, source)
    is_late = col("loaded_at") > at_hour(
        date_add(week_of("sold_on"), 7), settings.run_hour
    )
    sales_df = filter_valid_sales(tables["fact_daily_product_sales"]).withColumns(
        {
            "week_start": week_of("sold_on"),
            "late_rows": is_late.cast("long"),
            "on_time": when(~is_late, col("sales")),
        }
    )
    market_week_keys = ("week_start", *MARKET_KEYS)
    return (
        aggregate_by_brand(
            sales_df,
            tables["dim_product"],
            settings,
            sums("late_rows", "on_time", "sales"),
            by=["week_start"],
        )
        .select(
            "week_start",
            *MARKET_BRAND_KEYS,
            "late_rows",
            to_money_or_zero("on_time").alias("reported_sales"),
            to_money_or_zero("sales").alias("final_sales"),
        )
        .withColumns(
            {
                "reported_share": share_of_total("reported_sales", *market_week_keys),
                "final_share": share_of_total("final_sales", *market_week_keys),
            }
        )
        .filter(col("late_rows") > 0)
    )


def daily_sales_outliers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find days when a state's category sales at least doubled or halved, distorting the weekly shares.

    The baseline is the median of the same weekday over the previous eight weeks. Missing days
    count as 0, and the run date is excluded because its data is incomplete.
    """
    tables = open_tables(spark, source)
    complete_days_df = filter_valid_sales(tables["fact_daily_product_sales"]).filter(
        col("sold_on") < settings.run_date
    )
    daily_sales_df = (
        salted_join(
            complete_days_df,
            tables["dim_product"].filter(all_not_null("category")),
            PRODUCT_KEY,
        )
        .groupBy(*MARKET_KEYS, col("sold_on").alias("sale_date"))
        .agg(*sums("sales"))
    )
    weekday_window = Window.partitionBy(*MARKET_KEYS, weekday("sale_date")).orderBy(
        "sale_date"
    )
    baseline_sales = sort_array(
        collect_list("day_sales").over(weekday_window.rowsBetween(-_BASELINE_WEEKS, -1))
    )
    # Double both sides of the comparison to keep the decimal arithmetic exact.
    twice_median = get("earlier", _BASELINE_WEEKS // 2 - 1) + get(
        "earlier", _BASELINE_WEEKS // 2
    )
    twice_sales = col("day_sales") * 2
    is_outlier = (twice_sales >= twice_median * _OUTLIER_FACTOR) | (
        twice_sales * _OUTLIER_FACTOR <= twice_median
    )
    return (
        fill_missing_days(
            daily_sales_df, MARKET_KEYS, "sale_date", through=settings.days_ago(1)
        )
        .withColumn("day_sales", to_money_or_zero("sales"))
        .withColumn("earlier", baseline_sales)
        .filter((size("earlier") == _BASELINE_WEEKS) & (twice_median > 0) & is_outlier)
        .select(
            *MARKET_KEYS,
            "sale_date",
            "day_sales",
            safe_divide(twice_median, lit(2)).alias("baseline"),
        )
        .withColumn("sales_ratio", safe_divide("day_sales", "baseline"))
    )


def fact_receipt_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the daily sales fact table with the receipt lines by state, category and day.

    `coverage` is the ratio of receipt sales to market sales. Unknown products are grouped under a null
    category.
    """
    tables = open_tables(spark, source)
    market_df = filter_valid_sales(tables["fact_daily_product_sales"]).select(
        "state",
        PRODUCT_KEY,
        col("sold_on").alias("sale_date"),
        col("sales").alias("market_sales"),
        lit(True).alias("in_market"),
    )
    lines_df = tables["product_sales"].filter(
        is_included_in_insights() & all_not_null("state", SOLD_AT)
    )
    receipts_df = lines_df.select(
        "state",
        PRODUCT_KEY,
        day_of(SOLD_AT).alias("sale_date"),
        net_amount().alias("receipt_sales"),
        lit(True).alias("in_receipts"),
    )
    totals_df = aggregate_with_lookup(
        market_df.unionByName(receipts_df, allowMissingColumns=True),
        tables["dim_product"].drop("brand"),
        PRODUCT_KEY,
        by=["state", "sale_date"],
        measures=[
            *sums("market_sales", "receipt_sales"),
            *max_aggs("in_market", "in_receipts"),
        ],
        how="left",
    )
    status = (
        when(col("in_market") & col("in_receipts"), "both")
        .when(col("in_market"), "market_only")
        .otherwise("receipts_only")
    )
    return totals_df.select(
        *MARKET_KEYS,
        "sale_date",
        status.alias("status"),
        to_money("market_sales").alias("market_sales"),
        to_money("receipt_sales").alias("receipt_sales"),
        safe_divide("receipt_sales", "market_sales").alias("coverage"),
    )
