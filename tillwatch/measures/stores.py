"""Metrics used by the store follow-up and the new-store alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillwatch.functions.amounts import to_money
from tillwatch.functions.columns import all_not_null, max_aggs
from tillwatch.functions.dates import (
    closed_window,
    day_of,
    prior_window,
    trailing_window,
)
from tillwatch.plans.new_stores import (
    compute_chain_sizes,
    demographic_share_with_placeholder,
    receipt_share,
)
from tillwatch.plans.receipt_lines import (
    SOLD_AT,
    is_delivery,
    net_amount,
    with_demographics,
)
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.tables import Source, Tables, open_tables


def _line_measures() -> list[Column]:
    return [
        count("*").alias("line_count"),
        to_money(F.sum(net_amount())).alias("net_sales"),
    ]


def _aggregate_daily_state_sales(lines: DataFrame, in_window: Column) -> DataFrame:
    lines = lines.filter(in_window & all_not_null("state"))
    return lines.groupBy("state", day_of(SOLD_AT).alias("sale_date")).agg(
        *_line_measures()
    )


def _get_lines_with_store_id(tables: Tables) -> DataFrame:
    return tables["product_sales"].filter(all_not_null("store_id"))


def current_period_daily_sales(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily line counts and net sales per state for the current period, including the morning of the run."""
    lines = open_tables(spark, source).lines_dated(settings.current_start)
    return _aggregate_daily_state_sales(
        lines, trailing_window(SOLD_AT, settings.run_date, settings.period_days)
    )


def prior_period_daily_sales(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily line counts and net sales per state for the prior period."""
    lines = open_tables(spark, source).lines_dated(settings.prior_start)
    return _aggregate_daily_state_sales(
        lines, prior_window(SOLD_AT, settings.run_date, settings.period_days)
    )


def store_window_days(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily line counts and net sales per state for the new-store window, up to 00:00 on its last day."""
    lines = open_tables(spark, source).lines_dated(
        settings.days_ago(settings.store_window_days)
    )
    return _aggregate_daily_state_sales(
        lines, closed_window(SOLD_AT, settings.run_date, settings.store_window_days)
    )


def net_sales_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Return the all-time line count and net sales per store."""
    return (
        _get_lines_with_store_id(open_tables(spark, source))
        .groupBy("store_id")
        .agg(*_line_measures())
    )


def chain_size(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct active stores per company."""
    return compute_chain_sizes(open_tables(spark, source)["stores"])


def active_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of days with sales and the first and last sale dates per store."""
    sale_date = day_of(SOLD_AT)
    return (
        _get_lines_with_store_id(open_tables(spark, source))
        .groupBy("store_id")
        .agg(
            count_distinct(sale_date).alias("active_days"),
            F.min(sale_date).alias("first_day"),
            F.max(sale_date).alias("last_day"),
        )
    )


def delivery_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraction of each store's receipts with at least one delivery line."""
    return (
        _get_lines_with_store_id(open_tables(spark, source))
        .groupBy("store_id", "receipt_id")
        .agg(F.max(is_delivery()).alias("has_delivery"))
        .groupBy("store_id")
        .agg(
            count("receipt_id").alias("receipts"),
            receipt_share("has_delivery").alias("delivery_share"),
        )
    )


def demographic_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraction of each store's receipts with known demographics, with and without the placeholder receipt.

    The difference shows the effect of `Settings.count_stand_in_receipt`, which matters for small stores.
    """
    tables = open_tables(spark, source)
    receipt_keys = ("store_id", "receipt_id")
    return (
        with_demographics(
            _get_lines_with_store_id(tables),
            tables["customers"],
            receipt_keys,
            [count("*")],
        )
        .groupBy(*receipt_keys)
        .agg(
            *max_aggs("has_demographics"),
            F.max(~col("has_demographics")).alias("lacks_demographics")
        )
        .groupBy("store_id")
        .agg(
            count("receipt_id").alias("receipts"),
            receipt_share("has_demographics").alias("demographic_share"),
            demographic_share_with_placeholder().alias("share_with_stand_in"),
        )
    )
