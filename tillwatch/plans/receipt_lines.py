"""Receipt line transformations: net amounts, inclusion filters, and customer and brand enrichment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillwatch.functions.columns import all_not_null, is_true
from tillwatch.functions.dates import prior_window, trailing_window
from tillwatch.operators.joins import fits_broadcast, salted_join
from tillwatch.plans.brand_sales import (
    PRODUCT_KEY,
    filter_branded_products,
    filter_to_brands,
)
from tillwatch.settings import Settings

SOLD_AT = "transaction_date_local"
KNOWN_GENDERS = ("M", "F")


def net_amount() -> Column:
    """Return base price minus discount. If either is null, the result is null and is ignored by sums."""
    return col("base_price") - col("discount")


def is_included_in_insights() -> Column:
    """Check whether a line counts towards market metrics; null if `exclude_from_insights` is null."""
    return col("exclude_from_insights") != 1


def is_delivery() -> Column:
    """Check whether a line is a delivery sale; false if the flag is null."""
    return is_true(col("is_delivery") == 1)


def get_customer_demographics(customers: DataFrame) -> DataFrame:
    """Return each customer with `has_demographics`: whether both gender and date of birth are known."""
    has_demographics = is_true(col("gender").isin(*KNOWN_GENDERS)) & all_not_null("dob")
    return customers.select("customer_key", has_demographics.alias("has_demographics"))


def with_demographics(
    lines: DataFrame,
    customers: DataFrame,
    group_by: Sequence[str],
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Add `has_demographics` to lines that will be grouped on `group_by`; false for anonymous and unknown customers.

    If the customer lookup is too large to broadcast, any `measures` are pre-aggregated per group and customer to
    shrink the join input, so they must support re-aggregation. Anonymous rows are salted on `group_by` to avoid skew.
    """
    demographics = get_customer_demographics(customers).filter("has_demographics")
    if measures and not fits_broadcast(demographics):
        lines = lines.groupBy(*group_by, "customer_key").agg(*measures)
    joined = salted_join(
        lines, demographics, "customer_key", "left", spread_by=group_by
    )
    return joined.withColumn("has_demographics", is_true("has_demographics"))


def get_branded_lines(
    lines: DataFrame, dim_product: DataFrame, settings: Settings
) -> DataFrame:
    """Return the lines that are valid for measuring brand distribution, with their `category` and `brand`."""
    valid_lines = lines.filter(
        is_included_in_insights() & all_not_null("state", "store_id", SOLD_AT)
    )
    return salted_join(
        valid_lines, filter_branded_products(dim_product, settings), PRODUCT_KEY
    )


def filter_lines_to_brands(
    lines: DataFrame, dim_product: DataFrame, brands: DataFrame
) -> DataFrame:
    """Return lines like `get_branded_lines`, restricted to the given markets and brands."""
    return filter_to_brands(
        lines.filter(is_included_in_insights() & all_not_null("store_id")),
        dim_product,
        brands,
    )


def aggregate_store_periods(
    lines: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Aggregate each period's presence flag (`in_prior`, `in_current`) and net sales per store and `keys`."""
    window_args = (SOLD_AT, settings.run_date, settings.period_days)
    in_prior = prior_window(*window_args)
    in_current = trailing_window(*window_args)
    return (
        lines.filter(col(SOLD_AT) >= settings.prior_start)
        .groupBy(*keys, "store_id")
        .agg(
            F.max(in_prior).alias("in_prior"),
            F.max(in_current).alias("in_current"),
            F.sum(when(in_prior, net_amount())).alias("prior_sales"),
            F.sum(when(in_current, net_amount())).alias("current_sales"),
        )
    )
