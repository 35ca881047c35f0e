"""Brand sales by market and period, with market shares, ranks and share shift alerts.

A market is one category in one state. Daily sales are aggregated to one row per market and brand
before ranking, so each window partition is bounded by the number of brands.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    lit,
    rank,
    struct,
    try_subtract,
    when,
)

from tillwatch.functions.amounts import (
    compare_ratio,
    multiply_exact,
    to_money,
    safe_divide,
)
from tillwatch.functions.columns import (
    ColumnOrName,
    all_not_null,
    max_aggs,
    min_aggs,
    sums,
)
from tillwatch.functions.dates import prior_window, trailing_window, week_of
from tillwatch.operators.joins import (
    aggregate_with_lookup,
    broadcast_if_small,
    fits_broadcast,
    salted_join,
)
from tillwatch.settings import AlertRule, Settings

PRODUCT_KEY = "insights_product_key"
MARKET_KEYS = ("state", "category")
MARKET_BRAND_KEYS = (*MARKET_KEYS, "brand")


def filter_branded_products(dim_product: DataFrame, settings: Settings) -> DataFrame:
    """Keep products that count towards market share: those with a category and a brand other than the house brand."""
    return dim_product.filter(
        all_not_null("category") & (col("brand") != settings.house_brand)
    )


def filter_to_brands(
    df: DataFrame, dim_product: DataFrame, brands: DataFrame
) -> DataFrame:
    """Filter rows with a state and product key to the given markets and brands, adding `category` and `brand`."""
    brands = brands.select(*MARKET_BRAND_KEYS)
    brands = brands if fits_broadcast(brands) else broadcast_if_small(brands)
    products = salted_join(
        dim_product, brands.drop("state"), ["category", "brand"], "left_semi"
    )
    return salted_join(
        salted_join(df, products, PRODUCT_KEY), brands, MARKET_BRAND_KEYS, "left_semi"
    )


def filter_valid_sales(daily_sales: DataFrame) -> DataFrame:
    """Keep daily sales with a non-null state and sale date."""
    return daily_sales.filter(all_not_null("state", "sold_on"))


def aggregate_by_brand(
    df: DataFrame,
    dim_product: DataFrame,
    settings: Settings,
    measures: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rows with a state and product key by market, brand and any additional `by` columns."""
    return aggregate_with_lookup(
        df,
        filter_branded_products(dim_product, settings),
        PRODUCT_KEY,
        [*by, "state"],
        measures,
    )


def aggregate_weekly_brand_sales(
    daily_sales: DataFrame, dim_product: DataFrame, settings: Settings
) -> DataFrame:
    """Sum `sales` and `quantity` per `week_start`, market and brand."""
    valid_sales = filter_valid_sales(daily_sales).withColumn(
        "week_start", week_of("sold_on")
    )
    return aggregate_by_brand(
        valid_sales, dim_product, settings, sums("sales", "quantity"), by=["week_start"]
    )


def with_period_columns(
    df: DataFrame, in_prior: Column, in_current: Column
) -> DataFrame:
    """Add the input columns for `period_measures`, so both periods can be aggregated in one pass."""
    return df.withColumns(
        {
            "in_prior": in_prior,
            "prior_sales": when(in_prior, col("sales")),
            "prior_quantity": when(in_prior, col("quantity")),
            "in_current": in_current,
            "current_sales": when(in_current, col("sales")),
            "current_quantity": when(in_current, col("quantity")),
        }
    )


def period_measures() -> list[Column]:
    """Return presence, sales and quantity aggregates per period. A brand can be present with only null amounts."""
    return [
        *max_aggs("in_prior", "in_current"),
        *sums("prior_sales", "prior_quantity", "current_sales", "current_quantity"),
    ]


def get_recent_sales(daily_sales: DataFrame, settings: Settings) -> DataFrame:
    """Return daily sales for the run's prior and current periods, with `with_period_columns` applied."""
    window_args = ("sold_on", settings.run_date, settings.period_days)
    recent_sales = filter_valid_sales(daily_sales).filter(
        col("sold_on") >= settings.prior_start
    )
    return with_period_columns(
        recent_sales, prior_window(*window_args), trailing_window(*window_args)
    )


def aggregate_recent_product_sales(
    daily_sales: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate `period_measures` per state and product."""
    return (
        get_recent_sales(daily_sales, settings)
        .groupBy("state", PRODUCT_KEY)
        .agg(*period_measures())
    )


def with_sale_dates(df: DataFrame) -> DataFrame:
    """Add the input columns for `sale_date_measures`."""
    return df.withColumns({"first_sale": col("sold_on"), "last_sale": col("sold_on")})


def sale_date_measures() -> list[Column]:
    """Return aggregates for the first and last sale dates."""
    return [*min_aggs("first_sale"), *max_aggs("last_sale")]


def aggregate_sale_dates(
    daily_sales: DataFrame, dim_product: DataFrame, settings: Settings
) -> DataFrame:
    """Compute `first_sale` and `last_sale` per market and brand."""
    return aggregate_by_brand(
        with_sale_dates(filter_valid_sales(daily_sales)),
        dim_product,
        settings,
        sale_date_measures(),
    )


def compute_brand_totals(
    daily_sales: DataFrame,
    dim_product: DataFrame,
    settings: Settings,
    historical_dates: DataFrame | None = None,
) -> DataFrame:
    """Compute alert inputs per market and brand: totals for both periods and all-time first and last sale dates.

    Each row is aggregated once. No amount columns are read for history before the prior period, and that scan
    is skipped entirely if its `aggregate_sale_dates` output is passed as `historical_dates`.
    """
    if historical_dates is None:
        historical_dates = aggregate_sale_dates(
            daily_sales.filter(col("sold_on") < settings.prior_start),
            dim_product,
            settings,
        )
    measures = [*period_measures(), *sale_date_measures()]
    recent_totals = aggregate_by_brand(
        with_sale_dates(get_recent_sales(daily_sales, settings)),
        dim_product,
        settings,
        measures,
    )
    return (
        recent_totals.unionByName(historical_dates, allowMissingColumns=True)
        .groupBy(*MARKET_BRAND_KEYS)
        .agg(*measures)
    )


def brand_rank(
    sales_col: str, quantity_col: str, *partition_by: ColumnOrName
) -> Column:
    """Rank brands within a market by descending sales, then quantity. Nulls rank first; ties leave gaps."""
    order_by = (desc_nulls_first(sales_col), desc_nulls_first(quantity_col))
    return rank().over(Window.partitionBy(*partition_by).orderBy(*order_by))


def exact_share_change(
    brand_sales: Sequence[ColumnOrName], market_sales: Sequence[ColumnOrName]
) -> Column:
    """Return the absolute share change as the exact fraction `above` / `below`, from (prior, current) sales pairs."""
    (brand_prior, brand_current), (market_prior, market_current) = (
        brand_sales,
        market_sales,
    )
    numerator = try_subtract(
        multiply_exact(brand_current, market_prior),
        multiply_exact(brand_prior, market_current),
    )
    return struct(
        F.abs(numerator).alias("above"),
        F.abs(multiply_exact(market_prior, market_current)).alias("below"),
    )


def share_changed_by_at_least(min_change: float) -> Column:
    """Check whether the absolute `share_change` is at least `min_change`, using `exact_change` for precision."""
    return (
        compare_ratio(
            "exact_change.above",
            "exact_change.below",
            min_change,
            F.abs("share_change"),
        )
        >= 0
    )


def compare_periods(
    totals: DataFrame, market_keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Add each period's share and rank, `share_change` and `exact_change` to the brands present in either period."""
    metrics, market_sales = {}, []
    for period in ("prior", "current"):
        presence_col = f"in_{period}"
        sales_col = f"{period}_sales"
        quantity_col = f"{period}_quantity"
        market_sales.append(F.sum(sales_col).over(Window.partitionBy(*market_keys)))
        metrics[f"{period}_share"] = safe_divide(sales_col, market_sales[-1])
        # Rank brands absent from the period in a separate partition; otherwise their null sales would rank first.
        metrics[f"{period}_rank"] = when(
            col(presence_col),
            brand_rank(sales_col, quantity_col, *market_keys, presence_col),
        )
    metrics["exact_change"] = exact_share_change(
        ("prior_sales", "current_sales"), market_sales
    )
    return (
        totals.filter(col("in_prior") | col("in_current"))
        .withColumns(metrics)
        .withColumn("share_change", col("current_share") - col("prior_share"))
    )


def compare_recent_periods(
    daily_sales: DataFrame, dim_product: DataFrame, settings: Settings
) -> DataFrame:
    """Apply `compare_periods` for the run date, reading only the prior and current periods."""
    return compare_periods(
        aggregate_by_brand(
            get_recent_sales(daily_sales, settings),
            dim_product,
            settings,
            period_measures(),
        )
    )


def rule_fires(rule: AlertRule) -> Column:
    """Check whether a `compare_periods` row triggers `rule`. Brands missing from a period have no change to test."""
    return (
        col("category").isin(*rule.categories)
        & (col("prior_rank") <= rule.max_prior_rank)
        & share_changed_by_at_least(rule.min_change)
    )


def any_rule_fires(settings: Settings) -> Column:
    """Check whether a `compare_periods` row triggers any alert rule."""
    condition = lit(False)
    for rule in settings.alert_rules:
        condition |= rule_fires(rule)
    return condition


def alerted_brands(
    daily_sales: DataFrame, dim_product: DataFrame, settings: Settings
) -> DataFrame:
    """Return the `compare_recent_periods` rows that trigger an alert, the input to all follow-up analyses."""
    return compare_recent_periods(daily_sales, dim_product, settings).filter(
        any_rule_fires(settings)
    )


def build_share_shift_alerts(weekly_totals: DataFrame, settings: Settings) -> DataFrame:
    """Build the alert report from `compute_brand_totals` output with the run date in a `week` column."""
    return (
        compare_periods(weekly_totals, ("week", *MARKET_KEYS))
        .filter(any_rule_fires(settings))
        .select(
            "week",
            *MARKET_BRAND_KEYS,
            to_money("current_sales").alias("current_sales"),
            "current_quantity",
            col("current_share").alias("current_brand_category_share"),
            col("share_change").alias("brand_category_share_change"),
            safe_divide("current_sales", "current_quantity").alias("current_aip"),
            "first_sale",
            "last_sale",
        )
    )


def build_run_date_alerts(totals: DataFrame, settings: Settings) -> DataFrame:
    """Build share shift alerts from the `compute_brand_totals` output for the configured run date."""
    return build_share_shift_alerts(
        totals.withColumn("week", lit(settings.run_date)), settings
    )
