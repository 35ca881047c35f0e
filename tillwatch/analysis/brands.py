"""Brand and category analyses based on daily market sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    create_map,
    date_sub,
    datediff,
    explode,
    floor,
    lag,
    least,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from tillwatch.functions.amounts import (
    to_money,
    to_money_or_zero,
    safe_divide,
    share_of_total,
)
from tillwatch.functions.columns import sums
from tillwatch.functions.dates import monday_of, week_of
from tillwatch.operators.joins import aggregate_with_lookup, salted_join
from tillwatch.operators.ranking import top_n_per_group
from tillwatch.plans.brand_sales import (
    MARKET_KEYS,
    MARKET_BRAND_KEYS,
    PRODUCT_KEY,
    alerted_brands,
    any_rule_fires,
    brand_rank,
    filter_branded_products,
    filter_valid_sales,
    exact_share_change,
    share_changed_by_at_least,
    filter_to_brands,
    period_measures,
    compare_recent_periods,
    aggregate_recent_product_sales,
    aggregate_weekly_brand_sales,
)
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.tables import Source, open_tables


def _prior_week_value(column: str, *partition_cols: str) -> Column:
    """Return the column's value exactly one week earlier in the partition, or null if that week has no row."""
    window = Window.partitionBy(*partition_cols).orderBy("week_start")
    return when(
        lag("week_start").over(window) == date_sub("week_start", 7),
        lag(column).over(window),
    )


def weekly_brand_ranking(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each brand's sales, average item price, rank and share per week, state and category."""
    tables = open_tables(spark, source)
    return aggregate_weekly_brand_sales(
        tables["fact_daily_product_sales"], tables["dim_product"], settings
    ).select(
        "week_start",
        *MARKET_BRAND_KEYS,
        to_money("sales").alias("total_sales"),
        col("quantity").alias("total_quantity"),
        safe_divide("sales", "quantity").alias("aip"),
        brand_rank("sales", "quantity", "week_start", *MARKET_KEYS).alias("brand_rank"),
        share_of_total("sales", "week_start", *MARKET_KEYS).alias("market_share"),
    )


def brand_period_compare(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each brand's current and prior week, including market entries and exits that raise no alert."""
    tables = open_tables(spark, source)
    status = (
        when(~col("in_prior"), "entered")
        .when(~col("in_current"), "exited")
        .otherwise("both")
    )
    return compare_recent_periods(
        tables["fact_daily_product_sales"], tables["dim_product"], settings
    ).select(
        *MARKET_BRAND_KEYS,
        status.alias("status"),
        to_money("prior_sales").alias("prior_sales"),
        to_money("current_sales").alias("current_sales"),
        "prior_share",
        "current_share",
        "prior_rank",
        "current_rank",
        "share_change",
    )


def _compute_exact_share_changes(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    sales_pairs = (
        (_prior_week_value(name, *MARKET_BRAND_KEYS), name)
        for name in ("total_sales", "market_sales")
    )
    return (
        weekly_brand_ranking(spark, source, settings)
        .filter(col("week_start") < monday_of(settings.run_date))
        .withColumn(
            "market_sales",
            F.sum("total_sales").over(Window.partitionBy("week_start", *MARKET_KEYS)),
        )
        .withColumns(
            {
                "share_change": col("market_share")
                - _prior_week_value("market_share", *MARKET_BRAND_KEYS),
                "prior_rank": _prior_week_value("brand_rank", *MARKET_BRAND_KEYS),
                "exact_change": exact_share_change(*sales_pairs),
            }
        )
    )


def weekly_share_moves(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each brand's week-over-week share change and prior rank for all completed weeks."""
    return _compute_exact_share_changes(spark, source, settings).drop(
        "market_sales", "exact_change"
    )


def alert_persistence(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    weeks_after: int = 4,
) -> DataFrame:
    """Measure how much of each historical share change that meets the alert rules persisted in later weeks.

    `later_share` is the brand's mean share over the next `weeks_observed` completed weeks, counting missing
    shares as 0. `persistence` is 1 if the share held its new level and 0 if it fully reverted.
    """
    window = Window.partitionBy(*MARKET_BRAND_KEYS).orderBy(unix_date("week_start"))
    weeks_elapsed = (
        floor(datediff(lit(monday_of(settings.run_date)), "week_start") / 7).cast("int")
        - 1
    )
    later_share_sum = zeroifnull(
        F.sum("market_share").over(window.rangeBetween(7, 7 * weeks_after))
    )
    return (
        _compute_exact_share_changes(spark, source, settings)
        .withColumn("weeks_observed", least(weeks_elapsed, lit(weeks_after)))
        .withColumn("later_share", safe_divide(later_share_sum, "weeks_observed"))
        .filter(any_rule_fires(settings))
        .select(
            "week_start",
            *MARKET_BRAND_KEYS,
            "market_share",
            "share_change",
            "weeks_observed",
            "later_share",
        )
        .withColumn(
            "persistence",
            1 + safe_divide(col("later_share") - col("market_share"), "share_change"),
        )
    )


def alert_threshold_sweep(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    change_points: Sequence[int] = (2, 5, 10, 20),
    prior_ranks: Sequence[int] = (5, 10, 30),
) -> DataFrame:
    """Count the alerts that each share threshold and rank cut-off would have raised per category, over all history."""
    threshold_flags = create_map(
        *(
            expr
            for points in change_points
            for expr in (lit(points), share_changed_by_at_least(points / 100))
        )
    )
    is_alert = col("moved") & (col("prior_rank") <= col("max_prior_rank"))
    sweep_keys = ("category", "min_change_points", "max_prior_rank")
    return (
        _compute_exact_share_changes(spark, source, settings)
        .filter(col("share_change").isNotNull())
        .select("*", explode(threshold_flags).alias("min_change_points", "moved"))
        .withColumn("max_prior_rank", explode(lit(list(prior_ranks))))
        # Collapse non-alerting changes (the vast majority) into one row, so rules with no alerts still appear.
        .groupBy(
            *sweep_keys,
            *(
                when(is_alert, col(name)).alias(name)
                for name in ("brand", "week_start")
            ),
        )
        .agg(count_if(is_alert).alias("alert_count"))
        .groupBy(*sweep_keys)
        .agg(
            *sums("alert_count"),
            count_distinct("brand").alias("alerted_brands"),
            count_distinct("week_start").alias("alerted_weeks"),
        )
    )


def share_shift_product_drivers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    products_per_alert: int = 5,
) -> DataFrame:
    """Return the products with the largest absolute sales change for each brand alert."""
    tables = open_tables(spark, source)
    daily_sales = tables["fact_daily_product_sales"]
    dim_product = tables["dim_product"]
    alerts = alerted_brands(daily_sales, dim_product, settings)
    changes = (
        filter_to_brands(
            aggregate_recent_product_sales(daily_sales, settings), dim_product, alerts
        )
        .withColumns(
            {name: to_money_or_zero(name) for name in ("prior_sales", "current_sales")}
        )
        .withColumn("sales_change", to_money(col("current_sales") - col("prior_sales")))
    )
    order_by = [F.abs("sales_change").desc(), col(PRODUCT_KEY)]
    return top_n_per_group(
        changes, MARKET_BRAND_KEYS, order_by, products_per_alert, "driver_rank"
    ).select(
        *MARKET_BRAND_KEYS,
        "driver_rank",
        PRODUCT_KEY,
        "prior_sales",
        "current_sales",
        "sales_change",
    )


def item_price_shift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Separate price changes from product mix effects in each brand's average item price.

    `price_index` is a Laspeyres index: it values prior-week quantities at current-week prices, for products
    sold in both weeks. It is 1 if no product's price changes, even if the average item price does.
    """
    tables = open_tables(spark, source)
    product_sales = aggregate_recent_product_sales(
        tables["fact_daily_product_sales"], settings
    )
    is_comparable = (
        (col("prior_sales") > 0)
        & (col("prior_quantity") > 0)
        & (col("current_sales") > 0)
        & (col("current_quantity") > 0)
    )
    repriced = safe_divide("current_sales", "current_quantity") * col("prior_quantity")
    price_index = safe_divide(
        F.sum(when(is_comparable, repriced)),
        F.sum(when(is_comparable, col("prior_sales"))),
    )
    return (
        salted_join(
            product_sales,
            filter_branded_products(tables["dim_product"], settings),
            PRODUCT_KEY,
        )
        .groupBy(*MARKET_BRAND_KEYS)
        .agg(
            *period_measures(),
            count_if(is_comparable).alias("comparable_products"),
            price_index.alias("price_index"),
        )
        .filter(col("in_prior") & col("in_current"))
        .select(
            *MARKET_BRAND_KEYS,
            safe_divide("prior_sales", "prior_quantity").alias("prior_aip"),
            safe_divide("current_sales", "current_quantity").alias("current_aip"),
            "comparable_products",
            "price_index",
        )
    )


def weekly_category_mix(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each category's share of weekly state sales, and the sales excluded from brand alerts."""
    tables = open_tables(spark, source)
    valid_sales = filter_valid_sales(tables["fact_daily_product_sales"]).withColumn(
        "week_start", week_of("sold_on")
    )
    brand, sales = col("brand"), col("sales")
    return (
        aggregate_with_lookup(
            valid_sales,
            tables["dim_product"],
            PRODUCT_KEY,
            ["week_start", "state"],
            sums("sales"),
            "left",
        )
        .groupBy("week_start", *MARKET_KEYS)
        .agg(
            to_money_or_zero(F.sum(sales)).alias("total_sales"),
            to_money_or_zero(F.sum(when(brand == settings.house_brand, sales))).alias(
                "house_brand_sales"
            ),
            to_money_or_zero(F.sum(when(brand.isNull(), sales))).alias(
                "unbranded_sales"
            ),
        )
        .withColumn("state_share", share_of_total("total_sales", "week_start", "state"))
        .withColumn("prior_state_share", _prior_week_value("state_share", *MARKET_KEYS))
    )
