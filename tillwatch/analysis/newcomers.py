"""Impact of new stores on brand shares, and sales performance of newly listed brands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    struct,
    try_subtract,
    when,
)

from tillwatch.functions.amounts import multiply_exact, to_money_or_zero, safe_divide
from tillwatch.functions.columns import all_not_null, sums
from tillwatch.functions.dates import closed_window, day_of
from tillwatch.operators.joins import aggregate_with_lookup, salted_join
from tillwatch.plans.brand_sales import (
    MARKET_KEYS,
    PRODUCT_KEY,
    filter_valid_sales,
    aggregate_by_brand,
)
from tillwatch.plans.menu_items import join_item_brands, get_product_brands, with_state
from tillwatch.plans.new_stores import find_new_stores
from tillwatch.plans.receipt_lines import SOLD_AT, is_included_in_insights, net_amount
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.tables import Source, Tables, open_tables
from tillwatch.sources.workspace import checkpoint


def _sales_by_new_store(tables: Tables, settings: Settings) -> DataFrame:
    """Aggregate `sales` by market, brand and new store. All other stores are grouped under a null `store_id`."""
    days = settings.store_window_days
    lines = tables.lines_dated(settings.days_ago(days), settings.days_ago(1)).filter(
        closed_window(SOLD_AT, settings.run_date, days)
        & is_included_in_insights()
        & all_not_null("state", "store_id")
    )
    new_stores = find_new_stores(tables["stores"], [settings.run_date], settings)
    tagged_lines = salted_join(
        lines, new_stores, "store_id", "left", spread_by=["store_id"]
    ).withColumns(
        {
            "store_id": when(all_not_null("listings"), col("store_id")),
            "sales": to_money_or_zero(net_amount()),
        }
    )
    return aggregate_by_brand(
        tagged_lines, tables["dim_product"], settings, sums("sales"), by=["store_id"]
    )


def new_store_share_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how including each new store changes brand shares per category in its state.

    The baseline is all existing stores over the new-store window. `share_moved` is the market share redistributed
    between brands when the store is added to the baseline. `top_brand` has the largest gain, `top_change`, with
    exact ties broken by brand name. All three are null if baseline or combined net sales are zero.
    """
    sales = checkpoint(_sales_by_new_store(open_tables(spark, source), settings))
    store_keys = ["store_id", *MARKET_KEYS]
    new_store_sales = sales.filter(all_not_null("store_id")).withColumnRenamed(
        "sales", "own"
    )
    baseline = (
        sales.filter(col("store_id").isNull())
        .drop("store_id")
        .withColumnRenamed("sales", "base")
    )
    # Join each store to every brand in its market. The fan-out is bounded by brand count, not data volume.
    brands = salted_join(
        new_store_sales.select(store_keys).distinct(), baseline, MARKET_KEYS
    ).unionByName(new_store_sales, allowMissingColumns=True)
    brands = brands.groupBy(*store_keys, "brand").agg(
        *(to_money_or_zero(F.sum(name)).alias(name) for name in ("own", "base"))
    )
    totals = brands.groupBy(store_keys).agg(
        F.sum("own").alias("store_sales"), F.sum("base").alias("base_sales")
    )

    combined_sales = col("store_sales") + col("base_sales")
    change = safe_divide(col("own") + col("base"), combined_sales) - safe_divide(
        "base", "base_sales"
    )
    exact_gain = try_subtract(
        multiply_exact("own", "base_sales"), multiply_exact("base", "store_sales")
    )
    exact_loss = when(
        (combined_sales > 0) == (col("base_sales") > 0), -exact_gain
    ).otherwise(exact_gain)
    top_gainer = F.min(
        when(
            change.isNotNull(),
            struct(exact_loss, when(exact_loss.isNull(), -change), "brand"),
        )
    )
    share_moved = F.sum(F.abs(change)) / 2
    return (
        brands.join(totals, store_keys)
        .groupBy(totals.columns)
        .agg(
            share_moved.alias("share_moved"),
            top_gainer.brand.alias("top_brand"),
            F.max(change).alias("top_change"),
        )
    )


def brand_launch_tracking(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    launch_days: int = 30,
) -> DataFrame:
    """Track each brand's first menu link and sales per state, including brands with only links or only sales.

    `days_to_sale` is negative if the first sale precedes the first link. `launch_sales` covers `launch_days` days
    from the first link, even if that period is incomplete. `launch_share` is the brand's share of all branded
    sales in the state over the same period.
    """
    tables = open_tables(spark, source)
    brand_keys = ["state", "brand"]
    is_not_house_brand = col("brand") != settings.house_brand
    items = join_item_brands(
        tables["imported_products"],
        get_product_brands(tables["products"], tables["dim_brand"]),
    )
    linked_items = with_state(items, tables["stores"]).filter(
        is_not_house_brand & all_not_null("state", "link_date")
    )
    first_links = checkpoint(
        linked_items.groupBy(brand_keys).agg(F.min("link_date").alias("link_dt"))
    )
    valid_sales = filter_valid_sales(tables["fact_daily_product_sales"])
    brands = tables["dim_product"].filter(is_not_house_brand)
    daily = aggregate_with_lookup(
        valid_sales,
        brands.drop("category"),
        PRODUCT_KEY,
        ["state", "sold_on"],
        sums("sales"),
    )
    daily = checkpoint(daily)

    launch_calendar = first_links.withColumn(
        "day", explode(sequence(lit(0), lit(launch_days - 1)))
    )
    launches = (
        launch_calendar.withColumn("sold_on", date_add(day_of("link_dt"), "day"))
        .join(
            daily.groupBy("state", "sold_on").agg(F.sum("sales").alias("state_sales")),
            ["state", "sold_on"],
            "left",
        )
        .join(daily, [*brand_keys, "sold_on"], "left")
        .groupBy(*brand_keys, "link_dt")
        .agg(
            to_money_or_zero(F.sum("sales")).alias("launch_sales"), *sums("state_sales")
        )
    )
    status = when(col("link_dt").isNull(), "market_only").when(
        col("first_sale").isNull(), "menu_only"
    )
    return launches.join(
        daily.groupBy(brand_keys).agg(F.min("sold_on").alias("first_sale")),
        brand_keys,
        "full",
    ).select(
        *brand_keys,
        status.otherwise("both").alias("status"),
        "link_dt",
        "first_sale",
        datediff("first_sale", day_of("link_dt")).alias("days_to_sale"),
        "launch_sales",
        safe_divide("launch_sales", "state_sales").alias("launch_share"),
    )
