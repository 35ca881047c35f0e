"""Store, chain, state and customer benchmarks for the new-store alerts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    floor,
    lead,
    least,
    lit,
    posexplode,
    trunc,
    when,
    zeroifnull,
)

from tillwatch.functions.amounts import (
    to_money,
    to_money_or_zero,
    safe_divide,
    share_of_total,
)
from tillwatch.functions.columns import all_not_null, max_aggs, sums
from tillwatch.functions.dates import age_in_years, day_of
from tillwatch.operators.joins import salted_join
from tillwatch.operators.ranking import rank_descending
from tillwatch.operators.sequences import fill_missing_days
from tillwatch.plans.brand_sales import MARKET_KEYS, PRODUCT_KEY
from tillwatch.plans.new_stores import (
    compute_chain_sizes,
    encode_day_bitmaps,
    is_chain,
    merge_day_bitmaps,
    receipt_share,
    selling_days,
)
from tillwatch.plans.receipt_lines import (
    KNOWN_GENDERS,
    SOLD_AT,
    is_included_in_insights,
    is_delivery,
    net_amount,
    with_demographics,
)
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.tables import Source, Tables, open_tables
from tillwatch.sources.workspace import checkpoint

# Inclusive (min, max) age of each band. Ages outside these ranges come from placeholder dates of birth.
AGE_BANDS = ((18, 29), (30, 44), (45, 59), (60, 110))


def _get_lines_in_window(tables: Tables, settings: Settings) -> DataFrame:
    start_date = settings.days_ago(settings.store_window_days)
    end_date = settings.days_ago(1)
    return tables.lines_dated(start_date, end_date).filter(all_not_null("state"))


def _with_state_share(df: DataFrame) -> DataFrame:
    """Add `state_share` of `net_sales` using a join, as a state has too many stores or companies for a window."""
    state_totals = df.groupBy("state").agg(F.sum("net_sales").alias("state_sales"))
    with_share = salted_join(df, state_totals, "state").withColumn(
        "state_share", safe_divide("net_sales", "state_sales")
    )
    return with_share.drop("state_sales")


def store_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the new-store metrics and in-state sales rank for every store over the last 30 full days."""
    tables = open_tables(spark, source)
    lines = _get_lines_in_window(tables, settings).filter(all_not_null("store_id"))
    derived_cols = {
        "net_sales": net_amount(),
        "has_delivery": is_delivery(),
        **encode_day_bitmaps(settings.run_date, settings),
    }
    receipt_keys = ("state", "store_id", "receipt_id")
    aggs = [*sums("net_sales"), *max_aggs("has_delivery"), *merge_day_bitmaps(settings)]
    stores = checkpoint(
        with_demographics(
            lines.withColumns(derived_cols), tables["customers"], receipt_keys, aggs
        )
        .groupBy(*receipt_keys)
        .agg(*aggs, *max_aggs("has_demographics"))
        .groupBy("state", "store_id")
        .agg(
            to_money(F.sum("net_sales")).alias("net_sales"),
            count("receipt_id").alias("receipts"),
            selling_days(settings).alias("active_days"),
            receipt_share("has_delivery").alias("delivery_share"),
            receipt_share("has_demographics").alias("demo_share"),
        )
    )
    return rank_descending(
        _with_state_share(stores), ["state"], "net_sales", "state_rank"
    ).select(
        "state",
        "store_id",
        "net_sales",
        "receipts",
        "active_days",
        safe_divide("net_sales", "active_days").alias("avg_daily_sales"),
        "state_share",
        "delivery_share",
        "demo_share",
        "state_rank",
    )


def chain_state_share(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each retail chain's store count and share of each state's sales over the last 30 days."""
    tables = open_tables(spark, source)
    companies = checkpoint(
        _get_lines_in_window(tables, settings)
        .groupBy("state", "company_id")
        .agg(
            count_distinct("store_id").alias("selling_stores"),
            to_money(F.sum(net_amount())).alias("net_sales"),
        )
    )
    known_companies = _with_state_share(companies).filter(all_not_null("company_id"))
    return (
        salted_join(
            known_companies, compute_chain_sizes(tables["stores"]), "company_id", "left"
        )
        .select(
            *known_companies.columns,
            zeroifnull("num_stores_in_chain").alias("num_stores_in_chain"),
        )
        .withColumn("is_chain", is_chain())
    )


def state_trailing_sales(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily net sales per state, with sales and active store counts for the preceding 30 days.

    The distinct store count is exact without exploding every sale over 30 days. Each selling day opens an
    interval that ends at the store's next selling day or after 30 days, whichever is sooner. The count is
    the running total of interval starts minus interval ends.
    """
    days = settings.store_window_days
    lines = open_tables(spark, source)["product_sales"].filter(
        all_not_null("state", SOLD_AT)
    )
    next_sale = lead("day").over(Window.partitionBy("state", "store_id").orderBy("day"))
    active_interval = array("day", least(next_sale, date_add("day", days)))
    is_start = col("end") == 0
    daily = (
        lines.groupBy("state", "store_id", day_of(SOLD_AT).alias("day"))
        .agg(F.sum(net_amount()).alias("sales"))
        .withColumn("spell", active_interval)
        .select(
            "state", "store_id", "sales", posexplode("spell").alias("end", "sale_date")
        )
        .groupBy("state", "sale_date")
        .agg(
            F.max(is_start).alias("has_lines"),
            F.sum(when(is_start, col("sales"))).alias("sales"),
            F.sum(
                when(col("store_id").isNull(), 0).when(is_start, 1).otherwise(-1)
            ).alias("store_change"),
        )
    )
    state_window = Window.partitionBy("state")
    date_window = state_window.orderBy("sale_date")
    trailing_sales = to_money_or_zero(
        F.sum("sales").over(date_window.rowsBetween(-days, -1))
    )
    open_intervals = F.sum("store_change").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fill_missing_days(daily, ["state"], "sale_date")
        .withColumn(
            "last_sale",
            F.max(when(col("has_lines"), col("sale_date"))).over(state_window),
        )
        .filter(col("sale_date") <= col("last_sale"))
        .select(
            "state",
            "sale_date",
            to_money_or_zero("sales").alias("day_sales"),
            trailing_sales.alias("trailing_sales"),
            safe_divide(trailing_sales, lit(days)).alias("avg_daily_state_sales"),
            zeroifnull(open_intervals).alias("trailing_stores"),
        )
    )


def new_store_ramp(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate store sales by monthly cohort and weeks since the store was added."""
    tables = open_tables(spark, source)
    cohorts = (
        tables["stores"]
        .filter(all_not_null("date_created"))
        .groupBy("store_id")
        .agg(F.min("date_created").alias("start"))
        .withColumn("cohort_month", trunc("start", "month"))
    )
    daily_store_sales = (
        tables["product_sales"]
        .groupBy("store_id", day_of(SOLD_AT).alias("day"))
        .agg(F.sum(net_amount()).alias("net_sales"))
    )
    return (
        daily_store_sales.join(cohorts, "store_id")
        .filter(col("day") >= col("start"))
        .groupBy(
            "cohort_month",
            floor(datediff("day", "start") / 7).cast("int").alias("week_of_life"),
        )
        .agg(
            count_distinct("store_id").alias("selling_stores"),
            to_money(F.sum("net_sales")).alias("net_sales"),
        )
        .join(
            cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_stores")),
            "cohort_month",
        )
        .select(
            "cohort_month",
            "week_of_life",
            "cohort_stores",
            "selling_stores",
            "net_sales",
        )
        .withColumn("sales_per_store", safe_divide("net_sales", "selling_stores"))
    )


def _age_band(age: Column) -> Column:
    bands = (
        when(age.between(min_age, max_age), f"{min_age}-{max_age}")
        for min_age, max_age in AGE_BANDS
    )
    return coalesce(*bands)


def demographic_sales_mix(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each state's category sales by customer gender and age band, including 'unknown'."""
    tables = open_tables(spark, source)
    lines = tables["product_sales"].filter(
        is_included_in_insights() & all_not_null("state")
    )
    customer_sales = (
        salted_join(
            lines, tables["dim_product"].filter(all_not_null("category")), PRODUCT_KEY
        )
        .groupBy(*MARKET_KEYS, "customer_key")
        .agg(F.sum(net_amount()).alias("net_sales"))
    )
    demographics = tables["customers"].select(
        "customer_key",
        when(col("gender").isin(*KNOWN_GENDERS), col("gender")).alias("gender"),
        _age_band(age_in_years("dob", settings.run_date)).alias("age_band"),
    )
    return (
        customer_sales.join(demographics, "customer_key", "left")
        .fillna("unknown", ["gender", "age_band"])
        .groupBy(*MARKET_KEYS, "gender", "age_band")
        .agg(
            count("customer_key").alias("customer_count"),
            to_money(F.sum("net_sales")).alias("net_sales"),
        )
        .withColumn("sales_share", share_of_total("net_sales", *MARKET_KEYS))
    )
