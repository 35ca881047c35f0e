"""Classify brand alerts as real market moves or data faults.

Each known fault type marks some sales as suspect. The share change is recomputed without those sales,
and the reduction is attributed to that fault.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from tillwatch.functions.amounts import safe_divide, share_of_total
from tillwatch.functions.columns import all_not_null, is_true, sums
from tillwatch.functions.dates import day_of
from tillwatch.operators.joins import salted_join
from tillwatch.plans.brand_sales import (
    MARKET_KEYS,
    MARKET_BRAND_KEYS,
    PRODUCT_KEY,
    any_rule_fires,
    compare_periods,
    aggregate_by_brand,
    period_measures,
    aggregate_recent_product_sales,
    get_recent_sales,
)
from tillwatch.plans.receipt_lines import SOLD_AT, is_included_in_insights, net_amount
from tillwatch.quality.receipt_feed import MIN_GAP_DAYS
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.tables import Source, open_tables

FAULT_TYPES = (
    "repeated_rows",
    "corrections",
    "missing_days",
    "wrong_link",
    "store_feed_gap",
    "new_store",
)
# Minimum fraction of the share change that a fault must explain to be reported as the cause.
MIN_EXPLAINED_FRACTION = 0.5
# A share change below this many standard errors could be noise, given the market's sales volume.
MIN_Z_SCORE = 2
# A product whose unit price changes by this factor in a week is probably credited with another product's sales.
PRICE_JUMP_FACTOR = 2
# For a brand averaging at least this many products per selling day, a day without sales implies missing data.
MIN_DAILY_PRODUCTS = 5

_PERIODS = ("prior", "current")


def _suspect_amount_columns(fault: str, amount: Column) -> dict[str, Column]:
    """Build one `{period}_{fault}` column per period, holding `amount` for the rows in that period."""
    return {
        f"{period}_{fault}": when(col(f"in_{period}"), amount) for period in _PERIODS
    }


def _aggregate_brand_measures(
    daily_sales_df: DataFrame, dim_product_df: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate `period_measures` by market and brand, with amounts for duplicates, corrections and missing days."""
    recent_sales_df = get_recent_sales(daily_sales_df, settings)
    sales, copies = col("sales"), col("copies")
    suspect_cols = {
        **_suspect_amount_columns("repeated_rows", sales * (copies - 1)),
        **_suspect_amount_columns("corrections", least(sales, lit(0))),
    }
    count_cols = {
        f"{period}_figures": col(f"in_{period}").cast("int") for period in _PERIODS
    }
    distinct_df = (
        recent_sales_df.groupBy("state", PRODUCT_KEY, "sold_on", "sales", "quantity")
        .agg(*period_measures(), count("*").alias("copies"))
        .withColumns({**suspect_cols, **count_cols})
    )
    measures = [*period_measures(), *sums(*suspect_cols, *count_cols)]
    is_complete_day = col("sold_on") < settings.run_date
    selling_days = (
        count_if(col(f"in_{period}") & is_complete_day).alias(f"{period}_days")
        for period in _PERIODS
    )

    def estimate_missing_sales(period: str) -> Column:
        # The estimate is negative because missing sales must be added back rather than subtracted.
        days = col(f"{period}_days")
        has_steady_sales = col(f"{period}_figures") >= days * MIN_DAILY_PRODUCTS
        return when(
            has_steady_sales,
            safe_divide(f"{period}_sales", days)
            * (days - greatest("prior_days", "current_days")),
        )

    return (
        aggregate_by_brand(
            distinct_df, dim_product_df, settings, measures, by=["sold_on"]
        )
        .groupBy(*MARKET_BRAND_KEYS)
        .agg(*measures, *selling_days)
        .withColumns(
            {
                f"{period}_missing_days": estimate_missing_sales(period)
                for period in _PERIODS
            }
        )
    )


def _find_repriced_products(daily_sales_df: DataFrame, settings: Settings) -> DataFrame:
    """Return prior and current sales per state for products whose unit price rose or fell sharply."""
    price_ratio = safe_divide(
        safe_divide("current_sales", "current_quantity"),
        safe_divide("prior_sales", "prior_quantity"),
    )
    has_price_jump = (price_ratio >= PRICE_JUMP_FACTOR) | (
        (price_ratio > 0) & (price_ratio <= 1 / PRICE_JUMP_FACTOR)
    )
    amount_cols = (
        col(f"{period}_sales").alias(f"{period}_wrong_link") for period in _PERIODS
    )
    return (
        aggregate_recent_product_sales(daily_sales_df, settings)
        .filter(has_price_jump)
        .select("state", PRODUCT_KEY, *amount_cols)
    )


def _get_unstable_store_lines(
    lines_df: DataFrame, stores_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return sales from stores that are new or that reported on far fewer days in one of the periods."""
    in_current = col(SOLD_AT) >= settings.current_start
    lines_df = lines_df.withColumns({"in_prior": ~in_current, "in_current": in_current})
    new_store_flags_df = stores_df.groupBy("store_id").agg(
        (F.min("date_created") >= settings.prior_start).alias("is_new")
    )
    unstable_stores_df = (
        lines_df.filter(all_not_null("store_id") & (col(SOLD_AT) < settings.run_date))
        .select("store_id", day_of(SOLD_AT), "in_current")
        .distinct()
        .groupBy("store_id")
        .agg(
            (count_if("in_current") - count_if(~col("in_current"))).alias("days_gained")
        )
        .join(new_store_flags_df, "store_id", "left")
        .filter(col("is_new") | (F.abs("days_gained") >= MIN_GAP_DAYS))
        .select("store_id", is_true("is_new").alias("is_new"))
    )
    suspect_cols = {
        **_suspect_amount_columns("store_feed_gap", when(~col("is_new"), net_amount())),
        **_suspect_amount_columns("new_store", when(col("is_new"), net_amount())),
    }
    unstable_lines_df = salted_join(
        lines_df.filter(is_included_in_insights()), unstable_stores_df, "store_id"
    )
    return unstable_lines_df.withColumns(suspect_cols).select(
        "state", PRODUCT_KEY, *suspect_cols
    )


def _fraction_explained_by(fault: str) -> Column:
    def compute_adjusted_share(period: str) -> Column:
        sales = col(f"{period}_sales")
        suspect_sales = zeroifnull(f"{period}_{fault}")
        # Cap the suspect amount: receipts are a separate feed and can exceed the brand's sales in the fact table.
        return share_of_total(
            sales - least(suspect_sales, greatest(sales, lit(0))), *MARKET_KEYS
        )

    return F.round(
        1
        - safe_divide(
            compute_adjusted_share("current") - compute_adjusted_share("prior"),
            "share_change",
        ),
        4,
    )


def _z_score() -> Column:
    """Return the absolute share change in standard errors, treating daily product rows as independent observations.

    Counting units would overstate the significance several times over, because unit sales are clustered.
    """
    avg_share = (col("prior_share") + col("current_share")) / 2
    market_window = Window.partitionBy(*MARKET_KEYS)
    variances = (
        safe_divide(
            avg_share * (1 - avg_share), F.sum(f"{period}_figures").over(market_window)
        )
        for period in _PERIODS
    )
    return safe_divide(F.abs("share_change"), sqrt(greatest(sum(variances), lit(0))))


def share_shift_triage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each brand alert as a real market move or a data fault, with supporting metrics.

    `verdict` is 'data_fault' if a single fault, the `cause`, explains at least half of the share change. Otherwise
    it is 'market_move', or 'too_few_sales' if the change is not statistically significant. Each fault's column
    holds the fraction it explains:

    - `repeated_rows`: duplicate daily sales rows.
    - `corrections`: negative daily sales.
    - `missing_days`: days on which a steadily selling brand has no data in one of the periods.
    - `wrong_link`: products whose unit price doubled or halved.
    - `store_feed_gap`: stores that sent receipts on at least three fewer days in one of the periods.
    - `new_store`: stores added since the start of the prior period.
    """
    tables = open_tables(spark, source)
    daily_sales_df = tables["fact_daily_product_sales"]
    dim_product_df = tables["dim_product"]
    store_lines_df = _get_unstable_store_lines(
        tables.lines_dated(settings.prior_start), tables["stores"], settings
    )
    suspect_sales_df = _find_repriced_products(daily_sales_df, settings).unionByName(
        store_lines_df, allowMissingColumns=True
    )
    suspect_totals_df = aggregate_by_brand(
        suspect_sales_df,
        dim_product_df,
        settings,
        sums(*suspect_sales_df.drop("state", PRODUCT_KEY).columns),
    )
    brand_totals_df = _aggregate_brand_measures(
        daily_sales_df, dim_product_df, settings
    ).join(suspect_totals_df, list(MARKET_BRAND_KEYS), "left")

    max_explained = greatest(*FAULT_TYPES)
    cause = when(
        max_explained >= MIN_EXPLAINED_FRACTION,
        coalesce(*(when(col(fault) == max_explained, fault) for fault in FAULT_TYPES)),
    )
    verdict = (
        when(max_explained >= MIN_EXPLAINED_FRACTION, "data_fault")
        .when(col("z_score") >= MIN_Z_SCORE, "market_move")
        .otherwise("too_few_sales")
    )
    return (
        compare_periods(brand_totals_df)
        .withColumns(
            {
                "z_score": _z_score(),
                **{fault: _fraction_explained_by(fault) for fault in FAULT_TYPES},
            }
        )
        .filter(any_rule_fires(settings))
        .select(
            *MARKET_BRAND_KEYS,
            "share_change",
            verdict.alias("verdict"),
            cause.alias("cause"),
            "z_score",
            *FAULT_TYPES,
        )
    )
