"""Metrics and alerts for newly added stores, for one or more run dates.

Receipt lines are aggregated into two tables that can be merged incrementally: `receipts` for new stores and
`state_sales`. The weekly report, its backfill and its streaming job all pass these to `build_store_alerts`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    floor,
    lit,
    when,
)

from tillwatch.functions.amounts import compare_ratio, multiply_exact, safe_divide
from tillwatch.functions.columns import all_not_null, is_true, max_aggs, sums
from tillwatch.functions.dates import at_hour, closed_window, day_of
from tillwatch.operators.joins import broadcast_if_small, selective_join, salted_join
from tillwatch.plans.receipt_lines import (
    SOLD_AT,
    get_customer_demographics,
    is_delivery,
    net_amount,
)
from tillwatch.settings import Settings

STATE_WEEK_KEYS = ("week", "state")
STORE_WEEK_KEYS = (*STATE_WEEK_KEYS, "company_id", "store_id")
RECEIPT_KEYS = (*STORE_WEEK_KEYS, "receipt_id")
PLACEHOLDER_RECEIPT_ID = 0
UNUSED_COLUMNS = ("insights_product_key", "exclude_from_insights", "loaded_at")


def filter_active_stores(stores: DataFrame) -> DataFrame:
    """Keep active store rows. A store may have more than one row."""
    return stores.filter(col("active") == 1)


def compute_chain_sizes(stores: DataFrame) -> DataFrame:
    """Count distinct active stores per company as `num_stores_in_chain`."""
    company_stores = filter_active_stores(stores).filter(all_not_null("company_id"))
    return company_stores.groupBy("company_id").agg(
        count_distinct("store_id").alias("num_stores_in_chain")
    )


def is_chain() -> Column:
    """Return 'Y' if `num_stores_in_chain` is greater than one, otherwise 'N'."""
    return when(col("num_stores_in_chain") > 1, "Y").otherwise("N")


def day_bitmap_columns(settings: Settings) -> list[str]:
    """Return the names of the selling-day bitmap columns, one per 64 days of the store window."""
    return [
        f"days_{offset}" if offset else "days"
        for offset in range(0, settings.store_window_days, 64)
    ]


def encode_day_bitmaps(
    run_date: date | Column, settings: Settings
) -> dict[str, Column]:
    """Encode a line's sale date as one bit, so `merge_day_bitmaps` can union days without an extra shuffle."""
    day_offset = datediff(lit(run_date), day_of(SOLD_AT)) - 1
    bit_mask = call_function("shiftleft", lit(1).cast("long"), day_offset % 64)
    word_index = floor(day_offset / 64)
    return {
        name: when(word_index == i, bit_mask).otherwise(0)
        for i, name in enumerate(day_bitmap_columns(settings))
    }


def merge_day_bitmaps(settings: Settings) -> list[Column]:
    """Return aggregates that merge each of the `day_bitmap_columns` with a bitwise OR."""
    return [bit_or(name).alias(name) for name in day_bitmap_columns(settings)]


def selling_days(settings: Settings) -> Column:
    """Return an aggregate that counts the distinct selling days in `day_bitmap_columns`."""
    return sum(bit_count(bit_or(name)) for name in day_bitmap_columns(settings)).cast(
        "long"
    )


def _explode_covering_weeks(
    time_col: str, weeks: Sequence[date], window_days: int
) -> Column:
    run_dates = array(*map(lit, weeks))
    return explode(
        F.filter(run_dates, lambda week: closed_window(time_col, week, window_days))
    )


def find_new_stores(
    stores: DataFrame, weeks: Sequence[date], settings: Settings
) -> DataFrame:
    """Return new stores per `week` with their `listings` count, marked for broadcast if small enough."""
    new_stores = filter_active_stores(stores).withColumn(
        "week", _explode_covering_weeks("date_created", weeks, settings.period_days)
    )
    return broadcast_if_small(
        new_stores.groupBy("week", "store_id").agg(count("*").alias("listings"))
    )


def receipt_measures(settings: Settings) -> list[Column]:
    """Return aggregates that combine a receipt's lines, or its partial aggregates from multiple loads."""
    return [
        *sums("net_sales"),
        *merge_day_bitmaps(settings),
        *max_aggs("has_delivery", "has_demographics", "lacks_demographics"),
    ]


def receipts(
    lines: DataFrame, new_stores: DataFrame, customers: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate new stores' sales to known customers per receipt. Sales count twice for a store listed twice."""
    new_store_lines = salted_join(
        lines.filter(all_not_null("state")), new_stores, "store_id"
    ).filter(closed_window(SOLD_AT, col("week"), settings.store_window_days))
    new_store_lines = new_store_lines.drop(*UNUSED_COLUMNS)
    return (
        selective_join(
            new_store_lines, get_customer_demographics(customers), "customer_key"
        )
        .withColumns(
            {
                "net_sales": net_amount() * col("listings"),
                **encode_day_bitmaps(col("week"), settings),
                "has_delivery": is_delivery(),
                "lacks_demographics": ~col("has_demographics"),
            }
        )
        .groupBy(*RECEIPT_KEYS)
        .agg(*receipt_measures(settings))
    )


def state_sales(
    lines: DataFrame, weeks: Sequence[date], settings: Settings
) -> DataFrame:
    """Compute `state_sales` per `week` and state: the net sales of all lines in that run's window."""
    # Window boundaries fall on midnight, so the rest of a day's sales match the same windows and can be grouped at noon.
    sale_date = day_of(SOLD_AT)
    bucket_time = when(col(SOLD_AT) == at_hour(sale_date, 0), col(SOLD_AT)).otherwise(
        at_hour(sale_date, 12)
    )
    return (
        lines.filter(all_not_null("state"))
        .groupBy("state", bucket_time.alias("moment"))
        .agg(F.sum(net_amount()).alias("state_sales"))
        .withColumn(
            "week", _explode_covering_weeks("moment", weeks, settings.store_window_days)
        )
        .groupBy(*STATE_WEEK_KEYS)
        .agg(*sums("state_sales"))
    )


def receipt_share(flag_col: str) -> Column:
    """Return the fraction of receipts with a non-null ID where `flag_col` is true. Expects one row per receipt."""
    return safe_divide(
        count(when(col(flag_col), col("receipt_id"))), count("receipt_id")
    )


def demographic_share_with_placeholder() -> Column:
    """Return the `receipt_share` for demographics, assigning all lines without them to one placeholder receipt.

    The placeholder adds one to the numerator, unless a receipt with demographics already has its ID.
    """
    demographic_receipt_id = when(col("has_demographics"), col("receipt_id"))
    needs_placeholder = F.max("lacks_demographics") & ~F.max(
        is_true(demographic_receipt_id == PLACEHOLDER_RECEIPT_ID)
    )
    return safe_divide(
        count(demographic_receipt_id) + needs_placeholder.cast("int"),
        count("receipt_id"),
    )


def build_store_alerts(
    store_receipts: DataFrame,
    state_totals: DataFrame,
    chain_sizes: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return new stores that exceed any threshold, from `receipts`, `state_sales` and `compute_chain_sizes` output."""
    demographic_share = (
        demographic_share_with_placeholder()
        if settings.count_stand_in_receipt
        else receipt_share("has_demographics")
    )
    store_totals = store_receipts.groupBy(*STORE_WEEK_KEYS).agg(
        *sums("net_sales"),
        selling_days(settings).alias("selling_days"),
        demographic_share.alias("perc_demo_trxns"),
        receipt_share("has_delivery").alias("perc_delivery"),
    )
    window_days = lit(settings.store_window_days)
    thresholds = settings.store_thresholds
    store_daily_avg = safe_divide("net_sales", "selling_days")
    state_daily_avg = safe_divide("state_sales", window_days)
    market_share = safe_divide(store_daily_avg, state_daily_avg)
    exact_share = multiply_exact("net_sales", window_days), multiply_exact(
        "state_sales", "selling_days"
    )
    exceeds_threshold = (
        (compare_ratio(*exact_share, thresholds.market_share, market_share) > 0)
        | (col("perc_demo_trxns") > thresholds.demographic_share)
        | (col("perc_delivery") > thresholds.delivery_share)
        | (col("num_stores_in_chain") > thresholds.chain_stores)
    )
    store_metrics = salted_join(
        salted_join(store_totals, state_totals, STATE_WEEK_KEYS),
        chain_sizes,
        "company_id",
        "left",
    )
    return store_metrics.filter(exceeds_threshold).select(
        *STORE_WEEK_KEYS,
        is_chain().alias("is_chain"),
        "num_stores_in_chain",
        store_daily_avg.alias("avg_daily_store_sales"),
        state_daily_avg.alias("avg_daily_state_sales"),
        market_share.alias("avg_daily_store_mkt_share"),
        "perc_demo_trxns",
        "perc_delivery",
    )
