"""Data quality checks for receipt feed faults that would appear in the reports as market changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    pmod,
    rank,
    row_number,
    when,
)

from tillwatch.functions.amounts import to_money_or_zero, safe_divide
from tillwatch.functions.columns import all_not_null
from tillwatch.functions.dates import day_of, prior_window
from tillwatch.plans.new_stores import filter_active_stores
from tillwatch.plans.receipt_lines import SOLD_AT, net_amount
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.tables import Source, open_tables

MIN_GAP_DAYS = 3

# A partition is skewed if its row count exceeds this multiple of the average.
_SKEW_FACTOR = 1.25
_STORE_DAY_KEYS = ("store_id", "sale_date")
# Columns that are usually constant within a receipt. Keeping them adjacent improves shuffle compression.
_RECEIPT_COLUMNS = (
    "receipt_id",
    SOLD_AT,
    "customer_key",
    "is_delivery",
    "store_id",
    "company_id",
    "state",
    "exclude_from_insights",
)


def store_feed_gaps(
    spark: SparkSession, source: Source, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Find gaps of at least `min_gap_days` between each store's consecutive sale dates.

    A gap makes the store's brands appear lost in one week and new in the next.
    """
    lines_df = open_tables(spark, source)["product_sales"].filter(
        all_not_null("store_id", SOLD_AT)
    )
    # Deduplicate to one row per store and day, so window size is bounded by days rather than line count.
    store_days_df = lines_df.select("store_id", day_of(SOLD_AT).alias("day")).distinct()
    previous_day = lag("day").over(Window.partitionBy("store_id").orderBy("day"))
    return store_days_df.select(
        "store_id",
        date_add(previous_day, 1).alias("gap_start"),
        date_sub("day", 1).alias("gap_end"),
        (datediff("day", previous_day) - 1).alias("gap_days"),
    ).filter(col("gap_days") >= min_gap_days)


def silent_stores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return active stores that reported no sales in the current week, with their prior-week sales."""
    tables = open_tables(spark, source)
    in_prior = prior_window(SOLD_AT, settings.run_date, settings.period_days)
    activity_df = (
        tables["product_sales"]
        .groupBy("store_id")
        .agg(
            F.max(SOLD_AT).alias("last_sale_at"),
            F.sum(when(in_prior, net_amount())).alias("prior_sales"),
        )
    )
    never_sold = col("last_sale_at").isNull()
    return (
        filter_active_stores(tables["stores"])
        .select("store_id")
        .distinct()
        .join(activity_df, "store_id", "left")
        .filter(never_sold | (col("last_sale_at") < settings.current_start))
        .select(
            "store_id",
            when(never_sold, "never_sold").otherwise("stopped").alias("status"),
            "last_sale_at",
            datediff(lit(settings.run_date), day_of("last_sale_at")).alias(
                "days_silent"
            ),
            to_money_or_zero("prior_sales").alias("prior_week_sales"),
        )
    )


def repeated_line_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the reported sales that come from duplicate receipt lines, per store and day.

    Lines are duplicates if they match on every column except `loaded_at`. The reports do not deduplicate them.

    Duplicates share a store and day, so one shuffle on those keys covers both detection and aggregation. Lines
    that would land in a skewed partition are instead pre-aggregated map-side and shuffled on all columns.
    """
    lines_df = open_tables(spark, source)["product_sales"].drop("loaded_at")
    num_partitions = spark._jconf.numShufflePartitions()
    is_skewed = _in_skewed_partition(lines_df, num_partitions)
    totals_df = _aggregate_unskewed_days(
        lines_df.filter(~is_skewed), num_partitions
    ).unionByName(_aggregate_skewed_days(lines_df.filter(is_skewed)))
    return totals_df.select(
        *_STORE_DAY_KEYS,
        "line_count",
        "surplus_lines",
        safe_divide("surplus_lines", "line_count").alias("surplus_share"),
        to_money_or_zero("surplus_sales").alias("surplus_sales"),
        "max_copies",
    )


def _in_skewed_partition(lines_df: DataFrame, num_partitions: int) -> Column:
    """Build a predicate for lines whose store and day hash to a skewed partition. Collects one count per partition."""
    partition_id = pmod(F.hash("store_id", day_of(SOLD_AT)), lit(num_partitions))
    partition_sizes = dict(lines_df.groupBy(partition_id).count().collect())
    skew_threshold = _SKEW_FACTOR * sum(partition_sizes.values()) / num_partitions
    return partition_id.isin(
        [index for index, size in partition_sizes.items() if size > skew_threshold]
    )


def _aggregate_unskewed_days(lines_df: DataFrame, num_partitions: int) -> DataFrame:
    """Compute totals for each store and day with duplicates, using one shuffle and one sort.

    Uses window functions over the sorted lines, since an aggregation would add two hash tables to the same task.
    """
    columns = [
        *_RECEIPT_COLUMNS,
        *(name for name in lines_df.columns if name not in _RECEIPT_COLUMNS),
    ]
    ordered_window = Window.partitionBy(*_STORE_DAY_KEYS).orderBy(*columns)
    full_day_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Duplicates tie in this ordering, so they share the rank of the first occurrence.
    copy_number = row_number().over(ordered_window) - rank().over(ordered_window) + 1
    return (
        lines_df.select(columns)
        .repartition(num_partitions, "store_id", day_of(SOLD_AT))
        .withColumn("sale_date", day_of(SOLD_AT))
        .withColumns(
            {"line_count": count("*").over(full_day_window), "copy_number": copy_number}
        )
        .filter(col("copy_number") > 1)
        .select(
            *_STORE_DAY_KEYS,
            "line_count",
            count("*").over(full_day_window).alias("surplus_lines"),
            F.sum(net_amount()).over(full_day_window).alias("surplus_sales"),
            F.max("copy_number").over(full_day_window).alias("max_copies"),
            row_number().over(ordered_window).alias("position"),
        )
        .filter(col("position") == 1)
        .drop("position")
    )


def _aggregate_skewed_days(lines_df: DataFrame) -> DataFrame:
    """Compute duplicate totals in two shuffles, so no task needs a whole day or every duplicate of a line."""
    duplicate_count = col("copies") - 1
    return (
        lines_df.groupBy(*lines_df.columns)
        .agg(count("*").alias("copies"))
        .groupBy("store_id", day_of(SOLD_AT).alias("sale_date"))
        .agg(
            F.sum("copies").alias("line_count"),
            F.sum(duplicate_count).alias("surplus_lines"),
            F.sum(when(duplicate_count > 0, net_amount() * duplicate_count)).alias(
                "surplus_sales"
            ),
            F.max("copies").alias("max_copies"),
        )
        .filter(col("surplus_lines") > 0)
    )
