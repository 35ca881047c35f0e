"""Weekly alerts on brand market share shifts, with a follow-up report on the contributing stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.functions.amounts import to_money
from tillwatch.plans.brand_sales import (
    MARKET_BRAND_KEYS,
    compute_brand_totals,
    build_run_date_alerts,
)
from tillwatch.plans.receipt_lines import (
    filter_lines_to_brands,
    aggregate_store_periods,
)
from tillwatch.reports.run_folder import RunFolder
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.files import Location
from tillwatch.sources.parquet_tables import store_table
from tillwatch.sources.tables import Source, Tables, open_tables
from tillwatch.sources.workspace import resolve_output_folder

# The follow-up report reads a Parquet copy of the alerts because CSV cannot distinguish empty strings from nulls.
_SAVED_ALERTS = "kept_brand_alerts"


def find_share_shifts(tables: Tables, settings: Settings) -> DataFrame:
    """Build the `brand_share_shift` report."""
    totals_df = compute_brand_totals(
        tables["fact_daily_product_sales"], tables["dim_product"], settings
    )
    return build_run_date_alerts(totals_df, settings)


def brand_share_shift(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the top brands whose share of a state's category changed sharply, largest change first."""
    folder = RunFolder(spark, output_dir, settings.run_date)
    alerts_df = store_table(
        find_share_shifts(open_tables(spark, source), settings),
        folder.path(_SAVED_ALERTS),
    )
    order_by = [F.abs("brand_category_share_change").desc(), *MARKET_BRAND_KEYS]
    return folder.publish(
        "brand_share_shift", alerts_df, order_by, only_if_rows=True, stored=True
    )


def find_new_brand_stores(
    alerts_df: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Build the `new_brand_stores` report, aggregating across each brand's alerted categories in a state."""
    lines_df = filter_lines_to_brands(
        tables.lines_dated(settings.prior_start), tables["dim_product"], alerts_df
    )
    return (
        aggregate_store_periods(lines_df, ["state", "brand"], settings)
        .filter(~col("in_prior"))
        .select(
            "state", "brand", "store_id", to_money("current_sales").alias("new_sales")
        )
    )


def follow_up_kept_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: Location,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish `new_brand_stores` for the alerts that `brand_share_shift` saved in the same output folder."""
    folder = RunFolder(spark, output_dir, settings.run_date)
    alerts_df = spark.read.parquet(folder.path(_SAVED_ALERTS))
    report_df = find_new_brand_stores(alerts_df, open_tables(spark, source), settings)
    if alerts_df.isEmpty():
        folder.withdraw("new_brand_stores")
        return report_df.limit(0)
    return folder.publish("new_brand_stores", report_df, ["state", "brand", "store_id"])


def new_brand_stores(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the brand alerts, then the stores that sold an alerted brand this week but not the week before."""
    tables = open_tables(spark, source)
    output_dir = resolve_output_folder(spark, output_dir)
    brand_share_shift(spark, tables, output_dir, settings)
    return follow_up_kept_alerts(spark, tables, output_dir, settings)
