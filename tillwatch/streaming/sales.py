"""Streaming jobs over the receipt line and daily product sales feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillwatch.functions.columns import all_not_null, sums
from tillwatch.functions.dates import closed_window, day_of, week_of
from tillwatch.plans import new_stores
from tillwatch.plans.brand_sales import (
    MARKET_BRAND_KEYS,
    compute_brand_totals,
    period_measures,
    build_run_date_alerts,
    sale_date_measures,
)
from tillwatch.plans.receipt_lines import SOLD_AT, is_delivery, net_amount
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.files import Location, join_path
from tillwatch.sources.tables import Source, open_tables
from tillwatch.sources.upsert import (
    Partitioning,
    UpsertTable,
    merge_by_aggregation,
    id_block_partitioning,
    replace_all,
)
from tillwatch.sources.workspace import resolve_output_folder
from tillwatch.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream

LATE_ARRIVAL_THRESHOLD = timedelta(hours=48)

_STORE_DAYS_SCHEMA = """
    store_id bigint, sale_date date,
    line_count bigint, delivery_lines bigint, late_lines bigint, net_sales decimal(38,4)
"""
_BRAND_TOTALS_SCHEMA = """
    state string, category string, brand string, in_prior boolean, in_current boolean,
    prior_sales decimal(38,4), prior_quantity bigint, current_sales decimal(38,4), current_quantity bigint,
    first_sale date, last_sale date
"""
_BRAND_ALERTS_SCHEMA = """
    week date, state string, category string, brand string, current_sales decimal(38,4), current_quantity bigint,
    current_brand_category_share double, brand_category_share_change double, current_aip double,
    first_sale date, last_sale date
"""
_RECEIPTS_SCHEMA = """
    week date, state string, company_id bigint, store_id bigint, receipt_id bigint,
    net_sales decimal(38,4), has_delivery boolean, has_demographics boolean, lacks_demographics boolean
"""
_STATE_SALES_SCHEMA = "week date, state string, state_sales decimal(38,4)"
_STORE_ALERTS_SCHEMA = """
    state string, company_id bigint, store_id bigint, is_chain string, num_stores_in_chain bigint,
    avg_daily_store_sales double, avg_daily_state_sales double, avg_daily_store_mkt_share double,
    perc_demo_trxns double, perc_delivery double
"""


def stream_store_daily_sales(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Incrementally aggregate receipt lines into daily net sales per store, with no cutoff for late data.

    Each micro-batch is aggregated and merged into the affected weekly partitions. Days are never finalized,
    so keeping the totals in Spark's state store would create a second, unbounded copy of the table.
    """
    output_path = resolve_output_folder(spark, output_dir, "store_daily_sales")
    group_keys = ("store_id", "sale_date")
    table = UpsertTable(
        spark,
        output_path,
        _STORE_DAYS_SCHEMA,
        Partitioning("sale_week", week_of("sale_date")),
    )
    aggregations = {
        "line_count": count("*"),
        "delivery_lines": count_if(is_delivery()),
        "late_lines": count_if(
            col("loaded_at") > col(SOLD_AT) + LATE_ARRIVAL_THRESHOLD
        ),
        "net_sales": F.sum(net_amount()),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.groupBy(*group_keys).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        table.upsert(
            updates, merge_by_aggregation(group_keys, sums(*aggregations)), batch_id
        )

    receipt_lines = (
        open_tables(spark, source)
        .stream("product_sales", pace.read_options)
        .filter(all_not_null("store_id", SOLD_AT))
        .select(
            "store_id", SOLD_AT, "loaded_at", "is_delivery", "base_price", "discount"
        )
        .withColumn("sale_date", day_of(SOLD_AT))
    )
    run_stream(receipt_lines.writeStream.foreachBatch(process_batch), output_path, pace)
    return table.read()


def stream_brand_share_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the run date's brand alerts, raising and retracting them as daily sales arrive.

    Each micro-batch is merged into the stored totals. One brand's sales affect its competitors' shares,
    so all alerts are then recomputed from those totals, which hold only one row per market and brand.
    """
    tables = open_tables(spark, source)
    output_path = resolve_output_folder(
        spark, output_dir, "live_brand_alerts", str(settings.run_date)
    )
    totals_table = UpsertTable(
        spark, join_path(output_path, "totals"), _BRAND_TOTALS_SCHEMA
    )
    merge_totals = merge_by_aggregation(
        MARKET_BRAND_KEYS, [*period_measures(), *sale_date_measures()]
    )
    alerts_table = UpsertTable(spark, output_path, _BRAND_ALERTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.upsert(
            compute_brand_totals(batch_df, tables.reopened()["dim_product"], settings),
            merge_totals,
            batch_id,
        )
        alerts_table.upsert(
            build_run_date_alerts(totals_table.read(), settings), replace_all, batch_id
        )

    daily_sales = tables.stream("fact_daily_product_sales", pace.read_options).drop(
        "loaded_at"
    )
    run_stream(daily_sales.writeStream.foreachBatch(process_batch), output_path, pace)
    return alerts_table.read()


def stream_new_store_monitor(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the run date's new-store alerts while the new stores' sales history is still arriving.

    New-store sales are stored at receipt grain, so a receipt or day that spans micro-batches counts once.
    For all other stores, only state-level totals are stored.
    """
    tables = open_tables(spark, source)
    weeks = [settings.run_date]
    output_path = resolve_output_folder(
        spark, output_dir, "live_store_alerts", str(settings.run_date)
    )
    receipts_schema = ", ".join(
        [
            _RECEIPTS_SCHEMA,
            *(f"{name} bigint" for name in new_stores.day_bitmap_columns(settings)),
        ]
    )
    receipts_table = UpsertTable(
        spark,
        join_path(output_path, "receipts"),
        receipts_schema,
        id_block_partitioning("receipt_id"),
    )
    state_sales_table = UpsertTable(
        spark, join_path(output_path, "state_sales"), _STATE_SALES_SCHEMA
    )
    merge_receipts = merge_by_aggregation(
        new_stores.RECEIPT_KEYS, new_stores.receipt_measures(settings)
    )
    merge_state_sales = merge_by_aggregation(
        new_stores.STATE_WEEK_KEYS, sums("state_sales")
    )
    alerts_table = UpsertTable(spark, output_path, _STORE_ALERTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        static_tables = tables.reopened()
        added_stores = new_stores.find_new_stores(
            static_tables["stores"], weeks, settings
        )
        chain_sizes = new_stores.compute_chain_sizes(static_tables["stores"])
        receipts_table.upsert(
            new_stores.receipts(
                batch_df, added_stores, static_tables["customers"], settings
            ),
            merge_receipts,
            batch_id,
        )
        state_sales_table.upsert(
            new_stores.state_sales(batch_df, weeks, settings),
            merge_state_sales,
            batch_id,
        )
        alerts_table.upsert(
            new_stores.build_store_alerts(
                receipts_table.read(), state_sales_table.read(), chain_sizes, settings
            ),
            replace_all,
            batch_id,
        )

    in_window = closed_window(SOLD_AT, settings.run_date, settings.store_window_days)
    receipt_lines = (
        tables.stream("product_sales", pace.read_options)
        .filter(in_window)
        .drop(*new_stores.UNUSED_COLUMNS)
    )
    run_stream(receipt_lines.writeStream.foreachBatch(process_batch), output_path, pace)
    return alerts_table.read()
