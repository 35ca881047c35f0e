"""Summary tables that are updated incrementally with each week's new data instead of being rebuilt.

New data is discovered by a streaming file source, so each run ingests every file not yet processed, regardless
of its rows' timestamps. Source files must therefore be immutable.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tillwatch.functions.columns import all_not_null, max_aggs, min_aggs, sums
from tillwatch.functions.dates import day_of, monday_of, week_of
from tillwatch.plans.brand_sales import (
    MARKET_BRAND_KEYS,
    PRODUCT_KEY,
    compute_brand_totals,
    build_run_date_alerts,
    aggregate_sale_dates,
)
from tillwatch.plans.receipt_lines import SOLD_AT, is_included_in_insights, net_amount
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.files import Location, join_path, exists, list_dir, write_text
from tillwatch.sources.parquet_tables import (
    rebalance_for_write,
    in_partitions,
    get_partition_values,
    write_table,
)
from tillwatch.sources.tables import Source, open_tables
from tillwatch.sources.upsert import Partitioning, UpsertTable, merge_by_aggregation
from tillwatch.sources.workspace import checkpoint, resolve_output_folder
from tillwatch.streaming.runner import CATCH_UP_TRIGGER, run_stream

_WEEK = timedelta(days=7)
_PRODUCT_DAY_KEY = ("state", PRODUCT_KEY, "sale_date")
_SELLER_KEY = [*_PRODUCT_DAY_KEY, "store_id"]
_DAILY_SALES_SCHEMA = """
    state string, insights_product_key bigint, sale_date date,
    line_count bigint, store_count bigint, net_sales decimal(38,4),
    first_arrival_week date, last_arrival_week date
"""
_SELLERS_SCHEMA = "state string, insights_product_key bigint, store_id bigint, load int, sale_date date"
_SALE_DATES_SCHEMA = """
    state string, category string, brand string, first_sale date, last_sale date, added_in date, changed_in date
"""


def _process_new_loads(
    stream_df: DataFrame,
    folder: str,
    run_date: date,
    process_load: Callable[[DataFrame, int, date], None],
) -> None:
    """Call `process_load` with each unprocessed load's rows, its id, and the Monday of the run it is attributed to.

    Each micro-batch is split into two loads: any backlog, loaded over a week before the table's first run, and the
    rest. The cutoff is persisted in `folder`, so a restart on another day splits a batch in the same way.
    """
    cutoff_path = join_path(folder, "backlog_until")
    if not list_dir(stream_df.sparkSession, cutoff_path):
        write_text(
            stream_df.sparkSession,
            join_path(cutoff_path, str(monday_of(run_date) - _WEEK)),
        )
    (backlog_until,) = map(
        date.fromisoformat, list_dir(stream_df.sparkSession, cutoff_path)
    )
    is_backlog = col("loaded_at") < backlog_until

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.filter(is_backlog).isEmpty():
            process_load(batch_df.filter(is_backlog), 2 * batch_id, backlog_until)
        process_load(
            batch_df.filter(~is_backlog), 2 * batch_id + 1, monday_of(run_date)
        )

    run_stream(
        stream_df.writeStream.foreachBatch(process_batch), folder, CATCH_UP_TRIGGER
    )


def _change_type(is_inserted: Column, is_updated: Column) -> Column:
    return (
        when(is_inserted, "inserted")
        .when(is_updated, "updated")
        .otherwise("unchanged")
        .alias("change_type")
    )


def _daily_measures() -> list[Column]:
    return [
        *sums("line_count", "net_sales"),
        *min_aggs("first_arrival_week"),
        *max_aggs("last_arrival_week"),
    ]


def _count_new_sellers(
    totals_df: DataFrame, sellers_path: str, load_id: int
) -> DataFrame:
    """Add `store_count`: 1 if no earlier load had the store for that product and date, so the counts are additive.

    New sellers are written to the load's own partition under `sellers_path`, which a retry overwrites. Reads of
    earlier loads are pruned to the sale dates present in this load.
    """
    spark = totals_df.sparkSession
    is_new = all_not_null("store_id")
    totals_df = checkpoint(totals_df)
    if exists(spark, sellers_path):
        partition_filter = in_partitions(
            "sale_date", get_partition_values(totals_df, col("sale_date"))
        )
        existing_df = (
            spark.read.schema(_SELLERS_SCHEMA)
            .parquet(sellers_path)
            .filter(partition_filter & (col("load") < load_id))
        )
        totals_df = checkpoint(totals_df.join(existing_df, _SELLER_KEY, "left"))
        is_new = is_new & col("load").isNull()
    new_sellers_df = rebalance_for_write(
        totals_df.filter(is_new).select(_SELLER_KEY), ["sale_date"]
    )
    write_table(
        new_sellers_df, join_path(sellers_path, f"load={load_id}"), ["sale_date"]
    )
    return totals_df.withColumn("store_count", is_new.cast("int"))


def daily_sales_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert daily product sales per state, restating days with late-arriving lines.

    Only the new files and the date partitions they affect are read. Returns the stored table with a `change_type`
    showing how each row was changed by data loaded since the Monday of the week before the run.
    """
    folder = resolve_output_folder(spark, output_dir, "daily_product_sales")
    table = UpsertTable(
        spark, folder, _DAILY_SALES_SCHEMA, Partitioning("sale_day", col("sale_date"))
    )
    measures = [*_daily_measures(), *sums("store_count")]

    def upsert_load(load_df: DataFrame, load_id: int, week: date) -> None:
        totals_df = _count_new_sellers(
            load_df.groupBy(_SELLER_KEY).agg(*_daily_measures()),
            join_path(folder, "sellers"),
            load_id,
        )
        table.upsert(
            totals_df.groupBy(*_PRODUCT_DAY_KEY).agg(*measures),
            merge_by_aggregation(_PRODUCT_DAY_KEY, measures),
            load_id,
        )

    lines_df = open_tables(spark, source).stream(
        "product_sales", CATCH_UP_TRIGGER.read_options
    )
    lines_df = lines_df.filter(
        is_included_in_insights() & all_not_null("state", PRODUCT_KEY, SOLD_AT)
    )
    arrival_cols = {
        name: week_of("loaded_at")
        for name in ("first_arrival_week", "last_arrival_week")
    }
    measure_cols = {"line_count": lit(1), "net_sales": net_amount(), **arrival_cols}
    lines_df = lines_df.withColumns(
        {"sale_date": day_of(SOLD_AT), **measure_cols}
    ).select(*_SELLER_KEY, *measure_cols, "loaded_at")
    _process_new_loads(lines_df, folder, settings.run_date, upsert_load)
    cutoff_week = monday_of(settings.run_date) - _WEEK
    change_type = _change_type(
        col("first_arrival_week") >= cutoff_week,
        col("last_arrival_week") >= cutoff_week,
    )
    return table.read().select(
        *_PRODUCT_DAY_KEY, "line_count", "store_count", "net_sales", change_type
    )


def _merge_sale_dates(stored: DataFrame, changes: DataFrame) -> DataFrame:
    is_unchanged = (col("old.first_sale") <= col("new.first_sale")) & (
        col("old.last_sale") >= col("new.last_sale")
    )
    changed_in = when(is_unchanged, col("old.changed_in")).otherwise(
        coalesce("new.changed_in", "old.changed_in")
    )
    return (
        stored.alias("old")
        .join(changes.alias("new"), list(MARKET_BRAND_KEYS), "full")
        .select(
            *MARKET_BRAND_KEYS,
            least("old.first_sale", "new.first_sale").alias("first_sale"),
            greatest("old.last_sale", "new.last_sale").alias("last_sale"),
            coalesce("old.added_in", "new.added_in").alias("added_in"),
            changed_in.alias("changed_in"),
        )
    )


def first_last_sale_merge(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge new sales into the stored first and last sale dates of each brand per state and category.

    Only the new files and the summary itself are used. Returns the summary with a `change_type` showing how this
    week's runs changed each row.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output_dir, "brand_sale_dates")
    table = UpsertTable(spark, folder, _SALE_DATES_SCHEMA)

    def upsert_load(load_df: DataFrame, load_id: int, week: date) -> None:
        changes_df = aggregate_sale_dates(load_df, tables["dim_product"], settings)
        table.upsert(
            changes_df.withColumns({"added_in": lit(week), "changed_in": lit(week)}),
            _merge_sale_dates,
            load_id,
        )

    sales_df = tables.stream(
        "fact_daily_product_sales", CATCH_UP_TRIGGER.read_options
    ).drop("sales", "quantity")
    _process_new_loads(sales_df, folder, settings.run_date, upsert_load)
    run_week = monday_of(settings.run_date)
    change_type = _change_type(
        col("added_in") == run_week, col("changed_in") == run_week
    )
    return table.read().select(
        *MARKET_BRAND_KEYS, "first_sale", "last_sale", change_type
    )


def incremental_share_shift(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the weekly brand alerts from the two periods and the stored sale dates, avoiding a full history scan.

    The `first_last_sale_merge` summary is updated first. It attributes past sales to the brand and category
    that their product had at load time.
    """
    tables = open_tables(spark, source)
    sale_dates_df = first_last_sale_merge(spark, tables, output_dir, settings)
    totals_df = compute_brand_totals(
        tables["fact_daily_product_sales"],
        tables["dim_product"],
        settings,
        sale_dates_df,
    )
    return build_run_date_alerts(totals_df, settings)
