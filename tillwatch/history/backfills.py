"""Backfill the weekly reports for multiple run dates. Each backfill reads its input once, not once per week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    rank,
    sequence,
    when,
)

from tillwatch.functions.columns import all_not_null, min_aggs, sums
from tillwatch.functions.dates import day_of, week_of
from tillwatch.operators.joins import salted_join
from tillwatch.plans.brand_sales import (
    MARKET_BRAND_KEYS,
    filter_valid_sales,
    aggregate_by_brand,
    period_measures,
    sale_date_measures,
    build_share_shift_alerts,
    with_period_columns,
    with_sale_dates,
)
from tillwatch.plans.menu_items import join_item_brands, get_product_brands
from tillwatch.reports.store_alerts import find_new_store_alerts
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.files import Location
from tillwatch.sources.parquet_tables import overwrite_date_partitions, store_table
from tillwatch.sources.tables import Source, Tables, open_tables
from tillwatch.sources.workspace import resolve_output_folder


def past_run_dates(settings: Settings, weeks: int) -> list[date]:
    """Return the dates of the last `weeks` weekly runs, ending with the current run date."""
    if weeks < 1:
        raise ValueError("a backfill needs at least one week")
    return [settings.days_ago(7 * weeks_ago) for weeks_ago in reversed(range(weeks))]


def replay_share_shifts(tables: Tables, weeks: int, settings: Settings) -> DataFrame:
    """Recompute brand alerts for the last `weeks` runs, using only the rows loaded by the start of each run.

    Runs are indexed from 0. Sales are pre-aggregated by three run indices: the first run they were available to,
    and the last runs in which they fall in the current and prior periods. Only the aggregates are exploded per run.
    """
    first_run_date = past_run_dates(settings, weeks)[0]
    last_run_index = weeks - 1

    def run_index_as_of(day: Column) -> Column:
        return greatest(
            floor(datediff(day, lit(first_run_date)) / 7).cast("int"), lit(-1)
        )

    last_unavailable_date = day_of(
        col("loaded_at") - timedelta(hours=settings.run_hour, microseconds=1)
    )
    run_bounds = {
        "seen_from": run_index_as_of(last_unavailable_date) + 1,
        "current_until": run_index_as_of(date_add("sold_on", settings.period_days)),
        "prior_until": run_index_as_of(date_add("sold_on", 2 * settings.period_days)),
    }
    sales = with_sale_dates(
        filter_valid_sales(tables["fact_daily_product_sales"])
    ).withColumns(run_bounds)
    measures = [*sums("sales", "quantity"), *sale_date_measures()]
    totals = aggregate_by_brand(
        sales.filter(col("seen_from") <= last_run_index),
        tables["dim_product"],
        settings,
        measures,
        list(run_bounds),
    )

    # Sales older than both periods are still assigned to their first run, so they count towards first/last sale dates.
    runs = sequence(
        "seen_from", greatest("seen_from", least("prior_until", lit(last_run_index)))
    )
    in_current = col("run") <= col("current_until")
    in_prior = ~in_current & (col("run") <= col("prior_until"))
    cumulative_window = Window.partitionBy(*MARKET_BRAND_KEYS).orderBy("run")
    weekly_totals = (
        with_period_columns(
            totals.withColumn("run", explode(runs)), in_prior, in_current
        )
        .groupBy("run", *MARKET_BRAND_KEYS)
        .agg(*period_measures(), *sale_date_measures())
        .withColumns(
            {
                "week": date_add(lit(first_run_date), col("run") * 7),
                "first_sale": F.min("first_sale").over(cumulative_window),
                "last_sale": F.max("last_sale").over(cumulative_window),
            }
        )
    )
    return build_share_shift_alerts(weekly_totals, settings)


def brand_share_shift_backfill(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
    weeks: int = 25,
) -> DataFrame:
    """Backfill point-in-time brand alerts for past weeks, overwriting only those weeks' partitions."""
    alerts = replay_share_shifts(open_tables(spark, source), weeks, settings)
    path = resolve_output_folder(spark, output_dir, "brand_alert_history")
    return overwrite_date_partitions(
        alerts, path, "week", past_run_dates(settings, weeks)
    )


def new_store_monitor_backfill(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
    weeks: int = 9,
) -> DataFrame:
    """Backfill new-store alerts for past weeks from the current tables, overwriting only those weeks' partitions."""
    run_dates = past_run_dates(settings, weeks)
    alerts = find_new_store_alerts(open_tables(spark, source), run_dates, settings)
    return overwrite_date_partitions(
        alerts,
        resolve_output_folder(spark, output_dir, "store_alert_history"),
        "week",
        run_dates,
    )


def new_brand_pairs_backfill(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Write each brand's first appearance in each state and category, with the date of the Monday report covering it.

    `entry_rank` orders a brand's states by first appearance, and separately its categories.
    """
    tables = open_tables(spark, source)
    items = join_item_brands(
        tables["imported_products"],
        get_product_brands(tables["products"], tables["dim_brand"]),
    )
    store_states = (
        tables["stores"].groupBy("store_id").agg(collect_set("state").alias("states"))
    )
    # Explode each item into one row for its category, then one for each state its store is listed in.
    pair_values = posexplode(concat(array("category"), "states")).alias(
        "place", "pair_value"
    )
    pair_keys = ("pair_type", "pair_value", "brand")
    pairs = (
        salted_join(items, store_states, "store_id")
        .select("brand", "link_date", pair_values)
        .filter(all_not_null("pair_value"))
        .withColumn("pair_type", when(col("place") == 0, "category").otherwise("state"))
        .groupBy(*pair_keys, date_add(week_of("link_date"), 7).alias("week"))
        .agg(F.min("link_date").alias("link_dt"), count("*").alias("item_count"))
        .groupBy(*pair_keys)
        .agg(
            *min_aggs("link_dt", "week"),
            *sums("item_count"),
            min_by("item_count", "week").alias("first_week_items")
        )
        .filter(all_not_null("link_dt"))
        .withColumn(
            "entry_rank",
            rank().over(Window.partitionBy("pair_type", "brand").orderBy("link_dt")),
        )
    )
    return store_table(
        pairs, resolve_output_folder(spark, output_dir, "brand_pair_history")
    )
