"""Weekly alerts on newly added stores."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from tillwatch.plans import new_stores
from tillwatch.reports.run_folder import RunFolder
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.files import Location
from tillwatch.sources.tables import Source, Tables, open_tables


def find_new_store_alerts(
    tables: Tables, run_dates: Sequence[date], settings: Settings
) -> DataFrame:
    """Build the `new_store_monitor` report for each run date, identified by the `week` column."""
    lines_df = tables.lines_dated(
        min(run_dates) - timedelta(settings.store_window_days),
        max(run_dates) - timedelta(1),
    )
    new_stores_df = new_stores.find_new_stores(tables["stores"], run_dates, settings)
    return new_stores.build_store_alerts(
        new_stores.receipts(lines_df, new_stores_df, tables["customers"], settings),
        new_stores.state_sales(lines_df, run_dates, settings),
        new_stores.compute_chain_sizes(tables["stores"]),
        settings,
    )


def new_store_monitor(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish last week's new stores that trigger a market share, demographics, delivery or chain alert."""
    report_df = find_new_store_alerts(
        open_tables(spark, source), [settings.run_date], settings
    ).drop("week")
    order_by = [desc_nulls_first("avg_daily_store_sales"), "store_id"]
    folder = RunFolder(spark, output_dir, settings.run_date)
    return folder.publish("new_store_monitor", report_df, order_by, only_if_rows=True)
