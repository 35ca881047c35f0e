"""Rebuild each menu item's link history from the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillwatch.operators.sequences import minute_bucket, add_cumulative_aggregates
from tillwatch.plans.link_log import (
    EVENT_ORDER,
    LOGGED_AT,
    LOG_ITEM_ID,
    LOG_PRODUCT_ID,
    action_name,
    extract_link_changes,
)
from tillwatch.sources.files import Location
from tillwatch.sources.parquet_tables import store_table
from tillwatch.sources.tables import Source, open_tables
from tillwatch.sources.workspace import resolve_output_folder


def link_intervals(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Write the item-to-product link history: one row per link, valid until the menu item's next event.

    Skewed keys, such as an item that a faulty rule repeatedly links and unlinks, are distributed across tasks.
    """
    changes = extract_link_changes(open_tables(spark, source)["link_events"])
    enriched_changes = add_cumulative_aggregates(
        changes,
        [LOG_ITEM_ID],
        minute_bucket(LOGGED_AT),
        EVENT_ORDER,
        sum_before={"earlier_links": col("is_link").cast("int")},
        min_after={"next_event": struct(LOGGED_AT, "is_link")},
    )
    intervals = enriched_changes.filter("is_link").select(
        LOG_ITEM_ID,
        (col("earlier_links") + 1).cast("int").alias("link_number"),
        LOG_PRODUCT_ID,
        col(LOGGED_AT).alias("valid_from"),
        col("next_event")[LOGGED_AT].alias("valid_to"),
        action_name(col("next_event.is_link")).alias("ended_by"),
    )
    return store_table(
        intervals, resolve_output_folder(spark, output_dir, "link_history")
    )
