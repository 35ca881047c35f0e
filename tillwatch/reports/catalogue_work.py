"""Weekly exports for the catalogue team: externally flagged items, unlink events and a sample of automatic links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, lit

from tillwatch.functions.dates import trailing_window
from tillwatch.operators.joins import salted_join
from tillwatch.operators.sampling import sample_rows
from tillwatch.plans.link_log import LOGGED_AT, LOG_ITEM_ID, enrich_unlinks
from tillwatch.plans.menu_items import ITEM_ID, audit_candidates, is_flagged_internally
from tillwatch.reports.run_folder import RunFolder
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.files import Location
from tillwatch.sources.tables import Source, Tables, open_tables


def find_flagged_items(tables: Tables, settings: Settings) -> DataFrame:
    """Build the `flagged_items` report, with one row per item and matching `stores` row."""
    flagged_df = tables["imported_products"].filter(
        col("flagged")
        & trailing_window("flagged_date", settings.run_date, settings.period_days)
        & ~is_flagged_internally(settings)
    )
    return salted_join(
        flagged_df, tables["stores"].select("store_id", "state"), "store_id"
    ).select(
        "state",
        col("name").alias("product_name"),
        "brand",
        "vendor",
        "category",
        "product_type",
        "unit",
        "flagged_date",
        "flag_comments",
        "flagged_by",
        concat(lit(settings.item_url_prefix), ITEM_ID).alias(
            "link_to_imported_product"
        ),
        ITEM_ID,
        "store_id",
        "flagged",
    )


def flagged_items(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the menu items flagged by external users in the last week, newest first."""
    report_df = find_flagged_items(open_tables(spark, source), settings)
    folder = RunFolder(spark, output_dir, settings.run_date)
    return folder.publish("flagged_items", report_df, [desc("flagged_date"), ITEM_ID])


def find_unlink_events(tables: Tables, settings: Settings) -> DataFrame:
    """Build the `unlink_events` report, with one row per unlink event and `stores` row matching its item."""
    recent_events_df = tables.dated(
        "link_events", LOGGED_AT, settings.days_ago(settings.unlink_days)
    )
    return enrich_unlinks(recent_events_df, tables)


def unlink_events(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish recent unlink events with their user, item, state and previously linked product, oldest first."""
    report_df = find_unlink_events(open_tables(spark, source), settings)
    folder = RunFolder(spark, output_dir, settings.run_date)
    return folder.publish("unlink_events", report_df, [LOGGED_AT, LOG_ITEM_ID])


def draw_link_audit(tables: Tables, settings: Settings) -> DataFrame:
    """Build the `link_audit_sample` report of store-entered fields (`pos_`) and linked product fields (`tagged_`)."""
    candidates_df = audit_candidates(tables, settings).select(
        ITEM_ID,
        col("name").alias("pos_product_name"),
        col("category").alias("pos_category"),
        "predicted_category",
        col("brand").alias("pos_brand"),
        col("vendor").alias("pos_vendor"),
        col("unit").alias("pos_package_size"),
        "tagged_product_name",
        "tagged_category",
        "tagged_brand",
        "tagged_package_size",
        "linked_by",
        "link_date_filled",
    )
    return sample_rows(candidates_df, ITEM_ID, settings.audit_size, settings.draw_seed)


def link_audit_sample(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a reproducible random sample of last week's automatic links for a manual audit."""
    report_df = draw_link_audit(open_tables(spark, source), settings)
    folder = RunFolder(spark, output_dir, settings.run_date)
    return folder.publish("link_audit_sample", report_df, [ITEM_ID], only_if_rows=True)
