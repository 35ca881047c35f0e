"""Data quality checks for links between menu items and catalogue products."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from tillwatch.functions.amounts import safe_divide, share_of_total
from tillwatch.functions.columns import all_not_null, is_true
from tillwatch.functions.dates import week_of
from tillwatch.operators.joins import salted_join
from tillwatch.operators.sampling import sample_stratified
from tillwatch.plans.link_log import (
    LINK,
    LOGGED_AT,
    LOG_ITEM_ID,
    LOG_PRODUCT_ID,
    get_latest_changes,
    extract_link_changes,
    flag_undone_links,
    select_user_names,
)
from tillwatch.plans.menu_items import (
    ITEM_ID,
    audit_candidates,
    get_automatic_links,
    brand_mismatch,
    get_catalogue_details,
    is_linked_automatically,
    size_mismatch,
)
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.tables import Source, open_tables


def autolink_category_agreement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a weekly confusion matrix of predicted versus linked product category for all automatic links."""
    tables = open_tables(spark, source)
    dated_items = tables["imported_products"].filter(all_not_null("link_date_filled"))
    return (
        get_automatic_links(
            dated_items, tables["categories"], tables["products"], settings
        )
        .groupBy(
            week_of("link_date_filled").alias("week_start"),
            "predicted_category",
            "tagged_category",
        )
        .agg(count("*").alias("item_count"))
        .withColumn(
            "share_of_predicted",
            share_of_total("item_count", "week_start", "predicted_category"),
        )
        .withColumn(
            "agrees", is_true(col("predicted_category") == col("tagged_category"))
        )
    )


def autolink_mismatches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find automatic links where the store-entered brand or package size differs from the linked product's."""
    tables = open_tables(spark, source)
    autolinked_items = tables["imported_products"].filter(
        is_linked_automatically(settings)
    )
    return (
        salted_join(
            autolinked_items,
            get_catalogue_details(tables["products"], tables["brands"]),
            "product_id",
        )
        .select(
            ITEM_ID,
            "product_id",
            brand_mismatch().alias("brand_mismatch"),
            size_mismatch().alias("size_mismatch"),
        )
        .filter(col("brand_mismatch") | col("size_mismatch"))
    )


def link_audit_stratified_sample(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample the current period's automatic links by predicted category, with weights, to cover small categories too."""
    candidates = audit_candidates(open_tables(spark, source), settings).select(
        ITEM_ID, "product_id", "predicted_category"
    )
    return sample_stratified(
        candidates,
        ITEM_ID,
        "predicted_category",
        settings.audit_stratum_size,
        settings.draw_seed,
    )


def unlink_rate_by_linker(
    spark: SparkSession, source: Source, within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute the share of links undone within the given interval, per week and linker (automatic or human)."""
    tables = open_tables(spark, source)
    events = tables["link_events"]
    link_keys = ("userid", LOG_ITEM_ID, LOG_PRODUCT_ID, LOGGED_AT)
    links = (
        events.filter((col("action") == LINK) & all_not_null(*link_keys))
        .select(*link_keys)
        .distinct()
    )
    return (
        flag_undone_links(links, events, within)
        .groupBy("userid", week_of(LOGGED_AT).alias("week_start"))
        .agg(count("*").alias("link_count"), count_if("undone").alias("undone_count"))
        .join(select_user_names(tables["app_users"]), "userid", "left")
        .select("userid", "week_start", "user_name", "link_count", "undone_count")
        .withColumn("undone_share", safe_divide("undone_count", "link_count"))
    )


def link_log_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find menu items whose stored link does not match their latest link or unlink event in the log."""
    tables = open_tables(spark, source)
    logged_links = get_latest_changes(
        extract_link_changes(tables["link_events"])
    ).select(
        col(LOG_ITEM_ID).alias(ITEM_ID),
        when(col("is_link"), col(LOG_PRODUCT_ID)).alias("logged_product_id"),
        col(LOGGED_AT).alias("last_event_at"),
    )
    drift_type = (
        when(col("logged_product_id").isNull(), "not_in_log")
        .when(col("product_id").isNull(), "not_in_table")
        .otherwise("different_product")
    )
    return (
        tables["imported_products"]
        .join(logged_links, ITEM_ID, "left")
        .filter(~col("product_id").eqNullSafe(col("logged_product_id")))
        .select(
            ITEM_ID,
            "product_id",
            "logged_product_id",
            drift_type.alias("drift"),
            "last_event_at",
        )
    )
