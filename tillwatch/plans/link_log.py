"""Transformations for the link/unlink event log, which contains duplicate and out-of-order events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillwatch.functions.columns import all_not_null, is_true
from tillwatch.functions.text import contains_ignore_case
from tillwatch.operators.joins import prefilter_lookup, salted_join
from tillwatch.operators.sequences import flag_followed_within
from tillwatch.settings import Settings
from tillwatch.sources.tables import Tables

LOG_ITEM_ID = "importedproductid"
LOG_PRODUCT_ID = "productid"
LOGGED_AT = "eventdatepst"
LINK, UNLINK = "Link", "Unlink"

# Sort order for an item's events. A relink logs its unlink and link in the same second, so unlinks sort first on ties.
EVENT_ORDER = (LOGGED_AT, "is_link", LOG_PRODUCT_ID)


def action_name(is_link: Column) -> Column:
    """Map `is_link` to the log's action name, or null if there is no event."""
    return when(is_link, LINK).when(~is_link, UNLINK)


def extract_link_changes(events: DataFrame) -> DataFrame:
    """Return link and unlink events with a non-null item ID and timestamp, replacing `action` with `is_link`."""
    valid_events = events.filter(
        col("action").isin(LINK, UNLINK) & all_not_null(LOG_ITEM_ID, LOGGED_AT)
    )
    return valid_events.withColumn("is_link", col("action") == LINK).select(
        LOG_ITEM_ID, *EVENT_ORDER
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest `extract_link_changes` row per item. This is a max, so its output can be re-aggregated."""
    latest = changes.groupBy(LOG_ITEM_ID).agg(F.max(struct(*EVENT_ORDER)).alias("last"))
    return latest.select(LOG_ITEM_ID, "last.*")


def flag_undone_links(
    links: DataFrame, events: DataFrame, horizon: timedelta
) -> DataFrame:
    """Add `undone`: whether an unlink of the item, with the same or a null product ID, followed within `horizon`."""
    unlinks = events.filter((col("action") == UNLINK) & all_not_null(LOGGED_AT))
    null_product_unlinks = unlinks.filter(col(LOG_PRODUCT_ID).isNull())
    flagged = flag_followed_within(
        links, unlinks, [LOG_ITEM_ID, LOG_PRODUCT_ID], LOGGED_AT, horizon, "by_named"
    )
    flagged = flag_followed_within(
        flagged, null_product_unlinks, [LOG_ITEM_ID], LOGGED_AT, horizon, "by_unnamed"
    )
    return flagged.select(
        *links.columns, (col("by_named") | col("by_unnamed")).alias("undone")
    )


def select_user_names(app_users: DataFrame) -> DataFrame:
    """Select user IDs and names as `userid` and `user_name` for joining to the log."""
    return app_users.select(col("id").alias("userid"), col("name").alias("user_name"))


def is_automatic_user(settings: Settings) -> Column:
    """Check whether `user_name` identifies an automatic linker; false if it is null."""
    return is_true(contains_ignore_case("user_name", settings.auto_linker_mark))


def get_log_product_details(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Return each product's catalogue attributes, keyed by the log's product ID column."""
    return products.join(brands, "brand_id", "left").select(
        col("product_id").alias(LOG_PRODUCT_ID),
        col("product").alias("catalog_product"),
        col("name").alias("catalog_brand"),
        "primary_trait_value",
        col("category").alias("catalog_category"),
        col("segment").alias("catalog_segment"),
    )


def enrich_unlinks(events: DataFrame, tables: Tables) -> DataFrame:
    """Enrich unlink events with their user, item, state and the product they were unlinked from.

    Events with no matching user, item or store are dropped; an unmatched product or brand leaves its columns null.
    """
    free_text_cols = ("vendor", "product_type", "category", "brand", "unit")
    items = tables["imported_products"].select(
        col("imported_product_id").alias(LOG_ITEM_ID),
        "store_id",
        col("name").alias("imported_product_name"),
        *(col(column).alias(f"ip_{column}") for column in free_text_cols),
        "link_date",
        "linked_by",
    )
    catalogue = get_log_product_details(tables["products"], tables["brands"])
    unlinks = events.filter(col("action") == UNLINK)
    with_products = salted_join(
        unlinks.join(select_user_names(tables["app_users"]), "userid"),
        catalogue,
        LOG_PRODUCT_ID,
        "left",
    )
    with_items = salted_join(
        with_products, prefilter_lookup(items, unlinks.select(LOG_ITEM_ID)), LOG_ITEM_ID
    )
    return salted_join(
        with_items, tables["stores"].select("store_id", "state"), "store_id"
    ).select(
        "user_name",
        "action",
        LOGGED_AT,
        "unlinksource",
        LOG_ITEM_ID,
        "state",
        *items.drop(LOG_ITEM_ID, "store_id").columns,
        *catalogue.drop(LOG_PRODUCT_ID).columns,
        is_true(col("link_date") < col(LOGGED_AT)).cast("int").alias("link_first_flag"),
    )
