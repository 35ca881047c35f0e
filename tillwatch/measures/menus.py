"""Detail views behind the catalogue reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.columns import all_not_null
from tillwatch.operators.joins import salted_join
from tillwatch.operators.lists import collect_id_pages, format_ids
from tillwatch.operators.novelty import find_new_keys_since
from tillwatch.operators.sampling import sample_rows
from tillwatch.plans.link_log import (
    LOGGED_AT,
    LOG_ITEM_ID,
    LOG_PRODUCT_ID,
    get_log_product_details,
    select_user_names,
)
from tillwatch.plans.menu_items import (
    ITEM_ID,
    join_item_brands,
    get_product_brands,
    with_state,
)
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.tables import Source, Tables, open_tables


def _load_branded_items(tables: Tables) -> DataFrame:
    return join_item_brands(
        tables["imported_products"],
        get_product_brands(tables["products"], tables["dim_brand"]),
    )


def enriched_menu_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the menu items used by the new-brand reports, enriched with state and product category and brand."""
    tables = open_tables(spark, source)
    items_df = with_state(_load_branded_items(tables), tables["stores"])
    return items_df.select(
        ITEM_ID, "store_id", "state", "product_id", "category", "brand", "link_date"
    )


def brand_variations(spark: SparkSession, source: Source) -> DataFrame:
    """List each brand's menu item ids per state in the report format, paginated to limit cell length."""
    items_df = enriched_menu_items(spark, source).filter(all_not_null("state"))
    pages_df = collect_id_pages(items_df, ["state", "brand"], ITEM_ID)
    return pages_df.select(
        "state", "brand", "page", format_ids("ids").alias("variations")
    )


def new_brands_at_stores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the brands first linked on a store's menu during the last week, often a leading indicator of sales."""
    items_df = _load_branded_items(open_tables(spark, source))
    return find_new_keys_since(
        items_df, ["store_id", "brand"], "link_date", settings.current_start, "link_dt"
    )


def enriched_link_log(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich every link event with its user, product and brand names, including events that the export drops."""
    tables = open_tables(spark, source)
    events_df = tables["link_events"].join(
        select_user_names(tables["app_users"]), "userid", "left"
    )
    return salted_join(
        events_df,
        get_log_product_details(tables["products"], tables["brands"]),
        LOG_PRODUCT_ID,
        "left",
    ).select(
        LOGGED_AT,
        "action",
        "userid",
        "user_name",
        LOG_ITEM_ID,
        LOG_PRODUCT_ID,
        "catalog_product",
        "catalog_brand",
    )


def menu_spot_check(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample `audit_size` rows from all menu items, linked by any user or unlinked, as the audit's control group."""
    items_df = open_tables(spark, source)["imported_products"].select(
        ITEM_ID,
        "store_id",
        "name",
        "brand",
        "category",
        "unit",
        col("product_id").alias("linked_to"),
        "linked_by",
    )
    return sample_rows(items_df, ITEM_ID, settings.audit_size, settings.draw_seed)
