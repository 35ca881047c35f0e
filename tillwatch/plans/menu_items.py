"""Joins and predicates for store menu items and their linked catalogue products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from tillwatch.functions.columns import all_not_null
from tillwatch.functions.dates import trailing_window
from tillwatch.functions.text import (
    contains_ignore_case,
    normalize_text,
    normalize_package_size,
    parse_package_size,
)
from tillwatch.operators.joins import salted_join
from tillwatch.settings import Settings
from tillwatch.sources.tables import Tables

ITEM_ID = "imported_product_id"


def is_linked_automatically(settings: Settings) -> Column:
    """Check whether an item was linked by an automatic linker; null if `linked_by` is null."""
    return contains_ignore_case("linked_by", settings.auto_linker_mark)


def is_linked_recently(settings: Settings) -> Column:
    """Check whether an item was linked in the current period."""
    return trailing_window("link_date_filled", settings.run_date, settings.period_days)


def is_flagged_internally(settings: Settings) -> Column:
    """Check whether an item was flagged by internal staff; null if `flagged_by` is null."""
    return contains_ignore_case("flagged_by", settings.internal_domain)


def get_automatic_links(
    items: DataFrame, categories: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Return automatically linked items with `predicted_category` and the linked product's `tagged_*` columns."""
    predicted_categories = categories.select(
        col("category_id").alias("predicted_category_id"),
        col("category").alias("predicted_category"),
    )
    tagged_products = products.select(
        "product_id",
        col("product").alias("tagged_product_name"),
        col("category").alias("tagged_category"),
        col("original_brand_id").alias("tagged_brand"),
        concat("primary_trait_value_number", lit(" "), "primary_trait_name").alias(
            "tagged_package_size"
        ),
    )
    links = salted_join(
        items.filter(is_linked_automatically(settings)), tagged_products, "product_id"
    )
    return links.join(predicted_categories, "predicted_category_id")


def audit_candidates(tables: Tables, settings: Settings) -> DataFrame:
    """Return the current period's automatic links whose predicted category and product are both known."""
    recent_items = tables["imported_products"].filter(is_linked_recently(settings))
    return get_automatic_links(
        recent_items, tables["categories"], tables["products"], settings
    )


def catalogue_size() -> Column:
    """Normalize a catalogue product's package size for comparison with store-entered sizes."""
    return normalize_package_size("primary_trait_value_number", "primary_trait_name")


def get_catalogue_details(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Return each product's name, category, segment, brand and size for comparison with store-entered values."""
    return products.join(brands, "brand_id", "left").select(
        "product_id",
        col("product").alias("catalogue_name"),
        col("category").alias("catalogue_category"),
        col("segment").alias("catalogue_segment"),
        normalize_text("name").alias("catalogue_brand"),
        catalogue_size().alias("catalogue_size"),
    )


def brand_mismatch() -> Column:
    """Check whether brands differ for an item joined to `get_catalogue_details`; null if either is missing."""
    return normalize_text("brand") != col("catalogue_brand")


def size_mismatch() -> Column:
    """Check whether sizes differ for an item joined to `get_catalogue_details`; null if either cannot be parsed."""
    return parse_package_size("unit") != col("catalogue_size")


def get_product_brands(products: DataFrame, dim_brand: DataFrame) -> DataFrame:
    """Return catalogue products with their `category` and `brand` name. IDs that share a name count as one brand."""
    brand_names = dim_brand.filter(all_not_null("name")).select(
        "brand_id", col("name").alias("brand")
    )
    return products.join(brand_names, "brand_id").select(
        "product_id", "category", "brand"
    )


def join_item_brands(items: DataFrame, product_brands: DataFrame) -> DataFrame:
    """Join items to `get_product_brands` output, dropping the store-entered text columns."""
    return salted_join(
        items.select(ITEM_ID, "store_id", "product_id", "link_date"),
        product_brands,
        "product_id",
    )


def with_state(items: DataFrame, stores: DataFrame, how: str = "inner") -> DataFrame:
    """Add `state`, producing one row per item and distinct state that its store is listed in."""
    return salted_join(
        items, stores.select("store_id", "state").distinct(), "store_id", how
    )


def filter_to_known_stores(items: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep items whose store exists in `stores`, without duplicating rows."""
    return salted_join(items, stores.select("store_id"), "store_id", "left_semi")
