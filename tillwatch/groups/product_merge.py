"""Deduplicate the product catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from tillwatch.functions.columns import all_not_null
from tillwatch.functions.text import normalize_text
from tillwatch.operators.joins import broadcast_stored_if_small, salted_join
from tillwatch.plans.menu_items import ITEM_ID
from tillwatch.sources.files import Location, join_path
from tillwatch.sources.parquet_tables import store_table, write_table
from tillwatch.sources.tables import Source, open_tables
from tillwatch.sources.workspace import checkpoint, resolve_output_folder


def _with_item_count(
    products: DataFrame, items: DataFrame, count_col: str
) -> DataFrame:
    counts = items.groupBy("product_id").agg(count("*").alias(count_col))
    return products.join(counts, "product_id", "left").fillna(0, [count_col])


def find_duplicate_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return each product that has duplicates, with `items_before` and its group's `survivor_id` and `group_size`."""
    dedup_key = struct(
        normalize_text("product"),
        "brand_id",
        "category",
        "primary_trait_value_number",
        "primary_trait_name",
    )
    eligible = products.filter(
        normalize_text("product").isNotNull() & all_not_null("brand_id")
    )
    entries = _with_item_count(
        eligible.select("product_id", dedup_key.alias("entry")), items, "items_before"
    )
    survivor = min_by("product_id", struct(-col("items_before"), "product_id"))
    groups = entries.groupBy("entry").agg(
        survivor.alias("survivor_id"), count("*").alias("group_size")
    )
    duplicates = salted_join(entries, groups.filter(col("group_size") > 1), "entry")
    return duplicates.select("product_id", "survivor_id", "group_size", "items_before")


def duplicate_product_merge(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Merge duplicate catalogue products and reassign their menu items to the surviving product.

    Duplicates match on name (ignoring case and surrounding spaces), brand, category and package size. Products
    without a name or brand are never merged. The product with the most items survives; ties go to the smallest id.

    Writes the full `products` and `imported_products` tables to `merged_catalogue`, so it can be used as a source.
    `merged_ids` maps each removed id to its survivor. Returns all duplicates with item counts before and after.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output_dir, "merged_catalogue")
    products = tables["products"]
    items = tables["imported_products"]
    duplicates = checkpoint(find_duplicate_products(products, items))
    merged_ids = duplicates.filter(col("product_id") != col("survivor_id")).select(
        "product_id", "survivor_id"
    )
    merged_ids = broadcast_stored_if_small(
        store_table(merged_ids, join_path(folder, "merged_ids.parquet"))
    )

    write_table(
        products.join(merged_ids, "product_id", "left_anti"),
        join_path(folder, "products.parquet"),
    )
    remapped = salted_join(items, merged_ids, "product_id", "left", spread_by=[ITEM_ID])
    remapped = remapped.withColumn(
        "product_id", coalesce("survivor_id", "product_id")
    ).select(items.columns)
    return _with_item_count(
        duplicates,
        store_table(remapped, join_path(folder, "imported_products.parquet")),
        "items_after",
    )
