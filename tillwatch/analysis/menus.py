"""Store menu analyses: catalogue link coverage, product variations and the backlog of flagged items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from tillwatch.functions.amounts import safe_divide
from tillwatch.functions.columns import all_not_null, is_true
from tillwatch.functions.dates import day_of
from tillwatch.operators.joins import salted_join
from tillwatch.operators.lists import collect_sorted_ids, collect_id_pages
from tillwatch.plans.menu_items import (
    ITEM_ID,
    is_flagged_internally,
    is_linked_automatically,
    is_linked_recently,
    with_state,
)
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.tables import Source, open_tables


def link_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize linked, automatically linked and flagged menu items per store.

    A dangling item references a product that is missing from the catalogue.
    """
    tables = open_tables(spark, source)
    items = tables["imported_products"].select(
        ITEM_ID,
        "store_id",
        "product_id",
        "flagged",
        is_linked_automatically(settings).alias("automatic"),
        is_linked_recently(settings).alias("recent"),
    )
    catalogue = tables["products"].select("product_id", lit(True).alias("in_catalogue"))
    is_linked = is_true("in_catalogue")
    is_unlinked = col("product_id").isNull()
    return (
        salted_join(items, catalogue, "product_id", "left", spread_by=[ITEM_ID])
        .groupBy("store_id")
        .agg(
            count("*").alias("item_count"),
            count_if(is_linked).alias("linked_items"),
            count_if(~is_linked & ~is_unlinked).alias("dangling_items"),
            count_if(is_unlinked).alias("unlinked_items"),
            count_if(is_linked & col("automatic")).alias("auto_linked_items"),
            count_if(is_linked & col("recent")).alias("recently_linked_items"),
            count_if("flagged").alias("flagged_items"),
        )
        .withColumn("linked_share", safe_divide("linked_items", "item_count"))
    )


def product_variations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each catalogue product's sorted menu item IDs, with distinct store and name counts.

    The IDs are stored in one array, which holds at most about 250 million. `product_variation_pages` has no limit.
    """
    tables = open_tables(spark, source)
    linked_items = tables["imported_products"].filter(all_not_null("product_id"))
    product_stats = linked_items.groupBy("product_id").agg(
        count("*").alias("item_count"),
        count_distinct("store_id").alias("store_count"),
        count_distinct("name").alias("name_count"),
        F.min("link_date").alias("first_link"),
        F.max("link_date").alias("last_link"),
    )
    return (
        tables["products"]
        .select("product_id")
        .join(product_stats, "product_id", "left")
        .join(
            collect_sorted_ids(linked_items, ["product_id"], ITEM_ID),
            "product_id",
            "left",
        )
        .fillna(0, ["item_count", "store_count", "name_count"])
        .select(*product_stats.columns, coalesce("ids", array()).alias("item_ids"))
    )


def product_variation_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Paginate each catalogue product's sorted menu item IDs to keep row size bounded."""
    tables = open_tables(spark, source)
    pages = collect_id_pages(
        tables["imported_products"].filter(all_not_null("product_id")),
        ["product_id"],
        ITEM_ID,
    )
    return salted_join(
        pages, tables["products"], "product_id", "left_semi"
    ).withColumnRenamed("ids", "item_ids")


def flag_backlog(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count open flags by state, origin and age band, including those too old for the weekly export."""
    tables = open_tables(spark, source)
    is_internal = is_flagged_internally(settings)
    origin = (
        when(is_internal, "internal")
        .when(~is_internal, "external")
        .otherwise("unknown")
    )
    age = datediff(lit(settings.run_date), day_of("flagged_date"))
    age_band = (
        when(age <= 7, "week")
        .when(age <= 30, "month")
        .when(age > 30, "older")
        .otherwise("undated")
    )
    return (
        with_state(
            tables["imported_products"].filter("flagged"), tables["stores"], "left"
        )
        .groupBy("state", origin.alias("origin"), age_band.alias("age_band"))
        .agg(
            count("*").alias("item_count"),
            count_if(col("product_id").isNull()).alias("unlinked_items"),
            count_distinct("store_id").alias("store_count"),
            F.min("flagged_date").alias("oldest_flag"),
        )
    )
