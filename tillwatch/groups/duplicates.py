"""Find catalogue entries to merge by grouping transitive matches into connected components."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, zeroifnull

from tillwatch.functions.columns import all_not_null, min_aggs
from tillwatch.functions.text import normalize_text
from tillwatch.operators.components import connected_components
from tillwatch.operators.joins import salted_join
from tillwatch.operators.partners import find_cooccurrences
from tillwatch.plans.link_log import LINK, LOG_ITEM_ID, LOG_PRODUCT_ID
from tillwatch.plans.menu_items import join_item_brands, with_state
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.tables import Source, open_tables


def confused_product_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group catalogue products that menu items are repeatedly relinked between.

    Two products are confused if at least two items have each been linked to both. `group_id` is the smallest
    product id in the connected component, and `confused_with` counts a product's direct neighbours.
    """
    tables = open_tables(spark, source)
    links = (
        tables["link_events"]
        .filter(col("action") == LINK)
        .withColumnRenamed(LOG_PRODUCT_ID, "product_id")
    )
    valid_links = salted_join(
        links, tables["products"].select("product_id"), "product_id", "left_semi"
    )
    cooccurrences = find_cooccurrences(
        valid_links, holder=LOG_ITEM_ID, member="product_id"
    )
    groups = connected_components(cooccurrences.links).withColumnRenamed(
        "node", "product_id"
    )
    groups_with_size = salted_join(
        groups,
        groups.groupBy("group_id").agg(count("*").alias("group_size")),
        "group_id",
    )
    return salted_join(
        groups_with_size,
        cooccurrences.counts.toDF("product_id", "confused_with"),
        "product_id",
    )


def brand_alias_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group brand ids that refer to the same brand under different spellings or former ids.

    Ids are aliases if they share a name in either brand table, ignoring case and surrounding spaces, or if a
    product was reassigned from one to the other. The house brand is excluded from name matching.
    """
    tables = open_tables(spark, source)
    all_brands = tables["brands"].union(tables["dim_brand"])
    products = tables["products"]
    brand_ids = all_brands.select("brand_id").distinct()

    names = all_brands.withColumn("name", normalize_text("name")).filter(
        col("name") != settings.house_brand.lower()
    )
    name_edges = names.join(
        names.groupBy("name").agg(F.min("brand_id").alias("first_id")), "name"
    ).drop("name")
    rebrand_edges = products.select("brand_id", "original_brand_id").distinct()
    for id_col in rebrand_edges.columns:
        rebrand_edges = rebrand_edges.join(
            all_brands.select(col("brand_id").alias(id_col)), id_col, "left_semi"
        )
    aliases = connected_components(name_edges.union(rebrand_edges)).withColumnRenamed(
        "node", "brand_id"
    )

    members = brand_ids.join(aliases, "brand_id", "left").withColumn(
        "group_id", coalesce("group_id", "brand_id")
    )
    groups = (
        members.join(products.groupBy("brand_id").count(), "brand_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            zeroifnull(F.sum("count")).alias("group_products"),
        )
    )
    return members.join(groups, "group_id").select("brand_id", *groups.columns)


def false_new_brands(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List brands that appear new to a state this week but were already present under an alias.

    `known_as` is the first alias linked in that state, and `known_since` is its first link date.
    """
    tables = open_tables(spark, source)
    pair_keys = ("state", "brand")
    names = (
        tables["dim_brand"]
        .filter(all_not_null("name"))
        .withColumnRenamed("name", "brand")
    )
    brands = names.join(brand_alias_groups(spark, tables, settings), "brand_id").select(
        "brand_id", "brand", "group_id"
    )
    items = join_item_brands(
        tables["imported_products"], tables["products"].select("product_id", "brand_id")
    )
    first_links = (
        with_state(items, tables["stores"])
        .filter(all_not_null("state", "link_date"))
        .groupBy("state", "brand_id")
        .agg(F.min("link_date").alias("link_dt"))
        .join(brands, "brand_id")
    )
    first_alias = struct(
        col("link_dt").alias("known_since"), col("brand").alias("known_as")
    )
    return (
        first_links.withColumn(
            "first", F.min(first_alias).over(Window.partitionBy("state", "group_id"))
        )
        .groupBy(*pair_keys)
        .agg(*min_aggs("link_dt", "first"))
        .select(*pair_keys, "link_dt", "first.known_as", "first.known_since")
        .filter(
            (col("link_dt") >= settings.current_start)
            & (col("known_since") < settings.current_start)
        )
    )
