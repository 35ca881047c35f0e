"""Weekly reports on brands that appear in a state or category for the first time.

Both make two passes over the menu items. The first needs only dates and finds the few new pairs. The
second collects item IDs for only those pairs, which avoids building lists for established brands.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.joins import broadcast_if_small, salted_join
from tillwatch.operators.lists import collect_sorted_ids, format_ids
from tillwatch.operators.novelty import find_new_keys_since
from tillwatch.plans.menu_items import (
    ITEM_ID,
    join_item_brands,
    filter_to_known_stores,
    get_product_brands,
    with_state,
)
from tillwatch.reports.run_folder import RunFolder
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.files import Location
from tillwatch.sources.tables import Source, Tables, open_tables


def _list_variations(items_df: DataFrame, dimension_col: str) -> DataFrame:
    group_keys = [dimension_col, "brand", "link_dt"]
    return collect_sorted_ids(items_df, group_keys, ITEM_ID).select(
        *group_keys, format_ids("ids").alias("variations")
    )


def find_new_brands_in_states(tables: Tables, settings: Settings) -> DataFrame:
    """Build the `new_brand_in_state` report. An item is listed once per matching `stores` row in the state."""
    items_df = tables["imported_products"]
    store_states_df = tables["stores"].select("store_id", "state")
    products_df = get_product_brands(tables["products"], tables["dim_brand"]).drop(
        "category"
    )
    state_items_df = with_state(
        join_item_brands(items_df, products_df), tables["stores"]
    )
    new_pairs_df = find_new_keys_since(
        state_items_df,
        ["state", "brand"],
        "link_date",
        settings.current_start,
        "link_dt",
    )
    new_brand_items_df = join_item_brands(
        items_df, broadcast_if_small(salted_join(products_df, new_pairs_df, "brand"))
    )
    return _list_variations(
        salted_join(new_brand_items_df, store_states_df, ["store_id", "state"]), "state"
    )


def new_brand_in_state(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the brands first linked in a state during the last week, with all their menu items in that state."""
    report_df = find_new_brands_in_states(open_tables(spark, source), settings)
    folder = RunFolder(spark, output_dir, settings.run_date)
    return folder.publish("new_brand_in_state", report_df, ["state", "brand"])


def find_new_brands_in_categories(tables: Tables, settings: Settings) -> DataFrame:
    """Build the `new_brand_in_category` report. First link dates use known stores only; item lists cover all stores."""
    items_df = tables["imported_products"]
    pair_keys = ["category", "brand"]
    products_df = get_product_brands(tables["products"], tables["dim_brand"])
    known_store_items_df = filter_to_known_stores(
        join_item_brands(items_df, products_df), tables["stores"]
    )
    new_pairs_df = find_new_keys_since(
        known_store_items_df, pair_keys, "link_date", settings.current_start, "link_dt"
    )
    return _list_variations(
        join_item_brands(
            items_df,
            broadcast_if_small(salted_join(products_df, new_pairs_df, pair_keys)),
        ),
        "category",
    )


def new_brand_in_category(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the brands first linked in a catalogue category during the last week, with all their items in it."""
    report_df = find_new_brands_in_categories(open_tables(spark, source), settings)
    folder = RunFolder(spark, output_dir, settings.run_date)
    return folder.publish("new_brand_in_category", report_df, ["category", "brand"])
