"""Streaming job over store menu items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwatch.functions.columns import all_not_null, min_aggs, sums
from tillwatch.plans.menu_items import (
    ITEM_ID,
    join_item_brands,
    get_product_brands,
    with_state,
)
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.files import Location
from tillwatch.sources.tables import Source, open_tables
from tillwatch.sources.upsert import UpsertTable, merge_by_aggregation
from tillwatch.sources.workspace import resolve_output_folder
from tillwatch.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream

_REGISTRY_SCHEMA = (
    "state string, brand string, link_dt timestamp_ntz, item_count bigint"
)


def stream_new_brand_in_state(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain a registry of each brand's first link per state and return this week's new (state, brand) pairs.

    The registry also retains old pairs, so a late-arriving item with an older link removes its pair from the result.
    """
    tables = open_tables(spark, source)
    group_keys = ("state", "brand")
    output_path = resolve_output_folder(spark, output_dir, "brand_state_registry")
    registry = UpsertTable(spark, output_path, _REGISTRY_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        static_tables = tables.reopened()
        products = get_product_brands(
            static_tables["products"], static_tables["dim_brand"]
        )
        items_with_state = with_state(
            join_item_brands(batch_df, products),
            static_tables["stores"].filter(all_not_null("state")),
        )
        updates = items_with_state.groupBy(*group_keys).agg(
            F.min("link_date").alias("link_dt"), count("*").alias("item_count")
        )
        registry.upsert(
            updates,
            merge_by_aggregation(
                group_keys, [*min_aggs("link_dt"), *sums("item_count")]
            ),
            batch_id,
        )

    items = tables.stream("imported_products", pace.read_options).select(
        ITEM_ID, "store_id", "product_id", "link_date"
    )
    run_stream(items.writeStream.foreachBatch(process_batch), output_path, pace)
    return registry.read().filter(col("link_dt") >= settings.current_start)
