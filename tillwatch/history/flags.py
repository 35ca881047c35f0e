"""Flag outcomes and turnaround times, derived from the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit, struct, when

from tillwatch.functions.columns import all_not_null
from tillwatch.functions.dates import seconds_between
from tillwatch.operators.joins import salted_join
from tillwatch.operators.sequences import minute_bucket, add_cumulative_aggregates
from tillwatch.plans.link_log import LINK, LOGGED_AT, LOG_ITEM_ID, UNLINK
from tillwatch.plans.menu_items import ITEM_ID
from tillwatch.sources.tables import Source, open_tables

# Tie-break order for events with the same timestamp. Flags sort last, so only a strictly later event is a response.
_FLAG_WORKFLOW_ACTIONS = [LINK, UNLINK, "Approve", "Flag"]


def flag_turnaround(spark: SparkSession, source: Source) -> DataFrame:
    """Report each flag's response and turnaround time, and whether its item is still flagged.

    The response is the item's next link, unlink or approval, and may cover several flags. Events are deduplicated.
    """
    tables = open_tables(spark, source)
    actions = lit(_FLAG_WORKFLOW_ACTIONS)
    events = tables["link_events"].filter(
        col("action").isin(_FLAG_WORKFLOW_ACTIONS)
        & all_not_null(LOG_ITEM_ID, LOGGED_AT)
    )
    events = events.select(
        LOG_ITEM_ID,
        LOGGED_AT,
        array_position(actions, col("action")).cast("int").alias("kind"),
    )
    is_flag = col("kind") == len(_FLAG_WORKFLOW_ACTIONS)
    order_cols = [LOGGED_AT, "kind"]
    responses = {"next": when(~is_flag, struct(*order_cols))}
    flags = add_cumulative_aggregates(
        events, [LOG_ITEM_ID], minute_bucket(LOGGED_AT), order_cols, min_after=responses
    ).filter(is_flag)
    items = tables["imported_products"].select(
        col(ITEM_ID).alias(LOG_ITEM_ID), "flagged"
    )
    return salted_join(flags, items, LOG_ITEM_ID, "left").select(
        LOG_ITEM_ID,
        col(LOGGED_AT).alias("flagged_at"),
        get(actions, col("next.kind") - 1).alias("answer"),
        col("next")[LOGGED_AT].alias("answered_at"),
        seconds_between(LOGGED_AT, col("next")[LOGGED_AT]).alias("seconds_to_answer"),
        col("flagged").alias("still_flagged"),
    )
