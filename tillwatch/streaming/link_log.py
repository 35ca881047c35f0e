"""Streaming jobs over the link and unlink event log."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from tillwatch.functions.columns import all_not_null, is_true, min_aggs, sums
from tillwatch.functions.dates import seconds_between, week_of
from tillwatch.operators.joins import broadcast_if_small, salted_join
from tillwatch.operators.sequences import (
    merge_sessions,
    minute_bucket,
    sessionize,
    add_cumulative_aggregates,
)
from tillwatch.plans.link_log import (
    LINK,
    LOGGED_AT,
    LOG_ITEM_ID,
    LOG_PRODUCT_ID,
    UNLINK,
    action_name,
    enrich_unlinks,
    is_automatic_user,
    get_latest_changes,
    extract_link_changes,
    select_user_names,
)
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.files import Location, join_path, exists
from tillwatch.sources.parquet_tables import (
    rebalance_for_write,
    in_partitions,
    get_partition_values,
    write_table,
)
from tillwatch.sources.tables import Source, open_tables
from tillwatch.sources.upsert import (
    MergeOnReadTable,
    Partitioning,
    UpsertTable,
    merge_by_aggregation,
)
from tillwatch.sources.workspace import resolve_output_folder
from tillwatch.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream

QUICK_UNLINK_WINDOW = timedelta(hours=24)
SESSION_GAP = timedelta(minutes=30)

_ITEM_PRODUCT_KEYS = (LOG_ITEM_ID, LOG_PRODUCT_ID)
_CURRENT_LINKS_SCHEMA = "importedproductid bigint, productid bigint, last_action string, last_event_at timestamp_ntz"
_QUICK_UNLINKS_SCHEMA = """
    importedproductid bigint, productid bigint,
    linked_at timestamp_ntz, unlinked_at timestamp_ntz, seconds_linked bigint
"""
_SESSIONS_SCHEMA = """
    userid bigint, session_start timestamp_ntz, session_end timestamp_ntz,
    event_count bigint, link_count bigint, unlink_count bigint
"""


def stream_unlink_events(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append incoming unlink events to a table, with the same enrichment as the weekly export.

    Each micro-batch overwrites its own partition, so replays are idempotent. Joining per batch lets a
    small batch look up only the items it needs; a stream-static join would shuffle all items every time.
    """
    tables = open_tables(spark, source)
    output_path = resolve_output_folder(spark, output_dir, "live_unlinks")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            enrich_unlinks(batch_df, tables.reopened()),
            join_path(output_path, "rows", f"batch={batch_id}"),
        )

    events = tables.stream("link_events", pace.read_options)
    run_stream(
        events.filter(col("action") == UNLINK).writeStream.foreachBatch(process_batch),
        output_path,
        pace,
    )
    return spark.read.parquet(join_path(output_path, "rows")).drop("batch")


def _to_current_links(changes: DataFrame) -> DataFrame:
    return get_latest_changes(changes).select(
        LOG_ITEM_ID,
        when(col("is_link"), col(LOG_PRODUCT_ID)).alias(LOG_PRODUCT_ID),
        action_name(col("is_link")).alias("last_action"),
        col(LOGGED_AT).alias("last_event_at"),
    )


def _keep_latest_link(layers: DataFrame) -> DataFrame:
    events = layers.withColumnsRenamed(
        {"last_action": "action", "last_event_at": LOGGED_AT}
    )
    return _to_current_links(extract_link_changes(events))


def stream_current_links(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each menu item's current link from the log. Late-arriving events never overwrite newer ones."""
    output_path = resolve_output_folder(spark, output_dir, "current_links")
    table = MergeOnReadTable(
        spark, output_path, _CURRENT_LINKS_SCHEMA, _keep_latest_link
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(_to_current_links(batch_df), batch_id)

    changes = extract_link_changes(
        open_tables(spark, source).stream("link_events", pace.read_options)
    )
    run_stream(changes.writeStream.foreachBatch(process_batch), output_path, pace)
    return table.read()


def find_quick_unlinks(changes: DataFrame) -> DataFrame:
    """Return links undone within 24 hours and their unlink times, given the output of `extract_link_changes`."""
    unlinked_at = when(~col("is_link"), col(LOGGED_AT))
    # On equal timestamps an unlink sorts before the link, so only strictly later unlinks match.
    order_by = [LOGGED_AT, "is_link"]
    return (
        add_cumulative_aggregates(
            changes,
            _ITEM_PRODUCT_KEYS,
            minute_bucket(LOGGED_AT),
            order_by,
            min_after={"unlinked_at": unlinked_at},
        )
        .filter(
            col("is_link")
            & (col("unlinked_at") <= col(LOGGED_AT) + QUICK_UNLINK_WINDOW)
        )
        .select(*_ITEM_PRODUCT_KEYS, col(LOGGED_AT).alias("linked_at"), "unlinked_at")
        .withColumn("seconds_linked", seconds_between("linked_at", "unlinked_at"))
    )


def _archive_and_load_nearby_events(
    batch_df: DataFrame, archive_path: str
) -> DataFrame:
    """Archive a micro-batch's events and return them with the previously archived events they could match.

    Only the weekly partitions within a day of the batch's events are read. A replayed batch is archived
    again, which is safe because duplicate events count only once.
    """
    spark = batch_df.sparkSession
    candidate_events = batch_df
    events_with_week = batch_df.withColumn("event_week", week_of(LOGGED_AT))
    if exists(spark, archive_path):
        boundary_weeks = array(
            week_of(col(LOGGED_AT) - QUICK_UNLINK_WINDOW),
            week_of(col(LOGGED_AT) + QUICK_UNLINK_WINDOW),
        )
        weeks = get_partition_values(
            batch_df.select(explode(boundary_weeks).alias("week")), col("week")
        )
        archived_events = (
            spark.read.schema(events_with_week.schema)
            .parquet(archive_path)
            .filter(in_partitions("event_week", weeks))
        )
        matching_events = salted_join(
            archived_events,
            broadcast_if_small(batch_df.select(*_ITEM_PRODUCT_KEYS).distinct()),
            _ITEM_PRODUCT_KEYS,
            "left_semi",
        )
        candidate_events = batch_df.union(matching_events.select(batch_df.columns))
    rebalance_for_write(events_with_week, ["event_week"]).write.mode(
        "append"
    ).partitionBy("event_week").parquet(archive_path)
    return candidate_events


def stream_quick_unlinks(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Detect links that are undone within 24 hours, an early sign of a faulty linking rule.

    A link and its unlink are matched once both have arrived, regardless of arrival order.
    """
    output_path = resolve_output_folder(spark, output_dir, "quick_unlinks")
    table = UpsertTable(
        spark,
        output_path,
        _QUICK_UNLINKS_SCHEMA,
        Partitioning("link_week", week_of("linked_at")),
    )
    keep_earliest = merge_by_aggregation(
        [*_ITEM_PRODUCT_KEYS, "linked_at"], min_aggs("unlinked_at", "seconds_linked")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidate_events = _archive_and_load_nearby_events(
            batch_df, join_path(output_path, "events")
        )
        table.upsert(find_quick_unlinks(candidate_events), keep_earliest, batch_id)

    events = open_tables(spark, source).stream("link_events", pace.read_options)
    changes = extract_link_changes(events).filter(all_not_null(LOG_PRODUCT_ID))
    run_stream(changes.writeStream.foreachBatch(process_batch), output_path, pace)
    return table.read()


def stream_reviewer_sessions(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Sessionize human reviewers' events and count the links and unlinks in each session.

    An inactivity gap of more than 30 minutes ends a session. A late event can extend a session or merge two.
    """
    tables = open_tables(spark, source)
    output_path = resolve_output_folder(spark, output_dir, "work_sessions")
    count_columns = {
        "event_count": lit(1),
        "link_count": is_true(col("action") == LINK).cast("int"),
        "unlink_count": is_true(col("action") == UNLINK).cast("int"),
    }
    merge_fn = partial(
        merge_sessions, keys=["userid"], gap=SESSION_GAP, measures=sums(*count_columns)
    )
    table = MergeOnReadTable(spark, output_path, _SESSIONS_SCHEMA, merge_fn)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reviewers = select_user_names(tables.reopened()["app_users"]).filter(
            ~is_automatic_user(settings)
        )
        reviewer_events = batch_df.join(reviewers, "userid", "left_semi").withColumns(
            count_columns
        )
        table.upsert(
            sessionize(
                reviewer_events,
                ["userid"],
                LOGGED_AT,
                SESSION_GAP,
                sums(*count_columns),
            ),
            batch_id,
        )

    events = tables.stream("link_events", pace.read_options).select(
        "userid", "action", LOGGED_AT
    )
    run_stream(
        events.filter(all_not_null(LOGGED_AT)).writeStream.foreachBatch(process_batch),
        output_path,
        pace,
    )
    return table.read()
