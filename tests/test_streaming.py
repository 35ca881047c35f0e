"""Streams that get their rows in several batches, out of order, with stops and crashes in between."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.messy_tables import generate_messy_rows
from tests.rows import (
    ACME_SHARE_GAIN_ROWS,
    CURRENT_DAY,
    CUSTOMERS,
    PRIOR_DAY,
    TWO_BRANDS,
    link_event_row,
    daily_sales_row,
    menu_item_row,
    receipt_line_row,
    store_row,
)
from tests.support import (
    append_rows,
    assert_matches_definition,
    parse_timestamp,
    get_file_mtimes,
    values,
)
from tillwatch import Tables
from tillwatch.sources import upsert
from tillwatch.streaming import link_log, menus, sales
from tillwatch.streaming.runner import Pace

ONE_FILE_PER_TRIGGER = Pace(max_files=1)
SOURCE_TABLE_BY_JOB = {
    link_log.stream_unlink_events: "link_events",
    link_log.stream_current_links: "link_events",
    link_log.stream_quick_unlinks: "link_events",
    link_log.stream_reviewer_sessions: "link_events",
    menus.stream_new_brand_in_state: "imported_products",
    sales.stream_store_daily_sales: "product_sales",
    sales.stream_brand_share_alerts: "fact_daily_product_sales",
    sales.stream_new_store_monitor: "product_sales",
}


@pytest.fixture
def feed(spark, tables, tmp_path):
    """Sets a stream up over static tables. Calling the result adds rows and lets the stream catch up."""

    def set_up(job, **static):
        source = tables(**static)

        def deliver(*rows):
            append_rows(source, SOURCE_TABLE_BY_JOB[job], rows)
            return job(spark, source, tmp_path)

        return deliver

    return set_up


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB)
def test_no_row_is_lost_or_doubled_by_a_stop_or_a_crash(
    spark, tables, tmp_path, monkeypatch, job
):
    rows = generate_messy_rows(seed=2)
    followed = SOURCE_TABLE_BY_JOB[job]
    source = tables(**{**rows, followed: rows[followed][0::3]})
    assert_matches_definition(
        job(spark, source, tmp_path, pace=ONE_FILE_PER_TRIGGER), job.__name__, source
    )
    append_rows(source, followed, rows[followed][1::3])
    append_rows(source, followed, rows[followed][2::3])

    write_text = upsert.write_text

    def die_before_noting_the_batch(session, path, *text):
        if "/applied/" in path:
            raise OSError("lost the file system")
        write_text(session, path, *text)

    if job is not link_log.stream_unlink_events:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost the file system"
        ):
            patch.setattr(upsert, "write_text", die_before_noting_the_batch)
            job(spark, source, tmp_path, pace=ONE_FILE_PER_TRIGGER)
    job(spark, source, tmp_path, pace=ONE_FILE_PER_TRIGGER)

    # Without its commit record, Spark delivers the last batch a second time.
    for record in [*tmp_path.rglob("commits/2"), *tmp_path.rglob("commits/.2.crc")]:
        record.unlink()
    assert assert_matches_definition(
        job(spark, source, tmp_path, pace=ONE_FILE_PER_TRIGGER), job.__name__, source
    )
    assert list(tmp_path.rglob("commits/2"))


def test_a_brand_alert_is_withdrawn_when_only_a_rival_gets_rows(feed):
    deliver = feed(sales.stream_brand_share_alerts, dim_product=TWO_BRANDS)
    assert values(deliver(*ACME_SHARE_GAIN_ROWS), "brand") == ["Acme", "Birch"]
    assert deliver(daily_sales_row(2, CURRENT_DAY, 50)).isEmpty()


def test_a_receipt_in_two_batches_counts_once_and_a_store_alert_can_be_withdrawn(feed):
    deliver = feed(
        sales.stream_new_store_monitor,
        stores=[store_row(1, CURRENT_DAY)],
        customers=CUSTOMERS,
    )
    delivered = receipt_line_row(1, PRIOR_DAY, is_delivery=1)
    assert values(
        deliver(delivered, receipt_line_row(2, PRIOR_DAY, 1_000_000)), "perc_delivery"
    ) == [1.0]
    assert values(
        deliver(delivered, receipt_line_row(1, PRIOR_DAY, receipt_id=2)),
        "perc_delivery",
    ) == [0.5]
    assert deliver(
        *(receipt_line_row(1, PRIOR_DAY, receipt_id=number) for number in range(3, 11))
    ).isEmpty()


def test_a_late_item_with_an_older_link_withdraws_its_brand(feed):
    catalogue = {
        "products": [{"product_id": 1, "brand_id": 1}],
        "dim_brand": [{"brand_id": 1, "name": "Acme"}],
    }
    deliver = feed(
        menus.stream_new_brand_in_state,
        stores=[store_row(1), store_row(1)],
        **catalogue,
    )
    assert values(
        deliver(menu_item_row(1, link_date=CURRENT_DAY), menu_item_row(2)),
        "brand",
        "item_count",
    ) == [("Acme", 2)]
    assert deliver(menu_item_row(3, link_date=PRIOR_DAY)).isEmpty()


def test_a_late_event_does_not_overwrite_the_current_link(feed):
    deliver = feed(link_log.stream_current_links)
    assert values(
        deliver(link_event_row("Link", CURRENT_DAY, productid=2)), "productid"
    ) == [2]
    assert values(
        deliver(
            link_event_row("Unlink", CURRENT_DAY),
            link_event_row("Link", PRIOR_DAY, productid=3),
        ),
        "productid",
    ) == [2]


def test_an_unlink_may_arrive_before_its_link_and_lie_in_the_next_week(feed):
    deliver = feed(link_log.stream_quick_unlinks)
    assert deliver(link_event_row("Unlink", "2024-06-24 12:00")).isEmpty()
    links = link_event_row("Link", "2024-06-23 12:00"), link_event_row(
        "Link", "2024-06-23 11:59"
    )
    assert values(deliver(*links), "seconds_linked") == [86_400]
    assert values(
        deliver(link_event_row("Unlink", "2024-06-24 00:00")), "seconds_linked"
    ) == [43_200, 43_260]


def test_a_late_event_unites_two_sessions(feed):
    deliver = feed(link_log.stream_reviewer_sessions, app_users=[{"id": 1}])
    assert (
        deliver(
            link_event_row("Link", "2024-06-23 23:30"),
            link_event_row("Unlink", "2024-06-24 00:30"),
        ).count()
        == 2
    )
    united = deliver(link_event_row("Approve", "2024-06-24 00:00"))
    assert values(united, *united.columns) == [
        (
            1,
            parse_timestamp("2024-06-23 23:30"),
            parse_timestamp("2024-06-24 00:30"),
            3,
            1,
            1,
        )
    ]


@pytest.mark.parametrize(
    "job", [link_log.stream_current_links, link_log.stream_reviewer_sessions]
)
def test_one_new_event_writes_one_row_and_leaves_the_rest_of_the_table_alone(
    spark, feed, tmp_path, job
):
    deliver = feed(job, app_users=[{"id": 1}])
    deliver(
        *(
            link_event_row(
                "Link",
                parse_timestamp(PRIOR_DAY) - timedelta(hours=key),
                importedproductid=key,
            )
            for key in range(2000)
        )
    )
    before = {
        path: stamp
        for path, stamp in get_file_mtimes(tmp_path).items()
        if path.suffix == ".parquet"
    }
    assert deliver(link_event_row("Unlink", f"{PRIOR_DAY} 00:10")).count() == 2000
    assert before.items() <= get_file_mtimes(tmp_path).items()
    assert (
        spark.read.parquet(
            *map(str, set(tmp_path.rglob("*.parquet")) - set(before))
        ).count()
        == 1
    )


def test_a_file_that_was_written_long_before_it_arrives_is_not_skipped(
    spark, tables, tmp_path
):
    source = tables(product_sales=[receipt_line_row(1, PRIOR_DAY)])
    sales.stream_store_daily_sales(spark, source, tmp_path)
    append_rows(source, "product_sales", [receipt_line_row(1, PRIOR_DAY)])
    os.utime(source / "product_sales.parquet" / "part-001.parquet", (86_400, 86_400))
    assert values(
        sales.stream_store_daily_sales(spark, source, tmp_path), "line_count"
    ) == [2]


def test_each_batch_sees_the_static_tables_as_they_are_then(spark, tables, monkeypatch):
    source = tables(
        stores=[store_row(1)],
        app_users=[{"id": 1}],
        link_events=[link_event_row("Unlink", PRIOR_DAY)],
    )
    append_rows(source, "link_events", [link_event_row("Unlink", PRIOR_DAY)])
    write_table = link_log.write_table

    def write_and_then_learn_of_the_item(rows, path):
        write_table(rows, path)
        append_rows(
            source,
            "imported_products",
            [menu_item_row(1)] if path.endswith("batch=0") else [],
        )

    monkeypatch.setattr(link_log, "write_table", write_and_then_learn_of_the_item)
    assert (
        link_log.stream_unlink_events(spark, source, pace=ONE_FILE_PER_TRIGGER).count()
        == 1
    )


def test_placeholder_dates_are_days_like_any_other(feed):
    deliver = feed(sales.stream_store_daily_sales)
    lines = [
        receipt_line_row(1, "0001-01-01"),
        receipt_line_row(1, "9999-12-31 23:59:59"),
    ]
    deliver(*lines)
    assert values(deliver(*lines), "sale_date", "line_count") == [
        (date.min, 2),
        (date.max, 2),
    ]


def test_a_running_stream_follows_a_table_in_the_catalog(spark, tables, tmp_path):
    lines = Tables.in_folder(
        spark, tables(product_sales=[receipt_line_row(1, PRIOR_DAY)])
    )["product_sales"]
    lines.write.saveAsTable("product_sales")
    source = Tables.in_catalog(spark, "default")
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            sales.stream_store_daily_sales,
            spark,
            source,
            tmp_path,
            Pace(every_seconds=1),
        )
        while not spark.streams.active and not job.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                lines.write.insertInto("product_sales")
                query.processAllAvailable()
            finally:
                query.stop()
    assert values(job.result(), "line_count") == [2]
