"""Test the query plan properties that let reports scale: few scans, column pruning and predicate pushdown."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import configured, get_executed_plan
from tillwatch import Settings, Tables
from tillwatch.analysis.brands import brand_period_compare
from tillwatch.history.backfills import replay_share_shifts
from tillwatch.loads import receipts
from tillwatch.operators import joins
from tillwatch.plans.receipt_lines import with_demographics
from tillwatch.quality.links import link_audit_stratified_sample
from tillwatch.quality.source_tables import orphan_key_audit
from tillwatch.reports.brand_alerts import find_share_shifts
from tillwatch.reports.catalogue_work import (
    draw_link_audit,
    find_flagged_items,
    find_unlink_events,
)
from tillwatch.reports.store_alerts import find_new_store_alerts

SETTINGS = Settings()


@pytest.fixture
def source(spark, sample_data):
    """Yield the sample tables with automatic broadcast joins disabled, so they are planned as large tables."""
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield Tables.in_folder(spark, sample_data)


def find_file_scans(df, table):
    return re.findall(rf"FileScan .*/{table}\.parquet.*", get_executed_plan(df))


def test_brand_alerts_scan_each_date_range_once_and_prune_historical_amounts(source):
    recent_scan, history_scan = find_file_scans(
        find_share_shifts(source, SETTINGS), "fact_daily_product_sales"
    )
    assert (
        "GreaterThanOrEqual(sold_on,2024-06-17)" in recent_scan
        and "loaded_at" not in recent_scan
    )
    assert "LessThan(sold_on,2024-06-17)" in history_scan
    assert history_scan.endswith(
        "struct<state:string,insights_product_key:bigint,sold_on:date>"
    )


def test_multi_week_backfill_scans_daily_sales_once(source):
    assert (
        len(
            find_file_scans(
                replay_share_shifts(source, 25, SETTINGS), "fact_daily_product_sales"
            )
        )
        == 1
    )


def test_all_foreign_keys_of_a_table_are_audited_in_one_scan(spark, source):
    assert len(find_file_scans(orphan_key_audit(spark, source), "product_sales")) == 1


def test_receipts_are_aggregated_in_one_scan(spark, source, monkeypatch):
    monkeypatch.setattr(receipts, "store_table", lambda df, path: df)
    assert (
        len(find_file_scans(receipts.receipt_totals(spark, source), "product_sales"))
        == 1
    )


def test_null_customer_keys_do_not_cause_partition_skew(spark, source):
    lines_df = source["product_sales"]
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        enriched_df = with_demographics(
            lines_df, source["customers"], ["store_id", "receipt_id"]
        )
        rows = enriched_df.select("customer_key", spark_partition_id()).collect()
    null_key_counts = Counter(
        partition_id for customer_key, partition_id in rows if customer_key is None
    )
    assert (
        len(rows) == lines_df.count()
        and max(null_key_counts.values()) < null_key_counts.total() / 4
    )


def test_date_filters_are_pushed_down_to_file_scans(spark, source):
    store_alerts_df = find_new_store_alerts(source, [SETTINGS.run_date], SETTINGS)
    for df, table, lower_bound in [
        (
            find_flagged_items(source, SETTINGS),
            "imported_products",
            "flagged_date,2024-06-24",
        ),
        (
            find_unlink_events(source, SETTINGS),
            "link_events",
            "eventdatepst,2024-06-23",
        ),
        (
            draw_link_audit(source, SETTINGS),
            "imported_products",
            "link_date_filled,2024-06-24",
        ),
        (
            brand_period_compare(spark, source),
            "fact_daily_product_sales",
            "sold_on,2024-06-17",
        ),
        (store_alerts_df, "product_sales", "transaction_date_local,2024-06-01"),
    ]:
        assert find_file_scans(df, table) and all(
            f"GreaterThanOrEqual({lower_bound}" in scan
            for scan in find_file_scans(df, table)
        )


def test_sample_limits_are_applied_before_shuffle(spark, source):
    assert "TakeOrderedAndProject" in get_executed_plan(
        draw_link_audit(source, SETTINGS)
    )
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(link_audit_stratified_sample(spark, source)),
    )


@pytest.mark.parametrize(
    "report",
    [find_flagged_items, find_unlink_events, draw_link_audit, find_share_shifts],
)
def test_no_broadcast_when_all_tables_exceed_size_limit(source, report, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert "Broadcast" not in get_executed_plan(report(source, SETTINGS))
