"""Tests for the weekly batch: outputs, input failures, restarts and reruns."""

import pytest

from tests.support import override_tables, csv_records, get_file_mtimes
from tillwatch import Tables
from tillwatch.reports.batch import REPORTS, verify_published, weekly_monitoring_batch

RUN_PARTITION = "run_date=2024-07-01"


def outcomes(manifest_df):
    return {row.report: (row.status, row.row_count) for row in manifest_df.collect()}


def read_exports(output_dir):
    return {
        report: csv_records(output_dir / RUN_PARTITION / report) for report in REPORTS
    }


@pytest.fixture(scope="module")
def undisturbed(spark, sample_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("undisturbed")
    return outcomes(
        weekly_monitoring_batch(spark, sample_data, output_dir)
    ), read_exports(output_dir)


@pytest.mark.parametrize(
    ("report", "key", "descending"),
    [
        ("flagged_items", lambda record: record["flagged_date"], True),
        ("unlink_events", lambda record: record["eventdatepst"], False),
        (
            "brand_share_shift",
            lambda record: abs(float(record["brand_category_share_change"])),
            True,
        ),
        ("new_brand_stores", lambda record: (record["state"], record["brand"]), False),
        ("new_brand_in_state", lambda record: record["state"], False),
        ("new_brand_in_category", lambda record: record["category"], False),
        (
            "new_store_monitor",
            lambda record: float(record["avg_daily_store_sales"] or "inf"),
            True,
        ),
    ],
)
def test_reports_are_written_in_sort_order(undisturbed, report, key, descending):
    sort_keys = list(map(key, undisturbed[1][report]))
    assert len(set(sort_keys)) > 1 and sort_keys == sorted(
        sort_keys, reverse=descending
    )


def test_restart_reruns_only_report_with_missing_input(
    spark, sample_data, tmp_path, undisturbed
):
    baseline_outcomes, baseline_exports = undisturbed
    first_run_df = weekly_monitoring_batch(
        spark, override_tables(spark, sample_data, customers=None), tmp_path
    )
    assert outcomes(first_run_df) == {
        **baseline_outcomes,
        "new_store_monitor": ("failed", None),
    }
    assert [
        "customers" in row.error for row in first_run_df.collect() if row.error
    ] == [True]
    assert not (tmp_path / RUN_PARTITION / "new_store_monitor").exists()
    completed_mtimes = {
        report: get_file_mtimes(tmp_path / RUN_PARTITION / report)
        for report in REPORTS[:-1]
    }

    restart_outcomes = outcomes(
        weekly_monitoring_batch(spark, sample_data, tmp_path, restart=True)
    )
    assert restart_outcomes == {
        **baseline_outcomes,
        **{
            report: ("kept", baseline_outcomes[report][1])
            for report in completed_mtimes
        },
    }
    assert completed_mtimes == {
        report: get_file_mtimes(tmp_path / RUN_PARTITION / report)
        for report in completed_mtimes
    }
    assert read_exports(tmp_path) == baseline_exports
    assert outcomes(verify_published(spark, tmp_path)) == baseline_outcomes


def test_rerun_overwrites_all_reports_and_skips_downstream_of_failed_alert(
    spark, sample_data, tmp_path, undisturbed
):
    baseline_outcomes, baseline_exports = undisturbed
    weekly_monitoring_batch(spark, sample_data, tmp_path)
    invalid_source = override_tables(
        spark, sample_data, fact_daily_product_sales=lambda df: df.drop("quantity")
    )
    rerun_df = weekly_monitoring_batch(spark, invalid_source, tmp_path)
    assert outcomes(rerun_df) == {
        **baseline_outcomes,
        "brand_share_shift": ("failed", None),
        "new_brand_stores": ("skipped", None),
    }
    assert (
        "column quantity is missing"
        in rerun_df.filter("status = 'failed'").first().error
    )
    assert read_exports(tmp_path) == {
        **baseline_exports,
        "brand_share_shift": [],
        "new_brand_stores": [],
    }
    assert not any(
        (tmp_path / RUN_PARTITION / report).exists()
        for report in ("brand_share_shift", "new_brand_stores")
    )

    restart_outcomes = outcomes(
        weekly_monitoring_batch(spark, sample_data, tmp_path, restart=True)
    )
    assert [report for report in REPORTS if restart_outcomes[report][0] != "kept"] == [
        "brand_share_shift",
        "new_brand_stores",
    ]
    assert read_exports(tmp_path) == baseline_exports


def test_report_failing_mid_execution_leaves_no_partial_output(
    spark, sample_data, tmp_path
):
    def inject_row_errors(items_df):
        comments_expr = "if(imported_product_id % 10 = 0, raise_error('unreadable'), flag_comments) AS flag_comments"
        return items_df.selectExpr(
            *items_df.drop("flag_comments").columns, comments_expr
        )

    source = override_tables(spark, sample_data, imported_products=inject_row_errors)
    manifest_df = weekly_monitoring_batch(spark, source, tmp_path)
    assert [row.report for row in manifest_df.collect() if row.status == "failed"] == [
        "flagged_items"
    ]
    assert not (tmp_path / RUN_PARTITION / "flagged_items").exists()
    assert len(csv_records(tmp_path / RUN_PARTITION / "manifest")) == len(REPORTS)


def test_killed_rerun_leaves_no_stale_manifest(spark, empty_data, tmp_path):
    def simulate_kill(table):
        raise SystemExit

    first_outcomes = outcomes(weekly_monitoring_batch(spark, empty_data, tmp_path))
    with pytest.raises(SystemExit):
        weekly_monitoring_batch(spark, Tables(simulate_kill), tmp_path)
    assert csv_records(tmp_path / RUN_PARTITION / "manifest") == []
    assert (
        outcomes(weekly_monitoring_batch(spark, empty_data, tmp_path, restart=True))
        == first_outcomes
    )
