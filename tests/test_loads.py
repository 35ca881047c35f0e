"""Test loads and backfills for idempotency, weekly incremental runs and late-arriving rows."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.rows import (
    ACME_SHARE_GAIN_ROWS,
    PRIOR_DAY,
    TWO_BRANDS,
    daily_sales_row,
    receipt_line_row,
)
from tests.support import (
    append_rows,
    assert_matches_definition,
    assert_same_rows,
    get_file_mtimes,
    parse_date,
    values,
)
from tillwatch import Settings, Tables
from tillwatch.history.backfills import (
    brand_share_shift_backfill,
    new_store_monitor_backfill,
)
from tillwatch.loads.exports import menu_csv_roundtrip
from tillwatch.loads.receipts import receipt_line_load
from tillwatch.loads.weekly_upserts import (
    daily_sales_upsert,
    first_last_sale_merge,
    incremental_share_shift,
)
from tillwatch.reports.brand_alerts import find_share_shifts
from tillwatch.sources import upsert

NEXT_WEEK_SETTINGS = Settings(run_date=parse_date("2024-07-08"))


def replace_daily_sales(rows, source_dir):
    """Append daily sales rows, delete the first file to simulate expiry, and return the source directory."""
    append_rows(source_dir, "fact_daily_product_sales", rows)
    (source_dir / "fact_daily_product_sales.parquet" / "part-000.parquet").unlink()
    return source_dir


@pytest.mark.parametrize(
    "job",
    [menu_csv_roundtrip, receipt_line_load, daily_sales_upsert, first_last_sale_merge],
)
def test_load_is_idempotent(spark, messy_data, tmp_path, job):
    job(spark, messy_data, tmp_path)
    assert_matches_definition(
        job(spark, messy_data, tmp_path), job.__name__, messy_data
    )


def test_each_receipt_line_is_either_accepted_or_quarantined_unchanged(
    spark, messy_data, tmp_path
):
    receipt_line_load(spark, messy_data, tmp_path)
    lines_df = Tables.in_folder(spark, messy_data)["product_sales"]
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/receipt_lines/shelf={status}")
        for status in ("accepted", "quarantine")
    )
    assert_same_rows(
        accepted_df.select(lines_df.columns)
        .union(rejected_df.select(lines_df.columns))
        .collect(),
        lines_df.collect(),
    )
    assert accepted_df.filter(
        "outcome <> 'accepted' OR sale_date <> date(transaction_date_local)"
    ).isEmpty()
    assert set(values(rejected_df, "outcome")) == {
        "no_time",
        "no_state",
        "no_store",
        "no_product",
        "no_amount",
    }


def test_next_week_upsert_restates_past_days_and_counts_run_morning_rows_once(
    spark, tables, tmp_path
):
    source_dir = tables(
        product_sales=[
            receipt_line_row(1, "2024-04-02", loaded_at="2024-04-02"),
            receipt_line_row(1, "2024-05-02", loaded_at="2024-05-02"),
            receipt_line_row(1, "2024-07-01", loaded_at="2024-07-01 04:00"),
        ]
    )
    daily_sales_upsert(spark, source_dir, tmp_path)
    april_partition = tmp_path / "daily_product_sales" / "rows" / "sale_day=2024-04-02"
    mtimes_before = get_file_mtimes(april_partition)
    append_rows(
        source_dir,
        "product_sales",
        [
            receipt_line_row(store_id, "2024-05-02", loaded_at="2024-07-03")
            for store_id in (1, 2)
        ],
    )
    result_df = daily_sales_upsert(spark, source_dir, tmp_path, NEXT_WEEK_SETTINGS)
    assert values(
        result_df, "sale_date", "line_count", "store_count", "net_sales", "change_type"
    ) == [
        (parse_date("2024-04-02"), 1, 1, 10, "unchanged"),
        (parse_date("2024-05-02"), 3, 2, 30, "updated"),
        (parse_date("2024-07-01"), 1, 1, 10, "inserted"),
    ]
    assert mtimes_before and get_file_mtimes(april_partition) == mtimes_before


def test_same_week_reruns_with_late_files_match_full_rebuild(spark, tables, tmp_path):
    source_dir = tables(
        product_sales=[
            receipt_line_row(1, day, loaded_at=day)
            for day in ("2024-06-18", "2024-06-19", "2024-06-25")
        ]
    )
    daily_sales_upsert(spark, source_dir, tmp_path)
    # Deliberately corrupt the files of a day with no new lines, so the job fails if it reads them.
    original_contents = {
        path: path.read_bytes() for path in tmp_path.rglob("*=2024-06-19/*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"not to be read")
    for store_id, loaded_at in (
        (1, "2024-07-01 09:00"),
        (2, "2024-06-30 23:00"),
        (None, "2024-06-20"),
    ):
        append_rows(
            source_dir,
            "product_sales",
            [receipt_line_row(store_id, "2024-06-18", loaded_at=loaded_at)],
        )
        daily_sales_upsert(spark, source_dir, tmp_path)
    for path, content in original_contents.items():
        path.write_bytes(content)
    mtimes_before = get_file_mtimes(tmp_path / "daily_product_sales" / "rows")
    result_df = daily_sales_upsert(spark, source_dir, tmp_path)
    assert (
        len(original_contents) == 2
        and get_file_mtimes(tmp_path / "daily_product_sales" / "rows") == mtimes_before
    )
    assert values(result_df, "sale_date", "line_count", "store_count")[0] == (
        parse_date("2024-06-18"),
        4,
        2,
    )
    assert_same_rows(
        result_df.collect(), daily_sales_upsert(spark, source_dir).collect()
    )


def test_failed_load_is_applied_exactly_once_when_restarted_next_week(
    spark, messy_data, tmp_path, monkeypatch
):
    original_write_text = upsert.write_text

    def fail_before_second_commit_marker(session, path):
        if path.endswith("/applied/1"):
            raise OSError("lost the file system")
        original_write_text(session, path)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the file system"
    ):
        patch.setattr(upsert, "write_text", fail_before_second_commit_marker)
        daily_sales_upsert(spark, messy_data, tmp_path)
    daily_sales_upsert(spark, messy_data, tmp_path, NEXT_WEEK_SETTINGS)
    assert_matches_definition(
        daily_sales_upsert(spark, messy_data, tmp_path),
        "daily_sales_upsert",
        messy_data,
    )


def test_incremental_alerts_include_late_row_on_same_week_rerun(
    spark, tables, tmp_path
):
    source_dir = tables(
        dim_product=TWO_BRANDS, fact_daily_product_sales=ACME_SHARE_GAIN_ROWS
    )
    incremental_share_shift(spark, source_dir, tmp_path)
    append_rows(
        source_dir,
        "fact_daily_product_sales",
        [daily_sales_row(1, "2024-03-01", 1, loaded_at="2024-06-01")],
    )
    alerts_df = incremental_share_shift(spark, source_dir, tmp_path)
    assert values(alerts_df, "brand", "first_sale") == [
        ("Acme", parse_date("2024-03-01")),
        ("Birch", parse_date(PRIOR_DAY)),
    ]


def test_upsert_restates_placeholder_date(spark, tables):
    source_dir = tables(
        product_sales=[
            receipt_line_row(1, "0001-01-01", loaded_at=day)
            for day in ("2024-06-01", "2024-06-24")
        ]
    )
    assert values(
        daily_sales_upsert(spark, source_dir), "line_count", "change_type"
    ) == [(2, "updated")]


def test_next_week_merge_updates_first_sale_from_late_row_without_source_history(
    spark, tables, tmp_path
):
    history_rows = [
        daily_sales_row(key, day, 1, loaded_at=day)
        for key in (1, 2)
        for day in ("2024-03-01", "2024-06-01")
    ]
    source_dir = tables(dim_product=TWO_BRANDS, fact_daily_product_sales=history_rows)
    first_last_sale_merge(spark, source_dir, tmp_path)
    late_rows = [
        daily_sales_row(1, "2024-02-01", 1, loaded_at="2024-07-02"),
        daily_sales_row(2, "2024-04-01", 1, loaded_at="2024-07-02"),
    ]
    merged_df = first_last_sale_merge(
        spark, replace_daily_sales(late_rows, source_dir), tmp_path, NEXT_WEEK_SETTINGS
    )
    assert values(merged_df, "brand", "first_sale", "last_sale", "change_type") == [
        ("Acme", parse_date("2024-02-01"), parse_date("2024-06-01"), "updated"),
        ("Birch", parse_date("2024-03-01"), parse_date("2024-06-01"), "unchanged"),
    ]


def test_incremental_alerts_retain_first_sale_after_source_row_expires(
    spark, tables, tmp_path
):
    history_rows = [daily_sales_row(1, "2024-03-01", 1, loaded_at="2024-03-02")]
    last_week_settings = Settings(run_date=parse_date("2024-06-24"))
    source_dir = tables(dim_product=TWO_BRANDS, fact_daily_product_sales=history_rows)
    incremental_share_shift(spark, source_dir, tmp_path, last_week_settings)
    alerts_df = incremental_share_shift(
        spark, replace_daily_sales(ACME_SHARE_GAIN_ROWS, source_dir), tmp_path
    )
    assert values(alerts_df, "brand", "first_sale") == [
        ("Acme", parse_date("2024-03-01")),
        ("Birch", parse_date(PRIOR_DAY)),
    ]


@pytest.mark.parametrize("period_days", [7, 10])
def test_backfilled_week_matches_point_in_time_run(spark, messy_data, period_days):
    tables = Tables.in_folder(spark, messy_data)
    week = parse_date("2024-06-24")
    snapshot_df = tables["fact_daily_product_sales"].filter(
        f"loaded_at <= TIMESTAMP_NTZ '{week} 05:00:00'"
    )
    snapshot_tables = Tables.of(
        fact_daily_product_sales=snapshot_df, dim_product=tables["dim_product"]
    )
    expected = find_share_shifts(
        snapshot_tables, Settings(run_date=week, period_days=period_days)
    ).collect()
    backfill_df = brand_share_shift_backfill(
        spark, tables, settings=Settings(period_days=period_days), weeks=3
    )
    assert expected
    assert_same_rows(backfill_df.filter(col("week") == week).collect(), expected)


@pytest.mark.parametrize(
    "job", [brand_share_shift_backfill, new_store_monitor_backfill]
)
def test_backfill_rerun_overwrites_only_requested_week_partition(
    spark, messy_data, empty_data, tmp_path, job
):
    backfill_df = job(spark, messy_data, tmp_path)
    earlier_rows = [
        row for row in backfill_df.collect() if row.week != parse_date("2024-07-01")
    ]
    assert 0 < len(earlier_rows) < backfill_df.count()
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "week=2024-06" in str(path)
    }
    assert job(spark, empty_data, tmp_path, weeks=1).isEmpty()
    (output_dir,) = tmp_path.iterdir()
    assert_same_rows(
        spark.read.parquet(str(output_dir)).select(backfill_df.columns).collect(),
        earlier_rows,
    )
    assert mtimes_before and mtimes_before.items() <= get_file_mtimes(tmp_path).items()
