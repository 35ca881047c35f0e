"""Tests for triage of alerts with known causes. Each state has the same two equal-share brands and one injected anomaly."""

from datetime import timedelta

import pytest

from tests.rows import daily_sales_row, receipt_line_row, dim_product_row, store_row
from tests.support import parse_date, values, write_tables
from tillwatch.quality.triage import FAULT_TYPES, share_shift_triage
from tillwatch.reports.brand_alerts import brand_share_shift

DAYS = [parse_date("2024-06-17") + timedelta(offset) for offset in range(14)]
PRIOR_WEEK, CURRENT_WEEK = DAYS[:7], DAYS[7:]
ACME, BIRCH = range(10), range(10, 20)


def make_baseline_sales(state, units=10):
    return [
        daily_sales_row(key, day, 100, state=state, quantity=units)
        for key in (*ACME, *BIRCH)
        for day in DAYS
    ]


def make_extra_acme_sales(state, days, units=9):
    return [
        daily_sales_row(key, day, 90, state=state, quantity=units)
        for key in ACME
        for day in days
    ]


def make_acme_store_lines(state, store_id, days):
    return [
        receipt_line_row(store_id, f"{day} 12:00", 900, state=state) for day in days
    ]


@pytest.fixture(scope="module")
def verdicts(spark, tmp_path_factory):
    daily_sales = [
        *(
            row
            for state in {*FAULT_TYPES, "real"} - {"missing_days"}
            for row in make_baseline_sales(state)
        ),
        *(
            daily_sales_row(key, day, 100, state="repeated_rows", quantity=10)
            for key in ACME
            for day in CURRENT_WEEK
        ),
        *(
            daily_sales_row(key, DAYS[-1], -400, state="corrections", quantity=-40)
            for key in ACME
        ),
        *(
            daily_sales_row(key, day, 100, state="missing_days", quantity=10)
            for key in ACME
            for day in DAYS[:10]
        ),
        *(
            daily_sales_row(key, day, 100, state="missing_days", quantity=10)
            for key in BIRCH
            for day in DAYS
        ),
        daily_sales_row(1, DAYS[-1], 9000, state="wrong_link"),
        *make_extra_acme_sales("store_feed_gap", PRIOR_WEEK),
        *make_extra_acme_sales("new_store", CURRENT_WEEK),
        *make_extra_acme_sales("real", CURRENT_WEEK),
        *(
            daily_sales_row(key, day, 10, state="thin")
            for key in (1, 11)
            for day in (DAYS[0], DAYS[7])
        ),
        daily_sales_row(2, DAYS[7], 10, state="thin"),
    ]
    source = write_tables(
        tmp_path_factory.mktemp("triage"),
        dim_product=[
            dim_product_row(key, "Acme" if key in ACME else "Birch")
            for key in (*ACME, *BIRCH)
        ],
        fact_daily_product_sales=daily_sales,
        stores=[
            store_row(1),
            store_row(2, "2024-06-24"),
            store_row(2, "2024-06-24"),
            store_row(3),
        ],
        product_sales=[
            *make_acme_store_lines("store_feed_gap", 1, PRIOR_WEEK),
            *make_acme_store_lines("new_store", 2, CURRENT_WEEK),
            *make_acme_store_lines("real", 3, DAYS + CURRENT_WEEK),
        ],
    )
    return {
        row.state: row
        for row in share_shift_triage(spark, source).filter("brand = 'Acme'").collect()
    }


@pytest.mark.parametrize("fault", FAULT_TYPES)
def test_share_change_is_fully_attributed_to_injected_fault(verdicts, fault):
    row = verdicts[fault]
    assert (row.verdict, row.cause) == ("data_fault", fault)
    assert {name: row[name] for name in FAULT_TYPES} == {
        name: float(name == fault) for name in FAULT_TYPES
    }


def test_share_change_without_fault_is_market_move_unless_sample_is_too_small(verdicts):
    assert (verdicts["real"].verdict, verdicts["real"].cause) == ("market_move", None)
    assert (verdicts["thin"].verdict, verdicts["thin"].cause) == ("too_few_sales", None)


def test_every_alert_gets_exactly_one_verdict(spark, messy_data):
    key_columns = ("state", "category", "brand")
    alerts = values(
        brand_share_shift(spark, messy_data),
        *key_columns,
        "brand_category_share_change",
    )
    assert (
        values(share_shift_triage(spark, messy_data), *key_columns, "share_change")
        == alerts
    )
