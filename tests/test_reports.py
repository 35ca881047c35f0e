"""Boundary tests for the eight weekly reports, with hand-calculated expected results."""

import itertools
from datetime import timedelta
from decimal import Decimal

import pytest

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
    dim_product_row,
    store_row,
)
from tests.support import (
    parse_timestamp,
    configured,
    csv_records,
    parse_date,
    run_sql,
    values,
)
from tillwatch import AlertRule, Settings
from tillwatch.analysis.brands import alert_persistence, alert_threshold_sweep
from tillwatch.analysis.stores import store_scorecard
from tillwatch.definitions import get_sql_definition
from tillwatch.history.backfills import (
    brand_share_shift_backfill,
    new_store_monitor_backfill,
)
from tillwatch.reports.brand_alerts import brand_share_shift, new_brand_stores
from tillwatch.reports.catalogue_work import (
    flagged_items,
    link_audit_sample,
    unlink_events,
)
from tillwatch.reports.new_brands import new_brand_in_category, new_brand_in_state
from tillwatch.reports.run_folder import RunFolder
from tillwatch.reports.store_alerts import new_store_monitor
from tillwatch.streaming.sales import (
    stream_brand_share_alerts,
    stream_new_store_monitor,
)

RUN_PARTITION = "run_date=2024-07-01"
# Each case is (prior-week brand sales, current-week brand sales, market sales per week).
THRESHOLD_BOUNDARY_CASES = {
    "30 to 35": (30, 35, 100),
    "10 to 15": (10, 15, 100),
    "45 to 50": (45, 50, 100),
    "negative": (-30, -35, -100),
    "vast": (3 * 10**13, 35 * 10**12, 10**14),
    "beyond exact products": (10**15, 2 * 10**15, 9 * 10**15),
    "short": (30, Decimal("34.9999"), 100),
    "vast and short": (15 * 10**12, 2 * 10**13 - Decimal("0.0001"), 10**14),
}


def test_external_flags_from_last_week_appear_once_per_store_row(spark, tables):
    def flagged_item_row(item_id, **overrides):
        defaults = {
            "flagged": True,
            "flagged_date": "2024-06-24",
            "flagged_by": "bo@shop.example",
        }
        return menu_item_row(item_id, **{**defaults, **overrides})

    source = tables(
        stores=[store_row(1), store_row(2), store_row(2)],
        imported_products=[
            flagged_item_row(1),
            flagged_item_row(2, store_id=2),
            flagged_item_row(3, flagged_date="2024-06-23 23:59:59.999999"),
            flagged_item_row(4, flagged_by="ann@INTERNAL.example"),
            flagged_item_row(5, flagged_by=None),
            flagged_item_row(6, flagged=False),
            flagged_item_row(7, store_id=9),
        ],
    )
    url = "https://catalog.example/importedproducts/"
    assert values(flagged_items(spark, source), "link_to_imported_product") == [
        f"{url}1",
        f"{url}2",
        f"{url}2",
    ]


def test_unlink_events_use_eight_day_lookback_and_join_on_event_product(spark, tables):
    source = tables(
        stores=[store_row(1)],
        app_users=[{"id": 1}],
        imported_products=[menu_item_row(1, product_id=2, link_date=CURRENT_DAY)],
        products=[
            {"product_id": 1, "product": "former"},
            {"product_id": 2, "product": "present"},
        ],
        link_events=[
            link_event_row("Unlink", "2024-06-22 23:59:59"),
            link_event_row("Unlink", "2024-06-23"),
            link_event_row("Unlink", CURRENT_DAY, productid=None),
            link_event_row("Unlink", "2024-06-26"),
            link_event_row("unlink", "2024-06-26"),
            link_event_row("Unlink", "2024-06-26", userid=9),
        ],
    )
    assert values(
        unlink_events(spark, source),
        "eventdatepst",
        "catalog_product",
        "link_first_flag",
    ) == [
        (parse_timestamp("2024-06-23"), "former", 0),
        (parse_timestamp(CURRENT_DAY), None, 0),
        (parse_timestamp("2024-06-26"), "former", 1),
    ]


def test_link_audit_publishes_uniform_sample_of_100_candidates(
    spark, sample_data, tmp_path
):
    expected_dtypes, candidates = run_sql(
        get_sql_definition("audit_candidates"), sample_data
    )
    sample_df = link_audit_sample(spark, sample_data, tmp_path)
    sampled_rows = set(map(tuple, sample_df.collect()))
    assert sample_df.dtypes == expected_dtypes
    assert len(sampled_rows) == 100 and sampled_rows < set(candidates)
    assert (
        35 <= len(sampled_rows & set(sorted(candidates)[: len(candidates) // 2])) <= 65
    )
    published = csv_records(tmp_path / RUN_PARTITION / "link_audit_sample")
    assert [int(record["imported_product_id"]) for record in published] == sorted(
        row[0] for row in sampled_rows
    )


def test_alert_rules_match_on_category_prior_rank_and_share_change(spark, tables):
    cases = list(
        itertools.product(("Flower", "Oil", "Seeds"), (10, 11, 30, 31), (4, 5, 9, 10))
    )
    products, daily_sales = [], []
    for case_id, (category, rank, gain) in enumerate(cases):
        # Each case uses its own state, where the last-ranked brand's share rises from zero to `gain` percent.
        keys = range(case_id * 100, case_id * 100 + rank)
        products += [
            dim_product_row(
                key, "riser" if key == keys[-1] else f"rival {key}", category
            )
            for key in keys
        ]
        sales = [(key, PRIOR_DAY, int(key != keys[-1])) for key in keys]
        sales += [(keys[-1], CURRENT_DAY, gain), (keys[0], CURRENT_DAY, 100 - gain)]
        daily_sales += [daily_sales_row(*sale, state=str(case_id)) for sale in sales]
    alerts_df = brand_share_shift(
        spark, tables(dim_product=products, fact_daily_product_sales=daily_sales)
    )
    assert {
        cases[int(state)]
        for state in values(alerts_df.filter("brand = 'riser'"), "state")
    } == {
        ("Flower", 10, 5),
        ("Flower", 10, 9),
        ("Flower", 10, 10),
        ("Flower", 11, 10),
        ("Flower", 30, 10),
        ("Oil", 10, 10),
    }


def test_five_point_share_change_threshold_is_exact_and_inclusive(spark, tables):
    daily_sales = []
    for state, (
        prior_sales,
        current_sales,
        market_sales,
    ) in THRESHOLD_BOUNDARY_CASES.items():
        sales = [
            (1, PRIOR_DAY, prior_sales),
            (2, PRIOR_DAY, market_sales - prior_sales),
        ]
        sales += [
            (1, CURRENT_DAY, current_sales),
            (2, CURRENT_DAY, market_sales - current_sales),
        ]
        daily_sales += [daily_sales_row(*sale, state=state) for sale in sales]
    source = tables(dim_product=TWO_BRANDS, fact_daily_product_sales=daily_sales)
    expected = [
        (state, brand)
        for state in sorted(THRESHOLD_BOUNDARY_CASES)
        if "short" not in state
        for brand in ("Acme", "Birch")
    ]
    for job in (
        brand_share_shift,
        brand_share_shift_backfill,
        stream_brand_share_alerts,
        alert_persistence,
    ):
        assert values(job(spark, source), "state", "brand") == expected
    sweep_df = alert_threshold_sweep(spark, source).filter("min_change_points = 5")
    assert values(sweep_df, "alert_count") == [len(expected)] * 3


def test_brands_absent_from_prior_week_are_not_ranked_or_alerted(spark, tables):
    source = tables(
        dim_product=[
            *TWO_BRANDS,
            dim_product_row(3, "Newcomer"),
            dim_product_row(4, "Gone"),
            dim_product_row(5, "House Brand"),
        ],
        fact_daily_product_sales=[
            daily_sales_row(1, "2024-01-05", 1),
            daily_sales_row(1, "2024-06-17", 75),
            daily_sales_row(2, "2024-06-23", 25),
            daily_sales_row(4, "2024-06-16", 999),
            daily_sales_row(5, PRIOR_DAY, 999),
            daily_sales_row(1, "2024-07-01", 25, quantity=0),
            daily_sales_row(2, "2024-06-24", 50),
            daily_sales_row(3, "2024-06-24", 25),
        ],
    )
    top_brand_settings = Settings(
        alert_rules=(
            AlertRule("leader", ("Flower",), min_change=0.1, max_prior_rank=1),
        )
    )
    assert [
        tuple(row)
        for row in brand_share_shift(
            spark, source, settings=top_brand_settings
        ).collect()
    ] == [
        (
            parse_date("2024-07-01"),
            "WA",
            "Flower",
            "Acme",
            25,
            0,
            0.25,
            -0.5,
            None,
            parse_date("2024-01-05"),
            parse_date("2024-07-01"),
        )
    ]


def test_store_is_new_to_brand_without_eligible_prior_week_lines(spark, tables):
    source = tables(
        dim_product=[*TWO_BRANDS, dim_product_row(3, "Acme", "Edible")],
        fact_daily_product_sales=ACME_SHARE_GAIN_ROWS,
        product_sales=[
            *(
                receipt_line_row(store_id, CURRENT_DAY, discount=1)
                for store_id in (1, 1, 2, 3, 4, None)
            ),
            receipt_line_row(1, "2024-06-16 23:59:59"),
            receipt_line_row(2, "2024-06-23 23:59:59", price=None),
            receipt_line_row(3, PRIOR_DAY, exclude_from_insights=None),
            receipt_line_row(4, PRIOR_DAY, insights_product_key=3),
            receipt_line_row(5, CURRENT_DAY, price=None),
            receipt_line_row(6, CURRENT_DAY, exclude_from_insights=1),
        ],
    )
    assert values(new_brand_stores(spark, source), "store_id", "new_sales") == [
        (1, 18),
        (3, 9),
        (4, 9),
        (5, None),
    ]


def test_new_brands_use_link_dates_from_known_stores_and_include_undated_items(
    spark, tables
):
    source = tables(
        stores=[store_row(1), store_row(1), store_row(2, state="OR")],
        dim_brand=[
            {"brand_id": key, "name": name}
            for key, name in [(1, "Acme"), (2, "Acme"), (3, "Birch")]
        ],
        products=[
            {"product_id": key, "brand_id": key, "category": "Flower"}
            for key in (1, 2, 3)
        ],
        imported_products=[
            menu_item_row(10, link_date="2024-06-24"),
            menu_item_row(9, product_id=2),
            menu_item_row(11, store_id=None, link_date="2024-01-01"),
            menu_item_row(12, store_id=2),
            menu_item_row(13, product_id=3, link_date="2024-06-23 23:59:59"),
            menu_item_row(14, product_id=3, link_date=CURRENT_DAY),
        ],
    )
    state_df = new_brand_in_state(spark, source)
    category_df = new_brand_in_category(spark, source)
    assert values(state_df, *state_df.columns) == [
        ("WA", "Acme", parse_timestamp("2024-06-24"), "9, 9, 10, 10")
    ]
    assert values(category_df, *category_df.columns) == [
        ("Flower", "Acme", parse_timestamp("2024-06-24"), "9, 10, 11, 12")
    ]


@pytest.mark.parametrize(("stand_in", "demographic_share"), [(True, 1.0), (False, 0.5)])
def test_new_store_metrics_use_known_customers_within_window(
    spark, tables, stand_in, demographic_share
):
    source = tables(
        customers=CUSTOMERS,
        stores=[
            store_row(1, "2024-06-30"),
            store_row(2, "2024-06-23"),
            store_row(3, "2024-07-01"),
            store_row(4, CURRENT_DAY, active=0),
        ],
        product_sales=[
            receipt_line_row(1, "2024-05-31 23:59:59", 1000),
            receipt_line_row(1, "2024-06-01", 10, customer_key=2),
            receipt_line_row(1, "2024-06-30", 20, receipt_id=2, is_delivery=1),
            receipt_line_row(1, "2024-06-30 00:00:01", 1000),
            receipt_line_row(1, PRIOR_DAY, 240, customer_key=None),
            *(receipt_line_row(store_id, PRIOR_DAY, 10) for store_id in (2, 3, 4)),
        ],
    )
    alerts_df = new_store_monitor(
        spark, source, settings=Settings(count_stand_in_receipt=stand_in)
    )
    assert values(alerts_df, *alerts_df.columns) == [
        ("WA", 1, 1, "Y", 3, 15.0, 10.0, 1.5, demographic_share, 0.5)
    ]


def test_new_store_thresholds_are_exclusive(spark, tables):
    def make_receipts(store_id, price=1, demographic_count=4, delivery_count=2):
        overrides = (
            {
                "customer_key": 1 + (n < demographic_count),
                "is_delivery": int(n < delivery_count),
            }
            for n in range(20)
        )
        base_row = receipt_line_row(store_id, PRIOR_DAY, price, company_id=store_id)
        return [
            {**base_row, "receipt_id": receipt_id, **override}
            for receipt_id, override in enumerate(overrides, 1)
        ]

    # With state sales of 12,000, the default receipts put every metric exactly at its threshold.
    lines = [
        *make_receipts(1),
        *make_receipts(2, price=2),
        *make_receipts(3, demographic_count=5),
        *make_receipts(4, delivery_count=3),
        *make_receipts(5),
    ]
    source = tables(
        customers=CUSTOMERS,
        stores=[
            *(store_row(key, CURRENT_DAY, company_id=key) for key in range(1, 6)),
            store_row(9, company_id=5),
        ],
        product_sales=[*lines, receipt_line_row(9, PRIOR_DAY, 12_000 - 120)],
    )
    assert values(new_store_monitor(spark, source), "store_id") == [2, 3, 4, 5]


@pytest.mark.parametrize(
    "job", [new_store_monitor, new_store_monitor_backfill, stream_new_store_monitor]
)
def test_store_with_exactly_five_percent_share_raises_no_alert(spark, tables, job):
    # As daily averages, store sales of 7 over 25 days are exactly 5% of state sales of 168 over 30 days.
    totals = {
        1: (7, 168),
        2: (Decimal("7.01"), 168),
        3: (-7, -168),
        4: (-8, -168),
        5: (7, 0),
    }
    lines = []
    for key, (store_sales, state_sales) in totals.items():
        overrides = {"state": str(key), "company_id": key}
        lines += [
            receipt_line_row(
                key,
                f"2024-06-{day:02}",
                store_sales * (day == 1),
                receipt_id=day,
                **overrides,
            )
            for day in range(1, 26)
        ]
        lines.append(
            receipt_line_row(9, PRIOR_DAY, state_sales - store_sales, **overrides)
        )
    stores = [store_row(key, CURRENT_DAY, company_id=key) for key in totals]
    assert values(
        job(spark, tables(customers=CUSTOMERS, stores=stores, product_sales=lines)),
        "store_id",
    ) == [2, 4]


def test_active_day_count_is_exact_for_any_window_length(spark, tables):
    days = [
        parse_date("2024-07-01") - timedelta(days_ago)
        for days_ago in (1, 1, 2, 64, 65, 66, 90, 129, 130, 131)
    ]
    lines = [
        receipt_line_row(1, str(day), receipt_id=i % 3) for i, day in enumerate(days)
    ]
    source = tables(
        customers=CUSTOMERS, stores=[store_row(1, CURRENT_DAY)], product_sales=lines
    )
    assert values(
        store_scorecard(spark, source, Settings(store_window_days=90)), "active_days"
    ) == [6]
    for job in (new_store_monitor, stream_new_store_monitor):
        assert values(
            job(spark, source, settings=Settings(store_window_days=130)),
            "avg_daily_store_sales",
        ) == [90 / 8]


@pytest.mark.parametrize(
    "report", [brand_share_shift, link_audit_sample, new_store_monitor]
)
def test_empty_report_is_not_published_and_withdraws_stale_output(
    spark, messy_data, empty_data, tmp_path, report
):
    report_dir = tmp_path / RUN_PARTITION / report.__name__
    report(spark, empty_data, tmp_path)
    assert not report_dir.exists()
    assert (
        report(spark, messy_data, tmp_path).count() == len(csv_records(report_dir)) > 0
    )
    report(spark, empty_data, tmp_path)
    assert not report_dir.exists()
    (withdrawn_dir,) = (tmp_path / RUN_PARTITION / "_withdrawn").iterdir()
    assert csv_records(withdrawn_dir)


def test_publish_splits_duplicate_rows_across_tasks_and_preserves_sort_order(
    spark, tmp_path
):
    skewed_df = spark.range(9000).selectExpr("if(id % 3 = 0, id, 4500) AS place")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        RunFolder(spark, tmp_path, parse_date("2024-07-01")).publish(
            "copies", skewed_df, ["place"]
        )
    assert [
        int(record["place"])
        for record in csv_records(tmp_path / RUN_PARTITION / "copies")
    ] == values(skewed_df, "place")
    assert (
        max(
            len(path.read_text().splitlines())
            for path in (tmp_path / RUN_PARTITION / "copies").glob("*.csv")
        )
        < 3000
    )


def test_output_is_partitioned_by_run_date(spark, tables, tmp_path):
    source = tables(
        dim_product=TWO_BRANDS, fact_daily_product_sales=ACME_SHARE_GAIN_ROWS
    )
    brand_share_shift(spark, source, tmp_path)
    assert brand_share_shift(
        spark, source, tmp_path, Settings(run_date=parse_date("2024-07-08"))
    ).isEmpty()
    assert len(csv_records(tmp_path / RUN_PARTITION / "brand_share_shift")) == 2
