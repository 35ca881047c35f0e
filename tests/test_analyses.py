"""Tests for analysis and follow-up jobs, using small inputs and hand-computed expected results."""

from datetime import timedelta

from tests.rows import (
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
from tests.support import parse_timestamp, parse_date, values
from tillwatch import Settings
from tillwatch.analysis.brands import alert_persistence
from tillwatch.analysis.distribution import brand_sales_bridge, brand_store_distribution
from tillwatch.analysis.newcomers import brand_launch_tracking, new_store_share_impact
from tillwatch.analysis.stores import state_trailing_sales
from tillwatch.groups.duplicates import false_new_brands
from tillwatch.groups.product_merge import duplicate_product_merge
from tillwatch.history.flags import flag_turnaround
from tillwatch.history.links import link_intervals
from tillwatch.loads.receipts import receipt_totals
from tillwatch.measures.menus import menu_spot_check
from tillwatch.quality.market_feed import daily_sales_outliers, late_sales_restatement


def collect_rounded_rows(df):
    rows = values(df, *df.columns)
    return [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def birch_line_row(*args, **overrides):
    return receipt_line_row(*args, insights_product_key=2, **overrides)


def test_trailing_sales_cover_previous_30_days_excluding_current_day(spark, tables):
    lines = [
        receipt_line_row(1, "2024-05-01", 60),
        receipt_line_row(1, "2024-05-02", 30),
        receipt_line_row(2, "2024-05-01", None),
    ]
    actual = collect_rounded_rows(
        state_trailing_sales(
            spark,
            tables(product_sales=[*lines, receipt_line_row(None, "2024-06-02", 5)]),
        )
    )
    assert len(actual) == 33
    assert actual[:3] + actual[-3:] == [
        ("WA", parse_date("2024-05-01"), 60, 0, 0.0, 0),
        ("WA", parse_date("2024-05-02"), 30, 60, 2.0, 2),
        ("WA", parse_date("2024-05-03"), 0, 90, 3.0, 2),
        ("WA", parse_date("2024-05-31"), 0, 90, 3.0, 2),
        ("WA", parse_date("2024-06-01"), 0, 30, 1.0, 1),
        ("WA", parse_date("2024-06-02"), 5, 0, 0.0, 0),
    ]


def test_outliers_are_at_least_double_or_at_most_half_the_weekday_median(spark, tables):
    last_day = parse_date("2024-06-30")
    daily_sales = []
    for state, sales in {
        "double": 90,
        "half": 22.5,
        "high": 89.9999,
        "low": 22.5001,
        "silent": None,
    }.items():
        daily_sales += [
            daily_sales_row(
                1, last_day - timedelta(weeks=weeks_back), 10 * weeks_back, state=state
            )
            for weeks_back in range(1, 9)
        ]
        daily_sales += (
            [daily_sales_row(1, last_day, sales, state=state)] if sales else []
        )
    assert collect_rounded_rows(
        daily_sales_outliers(
            spark, tables(dim_product=TWO_BRANDS, fact_daily_product_sales=daily_sales)
        )
    ) == [
        ("double", "Flower", last_day, 90, 45.0, 2.0),
        ("half", "Flower", last_day, 22.5, 45.0, 0.5),
        ("silent", "Flower", last_day, 0, 45.0, 0.0),
    ]


def test_link_interval_ends_at_next_link_or_unlink_event(spark, tables):
    events = [link_event_row("Link", PRIOR_DAY)] * 2 + [
        link_event_row("Unlink", CURRENT_DAY, productid=9),
        link_event_row("Flag", "2024-06-20"),
    ]
    events += [
        link_event_row("Link", CURRENT_DAY, productid=product_id)
        for product_id in (2, None)
    ]
    assert collect_rounded_rows(link_intervals(spark, tables(link_events=events))) == [
        (1, 1, 1, parse_timestamp(PRIOR_DAY), parse_timestamp(CURRENT_DAY), "Unlink"),
        (
            1,
            2,
            None,
            parse_timestamp(CURRENT_DAY),
            parse_timestamp(CURRENT_DAY),
            "Link",
        ),
        (1, 3, 2, parse_timestamp(CURRENT_DAY), None, None),
    ]


def test_distribution_weights_stores_by_sales_across_all_brands(spark, tables):
    lines = [
        receipt_line_row(1, PRIOR_DAY, 10),
        birch_line_row(1, PRIOR_DAY, 70),
        birch_line_row(2, PRIOR_DAY, 20),
        receipt_line_row(None, PRIOR_DAY, 999),
    ]
    assert collect_rounded_rows(
        brand_store_distribution(
            spark, tables(dim_product=TWO_BRANDS, product_sales=lines)
        )
    ) == [
        (parse_date("2024-06-17"), "WA", "Flower", "Acme", 1, 2, 0.5, 0.8),
        (parse_date("2024-06-17"), "WA", "Flower", "Birch", 2, 2, 1.0, 1.0),
    ]


def test_sales_bridge_reconciles_prior_and_current_sales(spark, tables):
    lines = [
        receipt_line_row(1, PRIOR_DAY, 10),
        receipt_line_row(1, CURRENT_DAY, 14),
        receipt_line_row(2, PRIOR_DAY, 7),
    ]
    source = tables(
        dim_product=TWO_BRANDS,
        product_sales=[
            *lines,
            receipt_line_row(3, CURRENT_DAY, 5),
            receipt_line_row(4, CURRENT_DAY, None),
        ],
    )
    assert collect_rounded_rows(brand_sales_bridge(spark, source)) == [
        ("WA", "Flower", "Acme", 2, 1, 1, 17, 19, 5, 7, 4)
    ]


def test_rows_are_late_only_after_monday_5am_cutoff(spark, tables):
    on_time_rows = [
        daily_sales_row(key, PRIOR_DAY, sales, loaded_at="2024-06-24 05:00")
        for key, sales in ((1, 20), (2, 60))
    ]
    daily_sales = [
        *on_time_rows,
        daily_sales_row(1, PRIOR_DAY, 20, loaded_at="2024-06-24 05:00:01"),
    ]
    assert collect_rounded_rows(
        late_sales_restatement(
            spark, tables(dim_product=TWO_BRANDS, fact_daily_product_sales=daily_sales)
        )
    ) == [(parse_date("2024-06-17"), "WA", "Flower", "Acme", 1, 20, 40, 0.25, 0.4)]


def test_receipt_totals_sum_lines_with_non_null_price_and_discount(spark, tables):
    lines = [
        receipt_line_row(1, CURRENT_DAY, 10, discount=1, customer_key=None),
        receipt_line_row(1, PRIOR_DAY, 10, discount=2, customer_key=2),
        birch_line_row(1, None, None, discount=4, is_delivery=1),
        receipt_line_row(
            2,
            None,
            10,
            discount=None,
            receipt_id=0,
            insights_product_key=None,
            customer_key=None,
            is_delivery=None,
        ),
        receipt_line_row(2, PRIOR_DAY, receipt_id=None),
    ]
    assert collect_rounded_rows(
        receipt_totals(spark, tables(customers=CUSTOMERS, product_sales=lines))
    ) == [
        (1, 1, parse_timestamp(PRIOR_DAY), 3, 2, 17, 3, True, True),
        (2, 0, None, 1, 0, None, None, False, False),
    ]


def test_alert_persistence_is_fraction_of_share_change_retained(spark, tables):
    shares = {"2024-06-03": 20, "2024-06-10": 40, "2024-06-17": 36, "2024-06-24": 34}
    daily_sales = [
        daily_sales_row(key, day, sales)
        for day, acme_share in shares.items()
        for key, sales in ((1, acme_share), (2, 100 - acme_share))
    ]
    assert collect_rounded_rows(
        alert_persistence(
            spark, tables(dim_product=TWO_BRANDS, fact_daily_product_sales=daily_sales)
        )
    ) == [
        (parse_date("2024-06-10"), "WA", "Flower", "Acme", 0.4, 0.2, 2, 0.35, 0.75),
        (parse_date("2024-06-10"), "WA", "Flower", "Birch", 0.6, -0.2, 2, 0.65, 0.75),
    ]


def test_spelling_variant_is_false_new_brand_in_states_where_already_linked(
    spark, tables
):
    source = tables(
        stores=[store_row(1), store_row(2, state="OR")],
        dim_brand=[
            {"brand_id": key, "name": name}
            for key, name in [(1, "Acme"), (2, "ACME "), (3, "Birch")]
        ],
        products=[{"product_id": key, "brand_id": key} for key in (1, 2, 3)],
        imported_products=[
            menu_item_row(1, link_date=PRIOR_DAY),
            menu_item_row(2, product_id=2, link_date=CURRENT_DAY),
            menu_item_row(3, product_id=2, link_date=CURRENT_DAY, store_id=2),
            menu_item_row(4, product_id=3, link_date=CURRENT_DAY),
        ],
    )
    assert collect_rounded_rows(false_new_brands(spark, source)) == [
        (
            "WA",
            "ACME ",
            parse_timestamp(CURRENT_DAY),
            "Acme",
            parse_timestamp(PRIOR_DAY),
        )
    ]


def test_spot_check_resamples_linked_and_unlinked_items_each_week(spark, tables):
    source = tables(
        imported_products=[
            menu_item_row(key, product_id=key % 2 or None) for key in range(1000)
        ]
    )
    sample = values(menu_spot_check(spark, source), "imported_product_id", "linked_to")
    assert len(set(sample)) == 100 and all(
        product_id == (key % 2 or None) for key, product_id in sample
    )
    assert 35 <= sum(product_id is None for _, product_id in sample) <= 65
    next_week_ids = values(
        menu_spot_check(spark, source, Settings(run_date=parse_date("2024-07-08"))),
        "imported_product_id",
    )
    assert len({key for key, _ in sample} & set(next_week_ids)) < 30


def test_product_merge_relinks_items_to_most_used_duplicate_and_is_idempotent(
    spark, tables, tmp_path
):
    names = {1: "Été Haze", 2: " ÉTÉ haze ", 3: "été haze", 4: " ", 5: ""}
    products = [
        {"product_id": key, "product": name, "brand_id": 1}
        for key, name in names.items()
    ]
    products.append({**products[0], "product_id": 6, "category": "Oil"})
    items = [
        menu_item_row(key, product_id=product_id)
        for key, product_id in enumerate([2, 3, 6, 99, None])
    ]
    merged_df = duplicate_product_merge(
        spark, tables(products=products, imported_products=items), tmp_path
    )
    assert collect_rounded_rows(merged_df) == [
        (1, 2, 3, 0, 0),
        (2, 2, 3, 1, 2),
        (3, 2, 3, 1, 0),
    ]
    folder = tmp_path / "merged_catalogue"
    assert values(spark.read.parquet(f"{folder}/products.parquet"), "product_id") == [
        2,
        4,
        5,
        6,
    ]
    assert values(
        spark.read.parquet(f"{folder}/imported_products.parquet"), "product_id"
    ) == [2, 2, 6, 99, None]
    assert collect_rounded_rows(spark.read.parquet(f"{folder}/merged_ids.parquet")) == [
        (1, 2),
        (3, 2),
    ]
    assert duplicate_product_merge(spark, folder).isEmpty()


def test_share_impact_pools_each_new_store_with_existing_stores_only(spark, tables):
    existing_store_lines = [
        receipt_line_row(9, PRIOR_DAY, 30),
        birch_line_row(9, PRIOR_DAY, 70),
    ]
    new_store_lines = [
        birch_line_row(1, PRIOR_DAY, 100),
        receipt_line_row(2, PRIOR_DAY, 0.3),
        birch_line_row(2, PRIOR_DAY, 0.7),
    ]
    new_store_lines.append(receipt_line_row(2, PRIOR_DAY, state="OR"))
    stores = [
        store_row(1, CURRENT_DAY),
        store_row(1, CURRENT_DAY),
        store_row(2, CURRENT_DAY),
    ]
    source = tables(
        dim_product=TWO_BRANDS,
        stores=stores,
        product_sales=existing_store_lines + new_store_lines,
    )
    assert collect_rounded_rows(new_store_share_impact(spark, source)) == [
        (1, "WA", "Flower", 100, 100, 0.15, "Birch", 0.15),
        (2, "OR", "Flower", 10, 0, None, None, None),
        (2, "WA", "Flower", 1, 100, 0.0, "Acme", 0.0),
    ]


def test_launch_window_covers_30_days_from_first_link(spark, tables):
    sales = [
        (1, "2024-04-29", 99),
        (1, "2024-05-01", 10),
        (1, "2024-05-30", 15),
        (1, "2024-05-31", 99),
    ]
    source = tables(
        stores=[store_row(1)],
        dim_brand=[{"brand_id": 1, "name": "Acme"}, {"brand_id": 2, "name": "Cedar"}],
        products=[{"product_id": key, "brand_id": key} for key in (1, 2)],
        imported_products=[
            menu_item_row(1, link_date="2024-05-01 15:00"),
            menu_item_row(2, product_id=2, link_date=CURRENT_DAY),
        ],
        dim_product=[
            dim_product_row(1, "Acme"),
            dim_product_row(2, "Birch", None),
            dim_product_row(3, "House Brand"),
        ],
        fact_daily_product_sales=[
            daily_sales_row(*sale)
            for sale in [*sales, (2, "2024-05-02", 75), (3, "2024-05-02", 99)]
        ],
    )
    assert collect_rounded_rows(brand_launch_tracking(spark, source)) == [
        (
            "WA",
            "Acme",
            "both",
            parse_timestamp("2024-05-01 15:00"),
            parse_date("2024-04-29"),
            -2,
            25,
            0.25,
        ),
        (
            "WA",
            "Birch",
            "market_only",
            None,
            parse_date("2024-05-02"),
            None,
            None,
            None,
        ),
        ("WA", "Cedar", "menu_only", parse_timestamp(CURRENT_DAY), None, None, 0, None),
    ]


def test_flag_turnaround_uses_first_strictly_later_event(spark, tables):
    response_time = f"{PRIOR_DAY} 00:01:00.900"
    flags = [link_event_row("Flag", PRIOR_DAY)] * 2 + [
        link_event_row("Flag", response_time),
        link_event_row("Flag", PRIOR_DAY, importedproductid=2),
    ]
    responses = [
        link_event_row("Link", PRIOR_DAY),
        link_event_row("Approve", response_time),
        link_event_row("Unlink", response_time, productid=None),
    ]
    source = tables(
        link_events=flags + responses,
        imported_products=[menu_item_row(1, flagged=True)],
    )
    assert collect_rounded_rows(flag_turnaround(spark, source)) == [
        (
            1,
            parse_timestamp(PRIOR_DAY),
            "Unlink",
            parse_timestamp(response_time),
            60,
            True,
        ),
        (1, parse_timestamp(response_time), None, None, None, True),
        (2, parse_timestamp(PRIOR_DAY), None, None, None, None),
    ]
