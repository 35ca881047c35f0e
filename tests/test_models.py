"""Evaluate models on held-out rows, and check for data leakage by altering inputs they must not use."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.rows import (
    PRIOR_DAY,
    link_event_row,
    daily_sales_row,
    menu_item_row,
    dim_product_row,
)
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    override_tables,
    parse_date,
    run_sql,
    values,
)
from tillwatch import Tables
from tillwatch.models.categories import item_category_model, predict_categories
from tillwatch.models.forecast import brand_sales_forecast
from tillwatch.models.matcher import item_product_matcher
from tillwatch.models.unlink_risk import unlink_risk_model

HISTORICAL_DATE = "2024-02-01"


def mask_links_since(cutoff_date):
    """Return a transform that masks data a model must not train on: links since the cutoff and upstream predictions."""
    product_id = when(
        col("link_date_filled") < parse_date(cutoff_date), col("product_id")
    )
    return lambda items_df: items_df.withColumns(
        {"product_id": product_id, "predicted_category_id": lit(1).cast("long")}
    )


def make_weekly_sales_rows(histories):
    """Build sales rows for products 0, 1, ... from weekly sales listed newest first, starting at the prior week."""
    return [
        daily_sales_row(key, parse_date(PRIOR_DAY) - timedelta(weeks=weeks_back), sales)
        for key, history in enumerate(histories)
        for weeks_back, sales in enumerate(history)
    ]


class TestCategoryModel:
    def test_beats_category_lookup_baseline_without_label_leakage(
        self, spark, sample_data
    ):
        _, labelled = run_sql(
            """
            SELECT coalesce(link_date_filled < '2024-06-01', false), item.category, products.category
            FROM imported_products AS item JOIN products USING (product_id) WHERE products.category IS NOT NULL
            """,
            sample_data,
        )
        label_counts = defaultdict(Counter)
        for _, text, label in filter(lambda row: row[0], labelled):
            label_counts[text][label] += 1
        baseline_accuracy = mean(
            label in dict(label_counts[text].most_common(1))
            for is_train, text, label in labelled
            if not is_train
        )

        rows = item_category_model(spark, sample_data).collect()
        eval_rows = [row for row in rows if row.actual_category]
        outcomes = [
            (row.predicted_category == row.actual_category, row.confidence)
            for row in eval_rows
        ]
        assert len(outcomes) == sum(not is_train for is_train, *_ in labelled)
        assert mean(is_correct for is_correct, _ in outcomes) > max(
            baseline_accuracy, 0.9
        )
        assert mean(
            confidence - is_correct for is_correct, confidence in outcomes
        ) == pytest.approx(0, abs=0.05)
        assert all(0 < row.confidence <= 1 for row in rows)

        masked_tables = override_tables(
            spark, sample_data, imported_products=mask_links_since("2024-06-01")
        )
        assert_same_rows(
            [row[:3] for row in item_category_model(spark, masked_tables).collect()],
            [row[:3] for row in rows],
        )

    def test_saved_model_uses_full_names_and_falls_back_to_majority_class(
        self, spark, tables, tmp_path
    ):
        source_dir = tables(
            products=[
                {"product_id": 1, "category": "Flower"},
                {"product_id": 2, "category": "Edible"},
            ],
            imported_products=[
                *(
                    menu_item_row(n, name="Small Bud", link_date_filled=HISTORICAL_DATE)
                    for n in range(3)
                ),
                *(
                    menu_item_row(
                        n,
                        name="Gummies",
                        product_id=2,
                        link_date_filled=HISTORICAL_DATE,
                    )
                    for n in range(3, 5)
                ),
                menu_item_row(10, product_id=None),
                menu_item_row(11, product_id=9, name="filler " * 400 + "GUMMIES"),
            ],
        )
        columns = ("imported_product_id", "predicted_category")
        assert values(item_category_model(spark, source_dir, tmp_path), *columns) == [
            (10, "Flower"),
            (11, "Edible"),
        ]
        items_df = Tables.in_folder(spark, source_dir)["imported_products"]
        model_df = spark.read.parquet(f"{tmp_path}/category_model")
        assert values(predict_categories(items_df, model_df), *columns)[2:4] == [
            (2, "Flower"),
            (3, "Edible"),
        ]

    def test_predicts_null_without_training_data(self, spark, tables):
        rows = item_category_model(
            spark, tables(imported_products=[menu_item_row(1, name="Gummies")])
        ).collect()
        assert_same_rows(rows, [(1, None, None, None)])


class TestProductMatcher:
    def test_matches_most_recorded_products_without_label_leakage(
        self, spark, sample_data
    ):
        rows = item_product_matcher(spark, sample_data).collect()
        scores = defaultdict(list)
        for row in filter(lambda row: row.recorded_product_id, rows):
            scores[row.proposed_product_id == row.recorded_product_id].append(
                row.match_score or 0
            )
        assert len(scores[True]) > 5 * len(scores[False]) > 0
        assert mean(scores[True]) > mean(scores[False])
        assert all(
            (row.match_score is None) == (row.proposed_product_id is None)
            for row in rows
        )
        assert all(0 < row.match_score <= 1 for row in rows if row.proposed_product_id)

        masked_tables = override_tables(
            spark, sample_data, imported_products=mask_links_since("2024-06-24")
        )
        assert_same_rows(
            [row[:3] for row in item_product_matcher(spark, masked_tables).collect()],
            [row[:3] for row in rows],
        )

    def test_disambiguates_same_name_products_by_brand_size_and_prior_links(
        self, spark, tables
    ):
        def make_product_row(product_id, brand_id, grams):
            size_fields = {
                "primary_trait_value_number": grams,
                "primary_trait_name": "g",
            }
            return {
                "product_id": product_id,
                "brand_id": brand_id,
                "product": "Blue Haze",
                **size_fields,
            }

        source_dir = tables(
            brands=[{"brand_id": 1, "name": "Acme"}, {"brand_id": 2, "name": "Birch"}],
            products=[
                make_product_row(1, 1, 1),
                make_product_row(2, 1, 3.5),
                make_product_row(3, 2, 3.5),
                {"product_id": 4},
            ],
            imported_products=[
                menu_item_row(
                    0,
                    product_id=4,
                    name="Shop Special",
                    link_date_filled=HISTORICAL_DATE,
                ),
                menu_item_row(1, name="blue haze", brand=" ACME", unit="3500mg"),
                menu_item_row(2, name="Birch - Blue Haze"),
                menu_item_row(3, name="Blu Haze 3.5g", brand="Birch", unit="each"),
                menu_item_row(4, name="filler " * 400 + "shop special"),
                menu_item_row(5, name="Nothing Alike"),
                menu_item_row(6),
            ],
        )
        proposals = values(
            item_product_matcher(spark, source_dir),
            "imported_product_id",
            "proposed_product_id",
        )
        assert proposals == [(1, 2), (2, 3), (3, 3), (4, 4), (5, None), (6, None)]


class TestUnlinkRisk:
    def test_undone_links_score_higher_without_future_event_leakage(
        self, spark, sample_data
    ):
        rows = unlink_risk_model(spark, sample_data).collect()
        eval_rows = [
            row for row in rows if row.linked_at < parse_timestamp("2024-06-17")
        ]
        undone_risks, retained_risks = (
            np.array([row.risk for row in eval_rows if row.undone == outcome])
            for outcome in (True, False)
        )
        assert (undone_risks[:, None] > retained_risks).mean() > 0.85
        assert all(0 < row.risk < 1 for row in rows)

        masked_tables = override_tables(
            spark,
            sample_data,
            link_events=lambda events_df: events_df.filter(
                "action = 'Link' OR eventdatepst < DATE '2024-06-01'"
            ),
            imported_products=lambda items_df: items_df.withColumn(
                "product_id", lit(1).cast("long")
            ),
        )
        risks = {
            row[:3]: row.risk
            for row in unlink_risk_model(spark, masked_tables).collect()
        }
        assert risks == pytest.approx({row[:3]: row.risk for row in rows}, abs=1e-9)

    def test_risk_defaults_to_one_half_without_training_data(self, spark, tables):
        events = [
            link_event_row("Link", PRIOR_DAY),
            link_event_row("Link", PRIOR_DAY, userid=None),
            link_event_row("Unlink", "2024-07-02", productid=None),
        ]
        source_dir = tables(
            products=[{"product_id": 1}],
            imported_products=[menu_item_row(1)],
            link_events=events,
        )
        assert_same_rows(
            unlink_risk_model(spark, source_dir).collect(),
            [(1, 1, parse_timestamp(PRIOR_DAY), 0.5, True)],
        )


class TestForecast:
    def test_beats_prior_week_baseline_without_forecast_week_leakage(
        self, spark, sample_data
    ):
        _, expected = run_sql(
            """
            SELECT state, category, brand,
                   coalesce(sum(sales) FILTER (sold_on BETWEEN '2024-06-24' AND '2024-06-30'), 0),
                   coalesce(sum(sales) FILTER (sold_on BETWEEN '2024-06-17' AND '2024-06-23'), 0)
            FROM fact_daily_product_sales JOIN dim_product USING (insights_product_key)
            WHERE state IS NOT NULL AND category IS NOT NULL AND brand <> 'House Brand'
            GROUP BY ALL HAVING min(sold_on) < '2024-06-24'
            """,
            sample_data,
        )
        rows = brand_sales_forecast(spark, sample_data).collect()
        assert_same_rows([row[:3] + row[4:] for row in rows], expected)
        total_abs_error = sum(
            abs(row.forecast_sales - float(row.actual_sales)) for row in rows
        )
        assert total_abs_error < 0.9 * float(
            sum(abs(row.prior_sales - row.actual_sales) for row in rows)
        )

        masked_tables = override_tables(
            spark,
            sample_data,
            fact_daily_product_sales=lambda df: df.filter("sold_on < '2024-06-24'"),
        )
        assert {
            row[:4] for row in brand_sales_forecast(spark, masked_tables).collect()
        } == {row[:4] for row in rows}

    def test_learns_lookback_window_per_category(self, spark, tables):
        histories = {
            "Growing": range(100, 0, -5),
            "Spiky": [90, 10, 10] * 7,
            "Refunded": [-5],
            "Unknown": [None],
        }
        source_dir = tables(
            dim_product=[
                dim_product_row(key, "Acme", category)
                for key, category in enumerate(histories)
            ],
            fact_daily_product_sales=make_weekly_sales_rows(histories.values()),
        )
        forecasts = dict(
            values(
                brand_sales_forecast(spark, source_dir), "category", "forecast_sales"
            )
        )
        assert forecasts == {"Growing": 100, "Spiky": 10, "Refunded": 0, "Unknown": 0}

    def test_oldest_weeks_of_sixty_week_history_affect_forecast(self, spark, tables):
        recent_sales = [50, 10, 50, 90, 50, 50] + [10] * 26
        histories = {"Long": recent_sales + [50] * 28, "Short": recent_sales}
        products = [dim_product_row(key, brand) for key, brand in enumerate(histories)]
        source_dir = tables(
            dim_product=products,
            fact_daily_product_sales=make_weekly_sales_rows(histories.values()),
        )
        forecasts = dict(
            values(brand_sales_forecast(spark, source_dir), "brand", "forecast_sales")
        )
        assert forecasts == {"Long": 50, "Short": 10}

    def test_forecasts_zero_for_inactive_brand(self, spark, tables):
        histories = {"Staying": [900, 100, 100] * 7, "Gone": [0] * 5 + [10] * 16}
        source_dir = tables(
            dim_product=[
                dim_product_row(key, brand) for key, brand in enumerate(histories)
            ],
            fact_daily_product_sales=make_weekly_sales_rows(histories.values()),
        )
        assert values(
            brand_sales_forecast(spark, source_dir), "brand", "forecast_sales"
        ) == [("Gone", 0), ("Staying", 100)]
