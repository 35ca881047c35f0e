"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.rows import menu_item_row, receipt_line_row, dim_product_row
from tests.support import run_sql, values, write_tables
from tillwatch.definitions import get_sql_definition
from tillwatch.quality.links import link_audit_stratified_sample
from tillwatch.sketches.frequent_brands import approx_top_unlinked_brands
from tillwatch.sketches.prices import QUANTILES, approx_price_quantiles
from tillwatch.sketches.reach import approx_brand_reach, approx_state_traffic

LINES_SUBQUERY = f"(FROM ({get_sql_definition('described_lines')}) WHERE state IS NOT NULL AND sale_date IS NOT NULL)"


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Write high-cardinality tables with more distinct values than a sketch can represent exactly."""
    lines = [
        receipt_line_row(
            n % 9000,
            f"2024-0{5 + n % 2}-{1 + n % 27:02}",
            n * 7 % 9973,
            receipt_id=n,
            customer_key=n % 25_013,
        )
        for n in range(40_000)
    ]
    brands = [
        f"rare {n}" if n % 3 else f"common {int((n % 2999) ** 0.5)}"
        for n in range(60_000)
    ]
    items = [
        menu_item_row(n, product_id=None, brand=brand) for n, brand in enumerate(brands)
    ]
    data_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(
        data_dir,
        product_sales=lines,
        imported_products=items,
        dim_product=[dim_product_row(1, "Acme")],
    )


@pytest.fixture(params=["sample_data", "messy_data", "crowded_data"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(result_df, exact_rows):
    """Assert that keys and line counts match exactly and the two trailing distinct counts are within tolerance."""
    estimated, exact = (
        {row[:-2]: row[-2:] for row in rows}
        for rows in (result_df.collect(), exact_rows)
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.03, abs=1)


def test_approx_state_traffic_is_within_tolerance(spark, source):
    _, exact_rows = run_sql(
        f"""
        SELECT state, day, count(*), count(DISTINCT receipt_id), count(DISTINCT customer_key)
        FROM (SELECT DISTINCT state, sale_date AS day FROM {LINES_SUBQUERY}) JOIN {LINES_SUBQUERY} USING (state)
        WHERE sale_date BETWEEN day - 29 AND day
        GROUP BY ALL
        """,
        source,
    )
    assert_counts_are_close(approx_state_traffic(spark, source), exact_rows)


def test_approx_brand_reach_is_within_tolerance(spark, source):
    _, exact_rows = run_sql(
        f"""
        SELECT state, brand, week_start, count(*), count(DISTINCT store_id), count(DISTINCT customer_key)
        FROM {LINES_SUBQUERY}
        WHERE exclude_from_insights <> 1 AND brand <> 'House Brand'
        GROUP BY state, brand, ROLLUP (week_start)
        """,
        source,
    )
    assert_counts_are_close(approx_brand_reach(spark, source), exact_rows)


def test_approx_price_quantiles_are_observed_prices_within_rank_tolerance(
    spark, source
):
    _, exact_rows = run_sql(
        f"""
        SELECT week_start, state, category, list(net ORDER BY net) FROM {LINES_SUBQUERY}
        WHERE exclude_from_insights <> 1 AND category IS NOT NULL AND net IS NOT NULL
        GROUP BY ALL
        """,
        source,
    )
    prices_by_group = {row[:3]: row[3] for row in exact_rows}
    for row in approx_price_quantiles(spark, source).collect():
        prices = prices_by_group.pop(row[:3])
        assert (row.line_count, row.min_price, row.max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            tolerance = 1 + len(prices) / 200
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(prices)
                <= max_rank + tolerance
            )
    assert not prices_by_group


def test_approx_top_brands_include_all_frequent_and_no_rare_brands(spark, source):
    _, brand_rows = run_sql(
        "SELECT brand FROM imported_products WHERE product_id IS NULL AND trim(brand) <> ''",
        source,
    )
    exact_counts = Counter(brand.lower().strip(" ") for (brand,) in brand_rows)
    top_brands = approx_top_unlinked_brands(spark, source).collect()
    required, allowed = (
        {text for text, n in exact_counts.items() if n >= share * len(brand_rows)}
        for share in (0.005, 0.004)
    )
    assert required and required <= {row.brand_text for row in top_brands} <= allowed
    for row in top_brands:
        assert row.total_items == len(brand_rows)
        assert (
            abs(row.estimated_items - exact_counts[row.brand_text])
            <= len(brand_rows) / 1000
        )


@pytest.mark.parametrize("source", ["sample_data", "messy_data"], indirect=True)
def test_stratified_audit_samples_ten_per_category_and_weights_sum_to_population(
    spark, source
):
    query = f"SELECT imported_product_id, predicted_category FROM ({get_sql_definition('audit_candidates')})"
    _, candidates = run_sql(query, source)
    stratum_sizes = Counter(category for _, category in candidates)
    sample_df = link_audit_stratified_sample(spark, source)
    sampled_rows = values(sample_df, "imported_product_id", "predicted_category")
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        candidates
    )
    assert Counter(values(sample_df, "predicted_category", "stratum_size")) == {
        s: min(s[1], 10) for s in stratum_sizes.items()
    }
    assert sum(values(sample_df, "sample_weight")) == pytest.approx(len(candidates))
