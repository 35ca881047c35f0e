"""Tests for the duplicate receipt line audit: duplicate detection and the number of rows shuffled."""

import pytest

from tests.rows import CURRENT_DAY, PRIOR_DAY, receipt_line_row
from tests.support import (
    assert_matches_definition,
    configured,
    get_executed_plan,
    parse_date,
    values,
)
from tillwatch.quality.receipt_feed import repeated_line_audit

# 1,000 stores with one line each. Every tenth store's line is duplicated.
UNSKEWED_LINES = [
    receipt_line_row(store_id, CURRENT_DAY)
    for store_id in [*range(1000), *range(0, 1000, 10)]
]


def get_shuffle_row_counts(plan):
    """Yield the output partitioning and written row count of each shuffle in an executed, non-adaptive plan."""
    if plan.nodeName() == "Exchange":
        yield plan.outputPartitioning().toString(), plan.metrics().apply(
            "shuffleRecordsWritten"
        ).value()
    for index in range(plan.children().size()):
        yield from get_shuffle_row_counts(plan.children().apply(index))


# A single partition never counts as skewed. With 64 partitions and so few lines, every non-empty one does.
@pytest.mark.parametrize("partitions", ["1", "3", "64"])
def test_duplicate_detection_ignores_load_time_and_is_null_safe(
    spark, tables, partitions
):
    lines = [
        *[
            receipt_line_row(
                1, CURRENT_DAY, 10, discount=1.5, loaded_at=f"2024-06-2{day}"
            )
            for day in (6, 7, 8)
        ],
        receipt_line_row(1, CURRENT_DAY, 10, discount=1.5, state="wa"),
        receipt_line_row(1, f"{CURRENT_DAY} 23:59:59", 10, discount=1.5),
        *[receipt_line_row(1, CURRENT_DAY, -4, state=None)] * 2,
        receipt_line_row(1, CURRENT_DAY, -4, state=""),
        receipt_line_row(1, PRIOR_DAY, customer_key=None),
        receipt_line_row(1, PRIOR_DAY, receipt_id=None),
        *[receipt_line_row(1, None, 7)] * 2,
        *[
            receipt_line_row(2, CURRENT_DAY, None),
            receipt_line_row(2, CURRENT_DAY, discount=None),
        ]
        * 2,
        *[receipt_line_row(None, CURRENT_DAY, 5)] * 2,
        *[{"loaded_at": "2024-07-01"}] * 4,
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        result_df = repeated_line_audit(spark, tables(product_sales=lines))
        assert values(result_df, *result_df.columns) == [
            (1, parse_date(CURRENT_DAY), 8, 3, 0.375, 13, 3),
            (1, None, 2, 1, 0.5, 7, 2),
            (2, parse_date(CURRENT_DAY), 4, 2, 0.5, 0, 2),
            (None, parse_date(CURRENT_DAY), 2, 1, 0.5, 5, 2),
            (None, None, 4, 3, 0.75, 0, 4),
        ]
        assert repeated_line_audit(spark, tables()).collect() == []


def test_unskewed_lines_are_shuffled_and_sorted_once(spark, tables):
    source = tables(product_sales=UNSKEWED_LINES)
    result_df = repeated_line_audit(spark, source)
    assert (
        len(assert_matches_definition(result_df, "repeated_line_audit", source)) == 100
    )
    plan = get_executed_plan(result_df)
    assert [
        plan.count(operator)
        for operator in ("FileScan", "Exchange", "Sort [", "Aggregate")
    ] == [1, 1, 1, 0]


@pytest.mark.parametrize("store_id, sold_at", [(1, CURRENT_DAY), (None, None)])
@pytest.mark.parametrize("prices", [1, 1500])
def test_skewed_store_day_is_not_shuffled_to_a_single_task(
    spark, tables, store_id, sold_at, prices
):
    skewed_lines = [
        receipt_line_row(store_id, sold_at, i % prices) for i in range(2000)
    ]
    source = tables(product_sales=[*UNSKEWED_LINES, *skewed_lines])
    assert_matches_definition(
        repeated_line_audit(spark, source), "repeated_line_audit", source
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = repeated_line_audit(spark, source)
        assert_matches_definition(result_df, "repeated_line_audit", source)
        shuffles = get_shuffle_row_counts(
            result_df._jdf.queryExecution().executedPlan()
        )
        assert (
            0
            < sum(row_count for keys, row_count in shuffles if "base_price" not in keys)
            < len(skewed_lines)
        )
