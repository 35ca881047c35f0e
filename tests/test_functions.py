from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import parse_timestamp, parse_date
from tillwatch.functions import dates, text
from tillwatch.functions.amounts import to_money_or_zero, safe_divide, share_of_total
from tillwatch.sources.literals import create_literal_df

RUN_DATE = parse_date("2024-07-01")


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on column `x` and maps each input value to its result."""

    def evaluate_expression(expression, data_type, inputs):
        df = create_literal_df(spark, [(value,) for value in inputs], f"x {data_type}")
        return dict(df.select("x", expression).collect())

    return evaluate_expression


@pytest.mark.parametrize(
    ("window", "first", "last"),
    [
        (dates.trailing_window, "2024-06-24", "9999-12-31"),
        (dates.prior_window, "2024-06-17", "2024-06-23 23:59:59.999999"),
        (dates.whole_days_window, "2024-06-24", "2024-06-30 23:59:59.999999"),
        (dates.closed_window, "2024-06-24", "2024-06-30 00:00"),
    ],
)
def test_window_boundaries_on_timestamps_and_dates(evaluate, window, first, last):
    midnights = [parse_timestamp("2024-06-15") + timedelta(days) for days in range(20)]
    timestamps = [
        midnight + timedelta(microseconds=offset)
        for midnight in midnights
        for offset in (-1, 0, 1)
    ]
    days = [midnight.date() for midnight in midnights]
    in_window = window("x", RUN_DATE, 7)
    assert evaluate(in_window, "timestamp_ntz", timestamps) == {
        ts: parse_timestamp(first) <= ts <= parse_timestamp(last) for ts in timestamps
    }
    assert evaluate(in_window, "date", days) == {
        day: parse_date(first) <= day <= parse_timestamp(last).date() for day in days
    }


def test_weeks_begin_on_monday(evaluate):
    expected = {
        parse_timestamp("2024-06-30 23:59"): parse_date("2024-06-24"),
        parse_timestamp("2024-07-01"): RUN_DATE,
        None: None,
    }
    assert evaluate(dates.week_of("x"), "timestamp_ntz", expected) == expected


def test_wall_clock_durations_ignore_dst_transitions(evaluate):
    seconds_since_midnight = dates.seconds_between(
        dates.at_hour(dates.day_of("x"), 0), "x"
    )
    expected = {
        parse_timestamp("2024-03-10 02:30"): 9000,
        parse_timestamp("2024-03-10 04:00"): 14400,
        parse_timestamp("2024-11-03 04:00:00.9"): 14400,
    }
    assert evaluate(seconds_since_midnight, "timestamp_ntz", expected) == expected


def test_age_increments_on_birthday(evaluate):
    expected = {
        parse_date("2006-07-01"): 18,
        parse_date("2006-07-02"): 17,
        parse_date("1964-02-29"): 60,
        None: None,
    }
    assert evaluate(dates.age_in_years("x", RUN_DATE), "date", expected) == expected


def test_division_by_zero_returns_null(evaluate):
    assert evaluate(safe_divide(lit(1), "x"), "int", [4, 0, None]) == {
        4: 0.25,
        0: None,
        None: None,
    }
    assert evaluate(share_of_total("x"), "int", [1, 3, None]) == {
        1: 0.25,
        3: 0.75,
        None: None,
    }
    assert evaluate(share_of_total("x"), "int", [1, -1]) == {1: None, -1: None}


def test_money_conversion_preserves_precision(evaluate):
    max_amount = Decimal("9999999999999999.9999")
    assert evaluate(to_money_or_zero("x"), "decimal(20,4)", [max_amount, None]) == {
        max_amount: max_amount,
        None: 0,
    }


def test_text_search_ignores_case_and_treats_wildcards_as_literals(evaluate):
    expected = {
        "A@É_X.COM": True,
        "é_xYcom": False,
        "é-x.com": False,
        "": False,
        None: None,
    }
    assert (
        evaluate(text.contains_ignore_case("x", "é_x.com"), "string", expected)
        == expected
    )


def test_equivalent_package_sizes_normalize_to_same_label(evaluate):
    equivalent = ["3.5g", " 3.50 G", "3500mg", "03500.0  MG "]
    different = ["3.5mg", "3.5ml", "3.500001g"]
    unparseable = [
        "1/8 oz",
        "each",
        "3.5",
        "3.g",
        "3.5g\n",
        "2 x 3.5g",
        "٣g",
        "1234567890g",
        "",
        None,
    ]
    labels = evaluate(
        text.parse_package_size("x"), "string", equivalent + different + unparseable
    )
    assert len({labels[size] for size in equivalent}) == 1
    assert len({labels[size] for size in equivalent + different} - {None}) == 4
    assert {labels[size] for size in unparseable} == {None}


def test_extracts_first_size_from_product_name(evaluate):
    expected = {
        "Blue Haze (3.5G)": "3.5g",
        "10 mg, 2ct": "10 mg",
        "1/8 g": "",
        "5 gummies": "",
        None: "",
    }
    assert evaluate(text.extract_first_size("x"), "string", expected) == expected


def test_word_bigrams_cover_full_text(evaluate):
    long_text = "word " * 3000 + "end"
    bigrams = evaluate(
        text.word_bigrams(text.words("x")),
        "string",
        ["🌿 Café™ Tea (0.5g)", "one", "", None, long_text],
    )
    assert bigrams["🌿 Café™ Tea (0.5g)"] == ["café tea", "tea 0.5g"]
    assert bigrams["one"] == bigrams[""] == bigrams[None] == []
    assert bigrams[long_text] == ["word word"] * 2999 + ["word end"]
