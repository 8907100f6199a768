from datetime import timedelta

from pyspark.sql.functions import col

from starloom.functions.dates import (
    HOLIDAYS,
    DayRange,
    count_business_days_inclusive,
    ceil_to_day,
)
from starloom.functions.text import fold, parse_integer
from tests.support import day, make_df, parse_timestamp, collect_sorted_rows


def evaluate_expression(spark, dtype, inputs, expression):
    return dict(
        collect_sorted_rows(
            make_df(spark, f"input {dtype}", [(value,) for value in inputs]),
            "input",
            expression,
        )
    )


def test_fold_ignores_case_and_trailing_spaces_only(spark):
    expected = {
        "CAFÉ  ": "café",
        " Lead": " lead",
        "tab\t": "tab\t",
        "КИМ": "ким",
        "  ": "",
        None: None,
    }
    assert evaluate_expression(spark, "string", expected, fold("input")) == expected


def test_parse_integer_accepts_only_sign_and_digits(spark):
    valid_cases = {
        " 007 ": 7,
        "+7": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "5": 5,
        "": 0,
        "  ": 0,
    }
    invalid_cases = dict.fromkeys(
        [None, "2147483648", "1.0", "1e2", "\t7", "7\n", "1 2", "-", "٧"]
    )
    assert (
        evaluate_expression(
            spark, "string", valid_cases | invalid_cases, parse_integer("input")
        )
        == valid_cases | invalid_cases
    )


def test_ceil_to_day_rounds_up_after_midnight(spark):
    expected = {
        parse_timestamp("2017-10-15"): day("2017-10-15"),
        parse_timestamp("2019-12-31 00:00:00.000001"): day("2020-01-01"),
    }
    assert (
        evaluate_expression(spark, "timestamp_ntz", expected, ceil_to_day(col("input")))
        == expected
    )


def test_day_range_includes_entire_last_day(spark):
    expected = {
        parse_timestamp("2018-12-31 23:59:59.999999"): False,
        parse_timestamp("2019-01-01"): True,
        parse_timestamp("2019-12-31 23:59:59.999999"): True,
        parse_timestamp("2020-01-01"): False,
    }
    assert (
        evaluate_expression(
            spark, "timestamp_ntz", expected, DayRange.years(2019, 2019).holds("input")
        )
        == expected
    )


def test_day_range_returns_overlapping_months():
    day_range = DayRange(day("2019-12-31"), day("2020-02-01"))
    assert day_range.months() == [
        day("2019-12-01"),
        day("2020-01-01"),
        day("2020-02-01"),
    ]
    assert day_range.whole_months() == (day("2019-12-01"), day("2020-02-29"))


def test_business_day_count_matches_brute_force(spark):
    dates_near_holidays = map(day, ("2019-01-01", "2020-06-25", "2019-12-05"))
    start_dates = [
        start + timedelta(offset)
        for start in dates_near_holidays
        for offset in range(9)
    ]
    date_ranges = [
        (start, start + timedelta(length))
        for start in start_dates
        for length in range(18)
    ]

    def count_brute_force(start, end):
        dates = (start + timedelta(offset) for offset in range((end - start).days + 1))
        return sum(
            date.weekday() < 5 and (date.month, date.day) not in HOLIDAYS
            for date in dates
        )

    counts_df = make_df(spark, "a date, b date", date_ranges).withColumn(
        "n", count_business_days_inclusive(col("a"), col("b"))
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (start, end, count_brute_force(start, end)) for start, end in date_ranges
    )
