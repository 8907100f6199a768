from pyspark.sql.functions import col, count_distinct, count_if

from starloom.operators.calendar import build_date_dimension
from starloom.plans.loads.lookups import CALENDAR_RANGE
from tests.support import collect_sorted_rows


def test_date_dimension_has_expected_day_weekday_and_holiday_counts(spark):
    date_dim_df = build_date_dimension(spark, CALENDAR_RANGE)
    counts_df = date_dim_df.agg(
        count_distinct("date_sk"), count_if("weekday_ind"), count_if("holiday_ind")
    )
    assert collect_sorted_rows(counts_df) == [(73_048, 52_178, 600)]


def test_weeks_start_on_sunday_and_names_are_english(spark):
    expected = [
        (19000101, 2, "Monday", "MON", "st", 1, 1, 1, "January", "JAN", 1, True, True),
        (
            20000229,
            3,
            "Tuesday",
            "TUE",
            "th",
            60,
            5,
            10,
            "February",
            "FEB",
            1,
            True,
            False,
        ),
        (
            20001231,
            1,
            "Sunday",
            "SUN",
            "st",
            366,
            6,
            54,
            "December",
            "DEC",
            4,
            False,
            False,
        ),
        (
            20171015,
            1,
            "Sunday",
            "SUN",
            "th",
            288,
            3,
            42,
            "October",
            "OCT",
            4,
            False,
            False,
        ),
        (20190311, 2, "Monday", "MON", "th", 70, 3, 11, "March", "MAR", 1, True, False),
        (
            20190622,
            7,
            "Saturday",
            "SAT",
            "nd",
            173,
            4,
            25,
            "June",
            "JUN",
            2,
            False,
            False,
        ),
        (
            20190623,
            1,
            "Sunday",
            "SUN",
            "rd",
            174,
            5,
            26,
            "June",
            "JUN",
            2,
            False,
            False,
        ),
        (
            20211225,
            7,
            "Saturday",
            "SAT",
            "th",
            359,
            4,
            52,
            "December",
            "DEC",
            4,
            False,
            True,
        ),
        (
            20991230,
            4,
            "Wednesday",
            "WED",
            "th",
            364,
            5,
            53,
            "December",
            "DEC",
            4,
            True,
            False,
        ),
    ]
    dates_df = build_date_dimension(spark, CALENDAR_RANGE).filter(
        col("date_sk").isin([row[0] for row in expected])
    )
    assert (
        collect_sorted_rows(
            dates_df.drop("date_value", "day_of_month", "month_of_year", "year")
        )
        == expected
    )
