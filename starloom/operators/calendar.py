"""Build the date dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayname,
    dayofmonth,
    dayofweek,
    dayofyear,
    lit,
    month,
    monthname,
    quarter,
    upper,
    year,
)

from starloom.functions import dates
from starloom.functions.dates import HOLIDAYS, DayRange, Holidays


def generate_calendar_days(spark: SparkSession, date_range: DayRange) -> DataFrame:
    """Return one row per day in ``date_range``, in a ``date_value`` column."""
    offsets = spark.range((date_range.last - date_range.first).days + 1)
    return offsets.select(
        date_add(lit(date_range.first), col("id").cast("int")).alias("date_value")
    )


def build_date_dimension(
    spark: SparkSession, date_range: DayRange, holidays: Holidays = HOLIDAYS
) -> DataFrame:
    """Return one row per day with its yyyymmdd key, names, week numbers and flags. Weeks start on Sunday (day 1)."""
    day = col("date_value")
    return generate_calendar_days(spark, date_range).withColumns(
        {
            "date_sk": dates.date_key(day),
            "day_of_week": dayofweek(day),
            "day_name": date_format(day, "EEEE"),
            "day_name_abrev": upper(dayname(day)),
            "day_of_month": dayofmonth(day),
            "day_of_month_suffix": dates.ordinal_suffix(day),
            "day_of_year": dayofyear(day),
            "week_of_month": dates.week_of_month(day),
            "week_of_year": dates.week_of_year(day),
            "month_of_year": month(day),
            "month_name": date_format(day, "MMMM"),
            "month_name_abrev": upper(monthname(day)),
            "quarter_of_year": quarter(day),
            "year": year(day),
            "weekday_ind": dates.is_weekday(day),
            "holiday_ind": dates.is_holiday(day, holidays),
        }
    )
