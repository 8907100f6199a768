"""School capacity over time, derived from irregular readings. A null reading never falls back to an older value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    greatest,
    lead,
    lit,
    to_date,
    zeroifnull,
)

from starloom.functions.dates import ONE_DAY, DayRange, start_of_day
from starloom.operators.intervals import FIRST_DAY, LAST_DAY, explode_days
from starloom.plans.schema import DIM_SCHOOL
from starloom.plans.staging.schools import get_latest_readings
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources


def latest_school_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each school's latest reading, with capacity cast to the type used by the school dimension."""
    (capacity_field,) = DIM_SCHOOL.fields("capacity")
    latest_df = get_latest_readings(
        Sources(spark, source_dir).read("school_statistic"), count_as="readings"
    )
    capacity = zeroifnull("ftecapacity").try_cast(capacity_field.dataType)
    return latest_df.select(
        "schoolid",
        "calculationdate",
        "ftecapacity",
        capacity.alias("capacity"),
        "readings",
    )


def capacity_daily_snapshot(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forward-fill each school's capacity over every day of the report year, including the age of the reading."""
    spans_df = get_effective_readings(Sources(spark, source_dir), settings.report_days)
    return explode_days(spans_df, "capacity_date").select(
        "schoolid",
        "capacity_date",
        zeroifnull("ftecapacity").cast("decimal(10,4)").alias("capacity"),
        datediff("capacity_date", "calculationdate").alias("age_days"),
    )


def get_effective_readings(sources: Sources, date_range: DayRange) -> DataFrame:
    """Return the readings in effect during ``date_range``, each with its effective span within the range.

    Earlier readings are clamped to the first day before deduplication, leaving at most one per school and day.
    """
    readings_df = sources.read("school_statistic").filter(
        col("calculationdate") < start_of_day(date_range.last + ONE_DAY)
    )
    effective_date = greatest(to_date("calculationdate"), lit(date_range.first))
    daily_df = get_latest_readings(
        readings_df.withColumn(FIRST_DAY, effective_date), FIRST_DAY
    )
    next_effective_date = lead(FIRST_DAY).over(
        Window.partitionBy("schoolid").orderBy(FIRST_DAY)
    )
    return daily_df.withColumn(
        LAST_DAY, coalesce(date_sub(next_effective_date, 1), lit(date_range.last))
    )
