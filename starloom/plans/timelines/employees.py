"""Employment status timelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, when

from starloom.functions.dates import ceil_to_day
from starloom.operators.intervals import (
    STATUS,
    clip,
    explode_days,
    build_status_intervals,
    build_status_spans,
)
from starloom.plans.staging import employment
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources


def employment_status_intervals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one status interval per employment event, with its exact timestamps and the date range it covers."""
    events_df = employment.get_timeline_events(
        Sources(spark, source_dir).read("employee_event"), settings
    )
    timeline = employment.build_ordered_timeline(events_df).numbered("emp_rank")
    intervals_df = build_status_intervals(
        timeline, "start_time", "end_time", employment.LIFECYCLE, settings.run_date
    )
    first_day = ceil_to_day(col("start_time"))
    last_day = to_date("end_time")
    return intervals_df.select(
        "employeeid",
        col("emp_rank").cast("int"),
        STATUS,
        "start_time",
        "end_time",
        when(first_day <= last_day, first_day).alias("first_day"),
        when(first_day <= last_day, last_day).alias("last_day"),
    )


def employment_days_exclusive(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a single status per employee and day, so that headcounts are additive across statuses.

    Unlike in the employment fact, each span ends before the next event's first day, and a separation sorts after
    a hire with the same timestamp.
    """
    events_df = employment.get_timeline_events(
        Sources(spark, source_dir).read("employee_event"), settings
    )
    spans_df = build_status_spans(
        events_df,
        "employeeid",
        "start_time",
        [STATUS],
        employment.LIFECYCLE,
        settings.run_date,
        end_inclusive=False,
    )
    return explode_days(clip(spans_df, settings.employment_days), "status_date").select(
        "employeeid", "status_date", STATUS
    )
