"""Checks on the timing and order of logged events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, struct, when

from starloom.functions.dates import month_start
from starloom.operators.distributions import WEIGHT, build_histogram, percentile
from starloom.operators.intervals import STATUS
from starloom.plans.staging import employment
from starloom.plans.staging.employment import ACTIVE, HIRE, LEAVE, SEPARATION
from starloom.sources.tables import Sources


def event_lateness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the recording delay of enrollment events by month recorded, to size the refresh lookback window."""
    events = Sources(spark, source_dir).read("child_event")
    delays = events.select(
        "id",
        month_start("recordedon").alias("recorded_month"),
        datediff("recordedon", "dateofoccurrence").alias("delay"),
    )
    delay = col("delay")
    buckets = {
        "undated": delay.isNull(),
        "ahead": delay < 0,
        "same_day": delay == 0,
        "within_week": delay.between(1, 7),
        "within_month": delay.between(8, 30),
        "later": delay > 30,
    }
    return (
        build_histogram(delays.distinct(), ["recorded_month"], "delay")
        .groupBy("recorded_month")
        .agg(
            F.sum(WEIGHT).alias("events"),
            *(
                F.sum(when(in_bucket, col(WEIGHT)).otherwise(0)).alias(name)
                for name, in_bucket in buckets.items()
            ),
            percentile("delay", 95).alias("p95_delay"),
        )
    )


def employment_sequence_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag employment event sequences that distort headcounts, such as a hire and separation with equal timestamps."""
    status = col(STATUS)
    events = employment.get_complete_events(
        Sources(spark, source_dir).read("employee_event")
    )
    timeline = employment.build_ordered_timeline(
        events.filter(status.isin(HIRE, ACTIVE, LEAVE, SEPARATION)).distinct()
    )
    is_hire = status == HIRE
    was_separated = col("previous.status") == SEPARATION
    anomaly = (
        when(
            is_hire & was_separated & (col("previous.start_time") == col("start_time")),
            "instant_rehire",
        )
        .when(~is_hire & isnull("previous"), "no_hire")
        .when(is_hire & ~was_separated, "double_hire")
        .when(~is_hire & was_separated, "after_separation")
    )
    return (
        timeline.with_previous("previous", struct(STATUS, "start_time"))
        .rows.select(
            "employeeid",
            col("start_time").alias("event_time"),
            STATUS,
            col("previous.status").alias("previous_status"),
            anomaly.alias("anomaly"),
        )
        .filter("anomaly IS NOT NULL")
    )
