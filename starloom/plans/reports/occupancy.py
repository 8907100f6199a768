"""Occupancy reports. All counts are computed from date spans, without exploding to one row per child and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, lit, try_divide, when

from starloom.functions.dates import (
    count_business_days_inclusive,
    count_days_inclusive,
    is_business_day,
)
from starloom.operators.intervals import (
    FIRST_DAY,
    LAST_DAY,
    MONTH,
    STATUS,
    clip,
    count_spans_by_day,
    explode_days,
    intersect_spans,
    merge_intervals,
    split_by_month,
    remove_overlaps,
)
from starloom.plans.staging import employment, enrollment
from starloom.plans.staging.schools import (
    get_assigned_children,
    get_assigned_employees,
    build_child_school_spans,
)
from starloom.plans.timelines.capacity import get_effective_readings
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources


def daily_enrollment_census(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the children in each enrollment status per school and day of the report year.

    Children are attributed to their current school. On the day of a status change, a child is counted
    once under each status.
    """
    sources = Sources(spark, source_dir)
    spans = clip(
        enrollment.spans(enrollment.read_timeline_events(sources, settings), settings),
        settings.report_days,
    )
    assigned_spans = remove_overlaps(spans, ["childid", STATUS]).join(
        get_assigned_children(sources), "childid"
    )
    count_conditions = {"children": lit(True), "drop_in_children": col("isdropinonly")}
    return count_spans_by_day(
        assigned_spans, ["school_id", STATUS], "census_date", count_conditions
    )


def monthly_capacity_utilization(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each school's enrolled child-days per month with the capacity effective at month end."""
    sources = Sources(spark, source_dir)
    assigned_spans = enrollment.build_enrolled_spans(sources, settings).join(
        get_assigned_children(sources), "childid"
    )
    child_days = _count_days_per_month(assigned_spans, "child_days")
    capacities = (
        split_by_month(get_effective_readings(sources, settings.report_days))
        .filter(col(LAST_DAY) == F.last_day(MONTH))
        .select(
            col("schoolid").alias("school_id"),
            MONTH,
            col("ftecapacity").alias("capacity"),
        )
    )
    capacity_days = when(
        col("capacity") > 0, col("capacity") * dayofmonth(F.last_day(MONTH))
    ).cast("double")
    utilization = col("child_days") / capacity_days
    return child_days.join(capacities, ["school_id", MONTH], "left").withColumn(
        "utilization", utilization
    )


def over_capacity_periods(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the contiguous periods of the report year in which a school's enrollment exceeded its capacity.

    Drop-in children do not count toward capacity. Days without a positive effective capacity are excluded.
    """
    sources = Sources(spark, source_dir)
    non_drop_in_children = get_assigned_children(sources).filter(
        "isdropinonly IS NOT TRUE"
    )
    enrolled_spans = enrollment.build_enrolled_spans(sources, settings).join(
        non_drop_in_children, "childid"
    )
    capacity_readings = get_effective_readings(
        sources, settings.report_days
    ).withColumnRenamed("schoolid", "school_id")
    over_capacity_days = (
        count_spans_by_day(
            enrolled_spans, ["school_id"], "day", {"children": lit(True)}
        )
        .join(explode_days(capacity_readings, "day"), ["school_id", "day"])
        .filter("ftecapacity > 0 AND children > ftecapacity")
        .withColumns({FIRST_DAY: col("day"), LAST_DAY: col("day")})
    )
    aggregations = (
        count("*").alias("days"),
        F.max("children").alias("peak_children"),
        F.max(col("children") / col("ftecapacity").cast("double")).alias(
            "peak_utilization"
        ),
    )
    return merge_intervals(
        over_capacity_days, ["school_id"], FIRST_DAY, LAST_DAY, lit(1), *aggregations
    ).drop("run")


def school_attribution_drift(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare enrolled child-days per school and month under point-in-time and current school attribution.

    The enrollment fact attributes a child's entire history to the current school. ``drift`` is the number
    of child-days a school gains or loses as a result.
    """
    sources = Sources(spark, source_dir)
    enrolled_spans = enrollment.build_enrolled_spans(sources, settings)
    historical = _count_days_per_month(
        intersect_spans(enrolled_spans, build_child_school_spans(sources), "childid"),
        "child_days_then",
    )
    current = _count_days_per_month(
        enrolled_spans.join(get_assigned_children(sources), "childid"), "child_days_now"
    )
    comparison = historical.join(current, ["school_id", MONTH], "full").fillna(0)
    return comparison.withColumn(
        "drift", col("child_days_now") - col("child_days_then")
    )


def child_staff_ratio(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the ratio of enrolled children to employees for each school and business day of the report year."""
    sources = Sources(spark, source_dir)
    child_spans = enrollment.build_enrolled_spans(sources, settings).join(
        get_assigned_children(sources), "childid"
    )
    staff_spans = employment.build_employed_spans(
        sources, settings, settings.report_days
    )
    staff_spans = staff_spans.join(get_assigned_employees(sources), "employeeid")
    all_spans = child_spans.select(
        "school_id", FIRST_DAY, LAST_DAY, lit(True).alias("is_child")
    ).union(staff_spans.select("school_id", FIRST_DAY, LAST_DAY, lit(False)))
    count_conditions = {"children": col("is_child"), "staff": ~col("is_child")}
    return (
        count_spans_by_day(all_spans, ["school_id"], "work_date", count_conditions)
        .filter(is_business_day("work_date"))
        .withColumn("children_per_staff", try_divide("children", "staff"))
    )


def enrolled_business_days(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each child's enrolled calendar and business days per program and month, as a basis for billing."""
    spans = enrollment.build_enrolled_spans(
        Sources(spark, source_dir), settings, per_program=True
    )
    first_day = col(FIRST_DAY)
    last_day = col(LAST_DAY)
    return (
        split_by_month(spans)
        .groupBy("childid", "program", MONTH)
        .agg(
            F.sum(count_days_inclusive(first_day, last_day))
            .cast("int")
            .alias("calendar_days"),
            F.sum(count_business_days_inclusive(first_day, last_day))
            .cast("int")
            .alias("business_days"),
        )
    )


def _count_days_per_month(spans: DataFrame, output_col: str) -> DataFrame:
    return (
        split_by_month(spans)
        .groupBy("school_id", MONTH)
        .agg(F.sum(count_days_inclusive(FIRST_DAY, LAST_DAY)).alias(output_col))
    )
