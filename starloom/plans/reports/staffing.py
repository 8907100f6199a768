"""Staffing reports: turnover and tenure survival."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayofyear,
    desc,
    explode,
    lit,
    make_date,
    product,
    sequence,
    to_date,
    try_divide,
    year,
    zeroifnull,
)

from starloom.functions.dates import DayRange, count_days_inclusive
from starloom.functions.text import fold
from starloom.operators.intervals import (
    FIRST_DAY,
    LAST_DAY,
    STATUS,
    find_first_outcomes,
    split_by_month,
)
from starloom.plans.staging import employment
from starloom.plans.staging.employment import HIRE, SEPARATION
from starloom.plans.staging.schools import get_assigned_employees
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources


def staff_turnover(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute hires, separations, average headcount and turnover per school, for the report year and the prior year."""
    sources = Sources(spark, source_dir)
    period = settings.employment_days
    events = employment.get_timeline_events(
        sources.read("employee_event"), settings
    ).filter(period.holds("start_time"))
    event_flags = events.groupBy("employeeid", year("start_time").alias("year")).agg(
        bool_or(col(STATUS) == HIRE).alias("hired"),
        bool_or(col(STATUS) == SEPARATION).alias("separated"),
    )
    employed_days = (
        split_by_month(employment.build_employed_spans(sources, settings, period))
        .groupBy("employeeid", year(FIRST_DAY).alias("year"))
        .agg(F.sum(count_days_inclusive(FIRST_DAY, LAST_DAY)).alias("days"))
    )
    years = sequence(lit(period.first.year), lit(period.last.year))
    days_in_year = dayofyear(make_date("year", lit(12), lit(31)))
    return (
        get_assigned_employees(sources)
        .withColumn("year", explode(years))
        .join(event_flags, ["employeeid", "year"], "left")
        .join(employed_days, ["employeeid", "year"], "left")
        .groupBy("school_id", "year")
        .agg(
            count_if("hired").alias("hires"),
            count_if("separated").alias("separations"),
            (zeroifnull(F.sum("days")) / days_in_year).alias("average_headcount"),
        )
        .withColumn("turnover", try_divide("separations", "average_headcount"))
    )


def staff_tenure_survival(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve per job title: the share of hires still employed at each tenure.

    Tenure runs from the first hire to the first separation. Employees with no separation are right-censored
    at the run date.
    """
    sources = Sources(spark, source_dir)
    in_period = DayRange(settings.employment_since, settings.run_date).holds(
        "start_time"
    )
    events = employment.get_complete_events(sources.read("employee_event")).filter(
        in_period
    )
    outcomes = find_first_outcomes(
        events.withColumn("day", to_date("start_time")),
        "employeeid",
        "day",
        HIRE,
        [SEPARATION],
    )
    job_titles = (
        sources.last_extract("employee_extract")
        .filter("jobtitle IS NOT NULL")
        .select(col("id").alias("employeeid"), fold("jobtitle").alias("job_title"))
    )
    tenure = datediff(coalesce(SEPARATION, lit(settings.run_date)), HIRE)
    tenure_counts = (
        outcomes.join(job_titles, "employeeid")
        .groupBy("job_title", tenure.alias("tenure_days"))
        .agg(count("*").alias("employees"), count(SEPARATION).alias("separations"))
    )
    title_window = Window.partitionBy("job_title")
    survival = product(1 - col("separations") / col("at_risk")).over(
        title_window.orderBy("tenure_days")
    )
    return (
        tenure_counts.withColumn(
            "at_risk",
            F.sum("employees").over(title_window.orderBy(desc("tenure_days"))),
        )
        .filter("separations > 0")
        .select(
            "job_title",
            "tenure_days",
            "at_risk",
            "separations",
            survival.alias("survival"),
        )
    )
