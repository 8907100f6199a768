"""Enrollment reports: retention, conversion, activity and status durations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_format,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    struct,
    to_date,
    when,
    year,
)
from pyspark.sql.types import BinaryType, DateType, StringType

from starloom.functions.dates import month_start, week_of_year
from starloom.functions.text import fold
from starloom.operators.calendar import generate_calendar_days
from starloom.operators.distributions import WEIGHT, build_histogram, median, percentile
from starloom.operators.intervals import MONTH, STATUS, find_first_outcomes
from starloom.plans.staging.enrollment import (
    DEACTIVATION,
    ENROLLMENT,
    GRADUATION,
    REGISTRATION,
    get_complete_events,
)
from starloom.plans.staging.schools import get_child_markets
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources
from starloom.storage.table import Table, required
from starloom.storage.warehouse import Warehouse

RETENTION_HORIZONS = (30, 90, 180, 365, 730)
CONVERSION_DAYS = 90

# 2^14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_PRECISION = 14

ACTIVE_CHILD_SKETCHES = Table(
    "active_child_sketches",
    (
        required("market", StringType()),
        required(MONTH, DateType()),
        required("sketch", BinaryType()),
    ),
    key=("market", MONTH),
)


def enrollment_cohort_retention(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count retained, withdrawn and graduated children per monthly enrollment cohort and retention horizon.

    A child is included only for horizons reached on or before the run date. The first exit determines the
    outcome; re-enrollments are ignored.
    """
    events = get_complete_events(Sources(spark, source_dir).read("child_event"))
    children = find_first_outcomes(
        events, "childid", "event_date", ENROLLMENT, [GRADUATION, DEACTIVATION]
    )
    horizon_date = date_add(ENROLLMENT, col("horizon_days"))
    exit_date = least(GRADUATION, DEACTIVATION)
    has_exited = exit_date <= horizon_date
    is_graduation = exit_date.eqNullSafe(col(GRADUATION))
    return (
        children.filter(col(ENROLLMENT).between(*settings.enrollment_years))
        .withColumn("horizon_days", explode(lit(list(RETENTION_HORIZONS))))
        .filter(horizon_date <= settings.run_date)
        .groupBy(month_start(ENROLLMENT).alias("cohort_month"), "horizon_days")
        .agg(
            count("*").alias("observed"),
            count_if(has_exited & is_graduation).alias("graduated"),
            count_if(has_exited & ~is_graduation).alias("withdrawn"),
        )
        .withColumn("retained", col("observed") - col("graduated") - col("withdrawn"))
        .withColumn("retention", col("retained") / col("observed"))
    )


def registration_conversion(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the 90-day registration-to-enrollment conversion rate and median wait per market and year."""
    sources = Sources(spark, source_dir)
    events = get_complete_events(sources.read("child_event"))
    children = find_first_outcomes(
        events, "childid", "event_date", REGISTRATION, [ENROLLMENT]
    )
    wait_days = datediff(ENROLLMENT, REGISTRATION)
    registrations = (
        children.filter(col(REGISTRATION).between(*settings.enrollment_years))
        .join(get_child_markets(sources), "childid")
        .withColumns(
            {
                "registration_year": year(REGISTRATION),
                "wait": when(wait_days <= CONVERSION_DAYS, wait_days),
            }
        )
    )
    group_cols = ["market", "registration_year"]
    registered = F.sum(WEIGHT)
    converted = F.sum(when(isnotnull("wait"), col(WEIGHT)).otherwise(0))
    return (
        build_histogram(registrations, group_cols, "wait")
        .groupBy(group_cols)
        .agg(
            registered.alias("registered"),
            converted.alias("converted"),
            (converted / registered).alias("conversion_rate"),
            median("wait").alias("median_wait"),
        )
    )


def weekly_enrollment_activity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count registrations, enrollments and exits for every calendar week, with year-to-date and prior-year counts."""
    statuses = [REGISTRATION, ENROLLMENT, DEACTIVATION, GRADUATION]
    group_cols = ["year", "week_of_year", STATUS]

    def get_week_columns(date_col: str) -> list[Column]:
        return [
            year(date_col).alias("year"),
            week_of_year(to_date(date_col)).alias("week_of_year"),
        ]

    events = (
        Sources(spark, source_dir)
        .read("child_event")
        .filter(settings.enrollment_years.holds("dateofoccurrence"))
    )
    counts = (
        events.select(
            "id",
            "childid",
            *get_week_columns("dateofoccurrence"),
            fold("type").alias(STATUS),
        )
        .filter(col(STATUS).isin(statuses))
        .distinct()
        .groupBy(group_cols)
        .agg(count("*").alias("events"), count_distinct("childid").alias("children"))
    )
    weeks = (
        generate_calendar_days(spark, settings.enrollment_years)
        .select(get_week_columns("date_value"))
        .distinct()
    )
    dense_counts = (
        weeks.withColumn(STATUS, explode(lit(statuses)))
        .join(counts, group_cols, "left")
        .fillna(0)
    )
    ytd_window = Window.partitionBy(STATUS, "year").orderBy("week_of_year")
    prior_year_window = (
        Window.partitionBy(STATUS, "week_of_year").orderBy("year").rangeBetween(-1, -1)
    )
    return dense_counts.withColumns(
        {
            "events_to_date": F.sum("events").over(ytd_window),
            "prior_year_events": F.sum("events").over(prior_year_window),
        }
    )


def approx_active_children(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate the number of distinct children with any event per market: by month, by year and overall.

    One HyperLogLog sketch is stored per market and month. Estimates for longer periods merge the
    stored sketches, without rescanning the event log.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.batch(ACTIVE_CHILD_SKETCHES, settings.run_date) as batch:
        events = sources.read("child_event").filter(
            settings.enrollment_years.holds("dateofoccurrence")
        )
        active_children = events.select(
            "childid", month_start("dateofoccurrence").alias(MONTH)
        ).distinct()
        sketch = hll_sketch_agg("childid", SKETCH_PRECISION).alias("sketch")
        batch.refresh(
            active_children.join(get_child_markets(sources), "childid")
            .groupBy("market", MONTH)
            .agg(sketch)
        )
    return estimate_active_children(warehouse.read(ACTIVE_CHILD_SKETCHES))


def estimate_active_children(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into estimates for the periods ``yyyy-MM``, ``yyyy`` and ``all``."""
    periods = array(
        date_format(MONTH, "yyyy-MM"), date_format(MONTH, "yyyy"), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("market", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("children"))
    )


def approx_status_duration_quantiles(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the p50, p90 and p99 of the days between a child's consecutive events, per status and year.

    When a child has several events with the same status and date, all but the latest have a duration of
    0 days, so only the latest goes through the window. Durations are whole days, so an exact histogram is
    as compact as a sketch.
    """
    events = (
        Sources(spark, source_dir)
        .read("child_event")
        .filter(settings.enrollment_to_date.holds("dateofoccurrence"))
    )
    daily_events = (
        get_complete_events(events)
        .select("childid", "event_date", STATUS, "id")
        .distinct()
        .groupBy("childid", "event_date", STATUS)
        .agg(count("*").alias("events"), F.max("id").alias("id"))
    )
    next_event_date = lead("event_date").over(
        Window.partitionBy("childid").orderBy("event_date", "id")
    )
    weighted_durations = array(
        struct(
            datediff("next_day", "event_date").alias("days"), lit(1).alias("intervals")
        ),
        struct(lit(0).alias("days"), (col("events") - 1).alias("intervals")),
    )
    durations = (
        daily_events.withColumn("next_day", next_event_date)
        .select(STATUS, year("event_date").alias("year"), inline(weighted_durations))
        .filter("days IS NOT NULL AND intervals > 0")
    )
    return (
        build_histogram(durations, [STATUS, "year"], "days", col("intervals"))
        .groupBy(STATUS, "year")
        .agg(
            F.sum(WEIGHT).alias("intervals"),
            *(percentile("days", p).alias(f"p{p}_days") for p in (50, 90, 99)),
        )
    )
