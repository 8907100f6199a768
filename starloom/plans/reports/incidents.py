"""Incident reports: rollups, top types, spikes, rates and point-in-time key lookups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    grouping_id,
    lit,
    row_number,
    struct,
    to_date,
    transform,
    unix_date,
    when,
    year,
    zeroifnull,
)

from starloom.functions.dates import count_days_inclusive, week_start
from starloom.operators.intervals import FIRST_DAY, LAST_DAY
from starloom.operators.joins import salted_join
from starloom.operators.versions import is_current_version
from starloom.plans.loads.facts import with_incident_type_key
from starloom.plans.loads.star import open_or_load_warehouse
from starloom.plans.schema import DIM_INCIDENT_TYPE, DIM_SCHOOL
from starloom.plans.staging.enrollment import build_enrolled_spans
from starloom.plans.staging.incidents import (
    get_incidents_with_school_number,
    get_incidents_in_period,
    with_incident_type,
    with_school_number,
)
from starloom.plans.staging.schools import (
    get_school_number_markets,
    get_assigned_children,
    join_schools_by_number,
)
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources
from starloom.storage.table import EFFECTIVE_DATE, EXPIRATION_DATE, UNKNOWN_KEY

# A spike is a week with at least SPIKE_MIN_INCIDENTS incidents and over SPIKE_FACTOR times the trailing weekly mean.
BASELINE_WEEKS = 8
SPIKE_MIN_INCIDENTS = 4
SPIKE_FACTOR = 3


def incident_rollup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count incidents and affected schools by market, type and year, with subtotals and a grand total.

    ``level`` is the number of columns that a row is grouped by.
    """
    sources = Sources(spark, source_dir)
    group_cols = ["market", "incident_type", "year"]
    counts = _count_yearly_incidents(sources, settings).join(
        get_school_number_markets(sources), "school_number"
    )
    # A rollup over empty input returns no rows, so add a zero-count row to guarantee a grand total.
    padded_counts = counts.unionByName(
        spark.range(1).select(lit(0).alias("incidents")), allowMissingColumns=True
    )
    return (
        padded_counts.rollup(group_cols)
        .agg(
            (len(group_cols) - bit_count(grouping_id())).alias("level"),
            F.sum("incidents").alias("incidents"),
            count_distinct("school_number").alias("schools"),
        )
        .filter("incidents > 0 OR level = 0")
        .select("level", *group_cols, "incidents", "schools")
    )


def top_incident_types(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 3,
) -> DataFrame:
    """Return the most frequent incident types per school and year, with each type's share of the total."""
    school_year_window = Window.partitionBy("school_number", "year")
    position = row_number().over(
        school_year_window.orderBy(desc("incidents"), "incident_type")
    )
    share = col("incidents") / F.sum("incidents").over(school_year_window)
    return (
        _count_yearly_incidents(Sources(spark, source_dir), settings)
        .select(
            "school_number",
            "year",
            position.alias("position"),
            "incident_type",
            "incidents",
            share.alias("share"),
        )
        .filter(col("position") <= top)
    )


def incident_spike_weeks(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the weeks (Sunday to Saturday) in which a school's incident count spiked above its trailing baseline."""
    weekly_counts = (
        get_incidents_in_period(Sources(spark, source_dir).read("incident"), settings)
        .groupBy("school_number", week_start(to_date("createdon")).alias("week_start"))
        .agg(count("*").alias("incidents"))
    )
    school_window = Window.partitionBy("school_number").orderBy(unix_date("week_start"))
    trailing_count = F.sum("incidents").over(
        school_window.rangeBetween(-7 * BASELINE_WEEKS, -1)
    )
    return (
        weekly_counts.withColumn("previous_incidents", zeroifnull(trailing_count))
        .withColumn("baseline", col("previous_incidents") / BASELINE_WEEKS)
        .filter(
            (col("incidents") >= SPIKE_MIN_INCIDENTS)
            & (col("incidents") > SPIKE_FACTOR * col("baseline"))
        )
    )


def incident_rate_per_child_day(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each school's incidents per 1,000 enrolled child-days in the report year, to normalize for school size."""
    sources = Sources(spark, source_dir)
    exposure = (
        build_enrolled_spans(sources, settings)
        .join(get_assigned_children(sources), "childid")
        .groupBy("school_id")
        .agg(F.sum(count_days_inclusive(FIRST_DAY, LAST_DAY)).alias("child_days"))
    )
    incidents = sources.read("incident").filter(settings.report_days.holds("createdon"))
    counts_by_number = (
        get_incidents_with_school_number(incidents)
        .groupBy("school_number")
        .agg(count("*").alias("incidents"))
    )
    counts_by_school = join_schools_by_number(
        sources.last_extract("school_extract"), counts_by_number
    )
    return (
        exposure.join(counts_by_school, "school_id", "left")
        .fillna(0, ["incidents"])
        .withColumn("rate", col("incidents") * 1000 / col("child_days"))
    )


def incident_fact_point_in_time(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per incident with the school surrogate keys for the incident date and for the current version.

    Unlike the incident fact, this neither drops nor duplicates incidents. If several versions match, the
    highest surrogate key is used; if none match, the unknown member's key is used.
    """
    run = open_or_load_warehouse(
        spark, source_dir, warehouse_dir, settings, [DIM_SCHOOL, DIM_INCIDENT_TYPE]
    )
    # Validity ranges start and end on extract dates, which bounds their count even if many schools share a number.
    validity_ranges = (
        run.members(DIM_SCHOOL)
        .groupBy(
            "school_number",
            to_date(EFFECTIVE_DATE).alias(EFFECTIVE_DATE),
            to_date(EXPIRATION_DATE).alias(EXPIRATION_DATE),
        )
        .agg(F.max("school_sk").alias("school_sk"), count("*").alias("versions"))
    )
    school_lookup = validity_ranges.groupBy("school_number").agg(
        collect_list(struct(EFFECTIVE_DATE, EXPIRATION_DATE, "school_sk")).alias(
            "ranges"
        ),
        F.max(when(is_current_version(), col("school_sk"))).alias("current_school_sk"),
        F.sum("versions").alias("matching_versions"),
    )
    raw_incidents = with_school_number(
        run.sources.read("incident").filter(settings.incident_days.holds("createdon"))
    )
    incidents = salted_join(
        raw_incidents.dropDuplicates(["incidentid"]),
        school_lookup,
        ["school_number"],
        "left",
        spread_by="incidentid",
        profile=raw_incidents,
    )
    incident_date = to_date("createdon")
    valid_keys = transform(
        "ranges",
        lambda x: when(
            incident_date.between(x[EFFECTIVE_DATE], x[EXPIRATION_DATE]), x["school_sk"]
        ),
    )
    return (
        with_incident_type_key(run, incidents)
        .select(
            "incidentid",
            array_max(valid_keys).alias("school_sk"),
            "current_school_sk",
            "incident_type_sk",
            col("createdon").alias("incident_date"),
            zeroifnull("matching_versions").alias("matching_versions"),
        )
        .fillna(UNKNOWN_KEY, ["school_sk", "current_school_sk", "incident_type_sk"])
    )


def _count_yearly_incidents(sources: Sources, settings: Settings) -> DataFrame:
    """Count ``incidents`` per school number, year and incident type."""
    return (
        with_incident_type(
            get_incidents_in_period(
                sources.read("incident").drop("description"), settings
            ),
            sources,
        )
        .groupBy("school_number", year("createdon").alias("year"), "incident_type")
        .agg(count("*").alias("incidents"))
    )
