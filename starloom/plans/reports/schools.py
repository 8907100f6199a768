"""Franchise-wide reports: current roster, school scorecard and transfer networks."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from starloom.functions.dates import date_key, day_of_date_key
from starloom.functions.text import fold
from starloom.operators.distributions import rank_by_count
from starloom.operators.graphs import connected_components, with_group_size
from starloom.operators.intervals import MONTH
from starloom.operators.joins import salted_join
from starloom.operators.restatements import day_bitmask
from starloom.operators.versions import get_current_rows
from starloom.plans import schema
from starloom.plans.loads.run import Run
from starloom.plans.loads.star import open_or_load_warehouse
from starloom.plans.staging import employment, enrollment
from starloom.session import can_broadcast
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import EXTRACT_DATE, Sources
from starloom.storage.scratch import checkpoint
from starloom.storage.table import Table


def current_roster(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List every current child and employee with name and school, from the current rows of the four SCD2 dimensions."""
    run = open_or_load_warehouse(
        spark, source_dir, warehouse_dir, settings, schema.VERSIONED_DIMENSIONS
    )
    persons, schools, children, employees = (
        get_current_rows(run.members(table)) for table in schema.VERSIONED_DIMENSIONS
    )
    children = children.withColumnsRenamed(
        {"child_sk": "member_sk", "fms_child_id": "person_id"}
    )
    employees = employees.withColumnsRenamed(
        {"franchise_employee_sk": "member_sk", "fms_employee_id": "person_id"}
    )
    members = children.withColumn("role", lit("child")).unionByName(
        employees.withColumn("role", lit("employee")), allowMissingColumns=True
    )
    school_names = schools.select("school_sk", "school_number", "school_name")
    members_with_school = salted_join(
        members, school_names, ["school_sk"], "left", spread_by="member_sk"
    )
    return members_with_school.join(persons, "person_sk", "left").select(
        "role",
        "member_sk",
        "person_id",
        "first_name",
        "last_name",
        "school_number",
        "school_name",
        "job_title",
        "drop_in_ind",
    )


def school_scorecard(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Drill across the four fact tables to produce one row per current school for the report year.

    Each fact is aggregated to one row per school before joining to avoid fan-out. A child or employee is
    counted once per day, regardless of the number of dimension versions.
    """
    run = open_or_load_warehouse(
        spark, source_dir, warehouse_dir, settings, schema.FACTS
    )
    read_table = run.warehouse.read
    report_days = settings.report_days
    scorecard = get_current_rows(run.members(schema.DIM_SCHOOL)).select(
        "school_sk", "school_number", "school_market_sk"
    )

    employed_days = _read_status_day_masks(
        run,
        schema.EMPLOYMENT_FACT,
        schema.DIM_EMPLOYMENT_STATUS,
        employment.LIFECYCLE.ongoing,
    )
    employees = get_current_rows(run.members(schema.DIM_FRANCHISE_EMPLOYEE))
    staff_months = employed_days.groupBy("franchise_employee_sk", MONTH).agg(
        _merge_day_masks()
    )

    visit_date_key = col("site_visit_date_sk")
    measures = (
        _count_child_days(run, scorecard.select("school_sk")),
        _count_days_per_school(
            staff_months.join(employees, "franchise_employee_sk"), "staff_days"
        ),
        read_table(schema.INCIDENT_FACT)
        .filter(report_days.holds("incident_date"))
        .groupBy("school_sk")
        .agg(count("*").alias("incidents")),
        read_table(schema.SITE_VISIT_FACT)
        .filter(
            visit_date_key.between(
                date_key(lit(report_days.first)), date_key(lit(report_days.last))
            )
        )
        .groupBy("school_sk")
        .agg(
            count("*").alias("visits"),
            (count_if("pass_ind") / count("*")).alias("pass_rate"),
        ),
    )
    for measure in measures:
        scorecard = scorecard.join(measure, "school_sk", "left")
    scorecard = checkpoint(
        scorecard.fillna(0, ["child_days", "staff_days", "incidents", "visits"])
    )
    ranked = rank_by_count(scorecard, ["school_market_sk"], "child_days", "market_rank")
    return ranked.withColumn("market_rank", col("market_rank").cast("int"))


def school_transfer_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group schools into connected components by child and staff transfers, so they can be planned together."""
    sources = Sources(spark, source_dir)

    def read_school_history(table_name: str) -> DataFrame:
        snapshots = (
            sources.read(table_name)
            .filter("schoolid IS NOT NULL")
            .select("id", EXTRACT_DATE, "schoolid")
            .distinct()
        )
        previous_school = lag("schoolid").over(
            Window.partitionBy("id").orderBy(EXTRACT_DATE)
        )
        return snapshots.select(
            "schoolid",
            when(previous_school != col("schoolid"), previous_school).alias(
                "came_from"
            ),
        )

    flows = checkpoint(
        read_school_history("child_extract")
        .union(read_school_history("employee_extract"))
        .groupBy("schoolid", "came_from")
        .count()
    )
    transfers = flows.filter("came_from IS NOT NULL")
    transfers_in = F.sum(when(isnotnull("came_from"), col("count")).otherwise(0))
    transfers_out = transfers.groupBy(col("came_from").alias("schoolid")).agg(
        F.sum("count").alias("moves_out")
    )
    networks = connected_components(
        transfers, "came_from", "schoolid"
    ).withColumnRenamed("node", "schoolid")
    schools = (
        flows.groupBy("schoolid")
        .agg(transfers_in.alias("moves_in"))
        .join(transfers_out, "schoolid", "left")
        .join(networks, "schoolid", "left")
        .withColumns(
            {
                "network_id": coalesce("component", "schoolid"),
                "moves_out": zeroifnull("moves_out"),
            }
        )
    )
    with_network_size = with_group_size(schools, "network_id", "network_size")
    return with_network_size.select(
        "schoolid", "network_id", "network_size", "moves_in", "moves_out"
    )


def _count_child_days(run: Run, schools: DataFrame) -> DataFrame:
    """Count distinct enrolled child-days per school version. The result may include versions not in ``schools``."""
    enrolled_days = _read_status_day_masks(
        run,
        schema.ENROLLMENT_FACT,
        schema.DIM_ENROLLMENT_STATUS,
        [enrollment.ENROLLMENT],
    )
    # Filtering out other school versions early is worth a broadcast join, but not a shuffle of the daily rows.
    if can_broadcast(schools):
        enrolled_days = enrolled_days.join(broadcast(schools), "school_sk", "left_semi")
    children = run.members(schema.DIM_CHILD).select("child_sk", "fms_child_id")
    child_months = (
        enrolled_days.groupBy("school_sk", "child_sk", MONTH)
        .agg(_merge_day_masks())
        .join(children, "child_sk")
    )

    # Pivot the months into columns so that each child version collapses to one row after the join.
    monthly_masks = (
        bit_or(when(col(MONTH) == month, col("days")))
        for month in run.settings.report_days.months()
    )
    total_days = sum(zeroifnull(bit_count(mask)) for mask in monthly_masks)
    child_totals = child_months.groupBy("school_sk", "fms_child_id").agg(
        total_days.alias("child_days")
    )
    return child_totals.groupBy("school_sk").agg(
        F.sum("child_days").alias("child_days")
    )


def _read_status_day_masks(
    run: Run, fact: Table, status_dim: Table, statuses: Collection[str]
) -> DataFrame:
    """Read a daily fact's report-year rows for ``statuses``, adding the day of the month as a bitmask in ``days``."""
    status_rows = run.warehouse.read(status_dim).filter(
        fold(status_dim.label).isin(*statuses)
    )
    # There is only one key per status, so collect them as literals to push the predicate down to the fact scan.
    has_status = col(status_dim.sk).isin(
        [key for (key,) in status_rows.select(status_dim.sk).collect()]
    )
    report_year_rows = run.warehouse.read(fact).filter(
        col(MONTH).between(*run.settings.report_days)
    )
    day_of_month = day_of_date_key(schema.get_date_key_column(fact))
    return report_year_rows.filter(has_status).withColumn(
        "days", day_bitmask(day_of_month)
    )


def _merge_day_masks() -> Column:
    return bit_or("days").alias("days")


def _count_days_per_school(monthly_masks: DataFrame, output_col: str) -> DataFrame:
    return monthly_masks.groupBy("school_sk").agg(
        F.sum(bit_count("days")).alias(output_col)
    )
