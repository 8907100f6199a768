"""Staging for schools in the latest extracts and for child and employee school assignments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from starloom.functions.dates import MIN_DATE, MAX_DATE
from starloom.functions.text import fold, parse_integer
from starloom.operators.intervals import FIRST_DAY, LAST_DAY
from starloom.operators.joins import salted_join
from starloom.operators.picks import first_per_key, latest_per_key
from starloom.sources.tables import EXTRACT_DATE, Sources

_CHILD_COLUMN_RENAMES = {"id": "childid", "schoolid": "school_id"}


def exclude_test_schools(extract_df: DataFrame) -> DataFrame:
    """Filter out test schools. Rows with a null ``istestschool`` flag are also dropped."""
    return extract_df.filter(~col("istestschool"))


def parse_school_numbers(extract_df: DataFrame) -> DataFrame:
    """Parse the ``school_number`` of each ``school_id`` in a single extract. Unparseable values become null."""
    return extract_df.dropDuplicates(["id"]).select(
        col("id").alias("school_id"), parse_integer("number").alias("school_number")
    )


def join_schools_by_number(extract_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join each ``school_id`` in a single extract to ``lookup_df`` on school number, which many schools may share."""
    return salted_join(
        parse_school_numbers(extract_df), lookup_df, ["school_number"]
    ).drop("school_number")


def get_canonical_schools(sources: Sources) -> DataFrame:
    """Return the non-test school with the lowest id for each ``school_number``, along with its ``market``."""
    schools_df = exclude_test_schools(sources.last_extract("school_extract")).select(
        parse_integer("number").alias("school_number"),
        col("id").alias("school_id"),
        fold("regionnumber").alias("market"),
    )
    return first_per_key(
        schools_df.filter("school_number IS NOT NULL"), ["school_number"], ["school_id"]
    )


def get_school_number_markets(sources: Sources) -> DataFrame:
    """Map each ``school_number`` to its ``market``, excluding null markets."""
    return get_canonical_schools(sources).filter("market IS NOT NULL").drop("school_id")


def get_assigned_children(sources: Sources) -> DataFrame:
    """Return ``childid``, ``school_id`` and ``isdropinonly`` for children currently assigned to a school."""
    return (
        sources.last_extract("child_extract")
        .filter("schoolid IS NOT NULL")
        .withColumnsRenamed(_CHILD_COLUMN_RENAMES)
    )


def build_child_school_spans(sources: Sources) -> DataFrame:
    """Build the date spans of each child's school assignments. The first record is backdated to ``MIN_DATE``."""
    assignments_df = (
        sources.read("child_extract")
        .select("id", EXTRACT_DATE, "schoolid")
        .withColumnsRenamed(_CHILD_COLUMN_RENAMES)
    )
    child_window = Window.partitionBy("childid").orderBy(EXTRACT_DATE)
    school_changed = ~col("school_id").eqNullSafe(lag("school_id").over(child_window))
    span_start = when(row_number().over(child_window) == 1, MIN_DATE).when(
        school_changed, col(EXTRACT_DATE)
    )
    span_end = coalesce(date_sub(lead(FIRST_DAY).over(child_window), 1), lit(MAX_DATE))
    changes_df = (
        assignments_df.distinct()
        .withColumn(FIRST_DAY, span_start)
        .filter(isnotnull(FIRST_DAY))
    )
    return (
        changes_df.withColumn(LAST_DAY, span_end)
        .filter("school_id IS NOT NULL")
        .drop(EXTRACT_DATE)
    )


def get_assigned_employees(sources: Sources) -> DataFrame:
    """Return ``employeeid``, ``school_id`` and ``jobtitle`` for employees currently assigned to a school."""
    employees_df = sources.last_extract("employee_extract").filter(
        "schoolid IS NOT NULL"
    )
    return employees_df.withColumnsRenamed(
        {"id": "employeeid", "schoolid": "school_id"}
    )


def join_children_by_school(
    sources: Sources, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join children in the latest extract to ``lookup_df`` on ``school_id``, salting large schools to reduce skew."""
    children_df = (
        sources.last_extract("child_extract")
        .withColumnsRenamed(_CHILD_COLUMN_RENAMES)
        .select("childid", "school_id")
    )
    profile_df = sources.read("child_extract").withColumnsRenamed(_CHILD_COLUMN_RENAMES)
    return salted_join(children_df, lookup_df, ["school_id"], how, profile=profile_df)


def get_child_markets(sources: Sources) -> DataFrame:
    """Map each ``childid`` to its current school's ``market``, excluding test schools and null markets."""
    schools_df = exclude_test_schools(sources.last_extract("school_extract")).filter(
        "regionnumber IS NOT NULL"
    )
    markets_df = schools_df.select(
        col("id").alias("school_id"), fold("regionnumber").alias("market")
    )
    return join_children_by_school(sources, markets_df).drop("school_id")


def get_latest_readings(
    readings_df: DataFrame, *period_cols: str, count_as: str | None = None
) -> DataFrame:
    """Return the latest capacity reading per school, or per school and period. Ties go to the larger capacity."""
    return latest_per_key(
        readings_df.filter("schoolid IS NOT NULL"),
        ["schoolid", *period_cols],
        ["calculationdate", "ftecapacity"],
        count_as,
    )
