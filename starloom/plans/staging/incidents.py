"""Staging transformations that turn CRM cases into incidents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, when

from starloom.functions.text import fold, parse_integer
from starloom.operators.joins import salted_join
from starloom.settings import Settings
from starloom.sources.tables import Sources

OUT_OF_WINDOW = "out_of_window"
BAD_NUMBER = "bad_number"
NO_SCHOOL = "no_school"
NO_TYPE = "no_type"


def with_school_number(cases_df: DataFrame) -> DataFrame:
    """Add ``school_number``, parsed from the account number. Unparseable values become null."""
    return cases_df.withColumn("school_number", parse_integer("accountnumber"))


def get_incidents_with_school_number(cases_df: DataFrame) -> DataFrame:
    """Return deduplicated cases that have a school number, regardless of date."""
    return (
        with_school_number(cases_df)
        .filter("school_number IS NOT NULL")
        .dropDuplicates(["incidentid"])
    )


def get_incidents_in_period(cases_df: DataFrame, settings: Settings) -> DataFrame:
    """Return deduplicated cases in the incident period that have a school number."""
    return get_incidents_with_school_number(
        cases_df.filter(settings.incident_days.holds("createdon"))
    )


def with_incident_type(
    cases_df: DataFrame, sources: Sources, how: str = "inner"
) -> DataFrame:
    """Add the normalized subject title as ``incident_type``. Use a left join to keep rows without a title."""
    subjects_df = sources.read("incident_subject").filter("title IS NOT NULL")
    return salted_join(
        cases_df,
        subjects_df.select("subjectid", fold("title").alias("incident_type")),
        ["subjectid"],
        how,
    )


def get_reject_reason(
    school_col: str, incident_type_col: str, settings: Settings
) -> Column:
    """Return the first fact validation rule a case fails, given the result columns of its school and type lookups."""
    in_window = coalesce(settings.incident_days.holds("createdon"), lit(False))
    return (
        when(~in_window, OUT_OF_WINDOW)
        .when(isnull("school_number"), BAD_NUMBER)
        .when(isnull(school_col), NO_SCHOOL)
        .when(isnull(incident_type_col), NO_TYPE)
    )
