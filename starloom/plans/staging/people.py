"""Staging transformations that map person records to the warehouse schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date, when, year

from starloom.functions.dates import MIN_DATE, start_of_day

PERSON_ATTRIBUTES = ("first_name", "last_name", "date_of_birth")


def normalize_persons(extract_df: DataFrame) -> DataFrame:
    """Map a person extract to warehouse column names and truncate the birth timestamp to midnight."""
    return extract_df.select(
        col("id").alias("fms_person_id"),
        col("givenname").alias("first_name"),
        col("familyname").alias("last_name"),
        start_of_day(to_date("birthdate")).alias("date_of_birth"),
    )


def get_known_birth_date() -> Column:
    """Return ``birthdate`` as a date, or null for 1900 and earlier (the source's placeholder for unknown dates)."""
    return when(year("birthdate") > MIN_DATE.year, to_date("birthdate"))
