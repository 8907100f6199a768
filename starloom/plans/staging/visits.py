"""Staging transformations that turn reviews into site visits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, to_date

from starloom.functions.text import fold, parse_integer
from starloom.settings import Settings


def get_completed_reviews(reviews_df: DataFrame, settings: Settings) -> DataFrame:
    """Return submitted, scored reviews in the visit period, including duplicates.

    ``school_number`` is null if unparseable. Any result other than "passed", including null, counts as a failure.
    """
    is_completed = col("submitted") & isnotnull("finalscore") & isnotnull("form_id")
    return reviews_df.filter(
        is_completed & settings.visit_days.holds("time_stamp")
    ).select(
        "review_id",
        "form_id",
        parse_integer("school_number").alias("school_number"),
        col("time_stamp").alias("visit_time"),
        to_date("time_stamp").alias("visit_date"),
        fold("results").eqNullSafe("passed").alias("pass_ind"),
        col("finalscore").alias("score_value"),
    )


def get_quality_reviews(reviews_df: DataFrame, settings: Settings) -> DataFrame:
    """Return completed reviews that use the regular quality visit form."""
    return get_completed_reviews(reviews_df, settings).filter(
        col("form_id") == settings.quality_form_id
    )


def get_quality_visits(reviews_df: DataFrame, settings: Settings) -> DataFrame:
    """Return deduplicated quality reviews that have a school number."""
    return (
        get_quality_reviews(reviews_df, settings)
        .filter("school_number IS NOT NULL")
        .dropDuplicates(["review_id"])
    )
