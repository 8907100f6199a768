"""Quality visit reports: pass rates, follow-up on failures and incident counts around visits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    quarter,
    to_date,
    trunc,
    when,
    year,
)

from starloom.operators.joins import add_range_sums
from starloom.operators.ordering import ROW_POSITION, OrderedLog
from starloom.plans.staging.incidents import get_incidents_in_period
from starloom.plans.staging.schools import get_school_number_markets
from starloom.plans.staging.visits import get_quality_visits
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources


def site_visit_pass_rates(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the pass rate and mean score of quality visits by market and quarter."""
    sources = Sources(spark, source_dir)
    school_stats = (
        get_quality_visits(sources.read("review"), settings)
        .groupBy("school_number", trunc("visit_date", "quarter").alias("quarter_start"))
        .agg(
            count("*").alias("visits"),
            count_if("pass_ind").alias("passed"),
            F.sum("score_value").alias("score"),
        )
    )
    market_stats = (
        school_stats.join(get_school_number_markets(sources), "school_number")
        .groupBy("market", "quarter_start")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("passed").alias("passed"),
            count("*").alias("schools"),
            (F.sum("passed") / F.sum("visits")).alias("pass_rate"),
            (F.sum("score").cast("double") / F.sum("visits")).alias("mean_score"),
        )
    )
    quarter_index = year("quarter_start") * 4 + quarter("quarter_start")
    prior_quarter_window = (
        Window.partitionBy("market").orderBy(quarter_index).rangeBetween(-1, -1)
    )
    return market_stats.withColumn(
        "previous_pass_rate", F.max("pass_rate").over(prior_quarter_window)
    )


def failed_visit_followup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each failed visit with its consecutive failure count and the days to the next visit and next pass."""
    visits = get_quality_visits(
        Sources(spark, source_dir).read("review"), settings
    ).drop("form_id", "score_value")
    passed = col("pass_ind")
    visit_date = col("visit_date")
    timeline = (
        OrderedLog.of(visits, "school_number", ["visit_time", "review_id"])
        .with_next("next_visit", visit_date)
        .with_next("next_pass", when(passed, visit_date))
        .numbered("position")
        .with_previous("last_pass", when(passed, col(ROW_POSITION)))
    )
    return timeline.rows.filter(~passed).select(
        "review_id",
        "school_number",
        "visit_date",
        coalesce(col(ROW_POSITION) - col("last_pass"), "position")
        .cast("int")
        .alias("failures_in_row"),
        datediff("next_visit", visit_date).alias("days_to_next_visit"),
        datediff("next_pass", visit_date).alias("days_to_pass"),
    )


def incidents_around_visits(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 30,
) -> DataFrame:
    """Count a school's incidents on the day of each quality visit and in the ``days`` before and after it."""
    sources = Sources(spark, source_dir)
    visits = get_quality_visits(sources.read("review"), settings).select(
        "review_id", "school_number", "visit_date", "pass_ind"
    )
    incidents = get_incidents_in_period(sources.read("incident"), settings).select(
        "school_number",
        to_date("createdon").alias("visit_date"),
        lit(1).alias("incidents"),
    )
    range_specs = {
        "incidents_before": ("incidents", -days, -1),
        "incidents_same_day": ("incidents", 0, 0),
        "incidents_after": ("incidents", 1, days),
    }
    return add_range_sums(visits, incidents, "school_number", "visit_date", range_specs)
