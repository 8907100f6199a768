"""Monthly forecast of new registrations."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, element_at, explode, lit

from starloom.functions.dates import month_start
from starloom.operators.intervals import MONTH, STATUS
from starloom.plans.staging.enrollment import REGISTRATION, get_complete_events
from starloom.plans.staging.schools import get_child_markets
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources
from starloom.storage.scratch import checkpoint


def forecast_registrations(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast first-time registrations per market and month of the report year, based on prior years.

    Monthly counts for a single market are too noisy to extrapolate, so the forecast is top-down: the franchise-wide
    annual trend is allocated to months by seasonality and to markets by historical share.
    ``actual`` and ``last_year`` are included for comparison.
    """
    sources = Sources(spark, source_dir)
    counts = checkpoint(
        get_complete_events(sources.read("child_event"))
        .filter(col(STATUS) == REGISTRATION)
        .groupBy("childid")
        .agg(month_start(F.min("event_date")).alias(MONTH))
        .filter(col(MONTH).between(*settings.enrollment_years))
        .join(get_child_markets(sources), "childid")
        .groupBy("market", MONTH)
        .count()
    )
    history = counts.filter(col(MONTH) < settings.report_days.first)
    factors = _compute_monthly_factors(
        history, settings.first_enrollment_year, settings.report_year
    )
    forecasts = (
        history.groupBy("market")
        .agg(F.sum("count").alias("registered"))
        .select(
            "market",
            "registered",
            explode(lit(settings.report_days.months())).alias(MONTH),
        )
        .withColumn(
            "forecast", col("registered") * element_at(lit(factors), F.month(MONTH))
        )
    )
    actual = counts.withColumnRenamed("count", "actual")
    last_year = counts.select(
        "market", add_months(MONTH, 12).alias(MONTH), col("count").alias("last_year")
    )
    return (
        forecasts.join(actual, ["market", MONTH], "left")
        .join(last_year, ["market", MONTH], "left")
        .select("market", MONTH, "actual", "last_year", "forecast")
        .fillna(0)
    )


def _compute_monthly_factors(
    history: DataFrame, first_year: int, target_year: int
) -> list[float]:
    """Return the expected registrations for each month of the target year, as a ratio to the historical total."""
    years = np.arange(first_year, target_year)
    totals = np.zeros((len(years), 12))
    for month, registration_count in history.groupBy(MONTH).sum("count").collect():
        totals[month.year - first_year, month.month - 1] = registration_count
    if not totals.any():
        return [0.0] * 12
    trend = np.polynomial.polynomial.polyfit(
        years - target_year, totals.sum(axis=1), deg=min(1, len(years) - 1)
    )
    seasonality = totals.sum(axis=0) / totals.sum()
    return (seasonality * max(trend[0], 0) / totals.sum()).tolist()
