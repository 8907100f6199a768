"""Failure prediction for quality visits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, greatest, least, lit, log1p, to_date

from starloom.functions.text import parse_integer
from starloom.operators.joins import add_range_sums
from starloom.operators.regression import fit_logistic_regression
from starloom.plans.staging.incidents import get_incidents_with_school_number
from starloom.plans.staging.visits import get_quality_visits
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources
from starloom.storage.scratch import checkpoint

# Smoothing weight: a school's mean score is shrunk toward the franchise mean by adding this many average reviews.
PRIOR_REVIEWS = 2

# Windowed sums over a school's history. Every window ends the day before the visit.
_HISTORY_FEATURES = {
    "points_ever": ("points", Window.unboundedPreceding, -1),
    "reviews_ever": ("reviews", Window.unboundedPreceding, -1),
    "points_last_year": ("points", -365, -1),
    "reviews_last_year": ("reviews", -365, -1),
    "incidents_last_year": ("incidents", -365, -1),
}


def predict_visit_failure(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the failure probability of each quality visit from the report year onward, to prioritize inspections.

    The model is trained on earlier visits. Features are derived from the school's scores on all review forms and
    its incident count, up to the day before the visit.
    """
    sources = Sources(spark, source_dir)
    visits = get_quality_visits(sources.read("review"), settings).select(
        "review_id",
        "school_number",
        "visit_date",
        "score_value",
        (~col("pass_ind")).alias("failed"),
    )
    examples = checkpoint(
        add_range_sums(
            visits,
            _build_school_events(sources),
            "school_number",
            "visit_date",
            _HISTORY_FEATURES,
        )
    )
    in_training = col("visit_date") < settings.report_days.first
    (global_mean_score,) = (
        examples.filter(in_training).agg(avg(_clip_score("score_value"))).first()
    )

    def smoothed_deviation(period: str) -> Column:
        points = col(f"points_{period}")
        reviews = col(f"reviews_{period}")
        return (points - reviews * lit(global_mean_score)).cast("double") / (
            reviews + PRIOR_REVIEWS
        )

    features = (
        smoothed_deviation("ever"),
        smoothed_deviation("last_year"),
        log1p("incidents_last_year"),
    )
    probability = fit_logistic_regression(
        examples.filter(in_training), "failed", features
    )
    return examples.filter(~in_training).select(
        "review_id", "school_number", "failed", probability.alias("probability")
    )


def _build_school_events(sources: Sources) -> DataFrame:
    """Return one row per scored review or incident, with its school and date."""
    reviews = (
        sources.read("review")
        .filter("submitted AND finalscore IS NOT NULL")
        .dropDuplicates(["review_id"])
        .select(
            parse_integer("school_number").alias("school_number"),
            to_date("time_stamp").alias("visit_date"),
            _clip_score("finalscore").alias("points"),
            lit(1).alias("reviews"),
        )
    )
    incidents = get_incidents_with_school_number(sources.read("incident")).select(
        "school_number",
        to_date("createdon").alias("visit_date"),
        lit(1).alias("incidents"),
    )
    return reviews.unionByName(incidents, allowMissingColumns=True).dropna(
        subset=["school_number", "visit_date"]
    )


def _clip_score(score_column: str) -> Column:
    """Clip a score to [0, 100], so that one mistyped value cannot dominate a school's history."""
    return least(greatest(score_column, lit(0)), lit(100))
