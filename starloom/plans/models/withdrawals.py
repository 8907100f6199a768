"""Early withdrawal prediction for newly enrolled children."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    isnull,
    lit,
    log1p,
    when,
)

from starloom.operators.intervals import STATUS
from starloom.operators.joins import salted_join
from starloom.operators.picks import first_per_key
from starloom.operators.regression import fit_logistic_regression
from starloom.plans.staging.enrollment import (
    DEACTIVATION,
    ENROLLMENT,
    REGISTRATION,
    get_complete_events,
)
from starloom.plans.staging.people import get_known_birth_date
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import EXTRACT_DATE, Sources
from starloom.storage.scratch import checkpoint

WITHDRAWAL_DAYS = 180
WAITLIST = "waitlist"

# Smoothing weight: with this many training examples, a school's withdrawal rate weighs as much as the franchise's.
SCHOOL_PRIOR_CHILDREN = 40
MAX_AGE_YEARS = 8


def predict_child_withdrawal(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each newly enrolled child's probability of deactivation within 180 days.

    Scores children who started in the 18 months up to the middle of the report year. The model is trained on those
    whose 180-day outcome window closed before that period, and uses only features known on the start date:
    days since registration, waitlist history, drop-in status, age, and the school's historical withdrawal rate.
    """
    year = settings.report_year
    start_date = col("start_date")
    in_training = start_date.between(
        settings.enrollment_years.first, date(year - 2, 6, 30)
    )
    in_scoring = start_date.between(date(year - 1, 1, 1), date(year, 6, 30))
    children = checkpoint(
        _build_enrollment_features(Sources(spark, source_dir)).filter(
            in_training | in_scoring
        )
    )

    withdrew = col("withdrew").cast("int")
    (overall_rate,) = children.filter(in_training).agg(avg(withdrew)).first()
    residual = when(in_training, withdrew - lit(overall_rate)).otherwise(0)
    school_stats = children.groupBy("schoolid").agg(
        F.sum(residual).alias("excess"), count_if(in_training).alias("known")
    )
    examples = checkpoint(
        salted_join(children, school_stats, ["schoolid"], "left", spread_by="childid")
    )

    # Leave-one-out target encoding: exclude each child's own outcome from the school's rate to avoid target leakage.
    school_effect = (col("excess") - residual) / (
        col("known") - in_training.cast("int") + SCHOOL_PRIOR_CHILDREN
    )
    age = datediff(start_date, "born") / 365.25
    plausible_age = when(age.between(0, MAX_AGE_YEARS), age)
    features = (
        log1p("wait_days"),
        isnull("wait_days"),
        col("waitlisted"),
        col("isdropinonly"),
        plausible_age,
        isnull(plausible_age),
        school_effect,
    )
    probability = fit_logistic_regression(
        examples.filter(in_training), "withdrew", features
    )
    return examples.filter(in_scoring).select(
        "childid", "start_date", "withdrew", probability.alias("probability")
    )


def _build_enrollment_features(sources: Sources) -> DataFrame:
    """Return one row per child who ever enrolled, with the withdrawal label and features as of the start date."""
    status = col(STATUS)
    event_date = col("event_date")
    start_date = col("start_date")
    events = (
        get_complete_events(sources.read("child_event"))
        .filter(status.isin(ENROLLMENT, DEACTIVATION, REGISTRATION, WAITLIST))
        .select("childid", STATUS, "event_date")
        .distinct()
    )
    histories = (
        events.withColumn(
            "start_date",
            F.min(when(status == ENROLLMENT, event_date)).over(
                Window.partitionBy("childid")
            ),
        )
        .groupBy("childid", "start_date")
        .agg(
            bool_or(
                (status == DEACTIVATION)
                & datediff(event_date, start_date).between(1, WITHDRAWAL_DAYS)
            ).alias("withdrew"),
            F.max(
                when(
                    (status == REGISTRATION) & (event_date <= start_date),
                    datediff(start_date, event_date),
                )
            ).alias("wait_days"),
            bool_or((status == WAITLIST) & (event_date <= start_date)).alias(
                "waitlisted"
            ),
        )
    )

    def get_earliest_records(table: str, *columns: str) -> DataFrame:
        extracts = sources.read(table).select(
            col("id").alias("childid"), EXTRACT_DATE, *columns
        )
        return first_per_key(extracts, ["childid"], [EXTRACT_DATE]).drop(EXTRACT_DATE)

    birth_dates = get_earliest_records("person_extract", "birthdate").select(
        "childid", get_known_birth_date().alias("born")
    )
    child_attributes = get_earliest_records("child_extract", "schoolid", "isdropinonly")
    return histories.join(child_attributes, "childid", "left").join(
        birth_dates, "childid", "left"
    )
