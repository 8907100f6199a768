"""Program reports: transitions, age at entry and graduation probability."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lead,
    struct,
    when,
    year,
)

from starloom.operators.distributions import WEIGHT, build_histogram, percentile
from starloom.operators.intervals import STATUS
from starloom.operators.markov import compute_absorption_probabilities
from starloom.operators.ordering import OrderedLog
from starloom.plans.staging.enrollment import (
    DEACTIVATION,
    ENROLLMENT,
    GRADUATION,
    get_complete_events,
    get_program_entries,
)
from starloom.plans.staging.people import get_known_birth_date
from starloom.plans.staging.schools import get_assigned_children
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources


def program_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the children who transition between each pair of programs, with the mean days between the two entries."""
    child_window = Window.partitionBy("childid").orderBy("entry_date", "program")
    transitions = _read_program_entries(Sources(spark, source_dir)).select(
        col("program").alias("from_program"),
        lead("program").over(child_window).alias("to_program"),
        datediff(lead("entry_date").over(child_window), "entry_date").alias("days"),
    )
    return (
        transitions.filter("to_program IS NOT NULL")
        .groupBy("from_program", "to_program")
        .agg(
            count("*").alias("children"),
            (F.sum("days") / count("*")).alias("mean_days"),
        )
        .withColumn(
            "share",
            col("children")
            / F.sum("children").over(Window.partitionBy("from_program")),
        )
    )


def program_age_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute percentiles of entry age in days per program and year, to plan rooms and spot misplaced children."""
    sources = Sources(spark, source_dir)
    persons = sources.last_extract("person_extract")
    birth_dates = persons.select(
        col("id").alias("childid"), get_known_birth_date().alias("born")
    )
    age_days = datediff("entry_date", "born")
    entry_ages = (
        _read_program_entries(sources)
        .join(birth_dates, "childid", "left")
        .select(
            "program",
            year("entry_date").alias("entry_year"),
            when(age_days >= 0, age_days).alias("age"),
        )
    )
    return (
        build_histogram(entry_ages, ["program", "entry_year"], "age")
        .groupBy("program", "entry_year")
        .agg(
            F.sum(WEIGHT).alias("children"),
            F.sum(when(isnull("age"), col(WEIGHT)).otherwise(0)).alias("unknown_age"),
            *(
                percentile("age", percent).alias(f"p{percent}_days")
                for percent in (10, 50, 90)
            ),
        )
    )


def program_graduation_odds(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate, per school and program, the probability that a child eventually graduates rather than withdraws.

    Each school's observed transitions, from an enrollment to the next enrollment or exit, are modeled as an
    absorbing Markov chain.
    """
    sources = Sources(spark, source_dir)
    status = col(STATUS)
    events = sources.read("child_event").filter(
        settings.enrollment_to_date.holds("dateofoccurrence")
    )
    state_events = (
        get_complete_events(events)
        .withColumn("program", when(status == ENROLLMENT, col("newprimaryprogram")))
        .filter(isnotnull("program") | status.isin(GRADUATION, DEACTIVATION))
        .select(
            "childid",
            "event_date",
            "id",
            "program",
            (status == GRADUATION).alias("graduates"),
        )
        .distinct()
    )
    target_state = struct(col("program").alias("next_program"), "graduates")
    timeline = OrderedLog.of(state_events, "childid", ["event_date", "id"]).with_next(
        "next", target_state
    )
    transition_cols = ["program", "next_program", "graduates"]
    child_transitions = (
        timeline.rows.filter("program IS NOT NULL AND next IS NOT NULL")
        .select("childid", "program", "next.*")
        .groupBy("childid", *transition_cols)
        .count()
    )
    assigned_transitions = child_transitions.join(
        get_assigned_children(sources), "childid"
    )
    school_transitions = assigned_transitions.groupBy(
        "school_id", *transition_cols
    ).agg(F.sum("count").alias("moves"))
    probabilities = compute_absorption_probabilities(
        school_transitions, "school_id", *transition_cols, "moves"
    )
    return probabilities.withColumnRenamed("probability", "graduation_probability")


def _read_program_entries(sources: Sources) -> DataFrame:
    return get_program_entries(
        sources.read("child_transition").filter("nextprimaryprogram IS NOT NULL")
    )
