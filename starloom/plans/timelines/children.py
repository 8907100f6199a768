"""Child enrollment timelines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    least,
    lit,
    nullif,
    to_date,
    when,
)
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from starloom.functions.dates import count_days_inclusive
from starloom.operators.intervals import (
    FIRST_DAY,
    LAST_DAY,
    STATUS,
    merge_intervals,
    build_status_intervals,
)
from starloom.operators.joins import as_of_join
from starloom.operators.picks import first_per_key
from starloom.plans.staging import enrollment
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import EXTRACT_DATE, Sources
from starloom.storage.table import UNKNOWN_KEY, Table, required
from starloom.storage.warehouse import Warehouse

ENROLLMENT_TIMELINE = Table(
    "enrollment_timeline",
    (
        required("childid", LongType()),
        required("row_rank", IntegerType()),
        required("event_id", LongType()),
        required(STATUS, StringType()),
        required("event_date", DateType()),
        required("program", IntegerType()),
    ),
    key=("childid", "row_rank"),
)


def event_preview(spark: SparkSession, source_dir: str, rows: int = 1000) -> DataFrame:
    """Return up to ``rows`` rows of the enrollment log, reading only as much data as needed."""
    return Sources(spark, source_dir).read("child_event").limit(rows)


def first_program_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the versioned transition log, keeping each child's first transition into each program."""
    transitions_df = enrollment.get_completed_transitions(
        Sources(spark, source_dir).read("child_transition")
    ).select(
        "childid",
        coalesce("nextprimaryprogram", lit(UNKNOWN_KEY)).alias("program"),
        col("actualtransitiondate").alias("transition_time"),
        "version",
    )
    earliest_df = first_per_key(
        transitions_df,
        ["childid", "program"],
        ["transition_time", "version"],
        count_as="all_rows",
    )
    return earliest_df.withColumn("later_rows", col("all_rows") - 1).drop("all_rows")


def enrollment_event_timeline(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write logged events and first transitions as one numbered timeline per child. Transitions get event id -1."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.batch(ENROLLMENT_TIMELINE, settings.run_date) as batch:
        events_df = enrollment.read_timeline_events(
            Sources(spark, source_dir), settings
        )
        timeline_df = (
            enrollment.build_ordered_timeline(events_df).numbered("row_rank").rows
        )
        output_event_id = coalesce(
            nullif("event_id", lit(enrollment.TRANSITION_EVENT_ID)), lit(UNKNOWN_KEY)
        )
        batch.refresh(timeline_df.withColumn("event_id", output_event_id))
    return warehouse.read(ENROLLMENT_TIMELINE)


def enrollment_status_intervals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one status interval per enrollment event, as a compact form of the daily enrollment fact."""
    events_df = enrollment.read_timeline_events(Sources(spark, source_dir), settings)
    timeline = enrollment.build_ordered_timeline(events_df).numbered("row_rank")
    return build_status_intervals(
        timeline, "event_date", "end_date", enrollment.LIFECYCLE, settings.run_date
    ).select(
        "childid",
        col("row_rank").cast("int"),
        STATUS,
        "program",
        col("event_date").alias("start_date"),
        "end_date",
        "is_last",
        greatest(count_days_inclusive("event_date", "end_date"), lit(0)).alias("days"),
    )


def enrollment_spells(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge each child's enrolled days up to the run date into contiguous spells, with the gap between spells."""
    spans_df = enrollment.spans(
        enrollment.read_timeline_events(Sources(spark, source_dir), settings), settings
    )
    enrolled_df = _truncate_spans(
        spans_df.filter(col(STATUS) == enrollment.ENROLLMENT), settings.run_date
    )
    spells_df = merge_intervals(
        enrolled_df, ["childid"], FIRST_DAY, LAST_DAY, max_step=lit(1)
    )
    previous_end = lag(LAST_DAY).over(Window.partitionBy("childid").orderBy("run"))
    return spells_df.select(
        "childid",
        col("run").cast("int").alias("spell_number"),
        col(FIRST_DAY).alias("start_date"),
        col(LAST_DAY).alias("end_date"),
        count_days_inclusive(FIRST_DAY, LAST_DAY).alias("days"),
        (datediff(FIRST_DAY, previous_end) - 1).alias("gap_days"),
    )


def event_school_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the child's school as of each event date, alongside the current school used by the fact load."""
    sources = Sources(spark, source_dir)
    log_df = sources.read("child_event").select(
        "id", "childid", to_date("dateofoccurrence").alias("day")
    )
    assignments_df = (
        sources.read("child_extract")
        .select(col("id").alias("childid"), EXTRACT_DATE, "schoolid")
        .distinct()
    )
    joined_df = as_of_join(
        log_df.distinct(),
        assignments_df,
        "childid",
        "day",
        EXTRACT_DATE,
        profile=log_df,
    )
    in_latest_extract = col("newest.extract_date") == sources.last_extract_date(
        "child_extract"
    )
    return joined_df.select(
        "id",
        "childid",
        col("then.extract_date").alias("matched_extract_date"),
        col("then.schoolid").alias("schoolid_then"),
        when(in_latest_extract, col("newest.schoolid")).alias("schoolid_now"),
    ).withColumn(
        "moved", coalesce(col("schoolid_then") != col("schoolid_now"), lit(False))
    )


def _truncate_spans(spans_df: DataFrame, cutoff_date: date) -> DataFrame:
    return spans_df.filter(col(FIRST_DAY) <= cutoff_date).withColumn(
        LAST_DAY, least(LAST_DAY, lit(cutoff_date))
    )
