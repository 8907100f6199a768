"""Staging for enrollment history: logged events plus each child's first transition into each program."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date

from starloom.functions.dates import start_of_day
from starloom.functions.text import fold
from starloom.operators.intervals import (
    STATUS,
    Lifecycle,
    clip,
    build_status_spans,
    remove_overlaps,
)
from starloom.operators.ordering import OrderedLog
from starloom.operators.picks import latest_per_key
from starloom.settings import Settings
from starloom.sources.tables import Sources
from starloom.storage.table import UNKNOWN_KEY

REGISTRATION = "registration"
ENROLLMENT = "enrollment"
DEACTIVATION = "deactivation"
GRADUATION = "graduation"
LIFECYCLE = Lifecycle(
    terminal=(DEACTIVATION, GRADUATION), ongoing=(REGISTRATION, ENROLLMENT)
)

# Transitions have no event id. The minimum bigint sorts them before logged events on the same day.
TRANSITION_EVENT_ID = -(2**63)

_TIEBREAK_COLUMNS = ("event_id", "program")


def get_complete_events(log_df: DataFrame) -> DataFrame:
    """Return enrollment log rows with a non-null child, type and timestamp, adding ``status`` and ``event_date``."""
    return log_df.filter(
        "childid IS NOT NULL AND type IS NOT NULL AND dateofoccurrence IS NOT NULL"
    ).withColumns({STATUS: fold("type"), "event_date": to_date("dateofoccurrence")})


def get_completed_transitions(transitions_df: DataFrame) -> DataFrame:
    """Return completed program transitions. Rows without a transition date were only planned."""
    return transitions_df.filter(
        "childid IS NOT NULL AND actualtransitiondate IS NOT NULL"
    )


def get_program_entries(transitions_df: DataFrame) -> DataFrame:
    """Return the date of each child's first transition into each ``program`` as ``entry_date``."""
    return (
        get_completed_transitions(transitions_df)
        .groupBy("childid", col("nextprimaryprogram").alias("program"))
        .agg(to_date(F.min("actualtransitiondate")).alias("entry_date"))
    )


def get_timeline_events(
    log_df: DataFrame, transitions_df: DataFrame, settings: Settings
) -> DataFrame:
    """Union the logged events in the enrollment years with first transitions, which are treated as enrollments.

    The log is read up to 00:00 on the last day and is not deduplicated. Transitions are not filtered by date.
    """
    start_date, end_date = settings.enrollment_years
    logged_events_df = get_complete_events(
        log_df.filter(
            col("dateofoccurrence").between(
                start_of_day(start_date), start_of_day(end_date)
            )
        )
    ).select(
        "childid",
        "event_date",
        col("id").alias("event_id"),
        STATUS,
        coalesce("newprimaryprogram", lit(UNKNOWN_KEY)).alias("program"),
    )
    transition_events_df = get_program_entries(
        transitions_df.fillna(UNKNOWN_KEY, ["nextprimaryprogram"])
    ).select(
        "childid",
        col("entry_date").alias("event_date"),
        lit(TRANSITION_EVENT_ID).alias("event_id"),
        lit(ENROLLMENT).alias(STATUS),
        "program",
    )
    return logged_events_df.unionByName(transition_events_df)


def read_timeline_events(sources: Sources, settings: Settings) -> DataFrame:
    """Apply ``get_timeline_events`` to the full source tables."""
    return get_timeline_events(
        sources.read("child_event"), sources.read("child_transition"), settings
    )


def build_ordered_timeline(events_df: DataFrame) -> OrderedLog:
    """Deduplicate events and order them per child by date, event id (transitions first) and program."""
    return OrderedLog.of(
        events_df.distinct(), "childid", ["event_date", *_TIEBREAK_COLUMNS]
    )


def spans(events_df: DataFrame, settings: Settings) -> DataFrame:
    """Build date spans per child, status and program. The day of a status change counts toward both statuses."""
    return build_status_spans(
        events_df,
        "childid",
        "event_date",
        _TIEBREAK_COLUMNS,
        LIFECYCLE,
        settings.run_date,
        "event_id",
    )


def get_effective_events(events_df: DataFrame, start_date: date) -> DataFrame:
    """Return events on or after ``start_date`` plus each child's latest prior event; older ones are superseded."""
    is_before_start = col("event_date") < start_date
    latest_prior_df = latest_per_key(
        events_df.filter(is_before_start),
        ["childid"],
        ["event_date", *_TIEBREAK_COLUMNS],
    )
    return events_df.filter(~is_before_start).unionByName(latest_prior_df)


def snapshot_spans(events_df: DataFrame, settings: Settings) -> DataFrame:
    """Build the report year's daily snapshot as non-overlapping spans per child, status and program."""
    report_range = settings.report_days
    clipped_df = clip(
        spans(get_effective_events(events_df, report_range.first), settings),
        report_range,
    )
    return remove_overlaps(clipped_df, ["childid", STATUS, "program"])


def build_enrolled_spans(
    sources: Sources, settings: Settings, per_program: bool = False
) -> DataFrame:
    """Build non-overlapping spans of enrolled days in the report year, per child or per child and program."""
    enrolled_df = spans(read_timeline_events(sources, settings), settings).filter(
        col(STATUS) == ENROLLMENT
    )
    return remove_overlaps(
        clip(enrolled_df, settings.report_days),
        ["childid", "program"] if per_program else ["childid"],
    )
