"""Staging for employment history. Timestamps are not truncated, so a 09:00 event takes effect the next day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from starloom.functions.dates import DayRange, start_of_day
from starloom.functions.text import fold
from starloom.operators.intervals import (
    STATUS,
    Lifecycle,
    clip,
    build_status_spans,
    remove_overlaps,
)
from starloom.operators.ordering import OrderedLog
from starloom.settings import Settings
from starloom.sources.tables import Sources

HIRE = "hire"
ACTIVE = "active"
LEAVE = "leave"
SEPARATION = "separation"
LIFECYCLE = Lifecycle(terminal=(SEPARATION,), ongoing=(HIRE, ACTIVE))


def get_complete_events(log_df: DataFrame) -> DataFrame:
    """Return employment log rows without nulls, as ``employeeid``, ``start_time`` and ``status``."""
    return log_df.filter(
        "employeeid IS NOT NULL AND type IS NOT NULL AND dateofoccurrence IS NOT NULL"
    ).select(
        "employeeid",
        col("dateofoccurrence").alias("start_time"),
        fold("type").alias(STATUS),
    )


def get_timeline_events(log_df: DataFrame, settings: Settings) -> DataFrame:
    """Return complete events up to 00:00 on the run date. The log has no event id, so duplicates are kept."""
    in_period = col("start_time").between(
        start_of_day(settings.employment_since), start_of_day(settings.run_date)
    )
    return get_complete_events(log_df).filter(in_period)


def build_ordered_timeline(events_df: DataFrame) -> OrderedLog:
    """Order each employee's events chronologically."""
    return OrderedLog.of(
        events_df, "employeeid", ["start_time", _get_status_tiebreaker()]
    )


def build_snapshot_spans(
    sources: Sources, settings: Settings, date_range: DayRange
) -> DataFrame:
    """Build the daily snapshot for ``date_range`` as non-overlapping spans per employee and status."""
    return remove_overlaps(
        clip(_build_status_spans(sources, settings), date_range), ["employeeid", STATUS]
    )


def build_employed_spans(
    sources: Sources, settings: Settings, date_range: DayRange
) -> DataFrame:
    """Build non-overlapping spans of the days in ``date_range`` on which each employee was hired or active."""
    employed_df = _build_status_spans(sources, settings).filter(
        col(STATUS).isin(*LIFECYCLE.ongoing)
    )
    return remove_overlaps(clip(employed_df, date_range), ["employeeid"])


def _build_status_spans(sources: Sources, settings: Settings) -> DataFrame:
    events_df = get_timeline_events(sources.read("employee_event"), settings)
    return build_status_spans(
        events_df,
        "employeeid",
        "start_time",
        [_get_status_tiebreaker()],
        LIFECYCLE,
        settings.run_date,
    )


def _get_status_tiebreaker() -> Column:
    """Sort a separation before a hire with the same timestamp, so the employee remains employed."""
    return desc(STATUS)
